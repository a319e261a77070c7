"""The device list and the calibration of its sensors."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.time import HOUR_MS, floor_ms
from sensorflow.operators.records import DELAY_THRESHOLD_MS, topic_records
from sensorflow.plans.capture import gateway_current_state
from sensorflow.plans.readings import TEMPERATURE_RANGE, timed_readings
from sensorflow.sources.tables import TOPIC_LOG, read_table


def unify_device_names(spark: SparkSession, folder: str) -> DataFrame:
    """One row per device with all spellings it reports under, its records and its first and last event time.

    Case of A to Z and outer spaces do not matter, and a bare number ``101`` is ``device101``.
    """
    columns = ["device_spelling", "event_ms", "event_from_payload"]
    records = topic_records(read_table(spark, folder, TOPIC_LOG), columns, DELAY_THRESHOLD_MS, ("device_spelling",))
    name = F.translate(F.trim("device_spelling"), ascii_uppercase, ascii_lowercase)
    device = F.when(name.rlike(r"^[0-9]+\z"), F.concat(F.lit("device"), name)).otherwise(name)
    timed = F.when(F.col("event_from_payload"), F.col("event_ms"))
    # Counted per spelling first, so that only a device's distinct spellings are gathered.
    spelt = records.where(F.length(name) > 0).groupBy(device.alias("device"), "device_spelling").agg(
        F.count("*").alias("n"), F.min(timed).alias("first"), F.max(timed).alias("last")
    )
    return spelt.groupBy("device").agg(
        F.sort_array(F.collect_list("device_spelling")).alias("spellings"),
        F.sum("n").alias("readings"),
        F.min("first").alias("first_ms"),
        F.max("last").alias("last_ms"),
    )


def sensor_calibration_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How much warmer each device reads than the others at its site, as the mean of its hourly differences.

    In an hour every device weighs the same, however often it reports; hours in
    which it is alone say nothing.  Readings outside the sensors' range are faults.
    """
    readings = timed_readings(spark, folder, ["device_id", "event_ms", "temperature", "gateway_id"], ("device_id", "temperature", "gateway_id"))
    readings = readings.where(F.col("temperature").between(*TEMPERATURE_RANGE) & F.col("gateway_id").isNotNull())
    hour = floor_ms(F.col("event_ms"), HOUR_MS).alias("hour_ms")
    # Summed before the join, because very many readings share a gateway.
    sums = readings.groupBy("gateway_id", hour, "device_id").agg(F.sum("temperature").alias("total"), F.count("*").alias("n"))
    sites = gateway_current_state(spark, folder).where("site_code is not null").select("gateway_id", "site_code")
    means = sums.join(sites, "gateway_id").groupBy("site_code", "hour_ms", "device_id").agg((F.sum("total") / F.sum("n")).alias("mean"))
    hours = means.groupBy("site_code", "hour_ms").agg(F.sum("mean").alias("all"), F.count("*").alias("devices")).where("devices > 1")
    others = (F.col("all") - F.col("mean")) / (F.col("devices") - 1)
    return means.join(hours, ["site_code", "hour_ms"]).groupBy("site_code", "device_id").agg(
        F.count("*").alias("hours"), F.avg(F.col("mean") - others).alias("mean_difference")
    )
