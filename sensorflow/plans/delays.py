"""Arrival-delay jobs over the topic records.

Every job reads ``topic_log``, parses each payload once, takes the event time
from its ``timestamp`` (falling back to the broker's append time) and flags
records that arrived more than ten seconds late.  Rows that repeat a
(topic, topic_partition, record_offset) are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions import json as J
from sensorflow.functions.time import DAY_MS, hour_start
from sensorflow.operators.records import DELAY_THRESHOLD_MS, RECORD_KEY, parse_records, topic_records
from sensorflow.operators.sequences import running_sum
from sensorflow.session import stored
from sensorflow.sources.tables import TOPIC_LOG, read_table

# Relative rank error of the quantile sketches: 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Undelayed records of a device per block when its incidents are numbered.
INCIDENT_BLOCK = 1 << 20


def _records(spark: SparkSession, folder: str, columns: list[str], fields=("device_id",)) -> DataFrame:
    return topic_records(read_table(spark, folder, TOPIC_LOG), columns, DELAY_THRESHOLD_MS, fields)


def flag_delayed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with its parse status, event time, delay and delayed flag."""
    cols = ["parse_ok", "event_ms", "event_from_payload", "delay_ms", "delayed", "device_id"]
    return _records(spark, folder, cols).select(*RECORD_KEY, *cols)


def delayed_reading_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every delayed record with its delay and raw payload."""
    df = _records(spark, folder, ["delayed", "device_id", "delay_ms", "payload"])
    return df.where("delayed").select(*RECORD_KEY, "device_id", "delay_ms", F.col("payload").alias("raw_payload"))


def quarantine_unparseable_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The dead-letter table: records whose payload is not one JSON object, raw text kept."""
    df = _records(spark, folder, ["parse_ok", "broker_ts", "payload"])
    dead = df.where(~F.col("parse_ok")).select(*RECORD_KEY, "broker_ts", F.col("payload").alias("raw_payload"))
    return stored(dead, "dead-letters")


def delay_rate_by_topic_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and arrival hour: records, delayed, without usable time, unparsed."""
    df = _records(spark, folder, ["broker_ts", "delayed", "event_from_payload", "parse_ok"])
    out = df.groupBy("topic", hour_start(F.col("broker_ts")).alias("hour_start")).agg(
        F.count("*").alias("records"),
        F.count_if("delayed").alias("delayed"),
        F.count_if(~F.col("event_from_payload")).alias("no_time"),
        F.count_if(~F.col("parse_ok")).alias("unparsed"),
    )
    return out.withColumn("delayed_share", F.col("delayed") / F.col("records"))


def device_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: arrivals, delayed arrivals and how late the timed ones were."""
    df = _records(spark, folder, ["device_id", "delayed", "event_from_payload", "delay_ms", "broker_ts"])
    timed_delay = F.when(F.col("event_from_payload"), F.col("delay_ms"))
    return (
        df.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if("delayed").alias("delayed"),
            F.count_if("event_from_payload").alias("timed"),
            F.max(timed_delay).alias("max_delay_ms"),
            F.avg(timed_delay).alias("mean_delay_ms"),
            F.min("broker_ts").alias("first_arrival"),
            F.max("broker_ts").alias("last_arrival"),
        )
    )


def delay_quantiles_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th and 99th percentile of arrival delay per topic, from a mergeable sketch."""
    df = _records(spark, folder, ["event_from_payload", "delay_ms"]).where("event_from_payload")
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = df.groupBy("topic").agg(F.count("*").alias("timed"), q.alias("q"))
    return out.select(
        "topic",
        "timed",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p95_ms"),
        F.col("q")[2].alias("p99_ms"),
    )


def device_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's median arrival delay, to spot drifting clocks."""
    df = _records(spark, folder, ["event_from_payload", "delay_ms", "device_id"])
    df = df.where(F.col("event_from_payload") & F.col("device_id").isNotNull())
    return df.groupBy("device_id").agg(
        F.count("*").alias("timed"),
        F.percentile_approx("delay_ms", 0.5, QUANTILE_ACCURACY).alias("median_ms"),
    )


def top_delayed_devices_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each arrival day, the ``k`` devices with the most delayed readings."""
    df = _records(spark, folder, ["device_id", "delayed", "broker_ts"]).where(F.col("device_id").isNotNull())
    per_day = df.groupBy(F.to_date("broker_ts").alias("day_utc"), "device_id").agg(
        F.count_if("delayed").alias("delayed"), F.count("*").alias("records")
    )
    rank = Window.partitionBy("day_utc").orderBy(F.desc("delayed"), F.asc("device_id"))
    ranked = per_day.where(F.col("delayed") > 0).withColumn("place", F.row_number().over(rank))
    return ranked.where(F.col("place") <= k).select("day_utc", "place", "device_id", "delayed", "records")


def late_arrival_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, records in bands of arrival delay, from clocks running ahead to days late."""
    df = _records(spark, folder, ["event_from_payload", "delay_ms"])
    d = F.col("delay_ms")
    band = (
        F.when(~F.col("event_from_payload"), "no_time")
        .when(d.isNull(), "over_1d")
        .when(d < 0, "ahead")
        .when(d <= 10_000, "to_10s")
        .when(d <= 60_000, "to_1m")
        .when(d <= 600_000, "to_10m")
        .when(d <= 3_600_000, "to_1h")
        .when(d <= 86_400_000, "to_1d")
        .otherwise("over_1d")
    )
    return df.groupBy("topic", band.alias("band")).agg(F.count("*").alias("records"))


def future_timestamp_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose device clock runs ahead of the broker, and by how much."""
    df = _records(spark, folder, ["event_from_payload", "event_ms", "now_ms", "device_id"])
    df = df.where(F.col("event_from_payload") & (F.col("event_ms") > F.col("now_ms")))
    return df.select(*RECORD_KEY, "device_id", (F.col("event_ms") - F.col("now_ms")).alias("ahead_ms"))


def timestamp_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, records by the form their ``timestamp`` takes, and whether it is usable."""
    raw = parse_records(read_table(spark, folder, TOPIC_LOG).select(*RECORD_KEY, "payload"))
    ts = J.field(F.col("doc"), "timestamp")
    form = (
        F.when(~F.col("parse_ok"), "no_object")
        .when(ts.isNull(), "missing")
        .otherwise(J.timestamp_form(ts))
    )
    usable = F.col("parse_ok") & J.as_epoch_ms(ts).isNotNull()
    df = raw.select(*RECORD_KEY, form.alias("form"), F.coalesce(usable, F.lit(False)).alias("usable"))
    df = df.dropDuplicates(RECORD_KEY)
    return df.groupBy("topic", "form").agg(F.count("*").alias("records"), F.bool_or("usable").alias("usable"))


def new_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: devices seen for the first time, and devices active that day."""
    df = _records(spark, folder, ["device_id", "broker_ts"]).where(F.col("device_id").isNotNull())
    active = df.groupBy(F.to_date("broker_ts").alias("day_utc"), "device_id").agg(F.lit(1).alias("_one"))
    first = active.groupBy("device_id").agg(F.min("day_utc").alias("first_day"))
    joined = active.join(first, "device_id")
    return joined.groupBy("day_utc").agg(
        F.count_if(F.col("day_utc") == F.col("first_day")).alias("new_devices"),
        F.count("*").alias("active_devices"),
    )


def delay_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's runs of consecutive delayed records, in arrival order, with start, recovery and worst delay.

    Records with the same number of undelayed records before them are a run and
    the record that ends it, so one grouping yields both.
    """
    df = _records(spark, folder, ["device_id", "broker_ts", "delayed", "delay_ms"]).where(F.col("device_id").isNotNull())
    df = df.withColumn("us", F.unix_micros("broker_ts")).withColumn("ends", (~F.col("delayed")).cast("bigint"))
    runs = running_sum(df, ["device_id"], ["us", *RECORD_KEY], "ends", "run", DAY_MS * 1000, inclusive=False)
    late = F.col("delayed")
    runs = runs.groupBy("device_id", "run").agg(
        F.min(F.when(late, F.col("broker_ts"))).alias("started_at"),
        F.max(F.when(late, F.col("broker_ts"))).alias("last_delayed_at"),
        F.max(F.when(~late, F.col("broker_ts"))).alias("recovered_at"),
        F.count_if(late).alias("readings"),
        F.max(F.when(late, F.col("delay_ms"))).alias("max_delay_ms"),
    )
    runs = runs.where("readings > 0").withColumn("one", F.lit(1).cast("bigint"))
    return running_sum(runs, ["device_id"], "run", "one", "incident", INCIDENT_BLOCK).select(
        "device_id", "incident", "started_at", "last_delayed_at", "recovered_at", "readings", "max_delay_ms"
    )
