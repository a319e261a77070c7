"""Alarms: readings judged by the rules that held when they were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions import json as J
from sensorflow.functions.time import MAX_TIMESTAMP_MS
from sensorflow.operators import cdc
from sensorflow.operators.records import DELAY_THRESHOLD_MS, RECORD_KEY, topic_records
from sensorflow.session import stored
from sensorflow.sources.tables import CHANGE_LOG, TOPIC_LOG, read_table

RULES_TABLE = "alarm_rules"
DAY_US = 86_400_000_000


def rule_events(change_log: DataFrame) -> DataFrame:
    """What each change of the alarm rules does: ``position``, ``at``, ``kind``, ``rule_id``, ``gateway_id``, ``threshold``.

    A ``set`` without a rule id, and a ``delete`` without one, change nothing.
    """
    changes = cdc.valid_changes(change_log, RULES_TABLE)
    kind = (
        F.when(F.col("op").isin("c", "u", "r") & F.col("after").isNotNull(), "set").when(F.col("op") == "d", "delete").when(F.col("op") == "t", "truncate")
    )
    image = F.when(F.col("kind") == "set", F.col("after")).when(F.col("kind") == "delete", F.col("before"))
    events = changes.withColumn("kind", kind).withColumn("image", image).select(
        F.col("change_seq").alias("position"),
        F.col("captured_at").alias("at"),
        "kind",
        J.as_json_integer(J.field(F.col("image"), "rule_id")).alias("rule_id"),
        J.as_json_integer(J.field(F.col("image"), "gateway_id")).alias("gateway_id"),
        J.as_double(J.field(F.col("image"), "threshold")).alias("threshold"),
    )
    return events.where((F.col("kind") == "truncate") | (F.col("kind").isNotNull() & F.col("rule_id").isNotNull()))


def alarm_rule_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Readings warmer than a rule of their gateway allowed at their event time, one row per reading and rule version.

    Rule versions are laid out over the days they hold and meet readings by gateway
    and day, so a gateway's readings are not compared with all of its past rules.
    After the last change nothing changes any more: later readings meet the rules there.
    """
    events = stored(rule_events(read_table(spark, folder, CHANGE_LOG)), "alarm-rules")
    first, last = events.agg(*[F.floor(F.unix_micros(pick("at")) / DAY_US) for pick in (F.min, F.max)]).first()
    rules = cdc.versions(events.where("kind <> 'truncate'"), events, "rule_id").where("gateway_id is not null and threshold is not null")
    rules = rules.withColumn("from_us", F.unix_micros("at")).withColumn("to_us", F.unix_micros("valid_to"))
    rules = rules.where("to_us is null or to_us > from_us")
    until = F.coalesce(F.floor((F.col("to_us") - 1) / DAY_US), F.lit(last).cast("bigint"))
    rules = rules.select(
        F.col("position").alias("change_seq"), "rule_id", "gateway_id", "threshold", "from_us", "to_us",
        F.explode(F.sequence(F.floor(F.col("from_us") / DAY_US), until)).alias("day"),
    )

    columns = ["device_id", "event_ms", "temperature", "gateway_id"]
    readings = topic_records(read_table(spark, folder, TOPIC_LOG), columns, DELAY_THRESHOLD_MS, ("device_id", "temperature", "gateway_id"))
    readings = readings.where("temperature is not null and gateway_id is not null")
    # Device clocks may lie beyond all timestamps; no rule does.
    at = F.least(F.greatest("event_ms", F.lit(-MAX_TIMESTAMP_MS)), F.lit(MAX_TIMESTAMP_MS)) * 1000
    readings = readings.withColumn("us", at).withColumn("day", F.least(F.floor(F.col("us") / DAY_US), F.lit(last).cast("bigint")))
    readings = readings.where(F.col("day") >= F.lit(first).cast("bigint"))
    holds = (F.col("us") >= F.col("from_us")) & (F.col("to_us").isNull() | (F.col("us") < F.col("to_us")))
    found = readings.join(rules, ["gateway_id", "day"]).where(holds & (F.col("temperature") > F.col("threshold")))
    return found.select(*RECORD_KEY, "change_seq", "rule_id", "gateway_id", "device_id", "event_ms", "temperature", "threshold")
