"""Completeness and content audits of an exported topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions import json as J
from sensorflow.operators.records import (
    DELAY_THRESHOLD_MS,
    RECORD_KEY,
    distinct_records,
    parse_records,
    topic_records,
)
from sensorflow.operators.sequences import previous_value, running_max
from sensorflow.sources.tables import TOPIC_LOG, read_table

# Offsets per block when walking a topic partition in offset order.
OFFSET_BLOCK = 1 << 16
# Allowed event-time disorder before a record counts as behind the watermark.
ALLOWED_DISORDER_MS = 5_000


# Reference SQL of topic_partition_summary, for checking it on a SQL engine.
TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, topic_partition,
       count(*) AS table_rows,
       count(DISTINCT record_offset) AS records,
       count(*) - count(DISTINCT record_offset) AS repeated_rows,
       min(record_offset) AS min_offset,
       max(record_offset) AS max_offset,
       min(broker_ts) AS first_arrival,
       max(broker_ts) AS last_arrival,
       count(DISTINCT CASE WHEN payload IS NULL THEN record_offset END) AS null_payloads,
       count(DISTINCT CASE WHEN msg_key IS NOT NULL THEN record_offset END) AS keyed
FROM topic_log
GROUP BY topic, topic_partition
"""

# Reference SQL of offset_gaps.
OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, topic_partition, record_offset FROM topic_log),
     p AS (SELECT topic, topic_partition, record_offset,
                  lag(record_offset) OVER (PARTITION BY topic, topic_partition ORDER BY record_offset) AS prev
           FROM o)
SELECT topic, topic_partition, prev + 1 AS gap_start, record_offset - 1 AS gap_end,
       record_offset - prev - 1 AS missing
FROM p
WHERE record_offset - prev > 1
"""


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: rows, records, offset and arrival ranges, repeats, null payloads, keyed records."""
    raw = read_table(spark, folder, TOPIC_LOG)
    # Copies share every column, so one row per record carries its flags.
    per_record = raw.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("rows"),
        F.min("broker_ts").alias("broker_ts"),
        F.bool_or(F.col("payload").isNull()).alias("null_payload"),
        F.bool_or(F.col("msg_key").isNotNull()).alias("keyed"),
    )
    out = per_record.groupBy("topic", "topic_partition").agg(
        F.sum("rows").alias("table_rows"),
        F.count("*").alias("records"),
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
        F.min("broker_ts").alias("first_arrival"),
        F.max("broker_ts").alias("last_arrival"),
        F.count_if("null_payload").alias("null_payloads"),
        F.count_if("keyed").alias("keyed"),
    )
    return out.select(
        "topic",
        "topic_partition",
        "table_rows",
        "records",
        (F.col("table_rows") - F.col("records")).alias("repeated_rows"),
        "min_offset",
        "max_offset",
        "first_arrival",
        "last_arrival",
        "null_payloads",
        "keyed",
    )


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    offsets = read_table(spark, folder, TOPIC_LOG).select(*RECORD_KEY).distinct()
    with_prev = previous_value(offsets, ["topic", "topic_partition"], "record_offset", "prev_offset", OFFSET_BLOCK)
    gaps = with_prev.where(F.col("record_offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "topic",
        "topic_partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("record_offset") - 1).alias("gap_end"),
        (F.col("record_offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def readings_behind_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Records more than five seconds behind the event-time high mark of their topic partition.

    The watermark of a record is the greatest event time among earlier offsets
    of its partition, minus the allowed disorder.  Nothing is dropped: the
    job reports the late records, the loads keep them.
    """
    df = topic_records(read_table(spark, folder, TOPIC_LOG), ["event_ms"], DELAY_THRESHOLD_MS, ())
    df = running_max(df, ["topic", "topic_partition"], "record_offset", "event_ms", "prior_max", OFFSET_BLOCK)
    df = df.withColumn("watermark_ms", F.try_subtract("prior_max", F.lit(ALLOWED_DISORDER_MS)))
    late = df.where(F.col("event_ms") < F.col("watermark_ms"))
    return late.select(
        *RECORD_KEY, "event_ms", "watermark_ms", F.try_subtract("watermark_ms", "event_ms").alias("behind_ms")
    )


def dedupe_redelivered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered payload per topic: its first delivery and how many copies arrived."""
    df = topic_records(read_table(spark, folder, TOPIC_LOG), ["broker_ts", "payload"], DELAY_THRESHOLD_MS, ())
    first = F.min(F.struct("broker_ts", "topic_partition", "record_offset"))
    # A NULL payload is its own group: key it by the record itself.
    group_key = F.when(F.col("payload").isNull(), F.struct(F.col("topic_partition"), F.col("record_offset")))
    grouped = df.groupBy("topic", "payload", group_key.alias("_null_key")).agg(
        first.alias("first"), F.count("*").alias("copies")
    )
    return grouped.select(
        "topic",
        F.col("first.topic_partition").alias("topic_partition"),
        F.col("first.record_offset").alias("record_offset"),
        "copies",
    )


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, which top-level fields occur with which JSON types, and in what share of records."""
    records = distinct_records(read_table(spark, folder, TOPIC_LOG).select(*RECORD_KEY, "payload"))
    parsed = parse_records(records).where("parse_ok")
    totals = parsed.groupBy("topic").agg(F.count("*").alias("_parsed"))
    fields = parsed.select("topic", F.explode(J.to_object_map(F.col("doc"))).alias("field", "value"))
    counts = fields.groupBy("topic", "field", J.json_kind(F.col("value")).alias("json_type")).agg(
        F.count("*").alias("records")
    )
    out = counts.join(totals, "topic")
    return out.select("topic", "field", "json_type", "records", (F.col("records") / F.col("_parsed")).alias("share"))
