"""Collector jobs over the posted bodies.

``landing_posts`` holds every body posted to the collector, with the source
(listener) it came in on.  Posts are expanded and routed as the collector
does (see ``sensorflow.operators.collect``); the jobs here report routing,
parse failures, retries, unregistered sources and delay on receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions import json as J
from sensorflow.functions.time import epoch_ms, hour_start
from sensorflow.operators.collect import expand_message, latest_registrations, record_field
from sensorflow.operators.records import DELAY_THRESHOLD_MS
from sensorflow.sources.tables import LANDING_POSTS, SOURCE_REGISTRY, read_table

RETRY_WINDOW_MS = 60_000

# Reference SQL of unregistered_source_posts, for checking it on a SQL engine.
UNREGISTERED_SOURCE_POSTS_SQL = """
SELECT source_name, count(*) AS posts, min(received_at) AS first_received, max(received_at) AS last_received
FROM landing_posts
WHERE source_name NOT IN (SELECT source_name FROM source_registry)
GROUP BY source_name
"""

# Reference SQL of collector_volume_by_source_hour (UTC session time zone).
COLLECTOR_VOLUME_BY_SOURCE_HOUR_SQL = """
SELECT source_name, date_trunc('hour', received_at) AS hour_start,
       count(*) AS posts,
       count(*) - count(body) AS null_bodies,
       coalesce(sum(strlen(body)), 0) AS body_bytes,
       count(DISTINCT body) AS distinct_bodies
FROM landing_posts
GROUP BY 1, 2
"""

# Reference SQL of retried_posts: every earlier copy within the window, then the earliest.
RETRIED_POSTS_SQL = """
WITH p AS (SELECT post_id, source_name, body, epoch_us(received_at) AS us
           FROM landing_posts WHERE body IS NOT NULL),
     c AS (SELECT a.post_id, a.us, b.post_id AS cand, b.us AS cus
           FROM p a JOIN p b
             ON a.source_name = b.source_name AND a.body = b.body AND a.post_id <> b.post_id
            AND (b.us < a.us OR (b.us = a.us AND b.post_id < a.post_id))
            AND a.us - b.us <= 60000000)
SELECT post_id, arg_min(cand, CAST(cus AS HUGEINT) * 1000000000 + cand) AS first_post_id, (us - min(cus)) // 1000 AS gap_ms
FROM c
GROUP BY post_id, us
"""


def expanded_posts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Every post expanded and routed, one row per post."""
    posts = read_table(spark, folder, LANDING_POSTS)
    if columns:
        posts = posts.select(*columns)
    return expand_message(posts, "body")


def collect_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's destination topic and expanded record."""
    return expanded_posts(spark, folder, ["post_id", "body"]).select("post_id", "topic", "record_json")


def topic_routing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per destination topic, with how many were tagged as parse failures and how many expanded."""
    df = expanded_posts(spark, folder, ["post_id", "body"])
    return df.groupBy("topic").agg(
        F.count("*").alias("posts"), F.count_if("tagged").alias("tagged"), F.count_if("expanded").alias("expanded")
    )


def collector_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose ``message`` could not be expanded, with the value that failed, as JSON."""
    df = expanded_posts(spark, folder, ["post_id", "source_name", "body"])
    failed = df.where(F.col("is_object") & F.col("message").isNotNull() & ~F.col("expanded"))
    return failed.select("post_id", "source_name", "topic", F.to_json(F.col("message")).alias("message_json"))


def _flag_on_receipt(df: DataFrame, threshold_ms: int = DELAY_THRESHOLD_MS) -> DataFrame:
    """Event time from the expanded record, clocked against ``received_at``."""
    now_ms = epoch_ms(F.col("received_at"))
    payload_ms = J.as_epoch_ms(record_field("timestamp"))
    return (
        df.withColumn("now_ms", now_ms)
        .withColumn("event_from_payload", payload_ms.isNotNull())
        .withColumn("event_ms", F.coalesce(payload_ms, F.col("now_ms")))
        .withColumn("delay_ms", F.try_subtract(F.col("now_ms"), F.col("event_ms")))
        .withColumn("delayed", F.col("event_ms") < F.col("now_ms") - F.lit(threshold_ms))
        .withColumn("device_id", J.as_string(record_field("deviceId")))
    )


def collect_and_flag_posts(spark: SparkSession, folder: str) -> DataFrame:
    """From raw body to routed, delay-flagged record, timed against receipt."""
    df = _flag_on_receipt(expanded_posts(spark, folder, ["post_id", "received_at", "body"]))
    return df.select("post_id", "topic", "device_id", "event_ms", "event_from_payload", "delay_ms", "delayed")


def delayed_share_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and receipt day: posts, delayed posts, posts without usable time."""
    df = _flag_on_receipt(expanded_posts(spark, folder, ["source_name", "received_at", "body"]))
    out = df.groupBy("source_name", F.to_date("received_at").alias("day_utc")).agg(
        F.count("*").alias("posts"),
        F.count_if("delayed").alias("delayed"),
        F.count_if(~F.col("event_from_payload")).alias("no_time"),
    )
    return out.withColumn("delayed_share", F.col("delayed") / F.col("posts"))


def register_and_merge_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of registered sources merged into one flow, tagged with source and registered topic."""
    regs = latest_registrations(read_table(spark, folder, SOURCE_REGISTRY))
    posts = expanded_posts(spark, folder, ["post_id", "source_name", "body"]).drop("topic")
    df = posts.join(regs, "source_name")
    tagged = J.set_fields(
        F.coalesce(F.col("record"), F.create_map().cast("map<string,variant>")),
        {"topic": F.col("registered_topic"), "source": F.col("source_name")},
    )
    return df.select(
        "post_id",
        "source_name",
        "registration_id",
        F.col("registered_topic").alias("topic"),
        J.object_json(tagged).alias("record_json"),
    )


def source_topic_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Posts routed to a topic other than the one registered for their source."""
    regs = latest_registrations(read_table(spark, folder, SOURCE_REGISTRY))
    posts = expanded_posts(spark, folder, ["post_id", "source_name", "body"])
    df = posts.join(regs, "source_name").where(F.col("topic") != F.col("registered_topic"))
    return df.select("post_id", "source_name", F.col("topic").alias("routed_topic"), "registered_topic")


def unregistered_source_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic from source names without a registration: volume and time range."""
    posts = read_table(spark, folder, LANDING_POSTS)
    per_source = posts.groupBy("source_name").agg(
        F.count("*").alias("posts"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    names = read_table(spark, folder, SOURCE_REGISTRY).select("source_name")
    return per_source.join(names, "source_name", "left_anti")


def collector_volume_by_source_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, null bodies, body bytes and distinct bodies per source and receipt hour."""
    posts = read_table(spark, folder, LANDING_POSTS)
    keyed = posts.select("source_name", hour_start(F.col("received_at")).alias("hour_start"), "body")
    per_body = keyed.groupBy("source_name", "hour_start", "body").agg(F.count("*").alias("n"))
    return per_body.groupBy("source_name", "hour_start").agg(
        F.sum("n").alias("posts"),
        F.sum(F.when(F.col("body").isNull(), F.col("n")).otherwise(0)).alias("null_bodies"),
        F.sum(F.octet_length("body") * F.col("n")).alias("body_bytes"),
        F.count("body").alias("distinct_bodies"),
    ).select(
        "source_name",
        "hour_start",
        "posts",
        "null_bodies",
        F.coalesce(F.col("body_bytes"), F.lit(0)).cast("bigint").alias("body_bytes"),
        "distinct_bodies",
    )


def retried_posts(spark: SparkSession, folder: str, window_ms: int = RETRY_WINDOW_MS) -> DataFrame:
    """Posts repeating an earlier post's body from the same source within ``window_ms``.

    The search is split by time: each post is placed in its own bucket of
    ``window_ms`` and copied into the next one as context, so a window never
    has to hold more than two buckets of one body, however often it repeats.
    """
    width_us = window_ms * 1000
    posts = read_table(spark, folder, LANDING_POSTS).where(F.col("body").isNotNull())
    posts = posts.select("post_id", "source_name", "body", F.unix_micros("received_at").alias("us"))
    posts = posts.withColumn("bucket", F.floor(F.col("us") / width_us))
    targets = posts.withColumn("is_target", F.lit(True))
    context = posts.withColumn("bucket", F.col("bucket") + 1).withColumn("is_target", F.lit(False))
    both = targets.unionByName(context)
    frame = Window.partitionBy("source_name", "body", "bucket").orderBy("us").rangeBetween(-width_us, 0)
    both = both.withColumn("first", F.min(F.struct("us", "post_id")).over(frame))
    hits = both.where(F.col("is_target") & (F.col("first.post_id") != F.col("post_id")))
    gap_us = F.col("us") - F.col("first.us")
    return hits.select(
        "post_id",
        F.col("first.post_id").alias("first_post_id"),
        ((gap_us - gap_us % 1000) / 1000).cast("bigint").alias("gap_ms"),
    )
