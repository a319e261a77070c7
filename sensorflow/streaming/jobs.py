"""Continuously running jobs over the topic log and the change feed.

Each job is a Structured Streaming query with a checkpoint, so a restart picks
up from its last committed micro-batch.  Jobs that keep a result merge every
micro-batch into what the one before stored and write a new version of the
table, so readers always find a whole one and a replayed batch writes the same
version again.  No job uses a watermark to drop late records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.time import ms_to_timestamp
from sensorflow.operators import cdc
from sensorflow.operators.collect import expand_message
from sensorflow.operators.records import RECORD_KEY, flagged_records
from sensorflow.sinks.once import unwritten
from sensorflow.sinks.versions import latest_version, version_path


def _start_totals(
    records: DataFrame, measured: Callable[[DataFrame], DataFrame], keys: list[str], totals: dict[str, Column],
    table_dir: str, checkpoint: str, once: bool,
) -> StreamingQuery:
    """Keep ``totals`` per ``keys`` over all records of a stream, each counted once.

    ``measured`` turns records into rows with the keys and the totals' columns; totals
    of totals must be totals again, so that a micro-batch only reads its own records.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unwritten(batch, batch_id, RECORD_KEY, f"{checkpoint.rstrip('/')}/counted-records")
        rows = measured(fresh).groupBy(*keys).agg(*[total.alias(name) for name, total in totals.items()])
        before = latest_version(batch.sparkSession, table_dir, batch_id)
        if before is not None:
            rows = rows.unionByName(before).groupBy(*keys).agg(*[total.alias(name) for name, total in totals.items()])
        rows.write.mode("overwrite").parquet(version_path(table_dir, batch_id))

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_delayed_counts_per_minute(records: DataFrame, table_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per topic and event-time minute: records and delayed records."""

    def measured(batch: DataFrame) -> DataFrame:
        minute = F.date_trunc("minute", ms_to_timestamp(F.col("event_ms")))
        rows = flagged_records(batch, fields=())
        return rows.select("topic", minute.alias("window_start"), F.lit(1).alias("records"), F.col("delayed").cast("int").alias("delayed"))

    totals = {"records": F.sum("records"), "delayed": F.sum("delayed")}
    return _start_totals(records, measured, ["topic", "window_start"], totals, table_dir, checkpoint, once)


def start_device_last_seen(records: DataFrame, table_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running per-device state: records, delayed ones, last arrival and last event time."""

    def measured(batch: DataFrame) -> DataFrame:
        own_time = F.when(F.col("event_from_payload"), F.col("event_ms"))
        rows = flagged_records(batch, fields=("device_id",)).where(F.col("device_id").isNotNull())
        return rows.select(
            "device_id", F.lit(1).alias("records"), F.col("delayed").cast("int").alias("delayed"),
            F.col("broker_ts").alias("last_arrival"), own_time.alias("last_event_ms"),
        )

    totals = {
        "records": F.sum("records"), "delayed": F.sum("delayed"),
        "last_arrival": F.max("last_arrival"), "last_event_ms": F.max("last_event_ms"),
    }
    return _start_totals(records, measured, ["device_id"], totals, table_dir, checkpoint, once)


def start_gateway_state(
    spark: SparkSession, snapshot: DataFrame, changes: DataFrame, state_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep the gateway table current from the change stream, starting from its snapshot."""
    return follow_gateway_changes(cdc.last_events(snapshot, None), changes, state_dir, checkpoint, once)


def follow_gateway_changes(
    start: DataFrame, changes: DataFrame, state_dir: str, checkpoint: str, once: bool = True,
    wanted: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> StreamingQuery:
    """Merge each micro-batch of changes by gateway_id into the stored state, which begins with ``start``.

    The stored state holds each gateway's last event (a version or a delete)
    and the position of the last truncate, in folder ``v<batch>``.  Merging
    keeps the later event per gateway, so a replayed change never overrides a
    newer one and applying the same batch twice leaves the table unchanged.
    ``wanted`` picks the last events of a micro-batch that count.
    """
    start.write.mode("overwrite").parquet(version_path(state_dir, -1))

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = latest_version(batch.sparkSession, state_dir, batch_id)
        merged = cdc.merge_events(previous, wanted(cdc.last_events(None, batch)))
        merged.write.mode("overwrite").parquet(version_path(state_dir, batch_id))

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_gateway_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current gateway table from the latest stored state."""
    return cdc.state_table(latest_version(spark, state_dir))


def first_deliveries(records: DataFrame, remembered: DataFrame | None, span_ms: int) -> DataFrame:
    """``records`` without those whose topic received the same payload up to ``span_ms`` before.

    Time is the broker's, so a wrong device clock moves nothing.  Null payloads
    are no re-sends.  Each row is looked up in its own and the previous span
    only, which keeps the groups of a payload that is sent all the time small.
    """
    width = span_ms * 1000
    place = F.struct(F.unix_micros("broker_ts").alias("us"), "topic_partition", "record_offset")
    rows = records.withColumn("place", place).withColumn("is_target", F.lit(True))
    known = rows.select("topic", "payload", "place")
    if remembered is not None:
        known = known.unionByName(remembered.select("topic", "payload", "place"))
    span = F.floor(F.col("place.us") / width)
    sent = F.col("payload").isNotNull()
    context = known.where(sent).withColumn("span", F.explode(F.array(span, span + 1)))
    both = rows.where(sent).withColumn("span", span).unionByName(context, allowMissingColumns=True)
    frame = Window.partitionBy("topic", "payload", "span").orderBy(F.col("place.us")).rangeBetween(-width, 0)
    both = both.withColumn("first", F.min("place").over(frame))
    kept = both.where(F.col("is_target") & (F.col("first") == F.col("place")))
    return kept.select(*records.columns).unionByName(records.where(~sent))


def start_dedupe_resent(
    records: DataFrame, table_dir: str, checkpoint: str, once: bool = True, span_ms: int = 600_000
) -> StreamingQuery:
    """Store the stream's records without payloads re-sent to their topic within ``span_ms``.

    Payloads are remembered for that long after the latest arrival, so the
    stored memory is bounded by the span.  Records are never dropped for being late.
    """
    memory = f"{checkpoint.rstrip('/')}/remembered"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = unwritten(batch, batch_id, RECORD_KEY, f"{checkpoint.rstrip('/')}/written-records")
        remembered = spark.read.parquet(f"{memory}/batch={batch_id - 1}") if batch_id else None
        out = flagged_records(first_deliveries(batch, remembered, span_ms), fields=("device_id",))
        out = out.select(*RECORD_KEY, "device_id", "event_ms", "delayed", F.lit(batch_id).alias("batch"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table_dir)
        place = F.struct(F.unix_micros("broker_ts").alias("us"), "topic_partition", "record_offset")
        known = batch.where(F.col("payload").isNotNull()).select("topic", "payload", place.alias("place"))
        known = known if remembered is None else known.unionByName(remembered)
        latest = known.agg(F.max("place.us")).first()[0] or 0
        known.where(F.col("place.us") >= latest - span_ms * 1000).write.mode("overwrite").parquet(f"{memory}/batch={batch_id}")

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_collector(posts: DataFrame, topics_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write every post of a stream, expanded, to the output of its own topic: a folder of ``topics_dir``.

    The file sink commits whole micro-batches, so a restart on the same
    checkpoint neither loses nor doubles a post.
    """
    out = expand_message(posts.select("post_id", "body")).select("post_id", "record_json", "topic")
    writer = out.writeStream.format("parquet").option("path", topics_dir).option("checkpointLocation", checkpoint)
    writer = writer.partitionBy("topic")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="2 seconds")
    return writer.start()


def read_topics(spark: SparkSession, topics_dir: str) -> DataFrame:
    """What the collector wrote to every topic."""
    return spark.read.schema("post_id bigint, record_json string, topic string").parquet(topics_dir)


def _publish(messages: DataFrame, batch_id: int, out_dir: str) -> None:
    out = messages.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
    out.option("partitionOverwriteMode", "dynamic").partitionBy("destination", "batch").parquet(out_dir)


def publish_snapshot(snapshot: DataFrame, change_log: DataFrame, out_dir: str, position_dir: str) -> None:
    """Publish the table's rows as READ events, once, before the first start of the change publisher.

    The latest change position is stored in ``position_dir`` before the snapshot
    is read: changes up to it may be in the snapshot already.
    """
    change_log.agg(F.max("change_seq").alias("change_seq")).write.mode("overwrite").parquet(position_dir)
    _publish(_event_messages(cdc.snapshot_events(snapshot)), -1, out_dir)


def _event_messages(events: DataFrame) -> DataFrame:
    return events.select(
        F.lit(cdc.CHANGE_EVENTS_TOPIC).alias("destination"), "change_seq", "gateway_id", F.col("event_json").alias("message")
    )


def start_change_publisher(changes: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Publish each captured change of a stream once: events to ``cdc_events``, the rest to ``dead_letters``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = unwritten(batch, batch_id, ["change_seq"], f"{checkpoint.rstrip('/')}/published-changes")
        dead = cdc.dead_letters(batch).select(
            F.lit("dead_letters").alias("destination"),
            "change_seq",
            F.lit(None).cast("bigint").alias("gateway_id"),
            F.col("raw_envelope").alias("message"),
        )
        _publish(_event_messages(cdc.captured_events(batch)).unionByName(dead), batch_id, out_dir)

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every published message with its destination."""
    rows = spark.read.parquet(out_dir)
    return rows.select("destination", "change_seq", "gateway_id", "message")
