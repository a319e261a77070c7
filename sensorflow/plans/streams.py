"""Streaming jobs run to completion over the tables, with their stored results read back.

Each job reads its input as a file stream, runs with ``availableNow`` and a
checkpoint under a fresh run folder, and returns the table it keeps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import cdc
from sensorflow.session import new_run_dir, stored
from sensorflow.sinks.versions import latest_version
from sensorflow.sources.tables import CHANGE_LOG, GATEWAY_SNAPSHOT, TOPIC_LOG, read_table, read_table_stream
from sensorflow.streaming import jobs, table_copy


def stream_delayed_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records and delayed records per topic and event minute, kept up to date from the topic stream."""
    root = new_run_dir(spark, "delayed-per-minute")
    q = jobs.start_delayed_counts_per_minute(read_table_stream(spark, folder, TOPIC_LOG), f"{root}/table", f"{root}/_checkpoint")
    q.awaitTermination()
    return latest_version(spark, f"{root}/table")


def stream_device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device records, delayed records, last arrival and last event time, kept from the topic stream."""
    root = new_run_dir(spark, "device-last-seen")
    q = jobs.start_device_last_seen(read_table_stream(spark, folder, TOPIC_LOG), f"{root}/table", f"{root}/_checkpoint")
    q.awaitTermination()
    return latest_version(spark, f"{root}/table")


def stream_gateway_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The gateway table kept current from the change stream, merged per micro-batch by gateway_id."""
    root = new_run_dir(spark, "gateway-state")
    q = jobs.start_gateway_state(
        spark, read_table(spark, folder, GATEWAY_SNAPSHOT), read_table_stream(spark, folder, CHANGE_LOG),
        f"{root}/state", f"{root}/_checkpoint",
    )
    q.awaitTermination()
    return jobs.read_gateway_state(spark, f"{root}/state")


def stream_dedupe_within_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The topic stream with re-sent payloads dropped while remembered, ten minutes."""
    root = new_run_dir(spark, "dedupe-resent")
    q = jobs.start_dedupe_resent(read_table_stream(spark, folder, TOPIC_LOG), f"{root}/table", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/table")


def copy_gateways_while_changing(
    spark: SparkSession, folder: str, parts: int = 14, first_read: dt.datetime = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Copy the gateway table in parts, one a day, while it changes, then follow its changes to the end.

    What a part holds at the time it is read is rebuilt from the snapshot and the changes by then.
    """
    root = new_run_dir(spark, "gateway-copy")
    snapshot, changes = read_table(spark, folder, GATEWAY_SNAPSHOT), read_table(spark, folder, CHANGE_LOG)
    events = stored(cdc.row_events(changes).withColumn("part", table_copy.part_of("gateway_id", parts)), "gateway-events")
    positions = table_copy.positions_at(changes, [first_read + dt.timedelta(days=part) for part in range(parts)])

    def read_part(part: int) -> DataFrame:
        rows = snapshot.where(table_copy.part_of("gateway_id", parts) == part)
        own = events.where((F.col("part") == part) | F.col("part").isNull()).drop("part")
        return table_copy.table_at(spark, rows, own, positions[part])

    copied = table_copy.copy_parts(read_part, positions)
    feed = read_table_stream(spark, folder, CHANGE_LOG)
    table_copy.start_following(copied, positions, feed, f"{root}/state", f"{root}/_checkpoint").awaitTermination()
    return jobs.read_gateway_state(spark, f"{root}/state")
