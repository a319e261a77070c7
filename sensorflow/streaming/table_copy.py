"""Copy a table that goes on changing: part by part, each from a noted change position on.

A large table can't be read at one moment.  So it is cut into parts by key.  For every
part the position of the change feed is noted first, then the part is read.  Whatever
changed up to that position is in the rows read, and the feed is followed for what came
after.  Noting positions before reading loses nothing, and dropping changes at or before
a part's position applies nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.operators import cdc
from sensorflow.session import stored
from sensorflow.streaming.jobs import follow_gateway_changes


def positions_at(change_log: DataFrame, instants: Sequence[dt.datetime]) -> list[int]:
    """For each instant, the greatest position captured by then, or the snapshot's if there is none."""
    latest = [F.max(F.when(F.col("captured_at") <= F.lit(at), F.col("change_seq"))).alias(f"p{i}") for i, at in enumerate(instants)]
    return [cdc.SNAPSHOT_POSITION if p is None else p for p in change_log.agg(*latest).first()]


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.col(key), F.lit(parts))


def copy_parts(read_part: Callable[[int], DataFrame], positions: Sequence[int]) -> DataFrame:
    """Read every part; its rows count as set at the part's position, by no change that is followed."""
    copies = []
    for part, position in enumerate(positions):
        rows = read_part(part).select(*cdc.IMAGE_COLUMNS)
        rows = rows.withColumn("position", F.lit(position).cast("bigint")).withColumn("kind", F.lit("set"))
        copies.append(stored(rows.withColumn("change_seq", F.lit(None).cast("bigint")), f"copied-part-{part}"))
    return reduce(DataFrame.unionByName, copies)


def start_following(copied: DataFrame, positions: Sequence[int], changes: DataFrame, state_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Apply to the copy every change of the feed beyond the position of its row's part.

    A truncate removes the rows read or set before it, so it needs no part.
    """
    noted = F.element_at(F.array(*[F.lit(p).cast("bigint") for p in positions]), (part_of("gateway_id", len(positions)) + 1).cast("int"))
    beyond = F.col("gateway_id").isNull() | (F.col("position") > noted)
    return follow_gateway_changes(copied, changes, state_dir, checkpoint, once, lambda events: events.where(beyond))


def table_at(spark: SparkSession, snapshot: DataFrame, events: DataFrame, position: int) -> DataFrame:
    """The gateway table as it was at a position of its changes, from the snapshot and ``row_events``."""
    applied = events.where(F.col("position") <= position).withColumn("change_seq", F.col("position"))
    start = cdc.snapshot_rows(snapshot).withColumn("change_seq", F.lit(None).cast("bigint"))
    return cdc.state_table(cdc.merge_events(start, applied))
