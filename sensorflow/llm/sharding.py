"""Cut a table into contiguous shards of nearly equal bytes.

All rows are put in one order, cut into ranges that no task needs to see whole.
Each range gives its total size; prefix sums of these few totals turn a row's place
within its range into its place in the whole table.  Shards end where equal shares
of all bytes end, so each is one stretch of the order and its size is off by no more
than its two outermost rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import read_documents, staged, whole_text

SHARDS = 24
# Bytes that a row costs besides its text.
ROW_BYTES = 8


def shard_by_size(rows: DataFrame, *order: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 within it) to rows with a positive ``size``.

    Rows stand in the order of the columns ``order``, nulls first.  Equal ones, such as repeated rows,
    follow their place in the input, and may lie in two shards.  A row larger than a
    share fills a shard, and the numbers of shards it covers besides stay unused.
    Any further columns are kept, but for ``shard`` and ``slot``, which are replaced.
    """
    ordered = [*order, "_tie"]
    ranges = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*ordered)
    ranges = staged(ranges.withColumn("_range", F.spark_partition_id()), "shard-ranges")

    # One row per range: what lies before it.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(F.sum("size").alias("_bytes"))
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select(
        F.col("_range").alias("_of"), F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_before"), F.sum("_bytes").over(everything).alias("_all")
    )

    inside = Window.partitionBy("_range").orderBy(*ordered)
    end = F.col("_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    # A row belongs to the share in which its middle lies.
    share = F.floor((end - F.col("size") / 2) / F.col("_all") * shards).cast("int")
    placed = ranges.join(F.broadcast(totals), F.col("_range") == F.col("_of")).withColumn("shard", F.least(share, F.lit(shards - 1)))

    # A shard's rows in earlier ranges come first.
    parts = placed.groupBy("_range", "shard").agg(F.count("*").alias("_rows"))
    same_shard = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("_range").alias("_of_range"), F.col("shard").alias("_of_shard"), F.coalesce(F.sum("_rows").over(same_shard), F.lit(0)).alias("_first"))
    slots = placed.withColumn("_turn", F.row_number().over(Window.partitionBy("_range", "shard").orderBy(*ordered)) - 1)
    slots = slots.join(F.broadcast(parts), (F.col("_range") == F.col("_of_range")) & (F.col("shard") == F.col("_of_shard")))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    return slots.select(*kept, "shard", (F.col("_first") + F.col("_turn")).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, in the order of ids, by the bytes of its text."""
    text = whole_text("text")
    size = F.octet_length(text).cast("long") + ROW_BYTES
    docs = read_documents(spark, folder).select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    shards = shard_by_size(docs, "doc_id")
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
