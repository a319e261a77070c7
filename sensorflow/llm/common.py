"""Helpers the text operators share: staged tables, size-checked join sides, ordered ranks, word patterns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.session import new_run_dir, ship_package

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# A staged join side of at most this many bytes is sent to every executor; a larger one is shuffled.
BROADCAST_BYTES = 32 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_side(table: DataFrame, row_bytes: int) -> DataFrame:
    """A staged table as a join side: broadcast if its counted rows fit ``BROADCAST_BYTES``, shuffled otherwise."""
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table


def slices(batches: Iterator, rows: int = 500, size: int | None = None) -> Iterator:
    """Arrow batches in smaller ones, so that what is computed from one stays small: of ``size`` bytes at most, or one row."""

    def halves(part) -> Iterator:
        if size and part.num_rows > 1 and part.nbytes > size:
            middle = part.num_rows // 2
            yield from halves(part.slice(0, middle))
            yield from halves(part.slice(middle))
        else:
            yield part

    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield from halves(batch.slice(at, rows))


def whole_text(column: str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str) -> Column:
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def ranked(df: DataFrame, *order: Column, name: str) -> DataFrame:
    """Add ``rank``, the 0-based position of each row in the whole order, without one task seeing all rows.

    Rows are range-partitioned and staged; a row's rank is its position in its
    range plus the number of rows in earlier ranges.
    """
    parts = df.repartitionByRange(*order).withColumn("range_id", F.spark_partition_id())
    parts = staged(parts, name)
    sizes = parts.groupBy("range_id").count()
    before = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range_id", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("range_id").orderBy(*order)) - 1
    return parts.join(F.broadcast(starts), "range_id").withColumn("rank", F.col("start") + inside).drop("range_id", "start")


def merged_runs(spans: DataFrame, *keys: str) -> DataFrame:
    """Per key the ordered, disjoint ``runs`` (``start``, ``end``) that its overlapping or touching spans cover."""
    order = Window.partitionBy(*keys).orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = spans.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    rows = rows.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
