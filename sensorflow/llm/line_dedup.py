"""Remove passages of three or more lines that stand elsewhere in the corpus.

Every three consecutive lines form a window, known by a 128-bit hash.  The first
occurrence of a window, by document id and position, stays; each later one covers
its three lines, and covered positions are merged into runs and cut out.  Only
hashes and positions are shuffled, and counts are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import join_side, merged_runs, read_documents, staged, whole_text

LINES_PER_WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """A row per window: its two hashes, document and first line.  Windows of blank lines only are left out."""
    lines = F.split(whole_text("text"), "\n")

    def window(i):
        parts = [F.element_at("lines", i + k + 1) for k in range(LINES_PER_WINDOW)]
        return F.struct(
            F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("second"), *parts).alias("h2"),
            i.alias("line"), (F.length(F.trim(F.concat(*parts))) == 0).alias("blank"),
        )

    some = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
    some = some.where(F.size("lines") >= LINES_PER_WINDOW)
    starts = F.sequence(F.lit(0), F.size("lines") - LINES_PER_WINDOW)
    rows = some.select("doc_id", "text_hash", F.explode(F.transform(starts, window)).alias("w"))
    return rows.where("not w.blank").select("w.h1", "w.h2", "doc_id", "text_hash", "w.line")


def covered_runs(windows: DataFrame) -> DataFrame:
    """Per document the merged, ordered runs of lines that later occurrences cover.

    Where a window repeats inside its own first occurrence, only the lines past
    that occurrence are covered, so one copy of a repeated line run stays.
    """
    place = F.struct("doc_id", "text_hash", "line")
    firsts = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(firsts, ["h1", "h2"]).where(place != F.col("first"))
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    start = F.when(same, F.greatest("line", F.col("first.line") + LINES_PER_WINDOW)).otherwise(F.col("line"))
    later = later.select("doc_id", "text_hash", start.alias("start"), (F.col("line") + LINES_PER_WINDOW).alias("end"))
    later = later.where("start < end").groupBy("doc_id", "text_hash", "start").agg(F.max("end").alias("end"))

    return merged_runs(later, "doc_id", "text_hash")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Texts of fewer than three lines stay as they are, and a null text stays null.
    Rows repeating both id and text count as one document and get the same text.
    A text whose lines are all covered becomes empty.
    """
    runs = staged(covered_runs(staged(line_windows(docs), "line-windows")), "line-runs")
    total = runs.agg(F.sum(F.size("runs"))).first()[0] or 0
    side = join_side(runs.select(F.col("doc_id").alias("run_id"), F.col("text_hash").alias("run_hash"), "runs"), 48 + 24 * total // max(1, runs.count()))
    joined = docs.join(side, F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.xxhash64("text") == F.col("run_hash")), "left")

    lines = F.split(whole_text("text"), "\n")
    # Kept stretches lie before, between and after the covered runs.
    starts = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["end"]))
    ends = F.concat(F.transform("runs", lambda r: r["start"]), F.array(F.size("lines")))
    pieces = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda p: F.slice("lines", p["a"] + 1, p["b"] - p["a"]))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    out = joined.withColumn("lines", lines)
    out = out.withColumn("n_lines", F.size("lines")).withColumn("n_removed", F.coalesce(removed, F.lit(0)))
    out = out.withColumn("text", F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(pieces), "\n")))
    return out.drop("lines", "runs", "run_id", "run_hash")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the three-line passages that an earlier place holds."""
    return drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
