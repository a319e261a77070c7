"""Mix sources to target weights: how many words of each document a training mix takes.

Every document gets a random key hashed from its id, so reruns agree.  The keys
of a source are cut into ranges, word counts are summed per range, and prefix
sums over the ranges find the one range in which the source's budget ends.  Only
that range is sorted row by row, so a source holding a third of all documents
costs no task more than a small share of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import join_side, ranked, read_documents, staged, word_count

# Key ranges per source.
RANGE_BITS = 14


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Share all words among sources by weight, none above ``max_epochs`` times its own size.

    ``sources`` has ``source`` and ``source_size``.  Sources in code-point order
    (null last) take the weights in turn.  What a capped source leaves is shared
    again by weight until no source is above its cap.
    """
    ordered = ranked(sources, F.col("source").asc_nulls_last(), name="mix-sources")
    turn = (F.col("rank") % len(weights) + 1).cast("int")
    table = staged(ordered.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)), "mix-weights")
    cap = F.col("source_size").cast("double") * max_epochs
    total = float(table.agg(F.sum("source_size")).first()[0] or 0)
    level, capped_before = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        row = table.agg(
            F.count_if(full).alias("capped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["capped"] == capped_before or not row["open"]:
            break
        capped_before, level = row["capped"], (total - row["given"]) / row["open"]
    return table.withColumn("target", F.least(cap, F.col("weight") * level)).drop("rank", "weight")


def mix_sizes(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows of ``doc_id``, ``source`` and ``size``.

    A source whose target is ``e`` whole sizes and a rest takes every document
    ``e`` times, and the documents with the lowest keys once more, up to exactly
    the rest; the document at the cut gives only the words still missing.  Rows
    that repeat an id share what their id takes in proportion to their sizes.
    Targets are rounded to whole words.  Documents without words take nothing.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    rows = staged(sizes.withColumn("key", key).withColumn("key_range", F.shiftright(key, 64 - RANGE_BITS)), "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    targets = (
        source_targets(sources, weights, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    )

    # The range in which each source's rest ends, and the words before it.
    by_range = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(by_range), F.lit(0)))
    plan = targets.withColumnRenamed("source", "plan_source")
    same_source = F.col("source").eqNullSafe(F.col("plan_source"))
    at_cut = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("range_size") >= F.col("rest"))
    cuts = ranges.join(plan, same_source).where(at_cut)
    cuts = staged(cuts.select(F.col("source").alias("cut_source"), F.col("key_range").alias("cut_range"), "before"), "mix-cuts")

    # Prefix sums by key inside those ranges only.
    inside = rows.join(join_side(cuts, 64), F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("key_range") == F.col("cut_range")))
    ids = inside.groupBy("source", "key", "doc_id").agg(F.sum("size").alias("id_size"), F.first("before").alias("before"))
    by_key = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ids = ids.withColumn("start", F.col("before") + F.coalesce(F.sum("id_size").over(by_key), F.lit(0)))
    ends = ids.join(plan, same_source).where((F.col("start") < F.col("rest")) & (F.col("start") + F.col("id_size") >= F.col("rest")))
    ends = ends.select(
        F.col("source").alias("end_source"), F.col("key").alias("end_key"), F.col("doc_id").alias("end_id"),
        (F.col("rest") - F.col("start")).alias("end_words"), F.col("id_size").alias("end_size"),
    )
    plan = staged(plan.join(ends, F.col("plan_source").eqNullSafe(F.col("end_source")), "left"), "mix-plan")

    at_end = (F.col("key") == F.col("end_key")) & F.col("doc_id").eqNullSafe(F.col("end_id"))
    first = (F.col("key") < F.col("end_key")) | ((F.col("key") == F.col("end_key")) & (F.col("doc_id") < F.col("end_id")))
    part = F.floor(F.col("size") * F.col("end_words") / F.col("end_size"))
    extra = F.when(F.col("end_key").isNull(), 0).when(at_end, part).when(first, F.col("size")).otherwise(0)
    taken = (F.col("epochs") * F.col("size") + extra).cast("long")
    return rows.join(join_side(plan, 128), same_source).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3, repeating, takes of each document."""
    docs = read_documents(spark, folder)
    return mix_sizes(docs.select("doc_id", "source", word_count("text").alias("size"))).drop("source")
