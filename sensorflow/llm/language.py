"""Language identification that weighs the text against what a page says and where it lies.

Four kinds of evidence meet by Bayes' rule: the likelihood of the text's byte
trigrams, the language declared in markup or metadata, and the languages usual for
the host, smoothed towards those of its address suffix and these towards all
documents.  Reliability of declarations and host habits are counted over the whole
input with grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from sensorflow.llm.common import join_side, read_documents, slices, staged, whole_text
from sensorflow.session import ship_package

BUCKETS = 1 << 16
# Labelled documents the trigram model is fitted on, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 4000
# Overlapping trigrams repeat each other's evidence.
TEXT_WEIGHT = 1 / 3
# Rows that a prior counts as if seen, with the languages of the level above.
HOST_ROWS, SUFFIX_ROWS = 20.0, 100.0
# One labelled text in so many is rarer than the rest.  Halfway from its level to that of unseen trigrams, language ends.
RARE = 1000
CHUNK = 1 << 21
# A character that is no white space.
VISIBLE = r"(?U)[^\s\x1C-\x1F]"
UNKNOWN = "und"


class TrigramModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # log-probabilities, languages x BUCKETS, ending with those of no language


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for every three consecutive bytes."""
    wide = data.astype(np.uint32)
    return ((wide[:-2] * 0x9E3779B1 + wide[1:-1] * 0x85EBCA6B + wide[2:] * 0xC2B2AE35) >> 15 & (BUCKETS - 1)).astype(np.int32)


def _letters(text: str) -> bytes:
    """Lower case with a space at either end.  Characters that no language owns weigh alike for all."""
    return f" {text.strip().lower()} ".encode()


def fit_trigrams(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> TrigramModel:
    """Fit on at most ``documents`` rows with a ``lang``, picked by a hash of ``doc_id``."""
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    picked = known.select(F.col("doc_id").alias("picked")).orderBy(F.xxhash64("picked"), "picked").limit(documents)
    sample = known.join(F.broadcast(picked), F.col("doc_id") == F.col("picked"), "left_semi")
    sample = staged(sample.select("lang", "text", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).alias("half")), "language-sample")

    def count(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for (lang, half), texts in batch.groupby(["lang", "half"])["text"]:
                counts = sum(np.bincount(_trigrams(np.frombuffer(_letters(t), np.uint8)), minlength=BUCKETS) for t in texts if t)
                if not np.isscalar(counts):
                    at = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": lang, "half": half, "bucket": at, "n": counts[at]})

    # The result is bounded by the number of labels times BUCKETS.
    counted = sample.mapInPandas(count, "lang string, half long, bucket int, n long").groupBy("lang", "half", "bucket").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())

    def fitted(rows, none: float) -> TrigramModel:
        weights = np.full((len(languages) + 1, BUCKETS), 0.5)
        for k, lang in enumerate(languages):
            own = rows[rows["lang"] == lang]
            np.add.at(weights[k], own["bucket"].to_numpy(), own["n"].to_numpy())
        logs = np.log(weights / weights.sum(axis=1, keepdims=True))
        logs[-1] = none
        return TrigramModel(languages, logs.astype(np.float32))

    # How likely a trigram is on average in labelled texts, each half judged by the other.  The last score counts trigrams.
    levels = []
    for half in (0, 1) if languages else ():
        scores = score_texts(sample.where(F.col("half") == half).select("text"), fitted(rows[rows["half"] != half], -1.0)).collect()
        levels += [max(r["scores"][:-1]) / -r["scores"][-1] for r in scores if r["scores"][-1]]
    model = fitted(rows, 0.0)
    if levels:
        unseen = model.weights[:-1].min(axis=1).max()
        model.weights[-1] = (np.quantile(levels, 1 / RARE) + unseen) / 2
    return model


def score_texts(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace ``text`` by ``scores``, its log-likelihood in each language and, last, in none."""
    shared = texts.sparkSession.sparkContext.broadcast(model.weights)

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        weights = np.pad(shared.value, ((0, 0), (0, 1)))  # trigrams across the end of a text count nothing
        for batch in slices(batches):
            parts = [_letters(t.as_py() or "") for t in batch.column("text")]
            ends = np.cumsum([len(p) for p in parts])
            stream = np.frombuffer(b"".join(parts), np.uint8)
            totals = np.zeros((len(parts), len(weights)))
            # Long texts and large batches go through in pieces of fixed size.
            for at in range(0, len(stream) - 2, CHUNK):
                buckets = _trigrams(stream[at : at + CHUNK + 2])
                across = np.concatenate([ends - 2, ends - 1]) - at
                buckets[across[(across >= 0) & (across < len(buckets))]] = BUCKETS
                first = np.searchsorted(ends, at, "right")
                last = np.searchsorted(ends, at + len(buckets) - 1, "right")
                starts = np.concatenate([[0], ends[first:last] - at])
                for k, row in enumerate(weights):
                    totals[first : last + 1, k] += np.add.reduceat(row[buckets], starts, dtype=np.float64)
            yield batch.drop_columns(["text"]).append_column("scores", pa.array(list(totals), pa.list_(pa.float64())))

    kept = [f for f in texts.schema if f.name != "text"]
    return texts.mapInArrow(score, StructType([*kept, StructField("scores", ArrayType(DoubleType()))]))


def identify(rows: DataFrame, model: TrigramModel) -> DataFrame:
    """Add ``language``, its ``probability`` and ``kept`` to rows of ``text``, ``declared``, ``host`` and ``suffix``.

    Other columns pass through; ``text`` does not.  Missing evidence, null or
    empty, is left out of the sum.  ``language`` is ``und`` and ``kept`` false for
    blank texts and those whose trigrams are rarer than in nearly all labelled texts.  If nothing was labelled,
    all other texts are kept as ``und``.
    """
    names, extra = model.languages, ["declared", "host", "suffix"]
    if not names:  # nothing was labelled
        visible = F.regexp_like(whole_text("text"), F.lit(VISIBLE))
        return rows.withColumns({"language": F.lit(UNKNOWN), "probability": F.lit(0.0), "kept": visible}).drop("text")
    rows = rows.withColumn("visible", F.regexp_like(whole_text("text"), F.lit(VISIBLE)))
    scored = staged(score_texts(rows, model), "language-scores")
    scores = [F.element_at("scores", k + 1) for k in range(len(names) + 1)]
    best = F.array_max(F.slice("scores", 1, len(names)))
    guess = reduce(lambda other, k: F.when(scores[k] == best, F.lit(names[k])).otherwise(other), reversed(range(len(names))), F.lit(None))
    scored = scored.withColumn("guess", F.when(F.col("visible") & (best > scores[-1]), guess))
    votes = [F.count_if(F.col("guess") == name).cast("double").alias(f"n{k}") for k, name in enumerate(names)]
    # Small tables: a row per host, each with a count per language.
    hosts = staged(scored.where("guess is not null").groupBy(*extra).agg(*votes), "language-votes")

    def habits(keys: list[str], above: list[Column], weight: float, prefix: str) -> list[Column]:
        total = sum((F.col(f"{prefix}{k}") for k in range(len(names))), F.lit(0.0))
        return [(F.coalesce(f"{prefix}{k}", F.lit(0.0)) + weight * above[k]) / (F.coalesce(total, F.lit(0.0)) + weight) for k in range(len(names))]

    def counted(keys: list[str], prefix: str) -> DataFrame:
        sums = [F.sum(f"n{k}").alias(f"{prefix}{k}") for k in range(len(names))]
        table = hosts.dropna(subset=keys).groupBy(*keys).agg(*sums)
        return staged(table.select(*[F.col(x).alias(f"{prefix}_{x}") for x in keys], *[f"{prefix}{k}" for k in range(len(names))]), "language-counts")

    whole = hosts.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0.0)) for k in range(len(names))]).first()
    overall = [F.lit((n + 1.0) / (sum(whole) + len(names))) for n in whole]
    joined = scored
    for keys, prefix in ((["host"], "h"), (["suffix"], "s"), (["declared"], "d")):
        table = join_side(counted(keys, prefix), 64 + 8 * len(names))
        joined = joined.join(table, F.col(keys[0]) == F.col(f"{prefix}_{keys[0]}"), "left")
    suffix = habits(["suffix"], overall, SUFFIX_ROWS, "s")
    host = habits(["host"], suffix, HOST_ROWS, "h")
    declared = []  # how much more often a language is declared so than the overall share of that declaration
    for k, share in enumerate(habits(["declared"], overall, 1.0, "d")):
        declared.append(F.when(F.col("d_declared").isNotNull(), F.ln(share) - F.ln(overall[k])).otherwise(0.0))
    fused = [TEXT_WEIGHT * (scores[k] - best) + F.ln(host[k]) + declared[k] for k in range(len(names))]
    joined = joined.withColumn("fused", F.array(*fused))
    top = F.array_max("fused")
    weight = F.aggregate("fused", F.lit(0.0), lambda s, x: s + F.exp(x - top))
    known = F.col("guess").isNotNull()
    out = joined.withColumn("language", F.when(known, F.element_at(F.array(*map(F.lit, names)), F.array_position("fused", top).cast("int"))).otherwise(UNKNOWN))
    out = out.withColumn("probability", F.when(known, 1 / weight).otherwise(0.0)).withColumn("kept", known)
    return out.select(*[f for f in rows.columns if f not in ("text", "visible")], "language", "probability", "kept")


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language, host and address suffix of web pages."""
    html = whole_text("html")
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract(whole_text("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return pages.select(
        "page_id", text.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"), F.nullif(F.regexp_extract(host, r"([^.]+)$", 1), F.lit("")).alias("suffix"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents with their source as host and the language of their metadata as the declared one."""
    none = F.lit(None).cast("string")
    return docs.select("doc_id", "text", F.lower("lang").alias("declared"), F.col("source").alias("host"), none.alias("suffix"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every web page, with one model and one set of priors.

    Rows have either ``doc_id`` or ``page_id``.
    """
    docs = read_documents(spark, folder)
    ship_package(spark)
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    model = fit_trigrams(docs)
    rows = document_evidence(docs).unionByName(page_evidence(pages), allowMissingColumns=True)
    return identify(rows, model).select("doc_id", "page_id", "host", "declared", "language", "probability", "kept")
