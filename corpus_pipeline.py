"""Turn raw documents into the tokens of a training mix.

Five stages, each over everything the one before kept: name the language and
reject what has none, drop exact copies, keep one of each group of near copies, mix
the sources to their target weights, and encode the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.byte_bpe import encode_texts, read_ranks
from sensorflow.llm.common import join_side, read_documents, staged, word_count
from sensorflow.llm.exact_dedup import exact_duplicates
from sensorflow.llm.language import document_evidence, fit_trigrams, identify
from sensorflow.llm.mixing import mix_sizes
from sensorflow.llm.near_duplicates import near_duplicate_groups


def _decided(docs: DataFrame, decisions: DataFrame, name: str) -> DataFrame:
    """``docs`` with the columns of ``decisions``, one row per ``doc_id``.  Documents without a decision go."""
    side = join_side(staged(decisions.withColumnRenamed("doc_id", "decided_id"), name), 48)
    return docs.join(side, F.col("doc_id").eqNullSafe(F.col("decided_id"))).drop("decided_id")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language; documents without one, such as empty ones, go."""
    found = identify(document_evidence(docs), fit_trigrams(docs)).where("kept")
    best = found.groupBy("doc_id").agg(F.max_by("language", "probability").alias("language"))
    return _decided(docs, best, "stage-language").withColumn("lang", F.col("language")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of equal texts, and one of rows that repeat an id."""
    kept = exact_duplicates(docs).where("kept").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().select("doc_id", (F.col("count") > 1).alias("repeated"))
    kept = kept.join(repeated.withColumnRenamed("doc_id", "any_id"), F.col("doc_id").eqNullSafe(F.col("any_id"))).drop("any_id")
    out = staged(_decided(docs, kept, "stage-exact"), "stage-exact-rows")
    once = out.where("repeated").dropDuplicates(["doc_id"])
    return out.where("not repeated").unionByName(once).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group connected by near-equal shingle sets."""
    groups = near_duplicate_groups(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return _decided(docs, kept, "stage-near").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their shares of all words.

    Documents stay whole: the one at which a source's budget ends is taken in full.
    """
    mix = mix_sizes(docs.select("doc_id", "source", word_count("text").alias("size"))).where("taken > 0")
    times = mix.groupBy("doc_id").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    rows = _decided(docs, times, "stage-mix")
    return rows.withColumn("turn", F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, packed as unsigned 32-bit integers, with its source and language."""
    tokens = encode_texts(docs.select("doc_id", "source", "lang", "text"), read_ranks())
    return tokens.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing the result of each to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
