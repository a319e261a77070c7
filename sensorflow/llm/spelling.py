"""Group spelling variants: words one letter apart, each with the far more frequent word it stands for.

Comparing all words is out of reach, and so is listing every word one edit away, which
takes each letter of the alphabet at each place.  So letters are first hashed to a few
symbols.  Words one edit apart are then equal or one edit apart in symbols too, and a
reduced word has few neighbours.  These are joined with the reduced vocabulary, and the
original words of each match are compared.

Neighbours are known by 64-bit hashes, put together from running ones, so a word costs
rows and work in proportion to its length.  A pair is looked up from one side: the
word put into a longer one by an insertion finds it by the deletion that undoes it,
and symbols are only replaced by higher ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import staged, whole_text
from sensorflow.llm.hashing import mixed

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times as frequent a word must be to count as the form of another.
FORM_TIMES = 10
# With more symbols fewer reduced words coincide, but each has more neighbours.
SYMBOLS = 8

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))
_VALUES = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
# Letters worked on at a time.
_LETTERS_AT_ONCE = 1 << 18


def long_words(docs: DataFrame) -> DataFrame:
    """A row for each run of at least ``LEAST_LETTERS`` letters in ``text``, as ``doc_id`` and ``word``; only A to Z are lower-cased."""
    runs = F.explode(F.regexp_extract_all(whole_text("text"), F.lit(LETTERS), F.lit(0)))
    words = docs.select("doc_id", runs.alias("word")).where(F.length("word") >= LEAST_LETTERS)
    return words.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def reduced_keys(words: list[str], edits: bool) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and hashes: of each reduced word itself, and with ``edits`` also of its neighbours."""
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    symbols = (mixed(codes.astype(np.uint64) + np.uint64(1)) >> np.uint64(40)).astype(np.int64) % SYMBOLS
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    powers = np.append(np.uint64(1), np.multiply.accumulate(np.full(int(lengths.max()), _STEP, np.uint64)))
    at = powers[np.arange(len(codes)) - (ends - lengths)[owner]]
    running = np.append(np.uint64(0), np.cumsum(_VALUES[symbols] * at))
    first, last = running[ends - lengths], running[ends]
    whole = last - first
    found = [(np.arange(len(words)), whole)]
    if edits:
        # Of equal symbols in a row, only the last is deleted.
        cut = np.append((symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1]), True)
        own = owner[cut]
        found.append((own, running[:-1][cut] - first[own] + (last[own] - running[1:][cut]) * _BACK))
        for higher in range(1, SYMBOLS):
            lower = symbols < higher
            own = owner[lower]
            found.append((own, whole[own] + (_VALUES[higher] - _VALUES[symbols[lower]]) * at[lower]))
    numbers, keys = map(np.concatenate, zip(*found))
    return numbers, mixed(keys).view(np.int64)


def _keys(vocabulary: DataFrame, name: str, edits: bool) -> DataFrame:
    """``key`` and the word's id as ``name``."""

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            words, ids = batch.column("word").to_pylist(), batch.column("id").to_numpy()
            at = 0
            while at < len(words):
                to, letters = at, 0
                while to < len(words) and letters < _LETTERS_AT_ONCE:
                    letters, to = letters + len(words[to]), to + 1
                numbers, keys = reduced_keys(words[at:to], edits)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[at:to][numbers])], ["key", name])
                at = to

    return vocabulary.select("id", "word").mapInArrow(read, f"key long, {name} long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for any two words of ``vocabulary`` (``id``, ``word``, ``n``) one edit apart, both ways."""
    matches = _keys(vocabulary, "a", edits=True).join(_keys(vocabulary, "b", edits=False), "key").where("a != b")
    # Words that coincide when reduced find each other from both sides.
    matches = matches.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = vocabulary.select(F.col("id").alias("a"), F.struct("word", "n").alias("x"))
    right = vocabulary.select(F.col("id").alias("b"), F.struct("word", "n").alias("y"))
    pairs = matches.join(left, "a").join(right, "b").where(F.levenshtein("x.word", "y.word", 1) == 1)
    pairs = pairs.groupBy("a", "b").agg(F.first("x").alias("x"), F.first("y").alias("y"))
    both = pairs.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("p"))
    return both.select("p.x.word", "p.x.n", F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each distinct ``word`` of the rows that occurs often enough, with its count ``n`` and its frequent ``form``.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.  ``form``
    is the most frequent of them, the first in code-point order if several are, but null
    unless it occurs ``FORM_TIMES`` as often; ``form_n`` is its count.  ``root`` is where
    forms of forms end, the word itself if it has none.  Null and short words are left
    out, and columns other than ``word`` are ignored.
    """
    counts = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)
    vocabulary = staged(counts.withColumn("id", F.monotonically_increasing_id()), "spelling-words")

    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= F.col("n") * FORM_TIMES
    near = near.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"))
    near = staged(near, "spelling-near")

    # Counts grow FORM_TIMES with each step, so a chain of forms has few.
    forms = near.where("form is not null").select("word", "form")
    most = vocabulary.agg(F.max("n")).first()[0] or 0
    roots, reached = forms.withColumnRenamed("form", "root"), LEAST_COUNT * FORM_TIMES**2
    while reached <= most:
        onward = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reached *= FORM_TIMES
    out = vocabulary.join(near, "word", "left").join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
