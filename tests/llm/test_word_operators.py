"""Periodic runs, spelling variants and shards against plain-Python versions."""

import os
import random
import sys

import numpy as np

sys.path.insert(0, os.path.dirname(__file__))

import brute_force
from sensorflow.llm import periodic_runs, sharding, spelling


def random_texts(seed):
    """Texts made up for these tests: few different words, so that runs overlap and nest."""
    rng = random.Random(seed)
    texts = [None, "", "  ", "a " * 5, "a " * 6, "a\tb " * 4, "\x85   " * 9, "x " + "a b a b c " * 6 + "y", "w " * 3000]
    for _ in range(300):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = [rng.choice("abcd") for _ in range(rng.randint(1, 5))] * rng.randint(2, 7)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_periodic_runs_match_brute_force(spark):
    texts = random_texts(1)
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int").coalesce(2)
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.periodic_runs(docs).collect())
    expected = []
    for i, text in enumerate(texts):
        words = brute_force.words_of(text)
        runs = brute_force.all_runs(words)
        expected.append((i // 2, runs, brute_force.collapsed(words, runs)))
    assert got == sorted(expected)
    assert sum(len(r[1]) for r in got) > 300


def test_run_report_picks_the_run_of_most_turns(spark):
    texts = random_texts(2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic_runs.run_report(docs).collect():
        runs = brute_force.all_runs(brute_force.words_of(texts[row["doc_id"]]))
        best = brute_force.most_turns(runs) or (None,) * 3
        milli = best[0] if best[0] is None else 1000 * best[1] // best[2]
        assert tuple(row)[1:6] == (len(runs), *best, milli)


def test_operators_accept_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, size long")
    assert periodic_runs.run_report(docs).count() == 0
    assert spelling.spelling_variants(spelling.long_words(docs)).count() == 0
    assert sharding.shard_by_size(docs, "doc_id").count() == 0


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcdeéÿ") for _ in range(rng.randint(6, 9))) for _ in range(40)] + ["a" * 5000, "aaaaaaa", "aaaaaaaa"]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 3, 40, 700])
        for _ in range(30):
            i, kind = rng.randrange(len(stem)), rng.choice("idr")
            changed = stem[:i] + ("" if kind == "d" else rng.choice("abcé")) + stem[i + (kind != "i") :]
            words += [changed] * rng.choice([1, 2, 4, 60])
    # Made-up misspellings of misspellings.
    words += ["temperature"] * 900 + ["temprature"] * 50 + ["tempratur"] * 3
    rng.shuffle(words)
    rows = spark.createDataFrame([(w, None) for w in words] + [(None, 1)], "word string, n int")
    got = [tuple(r) for r in spelling.spelling_variants(rows).collect()]
    expected = brute_force.spellings(words)
    assert len(got) == len(expected) and set(got) == expected
    assert any(r[1] and r[1] != r[2] for r in got)


def test_words_are_runs_of_letters(spark):
    text = "Straßenbahn's ÉCOLES_Overview2 Été×÷Zügen short"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    assert [r["word"] for r in spelling.long_words(docs).collect()] == ["straßenbahn", "overview", "Été×÷zügen"]


def test_shards_are_contiguous_and_balanced(spark):
    rng = np.random.default_rng(4)
    sizes = [int(x) + 8 for x in rng.pareto(1.2, 5000) * 300]
    # Ids repeat: half of the rows have the same one.
    rows = [(i if i % 2 else 77, s, "x") for i, s in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, shard string").repartition(7)
    out = sorted((tuple(r) for r in sharding.shard_by_size(docs, "doc_id", shards=10).collect()), key=lambda r: (r[2], r[3]))
    assert [r[0] for r in out] == sorted(r[0] for r in rows) and sorted(r[1] for r in out) == sorted(sizes)
    for shard in range(10):
        own = [r for r in out if r[2] == shard]
        assert [r[3] for r in own] == list(range(len(own)))
        assert abs(sum(r[1] for r in own) - sum(sizes) / 10) <= max(sizes)


def test_a_row_larger_than_a_share_fills_a_shard(spark):
    docs = spark.createDataFrame([(None, 10), (1, 1000), (2, 10)], "doc_id long, size long")
    out = sharding.shard_by_size(docs, "doc_id", shards=4).orderBy("shard", "slot").collect()
    assert [tuple(r) for r in out] == [(None, 10, 0, 0), (1, 1000, 2, 0), (2, 10, 3, 0)]
