"""Suffix arrays and the removal of repeated strings against plain-Python versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import substring_dedup, suffixes


def test_suffix_arrays_match_sorted_suffixes(monkeypatch):
    rng = random.Random(2)
    for k in range(600):
        monkeypatch.setattr(suffixes, "ALPHABET", rng.choice([1, 3, 2048]))
        top = rng.choice([1, 2, 3, 9])
        s = [rng.randint(1, top) for _ in range(rng.randrange(70))] + [0]
        order = suffixes.suffix_array(np.array(s), top + 1)
        assert order.tolist() == sorted(range(len(s)), key=lambda i: s[i:])
        shared = suffixes.common_prefixes(np.array(s), order)
        for a, b in zip(order, order[1:]):
            n = next(i for i, (x, y) in enumerate(zip(s[a:], s[b:])) if x != y)
            assert shared[b] == n


def plain_cuts(docs, length=100):
    """Judge every string against all that start earlier."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            if s in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(s)
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, bytes(c for c, x in zip(data, gone) if not x))
    return out


def corpus(rng):
    def words(n):
        return " ".join(rng.choice(["é", "ab", "cde", "the", "of", str(rng.randrange(10_000))]) for _ in range(n))

    passages = [words(60) for _ in range(4)] + ["a" * 150, "xy" * 90, "\0" * 130]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "a" * 400, "ab" * 300, "\0" * 300]
    for _ in range(60):
        parts = [words(rng.randrange(50))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 3)
            parts += [p[a : len(p) - rng.randrange(len(p) // 3)], words(rng.randrange(30))]
        texts.append(rng.choice(["", " "]).join(parts))
    texts += [texts[20], texts[20], texts[21] + "!", "!" + texts[22]]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("many", [substring_dedup.MANY_REGIONS, 2])
def test_removed_bytes_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(substring_dedup, "MANY_REGIONS", many)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 3000)
    docs = corpus(random.Random(many))
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("start", F.lit("x"))
    out = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in substring_dedup.drop_repeated_strings(df).collect()}
    assert out == plain_cuts(docs)


def test_copies_of_one_string_never_share_a_suffix_array(spark, monkeypatch):
    """A passage after different texts makes different regions, all with the same strings at its edge."""
    compare, held = substring_dedup._compare, []

    def measured(shards):
        held.append(shards.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0)
        return compare(shards)

    monkeypatch.setattr(substring_dedup, "MANY_REGIONS", 5)
    monkeypatch.setattr(substring_dedup, "_compare", measured)
    rng = random.Random(8)
    passage = " ".join(str(rng.randrange(10**6)) for _ in range(40))
    docs = [(i, f"{rng.random()} {rng.random()} {rng.random()} {passage}") for i in range(40)]
    out = substring_dedup.drop_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in out} == plain_cuts(docs)
    assert max(held) <= 5


def test_chunks_of_long_texts_leave_no_gap(monkeypatch):
    data = " ".join(map(str, range(3000))).encode()
    whole = substring_dedup.regions(data)
    monkeypatch.setattr(substring_dedup, "_CHUNK", 1000)
    parts = substring_dedup.regions(data)
    assert whole[3].sum() == parts[3].sum() == len(data) - 99 and set(whole[0]) == set(parts[0])


def test_empty_tables_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert substring_dedup.drop_repeated_strings(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(60)))
    out = substring_dedup.drop_repeated_strings(spark.createDataFrame([(1, text), (1, text), (2, text), (None, None), (1, "b" * 120)], schema)).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in out) == [(0, 0), (120, 119), (169, 0), (169, 0), (169, 169)]
