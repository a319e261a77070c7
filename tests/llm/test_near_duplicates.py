"""The n-gram Jaccard join against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from sensorflow.llm import near_duplicates as near


def plain_set(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(docs):
    sets, root = [plain_set(t) for _, t in docs], list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(docs):
        lowest[find(i)] = min(doc_id, lowest.get(find(i), doc_id))
    return sorted((doc_id, len(s), lowest[find(i)]) for i, ((doc_id, _), s) in enumerate(zip(docs, sets)))


def edited(rng, words, share):
    """Words of which about ``share`` are replaced, as made-up near copies."""
    return [str(rng.random()) if rng.random() < share else w for w in words]


def corpus(rng):
    texts = [None, "", " \n", "one", "One", "a b c d", "A b\tc d", "a b c d e", "É b c d e", "é b c d e", "x " * 50, "x " * 70]
    passage = [f"p{i}" for i in range(60)]
    for length in (7, 12, 30, 90, 300):
        for _ in range(6):
            base = [f"w{rng.randrange(4000)}" for _ in range(length)]
            for share in (0, 0.01, 0.02, 0.04, 0.08):
                texts.append(" ".join(edited(rng, base, share)))
            texts.append(" ".join(base[:-2]))
            texts.append(" ".join(base + passage))  # a passage that many documents share
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("block", [near.BLOCK_SHINGLES, 400])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    rng = random.Random(block)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near, "DELEGATES", 2)
    docs = corpus(rng)
    if block == 400:  # a chain of near copies, each near its neighbours only, over many blocks
        words = [f"c{i}" for i in range(100)]
        for i in range(60):
            docs.append((20_000 + i, " ".join(words)))
            words[(7 * i) % 100] = f"new{i}"
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("node", F.lit(1))
    assert sorted(map(tuple, near.near_duplicate_groups(df).collect())) == plain_groups(docs)


def test_documents_that_share_passages_meet_in_bounded_blocks(spark, monkeypatch):
    """One passage in all documents, or texts made of common passages, bring no whole group into one task."""
    rng, held, search = random.Random(5), [], near.search_blocks

    def measured(rows):
        sizes = rows.groupBy("component", "block").agg(F.sum(F.size("shingles")).alias("n"))
        held.append(sizes.agg(F.max("n")).first()[0] or 0)
        return search(rows)

    monkeypatch.setattr(near, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(near, "search_blocks", measured)
    passages = [" ".join(f"p{k}-{i}" for i in range(12)) for k in range(12)]
    notice = " ".join(f"n{i}" for i in range(50))
    texts = [notice + "".join(f" w{rng.randrange(10**6)}" for _ in range(50)) for _ in range(200)]
    texts += [" ".join(passages[k] for k in sorted(rng.sample(range(12), 8))) for _ in range(200)]
    docs = list(enumerate(texts))
    out = near.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out)) == plain_groups(docs)
    assert len(held) == 3 and max(held) < 4 * 2000


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None)]
    out = near.near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, (tuple(r) for r in out))) == ["(4, 2, 4)", "(4, 2, 4)", "(None, 0, None)", "(None, 2, 4)"]


def test_long_text_hashes_like_its_parts():
    text = " ".join(f"word{i % 977}" for i in range(40_000))
    tail = " ".join(text.split()[-5:])
    assert near.shingles(tail)[0] in near.shingles(text)
    assert len(near.shingles(text)) == len(plain_set(text))
