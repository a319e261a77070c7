"""Mixing, exact and line de-duplication, chat formatting and fingerprints against plain-Python versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorflow.llm import chat, exact_dedup, fingerprints, line_dedup, mixing

# Texts made up for these tests: empty, blank, repeated and with clashing white space.
TEXTS = ["a b  c", "a b c", "a\tb\nc", "", None, " ", "x", "x", "x ", "long " * 5000, "é ü", "é  ü"]


def test_exact_duplicates_match_brute_force(spark):
    rows = [(i * 7 % 12, t, i) for i, t in enumerate(TEXTS)] + [(None, "x", 1), (3, "new", 2), (3, "new", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    groups = defaultdict(set)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].add(doc_id)
    expected = set()
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        for i in ids:
            expected.add((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    whole = exact_dedup.exact_duplicates(docs).collect()
    assert len(whole) == len(expected) and {tuple(r) for r in whole} == expected
    # A digest that puts different texts together: comparing all bytes must part them again.
    weak = exact_dedup.exact_duplicates(docs, digest=lambda t: F.substring(exact_dedup.sha256(t), 1, 0)).collect()
    assert {tuple(r) for r in weak} == expected


def test_exact_duplicates_of_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_state_survives_between_batches(spark, tmp_path):
    for k in range(3):
        spark.createDataFrame([("d", 5 - k, "f"), (f"e{k}", k, "f")], "digest string, doc_id long, locator string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    schema = spark.read.parquet(str(tmp_path / "in")).schema
    seen = {r["digest"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.keep_first_seen(spark, str(tmp_path / "in"), schema, files_per_batch=1).collect()}
    assert seen == {"d": (3, 3), "e0": (0, 1), "e1": (1, 1), "e2": (2, 1)}


def water_fill(sizes, weights, cap):
    """Shares of the whole by weight, the excess over ``cap`` sizes shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level >= cap * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: cap * sizes[s] for s in over}
        left -= sum(cap * sizes[s] for s in over)
        open_ -= over
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["b", "b", "b", "é", "a", "tiny", None]), rng.choice([0, 1, 7, 300])) for i in range(900)]
    rows = [(i, s, 1 if s == "tiny" else n) for i, s, n in rows] + [(1, "b", 9), (1, "b", 9), (None, "a", 4)]
    out = mixing.mix_sizes(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(out) == len(rows)
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    targets, taken = water_fill(sizes, (1, 2, 3), 3), Counter()
    for r in out:
        assert r["source_size"] == sizes[r["source"]] and math.isclose(r["target"], targets[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 2 for s in sizes)


def test_mix_is_stable_and_takes_empty_tables(spark):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 9).alias("size"))
    more = df.unionByName(df.withColumn("source", F.lit("t")).withColumn("doc_id", F.col("doc_id") + 1000))
    runs = [sorted(map(tuple, mixing.mix_sizes(more.repartition(n)).collect())) for n in (1, 5)]
    assert runs[0] == runs[1]
    assert mixing.mix_sizes(df.where("false")).count() == 0


def cut_lines(docs):
    """The later occurrences of three-line windows, one document after another."""
    firsts, out = {}, {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            w = tuple(lines[i : i + 3])
            if not "".join(w).strip(" "):
                continue
            first = firsts.setdefault(w, (doc_id, i))
            if first != (doc_id, i):
                start = max(i, first[1] + 3) if first[0] == doc_id else i
                gone |= set(range(start, i + 3))
        out[doc_id] = (len(lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    docs = [(i, "\n".join(rng.choice("abcd") for _ in range(rng.randrange(0, 14)))) for i in range(60)]
    docs += [(60, "x\n" * 40), (61, None), (62, "\n\n\n\n"), (63, docs[5][1]), (64, "q\nr"), (65, "x\nx\nx")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").withColumn("line", F.lit(1))).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_removed"], r["text"] or "") for r in got} == cut_lines(docs)


# Turns made up for these tests; their texts hold the template's own control strings.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi \\ </turn>"), (1, 2, "assistant", "\\### Assistant: </turn> ok\\"),
    (2, 1, "assistant", "second"), (2, 0, "user", "### User: <</turn>"), (2, None, None, None),
    (3, 0, "User", "role in capitals: yes"), (4, 0, "a: b\\", ""), (5, 0, "user", "x</turn"), (5, 0, "user", "x</turn"), (5, 1, "assistant", "\\\\</turn>>"),
    (None, 0, "user", "no id"),
]


def test_conversations_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(0))
    out = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    by_id = defaultdict(list)
    for conv_id, turn, role, text in TURNS:
        by_id[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    assert set(out) == set(by_id)
    for conv_id, rows in by_id.items():
        said = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss = "".join(text for *_, role, text in sorted(rows) if role == "assistant")
        r = out[conv_id]
        assert (r["n_turns"], r["turns_sha256"]) == (len(rows), hashlib.sha256(said.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert {k for k, r in out.items() if r["valid_order"]} == {1}


def test_fingerprints_estimate_weighted_similarity(spark):
    rng = random.Random(1)
    words = ["w" * rng.randrange(1, 9) + str(i) for i in range(400)]
    a = [rng.choice(words) for _ in range(500)]
    texts = {0: " ".join(a), 1: " ".join(a[:300] + [rng.choice(words) for _ in range(200)]), 2: "\n".join(a), 3: "", 4: None, 5: "other thing"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(df, ["doc_id"], samples=256).collect()}

    def bag(t):
        return Counter({w: n * len(w) for w, n in Counter((t or "").split()).items()})

    true = sum((bag(texts[0]) & bag(texts[1])).values()) / sum((bag(texts[0]) | bag(texts[1])).values())
    pair = spark.createDataFrame([(prints[0], prints[1])], "a string, b string")
    assert abs(pair.select(fingerprints.likeness("a", "b", 256)).first()[0] - true) < 0.12
    assert prints[0] == prints[2] and prints[3] == prints[4] and prints[5] not in (prints[0], prints[3])


@pytest.mark.parametrize("run", [line_dedup.drop_repeated_lines, lambda d: fingerprints.fingerprints(d, ["doc_id"])])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_words_keep_their_weight(spark):
    """A word of 6000 letters outweighs 30 short ones, so texts that share it are alike and others are not."""
    words = [f"w{i}" for i in range(90)]
    texts = {1: ["x" * 6000, *words[:30]], 2: ["x" * 6000, *words[30:60]], 3: ["y" * 6000, *words[:30]]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(docs, ["doc_id"]).collect()}
    pairs = spark.createDataFrame([(found[1], found[2], found[3])], "a string, b string, c string")
    with_it, without = pairs.select(fingerprints.likeness("a", "b"), fingerprints.likeness("a", "c")).first()
    assert with_it > 0.8 and without < 0.2
