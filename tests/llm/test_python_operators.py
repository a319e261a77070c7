"""Byte-level BPE, page archives, language identification and the pipeline."""

import hashlib
import os
import random
import struct
import zipfile

import pytest
from pyspark.sql import functions as F

from sensorflow.llm import archives, byte_bpe, language

PIECES = ["a", "aa", "th", "e ", "  ", "\x1c", "\x85", "é", "ß", "\n", "'s", "'", "12", "!!!", "==", "   \n", "日本", "😀", "ing", "Tion", " ", "X", " x", "½"]


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.PrefixEncoder(byte_bpe.parse_ranks(byte_bpe.read_ranks()))


def test_tokens_equal_those_of_the_public_library(spark, encoder):
    import tiktoken

    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(3000)] + [None, "", "x" * 5000, "<|endoftext|>"]
    df = spark.createDataFrame([(2**60 + i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, decoded binary")
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(df, byte_bpe.read_ranks()), byte_bpe.read_ranks()).collect():
        text = texts[r["doc_id"] - 2**60] or ""
        ids = plain.encode_ordinary(text)
        assert bytes(r["token_ids"]) == struct.pack(f"<{len(ids)}I", *ids) and bytes(r["decoded"]) == text.encode()


def test_appends_and_edits_equal_encoding_anew(encoder):
    rng = random.Random(9)
    for _ in range(300):
        data = bytes(rng.choices(b"aeinorst -\xc3\xa9", k=rng.randrange(1, 400)))
        cut = rng.randrange(len(data))
        table = encoder.append(data, encoder.append(data[:cut], [-1]))
        assert table == encoder.append(data, [-1])
        start = rng.randrange(len(data))
        stop, new = min(len(data), start + rng.randrange(5)), bytes(rng.choices(b"thes", k=rng.randrange(5)))
        changed, edited = encoder.edit(data, table, start, stop, new)
        assert changed == data[:start] + new + data[stop:] and edited == encoder.append(changed, [-1])


def test_pages_come_back_from_archives(spark):
    big, other = "<p>é</p>" * 200, "<b>\r\n\r\n</b>" * 100
    pages = {1: big, 2: big, 3: None, 4: "", 5: "<p>small</p>", 6: "<p>small</p>", 9: big, 10: other, 2**60 + 1: other}
    df = spark.createDataFrame([(i, f"http://a.example/é {i}\r\nX: y", h) for i, h in pages.items()], "page_id long, url string, html string")
    written = archives.write_archives(df.withColumn("digest", F.lit(0)).coalesce(2), per_archive=3)
    assert written.agg(F.sum("records")).first()[0] == len(pages) and written.count() >= 3
    got = {int(r["page_id"]): r for r in archives.read_records(archives.list_records(written)).collect()}
    assert set(got) == set(pages)
    first = {1: 9, 2: 9, 10: 2**60 + 1}
    for i, html in pages.items():
        assert got[i]["digest"] == hashlib.sha1((html or "").encode()).hexdigest()
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", str(first[i])) if i in first else ("response", None))
        assert i in first or bytes(got[i]["payload"]) == (html or "").encode()
    assert archives.read_records(archives.list_records(archives.write_archives(df.where("false")))).count() == 0


def test_directories_with_64_bit_fields(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("one", b"1" * 50)
        z.writestr("zwei/é", b"2" * 70, zipfile.ZIP_DEFLATED)
        z.comment = b"made up"
    data = path.read_bytes()
    one, two = archives.zip_members(lambda at, n: data[at : at + n], len(data))
    assert (one.name, two.name, one.stored, two.stored) == ("one", "zwei/é", True, False)
    assert data[one.offset : one.offset + one.size] == b"1" * 50


def test_languages_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    model = language.fit_trigrams(docs.where("doc_id % 2 = 0"))
    held = language.document_evidence(docs.where("doc_id % 2 = 1").withColumn("lang", F.lit(None).cast("string")))
    found = language.identify(held, model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("language = lang").count() >= 0.97 * found.count()


def test_declarations_and_hosts_decide_unclear_texts(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    model = language.fit_trigrams(docs)
    known = language.document_evidence(docs).withColumn("host", F.concat(F.lit("h-"), "declared")).withColumn("id", F.lit(2**60 + 1))
    unclear = spark.createDataFrame([(-1, "de", "de", "h-de"), (-2, "de", None, "h-fr"), (-3, "", "de", "h-de"), (-4, None, None, None)], "doc_id long, text string, declared string, host string")
    rows = known.unionByName(unclear.withColumn("suffix", F.lit(None).cast("string")).withColumn("id", F.lit(2**60 + 1)))
    found = {r["doc_id"]: r for r in language.identify(rows, model).where("doc_id < 0").collect()}
    assert [found[i]["language"] for i in (-1, -2)] == ["de", "fr"]
    assert not found[-3]["kept"] and found[-4]["language"] == language.UNKNOWN and found[-4]["id"] == 2**60 + 1


def test_blank_texts_between_others_have_no_language(spark, small_dir):
    model = language.fit_trigrams(spark.read.parquet(os.path.join(small_dir, "documents.parquet")))
    texts = ["the and of", "", "the and of", " \n\u00a0", None, "the and of"]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], "id int, text string, declared string, host string, suffix string")
    found = language.identify(rows.coalesce(1), model).orderBy("id").collect()
    assert [r["kept"] for r in found] == [True, False, True, False, False, True]


def test_without_labels_every_text_stays(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "one text", None, "s"), (2, " ", None, "s"), (3, "another", None, "s")], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, "und"), (3, "und")]


def test_texts_in_no_known_language_are_rejected(spark, small_dir):
    model = language.fit_trigrams(spark.read.parquet(os.path.join(small_dir, "documents.parquet")))
    rng = random.Random(3)
    # Made up for the test: encoded data and a language without labels.
    texts = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=400)), "Съешь же ещё этих мягких французских булок", "the and of that"]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], "id int, text string, declared string, host string, suffix string")
    assert [r["kept"] for r in language.identify(rows, model).orderBy("id").collect()] == [False, False, True]


def test_pipeline_keeps_one_of_each_group(spark, small_dir, data_root):
    import corpus_pipeline

    for folder in (small_dir, os.path.join(data_root, "odd")):
        out = corpus_pipeline.run(spark, folder)
        assert set(out.columns) == {"doc_id", "source", "lang", "token_ids", "n_tokens"} and out.count() > 0
        assert out.where("n_tokens = 0 or lang is null").count() == 0
    docs = spark.createDataFrame([], spark.read.parquet(os.path.join(small_dir, "documents.parquet")).schema)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0


def test_repeated_pages_are_reported_once_each(spark, tmp_path):
    big = "<p>copy</p>" * 200
    rows = [(1, "http://a.example/", big), (2, "http://b.example/", big), (2, "http://b.example/", big), (3, "http://c.example/", None), (3, "http://c.example/", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = archives.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"], r["payload_bytes"]) for r in got) == sorted((i, len(h or "")) for i, _, h in rows)
    assert {r["payload_digest"] for r in got} == {hashlib.sha1((h or "").encode()).hexdigest() for *_, h in rows}
