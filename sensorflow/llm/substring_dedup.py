"""Remove every byte that a long string repeated from an earlier place covers.

A string of ``LENGTH`` bytes is judged by itself: if it also starts earlier, in a
document of smaller id or further up, all its bytes go.  A suffix array finds equal
strings wherever they start, but only texts that lie together in one shard can be
compared, so equal strings must first be brought together:

1. Every string is known by an anchor, the piece of ``ANCHOR`` bytes of lowest hash
   in it.  Strings next to each other mostly share theirs and form a region.  Equal
   strings have equal anchors, so only regions whose anchor occurs twice matter.
2. Copies of one text, and copies of one region, are repeats as a whole; the first
   stays for comparison.
3. The regions that share an anchor but differ go to one shard.  Its suffix array is
   built by induced sorting, and where neighbours in it have ``LENGTH`` bytes in
   common, all but the earliest string are repeats.

Anchors that stand in very many different regions get no suffix array: their strings
are hashed one by one, and a grouped minimum finds the earliest of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import join_side, merged_runs, ranked, read_documents, slices, staged
from sensorflow.llm.hashing import range_hash, running_hash
from sensorflow.llm.suffixes import common_prefixes, suffix_array

LENGTH = 100
ANCHOR = 50
# Bytes of text under one suffix array.
SHARD_BYTES = 600_000
# Different regions of one anchor above which their strings are compared by hash.
MANY_REGIONS = 4_000
_CHUNK = 1 << 18
_SLICE_BYTES = 4 << 20
_PLACE = np.uint64((1 << 24) - 1)


def text_hash(data: bytes) -> bytes:
    """128 bits that stand for a whole text."""
    import xxhash

    return xxhash.xxh3_128_digest(data)


def regions(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each region: the hash of its anchor, that of its bytes, its start, and how many strings start in it."""
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), _CHUNK):  # chunks overlap, so that each string lies in one
        part = np.frombuffer(data[at : at + _CHUNK + LENGTH - 1], np.uint8)
        running = running_hash(part)
        n = len(part) - ANCHOR + 1
        pieces = range_hash(running, np.arange(n), np.arange(n) + ANCHOR)
        # The lowest hash in every string, leftmost if equal, by doubling the reach.
        lowest, reach, width = (pieces & ~_PLACE) | np.arange(n, dtype=np.uint64), 1, LENGTH - ANCHOR + 1
        while reach < width:
            step = min(reach, width - reach)
            lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
        anchor = (lowest & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        counts = np.diff(np.append(starts, len(anchor)))
        found.append((pieces[anchor[starts]], range_hash(running, starts, starts + counts + LENGTH - 1), starts + at, counts))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32))
    anchors, contents, starts, counts = map(np.concatenate, zip(*found))
    return anchors.view(np.int64), contents.view(np.int64), starts, counts.astype(np.int32)


def _all_regions(docs: DataFrame) -> DataFrame:
    """A row per document with its size, the hash of its text and its regions."""

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches, size=_SLICE_BYTES):
            data = [(t.as_py() or "").encode() for t in batch.column("text")]
            own = [regions(d) for d in data]
            columns = [np.concatenate(c) for c in zip(*own)] if own else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.int32)]
            items = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "start", "strings"])
            ends = np.cumsum([0, *(len(o[0]) for o in own)]).astype(np.int32)
            sizes, hashes = pa.array(map(len, data), pa.int64()), pa.array(map(text_hash, data), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, hashes, pa.ListArray.from_arrays(ends, items)], ["doc_id", "n_bytes", "text_id", "regions"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    region = "struct<anchor: long, content: long, start: long, strings: int>"
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {id_type}, n_bytes long, text_id binary, regions array<{region}>")


def repeated_strings(texts: list[bytes], order: np.ndarray) -> list[tuple[int, int, int]]:
    """``(text, start, end)`` of the bytes of repeated strings in ``texts``; ``order`` ranks the texts by place."""
    lengths = np.array([len(t) + 1 for t in texts])
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + 2
    begins = np.cumsum(lengths) - lengths
    symbols[begins + lengths - 1] = 1  # between texts
    symbols = np.append(symbols, np.uint16(0))
    suffixes = suffix_array(symbols, 258)
    shared = common_prefixes(symbols, suffixes)
    owner = np.append(np.repeat(np.arange(len(texts), dtype=np.int32), lengths), np.int32(0))
    offset = (np.arange(len(symbols)) - begins[owner]).astype(np.int32)
    whole = np.append(np.repeat(lengths - 1, lengths), 0) - offset >= LENGTH
    ranked = suffixes[whole[suffixes]]
    group = np.cumsum(shared[ranked] < LENGTH)
    place = order[owner[ranked]] * np.int64(1 << 32) + offset[ranked]
    earliest = np.full(int(group[-1]) + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, place)
    later = np.sort(ranked[place != earliest[group]])
    if not len(later):
        return []
    first = np.flatnonzero(np.diff(later, prepend=-2) != 1)  # strings that start side by side make one span
    last = np.append(first[1:], len(later)) - 1
    return list(zip(owner[later[first]].tolist(), offset[later[first]].tolist(), (offset[later[last]] + LENGTH).tolist()))


def _compare(shards: DataFrame) -> DataFrame:
    """Covered spans from regions with their ``bytes``, those of one anchor side by side."""

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def repeats(rows: list) -> pa.RecordBatch:
            order = np.empty(len(rows), np.int64)
            order[np.lexsort(([r[2] for r in rows], [r[1] for r in rows]))] = np.arange(len(rows))
            spans = [(rows[i][1], rows[i][2] + a, rows[i][2] + b) for i, a, b in repeated_strings([r[3] for r in rows], order)]
            columns = zip(*spans) if spans else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["rank", "start", "end"])

        rows, size = [], 0
        for batch in slices(batches, size=_SLICE_BYTES):
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "rank", "start", "bytes"))):
                if size >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield repeats(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield repeats(rows)

    return shards.mapInArrow(search, "rank long, start long, end long")


def _cut_regions(docs: DataFrame, wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``anchor``, ``many``, ``rank``, ``start`` and ``bytes`` of the ``wanted`` regions."""
    lists = wanted.groupBy("rank").agg(F.collect_list(F.struct("anchor", "many", "start", "strings")).alias("items"))
    lists = lists.join(texts, "rank").select("rank", "text_id", "first_id", "items")

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches, size=_SLICE_BYTES):
            rows = []
            for text, text_id, rank, items in zip(*(batch.column(c) for c in ("text", "text_id", "rank", "items"))):
                data = (text.as_py() or "").encode()
                if text_hash(data) != text_id.as_py():
                    continue  # another text of a repeated id
                for i in items.as_py():
                    part = data[i["start"] : i["start"] + i["strings"] + LENGTH - 1]
                    rows.append((i["many"], i["anchor"], rank.as_py(), i["start"], part))
            if rows:
                many, *numbers, parts = map(list, zip(*rows))
                columns = [pa.array(many), *(pa.array(n, pa.int64()) for n in numbers), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["many", "anchor", "rank", "start", "bytes"])

    # The lists grow with the texts, so both are shuffled, at any size.
    joined = docs.select("doc_id", "text").join(lists.hint("merge"), F.col("doc_id").eqNullSafe(F.col("first_id")))
    return joined.select("text", "text_id", "rank", "items").mapInArrow(cut, "many boolean, anchor long, rank long, start long, bytes binary")


def _later_strings(regions: DataFrame) -> DataFrame:
    """Covered spans from regions with their ``bytes``: every string but the earliest of its hash, without a task per string."""

    def split(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches, size=_SLICE_BYTES):
            found = []
            for rank, start, part in zip(*(batch.column(c).to_pylist() for c in ("rank", "start", "bytes"))):
                at = np.arange(len(part) - LENGTH + 1)
                own = range_hash(running_hash(np.frombuffer(part, np.uint8)), at, at + LENGTH).view(np.int64)
                found.append((own, np.full(len(at), rank), at + start))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["string", "rank", "start"])

    strings = staged(regions.mapInArrow(split, "string long, rank long, start long"), "substring-strings")
    firsts = strings.groupBy("string").agg(F.min(F.struct("rank", "start")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    side = join_side(staged(firsts.select("string", "first"), "substring-firsts"), 40)
    later = strings.join(side, "string").where(F.struct("rank", "start") != F.col("first"))
    return later.select("rank", "start", (F.col("start") + LENGTH).alias("end"))


def covered_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_id`` and the merged ``runs`` of covered bytes, for documents that have any."""
    rows = staged(_all_regions(docs), "substring-regions")
    # Texts in the order of their first document: a number that stands for both in all that follows.
    texts = rows.groupBy("text_id").agg(F.min(F.struct("doc_id")).alias("first")).select("text_id", F.col("first.doc_id").alias("first_id"))
    texts = staged(ranked(texts, F.col("first_id"), F.col("text_id"), name="substring-order"), "substring-texts")
    side = join_side(texts.withColumnRenamed("text_id", "own_text"), 64)
    placed = rows.join(side, F.col("text_id") == F.col("own_text"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))

    anchors = placed.where(is_first).select(F.explode("regions.anchor").alias("shared"))
    anchors = staged(anchors.groupBy("shared").count().where("count > 1").select("shared"), "substring-anchors")
    parts = placed.where(is_first).select("rank", F.explode("regions").alias("r")).select("rank", "r.*")
    parts = parts.join(join_side(anchors, 16), F.col("anchor") == F.col("shared")).drop("shared")

    # Equal regions: the first stays.
    kinds = parts.groupBy("anchor", "content").agg(F.min(F.struct("rank", "start", "strings")).alias("f"), F.count("*").alias("copies"))
    kinds = staged(kinds.select("anchor", "content", "copies", "f.*"), "substring-kinds")
    firsts = kinds.where("copies > 1").select("anchor", "content", F.struct("rank", "start").alias("first"))
    repeats = parts.join(firsts, ["anchor", "content"]).where(F.struct("rank", "start") != F.col("first"))
    repeats = repeats.select("rank", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))

    # Different regions with one anchor: compare their strings.
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(several, "anchor").select("anchor", "rank", "start", "strings", (F.col("kinds") > MANY_REGIONS).alias("many"))
    # Cut once for both ways of comparing, because it shuffles the texts.
    parted = staged(_cut_regions(docs, wanted, texts), "substring-compared")
    shards = parted.where("not many").drop("many").repartition("anchor").sortWithinPartitions("anchor")
    spans = repeats.unionByName(_compare(shards))
    many = parted.where("many")
    if not many.isEmpty():
        spans = spans.unionByName(_later_strings(many))
    runs = merged_runs(spans, "rank").join(texts, "rank")
    runs = runs.select(F.col("first_id").alias("doc_id"), "text_id", "runs")

    # Later copies of a whole text go from end to end.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    copies = placed.where(~is_first & (F.col("n_bytes") >= LENGTH)).select("doc_id", "text_id", whole.alias("runs")).distinct()
    return runs.unionByName(copies)


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of every document.

    Null texts are empty, and texts shorter than ``LENGTH`` stay whole.  Rows that
    repeat an id and its text count as one document and all keep their bytes.  A
    null id comes before all others.  Other columns are ignored.  Cuts may part a character,
    so ``kept`` is binary.
    """
    runs = covered_spans(docs).groupBy(F.col("doc_id").alias("run_id")).agg(F.collect_list(F.struct("text_id", "runs")).alias("cuts"))
    runs = staged(runs, "substring-runs")
    total = runs.agg(F.sum(F.aggregate("cuts", F.lit(0), lambda n, c: n + F.size(c["runs"])))).first()[0] or 0
    side = join_side(runs, 48 + 24 * total // max(1, runs.count()))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches, size=_SLICE_BYTES):
            out = []
            for text, cuts in zip(batch.column("text"), batch.column("cuts")):
                data, gone = (text.as_py() or "").encode(), []
                for c in cuts.as_py() or []:
                    if c["text_id"] == text_hash(data):
                        gone = [(r["start"], r["end"]) for r in c["runs"]]
                ends, starts = [0, *(b for _, b in gone)], [*(a for a, _ in gone), len(data)]
                out.append((len(data), sum(b - a for a, b in gone), len(gone), b"".join(data[a:b] for a, b in zip(ends, starts))))
            columns = [pa.array([r[k] for r in out], pa.int64() if k < 3 else pa.binary()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select("doc_id", "text").join(side, F.col("doc_id").eqNullSafe(F.col("run_id")), "left").select("doc_id", "text", "cuts")
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier, as counts and a digest."""
    out = drop_repeated_strings(read_documents(spark, folder))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
