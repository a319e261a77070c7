"""Find stretches of words that repeat themselves at once, and keep one turn of each.

A run is a stretch in which words ``period`` apart are equal, for at least four
periods and six words, as long as it goes.  Its first word and the word one period on
start suffixes of the text that agree for the rest of the run.  So the suffixes of each
text are sorted, and neighbours in that order are united from the longest common
prefix down.  Each class keeps its positions in order.  Two positions that become
neighbours in a class agree for exactly the present length; if that covers three times
their distance, they lie in a run, and if the words before them differ, they start it.

Only words whose next five occur again in their text can start such a pair; most
texts have none, and no others are sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import slices
from sensorflow.llm.hashing import mixed
from sensorflow.llm.suffixes import common_prefixes

TURNS = 4
LEAST_WORDS = 6
# Shortest agreement of two suffixes that can belong to a run.
LEAST_SHARED = LEAST_WORDS - 1
# Bytes of text whose words are numbered at a time; a longer text is taken alone.
GROUP_BYTES = 4 << 20

RUN = "struct<start: long, length: long, period: long>"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``symbols`` in order, by doubling the length they are sorted by."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.append(True, symbols[order[1:]] != symbols[order[:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[n] = -1
    reach = 1
    while True:
        # Only suffixes that still share their rank are sorted again, each within its rank's places.
        counts = np.bincount(rank[:n], minlength=n)
        open_ = np.flatnonzero(counts[rank[:n]] > 1)
        if not len(open_):
            return np.argsort(rank[:n], kind="stable")
        own, following = rank[open_], rank[np.minimum(open_ + reach, n)]
        by = np.lexsort((following, own))
        own, following = own[by], following[by]
        at = np.arange(len(by))
        group = np.append(True, own[1:] != own[:-1])
        part = group | np.append(True, following[1:] != following[:-1])
        head = np.maximum.accumulate(np.where(group, at, 0))
        rank[open_[by]] = own + np.maximum.accumulate(np.where(part, at, 0)) - head
        reach *= 2


def united_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``symbols``, in no order."""
    order = suffix_order(symbols)
    shared = common_prefixes(symbols, order)[order]
    edges = np.flatnonzero(shared >= LEAST_SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    words = symbols.tolist()
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    found = []

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for a, b, length in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist()):
        a, b = root(a), root(b)
        few, many = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        parent[a] = b
        last = len(few) - 1
        for i, x in enumerate(few):
            k = bisect(many, x)
            pairs = []
            if k and (i == 0 or few[i - 1] < many[k - 1]):
                pairs.append((many[k - 1], x))
            if k < len(many) and (i == last or many[k] < few[i + 1]):
                pairs.append((x, many[k]))
            for start, other in pairs:
                period = other - start
                if length >= (TURNS - 1) * period and length + period >= LEAST_WORDS:
                    if start == 0 or words[start - 1] != words[other - 1]:
                        found.append((start, length + period, period))
        if last < 8:
            for x in few:
                insort(many, x)
        else:
            many += few
            many.sort()
        members[b] = many
    return found


def _repeating(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The texts in which some ``LEAST_SHARED`` words in a row occur twice, by number."""
    n = len(codes) - LEAST_SHARED + 1
    if n < 2:
        return np.zeros(0, np.int64)
    keys = mixed(owner[:n].astype(np.uint64))
    for i in range(LEAST_SHARED):
        keys = mixed(keys + codes[i : i + n].astype(np.uint64))
    inside = np.flatnonzero(owner[:n] == owner[LEAST_SHARED - 1 :])
    keys = keys[inside]
    order = np.argsort(keys)
    again = keys[order[1:]] == keys[order[:-1]]
    return np.unique(owner[inside[order[1:][again]]])


def _runs_by_text(texts) -> tuple[list, list]:
    """For an Arrow array of texts: the sorted runs of each, and its words without repeated turns."""
    import pyarrow as pa
    import pyarrow.compute as pc

    split = pc.ascii_split_whitespace(texts)
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(words, "")
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    keep = np.ones(len(words), bool)
    runs: list[list] = [[] for _ in range(len(texts))]
    repeating = _repeating(codes, owner)
    if len(repeating):
        # Words of different texts get different symbols, so no suffix agrees beyond its text.
        chosen = np.isin(owner, repeating)
        places = np.flatnonzero(chosen)
        symbols = owner[places].astype(np.int64) * len(coded.dictionary) + codes[places]
        for start, length, period in united_runs(np.unique(symbols, return_inverse=True)[1]):
            at = int(places[start])
            text = int(owner[at])
            runs[text].append((at - int(bounds[text]), length, period))
            keep[at + period : at + length] = False
    kept = words.filter(pa.array(keep))
    ends = np.concatenate([[0], np.cumsum(keep)])[bounds].astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), kept), " ")
    return [sorted(r) for r in runs], joined


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` (first word, words, period) and the ``collapsed`` text of every row.

    Words are what white space of ASCII parts.  ``runs`` are ordered by start and
    period.  ``collapsed`` joins by one space the words that no run holds after its first
    period.  A null or blank text has no runs and an empty ``collapsed``.  Repeated rows
    and ids are read row by row; other columns are ignored.
    """

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
        for batch in slices(batches, 2000):
            texts = batch.column("text").fill_null("")
            sizes = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + GROUP_BYTES, "right")) - 1)
                found, collapsed = _runs_by_text(texts.slice(at, to - at))
                items = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found], pa.list_(run))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, to - at), items, collapsed], ["doc_id", "runs", "collapsed"])
                at = to

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the number of runs, the one of most turns, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # The first of equal ones stays, and runs come by start and period.
    none = F.lit(None).cast(RUN)
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.aggregate("runs", none, lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    found = found.withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*", F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
