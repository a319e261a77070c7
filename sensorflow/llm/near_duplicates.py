"""N-gram Jaccard join: groups of documents whose sets of five-word shingles nearly agree.

Two documents link when they share at least 80% of their joint shingles.

1. Equal sets are one node.  A node sends out its shingles of lowest hash, a little
   more than the fifth in which it may differ from a partner, so any two linked
   nodes send several shingles in common.
2. How many nodes sent each shingle is counted over the whole corpus.  Nodes that
   share too few drop out; the others keep their rarest ones, of which linked
   nodes share at least one.  Common passages thus bring no documents together.
3. Nodes connected by those shingles are searched together.  A query must occur in
   at least T inverted lists: a heap merges the short lists, and only candidates
   that can still reach T are looked up in the long ones by binary search.  Nodes
   already connected are not compared again.

Large groups are searched in blocks of bounded size, whose components are then
joined through some members of each.  Where several components remain, their nodes
are connected anew by the rarest of all their shingles, which parts documents that
have no more than a passage in common.  In what still hangs together, every node
outside the largest component is searched against all others, one block of queries
and one block of members at a time.  No pair of documents is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import join_side, read_documents, slices, staged
from sensorflow.llm.hashing import mixed, range_hash, running_hash
from sensorflow.operators.components import connected_components

WORDS = 5
PERCENT = 80
# Shingles of the documents searched together in one block.
BLOCK_SHINGLES = 1_000_000
# Members by which the components of different blocks are first compared.
DELEGATES = 16
# Inverted lists longer than this are probed instead of merged.
LONG_LIST = 32
# Likely partners that a query is compared with before its lists are merged.
FIRST_TRIES = 8

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of a text's shingles, A-Z in lower case.

    Every word's hash is cut out of one running polynomial hash of the text.  A
    text of fewer words is one shingle; one without words has none.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64)
    word = range_hash(running_hash(data), starts, ends)
    n = max(1, len(word) - words + 1)
    total = np.full(n, len(word) if len(word) < words else words, np.uint64)
    for k in range(min(words, len(word))):
        total = mixed(total + word[k : k + n])
    return np.unique(total.view(np.int64))


def needed(n):
    """Shingles that a set of ``n`` must share with any partner."""
    return (n * PERCENT + 99) // 100


def sent(n: int) -> int:
    """How many of its ``n`` shingles a node sends out: so many that partners have ``1 + n // 10`` in common."""
    return n - needed(n) + 1 + n // 10


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (a hash of the set, null if empty) and the shingles ``sent``."""

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import xxhash

        for batch in slices(batches):
            sizes, nodes, low = [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py())
                sizes.append(len(own))
                nodes.append(np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).astype(np.int64) if len(own) else None)
                low.append(own[: sent(len(own))] if len(own) else own)
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, low)]).astype(np.int32), np.concatenate(low) if low else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists], ["doc_id", "n_shingles", "node", "sent"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {id_type}, n_shingles long, node long, sent array<long>")


def candidate_groups(rows: DataFrame) -> DataFrame:
    """``node`` and ``component``: nodes connected by rare shingles.

    ``rows`` has a ``node`` and one ``shingle`` of it each, and in ``common`` how many
    of these the node has in common with any partner at least.
    """
    counts = rows.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = rows.join(counts, "shingle")
    own = Window.partitionBy("node")
    rare = shared.withColumn("place", F.row_number().over(own.orderBy("holders", "shingle")))
    rare = rare.withColumn("shared", F.count("*").over(own)).where(F.col("place") <= F.col("shared") - F.col("common") + 1)
    rare = staged(rare.select("node", "shingle"), "near-rare")
    firsts = rare.groupBy("shingle").agg(F.min("node").alias("first"), F.count("*").alias("holders")).where("holders > 1")
    return connected_components(rare.join(firsts, "shingle").select("node", "first").distinct())


class Postings:
    """Inverted lists of the ``sets`` of a block, each read up to a query's own entry.

    Most members of a long list usually end up in one group.  A query of that group
    reads only the others, so a large group of copies is not read again by each copy.
    """

    def __init__(self, sets: list[np.ndarray], group: np.ndarray):
        self.group, sizes = group, np.array([len(s) for s in sets])
        _, self.lists = np.unique(np.concatenate(sets), return_inverse=True)
        by_list = np.argsort(self.lists, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), sizes)[by_list]
        self.places = np.empty_like(by_list)
        self.places[by_list] = np.arange(len(by_list))
        counts = np.bincount(self.lists)
        self.heads, self.ends = np.cumsum(counts) - counts, np.cumsum(sizes)
        self.homes: dict[int, tuple[int, list[int], int]] = {}
        self.read_to: dict[int, int] = {}

    def before(self, q: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The query's lists and where the part before its own entry starts and ends in ``owners``."""
        mine = slice(self.ends[q] - size, self.ends[q])
        return self.lists[mine], self.heads[self.lists[mine]], self.places[mine]

    def others(self, at: int, start: int, end: int, own: int) -> list[int] | np.ndarray:
        """Members of a list from ``start`` to ``end``, mostly without those in the group ``own``."""
        if end - start <= LONG_LIST:
            return self.owners[start:end]
        one, rest, until = self.homes.get(at, (0, [], 0))
        if end > until:
            # Each time a list has doubled, see anew which group most of it is in.
            members = self.owners[start:end]
            groups, first, times = np.unique(self.group[members], return_index=True, return_counts=True)
            most = np.argmax(times)
            one, rest = int(members[first[most]]), members[self.group[members] != groups[most]].tolist()
            self.homes[at] = one, rest, 2 * end - start
        else:
            rest.extend(c for c in self.owners[self.read_to[at] : end].tolist() if self.group[c] != self.group[one])
        self.read_to[at] = end
        return rest if self.group[one] == own else self.owners[start:end]


def linked_labels(sets: list[np.ndarray], labels: np.ndarray, asks: np.ndarray) -> list[tuple[int, int]]:
    """Search a block: pairs of ``labels`` that a link between two of its ``sets`` joins.

    ``asks`` marks the sets that are searched for; the others are only found.  Each
    query is compared with the sets before it, the others being first of all.
    """
    order = np.argsort(asks, kind="stable")
    sets, sizes = [sets[i] for i in order], np.array([len(sets[i]) for i in order])
    names, group = np.unique(labels[order], return_inverse=True)
    members = dict(enumerate(np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])))
    index, found = Postings(sets, group), []

    def common(shingles: np.ndarray, c: int) -> int:
        where = np.searchsorted(sets[c], shingles)
        return int(np.count_nonzero(sets[c][np.minimum(where, sizes[c] - 1)] == shingles))

    def join(q: int, c: int, both: int) -> None:
        """Unite the groups of two sets if the ``both`` shingles they have in common are enough."""
        if 100 * both >= PERCENT * (int(sizes[q] + sizes[c]) - both):
            small, large = sorted((int(group[q]), int(group[c])), key=lambda g: len(members[g]))
            found.append((int(names[small]), int(names[large])))
            group[members[small]] = large
            members[large] = np.concatenate([members[large], members.pop(small)])

    for q in range(len(sets) - int(np.count_nonzero(asks)), len(sets)):
        wanted = needed(int(sizes[q]))
        lists, starts, ends = index.before(q, sizes[q])
        held = np.flatnonzero(ends > starts)
        if len(held) < wanted:
            continue
        # Sets that often come last before the query are likely to be partners.
        recent = ends[held] - np.arange(1, FIRST_TRIES + 1)[:, None]
        last, times = np.unique(index.owners[recent[recent >= starts[held]]], return_counts=True)
        for c in last[np.argsort(-times, kind="stable")[:FIRST_TRIES]]:
            if group[c] != group[q]:
                join(q, c, common(sets[q], c))
        places = zip(held.tolist(), lists[held].tolist(), starts[held].tolist(), ends[held].tolist())
        read = [(i, m) for i, at, start, end in places if len(m := index.others(at, start, end, group[q]))]
        if len(read) < wanted:
            continue
        # The longest lists are set aside, fewer than T of them, so that every result is still met in a short one.
        read.sort(key=lambda r: len(r[1]))
        aside = min(wanted - 1, sum(len(m) > LONG_LIST for _, m in read))
        short, probes = read[: len(read) - aside], sets[q][sorted(i for i, _ in read[len(read) - aside :])]
        for c, run in groupby(merge(*(np.asarray(m).tolist() for _, m in short))):
            met = sum(1 for _ in run)
            if met >= wanted - aside and group[c] != group[q] and sizes[c] >= wanted and needed(sizes[c]) <= sizes[q]:
                join(q, c, met + common(probes, c))
    return found


def search_blocks(rows: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between labels, from rows of ``component``, ``block``, ``label``, ``asks`` and ``shingles``."""

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def read() -> Iterator:
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("component", "block", "label", "asks")]
                yield from zip(zip(*columns[:2]), *columns[2:], (s.values.to_numpy() for s in batch.column("shingles")))

        for _, block in groupby(read(), key=lambda row: row[0]):
            _, labels, asks, sets = zip(*block)
            if len(sets) > 1 and (found := linked_labels(list(sets), np.array(labels), np.array(asks))):
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keys = ["component", "block"]
    rows = rows.select(*keys, "label", "asks", "shingles").repartition(*keys).sortWithinPartitions(*keys)
    return staged(rows.mapInArrow(search, "a long, b long"), "near-links")


def _relabelled(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Give each row's ``label`` the smallest label that ``links`` connect it with."""
    joined = connected_components(links).select(F.col("node").alias("label"), F.col("component").alias("lowest"))
    return staged(nodes.join(joined, "label", "left").withColumn("label", F.coalesce("lowest", "label")).drop("lowest"), "near-labels")


def _in_blocks(rows: DataFrame, block: str, blocks: str, salt: int) -> DataFrame:
    """Deal each component's rows into ``blocks`` of about ``BLOCK_SHINGLES``; ``block`` is the number of a row's own."""
    size = F.size("shingles").cast("long")
    totals = rows.groupBy("component").agg(F.ceil(F.sum(size) / BLOCK_SHINGLES).alias(blocks))
    return rows.join(totals, "component").withColumn(block, F.pmod(F.xxhash64("node", F.lit(salt)), F.col(blocks)))


def exact_components(sets: DataFrame) -> DataFrame:
    """``node`` and ``label`` from nodes with their candidate ``component`` and whole ``shingles``."""
    placed = staged(_in_blocks(sets, "block", "blocks", 0), "near-sets")
    yes = F.lit(True).alias("asks")
    links = search_blocks(placed.select("component", "block", F.col("node").alias("label"), yes, "shingles"))
    labels = _relabelled(placed.select("component", "node", "block", "blocks", F.col("node").alias("label")), links)
    large = labels.where("blocks > 1")
    if large.isEmpty():
        return labels.select("node", "label")

    # Components of different blocks: compare some members of each, in blocks again.
    turn = F.row_number().over(Window.partitionBy("component", "block", "label").orderBy(F.xxhash64("node")))
    delegates = large.withColumn("turn", turn).where(F.col("turn") <= DELEGATES).select("node", "label")
    whole = placed.where("blocks > 1").select("component", "node", "shingles")
    some = _in_blocks(whole.join(delegates, "node"), "block", "blocks", 1)
    labels = _relabelled(labels, search_blocks(some.select("component", "block", "label", yes, "shingles")))

    # Groups still in several components: see which of their nodes can link at all.
    several = labels.where("blocks > 1").groupBy("component").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
    several = staged(several.select("component"), "near-several")
    if several.isEmpty():
        return labels.select("node", "label")
    whole = whole.join(several, "component", "left_semi").select("node", "shingles")
    common = F.floor((F.size("shingles").cast("long") * PERCENT + 99) / 100).alias("common")
    groups = candidate_groups(whole.select("node", common, F.explode("shingles").alias("shingle")))
    groups = staged(groups.join(labels.select("node", "label"), "node"), "near-regrouped")

    # Search every node outside its group's largest component against all members.
    sizes = groups.groupBy("component", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("component").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("labels"))
    members = whole.join(groups.join(largest.where("labels > 1"), "component"), "node")
    members = staged(_in_blocks(members, "block", "blocks", 2), "near-members")
    asked = _in_blocks(members.where("label != largest"), "part", "parts", 3)
    parts = asked.select("component", "parts").distinct()

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    # A block of the search is one part of the queries with one block of the members.
    both = (F.col("part") * F.col("blocks") + F.col("block")).alias("block")
    asked = asked.withColumn("block", every("blocks")).select("component", both, "label", yes, "shingles")
    members = members.join(parts, "component").withColumn("part", every("parts"))
    members = members.select("component", both, "label", F.lit(False).alias("asks"), "shingles")
    return _relabelled(labels, search_blocks(members.unionByName(asked))).select("node", "label")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id linked to it.

    Null and empty texts, and those of white space only, link with nothing.  Rows
    that repeat an id and its text stay separate rows of one group.  Other columns are ignored.
    """
    rows = staged(shingle_sets(docs), "near-shingles")
    narrow = rows.select("doc_id", "n_shingles", "node")
    filled = rows.where("node is not null")
    # One row per distinct set; its smallest id tells where to find the text again.
    firsts = staged(filled.groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")).alias("f")).select("node", F.col("f.doc_id").alias("first_id")), "near-nodes")
    side = join_side(firsts.withColumnRenamed("node", "own"), 32)
    nodes = filled.join(side, (F.col("node") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).select("node", "n_shingles", "sent")
    # What partners have in common at least: the smallest possible partner's 1 + n // 10.
    common = (1 + F.floor((F.col("n_shingles") * PERCENT + 99) / 1000)).alias("common")
    groups = staged(candidate_groups(nodes.select("node", common, F.explode("sent").alias("shingle"))), "near-candidates")

    wanted = staged(groups.join(firsts, "node"), "near-wanted").withColumnRenamed("node", "wanted")
    texts = docs.select("doc_id", "text").join(join_side(wanted, 40), F.col("doc_id").eqNullSafe(F.col("first_id")))

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import xxhash

        for batch in slices(batches):
            sets = [shingles(t.as_py()) for t in batch.column("text")]
            nodes = [np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64) for s in sets]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets) if sets else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("wanted"), batch.column("component"), pa.array(nodes, pa.int64()), lists], ["node", "component", "found", "shingles"])

    sets = texts.select("wanted", "component", "text").mapInArrow(read, "node long, component long, found long, shingles array<long>")
    labels = exact_components(sets.where("node = found").drop("found").dropDuplicates(["node"]))

    grouped = staged(narrow.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "near-grouped")
    lowest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    out = grouped.join(lowest, "label", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by near-equal shingle sets."""
    return near_duplicate_groups(read_documents(spark, folder))
