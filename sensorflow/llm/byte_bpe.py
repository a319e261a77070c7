"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one BPE encoding, so it is enough to
store each prefix's last token: the encoding is read by walking back.  The last
token of a longer prefix is the one vocabulary entry that ends there and may stand
after the last token of the prefix before it.  Appending bytes only adds entries,
and after an edit only the entries near it change.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from sensorflow.llm.common import read_documents, slices

# How text is split before encoding; no token crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 800_000


class PrefixEncoder:
    """Encodes bytes with the merge order given by ``ranks`` (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self._pairs: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes this one: join the adjacent pair of lowest rank until two are left."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """What stands at a token's right or left edge while it is built, each with the rank that ends it."""
        if (token, right) not in self._edges:
            part, stages, end = self.bytes_of[token], [], len(self.ranks)
            while True:
                stages.append((part, end))
                if len(part) == 1:
                    break
                end, part = self.ranks[part], self.halves(part)[right]
            self._edges[token, right] = stages
        return self._edges[token, right]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand after ``before`` (-1: at the start) in an encoding.

        It can't if, at some stage of building both, the parts that touch would
        join each other before either joins its own neighbour.  Of equal merges
        the left one comes first.
        """
        known = self._pairs.get((before, token))
        if known is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            known = before < 0 or not any(
                self.ranks.get(a + b, len(self.ranks)) < min(a_ends, b_ends + 1)
                for a, a_ends in self.edge(before, True)
                for b, b_ends in self.edge(token, False)
            )
            self._pairs[before, token] = known
        return known

    def append(self, data: bytes, last: list[int], stop: int | None = None) -> list[int]:
        """Extend ``last``, which covers a beginning of ``data``, to ``stop`` or the end.  ``last[0]`` is -1."""
        token_of, pairs, longest = self.ranks.get, self._pairs, self.longest
        for end in range(len(last), (len(data) if stop is None else stop) + 1):
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = token_of(data[start:end])
                if token is not None:
                    fits = pairs.get((last[start], token))
                    if fits or fits is None and self.may_follow(last[start], token):
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return last

    def edit(self, old: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``old[start:stop]`` by ``new`` and update the table near the edit only.

        Once as many entries in a row as the longest token has bytes agree with
        the old table, all later ones agree too and are taken over.
        """
        data, table, shift = old[:start] + new + old[stop:], last[: start + 1], len(new) - (stop - start)
        agree = 0
        for end in range(start + 1, len(data) + 1):
            self.append(data, table, end)
            past = end - shift > stop and end > start + len(new)
            agree = agree + 1 if past and table[end] == last[end - shift] else 0
            if agree >= self.longest:
                return data, table + last[end - shift + 1 :]
        return data, table

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        out, end = [], len(last) - 1
        while end:
            out.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.tokens(self.append(data, [-1]))


class _Pieces(dict):
    """Pieces of text to their ids as little-endian unsigned 32-bit integers, filled on demand."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = b"".join(i.to_bytes(4, "little") for i in self.encoder.encode(piece.encode()))
        if len(packed) < 1024:
            self[piece] = packed
        return packed


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


_WORKER: dict[str, _Pieces] = {}


def _pieces(content: bytes, digest: str) -> _Pieces:
    """The worker's table for one vocabulary, kept between tasks."""
    if digest not in _WORKER:
        _WORKER.clear()
        _WORKER[digest] = _Pieces(PrefixEncoder(parse_ranks(content)))
    return _WORKER[digest]


@lru_cache
def splitter() -> Callable[[str], list[str]]:
    """Split a text by ``SPLIT``.

    Texts in Latin script, with no character from U+0250 on, go through the
    standard library's faster engine with the same classes written out.
    """
    import regex

    latin = [chr(i) for i in range(0x250)]
    letter, number, space = ("".join(c for c in latin if regex.match(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    fast = re.compile(
        f" ?[{letter}]+| ?[{number}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    ).findall
    beyond, whole = re.compile("[^\0-\u024f]").search, regex.compile(SPLIT).findall
    return lambda text: whole(text) if beyond(text) else fast(text)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``: packed little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file; its size bounds what is sent to the
    executors.  Null and empty texts give no ids.  Other columns pass through.
    """
    shared, digest = docs.sparkSession.sparkContext.broadcast(ranks), hashlib.sha256(ranks).hexdigest()

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        ids_of, split = _pieces(shared.value, digest).__getitem__, splitter()
        for batch in slices(batches):
            ids = [b"".join(map(ids_of, split(t.as_py() or ""))) for t in batch.column(text)]
            yield batch.drop_columns([text]).append_column("token_ids", pa.array(ids, pa.binary()))

    fields = [f for f in docs.schema if f.name not in (text, "token_ids")]
    narrow = docs.select(*[f.name for f in fields], text)
    return narrow.mapInArrow(encode, StructType([*fields, StructField("token_ids", BinaryType())]))


def decode_ids(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``token_ids`` stand for."""
    shared, digest = tokens.sparkSession.sparkContext.broadcast(ranks), hashlib.sha256(ranks).hexdigest()

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        bytes_of = _pieces(shared.value, digest).encoder.bytes_of.__getitem__
        for batch in slices(batches):
            texts = [b"".join(map(bytes_of, memoryview(ids.as_py() or b"").cast("I"))) for ids in batch.column("token_ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(decode, StructType([*tokens.schema, StructField("decoded", BinaryType())]))


def tokenize_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them.

    ``tokenizers`` is the folder of the rank file, by default that in ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(tokenizers)
    tokens = encode_texts(read_documents(spark, folder).select("doc_id", "text"), ranks)
    return decode_ids(tokens, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
