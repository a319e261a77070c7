"""Web pages as WARC records in ZIP archives, and range reads of single records.

An archive holds two stored (uncompressed) members: the records, each compressed
on its own, and an index of their positions.  A reader parses the archive's
central directory, with its ZIP64 fields, finds where the stored members begin,
and reads any record by its byte range without extracting anything.  Archives lie
in a folder that all executors share and are written under a temporary name, so a
repeated task replaces its own file.
"""

from __future__ import annotations

import gzip
import struct
import zipfile
from collections.abc import Iterator
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import join_side, staged, whole_text
from sensorflow.session import new_run_dir, ship_package

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.csv"
# Records of equal payloads of at least this many bytes point to one of them.
REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 50_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


class Member(NamedTuple):
    name: str
    offset: int  # of its first data byte
    size: int
    stored: bool


def zip_members(read_at, size: int) -> list[Member]:
    """The members of a ZIP file of ``size`` bytes, of which ``read_at(offset, length)`` reads a range."""
    tail_start = max(0, size - 65_557)
    tail = read_at(tail_start, size - tail_start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP archive")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail_start + end - 20
    if locator >= 0 and (found := read_at(locator, 20))[:4] == b"PK\6\7":
        (zip64,) = struct.unpack_from("<Q", found, 8)
        count, length, start = struct.unpack_from("<QQQ", read_at(zip64, 56), 32)
    directory, at, members = read_at(start, length), 0, []
    for _ in range(count):
        method, packed, plain, name_len, extra_len, note_len = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: 64-bit values for the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        local_name, local_extra = struct.unpack_from("<HH", read_at(header + 26, 4))
        members.append(Member(name, header + 30 + local_name + local_extra, packed, method == 0))
        at += 46 + name_len + extra_len + note_len
    return members


def _file_system(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _warc_record(row: Any) -> bytes:
    """One record, compressed on its own.  A revisit carries no payload, only whose payload it repeats."""
    revisit = row.refers_to is not None
    block = HTTP_HEAD + (b"" if revisit else row.payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if row.page_id is None else row.page_id}>"),
        ("WARC-Date", row.date),
        ("WARC-Target-URI", None if row.url is None else quote(row.url, safe=":/?#[]@!$&'()*+,;=%~")),
        ("WARC-Payload-Digest", f"sha1:{row.digest}"),
        ("WARC-Profile", PROFILE if revisit else None),
        ("WARC-Refers-To", f"<urn:page:{row.refers_to}>" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def _write_archive(uri: str, attempt: int, rows: list | Iterator) -> int:
    files, path = _file_system(uri)
    partial, index, offset = f"{path}.{attempt}.partial", [], 0
    with files.open_output_stream(partial) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(RECORDS, "w", force_zip64=True) as member:
            for row in rows:
                record = _warc_record(row)
                member.write(record)
                index.append(f"{offset},{len(record)}\n")
                offset += len(record)
        archive.writestr(INDEX, "".join(index))
    files.move(partial, path)
    return len(index)


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", per_archive: int = RECORDS_PER_ARCHIVE) -> DataFrame:
    """Write a record per page and return the archives as ``archive`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Among equal payloads of at
    least ``REVISIT_BYTES`` the largest page id gives the response, the others
    revisit it; shorter payloads are always responses.  A null html is empty; a row
    without a page id is a response of its own.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "archives")
    payload = whole_text("html").cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("same", F.unhex(F.sha2("payload", 256)))
    long_enough = (F.octet_length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull()
    groups = rows.where(long_enough).groupBy("same").agg(F.max("page_id").alias("first_id"), F.min("page_id").alias("low_id"))
    groups = staged(groups.where("low_id < first_id").select(F.col("same").alias("group"), "first_id"), "archive-groups")
    rows = rows.join(join_side(groups, 64), (F.col("same") == F.col("group")) & long_enough, "left")
    refers = F.when(F.col("page_id") < F.col("first_id"), F.col("first_id").cast("string"))
    rows = rows.select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload", F.sha1("payload").alias("digest"),
        refers.alias("refers_to"), F.lit(date).alias("date"),
    )

    def write(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyspark import TaskContext

        from itertools import chain, count, islice

        task = TaskContext.get()
        records = chain.from_iterable(b.astype(object).where(b.notna(), None).itertuples() for b in batches)
        for k in count():
            head = list(islice(records, 1))
            if not head:
                return
            uri = f"{folder}/part-{task.partitionId():06d}-{k:04d}.zip"
            n = _write_archive(uri, task.taskAttemptId(), chain(head, islice(records, per_archive - 1)))
            yield pd.DataFrame({"archive": [uri], "records": [n]})

    files, path = _file_system(folder)
    files.create_dir(path, recursive=True)
    return staged(rows.mapInPandas(write, "archive string, records long"), "archive-list")


def list_records(archives: DataFrame) -> DataFrame:
    """The byte range of every record: ``archive``, ``offset``, ``length``."""

    def read(batches: Iterator) -> Iterator:
        import io

        import pandas as pd

        for uri in (u for b in batches for u in b["archive"]):
            files, path = _file_system(uri)
            with files.open_input_file(path) as f:
                members = {m.name: m for m in zip_members(lambda at, n: f.read_at(n, at), f.size())}
                data, index = members[RECORDS], members[INDEX]
                if not (data.stored and index.stored):
                    raise ValueError(f"{uri}: members are compressed and can't be read by range")
                if index.size:
                    rows = pd.read_csv(io.BytesIO(f.read_at(index.size, index.offset)), names=["offset", "length"])
                    yield rows.assign(archive=uri, offset=rows["offset"] + data.offset)[["archive", "offset", "length"]]

    return archives.select("archive").mapInPandas(read, "archive string, offset long, length long")


def _parsed(record: bytes) -> tuple:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    number = lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), number("WARC-Refers-To"), payload,
    )


def read_records(ranges: DataFrame) -> DataFrame:
    """The records at the given ranges; ``payload`` is null for revisits.

    Ranges are sorted and spread over tasks, so that an archive of any size is
    read by many tasks, each from front to back.
    """
    columns = ["page_id", "url", "record_type", "digest", "refers_to", "payload"]

    def read(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for uri, own in batch.groupby("archive", sort=False):
                files, path = _file_system(uri)
                with files.open_input_file(path) as f:
                    for i in range(0, len(own), 500):
                        part = own.iloc[i : i + 500]
                        rows = [_parsed(f.read_at(n, at)) for at, n in zip(part["offset"].tolist(), part["length"].tolist())]
                        yield pd.DataFrame(rows, columns=columns)

    spread = ranges.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return spread.mapInPandas(read, ", ".join(f"{c} {'binary' if c == 'payload' else 'string'}" for c in columns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read every record back and report its payload.

    A revisit's payload is that of the response it refers to.  Rows that repeat a page
    are reported once each.
    """
    ship_package(spark)
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    records = read_records(list_records(write_archives(pages)))
    narrow = staged(
        records.select(
            F.col("page_id").cast("long").alias("page_id"), "record_type", F.col("refers_to").cast("long").alias("refers_to"),
            F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        ),
        "archive-records",
    )
    responses = narrow.where("record_type = 'response'")
    revisits = narrow.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", "payload_digest")
    whole = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(*columns).unionByName(revisits.join(whole, ["refers_to", "payload_digest"]).select(*columns))
