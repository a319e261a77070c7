"""Per-record transforms: parse, read event time, flag delayed readings.

These are narrow projections with no shuffle, so they run the same way over
a batch table and over a stream.  Each adds columns and keeps the caller's.

Shared columns:

``doc``                 the payload as a variant when it is a JSON object, else NULL
``parse_ok``            whether the payload is one JSON object
``now_ms``              the arrival clock in epoch milliseconds
``event_ms``            the payload's ``timestamp``, or ``now_ms`` when unusable
``event_from_payload``  whether ``event_ms`` came from the payload
``delay_ms``            ``now_ms - event_ms`` (NULL only on 64-bit overflow)
``delayed``             ``delay_ms > threshold_ms``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import json as J
from sensorflow.functions.time import epoch_ms

DELAY_THRESHOLD_MS = 10_000
RECORD_KEY = ["topic", "topic_partition", "record_offset"]


def parse_records(df: DataFrame, text_col: str = "payload", doc_col: str = "doc") -> DataFrame:
    """Parse the text column once into ``doc`` and ``parse_ok``.

    A failed parse keeps the row; its ``doc`` is NULL, which every field
    reader treats as an empty object.
    """
    return df.withColumn(doc_col, J.parse_object(F.col(text_col))).withColumn(
        "parse_ok", F.col(doc_col).isNotNull()
    )


def extract_event_time(df: DataFrame, now_ms: Column, doc_col: str = "doc") -> DataFrame:
    """Read ``event_ms`` from the top-level ``timestamp``, falling back to ``now_ms``."""
    return (
        df.withColumn("now_ms", now_ms)
        .withColumn("_timestamp", J.field(F.col(doc_col), "timestamp"))
        .withColumn("_payload_ms", J.as_epoch_ms(F.col("_timestamp")))
        .withColumn("event_from_payload", F.col("_payload_ms").isNotNull())
        .withColumn("event_ms", F.coalesce(F.col("_payload_ms"), F.col("now_ms")))
        .drop("_payload_ms", "_timestamp")
    )


def flag_delayed(df: DataFrame, threshold_ms: int = DELAY_THRESHOLD_MS) -> DataFrame:
    """Add ``delay_ms`` and ``delayed``: arrived more than ``threshold_ms`` after its event time.

    The comparison is written as ``event_ms < now_ms - threshold`` so it stays
    exact when the subtraction ``now_ms - event_ms`` would overflow.  Future
    event times are never delayed.
    """
    return df.withColumn("delay_ms", F.try_subtract(F.col("now_ms"), F.col("event_ms"))).withColumn(
        "delayed", F.col("event_ms") < F.col("now_ms") - F.lit(threshold_ms)
    )


def add_reading_fields(df: DataFrame, doc_col: str = "doc", fields: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Typed reading fields read from ``doc``.

    ``device_id``: deviceId when a JSON string, as written.
    ``device_spelling``: deviceId when a JSON string, as written, or a JSON integer, in digits.
    ``temperature``, ``humidity``: JSON numbers, else NULL.
    ``gateway_id``: gatewayId when a JSON integer within 64 bits.
    ``payload_topic``: the payload's own topic when a JSON string.
    """
    readers = {
        "device_id": ("deviceId", J.as_string),
        "device_spelling": ("deviceId", lambda v: F.coalesce(J.as_string(v), J.as_json_integer(v).cast("string"))),
        "temperature": ("temperature", J.as_double),
        "humidity": ("humidity", J.as_double),
        "gateway_id": ("gatewayId", J.as_json_integer),
        "payload_topic": ("topic", J.as_string),
    }
    # Each value is a column first, so that the object is searched for it once and not once per test of its type.
    keys = {readers[name][0] for name in fields}
    df = df.withColumns({f"_{key}": J.field(F.col(doc_col), key) for key in sorted(keys)})
    df = df.withColumns({name: readers[name][1](F.col(f"_{readers[name][0]}")) for name in fields})
    return df.drop(*[f"_{key}" for key in keys])


def flagged_records(
    topic_log: DataFrame,
    threshold_ms: int = DELAY_THRESHOLD_MS,
    fields: tuple[str, ...] = ("device_id",),
) -> DataFrame:
    """Topic records parsed, timed against ``broker_ts`` and flagged.

    Rows stay one per input row; see ``distinct_records`` to count each
    record once.
    """
    df = parse_records(topic_log, "payload")
    df = extract_event_time(df, epoch_ms(F.col("broker_ts")))
    df = flag_delayed(df, threshold_ms)
    return add_reading_fields(df, fields=fields)


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record key.

    Rows repeating a key are exact copies, so any one of them stands for the
    record.  Project the columns a job needs before calling this: the shuffle
    then carries only those.

    Only the key is compared.  With ``distinct``, Spark would move later filters
    ahead of the shuffle and parse each payload again for them.
    """
    return df.dropDuplicates(key or RECORD_KEY)


def topic_records(
    topic_log: DataFrame,
    columns: list[str],
    threshold_ms: int = DELAY_THRESHOLD_MS,
    fields: tuple[str, ...] = ("device_id",),
) -> DataFrame:
    """Distinct topic records with the requested raw and derived columns.

    The payload is parsed once per row on the map side; only ``columns`` (plus
    the record key) cross the de-duplicating shuffle.
    """
    wanted = list(dict.fromkeys(RECORD_KEY + columns))
    return distinct_records(flagged_records(topic_log, threshold_ms, fields).select(*wanted))
