"""Change capture: turn captured database changes into uniform change events.

A captured change is a Debezium-style envelope: ``op``, ``before``, ``after``,
``source`` (``db``, ``table``, ...) and ``ts_ms``.  Only changes of the
watched table count.  Codes c, u, d, r, t become CREATE, UPDATE, DELETE,
READ and TRUNCATE; an image is kept only when it is a JSON object.

The gateway table's state is rebuilt from its snapshot plus the changes in
``change_seq`` order.  Every operator here is a per-key reduction or a
block-split sequence scan, so a gateway that changes far more often than the
rest does not land in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions import json as J
from sensorflow.functions.time import ms_to_timestamp
from sensorflow.operators.sequences import running_max

WATCHED_DB = "scada_db"
WATCHED_TABLE = "gateway_metadata"
# Change codes and the operation names they stand for.
OPERATIONS = {"c": "CREATE", "u": "UPDATE", "d": "DELETE", "r": "READ", "t": "TRUNCATE"}
CHANGE_EVENTS_TOPIC = "cdc_events"
# Columns of a gateway row image.
IMAGE_COLUMNS = ["gateway_id", "site_code", "status", "level", "firmware", "note", "updated_at"]
# change_seq values per block when walking the log in order.
SEQ_BLOCK = 1 << 16
# Ordering position given to the snapshot, before every change.
SNAPSHOT_POSITION = -1


def _object_or_null(value: Column) -> Column:
    return F.when(J.variant_type(value).startswith("OBJECT"), value)


def read_changes(change_log: DataFrame, table: str = WATCHED_TABLE) -> DataFrame:
    """Every row with its envelope read; ``table`` is the one watched.

    Adds ``env``, ``is_object``, ``watched``, ``op``,
    ``operation``, ``valid``, ``before``, ``after`` (object variants or NULL),
    ``gateway_id`` (after's, else before's) and ``key_gateway_id`` (before's,
    else the record key's; the row a delete removes).

    Select what a job needs, then remove copies with ``distinct_changes``, then filter: a
    filter on these columns would otherwise move ahead of them and parse the envelope again
    for every column it names.
    """
    env = J.parse_object(F.col("envelope"))
    df = change_log.withColumn("env", env).withColumn("is_object", F.col("env").isNotNull())
    db = J.as_string(F.try_variant_get(F.col("env"), "$.source.db", "variant"))
    changed = J.as_string(F.try_variant_get(F.col("env"), "$.source.table", "variant"))
    df = df.withColumn("watched", F.coalesce((db == WATCHED_DB) & (changed == table), F.lit(False)))
    df = df.withColumn("op_value", J.field(F.col("env"), "op"))
    df = df.withColumn("op", J.as_string(F.col("op_value")))
    names = F.create_map(*[F.lit(x) for kv in OPERATIONS.items() for x in kv])
    df = df.withColumn("operation", F.element_at(names, F.col("op")))
    df = df.withColumn("valid", F.col("is_object") & F.col("watched") & F.col("operation").isNotNull())
    df = df.withColumn("before", _object_or_null(J.field(F.col("env"), "before")))
    df = df.withColumn("after", _object_or_null(J.field(F.col("env"), "after")))
    after_id = J.as_json_integer(J.field(F.col("after"), "gateway_id"))
    before_id = J.as_json_integer(J.field(F.col("before"), "gateway_id"))
    key_id = J.as_json_integer(J.field(J.parse_object(F.col("record_key")), "gateway_id"))
    df = df.withColumn("gateway_id", F.coalesce(after_id, before_id))
    return df.withColumn("key_gateway_id", F.coalesce(before_id, key_id))


def distinct_changes(changes: DataFrame, position: str = "change_seq") -> DataFrame:
    """One row per change: rows repeating a ``position`` are redeliveries of the same change, so one stands for all."""
    return changes.dropDuplicates([position])


def parse_changes(change_log: DataFrame, table: str = WATCHED_TABLE) -> DataFrame:
    """One row per change_seq with the columns of ``read_changes``."""
    return distinct_changes(read_changes(change_log, table))


def valid_changes(change_log: DataFrame, table: str = WATCHED_TABLE) -> DataFrame:
    """Changes of the watched table with a known operation."""
    return parse_changes(change_log, table).where("valid")


def dead_letters(change_log: DataFrame) -> DataFrame:
    """Changes that cannot become events: envelopes that are not objects, or a missing or unknown op."""
    df = parse_changes(change_log).where(F.col("envelope").isNotNull())
    reason = (
        F.when(~F.col("is_object"), "not_object")
        .when(~F.col("watched"), F.lit(None))
        .when(F.col("op").isNull(), "missing_op")
        .when(F.col("operation").isNull(), "unknown_op")
    )
    out = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select("change_seq", "reason", F.col("envelope").alias("raw_envelope"))


def compared_images(change_log: DataFrame) -> DataFrame:
    """``change_seq``, ``op`` and ``image``, the row that a valid change names as the one it makes or finds.

    That is a c's after image and the before image of a u or d.  Changes whose image names no gateway are left out.
    """
    image = F.when(F.col("op") == "c", F.col("after")).when(F.col("op").isin("u", "d"), F.col("before"))
    changes = read_changes(change_log).withColumn("values", image_values(F.when(F.col("valid"), image)))
    changes = changes.select("change_seq", "op", F.struct(*image_columns(F.col("values"))).alias("image"))
    return distinct_changes(changes).where("image.gateway_id is not null")


def image_values(image: Column) -> Column:
    """The values of a gateway row image (variant object), all found in one pass over it.

    Make it a column of its own before reading it with ``image_columns``.
    """
    return F.try_variant_get(image, "$", "struct<" + ",".join(f"{c}:variant" for c in IMAGE_COLUMNS) + ">")


def image_columns(values: Column) -> list[Column]:
    """The typed columns of a gateway row image, from its ``image_values``."""
    def get(name: str) -> Column:
        return values[name]

    return [
        J.as_json_integer(get("gateway_id")).alias("gateway_id"),
        J.as_string(get("site_code")).alias("site_code"),
        J.as_string(get("status")).alias("status"),
        J.as_double(get("level")).alias("level"),
        J.as_string(get("firmware")).alias("firmware"),
        J.as_string(get("note")).alias("note"),
        ms_to_timestamp(J.as_json_integer(get("updated_at"))).alias("updated_at"),
    ]


def snapshot_images(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with the image as JSON: all seven columns, nulls kept, updated_at in epoch ms."""
    image = F.struct(*[F.unix_millis(F.col(c)).alias(c) if c == "updated_at" else F.col(c) for c in IMAGE_COLUMNS])
    return snapshot.withColumn("image_json", F.to_json(image, {"ignoreNullFields": "false"}))


def snapshot_events(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as READ events; ``change_seq`` is NULL.  Columns as in ``change_events``."""
    events = snapshot_images(snapshot).select(
        F.lit(None).cast("bigint").alias("change_seq"),
        "gateway_id",
        F.lit("READ").alias("operation"),
        F.lit(None).cast("string").alias("before_json"),
        F.col("image_json").alias("after_json"),
    )
    return _with_event_json(events)


def captured_events(change_log: DataFrame) -> DataFrame:
    """Each valid change as an event.  Columns as in ``change_events``."""
    events = valid_changes(change_log).select(
        "change_seq",
        "gateway_id",
        "operation",
        F.to_json("before").alias("before_json"),
        F.to_json("after").alias("after_json"),
    )
    return _with_event_json(events)


def change_events(snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
    """Snapshot rows as READ events, then each valid change as an event.

    Columns: change_seq (NULL for the snapshot), gateway_id, operation,
    before_json, after_json, and ``event_json`` = ``{operation, before?, after?}``
    with missing images omitted, ready to publish.
    """
    return snapshot_events(snapshot).unionByName(captured_events(change_log))


def _with_event_json(events: DataFrame) -> DataFrame:
    event = F.struct(
        F.col("operation"),
        F.try_parse_json(F.col("before_json")).alias("before"),
        F.try_parse_json(F.col("after_json")).alias("after"),
    )
    return events.withColumn("event_json", F.to_json(event))


def row_events(change_log: DataFrame) -> DataFrame:
    """What each valid change does to the table, read from its envelope once.

    Columns: ``position`` (the change_seq), ``at`` (capture time), ``kind`` and the row's
    columns.  A c, u or r with an after image is a ``set``; a d is a ``delete`` of its
    gateway; a t is a ``truncate``, without a gateway.  Other changes do nothing.
    """
    after = F.col("after")
    kind = (
        F.when(F.col("op").isin("c", "u", "r") & after.isNotNull(), "set").when(F.col("op") == "d", "delete").when(F.col("op") == "t", "truncate")
    )
    changes = read_changes(change_log).withColumn("kind", F.when(F.col("valid"), kind)).withColumn("values", image_values(after))
    image = changes.select(F.col("change_seq").alias("position"), F.col("captured_at").alias("at"), "kind", "key_gateway_id", F.struct(*image_columns(F.col("values"))).alias("row"))
    gateway = F.when(F.col("kind") == "set", F.col("row.gateway_id")).when(F.col("kind") == "delete", F.col("key_gateway_id"))
    row = [F.when(F.col("kind") == "set", F.col(f"row.{c}")).alias(c) for c in IMAGE_COLUMNS if c != "gateway_id"]
    events = distinct_changes(image.select("position", "at", "kind", gateway.alias("gateway_id"), *row), "position")
    return events.where((F.col("kind") == "truncate") | (F.col("kind").isNotNull() & F.col("gateway_id").isNotNull()))


def snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """The snapshot's rows as events before every change.  Columns as in ``row_events``."""
    position = F.lit(SNAPSHOT_POSITION).cast("bigint").alias("position")
    return snapshot.where(F.col("gateway_id").isNotNull()).select(position, F.col("updated_at").alias("at"), F.lit("set").alias("kind"), *IMAGE_COLUMNS)


def _with_next_event(rows: DataFrame, key: str) -> DataFrame:
    """Attach to every row event its key's ``next_event`` and ``version``, the number of its versions so far.

    A key's events are cut into blocks of positions, so that one that changes all
    the time is read by many tasks; a row per block carries both values across.
    """
    rows = rows.withColumn("_block", F.floor(F.col("position") / SEQ_BLOCK))
    event, is_version = F.struct("position", "at"), (F.col("kind") == "set").cast("int")
    inside = Window.partitionBy(key, "_block").orderBy("position")
    so_far = F.sum(is_version).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("_next", F.lead(event).over(inside)).withColumn("_so_far", so_far)
    blocks = rows.groupBy(key, "_block").agg(F.min(event).alias("_first"), F.sum(is_version).alias("_versions"))
    by_block = Window.partitionBy(key).orderBy("_block")
    earlier = F.sum("_versions").over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(key, "_block", F.lead("_first").over(by_block).alias("_later"), F.coalesce(earlier, F.lit(0)).alias("_before"))
    found = found.join(blocks, [key, "_block"])
    found = found.withColumn("next_event", F.coalesce("_next", "_later")).withColumn("version", (F.col("_before") + F.col("_so_far")).cast("int"))
    return found.drop("_block", "_next", "_so_far", "_later", "_before")


def _with_next_truncate(versions: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Attach ``next_truncate``, the position and time of the first truncate after each version.

    Versions and truncates are walked together in reverse order in blocks, so no
    single task holds them all.  The snapshot's versions come last, in blocks of their own.
    """
    last = 1 + F.pmod(key, F.lit(1024)) * SEQ_BLOCK
    cuts = events.where("kind = 'truncate'").select("position", F.struct((-F.col("position")).alias("neg"), "position", "at").alias("cut"))
    rows = versions.unionByName(cuts, allowMissingColumns=True)
    rows = rows.withColumn("neg", F.when(F.col("position") == SNAPSHOT_POSITION, last).otherwise(-F.col("position")))
    return running_max(rows, [], "neg", "cut", "next_truncate", SEQ_BLOCK, inclusive=False).where("cut is null")


def versions(rows: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """The ``set`` events among ``rows`` with their ``version`` number and the time ``valid_to``.

    A version ends at the next set or delete of its ``key``, or at the next truncate
    among ``events``, whichever comes first in change order; NULL while current.
    """
    df = _with_next_truncate(_with_next_event(rows, key).where("kind = 'set'"), events, key)
    following, cut = F.col("next_event"), F.col("next_truncate")
    truncated = cut.isNotNull() & (following.isNull() | (cut["position"] < following["position"]))
    return df.withColumn("valid_to", F.when(truncated, cut["at"]).otherwise(following["at"]))


def history_of_events(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of every gateway with its validity interval, from the snapshot and the ``row_events`` of all changes.

    The events are read four times, so give them stored.
    """
    rows = snapshot_rows(snapshot).unionByName(events.where("kind <> 'truncate'"))
    return versions(rows, events, "gateway_id").select(
        "gateway_id", "version", "status", "level", "firmware", "site_code", F.col("at").alias("valid_from"), "valid_to",
        F.when(F.col("position") != SNAPSHOT_POSITION, F.col("position")).alias("change_seq"), "note", "updated_at", "position",
    )


def state_history(snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
    """Every version of every gateway with its validity interval, from the snapshot and the change log."""
    return history_of_events(snapshot, row_events(change_log))


def current_state(snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
    """The gateway table after applying every valid change to the snapshot.

    Each gateway keeps its last event (a version or a delete), a per-key
    reduction with map-side partial aggregation; versions older than the last
    truncate are dropped.  ``last_change_seq`` is NULL for a row unchanged
    since the snapshot.
    """
    return state_table(last_events(snapshot, change_log))


# Stored gateway state for incremental merges: each gateway's last event and
# the last truncate, so merging new changes is a per-key reduction.
_EVENT_COLS = ["position", "kind", "change_seq", *[c for c in IMAGE_COLUMNS if c != "gateway_id"]]


def last_events(snapshot: DataFrame | None, change_log: DataFrame | None) -> DataFrame:
    """Each gateway's last event (version or delete) and the last truncate, from a snapshot and/or changes."""
    parts = []
    if snapshot is not None:
        parts.append(snapshot_rows(snapshot).withColumn("change_seq", F.lit(None).cast("bigint")))
    if change_log is not None:
        parts.append(row_events(change_log).withColumn("change_seq", F.col("position")))
    return _reduce_events(reduce(DataFrame.unionByName, parts))


def _reduce_events(events: DataFrame) -> DataFrame:
    """Keep the latest event per gateway, and the latest truncate (gateway_id NULL)."""
    best = events.groupBy("gateway_id").agg(F.max_by(F.struct(*_EVENT_COLS), F.col("position")).alias("e"))
    return best.select("gateway_id", "e.*")


def merge_events(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Merge stored last events with new ones; idempotent, and order of arrival does not matter."""
    return _reduce_events(previous.unionByName(new))


def state_table(events: DataFrame) -> DataFrame:
    """The gateway table from stored last events: versions newer than the last truncate."""
    last_trunc = events.where(F.col("kind") == "truncate").agg(F.max("position")).first()[0]
    rows = events.where(F.col("kind") == "set")
    if last_trunc is not None:
        rows = rows.where(F.col("position") > F.lit(last_trunc))
    return rows.select(
        "gateway_id", "site_code", "status", "level", "firmware", "note", "updated_at",
        F.col("change_seq").alias("last_change_seq"),
    )
