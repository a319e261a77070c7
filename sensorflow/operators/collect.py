"""Collector transforms: expand embedded message text and route by topic.

A collector post is JSON text.  When its ``message`` field is a string that
holds a JSON object, that object's fields are merged into the record, inner
fields replacing outer ones, and ``message`` is kept.  When ``message`` exists
but is anything else, ``_jsonparsefailure`` is appended to the ``tags``
array.  Each record then goes to the topic named in its own ``topic`` field,
or to ``_unrouted`` when that is missing or not a legal topic name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import json as J

UNROUTED = "_unrouted"
PARSE_FAILURE_TAG = "_jsonparsefailure"


def _append_tag(tags: Column) -> Column:
    """``tags`` with the parse-failure tag appended, as a variant array."""
    tag = F.lit(PARSE_FAILURE_TAG).cast("variant")
    as_array = tags.try_cast("array<variant>")
    return (
        F.when(tags.isNull(), F.array(tag))
        .when(as_array.isNotNull(), F.array_append(as_array, tag))
        .otherwise(F.array(tags, tag))
        .cast("variant")
    )


def expand_message(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the expanded record and its routing.

    Columns added:

    ``is_object``  the body is one JSON object
    ``record``     the expanded record as ``map<string, variant>`` (NULL when not an object)
    ``message``    the body's ``message`` value as a variant, NULL when absent
    ``expanded``   ``message`` was a string holding a JSON object
    ``tagged``     the record's ``tags`` holds the parse-failure tag
    ``topic``      destination topic
    ``record_json`` the record as JSON; the body itself when it is not an object
    """
    outer = J.parse_object(F.col(body_col))
    df = df.withColumn("_outer", outer).withColumn("is_object", F.col("_outer").isNotNull())
    df = df.withColumn("message", J.field(F.col("_outer"), "message"))
    df = df.withColumn("_inner", J.parse_object(J.as_string(F.col("message"))))
    df = df.withColumn("expanded", F.col("_inner").isNotNull())
    df = df.withColumn("_outer_map", J.to_object_map(F.col("_outer")))
    df = df.withColumn("_inner_map", J.to_object_map(F.col("_inner")))
    outer_map, inner_map = F.col("_outer_map"), F.col("_inner_map")
    merged = F.map_concat(F.map_filter(outer_map, lambda k, v: ~F.map_contains_key(inner_map, k)), inner_map)
    tagged_map = J.set_fields(outer_map, {"tags": _append_tag(F.element_at(outer_map, F.lit("tags")))})
    record = (
        F.when(~F.col("is_object"), F.lit(None))
        .when(F.col("expanded"), merged)
        .when(F.col("message").isNotNull(), tagged_map)
        .otherwise(outer_map)
    )
    df = df.withColumn("record", record)
    tags = F.element_at(F.col("record"), F.lit("tags")).try_cast("array<variant>")
    df = df.withColumn(
        "tagged",
        F.coalesce(F.exists(tags, lambda x: J.as_string(x) == PARSE_FAILURE_TAG), F.lit(False)),
    )
    topic = J.as_string(F.element_at(F.col("record"), F.lit("topic")))
    df = df.withColumn("topic", F.when(J.is_legal_topic(topic), topic).otherwise(F.lit(UNROUTED)))
    df = df.withColumn(
        "record_json", F.when(F.col("is_object"), J.object_json(F.col("record"))).otherwise(F.col(body_col))
    )
    return df.drop("_outer", "_inner", "_outer_map", "_inner_map")


def record_field(name: str) -> Column:
    """A top-level field of the expanded record, as a variant."""
    return F.element_at(F.col("record"), F.lit(name))


def latest_registrations(registry: DataFrame) -> DataFrame:
    """Each source name's current registration: latest ``registered_at``, ties to the larger id.

    Names match exactly; case and white space count.
    """
    pick = F.max_by(
        F.struct("registration_id", "topic"), F.struct("registered_at", "registration_id")
    )
    return registry.groupBy("source_name").agg(pick.alias("r")).select(
        "source_name", F.col("r.registration_id").alias("registration_id"), F.col("r.topic").alias("registered_topic")
    )
