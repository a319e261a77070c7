"""Find column types for schemaless JSON objects, by counting the kinds of their values.

A field's column gets the commonest kind of its values.  Values of another kind are
conflicts: they are kept apart, never converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import json as J

# Of equally common kinds the first one counts.
KINDS = ["boolean", "number", "string", "array", "object"]
_WHOLE_DECIMAL = r"^-?[0-9]+(\.0*)?\z"


def _has_kind(kind: str, found: Column) -> Column:
    """Whether a variant of the type ``found`` is of ``kind``."""
    if kind == "number":
        return J.is_numeric_type(found)
    return found.startswith(kind.upper()) if kind in ("array", "object") else found == kind.upper()


def value_kind(value: Column) -> Column:
    """One of ``KINDS``; null for a JSON null."""
    found = J.variant_type(value)
    return F.coalesce(*[F.when(_has_kind(kind, found), kind) for kind in KINDS])


def is_whole(value: Column) -> Column:
    """True for a number without a fraction that fits 64 bits, however it is written."""
    number, text = F.try_variant_get(value, "$", "double"), F.try_variant_get(value, "$", "string")
    exact = F.when(J.variant_type(value).isin("DOUBLE", "FLOAT"), number == F.floor(number)).otherwise(text.rlike(_WHOLE_DECIMAL))
    return F.coalesce(exact & F.try_variant_get(value, "$", "bigint").isNotNull(), F.lit(False))


def field_values(objects: DataFrame, keep: list[str]) -> DataFrame:
    """A row per non-null top-level value of ``fields``, a map from name to variant: ``keep``, ``field``, ``value`` and ``kind``."""
    values = objects.select(*keep, F.explode("fields").alias("field", "value"))
    # A filter on the kind would find the kind of every value twice.
    return values.where(J.variant_type(F.col("value")) != "VOID").withColumn("kind", value_kind(F.col("value")))


def discovered_types(objects: DataFrame, group: str) -> DataFrame:
    """``group``, ``field``, the ``kind`` of its column and ``column_type``: the kind, or bigint or double for numbers."""
    values = field_values(objects, [group])
    fractions = F.count_if((F.col("kind") == "number") & ~is_whole(F.col("value")))
    counts = values.groupBy(group, "field").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS], fractions.alias("fractions"))
    ranked = F.greatest(*[F.struct(F.col(k).alias("n"), F.lit(-i).alias("turn"), F.lit(k).alias("kind")) for i, k in enumerate(KINDS)])
    kinds = counts.select(group, "field", ranked["kind"].alias("kind"), "fractions")
    number = F.when(F.col("fractions") > 0, "double").otherwise("bigint")
    return kinds.select(group, "field", "kind", F.when(F.col("kind") == "number", number).otherwise(F.col("kind")).alias("column_type"))


def typed_value(value: Column, kind: str, column_type: str) -> Column:
    """The value as its column holds it, null if it is of another kind; arrays and objects as JSON text."""
    as_type = {"array": "string", "object": "string"}.get(column_type, column_type)
    return F.when(_has_kind(kind, J.variant_type(value)), F.try_variant_get(value, "$", as_type))


def column_names(fields: list[str]) -> list[str]:
    """Names for columns: the fields', numbered where they differ in case only."""
    taken, names = set(), []
    for field in fields:
        name, turn = field or "_", 1
        while name.lower() in taken:
            turn += 1
            name = f"{field or '_'}_{turn}"
        taken.add(name.lower())
        names.append(name)
    return names
