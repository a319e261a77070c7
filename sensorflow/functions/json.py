"""Column expressions for schemaless JSON payloads.

A payload is parsed once into a ``VARIANT``; every field is then read from the
variant with an explicit type guard, because a bare cast would turn ``true``
into 1 or accept ``" 1000"`` as a number.

Parsing rules (``parse_object``):

* the text must hold one JSON object; text after the object is ignored;
* a repeated key keeps its last value (needs
  ``spark.sql.variant.allowDuplicateKeys``, set by ``sensorflow.configure``);
* arrays, scalars, the literal ``null``, empty text, SQL NULL, single quotes
  and unquoted keys do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space before the opening brace.
_OBJECT_START = r"^[ \t\r\n]*\{"
# An event time written as text: optional sign, then ASCII digits only.
_DIGIT_STRING = r"^[+-]?[0-9]+\z"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def parse_object(text: Column) -> Column:
    """The payload as a variant when it is one JSON object, else SQL NULL."""
    # Text that parses and starts with a brace is an object; a failed parse is NULL already.
    return F.when(text.rlike(_OBJECT_START), F.try_parse_json(text))


def field(doc: Column, key: str) -> Column:
    """Top-level ``key`` of an object variant, as a variant (NULL when absent)."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(doc, f'$["{escaped}"]', "variant")


def variant_type(value: Column) -> Column:
    """Spark's schema string of a variant: BIGINT, STRING, OBJECT<...> and so on."""
    return F.schema_of_variant(value)


def is_numeric_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(variant_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_double(value: Column) -> Column:
    """The value when it is a JSON number, as a double, else NULL.

    Strings such as ``"23.5"`` or ``"NaN"`` are not numbers.
    """
    return F.when(is_numeric_type(variant_type(value)), F.try_variant_get(value, "$", "double"))


def as_json_integer(value: Column) -> Column:
    """The value when it is a JSON integer within 64 bits, else NULL."""
    return F.when(variant_type(value).isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))


def as_epoch_ms(value: Column) -> Column:
    """An event time read from a JSON value, or NULL when it is not usable.

    A JSON number is truncated toward zero; a string counts only when it is an
    optional sign followed by digits.  Values beyond 64 bits, booleans, nulls,
    structures and any other text give NULL.
    """
    t = variant_type(value)
    text = F.try_variant_get(value, "$", "string")
    return F.when(is_numeric_type(t), F.try_variant_get(value, "$", "bigint")).when(
        (t == "STRING") & text.rlike(_DIGIT_STRING), text.try_cast("bigint")
    )


def json_kind(value: Column) -> Column:
    """The JSON type of a value: string, integer, number, boolean, null, array or object.

    ``integer`` is a number written without fraction or exponent.  The variant
    keeps a plain integer as BIGINT, or as a scale-0 DECIMAL beyond 64 bits; a
    scale-0 DECIMAL within 64 bits can only come from text such as ``1.0``.
    """
    t = variant_type(value)
    in_64_bits = F.try_variant_get(value, "$", "bigint").isNotNull()
    return (
        F.when(value.isNull(), F.lit(None))
        .when(t == "STRING", "string")
        .when(t.isin(*_INTEGER_TYPES), "integer")
        .when(t.startswith("DECIMAL(") & t.endswith(",0)") & ~in_64_bits, "integer")
        .when(is_numeric_type(t), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise("other")
    )


def timestamp_form(value: Column) -> Column:
    """How a ``timestamp`` value is written, for auditing event-time quality.

    One of integer, overflow, other_number, digit_string, other_string,
    boolean, null or structure.
    """
    kind = json_kind(value)
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "integer", F.when(as_json_integer(value).isNotNull(), "integer").otherwise("overflow"))
        .when(kind == "number", "other_number")
        .when(
            kind == "string",
            F.when(
                text.rlike(_DIGIT_STRING),
                F.when(text.try_cast("bigint").isNotNull(), "digit_string").otherwise("overflow"),
            ).otherwise("other_string"),
        )
        .when(kind == "boolean", "boolean")
        .when(kind == "null", "null")
        .otherwise("structure")
    )


def to_object_map(doc: Column) -> Column:
    """An object variant as ``map<string, variant>``, for adding or replacing keys."""
    return doc.try_cast("map<string,variant>")


def set_fields(obj: Column, values: dict[str, Column]) -> Column:
    """Add or replace top-level keys of a ``map<string, variant>`` object.

    All keys are set in one step so the map is rebuilt once per row.
    """
    names = list(values)
    kept = F.map_filter(obj, lambda k, v: ~k.isin(*names))
    added = F.create_map(*[c for name in names for c in (F.lit(name), values[name].cast("variant"))])
    return F.map_concat(kept, added)


def object_json(obj: Column) -> Column:
    """Serialize a ``map<string, variant>`` or an object variant to one line of JSON."""
    return F.to_json(obj)


# Topic names: 1 to 249 characters of letters, digits, dot, underscore and hyphen,
# other than "." and "..".
_TOPIC_NAME = r"^[A-Za-z0-9._-]{1,249}\z"


def is_legal_topic(name: Column) -> Column:
    """True when ``name`` can be used as a broker topic name."""
    return F.coalesce(name.rlike(_TOPIC_NAME) & ~name.isin(".", ".."), F.lit(False))
