"""Strict JSON parsing that preserves the JSON type of every value.

Fields are parsed as VARIANT, which distinguishes a missing field (SQL null) from a JSON null,
``"12"`` from ``12`` and ``12`` from ``12.0``. A type mismatch in one field does not affect others.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}]|[^"{}]++'


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text``, returning null unless it is one JSON value that fully matches ``data_type``.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped
    in an object that must parse to exactly two entries. Their keys are a hash of the input, which
    prevents the input from spoofing them.
    """
    wrapper_key = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"all":{"'),
        wrapper_key,
        F.lit('":'),
        text,
        F.lit(',"'),
        wrapper_key,
        F.lit('":null}}'),
    )
    parsed = F.from_json(
        wrapped, f"all map<string, {data_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = wrapper["corrupt"].isNull() & (
            F.map_keys(wrapper["all"]) == F.array_repeat(wrapper_key, 2)
        )
        return F.when(is_valid, F.map_values(wrapper["all"])[0])

    return F.transform(F.array(parsed), unwrap)[0]


def is_object(text: Column) -> Column:
    """Check whether ``text`` is a single valid JSON object."""
    return _parse_strict(text, "struct<>").isNotNull()


def _clear_nested_objects(text: Column) -> Column:
    """Replace every nested object in a valid JSON object or array with ``{}``."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] - (token == "}").cast("int")
        output = F.when(depth <= 0, F.concat(acc["text"], token)).otherwise(acc["text"])
        return F.struct(
            output.alias("text"), (depth + (token == "{").cast("int")).alias("depth")
        )

    initial = F.struct(
        F.lit("").alias("text"), (-text.rlike(r"\A\s*\{").cast("int")).alias("depth")
    )
    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0)
    return F.aggregate(tokens, initial, append_token)["text"]


def _parse_variant_members(text: Column, data_type: str, is_valid: Column) -> Column:
    """Parse ``text`` as a ``data_type`` with VARIANT members; null if and only if it is invalid.

    VARIANT cannot represent objects with duplicate keys. Valid JSON that fails to parse is retried
    with its nested objects emptied, which preserves all other values and all types.
    """
    return F.coalesce(
        _parse_strict(text, data_type),
        F.when(is_valid, F.from_json(_clear_nested_objects(text), data_type)),
    )


def with_json_body(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse the top-level ``fields`` of ``message_value`` into ``body``; null if not a JSON object.

    Producing ``body`` with ``explode`` blocks predicate pushdown, which would otherwise re-parse
    the message for every field referenced by a downstream filter.
    """
    schema = (
        "struct<"
        + ", ".join(f"`{name}`: variant" for name in dict.fromkeys(fields))
        + ">"
    )
    text = F.col("message_value")
    return messages.withColumn(
        "body",
        F.explode(F.array(_parse_variant_members(text, schema, is_object(text)))),
    )


def extract_unknown_fields(text: Column, known_fields: Iterable[str]) -> Column:
    """Return a map of top-level fields not in ``known_fields``, or null if not a JSON object.

    Strings are unquoted and other values are returned as JSON. Duplicate keys keep the last value.
    """

    def to_deduplicated_map(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        )
        return F.map_from_entries(deduplicated)

    entries, known_fields = F.map_entries(
        _parse_strict(text, "map<string, string>")
    ), list(known_fields)
    unknown_entries = F.reverse(
        F.filter(entries, lambda entry: ~entry["key"].isin(known_fields))
    )
    return F.transform(F.array(unknown_entries), to_deduplicated_map)[0]


def field(name: str) -> Column:
    """Return a field of the ``body`` column added by :func:`with_json_body`."""
    return F.col("body")[name]


def is_unset(value: Column) -> Column:
    """Check whether the value is missing or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Cast a JSON string to string; return null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_long(value: Column) -> Column:
    """Cast a JSON integer that fits in 64 bits to long; return null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_int(value: Column) -> Column:
    """Cast a JSON integer that fits in 32 bits to int; return null for any other value."""
    return as_long(value).try_cast("int")


def as_double(value: Column) -> Column:
    """Cast a JSON number to double; return null for any other value."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


_TYPE_CONVERTERS = {
    StringType(): as_string,
    IntegerType(): as_int,
    LongType(): as_long,
    DoubleType(): as_double,
}


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast the value to ``data_type``; return null if its JSON type is incompatible."""
    return _TYPE_CONVERTERS[data_type](value)


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a valid JSON number."""
    return text.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")


def unquote_number(value: Column) -> Column:
    """Convert a numeric string such as ``"12"`` to a JSON number; leave other values unchanged."""
    text = as_string(value)
    return F.when(is_number(text), F.try_parse_json(text)).otherwise(value)


def string_elements(text: Column) -> Column:
    """Return the string elements of a JSON array in order, or an empty array for other input."""
    is_array = _parse_strict(text, "array<string>").isNotNull()
    elements = F.transform(
        _parse_variant_members(text, "array<variant>", is_array), as_string
    )
    return F.coalesce(F.array_compact(elements), F.array())
