"""Strict parsing of JSON server responses."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    size,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def with_parsed_json(
    df: DataFrame, output_col: str, text: str, fields: str, is_list: bool = False
) -> DataFrame:
    """Parse column ``text`` into ``output_col`` as a single JSON object or array of objects.

    ``fields`` defines the object schema. The result is null if any part of the input is malformed
    or has the wrong type. ``from_json`` alone ignores trailing content and coerces an object to a
    one-element array, so the input is wrapped in a three-element envelope, between two sentinels
    containing its hash. Input that closes the envelope or opens another displaces a sentinel,
    which it can't forge.
    """
    parsed, document = _parse_json_envelope(text, fields, is_list)
    # The generator blocks predicate pushdown, so downstream filters don't re-parse the JSON.
    return df.select("*", inline(array(parsed))).select(
        *df.columns, document.alias(output_col)
    )


@cache
def _parse_json_envelope(
    text: str, fields: str, is_list: bool
) -> tuple[Column, Column]:
    """Return the parsed envelope struct and the validated document extracted from its fields."""
    record_type = f"STRUCT<{fields}, _seal STRING>"
    value_type, template = (
        (f"ARRAY<{record_type}>", "[{}]") if is_list else (record_type, "{}")
    )
    digest = xxhash64(text).cast("string")
    prefix, suffix = template.format('{"_seal":"|"}').split("|")
    sentinel = concat(lit(prefix), digest, lit(suffix))
    envelope = concat(
        lit('{"values":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        envelope, f"values ARRAY<{value_type}>, unreadable STRING", _STRICT_JSON_OPTIONS
    )

    def has_sentinel(index: int) -> Column:
        value = get("values", index)
        return (get(value, 0) if is_list else value)["_seal"] == digest

    is_valid = (
        col("unreadable").isNull()
        & (size("values") == 3)
        & has_sentinel(0)
        & has_sentinel(2)
    )
    return parsed, when(is_valid, get("values", 1))


def value_ignoring_case(mapping: Column, key: str) -> Column:
    """Return the value of the first map entry whose key matches ``key`` case-insensitively."""
    keys = map_keys(mapping).cast("ARRAY<STRING COLLATE UTF8_LCASE>")
    return get(map_values(mapping), (array_position(keys, key) - 1).cast("int"))
