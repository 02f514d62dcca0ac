"""Parse the JSON result arrays logged by pipeline steps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    md5,
    rlike,
    to_json,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(text: Column | str, keys: Sequence[str]) -> Column:
    """Parse ``text`` into an array of variants, or return null if it is not a well-formed JSON array.

    Variants do not support duplicate keys. If one occurs, objects are projected to ``keys`` and the last value is used.
    """
    # Spark's parsers ignore trailing content after the first value. To detect it, check that the text is directly
    # followed by a sentinel that it cannot contain: its own hash.
    wrapped = concat(lit("["), text, lit(',"'), md5(text), lit('"]'))
    is_well_formed = get(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ) == md5(text)
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    projected = to_variant_object(
        from_json(text, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)
    )
    parsed = coalesce(
        try_parse_json(text), when(rlike(text, lit(r"\A\s*\[")), projected)
    )
    return when(is_well_formed, parsed.try_cast("array<variant>"))


def is_object(element: Column) -> Column:
    """Return true if ``element`` is a JSON object."""
    return isnotnull(element.try_cast("map<string,variant>"))


def text_field(element: Column, key: str) -> Column:
    """Extract the value of the case-sensitive ``key`` from a JSON object as a string."""
    return try_variant_get(element, f'$["{key}"]', "string")


def sum_integer_values(elements: Column | str, key: str) -> Column:
    """Sum the integer values of ``key`` across an array of objects, treating non-integer values as 0."""

    def add(total: Column, element: Column) -> Column:
        json_value = to_json(try_variant_get(element, f'$["{key}"]', "variant"))
        return total + coalesce(json_value.try_cast("long"), lit(0))

    return aggregate(elements, lit(0).cast("long"), add)
