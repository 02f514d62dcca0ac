"""Validate profiled files against the schema contract to decide which can be loaded.

A profile holds all of a file's columns and the contract is a constant, so every check is a row-level expression.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    exists,
    expr,
    lit,
    named_struct,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tapedeck.operators.expected import Contract
from tapedeck.operators.records import PATH, parse_headers
from tapedeck.policy import Gate

TypeMatch = Callable[[Column, Column], Column]

CONTRACT_NAME = "expected_columns"

# The columns of a mismatch: actual values from the file, then expected values from the contract.
MISMATCH_COLUMNS = (
    "inbound_file_name",
    "inbound_file_column_name",
    "inbound_file_order_id",
    "inbound_file_datatype",
    "admin_file_name",
    "admin_file_schema_column_name",
    "admin_file_schema_order_id",
    "admin_file_schema_datatype",
)


def normalize_type(data_type: Column | str) -> Column:
    """Widen ``NUMBER(p, s)`` to ``NUMBER(38, s)``, leaving other types unchanged."""
    return regexp_replace(data_type, r"\ANUMBER\([0-9]+(?=, [0-9]+\)\z)", "NUMBER(38")


def same_type(found: Column, expected: Column) -> Column:
    """Check that the types are equal, including precision."""
    return found["data_type"] == expected["data_type"]


def same_scale(found: Column, expected: Column) -> Column:
    """Check that the types are equal ignoring precision, or that the file's column has no values."""
    return (found["value_count"] == 0) | (
        normalize_type(found["data_type"]) == normalize_type(expected["data_type"])
    )


def any_type(found: Column, expected: Column) -> Column:
    """Accept any pair of types."""
    return lit(True)


TYPE_MATCHES = {
    Gate.STANDARD: same_type,
    Gate.WIDENED: same_scale,
    Gate.SAME_HEADER: any_type,
    Gate.EVOLVING: any_type,
}


def with_mismatches(
    profiles: DataFrame, contract: Contract, types_match: TypeMatch = same_type
) -> DataFrame:
    """Add a ``mismatches`` array of the file and contract columns with no match by name and type on the other side.

    Position is ignored, and a type change is reported once for each side. The fields are ``MISMATCH_COLUMNS``,
    uppercased and sorted alphabetically to match the report format.
    """

    def matches(found: Column, expected: Column) -> Column:
        return (found["column_name"] == expected["column_name"]) & types_match(
            found, expected
        )

    def build_mismatch(pair: Column) -> Column:
        values = []
        for source, side in (
            (col(PATH), pair["found"]),
            (lit(CONTRACT_NAME), pair["expected"]),
        ):
            values += [
                source,
                side["column_name"],
                side["order_id"],
                normalize_type(side["data_type"]),
            ]
        fields = dict(zip(map(str.upper, MISMATCH_COLUMNS), values, strict=True))
        return struct(*(fields[name].alias(name) for name in sorted(fields)))

    def to_pair(found: Column, expected: Column) -> Column:
        return named_struct(lit("found"), found, lit("expected"), expected)

    file_cols = col("columns")
    contract_cols = contract.as_array()
    null = lit(None)
    extra = F.filter(
        file_cols,
        lambda found: ~exists(contract_cols, lambda expected: matches(found, expected)),
    )
    missing = F.filter(
        contract_cols,
        lambda expected: ~exists(file_cols, lambda found: matches(found, expected)),
    )
    pairs = concat(
        transform(extra, lambda c: to_pair(c, null)),
        transform(missing, lambda c: to_pair(null, c)),
    )
    return profiles.withColumn("mismatches", transform(pairs, build_mismatch))


def schema_diff(profiles: DataFrame) -> DataFrame:
    """Return one row per mismatch from :func:`with_mismatches`, with a ``mismatch_json`` that omits null fields."""
    fields = [f"mismatch.{name.upper()} AS {name}" for name in MISMATCH_COLUMNS]
    # With a plain explode, Spark would infer a filter that evaluates the array a second time.
    exploded = profiles.selectExpr("explode_outer(mismatches) AS mismatch").filter(
        "mismatch IS NOT NULL"
    )
    return exploded.selectExpr(*fields, "to_json(mismatch) AS mismatch_json")


def mismatch_report() -> Column:
    """Format a file's ``mismatches`` as comma-separated JSON objects, or null if there are none."""
    return expr(
        "nullif(array_join(transform(mismatches, mismatch -> to_json(mismatch)), ', '), '')"
    )


def has_expected_header(contract: Contract) -> Column:
    """Check that a file's ``names`` match the expected names exactly and in order."""
    return col("names") == contract.names_array()


def widened_schema_status(contract: Contract) -> Column:
    """Return ``ACCEPTED`` or the first rejection reason. Expects ``mismatches`` computed with :func:`same_scale`."""
    return (
        when(expr("record_count = 0"), "EMPTY")
        .when(
            sort_array("names") != sort_array(contract.names_array()), "COLUMNS_DIFFER"
        )
        .when(expr("size(mismatches) > 0"), "TYPES_DIFFER")
        .when(~has_expected_header(contract), "ORDER_DIFFERS")
        .otherwise("ACCEPTED")
    )


def validate_schemas(
    profiles: DataFrame, contract: Contract, gate: Gate = Gate.STANDARD
) -> DataFrame:
    """Validate each file under the ``gate`` policy, adding its ``mismatches`` and a ``passes`` flag.

    Columns added by senders are never required, and only ``Gate.EVOLVING`` accepts them.
    """
    contract = contract.required()
    match gate:
        case Gate.STANDARD:
            is_valid = expr("size(mismatches) = 0")
        case Gate.WIDENED:
            is_valid = widened_schema_status(contract) == "ACCEPTED"
        case Gate.SAME_HEADER:
            is_valid = has_expected_header(contract)
        case Gate.EVOLVING:
            missing = array_except(contract.names_array(), "names")
            is_valid = (size(missing) == 0) & expr("names = array_distinct(names)")
    return with_mismatches(profiles, contract, TYPE_MATCHES[gate]).withColumn(
        "passes", is_valid
    )


def header_alerts(files: DataFrame, lines: DataFrame, contract: Contract) -> DataFrame:
    """Return one schema drift alert per listed file and ``ADDED``, ``MISSING`` or ``MOVED`` header column.

    Added or missing columns shift the other positions, so moves are only reported for files that have neither.
    """
    headers = files.join(
        parse_headers(lines, [contract.spec.separator]), PATH, "left"
    ).withColumns(
        {"names": expr("coalesce(names, array())"), "wanted": contract.as_array()}
    )
    exploded = headers.selectExpr(
        "*",
        "sort_array(array_distinct(names)) = sort_array(wanted.column_name) AS same_names",
        "explode(array_union(names, wanted.column_name)) AS column_name",
    )
    positions = exploded.selectExpr(
        "*",
        "nullif(array_position(names, column_name), 0) - 1 AS file_position",
        "get(wanted.order_id, int(array_position(wanted.column_name, column_name)) - 1) AS expected_position",
    )
    alert = """CASE WHEN expected_position IS NULL THEN 'ADDED'
                    WHEN file_position IS NULL THEN 'MISSING'
                    WHEN same_names AND file_position <> expected_position THEN 'MOVED' END AS alert"""
    alerts = positions.selectExpr(
        PATH,
        "column_name",
        alert,
        "file_position",
        "expected_position",
        "last_modified AS arrived_at",
    )
    return alerts.filter("alert IS NOT NULL")
