"""Edge-case tests for column expressions."""

import hashlib
import itertools
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, array_join, lit, size, transform

from tapedeck import LOAN_FEED
from tapedeck.functions.delimited import detect_separator, quote, split_fields, unquote
from tapedeck.functions.lineage import (
    file_key,
    file_month,
    load_label,
    extract_pool,
    record_key,
)
from tapedeck.functions.rules import check_amount, check_percent
from tapedeck.functions.states import normalize_state
from tapedeck.functions.times import run_duration, utc_month
from tapedeck.functions.values import read_amount, read_instant, read_month
from tapedeck.operators.gate import normalize_type
from tapedeck.session import using_setting
from tests.builders import make_timestamp, evaluate


def assert_maps(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def split_by_hand(line):
    """Parse a pipe-delimited line character by character, as a reference implementation of the field grammar."""
    fields, remaining = [], line + "|"
    while remaining:
        if remaining[0] != '"':
            value, remaining = remaining.split("|", 1)
            if '"' in value:
                return [line]
            fields.append(value or None)
            continue
        value, remaining = "", remaining[1:]
        while remaining and (remaining[0] != '"' or remaining[:2] == '""'):
            value = value + remaining[0]
            remaining = remaining[2 if remaining[0] == '"' else 1 :]
        if remaining[:2] != '"|':
            return [line]
        fields.append(value)
        remaining = remaining[2:]
    return fields


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a"|\\', repeat=length)
    ]
    assert evaluate(spark, transform(split_fields("x", "|"), unquote), lines) == list(
        map(split_by_hand, lines)
    )


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 100_000 + '"|b', "|" * 100_000, '"' + "a|" * 100_000]
    assert evaluate(spark, size(split_fields("x", "|")), lines) == [2, 100_001, 1]


@pytest.mark.parametrize("separator", ["|", ",", "\t", "^", "]"])
def test_quoted_fields_round_trip(spark, separator):
    values = [None, "", " a ", '"', '""', "\\", "é\U0001d7d8", separator]
    records = [list(record) for record in itertools.product(values, repeat=2)]
    line = array_join(transform("x", quote), separator, "")
    assert (
        evaluate(
            spark,
            transform(split_fields(line, separator), unquote),
            records,
            "array<string>",
        )
        == records
    )


def test_detect_separator_picks_most_frequent_and_breaks_ties_by_candidate_order(spark):
    assert_maps(
        spark,
        detect_separator("x", "|,;"),
        {"a": "|", "a,b;c": ",", '"a;b;c"|d': ";", "a|b,c": "|"},
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_read_amount_rounds_half_away_from_zero_and_rejects_invalid_formats(
    spark, ansi
):
    valid = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " +7 ": 7,
        "1.00499999": 1,
        "9" * 18: 10**18 - 1,
    }
    invalid = dict.fromkeys(
        ["", "1e3", ".5", "5.", "NaN", "1,000", "5\n", "\t5", "９", "9" * 19, None]
    )
    with using_setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_maps(spark, read_amount("x"), valid | invalid)


def test_read_month_parses_only_valid_months(spark):
    valid = {
        "2023-4": date(2023, 4, 1),
        "2023-04": date(2023, 4, 1),
        "2999-12": date(2999, 12, 1),
    }
    invalid = ["2023-13", "2023-00", "1899-12", "2023-04-01", " 2023-04", "2023-04\n"]
    assert_maps(spark, read_month("x"), valid | dict.fromkeys(invalid))


def test_read_instant_applies_utc_offset_and_rejects_invalid_timestamps(spark):
    valid = {
        "2025-03-01T09:00:00+09:00": make_timestamp(3),
        "2025-02-28T06:00:00-18:00": make_timestamp(3),
    }
    invalid = [
        "2025-02-29T00:00:00+00:00",
        "2025-03-01T24:00:00+00:00",
        "2025-03-01T00:00:00+18:01",
    ]
    invalid += ["2025-03-01T00:00:00Z", "2025-03-01"]
    assert_maps(spark, read_instant("x"), valid | dict.fromkeys(invalid))


def test_validation_rules_apply_after_rounding(spark):
    assert_maps(
        spark,
        check_amount("x"),
        {"-0.004": False, None: False, "-0.005": True, "abc": True, "": True},
    )
    rates = {
        "0%": False,
        "25%": False,
        "25.004%": False,
        None: False,
        "25.005%": True,
        "-1%": True,
        "%": True,
    }
    assert_maps(spark, check_percent("x", 25), rates)


def test_state_normalization_is_partial_and_case_sensitive(spark):
    changed = {
        "GUAM": "GU",
        "OHIO": "OH",
        "D.C.": "DC",
        "NEW MEXICO": "NM",
        "NEW ": "N",
    }
    unchanged = {state: state for state in ["New York", "PUERTO RICO", "NEW", "", None]}
    assert_maps(spark, normalize_state("x"), changed | unchanged)


def test_extracts_month_and_pool_from_file_path(spark):
    months = {
        "a/v2_LOAN_MONTHLY_202403.csv.gz": "2024-03",
        "LOAN_MONTHLY_190001.csv.gz": "1900-01",
    }
    unmatched_paths = [
        f"LOAN_MONTHLY_{suffix}"
        for suffix in ("202413.csv.gz", "202403.csv", "202403xcsv.gz")
    ]
    unmatched_paths.append("loan_monthly_202403.csv.gz")
    assert_maps(
        spark, file_month("x", LOAN_FEED), months | dict.fromkeys(unmatched_paths)
    )
    assert_maps(spark, extract_pool("x"), {"a/b/c": "a", "alone": "alone"})


def test_keys_hash_utc_load_time_even_in_dst_gap(spark):
    loaded_at = datetime(2025, 3, 9, 2, 30, 0, 50_999, tzinfo=UTC)
    label = load_label("x", lit("é"))
    keys = array(file_key(label), record_key(label, lit(12)))
    expected = [
        hashlib.md5(f"2025-03-09 02:30:00.050é{row}".encode()).hexdigest()
        for row in ("", 12)
    ]
    assert_maps(spark, keys, {loaded_at: expected}, "timestamp")
    assert_maps(spark, utc_month("x"), {make_timestamp(3): "2025-03"}, "timestamp")


def test_run_duration_wraps_at_24_hours_only_when_enabled(spark):
    start = lit(make_timestamp(3, 1, 1))
    ends = [make_timestamp(3, 2, 2), make_timestamp(3, 1, 0), None]
    assert evaluate(spark, run_duration(start, "x"), ends, "timestamp") == [
        "25:00:00",
        "-01:00:00",
        None,
    ]
    assert evaluate(spark, run_duration(start, "x", wrap=True), ends, "timestamp") == [
        "01:00:00",
        "23:00:00",
        None,
    ]


def test_normalize_type_widens_precision_only(spark):
    assert_maps(
        spark,
        normalize_type("x"),
        {"NUMBER(8, 2)": "NUMBER(38, 2)", "NUMBER(8)": "NUMBER(8)", "TEXT": "TEXT"},
    )
