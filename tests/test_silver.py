"""Test each rule of the clean view in isolation, and the shape of its query plan."""

import statistics
from dataclasses import replace
from fractions import Fraction

import pytest

from tapedeck import LOAN_FEED, FeedSpec, clean_view, register_clean_view
from tapedeck.functions.rules import Forbidden
from tapedeck.operators.quality import (
    explain_invalid_records,
    load_counts,
    row_count_threshold,
    check_row_counts,
)
from tapedeck.operators.silver import clean_view_by_instant, clean_view_by_row
from tapedeck.session import create_small_df, using_setting
from tapedeck.sources.dataset import Dataset
from tests.builders import (
    make_timestamp,
    make_bronze_df,
    load,
    make_loan,
    make_loans,
    collect_sorted,
)
from tests.costs import generate_bronze_df, count_rows_read, count_shuffled_rows

NO_MIN_ROWS_SPEC = replace(LOAN_FEED, min_rows=0)


@pytest.mark.parametrize(
    ("sizes", "threshold", "passing"),
    [
        ([10, 12, 5], 10, [10, 12]),
        ([10, 12, 5, 100], 114, []),
        ([4, 4], 0, [4, 4]),
        ([9], None, []),
        ([3, 5, 7], 5, [5, 7]),
    ],
)
def test_row_count_threshold_depends_only_on_stddev(spark, sizes, threshold, passing):
    results_df = check_row_counts(
        make_bronze_df(
            spark, *(load(f"f{i}", make_loans(n)) for i, n in enumerate(sizes))
        ),
        LOAN_FEED,
    )
    assert set(collect_sorted(results_df, "threshold")) == {threshold}
    assert (
        collect_sorted(
            results_df.filter("file_record_count_evaluation = 'Pass'"), "record_count"
        )
        == passing
    )


def test_row_count_threshold_is_exact_for_very_large_loads(spark):
    samples = [[10**11 - 2, 10**11, 10**11 + 2], [3 * 10**11, 1, 1, 70], [10**11] * 3]
    moments = [
        (i, len(sizes), sum(sizes), str(sum(n * n for n in sizes)))
        for i, sizes in enumerate(samples)
    ]
    moments_df = create_small_df(
        spark, moments, "id int, loads long, total long, squares string"
    )
    thresholds_df = moments_df.select(
        "id", row_count_threshold(LOAN_FEED, squares="CAST(squares AS decimal(38, 0))")
    )
    for (_, threshold), sizes in zip(
        collect_sorted(thresholds_df), samples, strict=True
    ):
        exact_threshold_squared = Fraction(5, 2) ** 2 * statistics.variance(
            map(Fraction, sizes)
        )
        assert (
            (threshold - 1) * abs(threshold - 1)
            < exact_threshold_squared
            <= threshold**2
        )


def test_one_invalid_row_rejects_entire_load(spark):
    bronze_df = make_bronze_df(
        spark,
        load("a", make_loans(2)),
        load("b", [make_loan("L0", 2), make_loan("L9", balance="-1")]),
    )
    assert collect_sorted(clean_view(bronze_df, LOAN_FEED), "loan_id", "file_name") == [
        ("L0", "a"),
        ("L1", "a"),
    ]
    assert collect_sorted(
        clean_view_by_row(bronze_df, LOAN_FEED), "loan_id", "file_name"
    ) == [("L0", "b"), ("L1", "a")]


def test_string_and_timestamp_ordering_differ_on_offsets_and_nulls(spark):
    timestamps = ["2025-01-01T10:00:00+09:00", "2025-01-01T08:00:00-05:00"]
    versions = [
        *(make_loan("A", updated_at=timestamp) for timestamp in timestamps),
        make_loan("B", updated_at=None),
        make_loan("B"),
    ]
    bronze_df = make_bronze_df(spark, load("a", versions))
    assert collect_sorted(
        clean_view(bronze_df, NO_MIN_ROWS_SPEC), "file_row_number"
    ) == [1, 3]
    by_timestamp_df = clean_view_by_instant(bronze_df, NO_MIN_ROWS_SPEC)
    assert collect_sorted(by_timestamp_df, "file_row_number", "text_order_differs") == [
        (2, True),
        (4, True),
    ]


def test_ties_break_by_descending_file_then_row_then_load_time(spark):
    duplicates = [make_loan("A"), make_loan("A")]
    reloads = [
        load("b", duplicates, make_timestamp(7)),
        load("b", duplicates, make_timestamp(8)),
        load("b", duplicates[:1], make_timestamp(9)),
    ]
    bronze_df = make_bronze_df(
        spark, load("a", duplicates * 2, make_timestamp(9)), *reloads
    )
    assert collect_sorted(
        clean_view(bronze_df, NO_MIN_ROWS_SPEC),
        "file_name",
        "file_row_number",
        "loaded_at",
    ) == [("b", 2, make_timestamp(8))]


def test_registered_view_is_sorted_with_nulls_last(spark):
    rows = [
        make_loan(loan_id, servicer_name=name)
        for loan_id, name in [("1", None), ("3", "B"), ("2", "B"), ("4", "A")]
    ]
    register_clean_view(make_bronze_df(spark, load("a", rows)), NO_MIN_ROWS_SPEC)
    assert [
        row.loan_id for row in spark.sql("SELECT * FROM loan_monthly_clean").collect()
    ] == ["4", "2", "3", "1"]


def test_feed_spec_supports_custom_rules(spark):
    spec = replace(
        LOAN_FEED,
        rules=(*LOAN_FEED.rules, Forbidden("no_placeholder", "loan_id = '000'")),
    )
    bronze_df = make_bronze_df(
        spark,
        load(
            "a",
            [make_loan("A"), make_loan("000", interest_rate="26%"), make_loan(None)],
        ),
    )
    reasons = collect_sorted(explain_invalid_records(bronze_df, spec), "broken_rules")
    assert reasons == ["loan_missing", "rate_too_high,no_placeholder"]


@pytest.mark.parametrize(
    "changes",
    [
        {"key": "nope"},
        {"payload": ("id", "seen", "file_name")},
        {"payload": ("id", "seen", "a b")},
        {"separator": '"'},
    ],
)
def test_invalid_feed_spec_is_rejected(changes):
    valid_spec = FeedSpec("f", "F_", ("id", "seen"), key="id", updated_at="seen")
    with pytest.raises(ValueError):
        replace(valid_spec, **changes)


def test_clean_view_shuffles_once_after_partial_aggregation_without_python_udfs(
    spark, data_root, capsys
):
    bronze_df = Dataset(spark, str(data_root / "sf0.001")).bronze
    clean_view(bronze_df, LOAN_FEED).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_max" in plan
    assert not any(
        keyword in plan
        for keyword in (
            "Window",
            "Python",
            "SinglePartition",
            "NestedLoop",
            "Cartesian",
        )
    )

    load_counts(bronze_df, LOAN_FEED).explain("formatted")
    clean_view(bronze_df, LOAN_FEED, columns=["balance"]).explain("formatted")
    assert "testing_note" not in capsys.readouterr().out


@pytest.mark.parametrize("named", [True, False])
def test_bronze_is_not_shuffled_when_rejected_loads_exceed_broadcast_threshold(
    spark, warehouse, named
):
    load_key_expr = "md5(string(nullif(id DIV 200, 3)))"
    balance_expr = "IF(id % 600 = 0, '-1', '1')"
    bronze_df = generate_bronze_df(
        spark,
        30_000,
        file_unique_key=load_key_expr,
        loan_id="string(id DIV 200)",
        balance=balance_expr,
    )
    warehouse.bronze.append(bronze_df)

    def check_view():
        view_df = (
            register_clean_view(warehouse.bronze, LOAN_FEED)
            if named
            else clean_view(bronze_df, LOAN_FEED)
        )
        assert collect_sorted(view_df, "file_row_number") == [
            200 * n + 199 for n in range(150) if n % 3 or n == 3
        ]

    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1024):
        assert 0 < count_shuffled_rows(spark, check_view) < 5000
    # At this threshold, the prefilter is too small to be conclusive for most loads.
    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", 64):
        check_view()


@pytest.mark.parametrize(("limit", "passes"), [("10MB", 2), (1024, 3), (-1, 2)])
def test_registered_view_counts_bronze_once_and_prefilters_only_above_broadcast_threshold(
    spark, warehouse, limit, passes
):
    bronze_df = generate_bronze_df(
        spark,
        30_000,
        loan_id="string(id DIV 200)",
        balance="IF(id % 600 = 0, '-1', '1')",
    )

    def check_view():
        view_df = spark.sql("SELECT * FROM loan_monthly_clean")
        assert collect_sorted(view_df, "file_row_number") == [
            200 * n + 199 for n in range(150) if n % 3
        ]

    with using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        register_clean_view(warehouse.bronze, LOAN_FEED)
        assert (
            count_rows_read(spark, lambda: warehouse.bronze.append(bronze_df)) == 30_000
        )
        assert count_rows_read(spark, check_view) == passes * 30_000


@pytest.mark.parametrize(
    ("limit", "adaptive"),
    [("10MB", True), ("10MB", False), (32, True), (32, False), (-1, True)],
)
def test_registered_view_matches_clean_view_with_null_keys_and_duplicates(
    spark, warehouse, limit, adaptive
):
    valid_load = load(
        "a", [*make_loans(8), make_loan("", updated_at=None), make_loan("")]
    )
    rejected_loads = [
        load(name, [*make_loans(19, 2), dict.fromkeys(make_loan("A"))]) for name in "bc"
    ]
    null_key_load = [
        (*row[:3], None, *row[4:])
        for row in load("d", [*make_loans(19, 3, first=7), make_loan(None)])
    ]
    bronze_df = make_bronze_df(
        spark,
        valid_load,
        valid_load,
        *rejected_loads,
        null_key_load,
        load("e", make_loans(9, 4)),
    )
    warehouse.bronze.append(bronze_df)
    with (
        using_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit),
        using_setting(spark, "spark.sql.adaptive.enabled", adaptive),
    ):
        view_rows = collect_sorted(register_clean_view(warehouse.bronze, LOAN_FEED))
    assert view_rows == collect_sorted(clean_view(bronze_df, LOAN_FEED))
    assert [row[1] for row in view_rows] == ["a"] * 8 + ["d"] * 20
