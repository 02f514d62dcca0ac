"""Test reports against hand-computed rows, to catch mistakes that a report shares with its reference SQL."""

from datetime import date, timedelta
from itertools import count

import pytest

from tapedeck.queries import audit, gold, quality, silver, steps
from tapedeck.reports.quality import compute_column_profile
from tapedeck.session import using_setting
from tests.builders import make_timestamp, load, make_loan, make_loans, collect_sorted
from tests.costs import generate_bronze_df, collect_stage_metrics
from tests.odd_data import write_export


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on an export that contains only the given tables."""

    def run_query(query, **tables):
        write_export(tmp_path, **tables)
        return query(spark, str(tmp_path))

    return run_query


def events(*entries):
    """Build audit event rows from (run ID, timestamp, step, severity, JSON result) tuples."""
    return [
        (n, run_id, n, timestamp, *labels, None, result)
        for n, (run_id, timestamp, *labels, result) in enumerate(entries)
    ]


def test_balance_roll_forward(run):
    january = [
        make_loan("A", balance="100.005"),
        make_loan("B", balance="50"),
        make_loan("C", balance=None),
    ]
    february = [
        make_loan("A", 2, balance="90"),
        make_loan("B", 2, balance="45", servicer_name=None),
        make_loan("D", 2, balance="7"),
    ]
    actual = collect_sorted(
        run(
            silver.balance_roll_forward,
            bronze_loans=load("a", january) + load("b", february),
        )
    )
    assert [
        (name, month, *map(float, amounts)) for name, month, *amounts in actual
    ] == [
        (None, date(2025, 2, 1), 0, 45, 0, 0, 45, 1, 0),
        ("ALDER", date(2025, 1, 1), 0, 150.01, 0, 0, 150.01, 3, 0),
        ("ALDER", date(2025, 2, 1), 150.01, 7, 50, -10.01, 97, 1, 2),
    ]


def test_loan_version_history(run):
    same_instant = "2025-03-15T07:00:00-05:00"
    first = [make_loan("A"), make_loan("A", 2), make_loan("A", 3, balance="1")]
    second = [
        make_loan("A", balance="2", updated_at=same_instant),
        make_loan("A", 4),
        make_loan("A", balance="3", updated_at="soon"),
    ]
    history_df = run(
        gold.loan_version_history, bronze_loans=load("a", first) + load("b", second)
    )
    assert collect_sorted(
        history_df,
        "version_number",
        "valid_from",
        "valid_to",
        "balance",
        "file_record_unique_key",
    ) == [
        (
            1,
            make_timestamp(1, 15, 12),
            make_timestamp(3, 15, 12),
            "123456.78",
            "a@0601#1",
        ),
        (2, make_timestamp(3, 15, 12), make_timestamp(4, 15, 12), "2", "b@0601#1"),
        (3, make_timestamp(4, 15, 12), None, "123456.78", "b@0601#2"),
    ]


def test_row_count_band_clipped(run):
    # The 200-row outlier masks the 1-row outlier until it is clipped.
    sizes = [19] * 5 + [21] * 5 + [1, 200]
    bronze_rows = [
        row for i, size in enumerate(sizes) for row in load(f"f{i}", make_loans(size))
    ]
    results_df = (
        run(quality.row_count_band_clipped, bronze_loans=bronze_rows)
        .drop("file_unique_key")
        .distinct()
    )
    final_stats = pytest.approx(20), pytest.approx((10 / 9) ** 0.5)
    assert collect_sorted(results_df) == [
        (1, 2, "TOO_SMALL", *final_stats),
        (19, None, "NORMAL", *final_stats),
        (21, None, "NORMAL", *final_stats),
        (200, 1, "TOO_LARGE", *final_stats),
    ]


def test_concurrent_runs(run):
    run_hours = {
        "long": (1, 5),
        "instant": (2, 2),
        "touching": (5, 6),
        "alone": (8, 9),
        "backwards": (4, 3),
    }
    history = [
        (name, make_timestamp(1, 1, start), make_timestamp(1, 1, end), None, None, None)
        for name, (start, end) in run_hours.items()
    ]
    overlaps_df = run(
        audit.concurrent_runs,
        audit_runs=[
            *history,
            ("open", make_timestamp(1, 1, 2), None, None, None, None),
        ],
    )
    actual = collect_sorted(
        overlaps_df, "run_id", "overlapping_runs", "active_at_start"
    )
    assert actual == [("instant", 1, 1), ("long", 2, 0), ("touching", 1, 1)]


def test_run_health_by_month(run):
    audit_events = events(
        ("quick", make_timestamp(1), "DISCOVER", "EXCEPTION", None),
        ("quick", make_timestamp(1) + timedelta(seconds=1.9), "END", "INFO", None),
        ("failed", make_timestamp(1, 31, 23), "COPY", "EXCEPTION", None),
        ("failed", make_timestamp(2), "END", "INFO", None),
        ("stalled", make_timestamp(2), "START", "INFO", None),
    )
    attempts = zip(
        count(),
        ["failed", "failed", "failed", None],
        ["LOADED", "LOADED", "LOAD_FAILED", "LOADED"],
    )
    ledger = [
        (n, run_id, "f", make_timestamp(1), status, 5, 5, 0, 1, None)
        for n, run_id, status in attempts
    ]
    assert collect_sorted(
        run(
            audit.run_health_by_month, audit_events=audit_events * 2, load_ledger=ledger
        )
    ) == [
        ("2025-01", 2, 1, 0, 1, 3600, 3600, 10),
        ("2025-02", 1, 0, 1, None, None, None, 0),
    ]


def test_gold_lineage_check(run):
    older_load = load("a", [make_loan("A"), make_loan("B", state="OHIO")])
    newer_load = load("b", [make_loan("A", 2), make_loan("C", 2)])
    rejected_load = load("c", [make_loan("D"), make_loan("E", balance="-1")])
    normalized_rows = load("a", [make_loan("A"), make_loan("B", state="OH")])
    altered_rows = load("b", [make_loan("A", 2, testing_note=None)])
    gold_rows = [
        *normalized_rows,
        *altered_rows,
        rejected_load[0],
        *load("gone", [make_loan("C")]),
    ]
    assert collect_sorted(
        run(
            gold.gold_lineage_check,
            bronze_loans=older_load + newer_load + rejected_load,
            gold_loans=gold_rows,
        )
    ) == [
        ("a@0601#1", "A", "SUPERSEDED", "b@0601#1"),
        ("a@0601#2", "B", "CURRENT", "a@0601#2"),
        ("b@0601#1", "A", "ALTERED", "b@0601#1"),
        ("c@0601#1", "D", "LOAD_REJECTED", None),
        ("gone@0601#1", "C", "SOURCE_MISSING", "b@0601#2"),
    ]


def test_copy_results_are_readable_iff_json_array_of_objects(run):
    # Synthetic inputs: JSON with duplicate keys, and malformed JSON.
    readable = {
        '[{"status":"LOAD_FAILED","x":1,"x":2}]': (1, True, 0, None),
        '[{"rows_loaded":3,"x":{"y":1,"y":2}},{"rows_loaded":"4","first_error":"e"}]': (
            2,
            False,
            3,
            "e",
        ),
        ' [ {"status": null} ] ': (1, False, 0, None),
        "[]": (0, False, 0, None),
    }
    unreadable = [
        '[{"status":"LOADED"}],"end"',
        '[{"status":"LOADED"}],"end"]',
        '[{"status":"LOADED"}] []',
        "[{'status':'LOADED'}]",
        '[{"rows_loaded":NaN}]',
        '{"x":1,"x":2}',
        '[{"x":1,"x":2},7]',
        '[{"x":1,"x":2},null]',
        '["{}"]',
    ]
    audit_events = events(
        *(
            ("r", make_timestamp(1), "COPY", "INFO", text)
            for text in (*readable, *unreadable)
        )
    )
    results_df = run(audit.copy_result_check, audit_events=audit_events)
    actual = collect_sorted(
        results_df,
        "event_id",
        "readable",
        "file_count",
        "failed",
        "rows_loaded",
        "first_error",
    )
    expected = [(True, *values) for values in readable.values()] + [
        (False, None, None, None, None)
    ] * len(unreadable)
    assert [row[1:] for row in actual] == expected


def test_run_outcomes_parse_json_with_duplicate_keys(run):
    audit_events = events(
        (
            "r",
            make_timestamp(1),
            "SCHEMA_CHECK",
            "WARNING",
            '[{"INBOUND_FILE_NAME":"a","x":1,"x":2}]',
        ),
        (
            "r",
            make_timestamp(1),
            "MERGE",
            "INFO",
            '[{"number of rows inserted":4,"x":1,"x":2}]',
        ),
        (
            "r",
            make_timestamp(1),
            "MERGE",
            "INFO",
            '[{"number of rows inserted":9}],"end"',
        ),
        ("r", make_timestamp(1, 1, 1), "END", "INFO", None),
    )
    assert collect_sorted(run(audit.audit_run_outcomes, audit_events=audit_events)) == [
        ("r", "SUCCESS_WITH_SKIPS", 3600, 1, 4)
    ]


def test_contract_columns_are_in_load_order(run):
    columns = run(steps.ordered_contract).collect()
    assert [column.field_number for column in columns] == list(range(1, 10))
    assert columns[7] == (7, "TEXT", "loan_id + reporting_month", 8)


def test_column_profile_uses_multiple_tasks_for_large_table(spark):
    bronze_df = generate_bronze_df(
        spark, 240_000, file_month="'2025-06'", testing_note="md5(string(id))"
    )

    def check_distinct_counts():
        counts = dict(
            collect_sorted(
                compute_column_profile(bronze_df), "column_name", "distinct_count"
            )
        )
        assert (counts["balance"], counts["testing_note"]) == (1, 240_000)

    with (
        using_setting(spark, "spark.sql.files.minPartitionNum", 1),
        using_setting(spark, "spark.sql.shuffle.partitions", 1),
    ):
        stages = collect_stage_metrics(spark, check_distinct_counts)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    large_shuffle_stages = [
        stage
        for stage in stages
        if stage.shuffleWriteRecords() + stage.shuffleReadRecords() > 240_000
    ]
    assert min(stage.numTasks() for stage in large_shuffle_stages) > 1
