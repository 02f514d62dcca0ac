"""End-to-end tests for the monthly job, from landing files to gold: each run outcome and the resulting table state."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tapedeck import (
    LOAN_FEED,
    FeedSpec,
    Outcome,
    Warehouse,
    register_clean_view,
    run_incremental,
    run_monthly,
)
from tapedeck.functions.rules import Amount
from tapedeck.plans.merge import (
    get_or_create_current_gold,
    merge_into_gold,
    upsert_into_gold,
)
from tapedeck.plans.runs import upsert_run_history, build_run_report
from tapedeck.reports.runs import get_latest_run, summarize_run_outcomes
from tapedeck.session import using_setting
from tests.builders import (
    HEADER,
    LandingFileWriter,
    make_timestamp,
    make_bronze_df,
    line,
    load,
    make_loan,
    make_loans,
    monthly_file_path,
    collect_sorted,
)
from tests.costs import generate_bronze_df, collect_stage_metrics


@pytest.fixture
def sender(spark, tmp_path):
    return LandingFileWriter(spark, tmp_path / "landing")


def send_valid_files(sender):
    sender.send(monthly_file_path(1), make_loans(10))
    sender.send(
        monthly_file_path(2), [*make_loans(9, 2, first=3), *make_loans(3, 2, first=3)]
    )


def send_drifted_files(sender):
    sender.send(
        monthly_file_path(4),
        [line(make_loan("L1")).replace("5.25%|", "")],
        header=HEADER.replace("interest_rate|", ""),
    )
    sender.send(
        monthly_file_path(5),
        [make_loan("L1", state="12345")],
        header=HEADER.replace("state", "servicer_id"),
    )


def get_audit_row(warehouse, result):
    (row,) = (
        warehouse.audit_runs.read().filter(col("run_id") == result.run_id).collect()
    )
    assert row.end_time >= row.start_time and row.processing_time_hhmmss
    return row


def test_success_with_rejected_files(sender, warehouse):
    send_valid_files(sender)
    send_drifted_files(sender)
    invalid_overrides = [
        {"reporting_month": None},
        {"balance": "-1.00"},
        {"interest_rate": "-1%"},
        {"interest_rate": "26%"},
    ]
    sender.send(
        monthly_file_path(3),
        [
            make_loan(None),
            *(make_loan("L1", 3, **override) for override in invalid_overrides),
        ],
    )
    result = run_monthly(sender.landing, warehouse)

    assert (result.outcome, result.rejected_files, result.loaded_files) == (
        Outcome.SUCCESS_WITH_SKIPS,
        2,
        3,
    )
    assert (result.bronze_rows_added, result.gold_rows_inserted) == (27, 12)
    assert collect_sorted(warehouse.gold.read().groupBy("file_month").count()) == [
        ("2025-01", 3),
        ("2025-02", 9),
    ]
    assert collect_sorted(warehouse.ledger.read(), "load_status", "rows_loaded") == [
        ("LOADED", n) for n in (5, 10, 12)
    ]

    reports = dict(
        collect_sorted(warehouse.file_results.read(), "file_name", "mismatch_report")
    )
    assert [
        m["ADMIN_FILE_SCHEMA_COLUMN_NAME"]
        for m in json.loads(f"[{reports[monthly_file_path(4)]}]")
    ] == ["interest_rate"]
    extra, missing = json.loads(f"[{reports[monthly_file_path(5)]}]")
    assert (extra["INBOUND_FILE_DATATYPE"], missing["ADMIN_FILE_SCHEMA_ORDER_ID"]) == (
        "NUMBER(38, 0)",
        5,
    )

    audit_row = get_audit_row(warehouse, result)
    assert (
        "gold: 12" in audit_row.procedure_run_report
        and audit_row.exception_messages.count("\n--") == 1
    )
    assert (
        monthly_file_path(4) in audit_row.exception_messages
        and "interest_rate" in audit_row.exception_messages
    )
    summary_df = summarize_run_outcomes(warehouse.audit_events.read())
    assert collect_sorted(summary_df, "outcome", "rejected_files", "rows_inserted") == [
        ("SUCCESS_WITH_SKIPS", 2, 12)
    ]
    report_df = build_run_report(warehouse, result.run_id)
    assert collect_sorted(
        report_df, "step_name", "file_name", "status", "column_name", "rows_loaded"
    ) == [
        ("COPY", monthly_file_path(1), "LOADED", None, 10),
        ("COPY", monthly_file_path(2), "LOADED", None, 12),
        ("COPY", monthly_file_path(3), "LOADED", None, 5),
        *(
            ("DISCOVER", monthly_file_path(month), "NEW", None, None)
            for month in range(1, 6)
        ),
        ("END", None, "SUCCESS_WITH_SKIPS", None, None),
        ("MERGE", None, "SUCCESS", None, 12),
        ("SCHEMA_CHECK", monthly_file_path(4), "MISSING", "interest_rate", None),
        ("SCHEMA_CHECK", monthly_file_path(5), "MISSING", "state", None),
        ("SCHEMA_CHECK", monthly_file_path(5), "UNEXPECTED", "servicer_id", None),
    ]
    assert upsert_run_history(warehouse) == 1
    assert get_audit_row(warehouse, result) == audit_row


def test_rerun_after_success_finds_no_new_files(sender, warehouse):
    send_valid_files(sender)
    first = run_monthly(sender.landing, warehouse)
    second = run_monthly(sender.landing, warehouse)
    assert (first.outcome, second.outcome) == (Outcome.SUCCESS, Outcome.NO_NEW_FILES)
    assert (
        not second.outcome.needs_attention
        and get_audit_row(warehouse, first).exception_messages is None
    )
    assert (warehouse.bronze.read().count(), warehouse.gold.read().count()) == (22, 12)
    latest_run = json.loads(
        get_latest_run(warehouse.audit_runs.read()).first().run_json
    )
    assert (
        latest_run["RUN_ID"] == second.run_id
        and "Nothing new" in latest_run["EXCEPTION_MESSAGES"]
    )


def test_loads_nothing_when_all_files_are_rejected(sender, warehouse):
    send_drifted_files(sender)
    assert run_monthly(sender.landing, warehouse).outcome is Outcome.ALL_REJECTED
    assert warehouse.bronze.read().count() == warehouse.ledger.read().count() == 0


def test_loaded_file_without_gold_rows_fails_later_runs_unless_ledger_is_checked(
    sender, warehouse
):
    sender.send(monthly_file_path(1), make_loans(10))
    assert run_monthly(sender.landing, warehouse).gold_rows_inserted == 0
    sender.send(monthly_file_path(2), make_loans(10, 2))
    failed_run = run_monthly(sender.landing, warehouse)
    assert (
        failed_run.outcome,
        failed_run.skipped_files,
        failed_run.bronze_rows_added,
    ) == (Outcome.LOAD_FAILURE, 1, 10)
    assert (
        monthly_file_path(1) in get_audit_row(warehouse, failed_run).exception_messages
        and warehouse.gold.read().count() == 0
    )
    assert len(set(collect_sorted(warehouse.ledger.read(), "attempt_id"))) == 3

    incremental_run = run_incremental(sender.landing, warehouse)
    assert (incremental_run.outcome, incremental_run.gold_rows_inserted) == (
        Outcome.NO_NEW_FILES,
        10,
    )


def test_corrupt_archive_returns_error_outcome_and_loads_nothing(sender, warehouse):
    send_valid_files(sender)
    # Synthetic test data: these bytes are not valid gzip.
    sender.send_bytes(monthly_file_path(3), b"not an archive")
    result = run_monthly(sender.landing, warehouse)
    assert (
        result.outcome is Outcome.OTHER_ERROR
        and monthly_file_path(3) in get_audit_row(warehouse, result).exception_messages
    )
    assert "not a gzip file" in get_audit_row(warehouse, result).exception_messages
    assert warehouse.bronze.version().number == warehouse.ledger.version().number == 0
    with pytest.raises(type(result.error)):
        result.raise_for_error()

    sender.landing.withdraw(monthly_file_path(3))
    assert run_monthly(sender.landing, warehouse).gold_rows_inserted == 12


def test_merge_casts_to_gold_schema_or_reports_failed_column(spark, warehouse):
    rows = [make_loan("A"), make_loan("B", updated_at="soon")]
    warehouse.bronze.append(make_bronze_df(spark, load("a", rows), load("b", rows)))
    warehouse.gold = warehouse.table(
        "gold", LOAN_FEED.schema.replace("balance string", "balance decimal(10,2)")
    )

    result = merge_into_gold(warehouse, {"updated_at": "timestamp"})
    assert (result.outcome, result.failed_column, result.unconvertible_rows) == (
        Outcome.MERGE_FAILURE,
        "updated_at",
        1,
    )
    assert (
        "'soon'" in get_audit_row(warehouse, result).exception_messages
        and warehouse.gold.read().count() == 0
    )
    assert [merge_into_gold(warehouse).gold_rows_inserted for _ in range(2)] == [2, 0]
    assert list(
        map(
            str,
            collect_sorted(warehouse.gold.read().selectExpr("sum(balance) AS total")),
        )
    ) == ["246913.56"]


def test_registered_view_reflects_new_rows_and_updated_threshold(
    spark, sender, warehouse
):
    def count_loans_by_file():
        return collect_sorted(
            spark.sql(
                "SELECT file_name, count(*) AS loans FROM loan_monthly_clean GROUP BY 1"
            )
        )

    register_clean_view(warehouse.bronze, LOAN_FEED)
    assert count_loans_by_file() == []
    send_valid_files(sender)
    run_incremental(sender.landing, Warehouse(spark, warehouse.root, LOAN_FEED))
    assert count_loans_by_file() == [
        (monthly_file_path(1), 3),
        (monthly_file_path(2), 9),
    ]
    # Loads of 10, 12 and 18 rows raise the row count threshold to 11, which filters out the first load.
    sender.send(monthly_file_path(3), make_loans(18, 3, first=100))
    run_incremental(sender.landing, warehouse)
    assert count_loans_by_file() == [
        (monthly_file_path(2), 9),
        (monthly_file_path(3), 18),
    ]


def test_merge_retains_record_versions_and_upsert_replaces_them(spark, warehouse):
    warehouse.bronze.append(
        make_bronze_df(spark, load("a", make_loans(2)), load("b", make_loans(2)))
    )
    merge_into_gold(warehouse)
    warehouse.bronze.append(
        make_bronze_df(spark, load("c", make_loans(2, 2, first=1), make_timestamp(7)))
    )
    first = upsert_into_gold(warehouse)
    second = upsert_into_gold(warehouse)
    merge_into_gold(warehouse)

    assert [
        (run.gold_rows_inserted, run.gold_rows_updated) for run in (first, second)
    ] == [(1, 1), (0, 0)]
    assert collect_sorted(warehouse.gold.read(), "loan_id") == ["L0", "L1", "L1", "L2"]
    current_rows = collect_sorted(
        get_or_create_current_gold(warehouse).read(), "loan_id", "merge_action"
    )
    assert current_rows == [("L0", "KEPT"), ("L1", "UPDATED"), ("L2", "INSERTED")]


def test_new_feed_requires_only_a_feed_spec(spark, sender, tmp_path):
    rules = (Amount("reading", "reading"),)
    spec = FeedSpec(
        "meters", "METERS_", ("meter", "reading", "read_at"), "meter", "read_at", rules
    )
    warehouse = Warehouse(
        spark,
        str(tmp_path / "meters"),
        replace(spec, separator=",", file_suffix=".txt", min_rows=1),
    )
    warehouse.expect({"Meter": "TEXT", "Reading (kWh)": "NUMBER(2, 0)", "Day": "TEXT"})
    readings = ["a,10,2025-01-01", "a,12,2025-01-02", "b,7,2025-01-01"]
    sender.send("METERS_202501.txt", readings, header="Meter,Reading (kWh),Day")
    assert run_monthly(sender.landing, warehouse).outcome is Outcome.SUCCESS
    gold_rows = collect_sorted(warehouse.gold.read(), "file_month", "meter", "reading")
    assert gold_rows == [("2025-01", "a", "12"), ("2025-01", "b", "7")]


@pytest.mark.parametrize("merge", [merge_into_gold, upsert_into_gold])
def test_merge_sorts_large_bronze_file_across_multiple_tasks(spark, warehouse, merge):
    padding_expr = (
        "array_join(transform(sequence(1, 24), i -> sha2(concat(id, ':', i), 512)), '')"
    )
    warehouse.bronze.adopt(
        *generate_bronze_df(
            spark, 20_000, loan_id="string(id % 9)", testing_note=padding_expr
        ).inputFiles()
    )
    with using_setting(spark, "spark.sql.files.minPartitionNum", 1):
        stages = collect_stage_metrics(
            spark, lambda: merge(warehouse).raise_for_error()
        )
    assert (
        0 < max(stage.inputRecords() / stage.numTasks() for stage in stages) <= 10_000
    )
