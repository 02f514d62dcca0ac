"""End-to-end CLI tests, from loading an export to generating a report."""

import json

import pytest

from tapedeck.cli import main
from tests.builders import LandingFileWriter, make_loans, monthly_file_path


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*argv):
        return main(list(map(str, argv)), spark), capsys.readouterr().out

    return invoke_cli


def test_init_run_and_query_new_warehouse(spark, run, tmp_path):
    writer = LandingFileWriter(spark, tmp_path / "landing")
    warehouse = tmp_path / "warehouse"
    run("init", warehouse)
    with pytest.raises(SystemExit, match="already"):
        run("init", warehouse)

    writer.send("north/letter.txt", [], header="hello")
    exit_code, stdout = run("run", warehouse, writer.folder, "--incremental")
    assert (exit_code, json.loads(stdout)["outcome"]) == (1, "ALL_REJECTED")

    writer.send(monthly_file_path(1), make_loans(3))
    writer.send(monthly_file_path(2), make_loans(3, 2))
    exit_code, stdout = run(
        "run", warehouse, writer.folder, "--incremental", "--gate", "widened"
    )
    assert (
        exit_code,
        json.loads(stdout)["outcome"],
        json.loads(stdout)["gold_rows_inserted"],
    ) == (0, "SUCCESS", 3)
    statement = "SELECT concat('rows=', count(*)) FROM bronze JOIN loan_monthly_clean USING (loan_id)"
    assert "rows=6" in run("sql", warehouse, statement)[1]
    assert (
        run("report", warehouse, json.loads(stdout)["run_id"])[1].count("LOADED") == 2
    )
    assert (
        "VERIFIED" in run("archive", warehouse, writer.folder, tmp_path / "archive")[1]
    )
    run("alerts", warehouse, writer.folder)
    assert (
        "hello"
        in run(
            "sql",
            warehouse,
            "SELECT column_name FROM schema_alerts WHERE alert = 'ADDED'",
        )[1]
    )


def test_warehouse_initialized_from_export_supports_ingestion(
    spark, run, data_root, tmp_path
):
    export = data_root / "sf0.001"
    warehouse = tmp_path / "warehouse"
    landing = tmp_path / "landing"
    run("init", warehouse, "--export", export)
    run("restore", export, landing)
    ingest_result = json.loads(
        run(
            "ingest",
            warehouse,
            landing,
            "--run-date",
            "2024-04-10",
            "--remember",
            "ledger",
        )[1]
    )
    run("--output", tmp_path / "expected", "query", export, "ingest_previous_month")
    assert (
        ingest_result["bronze_rows_added"]
        == spark.read.parquet(str(tmp_path / "expected")).count()
        > 0
    )
