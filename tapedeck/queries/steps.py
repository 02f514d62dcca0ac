"""Queries that run each step of the monthly job in isolation so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, bool_or, lit

from tapedeck.functions import lineage, rules, states, times
from tapedeck.functions.delimited import unquote
from tapedeck.functions.values import AMOUNT_TYPE
from tapedeck.loans import LOAN_FEED, MAX_RATE_PERCENT
from tapedeck.operators import (
    audit,
    discovery,
    expected,
    gate,
    loading,
    merging,
    quality,
    ranking,
    silver,
)
from tapedeck.operators.inference import infer_file_schemas
from tapedeck.operators.records import (
    PATH,
    parse_records,
    parse_headers,
    add_file_row_numbers,
    parse_valid_records,
)
from tapedeck.plans.ingest import ingest
from tapedeck.plans.loads import validate_files
from tapedeck.plans.merge import merge_into_gold
from tapedeck.plans.runs import results_to_dataframe
from tapedeck.policy import STANDARD
from tapedeck.queries.dates import RUN_TIME
from tapedeck.queries.files import profile_staged_files
from tapedeck.reports.runs import check_copy_results
from tapedeck.sources.dataset import Dataset
from tapedeck.spec import LOAD_KEY, RECORD_KEY

SEPARATOR = LOAN_FEED.separator


def list_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file paths in an on-disk landing folder."""
    return Dataset(spark, data_dir).stage().restore().listing().select(PATH)


def ordered_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected columns in load order, each with the 1-based position of its source field."""
    columns = expected.ordered_contract(
        Dataset(spark, data_dir).read("expected_columns")
    )
    return columns.selectExpr(
        "order_id", "data_type", "column_name", "order_id + 1 AS field_number"
    )


def select_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged files whose names match the month before the run."""
    return discovery.select_period_files(
        Dataset(spark, data_dir).files, RUN_TIME.date(), LOAN_FEED
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new file paths in load order, as paginated text for a run report."""
    dataset = Dataset(spark, data_dir)
    pages = discovery.paginate_manifest(
        discovery.new_files(dataset.files, dataset.gold)
    )
    return pages.withColumn("files", array_join("files", ", "))


def skip_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged files, flagging those a load would skip because the ledger shows them as loaded."""
    dataset = Dataset(spark, data_dir)
    return discovery.mark_loaded_before(dataset.files.select(PATH), dataset.ledger)


def file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pool and month from each staged file path."""
    path_columns = {
        "pool": lineage.extract_pool(PATH),
        "file_month": lineage.file_month(PATH, LOAN_FEED),
    }
    return Dataset(spark, data_dir).files.select(PATH).withColumns(path_columns)


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gzip files in an on-disk landing folder and explode each record into its fields and their positions."""
    lines = Dataset(spark, data_dir).stage().restore().lines()
    records = parse_records(lines, parse_headers(lines, [SEPARATOR]), [SEPARATOR])
    fields = records.selectExpr(
        PATH, "file_row_number", "posexplode_outer(fields) AS (position, field)"
    )
    values = fields.withColumn("value", unquote("field"))
    return values.selectExpr(
        PATH, "file_row_number", "bigint(position) AS order_id", "value"
    )


def file_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's line number and row number within its file."""
    dataset = Dataset(spark, data_dir)
    records = add_file_row_numbers(dataset.lines, dataset.files).filter(
        "file_row_number > 0"
    )
    return records.select(PATH, "line_number", "file_row_number")


def attach_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage columns that a load would add to each staged record."""
    dataset = Dataset(spark, data_dir)
    files = loading.attach_file_metadata(
        dataset.files.withColumn("loaded_at", lit(RUN_TIME)), LOAN_FEED
    )
    records = add_file_row_numbers(dataset.lines, files).filter("file_row_number > 0")
    return records.selectExpr(
        "loaded_at", f"{PATH} AS file_name", "file_month", LOAD_KEY, "file_row_number"
    )


def project_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the fields of all well-formed staged records to contract columns by position, ignoring header names."""
    dataset = Dataset(spark, data_dir)
    headers = parse_headers(dataset.lines, [SEPARATOR]).join(
        dataset.files, PATH, "left_semi"
    )
    records = parse_valid_records(dataset.lines, headers, SEPARATOR)
    return records.select(
        PATH, "line_number", *loading.project_by_contract(dataset.contract)
    )


def normalize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged column's inferred type before and after widening its precision."""
    columns = infer_file_schemas(Dataset(spark, data_dir).lines, SEPARATOR)
    return columns.select(
        PATH,
        "order_id",
        "data_type",
        gate.normalize_type("data_type").alias("widened_type"),
    )


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schema mismatches, comparing numeric types by scale only and letting empty columns match any type."""
    dataset = Dataset(spark, data_dir)
    compared = gate.with_mismatches(
        profile_staged_files(dataset), dataset.contract, gate.same_scale
    )
    return gate.schema_diff(compared).select(*gate.MISMATCH_COLUMNS)


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged files that pass standard schema validation."""
    dataset = Dataset(spark, data_dir)
    return (
        gate.validate_schemas(profile_staged_files(dataset), dataset.contract)
        .filter("passes")
        .select(*dataset.files.columns)
    )


def mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected file's schema mismatches as a single string of JSON objects."""
    dataset = Dataset(spark, data_dir)
    rejected_files = gate.validate_schemas(
        profile_staged_files(dataset), dataset.contract
    ).filter("NOT passes")
    return rejected_files.select(PATH, gate.mismatch_report().alias("report"))


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and counts each staged file would get if it were new. This is a dry run: nothing is written."""
    dataset = Dataset(spark, data_dir)
    files = dataset.files.withColumns(
        {"run_id": lit(None).cast("string"), "loaded_at": lit(RUN_TIME)}
    )
    results = validate_files(
        discovery.mark_loaded_before(files, dataset.ledger),
        dataset.lines,
        dataset.contract,
        STANDARD,
    )
    return results.select(
        "file_name",
        "file_status",
        "rows_parsed",
        "rows_loaded",
        "errors_seen",
        "first_error_line",
    )


def copy_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged files, regardless of what is in gold, and return the attempts appended to the ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy("expected_columns", "ledger")
    start_version = warehouse.ledger.version().number
    ingest(dataset.stage(), warehouse, loaded_at=RUN_TIME).raise_for_error()
    return warehouse.ledger.added_since(start_version).drop(
        "attempt_id", "run_id", "first_error"
    )


def load_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run with readable load results, report whether any of its files was not loaded."""
    loads = check_copy_results(Dataset(spark, data_dir).events).filter("readable")
    return loads.groupBy("run_id").agg(bool_or("failed").alias("failed"))


def run_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's load totals and outcome, based only on the ledger."""
    attempts = Dataset(spark, data_dir).ledger.dropna(subset="run_id")
    results = attempts.selectExpr(
        "*", "load_status AS file_status", "NULL AS mismatch_report"
    )
    return audit.run_totals(results, ["run_id"]).drop(
        "rejected_files", "first_error", "first_rejection"
    )


def scan_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full bronze table through the warehouse."""
    return Dataset(spark, data_dir).working_copy("bronze").bronze.read()


def file_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's stored key and the key recomputed from its load time and file name."""
    loads = quality.file_row_counts(Dataset(spark, data_dir).bronze)
    return loads.select(
        LOAD_KEY,
        lineage.file_key(lineage.load_label("loaded_at", "file_name")).alias(
            "computed_key"
        ),
    )


def record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's stored key and the key recomputed from its lineage columns."""
    computed_key = lineage.record_key(
        lineage.load_label("loaded_at", "file_name"), "file_row_number"
    )
    return Dataset(spark, data_dir).bronze.select(
        RECORD_KEY, computed_key.alias("computed_key")
    )


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bronze rows with a missing reporting month, loan ID or business key."""
    is_invalid = rules.check_required("reporting_month", "loan_id", "business_key")
    return Dataset(spark, data_dir).bronze.select(
        RECORD_KEY, is_invalid.alias("broken")
    )


def check_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bronze rows whose balance is negative or non-numeric."""
    return Dataset(spark, data_dir).bronze.select(
        RECORD_KEY, "balance", rules.check_amount("balance").alias("broken")
    )


def check_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bronze rows whose interest rate is out of range or non-numeric."""
    is_invalid = rules.check_percent("interest_rate", MAX_RATE_PERCENT)
    return Dataset(spark, data_dir).bronze.select(
        RECORD_KEY, "interest_rate", is_invalid.alias("broken")
    )


def bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that violate a data quality rule."""
    return quality.get_invalid_records(Dataset(spark, data_dir).bronze, LOAN_FEED)


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each load."""
    return quality.file_row_counts(Dataset(spark, data_dir).bronze)


def row_count_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the load count, total row count and resulting row-count threshold."""
    moment_exprs = [expr.alias(name) for name, expr in quality.count_moments().items()]
    totals = quality.file_row_counts(Dataset(spark, data_dir).bronze).agg(*moment_exprs)
    return totals.select(
        "loads", "total", quality.row_count_threshold(LOAN_FEED).alias("threshold")
    )


def row_count_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads that fail the row-count check."""
    check_results = quality.check_row_counts(Dataset(spark, data_dir).bronze, LOAN_FEED)
    return check_results.filter("file_record_count_evaluation = 'Fail'")


def exclude_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows, excluding undersized loads."""
    return quality.exclude_small_files(Dataset(spark, data_dir).bronze, LOAN_FEED)


def exclude_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows, excluding loads that contain an invalid row."""
    return quality.exclude_invalid_files(Dataset(spark, data_dir).bronze, LOAN_FEED)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze row for each loan, before any quality checks."""
    return ranking.latest_per_key(
        Dataset(spark, data_dir).bronze, [LOAN_FEED.key], ranking.by_text(LOAN_FEED)
    )


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's raw and normalized state."""
    return Dataset(spark, data_dir).bronze.select(
        RECORD_KEY, "state", states.normalize_state("state").alias("tidied")
    )


def sort_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold sorted by servicer and loan, latest version first."""
    return silver.sort_clean_view(Dataset(spark, data_dir).gold, LOAN_FEED)


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the clean view to a gold schema that stores balances as decimals."""
    return merging.conform_to_target(
        silver.clean_view(Dataset(spark, data_dir).bronze, LOAN_FEED),
        {"balance": AMOUNT_TYPE},
    )


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into gold, and return the outcome and the number of rows inserted."""
    result = merge_into_gold(
        Dataset(spark, data_dir).working_copy("bronze", "gold")
    ).raise_for_error()
    return results_to_dataframe(spark, [result]).selectExpr(
        "outcome", "gold_rows_inserted AS rows_inserted"
    )


def audit_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial audit rows for runs that have logged a step but are missing from the audit history."""
    dataset = Dataset(spark, data_dir)
    return audit.build_new_run_rows(dataset.events, dataset.runs)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's messages in order, one per line."""
    return audit.summarize_runs(Dataset(spark, data_dir).events).select(
        "run_id", "procedure_run_report"
    )


def exception_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's warnings and exceptions in order. Successful runs can also have them."""
    return audit.summarize_runs(Dataset(spark, data_dir).events).select(
        "run_id", "exception_messages"
    )


def run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's actual duration, which, unlike the stored value, does not wrap around at 24 hours."""
    duration = times.run_duration("start_time", "end_time")
    return Dataset(spark, data_dir).runs.select(
        "run_id", "processing_time_hhmmss", duration.alias("duration")
    )
