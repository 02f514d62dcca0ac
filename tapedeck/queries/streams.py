"""Queries that replay the full export through each streaming job in batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession

from tapedeck.loans import LOAN_FEED
from tapedeck.operators.records import PATH
from tapedeck.plans.merge import get_or_create_current_gold
from tapedeck.plans.upkeep import failover_table
from tapedeck.sources.dataset import Dataset
from tapedeck.spec import RECORD_KEY
from tapedeck.streaming import files, monitoring, records
from tapedeck.streaming.replay import replay_deliveries, replay_table
from tapedeck.streaming.silver import maintain_silver_table, get_silver_table


def stream_ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files into an empty bronze table as they arrive in a landing folder, and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy("expected_columns", "ledger")
    replay_deliveries(
        dataset.stage(), lambda landing: files.ingest_on_arrival(landing, warehouse)
    )
    return warehouse.bronze.read().select(
        "file_name", "file_row_number", "file_month", "loaded_at", *LOAN_FEED.payload
    )


def stream_schema_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a schema drift alert for each added, missing or moved column in incoming files, and return all alerts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy("expected_columns")
    replay_table(
        dataset.files,
        PATH,
        lambda stream: files.alert_on_schema_drift(stream, dataset.stage(), warehouse),
    )
    return files.get_schema_alerts_table(warehouse).read()


def stream_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming rows to the accepted or the failover table, and return both with each row's ``destination``."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    replay_table(
        dataset.bronze,
        RECORD_KEY,
        lambda stream: records.split_by_quality(stream, warehouse),
    )
    accepted = (
        records.get_accepted_table(warehouse)
        .read()
        .selectExpr(*LOAN_FEED.columns, "'ACCEPTED' AS destination")
    )
    return accepted.union(
        failover_table(warehouse).read().selectExpr(*LOAN_FEED.columns, "'FAILOVER'")
    )


def stream_drop_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming rows by payload, however late a duplicate arrives, and return the distinct records."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    replay_table(
        dataset.bronze,
        RECORD_KEY,
        lambda stream: records.drop_repeated_records(stream, warehouse),
    )
    return (
        records.get_distinct_records_table(warehouse)
        .read()
        .select(RECORD_KEY, *LOAN_FEED.payload)
    )


def stream_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized clean view as rows arrive, and return its final contents."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    replay_table(
        dataset.bronze,
        RECORD_KEY,
        lambda stream: maintain_silver_table(stream, warehouse),
    )
    return get_silver_table(warehouse).read()


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming rows into a table with one current row per loan; ``from_stream`` flags the upserted rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy("gold")
    replay_table(
        dataset.bronze,
        RECORD_KEY,
        lambda stream: records.upsert_on_arrival(stream, warehouse),
    )
    return (
        get_or_create_current_gold(warehouse)
        .read()
        .selectExpr(*LOAN_FEED.columns, "merge_action <> 'KEPT' AS from_stream")
    )


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track runs from their audit events, and return each run's status: finished, failed, stalled or running."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    replay_table(
        dataset.events,
        "event_id",
        lambda stream: monitoring.track_runs(stream, warehouse),
    )
    return monitoring.read_run_status(warehouse)


def stream_daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals of attempts, rows and errors as ledger rows arrive, and return the totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    replay_table(
        dataset.ledger,
        "attempt_id",
        lambda stream: monitoring.track_daily_volume(stream, warehouse),
    )
    return monitoring.get_daily_volume_table(warehouse).read()
