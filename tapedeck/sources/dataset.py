"""A read-only export of the loan feed: one Parquet file or folder per table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapedeck.loans import LOAN_FEED
from tapedeck.operators.audit import EVENTS_SCHEMA, RUNS_SCHEMA
from tapedeck.operators.expected import EXPECTED_COLUMNS_SCHEMA, Contract
from tapedeck.operators.loading import LEDGER_SCHEMA
from tapedeck.sources.archive import ArchivedStage
from tapedeck.sources.stage import LINES_SCHEMA, LISTING_SCHEMA
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.scratch import create_scratch_folder

SCHEMAS = {
    "stage_files": LISTING_SCHEMA,
    "stage_lines": LINES_SCHEMA,
    "recovery_files": LISTING_SCHEMA,
    "recovery_lines": LINES_SCHEMA,
    "expected_columns": EXPECTED_COLUMNS_SCHEMA,
    "bronze_loans": LOAN_FEED.schema,
    "gold_loans": LOAN_FEED.schema,
    "load_ledger": LEDGER_SCHEMA,
    "audit_runs": RUNS_SCHEMA,
    "audit_events": EVENTS_SCHEMA,
    "state_names": "state_name string, state_code string",
}

# Maps warehouse table names to export table names.
EXPORT_TABLE_NAMES = {
    "expected_columns": "expected_columns",
    "bronze": "bronze_loans",
    "gold": "gold_loans",
    "ledger": "load_ledger",
    "audit_runs": "audit_runs",
    "audit_events": "audit_events",
}


class Dataset:
    """Reader for the tables in ``SCHEMAS``, each stored at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def files(self) -> DataFrame:
        return self.read("stage_files")

    @cached_property
    def lines(self) -> DataFrame:
        return self.read("stage_lines")

    @cached_property
    def bronze(self) -> DataFrame:
        return self.read("bronze_loans")

    @cached_property
    def gold(self) -> DataFrame:
        return self.read("gold_loans")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.read("load_ledger")

    @cached_property
    def runs(self) -> DataFrame:
        return self.read("audit_runs")

    @cached_property
    def events(self) -> DataFrame:
        return self.read("audit_events")

    @cached_property
    def contract(self) -> Contract:
        return Contract.read(self.read("expected_columns"), LOAN_FEED)

    def stage(self, files: DataFrame | None = None) -> ArchivedStage:
        """Return the archived stage, optionally restricted to ``files``."""
        return ArchivedStage(self.files if files is None else files, self.lines)

    def recovery(self) -> ArchivedStage:
        """Return the stage of files from earlier months that senders redelivered on request."""
        return ArchivedStage(self.read("recovery_files"), self.read("recovery_lines"))

    def working_copy(self, *tables: str, root: str | None = None) -> Warehouse:
        """Create a warehouse with ``tables`` seeded from the export and all other tables empty.

        No data is copied and the export is never modified. ``root`` defaults to a scratch folder.
        """
        warehouse = Warehouse(
            self.spark,
            root or create_scratch_folder(self.spark, "warehouse"),
            LOAN_FEED,
        )
        for name in tables:
            export_name = EXPORT_TABLE_NAMES[name]
            warehouse.table(name, SCHEMAS[export_name]).adopt(self.path(export_name))
        return warehouse
