"""The tables of a single feed, stored under a common root folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tapedeck.operators.audit import EVENTS_SCHEMA, RUNS_SCHEMA
from tapedeck.operators.expected import EXPECTED_COLUMNS_SCHEMA, Contract
from tapedeck.operators.loading import (
    FILE_RESULTS_SCHEMA,
    LEDGER_SCHEMA,
    REJECTED_LINES_SCHEMA,
)
from tapedeck.session import create_small_df
from tapedeck.spec import FeedSpec
from tapedeck.storage.files import Location
from tapedeck.storage.tables import KeyedTable, Table, open_table


class Warehouse:
    """All state that jobs persist between runs. Tables are empty until first written.

    Attributes:
        expected_columns: The schema contract.
        bronze: Every loaded record, as strings with lineage columns.
        gold: The curated records merged so far.
        ledger: One row per file load attempt.
        file_results: One row per run and new file, including rejected files and their mismatches.
        rejected_lines: Malformed records skipped during a load.
        audit_events: The step-level event log of each run.
        audit_runs: The audit history, one row per run.
    """

    def __init__(self, spark: SparkSession, root: str, spec: FeedSpec) -> None:
        self.spark = spark
        self.root = Location(spark, root).qualified()
        self.spec = spec
        self.expected_columns = self.table("expected_columns", EXPECTED_COLUMNS_SCHEMA)
        self.bronze = self.table("bronze", spec.schema)
        self.gold = self.table("gold", spec.schema)
        self.ledger = self.table("ledger", LEDGER_SCHEMA)
        self.file_results = self.table("file_results", FILE_RESULTS_SCHEMA)
        self.rejected_lines = self.table("rejected_lines", REJECTED_LINES_SCHEMA)
        self.audit_events = self.table("audit_events", EVENTS_SCHEMA)
        self.audit_runs = self.keyed_table("audit_runs", ["run_id"], RUNS_SCHEMA)

    def table(self, name: str, schema: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema)

    def keyed_table(
        self, name: str, keys: Sequence[str], schema: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", keys, schema)

    def register_views(self) -> None:
        """Register each existing table as a temp view of the same name, refreshed when this session commits to it."""
        for versions_dir in Location(self.spark, f"{self.root}/*/_versions").matches():
            path = versions_dir.removesuffix("/_versions")
            open_table(self.spark, path).register_view(path.rpartition("/")[2])

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is next to its target tables so that they stay in sync."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def contract(self) -> Contract:
        return Contract.read(self.expected_columns.read(), self.spec)

    def expect(self, columns: Mapping[str, str]) -> None:
        """Set the schema contract to the given header names and types, in order."""
        rows = [
            (order_id, name, data_type)
            for order_id, (name, data_type) in enumerate(columns.items())
        ]
        self.expected_columns.replace(
            create_small_df(self.spark, rows, EXPECTED_COLUMNS_SCHEMA)
        )
