"""Data marts for consumers of the loan feed: a typed gold table and each loan's version history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, isnotnull, isnull, lit, nullif, when

from tapedeck.functions.values import read_month
from tapedeck.loans import LOAN_READERS
from tapedeck.operators.history import version_history
from tapedeck.operators.quality import get_trusted_rows
from tapedeck.session import run_concurrently
from tapedeck.sources.warehouse import Warehouse
from tapedeck.spec import RECORD_KEY
from tapedeck.storage.tables import Table

# Columns of the typed table: those that remain strings, and a parser for each of the others.
TEXT_COLUMNS = (RECORD_KEY, "loan_id", "servicer_name", "state")
COLUMN_PARSERS = {"file_month": read_month, **LOAN_READERS}

# A change in any of these starts a new version of a loan.
VERSIONED_COLUMNS = ("servicer_name", "balance", "interest_rate", "state")


def with_failed_columns(loans: DataFrame) -> DataFrame:
    """Add ``failed_columns``: the names of non-null columns that fail to parse, or null if there are none."""
    failures = [
        when(isnotnull(name) & isnull(parse(name)), name)
        for name, parse in COLUMN_PARSERS.items()
    ]
    return loans.withColumn(
        "failed_columns", nullif(concat_ws(",", *failures), lit(""))
    )


def cast_loan_columns(loans: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast loan columns from strings to dates, decimals and timestamps. Unparseable values become null."""
    return loans.select(
        *TEXT_COLUMNS,
        *(parse(name).alias(name) for name, parse in COLUMN_PARSERS.items()),
        *extra_cols
    )


def publish_typed_gold(warehouse: Warehouse) -> tuple[Table, Table]:
    """Rebuild and return ``gold_typed`` and ``gold_rejects``, which holds the raw values of rows that fail to parse."""
    validated = with_failed_columns(warehouse.gold.read())
    typed_table = warehouse.table("gold_typed")
    rejects_table = warehouse.table("gold_rejects")
    run_concurrently(
        warehouse.spark,
        lambda: typed_table.replace(
            cast_loan_columns(validated.filter("failed_columns IS NULL"))
        ),
        lambda: rejects_table.replace(validated.filter("failed_columns IS NOT NULL")),
    )
    return typed_table, rejects_table


def publish_version_history(warehouse: Warehouse) -> Table:
    """Rebuild and return ``version_history`` from the same trusted loads that the clean view uses."""
    spec = warehouse.spec
    history = warehouse.table("version_history")
    history.replace(
        version_history(
            get_trusted_rows(warehouse.bronze.read(), spec), spec, VERSIONED_COLUMNS
        )
    )
    return history
