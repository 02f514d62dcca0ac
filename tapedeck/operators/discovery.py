"""Select the staged files to load. Files are identified by path only."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, sort_array, substring_index

from tapedeck.functions.lineage import file_month
from tapedeck.operators.records import PATH
from tapedeck.operators.running import add_global_row_numbers
from tapedeck.spec import FeedSpec


def get_successful_attempts(ledger: DataFrame) -> DataFrame:
    """Return the successful load attempts in the ledger."""
    return ledger.filter("load_status = 'LOADED'")


def new_files(listing: DataFrame, *known_files: DataFrame) -> DataFrame:
    """Return the listed files whose path does not appear as a ``file_name`` in any ``known_files`` table."""
    if not known_files:
        return listing
    # Deduplicate first so that a file with many rows does not skew the join.
    paths = reduce(
        DataFrame.union,
        (table.selectExpr(f"file_name AS {PATH}") for table in known_files),
    ).distinct()
    return listing.join(paths, PATH, "left_anti")


def mark_loaded_before(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``loaded_before``: whether the ledger has a successful attempt for the path."""
    loaded = (
        get_successful_attempts(ledger)
        .selectExpr(f"file_name AS {PATH}")
        .distinct()
        .selectExpr("*", "true AS loaded_before")
    )
    return files.join(loaded, PATH, "left").fillna(False, ["loaded_before"])


def build_manifest(files: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add each file's ``manifest_position`` in ascending path order, and its ``file_month``."""
    return add_global_row_numbers(files, [PATH], "manifest_position").withColumn(
        "file_month", file_month(PATH, spec)
    )


def paginate_manifest(files: DataFrame, page_size: int = 1000) -> DataFrame:
    """Group paths into numbered pages of sorted arrays, keeping array size bounded as the landing folder grows."""
    numbered = add_global_row_numbers(files.select(PATH), [PATH], "position")
    return numbered.groupBy(expr(f"(position - 1) DIV {page_size} + 1 AS page")).agg(
        sort_array(collect_list(PATH)).alias("files"), count("*").alias("file_count")
    )


def select_period_files(
    listing: DataFrame, run_date: date, spec: FeedSpec
) -> DataFrame:
    """Return the files, in any folder, with the exact name expected for the calendar month before ``run_date``."""
    prev_month = run_date.replace(day=1) - timedelta(days=1)
    return listing.filter(
        substring_index(PATH, "/", -1)
        == f"{spec.file_stem}{prev_month:%Y%m}{spec.file_suffix}"
    )
