"""Build the silver layer (the validated, deduplicated clean view of bronze) and its variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_first, expr

from tapedeck.functions.values import read_instant, read_month
from tapedeck.operators.quality import (
    EvaluatedLoads,
    get_valid_records,
    validate_amounts,
    get_trusted_rows,
    get_trusted_rows_lazy,
)
from tapedeck.operators.ranking import (
    TIE_BREAKERS,
    rank_by_timestamp,
    by_text,
    latest_per_key,
    build_ranking_struct,
)
from tapedeck.spec import LOAD_KEY, RECORD_KEY, FeedSpec
from tapedeck.storage.tables import Table


def tidy(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Apply the feed's cleaning expressions, replacing the original columns."""
    return df.withColumns(
        {name: spec.tidy[name](col(name)) for name in df.columns if name in spec.tidy}
    )


def select_latest_versions(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the latest record for each key, with the feed's cleaning expressions applied."""
    return tidy(latest_per_key(df, [spec.key], by_text(spec)), spec)


def clean_view(
    bronze: DataFrame,
    spec: FeedSpec,
    loads: EvaluatedLoads | None = None,
    columns: Sequence[str] | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the latest record for each key, from loads that meet the row count threshold and have no invalid rows.

    One invalid row excludes its entire load. The threshold is computed over all of bronze, so a new load can change
    which earlier loads are accepted, as can filtering ``bronze`` beforehand.

    Args:
        loads: Precomputed quality results for the loads in ``bronze``, if available.
        columns: The columns to return; defaults to all. Spark cannot prune them later, because deduplication
            aggregates whole rows as structs.
        strict: Raise ``ConversionError`` if any amount in bronze is non-numeric, instead of excluding its load.
    """
    if strict:
        validate_amounts(bronze, spec)
    columns = columns or bronze.columns
    trusted_df = get_trusted_rows(bronze, spec, loads).select(
        *_with_ranking_columns(columns, spec)
    )
    return select_latest_versions(trusted_df, spec).select(*columns)


def sort_clean_view(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Sort for display by the feed's sort columns and key (nulls last), then by update time descending."""
    return df.orderBy(
        *map(asc_nulls_last, [*spec.sort_by, spec.key]),
        desc_nulls_first(spec.updated_at),
    )


def register_clean_view(bronze: Table | DataFrame, spec: FeedSpec) -> DataFrame:
    """Register the sorted clean view as the temp view ``<feed name>_clean``, and return its current snapshot.

    If ``bronze`` is a table, the view reflects every change this session makes to it. Loads are evaluated at query
    time, so refreshing the view after a write triggers no Spark job.
    """
    view_name = f"{spec.name}_clean"
    if isinstance(bronze, DataFrame):
        view = sort_clean_view(clean_view(bronze, spec), spec)
        view.createOrReplaceTempView(view_name)
        return view

    def build_view(df: DataFrame) -> DataFrame:
        return sort_clean_view(
            select_latest_versions(get_trusted_rows_lazy(df, spec), spec), spec
        )

    bronze.register_view(view_name, build_view)
    return bronze.spark.table(view_name)


def clean_view_by_row(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the latest valid record for each key, without rejecting whole loads or checking their row counts."""
    return select_latest_versions(get_valid_records(bronze, spec), spec)


def clean_view_by_instant(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Build the clean view, ranking versions by parsed update timestamp.

    ``text_order_differs`` flags the keys for which lexicographic ranking would select a different record.
    """
    latest_key_by_text = F.max(build_ranking_struct(by_text(spec), [RECORD_KEY]))[
        RECORD_KEY
    ]
    latest_df = latest_per_key(
        get_trusted_rows(bronze, spec),
        [spec.key],
        rank_by_timestamp(spec),
        _text_winner=latest_key_by_text,
    )
    return tidy(latest_df, spec).select(
        *bronze.columns,
        read_instant(spec.updated_at).alias("updated_instant"),
        expr(f"_text_winner <> {RECORD_KEY} AS text_order_differs"),
    )


def clean_view_by_month(
    bronze: DataFrame,
    spec: FeedSpec,
    month_column: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest record for each key and ``month_start``, with the ``version_count`` before deduplication.

    Rows whose month cannot be parsed are dropped.
    """
    columns = columns or bronze.columns
    month_start = read_month(month_column).alias("month_start")
    trusted_df = get_trusted_rows(bronze, spec).select(
        *_with_ranking_columns(columns, spec), month_start
    )
    keys = [spec.key, "month_start"]
    latest_df = latest_per_key(
        trusted_df.dropna(subset="month_start"),
        keys,
        by_text(spec),
        version_count=count("*"),
    )
    return tidy(latest_df, spec).selectExpr(*columns, "month_start", "version_count")


def _with_ranking_columns(columns: Sequence[str], spec: FeedSpec) -> list[str]:
    return list(dict.fromkeys([*columns, spec.key, spec.updated_at, *TIE_BREAKERS]))
