"""Reports that trace record lineage from the ledger through bronze and the clean view into gold."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tapedeck.functions.lineage import content_digest
from tapedeck.functions.rules import violates_any_rule
from tapedeck.operators.discovery import get_successful_attempts
from tapedeck.operators.joins import lookup_join
from tapedeck.operators.quality import EvaluatedLoads, evaluate_loads
from tapedeck.operators.silver import clean_view, tidy
from tapedeck.session import run_concurrently
from tapedeck.spec import LOAD_KEY, RECORD_KEY, FeedSpec


def classify_bronze_records(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return why each bronze row is included in or excluded from the clean view, and the row selected for its key."""
    loads = evaluate_loads(bronze, spec)
    selected_keys = clean_view(
        bronze, spec, loads, [spec.key, RECORD_KEY]
    ).withColumnRenamed(RECORD_KEY, "selected_key")
    records = bronze.select(
        RECORD_KEY, LOAD_KEY, spec.key, violates_any_rule(spec.rules).alias("bad")
    )
    joined = lookup_join(
        _with_rejection_reason(records, loads),
        selected_keys,
        spec.key,
        "left",
        spread_by=RECORD_KEY,
    )
    return joined.selectExpr(
        RECORD_KEY,
        LOAD_KEY,
        spec.key,
        f"""CASE WHEN bad THEN 'BAD_ROW'
                 WHEN rejection IS NOT NULL THEN rejection
                 WHEN {RECORD_KEY} = selected_key THEN 'SELECTED'
                 ELSE 'SUPERSEDED' END AS disposition""",
        "selected_key",
    )


def check_gold_lineage(gold: DataFrame, bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Classify each gold row as ``SOURCE_MISSING``, ``ALTERED``, ``LOAD_REJECTED``, ``CURRENT`` or ``SUPERSEDED``."""
    loads = evaluate_loads(bronze, spec)
    digest = content_digest(spec.payload)
    current_keys = clean_view(
        bronze, spec, loads, [spec.key, RECORD_KEY]
    ).withColumnRenamed(RECORD_KEY, "current_key")
    source_rows = _with_rejection_reason(
        tidy(bronze, spec).select(RECORD_KEY, LOAD_KEY, digest.alias("source")), loads
    )
    gold_rows = lookup_join(
        gold.select(RECORD_KEY, spec.key, digest.alias("merged")),
        current_keys,
        spec.key,
        "left",
    )
    return gold_rows.join(source_rows, RECORD_KEY, "left").selectExpr(
        RECORD_KEY,
        spec.key,
        f"""CASE WHEN source IS NULL THEN 'SOURCE_MISSING'
                 WHEN source <> merged THEN 'ALTERED'
                 WHEN rejection IS NOT NULL THEN 'LOAD_REJECTED'
                 WHEN {RECORD_KEY} = current_key THEN 'CURRENT'
                 ELSE 'SUPERSEDED' END AS finding""",
        "current_key",
    )


def reconcile_layers(
    ledger: DataFrame, bronze: DataFrame, gold: DataFrame, spec: FeedSpec
) -> DataFrame:
    """Return each file's row counts in the ledger, bronze, the clean view and gold, and the first discrepancy found."""
    silver = clean_view(bronze, spec, columns=["file_name", RECORD_KEY])
    flagged_silver = silver.join(
        gold.selectExpr(RECORD_KEY, "true AS merged"), RECORD_KEY, "left"
    )
    layer_entries = (
        get_successful_attempts(ledger)
        .selectExpr("file_name", "'ledger' AS layer", "rows_loaded AS n")
        .union(bronze.selectExpr("file_name", "'bronze'", "1L"))
        .union(
            flagged_silver.selectExpr(
                "file_name", "IF(merged, 'merged', 'unmerged')", "1L"
            )
        )
        .union(gold.selectExpr("file_name", "'gold'", "1L"))
    )
    row_counts = layer_entries.groupBy("file_name").agg(
        expr("sum(IF(layer = 'ledger', n, 0)) AS ledger_rows"),
        expr("count_if(layer = 'bronze') AS bronze_rows"),
        expr("count_if(layer IN ('merged', 'unmerged')) AS silver_rows"),
        expr("count_if(layer = 'gold') AS gold_rows"),
        expr("count_if(layer = 'unmerged') AS unmerged_rows"),
    )
    return row_counts.selectExpr(
        "*",
        """CASE WHEN bronze_rows = 0 THEN 'NOT_IN_BRONZE'
                WHEN ledger_rows <> bronze_rows THEN 'COUNT_DIFFERS'
                WHEN unmerged_rows > 0 THEN 'MERGE_PENDING'
                ELSE 'RECONCILED' END AS finding""",
    )


def find_changes_since(
    bronze: DataFrame,
    spec: FeedSpec,
    since: datetime,
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the keys ``ADDED`` to, ``REPLACED`` in or ``REMOVED`` from the clean view by loads at or after ``since``.

    The result includes the old and new record keys, and the old and new values of ``value_columns``.
    """

    def build_snapshot(df: DataFrame, prefix: str) -> DataFrame:
        snapshot = clean_view(df, spec, columns=[spec.key, RECORD_KEY, *value_columns])
        return snapshot.toDF(
            spec.key, *(f"{prefix}_{name}" for name in ("key", *value_columns))
        )

    prior_bronze = bronze.filter(col("loaded_at") < lit(since))
    old, new = run_concurrently(
        bronze.sparkSession,
        lambda: build_snapshot(prior_bronze, "old"),
        lambda: build_snapshot(bronze, "new"),
    )
    changes = old.join(new, spec.key, "full").filter("NOT old_key <=> new_key")
    change_kind = "CASE WHEN old_key IS NULL THEN 'ADDED' WHEN new_key IS NULL THEN 'REMOVED' ELSE 'REPLACED' END"
    diff_columns = [
        f"{prefix}_{name}"
        for name in ("key", *value_columns)
        for prefix in ("old", "new")
    ]
    return changes.selectExpr(spec.key, f"{change_kind} AS change_kind", *diff_columns)


def _with_rejection_reason(df: DataFrame, loads: EvaluatedLoads) -> DataFrame:
    """Add ``rejection``: the reason the row's load is excluded from the clean view, or null if it is accepted."""
    rejected_loads = loads.rejected().selectExpr(
        LOAD_KEY, "IF(bad_rows > 0, 'LOAD_HAS_BAD_ROW', 'SMALL_LOAD') AS rejection"
    )
    return lookup_join(
        df,
        rejected_loads,
        LOAD_KEY,
        "left",
        size_bound=loads.size_bound,
        spread_by=RECORD_KEY,
    )
