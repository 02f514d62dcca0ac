"""Rank loan records by histogram-based outlier score (HBOS; Goldstein and Dengel 2012).

Each feature (``aspect``) of a record is binned. A bin's ``rarity`` is the log ratio of the feature's largest bin count
to that bin's count. A record's score is the sum of its rarities, so the largest term serves as its explanation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, broadcast, col, floor, isnull, lit, pmod

from tapedeck.functions.times import SECONDS_PER_DAY, elapsed_seconds, month_number
from tapedeck.functions.values import (
    parse_double,
    read_instant,
    read_month,
    strip_percent,
)
from tapedeck.operators.running import add_global_row_numbers
from tapedeck.sources.warehouse import Warehouse
from tapedeck.spec import RECORD_KEY

# Number of hash buckets per feature, which bounds the model size.
_BINS = 1 << 16

_OUTPUT_COLUMNS = (
    RECORD_KEY,
    "loan_id",
    "reporting_month",
    "servicer_name",
    "balance",
    "interest_rate",
    "state",
    "updated_at",
)


def _feature_bins() -> dict[str, Column]:
    """Return the bin expression for each feature. Null and unparseable values get their own bins."""
    balance = parse_double("balance")
    rate = parse_double(strip_percent("interest_rate"))
    load_lag_weeks = elapsed_seconds(read_instant("updated_at"), "loaded_at") / (
        7 * SECONDS_PER_DAY
    )
    raw_bins = {
        "balance": floor(asinh(balance) * 2),
        "interest_rate": floor(rate),
        "state": col("state"),
        "servicer_name": col("servicer_name"),
        "reporting_month": month_number(read_month("file_month"))
        - month_number(read_month("reporting_month")),
        "updated_at": floor(asinh(load_lag_weeks) * 2),
    }
    hashes = {
        name: F.hash(isnull(name), isnull(bin_expr), bin_expr)
        for name, bin_expr in raw_bins.items()
    }
    return {name: pmod(value, lit(_BINS)) for name, value in hashes.items()}


def fit(records: DataFrame) -> DataFrame:
    """Compute the ``rarity`` of each (``aspect``, ``bin``) pair observed in ``records``."""
    bins = _feature_bins()
    binned = records.withColumns(bins).unpivot([], list(bins), "aspect", "bin")
    max_bin_count = F.max("count").over(Window.partitionBy("aspect"))
    counts = (
        binned.groupBy("aspect", "bin").count().withColumn("fullest", max_bin_count)
    )
    return counts.selectExpr(
        "aspect",
        "bin",
        "ln(fullest / count) AS rarity",
        "ln(fullest * 2) AS unseen_rarity",
    )


def score(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``main_reason`` (the top contributing feature) without shuffling ``records``."""
    bins, scored = _feature_bins(), records
    for name, bin_expr in bins.items():
        rarities = model.filter(col("aspect") == name).selectExpr(
            f"bin AS _{name}_bin", f"rarity AS _{name}"
        )
        scored = scored.withColumn(f"_{name}_bin", bin_expr).join(
            broadcast(rarities), f"_{name}_bin", "left"
        )
    terms = {name: f"coalesce(_{name}, _unseen)" for name in bins}
    candidates = ", ".join(
        f"named_struct('rarity', {term}, 'aspect', '{name}')"
        for name, term in terms.items()
    )
    return scored.withColumn(
        "_unseen", model.selectExpr("max(unseen_rarity)").scalar()
    ).selectExpr(
        *records.columns,
        f"{' + '.join(terms.values())} AS anomaly_score",
        f"greatest({candidates}).aspect AS main_reason",
    )


def rank_anomalous_records(warehouse: Warehouse) -> DataFrame:
    """Fit on the full bronze table, save the model, and assign each record a ``review_rank`` (1 is most anomalous)."""
    bronze = warehouse.bronze.read()
    model_table = warehouse.table("anomaly_model")
    model_table.replace(fit(bronze))
    scored = score(bronze, model_table.read()).selectExpr(
        *_OUTPUT_COLUMNS, "anomaly_score", "main_reason", "-anomaly_score AS usualness"
    )
    return add_global_row_numbers(
        scored, ["usualness", RECORD_KEY], "review_rank"
    ).drop("usualness")
