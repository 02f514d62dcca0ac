"""Match renamed or reordered columns to the expected schema based on their values.

A *sample* is one column of one file. Each value yields a few features (``trait``), and each feature votes for the
columns it appeared in during training, weighted by frequency. The sample's name and position are not used as features.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_replace,
    when,
)

from tapedeck.functions.delimited import unquote
from tapedeck.models.metrics import record_metrics
from tapedeck.operators.joins import lookup_join
from tapedeck.operators.records import (
    PATH,
    parse_headers_with_counts,
    parse_valid_records,
)
from tapedeck.sources.stage import Stage
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.scratch import store

SAMPLE_KEY = (PATH, "order_id", "column_name")

# Number of buckets for feature hashing, which bounds the model size.
_FEATURE_BUCKETS = 1 << 16
_FULL_VOTE = 10_000


def count_value_patterns(
    files: DataFrame, lines: DataFrame, separator: str
) -> DataFrame:
    """Count each sample's values (``n``) by ``length`` and pattern (``wording``, the text with digit runs masked)."""
    headers = parse_headers_with_counts(lines, [separator]).join(
        files.select(PATH, "last_modified"), PATH
    )
    fields = parse_valid_records(lines, headers, separator).selectExpr(
        "*", "posexplode(fields) AS (position, field)"
    )
    values = fields.filter("field <> ''").withColumn("value", unquote("field"))
    patterns = values.selectExpr(
        PATH,
        "bigint(position) AS order_id",
        "names[position] AS column_name",
        "last_modified",
        "regexp_replace(value, '[0-9]+', '9') AS wording",
        "length(value) AS length",
    )
    return patterns.groupBy(patterns.columns).agg(count("*").alias("n"))


def extract_pattern_features(patterns: DataFrame) -> DataFrame:
    """Return one row per hashed feature (``trait``): the pattern, its word shape, and the shape with the length."""
    word_shape = regexp_replace(
        regexp_replace("wording", r"\p{Lu}+", "A"), r"\p{Ll}+", "a"
    )
    hashes = ["hash(1, wording)", "hash(2, outline)", "hash(3, outline, length)"]
    feature_exprs = ", ".join(
        f"pmod({hash_expr}, {_FEATURE_BUCKETS})" for hash_expr in hashes
    )
    with_shape = patterns.withColumn("outline", word_shape)
    return with_shape.selectExpr(
        *SAMPLE_KEY, "last_modified", "n", f"explode(array({feature_exprs})) AS trait"
    )


def fit(labelled: DataFrame) -> DataFrame:
    """Compute each feature's ``vote`` per ``suggested_name``, proportional to its frequency in that column."""
    counts = labelled.groupBy("trait", col("column_name").alias("suggested_name")).agg(
        F.sum("n").alias("n")
    )
    with_totals = counts.withColumn(
        "total", F.sum("n").over(Window.partitionBy("trait"))
    )
    return with_totals.selectExpr(
        "trait", "suggested_name", f"n * {_FULL_VOTE} DIV total AS vote"
    )


def predict_names(
    features: DataFrame, model: DataFrame, default_name: str
) -> DataFrame:
    """Predict each sample's ``suggested_name``, with its share of the maximum possible votes as ``confidence``.

    Unseen features contribute no votes. A sample with only unseen features gets ``default_name`` with confidence 0.
    """
    feature_votes = lookup_join(features, model, "trait", spread_by=PATH)
    votes = feature_votes.groupBy(*SAMPLE_KEY, "suggested_name").agg(
        expr("sum(n * vote) AS votes")
    )
    best_matches = votes.groupBy(*SAMPLE_KEY).agg(
        expr("max(struct(votes, suggested_name)) AS winner")
    )
    possible_votes = features.groupBy(*SAMPLE_KEY).agg(
        expr(f"sum(n) * {_FULL_VOTE} AS possible")
    )
    return possible_votes.join(best_matches, list(SAMPLE_KEY), "left").select(
        *SAMPLE_KEY,
        coalesce("winner.suggested_name", lit(default_name)).alias("suggested_name"),
        expr("coalesce(winner.votes, 0) / possible AS confidence"),
    )


def suggest_column_names(
    stage: Stage, warehouse: Warehouse, train_cutoff: datetime
) -> DataFrame:
    """Train on correctly named columns in files that arrived before ``train_cutoff``; suggest names for later files.

    Accuracy is recorded on the later files' columns that already have an expected name.
    """
    contract = warehouse.contract()
    files = store(stage.listing())
    patterns = count_value_patterns(
        files.rows, stage.read(files).whole(), warehouse.spec.separator
    )
    features = store(extract_pattern_features(patterns)).rows
    is_train = col("last_modified") < lit(train_cutoff)
    is_labelled = col("column_name").isin(contract.names)
    model_table = warehouse.table("column_name_model")
    has_model = (
        model_table.replace(fit(features.filter(is_train & is_labelled))).row_count > 0
    )
    suggestions = warehouse.table("column_name_suggestions").replace(
        predict_names(
            features.filter(~is_train & lit(has_model)),
            model_table.read(),
            contract.names[0],
        ),
        accuracy=avg(when(is_labelled, expr("int(suggested_name = column_name)"))),
    )
    record_metrics(warehouse, "column_names", suggestions.metrics)
    return suggestions.rows
