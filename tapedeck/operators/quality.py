"""Data quality checks: validate records against feed rules, and loads by their total and invalid row counts."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tapedeck.functions.rules import Amount, violates_any_rule, broken_rules
from tapedeck.operators.joins import (
    KeyPrefilter,
    broadcast_limit,
    lookup_join,
    keep_if_nonempty,
    text_equals_by_hash,
)
from tapedeck.operators.merging import ConversionError
from tapedeck.spec import LOAD_KEY, RECORD_KEY, FeedSpec
from tapedeck.storage.scratch import store, total_bytes

_REJECTED_CONDITION = "small OR bad_rows > 0"


def get_invalid_records(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the rows that violate at least one rule."""
    return df.filter(violates_any_rule(spec.rules))


def get_valid_records(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the rows that pass all rules."""
    return df.filter(~violates_any_rule(spec.rules))


def explain_invalid_records(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the invalid rows, with their violation reasons in ``broken_rules``."""
    return get_invalid_records(df, spec).withColumn(
        "broken_rules", broken_rules(spec.rules)
    )


def find_unparseable_amounts(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return one row per non-numeric amount, with its load key, record key, ``column_name`` and ``value``."""
    error_structs = (
        when(
            rule.unreadable(),
            struct(
                lit(rule.column).alias("column_name"), col(rule.column).alias("value")
            ),
        )
        for rule in spec.rules
        if isinstance(rule, Amount)
    )
    error_array = array(*error_structs).cast(
        "array<struct<column_name: string, value: string>>"
    )
    return df.select(LOAD_KEY, RECORD_KEY, inline(error_array)).filter(
        "value IS NOT NULL"
    )


def validate_amounts(df: DataFrame, spec: FeedSpec) -> None:
    """Check that every amount is numeric or null.

    Raises:
        ConversionError: For the first column, in name order, that contains a non-numeric value.
    """
    errors = (
        find_unparseable_amounts(df, spec)
        .groupBy("column_name")
        .agg(F.count("*"), F.min("value"))
        .collect()
    )
    if errors:
        column, count, example = min(errors)
        raise ConversionError(column, "a number", count, example)


def file_row_counts(bronze: DataFrame) -> DataFrame:
    """Return each load's ``file_name``, ``loaded_at`` and ``record_count``, counting invalid and duplicate rows too."""
    # Aggregating min(file_name) directly would sort every bronze row; counting first keeps that pass a hash aggregate.
    counts = bronze.groupBy(LOAD_KEY, "file_name", "loaded_at").count()
    return counts.groupBy(LOAD_KEY).agg(
        F.min("file_name").alias("file_name"),
        F.min("loaded_at").alias("loaded_at"),
        F.sum("count").alias("record_count"),
    )


def count_moments() -> dict[str, Column]:
    """Return the count, sum and sum of squares of ``record_count``, used to compute its standard deviation.

    These aggregates are exact and additive across groups of loads.
    """
    return {
        "loads": expr("count(record_count)"),
        "total": expr("sum(record_count)"),
        "squares": expr("sum(CAST(record_count AS decimal(18, 0)) * record_count)"),
    }


def row_count_threshold(
    spec: FeedSpec, loads: str = "loads", total: str = "total", squares: str = "squares"
) -> Column:
    """Compute the minimum acceptable row count from SQL expressions for the :func:`count_moments` of a set of loads.

    Unless ``min_rows`` is set, the threshold is ``spread_factor`` sample standard deviations, rounded up; it is not
    relative to the mean. A single load has no sample standard deviation and yields null, which fails every count.
    The floating-point square root is only an estimate and is corrected with integer arithmetic, so the result is
    deterministic for a load exactly on the boundary.
    """
    if spec.min_rows is not None:
        return lit(spec.min_rows).cast("long")
    factor_squared = Fraction(str(spec.spread_factor)) ** 2
    n = f"CAST({loads} AS decimal(18, 0))"
    total = f"CAST({total} AS decimal(18, 0))"
    dividend = f"({factor_squared.numerator} * ({n} * ({squares}) - {total} * {total}))"
    divisor = f"nullif({factor_squared.denominator} * {n} * ({n} - 1), 0)"
    estimate = f"CAST(round(sqrt(CAST({dividend} AS double) / {divisor})) AS bigint)"
    return expr(
        f"{estimate} + IF({divisor} * {estimate} * {estimate} < {dividend}, 1, 0)"
    )


def meets_row_count_threshold(threshold_column: str = "threshold") -> Column:
    """Return whether ``record_count`` is at least ``threshold_column``, or false if the threshold is null."""
    return expr(f"coalesce(record_count >= {threshold_column}, false)")


@dataclass(frozen=True)
class EvaluatedLoads:
    """Materialized per-load results (``record_count``, ``threshold``, ``small``) and an upper bound on their size."""

    rows: DataFrame
    size_bound: int

    def rejected(self) -> DataFrame:
        """Return the loads excluded from the clean view. Requires ``bad_rows`` from :func:`evaluate_loads`."""
        return self.rows.filter(_REJECTED_CONDITION)


def judge_sizes(counts: DataFrame, spec: FeedSpec) -> EvaluatedLoads:
    """Flag undersized loads, using a threshold computed from metrics collected while materializing ``counts``."""
    materialized = store(counts, **count_moments())
    moments = {name: str(value or 0) for name, value in materialized.metrics.items()}
    loads = materialized.rows.withColumn(
        "threshold", row_count_threshold(spec, **moments)
    )
    return EvaluatedLoads(
        loads.withColumn("small", ~meets_row_count_threshold()),
        materialized.byte_count + 16 * materialized.row_count,
    )


def load_counts(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Compute each load's ``record_count`` and ``bad_rows`` in one column-pruned scan of bronze."""
    invalid_count = count_if(violates_any_rule(spec.rules))
    return bronze.groupBy(LOAD_KEY).agg(
        F.count("*").alias("record_count"), invalid_count.alias("bad_rows")
    )


def evaluate_loads(bronze: DataFrame, spec: FeedSpec) -> EvaluatedLoads:
    """Check each load's row count against the threshold and count its invalid rows in ``bad_rows``."""
    return judge_sizes(load_counts(bronze, spec), spec)


def check_row_counts(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return each load's row count, the threshold and a ``Pass`` or ``Fail`` status."""
    loads = judge_sizes(file_row_counts(bronze), spec).rows
    status_expr = "IF(small, 'Fail', 'Pass') AS file_record_count_evaluation"
    return loads.selectExpr(
        LOAD_KEY, "file_name", "record_count", "threshold", status_expr
    )


def exclude_loads(
    df: DataFrame, loads: DataFrame, size_bound: int | None = None
) -> DataFrame:
    """Drop the rows that belong to ``loads``."""
    return lookup_join(
        df,
        loads.select(LOAD_KEY),
        LOAD_KEY,
        "left_anti",
        size_bound=size_bound,
        spread_by=RECORD_KEY,
    )


def filter_to_loads(
    df: DataFrame, loads: DataFrame, size_bound: int | None = None
) -> DataFrame:
    """Keep only the rows that belong to ``loads``."""
    return lookup_join(
        df,
        loads.select(LOAD_KEY),
        LOAD_KEY,
        "left_semi",
        size_bound=size_bound,
        spread_by=RECORD_KEY,
    )


def exclude_small_files(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Filter out loads that fail the row count threshold."""
    loads = judge_sizes(
        bronze.groupBy(LOAD_KEY).agg(F.count("*").alias("record_count")), spec
    )
    return exclude_loads(bronze, loads.rows.filter("small"), loads.size_bound)


def exclude_invalid_files(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Filter out loads that contain an invalid row."""
    return exclude_loads(
        bronze, get_invalid_records(bronze, spec).select(LOAD_KEY).distinct()
    )


def get_trusted_rows(
    bronze: DataFrame, spec: FeedSpec, loads: EvaluatedLoads | None = None
) -> DataFrame:
    """Return the rows of loads that meet the row count threshold and have no invalid rows.

    Pass ``loads`` to reuse an existing result of :func:`evaluate_loads`.
    """
    loads = loads or evaluate_loads(bronze, spec)
    rejected_loads = loads.rejected()
    size_bound = loads.size_bound
    limit_bytes = broadcast_limit(bronze.sparkSession)
    if size_bound > limit_bytes:
        materialized = store(rejected_loads.select(LOAD_KEY))
        rejected_loads = materialized.rows
        size_bound = materialized.byte_count
    if size_bound <= limit_bytes:
        return exclude_loads(bronze, rejected_loads, size_bound)
    prefilter = _build_load_prefilter(loads.rows)
    rejection_flags = prefilter.doubtful(rejected_loads).withColumn(
        "_rejected", lit(True)
    )
    flagged_df = lookup_join(
        prefilter.doubtful(bronze),
        rejection_flags,
        LOAD_KEY,
        "left",
        spread_by=RECORD_KEY,
    )
    return prefilter.ordinary(bronze).union(_filter_unmarked(flagged_df))


def get_trusted_rows_lazy(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the same rows as :func:`get_trusted_rows` without triggering a Spark job.

    The size of the rejected load keys is measured at runtime. They are broadcast if they fit the broadcast limit;
    otherwise bronze is prefiltered before the join. Adaptive query execution skips the unused branch.
    """
    loads = _evaluate_loads_lazy(bronze, spec)
    rejected_keys = loads.filter(_REJECTED_CONDITION).selectExpr(
        f"{LOAD_KEY} AS _rejected"
    )
    size_check = rejected_keys.agg(
        (
            total_bytes(rejected_keys.schema) <= broadcast_limit(bronze.sparkSession)
        ).alias("fits")
    )
    within_limit = size_check.filter("fits")
    over_limit = size_check.filter("NOT fits")

    broadcast_keys = broadcast(keep_if_nonempty(rejected_keys, within_limit))
    broadcast_branch = keep_if_nonempty(bronze, within_limit).join(
        broadcast_keys, text_equals_by_hash(LOAD_KEY, "_rejected"), "left"
    )

    prefilter = _build_load_prefilter(keep_if_nonempty(loads, over_limit))
    prefilter_input = keep_if_nonempty(bronze, over_limit)
    # A null-safe join adds no filter to the counts, so the prefilter and the rejected keys share one scan of bronze.
    shuffle_branch = prefilter.doubtful(prefilter_input).join(
        keep_if_nonempty(rejected_keys, over_limit),
        expr(f"{LOAD_KEY} <=> _rejected"),
        "left",
    )
    return _filter_unmarked(broadcast_branch.union(shuffle_branch)).union(
        prefilter.ordinary(prefilter_input)
    )


def _evaluate_loads_lazy(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the rows of :func:`evaluate_loads` lazily. Repeated uses in a query share one aggregation of bronze."""
    # This filter is always true. It makes every use require the same aggregates, so Spark reuses their shuffle.
    counts = load_counts(bronze, spec).filter("bad_rows <= record_count")
    moments = counts.agg(
        *(moment.alias(name) for name, moment in count_moments().items())
    )
    loads = counts.withColumn(
        "threshold", moments.select(row_count_threshold(spec)).scalar()
    )
    return loads.withColumn("small", ~meets_row_count_threshold())


def _build_load_prefilter(loads: DataFrame) -> KeyPrefilter:
    return KeyPrefilter(
        loads,
        LOAD_KEY,
        special=expr(_REJECTED_CONDITION),
        wanted=~expr(_REJECTED_CONDITION),
    )


def _filter_unmarked(flagged_df: DataFrame) -> DataFrame:
    """Keep the rows that the left join did not flag as rejected.

    This replaces an anti join, which Spark would push below the prefilter, shuffling every row.
    """
    return flagged_df.filter("_rejected IS NULL").drop("_rejected")
