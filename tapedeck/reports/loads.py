"""Reports on the row counts of bronze loads."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tapedeck.operators.joins import lookup_join
from tapedeck.operators.quality import (
    count_moments,
    file_row_counts,
    meets_row_count_threshold,
    judge_sizes,
    row_count_threshold,
)
from tapedeck.operators.running import add_running_aggregates, sum_preceding
from tapedeck.spec import LOAD_KEY, FeedSpec
from tapedeck.storage.scratch import store


def compute_threshold_history(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return each load's row-count threshold at load time and now, and whether later loads changed its check result."""
    loads = judge_sizes(file_row_counts(bronze).drop("file_name"), spec)
    moments = count_moments()
    moments_by_time = loads.rows.groupBy("loaded_at").agg(
        *(expr.alias(name) for name, expr in moments.items())
    )
    running_totals = add_running_aggregates(
        moments_by_time,
        [],
        ["loaded_at"],
        **{f"{name}_before": sum_preceding(name) for name in moments},
    )
    cumulative_exprs = {name: f"{name}_before + {name}" for name in moments}
    thresholds = running_totals.select(
        "loaded_at",
        F.expr(f"{cumulative_exprs['loads']} AS loads_then"),
        row_count_threshold(spec, **cumulative_exprs).alias("threshold_then"),
    )
    joined = lookup_join(
        loads.rows,
        thresholds,
        "loaded_at",
        size_bound=loads.size_bound,
        spread_by=LOAD_KEY,
    )
    return joined.withColumn(
        "passed", meets_row_count_threshold("threshold_then")
    ).selectExpr(
        LOAD_KEY,
        "loaded_at",
        "record_count",
        "loads_then",
        "threshold_then",
        "threshold AS threshold_now",
        "IF(passed, IF(small, 'EVICTED', 'STILL_PASSES'), IF(small, 'STILL_FAILS', 'READMITTED')) AS movement",
    )


@dataclass(frozen=True)
class _Spread:
    """Exact row-count statistics for a set of loads."""

    loads: int
    total: int
    squares: int
    least: int
    greatest: int

    @classmethod
    def of(cls, histogram: DataFrame) -> "_Spread":
        row = histogram.selectExpr(
            "sum(loads)",
            "sum(total)",
            "sum(squares)",
            "min(record_count)",
            "max(record_count)",
        ).first()
        return cls(*(int(value or 0) for value in row))

    @property
    def variance(self) -> Fraction:
        return Fraction(
            self.loads * self.squares - self.total**2, self.loads * (self.loads - 1)
        )

    def band(self, num_stddevs: float) -> tuple[int, int]:
        """Return the smallest and largest integers within ``num_stddevs`` sample standard deviations of the mean."""
        scaled_margin = math.isqrt(
            math.floor(self.variance * (Fraction(str(num_stddevs)) * self.loads) ** 2)
        )
        return (
            math.ceil(Fraction(self.total - scaled_margin, self.loads)),
            (self.total + scaled_margin) // self.loads,
        )


def flag_row_count_outliers(bronze: DataFrame, num_stddevs: float) -> DataFrame:
    """Flag loads as ``TOO_SMALL`` or ``TOO_LARGE`` by sigma clipping, repeated until no outliers remain.

    The inliers always form an interval of row counts, so each iteration only aggregates a histogram of the counts,
    which has fewer than sqrt(2n) entries for n bronze rows.
    """
    row_counts = store(
        bronze.groupBy(LOAD_KEY).agg(count("*").alias("record_count"))
    ).rows
    moment_exprs = [expr.alias(name) for name, expr in count_moments().items()]
    histogram = store(
        row_counts.groupBy("record_count").agg(*moment_exprs)
    ).rows.coalesce(1)

    inlier_stats = _Spread.of(histogram)
    range_filters = []
    while inlier_stats.loads >= 2:
        low, high = inlier_stats.band(num_stddevs)
        if low <= inlier_stats.least and inlier_stats.greatest <= high:
            break
        range_filters.append(
            f"record_count BETWEEN {max(low, inlier_stats.least)} AND {min(high, inlier_stats.greatest)}"
        )
        inlier_stats = _Spread.of(histogram.filter(range_filters[-1]))

    dropped_round_expr = f"nullif(array_position(array({', '.join([*range_filters, 'true'])}), false), 0)"
    status_expr = f"""CASE WHEN dropped_in_round IS NULL THEN 'NORMAL'
                       WHEN record_count < {inlier_stats.least} THEN 'TOO_SMALL'
                       ELSE 'TOO_LARGE' END"""
    return row_counts.selectExpr(
        "*", f"{dropped_round_expr} AS dropped_in_round"
    ).select(
        "*",
        F.expr(f"{status_expr} AS verdict"),
        lit(inlier_stats.total / inlier_stats.loads if inlier_stats.loads else None)
        .cast("double")
        .alias("final_mean"),
        lit(math.sqrt(inlier_stats.variance) if inlier_stats.loads > 1 else None)
        .cast("double")
        .alias("final_deviation"),
    )
