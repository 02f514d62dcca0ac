"""Rebuild gold as if a merge had run at the end of every month in which data was loaded."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, count, count_if, desc
from pyspark.sql.types import StructType

from tapedeck.functions.rules import violates_any_rule
from tapedeck.functions.times import utc_month
from tapedeck.operators.audit import ROWS_INSERTED
from tapedeck.operators.joins import (
    KeyPrefilter,
    broadcast_limit,
    has_hot_key,
    lookup_join,
)
from tapedeck.operators.merging import find_new_rows
from tapedeck.operators.quality import (
    count_moments,
    meets_row_count_threshold,
    row_count_threshold,
)
from tapedeck.operators.ranking import by_text, latest_per_key
from tapedeck.operators.silver import tidy
from tapedeck.plans.runs import Run, RunResult, audited_run
from tapedeck.sources.warehouse import Warehouse
from tapedeck.spec import LOAD_KEY, RECORD_KEY, FeedSpec
from tapedeck.storage.scratch import store

# A set of merges is encoded as a bitmask in a single long, one bit per month.
MAX_MONTHS_PER_PASS = 62


def backfill_gold(
    warehouse: Warehouse, months_per_pass: int = MAX_MONTHS_PER_PASS
) -> RunResult:
    """Replay the monthly merges into gold in one audited run, tagging each row with its ``merged_month``.

    Each pass commits its rows together with a checkpoint of the last month processed, so a restart resumes from there.
    """
    gold = warehouse.gold

    def run_backfill(run: Run) -> None:
        if "merged_month" not in gold.read().columns:
            gold.publish(columns=StructType().add("merged_month", "string"))
        bronze = warehouse.bronze.read()
        checkpoint = gold.note("replayed_through") or ""
        load_months = (
            bronze.select(utc_month("loaded_at").alias("month"))
            .distinct()
            .filter(col("month") > checkpoint)
        )
        for months in batched(
            sorted(row.month for row in load_months.collect()), months_per_pass
        ):
            count_exprs = {
                month: F.expr(f"count_if(merged_month = '{month}')") for month in months
            }
            new_rows = find_new_rows(
                replay_merges(bronze, warehouse.spec, months), gold.read()
            )
            write_result = gold.append(
                new_rows, {"replayed_through": months[-1]}, **count_exprs
            )
            run.result.gold_rows_inserted += write_result.row_count
            for month in months:
                inserted = write_result.metrics[month]
                run.log(
                    "MERGE",
                    f"Rows inserted into gold for {month}: {inserted}",
                    counts={ROWS_INSERTED: inserted},
                )

    return audited_run(warehouse, "a backfill", run_backfill)


def replay_merges(
    bronze: DataFrame, spec: FeedSpec, months: Sequence[str]
) -> DataFrame:
    """Return rows in the clean view at the end of any of ``months``, with the earliest such month as ``merged_month``.

    ``months`` must be ascending and must not skip a month with a load. Instead of rebuilding the view for each month,
    each row gets a bitmask of the merges it is eligible for, and is selected in those where no higher-ranked row with
    the same key is eligible. This takes a few scans of bronze and one shuffle of its rows, regardless of month count.
    """
    if len(months) > MAX_MONTHS_PER_PASS:
        raise ValueError(f"One pass replays at most {MAX_MONTHS_PER_PASS} months")
    loaded = bronze.withColumn("_month", utc_month("loaded_at")).filter(
        col("_month") <= months[-1]
    )
    months_sql = f"split('{','.join(months)}', ',')"
    rows = loaded.selectExpr(
        *bronze.columns,
        f"greatest(int(array_position({months_sql}, _month)) - 1, 0) AS _since",
    )

    validated = _with_eligible_merges(rows, spec, len(months))
    eligible = validated.selectExpr(
        *bronze.columns, "shiftleft(shiftright(_trusted, _since), _since) AS _merges"
    )
    eligible = eligible.filter("_merges <> 0")
    is_hot_key = has_hot_key(loaded, [spec.key])
    # Deduplicate hot keys per merge bitmask to limit skew in the window. Other keys don't justify the extra shuffle.
    deduped_hot_rows = latest_per_key(
        eligible.filter(is_hot_key), [spec.key, "_merges"], by_text(spec)
    )
    candidates = eligible.filter(~is_hot_key).union(deduped_hot_rows)
    window = Window.partitionBy(spec.key).orderBy(
        *map(desc, [*by_text(spec), "file_month", LOAD_KEY, RECORD_KEY])
    )
    superseded_mask = bit_or("_merges").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = candidates.withColumn("_taken", superseded_mask).selectExpr(
        "*", "_merges & ~coalesce(_taken, 0L) AS _won"
    )
    merged_month_sql = f"{months_sql}[bit_count((_won & -_won) - 1)] AS merged_month"
    return tidy(
        ranked.filter("_won <> 0").selectExpr(*bronze.columns, merged_month_sql), spec
    )


def _with_eligible_merges(
    rows: DataFrame, spec: FeedSpec, num_merges: int
) -> DataFrame:
    """Keep rows of loads eligible for any merge and add the ``_trusted`` bitmask, valid from each row's ``_since``."""
    loads = store(_find_eligible_merges(rows, spec, num_merges))
    is_eligible = col("_trusted") != 0
    load_masks = loads.rows.filter(is_eligible).drop("_always")
    if loads.byte_count <= broadcast_limit(rows.sparkSession):
        return lookup_join(rows, load_masks, LOAD_KEY, size_bound=loads.byte_count)
    prefilter = KeyPrefilter(
        loads.rows, LOAD_KEY, special=~col("_always"), wanted=is_eligible
    )
    joined = lookup_join(
        prefilter.doubtful(rows),
        prefilter.doubtful(load_masks),
        LOAD_KEY,
        spread_by=RECORD_KEY,
    )
    return (
        prefilter.ordinary(rows)
        .selectExpr("*", f"{2**num_merges - 1}L AS _trusted")
        .union(joined)
    )


def _find_eligible_merges(
    rows: DataFrame, spec: FeedSpec, num_merges: int
) -> DataFrame:
    """Return each load's ``_trusted`` bitmask: merges where it meets the row count threshold with no invalid rows yet.

    ``_always`` is true if the load is eligible for every merge since its first row arrived.
    """
    invalid_count = count_if(violates_any_rule(spec.rules))
    monthly_counts = rows.groupBy(LOAD_KEY, "_since").agg(
        count("*").alias("n"), invalid_count.alias("bad")
    )
    running_totals = store(
        monthly_counts.selectExpr(
            "*", f"explode(sequence(_since, {num_merges - 1})) AS merge"
        )
        .groupBy(LOAD_KEY, "merge")
        .agg(F.sum("n").alias("record_count"), F.sum("bad").alias("bad_rows"))
    ).rows
    moments = running_totals.groupBy("merge").agg(
        *(expr.alias(name) for name, expr in count_moments().items())
    )
    thresholds = broadcast(
        moments.select("merge", row_count_threshold(spec).alias("threshold"))
    )
    checked = running_totals.join(thresholds, "merge").withColumn(
        "trusted", meets_row_count_threshold() & (col("bad_rows") == 0)
    )
    return checked.groupBy(LOAD_KEY).agg(
        F.expr("bit_or(IF(trusted, shiftleft(1L, merge), 0L)) AS _trusted"),
        F.expr("bool_and(trusted) AS _always"),
    )
