"""Reports on the loan portfolio: holdings, monthly changes and the balance roll-forward."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lag, lead, lit, struct

from tapedeck.functions.times import month_number
from tapedeck.functions.values import AMOUNT_TYPE
from tapedeck.loans import LOAN_FEED, LOAN_READERS
from tapedeck.operators.silver import clean_view, clean_view_by_month
from tapedeck.storage.scratch import store

_TRACKED_COLUMNS = ("servicer_name", "balance", "interest_rate", "state")


def latest_per_loan_month(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per loan and month: ``loan_id``, ``month_start`` and ``columns``, with amounts parsed."""
    return _with_parsed_amounts(
        clean_view_by_month(bronze, LOAN_FEED, "reporting_month", ["loan_id", *columns])
    )


def loan_month_window() -> WindowSpec:
    """Return a per-loan, month-ordered window for :func:`latest_per_loan_month`. Even hot keys have only one row per month."""
    return Window.partitionBy("loan_id").orderBy("month_start")


def summarize_portfolio(bronze: DataFrame) -> DataFrame:
    """Roll up the clean view's loan count, balance and balance-weighted rate by servicer and state, by servicer, and overall."""
    loans = _with_parsed_amounts(
        clean_view(bronze, LOAN_FEED, columns=_TRACKED_COLUMNS)
    )
    return (
        loans.rollup("servicer_name", "state")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'SERVICER' ELSE 'TOTAL' END AS grain"
            ),
            expr("count(*) AS loan_count"),
            expr("coalesce(sum(balance), 0) AS total_balance"),
            expr("sum(balance * interest_rate) AS interest"),
            expr("sum(IF(interest_rate IS NULL, NULL, balance)) AS rated_balance"),
        )
        .selectExpr(
            "grain",
            "servicer_name",
            "state",
            "loan_count",
            "total_balance",
            "try_divide(double(interest), double(rated_balance)) AS weighted_rate",
        )
    )


def detect_monthly_changes(bronze: DataFrame) -> DataFrame:
    """Classify each monthly record as ``NEW``, ``NO_CHANGE`` or ``CHANGED`` against the loan's previous reported month."""
    loan_months = latest_per_loan_month(bronze, *_TRACKED_COLUMNS).withColumn(
        "month", month_number("month_start")
    )
    with_previous = loan_months.withColumn(
        "before", lag(struct("month", *_TRACKED_COLUMNS)).over(loan_month_window())
    )
    diff_exprs = ", ".join(
        f"IF({name} <=> before.{name}, NULL, '{name}')" for name in _TRACKED_COLUMNS
    )
    with_changes = with_previous.selectExpr(
        "*",
        f"IF(before IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
    )
    return with_changes.selectExpr(
        "loan_id",
        "month_start",
        "IF(before IS NULL, 'NEW', IF(changed_columns = '', 'NO_CHANGE', 'CHANGED')) AS change_kind",
        "changed_columns",
        "month - before.month - 1 AS months_skipped",
        f"CAST(balance - before.balance AS {AMOUNT_TYPE}) AS balance_change",
    )


def compute_balance_roll_forward(bronze: DataFrame) -> DataFrame:
    """Roll each servicer's balance forward by month: opening + gained - lost + change on retained loans = closing."""
    holdings = latest_per_loan_month(bronze, "servicer_name", "balance").withColumn(
        "balance", expr("coalesce(balance, 0)")
    )
    servicer_month = struct("servicer_name", "month_start")
    adjacent_columns = {
        "before": lag(servicer_month).over(loan_month_window()),
        "after": lead(servicer_month).over(loan_month_window()),
    }
    with_adjacent = holdings.withColumns(adjacent_columns)
    # Each row yields a closing entry for its month and an opening entry for the next. `moved` is true when the
    # servicer does not hold the loan in the previous month (closing entry) or the next month (opening entry).
    entries = with_adjacent.selectExpr(
        "servicer_name",
        "balance",
        """stack(2,
                 month_start, true,
                 NOT (before.servicer_name <=> servicer_name AND before.month_start <=> add_months(month_start, -1)),
                 add_months(month_start, 1), false,
                 NOT (after.servicer_name <=> servicer_name AND after.month_start <=> add_months(month_start, 1))
           ) AS (month, closes, moved)""",
    )
    monthly_totals = entries.groupBy("servicer_name", expr("month AS month_start")).agg(
        expr("sum(IF(closes, 0, balance)) AS opening_balance"),
        expr("sum(IF(closes AND moved, balance, 0)) AS gained_balance"),
        expr("sum(IF(NOT closes AND moved, balance, 0)) AS lost_balance"),
        expr("sum(IF(moved, 0, IF(closes, balance, -balance))) AS kept_change"),
        expr("sum(IF(closes, balance, 0)) AS closing_balance"),
        expr("count_if(closes AND moved) AS loans_gained"),
        expr("count_if(NOT closes AND moved) AS loans_lost"),
    )
    # Exclude the last month: it has not been reported yet, so it has only opening entries.
    materialized = store(monthly_totals, unreported=expr("string(max(month_start))"))
    return materialized.rows.filter(
        col("month_start") < lit(materialized.metrics["unreported"]).cast("date")
    )


def _with_parsed_amounts(loans: DataFrame) -> DataFrame:
    amount_columns = [
        name for name in ("balance", "interest_rate") if name in loans.columns
    ]
    return loans.withColumns(
        {name: LOAN_READERS[name](name) for name in amount_columns}
    )
