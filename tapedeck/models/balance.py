"""Predict each loan's next balance to detect data entry errors that pass the static validation rules.

``step`` is the month-over-month log ratio of the balance, scaled by 1e6. The next step is predicted as a weighted
average of the loan's own median step (``pace``) and the global median step. The weight on ``pace`` is fitted separately
for each history length.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, lag, lit, sort_array, struct

from tapedeck.models.metrics import record_metrics
from tapedeck.reports.portfolio import loan_month_window, latest_per_loan_month
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.scratch import store

# Steps and errors beyond 2% are prepayments or typos. Clip them to 2% so that they cannot dominate the fit.
_STEP_CAP = 20_000
# Number of intervals in the grid search for the pace weight over [0, 1].
_WEIGHT_STEPS = 10


def build_examples(bronze: DataFrame, lookback: int | None = None) -> DataFrame:
    """Build examples from reports with positive ``balance`` and ``previous_balance``. Features use past months only."""
    previous_report = lag(struct("month_start", "balance")).over(loan_month_window())
    reports = latest_per_loan_month(bronze, "balance").withColumn(
        "before", previous_report
    )
    is_valid_pair = "before.month_start = add_months(month_start, -1) AND before.balance > 0 AND balance > 0"
    step_expr = "bigint(1e6 * (ln(balance) - ln(before.balance)))"
    with_step = reports.selectExpr(
        "*", f"IF({is_valid_pair}, {step_expr}, NULL) AS step"
    )
    history_window = loan_month_window().rowsBetween(
        -lookback if lookback else Window.unboundedPreceding, -1
    )
    prior_steps = sort_array(
        collect_list(expr(_clip_step("step"))).over(history_window)
    )
    return (
        with_step.withColumn("steps", prior_steps)
        .filter("step IS NOT NULL")
        .selectExpr(
            "loan_id",
            "month_start",
            "before.balance AS previous_balance",
            "balance",
            "step",
            "size(steps) AS history",
            "(get(steps, int((size(steps) - 1) DIV 2)) + get(steps, int(size(steps) DIV 2))) DIV 2 AS pace",
        )
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit ``typical_step`` and the best ``pace_weight`` per ``history`` length. Empty input gives an empty model."""
    median_step = examples.selectExpr(f"bigint(median({_clip_step('step')}))").scalar()
    losses = [
        f"sum(least(bigint(abs(step - {_blend(f'{i / _WEIGHT_STEPS}d')})), {_STEP_CAP}))"
        for i in range(_WEIGHT_STEPS + 1)
    ]
    grouped = examples.withColumn("typical_step", median_step).groupBy(
        "history", "typical_step"
    )
    return grouped.agg(expr(f"array({', '.join(losses)}) AS losses")).selectExpr(
        "history",
        "typical_step",
        f"(array_position(losses, array_min(losses)) - 1) / {_WEIGHT_STEPS} AS pace_weight",
    )


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_balance`` and ``anomaly_score`` (absolute error divided by the larger of actual and expected).

    Returns no rows if the model is empty.
    """
    # The model has at most one row per history length. Unseen lengths fall back to the nearest available one.
    entries = model.selectExpr(
        "collect_list(struct(history, typical_step, pace_weight))"
    ).scalar()
    nearest_entry = "array_min(transform(entries, entry -> struct(abs(entry.history - history), entry AS entry))).entry"
    return (
        examples.withColumn("entries", entries)
        .filter("size(entries) > 0")
        .selectExpr(*examples.columns, f"{nearest_entry} AS entry")
        .selectExpr("*", "entry.typical_step", "entry.pace_weight")
        .selectExpr(
            *examples.columns,
            f"previous_balance * exp({_blend('pace_weight')} / 1e6) AS expected_balance",
        )
        .selectExpr("*", f"{_relative_error('expected_balance')} AS anomaly_score")
    )


def score_balances(
    warehouse: Warehouse, train_cutoff: date, lookback: int | None = None
) -> DataFrame:
    """Train on the months before ``train_cutoff``, save the model, score the rest and record error metrics.

    A loan's ``pace`` is computed from its last ``lookback`` reports, or from all its earlier reports by default.
    """
    examples = store(build_examples(warehouse.bronze.read(), lookback)).rows
    is_train = col("month_start") < lit(train_cutoff)
    model_table = warehouse.table("balance_model")
    model_table.replace(fit(examples.filter(is_train)))
    scores = warehouse.table("balance_scores").replace(
        score(examples.filter(~is_train), model_table.read()).drop(
            "step", "history", "pace"
        ),
        median_error=expr("percentile_approx(anomaly_score, 0.5)"),
        baseline_median_error=expr(
            f"percentile_approx({_relative_error('previous_balance')}, 0.5)"
        ),
    )
    record_metrics(warehouse, "balance", scores.metrics)
    return scores.rows


def _clip_step(step: str) -> str:
    return f"IF(abs({step}) > {_STEP_CAP}, bigint(sign({step})) * {_STEP_CAP}, {step})"


def _blend(weight: str) -> str:
    return f"(typical_step + {weight} * coalesce(pace - typical_step, 0))"


def _relative_error(prediction: str) -> str:
    return f"abs(double(balance) - double({prediction})) / greatest(double(balance), double({prediction}))"
