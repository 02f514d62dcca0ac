"""End-to-end audited pipeline under one run ID: ingest landing files into bronze and merge the clean view into gold."""

from datetime import datetime

from tapedeck.plans.ingest import run_ingestion_step
from tapedeck.plans.merge import is_gold_stale, run_merge_step
from tapedeck.plans.runs import Run, RunResult, audited_run
from tapedeck.policy import INCREMENTAL, STANDARD, LoadPolicy
from tapedeck.sources.stage import Stage
from tapedeck.sources.warehouse import Warehouse


def run_monthly(
    stage: Stage,
    warehouse: Warehouse,
    policy: LoadPolicy = STANDARD,
    *,
    loaded_at: datetime | None = None
) -> RunResult:
    """Ingest, then merge if ingestion succeeded. Rejected files log a warning; skipped or failed files fail the run."""

    def run_steps(run: Run) -> None:
        run_ingestion_step(run, stage, policy, loaded_at)
        if run.result.outcome.succeeded:
            run_merge_step(run)

    return audited_run(warehouse, "the monthly run", run_steps)


def run_incremental(
    stage: Stage,
    warehouse: Warehouse,
    policy: LoadPolicy = INCREMENTAL,
    *,
    loaded_at: datetime | None = None
) -> RunResult:
    """Run the pipeline for an unattended schedule: each path is validated once, and bad files do not block the rest.

    The merge runs whenever gold lags bronze, so a failed merge is retried even if there are no new files.
    """

    def run_steps(run: Run) -> None:
        run_ingestion_step(run, stage, policy, loaded_at)
        if is_gold_stale(warehouse):
            run_merge_step(run)

    return audited_run(warehouse, "an incremental run", run_steps)
