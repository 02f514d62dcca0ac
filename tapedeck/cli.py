"""Run the loan feed's jobs. Audited runs print their result as JSON and exit with 1 if they need attention."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapedeck.loans import LOAN_FEED, LOAN_FILE_COLUMNS
from tapedeck.operators.records import PATH
from tapedeck.operators.silver import register_clean_view
from tapedeck.plans import upkeep
from tapedeck.plans.archiving import archive_loaded_files
from tapedeck.plans.backfill import backfill_gold
from tapedeck.plans.ingest import ingest, ingest_previous_month
from tapedeck.plans.merge import merge_into_gold, upsert_into_gold
from tapedeck.plans.monthly import run_incremental, run_monthly
from tapedeck.plans.repack import compact_files
from tapedeck.plans.runs import RunResult, describe_error, build_run_report
from tapedeck.policy import INCREMENTAL, STANDARD, Gate, LoadPolicy, Memory, OnError
from tapedeck.queries.catalog import all_queries
from tapedeck.session import build_session
from tapedeck.sources.dataset import EXPORT_TABLE_NAMES, Dataset
from tapedeck.sources.landing import LandingFolder
from tapedeck.sources.warehouse import Warehouse
from tapedeck.storage.tables import open_table
from tapedeck.streaming.files import ON_ARRIVAL_POLICY, ingest_on_arrival, watch_headers


class Call:
    """The parsed arguments of one command, and the objects that they name."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, LOAN_FEED)

    @property
    def landing(self) -> LandingFolder:
        return LandingFolder(self.spark, self.args.landing, self.args.in_progress)

    def policy(self, default: LoadPolicy) -> LoadPolicy:
        args = self.args
        remember = tuple(args.remember or default.remember)
        return LoadPolicy(remember, args.gate, args.on_error, tuple(args.separators))


def _init(call: Call) -> None:
    """Create a warehouse, empty or on top of an export."""
    if call.warehouse.expected_columns.version().number:
        raise SystemExit(f"There is a warehouse at {call.args.warehouse} already")
    if call.args.export:
        Dataset(call.spark, call.args.export).working_copy(
            *EXPORT_TABLE_NAMES, root=call.args.warehouse
        )
    else:
        call.warehouse.expect(LOAN_FILE_COLUMNS)


def _restore(call: Call) -> None:
    """Write an export's staged files into a landing folder."""
    Dataset(call.spark, call.args.export).stage().restore(call.args.landing)


def _run(call: Call) -> RunResult:
    """Ingest the landing folder, then merge into gold."""
    job, policy = (
        (run_incremental, INCREMENTAL)
        if call.args.incremental
        else (run_monthly, STANDARD)
    )
    return job(call.landing, call.warehouse, call.policy(policy))


def _ingest(call: Call) -> RunResult:
    """Load new files into bronze."""
    landing = call.landing
    warehouse = call.warehouse
    policy = call.policy(STANDARD)
    if call.args.run_date:
        return ingest_previous_month(landing, warehouse, call.args.run_date, policy)
    if call.args.force:
        named = landing.listing().filter(col(PATH).isin(call.args.force))
        return ingest(
            landing, warehouse, replace(policy, remember=(), force=True), files=named
        )
    return ingest(landing, warehouse, policy)


def _watch(call: Call) -> None:
    """Load files into bronze as they arrive."""
    ingest_on_arrival(
        call.landing, call.warehouse, call.policy(ON_ARRIVAL_POLICY), call.args.every
    ).awaitTermination()


def _alerts(call: Call) -> None:
    """Add to schema_alerts whenever a file arrives that adds, lacks or moves a column."""
    watch_headers(call.landing, call.warehouse, call.args.every).awaitTermination()


def _merge(call: Call) -> RunResult:
    """Merge the clean view into gold."""
    if call.args.upsert:
        return upsert_into_gold(call.warehouse)
    return merge_into_gold(call.warehouse, strict=call.args.strict)


def _backfill(call: Call) -> RunResult:
    """Fill gold by replaying every monthly merge."""
    return backfill_gold(call.warehouse)


def _quarantine(call: Call) -> DataFrame:
    """Copy bad rows to the failover table."""
    return (
        upkeep.quarantine_records(call.warehouse).read().groupBy("broken_rules").count()
    )


def _purge(call: Call) -> DataFrame:
    """Move unfinished loads out of bronze."""
    return upkeep.purge_partial_loads(call.warehouse)


def _recover(call: Call) -> RunResult:
    """Purge unfinished loads, and load their files again from a folder of files that were sent again."""
    return upkeep.reload_after_purge(call.landing, call.warehouse)


def _set_aside(call: Call) -> DataFrame:
    """Move the loads that fail a strict merge out of bronze."""
    return upkeep.set_aside_unreadable_loads(call.warehouse)


def _archive(call: Call) -> DataFrame:
    """Move the files whose records bronze holds out of the landing folder."""
    archive = LandingFolder(call.spark, call.args.target)
    return (
        archive_loaded_files(call.landing, call.warehouse, archive)
        .groupBy("finding")
        .count()
    )


def _report(call: Call) -> DataFrame:
    """Show everything that is stored about one run."""
    return build_run_report(call.warehouse, call.args.run_id)


def _reload(call: Call) -> DataFrame | None:
    """Replace the rows of files that came again with other content."""
    reloaded = upkeep.reload_corrected_files(call.landing, call.warehouse)
    return reloaded.rows.groupBy("file_name").count() if reloaded else None


def _repack(call: Call) -> DataFrame:
    """Repack the landing folder into few large files."""
    return (
        compact_files(call.landing, call.warehouse.contract(), call.args.target)
        .groupBy("output_file")
        .count()
    )


def _compact(call: Call) -> None:
    """Rewrite a table that many runs have added to as one part."""
    open_table(call.spark, f"{call.warehouse.root}/{call.args.table}").compact()


def _sql(call: Call) -> DataFrame:
    """Run Spark SQL on the warehouse's tables and the clean view."""
    warehouse = call.warehouse
    warehouse.register_views()
    register_clean_view(warehouse.bronze, LOAN_FEED)
    return call.spark.sql(call.args.statement)


def _query(call: Call) -> DataFrame:
    """Run a named query on an export."""
    return all_queries()[call.args.name](call.spark, call.args.export)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapedeck", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    parser.add_argument(
        "--output",
        help="write a resulting table to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--in-progress",
        metavar="REGEX",
        help="paths in the landing folder that are still uploading",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    loading = argparse.ArgumentParser(add_help=False)
    loading.add_argument(
        "--remember",
        type=Memory,
        choices=list(Memory),
        action="append",
        help="what makes a file old",
    )
    loading.add_argument("--gate", type=Gate, choices=list(Gate), default=STANDARD.gate)
    loading.add_argument(
        "--on-error", type=OnError, choices=list(OnError), default=STANDARD.on_error
    )
    loading.add_argument(
        "--separators",
        default="",
        help="detect each file's separator among these characters",
    )

    def command(
        handler: Callable[[Call], object], *positional: str, loads: bool = False
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_").replace("_", "-")
        text = handler.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=[loading] if loads else []
        )
        subparser.set_defaults(handler=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    command(_init, "warehouse").add_argument(
        "--export", help="folder of exported tables to start from"
    )
    command(_restore, "export", "landing")
    command(_run, "warehouse", "landing", loads=True).add_argument(
        "--incremental",
        action="store_true",
        help="judge each path once, and let no bad file halt the merge",
    )
    choice = command(
        _ingest, "warehouse", "landing", loads=True
    ).add_mutually_exclusive_group()
    choice.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="load only the files named for the month before",
    )
    choice.add_argument(
        "--force",
        nargs="+",
        metavar="PATH",
        help="load only these files, even if loaded before",
    )
    for stream in (
        command(_watch, "warehouse", "landing", loads=True),
        command(_alerts, "warehouse", "landing"),
    ):
        stream.add_argument(
            "--every", help="keep running and look this often, such as '5 minutes'"
        )
    kind = command(_merge, "warehouse").add_mutually_exclusive_group()
    kind.add_argument(
        "--upsert", action="store_true", help="keep one current row per loan"
    )
    kind.add_argument(
        "--strict",
        action="store_true",
        help="fail if any amount in bronze is no number",
    )
    for handler in (_backfill, _quarantine, _purge, _set_aside):
        command(handler, "warehouse")
    command(_reload, "warehouse", "landing")
    command(_recover, "warehouse", "landing")
    command(_archive, "warehouse", "landing", "target")
    command(_report, "warehouse", "run_id")
    command(_repack, "warehouse", "landing", "target")
    command(_compact, "warehouse", "table")
    command(_sql, "warehouse", "statement")
    command(_query, "export").add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    result = args.handler(Call(spark or build_session(args.master), args))
    if isinstance(result, RunResult):
        print(
            json.dumps(
                {**vars(result), "error": result.error and describe_error(result.error)}
            )
        )
        return int(result.outcome.needs_attention)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    return 0
