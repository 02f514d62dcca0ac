"""Archive files from the landing folder after verifying that their records are in bronze."""

from pyspark.sql import DataFrame

from tapedeck.operators.discovery import mark_loaded_before
from tapedeck.operators.joins import lookup_join
from tapedeck.operators.loading import project_by_contract
from tapedeck.operators.records import PATH, parse_records, parse_headers
from tapedeck.operators.repair import changed_files
from tapedeck.plans.loads import finalize_last_load
from tapedeck.session import run_concurrently
from tapedeck.sources.landing import LandingFolder
from tapedeck.sources.stage import Stage
from tapedeck.sources.warehouse import Warehouse
from tapedeck.spec import RECORD_KEY
from tapedeck.storage.files import Location
from tapedeck.storage.scratch import MaterializedData, store


def archive_loaded_files(
    landing: LandingFolder, warehouse: Warehouse, archive: LandingFolder
) -> DataFrame:
    """Move ``VERIFIED`` files to the same relative paths in ``archive``, and return the :func:`verify_files` results.

    Files are renamed one at a time, so after an interruption each is in one of the two folders and the job can safely
    be rerun. Both folders must be on the same file system.
    """
    if f"{archive.root}/".startswith(f"{landing.root}/"):
        raise ValueError("The archive must lie outside the landing folder")
    Location(landing.spark, archive.root).make_folder()
    results = store(verify_files(landing, warehouse)).rows
    landing.move(results.filter("finding = 'VERIFIED'"), archive)
    return results


def verify_files(stage: Stage, warehouse: Warehouse) -> DataFrame:
    """Reconcile each staged file with bronze and return its status in ``finding``.

    The status is ``NOT_LOADED`` if the ledger does not show the file as loaded, ``VERIFIED`` if its records are
    well-formed and match the rows of its latest load in bronze in order, and ``CONTENT_DIFFERS`` otherwise.
    """
    finalize_last_load(warehouse)
    files = store(mark_loaded_before(stage.listing(), warehouse.ledger.read())).rows
    mismatched_df = _find_mismatched_files(
        stage, store(files.filter("loaded_before")), warehouse
    )
    return files.join(
        mismatched_df.selectExpr("*", "true AS differs"), PATH, "left"
    ).selectExpr(
        PATH,
        """CASE WHEN NOT loaded_before THEN 'NOT_LOADED' WHEN differs THEN 'CONTENT_DIFFERS' ELSE 'VERIFIED' END
           AS finding""",
    )


def _find_mismatched_files(
    stage: Stage, files: MaterializedData, warehouse: Warehouse
) -> DataFrame:
    spec = warehouse.spec
    read_result = stage.read(files)

    def read_staged_rows() -> DataFrame:
        headers = parse_headers(read_result.lines, [spec.separator]).join(
            files.rows, PATH, "left_semi"
        )
        records = parse_records(
            read_result.lines, headers, [spec.separator]
        ).withColumnRenamed(PATH, "file_name")
        payload_columns = project_by_contract(warehouse.contract())
        return store(
            records.select(
                "file_name", "file_row_number", "malformed", *payload_columns
            )
        ).rows

    def read_bronze_rows() -> DataFrame:
        bronze = warehouse.bronze.read()
        file_names = files.rows.selectExpr(f"{PATH} AS file_name")
        df = lookup_join(
            bronze,
            file_names,
            "file_name",
            "left_semi",
            size_bound=files.byte_count,
            spread_by=RECORD_KEY,
        )
        return store(df).rows

    staged_df, bronze_df = run_concurrently(
        warehouse.spark, read_staged_rows, read_bronze_rows
    )
    mismatched_df = changed_files(staged_df, bronze_df, spec).union(
        staged_df.filter("malformed").select("file_name")
    )
    if read_result.unreadable is not None:
        mismatched_df = mismatched_df.union(read_result.unreadable.select(PATH))
    return mismatched_df.toDF(PATH).distinct()
