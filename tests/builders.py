"""Builders for small test inputs. All loans, servicers and amounts are synthetic."""

import gzip
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from tapedeck import LOAN_FEED, LandingFolder
from tapedeck.loans import LOAN_FILE_COLUMNS
from tapedeck.session import create_small_df
from tapedeck.sources.archive import ArchivedStage
from tapedeck.sources.stage import LINES_SCHEMA, LISTING_SCHEMA

HEADER = "|".join(LOAN_FILE_COLUMNS)


def make_timestamp(month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour, tzinfo=UTC)


def make_loan(loan_id: str | None, month: int = 1, **overrides: str | None) -> dict:
    """Build a valid loan payload for the given reporting month of 2025."""
    return {
        "reporting_month": f"2025-{month:02d}",
        "loan_id": loan_id,
        "servicer_name": "ALDER",
        "balance": "123456.78",
        "interest_rate": "5.25%",
        "state": "CO",
        "updated_at": f"2025-{month:02d}-15T12:00:00+00:00",
        "business_key": f"{loan_id}2025-{month:02d}",
        "testing_note": "none",
        **overrides,
    }


def make_loans(count: int, month: int = 1, first: int = 0) -> list[dict]:
    return [make_loan(f"L{number}", month) for number in range(first, first + count)]


def load(
    file_name: str, payloads: Iterable[dict], loaded_at: datetime = make_timestamp(6)
) -> list[tuple]:
    """Build the bronze rows for a single load."""
    load_key = f"{file_name}@{loaded_at:%m%d}"
    return [
        (loaded_at, file_name, None, load_key, n, f"{load_key}#{n}", *payload.values())
        for n, payload in enumerate(payloads, 1)
    ]


def make_bronze_df(spark: SparkSession, *loads: Sequence[tuple]) -> DataFrame:
    return create_small_df(
        spark, [row for rows in loads for row in rows], LOAN_FEED.schema
    )


def line(payload: dict) -> str:
    return "|".join(value or "" for value in payload.values())


class LandingFileWriter:
    """Writes test files to a landing folder."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir()
        self.folder = folder
        self.landing = LandingFolder(spark, str(folder))

    def send(
        self, path: str, records: Iterable[dict | str], header: str = HEADER
    ) -> None:
        text = "".join(
            f"{record if isinstance(record, str) else line(record)}\n"
            for record in (header, *records)
        )
        self.send_bytes(
            path,
            gzip.compress(text.encode()) if path.endswith(".gz") else text.encode(),
        )

    def send_bytes(self, path: str, content: bytes) -> None:
        (self.folder / path).parent.mkdir(parents=True, exist_ok=True)
        (self.folder / path).write_bytes(content)


def make_large_archive(spark: SparkSession) -> ArchivedStage:
    """Build an archive of 40 valid files with 10 records each, 4 MB in total."""
    record = line(make_loan("L1", testing_note="x" * 10_000))
    path_expr = "concat('pool', id % 40, '/loans.csv.gz') AS relative_path"
    return ArchivedStage(
        spark.range(40).selectExpr(
            path_expr, "0L AS size_bytes", "timestamp'2025-01-01' AS last_modified"
        ),
        spark.range(440).selectExpr(
            path_expr,
            "id DIV 40 + 1 AS line_number",
            f"IF(id < 40, '{HEADER}', '{record}') AS line_text",
        ),
    )


def make_loans_with_long_notes(count: int) -> list[dict]:
    """Build valid payloads of 20 KB each, consisting mostly of multibyte characters."""
    return [
        make_loan(f"L{number}", testing_note=f"{number:04d}" + "é€x" * 3332)
        for number in range(count)
    ]


def make_archive(
    spark: SparkSession, path: str, payloads: Iterable[dict]
) -> ArchivedStage:
    """Build an archive containing one file with the expected header."""
    lines = [
        (path, line_number, text)
        for line_number, text in enumerate([HEADER, *map(line, payloads)], 1)
    ]
    files_df = create_small_df(spark, [(path, 0, make_timestamp(1))], LISTING_SCHEMA)
    return ArchivedStage(files_df, create_small_df(spark, lines, LINES_SCHEMA))


def monthly_file_path(month: int, pool: str = "north") -> str:
    return f"{pool}/LOAN_MONTHLY_2025{month:02d}.csv.gz"


def evaluate(
    spark: SparkSession, expression: Column, inputs: Iterable, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` for each input value, supplied as column ``x``."""
    df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return df.select(expression).toArrow()[0].to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as scalars for a single column."""
    table = df.select(*(columns or df.columns)).toArrow()
    values = [column.to_pylist() for column in table.columns]
    sorted_rows = sorted(
        zip(*values, strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(values) == 1 else sorted_rows
