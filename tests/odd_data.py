"""Generate a small loan feed export that covers many edge cases.

All data is synthetic, including the deliberately malformed lines and JSON.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapedeck.loans import LOAN_FILE_COLUMNS
from tapedeck.sources.dataset import SCHEMAS

COLUMN_NAMES = list(LOAN_FILE_COLUMNS)
EXTENDED_COLUMN_NAMES = [
    "days_past_due",
    *COLUMN_NAMES,
    'a.b "c"',
    "Balance",
    None,
    "file_name",
]
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_IDS = ["", "a1", "A1", "A1 ", "007", "7", "é", "\U0001d7d8", "￮"]
LOAN_IDS = ["000000000"] * 12 + EDGE_CASE_IDS + [f"L{n}" for n in range(16)]
INVALID_MONTHS = ["2023-13", "", "1899-12", "2023-03 "]
MONTHS = [
    "2023-01",
    "2023-02",
    "2023-2",
    "2023-03",
    "2023-05",
    "2023-10",
    "2023-11",
    "2022-12",
    *INVALID_MONTHS,
]
SERVICERS = ["ALDER", "ALDER", "ALDER", "alder", "BIRCH & CO", "", None]
EDGE_CASE_STATES = [
    "NEW ",
    "NEW  YORK",
    "NEW \U0001d7d8x",
    " new  york",
    "ohıo",
    "NEW ENGLAND",
    "",
    None,
]
STATES = ["CO", "GUAM", "OHIO", "D.C.", "NEW YORK", *EDGE_CASE_STATES]
NOTES = [
    None,
    None,
    "",
    "a|b",
    'say "hi"',
    "back\\",
    " padded ",
    "#1",
    "é;,",
    '"',
    "\\N",
    "a\rb",
    "x" * 9000,
]
VALID_BALANCES = [
    "100.00",
    "100.0",
    "100.004",
    "100.005",
    " +250000.10 ",
    "-0.004",
    "0",
    "9" * 18 + ".995",
    None,
]
INVALID_BALANCES = [
    "-0.005",
    "",
    "1e3",
    "NaN",
    ".5",
    "5.",
    "1,000",
    "\t5",
    "5\n",
    "９",
    "9" * 19,
]
VALID_RATES = [
    "5%",
    "5.00%",
    "0%",
    "25%",
    "25.004%",
    "-0.004%",
    "%4.2%%",
    "7.15 %",
    "6.5",
    None,
]
INVALID_RATES = ["25.005%", "-0.005%", "%", "high"]
VALID_TIMESTAMPS = [
    "2023-03-01T10:00:00+09:00",
    "2023-03-01T08:00:00-05:00",
    "2023-03-01T13:00:00+00:00",
    "2023-03-12T02:30:00-00:00",
    "2024-02-29T00:00:00+18:00",
    "1900-01-01T00:00:00-01:00",
]
INVALID_TIMESTAMPS = [
    "2023-02-29T00:00:00+00:00",
    "2023-03-01T24:00:00+00:00",
    "2023-03-01T10:00:00+18:01",
    "2023-03-01T10:00:00Z",
    "",
]
RESULTS = [
    None,
    "",
    "[",
    "[]",
    "null",
    "[1, null]",
    '{"status": "LOADED", "INBOUND_FILE_NAME": "a", "number of rows inserted": 9}',
    '[{"status": "LOADED", "number of rows inserted": 9}] trailing',
    '[{"status": "LOADED", "INBOUND_FILE_NAME": "z"}, {"sta',
    ' [ {"status": "LOADED", "rows_loaded": 4, "number of rows inserted": 3} ] ',
    json.dumps(
        [{"INBOUND_FILE_NAME": name, "status": None} for name in ("a", "a", "b", None)]
    ),
    json.dumps(
        [
            {"Status": "X", "rows_loaded": 2.5},
            {"status": "loaded", "first_error": 'é"', "rows_loaded": 7},
        ]
    ),
    json.dumps(
        [
            {"status": "LOAD_SKIPPED", "first_error": None, "rows_loaded": "8"},
            {"first_error": ""},
            {},
        ]
    ),
]


def write_edge_case_export(folder: Path, seed: int = 1) -> None:
    """Generate edge-case data and write every table of the export to ``folder``."""
    rng = random.Random(seed)
    bronze = _generate_bronze(rng)
    files, lines = _generate_stage(rng, bronze)
    runs, events = _generate_audit(rng)
    write_export(
        folder,
        stage_files=files,
        stage_lines=rng.sample(lines, len(lines)),
        bronze_loans=rng.sample(bronze, len(bronze)),
        gold_loans=_generate_gold(rng, bronze),
        load_ledger=_generate_ledger(rng, bronze),
        audit_runs=runs,
        audit_events=rng.sample(events, len(events)),
        **_generate_recovery(bronze, lines),
    )


def write_export(folder: Path, **tables: list) -> None:
    """Write the given rows and the two static reference tables as Parquet. All other tables are written empty."""
    tables["expected_columns"] = [
        (i, *column) for i, column in enumerate(LOAN_FILE_COLUMNS.items())
    ][::-1]
    tables["state_names"] = [
        ("COLORADO", "CO"),
        ("OHIO", "OH"),
        ("NEW YORK", "NY"),
        ("GUAM", "GU"),
        ("NEBRASKA", "NE"),
    ]
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _month_boundary_timestamp(month: int, offset_hours: float = 0) -> datetime:
    """Return the UTC start of a month (1 = January 2023) plus an offset. Near this boundary, the month varies by time zone."""
    return datetime(
        2023 + (month - 1) // 12, (month - 1) % 12 + 1, 1, tzinfo=UTC
    ) + timedelta(hours=offset_hours)


def _generate_valid_payload(rng: random.Random) -> list:
    """Generate a payload that passes all validation rules."""
    month = rng.choice(MONTHS)
    loan_id = rng.choice(LOAN_IDS)
    typical_timestamp = (
        f"2023-{rng.randint(1, 12):02d}-10T{rng.randint(0, 23):02d}:00:00+01:00"
    )
    updated_at = (
        None
        if rng.random() < 0.02
        else rng.choice(
            [typical_timestamp] * 12 + VALID_TIMESTAMPS + INVALID_TIMESTAMPS
        )
    )
    key = rng.choice(
        [loan_id + month] * 6 + [loan_id + "2023-2", loan_id + "2023-02", ""]
    )
    loan_attributes = map(rng.choice, (SERVICERS, VALID_BALANCES, VALID_RATES, STATES))
    return [month, loan_id, *loan_attributes, updated_at, key, rng.choice(NOTES)]


def _generate_well_typed_payload(rng: random.Random) -> list:
    """Generate a payload whose values match the expected column types."""
    payload = _generate_valid_payload(rng)
    payload[3], payload[6] = rng.choice(["123456.78", " +000001.50"]), rng.choice(
        VALID_TIMESTAMPS
    )
    return payload


def _generate_bronze(rng: random.Random) -> list[tuple]:
    invalid_fields = (
        [(0, None), (1, None), (7, None)]
        + [(3, v) for v in INVALID_BALANCES]
        + [(4, v) for v in INVALID_RATES]
    )
    rows, payloads = [], []
    for load_index in range(44):
        month = load_index % 11 + 1
        file_name = f"pool{load_index % 3}/LOAN_MONTHLY_2023{month:02d}.csv.gz"
        loaded_at = _month_boundary_timestamp(
            month + 1, (-0.0001, 0, 2.5, 30)[load_index // 11]
        )
        row_count = {3: 2, 5: 12, 10: 45, 12: 9}.get(load_index, rng.randint(17, 21))
        if load_index % 13 != 7:
            payloads = [_generate_valid_payload(rng) for _ in range(row_count - 1)]
            payloads.append(list(payloads[0]))
        if load_index % 9 == 4:
            for payload, (position, value) in zip(
                payloads, rng.sample(invalid_fields, len(invalid_fields))[:14]
            ):
                payload[position] = value
        file_month = rng.choice([f"2023-{month:02d}"] * 8 + [None, "2023-00"])
        load_key = _md5(file_name, loaded_at)
        for position, payload in enumerate(payloads, 1):
            row_number = position * (5000 if load_index % 2 else 1)
            rows.append(
                (
                    loaded_at,
                    file_name,
                    file_month,
                    load_key,
                    row_number,
                    _md5(load_key, row_number),
                    *payload,
                )
            )
    return rows


def _generate_gold(rng: random.Random, bronze: list[tuple]) -> list[list]:
    rows_with_keys = [row for row in bronze if None not in (row[6], row[7], row[13])]
    eligible_rows = [
        row for row in rows_with_keys if row[7] != "L1" and "pool2" not in row[1]
    ]
    gold = [list(row) for row in rng.sample(eligible_rows, 160)]
    for row in gold[:8]:
        row[9] = rng.choice([*INVALID_BALANCES, None])
    for row in gold[8:12]:
        row[1], row[5] = "gone/" + row[1], _md5(row[5])
    return gold


def _generate_ledger(rng: random.Random, bronze: list[tuple]) -> list[tuple]:
    attempts = []
    for loaded_at, file_name in sorted({row[:2] for row in bronze}):
        row_count = sum(row[:2] == (loaded_at, file_name) for row in bronze)
        for reported_count in rng.choice(
            [
                [row_count],
                [row_count],
                [row_count],
                [],
                [row_count + 1],
                [row_count, row_count + 3],
            ]
        ):
            attempts.append(
                (
                    file_name,
                    loaded_at,
                    "LOADED",
                    reported_count,
                    reported_count,
                    0,
                    1,
                    None,
                )
            )
        for status in rng.sample(
            ["LOAD_SKIPPED", "LOAD_FAILED", "LOAD_FAILED"], rng.randint(0, 3)
        ):
            attempted_at = loaded_at + timedelta(days=rng.randint(-1, 1))
            attempts.append(
                (
                    file_name,
                    attempted_at,
                    status,
                    3,
                    0,
                    1,
                    None,
                    rng.choice(["bad", "", None]),
                )
            )
    attempts.append(
        (
            "ledger only/LOAN_MONTHLY_202305.csv.gz",
            _month_boundary_timestamp(6),
            "LOAD_FAILED",
            1,
            0,
            1,
            1,
            "bad",
        )
    )
    ids = rng.sample(range(1000), len(attempts))
    attempts_with_ids = zip(ids, attempts, strict=True)
    return [
        (i, rng.choice([None, f"run{rng.randint(0, 50)}"]), *attempt)
        for i, attempt in attempts_with_ids
    ]


def _generate_stage(
    rng: random.Random, bronze: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    def to_csv_lines(rows: list, delimiter: str = "|") -> list[str]:
        def format_field(value: str | None) -> str:
            if value is None:
                return ""
            omit_quotes = (
                value
                and delimiter not in value
                and '"' not in value
                and rng.random() < 0.5
            )
            return value if omit_quotes else '"' + value.replace('"', '""') + '"'

        return [delimiter.join(map(format_field, row)) for row in rows]

    def make_records(count: int = 19) -> list[list]:
        return [_generate_well_typed_payload(rng) for _ in range(count)]

    def rebuild_latest_file(file_name: str) -> list:
        latest_loaded_at = max(row[0] for row in bronze if row[1] == file_name)
        return [
            COLUMN_NAMES,
            *(row[6:] for row in bronze if row[:2] == (latest_loaded_at, file_name)),
        ]

    duplicate_lines = to_csv_lines([COLUMN_NAMES, *make_records()])
    valid_lines = to_csv_lines([COLUMN_NAMES, *make_records(3)])
    loaded_paths = [
        f"pool{i % 3}/LOAN_MONTHLY_2023{i + 1:02d}.csv.gz" for i in range(6)
    ]
    lines_by_path = {
        "pool0/LOAN_MONTHLY_202401.csv.gz": duplicate_lines,
        "pool0/resend/LOAN_MONTHLY_202401.csv.gz": [
            "",
            *duplicate_lines[:3],
            "",
            "",
            *duplicate_lines[3:],
            "",
        ],
        "pool0/swapped/LOAN_MONTHLY_202401.csv.gz": [
            duplicate_lines[0],
            duplicate_lines[2],
            duplicate_lines[1],
            *duplicate_lines[3:],
        ],
        "pool1/q1+fix 100%/LOAN_MONTHLY_202403.csv.gz": to_csv_lines(
            [COLUMN_NAMES, *make_records()]
        ),
        "pool1/é [a]{b}*/v2_LOAN_MONTHLY_202403.csv.gz": to_csv_lines(
            [COLUMN_NAMES, *make_records()]
        ),
        "pool1/k=v/LOAN_MONTHLY_202413.csv.gz": duplicate_lines,
        "LOAN_MONTHLY_202403.csv.gz": to_csv_lines([COLUMN_NAMES, *make_records()]),
        "pool2/LOAN_MONTHLY_202403.csv": to_csv_lines([COLUMN_NAMES, *make_records()]),
        "_pool5/.late/LOAN_MONTHLY_202403.csv.gz": to_csv_lines(
            [COLUMN_NAMES, *make_records()]
        ),
        "pool5/_LOAN_MONTHLY_202402.csv.gz": to_csv_lines(
            [COLUMN_NAMES, *make_records()]
        ),
        "pool5/.sent 10:30.csv": [
            *valid_lines,
            *(
                line + "tail\r"
                for line in to_csv_lines([[*row[:8], None] for row in make_records()])
            ),
        ],
        "pool5/marked.csv.gz": ["\ufeff" + "|".join(COLUMN_NAMES), *valid_lines[1:]],
        "pool2/no lines.csv": [],
        "pool2/LOAN_MONTHLY_202402.csv.gz": [],
        "pool2/blank.csv.gz": ["", ""],
        "pool2/header only.csv.gz": to_csv_lines([COLUMN_NAMES]),
        "pool2/letter.txt": ['Dear "all', " ", "12"],
        "pool2/numbers.csv": [
            "123456789.123|2023-03-01T10:00:00+09:00||x",
            '1.5|7|""|',
            "-22|8||",
            "1|2",
        ],
        "pool3/LOAN_MONTHLY_202401.csv.gz": [
            *valid_lines,
            '"cut|inside',
            "too|few",
            valid_lines[1] + "|more",
            valid_lines[2],
        ],
        "pool3/LOAN_MONTHLY_202402.csv.gz": [*valid_lines, valid_lines[1] + '"'],
        "pool3/LOAN_MONTHLY_202403.csv.gz": valid_lines,
        "pool4/commas.csv": [
            *to_csv_lines([COLUMN_NAMES, *make_records()], ","),
            "a|b",
        ],
        "pool4/semicolons.csv": to_csv_lines([COLUMN_NAMES, *make_records()], ";"),
        "pool4/reversed.csv": to_csv_lines(
            [row[::-1] for row in (COLUMN_NAMES, *make_records())]
        ),
        "pool4/repeated.csv": to_csv_lines(
            [[*row, row[5]] for row in (COLUMN_NAMES, *make_records())]
        ),
        "pool4/lacking.csv": to_csv_lines(
            [row[:4] + row[5:] for row in (COLUMN_NAMES, *make_records())]
        ),
        "pool4/upper.csv": to_csv_lines(
            [[name.upper() for name in COLUMN_NAMES], *make_records()]
        ),
        "pool4/wider.csv": to_csv_lines(
            [EXTENDED_COLUMN_NAMES, *(["3", *row, *"wxyz"] for row in make_records())]
        ),
        "pool4/narrow.csv": to_csv_lines(
            [COLUMN_NAMES, *([*row[:3], "1.25", *row[4:]] for row in make_records())]
        ),
        "pool4/unfilled.csv": to_csv_lines(
            [COLUMN_NAMES, *([*row[:3], None, *row[4:]] for row in make_records())]
        ),
        "pool4/whole.csv": to_csv_lines(
            [COLUMN_NAMES, *([*row[:3], "123456", *row[4:]] for row in make_records())]
        ),
        loaded_paths[0]: to_csv_lines(rebuild_latest_file(loaded_paths[0])),
        loaded_paths[1]: to_csv_lines(rebuild_latest_file(loaded_paths[1])),
        loaded_paths[2]: to_csv_lines(rebuild_latest_file(loaded_paths[2])[:-1]),
        loaded_paths[3]: to_csv_lines(
            [*rebuild_latest_file(loaded_paths[3]), *make_records(1)]
        ),
        loaded_paths[5]: to_csv_lines([COLUMN_NAMES, *make_records()]),
    }
    files = [
        (
            path,
            sum(map(len, file_lines)),
            _month_boundary_timestamp(rng.randint(14, 16), rng.choice([-1, 0, 2])),
        )
        for path, file_lines in lines_by_path.items()
    ]
    lines = []
    for path, file_lines in {
        **lines_by_path,
        "unlisted/LOAN_MONTHLY_202403.csv.gz": duplicate_lines,
    }.items():
        step = rng.choice([1, 1, 3000])
        lines += [
            (path, line_number * step, line)
            for line_number, line in enumerate(file_lines, 1)
        ]
    return files, lines


def _generate_recovery(
    bronze: list[tuple], staged_lines: list[tuple]
) -> dict[str, list[tuple]]:
    """Generate redeliveries of most loaded files from staged lines: valid, malformed, schema-mismatched or empty."""
    template_paths = ["pool3/LOAN_MONTHLY_202403.csv.gz"] * 4 + [
        "pool3/LOAN_MONTHLY_202401.csv.gz",
        "pool4/narrow.csv",
        None,
    ]
    file_names = sorted({row[1] for row in bronze})
    file_templates = zip(file_names, cycle(template_paths))
    lines = [
        (name, *line[1:])
        for name, template_path in file_templates
        for line in staged_lines
        if line[0] == template_path
    ]
    return {
        "recovery_files": [
            (name, 0, _month_boundary_timestamp(16)) for name in file_names[4:]
        ],
        "recovery_lines": lines,
    }


def _generate_audit(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    steps = [
        "START",
        "DISCOVER",
        "SCHEMA_CHECK",
        "COPY",
        "COPY",
        "MERGE",
        "SYSTEM",
        "END",
        "END",
        "end",
    ]
    message_logs = [
        None,
        "",
        "\n--a",
        "\n--a\n--b\n--a",
        "lead\n---dash\n--\n--two\nlines\n--",
    ]
    runs, events = [], []
    for run_index in range(60):
        run_id, start = f"run{run_index}", _month_boundary_timestamp(
            rng.choice([6, 7]), rng.randint(-4, 4)
        )
        if run_index % 3:
            end = rng.choice(
                [
                    None,
                    *(
                        start + timedelta(hours=hours)
                        for hours in (-1, 0, 1, 1, 2, 25.0001)
                    ),
                ]
            )
            runs.append(
                (
                    run_id,
                    start,
                    end,
                    rng.choice([None, "00:00:01"]),
                    None,
                    rng.choice(message_logs),
                )
            )
        for _ in range(rng.randint(0, 7)):
            event_time = start + timedelta(
                seconds=rng.choice([-0.1, 0.9, 1.1, 61, 3600, 86_400, 90_000])
            )
            severity = rng.choice(["INFO"] * 6 + ["WARNING", "EXCEPTION"])
            message = rng.choice([None, "", "done", "two\n--parts"])
            seq = rng.choice([-1, 1, 2, 2, 9000])
            step = rng.choice(steps)
            event = (
                10_000 - len(events),
                run_id,
                seq,
                event_time,
                step,
                severity,
                message,
            )
            events += [(*event, rng.choice(RESULTS))] * rng.choice([1, 1, 3])
    return runs, events


def _md5(*values: object) -> str:
    return hashlib.md5(repr(values).encode()).hexdigest()
