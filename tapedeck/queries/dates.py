"""Default as-of dates for the queries."""

from datetime import UTC, datetime

# Load time for the Q1 2024 files, and the time of the preceding run.
RUN_TIME = datetime(2024, 4, 10, tzinfo=UTC)
EARLIER_RUN_TIME = datetime(2024, 3, 1, tzinfo=UTC)

# Train/test cutoffs: models are trained on data loaded or received before these times and evaluated on the rest.
LOAD_HISTORY_END = datetime(2023, 10, 1, tzinfo=UTC)
ARRIVAL_HISTORY_END = datetime(2024, 4, 1, tzinfo=UTC)

# Every pool is expected to deliver a file for each month from 2023-01 to 2024-03.
DUE_MONTHS = tuple(
    f"{2023 + offset // 12}-{offset % 12 + 1:02d}" for offset in range(15)
)
