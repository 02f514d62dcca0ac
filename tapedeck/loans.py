"""Specification and schema of the monthly loan feed."""

from tapedeck.functions.rules import Amount, Required
from tapedeck.functions.states import normalize_state
from tapedeck.functions.values import (
    read_amount,
    read_instant,
    read_month,
    read_percent,
)
from tapedeck.spec import FeedSpec

MAX_RATE_PERCENT = 25

LOAN_FEED = FeedSpec(
    name="loan_monthly",
    file_stem="LOAN_MONTHLY_",
    payload=(
        "reporting_month",
        "loan_id",
        "servicer_name",
        "balance",
        "interest_rate",
        "state",
        "updated_at",
        "business_key",
        "testing_note",
    ),
    key="loan_id",
    updated_at="updated_at",
    rules=(
        Required("month", "reporting_month"),
        Required("loan", "loan_id"),
        Required("key", "business_key"),
        Amount("balance", "balance"),
        Amount("rate", "interest_rate", high=MAX_RATE_PERCENT, percent=True),
    ),
    tidy={"state": normalize_state},
    sort_by=("servicer_name",),
)

# Required header names and types of a loan file, in order. Used as the initial schema contract of a new warehouse.
LOAN_FILE_COLUMNS = {
    "reporting_month": "TEXT",
    "loan_id": "TEXT",
    "servicer_name": "TEXT",
    "balance": "NUMBER(8, 2)",
    "interest_rate": "TEXT",
    "state": "TEXT",
    "updated_at": "TIMESTAMP_NTZ",
    "loan_id + reporting_month": "TEXT",
    "testing_note": "TEXT",
}

# Parsers for the payload columns that hold non-string values.
LOAN_READERS = {
    "reporting_month": read_month,
    "balance": read_amount,
    "interest_rate": read_percent,
    "updated_at": read_instant,
}
