"""Extract metadata from file paths and build hash keys for loads, records and content."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    md5,
    nullif,
    overlay,
    regexp_extract,
    sha2,
    substring_index,
    to_json,
    unhex,
)

from tapedeck.functions.times import format_utc_timestamp
from tapedeck.functions.values import YEAR_PATTERN, as_column
from tapedeck.spec import FeedSpec


def extract_pool(path: Column | str) -> Column:
    """Extract a file's pool (its sender): the top-level folder, or the whole path if there is no folder."""
    return substring_index(path, "/", 1)


def file_month(path: Column | str, spec: FeedSpec) -> Column:
    """Extract ``yyyy-MM`` from the feed's monthly file name, or return null for other names and invalid months."""
    pattern = rf"{re.escape(spec.file_stem)}({YEAR_PATTERN}(?:0[1-9]|1[0-2])){re.escape(spec.file_suffix)}\z"
    year_month = nullif(regexp_extract(path, pattern, 1), lit(""))
    return overlay(year_month, lit("-"), 5, 0)


def load_label(loaded_at: Column | str, path: Column | str) -> Column:
    """Concatenate the UTC load time and path into the hash input for a load's keys. Best computed once per file."""
    return concat(format_utc_timestamp(loaded_at), path)


def file_key(label: Column | str) -> Column:
    """Return the hash key of a file load. Reloading the file produces a new key."""
    return md5(label)


def record_key(label: Column | str, row_number: Column | str) -> Column:
    """Return the hash key of a record within a load."""
    return md5(concat(label, as_column(row_number).cast("string")))


def content_digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of the exact text of ``columns``, distinguishing nulls from empty strings.

    Grouping by the digest shuffles far less data than grouping by payloads, which can contain long remarks.
    """
    return unhex(sha2(to_json(array(*columns)), 256))
