"""Normalize US state names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring, when

from tapedeck.functions.values import as_column

# State names that the clean view maps to postal codes.
STATE_CODES = {"GUAM": "GU", "OHIO": "OH", "D.C.": "DC"}


def normalize_state(
    state: Column | str, codes: Mapping[str, str] = STATE_CODES
) -> Column:
    """Map state names using ``codes``, and abbreviate names such as ``NEW YORK`` to their initials.

    Matching is case-sensitive and other values are unchanged. See ``reports.quality.audit_state_normalization`` for
    the values this misses.
    """
    state = as_column(state)
    mapped_codes = [when(state == name, code) for name, code in codes.items()]
    initials = when(state.startswith("NEW "), concat(lit("N"), substring(state, 5, 1)))
    return coalesce(*mapped_codes, initials, state)
