"""Row-level data quality rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    rlike,
    when,
)

from tapedeck.functions.values import (
    DIGITS_PATTERN,
    MAX_DIGITS,
    read_amount,
    strip_percent,
)


def check_required(*columns: Column | str) -> Column:
    """Return true if any of the columns is null. Empty strings are valid."""
    return reduce(or_, (isnull(column) for column in columns))


def check_amount(text: Column | str, high: float | None = None) -> Column:
    """Return true if ``text`` is non-numeric, or is negative or above ``high`` after rounding to two decimals.

    Nulls are valid.
    """
    return when(_is_trivially_in_range(text, high), False).otherwise(
        _out_of_range(text, high)
    )


def check_percent(text: Column | str, high: float | None = None) -> Column:
    """Validate a rate like :func:`check_amount`, allowing ``%`` signs."""
    return when(_is_trivially_in_range(text, high, "%?"), False).otherwise(
        _out_of_range(strip_percent(text), high)
    )


def _is_trivially_in_range(
    text: Column | str, high: float | None, suffix: str = ""
) -> Column:
    """Return true for an unsigned number with too few digits to exceed ``high``. This avoids a cast for most values."""
    max_digits = (
        MAX_DIGITS if high is None else min(len(str(int(high))) - 1, MAX_DIGITS)
    )
    if not max_digits:
        return lit(False)
    return rlike(
        text, lit(rf"\A[0-9]{{1,{max_digits}}}(?:\.{DIGITS_PATTERN})?{suffix}\z")
    )


def _out_of_range(text: Column | str, high: float | None) -> Column:
    amount = read_amount(text)
    return coalesce(
        amount < 0 if high is None else ~amount.between(0, high), isnotnull(text)
    )


class Rule(Protocol):
    """A condition that every record of a feed must meet."""

    def broken(self) -> Column:
        """Return true if a record violates the rule. The result is never null."""

    def reason(self) -> Column:
        """Return the reason code for a record that violates the rule."""


@dataclass(frozen=True)
class Required:
    """``column`` must not be null."""

    label: str
    column: str

    def broken(self) -> Column:
        return check_required(self.column)

    def reason(self) -> Column:
        return lit(f"{self.label}_missing")


@dataclass(frozen=True)
class Amount:
    """``column`` must be null or a number between 0 and ``high``, inclusive."""

    label: str
    column: str
    high: float | None = None
    percent: bool = False

    def broken(self) -> Column:
        check = check_percent if self.percent else check_amount
        return check(self.column, self.high)

    def unreadable(self) -> Column:
        """Return true if the column is non-null but cannot be parsed as a number."""
        return isnotnull(self.column) & isnull(self._amount())

    def reason(self) -> Column:
        amount = self._amount()
        violation = (
            when(isnull(amount), "unreadable")
            .when(amount < 0, "negative")
            .otherwise("too_high")
        )
        return concat(lit(f"{self.label}_"), violation)

    def _amount(self) -> Column:
        return read_amount(strip_percent(self.column) if self.percent else self.column)


@dataclass(frozen=True)
class Forbidden:
    """The SQL ``condition`` must not be true."""

    label: str
    condition: str

    def broken(self) -> Column:
        return coalesce(expr(self.condition), lit(False))

    def reason(self) -> Column:
        return lit(self.label)


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return true if a record violates at least one rule."""
    return reduce(or_, (rule.broken() for rule in rules), lit(False))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated reason codes of all violated rules, in rule order."""
    return concat_ws(",", *(when(rule.broken(), rule.reason()) for rule in rules))
