"""Write turns as training text with a loss mask, and read them back, with built-in functions only."""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tapedeck.llm.execution import column, unique_column_name

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    No text can forge a marker: inside roles and texts, backslashes are doubled and each control string gets one after
    its first character, so ``</s>`` becomes ``<\\/s>``.

    Attributes:
        reserved: Further control strings, which the template does not write but a tokenizer would recognise.
        trained_roles: The roles whose texts lie under the loss mask.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.control_strings
        if any(len(control) < 2 or _ESCAPE in control for control in controls):
            raise ValueError(
                "Control strings need at least two characters, and no backslash"
            )
        tails = "".join(control[1:] for control in controls)
        for control in controls:
            if (
                control[0] in tails
                or sum(other.startswith(control) for other in controls) > 1
            ):
                raise ValueError(
                    f"The control string {control!r} could overlap with itself or another"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def format(self, conversations: DataFrame, turns_col: str = "turns") -> DataFrame:
        """Write each row's turns as one text, whole. The texts of consecutive rows can simply be concatenated.

        A null role or text is empty, no turns give an empty text, and null turns give nulls. Repeated rows give equal
        results, and no rows give no rows.

        Returns:
            Every row and column, plus ``formatted`` and ``loss_spans``: the ``start`` (in code points, from 0) and
            ``length`` of each trained text. They replace columns of the same names.
        """
        name = unique_column_name(conversations, "pieces")
        texts = transform(
            name, lambda piece: concat(piece["head"], piece["body"], lit(self.turn_end))
        )
        empty = expr(
            "named_struct('position', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>))"
        )
        spans = aggregate(name, empty, self._advance, lambda state: state["spans"])
        pieces = conversations.withColumn(
            name, transform(column(turns_col), self._piece)
        )
        return pieces.withColumns(
            {"formatted": array_join(texts, ""), "loss_spans": spans}
        ).drop(name)

    def parse(self, formatted: Column | str) -> Column:
        """The turns that a formatted text was written from."""

        def turn(written: Column) -> Column:
            head, body = (
                substring_index(written, self.role_end, side) for side in (1, -1)
            )
            role = substr(head, lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(
            F.filter(
                split(formatted, re.escape(self.turn_end)), lambda part: part != ""
            ),
            turn,
        )

    def masked_text(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """All text under the loss mask, unescaped, with nothing in between."""
        texts = transform(
            loss_spans,
            lambda span: substr(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescape(array_join(texts, ""))

    def escape(self, text: Column) -> Column:
        changes = [
            (_ESCAPE, 2 * _ESCAPE),
            *((c, c[0] + _ESCAPE + c[1:]) for c in self.control_strings),
        ]
        return reduce(
            lambda result, change: replace(result, *map(lit, change)), changes, text
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def _piece(self, turn: Column) -> Column:
        role, text = (coalesce(turn[field], lit("")) for field in ("role", "text"))
        head = concat(lit(self.turn_start), self.escape(role), lit(self.role_end))
        trained = role.isin(*self.trained_roles)
        return struct(
            head.alias("head"),
            self.escape(text).alias("body"),
            trained.alias("trained"),
        )

    def _advance(self, state: Column, piece: Column) -> Column:
        start = state["position"] + F.length(piece["head"])
        length = F.length(piece["body"])
        with_span = concat(
            state["spans"], array(struct(start.alias("start"), length.alias("length")))
        )
        spans = when(piece["trained"], with_span).otherwise(state["spans"])
        return struct(
            (start + length + len(self.turn_end)).alias("position"),
            spans.alias("spans"),
        )
