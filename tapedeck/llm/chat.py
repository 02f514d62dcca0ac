"""Normalize chat records with different schemas into canonical turns for :mod:`tapedeck.llm.chat_template`.

A record's *schema fingerprint* is a hash of its nested field paths, such as ``messages[].role``. It selects a
:class:`Layout`, a declarative mapping from fields to roles and texts. Supporting a new source only requires a layout.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, to_json
from pyspark.sql.types import StringType
from xxhash import xxh3_64_hexdigest

from tapedeck.llm.execution import column, map_batches, unique_column_name

# Maps source-specific role aliases to canonical roles. Unlisted roles are left unchanged.
ROLE_NAMES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_CONVERTED_TYPE = "schema_fingerprint string, layout string, turns array<struct<role: string, text: string>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_CONVERTED = pa.struct(
    [("schema_fingerprint", pa.string()), ("layout", pa.string()), ("turns", _TURNS)]
)


@dataclass(frozen=True)
class Says:
    """Extracts one fixed-role turn by joining the values at ``paths`` with a blank line. Skipped if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        if values := [
            value for path in self.paths for value in _values_at(record, path)
        ]:
            yield self.role, _as_text(values, "\n\n")


@dataclass(frozen=True)
class Message:
    """Extracts one turn, reading its role from ``role_path`` and joining the ``text_paths`` values with a newline."""

    role_path: str
    text_paths: tuple[str, ...]

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        texts = [
            value for path in self.text_paths for value in _values_at(record, path)
        ]
        yield _as_text(_values_at(record, self.role_path), " "), _as_text(texts, "\n")


@dataclass(frozen=True)
class ForEach:
    """Extracts turns by applying ``parts`` to each element of the list at ``path``."""

    path: str
    parts: tuple["Says | Message | Each", ...]

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        for element in _values_at(record, f"{self.path}[]"):
            for part in self.parts:
                yield from part.turns(element)


@dataclass(frozen=True)
class Layout:
    """Turn extraction rules for records that have all ``required`` paths. ``rename_roles`` applies ``ROLE_NAMES``."""

    name: str
    required: tuple[str, ...]
    parts: tuple[Says | Message | ForEach, ...]
    rename_roles: bool = False

    def turns(self, record: Any) -> list[tuple[str, str]]:
        role_aliases = ROLE_NAMES if self.rename_roles else {}
        return [
            (role_aliases.get(role, role), text)
            for part in self.parts
            for role, text in part.turns(record)
        ]


def _prompt_response_layout(
    name: str, prompts: tuple[str, ...], response: str
) -> Layout:
    return Layout(
        name,
        (prompts[0], response),
        (_SYSTEM, Says("user", prompts), Says("assistant", (response,))),
    )


def _message_list_layout(
    name: str, path: str, role: str, texts: tuple[str, ...], rename_roles: bool = True
) -> Layout:
    required = (f"{path}[].{role}", f"{path}[].{texts[0]}")
    return Layout(
        name, required, (_SYSTEM, ForEach(path, (Message(role, texts),))), rename_roles
    )


_SYSTEM = Says("system", ("system", "system_prompt"))

LAYOUTS = (
    _message_list_layout(
        "messages",
        "messages",
        "role",
        ("content", "content[].text"),
        rename_roles=False,
    ),
    _message_list_layout("speakers", "conversations", "from", ("value",)),
    _message_list_layout("content_parts", "contents", "role", ("parts[].text",)),
    _prompt_response_layout("instruction", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_context", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
    Layout(
        "exchanges",
        ("dialog[].user", "dialog[].assistant"),
        (
            _SYSTEM,
            ForEach(
                "dialog", (Says("user", ("user",)), Says("assistant", ("assistant",)))
            ),
        ),
    ),
)


def normalize_turns(
    df: DataFrame,
    record_col: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Parse each record (a JSON string or struct) into turns, using the layout selected by its schema fingerprint.

    Unless overridden in ``pinned``, a fingerprint maps to the matching layout with the most required paths. Ties go to
    the earlier layout. Field values, key order and list lengths do not affect the selection.

    No rows are dropped, including long or duplicate ones. Unmatched records get a null layout and null turns, and null
    or invalid JSON records also get a null fingerprint. Group by fingerprint to find schemas that still need a layout.
    In a message list, a null role or text becomes an empty string. Empty input returns an empty DataFrame.

    Returns:
        ``df`` with added ``schema_fingerprint``, ``layout`` and ``turns`` (an array of ``role``/``text`` structs)
        columns. Existing columns with the same names are overwritten.
    """

    def convert_batch(texts: pa.Array) -> pa.Array:
        layout_cache = dict(pinned or {})
        return pa.array(
            [
                _convert_record(text, layouts, layout_cache)
                for text in texts.to_pylist()
            ],
            _CONVERTED,
        )

    is_string = isinstance(df.schema[record_col].dataType, StringType)
    texts = (
        make_valid_utf8(column(record_col))
        if is_string
        else to_json(column(record_col))
    )
    temp_col = unique_column_name(df, "converted")
    converted_df = df.withColumn(
        temp_col, map_batches(texts, convert_batch, _CONVERTED_TYPE)
    )
    return converted_df.withColumns(
        {field: col(temp_col)[field] for field in _CONVERTED.names}
    ).drop(temp_col)


def _convert_record(
    text: str | None, layouts: Sequence[Layout], layout_cache: dict[str, Layout | None]
) -> tuple:
    try:
        record = json.loads(text or "", parse_int=str, parse_float=str)
        paths = set(_field_paths(record, ""))
    except (ValueError, RecursionError):
        return None, None, None
    fingerprint = xxh3_64_hexdigest(json.dumps(sorted(paths)))
    if fingerprint not in layout_cache:
        candidates = (layout for layout in layouts if paths.issuperset(layout.required))
        layout_cache[fingerprint] = max(
            candidates, key=lambda layout: len(layout.required), default=None
        )
    layout = layout_cache[fingerprint]
    return (
        (fingerprint, layout.name, layout.turns(record))
        if layout
        else (fingerprint, None, None)
    )


def _field_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            child_path = f"{path}.{key}" if path else key
            yield child_path
            yield from _field_paths(child, child_path)
    elif isinstance(value, list):
        for element in value:
            yield from _field_paths(element, f"{path}[]")


def _values_at(record: Any, path: str) -> list[Any]:
    """Return the non-null values at a dotted path. A segment ending in ``[]`` flattens a list."""
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return [value for value in values if value is not None]


def _as_text(values: list[Any], separator: str) -> str:
    """Join the non-empty scalar values. Unpaired surrogates, which JSON allows, are replaced with ``?``."""
    scalars = (
        value for value in values if value != "" and not isinstance(value, dict | list)
    )
    joined = separator.join(
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    return joined.encode(errors="replace").decode()
