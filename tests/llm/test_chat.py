"""Test that all layouts normalize to the same turns and that formatting is lossless. All chats are synthetic."""

import json
import random

import pytest

from tapedeck.llm.chat import LAYOUTS, Layout, Says, normalize_turns
from tapedeck.llm.chat_template import ChatTemplate
from tapedeck.llm.queries import conversation_digests
from tapedeck.session import create_small_df
from tests.builders import collect_sorted
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)

EQUIVALENT_CONVERSATIONS = {
    "messages": {
        "messages": [
            {"role": "user", "content": "Q\n\nq"},
            {"content": [{"text": "A"}], "role": "assistant"},
        ]
    },
    "speakers": {
        "id": 7,
        "conversations": [
            {"from": "human", "value": "Q\n\nq"},
            {"from": "gpt", "value": "A"},
        ],
    },
    "content_parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Q\n"}, {"text": "q"}]},
            {"role": "model", "parts": [{"text": "A"}]},
        ]
    },
    "instruction": {"instruction": "Q", "input": "q", "output": "A"},
    "instruction_context": {
        "instruction": "Q",
        "context": "q",
        "response": "A",
        "meta": {"tags": ["x"]},
    },
    "prompt_completion": {"prompt": "Q\n\nq", "completion": "A"},
    "prompt_response": {"prompt": "Q\n\nq", "response": "A"},
    "question_answer": {"question": "Q\n\nq", "answer": "A"},
    "exchanges": {"dialog": [{"user": "Q\n\nq", "assistant": "A"}]},
}


def make_records_df(spark, records):
    rows = [
        (json.dumps(record) if isinstance(record, dict) else record,)
        for record in records
    ]
    return create_small_df(spark, rows, "record string")


def test_all_layouts_normalize_to_same_turns(spark):
    records_df = make_records_df(
        spark,
        [{**record, "system": "S"} for record in EQUIVALENT_CONVERSATIONS.values()],
    )
    rows = normalize_turns(records_df).collect()
    assert (
        [row.layout for row in rows]
        == list(EQUIVALENT_CONVERSATIONS)
        == [layout.name for layout in LAYOUTS]
    )
    assert len({row.schema_fingerprint for row in rows}) == len(rows)
    assert all(
        row.turns == [("system", "S"), ("user", "Q\n\nq"), ("assistant", "A")]
        for row in rows
    )


def test_fingerprints_depend_only_on_field_paths_and_can_be_pinned(spark):
    records_df = make_records_df(
        spark,
        [
            {"a": [{"b": 1}], "c": "x"},
            {"c": None, "a": [{"b": "y"}, {"b": 2.50}]},
            {"c": "z"},
        ],
    )
    first, second, third = rows = normalize_turns(records_df).collect()
    assert (
        first.schema_fingerprint
        == second.schema_fingerprint
        != third.schema_fingerprint
    )
    assert all(row.layout is None and row.turns is None for row in rows)

    pinned_layouts = {
        first.schema_fingerprint: Layout(
            "own", (), (Says("user", ("c",)), Says("assistant", ("a[].b",)))
        )
    }
    turns = [
        row.turns
        for row in normalize_turns(records_df, pinned=pinned_layouts).collect()
    ]
    assert turns == [
        [("user", "x"), ("assistant", "1")],
        [("assistant", "y\n\n2.5")],
        None,
    ]


def test_handles_edge_case_records_and_preserves_other_columns(spark):
    record_with_nulls = {"messages": [{"role": None, "content": None}, None]}
    long_text = "long " * 1_000_000
    malformed_records = [None, "", '{"prompt": "cut', "[" * 100_000, "7"]
    records_df = make_records_df(
        spark,
        [
            *malformed_records,
            record_with_nulls,
            record_with_nulls,
            {"prompt": "\ud800", "completion": long_text},
        ],
    )
    formatted_df = ChatTemplate().format(
        normalize_turns(
            add_conflicting_columns(records_df, "turns", "layout", "formatted")
        )
    )
    assert_conflicting_columns_preserved(formatted_df)
    long_chat = f"[INST]user[/INST]?</s>[INST]assistant[/INST]{long_text}</s>"
    assert [row.formatted for row in formatted_df.collect()] == [None] * 5 + [
        "[INST][/INST]</s>"
    ] * 2 + [long_chat]
    assert (
        ChatTemplate().format(normalize_turns(make_records_df(spark, []))).collect()
        == []
    )


def test_normalizes_struct_records(spark):
    records_df = spark.sql(
        "SELECT named_struct('question', 'Q', 'answer', 'A') AS record"
    )
    assert normalize_turns(records_df).first().turns == [
        ("user", "Q"),
        ("assistant", "A"),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|body|>", "<|end|>", ())]
)
def test_formatting_prevents_marker_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.control_strings,
        "\\",
        "<",
        "/s>",
        "[",
        "INST]",
        "|end|>",
        "\n",
        "$1",
        "é",
        "\U0001f600",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(n % 5)
        ]
        for n in range(400)
    ]
    formatted_df = template.format(
        create_small_df(
            spark, list(zip(chats)), "turns array<struct<role: string, text: string>>"
        )
    )
    masked_text_col = template.masked_text("formatted", "loss_spans")
    parsed_df = formatted_df.select(
        "formatted", template.parse("formatted"), masked_text_col
    )
    for chat, (formatted_text, turns, masked_text) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert turns == chat and masked_text == "".join(
            text for role, text in chat if role == "assistant"
        )
        expected_marker_counts = [len(chat)] * 3 + [0] * len(template.reserved)
        assert [
            formatted_text.count(marker) for marker in template.control_strings
        ] == expected_marker_counts


@pytest.mark.parametrize(
    "markers", [("##", "<a>", "<b>"), ("<a", "<a>", "<b>"), ("<a>", "\n", "<b>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_conversation_parts_are_hashed_in_order(spark):
    parts = [
        (1, part, json.dumps({"prompt": f"q{part}", "response": "</s>é"}))
        for part in (2, 1)
    ]
    digests_df = conversation_digests(
        create_small_df(spark, parts, "conv_id long, part long, record string")
    )
    transcript = "user\nq1\nassistant\n</s>é\nuser\nq2\nassistant\n</s>é\n"
    assert collect_sorted(digests_df) == [
        (1, 4, sha256(transcript.encode()), 10, sha256("</s>é</s>é".encode()), 110)
    ]
