"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tapedeck.session import create_small_df

Docs = list[tuple[int | None, str | None]]

# Names the operators use for internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "c0",
        "block",
        "payload",
        "shard_key",
        "node",
        "digest",
        "key",
        "copy",
        "is_first",
        "verdict",
        "original",
    ),
    *(
        "arc",
        "rank",
        "draw",
        "lane",
        "before",
        "stretch",
        "count",
        "pieces",
        "converted",
        "toxic",
        "odd.`name",
    ),
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        f"{'wéñ'[word_id % 3]}{word_id:x}"
        for word_id in rng.choices(range(vocab_size), k=num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"e{seed}x{edit_index}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_documents() -> Docs:
    """Build a corpus with nulls, empty, periodic and long texts, duplicate rows/ids, extreme ids and shared passages."""
    passage = generate_text(1, 70)
    long_text = generate_text(2, 40_000)
    return [
        (5, f"{generate_text(3, 30)} {passage} {generate_text(4, 20)} {passage}"),
        (3, None),
        (4, ""),
        (6, " \t\n"),
        (7, "Word"),
        (8, "word"),
        (9, f"\n{generate_text(5, 9)}\t\t{passage}\r\n"),
        (10, generate_text(6, 60)),
        (10, generate_text(6, 60)),
        (11, generate_text(6, 60)),
        (None, passage),
        (None, generate_text(7, 60)),
        (None, None),
        (12, generate_text(7, 60)),
        (13, "a " * 3000),
        (14, "b " + "a " * 40 + "\x00 \U0001f600"),
        (15, long_text),
        (16, apply_random_edits(long_text, 1, 5)),
        (2**63 - 1, generate_text(8, 50)),
        (-(2**63), generate_text(8, 50)),
    ]


def frame(spark: SparkSession, docs: Docs, partitions: int = 3) -> DataFrame:
    return create_small_df(spark, docs, "doc_id long, text string").repartition(
        partitions
    )


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns of several types, with names that collide with internal columns and ``output_columns``."""
    non_string_columns = {
        "when": expr("timestamp_seconds(7)"),
        "tags": expr("map('k', array(1))"),
    }
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *output_columns)}
        | non_string_columns
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns from :func:`add_conflicting_columns` are unchanged and all column names are unique."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row.when.timestamp() == 7 and row.tags == {"k": [1]} for row in rows)
