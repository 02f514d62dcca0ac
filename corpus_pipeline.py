"""Build training sequences from raw documents: filter toxic text, deduplicate documents and substrings, and pack."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tapedeck.llm.execution import column, materialize
from tapedeck.llm.jaccard_join import drop_near_duplicates
from tapedeck.llm.packing import bucket_pieces
from tapedeck.llm.queries import fit_on_train_split, read_table, training_pieces
from tapedeck.llm.suffix_dedup import remove_repeated_bytes
from tapedeck.session import build_session
from tapedeck.storage.scratch import create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on ``documents`` and ``labels`` in ``sf_dir`` and keep documents scoring below 0.5.

    Scores depend only on the full text, so null and empty texts are kept and duplicate rows get the same result. If
    there are no toxic training examples, all rows are kept. Columns are unchanged, and empty input gives empty output.
    """
    model = fit_on_train_split(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Duplicate rows collapse to one. Rows with no words or a null id are always kept. Texts are compared in full, columns
    are unchanged, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that appear in an earlier document, and update ``n_chars``.

    Texts are processed in full and every row is kept, even if its text becomes empty. Rows with a null text or id are
    not modified, and duplicate rows are not deduplicated against each other. Other columns are unchanged, and empty
    input gives empty output.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    deduped = remove_repeated_bytes(
        docs.select(
            "doc_id", "text", struct(*map(column, other_cols)).alias("original")
        ),
        50,
    )
    exprs = {name: col("original")[name] for name in other_cols} | {"text": col("text")}
    if "n_chars" in exprs:
        exprs["n_chars"] = when(size("removed_spans") > 0, length("text")).otherwise(
            exprs["n_chars"]
        )
    return deduped.select(*(exprs[name].alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence, each a single-document chunk with a power-of-two length.

    Every row is packed in full, including duplicates and rows with a null id. A null or empty text produces only the
    end token. Other columns are ignored, and empty input gives empty output.
    """
    return bucket_pieces(training_pieces(docs))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared scratch storage, and its intermediate tables are deleted
    before the next stage starts.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), stage_dir).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="new Parquet folder for the sequences, with a subfolder for each length",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.partitionBy("length").parquet(
        arguments.output
    )
