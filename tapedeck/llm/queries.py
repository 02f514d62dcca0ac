"""Queries that run the operators with production settings, given a session and a directory of Parquet tables.

Results are digests and counts, which are small enough to store and compare across runs.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapedeck.llm.arrays import flatten_lists, counts_to_offsets, raw_bytes
from tapedeck.llm.byte_bpe import ByteBpe
from tapedeck.llm.chat import normalize_turns
from tapedeck.llm.chat_template import ChatTemplate
from tapedeck.llm.execution import map_batches
from tapedeck.llm.fingerprints import chunk_fingerprint, containment, format_fingerprint
from tapedeck.llm.jaccard_join import jaccard_components
from tapedeck.llm.neighbours import BitIndex
from tapedeck.llm.packing import bucket_pieces, split_into_pieces
from tapedeck.llm.sharding import assign_shards
from tapedeck.llm.substring_dedup import remove_repeated_windows
from tapedeck.llm.suffix_dedup import remove_repeated_bytes
from tapedeck.llm.toxicity import ToxicityModel, train_toxicity_model

_CONVERSATION_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format chat records, then hash the turns and loss-masked text parsed back from the result.

    ``records`` has a ``conv_id``, a ``part`` that orders the records within a conversation, and the JSON ``record``.
    Parts are hashed incrementally, so a whole conversation never has to fit in memory.
    """
    template = ChatTemplate()
    sorted_df = records.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    formatted_df = template.format(normalize_turns(sorted_df))
    parsed_df = formatted_df.withColumn("turns", template.parse("formatted")).select(
        "conv_id",
        size("turns").alias("n_turns"),
        expr(
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
        ).alias("transcript"),
        template.masked_text("formatted", "loss_spans").alias("masked"),
        length("formatted").alias("formatted_chars"),
    )
    return parsed_df.mapInArrow(
        _digest_conversations, from_arrow_schema(_CONVERSATION_DIGESTS)
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards whose row counts differ by at most one."""
    doc_stats_df = _read_texts(spark, data_dir).selectExpr(
        "doc_id",
        "octet_length(text) + 16L AS size",
        "crc32(CAST(text AS binary)) AS text_crc32",
    )
    return assign_shards(doc_stats_df, 40).selectExpr(
        *doc_stats_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with 20% of the labels held out."""
    documents = _read_texts(spark, data_dir)
    scored_df = fit_on_train_split(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("offending_sentences").alias("n_offending_sentences"),
    )


def fit_on_train_split(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on 80% of the labels, holding out the rest for evaluation."""
    return train_toxicity_model(documents, labels.where(~_is_held_out()))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    deduped_df = remove_repeated_bytes(
        _read_texts(spark, data_dir).withColumn("text", col("text").cast("binary")), 50
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(text) AS n_removed",
        "CAST(size(removed_spans) AS long) AS n_spans",
        "sha2(text, 256) AS kept_sha256",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every vector whose id is divisible by 20, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return BitIndex.build(embeddings).search(embeddings.where("vec_id % 20 = 0"), 20)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    tokenizer = ByteBpe.from_file(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )

    def compute_digests(token_ids: pa.Array) -> pa.Array:
        values, counts = flatten_lists(token_ids)
        digests = _sha256(values.astype("<u4"), counts_to_offsets(counts)), _sha256(
            *raw_bytes(tokenizer.decode_batch(token_ids))
        )
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays([counts.astype(np.int64), *digests], names)

    digests_col = map_batches(
        tokenizer.encode("text"),
        compute_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    return (
        _read_texts(spark, data_dir)
        .select("doc_id", digests_col.alias("digests"))
        .select("doc_id", "digests.*")
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of at most 4,096 word-level BPE tokens, ending each document with token id 2."""
    vocab_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return split_into_pieces(
        documents, vocab_path, end_id=2, max_length=4096, word_by_word=True
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    pieces = bucket_pieces(
        training_pieces(_read_texts(spark, data_dir), tokenizer_dir).drop("token_ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket_slot",
    )


def fingerprint_containment(versions: DataFrame) -> DataFrame:
    """Compute the containment of each document's ``text`` in its ``edited`` version and in ``next_text``."""
    fingerprinted_df = versions.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        *(
            chunk_fingerprint(name).alias(f"of_{name}")
            for name in ("text", "edited", "next_text")
        ),
    )
    return fingerprinted_df.select(
        *("doc_id", "n_chars", "edited_sha256"),
        format_fingerprint("of_text").alias("fingerprint"),
        format_fingerprint("of_edited").alias("edited_fingerprint"),
        containment("of_text", "of_edited").alias("near_edited"),
        containment("of_text", "of_next_text").alias("near_next"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 13-word windows that occur in an earlier document."""
    deduped_df = remove_repeated_windows(_read_texts(spark, data_dir), 13)
    # Match every whitespace run except a single space, which needs no replacement.
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return jaccard_components(_read_texts(spark, data_dir), 3, 0.9).select(
        "doc_id", "n_shingles", "component_id"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", coalesce("text", lit("")).alias("text")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _sha256(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digests = [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(digests, pa.string())


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for digest_rows in batched(
        (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        ),
        4096,
    ):
        yield pa.RecordBatch.from_pylist(list(digest_rows), _CONVERSATION_DIGESTS)


def _digest_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
    transcript_hash = hashlib.sha256()
    masked_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        transcript_hash.update(part["transcript"].encode())
        masked_hash.update(part["masked"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["masked"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": masked_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
