"""Detect toxic documents and their offending sentences using only document-level labels.

This is multiple-instance learning with a leaky *noisy-or*: a document is clean only if every sentence is, so its score
is 1 - (1 - leak) * product of (1 - sentence score). Training maximises the likelihood of the document labels, which
implicitly attributes toxicity to individual sentences.

A sentence's score increases with the summed weights of its words and their character n-grams, which generalise to other
forms of a word. Weights are sparse and non-negative, and a sentence with no evidence scores exactly 0. Adding clean
sentences therefore neither lowers nor raises a document's score.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tapedeck.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    chain_hashes,
    expand_ranges,
    reduce_windows,
    min_by_label,
    build_list_array,
    lookup,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    raw_bytes,
    run_starts,
)
from tapedeck.llm.execution import column, map_batches, materialize, unique_column_name
from tapedeck.llm.words import WHITESPACE, Words, is_one_of
from tapedeck.session import create_small_df

_PREDICTION_TYPE = "score double, offending_sentences array<struct<start: int, end: int, score: double, text: string>>"

_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MAX_SENTENCE_WORDS = 64
_NGRAM_LENGTHS = (4, 5)

# The evidence (sum of feature weights) at which a sentence scores about 0.5.
_MIDPOINT = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: active feature hashes, their weights, and the leak (hazard of a document with no evidence)."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        features, weights, leak = spark.read.parquet(path).first()
        return cls(
            np.array(features, np.int64).view(np.uint64), np.array(weights, float), leak
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        row = self.features.view(np.int64).tolist(), self.weights.tolist(), self.leak
        create_small_df(
            spark, [row], "features array<long>, weights array<double>, leak double"
        ).write.parquet(path)

    def score(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        min_sentence_score: float = 0.25,
    ) -> DataFrame:
        """Score each document independently, using its full text.

        Null or empty texts get the baseline (leak) score, and duplicate rows get identical scores. Empty input
        produces empty output.

        Returns:
            All rows and columns of ``docs``, plus ``score`` (0 to 1) and ``offending_sentences``: the byte offsets,
            score and text of each sentence scoring at least ``min_sentence_score``. Existing columns with these names
            are overwritten.
        """
        temp_col = unique_column_name(docs, "verdict")
        texts = make_valid_utf8(column(text_col))
        prediction = map_batches(
            texts,
            lambda batch: self._judge(batch, min_sentence_score),
            _PREDICTION_TYPE,
        )
        fields = {
            field: col(temp_col)[field] for field in ("score", "offending_sentences")
        }
        return docs.withColumn(temp_col, prediction).withColumns(fields).drop(temp_col)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, *, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        texts = make_valid_utf8(column(text_col))
        scores = map_batches(
            texts, lambda batch: self._judge(batch, np.inf).field("score"), "double"
        )
        return docs.filter(scores < threshold)

    def _judge(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        sentences = _Sentences(texts)
        word_ids, features = _word_features(sentences.words.vocabulary)
        weights = np.append(self.weights, 0)[lookup(features, self.features)]
        word_evidence = np.bincount(word_ids, weights, len(sentences.words.vocabulary))
        hazards = _hazard(
            np.bincount(
                sentences.users, word_evidence[sentences.used], len(sentences.docs)
            )
        )
        scores = -np.expm1(
            -self.leak - np.bincount(sentences.docs, hazards, len(texts))
        )
        offending_sentences = sentences.report(-np.expm1(-hazards), min_sentence_score)
        return pa.StructArray.from_arrays(
            [scores, offending_sentences], ["score", "offending_sentences"]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_bytes: int = 16 << 20,
    l1_penalty: float = 0.3,
    features_per_pass: int = 2048,
    passes: int = 2,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 (clean) or 1 (toxic) in ``labels``.

    Rows with a null id or label are skipped, and null texts are treated as empty. Duplicate rows count once, and an id
    with conflicting labels is treated as toxic. With no toxic examples, the model classifies everything as clean.
    Other columns are ignored.

    Args:
        max_examples, max_bytes: Limits on the count and total size of the training texts. The model is fitted on the
            driver, on full texts sampled by id hash. Each class gets half the budget and is reweighted to its true
            proportion.
        l1_penalty: L1 regularisation strength, in units of one document's log-likelihood.
        features_per_pass, passes: Each pass adds the features that best identify underpredicted documents, then
            refits all weights.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("id"),
        make_valid_utf8(column(text_col)).alias("text"),
    )
    doc_labels = labels.select(
        column(id_col).cast("long").alias("id"),
        column(label_col).cast("boolean").alias("toxic"),
    )
    examples, sample_weights = _sample_training_examples(
        texts.fillna("", "text"), doc_labels.dropna(), max_examples, max_bytes
    )
    trainer = _Trainer(
        examples["text"].combine_chunks(),
        examples["toxic"].to_numpy(),
        sample_weights,
        l1_penalty,
    )
    for _ in range(passes):
        trainer.admit(features_per_pass)
        trainer.fit()
    return trainer.model()


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return a stratified sample within the limits, and sample weights that restore the class proportions."""
    sizes = texts.groupBy("id").agg(F.sum(octet_length("text") + 1).alias("size"))
    labelled = sizes.join(labels.groupBy("id").agg(F.max("toxic").alias("toxic")), "id")
    materialized = materialize(labelled, toxic_count=count_if("toxic"))
    sampled_rows = []
    for is_toxic in (False, True):
        remaining_bytes = max_bytes // 2
        class_df = materialized.rows.filter(col("toxic") == is_toxic)
        for row in class_df.orderBy(xxhash64("id")).limit(max_examples // 2).collect():
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                sampled_rows.append((row.id, is_toxic))
    sampled_labels = create_small_df(
        texts.sparkSession, sampled_rows, "id long, toxic boolean"
    )
    examples = texts.join(broadcast(sampled_labels), "id").distinct().toArrow()
    examples = examples.sort_by([("id", "ascending"), ("text", "ascending")])

    classes = examples["toxic"].to_numpy().astype(int)
    class_totals = np.array(
        [
            materialized.row_count - materialized.metrics["toxic_count"],
            materialized.metrics["toxic_count"],
        ]
    )
    sample_weights = class_totals[classes] / np.bincount(classes)[classes]
    return examples, sample_weights / sample_weights.min(initial=np.inf)


class _Sentences:
    """A batch of texts split into sentences at line breaks, at ``.!?`` followed by whitespace, and after 64 words.

    Attributes:
        words: The alphanumeric words in the texts.
        users, used: Parallel arrays of distinct (sentence index, vocabulary index) pairs. A word repeated within a
            sentence counts once.
        docs: The document index of each sentence.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._offsets = raw_bytes(texts)
        self.words = Words(self._data, self._offsets, _ASCII_NON_ALNUM)
        candidates = np.flatnonzero(is_one_of(self._data[:-1], b".!?\n"))
        terminators = candidates[
            (self._data[candidates] == ord("\n"))
            | is_one_of(self._data[candidates + 1], WHITESPACE)
        ]
        bounds = np.union1d(
            np.searchsorted(self.words.starts, terminators), self.words.offsets
        )
        chunk_counts = -(-np.diff(bounds) // _MAX_SENTENCE_WORDS)
        first_word_idx = np.repeat(
            bounds[:-1], chunk_counts
        ) + _MAX_SENTENCE_WORDS * expand_ranges(0, chunk_counts)
        self._bounds = np.append(first_word_idx, bounds[-1])
        self.users, self.used = _distinct_pairs(
            counts_to_segment_ids(np.diff(self._bounds)), self.words.codes
        )
        self.docs = np.searchsorted(self.words.offsets, first_word_idx, "right") - 1

    def report(self, scores: np.ndarray, min_score: float) -> pa.Array:
        """Return the sentences scoring at least ``min_score``, grouped by document."""
        selected = np.flatnonzero(scores >= min_score)
        starts = self.words.starts[self._bounds[selected]]
        ends = self.words.ends[self._bounds[selected + 1] - 1]
        texts = binary_array(
            self._data[expand_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        ).view(pa.string())
        doc_offsets = self._offsets[self.docs[selected]].astype(np.int32)
        fields = {
            "start": starts - doc_offsets,
            "end": ends - doc_offsets,
            "score": scores[selected],
            "text": texts,
        }
        sentences = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return build_list_array(sentences, self.docs[selected], len(self._offsets) - 1)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[run_starts(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word id, feature hash) pairs for each lowercased, space-padded word and its byte n-grams."""
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(vocabulary.view(pa.string())), "", " "
        )
    )
    lengths = np.diff(offsets)
    byte_to_word = counts_to_segment_ids(lengths)
    byte_hashes = data * np.uint64(GOLDEN_GAMMA)
    word_ids = [np.arange(len(vocabulary), dtype=np.int32)]
    features = [
        np.add.reduceat(
            mix64(expand_ranges(0, lengths).view(np.uint64) << 8 | data), offsets[:-1]
        )
    ]
    for length in _NGRAM_LENGTHS:
        within_word = byte_to_word[: 1 - length] == byte_to_word[length - 1 :]
        word_ids.append(byte_to_word[: 1 - length][within_word])
        features.append(reduce_windows(byte_hashes, length, chain_hashes)[within_word])
    return np.concatenate(word_ids), np.concatenate(features)


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return -log(1 - p) for sentence score p, a logistic curve adjusted to start at 0. Noisy-or sums these values."""
    return np.logaddexp(0, evidence - _MIDPOINT) - np.logaddexp(0, -_MIDPOINT)


class _Trainer:
    """Maximum-likelihood trainer with incremental feature selection."""

    # Pseudo-count of zero-residual documents used to shrink each feature's mean residual.
    _SHRINKAGE = 5
    _DROPOUT = 0.75
    _LEAST_LOG_LEAK = -6.0
    _WORDS_AT_A_TIME = 1 << 15

    def __init__(
        self,
        texts: pa.Array,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
        l1_penalty: float,
    ) -> None:
        self._toxic = is_toxic
        self._importance = sample_weights
        self._sparsity = l1_penalty
        sentences = _Sentences(texts)
        vocabulary = sentences.words.vocabulary
        self._codes = sentences.used
        self._vocabulary_size = len(vocabulary)
        self._sentence_of_word = sentences.users
        self._docs = sentences.docs
        del sentences

        word_ids = [np.zeros(0, np.int32)]
        hashes = [np.zeros(0, np.uint64)]
        for start in range(0, len(vocabulary), self._WORDS_AT_A_TIME):
            batch_word_ids, batch_hashes = _word_features(
                vocabulary.slice(start, self._WORDS_AT_A_TIME)
            )
            word_ids.append(start + batch_word_ids)
            hashes.append(batch_hashes)
        encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
        self._words = np.concatenate(word_ids)
        self._features = encoded.indices.to_numpy()
        self._hashes = encoded.dictionary.to_numpy()
        del word_ids, hashes

        self._using_docs, self._used_words = _distinct_pairs(
            self._docs[self._sentence_of_word], self._codes
        )
        self._active = np.zeros(0, np.int64)
        self._weights = np.zeros(0)
        self._log_leak = self._LEAST_LOG_LEAK
        self._scores = np.zeros(len(is_toxic))
        self._chance = np.random.default_rng(0)

    def admit(self, max_features: int) -> None:
        """Add the features with the largest positive mean residuals to the active set."""
        support = self._sum_by_feature(self._importance) + self._SHRINKAGE
        mean_residuals = (
            self._sum_by_feature(self._importance * (self._toxic - self._scores))
            / support
        )
        mean_residuals[self._active] = 0
        selected = np.argsort(-mean_residuals, kind="stable")[:max_features]
        selected = selected[mean_residuals[selected] > 0]
        # Give the strongest candidates much larger initial weights, so that many spurious features cannot replace them.
        self._active, self._weights = np.append(self._active, selected), np.append(
            self._weights, 4 * mean_residuals[selected] ** 4
        )

    def fit(self) -> None:
        """Fit the leak and the active feature weights, then prune features with zero weight."""
        sentence_idx, feature_idx = self._occurrences()
        active_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        doc_idx = self._docs[active_sentences]

        def compute_evidence(params: np.ndarray) -> np.ndarray:
            return np.bincount(sentence_idx, params[1:][feature_idx], len(doc_idx))

        def noisy_or(params: np.ndarray, hazards: np.ndarray) -> np.ndarray:
            return -np.expm1(
                -np.exp(params[0]) - np.bincount(doc_idx, hazards, len(self._toxic))
            )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            hazards = _hazard(evidence := compute_evidence(params))
            keep_mask = self._shown(doc_idx, hazards)
            hazard_grad = self._importance * (
                1 - self._toxic / noisy_or(params, keep_mask * hazards)
            )
            evidence_grad = (
                keep_mask * hazard_grad[doc_idx] / (1 + np.exp(_MIDPOINT - evidence))
            )
            weight_grad = (
                np.bincount(feature_idx, evidence_grad[sentence_idx], len(self._active))
                + self._sparsity
            )
            return np.append(np.exp(params[0]) * hazard_grad.sum(), weight_grad)

        lower_bounds = np.append(self._LEAST_LOG_LEAK, np.zeros(len(self._active)))
        fitted = _minimize_with_adam(
            compute_gradient, np.append(self._log_leak, self._weights), lower_bounds
        )
        self._log_leak, self._scores, is_nonzero = (
            fitted[0],
            noisy_or(fitted, _hazard(compute_evidence(fitted))),
            fitted[1:] > 0,
        )
        self._active, self._weights = self._active[is_nonzero], fitted[1:][is_nonzero]

    def model(self) -> ToxicityModel:
        return ToxicityModel(
            self._hashes[self._active], self._weights, float(np.exp(self._log_leak))
        )

    def _shown(self, doc_idx: np.ndarray, hazards: np.ndarray) -> np.ndarray:
        """Return the keep mask for one step of sentence dropout, which drops most sentences of toxic documents.

        Without dropout, a toxic term that always co-occurs with others would learn no weight. One sentence per
        document, sampled in proportion to its score, is always kept so that harmless words do not gain weight instead.
        """
        draws = self._chance.exponential(size=len(doc_idx)) / (
            1e-12 - np.expm1(-hazards)
        )
        keep_mask = self._chance.random(len(doc_idx)) >= self._DROPOUT
        return (
            ~self._toxic[doc_idx] | keep_mask | (draws == min_by_label(doc_idx, draws))
        )

    def _sum_by_feature(self, doc_values: np.ndarray) -> np.ndarray:
        word_totals = np.bincount(
            self._used_words, doc_values[self._using_docs], self._vocabulary_size
        )
        return np.bincount(self._features, word_totals[self._words], len(self._hashes))

    def _occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a (sentence index, active feature index) pair for each occurrence of an active feature."""
        active_idx = lookup(self._features, self._active.astype(np.int32))
        word_ids = self._words[active_idx >= 0]
        active_idx = active_idx[active_idx >= 0]
        counts = np.bincount(word_ids, minlength=self._vocabulary_size)
        matches = np.flatnonzero((counts > 0)[self._codes])
        codes = self._codes[matches]
        feature_idx = active_idx[np.argsort(word_ids, kind="stable")][
            expand_ranges(counts_to_offsets(counts)[codes], counts[codes])
        ]
        return np.repeat(self._sentence_of_word[matches], counts[codes]), feature_idx


def _minimize_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    lower_bounds: np.ndarray,
    steps: int = 120,
) -> np.ndarray:
    """Minimise with projected Adam, using low beta values and a linearly decaying learning rate."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        first_moment = 0.7 * first_moment + 0.3 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        direction = (
            first_moment
            / (1 - 0.7**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9)
        )
        params = np.maximum(params - 0.3 * (1 - step / steps) * direction, lower_bounds)
    return params
