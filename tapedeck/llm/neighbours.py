"""Approximate nearest neighbour search by inner product, using binary quantization (RaBitQ; Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated and quantized to its sign bits. With two scalars per vector,
these bits give an unbiased estimate of any inner product and an error bound. A search estimates the score of every
candidate, then reranks with exact inner products only those whose upper bound reaches the top scores found.

The queries and the index are partitioned into blocks, and each pair of blocks is one unit of work, so nothing is
broadcast and memory per task is bounded. The cost is proportional to the number of queries times the number of vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tapedeck.llm.arrays import binary_array, expand_ranges, flatten_lists, raw_bytes
from tapedeck.llm.execution import column, map_batches, materialize
from tapedeck.session import get_shuffle_partitions, create_small_df

_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# Number of score estimates, or elements of reranked vectors, that a task holds in memory at a time.
_CELLS = 1 << 19
_MIN_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer with a centroid and a random ``rotation`` that has orthonormal rows and one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, n_bits: int, seed: int) -> "Quantizer":
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        )
        return cls(centre, (q * np.sign(np.diag(r))).T)

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to the index dimension."""
        values, lengths = flatten_lists(vectors)
        padded = np.zeros((len(vectors), max(len(self.centre), lengths.max(initial=0))))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
        return padded[:, : len(self.centre)]

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bit-packed ``code``, bias-correcting ``scale`` and the standard ``error`` of its estimates."""
        rotated = (self.matrix(vectors) - self.centre) @ self.rotation
        n_bits = rotated.shape[1]
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scales = np.divide(
            squared_norms,
            l1_norms,
            out=np.zeros_like(squared_norms),
            where=l1_norms > 0,
        )
        errors = np.sqrt(
            np.maximum(n_bits * np.square(scales) - squared_norms, 0) / (n_bits - 1)
        )
        codes = binary_array(
            np.packbits(rotated > 0), np.arange(len(vectors) + 1) * (n_bits // 8)
        )
        return pa.StructArray.from_arrays(
            [codes, scales, errors], ["code", "scale", "error"]
        )

    def signs(self, codes: pa.Array) -> np.ndarray:
        """Unpack codes into rows of -1 and 1."""
        return (
            np.unpackbits(raw_bytes(codes)[0]).reshape(len(codes), -1) * np.float32(2)
            - 1
        )

    def estimate(
        self, unit_vectors: np.ndarray, signs: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of each unit vector with each encoded vector."""
        estimates = (
            (unit_vectors @ self.rotation).astype(np.float32) @ signs.T
        ) * scales
        estimates += (unit_vectors @ self.centre)[:, None]
        return estimates


@dataclass(frozen=True)
class BitIndex:
    """Index of ``size`` quantized vectors. ``rows`` holds their ``id``, ``vector``, ``code``, ``scale`` and ``error``.

    In both the index and the queries, a row is dropped if its id is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite element. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are
    zero-padded. Other columns are ignored, and an empty index or query set produces empty output.
    """

    rows: DataFrame
    size: int
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        min_bits: int = 256,
        sample_size: int = 2048,
        seed: int = 0,
    ) -> "BitIndex":
        """Build an index by quantizing every valid vector.

        Args:
            min_bits: Minimum code length. Codes otherwise use one bit per dimension. Quadrupling the bits halves the error.
            sample_size: Maximum number of vectors averaged to compute the centroid, sampled by a hash of their ids.
        """
        valid_vectors = materialize(
            _get_valid_vectors(vectors, id_col, vector_col),
            dimension=F.max(F.size("vector")),
        )
        dimension = valid_vectors.metrics["dimension"] or 1
        sample = (
            valid_vectors.rows.orderBy(xxhash64("id"))
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        values, lengths = flatten_lists(sample)
        centre = np.bincount(expand_ranges(0, lengths), values, dimension) / max(
            len(sample), 1
        )
        quantizer = Quantizer.around(
            centre, 8 * math.ceil(max(dimension, min_bits) / 8), seed
        )
        encoded = map_batches(
            col("vector"),
            quantizer.encode,
            "code binary, scale double, error double",
            _CELLS,
        )
        index_df = valid_vectors.rows.withColumn("encoded", encoded).select(
            "id", "vector", "encoded.*"
        )
        return cls(index_df, valid_vectors.row_count, quantizer)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BitIndex":
        index_df = spark.read.parquet(f"{path}/rows")
        return cls(
            index_df,
            index_df.count(),
            Quantizer(*map(np.array, spark.read.parquet(f"{path}/quantizer").first())),
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder so that later searches do not have to re-encode the vectors."""
        self.rows.write.parquet(f"{path}/rows")
        row = self.quantizer.centre.tolist(), self.quantizer.rotation.tolist()
        quantizer_df = create_small_df(
            self.rows.sparkSession,
            [row],
            "centre array<double>, rotation array<array<double>>",
        )
        quantizer_df.write.parquet(f"{path}/quantizer")

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skip_own_id: bool = True,
        confidence: float = 2.5,
        block_rows: int = 16384,
    ) -> DataFrame:
        """Return the top ``k`` vectors by inner product for each query, or all vectors if there are fewer than ``k``.

        Args:
            skip_own_id: Whether to exclude the vector that has the same id as the query.
            confidence: Width of the error bound in standard errors. At 2.5, a true neighbour's estimate falls below
                the bound less than 1% of the time.
            block_rows: Approximate number of queries, and of indexed vectors, that a task holds in memory.

        Returns:
            ``query_id``, ``rank`` (1-based, ties broken by the smaller id), ``vec_id`` and the exact ``score``.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        valid_queries = materialize(_get_valid_vectors(queries, id_col, vector_col))
        n_query_blocks = valid_queries.row_count // block_rows + 1
        blocks_for_parallelism = min(
            get_shuffle_partitions(queries.sparkSession) // n_query_blocks,
            self.size // _MIN_BLOCK_SIZE,
        )
        n_index_blocks = max(self.size // block_rows + 1, blocks_for_parallelism)
        query_df = valid_queries.rows.withColumns(
            {
                "query_block": _hash_block_id(n_query_blocks),
                "index_block": _explode_block_ids(n_index_blocks),
            }
        )
        index_df = self.rows.withColumns(
            {
                "query_block": _explode_block_ids(n_query_blocks),
                "index_block": _hash_block_id(n_index_blocks),
            }
        )
        searcher = _BlockSearch(self.quantizer, k, skip_own_id, confidence)

        def search_blocks(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return searcher.nearest(query_block, index_block)

        block_pairs = query_df.groupBy("query_block", "index_block").cogroup(
            index_df.groupBy("query_block", "index_block")
        )
        candidates = block_pairs.applyInArrow(
            search_blocks, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search of one query block against one index block."""

    quantizer: Quantizer
    k: int
    skip_own_id: bool
    confidence: float

    def nearest(self, queries: pa.Table, index: pa.Table) -> pa.Table:
        if not len(queries) or not len(index):
            return _NEIGHBOURS_SCHEMA.empty_table()
        # Sort both blocks so that a retried task selects the same candidates.
        queries, index = (
            table.sort_by("id").combine_chunks().to_batches()[0]
            for table in (queries, index)
        )
        vector_ids, scales, errors = (
            index[name].to_numpy() for name in ("id", "scale", "error")
        )
        vectors = self.quantizer.matrix(index["vector"])
        signs = self.quantizer.signs(index["code"])
        results = []
        batch_size = _CELLS // len(vector_ids) + 1
        for batch in (
            queries.slice(start, batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            query_ids = batch["id"].to_numpy()
            query_vectors = self.quantizer.matrix(batch["vector"])
            norms = np.maximum(
                np.linalg.norm(query_vectors, axis=1, keepdims=True),
                np.finfo(float).tiny,
            )
            estimates = self.quantizer.estimate(query_vectors / norms, signs, scales)
            thresholds = self._floors(estimates, query_vectors, vectors) / norms
            is_candidate = ~(
                estimates + self.confidence * errors
                < thresholds - 1e-6 * np.abs(thresholds)
            )
            query_idx, vector_idx = np.nonzero(
                is_candidate & (query_ids[:, None] != vector_ids)
                if self.skip_own_id
                else is_candidate
            )
            scores = _inner_products(query_vectors, vectors, query_idx, vector_idx)
            top_k = np.lexsort((-scores, query_idx))[
                expand_ranges(0, np.bincount(query_idx)) < self.k
            ]
            results.append(
                pa.record_batch(
                    [
                        query_ids[query_idx[top_k]],
                        vector_ids[vector_idx[top_k]],
                        scores[top_k],
                    ],
                    schema=_NEIGHBOURS_SCHEMA,
                )
            )
        return pa.Table.from_batches(results)

    def _floors(
        self, estimates: np.ndarray, queries: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score by exactly scoring the candidates with the top estimates.

        Their ``estimates`` are set to infinity in place, so they remain candidates regardless of their error bounds.
        """
        effective_k = self.k + self.skip_own_id
        if len(vectors) <= 2 * effective_k:
            return np.full((len(queries), 1), -np.inf)
        top_candidates = np.argpartition(estimates, -2 * effective_k, axis=1)[
            :, -2 * effective_k :
        ]
        np.put_along_axis(estimates, top_candidates, np.inf, axis=1)
        scores = _inner_products(
            queries,
            vectors,
            np.arange(len(queries)).repeat(2 * effective_k),
            top_candidates.ravel(),
        )
        return np.sort(scores.reshape(top_candidates.shape), axis=1)[:, [-effective_k]]


def _inner_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products, summing each pair separately so that identical vectors get identical scores."""
    scores = np.empty(len(query_idx))
    chunk_size = _CELLS // 16 // vectors.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_idx), chunk_size)
    ):
        scores[chunk] = (queries[query_idx[chunk]] * vectors[vector_idx[chunk]]).sum(
            axis=1
        )
    return scores


def _get_valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    projected_df = vectors.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = projected_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
