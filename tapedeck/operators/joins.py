"""Lookup joins for large DataFrames whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tapedeck.session import get_shuffle_partitions, get_size_conf
from tapedeck.storage.scratch import store

# A key is salted if it exceeds half of one task's share of the rows, with that threshold clamped to these bounds.
# The lower bound is the minimum support that freqItems accepts; rarer keys are left to AQE skew join handling.
_LEAST_HOT_SHARE = 0.0001
_GREATEST_HOT_SHARE = 0.005

# In-memory size of one row of a KeyPrefilter summary: a header and three longs.
_BUCKET_BYTES = 32


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if the session forbids broadcasts."""
    return get_size_conf(spark, "spark.sql.autoBroadcastJoinThreshold")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    size_bound: int | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    The lookup table is materialized to measure its size. If it fits the broadcast threshold, ``df`` is not shuffled.
    Otherwise both sides are shuffled, with the hot keys of ``df`` salted across all tasks.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        size_bound: Upper bound on the size of ``lookup`` in bytes, if it is derived from data of known size.
            A bound within the broadcast threshold skips materialization.
        spread_by: Column to hash for the salt; it should distinguish rows with the same key. Defaults to all columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    threshold = broadcast_limit(df.sparkSession)
    if size_bound is None or size_bound > threshold:
        materialized = store(lookup)
        lookup = materialized.rows
        size_bound = materialized.byte_count
    if size_bound <= threshold:
        joined = df.join(broadcast(lookup), keys, how)
    else:
        joined = _salted_join(
            df, lookup, keys, how, [spread_by] if spread_by else df.columns
        )
    return joined.select(
        *df.columns, *(name for name in joined.columns if name not in df.columns)
    )


def text_equals_by_hash(left: str, right: str) -> Column:
    """Build a ``left = right`` broadcast join condition that keys on hashes to save memory, then verifies the text."""
    return expr(
        f"xxhash64({left}) = xxhash64({right}) AND coalesce({left} = {right}, false)"
    )


def keep_if_nonempty(df: DataFrame, guard: DataFrame) -> DataFrame:
    """Return ``df`` if the tiny ``guard`` table is non-empty, else no rows. Unlike a filter, this can skip the scan."""
    return df.join(broadcast(guard), how="left_semi")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Flag keys with too many rows for one task. Never null, but may give false positives. Scans the keys once."""
    key_hash = xxhash64(*keys)
    min_support = min(
        max(0.5 / get_shuffle_partitions(df.sparkSession), _LEAST_HOT_SHARE),
        _GREATEST_HOT_SHARE,
    )
    return key_hash.isin(
        df.select(key_hash.alias("key")).freqItems(["key"], min_support).first()[0]
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, spread_by: list[str]
) -> DataFrame:
    """Join with hot keys salted across all tasks, replicating their lookup rows for every salt value.

    The salt is a row hash rather than a random number, so partitioning is deterministic across task retries.
    """
    is_hot = has_hot_key(df, keys)
    num_salts = get_shuffle_partitions(df.sparkSession) * 4
    salt = when(is_hot, pmod(F.hash(xxhash64(*spread_by)), lit(num_salts))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    # The lookup table is known to be large, so stop Spark from broadcasting it based on its compressed size.
    replicated = lookup.withColumn("_salt", all_salts).hint("merge")
    joined = df.withColumn("_salt", salt).join(replicated, [*keys, "_salt"], how)
    return joined.drop("_salt")


class KeyPrefilter:
    """Bloom filters that let most rows skip the shuffle when a lookup table is too large to broadcast.

    The lookup keys are hashed into bitmasks, in as many buckets as the broadcast threshold allows. The filters can
    prove that a key is not ``special``, or not ``wanted``. The remaining rows are returned by :meth:`doubtful` and
    must be looked up, so false positives cost time but never change the result.

    Args:
        lookup: One row for every ``key`` in the rows to be filtered.
        special: True for keys whose rows cannot pass through unchanged.
        wanted: False for keys whose rows are dropped. These keys must also be ``special``.
    """

    def __init__(
        self, lookup: DataFrame, key: str, *, special: Column, wanted: Column
    ) -> None:
        self._key, self._summary = key, None
        if (max_buckets := broadcast_limit(lookup.sparkSession) // _BUCKET_BYTES) > 0:
            self._bucket = xxhash64(key).bitwiseAND(
                2 ** (max_buckets.bit_length() - 1) - 1
            )
            bits = (
                f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
                for shift in (40, 46, 52)
            )
            self._bits = expr(" | ".join(bits))
            self._summary = lookup.groupBy(self._bucket.alias("_bucket")).agg(
                bit_or(when(special, self._bits)).alias("_special"),
                bit_or(when(wanted, self._bits)).alias("_wanted"),
            )

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not ``special``."""
        if self._summary is None:
            return df.limit(0)
        return self._where(df, isnotnull(self._key) & ~self._may_be("_special"))

    def doubtful(self, df: DataFrame) -> DataFrame:
        """Return the rows that need a lookup: their key is null, or may be both ``special`` and ``wanted``."""
        if self._summary is None:
            return df
        return self._where(
            df, isnull(self._key) | (self._may_be("_special") & self._may_be("_wanted"))
        )

    def _may_be(self, mask_col: str) -> Column:
        return zeroifnull(mask_col).bitwiseAND(self._bits).eqNullSafe(self._bits)

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        joined = df.withColumn("_bucket", self._bucket).join(
            broadcast(self._summary), "_bucket", "left"
        )
        return joined.filter(condition).drop("_bucket", "_special", "_wanted")
