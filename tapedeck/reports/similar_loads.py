"""Detect near-duplicate loads.

Similarity is the Jaccard index of two loads' payload sets. Identical loads are first deduplicated to one
representative. MinHash LSH banding (Broder 1997; Indyk and Motwani 1998) then generates candidate pairs of
representatives. Each pair is verified against the full sets, so reported similarities are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    to_json,
    xxhash64,
)

from tapedeck.operators.joins import lookup_join
from tapedeck.session import get_shuffle_partitions
from tapedeck.spec import LOAD_KEY, FeedSpec
from tapedeck.storage.scratch import MaterializedData, store

# A pair becomes a candidate with probability 1 - (1 - 0.8^5)^16 = 0.998 at similarity 0.8, and 0.005 at 0.2.
MIN_SIMILARITY = 0.8
BANDS = 16
HASHES_PER_BAND = 5

# Approximate limit on how many loads from the same bucket each load is paired with in one task.
_TILE_SIZE = 256
# Payload sets are compared in shards of one to four times this size.
_SHARD_SIZE = 512


def find_similar_loads(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return similar pairs (``first_load`` < ``second_load``) with their ``similarity``.

    Identical loads are always detected.
    """
    payload_hash = xxhash64(to_json(array(*spec.payload)))
    records = store(
        bronze.select(col(LOAD_KEY).alias("load"), payload_hash.alias("payload"))
    ).rows
    loads = store(_signatures(records))
    groups = loads.rows.groupBy("content", "bands").agg(
        F.min("load").alias("load"), count("*").alias("members")
    )

    candidates = store(_find_bucket_collisions(groups))
    scored = _compute_exact_similarity(
        _generate_candidate_pairs(candidates.rows), _shard_payloads(records, candidates)
    )
    identical = groups.filter("members > 1").selectExpr(
        "content AS left_content", "content", "1d AS similarity"
    )
    return _expand_to_load_pairs(
        scored.filter(col("similarity") >= MIN_SIMILARITY).union(identical), loads
    )


def _signatures(records: DataFrame) -> DataFrame:
    """Compute each load's ``content`` (payload set size and fingerprint) and one hash per MinHash band."""
    content_sql = "struct(count(*) AS size, bit_xor(payload) AS a, bit_xor(xxhash64(payload)) AS b) AS content"
    fingerprints = records.distinct().groupBy("load").agg(expr(content_sql))
    # Duplicates do not affect a minimum, so compute the MinHashes while each load's records are still co-located.
    minhashes = [
        f"min(xxhash64({seed}, payload))" for seed in range(BANDS * HASHES_PER_BAND)
    ]
    bands = [
        f"xxhash64({band}, {', '.join(minhashes[band::BANDS])})"
        for band in range(BANDS)
    ]
    return fingerprints.join(
        records.groupBy("load").agg(expr(f"array({', '.join(bands)}) AS bands")), "load"
    )


def _find_bucket_collisions(groups: DataFrame) -> DataFrame:
    """Return one row per load and ``band`` whose ``bucket`` has other loads, with the bucket's number of ``tiles``."""
    members = groups.selectExpr(
        "load", "content", "bands", "posexplode(bands) AS (band, bucket)"
    )
    bucket_sizes = members.groupBy("bucket").count()
    shared_buckets = bucket_sizes.filter("count > 1").selectExpr(
        "bucket", f"count DIV {_TILE_SIZE} + 1 AS tiles"
    )
    return lookup_join(members, shared_buckets, "bucket", spread_by="load")


def _generate_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return pairs that share a band and are close enough in size to meet the similarity threshold.

    Each pair is emitted once, for its first shared band. Skewed buckets are salted into tiles, which distributes
    their pairs across tasks without dropping any.
    """
    load_struct = "struct(load, content, bands)"
    left = candidates.selectExpr(
        "bucket", "band", f"{load_struct} AS l", "pmod(hash(load), tiles) AS tile"
    )
    right = candidates.selectExpr(
        "bucket", f"{load_struct} AS r", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    return (
        _repartition_for_join(left, "bucket", "tile")
        .join(right.hint("merge"), ["bucket", "tile"])
        .filter("l.load < r.load")
        .filter(
            f"least(l.content.size, r.content.size) / greatest(l.content.size, r.content.size) >= {MIN_SIMILARITY}d"
        )
        .filter("NOT arrays_overlap(slice(l.bands, 1, band), slice(r.bands, 1, band))")
        .selectExpr(
            "l.load AS left_load",
            "r.load AS load",
            "l.content AS left_content",
            "r.content AS content",
        )
    )


def _shard_payloads(
    records: DataFrame, candidates: MaterializedData
) -> MaterializedData:
    """Hash-partition each candidate's set of ``payloads`` into a power-of-two number of ``shards``.

    Similar loads differ in size by less than a factor of two, so each is sharded twice: at its own shard count, and
    at half that count for comparison with smaller loads.
    """
    shard_counts = candidates.rows.selectExpr(
        "load", f"{_shard_count_sql('content.size')} AS own"
    ).distinct()
    joined = lookup_join(
        records,
        shard_counts,
        "load",
        size_bound=candidates.byte_count,
        spread_by="payload",
    )
    rows = joined.selectExpr(
        "load",
        "payload",
        "explode(array_distinct(array(own, greatest(own DIV 2, 1)))) AS shards",
    )
    shards = rows.groupBy("load", "shards", expr("pmod(payload, shards) AS shard"))
    return store(shards.agg(collect_set("payload").alias("payloads")))


def _compute_exact_similarity(
    candidate_pairs: DataFrame, shards: MaterializedData
) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each candidate pair of payload sets."""

    def join_payloads(
        probes: DataFrame, load_col: str, output_col: str, salt_col: str
    ) -> DataFrame:
        sets = shards.rows.withColumnsRenamed(
            {"load": load_col, "payloads": output_col}
        )
        return lookup_join(
            probes,
            sets,
            [load_col, "shards", "shard"],
            size_bound=shards.byte_count,
            spread_by=salt_col,
        )

    pairs = candidate_pairs.withColumn(
        "shards", expr(_shard_count_sql("least(left_content.size, content.size)"))
    )
    probes = pairs.selectExpr("*", "explode(sequence(0L, shards - 1)) AS shard")
    joined = join_payloads(
        join_payloads(probes, "left_load", "ours", "load"),
        "load",
        "theirs",
        "left_load",
    )
    overlaps = joined.groupBy("left_content", "content").agg(
        expr("sum(size(array_intersect(ours, theirs))) AS n")
    )
    return overlaps.selectExpr(
        "left_content",
        "content",
        "n / (left_content.size + content.size - n) AS similarity",
    )


def _expand_to_load_pairs(pairs: DataFrame, loads: MaterializedData) -> DataFrame:
    """Expand pairs of content fingerprints into all pairs of loads with those fingerprints."""
    left_loads = loads.rows.selectExpr("load AS one", "content AS left_content")
    left_matches = _repartition_for_join(
        lookup_join(left_loads, pairs, "left_content", spread_by="one"), "one"
    )
    right_loads = loads.rows.selectExpr("load AS other", "content")
    return (
        lookup_join(
            left_matches,
            right_loads,
            "content",
            size_bound=loads.byte_count,
            spread_by="one",
        )
        .filter("left_content <> content OR one < other")
        .selectExpr(
            "least(one, other) AS first_load",
            "greatest(one, other) AS second_load",
            "similarity",
        )
    )


def _shard_count_sql(size: str) -> str:
    return f"shiftleft(1L, int(log2(greatest({size} DIV {_SHARD_SIZE}, 1))))"


def _repartition_for_join(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out join, which Spark would otherwise run in one task because the input is small."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
