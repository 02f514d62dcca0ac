"""Balanced sharding using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard owns many *virtual nodes* on a hash ring. A row maps to the first node at or after its key's hash, and moves
on clockwise while that node's shard is full. All rows in the *arc* (hash range) preceding a node follow the same probe
sequence, so placement is computed from the arc sizes. A row's rank within its arc then determines its shard and slot.
"""

import math
from collections import deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, struct, xxhash64

from tapedeck.llm.arrays import mix64
from tapedeck.llm.execution import column, unique_column_name
from tapedeck.llm.ranks import rank_in_groups
from tapedeck.session import create_small_df


class HashRing:
    """The virtual nodes of ``n_shards`` shards, in clockwise order. Adding a shard does not move existing nodes.

    Attributes:
        positions, owners: Each node's position in the signed 64-bit hash space, and the shard that owns it.
        arrival_order: The order in which the nodes' arcs are assigned. It is stable across shard counts, so
            mostly the same rows overflow.
    """

    def __init__(self, n_shards: int, virtual_nodes: int) -> None:
        replicas, owners = np.divmod(
            np.arange(n_shards * virtual_nodes, dtype=np.uint64), n_shards
        )
        positions = mix64(owners << 32 | replicas).view(np.int64)
        ring_order = np.argsort(positions)
        self.positions = positions[ring_order]
        self.owners = owners[ring_order].tolist()
        self.arrival_order = np.argsort(ring_order).tolist()

    def arc_of(self, key: Column) -> Column:
        """Return the index of the first node at or after the key's hash."""
        positions = self.positions

        def find_arcs(hashes: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(positions, hashes.to_numpy()) % len(positions)
            )

        return arrow_udf(find_arcs, "long")(xxhash64(key))

    def walk(
        self, arc_sizes: Mapping[int, int], capacities: list[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Assign all rows to shards, yielding (arc, start rank, end rank, shard, first slot) for each rank range."""
        loads = [0] * len(capacities)
        queue = deque((arc, 0, arc) for arc in self.arrival_order if arc in arc_sizes)
        while queue:
            arc, rank, node = queue.popleft()
            shard = self.owners[node]
            n_assigned = min(arc_sizes[arc] - rank, capacities[shard] - loads[shard])
            if n_assigned:
                yield arc, rank, rank + n_assigned, shard, loads[shard]
                loads[shard] += n_assigned
            if rank + n_assigned < arc_sizes[arc]:
                queue.append((arc, rank + n_assigned, (node + 1) % len(self.owners)))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key_col: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Assign every row to a shard, so that loads are bounded and few rows move when shards or rows are added.

    The result depends only on the data, not on row order or partitioning. Null keys are treated like any other key.
    Rows with the same key, including duplicate rows, get distinct slots and overflow as usual, so a hot key cannot
    break the load bound. Other columns may have any type and are only tie-breakers. Empty input yields empty output.

    Args:
        slack: The fraction by which a shard may exceed the average row count, with capacity rounded up. With no slack,
            row counts differ by at most one. Slack reduces overflow, so fewer rows move.

    Returns:
        All rows and columns of ``df``, plus ``shard`` (zero-based) and ``slot`` (zero-based and contiguous within each
        shard). Existing columns with these names are replaced.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "A ring needs at least one shard and one virtual node, and slack cannot be negative"
        )
    ring = HashRing(n_shards, virtual_nodes)
    arc_col, rank_col, range_col = (
        unique_column_name(df, prefix) for prefix in ("arc", "rank", "stretch")
    )
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    ranked_df, arc_sizes = rank_in_groups(
        df.withColumn(arc_col, ring.arc_of(column(key_col))),
        arc_col,
        hashable_cols,
        rank_col,
    )

    # Each rank range exhausts an arc or fills a shard, so the ring size bounds the number of ranges.
    rank_ranges = list(
        ring.walk(
            arc_sizes, _shard_capacities(sum(arc_sizes.values()), n_shards, slack)
        )
    )
    ranges_df = create_small_df(
        df.sparkSession,
        rank_ranges,
        "arc long, start long, end long, shard int, slot long",
    )
    rank_range = col(range_col)
    join_condition = (
        (col(arc_col) == rank_range["arc"])
        & (col(rank_col) >= rank_range["start"])
        & (col(rank_col) < rank_range["end"])
    )
    joined_df = ranked_df.join(
        broadcast(ranges_df.select(struct("*").alias(range_col))), join_condition
    )
    slot = rank_range["slot"] + col(rank_col) - rank_range["start"]
    return joined_df.withColumns({"shard": rank_range["shard"], "slot": slot}).drop(
        arc_col, rank_col, range_col
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` to a new directory, with one Parquet file per ``shard=<n>/part=<n>``.

    Reading a shard's parts in order returns its rows in slot order. Writes are parallelized by part, not by shard.
    """
    part_col = unique_column_name(sharded_df, "part")
    partitioned_df = sharded_df.withColumn(
        part_col, expr(f"slot DIV {rows_per_file}")
    ).repartition("shard", part_col)
    partitioned_df.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(path)


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(n_rows * (1 + slack) / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]
