"""Exact near-duplicate pairs and clusters, using a self-join on the Jaccard similarity of word shingles.

1. Identical texts are deduplicated into one *node*, identified by their minimum id.
2. The partition filter (:mod:`tapedeck.llm.pigeonhole`) counts all signatures and selects the ones each node probes.
   Most nodes provably have no match and are pruned at this stage.
3. Signatures that share their most typical member form a *neighbourhood*, so a text is shuffled once for all of them.
   Neighbourhoods are partitioned into *tiles* of bounded size, where candidates are verified against the actual words.
4. Each tile emits only enough edges to connect its matches, and connected components are computed from those edges.

A very large cluster of near duplicates is not expanded into all pairs. A first pass compares its members with only one
tile's worth of candidates, which connects nearly all of them. A second pass verifies every candidate pair that still
spans two components. Only :func:`jaccard_join`, which returns the pairs themselves, verifies every candidate pair of
distinct texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tapedeck.llm.arrays import (
    expand_ranges,
    label,
    min_by_label,
    flatten_lists,
    counts_to_offsets,
    counts_to_segment_ids,
    run_starts,
    slices_by_size,
)
from tapedeck.llm.blocks import Block, Blocks
from tapedeck.llm.components import connected_components
from tapedeck.llm.execution import column, materialize, unique_column_name
from tapedeck.llm.parcels import KEY_COUNT_DTYPE
from tapedeck.llm.pigeonhole import (
    LIST_LENGTHS_DTYPE,
    SIGNATURE_SCHEMA,
    PartitionFilter,
    ShingleSets,
    report_list_lengths,
)
from tapedeck.storage.scratch import (
    MaterializedData,
    create_scratch_folder,
    scratch_scope,
)

# Approximate number of shingles on each side of a tile. Each node adds a fixed overhead to its shingle count.
TILE_SHINGLES = 1 << 17
_NODE_OVERHEAD = 256

_LINK_COLUMNS = ["left_id", "right_id", "n_common", "n_union"]


@dataclass(frozen=True)
class JaccardJoin:
    """Result of a Jaccard similarity self-join. Exact duplicates are represented by their minimum id.

    Attributes:
        links: One row per similar pair of representatives: ``left_id`` (the smaller id), ``right_id``, the
            intersection size ``n_common``, the union size ``n_union``, and their ratio ``similarity``.
        members: All input rows and columns, plus ``representative_id`` and ``n_links`` (the number of other similar
            rows, including exact duplicates). Existing columns with these names are overwritten.
    """

    links: DataFrame
    members: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int | None = None,
) -> JaccardJoin:
    """Find all similar pairs of distinct texts with their exact similarity, and count the links per document.

    Shingling and options are the same as in :func:`jaccard_components`. Prefer that function if only clusters are
    needed: here, n distinct but mutually similar texts produce n * (n - 1) / 2 links. The work is distributed across
    tiles of bounded size.

    A text that is null or has no words is its own representative and has no links. A row with a null id has no links
    and no representative. Duplicate rows count as exact duplicates. Distinct texts with the same minimum id share that
    representative and its links, and each link keeps its highest similarity. Long texts are not truncated. Empty input
    produces empty output.
    """
    partition_filter = _build_partition_filter(shingle_words, threshold)
    links_folder, texts_folder = (
        create_scratch_folder(docs.sparkSession, name) for name in ("links", "texts")
    )
    with scratch_scope():
        nodes = _build_node_signatures(
            docs, partition_filter, id_col, text_col, block_bytes
        )
        links = materialize(
            _find_similar_pairs(
                nodes.filter("text IS NOT NULL"), partition_filter, tile_shingles
            ),
            links_folder,
        ).rows
        doc_counts = docs.groupBy(_digest(text_col).alias("digest")).agg(
            count(column(id_col)).alias("copies")
        )
        texts = materialize(
            nodes.filter("n_shingles > 0")
            .select("digest", "node")
            .join(doc_counts, "digest")
        ).rows
        link_counts = materialize(_count_links(texts, links), texts_folder).rows

    joined, result_col = _join_text_results(docs, link_counts, text_col)
    doc_id = column(id_col).cast("long")
    text_result = when(doc_id.isNotNull(), col(result_col))
    new_columns = {
        "representative_id": coalesce(text_result["node"], doc_id),
        "n_links": zeroifnull(text_result["n_links"]),
    }
    return JaccardJoin(links, joined.withColumns(new_columns).drop(result_col))


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int | None = None,
) -> DataFrame:
    """Cluster documents by linking every pair whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms one shingle, and long texts are not truncated. A text that is null or has no words has an empty set and
    no links. A row with a null id has no links and a null component. Duplicate rows get identical results. Components
    are labelled by id, so those of distinct texts that share an id may merge. Empty input produces empty output.

    Args:
        tile_shingles, block_bytes: Control how much data a task holds in memory. Neither affects the result. For the
            default block size, see :mod:`tapedeck.llm.blocks`.

    Returns:
        All rows and columns of ``docs``, plus ``n_shingles`` (the shingle set size) and ``component_id`` (the minimum
        id in the document's connected component). Existing columns with these names are overwritten.
    """
    texts = _components_of_texts(
        docs, shingle_words, threshold, id_col, text_col, tile_shingles, block_bytes
    )
    joined, result_col = _join_text_results(docs, texts.drop("node"), text_col)
    text_result = col(result_col)
    doc_id = column(id_col).cast("long")
    component = when(
        doc_id.isNotNull() & (text_result["n_shingles"] > 0), text_result["component"]
    ).otherwise(doc_id)
    return joined.withColumns(
        {"n_shingles": text_result["n_shingles"], "component_id": component}
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int | None = None,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the minimum id per :func:`jaccard_components` cluster.

    Rows with no words or a null id have no links, so they are all kept. The output has the same columns as ``docs``.
    """
    texts = _components_of_texts(
        docs, shingle_words, threshold, id_col, text_col, tile_shingles, block_bytes
    )
    key_col, is_first_col, row_number_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "is_first", "copy")
    )
    representatives = texts.filter("node = component").select(
        struct("node", "digest").alias(key_col), lit(True).alias(is_first_col)
    )
    # Include the id in the join key to avoid skew: exact duplicates are then spread across all tasks.
    join_key = struct(
        column(id_col).cast("long").alias("node"), _digest(text_col).alias("digest")
    )
    joined = docs.withColumn(key_col, join_key).join(representatives, key_col, "left")
    numbered = joined.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    can_link = column(id_col).isNotNull() & coalesce(
        column(text_col).rlike(r"[^\x20\x09-\x0D]"), lit(False)
    )
    return numbered.filter(
        ~can_link | (col(is_first_col) & (col(row_number_col) == 1))
    ).drop(key_col, is_first_col, row_number_col)


def _digest(text_col: str) -> Column:
    return unhex(sha2(coalesce(column(text_col), lit("")), 256))


def _join_text_results(
    docs: DataFrame, texts: DataFrame, text_col: str
) -> tuple[DataFrame, str]:
    """Left-join ``texts`` to ``docs`` on ``digest`` as a struct column. Return the DataFrame and that column's name."""
    digest_col = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "verdict")
    text_results = texts.select(
        col("digest").alias(digest_col),
        struct(*texts.drop("digest").columns).alias(result_col),
    )
    return (
        docs.withColumn(digest_col, _digest(text_col))
        .join(text_results, digest_col, "left")
        .drop(digest_col),
        result_col,
    )


def _build_partition_filter(shingle_words: int, threshold: float) -> PartitionFilter:
    if shingle_words < 1 or not 0.01 <= threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie between 0.01 and 1"
        )
    return PartitionFilter(shingle_words, Fraction(threshold).limit_denominator(10_000))


def _components_of_texts(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    id_col: str,
    text_col: str,
    tile_shingles: int,
    block_bytes: int | None,
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, ``node``, ``n_shingles`` and ``component``."""
    partition_filter = _build_partition_filter(shingle_words, threshold)
    result_folder = create_scratch_folder(docs.sparkSession, "components")
    with scratch_scope():
        nodes = _build_node_signatures(
            docs, partition_filter, id_col, text_col, block_bytes
        )
        components = _cluster_nodes(
            nodes.filter("text IS NOT NULL"), partition_filter, tile_shingles
        )
        result = _with_component(
            nodes.select("digest", "node", "n_shingles"), components
        )
        return materialize(result, result_folder).rows


def _build_node_signatures(
    docs: DataFrame,
    partition_filter: PartitionFilter,
    id_col: str,
    text_col: str,
    block_bytes: int | None,
) -> DataFrame:
    distinct_texts = docs.groupBy(_digest(text_col).alias("digest")).agg(
        F.min(column(id_col).cast("long")).alias("node"),
        first(column(text_col)).alias("text"),
    )
    blocks = Blocks.write(distinct_texts, "node", "text", block_bytes)
    schema = StructType.fromDDL(f"digest binary, node long, {SIGNATURE_SCHEMA}")

    def compute_signatures(block: Block, list_lengths: np.ndarray) -> list[pa.Table]:
        return [
            pa.table(
                [*block.rows.columns[2:], *partition_filter.sign(block, list_lengths)],
                schema.names,
            )
        ]

    list_lengths = blocks.send(
        partition_filter.count_signatures, KEY_COUNT_DTYPE
    ).answer(report_list_lengths, LIST_LENGTHS_DTYPE)
    return materialize(blocks.visit(compute_signatures, schema, list_lengths)).rows


def _cluster_nodes(
    nodes: DataFrame, partition_filter: PartitionFilter, tile_shingles: int
) -> DataFrame:
    """Return the :func:`connected_components` of the graph of all similar node pairs."""
    members = _build_neighbourhoods(nodes, tile_shingles)
    grids = _build_tile_grids(members)
    # When both sides span multiple tiles, the first pass verifies only the first grid column.
    first_pass_grids = grids.rows.withColumn(
        "columns_used", expr("if(height > 1, 1, width)")
    )
    components = connected_components(
        _verify_candidates(
            members.withColumn("component", col("node")),
            first_pass_grids,
            nodes,
            partition_filter,
        )
    )
    if not grids.metrics["unfinished"]:
        return components

    pending_members = members.join(
        grids.rows.filter("height > 1 AND width > 1").select("hub"), "hub"
    )
    unconnected = _filter_unconnected_members(pending_members, components)
    full_grids = _build_tile_grids(unconnected).rows.withColumn(
        "columns_used", col("width")
    )
    return connected_components(
        _verify_candidates(
            unconnected, full_grids, nodes, partition_filter
        ).unionByName(components)
    )


def _find_similar_pairs(
    nodes: DataFrame, partition_filter: PartitionFilter, tile_shingles: int
) -> DataFrame:
    """Return all similar node pairs, deduplicated across neighbourhoods."""
    members = _build_neighbourhoods(nodes, tile_shingles)
    grids = _build_tile_grids(members).rows.withColumn("columns_used", col("width"))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_tile_pairs(batch, partition_filter)
            for batch in _rebatch_by_tile(batches)
        )

    tiles = _partition_into_tiles(
        members.withColumn("component", col("node")), grids, nodes
    )
    pairs = tiles.mapInArrow(
        score_batches, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    )
    best_score = expr(
        "max(struct(n_common / n_union AS similarity, n_common, n_union)) AS best"
    )
    distinct_pairs = (
        pairs.groupBy("left_id", "right_id")
        .agg(best_score)
        .select("left_id", "right_id", "best.*")
    )
    return distinct_pairs.select(*_LINK_COLUMNS, "similarity")


def _count_links(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``n_links`` per text: its own ``copies`` minus one, plus the ``copies`` of every linked text."""
    weights = materialize(
        texts.groupBy(col("node").alias("other")).agg(F.sum("copies").alias("weight"))
    ).rows
    directed_edges = links.selectExpr(
        "stack(2, left_id, right_id, right_id, left_id) AS (node, other)"
    )
    weighted_degrees = (
        directed_edges.join(weights, "other")
        .groupBy("node")
        .agg(F.sum("weight").alias("partners"))
    )
    joined = texts.join(weighted_degrees, "node", "left")
    return joined.selectExpr(
        "digest", "node", "copies - 1 + zeroifnull(partners) AS n_links"
    )


def _build_neighbourhoods(nodes: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per ``hub`` and ``node``, with the node's signatures in that hub and its ``share`` of a tile side.

    A signature's hub is the minimum ``rank`` in its posting list, and typical nodes rank first. Each hub's signatures
    are then reassigned to the hub that holds the most of that hub node's own signatures, so the near duplicates of a
    text end up in the neighbourhood of the original.
    """
    rank = expr(
        "shiftleft(least(oddity, 16383L), 48) + shiftrightunsigned(xxhash64(node), 16)"
    )
    postings = nodes.select(
        "node",
        "n_shingles",
        rank.alias("rank"),
        expr("stack(2, true, probes, false, listed) AS (is_probe, signatures)"),
    ).select(
        "node",
        "n_shingles",
        "rank",
        "is_probe",
        explode("signatures").alias("signature"),
    )
    signature_stats = postings.groupBy("signature").agg(
        expr("min(rank) FILTER (WHERE NOT is_probe) AS hub"),
        expr("any(is_probe) AND min(node) < max(node) AS has_pairs"),
    )
    hubs = materialize(
        signature_stats.filter("has_pairs AND hub IS NOT NULL").select(
            "signature", "hub"
        )
    ).rows
    memberships = (
        postings.join(hubs, "signature")
        .groupBy("hub", "node", "rank", "n_shingles")
        .agg(
            expr("collect_list(if(is_probe, signature, NULL)) AS probes"),
            expr("collect_list(if(is_probe, NULL, signature)) AS listed"),
        )
    )
    memberships = materialize(memberships).rows
    primary_hubs = memberships.groupBy("rank").agg(
        expr("max(struct(size(probes) + size(listed), hub)).hub AS home")
    )
    reassigned = memberships.join(
        materialize(primary_hubs).rows.withColumnRenamed("rank", "hub"), "hub"
    )
    members = reassigned.groupBy(col("home").alias("hub"), "node").agg(
        expr("flatten(collect_list(probes)) AS probes"),
        expr("flatten(collect_list(listed)) AS listed"),
        expr("any(rank = home) AS is_hub"),
        least((F.max("n_shingles") + _NODE_OVERHEAD) / tile_shingles, lit(0.5)).alias(
            "share"
        ),
    )
    return materialize(members).rows


def _build_tile_grids(members: DataFrame) -> MaterializedData:
    """Size each hub's tile grid: ``height`` rows of probing nodes by ``width`` columns of indexed nodes."""
    grids = members.groupBy("hub").agg(
        expr("ceil(sum(share) FILTER (WHERE size(probes) > 0)) AS height"),
        expr("ceil(sum(share) FILTER (WHERE size(listed) > 0)) AS width"),
    )
    return materialize(
        grids.dropna(), unfinished=expr("count_if(height > 1 AND width > 1)")
    )


def _filter_unconnected_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members with their ``component``, keeping only signatures that could still connect two components.

    Candidate generation is symmetric, so only the node in the smaller component of a pair needs to probe.
    """
    component_sizes = materialize(components.groupBy("component").count()).rows
    labelled = _with_component(members, components).join(
        component_sizes, "component", "left"
    )
    sort_key = struct(zeroifnull("count").alias("size"), "component")
    labelled = materialize(labelled.withColumn("standing", sort_key)).rows
    hub_bounds = labelled.groupBy("hub").agg(
        expr("min(standing) FILTER (WHERE size(probes) > 0) AS least_probing"),
        expr("max(standing) FILTER (WHERE size(listed) > 0) AS greatest_listed"),
    )
    pruned = labelled.join(materialize(hub_bounds).rows, "hub").selectExpr(
        *("hub", "node", "component", "is_hub", "share"),
        "if(standing < greatest_listed, probes, array()) AS probes",
        "if(standing > least_probing, listed, array()) AS listed",
    )
    return materialize(pruned.filter("size(probes) + size(listed) > 0")).rows


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _verify_candidates(
    members: DataFrame,
    grids: DataFrame,
    nodes: DataFrame,
    partition_filter: PartitionFilter,
) -> DataFrame:
    """Verify candidate pairs in each tile and return edges that connect the matching components."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_tiles(batch, partition_filter)
            for batch in _rebatch_by_tile(batches)
        )

    return _partition_into_tiles(members, grids, nodes).mapInArrow(
        verify_batches, "node long, component long"
    )


def _partition_into_tiles(
    members: DataFrame, grids: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Replicate each member's text across its grid row and column, then repartition and sort by tile."""
    # Force a sort-merge join: near duplicates compress so well that Spark might broadcast them based on size on disk.
    texts = nodes.select("node", "n_shingles", "text").hint("merge")
    assignments = (
        members.join(grids, "hub")
        .withColumn("row", expr("pmod(xxhash64(node), height)"))
        .withColumn("col", expr("if(is_hub, 0, pmod(xxhash64(node, hub), width))"))
        .join(texts, "node")
    )
    row_cells_sql = "if(size(probes) > 0, sequence(row * width, row * width + columns_used - 1), array())"
    column_cells_sql = "if(size(listed) > 0 AND col < columns_used, sequence(col, height * width - 1, width), array())"
    tiled = assignments.withColumn(
        "cell", expr(f"explode(array_union({row_cells_sql}, {column_cells_sql}))")
    ).selectExpr(
        "xxhash64(hub, cell) AS tile",
        *("component", "n_shingles", "text"),
        "if(cell DIV width = row, probes, array()) AS probes",
        "if(cell % width = col, listed, array()) AS listed",
    )
    return tiled.repartition("tile").sortWithinPartitions("tile")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that small tiles are processed together and no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tile_starts = np.flatnonzero(run_starts(combined["tile"].to_numpy()))
        tile_sizes = np.add.reduceat(
            combined["n_shingles"].to_numpy() + _NODE_OVERHEAD, tile_starts
        )
        *complete_slices, last_slice = slices_by_size(tile_sizes, TILE_SHINGLES // 4)
        yield from (
            combined[tile_starts[tile_slice.start] : tile_starts[tile_slice.stop]]
            for tile_slice in complete_slices
        )
        pending = [combined[tile_starts[last_slice.start] :]]
    yield from pending


def _verify_tiles(
    batch: pa.RecordBatch, partition_filter: PartitionFilter
) -> pa.RecordBatch:
    """Compare each row with the rows indexed under its probe signatures, skipping pairs that are already connected.

    The edges depend only on each tile's content, so a retried task's output is consistent with earlier attempts.
    """
    shingle_sets = ShingleSets.exact(batch["text"], partition_filter.width)
    sizes = shingle_sets.sizes
    components = batch["component"].to_numpy()
    cluster_ids = label(
        np.column_stack([batch["tile"].to_numpy(), components]).view("V16").ravel()
    ).copy()
    shingle_mask = np.zeros(shingle_sets.values.max() + 1, bool)

    def merge_matching_clusters(row: int, candidates: np.ndarray) -> None:
        candidates = candidates[cluster_ids[candidates] != cluster_ids[row]]
        if len(candidates):
            n_common = _count_marked(shingle_sets, candidates, shingle_mask)
            should_merge = np.zeros(len(cluster_ids), bool)
            should_merge[
                cluster_ids[
                    candidates[
                        partition_filter.are_similar(
                            n_common, sizes[row], sizes[candidates]
                        )
                    ]
                ]
            ] = True
            cluster_ids[should_merge[cluster_ids]] = cluster_ids[row]

    for row, candidates in _iter_candidates(batch):
        passes_size_filter = partition_filter.are_similar(
            np.minimum(sizes[row], sizes[candidates]), sizes[row], sizes[candidates]
        )
        if len(
            candidates := candidates[
                passes_size_filter & (cluster_ids[candidates] != cluster_ids[row])
            ]
        ):
            row_shingles = shingle_sets.values[
                shingle_sets.offsets[row] : shingle_sets.offsets[row + 1]
            ]
            # A single match merges a whole cluster, so try one candidate per cluster before the rest.
            first_per_cluster = np.unique(cluster_ids[candidates], return_index=True)[1]
            shingle_mask[row_shingles] = True
            merge_matching_clusters(row, candidates[first_per_cluster])
            merge_matching_clusters(row, np.delete(candidates, first_per_cluster))
            shingle_mask[row_shingles] = False
    min_components = min_by_label(cluster_ids, components)
    return pa.record_batch(
        {
            "node": components[components != min_components],
            "component": min_components[components != min_components],
        }
    )


def _score_tile_pairs(
    batch: pa.RecordBatch, partition_filter: PartitionFilter
) -> pa.RecordBatch:
    """Return the similar candidate pairs. Candidates are symmetric, so a pair is scored only from its smaller node id."""
    shingle_sets = ShingleSets.exact(batch["text"], partition_filter.width)
    sizes = shingle_sets.sizes
    nodes = batch["component"].to_numpy()
    shingle_mask = np.zeros(shingle_sets.values.max() + 1, bool)
    matches = [np.zeros((len(_LINK_COLUMNS), 0), np.int64)]
    for row, candidates in _iter_candidates(batch):
        if len(candidates := candidates[nodes[candidates] > nodes[row]]):
            row_shingles = shingle_sets.values[
                shingle_sets.offsets[row] : shingle_sets.offsets[row + 1]
            ]
            shingle_mask[row_shingles] = True
            n_common = _count_marked(shingle_sets, candidates, shingle_mask)
            shingle_mask[row_shingles] = False
            n_union = sizes[row] + sizes[candidates] - n_common
            pairs = np.array(
                [
                    np.full(len(candidates), nodes[row]),
                    nodes[candidates],
                    n_common,
                    n_union,
                ]
            )
            matches.append(
                pairs[
                    :,
                    partition_filter.are_similar(
                        n_common, sizes[row], sizes[candidates]
                    ),
                ]
            )
    return pa.record_batch(list(np.concatenate(matches, axis=1)), _LINK_COLUMNS)


def _count_marked(
    shingle_sets: ShingleSets, row_indices: np.ndarray, shingle_mask: np.ndarray
) -> np.ndarray:
    """Count the shingles flagged in ``shingle_mask`` for each set in ``row_indices``."""
    starts = shingle_sets.offsets[row_indices]
    sizes = shingle_sets.offsets[row_indices + 1] - starts
    return np.add.reduceat(
        shingle_mask[shingle_sets.values[expand_ranges(starts, sizes)]],
        counts_to_offsets(sizes)[:-1],
        dtype=np.int64,
    )


def _iter_candidates(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probing row with the rows in the same tile that are indexed under any of its probe signatures."""
    tile_ids = batch["tile"].to_numpy()
    (index_keys, index_counts), (probe_keys, probe_counts) = flatten_lists(
        batch["listed"]
    ), flatten_lists(batch["probes"])
    index_keys = index_keys ^ np.repeat(tile_ids, index_counts)
    probe_keys = probe_keys ^ np.repeat(tile_ids, probe_counts)
    order = np.argsort(index_keys)
    index_keys = index_keys[order]
    index_rows = counts_to_segment_ids(index_counts)[order]
    starts = np.searchsorted(index_keys, probe_keys)
    lengths = np.searchsorted(index_keys, probe_keys, "right") - starts
    offsets = counts_to_offsets(probe_counts)
    for row in np.flatnonzero(probe_counts).tolist():
        probe_slice = slice(offsets[row], offsets[row + 1])
        yield row, np.flatnonzero(
            np.bincount(
                index_rows[expand_ranges(starts[probe_slice], lengths[probe_slice])]
            )
        )
