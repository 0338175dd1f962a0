"""Exact n-gram Jaccard join, computed as a blocked product of the document-shingle matrix and its transpose.

Identical shingle sets share one row. Candidate rows are grouped and split into blocks (`incidence`), and each
task multiplies one tile (a pair of blocks) at a time (`block_product`).

All three public functions use the full text and ignore columns other than `doc_id` and `text`. A text that is
null or has no words has an empty shingle set and matches nothing. Rows with duplicate or null ids are treated
as regular documents. Empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from tickloom.llm.block_product import label_components, find_similar_rows
from tickloom.llm.corpus import deduplicate_by_key
from tickloom.llm.incidence import (
    SimilarityConfig,
    identity,
    build_matrix_rows,
    n_blocks,
    build_candidate_groups,
    prefix_filter_sets,
    shingle_documents,
    size_bounds,
    within_size_bounds,
)
from tickloom.operators.components import connected_components
from tickloom.operators.rows import join_aggregate_skew_safe
from tickloom.workspace import materialize, materialize_result


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    `component_id` is null only if every id in the component is null.
    """
    return materialize_result(
        docs.sparkSession, lambda: _cluster_documents(docs, config)
    ).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, unchanged. Rows with the same id and text are kept once."""

    def find_representatives() -> DataFrame:
        return (
            _cluster_documents(docs, config)
            .filter(col("document") == col("keeper"))
            .select("keeper")
            .distinct()
        )

    return deduplicate_by_key(
        docs, identity(), materialize_result(docs.sparkSession, find_representatives)
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest document id. Pairs have `left_id` <= `right_id`, `overlap` and
    `jaccard`; the mapping has `doc_id`, `n_shingles` and `set_id`. The number of pairs is quadratic in the
    number of distinct near-duplicates, so prefer `group_near_duplicates` when only clusters are needed.
    """
    shingle_sets = shingle_documents(docs, config)
    candidate_sets, exclusive_pairs = prefix_filter_sets(shingle_sets, config)
    rows = build_matrix_rows(docs, candidate_sets, config)
    members = build_candidate_groups(rows, exclusive_pairs, config).withColumn(
        "node", col("row")
    )
    pairs = _with_sets(_build_cross_tiles(members, members, config), rows).applyInArrow(
        lambda tile: _compute_tile_pairs(tile, config.percent),
        "left_row bigint, right_row bigint, left_id bigint, right_id bigint, overlap bigint, jaccard double",
    )
    ids = sort_array(array("left_id", "right_id"))
    edges = pairs.distinct().select(
        ids[0].alias("left_id"), ids[1].alias("right_id"), "overlap", "jaccard"
    )
    membership = _with_representatives(
        shingle_sets, candidate_sets.select("digest", col("document").alias("keeper"))
    ).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("set_id"),
    )
    return edges, membership


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `document` key, shingle set `size` and `keeper`, the minimum document key in its cluster."""
    shingle_sets = shingle_documents(docs, config)
    candidate_sets, exclusive_pairs = prefix_filter_sets(shingle_sets, config)
    rows = build_matrix_rows(docs, candidate_sets, config)
    roots = connected_components(
        _find_spanning_edges(rows, exclusive_pairs, config)
    ).withColumnRenamed("node", "row")
    clustered = candidate_sets.join(roots, "row", "left").select(
        "digest", "document", coalesce("root", "row").alias("root")
    )
    representatives = join_aggregate_skew_safe(
        clustered,
        clustered.groupBy("root").agg(F.min("document").alias("keeper")),
        ["root"],
    )
    return _with_representatives(
        shingle_sets, representatives.select("digest", "keeper")
    )


def _with_representatives(
    shingle_sets: DataFrame, representatives: DataFrame
) -> DataFrame:
    representative = coalesce("keeper", "document").alias("keeper")
    return shingle_sets.join(representatives, "digest", "left").select(
        "document", "size", representative
    )


def _find_spanning_edges(
    rows: DataFrame, exclusive_pairs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges that give the same connected components as the full similarity graph.

    The first pass adds the hub to each block and multiplies the block by itself. This resolves single-block
    candidate groups and connects nearly every row of a large near-duplicate cluster to its hub. Two rows
    connected to the hub need no comparison, so only the remaining rows are multiplied by the other blocks.
    """
    members = _with_block_counts(
        build_candidate_groups(rows, exclusive_pairs, config), config
    )
    is_hub = col("row") == col("hub")

    def compute_edges(tiles: DataFrame) -> DataFrame:
        return _with_sets(tiles, rows).applyInArrow(
            lambda tile: _compute_star_edges(tile, config.percent),
            "hub bigint, node bigint, root bigint",
        )

    block_ids = when(is_hub, _all_blocks("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    diagonal_tiles = (
        members.withColumn("down", explode(block_ids))
        .withColumns({"band": lit(0), "across": col("down"), "node": col("row")})
        .withColumns({"on_left": lit(True), "on_right": lit(True)})
    )
    diagonal_edges = materialize(compute_edges(diagonal_tiles))
    connected_to_hub = diagonal_edges.filter(col("root") == col("hub")).select(
        "hub", col("node").alias("row"), "root"
    )
    multi_block_members = materialize(
        members.filter(col("blocks") > 1)
        .join(connected_to_hub, ["hub", "row"], "left")
        .select(*members.columns, coalesce("root", "row").alias("node"))
    )
    # Usually few rows remain unconnected. Materialize so Spark knows this, or it shuffles all shingle sets for the join.
    cross_tiles = materialize(
        _build_cross_tiles(
            multi_block_members.filter(col("node") != col("hub")),
            multi_block_members,
            config,
        )
    )
    return diagonal_edges.unionByName(compute_edges(cross_tiles)).select("node", "root")


def _with_block_counts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add each candidate group's block count as `blocks`. Single-row groups contain no pairs and are dropped."""
    counts = members.groupBy("hub").agg(
        count("*").alias("n_rows"), n_blocks(config).alias("blocks")
    )
    return materialize(
        join_aggregate_skew_safe(
            members, counts.filter(col("n_rows") > 1).drop("n_rows"), ["hub"]
        )
    )


def _build_cross_tiles(
    probe_rows: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build the tiles that compare probe rows with the members of their group that pass the length filter.

    Probe rows are banded by how much smaller a matching set must be. An outlier in a large group can only
    match the group's few smallest rows, so its band is never compared with most of the group.
    """
    size_gap = greatest(col("size") - col("reach"), lit(0))
    banded = probe_rows.withColumn("band", length(F.bin(2 * size_gap)))
    band_keys = ["hub", "band"]
    bands = materialize(
        banded.groupBy(*band_keys).agg(n_blocks(config).alias("height"), *size_bounds())
    )
    # Without the rebalance, Spark would keep a skewed group in one task to avoid the next shuffle.
    candidates = (
        members.join(bands, "hub").filter(within_size_bounds()).hint("rebalance")
    )
    grids = materialize(
        candidates.groupBy(*bands.columns).agg(n_blocks(config).alias("width"))
    )

    def assign_tiles(
        rows: DataFrame, tile_row: Column, tile_col: Column, on_left: bool
    ) -> DataFrame:
        assignments = rows.select(
            *band_keys, "row", "node", tile_row.alias("down"), tile_col.alias("across")
        )
        return assignments.withColumns(
            {"on_left": lit(on_left), "on_right": lit(not on_left)}
        )

    left = assign_tiles(
        banded.join(grids, band_keys),
        _assign_block("height"),
        explode(_all_blocks("width")),
        on_left=True,
    )
    right = members.join(grids, "hub").filter(within_size_bounds())
    return left.unionByName(
        assign_tiles(
            right, explode(_all_blocks("height")), _assign_block("width"), on_left=False
        )
    )


def _assign_block(count_col: str) -> Column:
    return pmod(xxhash64("row"), count_col).cast("int")


def _all_blocks(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _with_sets(tiles: DataFrame, rows: DataFrame) -> GroupedData:
    """Join in each row's shingles and group by tile. `node` is the node that a row is already connected to."""
    assignments = tiles.select(
        "hub", "band", "down", "across", "row", "node", "on_left", "on_right"
    )
    shingle_sets = rows.select(
        "row", col("document.doc_id").cast("bigint").alias("doc_id"), "size", "shingles"
    )
    return assignments.join(shingle_sets, "row").groupBy(
        "hub", "band", "down", "across"
    )


def _multiply_tile(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left_idx, right_idx = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    return find_similar_rows(
        tile["shingles"].combine_chunks(), left_idx, right_idx, percent
    )


def _compute_star_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Reduce a tile's edges to at most one per node: to the hub if connected, else to its component's minimum node."""
    left_idx, right_idx, _ = _multiply_tile(tile, percent)
    hub = tile["hub"][0].as_py()
    nodes, row_to_node = np.unique(tile["node"].to_numpy(), return_inverse=True)
    roots = nodes[
        label_components(len(nodes), row_to_node[left_idx], row_to_node[right_idx])
    ]
    roots[np.isin(roots, roots[nodes == hub])] = hub
    is_non_root = nodes != roots
    return pa.table(
        {
            "hub": np.full(is_non_root.sum(), hub),
            "node": nodes[is_non_root],
            "root": roots[is_non_root],
        }
    )


def _compute_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    left_idx, right_idx, overlaps = _multiply_tile(tile, percent)
    row_ids = tile["row"].to_numpy()
    sizes = tile["size"].to_numpy()
    pairs = {
        "left_row": row_ids[left_idx],
        "right_row": row_ids[right_idx],
        "left_id": tile["doc_id"].take(left_idx),
        "right_id": tile["doc_id"].take(right_idx),
        "overlap": overlaps,
        "jaccard": overlaps / (sizes[left_idx] + sizes[right_idx] - overlaps),
    }
    return pa.table(pairs).filter(row_ids[left_idx] < row_ids[right_idx])
