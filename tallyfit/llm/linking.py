"""Cluster similar sets from candidate buckets without enumerating all pairs in a bucket.

Sets are compared in tiles of bounded size. Each tile computes exact similarities and returns a
spanning forest, so it never emits more edges than it has rows. There are three steps:

1. Identical sets are linked by digest and deduplicated to one representative.
2. Buckets with the same pivot (smallest node) are compared together. Most fit in one tile and need
   no further work. The rest are hash-partitioned into tiles with the pivot replicated to each,
   which is enough to connect a large cluster of near-duplicates in linear time.
3. Split buckets that still span several components get an exact search. Prefix filtering prunes
   sets that only share boilerplate, and the largest component is not compared with itself again.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyfit.llm.components import connected_components
from tallyfit.llm.joins import broadcast_if_small, join_group_aggregates
from tallyfit.sources.tables import materialize

# Approximate limits on the sets and elements per block. A tile consists of one or two blocks.
BLOCK_SETS = 512
MAX_BLOCK_ELEMENTS = 1 << 19
MAX_MATRIX_CELLS = 1 << 22


def to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to the exact fraction that its decimal digits represent."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def group_similar_sets(
    summaries_df: DataFrame,
    get_buckets: Callable[[DataFrame], DataFrame],
    get_sets: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> DataFrame:
    """Cluster similar sets, returning ``node, size, component_id, kept`` for each input row.

    ``summaries_df`` is a materialized table with columns ``node, size, digest``. Two sets are
    linked if they share a bucket and their Jaccard similarity is at least ``threshold``.
    ``get_buckets`` maps summaries to ``bucket, node, size`` rows, and ``get_sets`` maps nodes to
    ``node, members`` rows. Empty sets and null nodes are never linked.
    """
    valid_df = summaries_df.filter("node IS NOT NULL AND size > 0")
    duplicates_df = _with_pivot(valid_df.select("digest", "node"), "digest").filter(
        "node != pivot"
    )
    duplicates_df = materialize(duplicates_df, "copies")
    distinct_df = valid_df.join(
        broadcast_if_small(duplicates_df), ["node", "digest"], "anti"
    )
    buckets_df = materialize(_with_pivot(get_buckets(distinct_df), "bucket"), "buckets")
    sets_df = _materialize_sets(get_sets, buckets_df.select("node").distinct())

    candidates_df = buckets_df.select("pivot", "node", "size").distinct()
    block_counts_df = candidates_df.groupBy("pivot").agg(
        _num_blocks(F.sum(_set_cost())).alias("blocks")
    )
    split_pivots_df = broadcast_if_small(
        materialize(block_counts_df.filter("blocks > 1"), "dealt")
    )
    edges_df = _find_tile_edges(
        _build_pivot_tiles(candidates_df, split_pivots_df), sets_df, threshold
    )
    components_df = connected_components(
        edges_df.union(duplicates_df.select("node", "pivot"))
    )

    if not split_pivots_df.isEmpty():
        components_df = _merge_components(
            buckets_df.join(split_pivots_df, "pivot", "semi"),
            components_df,
            sets_df,
            threshold,
        )
    return _with_component_labels(summaries_df, components_df).selectExpr(
        "node", "size", "label AS component_id", "label <=> node AS kept"
    )


def build_prefix_index(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index ``member, node, size`` in which any two similar sets share a member.

    With members ordered by ascending frequency, similar sets must overlap within the first
    ``size - ceil(threshold * size) + 1`` members of each (Chaudhuri et al., 2006). Members unique
    to one set sort first, so they count towards its prefix length but are not indexed.
    """
    postings_df = sets_df.select(
        "node", size("members").alias("size"), "members"
    ).select("node", "size", explode("members").alias("member"))
    frequencies_df = (
        postings_df.groupBy("member").agg(count("*").alias("sets")).filter("sets > 1")
    )
    members_by_frequency = sort_array(collect_list(struct("sets", "member")))["member"]
    grouped_by_node = join_group_aggregates(
        postings_df, frequencies_df, ["member"]
    ).groupBy("node", "size")
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = expr(
        f"(size * {numerator}L + {denominator - 1}) div {denominator}"
    ).cast("int")
    prefix = F.slice("shared", 1, greatest(size("shared") - min_overlap + 1, lit(0)))
    return grouped_by_node.agg(members_by_frequency.alias("shared")).select(
        explode(prefix).alias("member"), "node", "size"
    )


def _with_pivot(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is shared by multiple nodes, adding the smallest node as ``pivot``."""
    bounds_df = rows.groupBy(key).agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return join_group_aggregates(
        rows, bounds_df.filter("pivot < last").drop("last"), [key]
    )


def _materialize_sets(
    get_sets: Callable[[DataFrame], DataFrame], nodes_df: DataFrame
) -> DataFrame:
    """Materialize the nodes' sets, shuffling to deduplicate only if a node has multiple rows."""
    nodes_df = broadcast_if_small(materialize(nodes_df, "candidates"))
    sets_df = materialize(get_sets(nodes_df), "sets")
    return (
        sets_df
        if sets_df.count() == nodes_df.count()
        else materialize(sets_df.distinct(), "sets")
    )


def _set_cost() -> Column:
    return greatest(col("size").cast("long"), lit(MAX_BLOCK_ELEMENTS // BLOCK_SETS))


def _num_blocks(total_cost: Column) -> Column:
    return ceil(total_cost / MAX_BLOCK_ELEMENTS)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _with_component_labels(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    return rows.join(components_df, "node", "left").withColumn(
        "label", coalesce("parent", "node")
    )


def _build_pivot_tiles(
    candidates_df: DataFrame, split_pivots_df: DataFrame
) -> DataFrame:
    num_blocks = coalesce("blocks", lit(1))
    all_blocks = sequence(lit(0).cast("long"), num_blocks - 1)
    hashed_block = array(_assign_block(num_blocks))
    target_blocks = when(col("node") == col("pivot"), all_blocks).otherwise(
        hashed_block
    )
    assignments_df = candidates_df.join(split_pivots_df, "pivot", "left").withColumn(
        "block", explode(target_blocks)
    )
    return assignments_df.selectExpr(
        "array(pivot, block) AS tile", "node", "node AS label"
    )


def _merge_components(
    buckets_df: DataFrame,
    components_df: DataFrame,
    sets_df: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Merge components connected by any pair of similar sets among the nodes in ``buckets_df``."""
    labelled_df = _with_component_labels(buckets_df, components_df)
    bucket_flags_df = labelled_df.groupBy("bucket").agg(
        (F.min("label") < F.max("label")).alias("is_mixed")
    )
    unresolved_df = (
        join_group_aggregates(
            buckets_df, bucket_flags_df.filter("is_mixed"), ["bucket"]
        )
        .select("node")
        .distinct()
    )
    unresolved_df = broadcast_if_small(materialize(unresolved_df, "unsettled"))
    prefixes_df = build_prefix_index(
        sets_df.join(unresolved_df, "node", "semi"), threshold
    )
    prefixes_df = materialize(
        _with_component_labels(prefixes_df, components_df), "prefixes"
    )
    edges_df = materialize(
        _find_tile_edges(_build_cross_group_tiles(prefixes_df), sets_df, threshold),
        "links",
    )
    return (
        components_df
        if edges_df.isEmpty()
        else connected_components(components_df.union(edges_df))
    )


def _build_cross_group_tiles(prefixes_df: DataFrame) -> DataFrame:
    """Build tiles covering every pair of sets from different components that share a prefix member.

    For each member, sets in the largest component go to inner blocks and all others to outer
    blocks. A tile is a pair of blocks, at least one of which is outer.
    """
    costs_df = prefixes_df.groupBy("member", "label").agg(
        F.sum(_set_cost()).alias("load")
    )
    layout_df = costs_df.groupBy("member").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        _num_blocks(F.max("load")).alias("inner"),
        _num_blocks(F.sum("load") - F.max("load")).alias("outer"),
    )
    num_inner = col("inner")
    num_outer = col("outer")
    is_inner = col("label") == col("largest")
    block = when(is_inner, num_outer + _assign_block(num_inner)).otherwise(
        _assign_block(num_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        join_group_aggregates(prefixes_df, layout_df.filter(num_outer > 0), ["member"])
        .select(
            "member",
            "node",
            "label",
            block.alias("own"),
            explode(paired_blocks).alias("other"),
        )
        .filter("own != other")
        .withColumn(
            "tile", expr("array(member, least(own, other), greatest(own, other))")
        )
    )


def _find_tile_edges(
    assignments_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges between the labels of similar sets, given ``tile, node, label`` rows."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        is_candidate, is_similar = _find_similar_pairs(
            tile["members"].combine_chunks(), threshold
        )
        labels = labels[is_candidate]
        roots = _find_component_roots(is_similar, labels)
        return pa.table(
            {"node": labels[roots < labels], "parent": roots[roots < labels]}
        )

    grouped_by_tile = (
        assignments_df.join(sets_df, "node")
        .select("tile", "label", "members")
        .groupBy("tile")
    )
    return grouped_by_tile.applyInArrow(
        build_spanning_forest, "node bigint, parent bigint"
    )


def _find_similar_pairs(
    sets: pa.ListArray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of candidate sets and a boolean matrix marking the similar pairs among them.

    A set is a candidate if its overlap with the union of all other sets can meet the threshold.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    member_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    is_shared = np.bincount(member_ids) > 1
    is_candidate = (
        denominator * np.bincount(set_ids[is_shared[member_ids]], minlength=len(sets))
        >= numerator * sizes
    )
    entry_mask = is_shared[member_ids] & is_candidate[set_ids]
    row_idx = np.cumsum(is_candidate)[set_ids[entry_mask]] - 1
    col_idx = np.cumsum(is_shared)[member_ids[entry_mask]] - 1

    sizes = sizes[is_candidate]
    num_cols = int(is_shared.sum())
    overlap = np.zeros((len(sizes),) * 2, np.int64)
    batch_size = MAX_MATRIX_CELLS // max(1, len(sizes))
    for start in range(0, num_cols, batch_size):
        in_batch = (col_idx >= start) & (col_idx < start + batch_size)
        incidence = np.zeros(
            (len(sizes), min(batch_size, num_cols - start)), np.float32
        )
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return is_candidate, denominator * overlap >= numerator * (
        sizes[:, None] + sizes - overlap
    )


def _find_component_roots(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    roots = labels.copy()
    is_unvisited = np.ones(len(labels), bool)
    for start in np.argsort(labels):
        frontier = [start] if is_unvisited[start] else []
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = labels[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots
