"""Connected components of an edge list, computed using only joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tallyfit.llm.joins import join_group_aggregates
from tallyfit.sources.tables import materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given edges ``node, parent``, return each node with its component's root as ``parent``.

    The root is the smallest node in the component and has no row of its own. Each iteration links
    a node to its smallest neighbour, shortcuts parents to grandparents and rewires the remaining
    edges (Liu and Tarjan, 2019), halving path lengths. Each iteration is materialized to shared
    storage to truncate the lineage.
    """
    node = col("node")
    parent = col("parent")
    min_neighbour = col("least")
    edges_df = materialize(_orient_edges(input_edges_df, node, parent), "links")
    while True:
        min_neighbours_df = edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        grandparents_df = min_neighbours_df.select(
            node.alias("parent"), min_neighbour.alias("grandparent")
        )
        joined_df = join_group_aggregates(
            join_group_aggregates(edges_df, min_neighbours_df, ["node"]),
            grandparents_df,
            ["parent"],
            "left",
        )
        rewired_df = _orient_edges(
            joined_df,
            when(parent == min_neighbour, node).otherwise(min_neighbour),
            coalesce("grandparent", "parent"),
            ((parent != min_neighbour) | col("grandparent").isNotNull()).alias("moved"),
        )
        deduplicated_df = rewired_df.groupBy("node", "parent").agg(
            F.max("moved").alias("moved")
        )
        edges_df = materialize(deduplicated_df, "links")
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return df.filter(src != dst).select(*endpoints, *extra_cols)
