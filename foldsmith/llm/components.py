"""Connected components of an edge list (Liu and Tarjan, SOSA 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.corpus import measure_table_size
from foldsmith.operators.lookup import Measured, lookup_join
from foldsmith.sources.folders import RollingTable


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the smallest reachable id. Each component's root node is omitted.

    `edge_list` has two id columns. In each iteration, a node's smallest neighbour becomes its parent: the parent edge
    is redirected to the grandparent, and every other edge to the parents of its endpoints. Path lengths halve and the
    edge count never grows, so a few iterations leave one star per component. No single task processes all the edges
    of a high-degree node.
    """
    # Each iteration frees the previous iteration's tables. The final edge table backs the result, so it is kept.
    edge_table = RollingTable(edge_list.sparkSession)
    edges = edge_table.replace(
        _canonical_edges(edge_list, *map(F.col, edge_list.columns), moved=F.lit(True))
    )
    with RollingTable(edge_list.sparkSession) as parent_table:
        while not edges.filter("moved").isEmpty():
            parents = edges.groupBy("high").agg(
                F.min("low").alias("parent"), F.count("*").alias("links")
            )
            edges = edge_table.replace(
                _step(edges, measure_table_size(parent_table.replace(parents)))
            )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _step(edges: DataFrame, parents: Measured) -> DataFrame:
    low_parents = parents.part(
        F.lit(True), [F.col("high").alias("low"), F.col("parent").alias("low_parent")]
    )
    joined_df = lookup_join(
        lookup_join(edges, low_parents, ["low"]), parents, ["high"], frequency="links"
    )
    is_parent_edge = F.col("low") == F.col("parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
    dst = F.coalesce("low_parent", "low")
    return _canonical_edges(
        joined_df, src, dst, moved=~is_parent_edge | F.col("low_parent").isNotNull()
    )


def _canonical_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    edges = df.filter(src != dst).select(
        F.greatest(src, dst).alias("high"),
        F.least(src, dst).alias("low"),
        moved.alias("moved"),
    )
    return edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
