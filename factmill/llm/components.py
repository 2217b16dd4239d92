"""Distributed connected components using randomised contraction.

Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
relabels the edges. Reseeding the hash removes a constant fraction of the nodes per iteration, so
even a long chain converges in a logarithmic number of progressively smaller iterations. Each one
is staged in the shared scratch directory to truncate the lineage and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from factmill.operators.lookup_join import lookup_join
from factmill.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another node by an edge (a, b).

    Each component is identified by one of its nodes. Self-loops, duplicate edges and nulls are
    ignored.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mappings.append(stage(_lowest_neighbours(edges, seed=len(mappings))))
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    if not mappings:
        return edges.toDF("node", "component")
    components_df = mappings.pop()
    while mappings:
        components_df = stage(
            _relabel_nodes(mappings.pop(), "component", components_df)
        )
    return components_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return stage(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    min_endpoint = least(rank_by_hash("a"), rank_by_hash("b"))
    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return candidates_df.groupBy("node").agg(
        min_by("lower.node", "lower.rank").alias("component")
    )


def _relabel_nodes(rows: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace nodes in ``node_col`` with their component IDs, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(
        rows, mapping_df.toDF(node_col, "merged"), [node_col], "left"
    )
    return joined_df.withColumn(node_col, coalesce("merged", node_col)).drop("merged")
