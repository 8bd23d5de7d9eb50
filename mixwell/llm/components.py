"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from mixwell.operators.joins import LookupTable
from mixwell.workspace import checkpoint_with_metrics, release


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each edge connects a ``node`` to a smaller ``parent``. In each iteration, a node's edge to its
    smallest parent is redirected to its grandparent, and its other edges move to that parent (Liu
    and Tarjan, 2019). The edge count never grows, and every component converges to a star in
    O(log^2 n) iterations.
    """
    edges = input_edges
    while True:
        min_parents = LookupTable(
            edges.groupBy("node").agg(F.min("parent").alias("least")), ["node"]
        )
        next_edges, metrics = checkpoint_with_metrics(
            _contract_edges(edges, min_parents),
            col("node") != col("parent"),
            moved=count_if("moved"),
        )
        release(min_parents.table)
        if edges is not input_edges:
            release(edges)
        edges = next_edges
        if not metrics["moved"]:
            return edges.select("node", col("parent").alias("root"))


def _contract_edges(edges: DataFrame, min_parents: LookupTable) -> DataFrame:
    is_extra_edge = col("parent") != col("least")
    rewired_edges = min_parents.attach_to(
        edges.select("node", "parent"), "parent"
    ).select(
        when(is_extra_edge, col("least")).otherwise(col("node")).alias("near"),
        col("parent").alias("node"),
        is_extra_edge.alias("surplus"),
    )
    target = coalesce("least", "node")
    return (
        min_parents.attach_to(rewired_edges, "near", "left")
        .groupBy(
            greatest("near", target).alias("node"),
            least("near", target).alias("parent"),
        )
        .agg(bool_or(col("surplus") | isnotnull("least")).alias("moved"))
    )
