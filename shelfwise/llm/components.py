"""Distributed connected components, computed without collecting the graph to the driver."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from shelfwise.llm.frames import skew_safe_join, materialize, materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has columns ``a`` and ``b``. Each iteration hooks a node onto its smallest neighbour,
    applies pointer jumping, and moves the node's other edges to the parents (Liu and Tarjan, 2019).
    Path lengths halve each time, so the number of iterations is logarithmic.
    """
    current_edges = materialize(
        _canonicalize_edges(edges, col("a"), col("b"), lit(True))
    )
    while not current_edges.filter("moved").isEmpty():
        current_edges = materialize_with_cleanup(
            edges.sparkSession, partial(_hook_and_jump, current_edges)
        )
    return current_edges.select(col("high").alias("node"), col("low").alias("root"))


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return (
        edges.filter(src != dst)
        .groupBy(*endpoints)
        .agg(bool_or(changed).alias("moved"))
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
    n_parents = parents.count()
    joined = skew_safe_join(edges, parents, "high", "inner", n_parents)
    joined = skew_safe_join(
        joined, parents.toDF("low", "above_low"), "low", "left", n_parents
    )
    is_parent_edge = col("low") == col("parent")
    child = when(is_parent_edge, col("high")).otherwise(col("parent"))
    changed = ~is_parent_edge | isnotnull("above_low")
    return _canonicalize_edges(joined, child, coalesce("above_low", "low"), changed)
