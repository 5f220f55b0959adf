"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from sproutline.functions.values import all_not_null
from sproutline.operators.joins import skew_safe_join
from sproutline.storage import ScratchDir, materialise


def build_edges_by_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each node to the smallest node that has the same non-null keys.

    A group of n nodes therefore needs only n - 1 edges instead of one per pair.
    """
    keyed = df.filter(all_not_null(keys)).select(*keys, col(node_col).alias("child"))
    groups = keyed.groupBy(*keys).agg(
        F.min("child").alias("parent"), count("*").alias("members")
    )
    edges = skew_safe_join(keyed, groups.filter(col("members") > 1), keys)
    return edges.filter(col("child") != col("parent")).select("child", "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node``, its ``component`` (the smallest reachable node) and the component ``size``.

    Each edge must point from a ``child`` to a smaller ``parent``. Every step halves the length of long paths
    without collecting adjacency lists. Intermediate results are materialised to truncate the lineage.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.distinct())
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(scratch.keep(_large_star(edges))))
        sizes = edges.groupBy("parent").agg((count("*") + 1).alias("size"))
        members = skew_safe_join(edges, sizes, ["parent"]).unionByName(
            sizes.withColumn("child", col("parent"))
        )
        return materialise(
            members.select("child", "parent", "size").toDF("node", "component", "size")
        )


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each child to the smallest parent of its parent, if there is one."""
    joined = skew_safe_join(
        edges, _get_min_parents(edges, "parent"), ["parent"], "left"
    )
    return joined.select("child", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each child's smallest parent, and connect its other parents to that node."""
    joined = skew_safe_join(edges, _get_min_parents(edges, "child"), ["child"])
    child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    return joined.select(
        child.alias("child"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    nodes = endpoints.groupBy("node").agg(
        (bool_or(col("role") == "child") & (count("*") > 1)).alias("open")
    )
    return nodes.filter("open").isEmpty()
