"""Tree expansion with Spark's recursive common table expressions.

The walk starts at the roots and follows child links, so nodes whose parent
is missing, and nodes on or below a cycle, are never reached. The recursion
is also bounded by the node count, which no acyclic path can exceed, so a
cycle can never make the job run on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PATHS = """
WITH RECURSIVE walk (node_id, root_id, depth, path, lineage) AS (
  SELECT {id}, {id}, 0, {name}, array({id}) FROM {nodes} WHERE {parent} IS NULL
  UNION ALL
  SELECT n.{id}, w.root_id, w.depth + 1, concat(w.path, :sep, n.{name}), array_append(w.lineage, n.{id})
  FROM walk w JOIN {nodes} n ON n.{parent} = w.node_id
  WHERE w.depth < :max_depth
)
SELECT node_id, root_id, depth, path, lineage FROM walk
"""


def tree_walk(
    nodes: DataFrame, id_col: str, parent_col: str, name_col: str, sep: str = " > ",
) -> DataFrame:
    """Root, depth, name path and lineage (ids from the root down) of every node
    reachable from a root.

    The node table is a dimension (categories), so its size, and with it the
    recursion, is bounded by the dimension, not by fact volume.
    """
    spark = nodes.sparkSession
    max_depth = nodes.count()
    q = _PATHS.format(id=id_col, parent=parent_col, name=name_col, nodes="{nodes}")
    return spark.sql(q, args={"sep": sep, "max_depth": max_depth}, nodes=nodes).select(
        F.col("node_id").alias(id_col), F.col("root_id").cast("int"),
        F.col("depth").cast("int"), "path", "lineage")


def tree_paths(
    nodes: DataFrame, id_col: str, parent_col: str, name_col: str, sep: str = " > ",
) -> DataFrame:
    """Root, depth and name path of every node reachable from a root."""
    return tree_walk(nodes, id_col, parent_col, name_col, sep).drop("lineage")


def ancestor_pairs(walk: DataFrame, id_col: str) -> DataFrame:
    """``(ancestor_id, node_id)`` for every reachable node and each node on its
    lineage, itself included."""
    return walk.select(F.explode("lineage").alias("ancestor_id"), F.col(id_col).alias("node_id"))
