"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from tabwright.llm.tables import hash_bucket, materialize, join_aggregates

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map a two-column edge list to ``(node, root)``, where root is the component's smallest id.

    Roots get no row of their own. Each hash bucket of edges is first reduced to stars locally to
    shorten paths. After that, neighbourhoods are only aggregated to their minimum and never
    collected, so there is no limit on node degree.
    """
    edge_pairs = edges.toDF("a", "b")
    bucket = hash_bucket(edge_pairs.count() // edges_per_task + 1, "a", "b")
    grouped_edges = edge_pairs.withColumn("portion", bucket).groupBy("portion")
    pointers = materialize(
        grouped_edges.applyInArrow(_local_components, "node long, root long")
    )
    while not _is_star_forest(pointers):
        pointers = materialize(_small_star(_large_star(pointers)))
    return pointers


def _local_components(edges: pa.Table) -> pa.Table:
    """Find components in memory by alternating minimum-root hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = pointers.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("n"), bool_or("points").alias("points")
    )
    return degrees.filter("points AND n > 1").count() == 0


def _min_root_per_node(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to its target's smallest parent, if the target has one."""
    min_parents = _min_root_per_node(pointers).withColumnRenamed("node", "root")
    joined_df = join_aggregates(pointers, min_parents, "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(pointers: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = join_aggregates(pointers, _min_root_per_node(pointers), "node")
    return joined_df.select(
        source.alias("node"), col("lowest").alias("root")
    ).distinct()
