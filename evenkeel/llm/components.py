"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014), in native Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.grouping import with_group_aggregates
from evenkeel.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given undirected edges as two long columns.

    Root nodes are omitted from the result. The number of iterations is logarithmic in the node count. Neighbour lists
    are never collected: only their minimum is computed, using a salted aggregation.
    """
    src_col, dst_col = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = materialize(directed_df.filter("node > root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_stars(materialize(_large_stars(edges_df))))
    return edges_df


def _large_stars(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_df = edges_df.union(edges_df.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    neighbours_df = _with_min_neighbour(symmetric_df).filter("neighbour > centre")
    return neighbours_df.select(
        F.col("neighbour").alias("node"), F.least("least", "centre").alias("root")
    )


def _small_stars(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    neighbours_df = _with_min_neighbour(edges_df.toDF("centre", "neighbour"))
    node = F.when(F.col("neighbour") == F.col("least"), F.col("centre")).otherwise(
        F.col("neighbour")
    )
    return neighbours_df.select(
        node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _with_min_neighbour(neighbours_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        neighbours_df,
        ["centre"],
        [F.min("neighbour").alias("least")],
        spread=["neighbour"],
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints_df = edges_df.select(
        F.expr("stack(2, node, true, root, false) AS (node, points)")
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
