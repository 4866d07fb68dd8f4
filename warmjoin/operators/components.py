"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmjoin.operators.sizes import materialize_if_needed
from warmjoin.operators.skew import join_by_key
from warmjoin.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node of its component. Root nodes are omitted.

    ``edges`` must have two non-null columns of the same orderable type.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    directed_edges = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(materialize_if_needed(_large_star(directed_edges)))
        )
    return directed_edges


def _min_root_by_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = join_by_key(
        edges, _min_root_by_node(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_by_key(edges, _min_root_by_node(edges), "node", "inner")
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form star graphs: no node has two roots, and no root has a root."""
    node_roles = edges.select(
        "node", F.lit(1).alias("roots"), F.lit(0).alias("is_root")
    ).union(edges.select("root", F.lit(0), F.lit(1)))
    root_counts = node_roles.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("claims")
    )
    return root_counts.filter(F.col("claims") > 1).isEmpty()
