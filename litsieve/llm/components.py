"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. Each step is a min aggregation with a
map-side combine, followed by a join. No task collects a node's adjacency list, regardless of its degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from litsieve.llm.staging import stage_and_count, workspace
from litsieve.operators.scaling import prepare_lookup_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its smallest reachable node as ``component``, given edges between ``a`` and ``b``.

    The smallest node of each component is omitted. Self-loops and edges with a null endpoint are ignored.
    """
    with workspace(pairs_df.sparkSession) as materialize_result:
        oriented_df = pairs_df.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        edges_df, n_edges = stage_and_count(oriented_df.distinct())
        while n_edges and not _is_star_forest(edges_df):
            edges_df, n_edges = stage_and_count(
                _small_star(_large_star(edges_df, n_edges), n_edges)
            )
        return materialize_result(edges_df.toDF("node", "component"))


def with_component(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each node in ``node_col``. Isolated nodes use their own id."""
    lookup_df = prepare_lookup_join(
        components_df.toDF(node_col, "_component"), components_df.count()
    )
    return (
        df.join(lookup_df, node_col, "left")
        .withColumn("component_id", coalesce("_component", node_col))
        .drop("_component")
    )


def _large_star(edges_df: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = prepare_lookup_join(
        _min_neighbours(edges_df).withColumnRenamed("high", "low"), n_edges
    )
    return edges_df.join(min_neighbours_df, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    joined_df = edges_df.join(
        prepare_lookup_join(_min_neighbours(edges_df), n_edges), "high"
    )
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").count() == 0
