"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A step never increases the edge
count, and the number of steps grows logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.operators.rows import join_aggregate_skew_safe
from tickloom.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to `root`, the minimum node in its component.

    Roots, including isolated nodes, have no row in the output.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    root_minima = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_aggregate_skew_safe(edges, root_minima, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min_neighbour = join_aggregate_skew_safe(
        edges, _find_min_neighbours(edges), ["node"]
    )
    return with_min_neighbour.select(child, "least").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.filter((col("hangs") == 1) & (col("degree") > 1)).isEmpty()
