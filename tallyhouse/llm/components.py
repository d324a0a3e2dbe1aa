"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Every edge points from a ``node`` to a smaller ``parent``. Adjacency lists are never collected: the minimum
neighbour is aggregated and joined back to the edges, so nodes of any degree are supported.
"""

from itertools import cycle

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

from tallyhouse.llm.corpus import prepare_for_skew_join, stored


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(min_parents_df, "parent", "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return edges.join(_get_min_parents(edges), "node").select(
        source_node.alias("node"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints_df = edges.select(
        posexplode(array("node", "parent")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees_df.filter((col("side") == 0) & (col("degree") > 1)).count() == 0


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    The two columns of ``pairs_df`` are the endpoints of undirected edges. Self-loops, duplicates and edges with
    a null endpoint are ignored. Every step is materialised, so losing an executor recomputes at most one step.
    """
    endpoints_df = pairs_df.toDF("a", "b").filter(col("a") != col("b"))
    edges = stored(
        endpoints_df.select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "parent")
        .distinct(),
        "edges",
    )
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = stored(next(steps)(edges).distinct(), "edges")
    return edges.withColumnRenamed("parent", "root")
