"""Connected components of items that are linked transitively by shared labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from downrange.operators.joins import join_lookup
from downrange.session import materialize, materialize_as_table


def find_components_by_label(labels: DataFrame) -> DataFrame:
    """Map each `id` to `group_id`, the minimum id reachable through shared `label` values.

    The minimum id of a component has no output row. Each item is linked to the minimum id with the
    same label, so the edge count is linear in the rows, not quadratic. `labels` is read twice.
    """
    min_id_per_label = labels.groupBy("label").agg(F.min("id").alias("low"))
    return find_connected_components(
        join_lookup(labels, min_id_per_label, ["label"]).select("id", "low")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Like `find_components_by_label`, for a two-column edge list with the larger id first.

    The alternating large-star and small-star steps (Kiveris et al., SoCC 2014) shorten paths
    geometrically, and run until every component is a star. The result is an edge list of the same
    form.
    """
    edges = _clean_edges(edges.toDF("high", "low"))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("id", "group_id")


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize_as_table(edges.where("high != low").distinct())


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if any."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return materialize(joined.select("high", coalesce("lowest", "low").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = join_lookup(edges, _find_min_neighbours(edges, "high"), ["high"])
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _clean_edges(joined.select(node.alias("high"), col("lowest").alias("low")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.where("is_high = 1 and n > 1").isEmpty()
