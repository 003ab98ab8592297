"""Connected components of a graph stored as node and edge DataFrames."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import lookup_join
from tillflow.storage.scratch import materialize, materialize_lookup


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, using randomized contraction.

    ``edges`` has the columns ``node`` and ``other``. Each iteration draws a new random ordering,
    relabels every node with the minimum of itself and its neighbours, and merges equal labels.
    Even a long chain shrinks by a constant factor, so the number of iterations is logarithmic.
    The first iteration uses the natural ordering, so a star around its minimum node merges at once.
    Each iteration is materialized to truncate the lineage and tolerate executor loss.
    """
    label_mappings = []
    edges = materialize(_normalize_edges(edges))
    for seed in count():
        if edges.isEmpty():
            break
        label_mappings.append(materialize_lookup(_find_min_neighbours(edges, seed)))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", label_mappings[-1]),
            "other",
            label_mappings[-1],
        )
        edges = materialize(_normalize_edges(relabelled))

    components = nodes.withColumn("component", F.col("node"))
    for label_mapping in label_mappings:
        components = _relabel_nodes(components, "component", label_mapping)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        priority = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(priority.alias("place"), F.col(node_col).alias("name"))

    min_neighbour = F.min(F.least(sort_key("node"), sort_key("other")))
    endpoints = edges.withColumn("old", F.explode(F.array("node", "other")))
    return endpoints.groupBy("old").agg(min_neighbour["name"].alias("new"))


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, label_mapping.withColumnRenamed("old", column), [column])
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")
