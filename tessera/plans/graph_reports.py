"""Degree and edge reports over the edge log of a data folder.

Each function takes ``(spark, tables_dir)``, reads the ``links`` table of
that folder and returns the report as a lazy DataFrame.  Only the columns a
report needs are read, and the NULL-target filter is pushed into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timecols import utc_day
from tessera.operators import degree as deg
from tessera.operators import communities as groups
from tessera.operators import pagerank as pr
from tessera.operators import arrival, betweenness, cores, neighbourhoods, strong, suggestions, triangles
from tessera.sources.adjacency import lowest_hash_vertices
from tessera.sources.tables import load


def _edges(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return deg.link_edges(load(spark, tables_dir, "links")).select(*(cols or ("src", "dst")))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing edge count per source vertex."""
    return deg.out_degree(_edges(spark, tables_dir))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming edge count per target vertex."""
    return deg.in_degree(_edges(spark, tables_dir))


def link_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vertices have each out-degree."""
    return deg.degree_distribution(_edges(spark, tables_dir))


def vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct endpoints of the edges."""
    return deg.vertex_set(_edges(spark, tables_dir))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out- and in-degree of every vertex side by side."""
    return deg.vertex_degrees(_edges(spark, tables_dir))


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges with sighting counts and first/last observation."""
    return deg.distinct_edges(_edges(spark, tables_dir, "src", "dst", "added_at"))


def top_hubs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k vertices with the most outgoing edges."""
    return deg.top_out_degree(_edges(spark, tables_dir), k)


def daily_new_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: edge rows observed and distinct edges first seen."""
    edges = _edges(spark, tables_dir, "src", "dst", "added_at").withColumn("day", utc_day(F.col("added_at")))
    return deg.daily_new_edges(edges.select("src", "dst", "day"))


def two_hop_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walks of exactly two edges from each source vertex."""
    return deg.two_hop_walks(_edges(spark, tables_dir))


def degree_distribution_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree histogram per feed."""
    return deg.degree_distribution_by(_edges(spark, tables_dir, "src", "dst", "feed"), "feed")


def pagerank(spark: SparkSession, tables_dir: str, iterations: int = 20) -> DataFrame:
    """Link importance of every vertex."""
    return pr.pagerank(_edges(spark, tables_dir), iterations)


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct neighbours and triangles of every vertex."""
    return triangles.triangle_counts(_edges(spark, tables_dir))


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongly connected component (named by its largest id) of every vertex."""
    return strong.strong_components(_edges(spark, tables_dir))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-core number of every vertex, to find the dense centre of the graph."""
    return cores.core_numbers(_edges(spark, tables_dir))


def earliest_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When something that starts with the busiest source's first edge can reach each vertex."""
    edges = _edges(spark, tables_dir, "src", "dst", "added_at").withColumnRenamed("added_at", "at")
    return arrival.earliest_arrival(edges, arrival.first_departure(edges))


def neighbourhood_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of vertex pairs within 0, 1, 2, ... hops."""
    return neighbourhoods.neighbourhood_function(_edges(spark, tables_dir))


def sampled_betweenness(spark: SparkSession, tables_dir: str, k: int = 20, salt: str = "0") -> DataFrame:
    """How many shortest paths pass through each vertex, estimated from ``k`` sources chosen by a salted hash."""
    return betweenness.betweenness(_edges(spark, tables_dir), lambda vertices: lowest_hash_vertices(vertices, k, salt))


def communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community of every vertex: a group with many edges inside and few to others."""
    return groups.communities(_edges(spark, tables_dir))


def link_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """New targets for each vertex, taken from the targets of its targets."""
    return suggestions.link_suggestions(_edges(spark, tables_dir), k)
