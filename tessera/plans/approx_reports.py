"""Approximate reports over the edge log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timecols import utc_day
from tessera.operators import approx
from tessera.operators import degree as deg
from tessera.sources.tables import load


def _edges(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return deg.link_edges(load(spark, tables_dir, "links")).select(*(cols or ("src", "dst")))


def approx_vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vertices (HyperLogLog++) and the exact edge count."""
    return approx.approx_vertex_count(_edges(spark, tables_dir))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate out-degree percentiles and the exact maximum."""
    return approx.approx_degree_quantiles(_edges(spark, tables_dir))


def approx_top_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources holding at least 1% of the edges, from mergeable per-task summaries."""
    return approx.heavy_hitters(_edges(spark, tables_dir), 0.01)


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct targets per source, exact for small counts."""
    return approx.approx_distinct_targets(_edges(spark, tables_dir))


def approx_daily_distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact edge rows and estimated distinct edges."""
    edges = _edges(spark, tables_dir, "src", "dst", "added_at").withColumn("day", utc_day(F.col("added_at")))
    return approx.approx_daily_distinct_edges(edges)


def sample_links(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of about 1% of the edge log rows."""
    return approx.sample_rows(load(spark, tables_dir, "links"), fraction, seed)


def approx_degree_distribution_sampled(spark: SparkSession, tables_dir: str,
                                       fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Out-degree histogram estimated from a 10% hash sample of source vertices."""
    return approx.sampled_degree_distribution(_edges(spark, tables_dir), fraction, seed)
