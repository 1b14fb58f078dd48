"""Edges and degrees as catalog tables laid out by vertex, for cheap repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.degree import link_edges, vertex_degrees
from tessera.operators.skew import hot_keys, join_salting_hot_keys
from tessera.session import work_dir
from tessera.sources.tables import load

EDGE_TABLE, DEGREE_TABLE = "edges_by_vertex", "degrees_by_vertex"
#: Choose it so that one bucket of edges fits a task; both tables need the same number.
BUCKETS = 64


def store_by_vertex(df: DataFrame, table: str, key: str, location: str, buckets: int) -> DataFrame:
    """Replace catalog table ``table`` by the rows of ``df``, in one file for each bucket of ``key``."""
    spark = df.sparkSession
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})
    (df.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", location).saveAsTable(table))
    return spark.table(table)


def open_by_vertex(spark: SparkSession, table: str, key: str, schema: str, location: str, buckets: int) -> DataFrame:
    """Make a table that an earlier session stored known to this one, with its layout."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IDENTIFIER(:t) ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'",
                  args={"t": table})
    return spark.table(table)


def store_graph(edges: DataFrame, warehouse_dir: str, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Store ``(src, dst, n_edges)`` by source and ``(id, out_degree, in_degree)`` by vertex; returns both tables.

    Joined on ``src = id``, neither table's rows move.  Running it again replaces both.
    """
    counted = edges.groupBy("src", "dst").agg(F.count("*").alias("n_edges"))
    return (store_by_vertex(counted, EDGE_TABLE, "src", f"{warehouse_dir}/{EDGE_TABLE}", buckets),
            store_by_vertex(vertex_degrees(edges), DEGREE_TABLE, "id", f"{warehouse_dir}/{DEGREE_TABLE}", buckets))


def open_graph(spark: SparkSession, warehouse_dir: str, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """The tables that :func:`store_graph` left in ``warehouse_dir``, from any session."""
    return (open_by_vertex(spark, EDGE_TABLE, "src", "src BIGINT, dst BIGINT, n_edges BIGINT", f"{warehouse_dir}/{EDGE_TABLE}", buckets),
            open_by_vertex(spark, DEGREE_TABLE, "id", "id BIGINT, out_degree BIGINT, in_degree BIGINT", f"{warehouse_dir}/{DEGREE_TABLE}", buckets))


def with_source_degree(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Each stored edge with its source's out-degree, joined bucket by bucket."""
    sources = degrees.select(F.col("id").alias("src"), F.col("out_degree").alias("src_out_degree"))
    return edges.join(sources.hint("merge"), "src")


def with_degrees(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Each stored edge with the degrees of both endpoints.  Only the join on the target moves rows, hubs spread over tasks."""
    targets = degrees.select("id", F.col("in_degree").alias("dst_in_degree"))
    return join_salting_hot_keys(with_source_degree(edges, degrees), targets, "dst", "id", hot_keys(edges, "dst"))


def bucketed_degree_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges of the edge log with their number and their endpoints' degrees."""
    edges = link_edges(load(spark, tables_dir, "links")).select("src", "dst")
    return with_degrees(*store_graph(edges, work_dir(spark, "by_vertex")))


# Distinct edges with their number and the degrees of their endpoints (DuckDB).
EDGES_WITH_DEGREES_SQL = """
SELECT src, dst, count(*) AS n_edges, CAST(sum(count(*)) OVER (PARTITION BY src) AS BIGINT) AS src_out_degree,
       CAST(sum(count(*)) OVER (PARTITION BY dst) AS BIGINT) AS dst_in_degree
FROM links WHERE dst IS NOT NULL GROUP BY src, dst
"""
