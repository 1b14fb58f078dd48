"""Jobs over adjacency-list text: parsing, quarantine, edge export and degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import degree as deg
from tessera.session import work_dir
from tessera.sources import adjacency as A
from tessera.sources.tables import load
from tessera.sources.text import read_text_lines

# Adjacency lines parsed into a vertex and its integer neighbour tokens (DuckDB, over adjacency_lines).
ADJACENCY_TOKENS_SQL = """
WITH t AS (
  SELECT path, line_no, line,
         list_filter(list_transform(string_split(line, ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS toks
  FROM adjacency_lines),
c AS (
  SELECT path, line_no, line, toks,
         CASE WHEN regexp_full_match(toks[1], '-?[0-9]+') THEN TRY_CAST(toks[1] AS BIGINT) END AS id
  FROM t),
entries AS (
  SELECT c.id AS src, TRY_CAST(u.tok AS BIGINT) AS dst
  FROM c, unnest(c.toks[2:]) AS u(tok)
  WHERE c.id IS NOT NULL AND regexp_full_match(u.tok, '-?[0-9]+') AND TRY_CAST(u.tok AS BIGINT) IS NOT NULL)
"""

# One edge per neighbour entry.
ADJACENCY_EDGES_SQL = ADJACENCY_TOKENS_SQL + """
SELECT src, dst FROM entries
"""

# Out-degree histogram of the adjacency graph.
ADJACENCY_DEGREE_HISTOGRAM_SQL = ADJACENCY_TOKENS_SQL + """
SELECT degree, count(*) AS n_vertices FROM (SELECT src, count(*) AS degree FROM entries GROUP BY src)
GROUP BY degree
"""

# Lines that are ignored or lose tokens when parsed.
ADJACENCY_QUARANTINE_SQL = ADJACENCY_TOKENS_SQL + """
SELECT path, line_no, line, id IS NULL AS ignored,
       CAST(CASE WHEN id IS NULL THEN len(toks)
            ELSE len(list_filter(toks[2:], lambda x: NOT (regexp_full_match(x, '-?[0-9]+')
                                                     AND TRY_CAST(x AS BIGINT) IS NOT NULL))) END AS INTEGER) AS dropped
FROM c
WHERE id IS NULL OR len(list_filter(toks[2:], lambda x: NOT (regexp_full_match(x, '-?[0-9]+')
                                                      AND TRY_CAST(x AS BIGINT) IS NOT NULL))) > 0
"""

# First k listed vertices in line order.
FIRST_SEEDS_SQL = ADJACENCY_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY path, line_no) AS INTEGER) AS seed_rank, id FROM (
  SELECT id, path, line_no, row_number() OVER (PARTITION BY id ORDER BY path, line_no) AS r
  FROM c WHERE id IS NOT NULL) WHERE r = 1
QUALIFY seed_rank <= 10
"""

# k listed vertices with the smallest md5('0:' || id).
RANDOM_SEEDS_SQL = ADJACENCY_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY h, id) AS INTEGER) AS seed_rank, id, h FROM (
  SELECT DISTINCT id, md5('0:' || CAST(id AS VARCHAR)) AS h FROM c WHERE id IS NOT NULL)
QUALIFY seed_rank <= 10
"""


def _lines(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    if isinstance(source, DataFrame):
        return source.select("path", "line_no", "line")
    return read_text_lines(spark, source)


def export_edge_list_job(spark: SparkSession, source: str | DataFrame, out_dir: str) -> DataFrame:
    """Write each neighbour entry as a ``src,dst`` text line; returns the lines written."""
    edges = A.adjacency_to_edges(_lines(spark, source))
    lines = edges.select(F.concat_ws(",", F.col("src").cast("string"), F.col("dst").cast("string")).alias("line"))
    lines.write.mode("overwrite").text(out_dir)
    return spark.read.text(out_dir).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- runners over a data folder


def _adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "adjacency_lines")


def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed vertex with its ordered neighbours and first line."""
    return A.read_adjacency(_adjacency(spark, tables_dir))


def adjacency_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per neighbour entry."""
    return A.adjacency_to_edges(_adjacency(spark, tables_dir))


def export_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adjacency graph written as ``src,dst`` edge-list text."""
    return export_edge_list_job(spark, _adjacency(spark, tables_dir), work_dir(spark, "export_edge_list"))


def quarantine_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lines that are ignored or lose tokens when parsed."""
    return A.quarantine_adjacency_lines(_adjacency(spark, tables_dir))


def degree_distribution_from_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree histogram of the adjacency graph."""
    return deg.degree_distribution(A.adjacency_to_edges(_adjacency(spark, tables_dir)))

# Each neighbour entry as a 'src,dst' text line.
EXPORTED_EDGE_LINES_SQL = ADJACENCY_TOKENS_SQL + """
SELECT CAST(src AS VARCHAR) || ',' || CAST(dst AS VARCHAR) AS line FROM entries
"""

# One row per listed vertex: neighbours in line order, and its first line.
ADJACENCY_LISTS_SQL = ADJACENCY_TOKENS_SQL + """,
l AS (SELECT id, path, line_no,
             list_transform(list_filter(toks[2:], lambda x: regexp_full_match(x, '-?[0-9]+')
                                                            AND TRY_CAST(x AS BIGINT) IS NOT NULL),
                            lambda x: CAST(x AS BIGINT)) AS nb
      FROM c WHERE id IS NOT NULL)
SELECT id, flatten(list(nb ORDER BY path, line_no)) AS neighbors,
       min({'p': path, 'l': line_no}).p AS first_path, min({'p': path, 'l': line_no}).l AS first_line_no
FROM l GROUP BY id
"""
