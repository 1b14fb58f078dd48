"""Loading the stored input tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Loaders declare the expected schema so that a drifted
file fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "links": "src bigint, dst bigint, added_at timestamp, loaded_at timestamp, feed string",
    "edge_lines": "path string, line_no bigint, line string",
    "adjacency_lines": "path string, line_no bigint, line string",
    "matrix_cells": "matrix string, i bigint, j bigint, value double",
    "points": "point_id bigint, x double, y double",
    "centroid_sets": "set_name string, cid int, x double, y double",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
