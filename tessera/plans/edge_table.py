"""A table of distinct edges merged from the edge log batch by batch.

Batches are the UTC hours of ``loaded_at``.  The table keeps one summary per
hour and edge: first and last ``added_at``, the number of distinct log rows and
the distinct feeds.  Reading it combines the hours to one row per distinct
``(src, dst)``.  A merge replaces the summaries of its own hours only, so merging
an hour again changes nothing, and no merge rewrites the rest of the table.

Layout of ``table_dir``::

    hours/batch=<hour>/   summaries of one hour (UTC hours since the epoch)
    ledger/batch=<hour>/  how many log rows the hour had when it was merged; written
                          after its summaries, so a stopped merge is repeated

An hour is merged when its number of log rows differs from the ledger's, which
covers new hours and rows that arrived since in hours merged before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timecols import MICROS_PER_HOUR
from tessera.session import work_dir
from tessera.sources.sinks import list_dirs
from tessera.sources.tables import load

TABLE_SCHEMA = ("src bigint, dst bigint, first_added_at timestamp, last_added_at timestamp, "
                "n_sightings bigint, feeds array<string>")

# The distinct-edge table as it stands after merging every batch.
EDGE_TABLE_AFTER_ALL_BATCHES_SQL = """
SELECT src, dst, min(added_at) AS first_added_at, max(added_at) AS last_added_at,
       count(*) AS n_sightings, list_sort(list_distinct(list(feed))) AS feeds
FROM (SELECT DISTINCT * FROM links WHERE dst IS NOT NULL)
GROUP BY src, dst
"""


def summarise(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per-edge summary of log rows; exact repeats (all five columns) count once."""
    distinct = rows.where(F.col("dst").isNotNull()).dropDuplicates(
        ["src", "dst", "added_at", "loaded_at", "feed"])
    return distinct.groupBy(*(by or []), "src", "dst").agg(
        F.min("added_at").alias("first_added_at"),
        F.max("added_at").alias("last_added_at"),
        F.count(F.lit(1)).alias("n_sightings"),
        F.array_sort(F.collect_set("feed")).alias("feeds"))


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A partitioned dataset of the table, empty before the first merge."""
    if not list_dirs(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _replace_hours(rows: DataFrame, folder: str) -> None:
    """Write the hours that ``rows`` holds, leaving all others as they are."""
    (rows.hint("rebalance", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(folder))


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of its last merge (empty before the first)."""
    hours = _stored(spark, f"{table_dir}/hours", f"{TABLE_SCHEMA}, batch bigint")
    return hours.groupBy("src", "dst").agg(
        F.min("first_added_at").alias("first_added_at"), F.max("last_added_at").alias("last_added_at"),
        F.sum("n_sightings").alias("n_sightings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("feeds")))).alias("feeds"))


def upsert_batches(spark: SparkSession, links: DataFrame, table_dir: str, max_hours: int | None = None) -> DataFrame:
    """Merge every new or changed loaded_at hour of ``links`` into the table, oldest first.

    ``max_hours`` stops after that many hours (a later run continues).  Returns the
    table after the merge.
    """
    # Batches are keyed by whole UTC hours since the epoch: integers survive the
    # trip through the driver whatever its local time zone.
    rows = links.withColumn("batch", F.floor(F.unix_micros("loaded_at") / F.lit(MICROS_PER_HOUR)).cast("long"))
    # One row per hour of arrivals: bounded by the time span, not the data volume.
    counts = {r["batch"]: r["n_rows"] for r in rows.groupBy("batch").agg(F.count(F.lit(1)).alias("n_rows")).collect()}
    ledger = _stored(spark, f"{table_dir}/ledger", "n_rows bigint, batch bigint")
    merged = {r["batch"]: r["n_rows"] for r in ledger.collect()}
    todo = sorted(h for h, n in counts.items() if merged.get(h) != n)[:max_hours]
    if todo:
        hours = spark.createDataFrame([(h, counts[h]) for h in todo], "batch long, n_rows long")
        pending = rows.join(F.broadcast(hours.select("batch")), "batch")
        _replace_hours(summarise(pending, ["batch"]), f"{table_dir}/hours")
        _replace_hours(hours, f"{table_dir}/ledger")
    return read_table(spark, table_dir)


def upsert_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct-edge table after merging the whole edge log batch by batch."""
    return upsert_batches(spark, load(spark, tables_dir, "links"), work_dir(spark, "edge_table"))
