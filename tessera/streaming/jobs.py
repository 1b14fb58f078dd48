"""Structured Streaming jobs over the edge log and point feeds.

Inputs are folders that receive Parquet files as data arrives (for the
edge log, in arrival order).  Every job checkpoints its progress in a
checkpoint folder, so a stopped job restarted with the same folders picks
up at the first unprocessed file: append-only outputs use the file sink,
which commits each batch exactly once, and keyed results use the changelog
tables of :mod:`tessera.streaming.tables`.

Each ``start_*`` function starts a query and returns it; :func:`run_all`
runs queries over everything available and waits for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.geometry import assign_nearest
from tessera.functions.timecols import utc_day, utc_hour_start, whole_seconds_between
from tessera.sources.tables import SCHEMAS
from tessera.streaming import tables

LINK_COLUMNS = ("src", "dst", "added_at", "loaded_at", "feed")
# Rows may arrive this long after the end of the hour they were observed in.
ALLOWED_LATENESS_HOURS = 2


def link_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 4) -> DataFrame:
    """The edge log as a stream of the files arriving in ``source_dir``, oldest first."""
    return (spark.readStream.schema(SCHEMAS["links"])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(source_dir)
            .select(*LINK_COLUMNS))


def point_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 4) -> DataFrame:
    """Points as a stream of the files arriving in ``source_dir``."""
    return (spark.readStream.schema(SCHEMAS["points"])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def run_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _edges(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("dst").isNotNull())


def _deadline(added_at):
    """End of the UTC hour of ``added_at`` plus the allowed lateness."""
    return utc_hour_start(added_at) + F.expr(f"INTERVAL {1 + ALLOWED_LATENESS_HOURS} HOURS")


def _sink(df: DataFrame, checkpoint_dir: str, name: str, mode: str = "append"):
    return (df.writeStream.queryName(name).outputMode(mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True))


# ---------------------------------------------------------------- append-only outputs


def start_ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append every distinct edge-log row to a Parquet table exactly once, however late it arrives."""
    return (_sink(stream, checkpoint_dir, "link_ingest")
            .foreachBatch(tables.new_rows_writer(table_dir, "loaded_at")).start())


def late_links(stream: DataFrame) -> DataFrame:
    """Edges whose arrival is after the end of their hour plus the allowed lateness."""
    deadline = _deadline(F.col("added_at"))
    return (_edges(stream).where(F.col("loaded_at") > deadline)
            .withColumn("lateness_seconds", whole_seconds_between(deadline, F.col("loaded_at"))))


def start_late_links(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Route edges that arrive too late for their hourly window into their own table."""
    return (_sink(late_links(stream), checkpoint_dir, "late_links")
            .format("parquet").option("path", table_dir).start())


def start_point_assign(points: DataFrame, centroids: Sequence[tuple[int, float, float]],
                       table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append ``(point_id, cid)`` for every arriving point with both coordinates."""
    usable = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    assigned = assign_nearest(usable, centroids).select("point_id", "cid")
    return (_sink(assigned, checkpoint_dir, "point_assign")
            .format("parquet").option("path", table_dir).start())


# ---------------------------------------------------------------- keyed results


def start_out_degree(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep ``(id, out_degree)`` up to date; each batch records the edges it adds per vertex."""
    return (_sink(_edges(stream), checkpoint_dir, "out_degree").foreachBatch(tables.summary_writer(
        table_dir, lambda edges: edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")), _add_counts)).start())


def _add_counts(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("id").agg(F.sum("n").alias("n"))


ACTIVITY_SCHEMA = "id bigint, n_batches bigint, n_edges bigint, first_added_at timestamp, last_added_at timestamp"


def _activity(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.lit(1).cast("bigint").alias("n_batches"), F.count("*").alias("n_edges"),
                                                       F.min("added_at").alias("first_added_at"), F.max("added_at").alias("last_added_at"))


def combine_activity(summaries: DataFrame) -> DataFrame:
    """One row per vertex from any number of summaries of its activity."""
    return summaries.groupBy("id").agg(F.sum("n_batches").alias("n_batches"), F.sum("n_edges").alias("n_edges"),
                                       F.min("first_added_at").alias("first_added_at"), F.max("last_added_at").alias("last_added_at"))


def start_activity(stream: DataFrame, table_dir: str, checkpoint_dir: str, compact_every: int = tables.COMPACT_EVERY) -> StreamingQuery:
    """Summarise each batch's edges per source vertex, and merge the summaries into a base as they pile up."""
    return (_sink(_edges(stream), checkpoint_dir, "activity")
            .foreachBatch(tables.summary_writer(table_dir, _activity, combine_activity, compact_every)).start())


TRANSITION_SCHEMA = "batch_day date, id bigint, old_degree bigint, new_degree bigint"


def start_degree_transitions(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """After every micro-batch, write each vertex whose out-degree changed: arrival day, old and new degree.

    A vertex's old degree is the largest new one that earlier batches stored for
    it.  A batch that holds several arrival days gives a row for each.
    """
    def write(edges: DataFrame, batch_id: int) -> None:
        spark = tables.batch_session(edges)
        added = edges.groupBy(F.col("src").alias("id"), utc_day(F.col("loaded_at")).alias("batch_day")).agg(F.count("*").alias("n"))
        earlier = [tables.batch_path(table_dir, i) for i in tables.batch_ids(spark, table_dir) if i < batch_id]
        stored = spark.read.schema(TRANSITION_SCHEMA).parquet(*earlier) if earlier else spark.createDataFrame([], TRANSITION_SCHEMA)
        before = stored.groupBy("id").agg(F.max("new_degree").alias("before"))
        so_far = F.sum("n").over(Window.partitionBy("id").orderBy("batch_day")) + F.coalesce("before", F.lit(0))
        moved = added.join(before, "id", "left").withColumn("new_degree", so_far)
        tables.write_batch(moved.select("batch_day", "id", (F.col("new_degree") - F.col("n")).alias("old_degree"), "new_degree"), table_dir, batch_id)

    return _sink(_edges(stream), checkpoint_dir, "degree_transitions").foreachBatch(write).start()


def _first_seen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.min("first_seen").alias("first_seen"))


def start_first_seen(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep ``(id, first_seen)``: the least ``added_at`` of each endpoint, late rows included."""
    ends = _edges(stream).select(F.explode(F.array("src", "dst")).alias("id"), F.col("added_at").alias("first_seen"))
    return (_sink(ends, checkpoint_dir, "first_seen").foreachBatch(tables.summary_writer(table_dir, _first_seen, _first_seen)).start())


def _first_sightings(edges: DataFrame) -> DataFrame:
    first = edges.groupBy("src", "dst").agg(F.min(F.struct("added_at", "loaded_at", "feed")).alias("r"))
    return first.select("src", "dst", "r.added_at", "r.loaded_at", "r.feed")


def start_dedup_edges(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep one row per edge: the sighting with the least (added_at, loaded_at, feed)."""
    return (_sink(_edges(stream), checkpoint_dir, "dedup_edges")
            .foreachBatch(tables.summary_writer(table_dir, _first_sightings, _first_sightings)).start())


def _lag_by_hour(rows: DataFrame) -> DataFrame:
    lag = whole_seconds_between(F.col("added_at"), F.col("loaded_at"))
    return rows.groupBy("feed", utc_hour_start(F.col("loaded_at")).alias("load_hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(lag).alias("max_lag_seconds"))


def start_feed_lag(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Per feed and load hour: rows received and the worst observation-to-arrival delay."""
    return (_sink(stream, checkpoint_dir, "feed_lag")
            .foreachBatch(tables.summary_writer(table_dir, _lag_by_hour)).start())


def _counts_by_hour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(utc_hour_start(F.col("added_at")).alias("window_start"), "src").agg(F.count(F.lit(1)).alias("n"))


def start_hourly_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Per hour of observation and source, edges that arrived in time.

    An edge counts in its hour only if it arrives at most two hours after
    the hour ends; later edges are left to :func:`start_late_links`.
    """
    on_time = _edges(stream).where(F.col("loaded_at") <= _deadline(F.col("added_at")))
    return (_sink(on_time, checkpoint_dir, "hourly_counts")
            .foreachBatch(tables.summary_writer(table_dir, _counts_by_hour)).start())


# ---------------------------------------------------------------- reading results


def read_out_degree(spark: SparkSession, table_dir: str) -> DataFrame:
    return _add_counts(tables.read_summaries(spark, table_dir)).withColumnRenamed("n", "out_degree")


def read_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per source vertex: batches that list it, edges, first and last observation; the same whatever has been merged."""
    return combine_activity(tables.read_summaries(spark, table_dir, ACTIVITY_SCHEMA))


def read_merged_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge what is left after the stream has ended, and return the base as it is stored."""
    tables.compact(spark, table_dir, combine_activity)
    return tables.read_summaries(spark, table_dir, ACTIVITY_SCHEMA)


def read_degree_transitions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, TRANSITION_SCHEMA)


def read_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """The out-degree histogram that the stored transitions lead to: each moves a vertex from its old degree to the new one."""
    moves = F.explode(F.array(F.struct(F.col("old_degree").alias("degree"), F.lit(-1).alias("n")),
                              F.struct(F.col("new_degree").alias("degree"), F.lit(1).alias("n")))).alias("m")
    moved = read_degree_transitions(spark, table_dir).select(moves).where("m.degree > 0")
    return moved.groupBy("m.degree").agg(F.sum("m.n").alias("n_vertices")).where("n_vertices > 0")


def read_first_seen(spark: SparkSession, table_dir: str) -> DataFrame:
    return _first_seen(tables.read_summaries(spark, table_dir))


def read_dedup_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    return _first_sightings(tables.read_summaries(spark, table_dir)).select(*LINK_COLUMNS)


def read_feed_lag(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).groupBy("feed", "load_hour").agg(
        F.sum("n_rows").alias("n_rows"), F.max("max_lag_seconds").alias("max_lag_seconds"))


def read_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    per_source = spark.read.parquet(table_dir).groupBy("window_start", "src").agg(F.sum("n").alias("n"))
    return per_source.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("n_edges"), F.count(F.lit(1)).alias("n_sources"))


def read_table(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of an append-only table."""
    stored = spark.read.schema(schema).parquet(table_dir)
    return stored.drop("batch")



# ---------------------------------------------------------------- reference SQL (DuckDB, over links)
# Hours are computed from epoch microseconds so the answer does not depend on a session time zone.

_HOUR_US = "3600000000"

# Every distinct row of the edge log, written once.
INGESTED_ROWS_SQL = "SELECT DISTINCT * FROM links"

# Edges arriving after the end of their observation hour plus two hours, with the lateness.
LATE_LINKS_SQL = f"""
WITH e AS (SELECT *, (epoch_us(added_at) // {_HOUR_US} + 3) * {_HOUR_US} AS deadline_us
           FROM links WHERE dst IS NOT NULL)
SELECT src, dst, added_at, loaded_at, feed,
       CAST(floor((epoch_us(loaded_at) - deadline_us) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM e WHERE epoch_us(loaded_at) > deadline_us
"""

# Per observation hour: edges that arrived in time and their distinct sources.
HOURLY_LINK_COUNTS_SQL = f"""
WITH e AS (SELECT src, epoch_us(added_at) // {_HOUR_US} AS h, epoch_us(loaded_at) AS l_us
           FROM links WHERE dst IS NOT NULL)
SELECT to_timestamp(h * 3600) AS window_start, count(*) AS n_edges, count(DISTINCT src) AS n_sources
FROM e WHERE l_us <= (h + 3) * {_HOUR_US} GROUP BY h
"""

# Least observation time of every edge endpoint.
FIRST_SEEN_VERTICES_SQL = """
SELECT id, min(added_at) AS first_seen FROM (
  SELECT src AS id, added_at FROM links WHERE dst IS NOT NULL
  UNION ALL SELECT dst AS id, added_at FROM links WHERE dst IS NOT NULL)
GROUP BY id
"""

# One row per edge: its sighting with the least (added_at, loaded_at, feed).
EARLIEST_SIGHTINGS_SQL = """
SELECT src, dst, r.added_at, r.loaded_at, r.feed FROM (
  SELECT src, dst, min({'added_at': added_at, 'loaded_at': loaded_at, 'feed': feed}) AS r
  FROM links WHERE dst IS NOT NULL GROUP BY src, dst)
"""

# Per UTC arrival day and source: its out-degree before and after the day.
DEGREE_TRANSITIONS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS batch_day, src AS id, count(*) AS n
           FROM links WHERE dst IS NOT NULL GROUP BY ALL),
t AS (SELECT *, CAST(sum(n) OVER (PARTITION BY id ORDER BY batch_day) AS BIGINT) AS new_degree FROM d)
SELECT batch_day, id, new_degree - n AS old_degree, new_degree FROM t
"""

# Per source: arrival days with an edge, edges, and their least and greatest observation time.
SOURCE_ACTIVITY_SQL = """
SELECT src AS id, count(DISTINCT CAST(timezone('UTC', loaded_at) AS DATE)) AS n_batches, count(*) AS n_edges,
       min(added_at) AS first_added_at, max(added_at) AS last_added_at
FROM links WHERE dst IS NOT NULL GROUP BY src
"""

# Per feed and arrival hour: rows and the largest observation-to-arrival delay.
FEED_LAG_SQL = f"""
SELECT feed, to_timestamp((epoch_us(loaded_at) // {_HOUR_US}) * 3600) AS load_hour, count(*) AS n_rows,
       max(CAST(floor((epoch_us(loaded_at) - epoch_us(added_at)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM links GROUP BY feed, epoch_us(loaded_at) // {_HOUR_US}
"""
