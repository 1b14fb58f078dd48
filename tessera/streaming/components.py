"""Connected components of an edge log that keeps growing.

The stored table has a row for each vertex whenever it is new or its component
changes, so earlier edges are never needed again: a component is held together by
linking each of its vertices to the component's name, and a batch merges components
with its own edges only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.timecols import utc_day
from tessera.operators.components import weak_components
from tessera.operators.skew import hot_keys, join_salting_hot_keys
from tessera.session import ensure_checkpoint_root
from tessera.streaming import tables

SCHEMA = "batch_day date, id bigint, component bigint"
#: Renamed components are sent to all tasks up to this many; beyond it they are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def latest(changes: DataFrame) -> DataFrame:
    """Each vertex's last change.  A component's name only grows, so that is the one with the largest name.

    Rows lie in order of their components, so that a search for some components can skip most of a file.
    """
    last = changes.groupBy("id").agg(F.max(F.struct("component", "batch_day")).alias("last"))
    return last.select("last.batch_day", "id", "last.component").sortWithinPartitions("component")


def changed_components(known: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` of each vertex that is new with ``edges`` or gets another component by them.

    ``known`` is ``(id, component)`` for the vertices so far, ``edges`` is ``(src, dst)``.
    The result names a component by its largest vertex.  ``known`` may hold a vertex's
    earlier components too, so stored changes need no merging first: the largest is the latest.
    """
    ensure_checkpoint_root(edges.sparkSession)
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().checkpoint(eager=True)
    met = known.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "id").groupBy("id").agg(F.max("component").alias("component"))
    ends = ids.join(met, "id", "left").select("id", F.coalesce("component", "id").alias("name"), F.col("component").isNull().alias("is_new")).checkpoint(eager=True)
    # A component's name stands for all its vertices, so edges within one component drop out.
    for end in ("src", "dst"):
        edges = edges.join(ends.select(F.col("id").alias(end), F.col("name").alias(f"{end}_name")), end)
    linked = edges.select(F.col("src_name").alias("src"), F.col("dst_name").alias("dst")).where("src != dst")
    found = (weak_components(ends.select(F.col("name").alias("id")), linked)
             .join(ends.where("is_new").select("id", "is_new"), "id", "left").checkpoint(eager=True))
    new = found.where("is_new").select("id", "component")
    renamed = found.where("is_new IS NULL AND id != component").select(F.col("id").alias("old"), F.col("component").alias("now"))
    n_renamed, lowest, highest = renamed.agg(F.count("*"), F.min("old"), F.max("old")).first()
    if not n_renamed:
        return new
    # The scan skips components outside this range by their statistics, often the largest one.
    known = known.where(F.col("component").between(lowest, highest))
    # A vertex stays with the one that its component was named by, so whoever ever had a name that is still in use has it now.
    if n_renamed <= BROADCAST_ROWS:
        moved = known.join(F.broadcast(renamed), F.col("component") == F.col("old"))
    else:
        moved = join_salting_hot_keys(known, renamed, "component", "old", hot_keys(known, "component"))
    return new.unionByName(moved.select("id", F.col("now").alias("component")).distinct())


def start_components(stream: DataFrame, table_dir: str, checkpoint_dir: str, compact_every: int = tables.COMPACT_EVERY) -> StreamingQuery:
    """After every micro-batch of the edge log, write the vertices that are new or changed their component.

    Rows carry the batch's last UTC day of arrival.  Stored changes are merged as they
    pile up, so a batch reads each vertex about once, and no earlier edge.  It only shuffles
    rows of vertices that its own edges touch or rename.
    """
    def write(edges: DataFrame, batch_id: int) -> None:
        spark = tables.batch_session(edges)
        ensure_checkpoint_root(spark)
        edges = edges.groupBy("src", "dst").agg(F.max(utc_day(F.col("loaded_at"))).alias("day")).checkpoint(eager=True)
        day = edges.agg(F.max("day")).first()[0]
        known = tables.read_summaries(spark, table_dir, SCHEMA, before=batch_id).select("id", "component")
        changed = changed_components(known, edges.select("src", "dst"))
        tables.write_batch(changed.select(F.lit(day).cast("date").alias("batch_day"), "id", "component"), table_dir, batch_id)
        tables.compact(spark, table_dir, latest, before=batch_id, at_least=compact_every)

    return (stream.where(F.col("dst").isNotNull()).writeStream.queryName("components").option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).foreachBatch(write).start())


def read_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stored changes ``(batch_day, id, component)``; a vertex's latest one up to a day holds on that day."""
    return spark.read.schema(SCHEMA).parquet(table_dir).select("batch_day", "id", "component")


# Components of all edges loaded by the end of each UTC day, where a vertex is new or its component changed that day (DuckDB).
COMPONENT_CHANGES_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS day, src, dst FROM links WHERE dst IS NOT NULL),
first AS (SELECT a, b, min(day) AS day FROM (SELECT src AS a, dst AS b, day FROM e UNION ALL SELECT dst, src, day FROM e) GROUP BY a, b),
days AS (SELECT DISTINCT day FROM e),
reach(day, id, component) USING KEY (day, id) AS (
  SELECT days.day, first.a, max(greatest(first.a, first.b)) FROM days JOIN first ON first.day <= days.day GROUP BY ALL
  UNION
  SELECT r.day, f.a, max(r.component) FROM reach r JOIN first f ON f.b = r.id AND f.day <= r.day
  JOIN recurring.reach own ON own.day = r.day AND own.id = f.a WHERE r.component > own.component GROUP BY ALL),
named AS (SELECT *, lag(component) OVER (PARTITION BY id ORDER BY day) AS before FROM reach)
SELECT day AS batch_day, id, component FROM named WHERE before IS NULL OR before != component
"""
