"""Earliest arrival over edges that exist at one moment each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import EdgeJoin
from tessera.session import ensure_checkpoint_root


def earliest_arrival(edges: DataFrame, start: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """``(id, arrived_at)`` for every vertex that something starting at ``start`` can reach.

    ``edges`` is ``(src, dst, at)``; an edge is taken at its time ``at`` by what has reached
    ``src`` by then.  Passing takes no time.  ``start`` is ``(id, arrived_at)``.

    Arrivals are corrected in rounds.  A vertex that is reached earlier than before
    only sends along the edges between its new time and the old one, so each edge is used once.
    """
    ensure_checkpoint_root(edges.sparkSession)
    moments = edges.select("src", "dst", "at").where("src != dst").distinct().checkpoint(eager=True)
    join = EdgeJoin(moments, broadcast_rows)
    # sent_from: the time from which on a vertex's edges have been used
    state = start.select("id", "arrived_at", F.lit(None).cast("timestamp").alias("sent_from")).checkpoint(eager=True)
    is_open = F.col("sent_from").isNull() | (F.col("arrived_at") < F.col("sent_from"))
    while waiting := state.where(is_open).count():
        usable = (F.col("at") >= F.col("arrived_at")) & (F.col("sent_from").isNull() | (F.col("at") < F.col("sent_from")))
        reached = join(state.where(is_open), "src", "id", waiting).where(usable).groupBy(F.col("dst").alias("id")).agg(F.min("at").alias("at"))
        state = state.join(reached, "id", "full").select(
            "id", F.least("arrived_at", "at").alias("arrived_at"), F.col("arrived_at").alias("sent_from")).checkpoint(eager=True)
    return state.select("id", "arrived_at")


def first_departure(edges: DataFrame) -> DataFrame:
    """``(id, arrived_at)``: the source with the most edges, ties to the smallest id, and the time of its first one."""
    busy = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"), F.min("at").alias("arrived_at"))
    return busy.orderBy(F.desc("n"), "id").limit(1).select("id", "arrived_at")


# Arrival times from the busiest source, over edges in the order of time (DuckDB).
EARLIEST_ARRIVAL_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst, added_at FROM links WHERE dst IS NOT NULL),
start AS (SELECT src AS id, min(added_at) AS arrived_at FROM links WHERE dst IS NOT NULL GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
reached(id, arrived_at) USING KEY (id) AS (
  SELECT id, arrived_at FROM start
  UNION
  SELECT e.dst, min(e.added_at) FROM reached r JOIN e ON e.src = r.id AND e.added_at >= r.arrived_at
  LEFT JOIN recurring.reached own ON own.id = e.dst WHERE own.arrived_at IS NULL OR e.added_at < own.arrived_at GROUP BY e.dst)
SELECT id, arrived_at FROM reached
"""
