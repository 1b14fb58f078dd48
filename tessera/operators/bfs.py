"""Multi-source breadth-first search as a loop of small DataFrame plans.

A vertex's *label* is the largest seed id among the seeds that reach it in
the fewest directed hops (within ``max_rounds`` hops when given); its
*depth* is that hop count.  Seeds keep their own label at depth 0.

Each round only the vertices first reached in the previous round (the
frontier) send their label along their out-edges; messages are merged per
target with ``max`` (partially aggregated before the shuffle, so a hub
target costs one row per task), and targets reached earlier are dropped by
an anti-join.  A vertex first reached in round r can only hear from
vertices first reached in round r-1, so "least depth, then largest label"
is exactly "largest label among the first messages".

Every round saves the vertices that it reached first, ``(id, label, depth)``,
to a folder of its own, so no round rewrites an earlier one, each plan stays one
round deep, and a stopped run resumes from its last saved round.  The saved
rounds together are the state.  Only the size of each new frontier comes back to
the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.skew import hot_keys, join_salting_hot_keys
from tessera.session import work_dir
from tessera.sources.sinks import is_complete, list_dirs

# A frontier of at most this many rows is broadcast to the edge scan; a
# larger one is joined by shuffle, with hub sources salted (see skew.py).
DEFAULT_BROADCAST_ROWS = 2_000_000

_ROUND_DIR = re.compile(r"^round=(\d+)$")


STATE_SCHEMA = "id bigint, label bigint, depth int"


def _round_path(state_dir: str, rnd: int) -> str:
    return f"{state_dir}/round={rnd:05d}"


def _read_rounds(spark: SparkSession, state_dir: str, rounds: Iterable[int]) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(*[_round_path(state_dir, r) for r in rounds])


def saved_rounds(spark: SparkSession, state_dir: str) -> list[int]:
    """Rounds that were completely written, in order, up to the first one that was not."""
    found = {int(m.group(1)) for name in list_dirs(spark, state_dir)
             if (m := _ROUND_DIR.match(name)) and is_complete(spark, f"{state_dir}/{name}")}
    return list(takewhile(found.__contains__, range(len(found))))


def saved_state(spark: SparkSession, state_dir: str, max_rounds: int | None = None) -> DataFrame:
    """The reached vertices ``(id, label, depth)`` that a search's saved rounds hold; no round is run."""
    rounds = [r for r in saved_rounds(spark, state_dir) if max_rounds is None or r <= max_rounds]
    return _read_rounds(spark, state_dir, rounds) if rounds else spark.createDataFrame([], STATE_SCHEMA)


def prepare_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs, kept for the rounds of one search.

    Repeated edges change no label, so they are collapsed once up front.
    The pairs are persisted (memory, then disk): if an executor is lost its
    blocks are recomputed from the short lineage back to the input.
    """
    return edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()) \
        .distinct().persist()


def multi_source_bfs(edges: DataFrame, seeds: DataFrame, max_rounds: int | None = None,
                     state_dir: str | None = None,
                     broadcast_rows: int = DEFAULT_BROADCAST_ROWS, within: DataFrame | None = None) -> DataFrame:
    """Reached vertices ``(id, label, depth)`` of a multi-source BFS.

    ``edges`` is ``(src, dst)``; ``seeds`` is ``(id, label)``.  With
    ``max_rounds=None`` the search runs until no new vertex is reached.
    With ``within``, a frame ``(id)``, only its vertices can be reached.
    A run over a ``state_dir`` that already holds saved rounds resumes after
    the last of them within ``max_rounds``; by default a fresh folder is used.
    """
    spark = seeds.sparkSession
    state_dir = state_dir or work_dir(spark, "search")
    pairs = prepare_edges(edges)
    try:
        done = [r for r in saved_rounds(spark, state_dir) if max_rounds is None or r <= max_rounds]
        rnd, hot = len(done) - 1, None
        if not done:
            rnd = 0
            seeds.select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                         F.lit(0).alias("depth")).write.mode("overwrite").parquet(_round_path(state_dir, 0))
        while max_rounds is None or rnd < max_rounds:
            frontier = _read_rounds(spark, state_dir, [rnd]).select("id", "label")
            size = frontier.count()
            if size == 0:
                break
            if size <= broadcast_rows:
                # Counted size within the bound: ship the frontier to the edge scan.
                sent = pairs.join(F.broadcast(frontier), pairs["src"] == frontier["id"])
            else:
                hot = hot_keys(pairs, "src") if hot is None else hot
                sent = join_salting_hot_keys(pairs, frontier, "src", "id", hot)
            rnd += 1
            reached = _read_rounds(spark, state_dir, range(rnd)).select("id")
            new = sent.groupBy(F.col("dst").alias("id")).agg(F.max("label").alias("label")).join(reached, "id", "left_anti")
            if within is not None:  # after the merge, so a hub target is one row
                new = new.join(within.select("id"), "id", "left_semi")
            new.select("id", "label", F.lit(rnd).alias("depth")).write.mode("overwrite").parquet(_round_path(state_dir, rnd))
        return _read_rounds(spark, state_dir, range(rnd + 1))
    finally:
        pairs.unpersist()


def label_vertices(vertices: DataFrame, reached: DataFrame) -> DataFrame:
    """``(id, label, depth)`` for each of ``vertices``: -1 and NULL depth when unreached."""
    return (vertices.select("id").join(reached, "id", "left")
            .select("id", F.coalesce("label", F.lit(-1)).cast("bigint").alias("label"),
                    F.col("depth").cast("int").alias("depth")))


def cluster_sizes(state: DataFrame) -> DataFrame:
    """``(label, n_vertices)`` including the -1 group of unreached vertices."""
    return state.groupBy("label").agg(F.count(F.lit(1)).alias("n_vertices"))


def hop_distances(edges: DataFrame, source: DataFrame, state_dir: str | None = None) -> DataFrame:
    """``(id, hops)`` for every vertex reachable from the one-row ``source`` frame ``(id)``."""
    seeds = source.select("id", F.col("id").alias("label"))
    return multi_source_bfs(edges, seeds, None, state_dir).select("id", F.col("depth").alias("hops"))
