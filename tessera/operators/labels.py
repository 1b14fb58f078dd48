"""Label-spreading building blocks and a generic message-passing loop.

State frames are ``(id, label, depth)`` with label -1 for an unassigned
vertex; edge frames are ``(src, dst)``; message frames are ``(id, label,
depth)`` addressed to ``id``.  :func:`propagate` repeats send / merge /
update with caller-supplied Column expressions, like a superstep runtime
but as plain DataFrame plans, checkpointing its state every round.

:func:`tessera.operators.bfs.multi_source_bfs` is the fused, frontier-only
form of the same computation and is what the partition jobs use; these
pieces serve callers who need a different message or merge rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_root

UNASSIGNED = -1


def labelled_vertices(state: DataFrame) -> DataFrame:
    """Vertices that already belong to a cluster (only these spread a label)."""
    return state.where(F.col("label") != UNASSIGNED)


def send_labels(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Each labelled vertex's label (and depth + 1) sent to its out-neighbours."""
    senders = labelled_vertices(state).select(F.col("id").alias("src"), "label", "depth")
    return (edges.select("src", "dst").join(senders, "src")
            .select(F.col("dst").alias("id"), "label", (F.col("depth") + 1).alias("depth")))


def open_triplets(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges from a labelled vertex to an unassigned one: ``(src, dst, src_label)``."""
    senders = labelled_vertices(state).select(F.col("id").alias("src"), F.col("label").alias("src_label"))
    assigned = labelled_vertices(state).select(F.col("id").alias("dst"))
    return (edges.select("src", "dst").join(senders, "src")
            .join(assigned, "dst", "left_anti").select("src", "dst", "src_label"))


def max_label(triplets: DataFrame) -> DataFrame:
    """``(id, label, n_triplets)``: each target of open triplets with the largest label sent to it."""
    return triplets.groupBy(F.col("dst").alias("id")).agg(F.max("src_label").alias("label"), F.count("*").alias("n_triplets"))


def nearest_label(candidates: DataFrame) -> DataFrame:
    """Per vertex the labelled candidate of least depth (largest label on ties), else label -1.

    ``candidates`` is ``(id, label, depth)``; unlabelled ones only make the
    vertex appear.  Returns ``(id, label, depth, n_candidates, n_labels)``, with
    ``n_labels`` the distinct labels at the least depth.  Candidates are counted by
    depth and label first, so a vertex with very many of them gathers few rows.
    """
    labelled = F.col("label") != UNASSIGNED
    counted = candidates.groupBy("id", "depth", "label").agg(F.count("*").alias("n"))
    by_depth = counted.groupBy("id", "depth").agg(F.sum("n").alias("n"), F.max(F.when(labelled, F.col("label"))).alias("label"),
                                                  F.count_if(labelled).alias("n_labels"))
    best = by_depth.groupBy("id").agg(
        F.sum("n").alias("n_candidates"),
        F.min(F.when(F.col("label").isNotNull(), F.struct("depth", "label", "n_labels"))).alias("b"))
    return best.select("id", F.coalesce("b.label", F.lit(UNASSIGNED)).cast("bigint").alias("label"), F.col("b.depth").cast("int").alias("depth"),
                       "n_candidates", F.coalesce("b.n_labels", F.lit(0)).cast("bigint").alias("n_labels"))


def _rank() -> Column:
    """Orders candidates by least depth, then largest label."""
    return F.struct((-F.col("depth")).alias("neg_depth"), F.col("label").alias("label"))


def label_candidates(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Bag union of every vertex's own state and the messages sent to it."""
    return state.select("id", "label", "depth").unionByName(messages.select("id", "label", "depth"))


def update_labels(state: DataFrame, merged: DataFrame) -> DataFrame:
    """Only an unassigned vertex takes its merged message; messages to unknown ids are dropped, other columns stay."""
    m = merged.select("id", F.col("label").alias("m_label"), F.col("depth").alias("m_depth"))
    take = (F.col("label") == UNASSIGNED) & F.col("m_label").isNotNull()
    return state.join(m, "id", "left").withColumns({"label": F.when(take, F.col("m_label")).otherwise(F.col("label")),
                                                    "depth": F.when(take, F.col("m_depth")).otherwise(F.col("depth"))}).drop("m_label", "m_depth")


def propagate(state: DataFrame, edges: DataFrame,
              send: Callable[[DataFrame, DataFrame], DataFrame] = send_labels,
              merge: Callable[[DataFrame], DataFrame] | None = None,
              update: Callable[[DataFrame, DataFrame], DataFrame] = update_labels,
              max_rounds: int = 5) -> DataFrame:
    """Repeat send, merge and update until ``max_rounds`` or until no vertex changes.

    Defaults spread labels: messages carry ``(label, depth + 1)``, merge keeps
    the largest label per vertex at the least depth, and update lets only
    unassigned vertices take a label.  ``send`` gets the vertices that changed their label in
    the last round, at first all that have one; ``update`` must keep the columns it
    does not know.  Edges are stored once, the state every round, and only the
    answer whether any vertex changed reaches the driver.
    """
    ensure_checkpoint_root(state.sparkSession)
    merge = merge or _merge_least_depth_largest_label
    stored = edges.select("src", "dst").checkpoint(eager=True)
    current = state.select("id", "label", "depth", (F.col("label") != UNASSIGNED).alias("changed")).checkpoint(eager=True)
    for _ in range(max_rounds):
        messages = send(current.where("changed").drop("changed"), stored)
        moved = update(current.withColumn("before", F.col("label")), merge(messages))
        current = moved.select("id", "label", "depth", (~F.col("label").eqNullSafe(F.col("before"))).alias("changed")).checkpoint(eager=True)
        if not current.where("changed").take(1):
            break
    return current.drop("changed")


def _merge_least_depth_largest_label(messages: DataFrame) -> DataFrame:
    best = messages.groupBy("id").agg(F.max(_rank()).alias("b"))
    return best.select("id", F.col("b.label").alias("label"), (-F.col("b.neg_depth")).alias("depth"))
