"""Density clusters of 2-D points by a grid (DBSCAN's definition, exact results).

Cells are so small that all points in one are near each other.  A cell with enough
points needs no comparison: all of them are core points of one cluster.  Other cells
hold few points, so comparing these with the cells around them costs a bounded number of
comparisons for each point of the table.  Whether the core points of two cells come near
each other is settled with the boxes around them, halved again only where that leaves it open.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import weak_components
from tessera.operators.ranking import dense_positions
from tessera.operators.skew import EdgeJoin
from tessera.session import ensure_checkpoint_root

OUTLIER = -1
_REACH = range(-2, 3)  # cells that can hold a near point


def _floor(value: Column) -> Column:
    """Rounded down, as a double; from ``2**53`` on every double is whole."""
    return F.when(F.abs(value) < 2.0 ** 53, F.floor(value).cast("double")).otherwise(value)


def _cell(x: Column, y: Column) -> Column:
    """A text key for a cell's place in the grid."""
    return F.concat_ws(":", x, y)


def _around(points: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """Each row once for every cell ``steps`` away from its own, as ``near``."""
    cells = F.array(*[_cell(F.col("cx") + float(i), F.col("cy") + float(j)) for i, j in steps])
    return points.withColumn("near", F.explode(F.array_distinct(cells)))  # a step changes nothing in very large numbers


def _within(radius: float, dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy <= F.lit(radius * radius)


def _near_rows(join: EdgeJoin, points: DataFrame, radius: float) -> DataFrame:
    """Rows of the joined table near each of ``points``, whose coordinates become ``px`` and ``py``."""
    asked = _around(points.select(F.col("x").alias("px"), F.col("y").alias("py"), "cx", "cy"), [(i, j) for i in _REACH for j in _REACH])
    rows = points.count() * len(_REACH) ** 2
    return join(asked.drop("cx", "cy"), "cell", "near", rows).where(_within(radius, F.col("x") - F.col("px"), F.col("y") - F.col("py")))


def _linked_cells(core: DataFrame, cells: DataFrame, radius: float) -> DataFrame:
    """Pairs of cells ``(src, dst)`` that hold core points near each other.

    ``core`` is (node, x, y, u, v) with ``u, v`` in cell widths, ``cells`` is (node, cell, cx, cy).
    """
    half = [(i, j) for i in _REACH for j in _REACH if (i, j) > (0, 0)]
    other = cells.select(F.col("node").alias("b"), F.col("cell").alias("near"))
    pairs = _around(cells, half).join(other, "near").select(F.col("node").alias("a"), "cx", "cy", "b").join(
        cells.select(F.col("node").alias("b"), F.col("cx").alias("bx"), F.col("cy").alias("by")), "b")
    undecided = pairs.select("a", F.col("cx").alias("ax"), F.col("cy").alias("ay"), "b", "bx", "by").checkpoint(eager=True)
    links, parts = None, 1.0
    while undecided.take(1):
        open_nodes = undecided.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        boxes = core.join(open_nodes, "node", "left_semi").groupBy("node", _floor(F.col("u") * parts).alias("i"), _floor(F.col("v") * parts).alias("j")).agg(
            F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), F.min(F.struct("x", "y")).alias("one"))
        sides = [boxes.select(F.col("node").alias(s), F.col("i").alias(f"{s}x"), F.col("j").alias(f"{s}y"), F.struct("x0", "x1", "y0", "y1", "one").alias(f"{s}_box")) for s in "ab"]
        met = undecided.join(sides[0], ["a", "ax", "ay"]).join(sides[1], ["b", "bx", "by"])
        a, b = F.col("a_box"), F.col("b_box")
        gap = [F.greatest(a[f"{c}0"] - b[f"{c}1"], b[f"{c}0"] - a[f"{c}1"], F.lit(0.0)) for c in "xy"]
        span = [F.greatest(a[f"{c}1"] - b[f"{c}0"], b[f"{c}1"] - a[f"{c}0"]) for c in "xy"]
        sure = _within(radius, *span) | _within(radius, a["one"]["x"] - b["one"]["x"], a["one"]["y"] - b["one"]["y"])
        met = met.where(_within(radius, *gap)).select("a", "ax", "ay", "b", "bx", "by", sure.alias("sure")).checkpoint(eager=True)
        found = met.where("sure").select("a", "b").distinct()
        links = found if links is None else links.unionByName(found)
        halves = F.array(F.lit(0.0), F.lit(1.0))
        smaller = met.join(found, ["a", "b"], "left_anti")
        for side in ("ax", "ay", "bx", "by"):
            smaller = smaller.withColumn("half", F.explode(halves)).withColumn(side, F.col(side) * 2 + F.col("half")).drop("half")
        undecided, parts = smaller.drop("sure").checkpoint(eager=True), parts * 2
    links = links if links is not None else undecided.select("a", "b")
    return links.select(F.col("a").alias("src"), F.col("b").alias("dst"))


def density_clusters(points: DataFrame, radius: float, min_points: int, broadcast_rows: int | None = None) -> DataFrame:
    """``points`` with finite ``x`` and ``y``, and the ``cluster`` of each.

    A core point has ``min_points`` rows within ``radius``, itself included.  Core points near
    each other share a cluster; clusters are numbered from 0 by their first core point.  Other
    points join the lowest cluster with a core point near them, or are outliers (-1).
    """
    ensure_checkpoint_root(points.sparkSession)
    width = radius / math.sqrt(2) * (1 - 1e-12)
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    u, v = F.col("x") / width, F.col("y") / width
    placed = points.where(finite).withColumns({"u": u, "v": v, "cx": _floor(u), "cy": _floor(v)})
    placed = placed.withColumn("cell", _cell(F.col("cx"), F.col("cy"))).checkpoint(eager=True)
    join = EdgeJoin(placed, broadcast_rows)
    sizes = placed.groupBy("cell", "cx", "cy").agg(F.count("*").alias("n")).checkpoint(eager=True)
    n_cells = sizes.count()

    few = join(sizes.where(F.col("n") < min_points).select(F.col("cell").alias("key")), "cell", "key", n_cells)
    few = few.select("x", "y", "u", "v", "cx", "cy", "cell").distinct().checkpoint(eager=True)
    near = _near_rows(join, few, radius).groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count("*").alias("near"))
    few = few.join(near, ["x", "y"]).withColumn("is_core", F.col("near") >= min_points).drop("near").checkpoint(eager=True)

    dense = sizes.where(F.col("n") >= min_points).select("cell", "cx", "cy")
    cells = dense.unionByName(few.where("is_core").select("cell", "cx", "cy").distinct()).withColumn("node", F.monotonically_increasing_id()).checkpoint(eager=True)
    in_dense = join(dense.select(F.col("cell").alias("key")), "cell", "key", n_cells).select("cell", "x", "y", "u", "v")
    core = in_dense.unionByName(few.where("is_core").select("cell", "x", "y", "u", "v")).checkpoint(eager=True)
    core = EdgeJoin(core, broadcast_rows)(cells.select(F.col("cell").alias("key"), "node"), "cell", "key", n_cells).checkpoint(eager=True)

    parts = weak_components(cells.select(F.col("node").alias("id")), _linked_cells(core, cells, radius)).withColumnRenamed("id", "node")
    first = core.groupBy("node").agg(F.min(F.struct("x", "y")).alias("first")).join(parts, "node").checkpoint(eager=True)
    order = first.groupBy("component").agg(F.min("first").alias("first")).select("component", "first.x", "first.y")
    numbered = dense_positions(order, [F.asc("x"), F.asc("y")], "rank").select("component", (F.col("rank") - 1).cast("bigint").alias("cluster"))
    clusters = first.select("node", "component").join(numbered, "component").join(cells, "node").select("cell", "cluster").checkpoint(eager=True)

    lookup = clusters.withColumnRenamed("cell", "key")
    edge = few.where("not is_core")
    labelled = EdgeJoin(core, broadcast_rows)(lookup, "cell", "key", n_cells).checkpoint(eager=True)
    joined = _near_rows(EdgeJoin(labelled, broadcast_rows), edge, radius).groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.min("cluster").alias("cluster"))

    columns = [*points.columns, "cluster"]
    all_core = join(lookup.join(dense.select(F.col("cell").alias("key")), "key", "left_semi"), "cell", "key", n_cells).select(columns)
    # Cells with few points have no hot coordinates.
    own = few.where("is_core").join(clusters, "cell").select("x", "y", "cluster").unionByName(
        edge.join(joined, ["x", "y"], "left").select("x", "y", F.coalesce("cluster", F.lit(OUTLIER)).cast("bigint").alias("cluster")))
    rest = join(sizes.where(F.col("n") < min_points).select(F.col("cell").alias("key")), "cell", "key", n_cells).join(own, ["x", "y"])
    return all_core.unionByName(rest.select(columns))
