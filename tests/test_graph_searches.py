"""Core numbers, timed arrival, neighbourhood sizes and betweenness against direct computations on small random graphs."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest

from conftest import rows_of
from tessera.operators.arrival import earliest_arrival, first_departure
from tessera.operators.betweenness import betweenness
from tessera.operators.skew import EdgeJoin
from tessera.plans import vertex_layout
from tessera.session import checkpoint_root

EDGES = "src bigint, dst bigint"


def random_edges(seed: int, vertices: int, n: int) -> list[tuple[int, int]]:
    """With a hub, repeats and self-loops."""
    rng = random.Random(seed)
    edges = [(rng.randrange(vertices), int(vertices * rng.random() ** 2)) for _ in range(n)]
    return edges + [(0, v) for v in range(0, vertices, 2)] + edges[:5] + [(3, 3), (vertices + 1, vertices + 1)]


def peeled(edges):
    near = {v: set() for e in edges for v in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda u: len(near[u]))
        k = max(k, len(near[v]))
        core[v] = k
        for u in near.pop(v):
            near[u].discard(v)
    return core


@pytest.mark.parametrize("broadcast_rows", [None, -1])
def test_arrival_follows_the_order_of_time(spark, broadcast_rows):
    rng, day = random.Random(2), dt.datetime(2026, 3, 1)
    edges = [(a, b, day + dt.timedelta(hours=rng.randrange(30))) for a, b in random_edges(2, 40, 90)]
    edges += [(50, 51, day), (51, 52, day), (52, 53, day - dt.timedelta(hours=1)), (0, 50, day)]
    table = spark.createDataFrame(edges, "src bigint, dst bigint, at timestamp")
    start = first_departure(table)
    assert rows_of(start) == [(0, min(t for a, _, t in edges if a == 0))]
    reached = dict(rows_of(start))
    for now in sorted({t for _, _, t in edges}):
        for _ in edges:  # edges of one moment can follow each other
            for a, b, t in edges:
                if t == now and a in reached and reached[a] <= t:
                    reached.setdefault(b, t)
    assert rows_of(earliest_arrival(table, start, broadcast_rows)) == sorted(reached.items())
    assert 52 in reached and 53 not in reached
    assert earliest_arrival(table.limit(0), first_departure(table.limit(0))).count() == 0


def pairs_within(edges) -> list[int]:
    """The number of pairs within 0, 1, 2, ... hops; sets of vertices are the bits of a number."""
    place = {v: i for i, v in enumerate({v for e in edges for v in e})}
    reach, counts = {v: 1 << i for v, i in place.items()}, []
    while True:
        counts.append(sum(r.bit_count() for r in reach.values()))
        grown = dict(reach)
        for a, b in edges:
            grown[a] |= reach[b]
        if grown == reach:
            return counts
        reach = grown


def test_kept_edges_are_not_shuffled_again(spark):
    edges = spark.createDataFrame(random_edges(9, 300, 600), EDGES).distinct().checkpoint()
    lookup = spark.createDataFrame([(v, 2 * v) for v in range(0, 300, 3)], "id bigint, twice bigint")
    plain = rows_of(EdgeJoin(edges, -1)(lookup, "src", "id", 100))
    with EdgeJoin(edges, -1) as join:
        joined = join(lookup, "src", "id", 100)
        assert join.hot["src"] and rows_of(joined) == plain
        planned = join(lookup, "src", "id", 100)._jdf.queryExecution().executedPlan().toString()
        assert planned.count("ENSURE_REQUIREMENTS") == 1  # the lookup rows
    assert rows_of(joined) == plain


def shares_of_paths(edges, sources):
    """Betweenness by listing every shortest path."""
    out = {}
    for a, b in set(edges):
        out.setdefault(a, set()).add(b)
    vertices = {v for e in edges for v in e}
    total = dict.fromkeys(vertices, 0.0)
    for s in sources:
        paths, level = {s: [[s]]}, {s: [[s]]}
        while level:
            nxt = {}
            for v, own in level.items():
                for w in out.get(v, ()):
                    if w not in paths:
                        nxt.setdefault(w, []).extend(p + [w] for p in own)
            paths |= nxt
            level = nxt
        for t, own in paths.items():
            for path in own:
                for v in path[1:-1]:
                    total[v] += len(vertices) / len(sources) / len(own)
    return total


@pytest.mark.parametrize("broadcast_rows, share", [(None, 1), (-1, 4)])
def test_betweenness_matches_listed_paths(spark, broadcast_rows, share):
    edges = random_edges(4, 40, 70)
    sources = sorted({v for e in edges for v in e})[::share]
    found = betweenness(spark.createDataFrame(edges, EDGES), spark.createDataFrame([(s,) for s in sources], "id bigint"), broadcast_rows)
    assert dict(rows_of(found)) == pytest.approx(shares_of_paths(edges, sources))
    assert betweenness(spark.createDataFrame([], EDGES), spark.createDataFrame([], "id bigint")).count() == 0


def test_betweenness_stores_one_row_for_all_sources(spark):
    edges = random_edges(10, 60, 500)
    folders = lambda: set(Path(checkpoint_root(spark).removeprefix("file:")).glob("tessera/betweenness-*"))
    before = folders()
    betweenness(spark.createDataFrame(edges, EDGES), spark.createDataFrame([(s,) for s in range(20)], "id bigint"))
    (folder,) = folders() - before
    for stored in folder.glob("share=*"):
        assert spark.read.parquet(str(stored)).count() <= len({v for e in edges for v in e})


def test_tables_by_vertex_join_in_place(spark, scratch):
    edges = spark.createDataFrame(random_edges(5, 50, 200), EDGES)
    stored = vertex_layout.store_graph(edges, scratch, buckets=4)
    before = [rows_of(t) for t in stored]
    for again in (False, True):
        stored = vertex_layout.store_graph(edges, scratch, buckets=4) if again else stored
        plan = vertex_layout.with_source_degree(*stored)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "SortMergeJoin" in plan
        assert [rows_of(t) for t in stored] == before
    # A session that does not know the tables finds them by their folder.
    for table in (vertex_layout.EDGE_TABLE, vertex_layout.DEGREE_TABLE):
        spark.sql(f"DROP TABLE {table}")
    opened = vertex_layout.open_graph(spark.newSession(), scratch, buckets=4)
    assert [rows_of(t) for t in opened] == before
    assert "Exchange" not in vertex_layout.with_source_degree(*opened)._jdf.queryExecution().executedPlan().toString()
    for table in (vertex_layout.EDGE_TABLE, vertex_layout.DEGREE_TABLE):
        spark.sql(f"DROP TABLE {table}")


def without_rounding(rows):
    return [(*r[:-1], round(r[-1], 9)) for r in rows]


def test_betweenness_reads_its_edges_once(spark):
    edges, read = [*random_edges(5, 30, 60), (3, 3), (99, 99)], spark.sparkContext.accumulator(0)

    def counted(edge):
        read.add(1)
        return edge

    frame = spark.createDataFrame(spark.sparkContext.parallelize([*edges, edges[0]], 2).map(counted), EDGES)
    found = betweenness(frame, lambda vertices: vertices.where("id % 3 = 0"))
    assert dict(rows_of(found)) == pytest.approx(shares_of_paths(edges, sorted({v for e in edges for v in e if v % 3 == 0})))
    assert read.value == len(edges) + 1
