"""Adjacency parsing, BFS partitioning, hop distances and components."""

from __future__ import annotations

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import lines_frame, rows_of, sql_rows
from tessera.operators import bfs
from tessera.operators import labels as L
from tessera.operators.components import weak_components
from tessera.operators.strong import strong_components
from tessera.plans import adjacency_jobs as aj
from tessera.plans import partitions as P
from tessera.sources import adjacency as A
from tessera.sources.tables import load


def sizes(df):
    return dict((r["label"], r["n_vertices"]) for r in df.collect())


def python_bfs(edges, seeds, rounds):
    """Reference search: label = largest seed among those at the least hop count."""
    out = collections.defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    best = {s: (0, s) for s in seeds}
    frontier = set(seeds)
    depth = 0
    while frontier and (rounds is None or depth < rounds):
        depth += 1
        msgs = {}
        for v in frontier:
            for w in out[v]:
                if w not in best:
                    msgs[w] = max(msgs.get(w, best[v][1]), best[v][1])
        for w, lab in msgs.items():
            best[w] = (depth, lab)
        frontier = set(msgs)
    return best


def test_adjacency_parsing(spark):
    lines = lines_frame(spark, ["7", "8,9,", "1, 2 ,n/a,3", " ", "x,1", "8,4,12x", "7.5,1"])
    assert rows_of(A.adjacency_to_edges(lines)) == [(1, 2), (1, 3), (8, 4), (8, 9)]
    adj = {r["id"]: (r["neighbors"], r["first_line_no"]) for r in A.read_adjacency(lines).collect()}
    assert adj == {7: ([], 1), 8: ([9, 4], 2), 1: ([2, 3], 3)}
    q = {r["line_no"]: (r["ignored"], r["dropped"]) for r in A.quarantine_adjacency_lines(lines).collect()}
    assert q == {3: (False, 1), 4: (True, 0), 5: (True, 2), 6: (False, 1), 7: (True, 2)}


def test_tie_goes_to_larger_label(spark):
    lines = lines_frame(spark, ["1,3", "2,3", "3"])
    state = P.partition_listed_or_reached(lines, A.first_k_listed(lines, 2), 8)
    assert {r["id"]: r["label"] for r in state.collect()}[3] == 2


def test_nearer_beats_larger(spark):
    lines = lines_frame(spark, ["1,3", "9,4", "4,3", "3"])
    seeds = spark.createDataFrame([(1,), (9,)], "id bigint")
    state = P.partition_listed_or_reached(lines, seeds, 8)
    assert {r["id"]: r["label"] for r in state.collect()}[3] == 1


def test_seed_zero_spreads_and_seeds_keep_labels(spark):
    lines = lines_frame(spark, ["0,1", "5,0", "1"])
    seeds = spark.createDataFrame([(0,), (5,)], "id bigint")
    assert sizes(bfs.cluster_sizes(P.partition_listed_or_reached(lines, seeds, 8))) == {0: 2, 5: 1}


def test_round_limit(spark):
    lines = lines_frame(spark, ["1,2", "2,3", "3,4", "4"])
    seeds = spark.createDataFrame([(1,)], "id bigint")
    assert sizes(bfs.cluster_sizes(P.partition_listed_or_reached(lines, seeds, 2))) == {1: 3, -1: 1}


def test_vertex_sets_of_presets(spark):
    lines = lines_frame(spark, ["1,2", "3,4", "5", "6"])
    seeds = spark.createDataFrame([(1,)], "id bigint")
    # Listed: 1, 3, 5, 6; reached from 1: 2.
    assert sizes(bfs.cluster_sizes(P.partition_listed_or_reached(lines, seeds, 8))) == {1: 2, -1: 3}
    assert sizes(bfs.cluster_sizes(P.partition_listed(lines, seeds, 8))) == {1: 1, -1: 3}
    assert sizes(bfs.cluster_sizes(P.partition_endpoints(A.adjacency_to_edges(lines), 1, 8))) == {1: 2, -1: 2}


def test_empty_input_keeps_schema(spark):
    lines = spark.createDataFrame([], "path string, line_no bigint, line string")
    assert A.adjacency_to_edges(lines).columns == ["src", "dst"]
    assert A.adjacency_to_edges(lines).count() == 0


@pytest.mark.parametrize("rounds", [1, 8, None])
def test_bfs_matches_python_search(spark, sf001, rounds):
    lines = load(spark, sf001, "adjacency_lines")
    edges = [(r["src"], r["dst"]) for r in A.adjacency_to_edges(lines).collect()]
    seeds = [r["id"] for r in A.first_k_listed(lines, 10).collect()]
    expected = python_bfs(edges, seeds, rounds)
    state = P.partition_listed_or_reached(lines, A.first_k_listed(lines, 10), rounds)
    got = {r["id"]: (r["depth"], r["label"]) for r in state.collect() if r["label"] != -1}
    assert got == expected
    listed = {r["id"] for r in A.listed_vertices(lines).collect()}
    assert {r["id"] for r in state.collect()} == listed | set(expected)


def test_restart_resumes_with_identical_output(spark, sf001, scratch):
    lines = load(spark, sf001, "adjacency_lines")
    seeds = A.first_k_listed(lines, 10)
    edges = A.adjacency_to_edges(lines)
    state_dir = f"{scratch}/rounds"
    partial = bfs.multi_source_bfs(edges, P.seed_frame(seeds), 3, state_dir)
    assert {r["depth"] for r in partial.collect()} <= {0, 1, 2, 3}
    assert bfs.saved_rounds(spark, state_dir) == [0, 1, 2, 3]
    resumed = bfs.multi_source_bfs(edges, P.seed_frame(seeds), 8, state_dir)
    fresh = bfs.multi_source_bfs(edges, P.seed_frame(seeds), 8)
    assert rows_of(resumed) == rows_of(fresh)
    job = P.partition_bfs_job(spark, lines, f"{scratch}/job", f"{scratch}/out")
    assert rows_of(job) == rows_of(bfs.cluster_sizes(P.partition_bfs_vertices(spark, sf001)))


def test_hop_distances_match_python(spark, sf001):
    lines = load(spark, sf001, "adjacency_lines")
    edges = [(r["src"], r["dst"]) for r in A.adjacency_to_edges(lines).collect()]
    source = A.first_k_listed(lines, 1).first()["id"]
    expected = {v: d for v, (d, _) in python_bfs(edges, [source], None).items()}
    got = {r["id"]: r["hops"] for r in P.hop_distances(spark, sf001).collect()}
    assert got == expected


def test_weak_components_match_union_find(spark, sf001):
    lines = load(spark, sf001, "adjacency_lines")
    edges = [(r["src"], r["dst"]) for r in A.adjacency_to_edges(lines).collect()]
    verts = {r["id"] for r in A.listed_vertices(lines).collect()} | {d for _, d in edges}
    parent = {}

    def find(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = collections.defaultdict(list)
    for v in verts:
        groups[find(v)].append(v)
    expected = {v: max(g) for g in groups.values() for v in g}
    assert {r["id"]: r["component"] for r in P.weak_components(spark, sf001).collect()} == expected


def test_components_of_chains_and_isolated_vertices(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 102)]
    edges = spark.createDataFrame(chain, "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in range(41)] + [(100,), (101,), (102,), (200,)], "id bigint")
    got = {r["id"]: r["component"] for r in weak_components(vertices, edges).collect()}
    assert all(got[i] == 40 for i in range(41))
    assert got[100] == got[101] == 101 and got[102] == 102 and got[200] == 200


@pytest.mark.parametrize("query,sql", [
    (aj.adjacency_to_edges, aj.ADJACENCY_EDGES_SQL),
    (aj.quarantine_adjacency_lines, aj.ADJACENCY_QUARANTINE_SQL),
    (aj.degree_distribution_from_adjacency, aj.ADJACENCY_DEGREE_HISTOGRAM_SQL),
    (P.first_k_seeds, aj.FIRST_SEEDS_SQL),
    (P.random_seeds, aj.RANDOM_SEEDS_SQL),
    (P.partition_bfs, P.BFS_PARTITION_SIZES_SQL),
    (P.partition_bfs_vertices, P.BFS_PARTITION_STATE_SQL),
    (P.partition_one_round, P.ONE_ROUND_PARTITION_SIZES_SQL),
    (P.partition_labels, P.LISTED_PARTITION_SIZES_SQL),
    (P.partition_pregel, P.ENDPOINT_PARTITION_SIZES_SQL),
    (P.partition_random_seeds, P.RANDOM_SEED_PARTITION_SIZES_SQL),
    (P.seed_labels_from_tables, P.SEED_LABELS_SQL),
    (P.partition_edge_cut, P.BFS_EDGE_CUT_SQL),
    (P.partition_degree_distribution, P.BFS_CLUSTER_DEGREES_SQL),
    (P.partition_links, P.LINK_PARTITION_SIZES_SQL),
    (P.partition_edge_list, P.EDGE_LIST_PARTITION_SIZES_SQL),
    (P.propagate_labels, P.LISTED_PARTITION_SIZES_SQL),
    (P.partition_until_stable, P.UNBOUNDED_PARTITION_SIZES_SQL),
    (P.hop_distances, P.HOP_DISTANCES_SQL),
    (P.hub_hop_distances, P.HUB_HOP_DISTANCES_SQL),
    (P.weak_components, P.WEAK_COMPONENTS_SQL),
    (P.partition_restart_state, P.STOPPED_PARTITION_STATE_SQL),
    (P.partition_files, P.LABELLED_ENTRIES_SQL),
    (P.nearest_label, P.NEAREST_LABEL_SQL),
    (P.max_label, P.LABEL_ARRIVALS_SQL),
    (aj.read_adjacency, aj.ADJACENCY_LISTS_SQL),
    (aj.export_edge_list, aj.EXPORTED_EDGE_LINES_SQL),
])
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    assert rows_of(query(spark, sf001)) == sql_rows(duck, sql)


def test_shuffle_path_matches_broadcast_path(spark, sf001):
    lines = load(spark, sf001, "adjacency_lines")
    edges = A.adjacency_to_edges(lines)
    seeds = P.seed_frame(A.first_k_listed(lines, 10))
    broadcast = bfs.multi_source_bfs(edges, seeds, 8)
    shuffled = bfs.multi_source_bfs(edges, seeds, 8, broadcast_rows=0)
    assert rows_of(shuffled) == rows_of(broadcast)


def test_label_operators_agree_with_bfs(spark, sf001):
    lines = load(spark, sf001, "adjacency_lines")
    edges = A.adjacency_to_edges(lines)
    start = P.seed_labels(lines, 10)
    spread = L.propagate(start, edges, max_rounds=8)
    fused = P.partition_listed_or_reached(lines, A.first_k_listed(lines, 10), 8)
    # The loop only tracks listed vertices; compare on those.
    listed = {r["id"] for r in A.listed_vertices(lines).collect()}
    expected = {r["id"]: (r["label"], r["depth"]) for r in fused.collect() if r["id"] in listed}
    assert {r["id"]: (r["label"], r["depth"]) for r in spread.collect()} == expected
    # One round by pieces: send, union with own state, nearest label.
    one = L.nearest_label(L.label_candidates(start, L.send_labels(start, edges)))
    via_max = L.update_labels(start, L.max_label(L.open_triplets(start, edges)).withColumn("depth", F.lit(1)))
    assert {r["id"]: r["label"] for r in one.join(start.select("id"), "id", "left_semi").collect()} == \
        {r["id"]: r["label"] for r in via_max.collect()}


def test_components_of_random_sparse_graphs(spark):
    """Many small graphs at once, each in its own range of ids, against union-find."""
    rng = random.Random(11)
    edges = [(1, 5), (1, 7)]
    for g in range(1, 300):
        n = rng.randint(2, 12)
        edges += [(100 * g + rng.randrange(n), 100 * g + rng.randrange(n)) for _ in range(rng.randint(1, n))]
    root = {v: v for e in edges for v in e}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[low] = high
    frame = spark.createDataFrame(edges, "src bigint, dst bigint")
    vertices = frame.selectExpr("src as id").union(frame.select("dst"))
    assert {r["id"]: r["component"] for r in weak_components(vertices, frame).collect()} == {v: find(v) for v in root}


def test_open_triplets_lead_from_labelled_to_unlabelled_vertices(spark):
    state = spark.createDataFrame([(1, 1), (2, 2), (3, -1), (4, -1)], "id bigint, label bigint")
    edges = spark.createDataFrame([(1, 3), (1, 3), (2, 3), (1, 2), (3, 4), (4, 1)], "src bigint, dst bigint")
    assert rows_of(L.open_triplets(state, edges).select("src", "dst", "src_label")) == [(1, 3, 1), (1, 3, 1), (2, 3, 2)]


def test_long_searches_stay_narrow_and_resume_within_their_limit(spark, scratch):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "src bigint, dst bigint")
    seed = spark.createDataFrame([(0, 0)], "id bigint, label bigint")
    state = bfs.multi_source_bfs(chain, seed, None, f"{scratch}/rounds")
    assert rows_of(state.select("id", "depth")) == [(i, i) for i in range(41)]
    # A later round holds only its own vertices, and a lower limit ignores the later rounds.
    assert spark.read.parquet(f"{scratch}/rounds/round=00030").count() == 1
    assert bfs.multi_source_bfs(chain, seed, 2, f"{scratch}/rounds").agg(F.max("depth")).first()[0] == 2
    os.remove(f"{scratch}/rounds/round=00005/_SUCCESS")  # a round that a stop left unfinished
    assert bfs.saved_state(spark, f"{scratch}/rounds").agg(F.max("depth")).first()[0] == 4


def test_strong_components_match_reachability(spark):
    """Many small graphs at once, each in its own range of ids, against pairwise reachability."""
    rng, edges = random.Random(5), [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5)]
    for g in range(1, 120):
        n = rng.randint(2, 9)
        edges += [(100 * g + rng.randrange(n), 100 * g + rng.randrange(n)) for _ in range(rng.randint(1, 2 * n))]
    reach = {v: set(python_bfs([e for e in edges if e[0] // 100 == v // 100], [v], None)) for e in edges for v in e}
    frame = spark.createDataFrame(edges, "src bigint, dst bigint")
    assert {r["id"]: r["component"] for r in strong_components(frame).collect()} == \
        {v: max(w for w in reach[v] if v in reach[w]) for v in reach}
