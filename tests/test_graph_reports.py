"""Degree reports over the edge log, approximate reports and the distinct-edge table."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of, sql_rows
from tessera.operators import approx
from tessera.operators import degree as deg
from tessera.operators.pagerank import pagerank
from tessera.operators.skew import hot_keys, join_salting_hot_keys
from tessera.operators.triangles import TRIANGLE_COUNTS_SQL, triangle_counts
from tessera.plans import approx_reports as ar
from tessera.plans import edge_table as et
from tessera.plans import graph_reports as gr
from tessera.sources.tables import load
from tessera.streaming import jobs


@pytest.mark.parametrize("query,sql", [
    (gr.out_degree, deg.OUT_DEGREE_SQL),
    (gr.in_degree, deg.IN_DEGREE_SQL),
    (gr.link_degree_distribution, deg.LINK_DEGREE_HISTOGRAM_SQL),
    (gr.vertex_set, deg.VERTEX_SET_SQL),
    (gr.vertex_degrees, deg.VERTEX_DEGREES_SQL),
    (gr.distinct_edges, deg.DISTINCT_EDGES_SQL),
    (gr.top_hubs, deg.TOP_HUBS_SQL),
    (gr.daily_new_edges, deg.DAILY_NEW_EDGES_SQL),
    (gr.two_hop_walks, deg.TWO_HOP_WALKS_SQL),
    (gr.degree_distribution_by_feed, deg.DEGREE_BY_FEED_SQL),
])
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    assert rows_of(query(spark, sf001)) == sql_rows(duck, sql)


def test_small_graph_degrees(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 1), (2, 3), (3, 1)], "src bigint, dst bigint")
    assert rows_of(deg.out_degree(edges)) == [(1, 3), (2, 1), (3, 1)]
    assert rows_of(deg.vertex_degrees(edges)) == [(1, 3, 2), (2, 1, 2), (3, 1, 1)]
    # walks(1) = deg(2)+deg(2)+deg(1) = 1+1+3; walks(2) = deg(3); walks(3) = deg(1)
    assert rows_of(deg.two_hop_walks(edges)) == [(1, 3, 5), (2, 1, 1), (3, 1, 3)]
    ranked = deg.in_degree_ranking(edges).collect()
    assert [(r["id"], r["in_degree"], r["rank"]) for r in ranked] == [(1, 2, 1), (2, 2, 2), (3, 1, 3)]


def test_ranking_survives_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("id % 97 AS src", "id % 389 AS dst").repartition(13)
    ranked = deg.in_degree_ranking(df).collect()
    expected = sorted(((r["id"], r["in_degree"]) for r in deg.in_degree(df).collect()),
                      key=lambda t: (-t[1], t[0]))
    assert [(r["id"], r["in_degree"]) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, len(expected) + 1))


def test_approx_vertex_count_within_bound(spark, sf001, duck):
    row = ar.approx_vertex_count(spark, sf001).first()
    exact = duck.sql("SELECT count(DISTINCT id) FROM (SELECT src AS id FROM links WHERE dst IS NOT NULL "
                     "UNION ALL SELECT dst FROM links WHERE dst IS NOT NULL)").fetchall()[0][0]
    n_edges = duck.sql("SELECT count(*) FROM links WHERE dst IS NOT NULL").fetchall()[0][0]
    assert abs(row["n_vertices_est"] - exact) <= 0.02 * exact
    assert row["n_edges"] == n_edges


def test_approx_quantiles_within_rank_bound(spark, sf001):
    degrees = sorted(r["out_degree"] for r in gr.out_degree(spark, sf001).collect())
    n = len(degrees)
    got = {r["q"]: r["degree"] for r in ar.approx_degree_quantiles(spark, sf001).collect()}
    assert got[1.0] == degrees[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, d in enumerate(degrees) if d == got[q]]
        assert any(abs(r - target) <= 0.005 * n for r in ranks)


def test_heavy_hitters_bounds(spark, sf001):
    exact = {r["id"]: r["out_degree"] for r in gr.out_degree(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r["id"]: r["est_out_degree"] for r in ar.approx_top_hubs(spark, sf001).collect()}
    assert {v for v, d in exact.items() if d >= 0.01 * n} <= set(got)
    assert all(exact[v] >= 0.005 * n for v in got)
    assert all(abs(got[v] - exact[v]) <= 0.001 * n for v in got)


def test_heavy_hitters_with_few_counters(spark):
    # One key holds a third of the rows; 20 counters per task must still find it.
    rows = [(7, i) for i in range(3000)] + [(i, i) for i in range(6000)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint").repartition(6)
    got = {r["id"]: r["est_out_degree"] for r in approx.heavy_hitters(edges, 0.01, tracked=400).collect()}
    assert 7 in got and abs(got[7] - 3001) <= 9000 / 21


def test_distinct_targets_exact(spark, sf001, duck):
    assert rows_of(ar.approx_distinct_targets(spark, sf001)) == sql_rows(duck, approx.DISTINCT_TARGETS_SQL)


def test_daily_distinct_within_bound(spark, sf001, duck):
    exact = dict(duck.sql("SELECT CAST(added_at AS DATE), count(DISTINCT (src, dst)) FROM links "
                          "WHERE dst IS NOT NULL GROUP BY 1").fetchall())
    for r in ar.approx_daily_distinct_edges(spark, sf001).collect():
        assert abs(r["est_distinct"] - exact[r["day"]]) <= 0.02 * exact[r["day"]]


def test_sample_is_repeatable_and_sized(spark, sf001):
    n = load(spark, sf001, "links").count()
    a = rows_of(ar.sample_links(spark, sf001))
    assert a == rows_of(ar.sample_links(spark, sf001))
    assert abs(len(a) - 0.01 * n) <= 5 * math.sqrt(0.01 * n)


def test_sampled_histogram_is_exact_at_full_fraction(spark, sf001):
    full = approx.sampled_degree_distribution(deg.link_edges(load(spark, sf001, "links")), fraction=1.0)
    assert rows_of(full.select("degree", "n_vertices_est")) == rows_of(gr.link_degree_distribution(spark, sf001))


def test_edge_table_after_all_batches(spark, sf001, duck, scratch):
    links = load(spark, sf001, "links")
    folder = f"{scratch}/edge_table"
    # The first merge stops early and misses rows that arrive later in hours it merged.
    et.upsert_batches(spark, links.where("pmod(hash(src, added_at), 3) > 0"), folder, max_hours=300)
    table = et.upsert_batches(spark, links, folder)
    expected = sql_rows(duck, et.EDGE_TABLE_AFTER_ALL_BATCHES_SQL)
    assert rows_of(table) == expected
    # Merging again changes nothing.
    assert rows_of(et.upsert_batches(spark, links, folder)) == expected


def test_hot_key_join_matches_plain_join(spark):
    # Key 0 holds a third of the rows.
    big = spark.createDataFrame([(0, i) for i in range(300)] + [(i % 50, i) for i in range(600)] + [(None, 1)],
                                "k bigint, v bigint")
    small = spark.createDataFrame([(i, i * 10) for i in range(0, 40)], "key bigint, w bigint")
    hot = hot_keys(big, "k", 0.05)
    assert 0 in hot
    for how in ("inner", "left"):
        got = rows_of(join_salting_hot_keys(big, small, "k", "key", hot, how))
        plain = rows_of(big.join(small, big["k"] == small["key"], how).drop("key"))
        assert got == plain


@pytest.mark.parametrize("name", ["INGESTED_ROWS_SQL", "LATE_LINKS_SQL", "FIRST_SEEN_VERTICES_SQL"])
def test_stream_reference_sql_matches_batch_forms(spark, sf001, duck, name):
    """The stream jobs' reference answers, checked here against the same rules run as batch plans."""
    links = load(spark, sf001, "links")
    batch = {
        "INGESTED_ROWS_SQL": links.distinct(),
        "LATE_LINKS_SQL": jobs.late_links(links),
        "FIRST_SEEN_VERTICES_SQL": deg.link_edges(links).select(
            F.explode(F.array("src", "dst")).alias("id"), "added_at").groupBy("id").agg(
            F.min("added_at").alias("first_seen")),
    }
    assert rows_of(batch[name]) == sql_rows(duck, getattr(jobs, name))


def test_triangles_match_reference_sql(spark, sf001, duck):
    assert rows_of(gr.triangle_counts(spark, sf001)) == sql_rows(duck, TRIANGLE_COUNTS_SQL)


def test_pagerank_matches_numpy(spark):
    # Vertex 4 has no way out, 0 receives most links, and one edge is repeated.
    edges = [(i, 0) for i in range(1, 60)] + [(0, 1), (0, 4), (1, 1), (1, 2), (1, 2)]
    edges = [e for e in edges if e[0] != 4]
    ids = sorted({v for e in edges for v in e})
    m = np.zeros((len(ids), len(ids)))
    for s, d in set(edges):
        m[ids.index(d), ids.index(s)] = 1
    out = m.sum(axis=0)
    m[:, out == 0], out[out == 0] = 1, len(ids)
    rank = np.full(len(ids), 1 / len(ids))
    for _ in range(20):
        rank = 0.15 / len(ids) + 0.85 * (m / out) @ rank
    got = dict(map(tuple, pagerank(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()))
    assert np.allclose([got[i] for i in ids], rank, rtol=1e-9) and abs(sum(got.values()) - 1) < 1e-9


def test_triangles_read_edges_once_and_never_shuffle_pairs_of_neighbours(spark):
    edges, read = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 1), (1, 5), (5, 5), (6, 6), (None, 7), (1, 2)], spark.sparkContext.accumulator(0)

    def counted(edge):
        read.add(1)
        return edge

    found = triangle_counts(spark.createDataFrame(spark.sparkContext.parallelize(edges, 2).map(counted), "src bigint, dst bigint"))
    assert rows_of(found) == [(None, 0, 0), (1, 4, 2), (2, 2, 1), (3, 3, 2), (4, 2, 1), (5, 1, 0), (6, 0, 0), (7, 0, 0)]
    assert read.value == len(edges)
    assert not re.search(r"hashpartitioning\(v#\d+L?, w#", found._jdf.queryExecution().executedPlan().toString())
