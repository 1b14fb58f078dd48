"""Property checks on random small inputs, and checks on the physical plans."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import rows_of
from tessera.operators import bfs
from tessera.operators import degree as deg
from tessera.operators import matrix as mx
from tessera.plans import graph_reports as gr
from tessera.plans import partitions as P
from test_partitions import python_bfs

EDGES = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40)
FEW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FEW
@given(edges=EDGES, rounds=st.sampled_from([1, 2, None]), data=st.data())
def test_bfs_matches_python(spark, edges, rounds, data):
    seeds = data.draw(st.lists(st.integers(0, 12), min_size=1, max_size=4, unique=True))
    frame = spark.createDataFrame(edges, "src bigint, dst bigint")
    seed_df = spark.createDataFrame([(s, s) for s in seeds], "id bigint, label bigint")
    got = {r["id"]: (r["depth"], r["label"]) for r in bfs.multi_source_bfs(frame, seed_df, rounds).collect()}
    assert got == python_bfs(edges, seeds, rounds)


@FEW
@given(edges=EDGES)
def test_degree_sum_equals_edge_count(spark, edges):
    frame = spark.createDataFrame(edges, "src bigint, dst bigint")
    hist = deg.degree_distribution(frame).collect()
    assert sum(r["degree"] * r["n_vertices"] for r in hist) == len(edges)
    assert rows_of(deg.degree_distribution(frame.repartition(5))) == rows_of(deg.degree_distribution(frame))


@FEW
@given(m=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-8, 8)), min_size=1, max_size=20),
       n=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-8, 8)), min_size=1, max_size=20))
def test_product_matches_numpy(spark, m, n):
    mf = spark.createDataFrame([(i, j, v / 4) for i, j, v in m], "i bigint, j bigint, value double")
    nf = spark.createDataFrame([(i, j, v / 4) for i, j, v in n], "i bigint, j bigint, value double")
    a, b = np.zeros((5, 5)), np.zeros((5, 5))
    for i, j, v in m:
        a[i, j] += v / 4
    for i, j, v in n:
        b[i, j] += v / 4
    support = {(i, j2) for i, k, _ in m for k2, j2, _ in n if k == k2}
    expected = a @ b
    got = {(r["i"], r["j"]): r["value"] for r in mx.multiply(mf, nf).collect()}
    assert set(got) == support
    assert all(got[c] == expected[c] for c in support)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(gr.out_degree(spark, sf001))
    assert "PushedFilters: [IsNotNull(dst)]" in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_round_plans_stay_shallow(spark, sf001):
    lines = P._adjacency(spark, sf001)
    state = P.partition_listed_or_reached(lines, P.A.first_k_listed(lines, 10), 8)
    # Each saved round is a leaf: the plan grows with the number of rounds, not exponentially.
    assert _plan(state).count("Scan") + _plan(state).count("ExistingRDD") < 60
