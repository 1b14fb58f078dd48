"""Merged stream summaries and components kept from batch to batch, over small made-up edge logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import rows_of
from tessera.sources.tables import SCHEMAS
from tessera.streaming import components, jobs, tables

START = dt.datetime(2026, 3, 1, 12)


def activity_batch(spark, table, batch, counts):
    rows = [(i, 1, n, START + dt.timedelta(days=batch), START + dt.timedelta(days=batch, hours=n)) for i, n in counts.items()]
    tables.write_batch(spark.createDataFrame(rows, jobs.ACTIVITY_SCHEMA), table, batch)


def test_totals_stay_while_summaries_merge(spark, scratch, monkeypatch):
    table = f"{scratch}/table"
    assert not tables.compact(spark, table, jobs.combine_activity) and jobs.read_activity(spark, table).count() == 0
    for batch in range(5):
        activity_batch(spark, table, batch, {1: batch + 1, 10 + batch: 1})
    before = rows_of(jobs.read_activity(spark, table))
    assert before[0][:3] == (1, 5, 15)

    # A merge that stops after its base, and one that stops within its manifest, change nothing.
    create, asked = spark.createDataFrame, jobs.read_activity(spark, table)
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        tables.compact(spark, table, jobs.combine_activity)
    monkeypatch.undo()
    assert rows_of(jobs.read_activity(spark, table)) == before
    create([(0,)], "batch bigint").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/_manifest/version=0000000007")
    assert tables.live_parts(spark, table) == (None, [0, 1, 2, 3, 4]) and rows_of(jobs.read_activity(spark, table)) == before

    # Batch 4 may still be written again, so it stays apart.
    assert tables.compact(spark, table, jobs.combine_activity, before=4, at_least=4)
    assert tables.live_parts(spark, table)[1] == [4] and rows_of(jobs.read_activity(spark, table)) == before
    assert rows_of(asked) == before  # a reader that opened the table before the merge
    activity_batch(spark, table, 4, {1: 5, 14: 1})
    assert rows_of(jobs.read_activity(spark, table)) == before
    assert not tables.compact(spark, table, jobs.combine_activity, before=5, at_least=2)
    assert rows_of(jobs.read_merged_activity(spark, table)) == before
    assert tables.live_parts(spark, table)[1] == [] and not tables.compact(spark, table, jobs.combine_activity)


def largest_reachable(edges):
    name = {v: v for e in edges for v in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            top = max(name[a], name[b])
            changed |= name[a] != top or name[b] != top
            name[a] = name[b] = top
    return name


@pytest.mark.parametrize("broadcast_rows", [components.BROADCAST_ROWS, -1])
def test_components_follow_the_growing_log(spark, scratch, monkeypatch, broadcast_rows):
    monkeypatch.setattr(components, "BROADCAST_ROWS", broadcast_rows)
    rng, seen, before, expected = random.Random(7), [], {}, []
    for day in range(5):
        edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(12)] + [(100 + day, 100 + day)]
        rows = [(a, b, START, START + dt.timedelta(days=day), "f") for a, b in [*edges, edges[0]]] + [(7, None, START, START + dt.timedelta(days=day), "f")]
        spark.createDataFrame(rows, SCHEMAS["links"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        seen += edges
        now = largest_reachable(seen)
        expected += [(START.date() + dt.timedelta(days=day), v, c) for v, c in now.items() if before.get(v) != c]
        before = now
        if day in (1, 2, 4):  # stops and goes on, once with two new days waiting
            jobs.run_all([components.start_components(jobs.link_stream(spark, f"{scratch}/in", 1), f"{scratch}/table", f"{scratch}/checkpoint", compact_every=2)])
    assert rows_of(components.read_changes(spark, f"{scratch}/table")) == sorted(expected)
    assert tables.live_parts(spark, f"{scratch}/table")[0] is not None


def test_stored_changes_need_no_merging_before_a_batch(spark):
    """Vertices keep the rows of earlier components: 1 to 5 were joined step by step, 8 and 9 at once."""
    known = [(1, 1), (2, 2), (1, 2), (5, 5), (1, 5), (2, 5), (8, 9), (9, 9), (3, 3)]
    edges = spark.createDataFrame([(1, 8), (3, 3), (4, 6), (2, 5)], "src bigint, dst bigint")
    found = components.changed_components(spark.createDataFrame(known, "id bigint, component bigint"), edges)
    assert rows_of(found) == [(1, 9), (2, 9), (4, 6), (5, 9), (6, 6)]


def test_a_renamed_component_is_looked_up_without_reading_the_others(spark, scratch):
    merged = components.latest(spark.createDataFrame([(START.date(), v, 90 if v % 2 else v) for v in range(1, 50)], components.SCHEMA).repartition(4))
    assert all(part == sorted(part) for part in merged.select("component").rdd.map(lambda r: r[0]).glom().collect())
    merged.write.parquet(f"{scratch}/base")
    known = spark.read.parquet(f"{scratch}/base").select("id", "component")
    one = components.changed_components(known, spark.createDataFrame([(4, 60), (60, 4)], "src bigint, dst bigint"))
    assert rows_of(one) == [(4, 60), (60, 60)]
    assert "GreaterThanOrEqual(component,4), LessThanOrEqual(component,4)" in one._jdf.queryExecution().toString()
    none = components.changed_components(known, spark.createDataFrame([(1, 3), (3, 1), (2, 2)], "src bigint, dst bigint"))
    assert rows_of(none) == [] and "parquet" not in none._jdf.queryExecution().toString()
