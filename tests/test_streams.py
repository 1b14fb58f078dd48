"""Streams over files that arrive out of order, across a stop and a restart."""

from __future__ import annotations

import pytest

from conftest import rows_of, sql_rows
from tessera.operators.degree import LINK_DEGREE_HISTOGRAM_SQL, OUT_DEGREE_SQL
from tessera.sources.tables import load
from tessera.streaming import jobs

LINKS = "src bigint, dst bigint, added_at timestamp, loaded_at timestamp, feed string"


@pytest.mark.parametrize("start, read, sql", [
    (jobs.start_ingest, lambda spark, table: jobs.read_table(spark, table, LINKS), jobs.INGESTED_ROWS_SQL),
    (jobs.start_hourly_counts, jobs.read_hourly_counts, jobs.HOURLY_LINK_COUNTS_SQL),
    (jobs.start_feed_lag, jobs.read_feed_lag, jobs.FEED_LAG_SQL),
    (jobs.start_out_degree, jobs.read_out_degree, OUT_DEGREE_SQL),
    (jobs.start_first_seen, jobs.read_first_seen, jobs.FIRST_SEEN_VERTICES_SQL),
    (jobs.start_dedup_edges, jobs.read_dedup_edges, jobs.EARLIEST_SIGHTINGS_SQL),
])
def test_a_stale_file_loses_nothing(spark, sf001, duck, scratch, start, read, sql):
    links = load(spark, sf001, "links")
    # The oldest third of the arrivals comes last, after a restart.
    cut = links.selectExpr("percentile_approx(unix_seconds(loaded_at), 0.33)").first()[0]
    for part in (f"unix_seconds(loaded_at) > {cut}", f"unix_seconds(loaded_at) <= {cut}"):
        links.where(part).repartition(3).write.mode("append").parquet(f"{scratch}/in")
        jobs.run_all([start(jobs.link_stream(spark, f"{scratch}/in", 2), f"{scratch}/table", f"{scratch}/checkpoint")])
    assert rows_of(read(spark, f"{scratch}/table")) == sql_rows(duck, sql)


def test_degree_transitions_across_a_restart(spark, sf001, duck, scratch):
    links = load(spark, sf001, "links")
    cut = links.selectExpr("CAST(percentile_approx(unix_seconds(loaded_at), 0.5) / 86400 AS BIGINT) * 86400").first()[0]
    for part in (f"unix_seconds(loaded_at) < {cut}", f"unix_seconds(loaded_at) >= {cut}"):
        links.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.run_all([jobs.start_degree_transitions(jobs.link_stream(spark, f"{scratch}/in"), f"{scratch}/table", f"{scratch}/checkpoint")])
    assert rows_of(jobs.read_degree_transitions(spark, f"{scratch}/table")) == sql_rows(duck, jobs.DEGREE_TRANSITIONS_SQL)
    assert rows_of(jobs.read_histogram(spark, f"{scratch}/table")) == sql_rows(duck, LINK_DEGREE_HISTOGRAM_SQL)
