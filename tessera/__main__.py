"""Command line: ``python -m tessera <job> <paths...>``.

Jobs read text inputs and write text outputs:

  degree-distribution EDGES OUT            'degree,count' lines (+ OUT/quarantine)
  degree-distribution-sql EDGES WAREHOUSE  histogram through catalog tables, printed
  multiply M N TMP OUT                     'i j<TAB>value' lines, products staged in TMP
  partition-bfs ADJACENCY TMP OUT          'label<TAB>count' lines, per-round state in TMP
  partition-labels ADJACENCY               cluster sizes (5 seeds, 6 rounds), printed
  partition-pregel ADJACENCY               cluster sizes (5 lowest ids, 5 rounds), printed
  kmeans POINTS CENTROIDS [OUT]            five Lloyd iterations; '(x,y)' lines or printed

Spark settings come from the environment (``spark-submit`` or
``SPARK_*`` variables); ``--master`` overrides the master.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.operators import bfs
from tessera.plans import edge_files, kmeans_jobs, matrix_jobs, partitions
from tessera.sources import adjacency as A
from tessera.sources.coordinates import read_centroid_lines, read_point_lines
from tessera.sources.text import read_text_lines


def _print_rows(df) -> None:
    for row in df.collect():
        print("\t".join("" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, args in [("degree-distribution", ["edges", "out"]),
                       ("degree-distribution-sql", ["edges", "warehouse"]),
                       ("multiply", ["m", "n", "tmp", "out"]),
                       ("partition-bfs", ["adjacency", "tmp", "out"]),
                       ("partition-labels", ["adjacency"]),
                       ("partition-pregel", ["adjacency"]),
                       ("kmeans", ["points", "centroids"])]:
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
        if name == "kmeans":
            p.add_argument("out", nargs="?")
    opts = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tessera {opts.job}")
    if opts.master:
        builder = builder.master(opts.master)
    spark = builder.getOrCreate()

    if opts.job == "degree-distribution":
        edge_files.degree_distribution_job(spark, opts.edges, opts.out)
    elif opts.job == "degree-distribution-sql":
        _print_rows(edge_files.degree_distribution_sql_job(spark, opts.edges, opts.warehouse).orderBy("degree"))
    elif opts.job == "multiply":
        matrix_jobs.matrix_multiply_job(spark, opts.m, opts.n, opts.tmp, opts.out)
    elif opts.job == "partition-bfs":
        partitions.partition_bfs_job(spark, opts.adjacency, opts.tmp, opts.out)
    elif opts.job == "partition-labels":
        lines = read_text_lines(spark, opts.adjacency)
        _print_rows(bfs.cluster_sizes(partitions.partition_listed(lines, A.first_k_listed(lines, 5), 6))
                    .orderBy("label"))
    elif opts.job == "partition-pregel":
        lines = read_text_lines(spark, opts.adjacency)
        _print_rows(bfs.cluster_sizes(partitions.partition_endpoints(A.adjacency_to_edges(lines), 5, 5))
                    .orderBy("label"))
    elif opts.job == "kmeans":
        points = read_point_lines(read_text_lines(spark, opts.points)).select("x", "y")
        centroids = read_centroid_lines(read_text_lines(spark, opts.centroids))
        result = kmeans_jobs.kmeans_from_centroids(spark, points, centroids, opts.out)
        if not opts.out:
            _print_rows(result.orderBy("cid"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
