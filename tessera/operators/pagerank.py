"""PageRank over distinct directed edges.

The edges are laid out by source once, hub sources spread over salts, and kept;
an iteration then only moves the ranks to them and one partial sum per target and
task back.  Ranks are checkpointed every iteration, which also observes the total
rank of the vertices without out-edges, the one number the next iteration needs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.operators.skew import hot_keys, salted_lookup, salted_rows
from tessera.session import ensure_checkpoint_root


def pagerank(edges: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """``(id, rank)`` of every endpoint after a fixed number of iterations from equal ranks.

    Repeated edges count once and self-loops count.  The rank of vertices
    without out-edges is shared by all vertices, so ranks sum to 1.
    """
    spark = edges.sparkSession
    ensure_checkpoint_root(spark)
    pairs = edges.select("src", "dst").distinct().checkpoint()
    roles = pairs.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("o")),
                                           F.struct(F.col("dst").alias("id"), F.lit(0).alias("o")))).alias("r"))
    vertices = roles.groupBy("r.id").agg(F.sum("r.o").alias("n_out")).checkpoint()
    n, n_sinks = vertices.agg(F.count("*"), F.count_if(F.col("n_out") == 0)).first()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    hot = hot_keys(pairs, "src")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_source = salted_rows(pairs, "src", hot).repartition(width, "src", "_salt").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranks, sunk = vertices.withColumn("rank", F.lit(1.0 / n)), n_sinks / n
        for t in range(iterations):
            shares = ranks.where("n_out > 0").select("id", (F.col("rank") / F.col("n_out")).alias("share"))
            sent = by_source.join(salted_lookup(shares, "id", hot).withColumnRenamed("id", "src"), ["src", "_salt"])
            received = sent.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("s"))
            rank = F.lit((1 - damping) / n) + damping * (F.coalesce("s", F.lit(0.0)) + F.lit(sunk / n))
            seen = Observation(f"pagerank_{t}")
            ranks = (vertices.join(received, "id", "left").select("id", "n_out", rank.alias("rank"))
                     .observe(seen, F.sum(F.when(F.col("n_out") == 0, F.col("rank"))).alias("sunk")).checkpoint())
            sunk = seen.get["sunk"] or 0.0
        return ranks.select("id", "rank")
    finally:
        by_source.unpersist()
