"""Result tables kept up to date by micro-batches.

A table is a folder with one sub-folder per micro-batch, ``batch=<id>``.  Writing
a batch overwrites only its own sub-folder, so a batch replayed after a restart
(same id, same rows) leaves the table unchanged.  Most tables hold a summary of
each batch's own rows (counts, minima), combined on read; these keep no state
between batches and lose no row that arrives late.

:func:`compact` merges summaries into a base, so that a reader opens one folder and
the batches since, however long the stream has run.  A manifest names the base and the
batches in it.  It becomes valid at once, with its success marker, and nothing that
an earlier manifest names is changed or deleted: readers see the same totals before,
during and after a merge, and a merge that stops halfway leaves no trace in them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.sinks import is_complete, list_dirs

#: Summaries that pile up before a stream with compaction merges them.
COMPACT_EVERY = 8


def batch_session(batch: DataFrame) -> SparkSession:
    """The session of a micro-batch, with adaptive execution on.

    Streams switch it off for the sake of stateful operators.  The jobs of a
    ``foreachBatch`` function keep no such state, and small batches run much faster with it.
    """
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    return batch.sparkSession


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id:010d}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own sub-folder (idempotent per batch id)."""
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def summary_writer(table_dir: str, summarise: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame] | None = None,
                   compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores a summary of each batch's own rows.

    Summaries are combined when the table is read, so no state is kept between
    batches and a row counts however late it arrives.  With ``combine``, they are also
    merged into the base whenever ``compact_every`` of them have piled up.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = batch_session(df)
        write_batch(summarise(df), table_dir, batch_id)
        if combine is not None:
            compact(spark, table_dir, combine, before=batch_id, at_least=compact_every)
    return write


def new_rows_writer(table_dir: str, time_col: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends the rows no other batch has stored yet.

    Equal rows share ``time_col``, so only stored rows between the batch's first and last
    time are compared.  The scan skips all others by their statistics, so the
    cost of a batch does not grow with the table.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = batch_session(df)
        rows, stored = df.distinct(), [i for i in batch_ids(spark, table_dir) if i != batch_id]
        if stored:
            time = F.unix_micros(time_col)
            span = df.agg(F.min(time).alias("first"), F.max(time).alias("last")).first()
            within = F.col(time_col).between(*[F.timestamp_micros(F.lit(t).cast("long")) for t in span])
            before = spark.read.parquet(*[batch_path(table_dir, i) for i in stored]).where(within | F.col(time_col).isNull()).alias("b")
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in df.columns]
            rows = rows.alias("n").join(before, same, "left_anti")
        write_batch(rows, table_dir, batch_id)
    return write


def batch_ids(spark: SparkSession, table_dir: str) -> list[int]:
    """Ids of the batches written to a table, in order."""
    return sorted(int(d[len("batch="):]) for d in list_dirs(spark, table_dir) if d.startswith("batch="))


def _versions(spark: SparkSession, table_dir: str, kind: str) -> list[int]:
    return sorted(int(d[len("version="):]) for d in list_dirs(spark, f"{table_dir.rstrip('/')}/{kind}") if d.startswith("version="))


def _version_path(table_dir: str, kind: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{kind}/version={version:010d}"


def live_parts(spark: SparkSession, table_dir: str) -> tuple[str | None, list[int]]:
    """The base that the newest complete manifest names, if any, and the batches that it does not hold."""
    batches = batch_ids(spark, table_dir)
    for version in reversed(_versions(spark, table_dir, "_manifest")):
        path = _version_path(table_dir, "_manifest", version)
        if is_complete(spark, path):
            merged = {r["batch"] for r in spark.read.schema("batch bigint").parquet(path).collect()}
            return _version_path(table_dir, "_base", version), [b for b in batches if b not in merged]
    return None, batches


def read_summaries(spark: SparkSession, table_dir: str, schema: str | None = None, before: int | None = None) -> DataFrame:
    """The base and all summaries that are not in it; combining them gives the table's rows.

    With ``before``, later summaries are left out.  A table without any needs a ``schema``.
    """
    base, batches = live_parts(spark, table_dir)
    paths = ([base] if base else []) + [batch_path(table_dir, b) for b in batches if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths)


def compact(spark: SparkSession, table_dir: str, combine: Callable[[DataFrame], DataFrame], before: int | None = None, at_least: int = 1) -> bool:
    """Merge the base and the summaries since into a new base; returns whether there was anything to merge.

    ``combine`` turns summaries into one, with the same columns.  While the stream
    runs, pass its current batch as ``before``: that batch may be written again after a
    restart, earlier ones are final.  With fewer than ``at_least`` new summaries nothing
    happens.  Run again after a stop, it starts over under a new version.
    """
    base, batches = live_parts(spark, table_dir)
    final = [b for b in batches if before is None or b < before]
    if len(final) < at_least:
        return False
    version = max([-1, *_versions(spark, table_dir, "_base"), *_versions(spark, table_dir, "_manifest")]) + 1
    merged = {b for b in batch_ids(spark, table_dir) if b not in batches} | set(final)
    rows = spark.read.parquet(*([base] if base else []), *[batch_path(table_dir, b) for b in final])
    combine(rows).write.parquet(_version_path(table_dir, "_base", version))
    spark.createDataFrame([(b,) for b in sorted(merged)], "batch bigint").coalesce(1).write.parquet(_version_path(table_dir, "_manifest", version))
    return True
