"""Adjacency-list text: ``id,n1,n2,...`` per line.

A line is split on commas, each token trimmed of spaces, and empty tokens
dropped.  The line *counts* when its first remaining token is a base-10
signed 64-bit integer (the vertex); its other integer tokens are the
vertex's out-neighbours in order, repeats kept, and other tokens are
dropped.  A vertex listed on several lines takes the neighbours of all of
them, in line order (path, then line number).

The scalable form of an adjacency list is the *entry* frame
:func:`adjacency_entries`: one row per neighbour entry, produced line by
line with no grouping, so a hub listed on huge lines is never gathered in
one task.  :func:`read_adjacency` builds per-vertex neighbour arrays only
when a caller asks for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import INT_TOKEN_PATTERN, adjacency_tokens


def _is_int(t):
    return t.rlike(INT_TOKEN_PATTERN) & t.try_cast("bigint").isNotNull()


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``path, line_no, line, tokens, id`` (id NULL when the line does not count)."""
    toks = adjacency_tokens(F.col("line"))
    first = F.get(F.col("tokens"), 0)
    return (lines.select("path", "line_no", "line", toks.alias("tokens"))
            .withColumn("id", F.when(_is_int(first), first.try_cast("bigint"))))


def _tail(tokens):
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))


def counted_lines(lines: DataFrame) -> DataFrame:
    """Counting lines as ``(id, path, line_no, neighbors)`` with the line's own neighbours."""
    parsed = parse_adjacency_lines(lines).where(F.col("id").isNotNull())
    nbrs = F.transform(F.filter(_tail(F.col("tokens")), _is_int), lambda t: t.cast("bigint"))
    return parsed.select("id", "path", "line_no", nbrs.alias("neighbors"))


def adjacency_entries(lines: DataFrame) -> DataFrame:
    """One row per neighbour entry: ``(src, dst, path, line_no, pos)``.

    ``pos`` is the entry's 0-based place among the line's tokens after the
    vertex, so ``(path, line_no, pos)`` orders entries as listed.
    """
    parsed = parse_adjacency_lines(lines).where(F.col("id").isNotNull())
    exploded = parsed.select(F.col("id").alias("src"), "path", "line_no",
                             F.posexplode(_tail(F.col("tokens"))).alias("pos", "tok"))
    return (exploded.where(_is_int(F.col("tok")))
            .select("src", F.col("tok").cast("bigint").alias("dst"), "path", "line_no", "pos"))


def adjacency_to_edges(lines: DataFrame) -> DataFrame:
    """``(src, dst)``: one edge per neighbour entry, repeats and self-loops kept."""
    return adjacency_entries(lines).select("src", "dst")


def listed_vertices(lines: DataFrame) -> DataFrame:
    """``(id, first_path, first_line_no)`` of every vertex with a counting line."""
    first = (parse_adjacency_lines(lines).where(F.col("id").isNotNull())
             .groupBy("id").agg(F.min(F.struct("path", "line_no")).alias("first")))
    return first.select("id", F.col("first.path").alias("first_path"),
                        F.col("first.line_no").alias("first_line_no"))


def read_adjacency(lines: DataFrame) -> DataFrame:
    """``(id, neighbors, first_path, first_line_no)``, one row per listed vertex.

    Only vertices listed on several lines need their lines put together;
    each line's neighbour array is built in place and the arrays of one
    vertex are concatenated in line order.
    """
    per_line = counted_lines(lines)
    merged = per_line.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("path", "line_no", "neighbors"))).alias("ls"))
    return merged.select(
        "id",
        F.flatten(F.transform("ls", lambda x: x["neighbors"])).alias("neighbors"),
        F.col("ls")[0]["path"].alias("first_path"),
        F.col("ls")[0]["line_no"].alias("first_line_no"))


def quarantine_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Lines that are ignored or lose tokens when parsed.

    ``(path, line_no, line, ignored, dropped)``: ``ignored`` when no token
    is left or the first is not an integer (then ``dropped`` is the count
    of non-empty tokens); otherwise ``dropped`` counts the non-integer
    tokens after the first.  Lines that parse cleanly give no row.
    """
    parsed = parse_adjacency_lines(lines)
    ignored = F.col("id").isNull()
    bad_tail = F.size(F.filter(_tail(F.col("tokens")), lambda t: ~_is_int(t)))
    dropped = F.when(ignored, F.size("tokens")).otherwise(bad_tail).cast("int")
    return (parsed.select("path", "line_no", "line", ignored.alias("ignored"), dropped.alias("dropped"))
            .where(F.col("ignored") | (F.col("dropped") > 0)))


def first_k_listed(lines: DataFrame, k: int) -> DataFrame:
    """``(seed_rank, id)`` of the first k distinct vertices in line order.

    Each vertex's first line position is a partial aggregate; the k
    earliest are a distributed top-k.
    """
    firsts = listed_vertices(lines)
    top = firsts.orderBy("first_path", "first_line_no").limit(k).collect()
    rows = [(i + 1, r["id"]) for i, r in enumerate(top)]
    return lines.sparkSession.createDataFrame(rows, "seed_rank int, id bigint")


def lowest_hash_vertices(vertices: DataFrame, k: int, salt: str) -> DataFrame:
    """``(seed_rank, id, h)``: the k vertices with the smallest ``md5(salt:id)``, ties by id."""
    h = F.md5(F.concat(F.lit(salt), F.lit(":"), F.col("id").cast("string")))
    top = vertices.select("id", h.alias("h")).orderBy("h", "id").limit(k).collect()
    rows = [(i + 1, r["id"], r["h"]) for i, r in enumerate(top)]
    return vertices.sparkSession.createDataFrame(rows, "seed_rank int, id bigint, h string")
