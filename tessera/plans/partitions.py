"""Graph partitioning jobs: label spreading by multi-source BFS.

Three presets differ in their seeds, round limit and vertex set:

* ``listed_or_reached`` (the 8-round job): seeds are the first 10 listed
  vertices in line order; the result covers every listed vertex and every
  vertex reached within 8 hops.  Per-round state is saved, so a stopped run
  resumes from its last saved round.
* ``listed`` (5 seeds, 6 rounds): only listed vertices exist; hops use only
  edges whose target is listed.
* ``endpoints`` (5 lowest ids, 5 rounds): the vertices are all edge
  endpoints; a listed vertex without edges is absent.

All presets share one definition of a label: the largest id among the
seeds that reach a vertex in the fewest directed hops, else -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bfs
from tessera.operators.components import weak_components as components
from tessera.operators import labels as L
from tessera.operators.skew import hot_keys, join_salting_hot_keys
from tessera.plans.adjacency_jobs import ADJACENCY_TOKENS_SQL
from tessera.plans.edge_files import VALID_EDGE_LINES_SQL
from tessera.operators import degree as deg
from tessera.session import ensure_checkpoint_root, work_dir
from tessera.sources import adjacency as A
from tessera.sources import edges as E
from tessera.sources.sinks import read_delimited, write_delimited
from tessera.sources.tables import load
from tessera.sources.text import read_text_lines


def _lines(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    if isinstance(source, DataFrame):
        return source.select("path", "line_no", "line")
    return read_text_lines(spark, source)


def seed_frame(seeds: DataFrame) -> DataFrame:
    """``(id, label)`` with each seed labelled by its own id."""
    return seeds.select("id", F.col("id").alias("label"))


def seed_labels(lines: DataFrame, k: int = 10) -> DataFrame:
    """Initial state: every listed vertex, seeds labelled with their id at depth 0."""
    seeds = A.first_k_listed(lines, k)
    listed = A.listed_vertices(lines).select("id")
    return bfs.label_vertices(listed, seed_frame(seeds).withColumn("depth", F.lit(0)))


def lowest_ids(vertices: DataFrame, k: int) -> DataFrame:
    """``(id)`` of the k lowest vertex ids (a distributed top-k)."""
    return vertices.select("id").orderBy("id").limit(k)


def partition_listed_or_reached(lines: DataFrame, seeds: DataFrame, rounds: int | None,
                                state_dir: str | None = None) -> DataFrame:
    """Per-vertex ``(id, label, depth)`` over listed vertices plus all reached ones."""
    edges = A.adjacency_to_edges(lines)
    reached = bfs.multi_source_bfs(edges, seed_frame(seeds), rounds, state_dir)
    listed = A.listed_vertices(lines).select("id")
    vertices = listed.unionByName(reached.select("id")).distinct()
    return bfs.label_vertices(vertices, reached)


def partition_listed(lines: DataFrame, seeds: DataFrame, rounds: int) -> DataFrame:
    """Per-vertex state over listed vertices only; hops use edges into listed vertices."""
    ensure_checkpoint_root(lines.sparkSession)
    listed = A.listed_vertices(lines).select("id").checkpoint()
    reached = bfs.multi_source_bfs(A.adjacency_to_edges(lines), seed_frame(seeds), rounds, within=listed)
    return bfs.label_vertices(listed, reached)


def partition_endpoints(edges: DataFrame, k: int, rounds: int) -> DataFrame:
    """Per-vertex state over all edge endpoints, seeded by the k lowest ids."""
    edges = edges.select("src", "dst")
    vertices = deg.vertex_set(edges)
    seeds = lowest_ids(vertices, k)
    reached = bfs.multi_source_bfs(edges, seed_frame(seeds), rounds)
    return bfs.label_vertices(vertices, reached)


def partition_bfs_job(spark: SparkSession, source: str | DataFrame, state_dir: str, out_dir: str,
                      k: int = 10, rounds: int = 8) -> DataFrame:
    """The 8-round BFS partition: per-round state in ``state_dir``, sizes as ``label<TAB>count`` text.

    Rerunning over the same ``state_dir`` resumes after the last completely
    saved round and writes the same output.  The text output is committed
    by Spark's file commit protocol, so no partial output is visible.
    """
    lines = _lines(spark, source)
    seeds = A.first_k_listed(lines, k)
    state = partition_listed_or_reached(lines, seeds, rounds, state_dir=f"{state_dir}/rounds")
    sizes = bfs.cluster_sizes(state)
    write_delimited(sizes, out_dir, ["label", "n_vertices"], style="tab", order_by=["label"])
    return read_delimited(spark, out_dir, "label bigint, n_vertices bigint", sep="\t")


def labelled_edges(lines: DataFrame, state: DataFrame) -> DataFrame:
    """``(src, dst, m, label, dst_label)``: each distinct edge, its number of entries and its ends' labels.

    The edges are saved first, so finding the hub vertices and the two joins
    read them without parsing the lines again.
    """
    ensure_checkpoint_root(lines.sparkSession)
    pairs = A.adjacency_to_edges(lines).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")).checkpoint()
    labels = state.select("id", "label")
    with_src = join_salting_hot_keys(pairs, labels, "src", "id", hot_keys(pairs, "src"), "left")
    both = join_salting_hot_keys(with_src, labels.withColumnRenamed("label", "dst_label"), "dst", "id", hot_keys(pairs, "dst"), "left")
    return both.select("src", "dst", "m", F.coalesce("label", F.lit(-1)).cast("bigint").alias("label"),
                       F.coalesce("dst_label", F.lit(-1)).cast("bigint").alias("dst_label"))


def edge_cut(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Per label: vertices, edges kept inside and edges leaving it.

    Every neighbour entry is an edge; endpoints outside ``state`` count as
    label -1.
    """
    both = labelled_edges(lines, state).select("label", F.col("dst_label").alias("ld"), "m")
    per_label = both.groupBy("label").agg(
        F.sum(F.when(F.col("label") == F.col("ld"), F.col("m")).otherwise(0)).alias("internal_edges"),
        F.sum(F.when(F.col("label") != F.col("ld"), F.col("m")).otherwise(0)).alias("cut_edges"))
    sizes = bfs.cluster_sizes(state)
    return (sizes.join(per_label, "label", "left")
            .select("label", "n_vertices",
                    F.coalesce("internal_edges", F.lit(0)).cast("bigint").alias("internal_edges"),
                    F.coalesce("cut_edges", F.lit(0)).cast("bigint").alias("cut_edges")))


def write_partition_files(lines: DataFrame, state: DataFrame, out_dir: str) -> DataFrame:
    """Every neighbour entry ``(label, src, dst, dst_label)``, written to one folder per label of its source.

    Rows are balanced by label before the write, so a small cluster gets one
    file and a large one several.
    """
    entries = labelled_edges(lines, state).select("label", "src", "dst", "dst_label", F.explode(F.sequence(F.lit(1), "m")))
    entries.select("label", "src", "dst", "dst_label").hint("rebalance", "label").write.partitionBy("label").parquet(out_dir)
    stored = lines.sparkSession.read.schema("label bigint, src bigint, dst bigint, dst_label bigint").parquet(out_dir)
    return stored.select("label", "src", "dst", "dst_label")


def label_arrivals(edges: DataFrame, seeds: DataFrame, supersteps: int) -> DataFrame:
    """``(id, superstep, label, n_open_edges)`` of every vertex that takes a label in a superstep.

    An edge is open while its source has a label and its target has none.  Targets
    of open edges take the largest label among them and keep it.
    """
    ensure_checkpoint_root(edges.sparkSession)
    kept = edges.checkpoint()
    state = seeds.select("id", F.lit(0).alias("superstep"), F.col("id").alias("label"), F.lit(0).cast("bigint").alias("n_open_edges"))
    for step in range(1, supersteps + 1):
        new = L.max_label(L.open_triplets(state, kept)).select("id", F.lit(step).alias("superstep"), "label", F.col("n_triplets").alias("n_open_edges"))
        state = state.unionByName(new).checkpoint()
    return state.where("superstep > 0")


def degree_by_cluster(lines: DataFrame, state: DataFrame) -> DataFrame:
    """``(label, degree, n_vertices)``: out-degree histogram within each cluster."""
    degrees = deg.out_degree(A.adjacency_to_edges(lines), "degree")
    per_vertex = (state.select("id", "label").join(degrees, "id", "left")
                  .select("label", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))
    return per_vertex.groupBy("label", "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


# ---------------------------------------------------------------- runners over a data folder


def _adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "adjacency_lines")


def partition_bfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes of the 8-round BFS partition of the stored adjacency lines."""
    base = work_dir(spark, "partition_bfs")
    return partition_bfs_job(spark, _adjacency(spark, tables_dir), f"{base}/state", f"{base}/sizes")


def partition_bfs_restart(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The 8-round partition over a resumable state folder.

    Pass the ``state_dir`` of a stopped run to resume it from its last
    saved round; by default a fresh folder is used.
    """
    base = work_dir(spark, "partition_bfs_restart")
    return partition_bfs_job(spark, _adjacency(spark, tables_dir), state_dir or f"{base}/state", f"{base}/sizes")


def partition_bfs_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vertex label and depth of the 8-round BFS partition."""
    lines = _adjacency(spark, tables_dir)
    return partition_listed_or_reached(lines, A.first_k_listed(lines, 10), 8)


def partition_restart_state(spark: SparkSession, tables_dir: str, stop_after: int = 4) -> DataFrame:
    """Per-vertex state of a partition run stopped after a round, rebuilt from its saved rounds alone."""
    lines, state_dir = _adjacency(spark, tables_dir), work_dir(spark, "partition_restart_state")
    bfs.multi_source_bfs(A.adjacency_to_edges(lines), seed_frame(A.first_k_listed(lines, 10)), stop_after, state_dir)
    saved = bfs.saved_state(spark, state_dir)
    vertices = A.listed_vertices(lines).select("id").unionByName(saved.select("id")).distinct()
    return bfs.label_vertices(vertices, saved)


def partition_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph's edges in one folder per cluster of the 8-round BFS partition."""
    lines = _adjacency(spark, tables_dir)
    state = partition_listed_or_reached(lines, A.first_k_listed(lines, 10), 8)
    return write_partition_files(lines, state, work_dir(spark, "partition_files"))


def nearest_label(spark: SparkSession, tables_dir: str, rounds: int = 8) -> DataFrame:
    """The last merge of the BFS partition: own states and sent labels, merged to the nearest."""
    lines = _adjacency(spark, tables_dir)
    before = partition_listed_or_reached(lines, A.first_k_listed(lines, 10), rounds - 1)
    merged = L.nearest_label(L.label_candidates(before, L.send_labels(before, A.adjacency_to_edges(lines))))
    return merged.select("id", "label", "depth", "n_candidates", "n_labels")


def max_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each vertex gets its label in the label spread from the 5 lowest ids, and from how many edges."""
    edges = A.adjacency_to_edges(_adjacency(spark, tables_dir))
    return label_arrivals(edges, lowest_ids(deg.vertex_set(edges), 5), 5)


def partition_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes after one round of label spreading from the first 10 seeds."""
    lines = _adjacency(spark, tables_dir)
    return bfs.cluster_sizes(partition_listed_or_reached(lines, A.first_k_listed(lines, 10), 1))


def partition_until_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes of the BFS partition run until no new vertex is reached."""
    lines = _adjacency(spark, tables_dir)
    return bfs.cluster_sizes(partition_listed_or_reached(lines, A.first_k_listed(lines, 10), None))


def partition_random_seeds(spark: SparkSession, tables_dir: str, k: int = 10, salt: str = "0") -> DataFrame:
    """Cluster sizes of the 8-round partition from k salted-hash seeds."""
    lines = _adjacency(spark, tables_dir)
    seeds = A.lowest_hash_vertices(A.listed_vertices(lines), k, salt)
    return bfs.cluster_sizes(partition_listed_or_reached(lines, seeds, 8))


def partition_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes over listed vertices: 5 seeds in line order, 6 rounds."""
    lines = _adjacency(spark, tables_dir)
    return bfs.cluster_sizes(partition_listed(lines, A.first_k_listed(lines, 5), 6))


def propagate_labels(spark: SparkSession, tables_dir: str, k: int = 5, rounds: int = 6) -> DataFrame:
    """Cluster sizes from the generic send/merge/update loop over the listed vertices.

    Seeds are the first k listed vertices; messages to vertices that are not
    listed are dropped, so this equals the listed-vertices preset.
    """
    lines = _adjacency(spark, tables_dir)
    state = L.propagate(seed_labels(lines, k), A.adjacency_to_edges(lines), max_rounds=rounds)
    return bfs.cluster_sizes(state)


def partition_pregel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes over all edge endpoints: 5 lowest ids, 5 rounds."""
    lines = _adjacency(spark, tables_dir)
    return bfs.cluster_sizes(partition_endpoints(A.adjacency_to_edges(lines), 5, 5))


def partition_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes of the edge log's graph: 5 lowest ids, 5 rounds."""
    edges = deg.link_edges(load(spark, tables_dir, "links")).select("src", "dst")
    return bfs.cluster_sizes(partition_endpoints(edges, 5, 5))


def partition_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes of the graph of the valid edge-list lines: 5 lowest ids, 5 rounds."""
    edges = E.valid_edges(load(spark, tables_dir, "edge_lines")).select("src", "dst")
    return bfs.cluster_sizes(partition_endpoints(edges, 5, 5))


def partition_edge_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, internal and cut edges of each cluster of the 8-round partition."""
    lines = _adjacency(spark, tables_dir)
    state = partition_listed_or_reached(lines, A.first_k_listed(lines, 10), 8)
    return edge_cut(lines, state)


def partition_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree histogram within each cluster of the 8-round partition."""
    lines = _adjacency(spark, tables_dir)
    state = partition_listed_or_reached(lines, A.first_k_listed(lines, 10), 8)
    return degree_by_cluster(lines, state)


def hop_distances(spark: SparkSession, tables_dir: str, source: int | None = None) -> DataFrame:
    """Hop count from ``source`` (default: the first listed vertex) to every vertex it reaches."""
    lines = _adjacency(spark, tables_dir)
    if source is None:
        src = A.first_k_listed(lines, 1).select("id")
    else:
        src = spark.createDataFrame([(int(source),)], "id bigint")
    return bfs.hop_distances(A.adjacency_to_edges(lines), src)


def hub_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hop count from the top source vertex of the edge log to every vertex it reaches."""
    edges = deg.link_edges(load(spark, tables_dir, "links")).select("src", "dst")
    hub = deg.top_out_degree(edges, 1).select("id")
    return bfs.hop_distances(edges, hub)


def first_k_seeds(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first k listed vertices in line order."""
    return A.first_k_listed(_adjacency(spark, tables_dir), k)


def random_seeds(spark: SparkSession, tables_dir: str, k: int = 10, salt: str = "0") -> DataFrame:
    """k listed vertices with the smallest salted MD5, repeatable per salt."""
    return A.lowest_hash_vertices(A.listed_vertices(_adjacency(spark, tables_dir)), k, salt)


def seed_labels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial partition state of the stored adjacency lines."""
    return seed_labels(_adjacency(spark, tables_dir), 10)


def weak_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected component (named by its largest id) of every adjacency vertex."""
    lines = _adjacency(spark, tables_dir)
    edges = A.adjacency_to_edges(lines)
    vertices = A.listed_vertices(lines).select("id").unionByName(
        edges.select(F.col("dst").alias("id"))).distinct()
    return components(vertices, edges)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ADJACENCY_SOURCE = ADJACENCY_TOKENS_SQL.strip() + """,
listed AS (SELECT DISTINCT id FROM c WHERE id IS NOT NULL),
ordered AS (SELECT id, row_number() OVER (ORDER BY path, line_no) AS r FROM (
  SELECT id, path, line_no, row_number() OVER (PARTITION BY id ORDER BY path, line_no) AS k
  FROM c WHERE id IS NOT NULL) WHERE k = 1)"""


def _bfs_sql(seeds: str, edges: str, vertices: str, rounds: int, select: str,
             source: str = _ADJACENCY_SOURCE) -> str:
    """A bounded multi-source search written as a recursive query; ``source`` defines ``entries``."""
    prefix = source.strip().replace("WITH ", "WITH RECURSIVE ", 1)
    return prefix + f""",
seeds AS ({seeds}),
e AS ({edges}),
walk(id, label, depth) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT e.dst, w.label, w.depth + 1 FROM walk w JOIN e ON e.src = w.id WHERE w.depth < {rounds}),
nearest AS (SELECT id, min(depth) AS depth FROM walk GROUP BY id),
reached AS (SELECT w.id, max(w.label) AS label, w.depth FROM walk w JOIN nearest n USING (id, depth)
            GROUP BY w.id, w.depth),
vertices AS ({vertices}),
state AS (SELECT v.id, coalesce(r.label, -1) AS label, r.depth FROM vertices v LEFT JOIN reached r USING (id))
{select}"""


_SIZES = "SELECT label, count(*) AS n_vertices FROM state GROUP BY label"
_FIRST_SEEDS = "SELECT id FROM ordered WHERE r <= {k}"
_ALL_ENTRIES = "SELECT DISTINCT src, dst FROM entries"
_LISTED_OR_REACHED = "SELECT id FROM listed UNION SELECT id FROM reached"

# Cluster sizes of the 8-round BFS partition from the first 10 listed vertices.
BFS_PARTITION_SIZES_SQL = _bfs_sql(_FIRST_SEEDS.format(k=10), _ALL_ENTRIES, _LISTED_OR_REACHED, 8, _SIZES)

# Per-vertex label and depth of the 8-round BFS partition.
BFS_PARTITION_STATE_SQL = _bfs_sql(_FIRST_SEEDS.format(k=10), _ALL_ENTRIES, _LISTED_OR_REACHED, 8,
                                   "SELECT id, label, depth FROM state")

# Cluster sizes after one round from the first 10 listed vertices.
ONE_ROUND_PARTITION_SIZES_SQL = _bfs_sql(_FIRST_SEEDS.format(k=10), _ALL_ENTRIES, _LISTED_OR_REACHED, 1, _SIZES)

# Cluster sizes over listed vertices: 5 seeds in line order, 6 rounds, edges into listed vertices only.
LISTED_PARTITION_SIZES_SQL = _bfs_sql(
    _FIRST_SEEDS.format(k=5),
    "SELECT DISTINCT src, dst FROM entries WHERE dst IN (SELECT id FROM listed)",
    "SELECT id FROM listed", 6, _SIZES)

# Cluster sizes over all edge endpoints: the 5 lowest ids, 5 rounds.
ENDPOINT_PARTITION_SIZES_SQL = _bfs_sql(
    "SELECT id FROM (SELECT src AS id FROM entries UNION SELECT dst FROM entries) ORDER BY id LIMIT 5",
    _ALL_ENTRIES, "SELECT src AS id FROM entries UNION SELECT dst FROM entries", 5, _SIZES)

_LOWEST_5 = "SELECT id FROM (SELECT src AS id FROM entries UNION SELECT dst FROM entries) ORDER BY id LIMIT 5"
_ENDPOINTS = "SELECT src AS id FROM entries UNION SELECT dst FROM entries"

# Cluster sizes of the edge log's graph: the 5 lowest ids, 5 rounds.
LINK_PARTITION_SIZES_SQL = _bfs_sql(
    _LOWEST_5, _ALL_ENTRIES, _ENDPOINTS, 5, _SIZES,
    source="WITH entries AS (SELECT src, dst FROM links WHERE dst IS NOT NULL)")

# Cluster sizes of the graph of the valid edge-list lines: the 5 lowest ids, 5 rounds.
EDGE_LIST_PARTITION_SIZES_SQL = _bfs_sql(
    _LOWEST_5, _ALL_ENTRIES, _ENDPOINTS, 5, _SIZES,
    source=VALID_EDGE_LINES_SQL.strip() + ",\nentries AS (SELECT src, dst FROM p WHERE src IS NOT NULL AND dst IS NOT NULL)")

# Initial state: seeds labelled with their own id at depth 0, other listed vertices unassigned.
SEED_LABELS_SQL = _bfs_sql(_FIRST_SEEDS.format(k=10), _ALL_ENTRIES, "SELECT id FROM listed", 0,
                           "SELECT id, label, CAST(depth AS INTEGER) AS depth FROM state")

# Size, internal and cut edges (entries, repeats counted) of each cluster of the 8-round partition.
BFS_EDGE_CUT_SQL = _bfs_sql(_FIRST_SEEDS.format(k=10), _ALL_ENTRIES, _LISTED_OR_REACHED, 8, """,
lab AS (SELECT en.src, en.dst, coalesce(a.label, -1) AS ls, coalesce(b.label, -1) AS ld
        FROM entries en LEFT JOIN state a ON a.id = en.src LEFT JOIN state b ON b.id = en.dst),
cut AS (SELECT ls AS label, count(*) FILTER (WHERE ls = ld) AS internal_edges,
               count(*) FILTER (WHERE ls <> ld) AS cut_edges FROM lab GROUP BY ls),
sizes AS (SELECT label, count(*) AS n_vertices FROM state GROUP BY label)
SELECT s.label, s.n_vertices, coalesce(c.internal_edges, 0) AS internal_edges, coalesce(c.cut_edges, 0) AS cut_edges
FROM sizes s LEFT JOIN cut c USING (label)""")

# Cluster sizes of the 8-round partition from the 10 listed vertices with the smallest md5('0:' || id).
RANDOM_SEED_PARTITION_SIZES_SQL = _bfs_sql(
    "SELECT id FROM (SELECT id, md5('0:' || CAST(id AS VARCHAR)) AS h FROM listed) ORDER BY h, id LIMIT 10",
    _ALL_ENTRIES, _LISTED_OR_REACHED, 8, _SIZES)

# Out-degree histogram (neighbour entries, 0 when none) within each cluster of the 8-round partition.
BFS_CLUSTER_DEGREES_SQL = _bfs_sql(_FIRST_SEEDS.format(k=10), _ALL_ENTRIES, _LISTED_OR_REACHED, 8, """,
deg AS (SELECT src AS id, count(*) AS degree FROM entries GROUP BY src)
SELECT s.label, coalesce(d.degree, 0) AS degree, count(*) AS n_vertices
FROM state s LEFT JOIN deg d USING (id) GROUP BY s.label, coalesce(d.degree, 0)""")


# Per-vertex state after 4 of the partition's rounds.
STOPPED_PARTITION_STATE_SQL = _bfs_sql(_FIRST_SEEDS.format(k=10), _ALL_ENTRIES, _LISTED_OR_REACHED, 4,
                                       "SELECT id, label, depth FROM state")

# Every neighbour entry with the 8-round partition's labels of its ends.
LABELLED_ENTRIES_SQL = _bfs_sql(_FIRST_SEEDS.format(k=10), _ALL_ENTRIES, _LISTED_OR_REACHED, 8, """
SELECT coalesce(a.label, -1) AS label, en.src, en.dst, coalesce(b.label, -1) AS dst_label
FROM entries en LEFT JOIN state a ON a.id = en.src LEFT JOIN state b ON b.id = en.dst""")

# States after 7 rounds and the labels sent in the eighth, merged to the nearest label.
NEAREST_LABEL_SQL = _bfs_sql(_FIRST_SEEDS.format(k=10), _ALL_ENTRIES, _LISTED_OR_REACHED, 7, """,
cand AS (SELECT id, label, depth FROM state UNION ALL
         SELECT en.dst, s.label, s.depth + 1 FROM entries en JOIN state s ON s.id = en.src WHERE s.label <> -1),
best AS (SELECT id, count(*) AS n_candidates, min(depth) FILTER (WHERE label <> -1) AS depth FROM cand GROUP BY id)
SELECT b.id, coalesce(max(c.label), -1) AS label, b.depth, b.n_candidates, count(DISTINCT c.label) AS n_labels
FROM best b LEFT JOIN cand c ON c.id = b.id AND c.depth = b.depth AND c.label <> -1
GROUP BY b.id, b.depth, b.n_candidates""")

# Superstep, label and open edges of every vertex labelled from the 5 lowest ids in 5 supersteps.
LABEL_ARRIVALS_SQL = _bfs_sql(_LOWEST_5, _ALL_ENTRIES, _ENDPOINTS, 5, """
SELECT b.id, b.depth AS superstep, b.label, count(*) AS n_open_edges
FROM state b JOIN entries en ON en.dst = b.id JOIN state a ON a.id = en.src AND a.depth = b.depth - 1
WHERE b.depth > 0 GROUP BY b.id, b.depth, b.label""")


def _unbounded_bfs_sql(seeds: str, vertices: str | None, select: str,
                       source: str = _ADJACENCY_SOURCE) -> str:
    """A search with no round limit: a keyed recursive query that stops when no vertex is new."""
    prefix = source.strip().replace("WITH ", "WITH RECURSIVE ", 1)
    vertex_cte = f"vertices AS ({vertices})," if vertices else ""
    state = ("state AS (SELECT v.id, coalesce(r.label, -1) AS label, r.depth "
             "FROM vertices v LEFT JOIN reached r USING (id))" if vertices else
             "state AS (SELECT id, label, depth FROM reached)")
    return prefix + f""",
seeds AS ({seeds}),
e AS (SELECT DISTINCT src, dst FROM entries),
walk(id, label, depth) USING KEY (id) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT e.dst, max(w.label), min(w.depth) + 1
  FROM walk w JOIN e ON e.src = w.id
  WHERE e.dst NOT IN (SELECT id FROM recurring.walk)
  GROUP BY e.dst),
reached AS (SELECT id, label, depth FROM walk),
{vertex_cte}
{state}
{select}"""


# Cluster sizes of the BFS partition from the first 10 listed vertices with no round limit.
UNBOUNDED_PARTITION_SIZES_SQL = _unbounded_bfs_sql(_FIRST_SEEDS.format(k=10), _LISTED_OR_REACHED, _SIZES)

# Hop count from the first listed vertex to every vertex it reaches.
HOP_DISTANCES_SQL = _unbounded_bfs_sql(_FIRST_SEEDS.format(k=1), None,
                                       "SELECT id, CAST(depth AS INTEGER) AS hops FROM state")

# Hop count from the source vertex with the most edges (ties: smallest id) to every vertex it reaches.
HUB_HOP_DISTANCES_SQL = _unbounded_bfs_sql(
    "SELECT src AS id FROM entries GROUP BY src ORDER BY count(*) DESC, src LIMIT 1", None,
    "SELECT id, CAST(depth AS INTEGER) AS hops FROM state",
    source="WITH entries AS (SELECT src, dst FROM links WHERE dst IS NOT NULL)")

# Weakly connected components named by their largest vertex id: changed labels spread along
# undirected edges until no vertex learns a larger id.
WEAK_COMPONENTS_SQL = _ADJACENCY_SOURCE.strip().replace("WITH ", "WITH RECURSIVE ", 1) + """,
und AS (SELECT DISTINCT src AS a, dst AS b FROM entries WHERE src <> dst
        UNION SELECT DISTINCT dst, src FROM entries WHERE src <> dst),
vertices AS (SELECT id FROM listed UNION SELECT dst FROM entries),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT u.b, max(c.component)
  FROM cc c JOIN und u ON u.a = c.id JOIN recurring.cc cur ON cur.id = u.b
  GROUP BY u.b
  HAVING max(c.component) > max(cur.component))
SELECT id, component FROM cc
"""
