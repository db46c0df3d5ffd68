"""Property graphs as two DataFrames: motifs, subgraphs and breadth-first search.

A graph is a vertex table keyed by ``id`` and an edge table with ``src`` and
``dst``. Motifs are equi-joins of the edge table with itself and with the
vertices; an edge whose ``src`` or ``dst`` is not a vertex takes part in no
match. Hubs (vertices with very many edges) make the join keys skewed;
walks split them into buckets, and adaptive execution splits large
partitions at runtime.

Breadth-first search advances a distinct frontier one level per job and
stops at the first level that reaches a target, so the work is bounded by
the vertices within the shortest distance. Each level is checkpointed to
the shared checkpoint folder, which keeps the lineage one level deep and
lets a lost executor recompute only the current level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.functions.columns import count_matches
from tellerframe.session import shared_dir
from tellerframe.sources.tables import load_table, materialize, save_table

LISTS = 2048  # lists of neighbours counted at a time


@dataclass(frozen=True)
class Graph:
    """A directed property graph: ``vertices`` (``id``, ...) and ``edges`` (``src``, ``dst``, ...)."""

    vertices: DataFrame
    edges: DataFrame


def make_graph(vertices: DataFrame, edges: DataFrame, validate: bool = True) -> Graph:
    """Build a graph; with ``validate``, fail on a NULL or repeated vertex id.

    The check is one aggregate over the vertex ids. Edges only need
    ``src`` and ``dst`` columns; dangling edges are allowed.
    """
    missing = [c for c in ("id",) if c not in vertices.columns] + \
              [c for c in ("src", "dst") if c not in edges.columns]
    if missing:
        raise ValueError(f"graph tables lack columns: {missing}")
    if validate:
        row = vertices.agg(F.count(F.lit(1)).alias("rows"), F.count("id").alias("ids"),
                           F.count_distinct("id").alias("distinct_ids")).first()
        if row["rows"] != row["ids"]:
            raise ValueError("a vertex id is NULL")
        if row["ids"] != row["distinct_ids"]:
            raise ValueError("a vertex id is repeated")
    return Graph(vertices, edges)


def flag_dangling(g: Graph) -> DataFrame:
    """Every edge with ``src_known`` / ``dst_known``: whether each end is a vertex id."""
    ids = g.vertices.select("id").distinct()
    src = ids.select(F.col("id").alias("src"), F.lit(True).alias("_sk"))
    dst = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_dk"))
    joined = g.edges.join(src, "src", "left").join(dst, "dst", "left")
    return joined.select(*g.edges.columns,
                         F.coalesce("_sk", F.lit(False)).alias("src_known"),
                         F.coalesce("_dk", F.lit(False)).alias("dst_known"))


def in_degrees(g: Graph) -> DataFrame:
    """Incoming edge rows per destination (vertices without any are absent)."""
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(g: Graph) -> DataFrame:
    """Outgoing edge rows per source."""
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def count_edges(g: Graph, cond: Column, name: str = "edges") -> DataFrame:
    """Number of edge rows matching a predicate (NULL counts as no match)."""
    return g.edges.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))


def matchable_edges(g: Graph) -> DataFrame:
    """Edges whose both ends are vertex ids, each edge row kept."""
    ids = g.vertices.select("id")
    return (g.edges
            .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select(*g.edges.columns))


def mutual_pairs(g: Graph, b_cond: Column | None = None) -> DataFrame:
    """Edge e from a to b and e2 from b to a, in both orientations.

    ``b_cond`` filters on b's vertex columns, written as ``b_<column>``.
    Output: a_* and b_* vertex columns, e_relationship, e2_relationship.
    """
    vcols = [c for c in g.vertices.columns]
    a = g.vertices.select(*[F.col(c).alias(f"a_{c}") for c in vcols])
    b = g.vertices.select(*[F.col(c).alias(f"b_{c}") for c in vcols])
    if b_cond is not None:
        b = b.where(b_cond)
    e = g.edges.select(F.col("src").alias("a_id"), F.col("dst").alias("b_id"),
                       F.col("relationship").alias("e_relationship"))
    e2 = g.edges.select(F.col("src").alias("b_id"), F.col("dst").alias("a_id"),
                        F.col("relationship").alias("e2_relationship"))
    pairs = e.join(b, "b_id").join(e2, ["a_id", "b_id"]).join(a, "a_id")
    return pairs.select(*[f"a_{c}" for c in vcols], *[f"b_{c}" for c in vcols],
                        "e_relationship", "e2_relationship")


def _hop(edges: DataFrame, s: str, d: str, r: str) -> DataFrame:
    return edges.select(F.col("src").alias(s), F.col("dst").alias(d), F.col("relationship").alias(r))


def _extend(walks: DataFrame, hop: DataFrame, at: str, chunk: int) -> DataFrame:
    """Join walks with the edges that leave their vertex ``at``.

    A hub's edges are few rows with a huge output, which skew detection by
    size does not see. The edges of a vertex with more than ``chunk`` are
    therefore dealt to several buckets, and the walks that reach it are copied
    to each. Other vertices have one bucket.
    """
    hubs = (hop.groupBy(at).agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_buckets"))
            .where(F.col("_buckets") > 1))
    buckets = F.coalesce("_buckets", F.lit(1))
    dealt = hop.join(hubs, at, "left").select(
        *hop.columns, F.pmod(F.xxhash64(*hop.columns), buckets).cast("int").alias("_bucket"))
    copied = walks.join(hubs, at, "left").select(
        *walks.columns, F.explode(F.sequence(F.lit(0), buckets - 1)).alias("_bucket"))
    return copied.join(dealt, [at, "_bucket"]).drop("_bucket")


def _most_shared(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Rank the ``most`` others whose ``n`` sums up highest per vertex ``a``; rows come in the order of ``a``.

    The sums of the last vertex are kept for the next rows, as its lists may go on there.
    """
    def ranked(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        good = (n > 0) & (a != b)
        a, b, n = a[good], b[good], n[good]
        order = np.lexsort((b, -n, a))
        a, b, n = a[order], b[order], n[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        rank = np.arange(len(a)) - np.repeat(first, np.diff(first, append=len(a))) + 1
        top = rank <= most
        return pa.RecordBatch.from_arrays([pa.array(a[top]), pa.array(b[top]), pa.array(n[top]), pa.array(rank[top].astype(np.int32))], ["a", "b", "mutual_friends", "rank"])

    sums = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        for start in range(0, batch.num_rows, LISTS):
            rows = batch.slice(start, LISTS)
            others = rows.column("others")
            sizes = np.diff(others.offsets.to_numpy())
            new = [np.repeat(rows.column("a").to_numpy(), sizes), others.flatten().to_numpy(), np.repeat(rows.column("n").to_numpy(), sizes)]
            a, b, n = (np.concatenate(pair) for pair in zip(sums, new))
            order = np.lexsort((b, a))
            a, b, n = a[order], b[order], n[order]
            first = np.flatnonzero((np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0))
            a, b, n = a[first], b[first], np.add.reduceat(n, first)
            last = np.searchsorted(a, a[-1])
            sums = [a[last:], b[last:], n[last:]]
            yield ranked(a[:last], b[:last], n[:last])
    yield ranked(*sums)


def suggested_links(g: Graph, edge_cond: Column, most: int = 10, chunk: int = 1024) -> DataFrame:
    """For each vertex, the ``most`` others that share the most neighbours with it and aren't neighbours yet.

    Neighbours are linked by an edge that meets ``edge_cond``, in either direction. Output: id,
    suggested_id, mutual_friends and rank from 1, ties by ``suggested_id``. Each vertex gets the lists of its neighbours'
    neighbours, as numbers in the order of the ids, and they are counted where they arrive: no single pair is shuffled. The list of a
    vertex with more than ``chunk`` neighbours is cut into several, so no task sends it to all of them.
    """
    spark = g.vertices.sparkSession
    edges = matchable_edges(Graph(g.vertices, g.edges.where(edge_cond & (F.col("src") != F.col("dst")))))
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("friend")),
                             F.struct(F.col("dst").alias("id"), F.col("src").alias("friend"))))
    named = materialize(edges.select(ends.alias("link")).select("link.*").distinct(), "named-links")
    numbers = materialize(named.select("id").distinct().orderBy("id").select("id", F.monotonically_increasing_id().alias("number")), "numbers")
    links = materialize(named.join(numbers, "id").select("friend", F.col("number").alias("a"))
                        .join(numbers.withColumnRenamed("id", "friend"), "friend").select("a", F.col("number").alias("b")), "links")

    hubs = links.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_lists")).where(F.col("_lists") > 1)
    cut = links.join(hubs, "b", "left").select("a", "b", F.coalesce("_lists", F.lit(1)).alias("_lists"))
    lists = cut.groupBy("b", F.pmod(F.xxhash64("a"), "_lists").cast("int").alias("_list")).agg(F.collect_list("a").alias("others"))
    shared = (cut.select("a", "b", F.explode(F.sequence(F.lit(0), F.col("_lists") - 1)).alias("_list"))
              .join(lists, ["b", "_list"]).select("a", "others", F.lit(1).cast("long").alias("n")))
    # A neighbour counts so far below zero that no shared ones make up for it.
    known = links.select("a", F.array("b").alias("others"), F.lit(-(1 << 40)).alias("n"))
    top = (shared.unionByName(known).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a").sortWithinPartitions("a")
           .mapInArrow(partial(_most_shared, most=most), "a long, b long, mutual_friends long, rank int"))
    return (top.join(numbers.select("id", F.col("number").alias("a")), "a").join(numbers.select(F.col("id").alias("suggested_id"), F.col("number").alias("b")), "b")
            .select("id", "suggested_id", "mutual_friends", "rank"))


def three_hop_walks(g: Graph, relationship: str | None = None, at_least: int = 0,
                    chunk: int = 1024) -> DataFrame:
    """Directed walks a->b->c->d (vertices and edges may repeat).

    With ``relationship`` and ``at_least``, keep walks in which at least that
    many of the three edges have that relationship. The first two edges are
    filtered before the last join: a prefix with too few matches cannot
    reach the count with one more edge. ``chunk`` only spreads the work: the
    edges of a vertex that one task pairs with each walk reaching it.
    """
    e = matchable_edges(g)
    ab = _hop(e, "a", "b", "ab")
    bc = _hop(e, "b", "c", "bc")
    cd = _hop(e, "c", "d", "cd")
    prefix = _extend(ab, bc, "b", chunk)
    if relationship is not None and at_least > 1:
        prefix = prefix.where(count_matches(["ab", "bc"], relationship) >= at_least - 1)
    walks = _extend(prefix, cd, "c", chunk).select("a", "b", "c", "d", "ab", "bc", "cd")
    if relationship is not None and at_least > 0:
        walks = walks.where(count_matches(["ab", "bc", "cd"], relationship) >= at_least)
    return walks


def subgraph(g: Graph, vertex_cond: Column | None = None, edge_cond: Column | None = None,
             drop_dangling: bool = False) -> Graph:
    """Filter vertices and edges independently; optionally drop edges left dangling."""
    v = g.vertices if vertex_cond is None else g.vertices.where(vertex_cond)
    e = g.edges if edge_cond is None else g.edges.where(edge_cond)
    if drop_dangling:
        e = matchable_edges(Graph(v, e))
    return Graph(v, e)


def triplet_subgraph(g: Graph, cond: Column, edge_cond: Column | None = None) -> Graph:
    """Keep edges whose (source, edge, target) triplet satisfies ``cond``; all vertices stay.

    ``cond`` refers to source columns as ``src_<c>``, target columns as
    ``dst_<c>`` and edge columns by name.
    """
    vcols = [c for c in g.vertices.columns if c != "id"]
    s = g.vertices.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in vcols])
    d = g.vertices.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in vcols])
    e = g.edges if edge_cond is None else g.edges.where(edge_cond)
    kept = e.join(s, "src").join(d, "dst").where(cond).select(*g.edges.columns)
    return Graph(g.vertices, kept)


BFS_SCHEMA = "source string, target string, hops int, vertices array<string>, relationships array<string>"


def bfs(spark: SparkSession, g: Graph, from_cond: Column, to_cond: Column, max_hops: int = 10,
        edge_cond: Column | None = None) -> DataFrame:
    """All paths of the globally smallest length from a source vertex to a target vertex.

    Sources match ``from_cond``, targets ``to_cond`` (on vertex columns).
    Length 0 when a source is a target; no rows when no target is within
    ``max_hops``. One row per distinct sequence of edges, an edge identified
    by (src, dst, relationship).

    A shortest path visits one vertex per BFS level, so paths are rebuilt
    backwards from the reached targets over edges between consecutive
    levels only; no partial path that cannot reach a target is formed.
    """
    shared_dir(spark)
    e = g.edges if edge_cond is None else g.edges.where(edge_cond)
    # Edges are hash-partitioned by source once and checkpointed with that
    # partitioning, so each level's join only moves the (smaller) frontier.
    edges = (matchable_edges(Graph(g.vertices, e))
             .select("src", "dst", "relationship").distinct()
             .repartition("src").checkpoint())
    sources = g.vertices.where(from_cond).select("id").distinct().checkpoint()
    targets = g.vertices.where(to_cond).select("id").distinct().checkpoint()

    hit = sources.join(targets, "id", "left_semi")
    if not hit.isEmpty():
        return hit.select(F.col("id").alias("source"), F.col("id").alias("target"),
                          F.lit(0).alias("hops"), F.array("id").alias("vertices"),
                          F.array().cast("array<string>").alias("relationships"))

    levels = [sources]
    visited = sources
    found = None
    hit_ids = targets.withColumn("_target", F.lit(True))
    for k in range(1, max_hops + 1):
        nxt = (edges.join(levels[-1].withColumnRenamed("id", "src"), "src", "left_semi")
               .select(F.col("dst").alias("id")).distinct()
               .join(visited, "id", "left_anti")
               .join(hit_ids, "id", "left")
               .checkpoint())
        # One job answers both stop tests: is the level empty, and does it reach a target?
        sizes = nxt.agg(F.count(F.lit(1)).alias("n"), F.count("_target").alias("hits")).first()
        if sizes["n"] == 0:
            break
        level = nxt.select("id")
        levels.append(level)
        if sizes["hits"] > 0:
            found = nxt.where(F.col("_target")).select("id")
            break
        visited = visited.unionByName(level).checkpoint()
    if found is None:
        return spark.createDataFrame([], BFS_SCHEMA)

    hops = len(levels) - 1
    paths = found.select(F.col("id").alias("head"), F.array("id").alias("vertices"),
                         F.array().cast("array<string>").alias("relationships"))
    for i in range(hops, 0, -1):
        step = edges.join(levels[i - 1].withColumnRenamed("id", "src"), "src", "left_semi")
        paths = (paths.join(step, paths["head"] == step["dst"])
                 .select(F.col("src").alias("head"),
                         F.concat(F.array("src"), F.col("vertices")).alias("vertices"),
                         F.concat(F.array("relationship"), F.col("relationships")).alias("relationships"))
                 .checkpoint())
    return paths.select(F.col("head").alias("source"),
                        F.element_at("vertices", -1).alias("target"),
                        F.lit(hops).alias("hops"), "vertices", "relationships")


def save_graph(g: Graph, path: str) -> None:
    """Write vertices and edges as Parquet under ``path/vertices`` and ``path/edges``."""
    save_table(g.vertices, f"{path}/vertices")
    save_table(g.edges, f"{path}/edges")


def load_graph(spark: SparkSession, path: str) -> Graph:
    """Read a graph written by :func:`save_graph`, with its stored schemas."""
    return Graph(load_table(spark, f"{path}/vertices"), load_table(spark, f"{path}/edges"))
