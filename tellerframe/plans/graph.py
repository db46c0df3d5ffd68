"""Social-graph jobs: validation, degrees, motifs, subgraphs, search and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.operators.communities import circles, influence
from tellerframe.operators.graph import (
    bfs,
    count_edges,
    flag_dangling,
    in_degrees,
    load_graph,
    make_graph,
    mutual_pairs,
    save_graph,
    subgraph,
    suggested_links,
    three_hop_walks,
    triplet_subgraph,
)
from tellerframe.operators.graph import Graph
from tellerframe.operators.profiling import global_min
from tellerframe.session import run_folder
from tellerframe.sources.tables import read_table

# Search parameters of the breadth-first jobs.
BFS_SOURCE_NAME = "Vessa Korrin"
BFS_TARGET_MAX_AGE = 32
BFS_MAX_HOPS = 10
BFS_FILTERED_MAX_HOPS = 3


def social_graph(spark: SparkSession, data_dir: str, validate: bool = False) -> Graph:
    """The social graph from ``social_vertex`` and ``social_edge``."""
    return make_graph(read_table(spark, data_dir, "social_vertex"),
                      read_table(spark, data_dir, "social_edge"), validate=validate)


def build_social_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated graph; every edge flagged by whether its ends are vertices."""
    return flag_dangling(social_graph(spark, data_dir, validate=True))


def in_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming edges per vertex."""
    return in_degrees(social_graph(spark, data_dir))


def follow_edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of follow edges."""
    return count_edges(social_graph(spark, data_dir), F.col("relationship") == "follow", "follows")


def youngest_vertex_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest known age."""
    return global_min(read_table(spark, data_dir, "social_vertex"), "age", "min_age")


def mutual_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs linked both ways whose second vertex is over 30."""
    return mutual_pairs(social_graph(spark, data_dir), F.col("b_age") > 30)


def three_hop_walks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All directed three-edge walks."""
    return three_hop_walks(social_graph(spark, data_dir))


def friend_heavy_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-edge walks with at least two friend edges."""
    return three_hop_walks(social_graph(spark, data_dir), relationship="friend", at_least=2)


def filtered_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the subgraph of people over 30 and friend edges (filters independent)."""
    sub = subgraph(social_graph(spark, data_dir), F.col("age") > 30, F.col("relationship") == "friend")
    return sub.edges.select("src", "dst", "relationship")


def filtered_subgraph_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The whole subgraph (kept vertices and kept edges)."""
    return subgraph(social_graph(spark, data_dir), F.col("age") > 30, F.col("relationship") == "friend")


def younger_follows_older_graph(spark: SparkSession, data_dir: str) -> Graph:
    """All vertices, and follow edges from a younger to an older person."""
    return triplet_subgraph(social_graph(spark, data_dir), F.col("src_age") < F.col("dst_age"),
                            edge_cond=F.col("relationship") == "follow")


def younger_follows_older(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow edges from a younger to an older person."""
    return younger_follows_older_graph(spark, data_dir).edges.select("src", "dst", "relationship")


def bfs_shortest_paths(spark: SparkSession, data_dir: str, source_name: str = BFS_SOURCE_NAME,
                       target_max_age: int = BFS_TARGET_MAX_AGE, max_hops: int = BFS_MAX_HOPS) -> DataFrame:
    """All shortest paths from the named person to anyone younger than the age limit."""
    return bfs(spark, social_graph(spark, data_dir), F.col("name") == source_name,
               F.col("age") < target_max_age, max_hops)


def bfs_filtered_paths(spark: SparkSession, data_dir: str, source_name: str = BFS_SOURCE_NAME,
                       target_max_age: int = BFS_TARGET_MAX_AGE,
                       max_hops: int = BFS_FILTERED_MAX_HOPS) -> DataFrame:
    """The same search over non-friend edges only (a NULL relationship does not qualify)."""
    return bfs(spark, social_graph(spark, data_dir), F.col("name") == source_name,
               F.col("age") < target_max_age, max_hops,
               edge_cond=F.col("relationship") != "friend")


def influence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's share of influence, over edges of any relationship."""
    return influence(social_graph(spark, data_dir))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of people linked directly or indirectly by friend edges."""
    return circles(social_graph(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each person, the ten who share the most friends with them and are not yet friends."""
    return suggested_links(social_graph(spark, data_dir), F.col("relationship") == "friend")


def graph_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as Parquet, read it back and return the reloaded edges."""
    folder = run_folder(spark, "graph_round_trip")
    save_graph(social_graph(spark, data_dir), folder)
    return load_graph(spark, folder).edges


IN_DEGREES_SQL = "SELECT dst AS id, COUNT(*) AS in_degree FROM social_edge GROUP BY dst"

FOLLOW_EDGE_COUNT_SQL = "SELECT COUNT(*) FILTER (WHERE relationship = 'follow') AS follows FROM social_edge"

YOUNGEST_VERTEX_AGE_SQL = "SELECT MIN(age) AS min_age FROM social_vertex"

BUILD_SOCIAL_GRAPH_SQL = """
SELECT src, dst, relationship,
       src IN (SELECT id FROM social_vertex) AS src_known,
       dst IN (SELECT id FROM social_vertex) AS dst_known
FROM social_edge
"""

_MATCHABLE_SQL = """
me AS (SELECT * FROM social_edge
       WHERE src IN (SELECT id FROM social_vertex) AND dst IN (SELECT id FROM social_vertex))
"""

MUTUAL_PAIRS_SQL = f"""
WITH {_MATCHABLE_SQL}
SELECT a.id AS a_id, a.name AS a_name, a.age AS a_age, b.id AS b_id, b.name AS b_name, b.age AS b_age,
       e.relationship AS e_relationship, e2.relationship AS e2_relationship
FROM me e JOIN me e2 ON e.src = e2.dst AND e.dst = e2.src
JOIN social_vertex a ON a.id = e.src JOIN social_vertex b ON b.id = e.dst
WHERE b.age > 30
"""

THREE_HOP_WALKS_SQL = f"""
WITH {_MATCHABLE_SQL}
SELECT ab.src AS a, ab.dst AS b, bc.dst AS c, cd.dst AS d,
       ab.relationship AS ab, bc.relationship AS bc, cd.relationship AS cd
FROM me ab JOIN me bc ON ab.dst = bc.src JOIN me cd ON bc.dst = cd.src
"""

FRIEND_HEAVY_WALKS_SQL = f"""
SELECT * FROM ({THREE_HOP_WALKS_SQL})
WHERE (CASE WHEN ab = 'friend' THEN 1 ELSE 0 END) + (CASE WHEN bc = 'friend' THEN 1 ELSE 0 END)
    + (CASE WHEN cd = 'friend' THEN 1 ELSE 0 END) >= 2
"""

FILTERED_SUBGRAPH_SQL = "SELECT src, dst, relationship FROM social_edge WHERE relationship = 'friend'"

YOUNGER_FOLLOWS_OLDER_SQL = """
SELECT e.src, e.dst, e.relationship FROM social_edge e
JOIN social_vertex s ON s.id = e.src JOIN social_vertex d ON d.id = e.dst
WHERE e.relationship = 'follow' AND s.age < d.age
"""

GRAPH_ROUND_TRIP_SQL = "SELECT src, dst, relationship FROM social_edge"


def _bfs_sql(max_hops: int, edge_filter: str = "") -> str:
    return f"""
WITH RECURSIVE
e AS (SELECT DISTINCT src, dst, relationship FROM social_edge
      WHERE src IN (SELECT id FROM social_vertex) AND dst IN (SELECT id FROM social_vertex) {edge_filter}),
s AS (SELECT id FROM social_vertex WHERE name = '{BFS_SOURCE_NAME}'),
t AS (SELECT id FROM social_vertex WHERE age < {BFS_TARGET_MAX_AGE}),
reach(id, d) AS (SELECT id, 0 FROM s
                 UNION SELECT e.dst, reach.d + 1 FROM reach JOIN e ON e.src = reach.id WHERE reach.d < {max_hops}),
dist AS (SELECT id, MIN(d) AS d FROM reach GROUP BY id),
lvl AS (SELECT MIN(d) AS l FROM dist JOIN t USING (id)),
le AS (SELECT e.src, e.dst, e.relationship, ds.d AS d FROM e
       JOIN dist ds ON e.src = ds.id JOIN dist dd ON e.dst = dd.id WHERE dd.d = ds.d + 1),
p(head, vertices, rels, hops) AS (
  SELECT id, [id], CAST([] AS VARCHAR[]), 0 FROM s
  UNION ALL
  SELECT le.dst, list_append(p.vertices, le.dst), list_append(p.rels, le.relationship), p.hops + 1
  FROM p JOIN le ON le.src = p.head AND le.d = p.hops WHERE p.hops < (SELECT l FROM lvl))
SELECT vertices[1] AS source, head AS target, CAST(hops AS INTEGER) AS hops, vertices, rels AS relationships
FROM p WHERE hops = (SELECT l FROM lvl) AND head IN (SELECT id FROM t)
"""


BFS_SHORTEST_PATHS_SQL = _bfs_sql(BFS_MAX_HOPS)
BFS_FILTERED_PATHS_SQL = _bfs_sql(BFS_FILTERED_MAX_HOPS, "AND relationship <> 'friend'")

FRIEND_CIRCLES_SQL = """
WITH RECURSIVE
f AS (SELECT src, dst FROM social_edge WHERE relationship = 'friend'
      AND src IN (SELECT id FROM social_vertex) AND dst IN (SELECT id FROM social_vertex)),
links AS (SELECT src AS a, dst AS b FROM f UNION SELECT dst, src FROM f),
reach(id, other) AS (SELECT id, id FROM social_vertex UNION SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other),
named AS (SELECT id, MIN(other) AS circle FROM reach GROUP BY id)
SELECT id, circle, COUNT(*) OVER (PARTITION BY circle) AS members FROM named
"""

FRIEND_SUGGESTIONS_SQL = """
WITH f AS (SELECT src, dst FROM social_edge WHERE relationship = 'friend' AND src <> dst
           AND src IN (SELECT id FROM social_vertex) AND dst IN (SELECT id FROM social_vertex)),
links AS (SELECT src AS a, dst AS b FROM f UNION SELECT dst, src FROM f),
shared AS (SELECT x.a AS id, y.a AS suggested_id, COUNT(*) AS mutual_friends FROM links x JOIN links y ON x.b = y.b AND x.a <> y.a
           WHERE NOT EXISTS (SELECT 1 FROM links k WHERE k.a = x.a AND k.b = y.a) GROUP BY x.a, y.a)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY id ORDER BY mutual_friends DESC, suggested_id) AS INTEGER) AS rank
FROM shared QUALIFY rank <= 10
"""
