"""Graph operators on a small invented social graph, with answers worked out by hand."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tellerframe.operators.graph import (
    bfs,
    count_edges,
    in_degrees,
    make_graph,
    mutual_pairs,
    subgraph,
    suggested_links,
    three_hop_walks,
    triplet_subgraph,
)
from tellerframe.operators.profiling import global_min

AGES = {"a": 34, "b": 36, "c": 30, "d": 29, "e": 32, "f": 36, "g": 60}
FRIENDS = ["ab", "ed", "da", "ae"]
FOLLOWS = ["bc", "cb", "fc", "ef"]


def graph(spark, ages, friends, follows):
    vertices = spark.createDataFrame(list(ages.items()), "id string, age int")
    edges = [(*e, "friend") for e in friends] + [(*e, "follow") for e in follows]
    return make_graph(vertices, spark.createDataFrame(edges, "src string, dst string, relationship string"))


@pytest.fixture(scope="module")
def social(spark):
    return graph(spark, AGES, FRIENDS, FOLLOWS)


def joined(df, *cols):
    """Each row as one word, sorted."""
    return sorted("".join(r) for r in df.select(*cols).collect())


def test_degrees_and_counts(social):
    assert dict(in_degrees(social).collect()) == {"a": 1, "b": 2, "c": 2, "d": 1, "e": 1, "f": 1}
    assert count_edges(social, F.col("relationship") == "follow").first()[0] == 4
    assert global_min(social.vertices, "age", "youngest").first()[0] == 29


def test_mutual_pairs(social):
    assert joined(mutual_pairs(social), "a_id", "b_id") == ["bc", "cb"]
    assert joined(mutual_pairs(social, F.col("b_age") > 30), "a_id", "b_id") == ["cb"]


def test_three_hop_walks(social):
    assert three_hop_walks(social).count() == 12
    assert joined(three_hop_walks(social, "friend", 2), *"abcd") == ["aeda", "dabc", "daed", "daef", "edab", "edae"]


def test_subgraphs(social):
    part = subgraph(social, F.col("age") > 30, F.col("relationship") == "friend")
    assert joined(part.vertices, "id") == ["a", "b", "e", "f", "g"]
    assert joined(part.edges, "src", "dst") == ["ab", "ae", "da", "ed"]
    whole = subgraph(social, F.col("age") > 30, F.col("relationship") == "friend", drop_dangling=True)
    assert joined(whole.edges, "src", "dst") == ["ab", "ae"]
    older = triplet_subgraph(social, F.col("src_age") < F.col("dst_age"), F.col("relationship") == "follow")
    assert joined(older.edges, "src", "dst") == ["cb", "ef"]


def paths(spark, g, start, goal, **more):
    return joined(bfs(spark, g, F.col("id") == start, goal, **more).select(F.array_join("vertices", "").alias("p")), "p")


def test_shortest_paths(spark, social):
    young = F.col("age") < 32
    assert paths(spark, social, "e", young) == ["ed"]
    assert paths(spark, social, "e", young, max_hops=3, edge_cond=F.col("relationship") != "friend") == ["efc"]
    assert paths(spark, social, "d", young) == ["d"]  # the source is a target
    assert paths(spark, social, "a", F.col("id") == "g") == []  # no edge leads there


def test_loops_parallel_edges_and_equal_paths(spark):
    ages = dict.fromkeys("abcd", 40)
    g = graph(spark, ages, ["aa", "ab", "ab", "ac", "bd", "cd"], [])
    assert dict(in_degrees(g).collect()) == {"a": 1, "b": 2, "c": 1, "d": 2}
    assert paths(spark, g, "a", F.col("id") == "d") == ["abd", "acd"]
    assert joined(mutual_pairs(g), "a_id", "b_id") == ["aa"]
    assert Counter(joined(three_hop_walks(g), *"abcd")) == {"aaaa": 1, "aaab": 2, "aaac": 1, "aabd": 2, "aacd": 1}


def test_hub_walks_do_not_depend_on_the_split(spark):
    ages = {"h": 50} | {f"v{i}": 20 + i for i in range(12)}
    spokes = [(f"v{i}", "h") for i in range(12)] + [("h", f"v{i}") for i in range(12)]
    g = graph(spark, ages, spokes, [("h", "v3"), ("h", "h")])
    whole = Counter(map(tuple, three_hop_walks(g).collect()))
    assert whole == Counter(map(tuple, three_hop_walks(g, chunk=3).collect()))
    assert sum(whole.values()) > 12 ** 2


def test_suggestions_count_pairs_where_the_lists_arrive(spark):
    ages = {"h": 50} | {f"v{i:02}": 20 + i for i in range(14)}
    links = {(f"v{i:02}", "h") for i in range(14)} | {(f"v{i:02}", f"v{i * i % 14:02}") for i in range(2, 12)}
    friends = {v: {b for a, b in links if a == v} | {a for a, b in links if b == v} for v in ages}
    for v in ages:
        friends[v].discard(v)
    want = set()
    for v in ages:
        shared = sorted((-len(friends[v] & friends[w]), w) for w in ages if w != v and w not in friends[v] and friends[v] & friends[w])
        want |= {(v, w, -n, k) for k, (n, w) in enumerate(shared[:4], 1)}
    g = make_graph(spark.createDataFrame([(v,) for v in ages], "id string"), spark.createDataFrame(sorted(links) * 2, "src string, dst string"))
    found = suggested_links(g, F.lit(True), most=4, chunk=3)
    assert {tuple(r) for r in found.collect()} == want
    # Pairs are the bulk of the rows: none is sent to a place of its own.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\((id|a)#\d+L?, (suggested_id|b)#", plan)
