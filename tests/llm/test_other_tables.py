"""Vectors, captures and shards on small tables made here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tellerframe.llm import inner_product, revisits, sharding


def test_top_products_match_all_products(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-900, 900) * (1 + i % 7) for _ in range(20)]) for i in range(700)]
    rows += [(700 + i, rows[5][1]) for i in range(15)] + [(800, [1, 2]), (801, []), (802, None), (803, [1, None]), (None, [1] * 20)]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    found = inner_product.top_products(df, df.filter("id % 50 = 0"), 10, block=64).collect()
    clean = {i: v + [0] * (20 - len(v)) for i, v in rows if i is not None and v is not None and None not in v}
    want = []
    for q in (i for i in clean if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(clean[q], v)), i) for i, v in clean.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert inner_product.top_products(df.filter("false"), df.filter("false")).collect() == []


def test_blocks_of_one_repeated_id_are_all_searched(spark):
    df = spark.createDataFrame([(7, [9])] * 12 + [(1, [1]), (2, [2])], "id long, vector array<long>")
    found = inner_product.top_products(df, df.filter("id = 1"), 13, block=4).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(k, 7, 9) for k in range(1, 13)] + [(13, 2, 2)]


CAPTURE = "record_id string, warc_type string, target_uri string, captured_at long, status int, headers array<struct<name:string,value:string>>, url string"


def test_revisits_find_the_latest_earlier_response(spark):
    """Captures made up for the test, most of them of one page."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        url = rng.choice(["http://www.a.org/x/", "https://A.org:443/x#top", "http://a.org/x", "http://b.org/?b=1&a=2"])
        tag = rng.choice(["1", "2", None])
        response = rng.random() < 0.3
        headers = [("ETag", f'"{tag}"')] if tag else []
        rows.append((f"{i:03}", "response" if response else "revisit", url, rng.randint(0, 150), rng.choice([200, 200, 404]) if response else 304, headers + [("Content-Length", str(i)), ("Date", str(i))], "z"))
    rows += [("900", "revisit", None, 5, 304, None, None), ("901", "revisit", "http://b.org", None, 304, None, None), ("902", "response", "http://a.org/x", 1, 200, None, None)]
    found = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, CAPTURE)).collect()}
    place = lambda r: ("b" if "b.org" in r[2] else "a", r[3], r[0])
    responses = sorted(place(r) + (dict(r[5] or []).get("ETag"),) for r in rows if r[4] == 200)
    assert len(found) == sum(r[1] == "revisit" for r in rows)
    for r in rows:
        if r[1] != "revisit":
            continue
        earlier = [x for x in responses if r[2] and r[3] is not None and x[0] == place(r)[0] and x[1:3] < place(r)[1:]]
        got = found[r[0]]
        if not earlier:
            assert (got.resolution, got.response_id) == ("missing", None)
            continue
        mine, other = dict(r[5]).get("ETag"), earlier[-1][3]
        want = "unchecked" if not mine or not other else "resolved" if mine == other else "changed"
        assert got.resolution == want
        assert got.response_id == (None if want == "changed" else earlier[-1][2])
        if got.response_id and got.response_id != "902":
            merged = {h.name: h.value for h in got.headers}
            assert merged["Date"] == str(int(r[0])) and merged["Content-Length"] == str(int(got.response_id))
    assert revisits.resolve_revisits(spark.createDataFrame([], CAPTURE)).collect() == []


def test_shards_share_the_table_and_few_slots_move():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert set(Counter(before.tolist()).values()) <= {100, 101}
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_rows_are_placed_by_their_keys(spark):
    df = spark.createDataFrame([(i % 50, None, "old") for i in range(100)] + [(None, None, "x")], "id long, other string, shard string")
    rows = sharding.place(df, ["id", "other"], ["a", "b", "c"], 101).collect()
    assert len(rows) == 101 and len({(r.id, r.slot, r.shard) for r in rows}) == 51 and {r.shard for r in rows} == {"a", "b", "c"}
    assert sharding.place(df.filter("false"), ["id"]).collect() == []
