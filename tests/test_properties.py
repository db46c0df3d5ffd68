"""Laws of the jobs that have no SQL statement, checked against brute force or exact counts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from tellerframe.operators.graph import Graph, bfs, make_graph, three_hop_walks
from tellerframe.operators.history import current_profile, upsert_snapshot
from tellerframe.plans import activity, graph, profiles
from tellerframe.sources.tables import read_table


def _brute_bfs(vertices, edges, src, dst, max_hops):
    ids = {v[0] for v in vertices}
    e = sorted({x for x in edges if x[0] in ids and x[1] in ids}, key=lambda t: (t[0], t[1], str(t[2])))
    sources = [v[0] for v in vertices if src(v)]
    targets = {v[0] for v in vertices if dst(v)}
    walks = [((s,), ()) for s in sources]
    for length in range(0, max_hops + 1):
        found = {w for w in walks if w[0][-1] in targets}
        if found:
            return length, found
        walks = [(vs + (b,), rs + (r,)) for vs, rs in walks for a, b, r in e if a == vs[-1]]
    return None, set()


@pytest.mark.parametrize("seed", range(6))
def test_bfs_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = rnd.randint(5, 8)
    vertices = [(f"v{i}", f"n{i % 3}", rnd.choice([20, 30, 40, None])) for i in range(n)]
    edges = [(f"v{rnd.randrange(n + 1)}", f"v{rnd.randrange(n + 1)}", rnd.choice(["friend", "follow", None]))
             for _ in range(rnd.randint(8, 18))]
    edges += edges[:2]
    g = make_graph(spark.createDataFrame(vertices, "id string, name string, age bigint"),
                   spark.createDataFrame(edges, "src string, dst string, relationship string"))
    for max_hops, edge_ok in [(4, None), (3, lambda r: r is not None and r != "friend")]:
        kept = [x for x in edges if edge_ok is None or edge_ok(x[2])]
        length, expected = _brute_bfs(vertices, kept, lambda v: v[1] == "n0",
                                      lambda v: v[2] is not None and v[2] < 32, max_hops)
        cond = None if edge_ok is None else F.col("relationship") != "friend"
        got = bfs(spark, g, F.col("name") == "n0", F.col("age") < 32, max_hops, edge_cond=cond).collect()
        assert {(tuple(r["vertices"]), tuple(r["relationships"])) for r in got} == expected
        assert len(got) == len(expected)
        if got:
            assert {r["hops"] for r in got} == {length}


def test_three_hop_count_law(spark):
    folder = data_dir("sf0.001")
    g = graph.social_graph(spark, folder)
    ids = {r["id"] for r in g.vertices.collect()}
    e = [(r["src"], r["dst"]) for r in g.edges.collect() if r["src"] in ids and r["dst"] in ids]
    indeg = Counter(d for _, d in e)
    outdeg = Counter(s for s, _ in e)
    expected = sum(indeg[b] * outdeg[c] for b, c in e)
    assert three_hop_walks(g).count() == expected


def test_standardized_features_laws(spark):
    pdf = activity.standardized_features(spark, data_dir("sf0.01")).toPandas()
    scaled = np.array(pdf["scaled"].tolist())
    for j in range(4):
        col = scaled[:, j]
        if np.allclose(col, 0):
            continue
        assert abs(col.mean()) < 1e-9
        assert col.std(ddof=1) == pytest.approx(1.0, rel=1e-9)


def test_segments_are_a_kmeans_fixed_point(spark):
    folder = data_dir("sf0.01")
    seg = activity.customer_segments(spark, folder).toPandas()
    std = activity.standardized_features(spark, folder).toPandas()
    scores = ["cctxn_score", "atm_score", "cti_score", "mybank_score"]
    key = std[scores].round(12).astype(str).agg("|".join, axis=1)
    scaled = {k: np.array(v) for k, v in zip(key, std["scaled"])}
    seg_key = seg[scores].round(12).astype(str).agg("|".join, axis=1)
    x = np.array([scaled[k] for k in seg_key])
    pred = seg["prediction"].to_numpy()
    assert set(pred) == {0, 1}
    means = [x[pred == c].mean(axis=0) for c in (0, 1)]
    assert means[0][0] <= means[1][0]
    d = np.stack([((x - m) ** 2).sum(axis=1) for m in means], axis=1)
    own = d[np.arange(len(pred)), pred]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert seg.groupby(seg_key)["prediction"].nunique().max() == 1


def test_projection_matches_numpy(spark):
    folder = data_dir("sf0.01")
    std = activity.standardized_features(spark, folder).toPandas()
    proj = activity.segment_projection_2d(spark, folder).toPandas()
    x = np.array(std["scaled"].tolist())
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    pc1 = vecs[:, order[0]]
    if pc1[np.argmax(np.abs(pc1))] < 0:
        pc1 = -pc1
    expected = np.sort(x @ pc1)
    assert np.allclose(np.sort(proj["pc1"].to_numpy()), expected, atol=1e-6)
    assert np.var(proj["pc1"]) >= np.var(proj["pc2"]) - 1e-9


def _within(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= math.ceil(0.05 * exact)


def test_approx_counts_within_tolerance(spark):
    folder = data_dir("sf0.01")
    exact = profiles.profile_cardinalities(spark, folder).first().asDict()
    approx = profiles.approx_profile_cardinalities(spark, folder).first().asDict()
    assert all(_within(approx[k], exact[k]) for k in exact)
    e = {(r[0], r[1]): r[3] for r in profiles.members_by_snapshot(spark, folder).collect()}
    a = {(r[0], r[1]): r[2] for r in profiles.approx_members_by_snapshot(spark, folder).collect()}
    assert e.keys() == a.keys()
    assert all(_within(a[k], e[k]) for k in e)


def test_current_profile_upsert_laws(spark):
    folder = data_dir("odd")
    p = read_table(spark, folder, "customer_profile")
    key = ["customer_id", "partition_time", "first_seen", "snapshots"]
    at_once = current_profile(p)
    times = sorted(r[0] for r in p.select("partition_time").distinct().collect() if r[0] is not None)
    current = None
    for t in times:
        current = upsert_snapshot(current, p.where(F.col("partition_time") == t)).checkpoint()
    assert sorted(map(tuple, at_once.select(key).collect())) == sorted(map(tuple, current.select(key).collect()))
    again = upsert_snapshot(current, p.where(F.col("partition_time") == times[-1]))
    cols = [c for c in current.columns]
    assert sorted(map(tuple, again.select(cols).collect())) == sorted(map(tuple, current.select(cols).collect()))
    source = {tuple(r) for r in p.collect()}
    assert all(tuple(r) in source for r in current.select(p.columns).collect())


def test_current_profile_job_matches_single_pass(spark):
    folder = data_dir("sf0.001")
    key = ["customer_id", "partition_time", "first_seen", "snapshots"]
    stepwise = profiles.current_customer_profile(spark, folder).select(key).collect()
    single = profiles.current_customer_profile_at_once(spark, folder).select(key).collect()
    assert sorted(map(tuple, stepwise)) == sorted(map(tuple, single))


def test_graph_round_trip_keeps_vertices(spark):
    folder = data_dir("odd")
    from tellerframe.operators.graph import load_graph, save_graph
    from tellerframe.session import run_folder
    g = graph.social_graph(spark, folder)
    out = run_folder(spark, "round_trip_test")
    save_graph(g, out)
    back = load_graph(spark, out)
    assert back.vertices.schema == g.vertices.schema
    assert Counter(map(tuple, back.vertices.collect())) == Counter(map(tuple, g.vertices.collect()))
    assert Counter(map(tuple, back.edges.collect())) == Counter(map(tuple, g.edges.collect()))


def test_graph_validation_rejects_bad_ids(spark):
    edges = spark.createDataFrame([("a", "b", "friend")], "src string, dst string, relationship string")
    for ids in ([("a",), ("a",)], [("a",), (None,)]):
        with pytest.raises(ValueError):
            make_graph(spark.createDataFrame(ids, "id string"), edges)
    assert isinstance(make_graph(spark.createDataFrame([("a",), ("b",)], "id string"), edges), Graph)


def test_walk_filter_keeps_every_qualifying_walk(spark):
    folder = data_dir("sf0.001")
    g = graph.social_graph(spark, folder)
    all_walks = three_hop_walks(g).collect()
    expected = Counter(tuple(r) for r in all_walks
                       if sum(x == "friend" for x in (r["ab"], r["bc"], r["cd"])) >= 2)
    got = Counter(tuple(r) for r in three_hop_walks(g, "friend", 2).collect())
    assert got == expected


def test_product_changes_match_brute_force(spark):
    from tellerframe.plans.holdings import holdings_product_changes, ingest_holdings
    folder = data_dir("odd")
    rows = {tuple(r) for r in ingest_holdings(spark, folder).collect()}
    names = ingest_holdings(spark, folder).columns[2:]
    by_cust: dict[str, dict[str, list]] = {}
    for r in rows:
        by_cust.setdefault(r[1], {}).setdefault(r[0], []).append(r[2:])
    expected = Counter()
    for cust, months in by_cust.items():
        dates = sorted(months)
        for prev, cur in itertools.pairwise(dates):
            for p in months[prev]:
                for c in months[cur]:
                    added = tuple(sorted(n for n, a, b in zip(names, p, c) if a == 0 and b != 0))
                    dropped = tuple(sorted(n for n, a, b in zip(names, p, c) if a != 0 and b == 0))
                    if added or dropped:
                        expected[(cust, cur, added, dropped)] += 1
    got = Counter((r[0], r[1], tuple(r[2]), tuple(r[3])) for r in holdings_product_changes(spark, folder).collect())
    assert got == expected


def test_segment_centers_are_cluster_means(spark):
    folder = data_dir("sf0.01")
    centers = {r["prediction"]: np.array(r["center"]) for r in activity.segment_centers_job(spark, folder).collect()}
    seg = activity.customer_segments(spark, folder).toPandas()
    std = activity.standardized_features(spark, folder).toPandas()
    scores = ["cctxn_score", "atm_score", "cti_score", "mybank_score"]
    key = std[scores].round(12).astype(str).agg("|".join, axis=1)
    scaled = {k: np.array(v) for k, v in zip(key, std["scaled"])}
    x = np.array([scaled[k] for k in seg[scores].round(12).astype(str).agg("|".join, axis=1)])
    pred = seg["prediction"].to_numpy()
    assert sorted(centers) == [0, 1]
    for c in (0, 1):
        assert np.allclose(centers[c], x[pred == c].mean(axis=0), atol=1e-6)


def _python_holdings_rule(line):
    parts = line.replace(" ", "").split(",")
    if len(parts) not in (48, 49):
        return None
    flags = []
    for f in parts[-24:]:
        if f in ("", "NA"):
            flags.append(0)
        elif f.lstrip("+-").isdigit() and f.count("+") + f.count("-") <= 1 and f[0] in "+-0123456789":
            v = int(f)
            if not -2**31 <= v < 2**31:
                return None
            flags.append(v)
        else:
            return None
    return (parts[0], parts[1], parts[6], *flags)


def test_holdings_parse_matches_the_rule_on_random_lines(spark):
    from tellerframe.sources.holdings import parse_holdings
    from tellerframe.schemas import HOLDINGS_FLAGS
    rnd = random.Random(7)
    # Made-up lines: random widths, padding and flag texts, valid and not.
    valid = ["0", "1", " 1", "", "NA", "2", "+1", "-3", " NA "]
    invalid = ["x", "1.0", "99999999999", "1e2"]

    def flag():
        return rnd.choice(invalid) if rnd.random() < 0.01 else rnd.choice(valid)

    lines = []
    for i in range(400):
        width = rnd.choice([1, 46, 47, 48, 48, 48, 49, 49, 50])
        head = [f"2021-0{rnd.randint(1, 9)}-28", f"  {rnd.randint(1, 50)}"] + [rnd.choice(["a", " b", ""]) for _ in range(width)]
        fields = (head[:max(width - 24, 0)] + [flag() for _ in range(min(24, width))])[:width]
        lines.append((i, ",".join(fields)))
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = {r["line_no"]: (r["fecha_dato"], r["ncodpers"], r["fecha_alta"], *[r[n] for n in HOLDINGS_FLAGS])
           if r["accepted"] else None for r in parse_holdings(df).collect()}
    want = {i: _python_holdings_rule(line) for i, line in lines}
    assert got == want
    accepted = sum(v is not None for v in want.values())
    assert 100 < accepted < 400


def _python_payload_rule(raw):
    import json
    try:
        value = json.loads(raw)
    except ValueError:
        return None, None
    if isinstance(value, str):
        try:
            inner = json.loads(value)
        except ValueError:
            inner = None
        return value, inner if isinstance(inner, dict) else None
    if isinstance(value, dict):
        return raw, value
    return None, None


def test_added_activity_views_keep_totals(spark):
    folder = data_dir("odd")
    events = read_table(spark, folder, "bank_event")
    listed = events.where(F.col("theme").isin("cc_txn", "atm", "cti", "mybank")).count()
    mix = activity.customer_feed_mix(spark, folder).collect()
    assert sum(r["events"] for r in mix) == listed
    assert all(abs(sum(r[f"{t}_share"] for t in ("cc_txn", "atm", "cti", "mybank")) - 1) < 1e-12 for r in mix)
    late = activity.late_events(spark, folder).collect()
    assert sum(r["rows"] for r in late) == events.count()
    assert all(0 <= r["late_rows"] <= r["rows"] for r in late)
    per_period = activity.customer_activity_by_period(spark, folder).collect()
    assert sum(sum(r[t] or 0 for t in ("cc_txn", "atm", "cti", "mybank")) for r in per_period) == listed
