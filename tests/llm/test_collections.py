"""Mixes, source audits and searches over small invented tables, against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tellerframe.llm import divergence, mixing, search
from tellerframe.llm.storage import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, item string, size string, key string, term string"
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def make(spark, rows):
    """Rows of (doc_id, text, lang, source), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, None, "x", "y", "z", "w") for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def rows():
    """Invented documents: many copies of one text, a source with half of all rows, one very long text, empty and missing values."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 6))) for _ in range(300)]

    def text(n):
        return " ".join(rng.choice(vocabulary[:rng.choice([20, 300])]) + rng.choice(["", "", ".", "1", "'s"]) for _ in range(n))

    out = [(i, text(rng.randint(0, 60)), rng.choice(["en", "de"]), rng.choice(["hot", "hot", "hot", "b", "c", "d", None])) for i in range(400)]
    same = text(40)
    out += [(400 + i, same, "en", rng.choice(["hot", "b"])) for i in range(90)]
    out += [(600, text(30_000).upper(), "en", "c"), (601, None, "en", "b"), (602, "", None, None), (603, " \t\n", "xx", "only"), (604, "Ünïcode 12 é", "xx", "")]
    return [*out, out[7], out[7], (out[8][0], out[9][1], "en", "b"), (None, same, "de", "c")]


def test_sources_reach_their_targets(spark, rows):
    docs = make(spark, rows)
    laid = stored(mixing.laid_out(docs), "test-rows")
    sizes = Counter()
    for _, t, _, s in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, want = 1.5 * sum(sizes.values()), set(names), {}
    while full := {s for s in free if left * weights[s] / sum(weights[x] for x in free) > 2 * sizes[s]}:
        want |= {s: 2 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    want |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    targets = stored(mixing.source_targets(laid.groupBy("key").agg({"size": "sum"}).withColumnRenamed("sum(size)", "size")), "test-targets")
    assert {r.key[1]: r.target for r in targets.collect()} == pytest.approx(want)

    pieces = mixing.mixed_pieces(laid, targets, block=16).collect()
    known = {r.row: r for r in laid.collect()}
    taken, parts = Counter(), defaultdict(list)
    for p in pieces:
        taken[known[p.row].key[1]] += p.length
        parts[p.row, p["pass"]].append((p.start, p.length))
    assert all(abs(taken[s] - want[s]) < 1 for s in names)
    for (row, _), found in parts.items():  # within a pass no word is taken twice
        found.sort()
        assert all(a + n <= b for (a, n), (b, _) in zip(found, found[1:])) and sum(found[-1]) <= known[row].size
    assert {p["pass"] for p in pieces} <= {0, 1}
    # Any stretch of the mix holds the sources in about their shares.
    slots = sorted({(p.slot, known[p.row].key[1]) for p in pieces}, key=lambda x: x[0])
    for at in range(0, len(slots) - 300, 300):
        here = Counter(s for _, s in slots[at:at + 300])
        assert all(abs(here[s] / 300 - want[s] / sum(want.values())) < 0.03 for s in names)


def test_mix_of_documents_without_words_is_empty(spark):
    for given in ([], [(1, None, None, "a"), (2, " ", None, None)]):
        laid = stored(mixing.laid_out(make(spark, given)), "test-rows")
        targets = mixing.source_targets(laid.groupBy("key").agg({"size": "sum"}).withColumnRenamed("sum(size)", "size"))
        assert mixing.mixed_pieces(laid, stored(targets, "test-targets")).collect() == []


def audit(rows, least, reported):
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        q = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in groups if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t])[:reported]
            out += [(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(pairs)]
            out += [(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(terms)]
    return sorted(out)


@pytest.mark.parametrize(("least", "reported"), [(30, 50), (3, 5), (10_000, 50)])
def test_audit_matches_all_terms(spark, rows, least, reported):
    found = divergence.source_divergence(make(spark, rows), least, reported)
    assert sorted(map(tuple, found.collect())) == audit(rows, least, reported)


def test_audit_of_nothing_is_empty(spark):
    assert divergence.source_divergence(make(spark, [])).collect() == []


def ranked(rows, items, k):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))

    docs = [(i, c, sum(c.values())) for i, c in ((r[0], terms(r[1])) for r in rows) if i is not None and c]
    total, words, held = len(docs), sum(n for _, _, n in docs), Counter(t for _, c, _ in docs for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c, n in docs:
            m = 25 + 75 * n * total // words
            scores.append((-sum(x * math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t, x in terms(text).items() if c[t]), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 10, 150])
def test_search_matches_all_scores(spark, rows, k):
    items = [(i, rows[i * 3][1]) for i in range(60)] + [(100, rows[410][1]), (101, rows[420][1].upper() + " nowhere"), (102, None), (103, ""),
                                                        (104, "nowhere"), (105, " ".join([rows[5][1]] * 3)), (100, rows[410][1])]
    found = search.search(make(spark, rows), spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect())) == ranked(rows, items, k)


def test_search_without_documents_or_queries_is_empty(spark, rows):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(make(spark, []), items).collect() == []
    assert search.search(make(spark, rows[:9]), items.limit(0)).collect() == []
