"""Operators on small tables made here, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tellerframe.llm import byte_pairs, jaccard, merkle, packing, quality, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, item string, label string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near copies, exact copies, odd spacing, one very long, empty and missing ones."""
    rng = random.Random(3)
    base = [words(rng, rng.randint(5, 80)) for _ in range(40)]
    near = [t + " " + words(rng, 2) for t in base[:20]] + [t.upper() for t in base[20:25]] + base[:10]
    odd = ["", " ", "\n\n", "one", "don't  stop \t\n we'll 'tis 12 34é!!", "<|endoftext|> is text", "a" * 3000, "　x y", None, None, words(rng, 20_000)]
    rows = list(enumerate(base + near + odd))
    return [*rows, rows[3], (None, base[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None, "x", "y") for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 40)])
def test_components_match_all_pairs(docs, texts, width, percent):
    known = {i: shingles(t, width) for i, t in texts if i is not None}
    root = {i: i for i in known}
    for a in known:
        for b in known:
            both = len(known[a] & known[b])
            if a < b and both and 100 * both >= percent * len(known[a] | known[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = jaccard.jaccard_components(docs, width, percent).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.component_id == root.get(row.doc_id)
        assert row.doc_id is None or row.n_shingles == len(known[row.doc_id])


def test_byte_pairs_match_tiktoken_and_return_the_text(docs, texts):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    shared = byte_pairs.SharedRanks(docs.sparkSession, ranks)
    found = byte_pairs.decode(byte_pairs.encode(docs, shared), shared).collect()
    want = sorted((str(i), np.array(other.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in texts)
    assert sorted((str(r.doc_id), bytes(r.ids), bytes(r.decoded)) for r in found) == want


def test_packing_is_gapless_and_keeps_every_token(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    rows = packing.packed_documents(docs, file).collect()
    want = []
    for i, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        want += [(str(i), k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_packing_plan_uses_every_piece_once():
    rng = random.Random(1)
    counts = {rng.randint(1, 64): rng.randint(1, 50) for _ in range(40)}
    used = dict.fromkeys(counts, 0)
    for times, lengths in packing.plan_sequences(counts, 64):
        assert sum(lengths) <= 64
        for length in lengths:
            used[length] += times
    assert used == counts


def test_fingerprints_of_text_and_edit(docs, texts):
    order = sorted(((i, t or "") for i, t in texts), key=lambda r: (r[0] is None, -(r[0] or 0), [-ord(c) for c in r[1]] + [1]))
    want = []
    for k, (i, text) in enumerate(order):
        half = len(text) // 2
        edited = text[:len(text) - half] + order[(k + 1) % len(order)][1][:half]
        want.append((str(i), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = merkle.edited_fingerprints(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(want)
    assert len({r.fingerprint for r in found}) == len({t or "" for _, t in texts})
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_differing_branches_locate_an_edit(spark):
    df = spark.createDataFrame([("a. b\nc\n\nd\ne", "a. b\nc\n\nd\nE")], "old string, new string")
    trees = df.select(merkle.merkle_tree(df.old).alias("a"), merkle.merkle_tree(df.new).alias("b"))
    assert [tuple(x) for x in trees.select(merkle.differing_paragraphs(trees.a, trees.b)).first()[0]] == [(1, 1)]


def test_blank_lines_count(spark):
    rows = [("a\n\nb", "a\n \nb"), ("a\n\nb", "a\n\t\r\nb"), ("a\n\n", "a\n"), ("a\n\n\nb", "a\n\nb")]
    df = spark.createDataFrame(rows, "old string, new string")
    trees = df.select(merkle.merkle_tree(df.old).alias("a"), merkle.merkle_tree(df.new).alias("b"))
    found = trees.select(merkle.fingerprint(trees.a, merkle.tree_leaves(trees.a)), merkle.fingerprint(trees.b, merkle.tree_leaves(trees.b)), merkle.differing_paragraphs(trees.a, trees.b)).collect()
    assert all(a[:16] != b[:16] and places for a, b, places in found)
    assert [tuple(x) for x in found[0][2]] == [(0, 0)]


@pytest.mark.parametrize(("judge", "label"), [(toxicity.toxicity, "toxic"), (quality.quality, "quality")])
def test_classifiers_on_documents_they_have_not_seen(spark, judge, label):
    """Invented texts: those labelled 0 have marks after each word, or lack the word "grob"."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        good = rng.random() < 0.5
        text = words(rng, 40)
        text = text + " grob " + words(rng, 5) if label == "toxic" and good else text if good or label == "toxic" else text.replace(" ", "### ")
        rows.append((i, text, int(good)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None)], f"doc_id long, {label} int")
    found = judge(docs, labels).collect()
    want = {r[0]: r[2] for r in rows}
    unseen = [r.predicted == want[r.doc_id] for r in found if r.held_out and r.doc_id in want]
    assert len(found) == len(rows) + 2 and all(0 <= r.score <= 1 for r in found)
    assert len(unseen) > 80 and sum(unseen) / len(unseen) > 0.95
