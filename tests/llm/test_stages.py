"""Every stage of the corpus pipeline on odd rows: missing and repeated ids, empty and very long texts, clashing columns, no rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tellerframe.sources.tables import read_table

EXTRA = {"removed": "1", "removed_": "2", "_id": "3", "_key": "4", "item": "5", "group": "6", "text_key": "7"}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    given = read_table(spark, folder, "documents")
    longest = "\n".join(r.text for r in given.orderBy("doc_id").limit(60).collect() if r.text) * 3
    odd = [(None, "one line of text that nobody else has", "en", None, 37), (None, None, None, None, None), (10**6, "", "en", "a", 0),
           (10**6 + 1, longest, "en", "a", len(longest)), (5, None, "en", "a", None), (5, "another text under a known id", "en", "a", 29)]
    rows = given.unionByName(spark.createDataFrame(odd, given.schema)).unionByName(given.limit(3))
    return rows.selectExpr("*", *[f"'{v}' as {k}" for k, v in EXTRA.items()])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_keeps_rows_whole(spark, folder, docs, name, stage):
    result = stage(spark, docs, folder)
    found, given = result.collect(), docs.collect()
    assert stage(spark, docs.limit(0), folder).collect() == []
    if name == "packing":
        assert {r.doc_id for r in found} == {r.doc_id for r in given}
        return
    assert result.columns == docs.columns
    assert all(r[k] == v for r in found for k, v in EXTRA.items())
    assert len(given) / 2 < len(found) <= len(given)
    if name == "repeated lines":
        lines = {(r.doc_id, x) for r in given for x in (r.text or "").split("\n")}
        assert all((r.doc_id, x) in lines for r in found for x in (r.text or "").split("\n"))
        assert sum(r.doc_id is None for r in found) == 2
    else:
        whole = {tuple(r) for r in given}
        assert all(tuple(r) in whole for r in found)
        ids = {r.doc_id for r in found}
        assert sum(r.doc_id in ids for r in given) == len(found)  # rows of one id stay or go together
