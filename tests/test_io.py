"""Raw readers, ingest jobs, Parquet round trips and the streaming counts."""

from __future__ import annotations

import os
import shutil
import uuid
from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tellerframe.functions import json_attr
from tellerframe.schemas import EVENT_SCHEMA
from tellerframe.sources.tables import load_table, save_table
from tellerframe.streaming import atm_usage_stream, feed_counts_stream

# Made-up event lines: one payload written as a JSON string literal, the same
# payload as a bare object, a payload that is cut off, and one with commas,
# an escaped quote and non-ASCII text inside.
STRING_FORM = ('cust,c1,pay,3696970000,shop,s1,card,k1,'
               '"{\\"action\\":{\\"amt\\":5},\\"channel\\":{\\"card_level\\":\\"gold\\"}}",cc_txn,3696969600')
OBJECT_FORM = ('cust,c1,pay,3696970000,shop,s1,card,k1,'
               '{"action":{"amt":5},"channel":{"card_level":"gold"}},cc_txn,3696969600')
CUT_OFF = 'cust,c2,pay,3696970000,shop,s1,card,k1,{"action":{"amt":5},"chan,cc_txn,3696969600'
BUSY = ('cust,,pay,,shop,,card,k1,{"object":{"merchant":"Café \\"A, B\\" & C"},'
        '"channel":{"card_level":"GOLD","address_zipcode":1234}},web_chat,3696969600')


def _new_dir(base: str) -> str:
    path = os.path.join(base, uuid.uuid4().hex[:8])
    os.makedirs(path)
    return path


def test_json_attr_reads_one_path(spark):
    df = spark.createDataFrame([('"{\\"action\\":{\\"trans_type\\":\\"wd\\"}}"',), ("not json",)], "attrs string")
    assert [r[0] for r in df.select(json_attr("attrs", "action.trans_type")).collect()] == ["wd", None]


def test_vectors_survive_parquet(spark, scratch_dir):
    df = spark.createDataFrame([(1, Vectors.dense([1.0, 2.0]))], ["id", "v"])
    path = os.path.join(_new_dir(scratch_dir), "t")
    save_table(df, path)
    back = load_table(spark, path)
    assert back.schema == df.schema and back.first()["v"] == Vectors.dense([1.0, 2.0])


def _events(spark, rows):
    return spark.createDataFrame(
        [("cust", a, "x", 1, "o", "o1", "atm", ch, "{}", th, t) for a, ch, th, t in rows], EVENT_SCHEMA)


def test_stream_restart_neither_loses_nor_repeats_a_file(spark, scratch_dir):
    base = _new_dir(scratch_dir)
    batches = [
        [("c1", "m1", "atm", 1), ("c1", "m1", "atm", 1), ("c2", "m2", "cc_txn", 1)],
        [("c1", "m2", "atm", 2), (None, "m1", "atm", 2), ("c3", "m1", "web_chat", 2)],
        [("c1", "m1", "atm", 3), ("c2", None, "mybank", 3)],
    ]
    staging, source = f"{base}/staging", f"{base}/source"
    os.makedirs(source)

    def drop(i):
        _events(spark, batches[i]).coalesce(1).write.parquet(f"{staging}/{i}")
        for name in os.listdir(f"{staging}/{i}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{staging}/{i}/{name}", f"{source}/{i}-{name}")

    drop(0)
    drop(1)
    feed_counts_stream(spark, source, f"{base}/out", f"{base}/ckpt", files_per_batch=1)
    drop(2)
    result = feed_counts_stream(spark, source, f"{base}/out", f"{base}/ckpt", files_per_batch=1)
    expected = Counter((a, th) for b in batches for a, _, th, _ in b if th in ("cc_txn", "atm", "cti", "mybank"))
    assert {(r["actor_id"], r["theme"]): r["events"] for r in result.collect()} == dict(expected)

    edges = atm_usage_stream(spark, source, f"{base}/edges", f"{base}/ckpt2", files_per_batch=2)
    want = Counter((a, ch) for b in batches for a, ch, th, _ in b if th == "atm" and a and ch)
    assert {(r["actor_id"], r["channel_id"]): r["events"] for r in edges.collect()} == dict(want)
    assert edges.where(F.col("actor_id").isNull()).count() == 0


def test_filter_attr_and_cast_fields(spark):
    from tellerframe.functions import cast_fields
    from tellerframe.operators.geography import filter_attr
    df = spark.createDataFrame([(OBJECT_FORM.split(",", 8)[8].rsplit(",", 2)[0],), ('{"channel":{}}',)], "attrs string")
    assert filter_attr(df, "channel.card_level").count() == 1
    assert filter_attr(df, "channel.card_level", "gold").count() == 1
    arr = spark.createDataFrame([(["a", "12", "", "x"],)], "p array<string>")
    row = arr.select(*cast_fields("p", [("s", "string"), ("n", "bigint"), ("e", "bigint"), ("bad", "int")])).first()
    assert (row["s"], row["n"], row["e"], row["bad"]) == ("a", 12, None, None)


def test_command_line_lists_every_job(capsys):
    from tellerframe.__main__ import main
    from tellerframe.plans.catalog import JOBS
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(JOBS) and all(": " in line for line in out)


def test_partitioned_rerun_replaces_only_its_partitions(spark, scratch_dir):
    path = os.path.join(_new_dir(scratch_dir), "t")
    save_table(spark.createDataFrame([(1, "a"), (2, "b")], "t bigint, v string"), path, partition_by=["t"])
    save_table(spark.createDataFrame([(2, "c")], "t bigint, v string"), path, partition_by=["t"])
    assert sorted((r["t"], r["v"]) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "c")]
