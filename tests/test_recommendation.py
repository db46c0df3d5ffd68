"""Ranking of products not yet held: learns from the past only, and finds a planted habit."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tellerframe.operators.recommendation import CATEGORIES, fit_uptake
from tellerframe.plans import holdings
from tellerframe.schemas import HOLDINGS_FLAGS


def write(spark, folder, months, later=0):
    """A holdings file made up for the test: whoever holds the first product mostly takes the second a month after dropping it."""
    rng = random.Random(4)
    lines = [",".join(["fecha_dato", "ncodpers", *[f"c{i}" for i in range(22)], *HOLDINGS_FLAGS])]
    for c in range(400):
        had = False
        for m in range(1, months + 1):
            flags = [0] * 24
            flags[0] = int(rng.random() < 0.5)
            flags[1] = int(had and not flags[0] and rng.random() < 0.9)
            flags[5] = int(rng.random() < 0.1)
            if m == months and later:
                flags = [later] * 24
            had = bool(flags[0])
            lines.append(",".join([f"2021-{m:02}-28", str(c), *["x"] * 4, "2020-01-01", *["x"] * 17, *map(str, flags)]))
    spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string").write.parquet(f"{folder}/holdings_lines.parquet")
    return str(folder)


def test_ranking_learns_from_earlier_months_only(spark, tmp_path):
    folder = write(spark, tmp_path / "a", 7)
    found = holdings.next_product_ranking(spark, folder, model_path=str(tmp_path / "model")).collect()
    changed = holdings.next_product_ranking(spark, write(spark, tmp_path / "b", 7, later=1)).collect()
    assert {(r.ncodpers, r.product): r.score for r in found} == pytest.approx({(r.ncodpers, r.product): r.score for r in changed})
    shorter = holdings.next_product_ranking(spark, folder, "2021-07-28").collect()
    assert len(shorter) == len(found)
    assert (tmp_path / "model").exists()

    rows = holdings.clean_holdings(holdings._body(spark, folder))
    last = {r.ncodpers: r for r in rows.where("fecha_dato = '2021-07-28'").collect()}
    before = {r.ncodpers: r for r in rows.where("fecha_dato = '2021-06-28'").collect()}
    assert {(r.ncodpers, r.product) for r in found} == {(c, p) for c, r in before.items() for p in HOLDINGS_FLAGS if not r[p]}
    taken = [(r.score, bool(last[r.ncodpers][r.product])) for r in found]
    rate = sum(y for _, y in taken) / len(taken)
    loss = -sum(math.log(s if y else 1 - s) for s, y in taken) / len(taken)
    assert loss < 0.6 * -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    for c in list(before)[:50]:
        mine = sorted((r for r in found if r.ncodpers == c), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert mine == sorted(mine, key=lambda r: (-r.score, r.product))


def test_no_earlier_month_gives_no_rows(spark, tmp_path):
    folder = write(spark, tmp_path / "a", 2)
    assert holdings.next_product_ranking(spark, folder, "2021-01-28").collect() == []
    assert {r.score for r in holdings.next_product_ranking(spark, folder).select(F.round("score", 6).alias("score")).collect()} == {0.5}


def test_parts_of_the_counts_are_made_in_tasks_of_their_own(spark, tmp_path):
    folder = str(tmp_path)

    def noted(batches):
        context = TaskContext.get()
        with open(f"{folder}/{context.partitionId()}-{context.taskAttemptId()}", "w"):
            yield from batches

    categories = [F.concat(F.lit(name), F.col("id") % 3).alias(name) for name in CATEGORIES]
    counts = spark.range(0, 40, 1, 4).select((F.col("id") % 4).cast("int").alias("month"), *categories, (F.col("id") % 2 == 0).alias("taken"), F.lit(1).cast("long").alias("n"))
    fit_uptake(counts.mapInArrow(noted, counts.schema), 3)
    assert len({name.split("-")[1] for name in os.listdir(folder)}) == 4
