"""Connected components of links, and groups of similar items that keep the search for links small."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerframe.llm.storage import stored

MARKS = 1 << 24  # bits that tell which rows a join may need


def connected(links: DataFrame) -> DataFrame:
    """The smallest item that each linked item reaches, as ``item`` and ``root``.

    ``links`` has the long columns ``a`` and ``b``. Each round points every item's
    larger neighbours, then its smaller ones, at the smallest item it knows; the
    rounds needed grow with the logarithm of the longest chain. No row ever
    holds more than one link, so an item with very many links is split like any
    other skewed key.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.union(least).filter("a <> b").distinct(), "links")


def similar_groups(postings: DataFrame, items: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Partition items into groups of similar ones, and find the pairs of groups that may have links.

    ``postings`` has ``item`` and ``token`` (longs). ``items`` has ``item``,
    ``weight``, ``needed`` and ``level``: two linked items share as many tokens
    as either needs, and their levels differ by one at most. An item joins the smallest item
    that shares a token with it, apart for each level. A group whose weight is
    above ``size`` is cut into several, so that one group fits a task however
    many copies there are. Returns ``item`` and ``group`` of the groups that are in a
    pair, and the pairs ``a``, ``b``; a group of several is paired with itself too.
    """
    tokens = (postings.groupBy("token").agg(F.count("*").alias("n"), F.min("item").alias("leader"))
              .filter("n > 1").select("token", "leader"))
    shared = stored(postings.select("item", "token").join(tokens, "token"), "shared-tokens")
    homes = shared.groupBy("item").agg(F.min("leader").alias("leader"), F.count("*").alias("n")).join(items, "item").filter("n >= needed")
    parts = homes.groupBy("leader", "level").agg(F.ceil(F.sum("weight") / size).alias("parts"))
    group = F.xxhash64("leader", "level", F.pmod(F.xxhash64("item"), F.greatest("parts", F.lit(1))))
    groups = stored(homes.join(parts, ["leader", "level"]).select("item", "level", "needed", group.alias("group")), "groups")

    by_token = stored(shared.select("item", "token").join(groups, "item").groupBy("token", "group", "level").agg(F.min("needed").alias("needed")), "group-tokens")
    left, right = (by_token.select("token", F.col("group").alias(x), F.col("level").alias(f"{x}_level"), F.col("needed").alias(f"{x}_needed")) for x in "ab")
    pairs = (left.join(right, "token").filter("a < b and abs(a_level - b_level) <= 1").groupBy("a", "b")
             .agg(F.count("*").alias("n"), F.min("a_needed").alias("a_needed"), F.min("b_needed").alias("b_needed"))
             .filter("n >= a_needed and n >= b_needed").select("a", "b"))
    pairs = stored(pairs.union(groups.groupBy("group").count().filter("count > 1").select("group", "group")), "group-pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("group")).distinct()
    return stored(groups.join(paired, "group").select("item", "group"), "paired-groups"), pairs


def marked(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Leave out most rows whose ``keys`` are not in ``wanted``, before an exact join shuffles them.

    Each key sets one of ``MARKS`` bits, 64 to a row, so no more than ``MARKS`` / 64
    rows are broadcast, whatever the data. No wanted row is lost.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(MARKS))
    marks = (wanted.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(_place % 64 as int)))").alias("_marks")))
    is_set = F.expr("bit_get(_marks, cast(_place % 64 as int)) = 1")
    return (rows.withColumn("_place", place)
            .join(F.broadcast(marks), (F.shiftright("_place", 6) == F.col("_word")) & is_set, "left_semi").drop("_place"))


def links_between(members: DataFrame, pairs: DataFrame, content: str, find: Callable[[list[dict], list[dict]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Open each pair of groups and return the links that ``find`` yields, as ``a`` and ``b``.

    ``members`` has ``group``, ``item`` and further columns, which ``find`` gets
    as dictionaries: first the members of one group, then those of the other.
    ``content`` is the largest of these columns. The smaller group of a pair is sent to the larger,
    so a large group with very many partners is shuffled once, not once for each.
    """
    packed = stored(members.groupBy("group").agg(
        F.collect_list(F.struct(*[c for c in members.columns if c != "group"])).alias("members"), F.sum(F.length(content)).alias("size")), "group-members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = list(find(batch.column("left")[k].as_py(), batch.column("right")[k].as_py()))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    one, other = (packed.select(F.col("group").alias(x), F.struct("size", F.col("group").alias("id")).alias(f"{x}_size")) for x in "ab")
    pairs = pairs.join(one, "a").join(other, "b").select(F.least("a_size", "b_size")["id"].alias("a"), F.greatest("a_size", "b_size")["id"].alias("b"))
    opened = (pairs.join(packed.select(F.col("group").alias("a"), F.col("members").alias("left")), "a")
              .join(packed.select(F.col("group").alias("b"), F.col("members").alias("right")), "b").select("left", "right"))
    return opened.mapInArrow(run, "a long, b long")


class Union:
    """What is already connected among a few items, so that no link is reported, or looked for, twice."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, item: int) -> int:
        while (up := self.above.get(item, item)) != item:
            self.above[item] = self.above.get(up, up)
            item = up
        return item

    def join(self, a: int, b: int) -> bool:
        """Connect two items; false if they were."""
        a, b = self.root(a), self.root(b)
        self.above[max(a, b)] = min(a, b)
        return a != b
