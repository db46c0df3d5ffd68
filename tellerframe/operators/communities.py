"""Whole-graph measures: influence of vertices, and the groups that links hold together.

Both repeat a step over all links until nothing more changes. Every step ends in a
table in the shared folder, so lineage stays one step deep and a lost
executor costs part of one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerframe.operators.graph import Graph, matchable_edges
from tellerframe.operators.skew import ROWS_PER_TASK, copy, deal, heavy_keys, spread_join
from tellerframe.session import shared_dir
from tellerframe.sources.tables import materialize

STEPS = 4  # of the influence sum between two stored tables


def _in_place(df: DataFrame, keys: list[str]) -> DataFrame:
    """Partition and sort a stored table by ``keys`` once, so that joins on them move and sort only their other side.

    A checkpoint keeps the order of its rows only if the plan is fixed, so adaptive execution is off while it is written.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(int(conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys).checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def influence(g: Graph, damping: float = 0.85, error: float = 4e-4, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Share of influence per vertex (``id``, ``score``): links from influential vertices count more.

    With probability ``damping`` one moves along a random outgoing edge, otherwise (and always from a vertex without any)
    to a random vertex; the score is the share of time spent at a vertex. Every edge row
    between two vertices counts.

    Jumps reach all vertices alike, those from vertices without edges too. So the scores are in proportion to z in
    ``z = 1 + damping * (what the edges bring)``, which needs no total in each step. From z = 1, each step adds what walks of one more
    edge bring. If some steps add between ``low`` and ``high`` times what as many steps before them added, at every
    vertex, so do all later ones, whose sum thus lies between two geometric series. The middle
    of the two is added as soon as no z can be off by more than ``error`` of itself. The factors of some graphs never
    settle; there the sum ends when the last steps brought at most ``error`` to every vertex, since all later ones then bring at most
    that share of z.

    A step moves one number per edge at most: z stays where the edges of its vertex are, and is 1 where no edge arrives.
    """
    spark = g.vertices.sparkSession
    shared_dir(spark)
    counted = materialize(matchable_edges(g).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), "influence-edges")
    total = counted.groupBy("src").agg(F.sum("n").alias("total"))
    heavy = materialize(heavy_keys(counted, "src", rows_per_task), "influence-hubs")
    hubs = not heavy.isEmpty()
    at = ["src", "_part"] if hubs else ["src"]
    links = deal(counted, "src", heavy).join(copy(total, "src", heavy), ["src", "_part"])
    links = _in_place(materialize(links.select(*at, "dst", (F.lit(damping) * F.col("n") / F.col("total")).alias("weight")), "influence-links"), at)
    # ``added`` is what the last steps brought to z.
    state = materialize(links.select(F.col("dst").alias("id"), F.lit(1.0).alias("z"), F.lit(0.0).alias("added")).distinct(), "influence-step")
    while True:
        now = state.select("id", "z")
        for _ in range(STEPS):
            passed = now.withColumnRenamed("id", "src")
            brought = links.join(copy(passed, "src", heavy) if hubs else passed, at, "left")
            now = brought.groupBy(F.col("dst").alias("id")).agg((1 + F.sum(F.col("weight") * F.coalesce("z", F.lit(1.0)))).alias("z"))
        before = state.select("id", F.col("z").alias("_z"), F.col("added").alias("before"))
        state = materialize(now.join(before, "id").select("id", "z", (F.col("z") - F.col("_z")).alias("added"), "before"), "influence-step")
        # Less than this is what rounding leaves.
        factor = F.when(F.greatest("added", "before") > 1e-9 * F.col("z"), F.try_divide("added", "before"))
        low, high, most, share = state.agg(F.min(factor), F.max(factor), F.max("added"), F.max(F.col("added") / F.col("z"))).first()
        rest = 0.0
        if not most or most <= error:
            break
        if high is not None and high < 1:
            least, greatest = low / (1 - low), high / (1 - high)
            if (greatest - least) / 2 * share <= error:
                rest = (least + greatest) / 2
                break
    reached = state.select("id", (F.col("z") + F.lit(rest) * F.col("added")).alias("z"))
    scores = materialize(g.vertices.select("id").join(reached, "id", "left").select("id", F.coalesce("z", F.lit(1.0)).alias("z")), "influence")
    return scores.crossJoin(F.broadcast(scores.agg(F.sum("z").alias("all")))).select("id", (F.col("z") / F.col("all")).alias("score"))


def _roots(parents: DataFrame, rows_per_task: int) -> DataFrame:
    """Replace each parent (``root``) by its own parent until all are roots; the distance halves each time."""
    while True:
        above = parents.select(F.col("id").alias("root"), F.col("root").alias("above"))
        jumped = spread_join(parents, above, "root", rows_per_task=rows_per_task)
        jumped = materialize(jumped, "group-parents")
        parents = jumped.select("id", F.col("above").alias("root"))
        if jumped.where("above != root").isEmpty():
            return parents


def linked_groups(links: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The smallest vertex that each linked vertex can reach (``id``, ``root``), directions ignored.

    In a round every vertex joins its smallest neighbour if that is smaller; the trees that
    arise become single vertices, and the links between them remain for the next round. A
    chain in order of its ids is one tree, so its length costs only steps to its root, whose number grows with
    its logarithm.
    """
    shared_dir(links.sparkSession)
    pairs = links.where("src != dst").select(F.explode(F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("p"))
    pairs = materialize(pairs.select("p.*").distinct(), "group-links")
    groups = materialize(pairs.select(F.col("a").alias("id"), F.col("a").alias("root")).distinct(), "groups")
    while not pairs.isEmpty():
        parents = pairs.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root")).select("id", F.least("id", "root").alias("root"))
        parents = _roots(materialize(parents, "group-parents"), rows_per_task)

        def renamed(old: str, new: str) -> DataFrame:
            return parents.select(F.col("id").alias(old), F.col("root").alias(new))

        groups = spread_join(groups, renamed("root", "new"), "root", "left", rows_per_task)
        groups = materialize(groups.select("id", F.coalesce("new", "root").alias("root")), "groups")
        half = spread_join(pairs, renamed("a", "x"), "a", rows_per_task=rows_per_task).where("x != b").select("x", "b").distinct()
        ends = spread_join(materialize(half, "group-links"), renamed("b", "y"), "b", rows_per_task=rows_per_task)
        pairs = materialize(ends.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "group-links")
    return groups


def circles(g: Graph, relationship: str = "friend", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Per vertex its circle, named by the smallest id in it, and the circle's ``members``.

    A circle is held together by edges of one relationship between vertices of the graph, taken in either direction.
    """
    links = matchable_edges(Graph(g.vertices, g.edges.where(F.col("relationship") == relationship)))
    named = g.vertices.select("id").join(linked_groups(links, rows_per_task), "id", "left")
    named = materialize(named.select("id", F.coalesce("root", "id").alias("circle")), "circles")
    return spread_join(named, named.groupBy("circle").agg(F.count(F.lit(1)).alias("members")), "circle", rows_per_task=rows_per_task).select("id", "circle", "members")
