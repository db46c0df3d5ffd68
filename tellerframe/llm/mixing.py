"""Mix sources to target weights: a low-discrepancy schedule of equal blocks of words.

Each source's documents are laid end to end in shuffled order and cut into blocks of
equal length. A schedule of slots says whose block comes next: the golden-ratio
sequence is spread so evenly over 0 to 1 that, mapped through the cumulated targets, any
stretch of slots holds the sources in about their target shares. The n-th slot of a
source takes its n-th block, beginning again after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerframe.llm.storage import stored
from tellerframe.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # of the sources in order of their names, repeating
SHARE = 1.5  # words in the mix, against the words of all documents
REPEATS = 2  # times that the mix may take a source
BLOCK = 1024  # words in a block
BITS = 40  # of a point of the golden-ratio sequence; as many slots can be told apart
GOLDEN = 679_535_556_991  # odd, and nearest to 2**40 divided by the golden ratio
CELLS = 1 << 16  # pieces of the schedule's range in which slots look up their source
SLOTS = 1 << 16  # slots ranked together


def golden_point(n: Column) -> Column:
    """The n-th point of the golden-ratio sequence, as an integer below 2**40.

    Exact: the product is formed in two halves, each below 2**61.
    """
    half, mask = BITS // 2, (1 << BITS) - 1
    high = F.shiftleft(F.shiftright(n, half).bitwiseAND(F.lit((1 << half) - 1)) * F.lit(GOLDEN % (1 << half)) % F.lit(1 << half), half)
    return (high + n.bitwiseAND(F.lit((1 << half) - 1)) * F.lit(GOLDEN)).bitwiseAND(F.lit(mask))


def running_total(rows: DataFrame, group: str, part: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the group that come earlier by (part, order).

    Only the rows of one part are sorted together, so a group that holds much
    of the table takes many tasks.
    """
    rows = rows.withColumn("_amount", amount)
    whole = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, part).agg(F.sum("_amount").alias("_sum"))
    parts = parts.select(group, part, F.coalesce(F.sum("_sum").over(whole), F.lit(0)).alias("_before"))
    inner = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(parts, [group, part])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum("_amount").over(inner), F.lit(0)))
            .drop("_amount", "_before"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Words wanted of each source (``key``, ``size``), in ``target``.

    The sources, in order of ``key``, get ``weights`` in turn and share the words of the
    mix by them. None gets more than ``repeats`` times its own words; the others share what is left by
    weight. A level L solves this: each target is the lesser of the limit and L times the weight. Summed from the
    source that reaches its limit first, the level rises while sources are
    limited and falls afterwards, so it is the greatest of the levels met. This works on one row a source.
    """
    turn = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights)
    rows = sizes.select("key", "size", F.get(F.array(*map(F.lit, weights)), turn.cast("int")).alias("_weight"))
    rows = rows.withColumn("_most", F.col("size") * repeats)
    first = Window.orderBy(F.col("_most") / F.col("_weight"), "key")
    every = Window.partitionBy()
    level = ((F.sum("size").over(every) * F.lit(share) - F.coalesce(F.sum("_most").over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("_weight").over(first.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    rows = rows.withColumn("_level", level)
    return rows.select("key", "size", F.least(F.col("_most").cast("double"), F.max("_level").over(every) * F.col("_weight")).alias("target"))


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """The order of the mix: per slot the source, its block, the pass over the source and the words to take.

    ``targets`` has ``key``, ``size`` and ``target``. A source gets as many slots as its
    target needs, the last one cut short. The sequence gives each source
    that number but for a few slots; those too many go and those missing
    come at the end.
    """
    spark = targets.sparkSession
    words = F.floor("target").cast("long")
    plan = (targets.filter("size > 0").withColumn("words", words)
            .withColumn("blocks", F.ceil(F.col("size") / block).cast("long"))
            .withColumn("slots", F.floor(F.col("words") / F.col("size")).cast("long") * F.col("blocks")
                        + F.ceil((F.col("words") % F.col("size")) / block).cast("long"))
            .filter("slots > 0"))
    plan = plan.withColumn("end", F.sum("slots").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    plan = stored(plan.withColumn("start", F.col("end") - F.col("slots")), "mix_plan")
    total = plan.agg(F.max("end")).first()[0] or 0
    width = max(1, -(-total // CELLS))
    plan = plan.withColumn("source", F.struct("key", "size", "words", "blocks", "slots"))
    places = plan.select("key", "source", "start", "end", F.explode(F.expr(f"sequence(start div {width}, (end - 1) div {width})")).alias("cell"))
    at = F.least(F.lit(total - 1), F.floor(golden_point(F.col("id")) * F.lit(total / (1 << BITS))).cast("long"))
    slots = spark.range(total).select(F.col("id").alias("slot"), at.alias("at")).withColumn("cell", F.expr(f"at div {width}"))
    slots = slots.join(places, "cell").filter("start <= at and at < end").select("slot", "key", "source")
    slots = slots.withColumn("part", F.expr(f"slot div {SLOTS}"))
    slots = stored(running_total(slots, "key", "part", ["slot"], F.lit(1), "rank").select("slot", "source", "rank"), "mix_slots")
    given = slots.groupBy("source.key").agg(F.count(F.lit(1)).alias("given"))
    late = (plan.join(given, "key", "left").withColumn("given", F.coalesce("given", F.lit(0))).filter("given < slots")
            .select("start", "source", F.explode(F.expr("sequence(given, slots - 1)")).alias("rank"))
            .select((F.lit(total) + F.col("start") + F.col("rank")).alias("slot"), "source", "rank"))
    ranked = slots.unionByName(late).select("slot", "rank", "source.*").filter("rank < slots")
    ranked = ranked.withColumn("pass", F.expr("rank div blocks")).withColumn("block", F.col("rank") % F.col("blocks"))
    take = F.when(F.col("rank") == F.col("slots") - 1, F.col("words") - F.col("pass") * F.col("size") - F.col("block") * block).otherwise(F.lit(block))
    return ranked.select("slot", "key", "block", "pass", take.alias("take"))


def laid_out(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """Words of each document and a place for it in the shuffled order of its source.

    ``row`` tells apart documents whose ids are equal, ``key`` stands for the source
    (NULL is a source of its own and comes last).
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.struct(F.col(source).isNull(), F.col(source)).alias("key"), size.alias("size"))
    rows = rows.withColumn("shuffle", F.xxhash64(F.lit(seed), "doc_id", "size"))
    return rows.select(F.monotonically_increasing_id().alias("row"), "*")


def mixed_pieces(rows: DataFrame, targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """The mix itself: in the order of ``slot`` and ``offset``, the words ``start`` to ``start + length`` of a document.

    ``rows`` comes from :func:`laid_out` (stored), ``targets`` from :func:`source_targets`.
    """
    placed = running_total(rows.filter("size > 0").withColumn("part", F.shiftrightunsigned("shuffle", 52)),
                           "key", "part", ["shuffle", "row"], F.col("size"), "at")
    pieces = placed.select("row", "doc_id", "key", "at", "size", F.explode(F.expr(f"sequence(at div {block}, (at + size - 1) div {block})")).alias("block"))
    begin = F.greatest(F.col("at"), F.col("block") * block)
    pieces = pieces.select("row", "doc_id", "key", "block", (begin - F.col("at")).alias("start"), (begin - F.col("block") * block).alias("offset"),
                           (F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block) - begin).alias("length"))
    return (schedule(targets, block).join(pieces, ["key", "block"]).filter("offset < take")
            .select("slot", "offset", "pass", "row", "doc_id", "start", F.least(F.col("length"), F.col("take") - F.col("offset")).alias("length")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 5, 2 and 1 in turn, and the mix is 1.5 times as long as the
    documents. A NULL text has no words, documents without words are never
    taken, and repeated ids are documents of their own. No documents give no rows.
    """
    rows = stored(laid_out(read_table(spark, data_dir, "documents")), "mix_rows")
    targets = stored(source_targets(rows.groupBy("key").agg(F.sum("size").alias("size"))), "mix_targets")
    taken = mixed_pieces(rows, targets).groupBy("row").agg(F.sum("length").alias("taken"))
    # Sorted by source and part, the rows of a large source meet its target in many tasks.
    part = F.shiftrightunsigned("shuffle", 52)
    parts = rows.select("key", part.alias("part")).distinct().join(targets.withColumnRenamed("size", "source_size"), "key")
    return (rows.withColumn("part", part).join(parts, ["key", "part"]).join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
