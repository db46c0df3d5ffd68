"""Document fingerprints from a Merkle tree over sections, paragraphs and short spans.

Blank lines end a section, line ends a paragraph. A paragraph is read in spans:
sentences, cut after 48 characters at most. Span hashes are the leaves; a
paragraph's hash covers its spans, a section's hash its paragraphs, the root all
sections. Equal roots mean equal texts; where roots differ, the branches that
differ lead to the edit.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerframe.sources.tables import read_table

SECTION = r"(?s).*?\n[ \t\r]*\n|.+"  # with the blank line that ends it
PARAGRAPH_END = r"\n(?!(?:[ \t\r]*\n)?\z)"  # the blank line stays with the last paragraph
SPAN = r"[^.!?]{1,48}[.!?]*|[.!?]+"


def merkle_tree(text: Column) -> Column:
    """Sections of a text, each with its hash and its paragraphs (hash and span hashes)."""
    def paragraph(p: Column) -> Column:
        return F.transform(F.regexp_extract_all(p, F.lit(SPAN), F.lit(0)), lambda s: F.xxhash64(s))

    def hashed(children: Column, name: str) -> Column:
        return F.struct(F.xxhash64(children).alias("hash"), children.alias(name))

    sections = F.transform(F.regexp_extract_all(text, F.lit(SECTION), F.lit(0)), lambda s: F.transform(F.split(s, PARAGRAPH_END), paragraph))
    paragraphs = F.transform(sections, lambda s: F.transform(s, lambda p: hashed(p, "spans")))
    return F.transform(paragraphs, lambda ps: F.struct(F.xxhash64(F.transform(ps, lambda p: p["hash"])).alias("hash"), ps.alias("paragraphs")))


def tree_leaves(tree: Column) -> Column:
    """The leaves in text order, 28 bits of each below a leading 1."""
    paragraphs = F.flatten(F.transform(tree, lambda s: s["paragraphs"]))
    return F.transform(F.flatten(F.transform(paragraphs, lambda p: p["spans"])), lambda x: F.shiftrightunsigned(x, 36).bitwiseOR(F.lit(1 << 28)))


def fingerprint(tree: Column, leaves: Column) -> Column:
    """The root and the leaves as one string: hexadecimal, 8 digits a leaf."""
    root = F.lower(F.lpad(F.hex(F.xxhash64(F.transform(tree, lambda s: s["hash"]))), 16, "0"))
    return F.concat_ws(":", root, F.array_join(F.transform(leaves, lambda x: F.hex(x)), ""))


def likeness(a: Column, b: Column) -> Column:
    """Leaves that two fingerprints share over the leaves of the larger one; 1 for two texts without leaves."""
    most = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def differing_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (section, paragraph; from 0) of the paragraphs of tree ``a`` that tree ``b`` has otherwise or lacks.

    Only sections whose hashes differ are opened.
    """
    def inside(section: Column, i: Column) -> Column:
        other = F.get(b, i)
        places = F.transform(section["paragraphs"], lambda p, j: F.struct(
            i.alias("section"), j.alias("paragraph"), (~p["hash"].eqNullSafe(F.get(other["paragraphs"], j)["hash"])).alias("differs")))
        return F.when(~section["hash"].eqNullSafe(other["hash"]), F.filter(places, lambda x: x["differs"]))

    opened = F.filter(F.transform(a, inside), lambda x: x.isNotNull())
    return F.transform(F.flatten(opened), lambda x: F.struct(x["section"].alias("section"), x["paragraph"].alias("paragraph")))


def by_ranges(docs: DataFrame, key: str, ties: str) -> DataFrame:
    """Deal rows to ranges of ``key`` (column ``range``), each sorted by descending key; NULL keys come last."""
    number = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(F.col(key).cast("double"), [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="number", outputCol="range").transform(docs.withColumn("number", number)).drop("number").withColumn("range", F.col("range").cast("int"))
    return dealt.repartition("range").sortWithinPartitions("range", F.desc_nulls_last(key), F.desc(ties))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its second half overwritten from the next document.

    The next document is the one with the next smaller id; after the last comes
    the first. Rows with equal ids are in the order of their texts, NULL ids
    come last, NULL texts count as empty. Reads ``doc_id`` and ``text`` only.
    Returns one row per row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next`` and
    ``edited_paragraphs``, the number of paragraphs in which the edit shows.
    """
    texts = by_ranges(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")), "doc_id", "text")
    marked = texts.withColumn("tree", merkle_tree(F.col("text"))).withColumn("leaves", tree_leaves(F.col("tree")))

    # The last row of a range is followed by the head of the range below; there are as many heads as ranges.
    heads = texts.groupBy("range").agg(F.max_by("text", F.struct("doc_id", "text")).alias("text"))
    circle = Window.orderBy(F.desc("range"))
    heads = (heads.select("range", F.coalesce(F.lead("text").over(circle), F.first("text").over(circle)).alias("head"))
             .withColumn("head_leaves", tree_leaves(merkle_tree(F.col("head")))))

    down = Window.partitionBy("range").orderBy(F.desc_nulls_last("doc_id"), F.desc("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    return (
        marked.withColumn("next", F.lead("text").over(down)).withColumn("next_leaves", F.lead("leaves").over(down))
        .join(heads, "range")
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next", "head"), F.lit(1), half)))
        .withColumn("edited_tree", merkle_tree(F.col("edited"))).withColumn("edited_leaves", tree_leaves(F.col("edited_tree")))
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                fingerprint(F.col("tree"), F.col("leaves")).alias("fingerprint"),
                fingerprint(F.col("edited_tree"), F.col("edited_leaves")).alias("edited_fingerprint"),
                likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
                likeness(F.col("leaves"), F.coalesce("next_leaves", "head_leaves")).alias("near_next"),
                F.size(differing_paragraphs(F.col("tree"), F.col("edited_tree"))).alias("edited_paragraphs")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how an edit of half the text shows in it."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
