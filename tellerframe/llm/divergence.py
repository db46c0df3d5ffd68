"""Audit how far the sources of each language differ in the words they use.

Texts that several documents share are read once: identical texts of a language become
one row with the number of copies per source, and their counts are multiplied. Two
sources are compared over the terms that they use; the terms that neither uses
all differ by the same amount and are added at once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerframe.llm.storage import stored
from tellerframe.llm.words import slices
from tellerframe.sources.tables import read_table

TERM = re.compile(rb"[a-z\x80-\xff]+")  # in lower-cased UTF-8: runs of letters and of anything beyond ASCII
LEAST_DOCUMENTS = 30  # of a language that hold a term, for it to count
TERMS_REPORTED = 50
SMOOTHING = 5  # added to each count
UNIT = 1_000_000_000  # shares are in billionths
HELD = 300_000  # terms a task counts before it passes them on

COUNTS = "lang string, source string, term string, uses long, docs long"


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per text of a language (``lang``, ``text``), with its copies per source.

    Copies are counted by a 128-bit hash before any text moves, and a text moves
    once for each task that reads it, so one text may be a large part of the table.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("a", F.xxhash64("text")).withColumn("b", F.xxhash64(F.lit(1), "text"))
    key = ["lang", "a", "b"]
    copies = (rows.groupBy(*key, "source").agg(F.count(F.lit(1)).alias("copies"))
              .groupBy(*key).agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    return rows.groupBy(*key).agg(F.first("text").alias("text")).join(copies, key).select("lang", "text", "sources")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            found, n = docs[lang, source], len(terms)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                pa.array(terms.keys(), pa.binary()).cast(pa.string()),
                pa.array(terms.values(), pa.int64()), pa.array([found[t] for t in terms], pa.int64())],
                ["lang", "source", "term", "uses", "docs"])
        uses.clear()
        docs.clear()

    for batch in slices(batches, "text"):
        texts = batch.column("text").cast(pa.binary() if pa.types.is_string(batch.column("text").type) else pa.large_binary())
        for lang, text, sources in zip(batch.column("lang").to_pylist(), texts, batch.column("sources").to_pylist()):
            terms = TERM.findall(text.as_py().lower())
            for group in sources:
                key, copies = (lang, group["source"]), group["copies"]
                if copies == 1:
                    uses[key].update(terms)
                    docs[key].update(set(terms))
                else:
                    for term, n in Counter(terms).items():
                        uses[key][term] += n * copies
                        docs[key][term] += copies
        if sum(map(len, uses.values())) > HELD:
            yield from counted()
    yield from counted()


def term_counts(texts: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Uses of each term per source (``sources``), for terms in at least ``least`` documents of their language."""
    counts = texts.mapInArrow(_count_terms, COUNTS).repartition("lang", "term")
    per_source = counts.groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    return (per_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"), F.collect_list(F.struct("source", "uses")).alias("sources"))
            .filter(F.col("docs") >= least))


def share(uses: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, exact: decimals hold the product."""
    return F.expr(f"1 + cast({UNIT} as decimal(38, 0)) * ({uses} + {SMOOTHING}) div ({total} + {SMOOTHING} * {terms})")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, reported: int = TERMS_REPORTED) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``part`` is ``pair`` (``item`` another source, ``value`` the summed difference of all
    shares) or ``term`` (``item`` a term that the source uses more than its language does,
    ``value`` by how much, the ``reported`` first). NULL and empty text, language or source are the same.
    Sources without terms, and languages in which no term counts, have their pairs too.
    """
    docs = docs.select("lang", "source", "text")
    names = stored(docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct(), "audit_sources")
    terms = stored(term_counts(distinct_texts(docs), least), "audit_terms")
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("uses").alias("lang_total"))
    used = terms.select("lang", "term", F.col("uses").alias("lang_uses"), F.inline("sources"))
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"), F.count(F.lit(1)).alias("held"))
    groups = (names.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", "lang_total", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "held", "terms")]))
    groups = stored(groups.withColumn("unused", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(0)), "audit_groups")
    shares = stored(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "unused", share("uses", "total", "terms").alias("p"), share("lang_uses", "lang_total", "terms").alias("q")), "audit_shares")

    marks = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = marks.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= reported)
    return source_distances(groups, shares).withColumn("rank", F.row_number().over(order)).unionByName(marks)


def source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Summed difference of the shares of all terms, for each source and each other of its language.

    The terms of one source are first set against the share of an unused term in the other, which takes only
    the number of terms with each share; terms that both use are then corrected.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"), F.col("held").alias("other_held"))
    pairs = groups.join(other, "lang").filter("source != item")
    levels = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
    alone = (levels.join(other, "lang").filter("source != item")
             .groupBy("lang", "source", "item").agg(F.sum(F.expr("n * abs(p - other_unused)")).alias("alone")))
    entries = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "unused")).alias("all"))
    both = (entries.select("lang", "all", F.explode("all").alias("x")).select("lang", "x", F.explode("all").alias("y"))
            .filter("x.source != y.source")
            .groupBy("lang", F.col("x.source").alias("source"), F.col("y.source").alias("item"))
            .agg(F.sum(F.expr("abs(x.p - y.p) - abs(x.p - y.unused) - abs(y.p - x.unused) + abs(x.unused - y.unused)")).alias("both")))
    key = ["lang", "source", "item"]
    back = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("back"))
    value = F.expr("coalesce(alone, 0) + coalesce(back, 0) + coalesce(both, 0) + (terms - held - other_held) * abs(unused - other_unused)")
    return (pairs.join(alone, key, "left").join(back, key, "left").join(both, key, "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
