"""Give web captures that answered "304 Not Modified" the response they stand for.

A crawler that asks for a page it already has gets no body when nothing changed.
Each such revisit belongs to the latest earlier full response of the same
canonical URL, if its validators agree. Its own headers then update those of the
stored response, but for the ones that describe a body or a single connection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerframe.llm.storage import stored

# Headers of a 304 answer that don't change the stored response: they belong to the
# connection, or to a body that the answer doesn't have.
KEPT_FROM_RESPONSE = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
    "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, ``www.``, default port, fragment and last slash; host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":(80|443)?$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(bare, r"\?(.+)$", 1)
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header; names are compared without case. NULL if there is none."""
    return F.trim(F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"])


def merge_headers(response: Column, revisit: Column) -> Column:
    """The response's headers, updated from the revisit's."""
    fresh = F.filter(F.coalesce(revisit, F.array()), lambda h: h["name"].isNotNull() & ~F.lower(h["name"]).isin(KEPT_FROM_RESPONSE))
    names = F.transform(fresh, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.coalesce(response, F.array()), lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), fresh)


def latest_earlier(events: DataFrame) -> DataFrame:
    """Add ``found``: the latest ``mark`` that isn't NULL before each row of the same ``url``, by ``at`` and ``id``.

    Rows are dealt to ranges of (url, time), so a URL with very many captures
    is spread over tasks. A range that starts within a URL takes over what the
    ranges before it found last.
    """
    ranged = stored(events.repartitionByRange("url", "at", "id").withColumn("range", F.spark_partition_id()), "captures")
    order = Window.partitionBy("range", "url").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("found", F.last("mark", ignorenulls=True).over(order))

    # One row for each range and URL at a range's end: as many as ranges.
    ends = ranged.groupBy("range").agg(F.max("url").alias("url"), F.min("url").alias("first"))
    marks = (ranged.join(ends.select("range", "url"), ["range", "url"], "left_semi").filter("mark is not null")
             .groupBy("range", "url").agg(F.max_by("mark", F.struct("at", "id")).alias("mark")))
    before = Window.partitionBy("url").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    asked = ends.select("range", F.col("first").alias("url")).join(marks, ["range", "url"], "full")
    carried = asked.select("range", "url", F.last("mark", ignorenulls=True).over(before).alias("carried")).filter("carried is not null")
    return (inside.join(carried, ["range", "url"], "left")
            .withColumn("found", F.coalesce("found", "carried")).drop("carried", "range"))


def resolve_revisits(captures: DataFrame, response_columns: tuple[str, ...] = ()) -> DataFrame:
    """Resolve every revisit among ``captures``.

    Reads ``record_id``, ``warc_type`` (``response`` or ``revisit``),
    ``target_uri``, ``captured_at``, ``status`` and ``headers`` (array of name
    and value). Full responses have status 200. Returns a row per revisit:
    ``record_id``, ``url``, ``captured_at``, ``resolution``, ``response_id``,
    ``headers`` and the named ``response_columns`` (the body, for example).

    ``resolution`` is ``resolved`` if the entity tags agree or, where one side
    has none, the modification dates do; ``unchecked`` if there is nothing to
    compare; ``changed`` if the validators differ; ``missing`` if no full
    response is earlier. The last two keep the revisit's own headers and have no
    response. Captures at the same instant are ordered by id. A revisit without
    URL or time is ``missing``; a response without id, URL or time is not used.
    Repeated rows are resolved one by one, a repeated response id counts once.
    """
    rows = captures.select(
        F.col("record_id").alias("id"), canonical_url(F.col("target_uri")).alias("url"), F.col("captured_at").alias("at"), "warc_type",
        F.when((F.col("warc_type") == "response") & (F.col("status") == 200) & F.col("record_id").isNotNull(), F.struct(
            F.col("record_id").alias("id"), header(F.col("headers"), "etag").alias("etag"), header(F.col("headers"), "last-modified").alias("modified"))).alias("mark"),
        F.when(F.col("warc_type") == "revisit", F.col("headers")).alias("own"))
    usable = F.col("url").isNotNull() & F.col("at").isNotNull()
    found = latest_earlier(rows.filter(usable & (F.col("mark").isNotNull() | (F.col("warc_type") == "revisit"))))
    late = rows.filter(~usable).withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    revisits = found.unionByName(late).filter("warc_type = 'revisit'")

    def agree(name: str, mine: Column) -> Column:  # NULL if one side lacks it
        return F.regexp_replace(mine, "^W/", "") == F.regexp_replace(F.col("found")[name], "^W/", "")

    same = F.coalesce(agree("etag", header(F.col("own"), "etag")), agree("modified", header(F.col("own"), "last-modified")))
    judged = revisits.withColumn("resolution", F.when(F.col("found").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked"))
    judged = judged.withColumn("response_id", F.when(F.col("resolution").isin("resolved", "unchecked"), F.col("found.id")))
    responses = (captures.filter("warc_type = 'response' and status = 200 and record_id is not null")
                 .select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored_headers"), *response_columns).dropDuplicates(["response_id"]))
    return judged.join(responses, "response_id", "left").select(
        F.col("id").alias("record_id"), "url", F.col("at").alias("captured_at"), "resolution", "response_id",
        F.when(F.col("response_id").isNull(), F.col("own")).otherwise(merge_headers(F.col("stored_headers"), F.col("own"))).alias("headers"), *response_columns)
