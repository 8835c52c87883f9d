"""Not-modified captures of a web archive, resolved to the full responses they stand for.

A revisit record says that a page had not changed. Its content is that of the latest
earlier full response for the same canonical address, found by an as-of join and
accepted only if the validators agree. Time is cut into slices, so that an address
captured very often is spread over tasks: within a slice a window finds the latest
response, and the last response of each slice is carried over to later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields of a 304 response that describe the stored body or this connection
# alone and so do not update the stored response.
KEPT_FIELDS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
               "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
SLICE = "hour"


def canonical_url(url: Column) -> Column:
    """Address without scheme, default port, fragment or empty query, its host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"\?$", "")
    host = F.regexp_extract(bare, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?]*)", 1)
    rest = F.regexp_replace(bare, r"^(?:[a-zA-Z][\w+.-]*:)?//[^/?]*", "")
    return F.concat(F.regexp_replace(F.lower(host), r":(80|443)$", ""), F.when(rest == "", "/").otherwise(rest))


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that then agree the last stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda x: x["key"] == e["key"]))
    return F.map_from_entries(last)


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored response's headers, updated by the fields that a 304 response may change."""
    new = F.map_filter(update, lambda name, _: ~name.isin(*KEPT_FIELDS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(new, name)), new)


def validators_agree(full: Column, revisit: Column) -> Column:
    """Equal entity tags (weakly compared), or equal modification dates where a tag is missing."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    both_tags = tag(full).isNotNull() & tag(revisit).isNotNull()
    return F.when(both_tags, tag(full) == tag(revisit)).otherwise(
        F.coalesce(full["last-modified"] == revisit["last-modified"], F.lit(False)))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with its outcome, merged headers and body.

    ``captures`` has record_id, url, captured_at, status, headers (a map) and body; status
    200 is a full response and 304 a revisit, and others are ignored. ``outcome`` is
    "resolved", "changed" (the latest earlier response has other validators) or "missing"
    (there is none). Only resolved revisits have ``refers_to``, merged headers and a body.
    Captures of the same moment are ordered by record_id. Repeated revisits stay repeated; a
    full response delivered again counts once. A revisit without address or
    time is missing; other columns are ignored; an empty table gives an empty one.
    """
    heads = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", (F.col("status") == 200).alias("full"), canonical_url(F.col("url")).alias("site"),
        lower_names(F.col("headers")).alias("headers"), F.date_trunc(SLICE, "captured_at").alias("slice"))
    response = F.when(F.col("full") & F.col("captured_at").isNotNull() & F.col("site").isNotNull(),
                      F.struct("record_id", "headers"))
    order = F.struct("captured_at", "record_id")
    slices = heads.groupBy("site", "slice").agg(F.max_by(response, F.when(response.isNotNull(), order)).alias("last"))
    carried = slices.select("site", "slice", F.last("last", ignorenulls=True).over(
        Window.partitionBy("site").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    within = F.last(response, ignorenulls=True).over(
        Window.partitionBy("site", "slice").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1))
    found = heads.withColumn("near", within).where("not full").join(carried, ["site", "slice"], "left").withColumn(
        "origin", F.when(F.col("captured_at").isNotNull(), F.coalesce("near", "carried")))
    agree = validators_agree(F.col("origin")["headers"], F.col("headers"))
    judged = found.withColumn("outcome", F.when(F.col("origin").isNull(), "missing").when(agree, "resolved")
                              .otherwise("changed"))
    resolved = F.col("outcome") == "resolved"
    answers = judged.select(
        "record_id", "url", "captured_at", "outcome", F.when(resolved, F.col("origin")["record_id"]).alias("refers_to"),
        F.when(resolved, merged_headers(F.col("origin")["headers"], F.col("headers"))).alias("headers"))
    # Revisits without an answer get a key of their own, which spreads them over the tasks.
    bodies = captures.where("status = 200").groupBy(F.col("record_id").alias("_body_of")).agg(F.min("body").alias("body"))
    keyed = answers.withColumns({"_body_of": F.coalesce("refers_to", "record_id"), "_answered": F.col("refers_to").isNotNull()})
    return keyed.join(bodies.withColumn("_answered", F.lit(True)), ["_body_of", "_answered"], "left").select(*answers.columns, "body")
