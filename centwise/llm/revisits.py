"""Resolve "not modified" web captures to the page they stand for.

A crawler that is told "304 Not Modified" stores a revisit record without a body.
This job finds, for each revisit, the latest earlier full response of the same
canonical address, checks that the validators agree, and rebuilds the response:
stored body, stored headers, and the newer values of headers that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centwise.llm.text import column

#: Headers that describe one transfer or the stored body; a 304 does not change them.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One form for addresses of one page: no scheme, ``www.``, default port or fragment; sorted query."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)https?://", "")
    host = F.lower(F.regexp_extract(bare, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\d*\.", ""), r"\.?(:80|:443)?$", "")
    path = F.regexp_extract(bare, "^[^/?]*(/[^?]*)?", 1)
    query = F.regexp_extract(bare, r"^[^?]*\?(.*)$", 1)
    arguments = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda a: a != "")), "&")
    return F.concat(
        host, F.when(path == "", "/").otherwise(path), F.when(arguments != "", F.concat(F.lit("?"), arguments)).otherwise("")
    )


def header_fields(block: Column) -> Column:
    """``array<struct<name,value>>`` of an HTTP header block; the status line and broken lines are left out."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), "\r?\n"), lambda x: x.rlike("^[!-9;-~]+:"))
    return F.transform(
        lines,
        lambda x: F.struct(
            F.lower(F.substring_index(x, ":", 1)).alias("name"), F.trim(F.regexp_replace(x, "^[^:]*:", "")).alias("value")
        ),
    )


def _value(fields: str, name: str) -> Column:
    return F.try_element_at(F.transform(F.filter(fields, lambda h: h["name"] == name), lambda h: h["value"]), F.lit(1))


def _opaque(tag: Column) -> Column:
    """An entity tag without its weakness mark, as 304 answers are compared."""
    return F.regexp_replace(tag, "^W/", "")


def resolve_revisits(records: DataFrame, span: int = 86_400) -> DataFrame:
    """Every record as a full response: ``record_id, url, captured_at, state, source_id, headers, body``.

    ``records`` has ``record_id`` (unique), ``url``, ``captured_at`` (timestamp),
    ``status`` (200, 304, ...), ``headers`` (the HTTP header block) and ``body``.
    ``state`` is ``full`` for a record that is no revisit, ``resolved``,
    ``mismatch`` when the latest earlier response has another entity tag (or,
    without tags, another modification date), ``unchecked`` when no validator can
    be compared, or ``missing`` without any earlier response, as for records
    without address or time. Only resolved and unchecked revisits get a source,
    its body and merged headers. Of responses at one instant the largest id counts.

    An address may hold most captures: its latest response is first found per
    ``span`` of seconds, then carried over the spans, and last sought inside one.
    """
    base = records.select(*[column(c) for c in ("record_id", "url", "captured_at", "status", "headers", "body")])
    base = base.withColumn("fields", header_fields(F.col("headers")))
    revisit = F.coalesce(F.col("status") == 304, F.lit(False))
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    source = F.struct(
        F.unix_micros("captured_at").alias("at"),
        F.col("record_id").alias("id"),
        _opaque(_value("fields", "etag")).alias("etag"),
        _value("fields", "last-modified").alias("modified"),
    )
    timed = base.where("url is not null and captured_at is not null").select(
        "record_id",
        revisit.alias("revisit"),
        canonical_url(F.col("url")).alias("page"),
        source.alias("own"),
        F.when(full, source).alias("source"),
        F.floor(F.unix_timestamp("captured_at") / span).alias("span"),
    )
    spans = timed.groupBy("page", "span").agg(F.max("source").alias("latest"))
    earlier = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("page", "span", F.max("latest").over(earlier).alias("carried"))
    inside = Window.partitionBy("page", "span").orderBy("own.at").rangeBetween(Window.unboundedPreceding, -1)
    found = timed.withColumn("near", F.max("source").over(inside)).where("revisit").join(carried, ["page", "span"])
    found = found.withColumn("source", F.coalesce("near", "carried"))
    tags, dates = F.col("own.etag") == F.col("source.etag"), F.col("own.modified") == F.col("source.modified")
    agrees = F.coalesce(tags, dates)
    state = (
        F.when(F.col("source").isNull(), "missing")
        .when(agrees, "resolved")
        .when(~agrees, "mismatch")
        .otherwise("unchecked")
    )
    links = found.select("record_id", state.alias("state"), F.col("source.id").alias("found_id"))
    links = links.withColumn("source_id", F.when(F.col("state").isin("resolved", "unchecked"), F.col("found_id")))
    used = links.select(F.col("source_id").alias("record_id")).where("record_id is not null").distinct()
    stored = base.join(used, "record_id", "left_semi").select(
        F.col("record_id").alias("source_id"), F.col("fields").alias("old_fields"), F.col("body").alias("old_body")
    )
    linked = base.where(revisit).join(links.drop("found_id"), "record_id", "left").join(stored, "source_id", "left")
    newer = F.filter("fields", lambda h: ~h["name"].isin(*FIXED_HEADERS))
    names = F.transform(newer, lambda h: h["name"])
    merged = F.concat(F.filter("old_fields", lambda h: ~F.array_contains(names, h["name"])), newer)
    out = ["record_id", "url", "captured_at"]
    resolved = linked.select(
        *out,
        F.coalesce("state", F.lit("missing")).alias("state"),
        "source_id",
        F.when(F.col("source_id").isNotNull(), merged).otherwise(F.col("fields")).alias("headers"),
        F.col("old_body").alias("body"),
    )
    missing = F.lit(None).cast(records.schema["record_id"].dataType).alias("source_id")
    whole = base.where(~revisit).select(*out, F.lit("full").alias("state"), missing, F.col("fields").alias("headers"), "body")
    return whole.unionByName(resolved)
