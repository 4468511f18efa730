"""Give not-modified captures of a web archive the page that they refer to.

A crawler that asks for a page again may get "304 Not Modified" and stores a
revisit record: HTTP headers without a body.  Each revisit is joined to the
latest earlier full response of the same canonical URL.  If their validators
agree, the revisit gets that response's body and its headers, updated by those
that a 304 answer may update.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one window task sorts at a time, if captures are spread evenly.
CHUNK_ROWS = 50_000
# Headers that describe the stored body or one connection; a 304 cannot change them.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
                "transfer-encoding", "upgrade"]
_URL = r"^(?i)(https?)://(?:[^/?#@]*@)?([^/:?#]+)(?::(\d*))?([^?#]*)(\?[^#]*)?"


def canonical_url(url: Column) -> Column:
    """Host in lower case, port unless it is the default, path and query.

    Scheme, user and fragment go, and an empty path is ``/``.  Other text than
    a web address is kept, without blanks around it.
    """
    url = F.trim(url)
    scheme, host, port, path, query = (F.regexp_extract(url, _URL, i) for i in range(1, 6))
    usual = F.when(F.lower(scheme) == "https", "443").otherwise("80")
    return F.when(host == "", url).otherwise(F.concat(
        F.lower(host), F.when(port.isin("") | (port == usual), "").otherwise(F.concat(F.lit(":"), port)),
        F.when(path == "", "/").otherwise(path), query))


def headers(head: Column) -> Column:
    """Header lines of an HTTP head as an array of field (name in lower case) and line."""
    lines = F.filter(F.split(F.coalesce(head, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:]+:"))
    return F.transform(lines, lambda x: F.struct(
        F.lower(F.substring_index(x, ":", 1)).alias("field"), x.alias("line")))


def header(found: Column, name: str) -> Column:
    """Value of the first header of that name, null if there is none."""
    line = F.get(F.filter(found, lambda h: h["field"] == name), F.lit(0)).line
    return F.trim(F.regexp_replace(line, r"^[^:]*:", ""))


def status(head: Column) -> Column:
    return F.regexp_extract(F.coalesce(head, F.lit("")), r"^HTTP/\S+\s+(\d{3})", 1)


def latest_earlier(events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add ``_found``: the last non-null ``value`` of the same key strictly before each row.

    Each key's rows are cut into chunks of time.  A table with one row per key
    and chunk carries the last value on, so a key with most rows is spread out.
    """
    rows, low, high = events.agg(F.count(F.lit(1)), F.min(F.unix_micros(time)), F.max(F.unix_micros(time))).first()
    width = max(1, ((high or 0) - (low or 0)) // max(1, math.ceil(rows / CHUNK_ROWS)) + 1)
    cut = events.withColumn("_chunk", F.floor((F.unix_micros(time) - F.lit(low or 0)) / F.lit(width)))
    last = (cut.where(F.col(value).isNotNull()).groupBy(key, "_chunk")
            .agg(F.max(F.struct(time, value))[value].alias("_last")))
    every = cut.select(key, "_chunk").distinct().join(last, [key, "_chunk"], "left")
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = every.select(key, "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_before"))
    # Rows of one instant do not see each other: the range ends one microsecond before.
    near = (Window.partitionBy(key, "_chunk").orderBy(F.unix_micros(time))
            .rangeBetween(Window.unboundedPreceding, -1))
    local = F.max(F.when(F.col(value).isNotNull(), F.struct(time, value))).over(near)[value]
    return (cut.withColumn("_local", local).join(carried, [key, "_chunk"])
            .withColumn("_found", F.coalesce("_local", "_before")).drop("_chunk", "_local", "_before"))


def resolved(records: DataFrame) -> DataFrame:
    """One row per not-modified revisit: record_id, url, time, outcome, source_id, head and body.

    ``records`` has record_id, type (``response`` or ``revisit``), url, time,
    head (status line and headers) and body.  Only responses with status 200
    are full.  outcome is ``resolved``, ``no_response`` (no earlier one),
    ``changed`` (validators differ) or ``unconfirmed`` (no validator in
    common); head and body are those of the answer in the first case, and the
    revisit's own in the others.  ETags count before dates, and weak ones
    compare like strong ones.  Of responses at one instant, the largest
    record_id counts.  Rows without record_id, url or time take no part; rows
    that share a record_id count as one.  Other columns are ignored.
    """
    known = (records.select("record_id", "type", "url", "time", "head", "body")
             .where("record_id is not null and url is not null and time is not null"))
    full = (F.col("type") == "response") & (status(F.col("head")) == "200")
    asks = (F.col("type") == "revisit") & (status(F.col("head")) == "304")
    events = (known.where(full | asks)
              .select("record_id", "time", canonical_url(F.col("url")).alias("_page"), asks.alias("_asks"),
                      F.when(full, F.col("record_id")).alias("_response"))
              .dropDuplicates(["record_id"]))
    links = (latest_earlier(events, "_page", "time", "_response").where("_asks")
             # Revisits without a source go by their own id, so they do not meet in one task.
             .select("record_id", F.col("_found").alias("source_id"), F.coalesce("_found", "record_id").alias("_to")))
    sources = (known.where(full).dropDuplicates(["record_id"])
               .select(F.col("record_id").alias("_to"), F.col("head").alias("_head"), F.col("body").alias("_body")))
    pairs = known.where(asks).dropDuplicates(["record_id"]).join(links, "record_id").join(sources, "_to", "left")

    new, old = headers(F.col("head")), headers(F.col("_head"))
    tag = [F.regexp_replace(header(h, "etag"), "^W/", "") for h in (new, old)]
    date = [header(h, "last-modified") for h in (new, old)]
    agree = F.coalesce(tag[0] == tag[1], date[0] == date[1])
    outcome = (F.when(F.col("source_id").isNull(), "no_response").when(agree, "resolved")
               .when(~agree, "changed").otherwise("unconfirmed"))
    allowed = F.filter(new, lambda h: ~h["field"].isin(KEPT_HEADERS))
    names = F.transform(allowed, lambda h: h["field"])
    merged = F.concat(F.filter(old, lambda h: ~F.array_contains(names, h["field"])), allowed)
    head = F.concat(F.regexp_extract("_head", r"^[^\r\n]*", 0), F.lit("\r\n"),
                    F.array_join(F.transform(merged, lambda h: h.line), "\r\n"), F.lit("\r\n\r\n"))
    done = F.col("outcome") == "resolved"
    return pairs.withColumn("outcome", outcome).select(
        "record_id", "url", "time", "outcome", "source_id",
        F.when(done, head).otherwise(F.col("head")).alias("head"),
        F.when(done, F.col("_body")).otherwise(F.col("body")).alias("body"))
