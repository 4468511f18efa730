"""The JSON feeds: the count changelog and the per-minute leaderboards.

Readers parse payloads with ``try_parse_json`` into a VARIANT and check the
JSON type of every field, so a number where a string belongs, a fraction
where an integer belongs, truncated text or a non-object all count as
malformed.  Everything stays in JVM expressions.

Writers build the same JSON with ``to_json`` (camelCase fields, minutes as
``yyyy-MM-ddTHH:mm:ssZ`` text in UTC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import iso_minute_text, parse_iso_instant


def _field(v: str, path: str, typ: str) -> Column:
    return F.expr(f"try_variant_get(`{v}`, '{path}', '{typ}')")


def _is(v: str, path: str, json_type: str) -> Column:
    return F.coalesce(
        F.expr(f"schema_of_variant(variant_get(`{v}`, '{path}'))") == F.lit(json_type),
        F.lit(False))


def present_payloads(feed: DataFrame) -> DataFrame:
    """Drop tombstones (null payloads) and empty payloads."""
    return feed.where(F.col("payload").isNotNull() & (F.length("payload") > 0))


def _with_json(feed: DataFrame, name: str) -> DataFrame:
    """Add the payload as a VARIANT, null unless it is one JSON value and nothing else.

    The parser ignores what follows a complete value.  Text that still parses
    inside brackets and inside braces has nothing after it that could end both.
    """
    text = "cast(payload as string)"
    alone = (F.expr(f"size(try_variant_get(try_parse_json(concat('[', {text}, ']')), '$', 'array<variant>'))") == 1) \
        & F.expr(f"try_parse_json(concat('{{\"v\":', {text}, '}}'))").isNotNull()
    return present_payloads(feed).withColumn(name, F.when(alone, F.expr(f"try_parse_json({text})")))


def _utc_minute(v: str) -> Column:
    """The minute of a feed record, which must be in UTC and say so."""
    text = _field(v, "$.clickMinute", "string")
    return F.when(text.endswith("Z"), parse_iso_instant(text))


def decode_count_feed(feed: DataFrame) -> DataFrame:
    """Count changelog records as typed rows, with ``parsed`` false for malformed JSON.

    The minute comes from the payload; the key only holds the ad id.
    """
    v = "_v"
    parsed_json = _with_json(feed, v)
    minute = _utc_minute(v)
    ok = (F.coalesce(F.expr(f"schema_of_variant(`{v}`)").startswith("OBJECT"), F.lit(False))
          & _is(v, "$.adId", "STRING") & _is(v, "$.clickMinute", "STRING")
          & _is(v, "$.count", "BIGINT") & minute.isNotNull())
    return parsed_json.select(
        "kafka_partition", "kafka_offset", "broker_ts",
        F.col("msg_key").cast("string").alias("key_ad_id"),
        ok.alias("parsed"),
        F.when(ok, _field(v, "$.adId", "string")).alias("ad_id"),
        F.when(ok, minute).alias("click_minute"),
        F.when(ok, _field(v, "$.count", "bigint")).alias("count"))


def parse_top_feed(feed: DataFrame) -> DataFrame:
    """Leaderboard records, one row each: ``parsed``, ``click_minute`` and ``entries``.

    ``entries`` is the list as sent (``ad_id``, ``count`` per entry, possibly
    empty); malformed records have ``parsed`` false and null values.
    """
    v = "_v"
    parsed_json = _with_json(feed, v)
    minute = _utc_minute(v)
    entries = F.expr(f"try_variant_get(`{v}`, '$.topAds', 'array<variant>')")
    entry_ok = F.expr(
        "forall(_entries, e -> coalesce(schema_of_variant(e) LIKE 'OBJECT%', false)"
        " AND coalesce(schema_of_variant(variant_get(e, '$.adId')) = 'STRING', false)"
        " AND coalesce(schema_of_variant(variant_get(e, '$.count')) = 'BIGINT', false)"
        " AND coalesce(schema_of_variant(variant_get(e, '$.clickMinute')) = 'STRING', false))")
    staged = parsed_json.withColumn("_entries", entries)
    ok = (F.coalesce(F.expr(f"schema_of_variant(`{v}`)").startswith("OBJECT"), F.lit(False))
          & _is(v, "$.clickMinute", "STRING") & minute.isNotNull()
          & F.col("_entries").isNotNull() & F.coalesce(entry_ok, F.lit(False)))
    typed = F.expr("transform(_entries, e -> named_struct("
                   "'ad_id', variant_get(e, '$.adId', 'string'), "
                   "'count', variant_get(e, '$.count', 'bigint')))")
    return staged.select(
        "kafka_partition", "kafka_offset", "broker_ts", ok.alias("parsed"),
        F.when(ok, minute).alias("click_minute"), F.when(ok, typed).alias("entries"))


def decode_top_feed(feed: DataFrame) -> DataFrame:
    """Leaderboard records as one row per list entry.

    A well-formed record gives its entries with 1-based ``position`` (an
    empty list gives none); a malformed one gives a single row with
    position 0, ``parsed`` false and null values.
    """
    records = parse_top_feed(feed)
    good = (records.where("parsed")
            .select("kafka_partition", "kafka_offset", "broker_ts", "click_minute",
                    F.posexplode("entries").alias("_pos", "_e"))
            .select("kafka_partition", "kafka_offset",
                    (F.col("_pos") + 1).cast("int").alias("position"), "broker_ts",
                    "click_minute", F.col("_e.ad_id").alias("ad_id"),
                    F.col("_e.count").alias("count"), F.lit(True).alias("parsed")))
    bad = (records.where(~F.col("parsed"))
           .select("kafka_partition", "kafka_offset", F.lit(0).alias("position"), "broker_ts",
                   F.lit(None).cast("timestamp").alias("click_minute"),
                   F.lit(None).cast("string").alias("ad_id"),
                   F.lit(None).cast("bigint").alias("count"), F.lit(False).alias("parsed")))
    return good.unionByName(bad)


def newest_per_key(rows: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """Keep the newest record per key: the largest offset in its partition."""
    newest = F.max_by(F.struct(*value_cols), F.struct("kafka_offset", "kafka_partition"))
    return rows.groupBy(*key).agg(newest.alias("_n")).select(*key, *[f"_n.{c}" for c in value_cols])


def latest_feed_counts(decoded: DataFrame) -> DataFrame:
    """The newest total per (ad_id, click_minute); malformed records never hide one."""
    return newest_per_key(decoded.where("parsed"), ["ad_id", "click_minute"], ["count"])


def latest_feed_leaderboards(records: DataFrame) -> DataFrame:
    """Each minute's newest well-formed leaderboard, one row per entry.

    ``records`` comes from :func:`parse_top_feed`.  The newest record of a
    minute wins as a whole, even when its list is empty (then the minute has
    no rows); lists are never merged.  A record holds one bounded list, so
    keeping it in the aggregation is cheap.
    """
    newest = (records.where("parsed").groupBy("click_minute")
              .agg(F.max_by("entries", F.struct("kafka_offset", "kafka_partition")).alias("_l")))
    return newest.select("click_minute", F.posexplode("_l").alias("_pos", "_e")).select(
        "click_minute", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.ad_id").alias("ad_id"), F.col("_e.count").alias("count"))


def count_feed_records(changes: DataFrame) -> DataFrame:
    """Changelog records (msg_key = ad id bytes, payload = JSON) for (ad_id, click_minute, count) rows."""
    body = F.struct(F.col("ad_id").alias("adId"),
                    iso_minute_text("click_minute").alias("clickMinute"),
                    F.col("count").cast("bigint").alias("count"))
    return changes.withColumn("msg_key", F.encode("ad_id", "UTF-8")) \
        .withColumn("payload", F.encode(F.to_json(body), "UTF-8"))


def top_feed_records(ranked: DataFrame) -> DataFrame:
    """One leaderboard record per minute from rank rows (click_minute, rank, ad_id, count).

    A minute whose only row has no rank gets an empty list.
    """
    entry = F.when(F.col("rank").isNotNull(), F.struct("rank", F.struct(
        F.col("ad_id").alias("adId"), iso_minute_text("click_minute").alias("clickMinute"),
        F.col("count").cast("bigint").alias("count")).alias("e")))
    lists = (ranked.groupBy("click_minute")
             .agg(F.array_sort(F.collect_list(entry)).alias("_l")))
    key_text = iso_minute_text("click_minute")
    body = F.struct(key_text.alias("clickMinute"),
                    F.transform("_l", lambda x: x["e"]).alias("topAds"))
    return lists.select("click_minute", F.encode(key_text, "UTF-8").alias("msg_key"),
                        F.encode(F.to_json(body), "UTF-8").alias("payload"))
