"""Further laws of the registered jobs over the test tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from clicktally.functions.avro import decode_datum
from clicktally.operators import store as S
from clicktally.plans import archive_jobs, wire_jobs
from clicktally.schemas import CLICK_FIELDS
from clicktally.sources.tables import archive_records, store
from clicktally.streaming import jobs as stream_jobs


def test_upsert_versions_win_and_replay_changes_nothing(spark, tiny_dir):
    target = tempfile.mkdtemp(prefix="upsert-") + "/store"
    rows = wire_jobs.upsert_minute_counts(spark, tiny_dir, store_path=target)
    existing = store(spark, tiny_dir)
    top = existing.agg(F.max("insert_id")).first()[0]
    assert rows.where(F.col("insert_id") <= top).count() == 0
    newest = existing.groupBy("ad_id", "click_minute").agg(F.max("updated_at").alias("u"))
    behind = rows.join(newest, ["ad_id", "click_minute"]).where(F.col("updated_at") < F.col("u"))
    assert behind.count() == 0
    assert rows.where(F.col("updated_at") != F.date_trunc("second", "updated_at")).count() == 0
    merged = existing.unionByName(S.read_store(spark, target).drop("click_date"))
    after = {(r["ad_id"], r["click_minute"]): r["count"] for r in S.latest_counts(merged).collect()}
    for r in rows.collect():
        assert after.get((r["ad_id"], r["click_minute"])) == (r["count"] or None)
    # A replayed batch appends the same counts again; no answer changes.
    again = S.new_versions(merged, rows.select("ad_id", "click_minute", "count"))
    S.append_versions(spark, target, again)
    merged2 = existing.unionByName(S.read_store(spark, target).drop("click_date"))
    assert sorted(S.latest_counts(merged2).collect()) == sorted(S.latest_counts(merged).collect())


def test_payload_round_trip_over_the_archive(spark, small_dir):
    encoded = wire_jobs.encode_click_payloads(spark, small_dir)
    records = archive_records(spark, small_dir).select("src_partition", "src_offset", *CLICK_FIELDS)
    joined = encoded.join(records, ["src_partition", "src_offset"]).collect()
    assert len(joined) == encoded.count()
    for r in joined:
        assert decode_datum(bytes(r["payload"])) == [r[c] for c in CLICK_FIELDS]


def test_stream_dedup_laws(spark, tiny_dir):
    kept = stream_jobs.stream_dedup_clicks(spark, tiny_dir)
    valid = wire_jobs.validate_clicks(spark, tiny_dir).where("reason = 'valid'")
    wire = spark.read.parquet(f"{tiny_dir}/click_wire.parquet").where("topic = 'click-events'") \
        .select("kafka_partition", "kafka_offset").distinct()
    valid = valid.join(wire, ["kafka_partition", "kafka_offset"], "left_semi")
    ids = valid.select("event_id").distinct().count()
    pairs = valid.select("event_id", "click_ts").distinct().count()
    n = kept.count()
    assert ids <= n <= pairs
    assert kept.select("event_id").distinct().count() == ids
    close = (kept.alias("a").join(kept.alias("b"), "event_id")
             .where((F.col("a.kafka_offset") != F.col("b.kafka_offset"))
                    & (F.abs(F.col("a.click_ts") - F.col("b.click_ts")) <= 600_000)))
    assert close.count() == 0


def test_ttl_ranks_and_counts_cover_first_arrivals(spark, small_dir):
    ttl = archive_jobs.dedup_clicks_ttl(spark, small_dir)
    firsts = archive_jobs.dedup_clicks(spark, small_dir).select("src_partition", "src_offset")
    ranked_one = ttl.where("copy_rank = 1").select("src_partition", "src_offset")
    assert firsts.exceptAll(ranked_one).count() == 0 and ranked_one.exceptAll(firsts).count() == 0
    plain = {(r["ad_id"], r["click_minute"]): r["count"]
             for r in archive_jobs.minute_counts(spark, small_dir).collect()}
    with_ttl = {(r["ad_id"], r["click_minute"]): r["count"]
                for r in archive_jobs.minute_counts_ttl(spark, small_dir).collect()}
    assert all(with_ttl.get(k, 0) >= v for k, v in plain.items())


def test_duplicates_and_first_arrivals_add_up(spark, small_dir):
    d = archive_jobs.duplicate_counts(spark, small_dir).agg(
        F.sum("records").alias("r"), F.sum("duplicates").alias("d")).first()
    assert d["r"] - d["d"] == archive_jobs.dedup_clicks(spark, small_dir).count()
