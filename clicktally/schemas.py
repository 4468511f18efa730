"""Schemas, column orders and default settings of the click pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of the click record in wire order (the Avro schema has no defaults
# and no nullable fields).
CLICK_FIELDS = ["event_id", "ad_id", "click_ts", "user_id", "ip", "country"]

CLICK_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("click_ts", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("country", T.StringType()),
])

# Arrival order of archived clicks: broker arrival time, then the record's
# partition and offset (which together name one record).
ARCHIVE_ORDER = ["ingest_ts", "src_partition", "src_offset"]
ARCHIVE_RECORD_KEY = ["src_partition", "src_offset"]

# Arrival order and record key of the click topic as read from the broker.
WIRE_ORDER = ["broker_ts", "kafka_partition", "kafka_offset"]
WIRE_RECORD_KEY = ["kafka_partition", "kafka_offset"]

# Topic names.
CLICK_TOPIC = "click-events"
COUNT_TOPIC = "ad-aggregates"
TOP_TOPIC = "ad-top-n"

# Pipeline settings.
DEDUP_TTL_MS = 600_000        # how long an event id is remembered
TOP_N = 10                    # leaderboard size per minute
LATE_AFTER_MS = 60_000        # arrival lag above which a click is flagged late
MAX_AHEAD_MS = 300_000        # click time allowed ahead of arrival time
QUERY_LIMIT_MIN, QUERY_LIMIT_MAX = 1, 100
DEFAULT_QUERY_LIMIT = 10

MINUTE_COUNT_SCHEMA = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("click_minute", T.TimestampType()),
    T.StructField("count", T.LongType()),
])

STORE_SCHEMA = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("click_minute", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("insert_id", T.LongType()),
])
