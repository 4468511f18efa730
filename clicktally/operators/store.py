"""The versioned count store.

Rows are versions of an absolute count per ``(ad_id, click_minute)``.  The
current version has the greatest ``updated_at`` and, among equal
``updated_at``, the greatest ``insert_id``.  A current count of 0 marks a
bucket that a backfill removed.  Writers only append; readers merge on read
with one ``max_by`` aggregation per key, which Spark pre-aggregates in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import QUERY_LIMIT_MAX, QUERY_LIMIT_MIN, STORE_SCHEMA
from ..functions.timecols import utc_date
from ..session import reliable
from .ordered import BLOCK, arrival_blocks, global_row_number

KEY = ["ad_id", "click_minute"]


def version_order() -> F.Column:
    return F.struct("updated_at", "insert_id")


def current_versions(versions: DataFrame) -> DataFrame:
    """One row per key: count, updated_at and insert_id of its current version."""
    cur = F.max_by(F.struct("count", "updated_at", "insert_id"), version_order())
    return (versions.groupBy(*KEY).agg(cur.alias("_c"))
            .select(*KEY, "_c.count", "_c.updated_at", "_c.insert_id"))


def latest_counts(versions: DataFrame) -> DataFrame:
    """Current count per key, keys whose current count is 0 left out."""
    cur = F.max_by("count", version_order())
    return (versions.groupBy(*KEY).agg(cur.alias("count"))
            .where(F.col("count") > 0))


def check_limit(limit: int) -> int:
    if not (QUERY_LIMIT_MIN <= int(limit) <= QUERY_LIMIT_MAX):
        raise ValueError(f"limit must be between {QUERY_LIMIT_MIN} and {QUERY_LIMIT_MAX}, got {limit}")
    return int(limit)


def ad_series(latest: DataFrame, ad_id: str, start, end) -> DataFrame:
    """One ad's stored minutes with ``start <= click_minute <= end``, oldest first.

    Nothing is summed and gaps are not filled; a reversed range is empty.
    ``position`` numbers the minutes from 1.
    """
    from pyspark.sql import Window
    rows = latest.where((F.col("ad_id") == F.lit(ad_id))
                        & F.col("click_minute").between(F.lit(start), F.lit(end)))
    w = Window.partitionBy("ad_id").orderBy("click_minute")
    return (rows.withColumn("position", F.row_number().over(w))
            .select("ad_id", "click_minute", "count", "position")
            .orderBy("click_minute"))


def minute_top(latest: DataFrame, minute, limit: int) -> DataFrame:
    """The ``limit`` most-clicked ads of one exact minute, with 1-based ranks."""
    from pyspark.sql import Window
    limit = check_limit(limit)
    rows = latest.where(F.col("click_minute") == F.lit(minute))
    best = rows.orderBy(F.col("count").desc(), F.col("ad_id").asc()).limit(limit)
    w = Window.orderBy(F.col("count").desc(), F.col("ad_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "ad_id", "count")


def compact(versions: DataFrame, output_path: str, files: int | None = None) -> None:
    """Write only each key's current version, range-partitioned and sorted by key.

    Zero counts are kept, as they still hide older versions elsewhere.  The
    output goes to a new location; the input is never overwritten.
    """
    cur = current_versions(versions)
    n = files or int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (cur.repartitionByRange(n, *KEY).sortWithinPartitions(*KEY)
     .write.mode("errorifexists").parquet(output_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def ensure_store(spark: SparkSession, path: str) -> None:
    """Create an empty store at ``path`` (Parquet partitioned by day) if there is none."""
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], STORE_SCHEMA).withColumn(
            "click_date", F.lit(None).cast("date"))
        empty.write.partitionBy("click_date").parquet(path)


def ensure_store_table(spark: SparkSession, name: str, location: str) -> None:
    """Register the store as a catalog table (Parquet, partitioned by day) if missing."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (ad_id STRING, click_minute TIMESTAMP, "
        "count BIGINT, updated_at TIMESTAMP, insert_id BIGINT, click_date DATE) "
        f"USING parquet PARTITIONED BY (click_date) LOCATION '{location}'")


def new_versions(existing: DataFrame, counts: DataFrame, now=None) -> DataFrame:
    """Rows that make ``counts`` (ad_id, click_minute, count) the current versions.

    ``updated_at`` is the writer's clock in whole seconds, raised to the
    key's newest existing ``updated_at`` if that is later; ``insert_id``
    continues after the largest existing one, numbering rows by key.
    """
    now_col = F.date_trunc("second", F.current_timestamp() if now is None else F.lit(now))
    newest = existing.groupBy(*KEY).agg(F.max("updated_at").alias("_newest"))
    # One scalar: the largest insert_id so far.
    top_id = existing.agg(F.max("insert_id")).first()[0]
    top_id = -1 if top_id is None else int(top_id)
    keyed = counts.select(*KEY, "count").join(newest, KEY, "left")
    blocked = arrival_blocks(keyed, KEY)
    numbered = global_row_number(blocked, KEY, "_n").drop(BLOCK)
    return numbered.select(
        *KEY, F.col("count").cast("bigint").alias("count"),
        F.greatest(now_col, F.col("_newest")).alias("updated_at"),
        (F.lit(top_id) + F.col("_n")).cast("bigint").alias("insert_id"))


def append_versions(spark: SparkSession, store_path: str, rows: DataFrame) -> None:
    """Append version rows to the store, partitioned by UTC day of the minute.

    Existing files are never touched; all versions of a key share a day.
    """
    ensure_store(spark, store_path)
    (rows.select([f.name for f in STORE_SCHEMA.fields])
     .withColumn("click_date", utc_date("click_minute"))
     .write.mode("append").partitionBy("click_date").parquet(store_path))


def with_written(spark: SparkSession, known: DataFrame, store_path: str) -> DataFrame:
    """Versions of ``known`` and of the store at ``store_path``, which is created if missing."""
    ensure_store(spark, store_path)
    names = [f.name for f in STORE_SCHEMA.fields]
    return known.select(*names).unionByName(read_store(spark, store_path).select(*names))


def superseding(counts: DataFrame, versions: DataFrame) -> DataFrame:
    """``counts`` and a 0 for every other key whose current count in ``versions`` is above 0.

    Written as the newest versions they replace all of ``versions``.
    """
    gone = latest_counts(versions).select(*KEY).join(counts, KEY, "left_anti")
    return counts.select(*KEY, "count").unionByName(gone.withColumn("count", F.lit(0).cast("bigint")))


def publish_versions(spark: SparkSession, store_path: str, known: DataFrame, counts: DataFrame) -> DataFrame:
    """Append ``counts`` as the newest versions; returns exactly the rows appended.

    They are numbered after the rows of ``known`` and of the store itself, so
    no two writes share an insert id.
    """
    # Fixed before the write, as the clock goes on.
    rows = reliable(new_versions(with_written(spark, known, store_path), counts))
    append_versions(spark, store_path, rows)
    return rows


def append_versions_jdbc(rows: DataFrame, url: str, table: str,
                         properties: dict[str, str] | None = None) -> None:
    """Append version rows to an external table over JDBC (created on first write).

    One distributed write per batch; each task opens its own connection and
    inserts in batches.
    """
    (rows.select([f.name for f in STORE_SCHEMA.fields])
     .write.mode("append").jdbc(url, table, properties=properties or {}))


def read_store_jdbc(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read store versions back from a JDBC table (column names as written)."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select([F.col(c).alias(c.lower()) for c in df.columns])


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """A store written by this library, with its ``click_date`` partition column."""
    schema = T.StructType(list(STORE_SCHEMA.fields) + [T.StructField("click_date", T.DateType())])
    return spark.read.schema(schema).parquet(store_path)


def prune_days(versions: DataFrame, start, end) -> DataFrame:
    """Keep versions whose minute may lie in ``[start, end]``.

    On a store partitioned by ``click_date`` this is a partition filter; the
    day of a key is the day of its minute, so no current version is lost.
    Stores without the column are returned unchanged.
    """
    if "click_date" not in versions.columns:
        return versions
    return versions.where(F.col("click_date").between(utc_date(F.lit(start)), utc_date(F.lit(end))))


def freshness(versions: DataFrame) -> DataFrame:
    """Per minute: versions, ads with a current count above 0, first and last write delay."""
    distinct = versions.dropDuplicates()
    per_minute = (distinct.groupBy("click_minute")
                  .agg(F.count(F.lit(1)).alias("versions"),
                       F.min("updated_at").alias("_first"), F.max("updated_at").alias("_last")))
    ads = (latest_counts(distinct).groupBy("click_minute")
           .agg(F.count(F.lit(1)).alias("ads")))
    close_s = F.unix_seconds("click_minute") + F.lit(60)
    return (per_minute.join(ads, "click_minute", "left")
            .select("click_minute", "versions", F.coalesce("ads", F.lit(0)).alias("ads"),
                    (F.unix_seconds("_first") - close_s).alias("first_write_s"),
                    (F.unix_seconds("_last") - close_s).alias("last_write_s")))


def version_audit(versions: DataFrame) -> DataFrame:
    """Keys with replayed rows, a lowered current count, or a writer clock behind.

    ``clock_behind``: some row has a larger ``insert_id`` but a smaller
    ``updated_at`` than another row of the key.  That holds exactly when,
    in ``insert_id`` order, some row's ``updated_at`` is below the largest
    ``updated_at`` of the rows inserted before it; a running maximum per
    key finds it without pairing rows.
    """
    from pyspark.sql import Window
    copies = (versions.groupBy(*versions.columns)
              .agg(F.count(F.lit(1)).alias("_copies")))
    earlier = (Window.partitionBy(*KEY).orderBy("insert_id", "updated_at")
               .rowsBetween(Window.unboundedPreceding, -1))
    marked = copies.withColumn(
        "_behind", F.col("updated_at") < F.max("updated_at").over(earlier))
    return (marked.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum(F.col("_copies") - 1).cast("bigint").alias("replayed"),
                 F.max("count").alias("max_count"),
                 F.max_by("count", version_order()).alias("current_count"),
                 F.coalesce(F.max("_behind"), F.lit(False)).alias("clock_behind"))
            .withColumn("lowered", F.col("current_count") < F.col("max_count"))
            .where((F.col("replayed") > 0) | F.col("lowered") | F.col("clock_behind"))
            .select(*KEY, "versions", "replayed", "max_count", "current_count",
                    "lowered", "clock_behind"))


def compare_counts(left: DataFrame, right: DataFrame, left_name: str, right_name: str,
                   fill_zero: bool) -> DataFrame:
    """Keys whose counts differ between two (ad_id, click_minute, count) tables."""
    l = left.select(*KEY, F.col("count").alias(left_name))
    r = right.select(*KEY, F.col("count").alias(right_name))
    j = l.join(r, KEY, "full_outer")
    if fill_zero:
        j = j.select(*KEY, F.coalesce(left_name, F.lit(0)).alias(left_name),
                     F.coalesce(right_name, F.lit(0)).alias(right_name))
    return j.where(~F.col(left_name).eqNullSafe(F.col(right_name)))
