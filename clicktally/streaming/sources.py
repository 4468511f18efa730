"""Streaming sources and sinks shared by the streaming jobs.

Tables are streamed with the file source (an explicit schema taken from the
table, ``maxFilesPerTrigger`` to bound a micro-batch).  A Kafka topic with
the same columns can be used instead by passing its streaming DataFrame to
the library functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.store import path_exists
from ..sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """Stream one table file ``{base_dir}/{name}.parquet``."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    # The file source lists folders; a one-file glob keeps the table apart
    # from its neighbours.
    pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).option("basePath", base_dir.rstrip("/"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch(df: DataFrame, root: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``root/batch_id=N``, replacing a replay."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch outputs under ``root`` with their ``batch_id``; empty if there are none."""
    full = f"{schema}, batch_id long"
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                 starting_offsets: str = "earliest", max_offsets: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics, renamed to the columns the pipelines read.

    Needs the Spark Kafka connector on the classpath.  Columns:
    ``kafka_partition``, ``kafka_offset``, ``topic``, ``broker_ts``,
    ``msg_key``, ``payload``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load().selectExpr(
        "partition AS kafka_partition", "offset AS kafka_offset", "topic",
        "timestamp AS broker_ts", "key AS msg_key", "value AS payload")


def publish_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``msg_key``/``payload`` records to a Kafka topic (batch write)."""
    (records.selectExpr("msg_key AS key", "payload AS value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
