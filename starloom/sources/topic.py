"""The sales topic: publishing messages and reading them back as a stream.

Against a broker the Kafka connector is used (its package must be on the
classpath).  Offline, a topic is a folder: published messages are text
records, one JSON value per line, and a recorded topic is Parquet with
``msg_offset``, ``msg_timestamp`` and ``value`` columns, read as a file stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import is_folder, table_path

MESSAGE_SCHEMA = "msg_offset bigint, msg_timestamp timestamp, value string"
PARTITIONED_SCHEMA = ("message_id bigint, topic_partition int, partition_offset bigint, "
                      "append_time timestamp, value string")


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Write each message's value as one text record (values carry no newlines)."""
    messages.select("value").write.mode("overwrite").text(folder)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish unkeyed messages, acknowledged by all replicas, with retries."""
    (messages.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .option("kafka.acks", "all")
     .option("kafka.retries", "3")
     .save())


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder)


def folder_topic_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                        max_files_per_trigger: int | None = None,
                        schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """A recorded topic folder as a stream, from its first file."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_topic_stream(spark: SparkSession, folder: str, name: str, schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """A topic recorded as table ``name`` of a data folder, be it one file or a folder of files."""
    path = table_path(folder, name)
    if is_folder(spark, path):
        return folder_topic_stream(spark, path, schema=schema)
    # a file stream takes only folders, so a single file is picked by its name
    return folder_topic_stream(spark, folder, path.rsplit("/", 1)[1], schema=schema)


def arrival_order() -> Column:
    """One order over all partitions of a topic: by append time, then partition, offset and id."""
    return F.array(F.unix_micros("append_time"), F.col("topic_partition").cast("long"),
                   "partition_offset", "message_id")


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       group: str | None = None) -> DataFrame:
    """A Kafka topic from the earliest offset, values as UTF-8 text.

    Offsets order messages within a partition; for a multi-partition topic
    order by (timestamp, partition, offset) instead.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if group:
        reader = reader.option("kafka.group.id", group)
    return reader.load().select(F.col("offset").alias("msg_offset"),
                                F.col("timestamp").alias("msg_timestamp"),
                                F.col("value").cast("string").alias("value"))


def record_stream(stream: DataFrame, folder: str, checkpoint: str):
    """Copy a message stream to a Parquet folder until the source is drained."""
    return (stream.writeStream.format("parquet").option("path", folder)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
