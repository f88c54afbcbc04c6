"""The access-log topic: batch and streaming reads, and publishing lines to it.

In production the topic is a Kafka topic (``format("kafka")``); files holding the same
record columns serve as a stand-in wherever no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.sources.tables import RECORD_SCHEMA, table_path

LOG_TOPIC = "access-log"


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch read of the topic dump ``log_records`` with the message-record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(data_dir, "log_records"))


def topic_stream(spark: SparkSession, *, path: str | None = None,
                 bootstrap_servers: str | None = None, topic: str = LOG_TOPIC,
                 max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of message records.

    With ``bootstrap_servers`` this subscribes to the Kafka topic; with ``path`` it reads a
    folder of Parquet files carrying the same columns (new files become new records).
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*[c.name for c in RECORD_SCHEMA.fields])
    if path is None:
        raise ValueError("give a broker address or a folder of record files")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def record_values(records: DataFrame) -> Column:
    """The payload of a record as text: UTF-8, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("value").cast("string"))


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """A plain log file, one row per line in a ``value`` column (Parquet or text).

    Only line feeds end a line of a text file; carriage returns stay in it.
    """
    if path.endswith(".parquet"):
        return (spark.readStream.schema("value string").parquet(path) if streaming
                else spark.read.parquet(path).select("value"))
    reader = spark.readStream if streaming else spark.read
    return reader.option("lineSep", "\n").text(path)


def publish_lines(lines: DataFrame, *, topic: str = LOG_TOPIC,
                  bootstrap_servers: str | None = None, path: str | None = None) -> DataFrame:
    """Publish each line as one keyless message.

    Every line goes out unchanged, empty and repeated ones included. With a broker the write
    asks for the partition leader's acknowledgement and retries a failed send up to 3 times;
    with ``path`` the messages are written as record files. Returns the messages.
    """
    messages = lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
    if bootstrap_servers:
        (messages.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.acks", "1")
         .option("kafka.retries", "3")
         .save())
    elif path is not None:
        messages.write.mode("overwrite").parquet(path)
    return messages
