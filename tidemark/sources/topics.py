"""Message topics: JSON messages read as rows shaped like the broker's records.

A topic yields (msg_partition, msg_offset, msg_time, msg_key, value) with
the message text in ``value``; decoding is separate
(:mod:`tidemark.operators.messages`), so the same decoder serves Kafka, a
landing folder or a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.schemas import MESSAGES
from tidemark.streaming.event_time import from_event_time


def kafka_topic_source(spark: SparkSession, bootstrap_servers: str, topic: str, start: str = "earliest",
                       options: dict[str, str] | None = None) -> DataFrame:
    """Stream a Kafka topic from the ``earliest`` or ``latest`` offsets as message rows."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        from_event_time("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def file_topic_source(spark: SparkSession, path: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream message rows landed as files under ``path`` (new files are new messages)."""
    reader = spark.readStream.schema(MESSAGES).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
