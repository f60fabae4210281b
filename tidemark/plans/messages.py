"""Batch jobs over the client message topic, as read from the broker.

The topic's value column holds one JSON object per message; decoding,
quarantine, encoding, trimming and routing are the jobs the streaming
router runs per micro-batch, here over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import messages as msg
from tidemark.operators.relational import shared_view
from tidemark.sources import tables

_VALID_SQL = "(CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages typed into (data, client) with the declared schema; non-objects skipped."""
    m = tables.messages(spark, tables_dir)
    return msg.decoded_messages(m).select("msg_partition", "msg_offset", "msg_time", "data", "client")


MESSAGE_DECODE_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, json_extract_string(value, '$.data') AS data,
       json_extract_string(value, '$.client') AS client
FROM app_messages WHERE {_VALID_SQL}
"""


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose value is missing or is not one JSON object."""
    m = tables.messages(spark, tables_dir)
    return msg.quarantined_messages(m).select("msg_partition", "msg_offset", "value")


MESSAGE_QUARANTINE_SQL = f"""
SELECT msg_partition, msg_offset, value FROM app_messages WHERE NOT {_VALID_SQL}
"""


def message_decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode with no parse-error option: one malformed message fails the job when it runs."""
    m = tables.messages(spark, tables_dir)
    return msg.decode_strict(m).select("msg_partition", "msg_offset", "msg_time", "data", "client")


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages written back as one JSON object each, NULL members kept."""
    m = msg.decoded_messages(tables.messages(spark, tables_dir))
    return msg.encode(m).select("msg_partition", "msg_offset", "value_json")


def trim_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with data cut to six characters, for every client."""
    m = msg.decoded_messages(tables.messages(spark, tables_dir))
    return msg.trim_payload(m).select("msg_partition", "msg_offset", "data", "client")


TRIM_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, substring(json_extract_string(value, '$.data'), 1, 6) AS data,
       json_extract_string(value, '$.client') AS client
FROM app_messages WHERE {_VALID_SQL}
"""


def client_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages per exact client value, unrouted variants included."""
    m = msg.decoded_messages(tables.messages(spark, tables_dir))
    return m.groupBy("client").agg(F.count(F.lit(1)).alias("messages"))


CLIENT_MESSAGE_COUNTS_SQL = f"""
SELECT json_extract_string(value, '$.client') AS client, COUNT(*)::BIGINT AS messages
FROM app_messages WHERE {_VALID_SQL} GROUP BY 1
"""


def routed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sink, msg_partition, msg_offset, data, client) of every message the router delivers."""
    m = msg.trim_payload(msg.decoded_messages(tables.messages(spark, tables_dir)))
    return m.withColumn("sink", msg.route_name()).where(F.col("sink").isNotNull()).select(
        "sink", "msg_partition", "msg_offset", "data", "client"
    )


def routed_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered to each of the router's two sinks."""
    return routed_messages(spark, tables_dir).groupBy("sink").agg(F.count(F.lit(1)).alias("messages"))


ROUTED_MESSAGE_COUNTS_SQL = f"""
SELECT CASE json_extract_string(value, '$.client') WHEN 'android' THEN 'sink_table1' ELSE 'sink_table2' END AS sink,
       COUNT(*)::BIGINT AS messages
FROM app_messages WHERE {_VALID_SQL} AND json_extract_string(value, '$.client') IN ('android', 'ios') GROUP BY 1
"""


def client_payload_comparison(spark: SparkSession, tables_dir: str, view: str = "tidemark_trimmed_messages") -> DataFrame:
    """What android and ios clients send, side by side: both selections read one view of the trimmed messages."""
    trimmed = msg.trim_payload(msg.decoded_messages(tables.messages(spark, tables_dir)))
    rows = shared_view(trimmed.select("client", "data"), view).where(F.col("client").isin("android", "ios"))
    return rows.groupBy("data").agg(F.count_if(F.col("client") == "android").alias("android_messages"),
                                    F.count_if(F.col("client") == "ios").alias("ios_messages"))


CLIENT_PAYLOAD_COMPARISON_SQL = f"""
WITH trimmed AS (
  SELECT CASE WHEN {_VALID_SQL} THEN json_extract_string(value, '$.client') END AS client,
         CASE WHEN {_VALID_SQL} THEN substring(json_extract_string(value, '$.data'), 1, 6) END AS data
  FROM app_messages)
SELECT data, COUNT(*) FILTER (client = 'android') AS android_messages, COUNT(*) FILTER (client = 'ios') AS ios_messages
FROM trimmed WHERE client IN ('android', 'ios') GROUP BY data
"""

CLIENT_ROUTING_SQL = f"""
SELECT CASE json_extract_string(value, '$.client') WHEN 'android' THEN 'sink_table1' ELSE 'sink_table2' END AS sink,
       msg_partition, msg_offset, substring(json_extract_string(value, '$.data'), 1, 6) AS data,
       json_extract_string(value, '$.client') AS client
FROM app_messages WHERE {_VALID_SQL} AND json_extract_string(value, '$.client') IN ('android', 'ios')
"""
