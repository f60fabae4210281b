"""Statement-set routing: one read and one shared transform feeding several sinks.

Each micro-batch of the topic is read once, decoded once and kept in
memory while every route writes its rows; undecodable messages go to a
quarantine with their partition and offset.  Writes across sinks are not
atomic, but each is idempotent per batch id, so a replayed micro-batch
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import messages as msg
from tidemark.sources.sinks import json_topic_sink
from tidemark.streaming import versioned
from tidemark.streaming.runner import run_available

ROUTED_COLUMNS = ["sink", "msg_partition", "msg_offset", "data", "client"]
ROUTED = "sink string, msg_partition int, msg_offset long, data string, client string"
QUARANTINED = "msg_partition int, msg_offset long, value string"


class ClientRouter:
    """Decode, trim and route client messages to one JSON sink per route, under ``work_dir``."""

    def __init__(self, work_dir: str, routes: dict[str, str] = msg.CLIENT_ROUTES, trim: int = 6,
                 kafka_options: dict[str, dict] | None = None):
        self.work_dir, self.routes, self.trim = work_dir, routes, trim
        self.kafka_options = kafka_options or {}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode(batch).persist()
        quarantine = decoded.where(~F.col("_valid")).select("msg_partition", "msg_offset", "value")
        versioned.write_batch(quarantine, f"{self.work_dir}/quarantine", batch_id)
        shaped = msg.trim_payload(decoded.where(F.col("_valid")), "data", self.trim)
        routed = shaped.withColumn("sink", msg.route_name("client", self.routes)).where(F.col("sink").isNotNull())
        routed = routed.select(*ROUTED_COLUMNS).persist()
        for sink in self.routes.values():
            rows = routed.where(F.col("sink") == F.lit(sink))
            json_topic_sink(rows, f"{self.work_dir}/sinks/{sink}", batch_id,
                            self.kafka_options.get(sink), cols=("data", "client"))
        versioned.write_batch(routed, f"{self.work_dir}/routed", batch_id)
        routed.unpersist()
        decoded.unpersist()

    def run(self, stream: DataFrame, checkpoint: str, trigger: str | None = None):
        return run_available(stream.writeStream.foreachBatch(self.apply), checkpoint, trigger)

    def routed(self, spark: SparkSession) -> DataFrame:
        return versioned.read_batches(spark, f"{self.work_dir}/routed", StructType.fromDDL(ROUTED)).select(*ROUTED_COLUMNS)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return versioned.read_batches(spark, f"{self.work_dir}/quarantine", StructType.fromDDL(QUARANTINED)).drop("batch_id")

    def sink_values(self, spark: SparkSession, sink: str) -> DataFrame:
        return spark.read.text(f"{self.work_dir}/sinks/{sink}")
