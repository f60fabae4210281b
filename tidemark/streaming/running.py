"""Keyed running aggregates over streams, emitted as changed keys per micro-batch.

Spark keeps the per-key state in its state store and emits only the keys a
micro-batch changed (update mode); ``foreachBatch`` writes those rows as the
batch's changes and merges them into a snapshot of every key's current row,
so that readers read one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.sources.sinks import conform, insert_into
from tidemark.streaming import versioned
from tidemark.streaming.runner import run_available


def running_totals(stream: DataFrame, key: str, value: str, total: str = "total_turnover", rows: str = "ticks") -> DataFrame:
    """Per-key sum of ``value`` and row count over all history; no window, nothing dropped."""
    return stream.groupBy(key).agg(F.sum(value).alias(total), F.count(F.lit(1)).alias(rows))


def running_counts(stream: DataFrame, key: str, alias: str = "count", as_type: str = "bigint") -> DataFrame:
    return stream.groupBy(key).agg(F.count(F.lit(1)).cast(as_type).alias(alias))


def pair_sightings(stream: DataFrame, key: str, col: str) -> DataFrame:
    """Per (key, value) pair, the micro-batch time it was first and last seen.

    A keyed streaming aggregate, so each task pre-aggregates its rows before
    the shuffle and a hot pair sends one row per task.  The query clock is
    fixed per micro-batch (and kept on replay), so a pair is new in a batch
    exactly when its first and last sightings are equal.
    """
    seen = stream.select(key, col, F.current_timestamp().alias("_seen"))
    return seen.groupBy(key, col).agg(F.min("_seen").alias("first_seen"), F.max("_seen").alias("last_seen"))


class DistinctCountState:
    """Per-key distinct counts kept from pair sightings, one snapshot per micro-batch.

    Streams reject a distinct aggregate.  Each micro-batch adds its new
    (key, value) pairs to the previous snapshot of counts, so a value seen
    again, late or repeated, never counts twice; NULL values give their key
    a row with 0.
    """

    def __init__(self, work_dir: str, key: str, col: str, key_type, alias: str = "distinct"):
        self.path = f"{work_dir}/counts"
        self.key, self.col, self.alias = key, col, alias
        self.schema = StructType([StructField(key, key_type), StructField(alias, LongType())])
        self.table = versioned.VersionedTable(self.path, self.schema)

    def apply(self, sightings: DataFrame, batch_id: int) -> None:
        spark = sightings.sparkSession
        fresh = sightings.where(F.col("first_seen") == F.col("last_seen")).groupBy(self.key).agg(
            F.count(self.col).alias(self.alias)
        )
        prev = self.table.newest(spark, before=batch_id)
        snap = prev.drop("batch_id").unionByName(fresh).groupBy(self.key).agg(
            F.sum(self.alias).cast("bigint").alias(self.alias)
        )
        self.table.write(snap, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.newest(spark).drop("batch_id")


class KeyedState:
    """Current rows of an update-mode keyed aggregate, under ``work_dir``.

    Each micro-batch's changed keys (their full current values, as update
    mode emits them) are written as that batch's changes, the emitted
    output, and merged into a snapshot of all keys, replacing the keys they
    name.  Reading the current result reads one row per key, not the
    history of changes; the snapshot keeps its three newest versions.
    """

    def __init__(self, work_dir: str, schema: StructType, keys: list[str], sink_schema: StructType | None = None):
        self.keys = list(keys)
        self.schema = sink_schema or schema
        self.values = [f.name for f in self.schema.fields if f.name not in self.keys]
        self.sink_schema = sink_schema
        self.changes_path = f"{work_dir}/changes"
        self.table = versioned.VersionedTable(f"{work_dir}/current", self.schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = conform(batch, self.sink_schema) if self.sink_schema is not None else batch
        insert_into(changes, self.changes_path, batch_id=batch_id)
        changed = versioned.read_batch(spark, self.changes_path, self.schema, batch_id)
        prev = self.table.newest(spark, before=batch_id)
        self.table.write(versioned.latest_per_key(prev.unionByName(changed), self.keys, self.values), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.newest(spark).drop("batch_id")


def maintain_keyed(updates: DataFrame, state: KeyedState, checkpoint: str, trigger: str | None = None):
    """Run an update-mode keyed aggregate, keeping ``state`` current after every micro-batch."""
    writer = updates.writeStream.outputMode("update").foreachBatch(state.apply)
    return run_available(writer, checkpoint, trigger)
