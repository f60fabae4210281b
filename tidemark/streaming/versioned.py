"""Result tables maintained by micro-batches and versioned by batch id.

Each micro-batch writes its rows under ``batch_id=<id>``, overwriting only
that partition, so a micro-batch replayed after a failure replaces its own
earlier output instead of adding to it.  Output tables keep every batch;
state tables (:class:`VersionedTable`) hold one full snapshot per batch,
keep only the newest few, and are read one version at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``, replacing an earlier write of it.

    The partition exists afterwards even when ``df`` has no rows.
    """
    df.drop("batch_id").write.mode("overwrite").format(fmt).save(f"{path}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """All rows of a versioned table with their ``batch_id``; empty when nothing was written yet."""
    full = StructType([f for f in schema.fields if f.name != "batch_id"] + [StructField("batch_id", LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).format(fmt).load(path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key (NULL keys as a group), the values of the row with the largest ``batch_id``."""
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return df.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the committed batches under ``path``, from its partition folder names.

    Only the folder listing is read, one entry per batch, never the rows.
    A partition folder appears when its write commits, so a batch that
    failed half-way is not listed.
    """
    if not exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batch(spark: SparkSession, path: str, schema: StructType, batch_id: int, fmt: str = "parquet") -> DataFrame:
    """Rows of one batch with their ``batch_id``, reading only that batch's folder."""
    data = StructType([f for f in schema.fields if f.name != "batch_id"])
    rows = spark.read.schema(data).format(fmt).load(f"{path}/batch_id={int(batch_id)}")
    return rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))


def newest(spark: SparkSession, path: str, schema: StructType, before: int | None = None,
           fmt: str = "parquet") -> DataFrame:
    """Rows of the newest committed batch (older than ``before`` when given); empty when there is none.

    A micro-batch reads the state it starts from with ``before=batch_id``,
    so a replayed batch starts from the same state as its first attempt.
    The previous batch's version is looked up directly; the folder listing
    is needed only when it is missing.  The cost is one batch's rows,
    however many batches came before.
    """
    if before is not None and before > 0 and exists(spark, f"{path}/batch_id={int(before) - 1}"):
        return read_batch(spark, path, schema, int(before) - 1, fmt)
    ids = [i for i in batch_ids(spark, path) if before is None or i < before]
    if not ids:
        return read_batches(spark, f"{path}/_none", schema, fmt)
    return read_batch(spark, path, schema, ids[-1], fmt)


class VersionedTable:
    """A state table with one version per micro-batch, of which only the newest few are kept.

    After writing version ``b`` it removes the versions older than
    ``b - keep + 1`` that this object itself wrote, so a long-running stream
    holds ``keep`` versions rather than one per batch.  A replayed batch
    still finds the version it starts from, since ``keep`` covers the
    versions a batch reads, with one more for readers of the result that
    started a batch earlier.  Versions written by an earlier process are
    left in place.
    """

    def __init__(self, path: str, schema: StructType, keep: int = 3, fmt: str = "parquet"):
        self.path, self.schema, self.keep, self.fmt = path, schema, keep, fmt
        self._written: set[int] = set()

    def newest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return newest(spark, self.path, self.schema, before, self.fmt)

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return read_batch(spark, self.path, self.schema, batch_id, self.fmt)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id, self.fmt)
        self._written.add(int(batch_id))
        stale = sorted(b for b in self._written if b <= int(batch_id) - self.keep)
        if stale:
            jvm = df.sparkSession.sparkContext._jvm
            root = jvm.org.apache.hadoop.fs.Path(self.path)
            fs = root.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
            for b in stale:
                fs.delete(jvm.org.apache.hadoop.fs.Path(root, f"batch_id={b}"), True)
                self._written.discard(b)
