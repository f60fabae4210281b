"""Stored tables consumed as finite streams.

A job whose result does not depend on the order of rows streams the table's own
files; nothing is copied (:func:`stream_files`).  A job with a watermark needs its rows in
event-time order: :func:`replay_slices` lands the table slice after slice in a
folder, and the job runs its query from the same checkpoint after each.  A
slice is one micro-batch, however many files it has, so no row can be late and
windows close while the replay goes on.

The last slice may be followed by an end marker, a row whose event time lies far in the
future: it moves the watermark past every real window, so that the last ones
are emitted too.  The marker's own window never closes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.streaming.versioned import exists

# Event time of the end marker: later than any real event.
END_MARKER_TIME = "9000-01-01 00:00:00"


def stream_files(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a stored table, or those landing in a folder, oldest first.

    A micro-batch takes all files present, or ``files_per_batch`` of them.  ``path``
    may be one file or a folder.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source wants a folder or a pattern; the pattern also matches a table that is one file.
    return reader.parquet(path.rstrip("/") + "*")


def _bounds(df: DataFrame, folder: str, order_col: str, slices: int) -> list:
    """Upper bounds of all slices but the last, found once and kept beside them."""
    if slices <= 1:
        return []
    spark, path = df.sparkSession, f"{folder}/bounds"
    if not exists(spark, f"{path}/_SUCCESS"):
        cut = F.percentile_approx(order_col, [n / slices for n in range(1, slices)], 10_000)
        df.agg(cut.alias("bounds")).write.mode("overwrite").parquet(path)
    return sorted(set(spark.read.parquet(path).first()["bounds"] or []))


def replay_slices(df: DataFrame, folder: str, order_col: str, slices: int = 1,
                  end_marker: str | None = None) -> Iterator[DataFrame]:
    """Land ``df`` in ``folder`` in about ``slices`` equal slices by ``order_col``, yielding the stream to run after each.

    Run the query until its input is drained, with one checkpoint for all slices.
    A replay that stopped goes on with the same folder and checkpoint: slices that
    have landed are not written again.  Rows without ``order_col`` come first.
    ``end_marker`` names the event-time column, if an end marker is wanted.
    Each slice is read from ``df`` by a range filter, which reaches a Parquet
    scan or a relational store.
    """
    spark, col = df.sparkSession, F.col(order_col)
    bounds = _bounds(df, folder, order_col, slices)
    parts = []
    for low, high in zip([None, *bounds], [*bounds, None]):
        above = col.isNull() | F.lit(True) if low is None else col > F.lit(low)
        parts.append(df.where(above if high is None else above & (col.isNull() | (col <= F.lit(high)))))
    if end_marker:
        parts.append(spark.range(1).select(*[
            F.lit(END_MARKER_TIME if f.name == end_marker else None).cast(f.dataType).alias(f.name) for f in df.schema.fields]))
    for number, part in enumerate(parts):
        landed = f"{folder}/slice-{number:06d}"
        if not exists(spark, f"{landed}/_SUCCESS"):
            part.write.mode("overwrite").parquet(landed)
        yield stream_files(spark, f"{folder}/slice-", df.schema)
