"""Relational-store sources: a bounded JDBC scan and its replay as an event-time stream.

The scan reads only the declared columns, with the declared types, and can
split the read into parallel range queries on a numeric column.  Spark has
no streaming JDBC source, so a replay lands the scan slice by slice in event-time
order and streams what has landed (a snapshot of the store, not change capture).  Connection settings always come from the caller.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import replay


def quote_identifier(url: str, name: str) -> str:
    """Quote a table name for the store behind ``url`` (``order`` is a reserved word)."""
    if url.startswith("jdbc:mysql") or url.startswith("jdbc:mariadb"):
        return f"`{name}`"
    return f'"{name.upper()}"' if url.startswith("jdbc:derby") else f'"{name}"'


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Bounded scan of ``schema``'s columns of ``table``, cast to the declared types.

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    Times arrive zoneless.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", quote_identifier(url, table))
    reader = reader.option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.load()
    by_upper = {c.upper(): c for c in df.columns}
    return df.select(
        *[F.col(by_upper.get(f.name.upper(), f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def jdbc_replay(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    time_col: str,
    folder: str,
    slices: int = 1,
    properties: dict[str, str] | None = None,
    end_marker: bool = True,
    **partitioning,
) -> Iterator[DataFrame]:
    """The table consumed as a finite event-time stream, slice after slice of ``time_col``.

    Yields the stream after each slice has landed in ``folder``; run the query
    each time until its input is drained (see :func:`replay.replay_slices`).  The
    store answers one range query per slice, over several connections with
    ``partitioning`` (:func:`jdbc_scan`'s ``partition_column``, bounds and
    ``num_partitions``).  An end marker lets the last windows close.
    """
    scan = jdbc_scan(spark, url, table, schema, properties, **partitioning)
    return replay.replay_slices(scan, folder, time_col, slices, time_col if end_marker else None)


def write_table(df: DataFrame, url: str, table: str, column_types: str | None = None,
                properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Insert ``df`` into a JDBC table, creating it with ``column_types`` when it does not exist."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", quote_identifier(url, table)).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
