"""Batch readers for the warehouse tables.

A reader takes the folder that holds the tables and reads one table with
its declared schema.  Only the declared columns reach the Parquet scan, so
a three-column declaration over a 36-column store reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(
    spark: SparkSession,
    path: str,
    declared: StructType,
    stored: StructType | None = None,
) -> DataFrame:
    """Read ``declared`` columns of a Parquet table and cast them to the declared types.

    ``stored`` gives the physical types when they differ from the declaration
    (a DECIMAL(10,4) price declared as a bare DECIMAL); the cast rounds half
    away from zero, as a decimal narrowing does.
    """
    stored = stored or declared
    by_name = {f.name: f for f in stored.fields}
    physical = StructType([by_name[f.name] for f in declared.fields])
    df = spark.read.schema(physical).parquet(path)
    return df.select(
        *[
            F.col(f.name).cast(f.dataType).alias(f.name)
            if by_name[f.name].dataType != f.dataType
            else F.col(f.name)
            for f in declared.fields
        ]
    )


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "company_ticks"), schemas.TICKS)


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "price_quotes"), schemas.QUOTES)


def assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "stock_assets"), schemas.ASSETS)


def snapshots(spark: SparkSession, tables_dir: str, declared: StructType = schemas.SNAPSHOTS_STORED) -> DataFrame:
    return read_declared(
        spark, table_path(tables_dir, "market_snapshots"), declared, schemas.SNAPSHOTS_STORED
    )


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "app_messages"), schemas.MESSAGES)


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "trade_orders"), schemas.ORDERS)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "report_requests"), schemas.REQUESTS)
