"""Reading corpus tables and writing intermediate ones to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.workspace import fresh_dir


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs only its running tasks.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
