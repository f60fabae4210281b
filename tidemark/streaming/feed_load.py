"""Loading the raw tick feed: every tick once, clean ones by trading day, unusable ones aside with the reason.

The feed redelivers ticks, sometimes much later.  The stream's state is an index of
all tick ids seen; it has no watermark, so however late a copy comes, it is
recognised.  Both tables take a micro-batch once, however often it is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidemark.sources import schemas
from tidemark.streaming.merged import MergedTable
from tidemark.streaming.runner import run_available

CLEAN_TICKS = StructType([*schemas.TICKS.fields, StructField("trade_day", DateType())])
UNUSABLE_TICKS = StructType([*schemas.TICKS.fields, StructField("reason", StringType())])


def clean_code(code: str = "stock_code") -> Column:
    return F.upper(F.trim(F.col(code)))


def unusable_reason() -> Column:
    """What keeps a tick out of the clean table, all reasons together; NULL for a usable one."""
    known = F.coalesce(clean_code().rlike(r"^(SZ|SH|BJ|HK)-[0-9]{6}\z"), F.lit(False))
    reasons = F.concat_ws(", ", F.when(~known, "no proper stock code"), F.when(F.col("turnover").isNull(), "no turnover"),
                          F.when(F.col("trade_time").isNull(), "no trade time"))
    return F.nullif(reasons, F.lit(""))


def first_deliveries(ticks: DataFrame, row_id: str = "tick_id") -> DataFrame:
    """The stream without rows whose id it has delivered before, however long ago."""
    return ticks.dropDuplicates([row_id])


class TickLoad:
    """The clean tick table and the quarantine, under ``work_dir``; further settings go to both tables."""

    def __init__(self, work_dir: str, **table_settings):
        self.clean = MergedTable(f"{work_dir}/clean", CLEAN_TICKS, "trade_day", "tick_id", **table_settings)
        self.unusable = MergedTable(f"{work_dir}/unusable", UNUSABLE_TICKS, None, "tick_id", **table_settings)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        judged = batch.withColumn("reason", unusable_reason()).persist()
        usable = judged.where("reason is null").withColumn("stock_code", clean_code()).withColumn("trade_day", F.to_date("trade_time"))
        self.clean.load(usable, batch_id)
        self.unusable.load(judged.where("reason is not null"), batch_id)
        judged.unpersist()
        self.clean.merge(spark)
        self.unusable.merge(spark)

    def run(self, ticks: DataFrame, checkpoint: str, trigger: str | None = None):
        return run_available(first_deliveries(ticks).writeStream.foreachBatch(self.apply), checkpoint, trigger)


class TickTable:
    """All ticks once, exactly as delivered, under ``work_dir``."""

    def __init__(self, work_dir: str, **table_settings):
        self.table = MergedTable(f"{work_dir}/ticks", schemas.TICKS, None, "tick_id", **table_settings)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        self.table.load(held, batch_id)
        held.unpersist()
        self.table.merge(batch.sparkSession)

    def run(self, ticks: DataFrame, checkpoint: str, trigger: str | None = None):
        return run_available(first_deliveries(ticks).writeStream.foreachBatch(self.apply), checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)
