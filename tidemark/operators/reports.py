"""Daily reports that bring several feeds together: sectors, client attention, and price levels over spans of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType
from pyspark.sql.window import Window

from tidemark.operators.joins import checked_broadcast, keyed_join
from tidemark.operators.messages import decoded_messages

# A stock code in running text, with no ASCII letter or digit beside it.
NAMED_STOCK = r"(?<![A-Za-z0-9])(?:SZ|SH|BJ|HK)-[0-9]{6}(?![A-Za-z0-9])"
# Spans of the price-level report, in days.
SPANS = {"levels_1_day": 1, "levels_7_days": 7, "levels_30_days": 30}
# Log2 of a sketch's buckets: a standard error of about 1.6 %.
SKETCH_BITS = 12


def stock_day_turnover(ticks: DataFrame) -> DataFrame:
    """(stock_code, trade_day, turnover): each tick_id once, NULL turnover as 0."""
    known = ticks.where(F.col("stock_code").isNotNull() & F.col("trade_time").isNotNull())
    once = known.select("tick_id", "stock_code", F.to_date("trade_time").alias("trade_day"), "turnover").dropDuplicates(["tick_id"])
    return once.groupBy("stock_code", "trade_day").agg(F.sum(F.coalesce("turnover", F.lit(0.0))).alias("turnover"))


def closing_prices(snapshots: DataFrame) -> DataFrame:
    """(stock_code, trade_day, current_price, yclose) of each stock's latest priced snapshot of the day.

    Ties go to the higher price, then to the higher close of the day before.
    """
    priced = snapshots.dropna(subset=["stock_code", "trade_time", "current_price", "yclose"])
    last = F.max(F.struct("trade_time", "current_price", "yclose")).alias("last")
    return priced.groupBy("stock_code", F.to_date("trade_time").alias("trade_day")).agg(last).select(
        "stock_code", "trade_day", "last.current_price", "last.yclose")


def sector_daily_report(ticks: DataFrame, snapshots: DataFrame, assets: DataFrame) -> DataFrame:
    """(trade_day, asset, turnover, turnover_share, risers, fallers) per day and sector.

    A stock counts in every sector that lists it, once however often it is listed.
    The share is of the turnover of all stocks that day.  Both feeds are reduced
    to one row per stock and day before they meet.
    """
    traded, closed = stock_day_turnover(ticks).checkpoint(), closing_prices(snapshots)
    day_total = traded.groupBy(F.col("trade_day").alias("_day")).agg(F.sum("turnover").alias("_day_turnover"))
    stocks = traded.join(closed, ["stock_code", "trade_day"], "full")
    members = assets.where(F.col("asset").isNotNull()).select(F.col("stock_code").alias("_member"), "asset").distinct()
    move = F.col("current_price") - F.col("yclose")
    sectors = keyed_join(stocks, members, "stock_code", "_member", how="inner").groupBy("trade_day", "asset").agg(
        F.coalesce(F.sum("turnover"), F.lit(0.0)).alias("turnover"), F.count_if(move > 0).alias("risers"),
        F.count_if(move < 0).alias("fallers"))
    return sectors.join(F.broadcast(day_total), F.col("trade_day") == F.col("_day"), "left").select(
        "trade_day", "asset", "turnover", F.try_divide("turnover", "_day_turnover").alias("turnover_share"), "risers", "fallers")


def stock_mentions(messages: DataFrame) -> DataFrame:
    """(stock_code, day, msg_key) for every message and each stock that its text names, once per message."""
    typed = decoded_messages(messages, fields=StructType([StructField("data", VariantType())]))
    text = F.when(F.schema_of_variant("data") == "STRING", F.try_variant_get("data", "$", "string"))
    codes = F.array_distinct(F.regexp_extract_all(text, F.lit(NAMED_STOCK), F.lit(0)))
    return typed.select(F.explode(codes).alias("stock_code"), F.to_date("msg_time").alias("day"), "msg_key")


def stock_attention_report(messages: DataFrame, ticks: DataFrame) -> DataFrame:
    """(stock_code, day, messages, devices, turnover) for every stock that client messages name on a day.

    Only ticks of named stocks are deduplicated and summed.
    """
    named = stock_mentions(messages).groupBy("stock_code", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("msg_key").alias("devices")).checkpoint()
    codes = checked_broadcast(named.select(F.col("stock_code").alias("_named")).distinct(), materialize=False)
    turnover = stock_day_turnover(ticks.join(codes, F.col("stock_code") == F.col("_named"), "left_semi"))
    return named.join(turnover.withColumnRenamed("trade_day", "day"), ["stock_code", "day"], "left").select(
        "stock_code", "day", "messages", "devices", F.coalesce("turnover", F.lit(0.0)).alias("turnover"))


def store_price_levels(snapshots: DataFrame, path: str) -> None:
    """Store one sketch of the prices of each stock and day; days stored before that ``snapshots`` lacks stay as they are."""
    priced = snapshots.dropna(subset=["stock_code", "trade_time", "current_price"])
    level = F.col("current_price").cast("decimal(10,4)").cast("string")
    sketches = priced.groupBy("stock_code", F.to_date("trade_time").alias("trade_day")).agg(
        F.hll_sketch_agg(level, SKETCH_BITS).alias("levels"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_day").parquet(path)


def price_levels_by_span(spark: SparkSession, path: str) -> DataFrame:
    """Per stock and stored day, about how many prices it traded at over the last day, week and thirty days."""
    daily = spark.read.schema("stock_code string, levels binary, trade_day date").parquet(path)
    by_day = Window.partitionBy("stock_code").orderBy(F.unix_date("trade_day"))
    return daily.select("stock_code", "trade_day", *[
        F.hll_sketch_estimate(F.hll_union_agg("levels").over(by_day.rangeBetween(1 - days, 0))).alias(name)
        for name, days in SPANS.items()])
