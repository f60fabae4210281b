"""Prices and turnover within the trading day: minute bars, prevailing prices and the running volume ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.market import BASELINE_MINUTES

# Trading minutes of a day as minutes after midnight, end exclusive: 09:30 to 11:30 and 13:00 to 15:00.
SESSIONS = ((570, 690), (780, 900))
# Trading days before the current one that make its baseline.
BASELINE_DAYS = 5


def _minute_of_day(time: str) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def price_bars(snapshots: DataFrame, key: str = "stock_code", time: str = "trade_time", price: str = "current_price") -> DataFrame:
    """(key, window_start, open, high, low, close, previous_close) per key and minute with a priced snapshot.

    Rows of one time are ordered by price, so repeated snapshots change
    nothing.  ``previous_close`` is the close of the key's bar before it on
    the same date.
    """
    priced = snapshots.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(price).isNotNull())
    moment = F.struct(time, price)
    bars = priced.groupBy(key, F.window(time, "1 minute").alias("_minute")).agg(
        F.min(moment)[price].alias("open_price"), F.max(price).alias("high_price"), F.min(price).alias("low_price"),
        F.max(moment)[price].alias("close_price"))
    bars = bars.select(key, F.col("_minute.start").alias("window_start"), "open_price", "high_price", "low_price", "close_price")
    day = Window.partitionBy(key, F.to_date("window_start")).orderBy("window_start")
    return bars.withColumn("previous_close", F.lag("close_price").over(day))


def prevailing_prices(ticks: DataFrame, snapshots: DataFrame, keep: tuple[str, ...], key: str = "stock_code",
                      time: str = "trade_time", price: str = "current_price") -> DataFrame:
    """``keep`` of every tick with ``price_time`` and ``price`` of its key's latest priced snapshot up to its time.

    Ticks and snapshots meet in groups of one key and minute, so a key with
    a third of all rows is spread over its minutes.  The last price of every minute is
    carried into the key's later ones first, over one row per minute.  Ticks
    without a key or time have no price and never shuffle.
    """
    minute = F.struct(F.to_date(time).alias("day"), _minute_of_day(time).alias("minute"))
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    place = [F.col(key).alias("_key"), minute.alias("_minute")]
    prices = snapshots.where(known & F.col(price).isNotNull()).groupBy(key, time).agg(F.max(price).alias(price)).select(
        *place, F.col(time).alias("_at"), F.struct(F.col(time).alias("price_time"), F.col(price).alias(price)).alias("_seen"))
    timed = ticks.where(known).select(*place, F.col(time).alias("_at"), F.struct(*keep).alias("_tick"))

    minutes = prices.select("_key", "_minute", "_seen").unionByName(timed.select("_key", "_minute"), allowMissingColumns=True)
    earlier = Window.partitionBy("_key").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.groupBy("_key", "_minute").agg(F.max("_seen").alias("_seen")).withColumn("_seen", F.max("_seen").over(earlier))

    # A carried price has no time of its own here and sorts first.
    events = prices.unionByName(carried.where(F.col("_seen").isNotNull()), allowMissingColumns=True).unionByName(
        timed, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_minute").orderBy(F.col("_at").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_seen", F.max("_seen").over(so_far)).where(F.col("_tick").isNotNull())
    return found.select("_tick.*", "_seen.price_time", f"_seen.{price}").unionByName(
        ticks.where(~known).select(*keep), allowMissingColumns=True)


def running_volume_ratio(ticks: DataFrame, key: str = "stock_code", time: str = "trade_time", value: str = "turnover",
                         row_id: str = "tick_id") -> DataFrame:
    """Average turnover per trading minute so far today over that of the five trading days before, per key and minute.

    Trading days are the dates with a tick of any key in a session.  Days on which a key
    has no tick add nothing to its baseline; without five earlier trading
    days there is no baseline, and without a baseline above or below 0 no ratio.
    """
    at = _minute_of_day(time)
    (morning, noon), (afternoon, close) = SESSIONS
    in_session = (at >= morning) & (at < noon) | (at >= afternoon) & (at < close)
    once = ticks.where(F.col(key).isNotNull() & F.col(time).isNotNull() & in_session).dropDuplicates([row_id])
    minutes = once.groupBy(key, F.window(time, "1 minute").alias("_minute")).agg(
        F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias("_turnover"))
    minutes = minutes.select(key, F.col("_minute.start").alias("minute_start"), F.to_date("_minute.start").alias("_day"), "_turnover")

    # One row per date.
    days = minutes.select("_day").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_day")))
    before = Window.partitionBy(key).orderBy("_number").rangeBetween(-BASELINE_DAYS, -1)
    earlier = F.coalesce(F.sum("_total").over(before), F.lit(0.0)) / F.lit(float(BASELINE_MINUTES))
    baselines = minutes.groupBy(key, "_day").agg(F.sum("_turnover").alias("_total")).join(days, "_day").select(
        key, "_day", F.when(F.col("_number") > BASELINE_DAYS, earlier).alias("baseline"))

    at = _minute_of_day("minute_start")
    elapsed = F.when(at < noon, at - morning + 1).otherwise(at - afternoon + noon - morning + 1).cast("int")
    so_far = F.sum("_turnover").over(Window.partitionBy(key, "_day").orderBy("minute_start"))
    running = minutes.withColumns({"minutes_elapsed": elapsed, "day_turnover": so_far}).join(baselines, [key, "_day"])
    ratio = F.try_divide(F.col("day_turnover") / F.col("minutes_elapsed"), F.col("baseline"))
    return running.select(key, "minute_start", "minutes_elapsed", "day_turnover", "baseline", ratio.alias("volume_ratio"))
