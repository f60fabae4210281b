"""Tumbling-window price levels and their ordered top rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_window(df: DataFrame, time_col: str, size: str = "1 minute") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``time_col``.

    Windows are aligned to whole multiples of ``size`` since the epoch and
    are half-open, ``[start, end)``.  Rows with a NULL time are dropped.
    """
    w = F.window(F.col(time_col), size)
    return (
        df.where(F.col(time_col).isNotNull())
        .withColumn("_w", w)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def window_price_levels(df: DataFrame, time_col: str = "trade_time", key: str = "stock_code",
                        price: str = "current_price", size: str = "1 minute") -> DataFrame:
    """Distinct (key, price, window_start, window_end); NULL key or price is a value of its own."""
    return with_window(df, time_col, size).select(key, price, "window_start", "window_end").distinct()


def level_order(price: str = "current_price", key: str = "stock_code"):
    """Window start ascending, price descending with NULL last, key ascending with NULL first."""
    return [F.col("window_start").asc(), F.col(price).desc_nulls_last(), F.col(key).asc_nulls_first()]


def top_price_levels(levels: DataFrame, n: int = 1000, price: str = "current_price", key: str = "stock_code") -> DataFrame:
    """The first ``n`` levels overall in level order; the limit is global, not per window."""
    return levels.orderBy(*level_order(price, key)).limit(n)


def window_level_counts(df: DataFrame, time_col: str = "trade_time", key: str = "stock_code",
                        price: str = "current_price", size: str = "1 minute") -> DataFrame:
    """(window_start, key, levels): distinct non-NULL prices per key and window."""
    return (
        with_window(df, time_col, size)
        .groupBy("window_start", key)
        .agg(F.countDistinct(price).alias("levels"))
    )


def window_totals(df: DataFrame, time_col: str, key: str, value: str, size: str = "1 minute") -> DataFrame:
    """(window_start, window_end, key, turnover, ticks) per tumbling window and key."""
    return (
        with_window(df, time_col, size)
        .groupBy("window_start", "window_end", key)
        .agg(F.sum(value).alias("turnover"), F.count(F.lit(1)).alias("ticks"))
    )
