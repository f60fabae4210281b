"""Feed-quality jobs: redelivered ticks, re-scraped snapshots and quote stamp delays.

The feeds redeliver ticks as exact copies, re-scrape snapshots as new rows
and stamp quotes some seconds after the event; these jobs measure each, so
that a data team can watch the dirt the market jobs are built to tolerate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import calendar as jobs
from tidemark.sources import tables


def tick_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock: distinct ticks, delivered rows and redelivered copies (rows beyond the first per tick_id).

    Rows are first reduced to one row per (tick_id, stock_code) with its copy
    count (a shuffle on the evenly spread tick id), then summed per stock
    with a partial aggregate, so the hot stock stays balanced.
    """
    per_tick = tables.ticks(spark, tables_dir).groupBy("tick_id", "stock_code").agg(F.count(F.lit(1)).alias("_rows"))
    return per_tick.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum(F.col("_rows") - 1).cast("bigint").alias("redelivered"),
    )


TICK_REDELIVERIES_SQL = """
WITH t AS (SELECT tick_id, stock_code, COUNT(*) AS n FROM company_ticks GROUP BY tick_id, stock_code)
SELECT stock_code, COUNT(*)::BIGINT AS ticks, SUM(n)::BIGINT AS rows, SUM(n - 1)::BIGINT AS redelivered
FROM t GROUP BY stock_code
"""

# Columns that make two snapshot rows the same observation when only the
# row id and insert times differ.
SNAPSHOT_OBSERVATION = ["stock_code", "trade_time", "topen", "yclose", "current_price", "day_high_price",
                        "day_lowest_price", "bid_price", "bidding_price"]


def snapshot_rescrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock: snapshot rows, distinct observations and re-scraped copies (rows beyond the first)."""
    snaps = tables.snapshots(spark, tables_dir)
    per_obs = snaps.groupBy(*SNAPSHOT_OBSERVATION).agg(F.count(F.lit(1)).alias("_rows"))
    return per_obs.groupBy("stock_code").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("observations"),
        F.sum(F.col("_rows") - 1).cast("bigint").alias("rescraped"),
    )


SNAPSHOT_RESCRAPES_SQL = f"""
WITH o AS (SELECT {", ".join(SNAPSHOT_OBSERVATION)}, COUNT(*) AS n FROM market_snapshots
           GROUP BY {", ".join(SNAPSHOT_OBSERVATION)})
SELECT stock_code, SUM(n)::BIGINT AS rows, COUNT(*)::BIGINT AS observations, SUM(n - 1)::BIGINT AS rescraped
FROM o GROUP BY stock_code
"""


def quote_stamp_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed delay from each quote's event time to its feed stamp, split into parts."""
    q = tables.quotes(spark, tables_dir).select("stock_code", "exchange", "trade_time", "trade_date")
    return jobs.elapsed_parts(q, "trade_time", "trade_date").select(
        "stock_code", "exchange", "trade_time", "total_seconds", "days", "hours", "minutes", "seconds"
    )


QUOTE_STAMP_DELAYS_SQL = """
WITH s AS (SELECT stock_code, exchange, trade_time,
                  CAST(trunc(epoch_us(trade_date - trade_time) / 1000000.0) AS BIGINT) AS total_seconds
           FROM price_quotes)
SELECT stock_code, exchange, trade_time, total_seconds,
  CAST(trunc(total_seconds / 86400.0) AS BIGINT) AS days,
  CAST(trunc((total_seconds % 86400) / 3600.0) AS BIGINT) AS hours,
  CAST(trunc((total_seconds % 3600) / 60.0) AS BIGINT) AS minutes,
  total_seconds % 60 AS seconds
FROM s
"""
