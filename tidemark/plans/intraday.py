"""Jobs within the trading day, over the tick and snapshot tables, each with its reference SQL (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import intraday
from tidemark.sources import schemas, tables


def minute_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute open, high, low and close per stock, with the previous bar's close of the day for returns."""
    return intraday.price_bars(tables.snapshots(spark, tables_dir, schemas.SNAPSHOTS_EXACT))


MINUTE_PRICE_BARS_SQL = """
WITH bars AS (
  SELECT stock_code, date_trunc('minute', trade_time) AS window_start,
         FIRST(current_price ORDER BY trade_time, current_price) AS open_price, MAX(current_price) AS high_price,
         MIN(current_price) AS low_price, LAST(current_price ORDER BY trade_time, current_price) AS close_price
  FROM market_snapshots
  WHERE stock_code IS NOT NULL AND trade_time IS NOT NULL AND current_price IS NOT NULL GROUP BY 1, 2)
SELECT *, LAG(close_price) OVER (PARTITION BY stock_code, CAST(window_start AS DATE) ORDER BY window_start) AS previous_close
FROM bars
"""


def tick_prevailing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick beside the price its stock had at that moment, so that turnover can be read against price."""
    return intraday.prevailing_prices(
        tables.ticks(spark, tables_dir), tables.snapshots(spark, tables_dir, schemas.SNAPSHOTS_EXACT),
        ("tick_id", "stock_code", "turnover", "trade_time"))


TICK_PREVAILING_PRICES_SQL = """
WITH prices AS (
  SELECT stock_code, trade_time AS price_time, MAX(current_price) AS current_price FROM market_snapshots
  WHERE stock_code IS NOT NULL AND trade_time IS NOT NULL AND current_price IS NOT NULL GROUP BY 1, 2)
SELECT t.tick_id, t.stock_code, t.turnover, t.trade_time, p.price_time, p.current_price
FROM company_ticks t ASOF LEFT JOIN prices p ON t.stock_code = p.stock_code AND t.trade_time >= p.price_time
"""


def intraday_volume_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's average turnover per minute so far today over that of the previous five trading days."""
    return intraday.running_volume_ratio(tables.ticks(spark, tables_dir))


INTRADAY_VOLUME_RATIO_SQL = """
WITH ticks AS (
  SELECT DISTINCT ON (tick_id) tick_id, stock_code, COALESCE(turnover, 0) AS turnover, trade_time FROM company_ticks
  WHERE stock_code IS NOT NULL AND trade_time IS NOT NULL
    AND (hour(trade_time) * 60 + minute(trade_time) BETWEEN 570 AND 689
         OR hour(trade_time) * 60 + minute(trade_time) BETWEEN 780 AND 899)),
minutes AS (
  SELECT stock_code, date_trunc('minute', trade_time) AS minute_start, CAST(trade_time AS DATE) AS trade_day,
         SUM(turnover) AS turnover
  FROM ticks GROUP BY 1, 2, 3),
days AS (SELECT trade_day, ROW_NUMBER() OVER (ORDER BY trade_day) AS n FROM (SELECT DISTINCT trade_day FROM minutes)),
totals AS (SELECT stock_code, trade_day, n, SUM(turnover) AS turnover FROM minutes JOIN days USING (trade_day) GROUP BY 1, 2, 3),
baselines AS (
  SELECT d.stock_code, d.trade_day, CASE WHEN d.n > 5 THEN COALESCE(SUM(e.turnover), 0) / 1200 END AS baseline
  FROM totals d LEFT JOIN totals e ON e.stock_code = d.stock_code AND e.n BETWEEN d.n - 5 AND d.n - 1
  GROUP BY d.stock_code, d.trade_day, d.n),
running AS (
  SELECT stock_code, trade_day, minute_start,
         CAST(hour(minute_start) * 60 + minute(minute_start) - CASE WHEN hour(minute_start) < 12 THEN 569 ELSE 659 END AS INTEGER)
           AS minutes_elapsed,
         SUM(turnover) OVER (PARTITION BY stock_code, trade_day ORDER BY minute_start) AS day_turnover
  FROM minutes)
SELECT stock_code, minute_start, minutes_elapsed, day_turnover, baseline,
       day_turnover / minutes_elapsed / NULLIF(baseline, 0) AS volume_ratio
FROM running JOIN baselines USING (stock_code, trade_day)
"""
