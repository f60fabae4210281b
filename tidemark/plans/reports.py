"""Daily report jobs over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import reports
from tidemark.sources import tables
from tidemark.workspace import fresh_dir


def sector_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector's turnover, its share of the market's, and how many of its stocks closed up or down, by day."""
    return reports.sector_daily_report(tables.ticks(spark, tables_dir), tables.snapshots(spark, tables_dir),
                                       tables.assets(spark, tables_dir))


SECTOR_DAILY_REPORT_SQL = """
WITH members AS (SELECT DISTINCT stock_code, asset FROM stock_assets WHERE asset IS NOT NULL),
once AS (SELECT DISTINCT tick_id, stock_code, CAST(trade_time AS DATE) AS trade_day, coalesce(turnover, 0) AS turnover
  FROM company_ticks WHERE stock_code IS NOT NULL AND trade_time IS NOT NULL),
traded AS (SELECT stock_code, trade_day, sum(turnover) AS turnover FROM once GROUP BY ALL),
total AS (SELECT trade_day, sum(turnover) AS turnover FROM once GROUP BY ALL),
closed AS (SELECT stock_code, CAST(trade_time AS DATE) AS trade_day, current_price, yclose FROM market_snapshots
  WHERE stock_code IS NOT NULL AND trade_time IS NOT NULL AND current_price IS NOT NULL AND yclose IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock_code, trade_day ORDER BY trade_time DESC, current_price DESC, yclose DESC) = 1),
stocks AS (SELECT stock_code, trade_day, turnover, current_price, yclose FROM traded FULL JOIN closed USING (stock_code, trade_day)),
sectors AS (SELECT trade_day, asset, coalesce(sum(turnover), 0) AS turnover, count_if(current_price > yclose) AS risers,
  count_if(current_price < yclose) AS fallers FROM stocks JOIN members USING (stock_code) GROUP BY ALL)
SELECT s.trade_day, asset, s.turnover, s.turnover / nullif(t.turnover, 0) AS turnover_share, risers, fallers
FROM sectors s LEFT JOIN total t USING (trade_day)
"""


def stock_attention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many client messages name a stock each day, from how many devices, beside the stock's turnover."""
    return reports.stock_attention_report(tables.messages(spark, tables_dir), tables.ticks(spark, tables_dir))


def price_levels_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many prices each stock traded at over the last day, week and thirty days, from stored daily summaries."""
    path = fresh_dir(spark, "price-levels")
    reports.store_price_levels(tables.snapshots(spark, tables_dir), path)
    return reports.price_levels_by_span(spark, path)
