"""Batch market jobs over the tick, quote, sector and snapshot tables.

Each job takes the folder that holds the tables and returns a DataFrame.
Reference SQL (DuckDB dialect, over views named like the tables) sits
beside a job wherever SQL can state its result; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates, levels, market
from tidemark.operators.relational import lookback_filter, project, sort_rows
from tidemark.sources import schemas, tables
from tidemark.sources.sinks import insert_into
from tidemark.workspace import fresh_dir

# Report clock for the look-backs: the close of the last trading session
# the market tables cover.
REPORT_CLOCK = "2024-03-29 15:00:00"

TICK_COLUMNS = ("tick_id", "stock_code", "trade_time")


def volume_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick's turnover over its stock's per-minute baseline, look-back as written."""
    return market.volume_ratio(tables.ticks(spark, tables_dir), keep=TICK_COLUMNS)


VOLUME_RATIO_SQL = """
WITH b AS (
  SELECT stock_code, SUM(turnover) / 1200.0 AS avg_cnt
  FROM company_ticks WHERE trade_date IS NOT NULL GROUP BY stock_code)
SELECT t.tick_id, t.stock_code, t.trade_time,
       t.turnover / NULLIF(b.avg_cnt, 0) AS volume_ratio
FROM company_ticks t LEFT JOIN b ON t.stock_code = b.stock_code
"""


def volume_ratio_elapsed(spark: SparkSession, tables_dir: str, as_of: str = REPORT_CLOCK) -> DataFrame:
    """Volume ratio whose baseline sums turnover stamped in the five days before ``as_of``."""
    return market.volume_ratio(tables.ticks(spark, tables_dir), keep=TICK_COLUMNS, mode="elapsed", as_of=as_of)


VOLUME_RATIO_ELAPSED_SQL = """
WITH b AS (
  SELECT stock_code, SUM(turnover) / 1200.0 AS avg_cnt FROM company_ticks
  WHERE trade_date BETWEEN TIMESTAMP '2024-03-29 15:00:00' - INTERVAL 5 DAY AND TIMESTAMP '2024-03-29 15:00:00'
  GROUP BY stock_code)
SELECT t.tick_id, t.stock_code, t.trade_time, t.turnover / NULLIF(b.avg_cnt, 0) AS volume_ratio
FROM company_ticks t LEFT JOIN b ON t.stock_code = b.stock_code
"""


def volume_ratio_recent(spark: SparkSession, tables_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Volume ratio given only to ticks passing the recency test inside the join.

    The ratios are written once under a fresh folder of the shared work
    area, and their ``volume_ratio`` column is inserted by position into the
    declared one-column DOUBLE sink at ``sink_dir`` (beside them when not
    given).  The returned rows are the ones written.
    """
    ratios = market.volume_ratio(
        tables.ticks(spark, tables_dir), keep=TICK_COLUMNS, recent_seconds=market.RECENT_LOOKBACK_SECONDS
    )
    work = fresh_dir(spark, "volume_ratio_recent")
    ratios.write.parquet(f"{work}/ratios")
    written = spark.read.schema(ratios.schema).parquet(f"{work}/ratios")
    insert_into(written.select("volume_ratio"), sink_dir or f"{work}/sink", schemas.VOLUME_RATIO_SINK)
    return written


VOLUME_RATIO_RECENT_SQL = """
WITH b AS (
  SELECT stock_code, SUM(turnover) / 1200.0 AS avg_cnt
  FROM company_ticks WHERE trade_date IS NOT NULL GROUP BY stock_code)
SELECT t.tick_id, t.stock_code, t.trade_time, t.turnover / NULLIF(b.avg_cnt, 0) AS volume_ratio
FROM company_ticks t LEFT JOIN b ON t.stock_code = b.stock_code AND t.trade_date IS NOT NULL
"""


def volume_ratio_recent_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent volume ratio divided by five times the baseline."""
    return market.volume_ratio(
        tables.ticks(spark, tables_dir), keep=TICK_COLUMNS, recent_seconds=market.RECENT_LOOKBACK_SECONDS, scale=5.0
    )


VOLUME_RATIO_RECENT_SCALED_SQL = """
WITH b AS (
  SELECT stock_code, SUM(turnover) / 1200.0 AS avg_cnt
  FROM company_ticks WHERE trade_date IS NOT NULL GROUP BY stock_code)
SELECT t.tick_id, t.stock_code, t.trade_time, t.turnover / NULLIF(5 * b.avg_cnt, 0) AS volume_ratio
FROM company_ticks t LEFT JOIN b ON t.stock_code = b.stock_code AND t.trade_date IS NOT NULL
"""


def volume_ratio_recent_elapsed(spark: SparkSession, tables_dir: str, as_of: str = REPORT_CLOCK) -> DataFrame:
    """Recent volume ratio with a five-day baseline and a five-minute recency span."""
    return market.volume_ratio(
        tables.ticks(spark, tables_dir),
        keep=TICK_COLUMNS,
        mode="elapsed",
        as_of=as_of,
        recent_seconds=market.RECENT_LOOKBACK_SECONDS,
    )


VOLUME_RATIO_RECENT_ELAPSED_SQL = """
WITH b AS (
  SELECT stock_code, SUM(turnover) / 1200.0 AS avg_cnt FROM company_ticks
  WHERE trade_date BETWEEN TIMESTAMP '2024-03-29 15:00:00' - INTERVAL 5 DAY AND TIMESTAMP '2024-03-29 15:00:00'
  GROUP BY stock_code)
SELECT t.tick_id, t.stock_code, t.trade_time, t.turnover / NULLIF(b.avg_cnt, 0) AS volume_ratio
FROM company_ticks t LEFT JOIN b ON t.stock_code = b.stock_code
 AND t.trade_date BETWEEN TIMESTAMP '2024-03-29 15:00:00' - INTERVAL 5 MINUTE AND TIMESTAMP '2024-03-29 15:00:00'
"""


def stock_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stock per-minute baseline: summed turnover of stamped ticks over 1200."""
    return market.per_minute_baseline(tables.ticks(spark, tables_dir))


STOCK_BASELINES_SQL = """
SELECT stock_code, SUM(turnover) / 1200.0 AS avg_cnt
FROM company_ticks WHERE trade_date IS NOT NULL GROUP BY stock_code
"""


def recent_ticks(spark: SparkSession, tables_dir: str, as_of: str = REPORT_CLOCK,
                 seconds: int = market.BASELINE_ELAPSED_SECONDS) -> DataFrame:
    """Ticks stamped within ``seconds`` before ``as_of``, all columns unchanged."""
    return lookback_filter(tables.ticks(spark, tables_dir), "trade_date", seconds, as_of, mode="elapsed")


RECENT_TICKS_SQL = """
SELECT * FROM company_ticks
WHERE trade_date BETWEEN TIMESTAMP '2024-03-29 15:00:00' - INTERVAL 5 DAY AND TIMESTAMP '2024-03-29 15:00:00'
"""


def sector_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of high minus open over quotes of medical stocks, look-back as written."""
    return market.sector_spread(tables.quotes(spark, tables_dir), tables.assets(spark, tables_dir))


SECTOR_SPREAD_SQL = """
SELECT SUM(q.tmax - q.topen) AS total
FROM price_quotes q JOIN stock_assets a ON q.stock_code = a.stock_code
WHERE a.asset = 'medical' AND q.trade_date IS NOT NULL
"""


def sector_spread_elapsed(spark: SparkSession, tables_dir: str, as_of: str = REPORT_CLOCK) -> DataFrame:
    """Sector spread over quotes stamped within the 26 days before ``as_of``."""
    return market.sector_spread(
        tables.quotes(spark, tables_dir), tables.assets(spark, tables_dir), mode="elapsed", as_of=as_of
    )


SECTOR_SPREAD_ELAPSED_SQL = """
SELECT SUM(q.tmax - q.topen) AS total
FROM price_quotes q JOIN stock_assets a ON q.stock_code = a.stock_code
WHERE a.asset = 'medical'
  AND q.trade_date BETWEEN TIMESTAMP '2024-03-29 15:00:00' - INTERVAL 26 DAY AND TIMESTAMP '2024-03-29 15:00:00'
"""


def sector_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes paired with their stock's sector rows (inner equi-join)."""
    return market.sector_pairs(tables.quotes(spark, tables_dir), tables.assets(spark, tables_dir))


SECTOR_QUOTES_SQL = """
SELECT a.stock_code, a.asset, q.topen, q.tmax, q.trade_time, q.trade_date
FROM price_quotes q JOIN stock_assets a ON q.stock_code = a.stock_code
"""


def quote_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote with spread = high - open."""
    q = tables.quotes(spark, tables_dir)
    return project(q, "stock_code", "exchange", "topen", "tmax", "trade_time", spread=F.col("tmax") - F.col("topen"))


QUOTE_SPREADS_SQL = """
SELECT stock_code, exchange, topen, tmax, trade_time, tmax - topen AS spread FROM price_quotes
"""


def sector_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total tick turnover and pair count per sector."""
    return market.sector_turnover(tables.ticks(spark, tables_dir), tables.assets(spark, tables_dir))


SECTOR_TURNOVER_SQL = """
SELECT a.asset, SUM(t.turnover) AS total_turnover, COUNT(*)::BIGINT AS pairs
FROM company_ticks t JOIN stock_assets a ON t.stock_code = a.stock_code
GROUP BY a.asset
"""


def daily_turnover_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover and tick count per stock per calendar day of the event time."""
    t = tables.ticks(spark, tables_dir).where(F.col("trade_time").isNotNull())
    return t.groupBy("stock_code", F.to_date("trade_time").alias("trade_day")).agg(
        F.sum("turnover").alias("total_turnover"), F.count(F.lit(1)).alias("ticks")
    )


DAILY_TURNOVER_PER_STOCK_SQL = """
SELECT stock_code, CAST(trade_time AS DATE) AS trade_day, SUM(turnover) AS total_turnover, COUNT(*)::BIGINT AS ticks
FROM company_ticks WHERE trade_time IS NOT NULL GROUP BY 1, 2
"""


def minute_turnover_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stock turnover in one-minute event-time windows."""
    return levels.window_totals(tables.ticks(spark, tables_dir), "trade_time", "stock_code", "turnover")


MINUTE_TURNOVER_PER_STOCK_SQL = """
SELECT date_trunc('minute', trade_time) AS window_start,
       date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end,
       stock_code, SUM(turnover) AS turnover, COUNT(*)::BIGINT AS ticks
FROM company_ticks WHERE trade_time IS NOT NULL GROUP BY 1, 2, 3
"""


def tick_counts_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks per stock, widened to DOUBLE as the count sink declares."""
    return aggregates.keyed_count(tables.ticks(spark, tables_dir), "stock_code", "tick_count", "double")


TICK_COUNTS_PER_STOCK_SQL = """
SELECT stock_code, CAST(COUNT(*) AS DOUBLE) AS tick_count FROM company_ticks GROUP BY stock_code
"""


def turnover_totals_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed turnover totals and tick counts, balanced under the hot stock."""
    return aggregates.skew_safe_sum(
        tables.ticks(spark, tables_dir), "stock_code", "turnover", total="total_turnover", rows="ticks"
    )


TURNOVER_TOTALS_PER_STOCK_SQL = """
SELECT stock_code, SUM(turnover) AS total_turnover, COUNT(*)::BIGINT AS ticks FROM company_ticks GROUP BY stock_code
"""


def distinct_prices_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct snapshot prices per stock, split on (stock, price) before the count."""
    s = tables.snapshots(spark, tables_dir, schemas.SNAPSHOTS_EXACT)
    return aggregates.split_distinct_count(s, "stock_code", "current_price", alias="price_levels")


DISTINCT_PRICES_PER_STOCK_SQL = """
SELECT stock_code, COUNT(DISTINCT current_price)::BIGINT AS price_levels FROM market_snapshots GROUP BY stock_code
"""


def distinct_stocks_per_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct stock codes per exchange value."""
    return aggregates.split_distinct_count(tables.quotes(spark, tables_dir), "exchange", "stock_code", alias="stocks")


DISTINCT_STOCKS_PER_EXCHANGE_SQL = """
SELECT exchange, COUNT(DISTINCT stock_code)::BIGINT AS stocks FROM price_quotes GROUP BY exchange
"""


def approx_distinct_prices_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct snapshot prices per stock."""
    s = tables.snapshots(spark, tables_dir, schemas.SNAPSHOTS_EXACT)
    return aggregates.approx_distinct_count(s, "stock_code", "current_price", alias="approx_levels")


def approx_distinct_stocks_per_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct stock codes per exchange value."""
    return aggregates.approx_distinct_count(
        tables.quotes(spark, tables_dir), "exchange", "stock_code", alias="approx_stocks"
    )


def sorted_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's three declared columns, price as a whole-number decimal, in time then price order."""
    s = tables.snapshots(spark, tables_dir, schemas.SNAPSHOTS_LEVELS)
    return sort_rows(s, F.col("trade_time").asc(), F.col("current_price").asc())


SORTED_SNAPSHOTS_SQL = """
SELECT stock_code, CAST(ROUND(current_price, 0) AS DECIMAL(10,0)) AS current_price, trade_time
FROM market_snapshots ORDER BY trade_time, 2
"""


def minute_price_levels(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Distinct whole-number price levels per stock and minute, first ``n`` in level order."""
    s = tables.snapshots(spark, tables_dir, schemas.SNAPSHOTS_LEVELS)
    return levels.top_price_levels(levels.window_price_levels(s), n)


MINUTE_PRICE_LEVELS_SQL = """
SELECT DISTINCT stock_code, CAST(ROUND(current_price, 0) AS DECIMAL(10,0)) AS current_price,
       date_trunc('minute', trade_time) AS window_start,
       date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end
FROM market_snapshots WHERE trade_time IS NOT NULL
ORDER BY window_start ASC, current_price DESC NULLS LAST, stock_code ASC NULLS FIRST
LIMIT 1000
"""


def minute_price_levels_exact(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Minute price levels with the store's four-decimal prices kept."""
    s = tables.snapshots(spark, tables_dir, schemas.SNAPSHOTS_EXACT)
    return levels.top_price_levels(levels.window_price_levels(s), n)


MINUTE_PRICE_LEVELS_EXACT_SQL = """
SELECT DISTINCT stock_code, current_price,
       date_trunc('minute', trade_time) AS window_start,
       date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end
FROM market_snapshots WHERE trade_time IS NOT NULL
ORDER BY window_start ASC, current_price DESC NULLS LAST, stock_code ASC NULLS FIRST
LIMIT 1000
"""


def minute_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct four-decimal price levels per stock and one-minute window."""
    s = tables.snapshots(spark, tables_dir, schemas.SNAPSHOTS_EXACT)
    return levels.window_level_counts(s)


MINUTE_LEVEL_COUNTS_SQL = """
SELECT date_trunc('minute', trade_time) AS window_start, stock_code,
       COUNT(DISTINCT current_price)::BIGINT AS levels
FROM market_snapshots WHERE trade_time IS NOT NULL GROUP BY 1, 2
"""


def tick_turnover_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stocks, ticks and turnover per exchange prefix of the stock code.

    The prefix is the code's text before its first dash, exactly as
    written, so lower-case or space-padded prefixes show up as groups of
    their own; a NULL code gives a NULL prefix.  A handful of prefixes each
    hold many stocks, and one stock may hold a third of all ticks: the sums are
    partial per task, and the distinct count first reduces the rows to
    distinct (prefix, code) pairs spread over all partitions.
    """
    t = tables.ticks(spark, tables_dir).select(
        F.substring_index("stock_code", "-", 1).alias("exchange"), "stock_code", "turnover"
    )
    return t.groupBy("exchange").agg(
        F.countDistinct("stock_code").alias("stocks"),
        F.count(F.lit(1)).alias("ticks"),
        F.sum("turnover").alias("total_turnover"),
    )


TICK_TURNOVER_BY_EXCHANGE_SQL = """
SELECT split_part(stock_code, '-', 1) AS exchange, COUNT(DISTINCT stock_code)::BIGINT AS stocks,
       COUNT(*)::BIGINT AS ticks, SUM(turnover) AS total_turnover
FROM company_ticks GROUP BY 1
"""
