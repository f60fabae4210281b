"""Streaming jobs: each streams its stored tables and returns the maintained result.

A job whose result does not depend on the order of rows streams the table's own
files.  One with a watermark replays the table slice by slice in event-time order.
The query runs until its input is drained, keeping its state under a fresh
folder of the shared work area (``spark.checkpoint.dir``).  In production the same
operators read a broker topic or a landing folder and run on a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.plans import market, messages
from tidemark.sources import replay, schemas, tables
from tidemark.sources.sinks import insert_into
from tidemark.streaming import event_time, running, versioned
from tidemark.streaming.elapsed_spread import ElapsedSpreadState, spread_rows
from tidemark.streaming.feed_load import TickLoad, TickTable
from tidemark.streaming.late import late_rows
from tidemark.streaming.maintained import (ElapsedVolumeRatioState, SectorSpreadState, SectorTurnoverState, TopLevelsState,
                                          VolumeRatioState, sector_spread_updates, sector_turnover_updates)
from tidemark.streaming.routing import ClientRouter
from tidemark.streaming.runner import run_available
from tidemark.workspace import fresh_dir

# Slices in which an event-time replay lands its table.
REPLAY_SLICES = 4
# Micro-batches in which the jobs that look for late rows take their table.
LATE_SLICES = 12
# Loads in which the tick table is filled to show its upkeep.
SMALL_LOADS = 8
# Refresh interval of the jobs that emit results in small timed batches.
REFRESH_TRIGGER = "3 seconds"


def _streamed(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return replay.stream_files(spark, tables.table_path(tables_dir, name), schema)


# ------------------------------------------------------------- volume ratio


def _volume_ratio_stream(spark: SparkSession, tables_dir: str, job: str, *, recent: bool, scale: float = 1.0,
                         trigger: str | None = None) -> DataFrame:
    work = fresh_dir(spark, job)
    stream = _streamed(spark, tables_dir, "company_ticks", schemas.TICKS)
    state = VolumeRatioState(f"{work}/state", schemas.TICKS, recent=recent, scale=scale)
    run_available(stream.writeStream.foreachBatch(state.apply), f"{work}/checkpoint", trigger)
    return state.result(spark)


def volume_ratio_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick's volume ratio, revised as later ticks of its stock arrive."""
    return _volume_ratio_stream(spark, tables_dir, "volume_ratio_stream", recent=False)


def volume_ratio_recent_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming recent volume ratio, written to the one-column volume-ratio sink every 3 seconds."""
    return _volume_ratio_stream(spark, tables_dir, "volume_ratio_recent_stream", recent=True, trigger=REFRESH_TRIGGER)


def volume_ratio_recent_scaled_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming recent volume ratio over five times the baseline, refreshed every 3 seconds."""
    return _volume_ratio_stream(spark, tables_dir, "volume_ratio_recent_scaled_stream", recent=True, scale=5.0,
                                trigger=REFRESH_TRIGGER)


def volume_ratio_high_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming recent volume ratio for feeds of 4,000 ticks per second and more, refreshed every 3 seconds."""
    return _volume_ratio_stream(spark, tables_dir, "volume_ratio_high_rate_stream", recent=True, trigger=REFRESH_TRIGGER)


def volume_ratio_elapsed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick's volume ratio against a five-day baseline that slides with the newest stamp.

    The clock is the newest trade_date seen so far; as it advances, ticks
    stamped more than five days before it leave their stock's baseline, and
    the ratios of all that stock's ticks change with it.
    """
    work = fresh_dir(spark, "volume_ratio_elapsed_stream")
    stream = _streamed(spark, tables_dir, "company_ticks", schemas.TICKS)
    state = ElapsedVolumeRatioState(f"{work}/state", schemas.TICKS)
    run_available(stream.writeStream.foreachBatch(state.apply), f"{work}/checkpoint")
    return state.result(spark)


# ------------------------------------------------------------- keyed running


def running_turnover_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stock running turnover totals and tick counts over all history, changed stocks emitted every 3 seconds."""
    work = fresh_dir(spark, "running_turnover_stream")
    stream = _streamed(spark, tables_dir, "company_ticks", schemas.TICKS)
    totals = running.running_totals(stream, "stock_code", "turnover")
    state = running.KeyedState(f"{work}/state", totals.schema, ["stock_code"])
    running.maintain_keyed(totals, state, f"{work}/checkpoint", trigger=REFRESH_TRIGGER)
    return state.result(spark)


def tick_counts_per_stock_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ticks per stock, written to a (stock_code STRING, tick_count DOUBLE) sink."""
    work = fresh_dir(spark, "tick_counts_per_stock_stream")
    stream = _streamed(spark, tables_dir, "company_ticks", schemas.TICKS)
    counts = running.running_counts(stream, "stock_code", "tick_count")
    state = running.KeyedState(f"{work}/state", counts.schema, ["stock_code"], schemas.TICK_COUNT_SINK)
    running.maintain_keyed(counts, state, f"{work}/checkpoint")
    return state.result(spark)


def distinct_stocks_per_exchange_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stock codes per exchange value, kept current as quotes arrive."""
    work = fresh_dir(spark, "distinct_stocks_per_exchange_stream")
    stream = _streamed(spark, tables_dir, "price_quotes", schemas.QUOTES)
    state = running.DistinctCountState(f"{work}/state", "exchange", "stock_code", schemas.QUOTES["exchange"].dataType,
                                       "stocks")
    sightings = running.pair_sightings(stream, "exchange", "stock_code")
    run_available(sightings.writeStream.outputMode("update").foreachBatch(state.apply), f"{work}/checkpoint")
    return state.result(spark)


# ------------------------------------------------------------- sector spread


def sector_spread_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medical sector spread kept current while quotes and sector rows both stream in."""
    work = fresh_dir(spark, "sector_spread_stream")
    quotes = _streamed(spark, tables_dir, "price_quotes", schemas.QUOTES)
    assets = _streamed(spark, tables_dir, "stock_assets", schemas.ASSETS)
    state = SectorSpreadState(f"{work}/state")
    updates = sector_spread_updates(quotes, assets)
    run_available(updates.writeStream.outputMode("update").foreachBatch(state.apply), f"{work}/checkpoint")
    return state.result(spark)


def sector_spread_elapsed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medical sector spread over the 26 days before a clock that moves with the quotes until it stands at the report time."""
    work = fresh_dir(spark, "sector_spread_elapsed_stream")
    assets = _streamed(spark, tables_dir, "stock_assets", schemas.ASSETS)
    state = ElapsedSpreadState(f"{work}/state", until=market.REPORT_CLOCK)
    for quotes in replay.replay_slices(tables.quotes(spark, tables_dir), f"{work}/landing", "trade_time", REPLAY_SLICES):
        run_available(spread_rows(quotes, assets).writeStream.foreachBatch(state.apply), f"{work}/checkpoint")
    return state.result(spark, market.REPORT_CLOCK)


def sector_turnover_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover and tick/sector pairs per sector kept current while ticks and sector rows both stream in."""
    work = fresh_dir(spark, "sector_turnover_stream")
    ticks = _streamed(spark, tables_dir, "company_ticks", schemas.TICKS)
    assets = _streamed(spark, tables_dir, "stock_assets", schemas.ASSETS)
    state = SectorTurnoverState(f"{work}/state")
    running.maintain_keyed(sector_turnover_updates(ticks, assets), state, f"{work}/checkpoint")
    return state.result(spark)


# ------------------------------------------------------------- windows


def _minute_windows(stream: DataFrame, delay: str, *keys: str) -> GroupedData:
    timed = event_time.with_event_time(stream.where(F.col("trade_time").isNotNull()), "trade_time", delay)
    return timed.groupBy(event_time.tumbling("event_time", "1 minute"), *keys)


def minute_turnover_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stock turnover in one-minute windows, five-second watermark, each window emitted once."""
    work = fresh_dir(spark, "minute_turnover_stream")

    def write(batch: DataFrame, batch_id: int) -> None:
        insert_into(batch, f"{work}/out", batch_id=batch_id)

    for stream in replay.replay_slices(tables.ticks(spark, tables_dir), f"{work}/landing", "trade_time", REPLAY_SLICES, "trade_time"):
        windows = _minute_windows(stream, "5 seconds", "stock_code").agg(
            F.sum("turnover").alias("turnover"), F.count(F.lit(1)).alias("ticks"))
        shaped = windows.select(*event_time.window_bounds("window"), "stock_code", "turnover", "ticks")
        run_available(shaped.writeStream.outputMode("append").foreachBatch(write), f"{work}/checkpoint")
    return versioned.read_batches(spark, f"{work}/out", shaped.schema).drop("batch_id")


def minute_price_levels_stream(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Streaming minute price levels merged into a stored top ``n`` as windows close."""
    work = fresh_dir(spark, "minute_price_levels_stream")
    snaps = tables.snapshots(spark, tables_dir, schemas.SNAPSHOTS_LEVELS)
    state = TopLevelsState(f"{work}/state", schemas.SNAPSHOTS_LEVELS["current_price"].dataType, n)
    for stream in replay.replay_slices(snaps, f"{work}/landing", "trade_time", REPLAY_SLICES, "trade_time"):
        levels = _minute_windows(stream, "1 minute", "stock_code", "current_price").count()
        run_available(levels.writeStream.outputMode("append").foreachBatch(state.apply), f"{work}/checkpoint")
    return state.result(spark)


def late_tick_drops_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that a five-second watermark drops from one-minute windows when they arrive in the order of their feed stamps."""
    return late_rows(tables.ticks(spark, tables_dir), fresh_dir(spark, "late_tick_drops_stream"), "tick_id", "trade_time", "trade_date",
                     "5 seconds", "1 minute", LATE_SLICES)


def late_snapshot_drops_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of snapshot rows that a one-minute watermark drops when the store is replayed in insert order."""
    late = late_rows(tables.snapshots(spark, tables_dir), fresh_dir(spark, "late_snapshot_drops_stream"), "id", "trade_time", "id",
                     "1 minute", "1 minute", LATE_SLICES)
    return late.agg(F.coalesce(F.sum("dropped"), F.lit(0)).alias("dropped_rows"))


# ------------------------------------------------------------- tick tables


def tick_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse's clean tick table: each usable tick once, under its proper stock code, by trading day."""
    work = fresh_dir(spark, "tick_feed_load")
    load = TickLoad(work)
    load.run(_streamed(spark, tables_dir, "company_ticks", schemas.TICKS), f"{work}/checkpoint")
    return load.clean.read(spark)


def tick_table_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick once, loaded in many small parts whose files are merged between loads."""
    work = fresh_dir(spark, "tick_table_upkeep")
    ticks = TickTable(work, fan_in=4)
    for stream in replay.replay_slices(tables.ticks(spark, tables_dir), f"{work}/landing", "tick_id", SMALL_LOADS):
        ticks.run(stream, f"{work}/checkpoint")
    return ticks.read(spark)


# ------------------------------------------------------------- arrival


def tick_arrival_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed ticks stamped with their arrival time, used as event time with no delay."""
    work = fresh_dir(spark, "tick_arrival_stamp")
    stream = _streamed(spark, tables_dir, "company_ticks", schemas.TICKS)
    stamped = event_time.with_arrival_time(stream).select(
        "tick_id", "stock_code", "turnover", "trade_time",
        event_time.from_event_time("arrival_time").alias("arrival_time"),
    )
    writer = stamped.writeStream.format("parquet").option("path", f"{work}/out").outputMode("append")
    run_available(writer, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


# ------------------------------------------------------------- routing


def client_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the client topic once per batch, trim, and route android and ios to two sinks."""
    work = fresh_dir(spark, "client_routing")
    stream = _streamed(spark, tables_dir, "app_messages", schemas.MESSAGES)
    router = ClientRouter(f"{work}/state")
    router.run(stream, f"{work}/checkpoint")
    return router.routed(spark)


# Reference SQL: after the input drains, each maintained result equals its batch twin.
def _one_row_per_tick(sql: str) -> str:
    return f"SELECT DISTINCT * FROM ({sql}) AS ratios"


VOLUME_RATIO_STREAM_SQL = _one_row_per_tick(market.VOLUME_RATIO_SQL)
VOLUME_RATIO_RECENT_STREAM_SQL = _one_row_per_tick(market.VOLUME_RATIO_RECENT_SQL)
VOLUME_RATIO_RECENT_SCALED_STREAM_SQL = _one_row_per_tick(market.VOLUME_RATIO_RECENT_SCALED_SQL)
VOLUME_RATIO_HIGH_RATE_STREAM_SQL = VOLUME_RATIO_RECENT_STREAM_SQL
VOLUME_RATIO_ELAPSED_STREAM_SQL = """
WITH c AS (SELECT MAX(trade_date) AS as_of FROM company_ticks),
b AS (
  SELECT stock_code, SUM(turnover) / 1200.0 AS avg_cnt FROM company_ticks, c
  WHERE trade_date BETWEEN c.as_of - INTERVAL 5 DAY AND c.as_of GROUP BY stock_code)
SELECT DISTINCT t.tick_id, t.stock_code, t.trade_time, t.turnover / NULLIF(b.avg_cnt, 0) AS volume_ratio
FROM company_ticks t LEFT JOIN b ON t.stock_code = b.stock_code
"""
RUNNING_TURNOVER_STREAM_SQL = market.TURNOVER_TOTALS_PER_STOCK_SQL
TICK_COUNTS_PER_STOCK_STREAM_SQL = market.TICK_COUNTS_PER_STOCK_SQL
DISTINCT_STOCKS_PER_EXCHANGE_STREAM_SQL = market.DISTINCT_STOCKS_PER_EXCHANGE_SQL
SECTOR_SPREAD_STREAM_SQL = market.SECTOR_SPREAD_SQL
SECTOR_SPREAD_ELAPSED_STREAM_SQL = market.SECTOR_SPREAD_ELAPSED_SQL
SECTOR_TURNOVER_STREAM_SQL = market.SECTOR_TURNOVER_SQL
TICK_FEED_LOAD_SQL = """
SELECT DISTINCT tick_id, upper(trim(stock_code)) AS stock_code, turnover, market_count, current_market_value, trade_time,
  trade_date, CAST(trade_time AS DATE) AS trade_day
FROM company_ticks
WHERE regexp_full_match(upper(trim(stock_code)), '(SZ|SH|BJ|HK)-[0-9]{6}') AND turnover IS NOT NULL AND trade_time IS NOT NULL
"""
TICK_TABLE_UPKEEP_SQL = "SELECT DISTINCT * FROM company_ticks"
MINUTE_TURNOVER_STREAM_SQL = market.MINUTE_TURNOVER_PER_STOCK_SQL
MINUTE_PRICE_LEVELS_STREAM_SQL = market.MINUTE_PRICE_LEVELS_SQL
CLIENT_ROUTING_SQL = messages.CLIENT_ROUTING_SQL
