"""Market jobs: per-minute baselines, volume ratios and sector spreads.

The volume ratio divides each tick's turnover by its stock's per-minute
baseline: the stock's summed turnover over a look-back, divided by a
constant number of trading minutes (five four-hour days).  The baseline is
a keyed aggregate, planned with a partial (map-side) sum, so a stock that
holds a large share of all ticks still spreads its work over every task; it
is joined back with a checked broadcast, or with hot stocks salted when the
baselines are too many to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import BROADCAST_ROW_LIMIT, checked_broadcast, keyed_join
from tidemark.operators.relational import filter_equals, lookback_condition

# Five trading days of four hours, in minutes: the baseline's constant divisor.
BASELINE_MINUTES = 1200

# Look-back offsets the feed's SQL writes, in seconds: 26 days for quotes,
# 20 hours for the baseline and 5 minutes for a recent tick.
QUOTE_LOOKBACK_SECONDS = 2_246_400
BASELINE_LOOKBACK_SECONDS = 72_000
RECENT_LOOKBACK_SECONDS = 300
# The spans the recipes intend when the clock is read as elapsed time.
BASELINE_ELAPSED_SECONDS = 5 * 86_400


def per_minute_baseline(
    ticks: DataFrame,
    key: str = "stock_code",
    value: str = "turnover",
    stamp: str = "trade_date",
    *,
    mode: str = "literal",
    as_of=None,
    seconds: int | None = None,
    minutes: int = BASELINE_MINUTES,
) -> DataFrame:
    """(key, avg_cnt): summed ``value`` of the key's recent rows over ``minutes``."""
    if seconds is None:
        seconds = BASELINE_LOOKBACK_SECONDS if mode == "literal" else BASELINE_ELAPSED_SECONDS
    return (
        ticks.where(lookback_condition(stamp, seconds, as_of, mode))
        .groupBy(key)
        .agg((F.sum(value) / F.lit(float(minutes))).alias("avg_cnt"))
    )


def volume_ratio(
    ticks: DataFrame,
    key: str = "stock_code",
    value: str = "turnover",
    stamp: str = "trade_date",
    keep: tuple[str, ...] = ("tick_id", "stock_code", "trade_time"),
    *,
    mode: str = "literal",
    as_of=None,
    baseline_seconds: int | None = None,
    recent_seconds: int | None = None,
    scale: float = 1.0,
    minutes: int = BASELINE_MINUTES,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """One row per tick with ``volume_ratio = value / (scale * baseline)``.

    A left join of the ticks to their own keyed baseline: every tick keeps
    its row, and the ratio is NULL for a NULL key or value, a key without a
    baseline, or a zero baseline.  With ``recent_seconds`` the join also
    requires the tick itself to pass the recency test inside the join
    condition, so a tick that fails it keeps its row with a NULL ratio.

    One pass over the ticks gives each stock's baseline (a sum restricted to
    the look-back) and its number of ticks; the join broadcasts the
    baselines when their count allows and otherwise spreads hot stocks over
    several partitions (see :func:`keyed_join`).
    """
    if baseline_seconds is None:
        baseline_seconds = BASELINE_LOOKBACK_SECONDS if mode == "literal" else BASELINE_ELAPSED_SECONDS
    in_lookback = lookback_condition(stamp, baseline_seconds, as_of, mode)
    stats = ticks.groupBy(F.col(key).alias("_baseline_key")).agg(
        (F.sum(F.when(in_lookback, F.col(value))) / F.lit(float(minutes))).alias("avg_cnt"),
        F.count(F.lit(1)).alias("_key_rows"),
    )
    recent = None if recent_seconds is None else lookback_condition(stamp, recent_seconds, as_of, mode)
    joined = keyed_join(ticks, stats, key, "_baseline_key", "_key_rows", extra_cond=recent,
                             max_broadcast_rows=max_broadcast_rows)
    ratio = F.try_divide(F.col(value), F.col("avg_cnt") * F.lit(float(scale)))
    return joined.select(*keep, ratio.cast("double").alias("volume_ratio"))


def sector_pairs(quotes: DataFrame, assets: DataFrame, key: str = "stock_code",
                 quote_cols: tuple[str, ...] = ("topen", "tmax", "trade_time", "trade_date"),
                 max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner equi-join of quotes to sector rows; repeated sector rows multiply matches.

    The sector rows are broadcast when measured small enough; otherwise the
    join shuffles with hot stocks salted (see :func:`keyed_join`).
    """
    a = assets.select(F.col(key).alias("_asset_key"), "asset")
    joined = keyed_join(quotes, a, key, "_asset_key", how="inner", max_broadcast_rows=max_broadcast_rows)
    return joined.select(F.col("_asset_key").alias(key), "asset", *quote_cols)


def sector_spread(
    quotes: DataFrame,
    assets: DataFrame,
    key: str = "stock_code",
    high: str = "tmax",
    open_: str = "topen",
    sector: str = "medical",
    stamp: str = "trade_date",
    *,
    mode: str = "literal",
    as_of=None,
    seconds: int = QUOTE_LOOKBACK_SECONDS,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """One row: ``total`` = sum of (high - open) over quote/sector pairs of ``sector``.

    Each quote counts once per matching sector row.  The total equals the sum
    over keys of (the key's summed spread x its number of sector rows), so
    both sides are reduced to one row per key before the join and the raw
    quotes never shuffle.
    """
    spreads = (
        quotes.where(lookback_condition(stamp, seconds, as_of, mode))
        .groupBy(key)
        .agg(F.sum(F.col(high) - F.col(open_)).alias("_spread"))
    )
    listings = (
        filter_equals(assets, asset=sector)
        .groupBy(F.col(key).alias("_listed_key"))
        .agg(F.count(F.lit(1)).alias("_listings"))
    )
    listings = checked_broadcast(listings, max_broadcast_rows)
    return spreads.join(listings, F.col(key) == F.col("_listed_key"), "inner").agg(
        F.sum(F.col("_spread") * F.col("_listings")).cast("double").alias("total")
    )


def sector_turnover(ticks: DataFrame, assets: DataFrame, key: str = "stock_code", value: str = "turnover",
                    max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """(asset, total_turnover, pairs) over tick/sector-row pairs of equal key.

    Ticks are summed per key first (partial aggregation keeps the hot stock
    balanced), then each key's totals are multiplied by its sector rows.
    """
    per_key = ticks.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows")
    )
    listings = assets.groupBy(F.col(key).alias("_listed_key"), "asset").agg(F.count(F.lit(1)).alias("_n"))
    listings = checked_broadcast(listings, max_broadcast_rows)
    return (
        per_key.join(listings, F.col(key) == F.col("_listed_key"), "inner")
        .groupBy("asset")
        .agg(
            F.sum(F.col("_sum") * F.col("_n")).cast("double").alias("total_turnover"),
            F.sum(F.col("_rows") * F.col("_n")).cast("bigint").alias("pairs"),
        )
    )
