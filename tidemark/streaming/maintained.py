"""Results kept current by micro-batches: volume ratios, sector spread and top price levels.

Spark cannot run these as single streaming queries: a stream left-joined
to its own running aggregate, a global sum over a stream-stream join, and a
sort with a limit all need updating results.  Each is kept here as small
state tables written by ``foreachBatch`` and versioned by batch id, so a
replayed micro-batch rewrites its own output and never counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from tidemark.operators.joins import BROADCAST_ROW_LIMIT, keyed_join
from tidemark.operators.levels import level_order
from tidemark.operators.market import BASELINE_ELAPSED_SECONDS, BASELINE_MINUTES, RECENT_LOOKBACK_SECONDS
from tidemark.operators.relational import filter_equals
from tidemark.sources import schemas
from tidemark.sources.sinks import insert_into
from tidemark.streaming import versioned
from tidemark.streaming.event_time import window_bounds
from tidemark.streaming.merged import MergedTable
from tidemark.streaming.running import KeyedState

# ---------------------------------------------------------------- volume ratio


class VolumeRatioState:
    """State of a streaming volume ratio under ``work_dir``.

    * ``arrivals``: every arrived tick with its micro-batch, in a table whose small
      files are merged as the stream goes on.
    * ``baselines``: after each micro-batch, per stock, the summed turnover of
      all arrived ticks stamped with a trade_date (copies counted each time)
      and the number of arrived ticks: the previous snapshot plus the batch's
      partial sums, one row per stock; the three newest snapshots are kept.
    * ``sink``: the ratios of each batch's ticks, as of that batch, written to
      the declared one-column sink by position.

    The current result joins the arrived ticks (one row per tick_id) to the
    newest baseline snapshot, so a batch revises the ratios of every earlier
    tick of the stocks it touched without rewriting their rows.  The join
    broadcasts the snapshot when it is small enough and otherwise salts the
    stocks whose tick counts make them hot.
    """

    ARRIVALS_BY: str | None = None

    def __init__(self, work_dir: str, tick_schema: StructType, key: str = "stock_code", value: str = "turnover",
                 stamp: str = "trade_date", row_id: str = "tick_id", keep=("tick_id", "stock_code", "trade_time"),
                 recent: bool = False, scale: float = 1.0, minutes: int = BASELINE_MINUTES,
                 sink_schema: StructType = schemas.VOLUME_RATIO_SINK, max_broadcast_rows: int = BROADCAST_ROW_LIMIT):
        self.work_dir = work_dir
        self.tick_schema = tick_schema
        self.key, self.value, self.stamp, self.row_id = key, value, stamp, row_id
        self.keep = tuple(keep)
        self.recent, self.scale, self.minutes = recent, scale, minutes
        self.sink_schema = sink_schema
        self.max_broadcast_rows = max_broadcast_rows
        self.baselines = versioned.VersionedTable(self.baselines_path, self._baseline_schema())
        batch = StructField("batch_id", LongType())
        self.arrivals = MergedTable(f"{work_dir}/arrivals", StructType([*self._arrivals_schema().fields, batch]),
                                    self.ARRIVALS_BY, row_id)

    @property
    def baselines_path(self):
        return f"{self.work_dir}/baselines"

    @property
    def sink_path(self):
        return f"{self.work_dir}/sink"

    def _columns(self):
        return list(dict.fromkeys([*self.keep, self.key, self.value, self.stamp]))

    def _arrivals_schema(self) -> StructType:
        by_name = {f.name: f for f in self.tick_schema.fields}
        return StructType([by_name[c] for c in self._columns()])

    def _baseline_schema(self) -> StructType:
        key_type = {f.name: f.dataType for f in self.tick_schema.fields}[self.key]
        return StructType([StructField(self.key, key_type), StructField("turnover_sum", DoubleType()),
                           StructField("ticks", LongType())])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*self._columns()).persist()
        self._keep(batch, batch_id)
        partial = batch.groupBy(self.key).agg(
            F.sum(F.when(F.col(self.stamp).isNotNull(), F.col(self.value))).alias("turnover_sum"),
            F.count(F.lit(1)).alias("ticks"),
        )
        prev = self.baselines.newest(spark, before=batch_id).drop("batch_id")
        snap = prev.unionByName(partial).groupBy(self.key).agg(
            F.sum("turnover_sum").alias("turnover_sum"), F.sum("ticks").cast("bigint").alias("ticks")
        )
        self.baselines.write(snap, batch_id)
        current = self.baselines.read(spark, batch_id).drop("batch_id")
        ratios = self._ratios(batch, current).select("volume_ratio")
        insert_into(ratios, self.sink_path, self.sink_schema, batch_id=batch_id)
        batch.unpersist()

    def _keep(self, batch: DataFrame, batch_id: int) -> None:
        self.arrivals.load(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        self.arrivals.merge(batch.sparkSession)

    def _recent_condition(self, clock=None) -> Column:
        """The feed's written recency test: any tick with a stamp is recent."""
        return F.col(self.stamp).isNotNull()

    def _ratios(self, ticks: DataFrame, sums: DataFrame, clock=None) -> DataFrame:
        """Ratios of ``ticks`` against stored baseline ``sums`` (one row per stock, with its tick count)."""
        b = sums.select(
            F.col(self.key).alias("_bkey"),
            (F.col("turnover_sum").cast("double") / F.lit(float(self.minutes))).alias("avg_cnt"),
            F.col("ticks").alias("_bticks"),
        )
        recent = self._recent_condition(clock) if self.recent else None
        joined = keyed_join(ticks, b, self.key, "_bkey", "_bticks", extra_cond=recent, materialize=False,
                                 max_broadcast_rows=self.max_broadcast_rows)
        ratio = F.try_divide(F.col(self.value), F.col("avg_cnt") * F.lit(float(self.scale)))
        return joined.select(*self.keep, ratio.cast("double").alias("volume_ratio"))

    def result(self, spark: SparkSession) -> DataFrame:
        """Current ratio of every arrived tick, one row per ``row_id``."""
        arrivals = self.arrivals.read(spark).drop("batch_id").dropDuplicates([self.row_id])
        current = self.baselines.newest(spark).drop("batch_id")
        return self._ratios(arrivals, current)


class ElapsedVolumeRatioState(VolumeRatioState):
    """Streaming volume ratio whose baseline sums only ticks stamped within a span before the clock.

    The clock is a fixed ``as_of`` or, by default, the newest stamp seen so
    far, so it moves forward with the stream and ticks leave the look-back
    as it does.  Each micro-batch adds its own ticks that fall inside the
    span and subtracts the earlier ticks whose stamps the moving lower bound
    has just passed: a tick enters and leaves a baseline at most once, so
    the work per batch follows the batch and the stretch of time the bound
    crossed, not the history.  A stock whose ticks left changes its baseline,
    and the result, joined to the newest baseline when read, revises all its
    ticks.  Sums are exact decimals, so a stock whose ticks have all left has
    a baseline of exactly zero and NULL ratios.  Arrived ticks are stored by
    stamp day, and finding the ones that left reads only the days the bound crossed.
    """

    ARRIVALS_BY = "_stamp_day"
    SUM_TYPE = DecimalType(38, 10)
    CLOCK = StructType([StructField("as_of", TimestampNTZType()), StructField("low", TimestampNTZType())])

    def __init__(self, work_dir: str, tick_schema: StructType, *, span_seconds: int = BASELINE_ELAPSED_SECONDS,
                 recent_seconds: int = RECENT_LOOKBACK_SECONDS, as_of: str | None = None, **kwargs):
        super().__init__(work_dir, tick_schema, **kwargs)
        self.clock = versioned.VersionedTable(f"{work_dir}/clock", self.CLOCK)
        self.span, self.recent_span = span_seconds, recent_seconds
        self.fixed_as_of = None if as_of is None else dt.datetime.fromisoformat(str(as_of))

    def _arrivals_schema(self) -> StructType:
        return StructType([*super()._arrivals_schema().fields, StructField("_stamp_day", DateType())])

    def _baseline_schema(self) -> StructType:
        key_type = {f.name: f.dataType for f in self.tick_schema.fields}[self.key]
        return StructType([StructField(self.key, key_type), StructField("turnover_sum", self.SUM_TYPE),
                           StructField("ticks", LongType())])

    def _recent_condition(self, clock=None) -> Column:
        if clock is None:
            return F.lit(False)
        t = F.col(self.stamp)
        return t.between(_ntz(clock - dt.timedelta(seconds=self.recent_span)), _ntz(clock))

    def _clock(self, spark: SparkSession, before: int | None = None):
        row = self.clock.newest(spark, before=before).first()
        return (None, None) if row is None else (row["as_of"], row["low"])

    def _sums(self, rows: DataFrame, sign: int) -> DataFrame:
        return rows.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(
            (F.sum(F.col(self.value).cast(self.SUM_TYPE)) * F.lit(sign)).cast(self.SUM_TYPE).alias("turnover_sum"),
            F.lit(0).cast("bigint").alias("ticks"),
        )

    def _counts(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(
            F.lit(None).cast(self.SUM_TYPE).alias("turnover_sum"), F.count(F.lit(1)).alias("ticks")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*self._columns()).withColumn("_stamp_day", F.to_date(self.stamp)).persist()
        self._keep(batch, batch_id)
        prev_as_of, prev_low = self._clock(spark, before=batch_id)
        if self.fixed_as_of is not None:
            as_of = self.fixed_as_of
        else:
            newest_stamp = batch.agg(F.max(self.stamp)).first()[0]
            as_of = max((t for t in (prev_as_of, newest_stamp) if t is not None), default=None)
        low = None if as_of is None else as_of - dt.timedelta(seconds=self.span)
        t = F.col(self.stamp)
        parts = [self.baselines.newest(spark, before=batch_id).drop("batch_id"),
                 self._counts(batch)]
        if as_of is not None:
            parts.append(self._sums(batch.where(t.between(_ntz(low), _ntz(as_of))), 1))
        if prev_low is not None and low > prev_low:
            earlier = self.arrivals.read(spark).where(
                F.col("_stamp_day").between(F.lit(prev_low.date()), F.lit(low.date())) & (F.col("batch_id") < batch_id)
                & (t >= _ntz(prev_low)) & (t < _ntz(low)))
            parts.append(self._sums(earlier, -1))
        snap = parts[0]
        for part in parts[1:]:
            snap = snap.unionByName(part)
        snap = snap.groupBy(self.key).agg(
            F.sum("turnover_sum").cast(self.SUM_TYPE).alias("turnover_sum"), F.sum("ticks").cast("bigint").alias("ticks")
        )
        self.baselines.write(snap, batch_id)
        clock_row = spark.range(1).select(_ntz(as_of).alias("as_of"), _ntz(low).alias("low"))
        self.clock.write(clock_row, batch_id)
        current = self.baselines.read(spark, batch_id).drop("batch_id")
        ratios = self._ratios(batch, current, as_of).select("volume_ratio")
        insert_into(ratios, self.sink_path, self.sink_schema, batch_id=batch_id)
        batch.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        """Current ratio of every arrived tick against the newest baseline and clock."""
        arrivals = self.arrivals.read(spark).drop("batch_id", "_stamp_day").dropDuplicates([self.row_id])
        current = self.baselines.newest(spark).drop("batch_id")
        as_of, _ = self._clock(spark)
        return self._ratios(arrivals, current, as_of)


def _ntz(value) -> Column:
    """A zoneless timestamp literal (NULL for None), built from its wall-clock text."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# -------------------------------------------------------------- sector spread


def sector_spread_updates(quotes: DataFrame, assets: DataFrame, key: str = "stock_code", high: str = "tmax",
                          open_: str = "topen", stamp: str = "trade_date", sector: str = "medical") -> DataFrame:
    """Per-key running state of the sector spread over two streams.

    Quotes contribute their spread, sector rows of ``sector`` a listing;
    one streaming aggregate keeps, per key, the summed spread and the number
    of listings.  The total is the sum over keys of spread x listings, so a
    sector row arriving after its quotes still pairs with all of them.
    """
    q = quotes.where(F.col(stamp).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), (F.col(high) - F.col(open_)).alias("spread"), F.lit(0).alias("listing")
    )
    a = filter_equals(assets, asset=sector).where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.lit(None).cast("double").alias("spread"), F.lit(1).alias("listing")
    )
    return q.unionByName(a).groupBy("key").agg(
        F.sum("spread").alias("spread"), F.sum("listing").cast("bigint").alias("listings")
    )


class SectorSpreadState:
    """Per-key spread state and the total after every micro-batch, under ``work_dir``.

    Each batch writes a full snapshot of the per-key state (one row per key),
    merged from the previous snapshot and the keys the batch changed, so the
    work per batch grows with the number of stocks, not with history.
    """

    KEYS = StructType([StructField("key", StringType()), StructField("spread", DoubleType()),
                       StructField("listings", LongType())])
    TOTAL = StructType([StructField("total", DoubleType())])

    def __init__(self, work_dir: str):
        self.work_dir = work_dir
        self.keys = versioned.VersionedTable(f"{work_dir}/keys", self.KEYS)
        self.totals = versioned.VersionedTable(f"{work_dir}/total", self.TOTAL)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Merge the batch's changed keys (their full running state) into the key snapshot."""
        spark = updates.sparkSession
        prev = self.keys.newest(spark, before=batch_id)
        merged = prev.withColumn("_newer", F.lit(0)).unionByName(
            updates.select("key", "spread", "listings").withColumn("_newer", F.lit(1)).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")))
        keys = merged.groupBy("key").agg(F.max_by(F.struct("spread", "listings"), F.col("_newer")).alias("_v")).select(
            "key", "_v.spread", "_v.listings")
        keys = keys.persist()
        self.keys.write(keys, batch_id)
        paired = F.when(F.col("listings") > 0, F.col("spread") * F.col("listings"))
        total = keys.agg(F.sum(paired).cast("double").alias("total"))
        self.totals.write(total, batch_id)
        keys.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return self.totals.newest(spark).select("total")


# ------------------------------------------------------------ sector turnover


def sector_turnover_updates(ticks: DataFrame, assets: DataFrame, key: str = "stock_code", value: str = "turnover") -> DataFrame:
    """Running state of the sector turnover over two streams: per key its ticks, and per key and sector its listings."""
    t = ticks.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.lit(True).alias("traded"), F.lit(None).cast("string").alias("asset"), F.col(value).alias("value"))
    a = assets.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.lit(False).alias("traded"), "asset", F.lit(None).cast("double").alias("value"))
    return t.unionByName(a).groupBy("key", "traded", "asset").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("rows"))


class SectorTurnoverState(KeyedState):
    """Per-key ticks and listings, and every sector's turnover after each micro-batch, under ``work_dir``.

    The totals pair each key's summed ticks with its listings, so a sector
    row that arrives after its ticks pairs with all of them, and a batch's
    work grows with the number of stocks, not with history.
    """

    PARTS = StructType([StructField("key", StringType()), StructField("traded", BooleanType()), StructField("asset", StringType()),
                        StructField("total", DoubleType()), StructField("rows", LongType())])
    TOTALS = StructType([StructField("asset", StringType()), StructField("total_turnover", DoubleType()),
                         StructField("pairs", LongType())])

    def __init__(self, work_dir: str):
        super().__init__(work_dir, self.PARTS, ["key", "traded", "asset"])
        self.totals = versioned.VersionedTable(f"{work_dir}/totals", self.TOTALS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        current = self.table.read(batch.sparkSession, batch_id)
        ticks = current.where("traded").select("key", "total", "rows")
        listings = current.where("not traded").select("key", "asset", F.col("rows").alias("listings"))
        self.totals.write(ticks.join(listings, "key").groupBy("asset").agg(
            F.sum(F.col("total") * F.col("listings")).alias("total_turnover"),
            F.sum(F.col("rows") * F.col("listings")).alias("pairs")), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.totals.newest(spark).drop("batch_id")


# ---------------------------------------------------------- top price levels


class TopLevelsState:
    """A stored top ``n`` of closed-window price levels, merged after every micro-batch."""

    def __init__(self, work_dir: str, price_type: DataType, n: int = 1000, key: str = "stock_code",
                 price: str = "current_price"):
        self.work_dir, self.n, self.key, self.price = work_dir, n, key, price
        ntz = TimestampNTZType()
        self.schema = StructType([StructField(key, StringType()), StructField(price, price_type),
                                  StructField("window_start", ntz), StructField("window_end", ntz)])
        self.table = versioned.VersionedTable(self.path, self.schema)

    @property
    def path(self):
        return f"{self.work_dir}/top"

    def apply(self, closed: DataFrame, batch_id: int) -> None:
        spark = closed.sparkSession
        rows = closed.select(self.key, self.price, *window_bounds("window"))
        prev = self.table.newest(spark, before=batch_id)
        rows = rows.unionByName(prev.drop("batch_id"))
        top = rows.orderBy(*level_order(self.price, self.key)).limit(self.n)
        self.table.write(top, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        top = self.table.newest(spark).drop("batch_id")
        return top.orderBy(*level_order(self.price, self.key))
