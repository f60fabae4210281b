"""The sector spread over a look-back that slides with a clock, from quotes and sector rows that both stream in.

Each stock keeps the summed spread of its quotes inside the look-back and its
number of listings in the sector; the total is the sum of their products.  A quote
enters once its stamp lies inside, which may be when it arrives or, if it is
stamped after the clock, when the clock reaches it, and it leaves once it is too
old.  Quotes are stored by stamp day, so a moving clock reads only the days that
its two ends cross.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tidemark.operators.market import QUOTE_LOOKBACK_SECONDS
from tidemark.operators.relational import filter_equals
from tidemark.streaming import versioned
from tidemark.streaming.merged import MergedTable

# Exact, so that a quote takes away just what it brought.
SUM_TYPE = DecimalType(38, 10)


def spread_rows(quotes: DataFrame, assets: DataFrame, key: str = "stock_code", high: str = "tmax", open_: str = "topen",
                stamp: str = "trade_date", sector: str = "medical") -> DataFrame:
    """Both streams as one: a quote's stamp and spread, or a listing of its stock in ``sector``."""
    q = quotes.where(F.col(key).isNotNull() & F.col(stamp).isNotNull()).select(
        F.col(key).alias("key"), F.col(stamp).alias("stamp"), (F.col(high) - F.col(open_)).alias("spread"))
    a = filter_equals(assets, asset=sector).where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.lit(None).cast("timestamp_ntz").alias("stamp"), F.lit(None).cast("double").alias("spread"))
    return q.unionByName(a)


def _time(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class ElapsedSpreadState:
    """Per-stock sums, the clock and the total after every micro-batch, under ``work_dir``.

    The clock follows the newest stamp and stops at ``until``.  A repeated
    micro-batch starts from the state before it and replaces its own output.
    """

    QUOTES = StructType([StructField("key", StringType()), StructField("stamp", TimestampNTZType()), StructField("spread", DoubleType()),
                         StructField("batch_id", LongType()), StructField("stamp_day", DateType())])
    STOCKS = StructType([StructField("key", StringType()), StructField("spread", SUM_TYPE), StructField("quotes", LongType()),
                         StructField("listings", LongType())])
    TOTAL = StructType([StructField("total", DoubleType()), StructField("as_of", TimestampNTZType())])

    def __init__(self, work_dir: str, until: str | None = None, seconds: int = QUOTE_LOOKBACK_SECONDS):
        self.quotes = MergedTable(f"{work_dir}/quotes", self.QUOTES, "stamp_day", "stamp")
        self.stocks = versioned.VersionedTable(f"{work_dir}/stocks", self.STOCKS)
        self.totals = versioned.VersionedTable(f"{work_dir}/total", self.TOTAL)
        self.until = None if until is None else dt.datetime.fromisoformat(until)
        self.span = dt.timedelta(seconds=seconds)

    def _clock(self, spark: SparkSession, before: int | None = None) -> dt.datetime | None:
        row = self.totals.newest(spark, before=before).first()
        return None if row is None else row["as_of"]

    def _sums(self, quotes: DataFrame, sign: int) -> DataFrame:
        spread = F.col("spread").cast(SUM_TYPE)
        return quotes.groupBy("key").agg((F.sum(spread) * sign).cast(SUM_TYPE).alias("spread"),
                                         (F.count("spread") * sign).alias("quotes"), F.lit(0).cast("bigint").alias("listings"))

    def _moved(self, quotes: DataFrame, was: dt.datetime, now: dt.datetime) -> list[DataFrame]:
        """What stored ``quotes`` take from and bring to the sums when the clock goes from ``was`` to ``now``."""
        stamp, day = F.col("stamp"), F.col("stamp_day")
        left_until = min(now - self.span, was + dt.timedelta(microseconds=1))
        left = quotes.where(day.between(F.lit((was - self.span).date()), F.lit(left_until.date()))
                            & (stamp >= _time(was - self.span)) & (stamp < _time(left_until)))
        reached_from = max(was, now - self.span)
        reached = quotes.where(day.between(F.lit(reached_from.date()), F.lit(now.date()))
                               & (stamp > _time(was)) & stamp.between(_time(now - self.span), _time(now)))
        return [self._sums(left, -1), self._sums(reached, 1)]

    def _added_up(self, parts: list[DataFrame]) -> DataFrame:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows.groupBy("key").agg(F.sum("spread").cast(SUM_TYPE).alias("spread"), F.sum("quotes").alias("quotes"),
                                       F.sum("listings").alias("listings"))

    def _total(self, stocks: DataFrame) -> DataFrame:
        paired = F.when((F.col("quotes") > 0) & (F.col("listings") > 0), F.col("spread").cast("double") * F.col("listings"))
        return stocks.agg(F.sum(paired).alias("total"))

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows = rows.withColumn("stamp_day", F.to_date("stamp")).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        quotes = rows.where("stamp is not null")
        self.quotes.load(quotes, batch_id)
        was, newest = self._clock(spark, before=batch_id), quotes.agg(F.max("stamp")).first()[0]
        now = max((t for t in (was, newest) if t is not None), default=None)
        if now is not None and self.until is not None:
            now = min(now, self.until)
        listings = rows.where("stamp is null").groupBy("key").agg(
            F.lit(None).cast(SUM_TYPE).alias("spread"), F.lit(0).cast("bigint").alias("quotes"), F.count(F.lit(1)).alias("listings"))
        parts = [self.stocks.newest(spark, before=batch_id).drop("batch_id"), listings]
        if now is not None:
            parts.append(self._sums(quotes.where(F.col("stamp").between(_time(now - self.span), _time(now))), 1))
        if was is not None and now > was:
            parts += self._moved(self.quotes.read(spark).where(F.col("batch_id") < batch_id), was, now)
        self.stocks.write(self._added_up(parts), batch_id)
        as_of = F.lit(None).cast("timestamp_ntz") if now is None else _time(now)
        self.totals.write(self._total(self.stocks.read(spark, batch_id)).withColumn("as_of", as_of), batch_id)
        rows.unpersist()
        self.quotes.merge(spark)

    def result(self, spark: SparkSession, as_of: str | None = None) -> DataFrame:
        """The total after the last micro-batch, or at ``as_of`` if the clock has not come that far."""
        was, now = self._clock(spark), None if as_of is None else dt.datetime.fromisoformat(as_of)
        if was is None or now is None or now <= was:
            # One row even before the first micro-batch.
            return self.totals.newest(spark).agg(F.max("total").alias("total"))
        moved = self._moved(self.quotes.read(spark), was, now)
        return self._total(self._added_up([self.stocks.newest(spark).drop("batch_id"), *moved]))
