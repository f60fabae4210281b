"""Projections, predicates, views and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *cols, **derived: Column) -> DataFrame:
    """Select ``cols`` (all columns when none are named) and add ``derived`` columns."""
    base = list(cols) if cols else df.columns
    return df.select(*base, *[expr.alias(name) for name, expr in derived.items()])


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Keep rows whose columns equal the given values, case-sensitively; NULL never matches."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def as_of_column(as_of) -> Column:
    """The report clock: a zoneless timestamp literal, a column, or the local clock."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("timestamp_ntz")


def lookback_condition(time_col: str, seconds: int, as_of=None, mode: str = "literal") -> Column:
    """Predicate that keeps recent rows.

    ``literal`` keeps the feed's written test ``SECOND(t) >= SECOND(as_of) - seconds``,
    which compares second-of-minute values (0-59): for any span of a minute or
    more the right side is negative, so the test holds exactly when ``t`` is
    set, and it is written as ``t IS NOT NULL`` so that it reaches the scan.
    ``elapsed`` keeps ``as_of - seconds <= t <= as_of``.
    """
    t = F.col(time_col)
    clock = as_of_column(as_of)
    if mode == "literal":
        if seconds >= 60:
            return t.isNotNull()
        return F.second(t) >= F.second(clock) - F.lit(seconds)
    if mode == "elapsed":
        return t.between(clock - F.expr(f"INTERVAL '{int(seconds)}' SECOND"), clock)
    raise ValueError(f"unknown look-back mode {mode!r}")


def lookback_filter(df: DataFrame, time_col: str, seconds: int, as_of=None, mode: str = "elapsed") -> DataFrame:
    return df.where(lookback_condition(time_col, seconds, as_of, mode))


def shared_view(df: DataFrame, name: str) -> DataFrame:
    """Name a projection so several queries can read it; returns the view's rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def sort_rows(df: DataFrame, *keys, spread_ties: bool = True) -> DataFrame:
    """Total order on the given keys, ascending unless a key is a Column with its own order.

    A global sort range-partitions the rows on sampled key bounds, and rows
    equal on every key land in one partition.  With ``spread_ties`` a row
    sequence number is appended as the last key, so that a key value held by
    a large share of rows (or a large group of exact copies) is split over
    several partitions; rows remain in key order, and the order among equal
    keys is left as it was unspecified.
    """
    if not spread_ties:
        return df.orderBy(*keys)
    return df.withColumn("_row_seq", F.monotonically_increasing_id()).orderBy(*keys, "_row_seq").drop("_row_seq")
