"""Keyed aggregates that stay balanced when one key holds a large share of rows.

Spark plans a keyed sum or count in two phases: a partial aggregate inside
every task, then a final one after the shuffle, so a hot key sends one
partial row per task rather than all of its rows.  The optional ``buckets``
salt adds a third level for keys so hot that even their partial rows are
too many.  Exact distinct counts are split the same way: the rows are first
reduced to distinct (key, value) pairs, shuffled on the pair, so a hot key's
values spread over every partition before the per-key count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _salt(value: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(value)), F.lit(buckets))


def keyed_count(df: DataFrame, key: str, alias: str = "count", as_type: str = "bigint") -> DataFrame:
    """Rows per key, NULL keys as one group, cast to the sink's type."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast(as_type).alias(alias))


def skew_safe_sum(
    df: DataFrame,
    key: str,
    value: str,
    *,
    buckets: int | None = None,
    salt_col: str | None = None,
    total: str = "total",
    rows: str = "rows",
) -> DataFrame:
    """(key, total, rows): sum of ``value`` (NULLs skipped) and row count per key.

    With ``buckets`` the rows are first summed per (key, salt), the salt being
    a hash of ``salt_col`` (``value`` by default), and the partial sums are
    then summed per key.  The result is the same for any bucket count.
    """
    if not buckets:
        return df.groupBy(key).agg(F.sum(value).alias(total), F.count(F.lit(1)).alias(rows))
    partial = df.groupBy(key, _salt(salt_col or value, buckets).alias("_salt")).agg(
        F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows")
    )
    return partial.groupBy(key).agg(F.sum("_sum").alias(total), F.sum("_rows").cast("bigint").alias(rows))


def split_distinct_count(df: DataFrame, key: str, col: str, *, buckets: int | None = None, alias: str = "distinct") -> DataFrame:
    """(key, distinct): exact number of distinct non-NULL ``col`` values per key, 0 when none.

    Without ``buckets``: distinct (key, col) pairs, then a count per key.
    With ``buckets``: distinct counts per (key, hash bucket of col), summed
    per key; a value falls in exactly one bucket, so the sum is exact.
    """
    if not buckets:
        pairs = df.select(key, col).distinct()
        return pairs.groupBy(key).agg(F.count(col).alias(alias))
    partial = df.groupBy(key, _salt(col, buckets).alias("_bucket")).agg(F.countDistinct(col).alias("_n"))
    return partial.groupBy(key).agg(F.sum("_n").cast("bigint").alias(alias))


def approx_distinct_count(df: DataFrame, key: str, col: str, *, rsd: float = 0.02, alias: str = "approx") -> DataFrame:
    """(key, approx): HyperLogLog++ estimate of distinct non-NULL ``col`` values per key.

    Sketches merge in the partial aggregate, so each task ships one small
    sketch per key whatever the key's row count.
    """
    return df.groupBy(key).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(alias))
