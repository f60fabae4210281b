"""Join helpers with a checked broadcast.

A side is broadcast only after its rows and bytes have been measured and
found under bounds; above them the join shuffles on its keys, with hot keys
salted (one stock may hold a third of all rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Rows of a keyed side (one row per stock, per sector listing) that may be
# broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
# Measured bytes of such a side that may be broadcast.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024
# Bytes counted per value of a column that is not text, and per row.
FIXED_VALUE_BYTES = 16


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``df`` in one pass: text is counted by its UTF-8 length, other values at a fixed width."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    fixed = (len(df.schema.fields) - len(texts) + 1) * FIXED_VALUE_BYTES
    row = df.agg(F.count(F.lit(1)), *[F.sum(F.octet_length(F.col(c))) for c in texts]).first()
    rows = row[0]
    return rows, rows * fixed + sum(v or 0 for v in row[1:])


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    rows, size = measure(df)
    return rows <= max_rows and size <= max_bytes


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, materialize: bool = True,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Return ``small`` marked for broadcast when its measured rows and bytes are under the bounds.

    With ``materialize`` the side is first checkpointed to the shared folder,
    so that measuring it and joining it compute it once.  Above the bounds
    the side is returned unmarked and the join falls back to a shuffle join.
    """
    if materialize:
        small = small.checkpoint(eager=True)
    if fits_broadcast(small, max_rows, max_bytes):
        return F.broadcast(small)
    return small


# A key is hot when it holds more rows than this many average partitions.  At most half as many
# keys as there are partitions can, which bounds the hot-key list that is broadcast.
HOT_KEY_PARTITIONS = 2


def keyed_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    small_key: str,
    rows_col: str | None = None,
    *,
    how: str = "left",
    extra_cond: Column | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT,
    hot_divisor: int | None = None,
    partitions: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Left or inner join of ``big`` to ``small`` on ``big[key] == small[small_key]`` (and ``extra_cond``).

    ``small`` is checkpointed and measured; under ``max_broadcast_rows`` and
    ``max_broadcast_bytes`` it is broadcast and ``big`` never shuffles.
    Above the bounds the join shuffles on (key, salt).  Keys holding more
    than ``1/hot_divisor`` of ``big``'s rows (by default, more than
    ``HOT_KEY_PARTITIONS`` average partitions) are hot; there are at most
    ``hot_divisor`` of them, so their list is broadcast.  The rows per key
    come from ``rows_col`` of ``small`` (one row per key) or, without it,
    from a count of ``big`` per key.  A hot key's rows get a salt from a hash
    of the whole row, in as many values as the key has average partitions'
    worth of rows (``partitions`` being the shuffle's partition count, the
    session's by default), and only its ``small`` rows are repeated once per
    salt value.  Every other key has salt 0.  Each ``big`` row meets exactly
    the ``small`` rows of its key, so the result equals the plain join.
    With ``materialize=False`` (``small`` is already a stored table) the
    checkpoint is skipped.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    if materialize:
        small = small.checkpoint(eager=True)
    if fits_broadcast(small, max_broadcast_rows, max_broadcast_bytes):
        cond = F.col(key) == F.col(small_key)
        if extra_cond is not None:
            cond = cond & extra_cond
        return big.join(F.broadcast(small), cond, how)
    if partitions is None:
        partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot_divisor is None:
        hot_divisor = max(partitions / HOT_KEY_PARTITIONS, 1)
    if rows_col is None:
        key_rows = big.groupBy(F.col(key).alias("_count_key")).agg(F.count(F.lit(1)).alias("_key_rows"))
    else:
        key_rows = small.select(F.col(small_key).alias("_count_key"), F.col(rows_col).alias("_key_rows"))
    key_rows = key_rows.checkpoint(eager=True)
    total = key_rows.agg(F.sum("_key_rows")).first()[0] or 0
    per_partition = max(total / partitions, 1.0)
    salts = F.least(F.greatest(F.ceil(F.col("_key_rows") / F.lit(per_partition)), F.lit(1)), F.lit(partitions))
    hot = F.broadcast(
        key_rows.where(F.col("_key_rows") > F.lit(total / hot_divisor)).select(
            F.col("_count_key").alias("_hot_key"), salts.cast("int").alias("_hot_salts")
        )
    )
    tagged = big.join(hot, F.col(key).eqNullSafe(F.col("_hot_key")), "left").drop("_hot_key")
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = tagged.withColumn(
        "_salt",
        F.when(F.col("_hot_salts").isNotNull(), F.pmod(row_hash, F.col("_hot_salts"))).otherwise(F.lit(0)).cast("int"),
    ).drop("_hot_salts")
    pieces = F.when(F.col("_hot_salts").isNotNull(), F.sequence(F.lit(0), F.col("_hot_salts") - 1)).otherwise(
        F.array(F.lit(0))
    )
    small_salted = (
        small.join(hot, F.col(small_key).eqNullSafe(F.col("_hot_key")), "left")
        .withColumn("_small_salt", F.explode(pieces))
        .drop("_hot_key", "_hot_salts")
    )
    cond = (F.col(key) == F.col(small_key)) & (F.col("_salt") == F.col("_small_salt"))
    if extra_cond is not None:
        cond = cond & extra_cond
    return big_salted.join(small_salted, cond, how).drop("_salt", "_small_salt")
