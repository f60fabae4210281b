"""Generated tables and streams of any size, built on the executors.

Each field is a function of (seed, field name, row id) through a 64-bit
hash, so a row's values do not depend on how rows are split into
partitions, as they would with ``rand(seed)``.  ``rows`` gives a bounded
table from ``spark.range``; ``rate`` gives an unbounded stream from the
rate source, whose generation time stamps the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_53 = float(2**53)

# Our own words for product-like names.
NAME_WORDS = ["Amber", "Brisk", "Cedar", "Delta", "Ember", "Fable", "Grove", "Harbor", "Iris", "Juniper",
              "Kestrel", "Lumen", "Maple", "Nimbus", "Orchid", "Pioneer", "Quartz", "Ridge", "Summit", "Tidal"]


@dataclass(frozen=True)
class Field:
    """One generated column: ``kind`` and its options.

    Kinds: ``code`` (a prefix from ``choices``, a dash, six digits),
    ``choice`` (one of ``choices``), ``name`` (three words), ``decimal2``
    (two-decimal number in [lo, hi]), ``number`` (number in [lo, hi]),
    ``digit`` (0-9), ``recent_time`` (within ``seconds`` before ``base``),
    ``text`` (fixed ``length`` hex characters), ``generated_at`` (the row's
    generation time).
    """

    kind: str
    choices: tuple = ()
    lo: float = 0.0
    hi: float = 1.0
    seconds: int = 0
    length: int = 6
    keys: int | None = None
    cast: str | None = None
    base: str | None = None
    extra: dict = field(default_factory=dict)


def _hash(seed: int, name: str, row_id: Column, salt: str = "") -> Column:
    return F.xxhash64(F.lit(seed), F.lit(name + salt), row_id)


def _unit(h: Column) -> Column:
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def _pick(options, h: Column) -> Column:
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (F.pmod(h, F.lit(len(options))) + 1).cast("int"))


def field_expr(name: str, spec: Field, seed: int, row_id: Column, generated_at: Column) -> Column:
    h = _hash(seed, name, row_id)
    if spec.kind == "code":
        digits = F.pmod(h, F.lit(spec.keys or 1_000_000))
        out = F.concat(_pick(spec.choices, _hash(seed, name, row_id, "#prefix")), F.lit("-"),
                       F.lpad(digits.cast("string"), 6, "0"))
    elif spec.kind == "choice":
        out = _pick(spec.choices, h)
    elif spec.kind == "name":
        words = spec.choices or NAME_WORDS
        out = F.concat_ws(" ", *[_pick(words, _hash(seed, name, row_id, f"#{i}")) for i in range(3)])
    elif spec.kind == "decimal2":
        out = F.round(F.lit(spec.lo) + _unit(h) * F.lit(spec.hi - spec.lo), 2)
    elif spec.kind == "number":
        out = F.lit(spec.lo) + _unit(h) * F.lit(spec.hi - spec.lo)
    elif spec.kind == "digit":
        out = F.pmod(h, F.lit(10)).cast("int")
    elif spec.kind == "recent_time":
        base = F.lit(spec.base).cast("timestamp_ntz") if spec.base else generated_at
        back = F.pmod(h, F.lit(spec.seconds * 1000))
        out = F.timestamp_add("MILLISECOND", -back, base)
    elif spec.kind == "text":
        out = F.substring(F.sha2(h.cast("string"), 256), 1, spec.length)
    elif spec.kind == "generated_at":
        out = generated_at
    else:
        raise ValueError(f"unknown field kind {spec.kind!r}")
    return (out.cast(spec.cast) if spec.cast else out).alias(name)


def generate(spark: SparkSession, fields: dict[str, Field], *, rows: int | None = None, rate: int | None = None,
             seed: int = 0, start: str = "2024-03-04 09:30:00", num_partitions: int | None = None) -> DataFrame:
    """A table of ``rows`` rows, or a stream of ``rate`` rows per second, with the given fields."""
    if (rows is None) == (rate is None):
        raise ValueError("give exactly one of rows or rate")
    if rows is not None:
        base = spark.range(0, rows, numPartitions=num_partitions)
        row_id = F.col("id")
        # In a table, row i was generated at start + i / rate, one row per millisecond here.
        generated_at = F.timestamp_add("MILLISECOND", row_id, F.lit(start).cast("timestamp_ntz"))
    else:
        from tidemark.streaming.event_time import from_event_time

        base = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
        row_id = F.col("value")
        generated_at = from_event_time("timestamp")
    return base.select(*[field_expr(n, s, seed, row_id, generated_at) for n, s in fields.items()])


# The field sets the quote and tick feeds were generated with.
QUOTE_FIELDS = {
    "stock_code": Field("code", choices=("SZ", "SH", "BJ", "HK")),
    "stock_name": Field("name"),
    "currency_code": Field("choice", choices=("EUR", "USD", "GBP", "RMB")),
    "exchange": Field("choice", choices=("SZ", "SH", "BJ", "HK")),
    "yclose": Field("decimal2", lo=1, hi=150),
    "topen": Field("decimal2", lo=1, hi=150),
    "tmax": Field("decimal2", lo=1, hi=150),
    "tmin": Field("decimal2", lo=1, hi=150),
    "latest_price": Field("decimal2", lo=1, hi=150),
    "trading_volume": Field("digit"),
    "transaction_amount": Field("digit"),
    "trade_time": Field("recent_time", seconds=30),
    "trade_date": Field("recent_time", seconds=5),
}

TICK_FIELDS = {
    "stock_code": Field("code", choices=("SZ", "SH", "BJ", "HK")),
    "turnover": Field("decimal2", lo=1, hi=150),
    "market_count": Field("decimal2", lo=1, hi=150_000),
    "current_market_value": Field("decimal2", lo=1, hi=15_000),
    "trade_time": Field("recent_time", seconds=30),
    "trade_date": Field("recent_time", seconds=5),
}

RANGED_TICK_FIELDS = {
    "stock_code": Field("text", length=6),
    "turnover": Field("number", lo=1, hi=150),
    "market_count": Field("number", lo=1, hi=150_000),
    "current_market_value": Field("number", lo=1, hi=100_000),
    "trade_time": Field("generated_at"),
    "trade_date": Field("generated_at"),
}
