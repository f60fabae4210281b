"""Calendar jobs on tables: labels, parsing, shifts, differences, bounds and range splits.

Each job adds columns to (or expands the rows of) a DataFrame with native
expressions from :mod:`tidemark.functions.calendar`.  Jobs that would read
the clock take ``as_of``: a zoneless timestamp text, a Column, or ``None``
for the local clock of the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendar as cal
from tidemark.operators.relational import as_of_column


def format_times(df: DataFrame, col: str, patterns: dict[str, str]) -> DataFrame:
    """Add one text label of ``col`` per (name, pattern)."""
    return df.withColumns({name: cal.fmt(col, p) for name, p in patterns.items()})


def parse_times(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_date`` (strict ``yyyy-MM-dd``) and ``{prefix}_valid`` flags."""
    parsed = cal.parse_date_strict(col)
    return df.withColumn(f"{prefix}_date", parsed).withColumn(
        f"{prefix}_valid", cal.parse_flag(col, F.col(f"{prefix}_date"))
    )


def parse_times_as(df: DataFrame, col: str, prefix: str, patterns: tuple[str, ...]) -> DataFrame:
    """Add ``{prefix}_time``, the ``{prefix}_pattern`` that the text fits (the first, if several) and ``{prefix}_valid``."""
    times = [(cal.parse_time_strict(col, p), p) for p in patterns]
    fits = F.coalesce(*[F.when(t.isNotNull(), F.struct(t.alias("time"), F.lit(p).alias("pattern"))) for t, p in times])
    return df.withColumns({f"{prefix}_time": fits["time"], f"{prefix}_pattern": fits["pattern"],
                           f"{prefix}_valid": cal.parse_flag(col, fits)})


def stamp_load_time(df: DataFrame, patterns: dict[str, str], as_of=None) -> DataFrame:
    """Stamp every row with labels of the load clock ``as_of``."""
    clock = as_of_column(as_of)
    return df.withColumns({name: F.date_format(clock, p) for name, p in patterns.items()})


def shift_times(df: DataFrame, col: str, shifts: dict[str, tuple[int, str]]) -> DataFrame:
    """Add ``col`` moved by (n, unit) per output name; negative n moves back."""
    return df.withColumns({name: cal.shift(col, n, unit) for name, (n, unit) in shifts.items()})


def lookback_keys(df: DataFrame, clock_col: str, keys: dict[str, tuple[int, str, str]]) -> DataFrame:
    """Add 'N units ago' text keys: name -> (n, unit, pattern), from the clock column."""
    return df.withColumns(
        {name: cal.fmt(cal.shift(clock_col, -n, unit), p) for name, (n, unit, p) in keys.items()}
    )


def elapsed_units(df: DataFrame, start: str, as_of=None) -> DataFrame:
    """Absolute whole days, weeks, months and years between ``start`` and the clock."""
    clock = as_of_column(as_of)
    days = cal.whole_units_between(start, clock, "DAY")
    months = cal.whole_units_between(start, clock, "MONTH")
    return df.withColumns(
        {
            "days": days.cast("bigint"),
            "weeks": F.floor(days / 7).cast("bigint"),
            "months": months.cast("bigint"),
            "years": F.floor(months / 12).cast("bigint"),
        }
    )


def elapsed_parts(df: DataFrame, start: str, end: str) -> DataFrame:
    """Signed delay from ``start`` to ``end``: total seconds, then days, hours, minutes, seconds."""
    total = cal.seconds_between(start, end).cast("bigint")
    out = df.withColumn("total_seconds", total)
    parts = cal.elapsed_parts(F.col("total_seconds"))
    return out.withColumns({k: v.cast("bigint") for k, v in parts.items()})


def weekday_labels(df: DataFrame, col: str, name: str = "weekday", language: str = "zh") -> DataFrame:
    """Add the weekday of ``col``: its Chinese name (``zh``) or its short English name (``en``, Mon to Sun)."""
    if language == "zh":
        return df.withColumn(name, cal.weekday_name(col))
    if language == "en":
        return df.withColumn(name, F.date_format(F.col(col), "E"))
    raise ValueError(f"unknown weekday language {language!r}")


def period_bounds(df: DataFrame, col: str, grains: tuple[str, ...] = ("day", "week", "month", "year"),
                  pattern: str | None = None) -> DataFrame:
    """Add ``{grain}_start`` and ``{grain}_end`` for each grain, as times or, with ``pattern``, as text."""
    bounds = cal.period_bounds(col)
    unknown = set(grains) - {name.rsplit("_", 1)[0] for name in bounds}
    if unknown:
        raise ValueError(f"unknown grains {sorted(unknown)}")
    chosen = {name: c for name, c in bounds.items() if name.rsplit("_", 1)[0] in grains}
    if pattern is not None:
        chosen = {name: cal.fmt(c, pattern) for name, c in chosen.items()}
    return df.withColumns(chosen)


def report_month_bounds(df: DataFrame, year: str, month: str, clock: str) -> DataFrame:
    """Resolve (year, month) to the month's first minute and last minute.

    A NULL year or month means the calendar month before the clock's month;
    a month outside 1-12 gives NULL bounds and ``valid = false``.
    """
    y, m = F.col(year), F.col(month)
    missing = y.isNull() | m.isNull()
    in_range = m.between(1, 12) & y.between(1, 9999)
    first = (
        F.when(missing, cal.months_before(clock, 1))
        .when(in_range, F.make_date(y, m, F.lit(1)))
    )
    return df.withColumns(
        {
            "month_start": first.cast("timestamp_ntz"),
            "month_end": F.last_day(first).cast("timestamp_ntz") + F.expr("INTERVAL '23:59' HOUR TO MINUTE"),
            "valid": missing | in_range,
        }
    )


def trailing_months(df: DataFrame, clock: str, n: int = 12) -> DataFrame:
    """Expand each row into the ``n`` months before its clock month, newest first."""
    return df.withColumn("months_back", F.explode(F.sequence(F.lit(1), F.lit(n)))).withColumn(
        "month", F.date_format(cal.months_before(clock, F.col("months_back")), cal.MONTH_PATTERN)
    )


def split_date_ranges(df: DataFrame, start: str, end: str, period: str) -> DataFrame:
    """Expand each inclusive date range into numbered pieces by day, week, month or year.

    Weeks are seven-day blocks counted from the start; months and years are
    calendar ones.  Pieces are clipped to the range, so they tile it.  A
    range with start after end, a NULL bound or another period gives no row.
    """
    s, e, p = F.col(start), F.col(end), F.col(period)
    first = (
        F.when(p.isin("day", "week"), s)
        .when(p == "month", F.trunc(s, "month"))
        .when(p == "year", F.trunc(s, "year"))
    )
    seq = (
        F.when(p == "day", F.sequence(first, e, F.expr("INTERVAL 1 DAY")))
        .when(p == "week", F.sequence(first, e, F.expr("INTERVAL 7 DAYS")))
        .when(p == "month", F.sequence(first, e, F.expr("INTERVAL 1 MONTH")))
        .when(p == "year", F.sequence(first, e, F.expr("INTERVAL 1 YEAR")))
    )
    ok = s.isNotNull() & e.isNotNull() & (s <= e) & p.isin("day", "week", "month", "year")
    # An invalid range explodes a NULL, which gives no rows; with no filter to push down, bounds computed
    # by the caller (parsed text, say) are evaluated once.
    exploded = df.select("*", F.posexplode(F.when(ok, seq)).alias("piece", "_p"))
    piece_end = (
        F.when(p == "day", F.col("_p"))
        .when(p == "week", F.date_add("_p", 6))
        .when(p == "month", F.last_day("_p"))
        .otherwise(F.make_date(F.year("_p"), F.lit(12), F.lit(31)))
    )
    return exploded.withColumns(
        {"piece_start": F.greatest(F.col("_p"), s), "piece_end": F.least(piece_end, e)}
    ).drop("_p")


def register_hour_label_function(spark: SparkSession, name: str = "dateHour", pattern: str | None = None) -> str:
    """Register ``name(t TIMESTAMP_NTZ) -> STRING`` as a SQL function: the label in ``pattern``, by default the week-year hour label.

    The body is a SQL expression, so calls inline into the plan rather than
    running Python per row.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t TIMESTAMP_NTZ) RETURNS STRING "
        f"RETURN {cal.label_sql(pattern) if pattern else cal.WEEK_YEAR_HOUR_SQL}"
    )
    return name


def labels_by_pattern(df: DataFrame, time_col: str, patterns: tuple[str, ...], function_name: str = "dateHour") -> DataFrame:
    """Every row once per pattern, with ``pattern`` and the ``label`` that the SQL function gives when bound to it."""
    labels = []
    for i, pattern in enumerate(patterns):
        # The call is resolved here, so the next registration leaves it as it is.
        register_hour_label_function(df.sparkSession, function_name, pattern)
        df = df.withColumn(f"_label_{i}", F.expr(f"{function_name}({time_col})"))
        labels.append(F.struct(F.lit(pattern).alias("pattern"), F.col(f"_label_{i}").alias("label")))
    return df.select("*", F.inline(F.array(*labels))).drop(*[f"_label_{i}" for i in range(len(patterns))])


def hour_labels(df: DataFrame, time_col: str, out: str = "send_time_hour", function_name: str = "dateHour",
                view: str = "tidemark_hour_label_input") -> DataFrame:
    """Add ``out`` = function_name(time_col) through Spark SQL, as a user query would."""
    spark = df.sparkSession
    register_hour_label_function(spark, function_name)
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT *, {function_name}({time_col}) AS {out} FROM {view}")
