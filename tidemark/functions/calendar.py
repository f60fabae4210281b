"""Calendar column expressions: labels, parsing, shifts, differences and period bounds.

Every function returns a native Spark Column, so calendar work stays inside
whole-stage code generation; there is no Python per row.  Times are zoneless
(``TIMESTAMP_NTZ``), so no session time zone enters any result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The helper's standard text patterns.
DEFAULT_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = "yyyy-MM-dd"
TIME_PATTERN = "HH:mm:ss"
COMPACT_PATTERN = "yyyyMMddHHmmss"
DAY_PATTERN = "yyyyMMdd"
# Load-time label patterns.
MINUTE_COMPACT_PATTERN = "yyyyMMddHHmm"
MINUTE_PATTERN = "yyyy-MM-dd HH:mm"
MONTH_PATTERN = "yyyy-MM"
CLOCK_PATTERN = "HH:mm"
HOUR_PATTERN = "yyyy-MM-dd HH"
# Month without a leading zero, a hyphen, two-digit day (1-05).
MONTH_DAY_PATTERN = "M-dd"
# Calendar-year hour label: year, month, day of month, hour.
CALENDAR_HOUR_PATTERN = "yyyy_MM_dd_HH"

# Weekday names from Monday to Sunday, as the helper's lookup gives them.
WEEKDAY_NAMES_ZH = ["星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日"]

_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Pattern letters a label may hold: how each is printed, and the part of the time it prints.
LABEL_PARTS = {
    "yyyy": ("%04d", F.year),
    "MM": ("%02d", F.month),
    "M": ("%d", F.month),
    "dd": ("%02d", F.dayofmonth),
    "HH": ("%02d", F.hour),
    "mm": ("%02d", F.minute),
    "ss": ("%02d", F.second),
}


def _label_words(pattern: str) -> list[str]:
    """The pattern's runs of one letter, and the text between them."""
    words = [first + more or text for first, more, text in re.findall(r"([A-Za-z])(\1*)|([^A-Za-z]+)", pattern)]
    unknown = [w for w in words if w[0].isalpha() and w not in LABEL_PARTS]
    if unknown:
        raise ValueError(f"pattern {pattern!r} holds {unknown[0]!r}; labels take {', '.join(LABEL_PARTS)}")
    return words


def _printed(words: list[str]) -> str:
    return "".join(LABEL_PARTS[w][0] if w in LABEL_PARTS else w.replace("%", "%%") for w in words)


def fmt(c, pattern: str) -> Column:
    """Text label of a date or time; fractions of a second are dropped, never rounded.

    The label is printed from the time's own parts, so that a zoneless time
    keeps its hour whatever the session time zone is.
    """
    t = as_col(c)
    words = _label_words(pattern)
    parts = [LABEL_PARTS[w][1](t) for w in words if w in LABEL_PARTS]
    return F.when(t.isNotNull(), F.format_string(_printed(words), *parts))


def label_sql(pattern: str, time: str = "t") -> str:
    """The SQL expression of :func:`fmt` over the column or argument ``time``."""
    words = _label_words(pattern)
    parts = ", ".join(f"{LABEL_PARTS[w][1].__name__}({time})" for w in words if w in LABEL_PARTS)
    printed = _printed(words).replace("\\", "\\\\").replace("'", "\\'")
    return f"CASE WHEN {time} IS NOT NULL THEN format_string('{printed}'{', ' * bool(parts)}{parts}) END"


def week_year_hour_label(c) -> Column:
    """``W_MM_D_HH``: week-based year, month, day of year (two digits at least), hour.

    Weeks run Sunday to Saturday and W is the calendar year of the Saturday
    that ends the week, so 2021-12-26 00:00 is ``2022_12_360_00``.
    """
    t = as_col(c)
    saturday = F.date_add(F.to_date(t), F.lit(7) - F.dayofweek(t))
    label = F.format_string("%d_%02d_%02d_%02d", F.year(saturday), F.month(t), F.dayofyear(t), F.hour(t))
    return F.when(t.isNotNull(), label)


# The same label as a SQL function body over an argument ``t``.
WEEK_YEAR_HOUR_SQL = (
    "CASE WHEN t IS NOT NULL THEN format_string('%d_%02d_%02d_%02d', "
    "year(date_add(to_date(t), 7 - dayofweek(t))), month(t), dayofyear(t), hour(t)) END"
)


def weekday_name(c) -> Column:
    """Chinese weekday name; ``weekday()`` counts from Monday = 0."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_ZH])
    t = as_col(c)
    return F.when(t.isNotNull(), F.element_at(names, F.weekday(t) + 1))


def parse_date_strict(text) -> Column:
    """Date of a ``yyyy-MM-dd`` text, or NULL when it is not exactly a real calendar date."""
    t = as_col(text)
    return F.when(t.rlike(_ISO_DATE_TEXT), F.try_to_date(t, DATE_PATTERN))


def parse_time_strict(text, pattern: str) -> Column:
    """Zoneless time of a text that is exactly ``pattern``, at 00:00:00 if it has no time; NULL for any other text.

    The pattern takes the fixed-width parts of :data:`LABEL_PARTS`.  The time
    is made from the text's own digits, so no session time zone moves it.
    """
    t, form, places, at = as_col(text), "", {}, 1
    for word in _label_words(pattern):
        if word == "M":
            raise ValueError(f"pattern {pattern!r} holds 'M', which has no fixed width")
        places[word] = F.substring(t, at, len(word)).try_cast("int")
        at += len(word)
        form += {"yyyy": "(?!0000)[0-9]{4}", "ss": "[0-5][0-9]"}.get(word, "[0-9]{2}" if word in LABEL_PARTS else re.escape(word))
    parts = [places.get(word, F.lit(default)) for word, default in
             (("yyyy", 1970), ("MM", 1), ("dd", 1), ("HH", 0), ("mm", 0), ("ss", 0))]
    return F.when(t.rlike(rf"\A{form}\z"), F.call_function("try_make_timestamp_ntz", *parts))


def parse_flag(text, parsed) -> Column:
    """NULL for NULL text, false when present text fails, true when it parses."""
    return F.when(as_col(text).isNotNull(), as_col(parsed).isNotNull())


# Units Spark adds natively, and longer or shorter calendar units as multiples of one of them.
SPARK_UNITS = ("YEAR", "QUARTER", "MONTH", "WEEK", "DAY", "HOUR", "MINUTE", "SECOND", "MILLISECOND", "MICROSECOND")
UNIT_MULTIPLES = {"HALF_DAY": (12, "HOUR"), "DECADE": (10, "YEAR"), "CENTURY": (100, "YEAR"),
                  "MILLENNIUM": (1000, "YEAR")}
# Plural and short spellings of the units.
UNIT_SPELLINGS = {"MICROS": "MICROSECOND", "MILLIS": "MILLISECOND", "SECONDS": "SECOND", "MINUTES": "MINUTE",
                  "HOURS": "HOUR", "HALF_DAYS": "HALF_DAY", "DAYS": "DAY", "WEEKS": "WEEK", "MONTHS": "MONTH",
                  "QUARTERS": "QUARTER", "YEARS": "YEAR", "DECADES": "DECADE", "CENTURIES": "CENTURY",
                  "MILLENNIA": "MILLENNIUM"}


def spark_unit(n: int, unit: str) -> tuple[int, str]:
    """(count, Spark unit) equal to ``n`` of ``unit``; nanoseconds are finer than Spark keeps and are refused."""
    name = unit.strip().upper()
    name = UNIT_SPELLINGS.get(name, name)
    if name in UNIT_MULTIPLES:
        factor, base = UNIT_MULTIPLES[name]
        return n * factor, base
    if name not in SPARK_UNITS:
        raise ValueError(f"unsupported time unit {unit!r}")
    return n, name


def shift(c, n: int, unit: str) -> Column:
    """Move a time by ``n`` units; calendar units clamp the day to the month's end."""
    count, base = spark_unit(n, unit)
    return F.timestamp_add(base, F.lit(count), as_col(c))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, the fraction truncated toward zero."""
    return F.timestamp_diff("SECOND", as_col(start), as_col(end))


def elapsed_parts(total_seconds) -> dict[str, Column]:
    """Signed days, hours, minutes, seconds of a duration; div truncates, rem keeps the sign."""
    s = as_col(total_seconds)
    return {
        "days": _div(s, 86400),
        "hours": _div(s % 86400, 3600),
        "minutes": _div(s % 3600, 60),
        "seconds": s % 60,
    }


def _div(c: Column, d: int) -> Column:
    # Integral division truncating toward zero, as Java's long division does.
    return F.when(c >= 0, F.floor(c / d)).otherwise(F.ceil(c / d)).cast("bigint")


def whole_units_between(a, b, unit: str) -> Column:
    """Absolute whole ``unit``s (any unit :func:`shift` takes) from the earlier to the later time.

    Months count calendar months less one when the later time's day of month
    and time of day fall before the earlier's, so 2021-01-31 to 2021-02-28
    is 0 months.  Half-days, decades, centuries and millennia are whole
    multiples of hours or years.  A missing time gives NULL.
    """
    factor, base = spark_unit(1, unit)
    both = as_col(a).isNotNull() & as_col(b).isNotNull()
    lo = F.when(both, F.least(as_col(a), as_col(b)))
    hi = F.when(both, F.greatest(as_col(a), as_col(b)))
    diff = F.timestamp_diff(base, lo, hi)
    return diff if factor == 1 else F.floor(diff / F.lit(factor)).cast("bigint")


def day_start(c) -> Column:
    return F.to_date(as_col(c)).cast("timestamp_ntz")


def end_of_day(d: Column) -> Column:
    """23:59:59 of a date, in whole seconds."""
    return d.cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")


def period_bounds(c) -> dict[str, Column]:
    """First and last second of the day, Monday-based week, month and year holding ``c``."""
    d = F.to_date(as_col(c))
    monday = F.date_sub(d, F.weekday(d))
    month = F.trunc(d, "month")
    year = F.trunc(d, "year")
    return {
        "day_start": d.cast("timestamp_ntz"),
        "day_end": end_of_day(d),
        "week_start": monday.cast("timestamp_ntz"),
        "week_end": end_of_day(F.date_add(monday, 6)),
        "month_start": month.cast("timestamp_ntz"),
        "month_end": end_of_day(F.last_day(d)),
        "year_start": year.cast("timestamp_ntz"),
        "year_end": end_of_day(F.make_date(F.year(d), F.lit(12), F.lit(31))),
    }


def months_before(c, k) -> Column:
    """First day of the calendar month ``k`` months before the month of ``c``."""
    back = F.lit(-k) if isinstance(k, int) else -as_col(k)
    return F.add_months(F.trunc(F.to_date(as_col(c)), "month"), back)
