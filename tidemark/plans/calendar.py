"""Calendar jobs over the order and report-request tables.

Labels, parses, shifts, differences, period bounds, month spines and
date-range splits, as table jobs.  Reference SQL (DuckDB dialect) sits
beside a job wherever SQL can state its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import calendar as cal
from tidemark.operators import calendar as jobs
from tidemark.operators.relational import as_of_column
from tidemark.sources import tables

# Report clock: the close of the last trading session the tables cover.
REPORT_CLOCK = "2024-03-29 15:00:00"


def order_hour_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its send time's week-year hour label, through the SQL function dateHour."""
    return jobs.hour_labels(tables.orders(spark, tables_dir), "send_time")


ORDER_HOUR_LABELS_SQL = """
SELECT order_no, timezone, send_time,
       printf('%d_%02d_%02d_%02d',
              year(CAST(send_time AS DATE) + CAST(6 - dayofweek(send_time) AS INTEGER)),
              month(send_time), dayofyear(send_time), hour(send_time)) AS send_time_hour
FROM trade_orders
"""


def order_calendar_hour_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its send time's calendar hour label, yyyy_MM_dd_HH."""
    o = tables.orders(spark, tables_dir)
    return o.withColumn("send_time_hour", cal.fmt("send_time", cal.CALENDAR_HOUR_PATTERN))


ORDER_CALENDAR_HOUR_LABELS_SQL = """
SELECT order_no, timezone, send_time, strftime(send_time, '%Y_%m_%d_%H') AS send_time_hour FROM trade_orders
"""


def order_time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's send time in the five standard patterns."""
    o = tables.orders(spark, tables_dir).select("order_no", "send_time")
    return jobs.format_times(
        o,
        "send_time",
        {
            "label_default": cal.DEFAULT_PATTERN,
            "label_date": cal.DATE_PATTERN,
            "label_time": cal.TIME_PATTERN,
            "label_compact": cal.COMPACT_PATTERN,
            "label_day": cal.DAY_PATTERN,
        },
    )


ORDER_TIME_LABELS_SQL = """
SELECT order_no, send_time,
  strftime(send_time, '%Y-%m-%d %H:%M:%S') AS label_default, strftime(send_time, '%Y-%m-%d') AS label_date,
  strftime(send_time, '%H:%M:%S') AS label_time, strftime(send_time, '%Y%m%d%H%M%S') AS label_compact,
  strftime(send_time, '%Y%m%d') AS label_day
FROM trade_orders
"""


def request_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range bounds typed as dates, each flagged when it fails to parse."""
    r = tables.requests(spark, tables_dir).select("request_id", "start_text", "end_text")
    r = jobs.parse_times(jobs.parse_times(r, "start_text", "start"), "end_text", "end")
    return r.select("request_id", "start_date", "end_date", "start_valid", "end_valid")


REQUEST_DATE_PARSE_SQL = """
WITH p AS (
  SELECT request_id, start_text, end_text,
    CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_text AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_text AS DATE) END AS end_date
  FROM report_requests)
SELECT request_id, start_date, end_date,
  CASE WHEN start_text IS NULL THEN NULL ELSE start_date IS NOT NULL END AS start_valid,
  CASE WHEN end_text IS NULL THEN NULL ELSE end_date IS NOT NULL END AS end_valid
FROM p
"""

# Patterns in which users type the bounds of a report.
REQUEST_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "yyyyMMddHHmmss", "yyyyMMdd", "yyyy/MM/dd")


def request_time_parse(spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] = REQUEST_PATTERNS) -> DataFrame:
    """Range bounds typed as times under the given patterns, each flagged when it fits none."""
    r = tables.requests(spark, tables_dir).select("request_id", "start_text", "end_text")
    r = jobs.parse_times_as(jobs.parse_times_as(r, "start_text", "start", patterns), "end_text", "end", patterns)
    return r.drop("start_text", "end_text")


REQUEST_TIME_PARSE_SQL = """
WITH patterns(pattern, form) AS (VALUES
  ('yyyy-MM-dd HH:mm:ss', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), ('yyyy-MM-dd', '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
  ('yyyyMMddHHmmss', '[0-9]{14}'), ('yyyyMMdd', '[0-9]{8}'), ('yyyy/MM/dd', '[0-9]{4}/[0-9]{2}/[0-9]{2}')),
texts AS (SELECT start_text AS bound FROM report_requests UNION SELECT end_text FROM report_requests),
times AS (
  SELECT * FROM (
    SELECT bound, pattern, try_strptime(rpad(regexp_replace(bound, '[^0-9]', '', 'g'), 14, '0'), '%Y%m%d%H%M%S') AS time
    FROM texts JOIN patterns ON regexp_full_match(bound, form))
  WHERE time IS NOT NULL)
SELECT request_id, s.time AS start_time, s.pattern AS start_pattern,
       CASE WHEN start_text IS NOT NULL THEN s.time IS NOT NULL END AS start_valid,
       e.time AS end_time, e.pattern AS end_pattern, CASE WHEN end_text IS NOT NULL THEN e.time IS NOT NULL END AS end_valid
FROM report_requests LEFT JOIN times s ON start_text = s.bound LEFT JOIN times e ON end_text = e.bound
"""


def load_time_stamps(spark: SparkSession, tables_dir: str, as_of: str = REPORT_CLOCK) -> DataFrame:
    """Every order stamped with labels of the load clock ``as_of``."""
    o = tables.orders(spark, tables_dir).select("order_no")
    return jobs.stamp_load_time(
        o,
        {
            "load_time": cal.DEFAULT_PATTERN,
            "load_minute": cal.MINUTE_COMPACT_PATTERN,
            "load_date": cal.DATE_PATTERN,
            "load_hm": cal.MINUTE_PATTERN,
            "load_month": cal.MONTH_PATTERN,
            "load_clock": cal.CLOCK_PATTERN,
            "load_clock_s": cal.TIME_PATTERN,
        },
        as_of,
    )


LOAD_TIME_STAMPS_SQL = """
SELECT order_no, '2024-03-29 15:00:00' AS load_time, '202403291500' AS load_minute, '2024-03-29' AS load_date,
  '2024-03-29 15:00' AS load_hm, '2024-03' AS load_month, '15:00' AS load_clock, '15:00:00' AS load_clock_s
FROM trade_orders
"""


def shifted_send_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send times moved by a month, a year, 36 hours and 90 minutes."""
    o = tables.orders(spark, tables_dir).select("order_no", "send_time")
    return jobs.shift_times(
        o,
        "send_time",
        {
            "plus_1_month": (1, "MONTH"),
            "minus_1_year": (-1, "YEAR"),
            "plus_36_hours": (36, "HOUR"),
            "minus_90_minutes": (-90, "MINUTE"),
        },
    )


SHIFTED_SEND_TIMES_SQL = """
SELECT order_no, send_time, send_time + INTERVAL 1 MONTH AS plus_1_month, send_time - INTERVAL 1 YEAR AS minus_1_year,
  send_time + INTERVAL 36 HOUR AS plus_36_hours, send_time - INTERVAL 90 MINUTE AS minus_90_minutes
FROM trade_orders
"""


def lookback_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'N minutes, hours or days ago' keys of each request, its request time as the clock."""
    r = tables.requests(spark, tables_dir).select("request_id", "requested_at")
    out = jobs.lookback_keys(
        r,
        "requested_at",
        {
            "minutes_5_ago": (5, "MINUTE", cal.DEFAULT_PATTERN),
            "hours_2_ago": (2, "HOUR", cal.HOUR_PATTERN),
            "days_7_ago": (7, "DAY", cal.DATE_PATTERN),
            "days_7_ago_md": (7, "DAY", cal.MONTH_DAY_PATTERN),
        },
    )
    return out.drop("requested_at")


LOOKBACK_KEYS_SQL = """
SELECT request_id, strftime(requested_at - INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M:%S') AS minutes_5_ago,
  strftime(requested_at - INTERVAL 2 HOUR, '%Y-%m-%d %H') AS hours_2_ago,
  strftime(requested_at - INTERVAL 7 DAY, '%Y-%m-%d') AS days_7_ago,
  strftime(requested_at - INTERVAL 7 DAY, '%-m-%d') AS days_7_ago_md
FROM report_requests
"""


def order_age_units(spark: SparkSession, tables_dir: str, as_of: str = REPORT_CLOCK) -> DataFrame:
    """Whole days, weeks, months and years between each send time and the report clock."""
    o = tables.orders(spark, tables_dir).select("order_no", "send_time")
    return jobs.elapsed_units(o, "send_time", as_of)


ORDER_AGE_UNITS_SQL = """
WITH b AS (
  SELECT order_no, send_time,
         CASE WHEN send_time IS NOT NULL THEN least(send_time, TIMESTAMP '2024-03-29 15:00:00') END AS lo,
         CASE WHEN send_time IS NOT NULL THEN greatest(send_time, TIMESTAMP '2024-03-29 15:00:00') END AS hi FROM trade_orders),
d AS (
  SELECT *, CAST(floor(epoch_us(hi - lo) / 86400000000) AS BIGINT) AS days,
    (year(hi) * 12 + month(hi)) - (year(lo) * 12 + month(lo))
      - CASE WHEN strftime(hi, '%d%H%M%S') || lpad(CAST(microsecond(hi) % 1000000 AS VARCHAR), 6, '0')
                < strftime(lo, '%d%H%M%S') || lpad(CAST(microsecond(lo) % 1000000 AS VARCHAR), 6, '0')
             THEN 1 ELSE 0 END AS months
  FROM b)
SELECT order_no, send_time, days, days // 7 AS weeks, CAST(months AS BIGINT) AS months, CAST(months // 12 AS BIGINT) AS years FROM d
"""


def tick_stamp_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed delay from each tick's event time to its feed stamp, split into parts."""
    t = tables.ticks(spark, tables_dir).select("tick_id", "trade_time", "trade_date")
    return jobs.elapsed_parts(t, "trade_time", "trade_date").select(
        "tick_id", "total_seconds", "days", "hours", "minutes", "seconds"
    )


TICK_STAMP_DELAYS_SQL = """
WITH s AS (SELECT tick_id, CAST(trunc(epoch_us(trade_date - trade_time) / 1000000.0) AS BIGINT) AS total_seconds FROM company_ticks)
SELECT tick_id, total_seconds,
  CAST(trunc(total_seconds / 86400.0) AS BIGINT) AS days,
  CAST(trunc((total_seconds % 86400) / 3600.0) AS BIGINT) AS hours,
  CAST(trunc((total_seconds % 3600) / 60.0) AS BIGINT) AS minutes,
  total_seconds % 60 AS seconds
FROM s
"""


def order_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the Chinese weekday name of its send date."""
    o = tables.orders(spark, tables_dir).select("order_no", "send_time")
    return jobs.weekday_labels(o, "send_time")


_WEEKDAY_SQL = "list_extract(['星期一','星期二','星期三','星期四','星期五','星期六','星期日'], isodow(send_time))"

ORDER_WEEKDAYS_SQL = f"""
SELECT order_no, send_time, {_WEEKDAY_SQL} AS weekday FROM trade_orders
"""


def monthly_order_counts(spark: SparkSession, tables_dir: str, as_of: str = REPORT_CLOCK, n: int = 12) -> DataFrame:
    """Distinct orders in each of the ``n`` months before the report month, empty months as 0."""
    clock = as_of_column(as_of)
    first = cal.months_before(clock, n).cast("timestamp_ntz")
    end = F.trunc(F.to_date(clock), "month").cast("timestamp_ntz")
    o = tables.orders(spark, tables_dir)
    counts = (
        o.where((F.col("send_time") >= first) & (F.col("send_time") < end))
        .groupBy(F.date_format("send_time", cal.MONTH_PATTERN).alias("month"))
        .agg(F.countDistinct("order_no").alias("orders"))
    )
    # The twelve-row month spine is bounded by n, so broadcasting it is safe.
    spine = spark.range(1, n + 1).select(F.col("id").cast("int").alias("months_back")).withColumn(
        "month", F.date_format(cal.months_before(clock, F.col("months_back")), cal.MONTH_PATTERN)
    )
    return (
        F.broadcast(spine)
        .join(counts, "month", "left")
        .select("month", "months_back", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    )


MONTHLY_ORDER_COUNTS_SQL = """
WITH spine AS (
  SELECT CAST(k AS INTEGER) AS months_back,
         strftime(date_trunc('month', TIMESTAMP '2024-03-29 15:00:00') - k * INTERVAL 1 MONTH, '%Y-%m') AS month
  FROM range(1, 13) t(k)),
c AS (SELECT strftime(send_time, '%Y-%m') AS month, COUNT(DISTINCT order_no) AS orders FROM trade_orders
      WHERE send_time IS NOT NULL GROUP BY 1)
SELECT s.month, s.months_back, CAST(COALESCE(c.orders, 0) AS BIGINT) AS orders FROM spine s LEFT JOIN c ON s.month = c.month
"""


def orders_per_hour_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per week-year hour label."""
    o = tables.orders(spark, tables_dir).where(F.col("send_time").isNotNull())
    return o.groupBy(cal.week_year_hour_label("send_time").alias("send_time_hour")).agg(
        F.countDistinct("order_no").alias("orders")
    )


ORDERS_PER_HOUR_LABEL_SQL = """
SELECT printf('%d_%02d_%02d_%02d',
              year(CAST(send_time AS DATE) + CAST(6 - dayofweek(send_time) AS INTEGER)),
              month(send_time), dayofyear(send_time), hour(send_time)) AS send_time_hour,
       COUNT(DISTINCT order_no)::BIGINT AS orders
FROM trade_orders WHERE send_time IS NOT NULL GROUP BY 1
"""


def orders_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per weekday, named in Chinese."""
    o = tables.orders(spark, tables_dir).where(F.col("send_time").isNotNull())
    return o.groupBy(cal.weekday_name("send_time").alias("weekday")).agg(F.countDistinct("order_no").alias("orders"))


ORDERS_PER_WEEKDAY_SQL = f"""
SELECT {_WEEKDAY_SQL} AS weekday, COUNT(DISTINCT order_no)::BIGINT AS orders
FROM trade_orders WHERE send_time IS NOT NULL GROUP BY 1
"""


def order_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last second of the day, week, month and year holding each send time."""
    o = tables.orders(spark, tables_dir).select("order_no", "send_time")
    return jobs.period_bounds(o, "send_time")


ORDER_PERIOD_BOUNDS_SQL = """
WITH d AS (SELECT order_no, send_time, CAST(send_time AS DATE) AS day FROM trade_orders)
SELECT order_no, send_time,
  CAST(day AS TIMESTAMP) AS day_start, CAST(day AS TIMESTAMP) + INTERVAL '23:59:59' AS day_end,
  CAST(date_trunc('week', day) AS TIMESTAMP) AS week_start,
  CAST(date_trunc('week', day) AS TIMESTAMP) + INTERVAL 6 DAY + INTERVAL '23:59:59' AS week_end,
  CAST(date_trunc('month', day) AS TIMESTAMP) AS month_start,
  CAST(last_day(day) AS TIMESTAMP) + INTERVAL '23:59:59' AS month_end,
  CAST(date_trunc('year', day) AS TIMESTAMP) AS year_start,
  CAST(make_date(year(day), 12, 31) AS TIMESTAMP) + INTERVAL '23:59:59' AS year_end
FROM d
"""


def request_month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's reporting month resolved to its bounds, by default the month before the request."""
    r = tables.requests(spark, tables_dir)
    return jobs.report_month_bounds(r, "report_year", "report_month", "requested_at").select(
        "request_id", "month_start", "month_end", "valid"
    )


REQUEST_MONTH_BOUNDS_SQL = """
WITH m AS (
  SELECT request_id,
    CASE WHEN report_year IS NULL OR report_month IS NULL
           THEN CAST(date_trunc('month', requested_at) - INTERVAL 1 MONTH AS DATE)
         WHEN report_month BETWEEN 1 AND 12 THEN make_date(report_year, report_month, 1) END AS first,
    (report_year IS NULL OR report_month IS NULL OR report_month BETWEEN 1 AND 12) AS valid
  FROM report_requests)
SELECT request_id, CAST(first AS TIMESTAMP) AS month_start,
       CAST(last_day(first) AS TIMESTAMP) + INTERVAL '23:59:00' AS month_end, valid
FROM m
"""


def trailing_month_spine(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Each request expanded into the ``n`` months before its request month, newest first."""
    r = tables.requests(spark, tables_dir).select("request_id", "requested_at")
    return jobs.trailing_months(r, "requested_at", n).select(
        "request_id", F.col("months_back").cast("int"), "month"
    )


TRAILING_MONTH_SPINE_SQL = """
SELECT request_id, CAST(k AS INTEGER) AS months_back,
       strftime(date_trunc('month', requested_at) - k * INTERVAL 1 MONTH, '%Y-%m') AS month
FROM report_requests, range(1, 13) t(k)
"""


def request_range_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's date range split into pieces of its period."""
    r = tables.requests(spark, tables_dir).select("request_id", "start_text", "end_text", "period")
    r = r.withColumns(
        {"_start": cal.parse_date_strict("start_text"), "_end": cal.parse_date_strict("end_text")}
    )
    return jobs.split_date_ranges(r, "_start", "_end", "period").select(
        "request_id", F.col("piece").cast("int"), "piece_start", "piece_end"
    )


REQUEST_RANGE_PIECES_SQL = """
WITH p AS (
  SELECT request_id, period,
    CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_text AS DATE) END AS s,
    CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_text AS DATE) END AS e
  FROM report_requests),
v AS (SELECT * FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
days AS (
  SELECT request_id, CAST(k AS INTEGER) AS piece, CAST(s + CAST(k AS INTEGER) AS DATE) AS piece_start,
         CAST(s + CAST(k AS INTEGER) AS DATE) AS piece_end
  FROM v, range(0, (e - s) + 1) r(k) WHERE period = 'day'),
weeks AS (
  SELECT request_id, CAST(k AS INTEGER) AS piece, CAST(s + CAST(7 * k AS INTEGER) AS DATE) AS piece_start,
         least(CAST(s + CAST(7 * k + 6 AS INTEGER) AS DATE), e) AS piece_end
  FROM v, range(0, (e - s) // 7 + 1) r(k) WHERE period = 'week'),
months AS (
  SELECT request_id, CAST(k AS INTEGER) AS piece,
         greatest(CAST(date_trunc('month', s) + k * INTERVAL 1 MONTH AS DATE), s) AS piece_start,
         least(last_day(CAST(date_trunc('month', s) + k * INTERVAL 1 MONTH AS DATE)), e) AS piece_end
  FROM v, range(0, (year(e) * 12 + month(e)) - (year(s) * 12 + month(s)) + 1) r(k) WHERE period = 'month'),
years AS (
  SELECT request_id, CAST(k AS INTEGER) AS piece,
         greatest(make_date(CAST(year(s) + k AS INTEGER), 1, 1), s) AS piece_start,
         least(make_date(CAST(year(s) + k AS INTEGER), 12, 31), e) AS piece_end
  FROM v, range(0, year(e) - year(s) + 1) r(k) WHERE period = 'year')
SELECT * FROM days UNION ALL SELECT * FROM weeks UNION ALL SELECT * FROM months UNION ALL SELECT * FROM years
"""


def order_counts_by_pattern(spark: SparkSession, tables_dir: str,
                            patterns: tuple[str, ...] = (cal.HOUR_PATTERN, cal.DATE_PATTERN, cal.MONTH_PATTERN)) -> DataFrame:
    """Distinct orders per hour, day and month of their send time in one report, labelled by the SQL function dateHour."""
    orders = tables.orders(spark, tables_dir).where(F.col("order_no").isNotNull() & F.col("send_time").isNotNull())
    labelled = jobs.labels_by_pattern(orders, "send_time", patterns)
    # Distinct first, so that a month's orders are spread over all tasks.
    return labelled.select("pattern", "label", "order_no").distinct().groupBy("pattern", "label").agg(
        F.count(F.lit(1)).alias("orders"))


ORDER_COUNTS_BY_PATTERN_SQL = """
WITH labelled AS (
  SELECT order_no, UNNEST(['yyyy-MM-dd HH', 'yyyy-MM-dd', 'yyyy-MM']) AS pattern,
         UNNEST([strftime(send_time, '%Y-%m-%d %H'), strftime(send_time, '%Y-%m-%d'), strftime(send_time, '%Y-%m')]) AS label
  FROM trade_orders WHERE order_no IS NOT NULL AND send_time IS NOT NULL)
SELECT pattern, label, COUNT(DISTINCT order_no)::BIGINT AS orders FROM labelled GROUP BY 1, 2
"""
