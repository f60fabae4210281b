"""Ordered results: the row order itself is part of the answer."""

from tidemark.plans import market, streams



def test_sorted_snapshots_are_in_time_then_price_order(spark, odd):
    rows = market.sorted_snapshots(spark, odd).collect()
    keys = [(r.trade_time is not None, r.trade_time, r.current_price is not None, r.current_price) for r in rows]
    keys = [(a, b if a else 0, c, d if c else 0) for a, b, c, d in keys]
    assert keys == sorted(keys)


def _level_keys(rows):
    # window start ascending, price descending with NULL last, code ascending with NULL first
    return [(r.window_start, r.current_price is None, -(r.current_price or 0), r.stock_code is not None, r.stock_code or "")
            for r in rows]


def test_minute_price_levels_are_in_level_order(spark, odd):
    for job in (market.minute_price_levels, market.minute_price_levels_exact):
        keys = _level_keys(job(spark, odd).collect())
        assert keys == sorted(keys) and len(keys) <= 1000


def test_streamed_top_levels_keep_level_order(spark, sf001):
    rows = streams.minute_price_levels_stream(spark, sf001).collect()
    assert _level_keys(rows) == sorted(_level_keys(rows))
    assert [tuple(r) for r in rows] == [tuple(r) for r in market.minute_price_levels(spark, sf001).collect()]


def test_sort_spreads_a_hot_tie_over_partitions(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.relational import sort_rows

    # A third of the rows share one sort key.
    df = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("t"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = sort_rows(df, F.col("t"))
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        values = [r["t"] for r in out.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert values == sorted(values) and len(values) == 30_000
    assert max(sizes) < 10_000 * 0.75


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    from tidemark.plans import calendar, market

    jobs = [market.minute_turnover_per_stock, market.daily_turnover_per_stock, calendar.tick_stamp_delays,
            calendar.order_period_bounds, calendar.order_hour_labels]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        # America/New_York changes to daylight saving time on 2024-03-10, inside the market tables' dates.
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([sorted(map(repr, job(spark, odd).collect())) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
