"""Hand-built cases with known results, NULL keys, zero baselines, ties and empty input."""

import datetime as dt
import json

import pytest
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import calendar as jobs
from tidemark.operators import levels, market, messages
from tidemark.sources import schemas

from conftest import as_bag

T = dt.datetime(2024, 3, 4, 9, 30)


def _ticks(spark, rows):
    data = [(i, code, turnover, None, None, T, stamp) for i, code, turnover, stamp in rows]
    return spark.createDataFrame(data, schemas.TICKS)


def test_volume_ratio_cases(spark):
    old = dt.datetime(2001, 1, 1)
    ticks = _ticks(spark, [
        (1, "A", 30.0, T), (2, "A", 90.0, old), (3, "A", 12.0, None), (4, "B", 60.0, T),
        (5, "C", 10.0, None), (6, None, 10.0, T), (7, "D", 0.0, T),
    ])
    keep = ("tick_id",)
    plain = dict(market.volume_ratio(ticks, keep=keep).collect())
    recent = dict(market.volume_ratio(ticks, keep=keep, recent_seconds=300).collect())
    scaled = dict(market.volume_ratio(ticks, keep=keep, recent_seconds=300, scale=5).collect())
    assert plain == {1: 300.0, 2: 900.0, 3: 120.0, 4: 1200.0, 5: None, 6: None, 7: None}
    assert recent == {1: 300.0, 2: 900.0, 3: None, 4: 1200.0, 5: None, 6: None, 7: None}
    assert scaled == {1: 60.0, 2: 180.0, 3: None, 4: 240.0, 5: None, 6: None, 7: None}


def test_volume_ratio_of_one_tick_alone(spark):
    ticks = _ticks(spark, [(1, "A", 30.0, T)])
    assert market.volume_ratio(ticks, keep=("tick_id",)).first()["volume_ratio"] == 1200.0


def test_streamed_tick_is_revised_when_its_stock_trades_again(spark):
    from tidemark.streaming.maintained import VolumeRatioState
    from tidemark.workspace import fresh_dir

    state = VolumeRatioState(f"{fresh_dir(spark, 'test-revision')}/state", schemas.TICKS)
    state.apply(_ticks(spark, [(1, "A", 30.0, T)]), 0)
    assert {r["tick_id"]: r["volume_ratio"] for r in state.result(spark).collect()} == {1: 1200.0}
    state.apply(_ticks(spark, [(2, "A", 90.0, dt.datetime(2001, 1, 1))]), 1)
    assert {r["tick_id"]: r["volume_ratio"] for r in state.result(spark).collect()} == {1: 300.0, 2: 900.0}
    # The sink keeps each batch's ratios as they were when written.
    assert sorted(r["volume_ratio"] for r in spark.read.parquet(state.sink_path).collect()) == [900.0, 1200.0]


def test_sector_spread_cases(spark):
    quotes = spark.createDataFrame(
        [("A", 10.0, 12.0, T), ("A", 10.0, 9.0, T), ("B", 15.0, 20.0, T), ("C", 1.0, 7.0, T)],
        "stock_code string, topen double, tmax double, trade_date timestamp_ntz",
    )
    assets = spark.createDataFrame([("A", "medical"), ("A", "medical"), ("B", "bank")], "stock_code string, asset string")

    def total(sector):
        return market.sector_spread(quotes, assets, sector=sector).first()["total"]

    assert total("medical") == 2.0
    assert total("bank") == 5.0
    assert total("fund") is None


def test_price_levels_cases(spark):
    rows = [("A", Decimal("10.2"), dt.datetime(2024, 3, 4, 9, 30, 5)),
            ("A", Decimal("10.2"), dt.datetime(2024, 3, 4, 9, 30, 20)),
            ("A", Decimal("10.4"), dt.datetime(2024, 3, 4, 9, 30, 59, 999000)),
            ("A", Decimal("10.5"), dt.datetime(2024, 3, 4, 9, 31))]
    exact = spark.createDataFrame(rows, schemas.SNAPSHOTS_EXACT)
    whole = exact.withColumn("current_price", F.col("current_price").cast("decimal(10,0)"))
    got = [(r.window_start.minute, r.current_price)
           for r in levels.top_price_levels(levels.window_price_levels(exact)).collect()]
    assert got == [(30, Decimal("10.4000")), (30, Decimal("10.2000")), (31, Decimal("10.5000"))]
    got = [(r.window_start.minute, r.current_price)
           for r in levels.top_price_levels(levels.window_price_levels(whole)).collect()]
    assert got == [(30, Decimal("10")), (31, Decimal("11"))]


def test_routing_cases(spark):
    # Made-up client messages for the test.
    values = ['{"data":"abcdefgh","client":"android"}', '{"data":"xyz","client":"ios"}', '{"data":null,"client":"ios"}',
              '{"data":"abcdefgh","client":"Android"}', '{"data":"abcdefgh","client":"web"}', '{"data":"abcdefgh"}',
              '{"data":"a"} trailing', '﻿{"data":"a"}', "", None, "null", "[1]", '{"data":"\\ud83d\\ude00 \\t😀中文字符x"}']
    df = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    decoded = messages.decoded_messages(df)
    assert sorted(r.msg_offset for r in decoded.collect()) == [0, 1, 2, 3, 4, 5, 12]
    assert sorted(r.msg_offset for r in messages.quarantined_messages(df).collect()) == [6, 7, 8, 9, 10, 11]
    routed = messages.trim_payload(decoded).withColumn("sink", messages.route_name()).where("sink is not null")
    got = {r.msg_offset: (r.sink, r.data) for r in routed.collect()}
    assert got == {0: ("sink_table1", "abcdef"), 1: ("sink_table2", "xyz"), 2: ("sink_table2", None)}
    trimmed = {r.msg_offset: r.data for r in messages.trim_payload(decoded).collect()}
    assert trimmed[12] == "😀 \t😀中文"
    encoded = {r.msg_offset: json.loads(r.value_json) for r in messages.encode(decoded).collect()}
    assert encoded[2] == {"data": None, "client": "ios"}
    assert encoded[5] == {"data": "abcdefgh", "client": None}


def test_range_pieces_documented_examples(spark):
    start = dt.date(2019, 2, 28)
    cases = [
        (dt.date(2019, 3, 5), "day", [("02-28", "02-28"), ("03-01", "03-01"), ("03-02", "03-02"), ("03-03", "03-03"),
                                      ("03-04", "03-04"), ("03-05", "03-05")]),
        (dt.date(2019, 3, 25), "week", [("02-28", "03-06"), ("03-07", "03-13"), ("03-14", "03-20"), ("03-21", "03-25")]),
        (dt.date(2019, 5, 25), "month", [("02-28", "02-28"), ("03-01", "03-31"), ("04-01", "04-30"), ("05-01", "05-25")]),
        (dt.date(2019, 2, 10), "month", []),
        (dt.date(2019, 5, 25), "quarter", []),
    ]
    for end, period, expected in cases:
        df = spark.createDataFrame([(start, end, period)], "s date, e date, period string")
        got = jobs.split_date_ranges(df, "s", "e", "period").orderBy("piece").collect()
        assert [(r.piece_start.strftime("%m-%d"), r.piece_end.strftime("%m-%d")) for r in got] == expected
    df = spark.createDataFrame([(start, dt.date(2020, 5, 25), "year")], "s date, e date, period string")
    got = jobs.split_date_ranges(df, "s", "e", "period").orderBy("piece").collect()
    assert [(str(r.piece_start), str(r.piece_end)) for r in got] == [
        ("2019-02-28", "2019-12-31"), ("2020-01-01", "2020-05-25")]


def test_calendar_cases(spark):
    t = dt.datetime(2021, 12, 12, 12, 3, 12)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    b = jobs.period_bounds(df, "t").first()
    assert (b.week_start, b.week_end) == (dt.datetime(2021, 12, 6), dt.datetime(2021, 12, 12, 23, 59, 59))
    assert (b.month_start, b.month_end) == (dt.datetime(2021, 12, 1), dt.datetime(2021, 12, 31, 23, 59, 59))
    assert (b.year_start, b.year_end) == (dt.datetime(2021, 1, 1), dt.datetime(2021, 12, 31, 23, 59, 59))
    assert jobs.weekday_labels(df, "t").first().weekday == "星期日"

    labels = spark.createDataFrame(
        [(dt.datetime(2022, 8, 25, 23),), (dt.datetime(2021, 12, 25),), (dt.datetime(2021, 12, 26),), (None,)],
        "send_time timestamp_ntz")
    got = [r.send_time_hour for r in jobs.hour_labels(labels, "send_time").collect()]
    assert got == ["2022_08_237_23", "2021_12_359_00", "2022_12_360_00", None]

    shifted = jobs.shift_times(spark.createDataFrame([(dt.datetime(2021, 1, 31),)], "t timestamp_ntz"), "t",
                               {"m": (1, "MONTH")}).first().m
    assert shifted == dt.datetime(2021, 2, 28)
    months = jobs.elapsed_units(spark.createDataFrame([(dt.datetime(2021, 1, 31),)], "t timestamp_ntz"), "t",
                                "2021-02-28 00:00:00").first()
    assert months.months == 0

    parts = spark.createDataFrame([(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 2, 3, 4)),
                                   (dt.datetime(2024, 1, 1, 0, 1, 15), dt.datetime(2024, 1, 1))],
                                  "a timestamp_ntz, b timestamp_ntz")
    got = [(r.total_seconds, r.days, r.hours, r.minutes, r.seconds) for r in jobs.elapsed_parts(parts, "a", "b").collect()]
    assert got == [(93784, 1, 2, 3, 4), (-75, 0, 0, -1, -15)]

    req = spark.createDataFrame([(2020, 2, dt.datetime(2024, 1, 31)), (None, 5, dt.datetime(2024, 1, 31)),
                                 (2020, 13, dt.datetime(2024, 1, 31))], "y int, m int, at timestamp_ntz")
    got = [(r.month_start, r.month_end, r.valid) for r in jobs.report_month_bounds(req, "y", "m", "at").collect()]
    assert got == [(dt.datetime(2020, 2, 1), dt.datetime(2020, 2, 29, 23, 59), True),
                   (dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 31, 23, 59), True),
                   (None, None, False)]
    spine = jobs.trailing_months(spark.createDataFrame([(dt.datetime(2024, 1, 31),)], "at timestamp_ntz"), "at")
    months = [r.month for r in spine.orderBy("months_back").collect()]
    assert months[0] == "2023-12" and months[-1] == "2023-01" and len(months) == 12

    texts = spark.createDataFrame([("2021-02-30",), ("2020-02-29",), ("",), (None,), ("2021/03/04",), (" 2021-03-04",)],
                                  "s string")
    got = [(r.start_date, r.start_valid) for r in jobs.parse_times(texts, "s", "start").collect()]
    assert got == [(None, False), (dt.date(2020, 2, 29), True), (None, False), (None, None), (None, False),
                   (None, False)]


def test_empty_input(spark):
    ticks = spark.createDataFrame([], schemas.TICKS)
    assert market.volume_ratio(ticks).count() == 0
    quotes = spark.createDataFrame([], schemas.QUOTES)
    assets = spark.createDataFrame([], schemas.ASSETS)
    assert market.sector_spread(quotes, assets).collect()[0]["total"] is None


def test_recent_ratio_sink_holds_one_double_column_of_the_returned_ratios(spark, odd):
    from pyspark.sql.types import DoubleType

    from tidemark.plans import market as market_jobs
    from tidemark.workspace import fresh_dir

    sink = f"{fresh_dir(spark, 'test-ratio-sink')}/sink"
    ratios = market_jobs.volume_ratio_recent(spark, odd, sink_dir=sink)
    written = spark.read.parquet(sink)
    assert [(f.name, f.dataType) for f in written.schema.fields] == [("volume_ratio", DoubleType())]
    assert ratios.count() == spark.read.parquet(f"{odd}/company_ticks.parquet").count()
    assert as_bag(written.collect()) == as_bag(ratios.select("volume_ratio").collect())


def test_equality_filter_is_case_sensitive_and_never_matches_null(spark):
    from tidemark.operators.relational import filter_equals, shared_view

    rows = [("SZ-1", "medical"), ("SZ-2", "Medical"), ("SZ-3", " medical"), ("SZ-4", None), (None, "medical")]
    df = spark.createDataFrame(rows, "stock_code string, asset string")
    assert sorted(r[0] or "" for r in filter_equals(df, asset="medical").collect()) == ["", "SZ-1"]
    assert filter_equals(df, asset="medical", stock_code="SZ-1").count() == 1
    view = shared_view(df.where(F.col("asset").isNotNull()), "listed_assets")
    assert as_bag(view.collect()) == as_bag(spark.table("listed_assets").collect())
    assert view.count() == 4


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("options", [{}, {"recent_seconds": 300}, {"mode": "elapsed", "as_of": "2024-03-29 15:00:00",
                                                                  "recent_seconds": 300}], ids=["plain", "recent", "elapsed"])
def test_salted_volume_ratio_equals_the_broadcast_one(spark, folder, options):
    from conftest import DATA_ROOT
    from tidemark.sources import tables

    ticks = tables.ticks(spark, f"{DATA_ROOT}/{folder}")
    broadcast = market.volume_ratio(ticks, **options)
    salted = market.volume_ratio(ticks, max_broadcast_rows=0, **options)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert as_bag(salted.collect()) == as_bag(broadcast.collect())


def test_hot_key_rows_spread_over_salts(spark):
    from tidemark.operators.joins import keyed_join

    # Made-up rows: key "H" holds most of them, "c<i>" one each, plus NULL keys.
    big = spark.range(2000).select(
        F.when(F.col("id") % 10 < 8, F.lit("H")).when(F.col("id") % 10 == 8, F.concat(F.lit("c"), F.col("id").cast("string")))
        .alias("k"), F.col("id").alias("v"))
    small = big.groupBy(F.col("k").alias("sk")).agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("top"))
    # "H" holds 1600 of 2000 rows: with 10 partitions of 200 rows it is split 8 ways; NULL keys 1 way.
    joined = keyed_join(big, small, "k", "sk", "n", max_broadcast_rows=0, partitions=10)
    assert joined.count() == 2000
    assert joined.where(F.col("k").isNull()).where(F.col("top").isNotNull()).count() == 0
    assert joined.where(F.col("k") == "H").agg(F.min("top"), F.max("top")).first() == (1997, 1997)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    spread = big.where(F.col("k") == "H").select(F.pmod(F.xxhash64("k", "v"), F.lit(8)).alias("s")).distinct().count()
    assert spread == 8


def test_broadcast_needs_both_row_and_byte_bounds(spark):
    from tidemark.operators.joins import checked_broadcast, measure

    # Made-up keys: two short codes and one very long one.
    df = spark.createDataFrame([("SZ-1", 1.0), ("SZ-2", 2.0), ("X" * 5000, None)], "k string, v double")
    rows, size = measure(df)
    assert rows == 3 and size == 3 * 32 + 4 + 4 + 5000

    def broadcast_marked(d):
        return "broadcast" in d._jdf.queryExecution().logical().toString().lower()

    assert broadcast_marked(checked_broadcast(df, materialize=False))
    assert not broadcast_marked(checked_broadcast(df, max_bytes=1000, materialize=False))
    assert not broadcast_marked(checked_broadcast(df, max_rows=2, materialize=False))


def test_shift_accepts_every_calendar_unit(spark):
    from tidemark.functions import calendar as cal

    t = dt.datetime(2020, 2, 29, 23, 30)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    cases = {
        (1, "HALF_DAYS"): dt.datetime(2020, 3, 1, 11, 30),
        (-2, "DECADES"): dt.datetime(2000, 2, 29, 23, 30),
        (1, "CENTURIES"): dt.datetime(2120, 2, 29, 23, 30),
        (-1, "MILLENNIA"): dt.datetime(1020, 2, 29, 23, 30),
        (1, "YEARS"): dt.datetime(2021, 2, 28, 23, 30),
        (3, "millis"): dt.datetime(2020, 2, 29, 23, 30, 0, 3000),
        (1, "QUARTER"): dt.datetime(2020, 5, 29, 23, 30),
    }
    row = df.select(*[cal.shift("t", n, u).alias(f"c{i}") for i, (n, u) in enumerate(cases)]).first()
    assert list(row) == list(cases.values())
    with pytest.raises(ValueError):
        cal.shift("t", 1, "NANOS")


def test_whole_units_between_in_long_and_short_units(spark):
    from tidemark.functions import calendar as cal

    df = spark.createDataFrame([(dt.datetime(2001, 3, 1, 6, 0), dt.datetime(2021, 2, 28, 17, 59))],
                               "a timestamp_ntz, b timestamp_ntz")
    units = ["DECADES", "YEAR", "MONTHS", "HALF_DAYS", "CENTURY"]
    row = df.select(*[cal.whole_units_between("b", "a", u).alias(u) for u in units]).first()
    assert row.asDict() == {"DECADES": 1, "YEAR": 19, "MONTHS": 239, "HALF_DAYS": 14_608, "CENTURY": 0}


def test_weekday_labels_in_both_languages(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 12, 12, 12, 3, 12),), (None,)], "t timestamp_ntz")
    zh = [r["weekday"] for r in jobs.weekday_labels(df, "t").collect()]
    en = [r["weekday"] for r in jobs.weekday_labels(df, "t", language="en").collect()]
    assert zh == ["星期日", None] and en == ["Sun", None]


def test_period_bounds_of_chosen_grains_as_text(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 12, 12, 12, 3, 12),)], "t timestamp_ntz")
    row = jobs.period_bounds(df, "t", grains=("week", "year"), pattern="yyyy-MM-dd HH:mm:ss").first().asDict()
    assert row == {"t": dt.datetime(2021, 12, 12, 12, 3, 12),
                   "week_start": "2021-12-06 00:00:00", "week_end": "2021-12-12 23:59:59",
                   "year_start": "2021-01-01 00:00:00", "year_end": "2021-12-31 23:59:59"}
    with pytest.raises(ValueError):
        jobs.period_bounds(df, "t", grains=("fortnight",))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_salted_sector_pairs_equal_the_broadcast_ones(spark, folder):
    from conftest import DATA_ROOT
    from tidemark.sources import tables

    quotes, assets = tables.quotes(spark, f"{DATA_ROOT}/{folder}"), tables.assets(spark, f"{DATA_ROOT}/{folder}")
    broadcast = market.sector_pairs(quotes, assets)
    salted = market.sector_pairs(quotes, assets, max_broadcast_rows=0)
    assert "_salt" in salted._jdf.queryExecution().executedPlan().toString()
    assert as_bag(salted.collect()) == as_bag(broadcast.collect())

