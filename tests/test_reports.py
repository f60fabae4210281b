"""Daily reports against plain Python versions and hand-written rows."""

import collections
import datetime as dt
import json
import re

import pytest

from tidemark.operators import reports
from tidemark.plans import reports as jobs
from tidemark.sources import schemas
from tidemark.workspace import fresh_dir

from conftest import DATA_ROOT, as_bag, duck

T = dt.datetime(2024, 3, 4, 10)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_attention_equals_a_plain_count(spark, folder):
    con = duck(f"{DATA_ROOT}/{folder}")
    ticks = con.execute("SELECT DISTINCT ON (tick_id) stock_code, CAST(trade_time AS DATE), turnover FROM company_ticks").fetchall()
    turnover, named = collections.Counter(), collections.defaultdict(list)
    for code, day, value in ticks:
        turnover[code, day] += value or 0
    for value, time, key in con.execute("SELECT value, msg_time, msg_key FROM app_messages").fetchall():
        try:
            data = json.loads(value)["data"]
        except (TypeError, KeyError, ValueError):
            continue
        for code in set(re.findall(reports.NAMED_STOCK, data)) if isinstance(data, str) else ():
            named[code, time.date()].append(key)
    want = [(*at, len(keys), len(set(keys) - {None}), float(turnover[at])) for at, keys in named.items()]
    assert as_bag(jobs.stock_attention_report(spark, f"{DATA_ROOT}/{folder}").collect()) == as_bag(want)


def test_only_whole_codes_in_string_data_name_a_stock(spark):
    # Made-up messages.
    values = ['{"data": "SZ-300917,SZ-300917 and HK-000001"}', '{"data": "xSZ-300917 SZ-3009170 sz-300917"}', '{"data": ["SZ-300917"]}',
              '{"data": {"a": "SZ-300917"}}', '{"data": "SH-600000股BJ-123456"}', '{"text": "SZ-300917"}', 'SZ-300917', None,
              '{"data": "\\u0053Z-300917", "client": 5}', '{"data": "SZ-300917"} x', '{"data": 7}', '{"data": null}']
    rows = [(0, i, T, None if i % 2 else "k", v) for i, v in enumerate(values)]
    ticks = spark.createDataFrame([(1, "SZ-300917", 5.0, None, None, T, None)] * 2 + [(2, "SZ-300917", None, None, None, T, None)], schemas.TICKS)
    got = reports.stock_attention_report(spark.createDataFrame(rows, schemas.MESSAGES), ticks)
    assert {r.stock_code: tuple(r)[2:] for r in got.collect()} == {
        "SZ-300917": (2, 1, 5.0), "HK-000001": (1, 1, 0.0), "SH-600000": (1, 1, 0.0), "BJ-123456": (1, 1, 0.0)}


def test_sector_report_counts_members_once_and_takes_the_last_close(spark):
    ticks = spark.createDataFrame([(i, code, v, None, None, T, None) for i, code, v in
                                   [(1, "A", 6.0), (1, "A", 6.0), (2, "B", 2.0), (3, "free", 8.0), (4, None, 100.0), (5, "B", None)]], schemas.TICKS)
    prices = [("A", 9, 10, 0), ("A", 11, 10, 1), ("A", 12, 12, 1), ("B", 5, 6, 0), ("C", 7, 6, 3), ("C", None, 6, 4)]
    snapshots = spark.createDataFrame([(c, p, y, T + dt.timedelta(hours=h)) for c, p, y, h in prices],
                                      "stock_code string, current_price int, yclose int, trade_time timestamp_ntz")
    assets = spark.createDataFrame([("A", "bank"), ("A", "bank"), ("A", "fund"), ("B", "bank"), ("C", "medical"), ("D", "x"), ("free", None)],
                                   schemas.ASSETS)
    got = {r.asset: tuple(r)[2:] for r in reports.sector_daily_report(ticks, snapshots, assets).collect()}
    # A closes with its higher price of the last hour, which equals yesterday's close.
    assert got == {"bank": (8.0, 0.5, 0, 1), "fund": (6.0, 0.375, 0, 0), "medical": (0.0, 0.0, 1, 0)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_levels_by_span_are_close_to_exact_counts(spark, folder):
    prices = collections.defaultdict(set)
    for code, day, price in duck(f"{DATA_ROOT}/{folder}").execute(
            "SELECT DISTINCT stock_code, CAST(trade_time AS DATE), current_price FROM market_snapshots "
            "WHERE stock_code IS NOT NULL AND trade_time IS NOT NULL AND current_price IS NOT NULL").fetchall():
        prices[code, day].add(price)
    got = jobs.price_levels_by_span(spark, f"{DATA_ROOT}/{folder}").collect()
    assert {(r.stock_code, r.trade_day) for r in got} == set(prices) and len(got) == len(prices)
    for r in got:
        for name, days in reports.SPANS.items():
            exact = len(set().union(*(prices.get((r.stock_code, r.trade_day - dt.timedelta(days=n)), ()) for n in range(days))))
            assert abs(r[name] - exact) <= 0.1 * exact


def test_a_new_day_leaves_stored_summaries_alone(spark):
    path = fresh_dir(spark, "test-levels")
    for day in range(3):
        rows = [("A", float(price), T + dt.timedelta(days=day)) for price in range(day, day + 4)]
        reports.store_price_levels(spark.createDataFrame(rows, "stock_code string, current_price double, trade_time timestamp_ntz"), path)
    got = {r.trade_day.day: tuple(r)[2:] for r in reports.price_levels_by_span(spark, path).collect()}
    assert got == {4: (4, 4, 4), 5: (4, 5, 5), 6: (4, 6, 6)}
