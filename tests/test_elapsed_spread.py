"""The sliding sector spread equals a plain sum over its look-back after every micro-batch."""

import datetime as dt
import random

import pytest

from tidemark.streaming.elapsed_spread import ElapsedSpreadState, spread_rows
from tidemark.workspace import fresh_dir

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 3, 1, 12)


def _plain_total(quotes, assets, clock):
    listed = [code for code, asset in assets if asset == "medical" and code is not None]
    parts = [(high - open_) * listed.count(code) for code, open_, high, t in quotes
             if None not in (code, open_, high, t) and code in listed and clock - 2 * DAY <= t <= clock]
    return round(sum(parts), 6) if parts else None


def test_total_follows_the_clock_after_every_micro_batch(spark):
    r = random.Random(4)
    work = fresh_dir(spark, "test-elapsed-spread")
    until = START + 9 * DAY
    all_quotes, all_assets, clock = [], [], None
    # Made-up quotes: days from the start, some late, some stamped far ahead, and a jump over the whole look-back.
    for batch_id, days in enumerate([[0, 0.5], [1, 2, 0], [2, 1.2, None], [2.5, 0.5, 4.5], [8, 8.5, 4], [8.6, 20, 7]]):
        quotes = [(r.choice("AB") if i % 7 else None, r.choice([None, *range(1, 9)]) and float(r.randrange(1, 9)), 9.25,
                   None if d is None else START + d * DAY) for d in days for i in range(6)]
        assets = [(r.choice("AB"), r.choice(["medical", "medical", "bank", None])) for _ in range(batch_id % 2 * 3)]
        all_quotes, all_assets = all_quotes + quotes, all_assets + assets
        rows = spread_rows(spark.createDataFrame(quotes, "stock_code string, topen double, tmax double, trade_date timestamp_ntz"),
                           spark.createDataFrame(assets, "stock_code string, asset string"))
        # A new object for each batch, as a restarted job would have; every other batch is repeated.
        for _ in range(1 + batch_id % 2):
            state = ElapsedSpreadState(f"{work}/state", until.isoformat(), seconds=2 * 86_400)
            state.apply(rows, batch_id)
        clock = min(until, max(t for *_, t in all_quotes if t is not None))
        assert state.result(spark).first()["total"] == pytest.approx(_plain_total(all_quotes, all_assets, clock))
        # The clock moves on without new rows.
        ahead = min(until, clock + 1.5 * DAY)
        assert state.result(spark, ahead.isoformat()).first()["total"] == pytest.approx(_plain_total(all_quotes, all_assets, ahead))
    assert clock == until


def test_no_rows_give_one_empty_total(spark):
    state = ElapsedSpreadState(fresh_dir(spark, "test-elapsed-spread-empty"))
    assert [r.total for r in state.result(spark, "2024-03-29 15:00:00").collect()] == [None]
