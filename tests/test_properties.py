"""Properties: results that must not depend on bucket counts, partitioning or data order."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import aggregates
from tidemark.operators import calendar as jobs
from tidemark.plans import market
from tidemark.sources import tables

from conftest import as_bag


def test_skew_safe_sum_any_bucket_count(spark, odd):
    ticks = tables.ticks(spark, odd)
    plain = as_bag(aggregates.skew_safe_sum(ticks, "stock_code", "turnover").collect())
    for buckets in (2, 7, 64):
        salted = aggregates.skew_safe_sum(ticks, "stock_code", "turnover", buckets=buckets, salt_col="tick_id")
        assert as_bag(salted.collect()) == plain


def test_split_distinct_any_bucket_count(spark, odd):
    quotes = tables.quotes(spark, odd)
    plain = as_bag(aggregates.split_distinct_count(quotes, "exchange", "stock_code").collect())
    exact = as_bag(quotes.groupBy("exchange").agg(F.countDistinct("stock_code")).collect())
    assert plain == exact
    for buckets in (3, 16):
        assert as_bag(aggregates.split_distinct_count(quotes, "exchange", "stock_code", buckets=buckets).collect()) == exact


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = as_bag(market.turnover_totals_per_stock(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert as_bag(market.turnover_totals_per_stock(spark, sf001).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_approx_distinct_within_error(spark, sf001):
    approx = {r[0]: r[1] for r in market.approx_distinct_prices_per_stock(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in market.distinct_prices_per_stock(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    off = [k for k in exact if abs(approx[k] - exact[k]) > 0.10 * exact[k]]
    assert len(off) <= 0.05 * len(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.25 * exact[k] for k in exact)


def test_volume_ratio_law_sums_to_1200(spark, odd):
    ticks = tables.ticks(spark, odd)
    ratios = market.volume_ratio(spark, odd).join(
        ticks.select("tick_id", "trade_date", "turnover").dropDuplicates(["tick_id"]), "tick_id")
    clean = ticks.groupBy("stock_code").agg(F.count("turnover").alias("n"), F.count(F.lit(1)).alias("all"))
    sums = (ratios.where("trade_date is not null and stock_code is not null")
            .groupBy("stock_code").agg(F.sum("volume_ratio").alias("s"))
            .join(clean.where("n = all"), "stock_code"))
    for r in sums.where("s is not null").collect():
        assert abs(r.s - 1200.0) < 1e-6 * 1200


@settings(max_examples=25, deadline=None)
@given(
    start=st.dates(dt.date(2015, 1, 1), dt.date(2030, 12, 31)),
    days=st.integers(0, 900),
    period=st.sampled_from(["day", "week", "month", "year"]),
)
def test_range_pieces_tile_the_range(spark, start, days, period):
    end = start + dt.timedelta(days=days)
    df = spark.createDataFrame([(start, end, period)], "s date, e date, period string")
    pieces = [(r.piece_start, r.piece_end) for r in jobs.split_date_ranges(df, "s", "e", "period").orderBy("piece").collect()]
    assert pieces[0][0] == start and pieces[-1][1] == end
    for (a, b), (c, _) in zip(pieces, pieces[1:]):
        assert a <= b and c == b + dt.timedelta(days=1)


_KEYS = st.sampled_from(["A", "B", "C", "D", None])


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(st.tuples(_KEYS, st.integers(-5, 50)), min_size=1, max_size=60),
    partitions=st.integers(1, 12),
    listings=st.lists(st.tuples(_KEYS, st.integers(0, 3)), max_size=8),
)
def test_salted_join_equals_the_plain_join(spark, rows, partitions, listings):
    from tidemark.operators.joins import keyed_join

    big = spark.createDataFrame(rows, "k string, v int")
    small = big.groupBy(F.col("k").alias("sk")).agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"))
    plain = big.join(small, big.k == small.sk, "left")
    salted = keyed_join(big, small, "k", "sk", "n", max_broadcast_rows=0, partitions=partitions, hot_divisor=4)
    assert as_bag(salted.select("k", "v", "sk", "n", "total").collect()) == as_bag(plain.collect())
    # An inner join to a side with repeated keys, counting the big side itself.
    side = spark.createDataFrame(listings, "lk string, tag int")
    plain_inner = big.join(side, big.k == side.lk, "inner")
    salted_inner = keyed_join(big, side, "k", "lk", how="inner", max_broadcast_rows=0, partitions=partitions,
                              hot_divisor=4)
    assert as_bag(salted_inner.select("k", "v", "lk", "tag").collect()) == as_bag(plain_inner.collect())


@settings(max_examples=4, deadline=None)
@given(
    batches=st.lists(
        st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 40), st.integers(0, 20 * 24)),
                 min_size=1, max_size=8),
        min_size=1, max_size=3),
)
def test_sliding_lookback_stream_equals_batch_at_its_final_clock(spark, batches):
    from tidemark.operators import market as ops
    from tidemark.sources import schemas
    from tidemark.streaming.maintained import ElapsedVolumeRatioState
    from tidemark.workspace import fresh_dir

    # Made-up ticks: (stock, turnover, hours after 2024-03-04 00:00); ids are unique across batches.
    start = dt.datetime(2024, 3, 4)
    frames, next_id = [], 0
    for batch in batches:
        data = []
        for code, turnover, hours in batch:
            stamp = start + dt.timedelta(hours=hours)
            data.append((next_id, code, float(turnover), None, None, stamp, stamp))
            next_id += 1
        frames.append(spark.createDataFrame(data, schemas.TICKS))
    state = ElapsedVolumeRatioState(f"{fresh_dir(spark, 'test-sliding-property')}/state", schemas.TICKS)
    for i, frame in enumerate(frames):
        state.apply(frame, i)
    everything = frames[0]
    for frame in frames[1:]:
        everything = everything.unionByName(frame)
    clock = everything.agg(F.max("trade_date")).first()[0]
    expected = ops.volume_ratio(everything, mode="elapsed", as_of=clock.isoformat(sep=" "))
    got = as_bag(state.result(spark).collect())
    want = as_bag(expected.collect())
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for g, w in zip(got, want):
        assert (g[3] is None and w[3] is None) or abs(g[3] - w[3]) <= 1e-9 * max(1.0, abs(w[3]))


def test_a_key_of_a_hundredth_of_the_rows_is_split_over_many_partitions(spark):
    from tidemark.operators.joins import keyed_join

    big = spark.range(20_000).select(F.when(F.col("id") < 200, F.lit(-1)).otherwise(F.col("id")).alias("k"), "id")
    small = big.groupBy(F.col("k").alias("sk")).agg(F.count(F.lit(1)).alias("n"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = keyed_join(big, small, "k", "sk", "n", max_broadcast_rows=0, partitions=1000)
        hot = joined.where("k = -1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(r["count"] for r in hot) == 200
    assert len(hot) > 2
