"""Streams equal batch: restart from a checkpoint, repeated micro-batches, late rows, sinks."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from tidemark.operators import market
from tidemark.plans import market as market_jobs
from tidemark.sources import replay, schemas, tables
from tidemark.streaming import running, versioned
from tidemark.streaming.maintained import SectorSpreadState, VolumeRatioState, sector_spread_updates
from tidemark.streaming.routing import ClientRouter
from tidemark.streaming.runner import run_available
from tidemark.workspace import fresh_dir

from conftest import as_bag


def test_volume_ratio_stream_resumes_after_a_stop(spark, odd):
    work = fresh_dir(spark, "test-resume")
    ticks = tables.ticks(spark, odd)
    # The second half lands after the job has stopped.
    for stream in replay.replay_slices(ticks, f"{work}/landing", "trade_time", 2):
        state = VolumeRatioState(f"{work}/state", ticks.schema)
        run_available(stream.writeStream.foreachBatch(state.apply), f"{work}/checkpoint")
    expected = market.volume_ratio(ticks).dropDuplicates(["tick_id"])
    assert as_bag(state.result(spark).collect()) == as_bag(expected.collect())


def test_repeated_micro_batch_leaves_results_unchanged(spark, odd):
    work = fresh_dir(spark, "test-replayed-batch")
    ticks = tables.ticks(spark, odd)
    halves = ticks.randomSplit([0.5, 0.5], seed=7)
    state = VolumeRatioState(f"{work}/state", ticks.schema)
    state.apply(halves[0], 0)
    state.apply(halves[1], 1)
    state.apply(halves[1], 1)
    expected = market.volume_ratio(ticks).dropDuplicates(["tick_id"])
    assert as_bag(state.result(spark).collect()) == as_bag(expected.collect())

    spread = SectorSpreadState(f"{work}/spread")
    quotes, assets = tables.quotes(spark, odd), tables.assets(spark, odd)
    spread.apply(sector_spread_updates(quotes, assets), 0)
    spread.apply(sector_spread_updates(quotes, assets), 0)
    got = spread.result(spark).first()["total"]
    want = market.sector_spread(quotes, assets).first()["total"]
    assert abs(got - want) < 1e-6 * abs(want)


def test_sector_row_arriving_after_its_quotes_still_pairs(spark):
    work = fresh_dir(spark, "test-late-sector")
    t = dt.datetime(2024, 3, 4, 9, 30)
    quotes = spark.createDataFrame([("A", 10.0, 12.0, t), ("B", 15.0, 20.0, t)],
                                   "stock_code string, topen double, tmax double, trade_date timestamp_ntz")
    assets = spark.createDataFrame([("A", "medical")], "stock_code string, asset string")
    none = spark.createDataFrame([], "stock_code string, asset string")
    state = SectorSpreadState(work)
    state.apply(sector_spread_updates(quotes, none), 0)
    assert state.result(spark).first()["total"] is None
    keys = sector_spread_updates(quotes.limit(0), assets)
    # A later batch of the keyed aggregate re-emits key A with both parts.
    state.apply(keys.withColumn("spread", F.lit(2.0)), 1)
    assert state.result(spark).first()["total"] == 2.0


def test_keyed_running_totals_resume(spark, odd):
    work = fresh_dir(spark, "test-running")
    ticks = tables.ticks(spark, odd)
    state = None
    for stream in replay.replay_slices(ticks, f"{work}/landing", "trade_time", 2):
        totals = running.running_totals(stream, "stock_code", "turnover")
        # A new state object for each run, as a restarted job would have.
        state = running.KeyedState(f"{work}/state", totals.schema, ["stock_code"])
        running.maintain_keyed(totals, state, f"{work}/checkpoint")
    assert as_bag(state.result(spark).collect()) == as_bag(market_jobs.turnover_totals_per_stock(spark, odd).collect())
    changes = spark.read.parquet(state.changes_path)
    assert changes.select("batch_id").distinct().count() == 2
    assert changes.groupBy("batch_id", "stock_code").count().where("count > 1").count() == 0


def test_router_writes_json_objects_and_quarantine(spark, sf001):
    work = fresh_dir(spark, "test-router")
    msgs = tables.messages(spark, sf001)
    router = ClientRouter(f"{work}/state")
    router.run(replay.stream_files(spark, f"{sf001}/app_messages.parquet", msgs.schema), f"{work}/checkpoint")
    values = [json.loads(r.value) for r in router.sink_values(spark, "sink_table2").collect()]
    assert values and all(set(v) == {"data", "client"} and v["client"] == "ios" for v in values)
    assert all(v["data"] is None or len(v["data"]) <= 6 for v in values)
    from tidemark.plans import messages as message_jobs

    quarantined = {(r.msg_partition, r.msg_offset) for r in router.quarantined(spark).collect()}
    expected = {(r.msg_partition, r.msg_offset) for r in message_jobs.message_quarantine(spark, sf001).collect()}
    assert quarantined == expected


def test_strict_decoding_fails_on_a_malformed_message(spark):
    import pytest

    from tidemark.operators import messages

    # Made-up malformed message for the test.
    df = spark.createDataFrame([(1, '{"data":"a","client":"ios"}'), (2, '{"data":"a"')], "msg_offset long, value string")
    with pytest.raises(Exception):
        messages.decode_strict(df).collect()


def _tick_rows(spark, rows):
    # Made-up ticks: (tick_id, stock_code, turnover, day of March 2024, hour); trade_time equals trade_date.
    out = []
    for tick_id, code, turnover, day, hour in rows:
        stamp = None if day is None else dt.datetime(2024, 3, day, hour)
        out.append((tick_id, code, turnover, 1.0, 1.0, stamp, stamp))
    return spark.createDataFrame(out, schemas.TICKS)


def test_elapsed_stream_drops_ticks_that_leave_the_lookback(spark):
    from tidemark.streaming.maintained import ElapsedVolumeRatioState

    work = fresh_dir(spark, "test-elapsed-stream")
    state = ElapsedVolumeRatioState(f"{work}/state", schemas.TICKS)
    batches = [
        [(1, "A", 10.0, 1, 10), (2, "A", 20.0, 3, 10), (3, "B", 4.0, 1, 11), (4, "A", 1.0, None, 0)],
        [(5, "A", 30.0, 8, 10), (5, "A", 30.0, 8, 10), (6, None, 2.0, 8, 11)],
        [(7, "A", 5.0, 12, 10), (8, "A", 7.0, 2, 10), (9, "B", 0.5, 12, 9)],
    ]
    frames = [_tick_rows(spark, b) for b in batches]
    state.apply(frames[0], 0)
    state.apply(frames[1], 1)
    # After the second batch the clock is March 8 11:00 and the look-back starts March 3 11:00:
    # A keeps both copies of tick 5 (its day-3 tick has left), B's only tick has left.
    snapshot = versioned.newest(spark, state.baselines_path, state._baseline_schema()).collect()
    sums = {r["stock_code"]: float(r["turnover_sum"]) for r in snapshot if r["stock_code"] is not None}
    assert sums == {"A": 60.0, "B": 0.0}
    assert {r["stock_code"]: r["ticks"] for r in snapshot} == {"A": 5, "B": 1, None: 1}
    state.apply(frames[2], 2)
    state.apply(frames[2], 2)
    got = {r["tick_id"]: r["volume_ratio"] for r in state.result(spark).collect()}
    # Clock March 12 10:00, look-back from March 7 10:00: A sums 30 + 30 + 5, B sums 0.5;
    # the late tick 8 (March 2) arrives outside the look-back and never counts.
    assert got[1] == pytest.approx(10.0 / (65.0 / 1200)) and got[8] == pytest.approx(7.0 / (65.0 / 1200))
    assert got[9] == pytest.approx(1200.0) and got[3] == pytest.approx(4.0 / (0.5 / 1200))
    assert got[6] is None and len(got) == 9
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expected = market.volume_ratio(everything, mode="elapsed", as_of="2024-03-12 10:00:00").dropDuplicates(["tick_id"])
    assert as_bag(state.result(spark).collect()) == as_bag(expected.collect())


def test_stream_ratios_equal_batch_when_the_join_is_salted(spark, odd):
    work = fresh_dir(spark, "test-salted-stream")
    ticks = tables.ticks(spark, odd)
    halves = ticks.randomSplit([0.5, 0.5], seed=11)
    state = VolumeRatioState(f"{work}/state", ticks.schema, recent=True, max_broadcast_rows=0)
    state.apply(halves[0], 0)
    state.apply(halves[1], 1)
    sink = spark.read.parquet(state.sink_path)
    assert sink.count() == ticks.count()
    expected = market.volume_ratio(ticks, recent_seconds=300).dropDuplicates(["tick_id"])
    assert as_bag(state.result(spark).collect()) == as_bag(expected.collect())



def test_elapsed_stream_resumes_after_a_stop(spark, sf001):
    from tidemark.streaming.maintained import ElapsedVolumeRatioState

    work = fresh_dir(spark, "test-elapsed-resume")
    ticks = tables.ticks(spark, sf001)
    state = ElapsedVolumeRatioState(f"{work}/state", ticks.schema)
    for stream in replay.replay_slices(ticks, f"{work}/landing", "trade_time", 2):
        run_available(stream.writeStream.foreachBatch(state.apply), f"{work}/checkpoint")
    clock = ticks.agg(F.max("trade_date")).first()[0]
    assert state._clock(spark)[0] == clock
    expected = market.volume_ratio(ticks, mode="elapsed", as_of=clock.isoformat(sep=" ")).dropDuplicates(["tick_id"])
    assert as_bag(state.result(spark).collect()) == as_bag(expected.collect())


def test_versioned_state_keeps_only_the_newest_versions(spark):
    from pyspark.sql.types import LongType, StructField, StructType

    work = fresh_dir(spark, "test-versions")
    schema = StructType([StructField("v", LongType())])
    table = versioned.VersionedTable(f"{work}/t", schema, keep=2)
    for b in range(5):
        table.write(spark.range(1).select(F.lit(b).cast("bigint").alias("v")), b)
    assert versioned.batch_ids(spark, f"{work}/t") == [3, 4]
    assert table.newest(spark, before=4).first()["v"] == 3
    table.write(spark.range(1).select(F.lit(40).cast("bigint").alias("v")), 4)
    assert table.newest(spark).first()["v"] == 40
    # A table object of another process removes only what it wrote itself.
    other = versioned.VersionedTable(f"{work}/t", schema, keep=2)
    other.write(spark.range(1).select(F.lit(5).cast("bigint").alias("v")), 5)
    other.write(spark.range(1).select(F.lit(6).cast("bigint").alias("v")), 6)
    assert versioned.batch_ids(spark, f"{work}/t") == [3, 4, 5, 6]
    assert versioned.newest(spark, f"{work}/t", schema, before=3).count() == 0


def test_elapsed_stream_with_a_fixed_clock_equals_the_batch_job(spark, odd):
    from tidemark.streaming.maintained import ElapsedVolumeRatioState

    work = fresh_dir(spark, "test-fixed-clock")
    ticks = tables.ticks(spark, odd)
    parts = ticks.randomSplit([0.3, 0.3, 0.4], seed=5)
    state = ElapsedVolumeRatioState(f"{work}/state", ticks.schema, as_of="2024-03-29 15:00:00", recent=True)
    for i, part in enumerate(parts):
        state.apply(part, i)
    expected = market.volume_ratio(ticks, mode="elapsed", as_of="2024-03-29 15:00:00",
                                   recent_seconds=300).dropDuplicates(["tick_id"])
    assert as_bag(state.result(spark).collect()) == as_bag(expected.collect())


def test_sector_spread_stream_resumes_after_a_stop(spark, sf001):
    work = fresh_dir(spark, "test-spread-resume")
    quotes, assets = tables.quotes(spark, sf001), tables.assets(spark, sf001)
    landings = zip(replay.replay_slices(quotes, f"{work}/landing-q", "trade_time", 2),
                   replay.replay_slices(assets.withColumn("n", F.monotonically_increasing_id()), f"{work}/landing-a", "n", 2))
    for quotes_now, assets_now in landings:
        # A new state object for each run, as a restarted job would have.
        state = SectorSpreadState(f"{work}/state")
        updates = sector_spread_updates(quotes_now, assets_now)
        run_available(updates.writeStream.outputMode("update").foreachBatch(state.apply), f"{work}/checkpoint")
    got = state.result(spark).first()["total"]
    want = market.sector_spread(quotes, assets).first()["total"]
    assert abs(got - want) <= 1e-9 * abs(want)


def test_distinct_count_stream_resumes_without_counting_a_code_twice(spark, sf001):
    work = fresh_dir(spark, "test-distinct-resume")
    quotes = tables.quotes(spark, sf001)
    key_type = quotes.schema["exchange"].dataType
    for stream in replay.replay_slices(quotes, f"{work}/landing", "trade_time", 2):
        state = running.DistinctCountState(f"{work}/state", "exchange", "stock_code", key_type, "stocks")
        sightings = running.pair_sightings(stream, "exchange", "stock_code")
        run_available(sightings.writeStream.outputMode("update").foreachBatch(state.apply), f"{work}/checkpoint")
    assert as_bag(state.result(spark).collect()) == as_bag(market_jobs.distinct_stocks_per_exchange(spark, sf001).collect())


def test_router_resumes_without_skipping_messages(spark, odd):
    from tidemark.plans import messages as message_jobs

    work = fresh_dir(spark, "test-router-resume")
    msgs = tables.messages(spark, odd)
    for stream in replay.replay_slices(msgs, f"{work}/landing", "msg_offset", 2):
        router = ClientRouter(f"{work}/state")
        router.run(stream, f"{work}/checkpoint")
    assert as_bag(router.routed(spark).collect()) == as_bag(message_jobs.routed_messages(spark, odd).collect())
    quarantined = router.quarantined(spark).select("msg_partition", "msg_offset")
    assert as_bag(quarantined.collect()) == as_bag(
        message_jobs.message_quarantine(spark, odd).select("msg_partition", "msg_offset").collect())


def test_tick_counts_resume_into_the_declared_double_sink(spark, odd):
    from pyspark.sql.types import DoubleType

    work = fresh_dir(spark, "test-counts-resume")
    ticks = tables.ticks(spark, odd)
    for stream in replay.replay_slices(ticks, f"{work}/landing", "trade_time", 2):
        counts = running.running_counts(stream, "stock_code", "tick_count")
        state = running.KeyedState(f"{work}/state", counts.schema, ["stock_code"], schemas.TICK_COUNT_SINK)
        running.maintain_keyed(counts, state, f"{work}/checkpoint")
    result = state.result(spark)
    assert result.schema["tick_count"].dataType == DoubleType()
    assert as_bag(result.collect()) == as_bag(market_jobs.tick_counts_per_stock(spark, odd).collect())


def test_sector_turnover_stream_resumes_and_ignores_a_replayed_batch(spark, odd):
    from tidemark.streaming.maintained import SectorTurnoverState, sector_turnover_updates

    work = fresh_dir(spark, "test-turnover-resume")
    ticks, assets = tables.ticks(spark, odd), tables.assets(spark, odd)
    landings = zip(replay.replay_slices(ticks, f"{work}/landing-t", "trade_time", 2),
                   replay.replay_slices(assets.withColumn("n", F.monotonically_increasing_id()), f"{work}/landing-a", "n", 2))
    for ticks_now, assets_now in landings:
        state = SectorTurnoverState(f"{work}/state")
        updates = sector_turnover_updates(ticks_now, assets_now)
        running.maintain_keyed(updates, state, f"{work}/checkpoint")
    want = as_bag(market_jobs.sector_turnover(spark, odd).collect())
    assert as_bag(state.result(spark).collect()) == want
    last = max(versioned.batch_ids(spark, state.table.path))
    state.apply(versioned.read_batch(spark, state.changes_path, state.schema, last).drop("batch_id"), last + 1)
    assert as_bag(state.result(spark).collect()) == want
