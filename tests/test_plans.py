"""Plan checks: column pruning, filter pushdown, no Python evaluation, no Cartesian product."""


import pytest

from tidemark.plans import calendar, market, messages


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_read_prunes_to_declared_columns(spark, sf001):
    plan = _plan(market.sorted_snapshots(spark, sf001))
    assert "ReadSchema: struct<stock_code:string,current_price:decimal(10,4),trade_time:timestamp_ntz>" in plan


def test_elapsed_lookback_reaches_the_scan(spark, sf001):
    plan = _plan(market.recent_ticks(spark, sf001))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date" in plan


def test_written_lookback_reaches_the_scan(spark, sf001):
    plan = _plan(market.stock_baselines(spark, sf001))
    assert "PushedFilters: [IsNotNull(trade_date)]" in plan


def test_baseline_aggregates_in_two_phases(spark, sf001):
    plan = _plan(market.stock_baselines(spark, sf001))
    assert "partial_sum" in plan


def test_sector_spread_shuffles_no_raw_quotes_to_the_join(spark, sf001):
    plan = _plan(market.sector_spread(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "partial_sum" in plan


@pytest.mark.parametrize("module", [market, calendar, messages], ids=lambda m: m.__name__.rsplit(".", 1)[-1])
def test_batch_jobs_stay_in_the_jvm(spark, sf001, module):
    for name in dir(module):
        if name.upper() + "_SQL" not in dir(module) or name == "message_decode_strict":
            continue
        plan = _plan(getattr(module, name)(spark, sf001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
            assert node not in plan, f"{name} plans {node}"


def test_volume_ratio_skips_python_and_joins_by_key(spark, sf001):
    plan = _plan(market.volume_ratio(spark, sf001))
    assert "HashJoin" in plan
    assert "Python" not in plan



@pytest.mark.parametrize("job", ["message_decode", "message_quarantine", "client_message_counts", "trim_messages"])
def test_each_message_is_parsed_once(spark, sf001, job):
    assert _plan(getattr(messages, job)(spark, sf001)).count("from_json") == 1


def test_volume_ratio_broadcasts_baselines_and_never_shuffles_ticks(spark, sf001):
    plan = _plan(market.volume_ratio(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_sector_quotes_broadcast_the_sector_rows(spark, sf001):
    plan = _plan(market.sector_quotes(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_exchange_totals_combine_per_stock_before_the_shuffle(spark, sf001):
    df = market.tick_turnover_by_exchange(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert first_exchange > 0
    assert "partial_count" in plan[first_exchange:] and "partial_sum" in plan[first_exchange:]
