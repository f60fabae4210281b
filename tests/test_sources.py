"""Sources and sinks: JDBC round trip on embedded Derby, topics, generated tables."""

import datetime as dt
import re
import uuid
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tidemark.operators import levels
from tidemark.sources import generate, jdbc, replay, schemas, tables
from tidemark.sources.topics import file_topic_source
from tidemark.streaming.runner import run_available
from tidemark.workspace import fresh_dir

from conftest import as_bag


def _derby_url():
    return f"jdbc:derby:memory:tidemark{uuid.uuid4().hex[:8]};create=true"


def test_jdbc_scan_reads_declared_columns_and_types(spark):
    url = _derby_url()
    rows = [(1, "A", Decimal("10.2000"), dt.datetime(2024, 3, 4, 9, 30, 5), "x"),
            (2, "A", Decimal("12.5000"), dt.datetime(2024, 3, 4, 9, 30, 20), "y"),
            (3, "B", None, dt.datetime(2024, 3, 4, 9, 31, 0), "z")]
    df = spark.createDataFrame(rows, "id long, stock_code string, current_price decimal(10,4), "
                                     "trade_time timestamp_ntz, stock_name string")
    jdbc.write_table(df, url, "snapshots", "stock_code VARCHAR(64), stock_name VARCHAR(64)")
    got = jdbc.jdbc_scan(spark, url, "snapshots", schemas.SNAPSHOTS_LEVELS, partition_column="id",
                         lower_bound=1, upper_bound=4, num_partitions=2)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schemas.SNAPSHOTS_LEVELS]
    assert as_bag(got.collect()) == as_bag([("A", Decimal("10"), dt.datetime(2024, 3, 4, 9, 30, 5)),
                                            ("A", Decimal("13"), dt.datetime(2024, 3, 4, 9, 30, 20)),
                                            ("B", None, dt.datetime(2024, 3, 4, 9, 31))])
    assert got.rdd.getNumPartitions() == 2


def test_jdbc_reserved_table_name_is_quoted(spark):
    url = _derby_url()
    orders = spark.createDataFrame([(1, "UTC", dt.datetime(2024, 3, 4, 23, 59, 59, 999000))], schemas.ORDERS)
    jdbc.write_table(orders, url, "order", "timezone VARCHAR(64)")
    got = jdbc.jdbc_scan(spark, url, "order", schemas.ORDERS).collect()
    assert [tuple(r) for r in got] == [(1, "UTC", dt.datetime(2024, 3, 4, 23, 59, 59, 999000))]


def test_jdbc_replay_streams_the_store_in_time_order(spark):
    url = _derby_url()
    rows = [(i, "A", Decimal(f"{10 + (i % 3)}.0000"), dt.datetime(2024, 3, 4, 9, 30) + dt.timedelta(seconds=7 * i))
            for i in range(40)]
    df = spark.createDataFrame(rows, "id long, stock_code string, current_price decimal(10,4), trade_time timestamp_ntz")
    jdbc.write_table(df, url, "snaps", "stock_code VARCHAR(64)")
    work = fresh_dir(spark, "test-jdbc-replay")
    for stream in jdbc.jdbc_replay(spark, url, "snaps", schemas.SNAPSHOTS_EXACT, "trade_time", f"{work}/landing", slices=3,
                                   partition_column="id", lower_bound=0, upper_bound=40, num_partitions=4):
        run_available(stream.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    got = spark.read.parquet(f"{work}/out").where("stock_code is not null")
    assert as_bag(got.collect()) == as_bag(jdbc.jdbc_scan(spark, url, "snaps", schemas.SNAPSHOTS_EXACT).collect())


def test_file_topic_source_reads_message_rows(spark, odd):
    work = fresh_dir(spark, "test-topic")
    spark.read.parquet(f"{odd}/app_messages.parquet").write.parquet(f"{work}/landing")
    stream = file_topic_source(spark, f"{work}/landing")
    run_available(stream.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    assert spark.read.parquet(f"{work}/out").count() == spark.read.parquet(f"{odd}/app_messages.parquet").count()


def test_generated_rows_do_not_depend_on_partitioning(spark):
    a = generate.generate(spark, generate.QUOTE_FIELDS, rows=500, seed=3, num_partitions=1)
    b = generate.generate(spark, generate.QUOTE_FIELDS, rows=500, seed=3, num_partitions=7)
    assert as_bag(a.collect()) == as_bag(b.collect())
    assert as_bag(a.collect()) != as_bag(generate.generate(spark, generate.QUOTE_FIELDS, rows=500, seed=4).collect())


def test_generated_fields_keep_their_ranges(spark):
    q = generate.generate(spark, generate.QUOTE_FIELDS, rows=2000, seed=1).collect()
    assert all(re.fullmatch(r"(SZ|SH|BJ|HK)-\d{6}", r.stock_code) for r in q)
    assert all(1 <= r.tmax <= 150 and round(r.tmax, 2) == r.tmax for r in q)
    assert all(0 <= r.trading_volume <= 9 for r in q)
    assert all(r.currency_code in ("EUR", "USD", "GBP", "RMB") for r in q)
    assert all(len(r.stock_name.split(" ")) == 3 for r in q)
    t = generate.generate(spark, generate.RANGED_TICK_FIELDS, rows=1000, seed=1).collect()
    assert all(len(r.stock_code) == 6 and 1 <= r.turnover <= 150 for r in t)


def test_generated_stream_feeds_windows(spark):
    work = fresh_dir(spark, "test-rate")
    stream = generate.generate(spark, generate.TICK_FIELDS, rate=50, seed=2)
    q = stream.writeStream.format("parquet").option("path", f"{work}/out").option(
        "checkpointLocation", f"{work}/checkpoint").start()
    try:
        q.processAllAvailable()
        import time

        time.sleep(2)
        q.processAllAvailable()
    finally:
        q.stop()
    rows = spark.read.parquet(f"{work}/out")
    assert rows.count() > 0
    assert levels.window_totals(rows, "trade_time", "stock_code", "turnover").count() > 0
    assert rows.where(F.col("turnover") < 1).count() == 0


def test_replay_lands_contiguous_slices_of_any_number_of_files(spark, sf001):
    snaps = tables.snapshots(spark, sf001).select("id", "stock_code", "trade_time").repartition(12)
    work = fresh_dir(spark, "test-replay-order")
    seen = {}

    def record(batch, batch_id):
        seen[batch_id] = batch.agg(F.min("trade_time"), F.max("trade_time"), F.count(F.lit(1)), F.max("id")).first()

    for stream in replay.replay_slices(snaps, f"{work}/landing", "trade_time", 5, end_marker="trade_time"):
        run_available(stream.writeStream.foreachBatch(record), f"{work}/checkpoint")
    *slices, marker = (seen[i] for i in sorted(seen))
    assert len(slices) == 5 and sum(s[2] for s in slices) == snaps.count()
    assert all(a[1] < b[0] for a, b in zip(slices, slices[1:]))
    assert marker[0].year == 9000 and marker[2:] == (1, None)


def test_a_table_streams_from_its_own_files(spark, odd):
    work = fresh_dir(spark, "test-own-files")
    whole = tables.ticks(spark, odd)
    whole.repartition(3).write.parquet(f"{work}/ticks.parquet")
    for path in (f"{odd}/company_ticks.parquet", f"{work}/ticks.parquet", f"{work}/ticks.parquet/"):
        out = fresh_dir(spark, "test-own-files-out")
        stream = replay.stream_files(spark, path, whole.schema)
        run_available(stream.writeStream.format("parquet").option("path", f"{out}/rows"), f"{out}/checkpoint")
        assert as_bag(spark.read.parquet(f"{out}/rows").collect()) == as_bag(whole.collect())


def test_command_line_runner_writes_a_job_result(spark, odd):
    from tidemark import run
    from tidemark.plans import market

    names = run.jobs()
    assert {"volume_ratio", "volume_ratio_stream", "order_hour_labels", "client_routing"} <= set(names)
    assert all(not n.startswith("_") for n in names)
    out = f"{fresh_dir(spark, 'test-runner')}/stock_baselines"
    run.run(spark, "stock_baselines", odd, out)
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(market.stock_baselines(spark, odd).collect())
    with pytest.raises(KeyError):
        run.run(spark, "no_such_job", odd, out)
