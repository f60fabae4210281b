"""The merged tick tables: every tick once through late copies, repeated loads, stops and broken-off merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.sources import replay, schemas
from tidemark.streaming.feed_load import TickLoad
from tidemark.streaming.merged import MergedTable
from tidemark.workspace import fresh_dir

from conftest import as_bag

IDS = "id long, day string"


def _ids(spark, first, last):
    return spark.range(first, last).select("id", (F.col("id") % 3).cast("string").alias("day"))


def _schema(spark):
    return spark.createDataFrame([], IDS).schema


def test_merged_table_keeps_few_files_however_many_loads(spark):
    table = MergedTable(f"{fresh_dir(spark, 'test-merged')}/t", _schema(spark), "day", "id", fan_in=3, small_part_rows=20, retain_seconds=0)
    opened = []
    for load in range(40):
        table.load(_ids(spark, load * 5, load * 5 + 5), load)
        table.merge(spark)
        opened.append(len(table._version(spark)["parts"]))
    assert sorted(r.id for r in table.read(spark).collect()) == list(range(200))
    assert max(opened) <= 6
    # A day can be read alone.
    alone = table.read(spark).where("day = '1'")
    assert {r.id % 3 for r in alone.collect()} == {1} and len(alone.inputFiles()) >= 1
    # Only files of the newest version are left.
    folder, fs = table._files(spark, "parts")
    assert {s.getPath().getName() for s in fs.listStatus(folder)} == set(table._version(spark)["parts"])


def test_readers_and_repeated_loads_see_every_row_once(spark, monkeypatch):
    path = f"{fresh_dir(spark, 'test-merged-readers')}/t"
    table = MergedTable(path, _schema(spark), None, "id", fan_in=2, small_part_rows=10)
    table.load(_ids(spark, 0, 5), 0)
    table.load(_ids(spark, 5, 9), 1)
    early = table.read(spark)

    def broken(*_):
        raise OSError("the merge broke off")

    # The merge writes its files and stops before the switch.
    monkeypatch.setattr(table, "_switch", broken)
    with pytest.raises(OSError):
        table.merge(spark)
    assert table.read(spark).count() == 9
    again = MergedTable(path, _schema(spark), None, "id", fan_in=2, small_part_rows=10)
    again.merge(spark)
    again.load(_ids(spark, 5, 9), 1)
    again.load(_ids(spark, 0, 3), 0)
    assert len(again._version(spark)["parts"]) == 1
    for rows in (early, again.read(spark)):
        assert sorted(r.id for r in rows.collect()) == list(range(9))


def test_feed_load_recognises_late_copies_and_sets_unusable_ticks_aside(spark):
    t = dt.datetime(2024, 3, 4, 23, 59, 59)
    later = dt.datetime(2024, 3, 5)
    # Made-up ticks: (tick_id, stock_code, turnover, trade_time); ticks 1 and 5 come again in the last slice.
    first = [(1, " sz-300917 ", 5.0, t), (2, "SZ-30091", 5.0, t), (3, None, None, None), (4, "HK-000001", -1.0, later)]
    second = [(5, "SH-600000\n", 1.0, t), (6, "bj-123456", 0.0, later), (7, "SZ-300917", None, t), (8, "SZ-300917", 1.0, None)]
    third = [first[0], second[0], (9, "SZ-٣٠٠٩١٧", 1.0, t)]
    work = fresh_dir(spark, "test-feed-load")
    for number, rows in enumerate((first, second, third)):
        ticks = spark.createDataFrame([(i, c, v, 1.0, 2.0, at, None) for i, c, v, at in rows], schemas.TICKS)
        ticks.write.parquet(f"{work}/landing/slice-{number}")
        # A new object for each run, as a restarted job would have.
        load = TickLoad(f"{work}/state", fan_in=2)
        load.run(replay.stream_files(spark, f"{work}/landing/slice-", schemas.TICKS), f"{work}/checkpoint")
    clean = {r.tick_id: (r.stock_code, r.trade_day) for r in load.clean.read(spark).collect()}
    assert clean == {1: ("SZ-300917", t.date()), 4: ("HK-000001", later.date()), 6: ("BJ-123456", later.date())}
    aside = load.unusable.read(spark).collect()
    assert {r.tick_id: r.reason for r in aside} == {
        2: "no proper stock code", 3: "no proper stock code, no turnover, no trade time", 5: "no proper stock code",
        7: "no turnover", 8: "no trade time", 9: "no proper stock code"}
    assert len(aside) == 6 and next(r for r in aside if r.tick_id == 5).stock_code == "SH-600000\n"
    before = as_bag(load.clean.read(spark).collect())
    load.apply(spark.createDataFrame([(1, "SZ-300917", 5.0, 1.0, 2.0, t, None)], schemas.TICKS), 2)
    assert as_bag(load.clean.read(spark).collect()) == before
