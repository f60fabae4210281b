"""Missing times, malformed values, session time zones and empty micro-batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions import calendar as cal
from tidemark.operators import calendar as jobs
from tidemark.operators import messages
from tidemark.sources import schemas
from tidemark.streaming.maintained import VolumeRatioState
from tidemark.streaming.routing import ClientRouter
from tidemark.streaming.running import KeyedState
from tidemark.workspace import fresh_dir


def test_a_missing_time_gives_no_difference(spark):
    df = spark.range(1).select(F.lit(None).cast("timestamp_ntz").alias("a"), F.expr("TIMESTAMP_NTZ '2024-03-29 15:00:00'").alias("b"))
    for unit in ("day", "week", "month", "year"):
        for one, other in (("a", "b"), ("b", "a"), ("a", "a")):
            assert df.select(cal.whole_units_between(one, other, unit)).first()[0] is None


def test_only_one_whole_json_object_is_decoded(spark):
    good = ['{"data":"x","client":"ios"}', ' {"client":"ios"}\n', "{}"]
    # Values made up to look almost right.
    bad = ['{"data":"x","client":"ios"}]}', '{"data":"a"} trailing', '{"data":"a"},{"data":"b"}', '{"data":"a"}]', "[{}]", "null",
           "1", "", '{"data":"a"', '{"data":"x"}, {"_end_of_value": "end"}]', None]
    rows = messages.decode(spark.createDataFrame(list(enumerate(good + bad)), "n int, value string")).collect()
    assert [r["_valid"] for r in sorted(rows)] == [True] * len(good) + [False] * len(bad)
    with pytest.raises(Exception, match="malformed message"):
        messages.decode_strict(spark.createDataFrame([(1, bad[1])], "n int, value string")).collect()


def test_the_label_function_takes_a_pattern(spark):
    name = jobs.register_hour_label_function(spark, "dayLabel", "yyyy-MM-dd 'HH'")
    assert spark.sql(f"SELECT {name}(TIMESTAMP_NTZ '2024-03-04 09:05:00'), {name}(NULL)").first() == ("2024-03-04 '09'", None)
    with pytest.raises(ValueError):
        cal.fmt("t", "yyyy EEE")


def test_states_survive_empty_micro_batches(spark):
    none = spark.createDataFrame([], schemas.TICKS)
    # A made-up tick between two empty batches.
    one = spark.range(1).select(*[
        {"tick_id": F.lit(1), "stock_code": F.lit("SZ-1"), "turnover": F.lit(12.0)}.get(
            f.name, F.lit(None) if f.name[:5] != "trade" else F.lit("2024-03-04 10:00:00")).cast(f.dataType).alias(f.name)
        for f in schemas.TICKS.fields])
    state = VolumeRatioState(fresh_dir(spark, "test-empty"), schemas.TICKS)
    keyed = KeyedState(fresh_dir(spark, "test-empty"), StructType.fromDDL("stock_code string, n long"), ["stock_code"])
    for batch_id, batch in enumerate((none, one, none)):
        state.apply(batch, batch_id)
        keyed.apply(batch.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")), batch_id)
    assert state.result(spark).count() == 1
    assert [tuple(r) for r in keyed.result(spark).collect()] == [("SZ-1", 1)]


def test_a_router_without_messages_has_empty_results(spark):
    router = ClientRouter(fresh_dir(spark, "test-empty"))
    assert router.routed(spark).count() == router.quarantined(spark).count() == 0
    router.apply(spark.createDataFrame([], "msg_partition int, msg_offset long, value string"), 0)
    assert router.routed(spark).count() == router.quarantined(spark).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_parse_only_when_they_are_exactly_the_pattern(spark, zone):
    good = {"2024-03-10 02:30:05": dt.datetime(2024, 3, 10, 2, 30, 5), "20240229": dt.datetime(2024, 2, 29),
            "2024/12/31": dt.datetime(2024, 12, 31)}
    # Texts made up to look almost right.
    bad = ["2021-02-30", "2024-03-10 24:00:00", "2024-03-10 10:00:60", "2024-03-10\n", " 20240229", "2024-3-10", "0000-01-01", "", "２０２４0229"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string")
        rows = jobs.parse_times_as(df, "t", "p", ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "yyyyMMdd", "yyyy/MM/dd")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r["t"]: r["p_time"] for r in rows if r["p_valid"]} == good
    assert [r["t"] for r in rows if r["p_valid"] is False] == bad
    assert [r["p_valid"] for r in rows][-1] is None
    with pytest.raises(ValueError):
        cal.parse_time_strict("t", "yyyy-M-dd")
