"""Jobs whose output no SQL states: round trips and invariants on the odd tables."""

import json

from pyspark.sql import functions as F

from tidemark.plans import messages, streams
from tidemark.sources import tables


def test_encoded_messages_parse_back_to_their_fields(spark, odd):
    encoded = {(r["msg_partition"], r["msg_offset"]): r["value_json"] for r in messages.message_encode(spark, odd).collect()}
    decoded = messages.message_decode(spark, odd).collect()
    assert len(encoded) == len({(r["msg_partition"], r["msg_offset"]) for r in decoded})
    for r in decoded:
        obj = json.loads(encoded[(r["msg_partition"], r["msg_offset"])])
        assert obj == {"data": r["data"], "client": r["client"]}


def test_arrival_stamps_are_one_clock_per_micro_batch(spark, odd):
    stamped = streams.tick_arrival_stamp(spark, odd)
    ticks = tables.ticks(spark, odd)
    assert stamped.count() == ticks.count()
    assert stamped.where(F.col("arrival_time").isNull()).count() == 0
    clocks = stamped.select("arrival_time").distinct().count()
    # A table of one file is one micro-batch.
    assert clocks == 1
    assert sorted(stamped.select("tick_id").collect()) == sorted(ticks.select("tick_id").collect())
