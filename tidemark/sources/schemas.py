"""Declared schemas of the warehouse tables and sinks.

Every table is read with its declared schema, never an inferred one.  Times
are zoneless (``TIMESTAMP_NTZ``, exchange local time) and every column is
nullable: the tables are bags with no declared key.
"""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


TS = TimestampNTZType()
PRICE = DecimalType(10, 4)

TICKS = _struct(
    ("tick_id", LongType()),
    ("stock_code", StringType()),
    ("turnover", DoubleType()),
    ("market_count", DoubleType()),
    ("current_market_value", DoubleType()),
    ("trade_time", TS),
    ("trade_date", TS),
)

QUOTES = _struct(
    ("stock_code", StringType()),
    ("stock_name", StringType()),
    ("currency_code", StringType()),
    ("exchange", StringType()),
    ("yclose", DoubleType()),
    ("topen", DoubleType()),
    ("tmax", DoubleType()),
    ("tmin", DoubleType()),
    ("latest_price", DoubleType()),
    ("trading_volume", IntegerType()),
    ("transaction_amount", IntegerType()),
    ("trade_time", TS),
    ("trade_date", TS),
)

ASSETS = _struct(("stock_code", StringType()), ("asset", StringType()))

# The snapshot store's 36 physical columns, in the store's column order.
SNAPSHOTS_STORED = _struct(
    ("id", LongType()),
    ("stock_code", StringType()),
    ("stock_name", StringType()),
    ("topen", PRICE),
    ("yclose", PRICE),
    ("current_price", PRICE),
    ("day_high_price", PRICE),
    ("day_lowest_price", PRICE),
    ("bid_price", PRICE),
    ("bidding_price", PRICE),
    ("number_of_shares_traded", IntegerType()),
    ("transaction_amount", DecimalType(14, 4)),
    ("buy_one_application", IntegerType()),
    ("buy_one_quotation", PRICE),
    ("buy_two_application", IntegerType()),
    ("buy_three_application", IntegerType()),
    ("buy_four_application", IntegerType()),
    ("sell_one", IntegerType()),
    ("trade_date", TS),
    ("trade_time", TS),
    ("create_time", TS),
    ("update_time", TS),
    ("buy_five_application", IntegerType()),
    ("sell_two", IntegerType()),
    ("sell_three", IntegerType()),
    ("sell_four", IntegerType()),
    ("sell_five", IntegerType()),
    ("buy_two_quotation", PRICE),
    ("buy_three_quotation", PRICE),
    ("buy_four_quotation", PRICE),
    ("buy_five_quotation", PRICE),
    ("sell_one_quotation", PRICE),
    ("sell_two_quotation", PRICE),
    ("sell_three_quotation", PRICE),
    ("sell_four_quotation", PRICE),
    ("sell_five_quotation", PRICE),
)

# What the price-level jobs declare over the store: three of the 36 columns,
# the price as a bare whole-number DECIMAL.
SNAPSHOTS_LEVELS = _struct(
    ("stock_code", StringType()),
    ("current_price", DecimalType(10, 0)),
    ("trade_time", TS),
)

# The same three columns with the store's four-decimal price kept.
SNAPSHOTS_EXACT = _struct(
    ("stock_code", StringType()),
    ("current_price", PRICE),
    ("trade_time", TS),
)

MESSAGES = _struct(
    ("msg_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("msg_time", TS),
    ("msg_key", StringType()),
    ("value", StringType()),
)

# Fields of one client message, as the topic declares them.
MESSAGE_FIELDS = _struct(("data", StringType()), ("client", StringType()))

ORDERS = _struct(
    ("order_no", LongType()),
    ("timezone", StringType()),
    ("send_time", TS),
)

REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TS),
    ("start_text", StringType()),
    ("end_text", StringType()),
    ("period", StringType()),
    ("report_year", IntegerType()),
    ("report_month", IntegerType()),
)

# Sink tables.
VOLUME_RATIO_SINK = _struct(("volume_ratio", DoubleType()))
TICK_COUNT_SINK = _struct(("stock_code", StringType()), ("tick_count", DoubleType()))
