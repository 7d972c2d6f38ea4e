"""Schemas of the raw feeds, the staged tables and the star schema.

Every JSON leaf is declared as a string and cast afterwards, so that a number,
a numeric string and a junk string all reach the same cast rules.
"""

from pyspark.sql import types as T

# Null placeholder used inside surrogate keys (the value every downstream
# consumer of the keys expects).
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Regular trading session on the exchange clock.
EXCHANGE_ZONE = "America/New_York"
SESSION_OPEN = "09:30:00"
SESSION_CLOSE = "16:00:00"
SESSION_MINUTES = 390

RAW_LOG = T.StructType([
    T.StructField("record_content", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

# Tick message as parsed from raw text: every leaf read as text.
TICK_TEXT = T.StructType([
    T.StructField("Open", T.StringType()),
    T.StructField("High", T.StringType()),
    T.StructField("Low", T.StringType()),
    T.StructField("Close", T.StringType()),
    T.StructField("Volume", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("processing_time", T.StringType()),
])

# Profile envelope: only the paths the models read.
PROFILE_TEXT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("raw_data", T.StructType([
        T.StructField("longName", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("marketCap", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("website", T.StringType()),
    ])),
    T.StructField("extracted_at", T.StringType()),
])

MINUTE_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_time", T.TimestampType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.DoubleType()),
])
BAR_MEASURES = ["Open", "High", "Low", "Close", "Volume"]

TICK_TOPIC = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("theme", T.StringType()),
])

LANDED_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

STG_STOCK_PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("trade_timestamp", T.TimestampNTZType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("transaction_id", T.StringType()),
])
PRICE_COLUMNS = [f.name for f in STG_STOCK_PRICES.fields]

STG_COMPANY_INFO = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
])
COMPANY_COLUMNS = [f.name for f in STG_COMPANY_INFO.fields]

DIM_COMPANY = T.StructType([
    T.StructField("company_pk", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("website", T.StringType()),
])
DIM_COLUMNS = [f.name for f in DIM_COMPANY.fields]

FACT_STOCK_PRICES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("company_pk", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("trade_timestamp", T.TimestampNTZType()),
])
FACT_COLUMNS = [f.name for f in FACT_STOCK_PRICES.fields]

CHECK_REPORT = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
