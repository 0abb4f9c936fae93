"""Fixed schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCRAPED_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("href", T.StringType()),
])

# The eleven columns of one trade, in the order of a listing row.
TRADE_FIELDS = [
    T.StructField("ticker", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("shares", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("shares_total", T.LongType()),
    T.StructField("notification_date", T.TimestampType()),
    T.StructField("url", T.StringType()),
]
TRADE_COLUMNS = [f.name for f in TRADE_FIELDS]
TRADES = T.StructType(TRADE_FIELDS)

# The stored history: a random id, the trade, and the filing day it is
# partitioned by.
STORED_TRADES = T.StructType(
    [T.StructField("id", T.StringType())]
    + TRADE_FIELDS
    + [T.StructField("notification_day", T.DateType())]
)
STORED_COLUMNS = [f.name for f in STORED_TRADES.fields]
# Everything but the id: what makes two stored rows copies of each other.
CONTENT_COLUMNS = [c for c in STORED_COLUMNS if c != "id"]

LOAD_MARKER = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("updated_at", T.DateType()),
])

DIGEST = T.StructType([
    T.StructField("report_day", T.DateType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Column limits of the stored table: text columns and their maximum length
# in characters. Every stored column is also NOT NULL.
TEXT_LIMITS = {
    "ticker": 20,
    "owner": 2000,
    "relationship": 2000,
    "transaction_type": 2000,
    "url": 2000,
}
