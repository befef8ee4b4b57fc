"""Column lists and schemas shared by every job.

The raw transaction row is 26 nullable text columns: 16 describe the card
holder and 10 the transaction.  Typing is the jobs' work, so raw readers keep
every column as a string.
"""

from pyspark.sql import types as T

# The card-holder record, in landing order.
CUSTOMER_COLUMNS = [
    "ssn", "cc_num", "first", "last", "gender", "street", "city", "state",
    "zip", "lat", "long", "city_pop", "job", "dob", "acct_num", "profile",
]

# The transaction part of a row, in landing order.
TRANSACTION_COLUMNS = [
    "trans_num", "trans_date", "trans_time", "unix_time", "category", "amt",
    "is_fraud", "merchant", "merch_lat", "merch_long",
]

RAW_COLUMNS = CUSTOMER_COLUMNS + TRANSACTION_COLUMNS
LIVE_COLUMNS = [c for c in RAW_COLUMNS if c != "is_fraud"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Columns typed by cast_transactions; everything else stays text.
DOUBLE_COLUMNS = ["lat", "long", "amt", "merch_lat", "merch_long"]
INT_COLUMNS = ["city_pop", "is_fraud"]
LONG_COLUMNS = ["unix_time"]

TYPED_SCHEMA = T.StructType([
    T.StructField(
        c,
        T.DoubleType() if c in DOUBLE_COLUMNS
        else T.IntegerType() if c in INT_COLUMNS
        else T.LongType() if c in LONG_COLUMNS
        else T.StringType(),
        True,
    )
    for c in RAW_COLUMNS
])

CALENDAR_COLUMNS = ["timestamp", "hour", "day_of_week", "month"]
DISTANCE_COLUMNS = ["distance", "haversine_distance"]
VELOCITY_COLUMNS = [
    "txn_count_1h", "txn_count_24h", "avg_amt_24h", "spend_24h",
    "unique_merchants_24h", "time_since_last_txn",
]
FEATURE_TABLE_COLUMNS = RAW_COLUMNS + CALENDAR_COLUMNS + DISTANCE_COLUMNS + VELOCITY_COLUMNS

LOOKUP_COLUMNS = [
    "category_fraud_rate", "category_txn_count",
    "merchant_fraud_rate", "merchant_txn_count",
    "state_fraud_rate",
]

# Model inputs, in the order the model sees them.
BASE_NUMERIC_FEATURES = [
    "amt", "city_pop", "hour", "day_of_week", "month", "distance",
    "haversine_distance",
] + VELOCITY_COLUMNS
NUMERIC_FEATURES = BASE_NUMERIC_FEATURES + LOOKUP_COLUMNS
CATEGORICAL_FEATURES = ["category", "merchant", "state", "gender", "city", "zip", "job"]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

UNKNOWN = "UNKNOWN"

# Message-topic layout used by the live feed.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType(), True),
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("msg_ts", T.TimestampType(), True),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("msg_value", T.BinaryType(), True),
])

SHARD_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])
