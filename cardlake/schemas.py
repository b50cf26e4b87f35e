"""Column names and types shared by every job."""

from pyspark.sql import types as T

# The 22 transaction fields of a CSV drop or a topic message, in export order.
FIELDS = (
    "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "first",
    "last", "gender", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "dob", "trans_num", "unix_time", "merch_lat",
    "merch_long", "is_fraud",
)

# Typed columns of the raw table, in the same order.
TYPED_FIELDS = T.StructType([
    T.StructField("trans_date_trans_time", T.TimestampNTZType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DecimalType(12, 2)),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.ShortType()),
])

RAW_SCHEMA = T.StructType(TYPED_FIELDS.fields + [T.StructField("ingested_at", T.TimestampNTZType())])
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# All-text view of one transaction, as decoded from a message or a CSV record.
TEXT_FIELDS = T.StructType([T.StructField(name, T.StringType()) for name in FIELDS])

# Message envelope of the transaction topic.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampNTZType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Monthly CSV drops, one row per physical line.
CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Variant A store: features per category and state over all history.
STATE_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("quarter_label", T.StringType()),
    T.StructField("batch_run_ts", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("avg_amt", T.DecimalType(10, 4)),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("fraud_count", T.LongType()),
    T.StructField("fraud_rate", T.DecimalType(6, 4)),
    T.StructField("avg_velocity_per_card", T.DecimalType(8, 2)),
    T.StructField("state", T.StringType()),
])
STATE_SNAPSHOT_COLUMNS = tuple(f.name for f in STATE_SNAPSHOT_SCHEMA.fields)

# The nine columns a feature lookup returns: state right after category.
LOOKUP_COLUMNS = (
    "quarter_label", "batch_run_ts", "category", "state", "avg_amt",
    "total_transactions", "fraud_count", "fraud_rate", "avg_velocity_per_card",
)

# Variant B store: features per category for one quarter.
QUARTER_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("batch_quarter", T.StringType()),
    T.StructField("run_timestamp", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("avg_amt", T.DecimalType(12, 4)),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("fraud_count", T.LongType()),
    T.StructField("fraud_rate", T.DecimalType(8, 6)),
    T.StructField("avg_city_pop", T.DecimalType(12, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
])
QUARTER_SNAPSHOT_COLUMNS = tuple(f.name for f in QUARTER_SNAPSHOT_SCHEMA.fields)
