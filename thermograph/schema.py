"""Schemas and column names shared by all jobs."""

from pyspark.sql import types as T

# A record as a topic source delivers it (the landed log has the same columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The JSON payload of one reading: fractional epoch seconds and degrees Celsius.
READING_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

# One write to the results table (append-only history).
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

KEY = ["sensor_id", "timestamp"]
RESULT_COLUMNS = ["sensor_id", "timestamp", "temperature", "is_anomaly"]
HISTORY_COLUMNS = ["sensor_id", "timestamp", "temperature", "is_anomaly", "ingest_ts", "ingest_seq"]
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
    ]
)
