"""Decoding log records into readings, and splitting off records that cannot be stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.json_codec import decode_readings, encode_reading
from thermograph.functions.values import is_finite
from thermograph.operators.resolve import has_valid_key
from thermograph.sources.message_log import RECORD_KEY, unique_records

DECODED_COLUMNS = ["partition", "offset", "record_time", "sensor_id", "temperature", "timestamp"]


def decode(log: DataFrame) -> DataFrame:
    """Decode every record's payload; undecodable payloads give null fields, never an error.

    Works on a batch or a stream; keeps the raw ``value`` for quarantine.
    """
    return log.select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        "value",
        F.inline_outer(decode_readings(F.col("value"))),
    )


def rejection_reason() -> F.Column:
    """Why a decoded record cannot form a results key; null when it can."""
    return (
        F.when(F.col("sensor_id").isNull(), F.lit("no_sensor_id"))
        .when(~is_finite(F.col("timestamp")), F.lit("bad_timestamp"))
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Records that cannot be stored, with the raw payload and a reason."""
    return decoded.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "value", "reason"
    )


def decode_messages(log: DataFrame) -> DataFrame:
    """One decoded row per record position.

    Decoding runs before deduplication, so only the small decoded columns are shuffled,
    never the raw payloads.
    """
    return unique_records(decode(log).select(*DECODED_COLUMNS))


def quarantine_rejected_messages(log: DataFrame) -> DataFrame:
    """One row per rejected record position (the filter runs before the shuffle)."""
    return unique_records(rejected(decode(log)))


def ingest_quality_summary(log: DataFrame) -> DataFrame:
    """Counts of rows, distinct records, accepted and rejected records, and unusable temperatures.

    Each row is decoded where it is read; only record positions and three flags are shuffled.
    """
    d = decode(log)
    ok = has_valid_key()
    temp = F.col("temperature")
    flags = d.select(
        "partition",
        "offset",
        ok.cast("int").alias("ok"),
        (ok & temp.isNull()).cast("int").alias("null_t"),
        (ok & temp.isNotNull() & ~is_finite(temp)).cast("int").alias("bad_t"),
    )
    per_record = flags.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("ok").alias("ok"),
        F.max("null_t").alias("null_t"),
        F.max("bad_t").alias("bad_t"),
    )
    zero = F.lit(0).cast("long")
    return per_record.agg(
        F.coalesce(F.sum("copies"), zero).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.coalesce(F.sum("ok"), zero).cast("long").alias("accepted"),
        F.coalesce(F.sum(1 - F.col("ok")), zero).cast("long").alias("rejected"),
        F.coalesce(F.sum("null_t"), zero).cast("long").alias("null_temperature"),
        F.coalesce(F.sum("bad_t"), zero).cast("long").alias("nonfinite_temperature"),
    )


def encode_readings_json(readings: DataFrame) -> DataFrame:
    """Each reading with its JSON message value (UTF-8 bytes)."""
    return readings.select(
        "sensor_id",
        "timestamp",
        encode_reading(F.col("sensor_id"), F.col("temperature"), F.col("timestamp")).alias("value"),
    )


def as_messages(readings: DataFrame) -> DataFrame:
    """Unkeyed messages ``(key, value)`` for a topic or folder sink."""
    return readings.select(
        F.lit(None).cast("binary").alias("key"),
        encode_reading(F.col("sensor_id"), F.col("temperature"), F.col("timestamp")).alias("value"),
    )
