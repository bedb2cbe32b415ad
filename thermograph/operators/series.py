"""Time-ordered series for charts and the per-sensor clustering order of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.operators.ordering import with_position

def _series_order():
    return [F.col("event_time").asc_nulls_last(), F.col("sensor_id").asc(), F.col("timestamp").asc()]


def temperature_series(matching: DataFrame) -> DataFrame:
    """Every matching reading, not resampled, with its rank in time order.

    Order: ``event_time`` ascending with nulls last, then sensor id by code point, then
    ``timestamp``. Series are told apart by label, not by sensor.
    """
    cols = ["event_time", "temperature", "sensor_id", "is_anomaly", "timestamp"]
    return with_position(matching.select(*cols), [], _series_order(), cols)


def anomaly_series(matching: DataFrame) -> DataFrame:
    """The anomalous subset of already filtered readings, ranked in the same time order."""
    cols = ["event_time", "temperature", "sensor_id", "timestamp"]
    anomalous = matching.filter(F.col("is_anomaly")).select(*cols)
    return with_position(anomalous, [], _series_order(), cols)


def sensor_time_order(results: DataFrame) -> DataFrame:
    """Each resolved reading with its 1-based rank among its sensor's rows by ascending time."""
    cols = ["sensor_id", "timestamp", "temperature", "is_anomaly"]
    return with_position(results.select(*cols), ["sensor_id"], [F.col("timestamp").asc()], cols)
