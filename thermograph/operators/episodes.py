"""Runs of consecutive anomalous readings: one row per incident instead of one per reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.values import finite_or_null
from thermograph.operators.running import running_total


def anomaly_episodes(readings: DataFrame) -> DataFrame:
    """Longest runs of a sensor's readings, in time order, that are all anomalous.

    Anomalous readings belong to one run exactly when equally many normal readings of the sensor
    come before them. That count is a distributed running total, so a busy sensor is split over tasks.
    """
    marked = readings.withColumn("normal", (~F.col("is_anomaly")).cast("long"))
    counted = running_total(marked, ["sensor_id"], [F.col("timestamp").asc()], "normal", "normals_before")
    finite = finite_or_null(F.col("temperature"))
    return (
        counted.where("is_anomaly")
        .groupBy("sensor_id", "normals_before")
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count("*").alias("readings"),
            F.min(finite).alias("min_temperature"),
            F.max(finite).alias("max_temperature"),
        )
        .drop("normals_before")
    )
