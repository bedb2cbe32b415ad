"""Global summaries of matching readings and sensor listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.time import epoch_to_utc_date
from thermograph.functions.values import is_finite
from thermograph.operators.ordering import with_position


def _anomalies():
    return F.coalesce(F.count_if(F.col("is_anomaly")), F.lit(0)).cast("long")


def time_span(matching: DataFrame) -> DataFrame:
    """Least and greatest non-null ``event_time``; both null when there is none."""
    return matching.agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def anomaly_count(matching: DataFrame) -> DataFrame:
    """Number of anomalous rows; 0 when nothing matches."""
    return matching.agg(_anomalies().alias("anomalies"))


def summarize(matching: DataFrame) -> DataFrame:
    """Rows, time span and anomaly count in one aggregate: ``(0, null, null, 0)`` when empty."""
    return matching.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        _anomalies().alias("anomalies"),
    )


def distinct_sensors(history: DataFrame) -> DataFrame:
    """Every exact sensor id of the results table.

    Resolution never removes a sensor, so this reads the write history directly
    (a partial aggregate per task, then one small shuffle of ids).
    """
    valid = history.filter(F.col("sensor_id").isNotNull() & is_finite(F.col("timestamp")))
    return valid.select("sensor_id").distinct()


def sorted_sensor_list(history: DataFrame) -> DataFrame:
    """Distinct sensor ids with their 1-based rank in code point order."""
    return with_position(distinct_sensors(history), [], [F.col("sensor_id").asc()], ["sensor_id"])


def approx_distinct_sensors(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct sensors (relative std. error ``rsd``)."""
    valid = history.filter(F.col("sensor_id").isNotNull() & is_finite(F.col("timestamp")))
    return valid.agg(F.approx_count_distinct("sensor_id", rsd).cast("long").alias("sensors"))


def sensor_daily_summary(current: DataFrame) -> DataFrame:
    """Per sensor and UTC reading day: readings, anomalies, and min/max/mean of finite temperatures.

    One aggregate with a partial (map-side) step; readings without a valid event time are
    left out, as they have no day.
    """
    t = F.col("temperature")
    finite = F.when(is_finite(t), t)
    day = epoch_to_utc_date(F.col("timestamp"))
    return (
        current.withColumn("event_date", day)
        .filter(F.col("event_date").isNotNull())
        .groupBy("sensor_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            _anomalies().alias("anomalies"),
            F.min(finite).alias("min_temperature"),
            F.max(finite).alias("max_temperature"),
            F.avg(finite).alias("mean_temperature"),
        )
    )


def sensor_anomaly_rate(matching: DataFrame) -> DataFrame:
    """Per sensor among matching readings: readings, anomalies and their share (one aggregate
    with a partial step), so sensors can be ranked for inspection."""
    per_sensor = matching.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), _anomalies().alias("anomalies"))
    return per_sensor.withColumn("anomaly_rate", F.col("anomalies") / F.col("readings"))
