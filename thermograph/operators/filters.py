"""Dashboard filters: relative time range, sensors, temperature and label.

Every option is validated eagerly: an unknown option string raises ``ValueError``
before any plan is built. Options are matched exactly (case and spaces matter).
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.time import epoch_to_utc_time

# Relative time ranges and their spans in seconds; all_time has no cutoff.
TIME_RANGES = {
    "last_hour": 3600,
    "last_24_hours": 86400,
    "last_7_days": 604800,
    "last_30_days": 2592000,
    "all_time": None,
}
TEMP_FILTERS = (None, "above_30", "below_20", "custom_range")
ANOMALY_FILTERS = (None, "all_data", "anomalies_only", "normal_only")
ALL_SENSORS = "All"

ABOVE_LIMIT = 30.0
BELOW_LIMIT = 20.0
DEFAULT_RANGE = (20.0, 40.0)


def check_time_range(time_range: str) -> None:
    if time_range not in TIME_RANGES:
        raise ValueError(f"unknown time_range {time_range!r}; expected one of {sorted(TIME_RANGES)}")


def check_temp_filter(temp_filter: str | None) -> None:
    if temp_filter not in TEMP_FILTERS:
        raise ValueError(f"unknown temp_filter {temp_filter!r}; expected one of {TEMP_FILTERS}")


def check_anomaly_filter(anomaly_filter: str | None) -> None:
    if anomaly_filter not in ANOMALY_FILTERS:
        raise ValueError(f"unknown anomaly_filter {anomaly_filter!r}; expected one of {ANOMALY_FILTERS}")


def time_cutoff(time_range: str, now: float) -> float | None:
    """The inclusive lower bound on ``timestamp`` for ``time_range`` ending at ``now``."""
    check_time_range(time_range)
    span = TIME_RANGES[time_range]
    return None if span is None else now - span


def sensor_choice(sensor_ids: Iterable[str | None] | None) -> list[str] | None:
    """The sensors to keep, or None for every sensor (null, empty, or containing All)."""
    if sensor_ids is None:
        return None
    ids = list(sensor_ids)
    if not ids or ALL_SENSORS in ids:
        return None
    return sorted({s for s in ids if s is not None})


def filter_time_range(df: DataFrame, time_range: str, now: float) -> DataFrame:
    """Rows with ``timestamp >= now - span``: inclusive cutoff, no upper bound."""
    cutoff = time_cutoff(time_range, now)
    return df if cutoff is None else df.filter(F.col("timestamp") >= F.lit(float(cutoff)))


def filter_sensors(df: DataFrame, sensor_ids: Iterable[str | None] | None) -> DataFrame:
    """Rows of the chosen sensors; ids compare exactly, null elements match nothing."""
    chosen = sensor_choice(sensor_ids)
    if chosen is None:
        return df
    if not chosen:
        return df.filter(F.lit(False))
    return df.filter(F.col("sensor_id").isin(chosen))


def filter_above(df: DataFrame, limit: float = ABOVE_LIMIT) -> DataFrame:
    """Rows with ``temperature > limit``, strictly; NaN never matches, +Infinity does."""
    t = F.col("temperature")
    return df.filter((t > F.lit(limit)) & ~F.isnan(t))


def filter_below(df: DataFrame, limit: float = BELOW_LIMIT) -> DataFrame:
    """Rows with ``temperature < limit``, strictly; NaN never matches, -Infinity does."""
    t = F.col("temperature")
    return df.filter((t < F.lit(limit)) & ~F.isnan(t))


def filter_between(df: DataFrame, temp_min: float | None = DEFAULT_RANGE[0], temp_max: float | None = DEFAULT_RANGE[1]) -> DataFrame:
    """Rows with ``temp_min <= temperature <= temp_max``; a missing bound means no filter."""
    if temp_min is None or temp_max is None:
        return df
    t = F.col("temperature")
    return df.filter((t >= F.lit(float(temp_min))) & (t <= F.lit(float(temp_max))) & ~F.isnan(t))


def filter_label(df: DataFrame, anomaly_filter: str | None) -> DataFrame:
    """Rows by current label: anomalies_only, normal_only, or all_data / None for every row."""
    check_anomaly_filter(anomaly_filter)
    if anomaly_filter == "anomalies_only":
        return df.filter(F.col("is_anomaly"))
    if anomaly_filter == "normal_only":
        return df.filter(~F.col("is_anomaly"))
    return df


def filter_temperature(df: DataFrame, temp_filter: str | None, temp_min: float | None = None, temp_max: float | None = None) -> DataFrame:
    """Apply at most one temperature filter; bounds count only with custom_range."""
    check_temp_filter(temp_filter)
    if temp_filter == "above_30":
        return filter_above(df)
    if temp_filter == "below_20":
        return filter_below(df)
    if temp_filter == "custom_range":
        return filter_between(df, temp_min, temp_max)
    return df


DEFAULT_NOW = 1743120000.0


@dataclass(frozen=True)
class DashboardRequest:
    """The options of one dashboard request; ``now`` defaults to the call time."""

    time_range: str = "last_7_days"
    sensor_ids: tuple[str | None, ...] | None = None
    temp_filter: str | None = None
    temp_min: float | None = None
    temp_max: float | None = None
    anomaly_filter: str | None = None
    now: float | None = None

    def validate(self) -> "DashboardRequest":
        check_time_range(self.time_range)
        check_temp_filter(self.temp_filter)
        check_anomaly_filter(self.anomaly_filter)
        return self

    def at(self) -> float:
        return time.time() if self.now is None else float(self.now)


def query_readings(readings: DataFrame, request: DashboardRequest) -> DataFrame:
    """Resolved readings matching a dashboard request, with UTC ``event_time``.

    Key filters (time, sensor) come first so they reach the scan below key resolution;
    temperature and label filters apply to current values only.
    """
    request.validate()
    df = filter_time_range(readings, request.time_range, request.at())
    df = filter_sensors(df, request.sensor_ids)
    df = filter_temperature(df, request.temp_filter, request.temp_min, request.temp_max)
    df = filter_label(df, request.anomaly_filter)
    return df.select(
        "sensor_id",
        "timestamp",
        epoch_to_utc_time(F.col("timestamp")).alias("event_time"),
        "temperature",
        "is_anomaly",
    )
