"""Saved-view jobs and the dashboard's update action."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators import saved_views, series, summaries
from thermograph.plans.dashboard import dashboard_query, results
from thermograph.sources.tables import load

REQUESTS_TABLE = "view_requests"


def validate_view_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_views.validate_view_requests(load(spark, tables_dir, REQUESTS_TABLE))


def answer_saved_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved request answered at once over the current readings."""
    return saved_views.answer_saved_views(load(spark, tables_dir, REQUESTS_TABLE), results(spark, tables_dir))


@dataclass
class DashboardView:
    """What the dashboard draws for one request."""

    summary: DataFrame
    temperature_series: DataFrame
    anomaly_series: DataFrame


def refresh(spark: SparkSession, tables_dir: str, **options) -> DashboardView:
    """Run one request once and derive the summary and both series from the same rows.

    The matching rows are checkpointed, so the three results come from one scan.
    """
    matching = dashboard_query(spark, tables_dir, **options).checkpoint(eager=True)
    return DashboardView(summaries.summarize(matching), series.temperature_series(matching), series.anomaly_series(matching))


def dashboard_refresh(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The update action as one table: a ``summary`` row, then ``temperature`` and ``anomaly`` points."""
    view = refresh(spark, tables_dir, **options)
    point_cols = ["position", "event_time", "temperature", "sensor_id", "is_anomaly", "timestamp"]
    summary = view.summary.select(
        F.lit("summary").alias("part"),
        *[F.lit(None).alias(c) for c in point_cols],
        "rows",
        "first_time",
        "last_time",
        "anomalies",
    )
    blanks = [F.lit(None).cast("long").alias("rows"), F.lit(None).cast("timestamp").alias("first_time"), F.lit(None).cast("timestamp").alias("last_time"), F.lit(None).cast("long").alias("anomalies")]
    temps = view.temperature_series.select(F.lit("temperature").alias("part"), *point_cols, *blanks)
    anomalies = view.anomaly_series.select(
        F.lit("anomaly").alias("part"), "position", "event_time", "temperature", "sensor_id", F.lit(True).alias("is_anomaly"), "timestamp", *blanks
    )
    typed = summary.select(
        "part",
        F.col("position").cast("long"),
        F.col("event_time").cast("timestamp"),
        F.col("temperature").cast("double"),
        F.col("sensor_id").cast("string"),
        F.col("is_anomaly").cast("boolean"),
        F.col("timestamp").cast("double"),
        "rows",
        "first_time",
        "last_time",
        "anomalies",
    )
    return typed.unionByName(temps).unionByName(anomalies)


# -- reference SQL (DuckDB) --------------------------------------------------------------------

VALIDATED_REQUESTS_SQL = """
WITH checked AS (
  SELECT request_id,
         CASE WHEN time_range IS NULL OR time_range NOT IN ('last_hour', 'last_24_hours', 'last_7_days', 'last_30_days', 'all_time') THEN 'time_range'
              WHEN temp_filter IS NOT NULL AND temp_filter NOT IN ('above_30', 'below_20', 'custom_range') THEN 'temp_filter'
              WHEN anomaly_filter IS NOT NULL AND anomaly_filter NOT IN ('all_data', 'anomalies_only', 'normal_only') THEN 'anomaly_filter'
         END AS problem
  FROM view_requests
)
SELECT request_id, problem IS NULL AS valid, problem FROM checked
"""

SAVED_VIEW_ANSWERS_SQL = """
WITH current_readings AS (
  SELECT sensor_id, "timestamp", temperature, is_anomaly,
         CASE WHEN abs("timestamp") <= 9223372036
              THEN make_timestamp(CAST(round("timestamp" * 1e6) AS BIGINT)) END AS event_time
  FROM labelled_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp") AND NOT isinf("timestamp")
  QUALIFY row_number() OVER (PARTITION BY sensor_id, "timestamp" ORDER BY ingest_ts DESC, ingest_seq DESC) = 1
),
req AS (
  SELECT *,
         (time_range IN ('last_hour', 'last_24_hours', 'last_7_days', 'last_30_days', 'all_time'))
         AND (temp_filter IS NULL OR temp_filter IN ('above_30', 'below_20', 'custom_range'))
         AND (anomaly_filter IS NULL OR anomaly_filter IN ('all_data', 'anomalies_only', 'normal_only')) AS valid,
         epoch_us(requested_at) / 1e6 - CASE time_range WHEN 'last_hour' THEN 3600 WHEN 'last_24_hours' THEN 86400
              WHEN 'last_7_days' THEN 604800 WHEN 'last_30_days' THEN 2592000 END AS cutoff,
         sensor_ids IS NULL OR len(sensor_ids) = 0 OR list_contains(sensor_ids, 'All') AS every_sensor
  FROM view_requests
),
matched AS (
  SELECT r.request_id, c.event_time, c.is_anomaly
  FROM req r JOIN current_readings c
    ON r.valid
   AND (r.cutoff IS NULL OR c."timestamp" >= r.cutoff)
   AND (r.every_sensor OR list_contains(r.sensor_ids, c.sensor_id))
   AND CASE r.temp_filter
         WHEN 'above_30' THEN c.temperature > 30 AND NOT isnan(c.temperature)
         WHEN 'below_20' THEN c.temperature < 20 AND NOT isnan(c.temperature)
         WHEN 'custom_range' THEN r.temp_min IS NULL OR r.temp_max IS NULL
              OR (c.temperature >= r.temp_min AND c.temperature <= r.temp_max AND NOT isnan(c.temperature))
         ELSE true END
   AND CASE r.anomaly_filter WHEN 'anomalies_only' THEN c.is_anomaly WHEN 'normal_only' THEN NOT c.is_anomaly ELSE true END
)
SELECT r.request_id, r.valid,
       CASE WHEN r.valid THEN count(m.request_id) END AS rows,
       CASE WHEN r.valid THEN min(m.event_time) END AS first_time,
       CASE WHEN r.valid THEN max(m.event_time) END AS last_time,
       CASE WHEN r.valid THEN count(m.request_id) FILTER (WHERE m.is_anomaly) END AS anomalies
FROM req r LEFT JOIN matched m ON r.request_id = m.request_id
GROUP BY r.request_id, r.valid
"""
