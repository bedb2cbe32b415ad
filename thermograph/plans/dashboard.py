"""Dashboard jobs over the results table: filters, summaries, series and sensor lists.

Every job takes a session and the folder holding the tables, reads the write history
``labelled_readings`` and resolves it to current values before filtering on values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.time import epoch_to_utc_time
from thermograph.operators import filters as flt
from thermograph.operators import series, summaries
from thermograph.operators.episodes import anomaly_episodes
from thermograph.operators.resolve import latest_by_key, scan_results
from thermograph.sources.results_store import ResultsStore
from thermograph.sources.tables import load

HISTORY_TABLE = "labelled_readings"
NOW = flt.DEFAULT_NOW


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, HISTORY_TABLE)


def results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table as current values (one row per key)."""
    return scan_results(history(spark, tables_dir))


def query_store(store: ResultsStore, options: flt.DashboardRequest) -> DataFrame:
    """Answer one request from a results store, opening only the dates in its time range."""
    since = flt.time_cutoff(options.time_range, options.at())
    return flt.query_readings(store.current(since), options)


def request(
    time_range: str = "last_7_days",
    sensor_ids=None,
    temp_filter: str | None = None,
    temp_min: float | None = None,
    temp_max: float | None = None,
    anomaly_filter: str | None = None,
    now: float = NOW,
) -> flt.DashboardRequest:
    ids = None if sensor_ids is None else tuple(sensor_ids)
    return flt.DashboardRequest(time_range, ids, temp_filter, temp_min, temp_max, anomaly_filter, now).validate()


def latest_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest write per exact (sensor_id, timestamp) key, all six columns."""
    return latest_by_key(history(spark, tables_dir))


def scan_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole results table as current values."""
    return results(spark, tables_dir)


def epoch_to_utc_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write with its reading time as a UTC instant (null where none exists)."""
    h = history(spark, tables_dir)
    return h.select("ingest_seq", "timestamp", epoch_to_utc_time(F.col("timestamp")).alias("event_time"))


def filter_time_range(spark: SparkSession, tables_dir: str, time_range: str = "last_7_days", now: float = NOW) -> DataFrame:
    return flt.filter_time_range(results(spark, tables_dir), time_range, now)


def filter_sensors(spark: SparkSession, tables_dir: str, sensor_ids=None) -> DataFrame:
    return flt.filter_sensors(results(spark, tables_dir), sensor_ids)


def filter_above_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.filter_above(results(spark, tables_dir))


def filter_below_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.filter_below(results(spark, tables_dir))


def filter_temperature_range(spark: SparkSession, tables_dir: str, temp_min: float | None = 20.0, temp_max: float | None = 40.0) -> DataFrame:
    return flt.filter_between(results(spark, tables_dir), temp_min, temp_max)


def filter_label(spark: SparkSession, tables_dir: str, anomaly_filter: str | None = "anomalies_only") -> DataFrame:
    return flt.filter_label(results(spark, tables_dir), anomaly_filter)


def find_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current reading labelled anomalous, over the whole table."""
    return flt.filter_label(results(spark, tables_dir), "anomalies_only")


def dashboard_query(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Readings matching one dashboard request, with UTC event times."""
    return flt.query_readings(results(spark, tables_dir), request(**options))


def temperature_series(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return series.temperature_series(dashboard_query(spark, tables_dir, **options))


def anomaly_series(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return series.anomaly_series(dashboard_query(spark, tables_dir, **options))


def sensor_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.sensor_time_order(results(spark, tables_dir))


def time_span(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return summaries.time_span(dashboard_query(spark, tables_dir, **options))


def anomaly_count(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return summaries.anomaly_count(dashboard_query(spark, tables_dir, **options))


def dashboard_summary(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return summaries.summarize(dashboard_query(spark, tables_dir, **options))


def default_view_summary(spark: SparkSession, tables_dir: str, now: float = NOW) -> DataFrame:
    """The default view: readings of the last 7 days, their time span and anomaly count."""
    return dashboard_summary(spark, tables_dir, time_range="last_7_days", now=now)


def distinct_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.distinct_sensors(history(spark, tables_dir))


def sorted_sensor_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sorted_sensor_list(history(spark, tables_dir))


def approx_distinct_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_distinct_sensors(history(spark, tables_dir))


def sensor_anomaly_rate(spark: SparkSession, tables_dir: str, time_range: str = "last_7_days", now: float = NOW) -> DataFrame:
    """Per sensor over a dashboard time range: current readings, anomalies and their share."""
    return summaries.sensor_anomaly_rate(flt.filter_time_range(results(spark, tables_dir), time_range, now))


def sensor_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day of the current readings: counts and temperature statistics."""
    return summaries.sensor_daily_summary(results(spark, tables_dir))


def anomaly_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's runs of consecutive anomalous readings, one row per run."""
    return anomaly_episodes(results(spark, tables_dir))


# -- reference SQL (DuckDB) --------------------------------------------------------------------
# Each statement reads the tables as views named after them and states what the job above
# returns; the tests run both and compare.

CURRENT_READINGS_SQL = """
WITH current_readings AS (
  SELECT sensor_id, "timestamp", temperature, is_anomaly, ingest_ts, ingest_seq,
         CASE WHEN abs("timestamp") <= 9223372036
              THEN make_timestamp(CAST(round("timestamp" * 1e6) AS BIGINT)) END AS event_time
  FROM labelled_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp") AND NOT isinf("timestamp")
  QUALIFY row_number() OVER (PARTITION BY sensor_id, "timestamp" ORDER BY ingest_ts DESC, ingest_seq DESC) = 1
)
"""

LATEST_BY_KEY_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, "timestamp", temperature, is_anomaly, ingest_ts, ingest_seq FROM current_readings
"""

SCAN_RESULTS_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, "timestamp", temperature, is_anomaly FROM current_readings
"""

LAST_7_DAYS_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, "timestamp", temperature, is_anomaly FROM current_readings
WHERE "timestamp" >= 1743120000 - 604800
"""

ALL_SENSORS_SQL = SCAN_RESULTS_SQL

ABOVE_30_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, "timestamp", temperature, is_anomaly FROM current_readings
WHERE temperature > 30 AND NOT isnan(temperature)
"""

BELOW_20_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, "timestamp", temperature, is_anomaly FROM current_readings
WHERE temperature < 20 AND NOT isnan(temperature)
"""

BETWEEN_20_AND_40_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, "timestamp", temperature, is_anomaly FROM current_readings
WHERE temperature >= 20 AND temperature <= 40 AND NOT isnan(temperature)
"""

CURRENT_ANOMALIES_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, "timestamp", temperature, is_anomaly FROM current_readings WHERE is_anomaly
"""

DEFAULT_VIEW_ROWS_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, "timestamp", event_time, temperature, is_anomaly FROM current_readings
WHERE "timestamp" >= 1743120000 - 604800
"""

DEFAULT_VIEW_SERIES_SQL = CURRENT_READINGS_SQL + """
SELECT event_time, temperature, sensor_id, is_anomaly, "timestamp",
       row_number() OVER (ORDER BY event_time ASC NULLS LAST, sensor_id, "timestamp") AS position
FROM current_readings WHERE "timestamp" >= 1743120000 - 604800
"""

DEFAULT_VIEW_ANOMALY_SERIES_SQL = CURRENT_READINGS_SQL + """
SELECT event_time, temperature, sensor_id, "timestamp",
       row_number() OVER (ORDER BY event_time ASC NULLS LAST, sensor_id, "timestamp") AS position
FROM current_readings WHERE "timestamp" >= 1743120000 - 604800 AND is_anomaly
"""

SENSOR_TIME_ORDER_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, "timestamp", temperature, is_anomaly,
       row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS position
FROM current_readings
"""

DEFAULT_VIEW_SPAN_SQL = CURRENT_READINGS_SQL + """
SELECT min(event_time) AS first_time, max(event_time) AS last_time
FROM current_readings WHERE "timestamp" >= 1743120000 - 604800
"""

DEFAULT_VIEW_ANOMALY_COUNT_SQL = CURRENT_READINGS_SQL + """
SELECT count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM current_readings WHERE "timestamp" >= 1743120000 - 604800
"""

DEFAULT_VIEW_SUMMARY_SQL = CURRENT_READINGS_SQL + """
SELECT count(*) AS rows, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM current_readings WHERE "timestamp" >= 1743120000 - 604800
"""

DISTINCT_SENSORS_SQL = """
SELECT DISTINCT sensor_id FROM labelled_readings
WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp") AND NOT isinf("timestamp")
"""

SORTED_SENSORS_SQL = """
SELECT sensor_id, row_number() OVER (ORDER BY sensor_id) AS position FROM (""" + DISTINCT_SENSORS_SQL + """)
"""

EVENT_TIMES_SQL = """
SELECT ingest_seq, "timestamp",
       CASE WHEN abs("timestamp") <= 9223372036
            THEN make_timestamp(CAST(round("timestamp" * 1e6) AS BIGINT)) END AS event_time
FROM labelled_readings
"""

SENSOR_DAILY_SUMMARY_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, CAST(event_time AS DATE) AS event_date, count(*) AS readings,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       min(temperature) FILTER (WHERE NOT isnan(temperature) AND NOT isinf(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE NOT isnan(temperature) AND NOT isinf(temperature)) AS max_temperature,
       avg(temperature) FILTER (WHERE NOT isnan(temperature) AND NOT isinf(temperature)) AS mean_temperature
FROM current_readings WHERE event_time IS NOT NULL
GROUP BY sensor_id, CAST(event_time AS DATE)
"""

SENSOR_ANOMALY_RATE_SQL = CURRENT_READINGS_SQL + """
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       (count(*) FILTER (WHERE is_anomaly)) / count(*) AS anomaly_rate
FROM current_readings WHERE "timestamp" >= 1743120000 - 604800
GROUP BY sensor_id
"""

ANOMALY_EPISODES_SQL = CURRENT_READINGS_SQL + """
, counted AS (
  SELECT *, count(*) FILTER (NOT is_anomaly) OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS normals_before
  FROM current_readings
)
SELECT sensor_id, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp, count(*) AS readings,
       min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM counted WHERE is_anomaly GROUP BY sensor_id, normals_before
"""
