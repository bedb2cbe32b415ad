"""Jobs that keep the service healthy: nightly upkeep, repair after an outage, silent and respelled sensors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.detector import model as dm
from thermograph.operators import labelling as lab
from thermograph.operators import sensors
from thermograph.operators.resolve import latest_by_key
from thermograph.plans.dashboard import CURRENT_READINGS_SQL, NOW, history
from thermograph.plans.ingest import landed_log
from thermograph.plans.training import saved_detector
from thermograph.schema import KEY
from thermograph.session import new_work_dir
from thermograph.sources.results_store import RECORD_SCHEMA, SUMMARY_COLUMNS, ResultsStore, latest_writes


def nightly_store_upkeep(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, last_run: str = "2025-03-27T00:00:00Z"
) -> DataFrame:
    """Merge the days written to since ``last_run`` and correct their summaries; return all summaries.

    The store first gets the write history up to then, merged, and the later writes as they came.
    """
    store = ResultsStore(spark, store_root or os.path.join(new_work_dir(spark, "nightly"), "results")).setup()
    writes, later = history(spark, tables_dir), F.col("ingest_ts") >= F.lit(last_run).cast("timestamp")
    store.append(writes.where(~later))
    store.merge_new_writes()
    store.append(writes.where(later))
    store.merge_new_writes()
    return store.state().summaries.where("status = 'accepted'").select(*SUMMARY_COLUMNS)


def repair_store(store: ResultsStore, log: DataFrame, detector: dm.Detector, found_at: str) -> DataFrame:
    """Bring a results store in line with the whole log; return the repaired readings.

    For each key, the last record of the log counts. Where the store has no such key or another
    temperature, that record is labelled and stored. ``missing`` tells the first case. What is found is
    written to ``found_at``, so that the store gets and the caller sees the same rows.
    """
    winners = latest_writes(lab.label_records(log, detector).where("status = 'accepted'"))
    stored = store.current().select(*KEY, F.col("temperature").alias("stored"), F.lit(True).alias("known"))
    differs = F.col("known").isNull() | ~F.col("temperature").eqNullSafe(F.col("stored"))
    winners.join(stored, KEY, "left").where(differs).withColumn("missing", F.col("known").isNull()).write.parquet(found_at)
    found = store.spark.read.parquet(found_at)
    store.write(found.select(*RECORD_SCHEMA.names))
    return found.select(*KEY, "temperature", "is_anomaly", "missing")


def repair_after_outage(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    model_path: str | None = None,
    outage_start: str = "2025-03-10T00:00:00Z",
    outage_end: str = "2025-03-11T00:00:00Z",
) -> DataFrame:
    """Store what the labelling stream missed while it was down, found by comparing the log with the table.

    The store is filled from the write history and the log without the records of the outage.
    """
    work = work_dir or new_work_dir(spark, "repair")
    detector, _ = saved_detector(spark, tables_dir, model_path)
    log = landed_log(spark, tables_dir)
    start, end = (F.lit(t).cast("timestamp") for t in (outage_start, outage_end))
    store = ResultsStore(spark, os.path.join(work, "results")).setup()
    store.append(history(spark, tables_dir))
    store.write(lab.label_records(log.where((F.col("timestamp") < start) | (F.col("timestamp") >= end)), detector))
    return repair_store(store, log, detector, os.path.join(work, "repaired"))


def sensor_silences(spark: SparkSession, tables_dir: str, now: float = NOW, min_silence: float = 86_400.0) -> DataFrame:
    """When each sensor sent nothing for longer than ``min_silence`` seconds."""
    return sensors.sensor_silences(history(spark, tables_dir), now, min_silence)


def merge_sensor_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings with one id per device, however gateways spelled it."""
    return sensors.merge_sensor_spellings(latest_by_key(history(spark, tables_dir)))


# -- reference SQL (DuckDB) --------------------------------------------------------------------

DAILY_SUMMARIES_SQL = CURRENT_READINGS_SQL + """
, added AS (
  SELECT CAST(CASE WHEN abs("timestamp") <= 9223372036 THEN make_timestamp(CAST(round("timestamp" * 1e6) AS BIGINT)) END AS DATE) AS day,
         count(*) FILTER (ingest_ts >= '2025-03-27T00:00:00Z') AS new_writes
  FROM labelled_readings WHERE sensor_id IS NOT NULL AND isfinite("timestamp") GROUP BY day
), days AS (
  SELECT CAST(event_time AS DATE) AS event_date, count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies,
         min(event_time) AS first_time, max(event_time) AS last_time
  FROM current_readings GROUP BY event_date
)
SELECT event_date, new_writes, readings, anomalies, first_time, last_time
FROM days JOIN added ON event_date IS NOT DISTINCT FROM day
"""

SENSOR_SILENCES_SQL = CURRENT_READINGS_SQL + """
, next_readings AS (
  SELECT sensor_id, "timestamp" AS last_seen, lead("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS back_at
  FROM current_readings WHERE "timestamp" <= 1743120000
)
SELECT *, coalesce(back_at, 1743120000) - last_seen AS seconds FROM next_readings
WHERE coalesce(back_at, 1743120000) - last_seen > 86400
"""
