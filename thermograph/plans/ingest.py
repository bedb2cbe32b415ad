"""Message-log jobs: read, decode, quarantine, summarise, encode, publish, label and merge."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.detector import model as dm
from thermograph.operators import labelling as lab
from thermograph.operators import messages as msg
from thermograph.operators.delays import arrival_delays
from thermograph.plans.dashboard import history, results
from thermograph.plans.training import saved_detector
from thermograph.session import new_work_dir
from thermograph.sources.message_log import read_landed_log, read_log
from thermograph.sources.results_store import ResultsStore
from thermograph.schema import HISTORY_COLUMNS
from thermograph.sources.tables import table_path

LOG_TABLE = "reading_messages"
log = logging.getLogger(__name__)


def landed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, LOG_TABLE))


def read_landed_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed_log(spark, table_path(tables_dir, LOG_TABLE))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.decode_messages(landed_log(spark, tables_dir))


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected records to the quarantine table at ``path``."""
    rejects.write.mode("append").parquet(path)


def quarantine_rejected_messages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write every rejected record, once, to a quarantine table and return it as read back."""
    path = quarantine_path or os.path.join(new_work_dir(spark, "quarantine"), "quarantine")
    write_quarantine(msg.quarantine_rejected_messages(landed_log(spark, tables_dir)), path)
    return spark.read.parquet(path)


def ingest_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.ingest_quality_summary(landed_log(spark, tables_dir))


def arrival_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how long accepted readings took to reach the log."""
    return arrival_delays(msg.decode_messages(landed_log(spark, tables_dir)))


def encode_readings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.encode_readings_json(results(spark, tables_dir))


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write unkeyed messages to a folder, or to a topic with ``fmt="kafka"``.

    The topic writer waits for the partition leader's acknowledgement of every record
    (``acks=1``); pass ``kafka.bootstrap.servers`` in ``options``.
    """
    if fmt == "kafka":
        opts = {"kafka.acks": "1", **(options or {})}
        messages.write.format("kafka").option("topic", target).options(**opts).save()
    else:
        messages.write.mode("append").format(fmt).options(**(options or {})).save(target)


def publish_readings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish every current reading as one message to a folder; return the messages written."""
    path = target or os.path.join(new_work_dir(spark, "publish"), "messages")
    publish(msg.as_messages(results(spark, tables_dir)), path)
    return spark.read.parquet(path)


def label_log(log_df: DataFrame, detector: dm.Detector, store: ResultsStore) -> DataFrame:
    """Batch labelling of a message log into a results store; returns the resolved table.

    Rejected records go to the store's quarantine in the same write. Copies of a record give
    identical writes, which the resolution on read collapses, so the log is not deduplicated.
    """
    store.setup().write(lab.label_records(log_df, detector))
    return store.current()


def batch_label_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Label the whole landed log with the saved detector and write the results table."""
    detector, _ = saved_detector(spark, tables_dir, model_path)
    store = ResultsStore(spark, os.path.join(work_dir or new_work_dir(spark, "batch-label"), "results"))
    return label_log(landed_log(spark, tables_dir), detector, store)


def upsert_results_batch(spark: SparkSession, tables_dir: str, work_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Merge the decoded, labelled log into the stored results; write and return the merged table."""
    work = work_dir or new_work_dir(spark, "upsert")
    detector, _ = saved_detector(spark, tables_dir, model_path)
    batch = ResultsStore(spark, os.path.join(work, "batch"))
    batch.write(lab.label_records(landed_log(spark, tables_dir), detector))
    path = os.path.join(work, "merged")
    lab.merge_batch(history(spark, tables_dir), batch.history()).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def append_results(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append the write history as one batch to a new results store; return the stored rows."""
    store = ResultsStore(spark, store_root or os.path.join(new_work_dir(spark, "append"), "results")).setup()
    store.append(history(spark, tables_dir))
    return store.history()


def compact_results(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Copy the history into a store, compact it to one row per key, and return the table read back."""
    store = ResultsStore(spark, store_root or os.path.join(new_work_dir(spark, "compact"), "results")).setup()
    store.append(history(spark, tables_dir))
    return store.compact().select(*HISTORY_COLUMNS)


def report_anomalies(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Make sure the store exists, then list and log every current anomaly.

    The anomalies are written once to the store folder; the log lines are written by the
    executors from those same rows, so what is returned is exactly what was logged.
    """
    work = work_dir or new_work_dir(spark, "report")
    ResultsStore(spark, os.path.join(work, "results")).setup()
    anomalies = results(spark, tables_dir).filter(F.col("is_anomaly"))
    listed = os.path.join(work, "anomalies")
    anomalies.write.mode("errorifexists").parquet(listed)
    found = spark.read.parquet(listed)
    line = F.to_json(F.struct("sensor_id", "temperature", "timestamp"))
    found.select(line.alias("value")).write.mode("errorifexists").text(os.path.join(work, "anomaly_log"))
    log.info("logged current anomalies to %s", os.path.join(work, "anomaly_log"))
    return found


def label_drift_report(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    detector, _ = saved_detector(spark, tables_dir, model_path)
    return lab.drift_report(results(spark, tables_dir), detector)


def relabel_store(store: ResultsStore, detector: dm.Detector) -> DataFrame:
    """Append a new label for every current reading of the store as a later write; return the table."""
    stored = store.accepted()
    last = stored.agg(F.max("ingest_ts").alias("ts"), F.max("ingest_seq").alias("seq"), F.max("priority").alias("priority")).first()
    if last["ts"] is not None:
        store.append(lab.relabel_writes(store.current(), detector, last["ts"], int(last["seq"] or 0)), last["priority"] or 0)
    return store.current()


def relabel_results_after_retrain(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Bring the write history into a results store and relabel it there with the saved detector."""
    store = ResultsStore(spark, os.path.join(work_dir or new_work_dir(spark, "relabel"), "results")).setup()
    store.append(history(spark, tables_dir))
    return relabel_store(store, saved_detector(spark, tables_dir, model_path)[0])


# -- reference SQL (DuckDB) --------------------------------------------------------------------

UNIQUE_LOG_RECORDS_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", timestamp_type, topic, "key", "value" FROM reading_messages
"""

STORED_WRITES_SQL = """
SELECT ingest_seq, sensor_id, "timestamp", temperature, is_anomaly, ingest_ts,
       CAST(CASE WHEN abs("timestamp") <= 9223372036
                 THEN make_timestamp(CAST(round("timestamp" * 1e6) AS BIGINT)) END AS DATE) AS event_date
FROM labelled_readings
WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp") AND NOT isinf("timestamp")
"""
