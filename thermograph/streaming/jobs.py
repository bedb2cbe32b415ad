"""Streaming jobs over the landed message log, each with its own checkpoint folder.

Labelling jobs use the detector saved at ``model_path`` and fail if there is none. Without a path
they use the one that ``train_detector`` keeps for the sample tables, trained now if need be.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.detector import model as dm
from thermograph.plans import dashboard
from thermograph.plans.training import fit_detector_on_readings, train, trained_model
from thermograph.schema import MESSAGE_COLUMNS, RESULT_COLUMNS
from thermograph.session import new_work_dir
from thermograph.sources.message_log import read_log, read_message_stream, unique_records
from thermograph.sources.results_store import ResultsStore, latest_writes
from thermograph.sources.tables import table_path
from thermograph.streaming import labelling as sl

LOG_TABLE = "reading_messages"
DELIVERED_COLUMNS = ["partition", "offset", "timestamp", "topic", "key", "value"]


def read_message_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Subscribe to the log from its earliest record and deliver every record once.

    The stream is drained into a Parquet sink (checkpointed under ``work_dir``); reading the
    sink back keeps each log position once, however often the log repeats it.
    """
    work = work_dir or new_work_dir(spark, "message-stream")
    stream = read_message_stream(spark, table_path(tables_dir, LOG_TABLE))
    out = os.path.join(work, "records")
    q = (
        stream.select(*MESSAGE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    sl.await_all([q])
    return unique_records(spark.read.parquet(out).select(*MESSAGE_COLUMNS)).select(*DELIVERED_COLUMNS)


def stream_label_readings(spark: SparkSession, tables_dir: str, work_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Label the log as a stream with the saved detector; return the resolved results table."""
    paths = sl.StreamPaths.under(work_dir or new_work_dir(spark, "stream-label"))
    model = model_path or trained_model(spark, tables_dir)
    sl.await_all(sl.start_labelling(spark, table_path(tables_dir, LOG_TABLE), model, paths))
    return ResultsStore(spark, paths.store).current()


def stream_resume_after_stop(spark: SparkSession, tables_dir: str, work_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Stop the labelling stream part-way, restart it from its checkpoint until drained, and
    return every row it appended, with the log position each came from."""
    paths = sl.StreamPaths.under(work_dir or new_work_dir(spark, "stream-resume"))
    model = model_path or trained_model(spark, tables_dir)
    sl.run_with_interruption(spark, table_path(tables_dir, LOG_TABLE), model, paths)
    return sl.appended_with_position(ResultsStore(spark, paths.store))


def stream_replay_from_earliest(spark: SparkSession, tables_dir: str, work_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Rebuild the results table from the first record under a new, empty checkpoint."""
    paths = sl.StreamPaths.under(work_dir or new_work_dir(spark, "stream-replay"))
    checkpoint = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.checkpoint)
    if checkpoint.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(checkpoint):
        raise FileExistsError(f"replay needs a new checkpoint, found {paths.checkpoint}")
    model = model_path or trained_model(spark, tables_dir)
    sl.await_all(sl.start_labelling(spark, table_path(tables_dir, LOG_TABLE), model, paths))
    return ResultsStore(spark, paths.store).current()


def live_dashboard(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    model_path: str | None = None,
    retrain: bool = True,
    checkpoint: str | None = None,
    **options,
) -> DataFrame:
    """Train the detector, label the log into the stored results, and answer one dashboard request.

    With ``retrain=False`` the detector saved at ``model_path`` is used, however it was fitted; it
    is an error if there is none. ``options`` are those of ``dashboard.request``.
    """
    work = work_dir or new_work_dir(spark, "live")
    model = model_path or os.path.join(work, "model")
    if retrain:
        train(spark, tables_dir, model)
    paths = sl.StreamPaths(os.path.join(work, "results"), checkpoint or os.path.join(work, "checkpoint"))
    store = ResultsStore(spark, paths.store)
    if not store.exists():
        store.append(dashboard.history(spark, tables_dir))
    sl.await_all(sl.start_labelling(spark, table_path(tables_dir, LOG_TABLE), model, paths))
    return dashboard.query_store(store, dashboard.request(**options))


def swap_detector_midstream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    checkpoint: str | None = None,
    swap_time: str = "2025-03-01T00:00:00Z",
) -> DataFrame:
    """Save a new detector while the labelling stream runs; the readings it gets from then on have its labels.

    The log is landed in the order of record time: once everything before ``swap_time`` is stored, the
    detector fitted on the stored readings replaces the first one. ``detector`` tells which of the two
    labelled a reading.
    """
    work = work_dir or new_work_dir(spark, "swap")
    landing, model = os.path.join(work, "landing"), os.path.join(work, "model")
    paths = sl.StreamPaths(os.path.join(work, "results"), checkpoint or os.path.join(work, "checkpoint"))
    log, late = read_log(spark, table_path(tables_dir, LOG_TABLE)), F.col("timestamp") >= F.lit(swap_time).cast("timestamp")
    dm.save(dm.load(spark, trained_model(spark, tables_dir)), spark, model)
    log.where(~late).write.parquet(landing)
    queries = sl.start_labelling(spark, landing, model, paths, available_now=False)
    try:
        sl.drain(queries)
        fit_detector_on_readings(spark, tables_dir, model)
        log.where(late).write.mode("append").parquet(landing)
        sl.drain(queries)
    finally:
        sl.stop_all(queries)
    detector = F.when(F.col("ingest_ts") < F.lit(swap_time).cast("timestamp"), 1).otherwise(2)
    return latest_writes(ResultsStore(spark, paths.store).accepted()).select(*RESULT_COLUMNS, detector.alias("detector"))
