"""Continuous labelling: log records in, labelled rows in the results store.

One streaming query reads each record once, decodes and labels it (a native predicate, no Python
worker) and adds each micro-batch to the results store as one write, rejected records included.
The write carries the stream's id and the number of the micro-batch, so a batch that is repeated
after a restart from the checkpoint is not stored twice. Next to it, the store keeps the log positions
taken in so far as ranges, so a record that is landed again, however late, is not stored again. Late
readings are stored under their own timestamp and no watermark drops anything.

Each micro-batch is labelled by the detector saved last, so a new one takes over without a restart.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermograph.detector.registry import newest_detector
from thermograph.operators import labelling as lab
from thermograph.operators.offset_ranges import RANGE_SCHEMA, add_to_ranges, unseen
from thermograph.sources.message_log import read_message_stream
from thermograph.schema import RESULT_COLUMNS
from thermograph.sources.results_store import ResultsStore


@dataclass(frozen=True)
class StreamPaths:
    """The results store that a labelling stream adds to, and its checkpoint."""

    store: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(os.path.join(root, "results"), os.path.join(root, "checkpoint"))


def start_labelling(
    spark: SparkSession,
    source: str,
    model_path: str,
    paths: StreamPaths,
    fmt: str = "parquet",
    source_options: dict[str, str] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the labelling query; fails if no detector is saved at ``model_path``."""
    newest_detector(spark, model_path)
    records = read_message_stream(spark, source, fmt, source_options, max_files_per_trigger)
    store = ResultsStore(spark, paths.store).setup()

    def add(batch: DataFrame, number: int) -> None:
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        name, seen = f"{stream}-{number}", store.offset_ranges(f"{stream}-{number - 1}", RANGE_SCHEMA)
        if not store.has_write(name):
            store.write(unseen(lab.label_records(batch, newest_detector(spark, model_path)), seen), name)
        store.save_offset_ranges(name, lambda stored: add_to_ranges(seen, stored))

    w = records.writeStream.foreachBatch(add).option("checkpointLocation", paths.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return [w.start()]


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    for q in queries:
        q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed") from q.exception()


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until running queries have stored all that was landed before; fails if one of them did."""
    for q in queries:
        q.processAllAvailable()


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.stop()


def appended_with_position(store: ResultsStore) -> DataFrame:
    """Stored readings with the log position each one came from."""
    return store.accepted().where("partition IS NOT NULL").select("partition", "offset", *RESULT_COLUMNS)


def run_with_interruption(
    spark: SparkSession, source: str, model_path: str, paths: StreamPaths, stop_after_batches: int = 1, **kwargs
) -> int:
    """Start continuous labelling, stop it once ``stop_after_batches`` micro-batches are committed,
    then restart from the same checkpoint and run until the log is drained.

    Returns how many records the first run had committed.
    """
    first = start_labelling(spark, source, model_path, paths, available_now=False, **kwargs)
    while first[0].isActive and sum(p.numInputRows > 0 for p in first[0].recentProgress) < stop_after_batches:
        time.sleep(0.05)
    if first[0].exception() is not None:
        await_all(first)
    stop_all(first)
    committed = sum(p.numInputRows for p in first[0].recentProgress)
    await_all(start_labelling(spark, source, model_path, paths, available_now=True, **kwargs))
    return committed
