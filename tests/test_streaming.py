"""The labelling stream against the batch job, and a stop and restart from the checkpoint."""

import os
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from thermograph.detector import model as dm
from thermograph.detector.forest import ForestSettings, fit_forest, valid_rows
from thermograph.detector.training import assemble_training_set, keyed_samples
from thermograph.operators import offset_ranges
from thermograph.operators.filters import DashboardRequest
from thermograph.operators.offset_ranges import RANGE_SCHEMA, add_to_ranges, unseen
from thermograph.plans.dashboard import query_store
from thermograph.plans.ingest import label_log
from thermograph.schema import MESSAGE_SCHEMA
from thermograph.sources.message_log import read_log
from thermograph.sources.results_store import ResultsStore
from thermograph.streaming import labelling as sl
from tests.support import spark_rows


@pytest.fixture(scope="module")
def model_path(spark, sf0001, tmp_path_factory):
    samples = assemble_training_set(
        spark.read.parquet(f"{sf0001}/baseline_samples.parquet"), spark.read.parquet(f"{sf0001}/outlier_samples.parquet")
    )
    forest = fit_forest(keyed_samples(samples), ForestSettings(n_trees=20))
    path = str(tmp_path_factory.mktemp("model"))
    dm.save(dm.fit_detector(valid_rows(samples), forest), spark, path)
    return path


@pytest.fixture(scope="module")
def landed(data_root, tmp_path_factory):
    """The odd log split into several files, as a landing folder would receive it."""
    table = pq.read_table(f"{data_root}/odd/reading_messages.parquet")
    folder = tmp_path_factory.mktemp("landed")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return str(folder)


def test_stream_equals_batch_and_restart_loses_nothing(spark, model_path, landed, tmp_path):
    detector = dm.load(spark, model_path)
    batch = label_log(read_log(spark, landed), detector, ResultsStore(spark, str(tmp_path / "batch")))
    log = read_log(spark, landed)

    paths = sl.StreamPaths.under(str(tmp_path / "stream"))
    committed = sl.run_with_interruption(spark, landed, model_path, paths, max_files_per_trigger=1)
    assert 0 < committed < log.count()
    store = ResultsStore(spark, paths.store)
    # Every log position is stored once over both runs, although the log was landed twice in part.
    quarantined = store.quarantine()
    assert log.count() > log.select("partition", "offset").distinct().count() == store.history().count() + quarantined.count()
    assert spark_rows(store.current()) == spark_rows(batch)
    positions = sl.appended_with_position(store).select("partition", "offset")
    assert positions.count() == positions.distinct().count() == log.select("partition", "offset").distinct().count() - quarantined.count()
    # Dashboards read the stream's own table, before and after compaction.
    request = DashboardRequest("all_time")
    before = spark_rows(query_store(store, request))
    store.compact()
    assert spark_rows(query_store(store, request)) == before and len(before) == batch.count()


def test_the_latest_record_wins_a_key(spark, model_path, tmp_path):
    # Records made up for the test: one key, ties on record time broken by partition, then by offset.
    early, late = datetime(2025, 1, 1), datetime(2025, 1, 2)
    records = [(0, 9, early, 1.0), (1, 3, late, 2.0), (2, 1, late, 3.0), (2, 2, late, 4.0), (0, 10, late, 5.0)]
    rows = [(p, o, t, 0, "readings", None, f'{{"sensor_id": "a", "temperature": {x}, "timestamp": 7.5}}'.encode()) for p, o, t, x in records]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(str(tmp_path / "log"))
    paths = sl.StreamPaths.under(str(tmp_path / "stream"))
    sl.await_all(sl.start_labelling(spark, str(tmp_path / "log"), model_path, paths, max_files_per_trigger=1))
    assert [r["temperature"] for r in ResultsStore(spark, paths.store).current().collect()] == [4.0]


def test_a_log_landed_twice_is_stored_once(spark, model_path, landed, tmp_path):
    folder = tmp_path / "log"
    read_log(spark, landed).repartition(3).write.parquet(str(folder))
    paths = sl.StreamPaths.under(str(tmp_path / "stream"))
    store = ResultsStore(spark, paths.store)
    sl.await_all(sl.start_labelling(spark, str(folder), model_path, paths, max_files_per_trigger=1))
    once = spark_rows(store.history())
    positions = read_log(spark, landed).select("partition", "offset").distinct()
    # Landed again in another order, while the stream is down.
    read_log(spark, landed).orderBy(F.rand(3)).repartition(2).write.mode("append").parquet(str(folder))
    sl.await_all(sl.start_labelling(spark, str(folder), model_path, paths, max_files_per_trigger=1))
    assert spark_rows(store.history()) == once
    assert len(once) + store._records("rejected", [], store.new_writes(store.state())).count() == positions.count()


def test_offset_ranges_merge_in_any_order(spark):
    rng = random.Random(5)
    taken, ranges = set(), spark.createDataFrame([], RANGE_SCHEMA)
    for _ in range(4):
        batch = [(rng.randrange(2), offset_ranges.BLOCK - 30 + rng.randrange(60)) for _ in range(50)]
        records = spark.createDataFrame(batch, "partition int, offset long")
        new = [tuple(r) for r in unseen(records, ranges).collect()]
        assert sorted(new) == sorted(set(batch) - taken)
        taken |= set(batch)
        ranges = spark.createDataFrame(add_to_ranges(ranges, records).select("partition", "block", "offset", "last").collect(), RANGE_SCHEMA)
    held = [(r.partition, o) for r in ranges.collect() for o in range(r.offset, r.last + 1)]
    assert sorted(held) == sorted(taken)
    # No two ranges of a block touch.
    starts = {(p, o) for p, o in taken if (p, o - 1) not in taken or o % offset_ranges.BLOCK == 0}
    assert ranges.count() == len(starts)


def test_a_detector_saved_meanwhile_labels_the_next_records(spark, model_path, landed, tmp_path):
    model = str(tmp_path / "model")
    dm.save(dm.Detector(dm.load(spark, model_path).forest, 1.0), spark, model)
    folder, paths = str(tmp_path / "log"), sl.StreamPaths.under(str(tmp_path / "stream"))
    log = read_log(spark, landed).dropDuplicates(["partition", "offset"])
    log.where("offset % 2 = 0").write.parquet(folder)
    (query,) = sl.start_labelling(spark, folder, model, paths, available_now=False)
    query.processAllAvailable()
    dm.save(dm.Detector(dm.load(spark, model_path).forest, -1.0), spark, model)
    log.where("offset % 2 = 1").write.mode("append").parquet(folder)
    query.processAllAvailable()
    query.stop()
    finite = sl.appended_with_position(ResultsStore(spark, paths.store)).where("abs(temperature) < double('inf')")
    assert {(r[0], r[1]) for r in finite.selectExpr("offset % 2 = 1", "is_anomaly").distinct().collect()} == {(False, False), (True, True)}


def test_missing_model_fails(spark, landed, tmp_path):
    with pytest.raises(dm.ModelNotFound):
        sl.start_labelling(spark, landed, str(tmp_path / "none"), sl.StreamPaths.under(str(tmp_path / "s")))


def test_stream_publish_decodes_back(spark, data_root, tmp_path):
    from thermograph.functions.json_codec import decode_reading
    from thermograph.operators.resolve import scan_results
    from thermograph.streaming.publish import publish_stream

    current = scan_results(spark.read.parquet(f"{data_root}/sf0.001/labelled_readings.parquet"))
    folder = tmp_path / "readings"
    current.write.parquet(str(folder))
    stream = spark.readStream.schema(current.schema).parquet(str(folder))
    q = publish_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    out = spark.read.parquet(str(tmp_path / "out"))
    back = out.select(decode_reading(F.col("value")).alias("r")).select("r.*")
    assert spark_rows(back) == spark_rows(current.select("sensor_id", "temperature", "timestamp"))
