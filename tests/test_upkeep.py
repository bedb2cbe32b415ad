"""Repair after an outage, respelled sensors and a detector swapped while the stream runs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from thermograph.detector import model as dm
from thermograph.operators import sensors
from thermograph.operators.labelling import label_records
from thermograph.operators.resolve import latest_by_key
from thermograph.plans import dashboard, ingest, training, upkeep
from thermograph.sources.results_store import ResultsStore, latest_writes
from thermograph.streaming import jobs
from tests.support import spark_rows


def test_repair_finds_what_the_outage_left_out(spark, sf0001, tmp_path):
    found = upkeep.repair_after_outage(spark, sf0001, str(tmp_path))
    store = ResultsStore(spark, str(tmp_path / "results"))
    detector, _ = training.saved_detector(spark, sf0001)
    log = ingest.landed_log(spark, sf0001)
    winners = latest_writes(label_records(log, detector).where("status = 'accepted'")).select("sensor_id", "timestamp", "temperature", "is_anomaly")
    current = store.current()
    # The table now agrees with the log, and keys that the log lacks are as they were.
    assert spark_rows(current.join(winners, ["sensor_id", "timestamp"], "left_semi")) == spark_rows(winners)
    others = current.join(winners, ["sensor_id", "timestamp"], "left_anti")
    stored = dashboard.results(spark, sf0001).join(winners, ["sensor_id", "timestamp"], "left_anti")
    assert spark_rows(others) == spark_rows(stored)
    assert 0 < found.count() < winners.count()
    assert upkeep.repair_store(store, log, detector, str(tmp_path / "again")).count() == 0


def test_spellings_of_one_device_merge(spark):
    # Ids made up for the test: case, outer spaces, no-break spaces, composed and decomposed letters, inner spaces.
    rows = [
        ("s_1", 1.0, 10.0, 1), ("s_1", 2.0, 11.0, 2), ("S_1", 1.0, 12.0, 3), ("\xa0s_1 ", 3.0, None, 4), ("s _1", 1.0, 1.0, 5),
        ("mo\u0308", 1.0, 2.0, 6), ("m\u00f6", 1.0, 3.0, 7), ("STRASSE", 5.0, 1.0, 8), ("stra\u00dfe", 5.0, math.nan, 9), ("", 1.0, 1.0, 10), (" ", 1.0, 2.0, 11),
    ]
    history = spark.createDataFrame(
        [(i, s, t, x, False) for s, t, x, i in rows], "ingest_seq long, sensor_id string, timestamp double, temperature double, is_anomaly boolean"
    ).withColumn("ingest_ts", F.lit("2025-01-01").cast("timestamp"))
    found = {(r.sensor_id, r.timestamp): r.temperature for r in sensors.merge_sensor_spellings(latest_by_key(history)).collect()}
    assert math.isnan(found.pop(("STRASSE", 5.0)))
    assert found == {("s_1", 1.0): 12.0, ("s_1", 2.0): 11.0, ("s_1", 3.0): None, ("s _1", 1.0): 1.0, ("mo\u0308", 1.0): 3.0, ("", 1.0): 2.0}


def test_merged_spellings_name_each_device_once(spark, sf0001):
    merged = upkeep.merge_sensor_spellings(spark, sf0001)
    names = [r.sensor_id for r in merged.select("sensor_id").distinct().collect()]
    assert len({sensors.spelling_key(n) for n in names}) == len(names)
    assert merged.count() == merged.select("sensor_id", "timestamp").distinct().count()


def test_silences_need_a_positive_length(spark):
    with pytest.raises(ValueError):
        sensors.sensor_silences(spark.createDataFrame([], "sensor_id string, timestamp double"), 1.0, 0.0)


def test_swapped_detector_labels_later_readings(spark, sf0001, tmp_path):
    rows = jobs.swap_detector_midstream(spark, sf0001, str(tmp_path))
    first, _ = training.saved_detector(spark, sf0001)
    second = dm.load(spark, os.path.join(tmp_path, "model"))
    ranges = F.when(F.col("detector") == 1, dm.label_expr(F.col("temperature"), first.flagged_ranges()))
    expected = ranges.otherwise(dm.label_expr(F.col("temperature"), second.flagged_ranges()))
    assert rows.where(expected != F.col("is_anomaly")).count() == 0
    assert {r.detector for r in rows.select("detector").distinct().collect()} == {1, 2}
    accepted = ResultsStore(spark, os.path.join(tmp_path, "results")).accepted()
    assert rows.count() == accepted.select("sensor_id", "timestamp").distinct().count()
