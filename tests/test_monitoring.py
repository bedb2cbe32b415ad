"""Delays, detector evaluation and comparison, and the service from training to dashboard."""

import math
from datetime import datetime, timezone

import numpy as np
import pytest

from thermograph.detector.model import ModelNotFound
from thermograph.operators.delays import arrival_delays
from thermograph.plans import dashboard, ingest, training
from thermograph.streaming import jobs
from tests.support import spark_rows


def test_delays_of_made_up_records(spark):
    day = 1740873600  # 2025-03-02, midnight UTC
    delays = [-3.5, 0.0, 0.25, 10.0, 90000.0]
    rows = [(0, i, datetime.fromtimestamp(day + 60, timezone.utc), "a", 1.0, day + 60 - d) for i, d in enumerate(delays)]
    rows += [(1, 0, rows[0][2], None, 1.0, 5.0), (1, 1, rows[0][2], "a", 1.0, day * 1000.0), (1, 2, rows[0][2], "a", 1.0, math.nan)]
    schema = "partition int, offset long, record_time timestamp, sensor_id string, temperature double, timestamp double"
    (got,) = arrival_delays(spark.createDataFrame(rows, schema)).collect()
    assert (str(got.record_date), got.readings, got.early) == ("2025-03-02", 5, 1)
    assert got.median_delay == pytest.approx(0.25) and got.p99_delay == pytest.approx(np.quantile(delays, 0.99))


def test_delay_report_counts_each_accepted_record_once(spark, sf0001):
    found = ingest.arrival_delay_report(spark, sf0001).toPandas()
    decoded = ingest.decode_messages(spark, sf0001).toPandas()
    usable = decoded[decoded.sensor_id.notna() & (decoded.timestamp.abs() <= 9223372036)]
    delay = usable.record_time.astype("datetime64[us]").astype("int64") / 1e6 - usable.timestamp
    expected = delay.groupby(usable.record_time.dt.date).quantile(0.5)
    assert found.readings.sum() == len(usable)
    got = found.set_index("record_date").median_delay.sort_index()
    assert np.allclose(got.to_numpy(float), expected.sort_index().to_numpy(float), atol=1e-4)


def test_held_out_samples_are_told_apart(spark, sf0001):
    judged = training.evaluate_detector(spark, sf0001).toPandas()
    shares = judged.groupby("origin").is_anomaly.mean()
    assert shares["outlier"] >= 0.95 and shares["baseline"] <= 0.2
    assert set(judged.fold) == set(range(5)) and judged.groupby("sample_id").fold.nunique().max() == 1
    assert judged.groupby(["fold", "temperature"]).is_anomaly.nunique().max() == 1


def test_compared_detectors_swap_their_counts(spark, sf0001, scratch):
    a, b = f"{scratch}/a", f"{scratch}/b"
    training.train_detector(spark, sf0001, a)
    training.fit_detector_on_readings(spark, sf0001, b)
    ab, ba = (training.model_compare(spark, sf0001, *p).toPandas().set_index("lo").sort_index() for p in ((a, b), (b, a)))
    assert ab.to_anomaly.sum() + ab.to_normal.sum() > 0
    assert ab.to_anomaly.tolist() == ba.to_normal.tolist() and ab.to_normal.tolist() == ba.to_anomaly.tolist()
    assert ab.readings.sum() == dashboard.results(spark, sf0001).count()
    with pytest.raises(ModelNotFound):
        training.model_compare(spark, sf0001, a, f"{scratch}/none")


def test_streamed_readings_replace_stored_ones(spark, sf0001, scratch):
    found = jobs.live_dashboard(spark, sf0001, f"{scratch}/live", f"{scratch}/model", time_range="all_time")
    merged = ingest.upsert_results_batch(spark, sf0001, f"{scratch}/upsert", f"{scratch}/model")
    columns = ["sensor_id", "timestamp", "temperature", "is_anomaly"]
    assert spark_rows(found.select(columns)) == spark_rows(merged.select(columns))
    with pytest.raises(ModelNotFound):
        jobs.live_dashboard(spark, sf0001, f"{scratch}/other", f"{scratch}/none", retrain=False)
