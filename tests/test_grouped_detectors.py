"""Detectors fitted together, against the same detectors fitted one by one."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from thermograph.detector import daily, grouped
from thermograph.detector import model as dm
from thermograph.detector.forest import ForestSettings, fit_forest
from thermograph.plans import training

SETTINGS = ForestSettings()


def one_by_one(spark, pdf: pd.DataFrame):
    rows = spark.createDataFrame(pdf[["row_key", "temperature"]])
    forest = fit_forest(rows, SETTINGS)
    _, threshold, _ = dm.calibrate(rows, forest)
    return threshold, dm.flagged_ranges(forest, threshold)


@pytest.mark.parametrize("whole_group", [grouped.WHOLE_GROUP, 300])
def test_groups_get_the_detectors_they_would_get_alone(spark, whole_group):
    rng = np.random.default_rng(7)
    sizes = {"one": 1, "two": 2, "equal": 40, "few": 200, "most": 256, "more": 257, "many": 1500}
    parts = [pd.DataFrame({"name": k, "row_key": [f"{i}" for i in range(n)], "temperature": np.round(rng.normal(20, 5, n), 1)}) for k, n in sizes.items()]
    parts[2]["temperature"] = 21.5
    rows = pd.concat([*parts, pd.DataFrame({"name": [None], "row_key": ["x"], "temperature": [1.0]})])
    table = spark.createDataFrame(rows, "name string, row_key string, temperature double")
    found = {r["name"]: r for r in grouped.fit_detectors(table, "name", SETTINGS, whole_group).collect()}
    assert {k: r.n for k, r in found.items()} == sizes
    assert found["one"].threshold is None and found["one"].ranges is None
    for part in parts[1:]:
        row = found[part["name"].iloc[0]]
        threshold, ranges = one_by_one(spark, part)
        assert row.threshold == threshold and [tuple(r) for r in row.ranges] == ranges
    assert grouped.fit_detectors(table.limit(0), "name").count() == 0


def test_more_rows_are_fitted_by_more_tasks(spark, monkeypatch):
    def tasks(*_):
        return lambda table: grouped.detector_row(
            grouped.detector_schema(table.column("grp").type, steps=True), table.column("grp")[0], TaskContext.get().partitionId(), None, None, None, None
        )

    monkeypatch.setattr(grouped, "fitter", tasks)
    monkeypatch.setattr(grouped, "TASK_ROWS", 50)
    rows = spark.range(1000).selectExpr("id % 100 AS name", "string(id) AS row_key", "double(id) AS temperature")
    used = {r["n"] for r in grouped.fit_detectors(rows, "name").collect()}
    assert len(used) > 10 and max(used) < 20


def test_sensors_are_labelled_by_their_own_detector(spark, data_root, scratch):
    for tables in ("sf0.01", "odd"):
        labelled = training.detector_per_sensor(spark, f"{data_root}/{tables}", f"{scratch}/{tables}")
        found = labelled.toPandas()
        assert len(found) == labelled.select("sensor_id", "timestamp").distinct().count() and found.is_anomaly.notna().all()
        finite = found[np.isfinite(found.temperature.astype(float))]
        assert not found.drop(finite.index).is_anomaly.any()
        per_sensor = finite.groupby("sensor_id").is_anomaly.agg(["sum", "count"])
        assert (per_sensor["sum"] <= np.ceil(per_sensor["count"] / 10)).all() and per_sensor["sum"].sum() > 0


def test_each_night_learns_from_what_was_stored_by_then(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = training.backtest_nightly_retraining(spark, tables).toPandas().set_index("write_date").sort_index()
    writes = pd.read_parquet(f"{tables}/labelled_readings.parquet").sort_values(["ingest_ts", "ingest_seq"])
    writes = writes[writes.sensor_id.notna() & np.isfinite(writes.timestamp)]
    day = writes.ingest_ts.dt.date
    assert found.index.tolist() == sorted(day.unique())
    for d in (found.index[0], found.index[1], found.index[len(found) // 2], found.index[-1]):
        last = lambda rows: rows.drop_duplicates(["sensor_id", "timestamp"], keep="last")
        before, today = last(writes[day < d]), last(writes[day == d])
        before = before[np.isfinite(before.temperature)]
        assert (found.trained_on[d], found.readings[d]) == (len(before), len(today))
        if len(before) < 2:
            assert pd.isna(found.anomalies[d])
            continue
        _, ranges = one_by_one(spark, before.assign(row_key=before.ingest_seq.astype(str)))
        assert found.anomalies[d] == sum(any(lo <= t < hi for lo, hi in ranges) for t in today.temperature if np.isfinite(t))


@pytest.mark.parametrize("slice_changes", [daily.SLICE_CHANGES, 150])
def test_days_get_the_detectors_of_the_rows_they_began_with(spark, slice_changes):
    rng = np.random.default_rng(3)
    days, n = [3, 4, 7, 8, 20, 21, 22], 1200
    added = rng.choice(days[1:-1], n, p=[0.002, 0.15, 0.3, 0.3, 0.248])
    rows = pd.DataFrame({"row_key": [f"{i}" for i in range(n)], "temperature": np.round(rng.normal(0, 5, n), 1), "added": added})
    rows["removed"] = [int(rng.choice([d for d in days if d > a])) if rng.random() < 0.4 else None for a in added]
    rows["removed"] = rows["removed"].astype("Int64")
    table = spark.createDataFrame(
        [(k, float(t), int(a), None if pd.isna(r) else int(r)) for k, t, a, r in rows.itertuples(index=False)],
        "row_key string, temperature double, added int, removed int",
    )
    found = {r["day"]: r for r in daily.fit_daily_detectors(table, days, SETTINGS, slice_changes).collect()}
    for day in days:
        stored = rows[(rows.added < day) & (rows.removed.isna() | (rows.removed >= day)).astype(bool)]
        assert (found[day].n if day in found else 0) == len(stored)
        if len(stored) > 1:
            threshold, ranges = one_by_one(spark, stored)
            assert found[day].threshold == threshold and [tuple(r) for r in found[day].ranges] == ranges


def test_sums_before_a_day_match_a_plain_count():
    rng = np.random.default_rng(5)
    day, by, upto, night = rng.integers(0, 9, 300), rng.integers(-3, 4, 300), rng.integers(0, 301, 80), rng.integers(0, 12, 80)
    assert daily.sum_before(day, by, upto, night).tolist() == [by[:k][day[:k] < d].sum() for k, d in zip(upto, night, strict=True)]


def test_labels_of_rows_without_a_detector_are_false(spark):
    detectors = spark.createDataFrame([("a", 9, 0.5, [(10.0, float("inf"))]), ("b", 1, None, None)], "k string, n long, threshold double, ranges array<struct<lo:double, hi:double>>")
    values = [("a", 10.0), ("a", 9.9), ("a", None), ("a", float("nan")), ("a", float("inf")), ("b", 99.0), ("c", 99.0), (None, 99.0)]
    rows = spark.createDataFrame(values, "k string, temperature double")
    assert grouped.label_by_group(rows, detectors, "k").agg(F.sum(F.col("is_anomaly").cast("int"))).first()[0] == 1
    assert grouped.label_by_group(rows, detectors, "k").where("is_anomaly IS NULL").count() == 0
