"""Results store, batch merge, publishing, relabelling and the dashboard update action."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from thermograph.detector import model as dm
from thermograph.detector.forest import Forest, ForestSettings
from thermograph.functions.json_codec import decode_reading
from thermograph.functions.time import epoch_to_utc_date
from thermograph.operators import labelling as lab
from thermograph.operators import messages as msg
from thermograph.operators.filters import DashboardRequest
from thermograph.operators.resolve import scan_results
from thermograph.plans import dashboard, ingest, views
from thermograph.sources.results_store import ResultsStore
from tests.support import spark_rows

T0, T1 = datetime(2025, 1, 1), datetime(2025, 1, 2)
SCHEMA = "ingest_seq long, sensor_id string, timestamp double, temperature double, is_anomaly boolean, ingest_ts timestamp"
# A small write history made up for the test.
HISTORY = [
    (1, "a", 100.0, 20.0, False, T0),
    (2, "a", 200.0, 50.0, True, T0),
    (3, "b", 100.0, math.nan, False, T0),
    (4, None, 100.0, 1.0, False, T0),
    (5, "c", 1.7e12, 30.0, False, T0),
]


@pytest.fixture()
def detector():
    # Two trees splitting at 40: everything from 40 up is anomalous.
    import pandas as pd

    leaves = pd.DataFrame(
        [(0, -math.inf, 40.0, 1, 3), (0, 40.0, math.inf, 1, 1), (1, -math.inf, 40.0, 1, 3), (1, 40.0, math.inf, 1, 1)],
        columns=["tree_id", "lo", "hi", "depth", "size"],
    )
    forest = Forest(leaves, psi=4, n=4, settings=ForestSettings(n_trees=2, max_samples=4))
    return dm.Detector(forest, threshold=0.5)


def test_store_append_compact_and_partitions(spark, scratch):
    store = ResultsStore(spark, f"{scratch}/store").setup()
    assert store.history().count() == 0
    store.append(spark.createDataFrame(HISTORY, SCHEMA))
    store.append(spark.createDataFrame([(6, "a", 100.0, 21.0, False, T1)], SCHEMA))
    assert store.history().count() == 5
    before = spark_rows(store.current())
    assert store.compact().count() == 4
    assert spark_rows(store.current()) == before
    store.compact()
    assert store.history().count() == 4 and spark_rows(store.current()) == before
    dates = {r["timestamp"]: r["event_date"] for r in store.history().collect()}
    assert str(dates[100.0]) == "1970-01-01" and dates[1.7e12] is None


def test_writes_that_end_during_a_compaction_stay(spark, scratch, monkeypatch):
    store = ResultsStore(spark, f"{scratch}/store").setup()
    store.append(spark.createDataFrame(HISTORY, SCHEMA))
    listed = store.new_writes

    def late(state):
        names = listed(state)
        if not late.done:
            late.done = True
            store.append(spark.createDataFrame([(9, "late", 5.0, 21.0, False, T1)], SCHEMA))
        return names

    late.done = False
    monkeypatch.setattr(store, "new_writes", late)
    store.compact()
    assert late.done
    assert sorted(r["sensor_id"] for r in store.current().collect()) == ["a", "a", "b", "c", "late"]


def test_unfinished_writes_and_merges_are_invisible(spark, scratch, monkeypatch):
    store = ResultsStore(spark, f"{scratch}/store").setup()
    store.append(spark.createDataFrame(HISTORY, SCHEMA))
    store.append(spark.createDataFrame([(6, "a", 100.0, 21.0, False, T1)], SCHEMA))
    before = spark_rows(store.history())
    publish = store._publish

    def fail_at(folder):
        def failing(where, name, make):
            if where != folder:
                return publish(where, name, make)
            make(f"{store.root}/attempts/{name}")
            raise OSError("lost")

        return failing

    # The rows are written, but the last step is missing; then the merged days are, but not the new state.
    for folder, job in (("writes", lambda: store.append(spark.createDataFrame(HISTORY, SCHEMA))), ("states", store.compact)):
        monkeypatch.setattr(store, "_publish", fail_at(folder))
        with pytest.raises(OSError):
            job()
        monkeypatch.setattr(store, "_publish", publish)
        assert spark_rows(store.history()) == before
    assert store.compact().count() == 4


def test_upkeep_rewrites_only_touched_days_and_keeps_summaries_right(spark, scratch):
    day = 86_400.0
    store = ResultsStore(spark, f"{scratch}/store").setup()
    rows = [(i, f"s{i % 5}", (i % 9) * day + i % 3, float(i), i % 4 == 0, T0) for i in range(200)] + [(900, "c", 1.7e12, 1.0, True, T0)]
    store.append(spark.createDataFrame(rows, SCHEMA))

    def afresh():
        current = store.current().withColumn("event_date", epoch_to_utc_date(F.col("timestamp")))
        return {r.event_date: (r.n, r.a) for r in current.groupBy("event_date").agg(F.count("*").alias("n"), F.count_if("is_anomaly").alias("a")).collect()}

    def stored():
        return {r.event_date: (r.readings, r.anomalies) for r in store.daily_summary().collect()}

    assert stored() == afresh()
    store.merge_new_writes()
    files = {r.event_date: r.write for r in store.state().parts}
    assert stored() == afresh() and len(files) == 10
    # A late reading, a changed one and a repeated one, all on two days.
    late = [(901, "new", 2 * day, 5.0, True, T1), (902, "s0", 0.0, 7.0, False, T1), (902, "s0", 0.0, 7.0, False, T1)]
    store.append(spark.createDataFrame(late, SCHEMA))
    current = spark_rows(store.current())
    assert stored() == afresh()
    store.merge_new_writes()
    assert spark_rows(store.current()) == current and stored() == afresh()
    changed = {str(r.event_date) for r in store.state().parts if files[r.event_date] != r.write}
    assert changed == {"1970-01-01", "1970-01-03"}
    counts = {str(r.event_date): r.new_writes for r in store.state().summaries.collect()}
    assert counts.pop("1970-01-01") == 2 and counts.pop("1970-01-03") == 1 and set(counts.values()) == {0}


def test_a_higher_priority_wins_whatever_the_times(spark, scratch):
    store = ResultsStore(spark, f"{scratch}/store").setup()
    store.append(spark.createDataFrame([(1, "a", 1.0, 20.0, False, T0)], SCHEMA), priority=1)
    store.append(spark.createDataFrame([(2, "a", 1.0, 30.0, False, T1)], SCHEMA))
    assert [r.temperature for r in store.current().collect()] == [20.0]
    store.compact()
    assert [r.temperature for r in store.current().collect()] == [20.0]


def test_store_requests_open_only_their_dates_and_writes_make_few_files(spark, scratch):
    store = ResultsStore(spark, f"{scratch}/store")
    day = 86400.0
    rows = [(i, f"s{i % 7}", (i % 40) * day + i, 20.0, False, T0) for i in range(4000)]
    store.append(spark.createDataFrame(rows, SCHEMA).repartition(4))
    files = store.history().select(F.input_file_name()).distinct().count()
    assert files <= 80
    request = DashboardRequest("last_7_days", now=40 * day)
    answer = dashboard.query_store(store, request)
    assert answer.count() == sum(ts >= 33 * day for _, _, ts, *_ in rows)
    assert answer.select(F.col("event_time")).count() > 0
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_merge_batch_prefers_batch_rows(spark):
    stored = spark.createDataFrame(HISTORY, SCHEMA)
    batch = spark.createDataFrame(
        [("a", 100.0, 99.0, True, T0, lab_seq(0, 5)), ("d", 1.0, 1.0, False, T0, lab_seq(1, 2)), ("d", 1.0, 2.0, False, T0, lab_seq(1, 3))],
        "sensor_id string, timestamp double, temperature double, is_anomaly boolean, ingest_ts timestamp, ingest_seq long",
    )
    merged = {(r["sensor_id"], r["timestamp"]): (r["temperature"], r["from_batch"]) for r in lab.merge_batch(stored, batch).collect()}
    assert merged[("a", 100.0)] == (99.0, True)
    assert merged[("a", 200.0)] == (50.0, False)
    assert merged[("d", 1.0)] == (2.0, True)
    assert len(merged) == 5


def lab_seq(partition, offset):
    return (partition << lab.OFFSET_BITS) | offset


def test_drift_counts_each_direction(spark, detector):
    # The detector flags 40 and more: two stored labels turn into anomalies, one into a normal reading.
    rows = [("a", 1.0, 50.0, False), ("a", 2.0, 60.0, False), ("a", 3.0, 10.0, True), ("b", 1.0, 45.0, True), ("b", 2.0, None, False)]
    current = spark.createDataFrame(rows, "sensor_id string, timestamp double, temperature double, is_anomaly boolean")
    assert lab.drift_report(current, detector).first().asDict() == {"rows": 5, "agree": 2, "to_anomaly": 2, "to_normal": 1}


def test_relabelling_changes_what_the_next_scan_sees(spark, detector, scratch):
    store = ResultsStore(spark, f"{scratch}/store")
    wrong = [(1, "a", 100.0, 20.0, True, T0), (2, "a", 200.0, 50.0, False, T1), (3, "b", 100.0, 45.0, True, T0)]
    store.append(spark.createDataFrame(wrong, SCHEMA))
    for _ in range(2):  # the second time works on the output of the first
        ingest.relabel_store(store, detector)
        labels = {(r["sensor_id"], r["timestamp"]): r["is_anomaly"] for r in store.current().collect()}
        assert labels == {("a", 100.0): False, ("a", 200.0): True, ("b", 100.0): True}
    writes = [(r["ingest_ts"], r["ingest_seq"]) for r in store.history().collect()]
    assert len(set(writes)) == len(writes) == 9


def test_labels_follow_the_model_path(spark, sf0001, detector, scratch):
    dm.save(detector, spark, f"{scratch}/warm")
    dm.save(dm.Detector(detector.forest, 1.0), spark, f"{scratch}/none")
    warm = ingest.batch_label_log(spark, sf0001, f"{scratch}/w", f"{scratch}/warm")
    assert warm.filter("is_anomaly").count() == warm.filter("temperature >= 40 AND NOT isnan(temperature) AND temperature < double('inf')").count() > 0
    assert ingest.batch_label_log(spark, sf0001, f"{scratch}/n", f"{scratch}/none").filter("is_anomaly").count() == 0
    with pytest.raises(dm.ModelNotFound):
        ingest.batch_label_log(spark, sf0001, f"{scratch}/m", f"{scratch}/missing")


def test_published_messages_decode_back(spark, sf001):
    readings = scan_results(spark.read.parquet(f"{sf001}/labelled_readings.parquet"))
    messages = msg.as_messages(readings)
    back = messages.select(decode_reading(F.col("value")).alias("r")).select("r.*")
    assert spark_rows(back) == spark_rows(readings.select("sensor_id", "temperature", "timestamp"))
    assert messages.filter(F.col("key").isNotNull()).count() == 0


def test_dashboard_refresh_parts_agree(spark, sf001):
    out = views.dashboard_refresh(spark, sf001)
    parts = {p["part"]: p["count"] for p in out.groupBy("part").count().collect()}
    summary = out.filter("part = 'summary'").first()
    assert parts["temperature"] == summary["rows"]
    assert parts.get("anomaly", 0) == summary["anomalies"]


def test_upsert_job_is_idempotent_in_keys(spark, sf001, scratch):
    merged = ingest.upsert_results_batch(spark, sf001, work_dir=f"{scratch}/u")
    assert merged.count() == merged.select("sensor_id", "timestamp").distinct().count()
    assert merged.filter(F.col("sensor_id").isNull()).count() == 0


def test_approximate_sensor_count_is_close(spark, sf001):
    exact = dashboard.distinct_sensors(spark, sf001).count()
    approx = dashboard.approx_distinct_sensors(spark, sf001).first()["sensors"]
    assert abs(approx - exact) <= 0.05 * exact


def test_report_logs_each_returned_anomaly_once(spark, sf001, scratch):
    found = ingest.report_anomalies(spark, sf001, work_dir=f"{scratch}/report")
    lines = spark.read.text(f"{scratch}/report/anomaly_log")
    assert lines.count() == found.count() > 0
    logged = lines.select(F.from_json("value", "sensor_id string, temperature double, timestamp double").alias("r")).select("r.*")
    assert spark_rows(logged) == spark_rows(found.select("sensor_id", "temperature", "timestamp"))


def test_requests_for_one_sensor_skip_row_groups_without_it(spark, scratch):
    store = ResultsStore(spark, f"{scratch}/store").setup()
    for part in range(3):
        # Ids whose order says nothing about the write they are in, and too many for a dictionary.
        ids = spark.range(part * 30_000, (part + 1) * 30_000, 1, 1).select(F.col("id").alias("ingest_seq"), F.sha2(F.col("id").cast("string"), 256).alias("sensor_id"))
        store.append(ids.selectExpr("*", "1.0D AS timestamp", "2.0D AS temperature", "false AS is_anomaly", "timestamp'2025-01-01' AS ingest_ts"))
    wanted = spark.range(40_000, 40_001).select(F.sha2(F.col("id").cast("string"), 256)).first()[0]
    found = store.history().where(F.col("sensor_id") == wanted)
    assert [r.ingest_seq for r in found.collect()] == [40_000]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 30_000
