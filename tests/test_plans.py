"""Physical plans: filters reach the scan, labels stay in the JVM, keys shuffle once."""

import contextlib
import io
import re

from thermograph.plans import dashboard, training


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_time_and_sensor_filters_reach_the_scan(spark, sf001):
    text = plan(dashboard.dashboard_query(spark, sf001, sensor_ids=["sensor_3"]))
    assert "GreaterThanOrEqual(timestamp" in text
    assert "EqualTo(sensor_id,sensor_3)" in text or "In(sensor_id" in text


def test_key_resolution_shuffles_once(spark, sf001):
    text = plan(dashboard.scan_results_job(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 1
    assert "hashpartitioning(sensor_id" in text


def test_labels_run_without_python(spark, sf001):
    text = plan(training.label_readings(spark, sf001))
    for python_node in ["ArrowEvalPython", "BatchEvalPython", "PythonUDF"]:
        assert python_node not in text


def test_value_filters_stay_above_resolution(spark, sf001):
    text = plan(dashboard.filter_above_30(spark, sf001))
    scan = text.split("(1) Scan parquet")[1].split("\n\n")[0]
    assert "temperature" not in scan.split("PushedFilters")[1].split("\n")[0]
