import math

import pytest

from thermograph.operators import filters as flt
from thermograph.operators import summaries

NOW = 1706660100.0

# Boundary readings made up for the test (row number, sensor, time, temperature, label).
ROWS = [
    (1, "sensor_1", 1706656500.0, 30.0, False),
    (2, "sensor_1", 1706656499.5, 30.5, False),
    (3, "sensor_2", 1706573700.0, 20.0, False),
    (4, "sensor_2", 1706055300.0, 19.5, True),
    (5, "sensor_10", 1704068100.0, 40.0, False),
    (6, "sensor_10", 1704068099.0, 55.0, True),
    (7, "sensor_1", 1706660160.0, None, False),
    (8, "sensor_2", 1706660090.0, math.nan, False),
]


@pytest.fixture(params=[False, True], ids=["plain", "cached"])
def readings(spark, request):
    df = spark.createDataFrame(ROWS, "row int, sensor_id string, timestamp double, temperature double, is_anomaly boolean")
    return df.cache() if request.param else df


def ids(df):
    return sorted(r["row"] for r in df.select("row").collect())


@pytest.mark.parametrize(
    "time_range,want",
    [
        ("last_hour", [1, 7, 8]),
        ("last_24_hours", [1, 2, 3, 7, 8]),
        ("last_7_days", [1, 2, 3, 4, 7, 8]),
        ("last_30_days", [1, 2, 3, 4, 5, 7, 8]),
        ("all_time", [1, 2, 3, 4, 5, 6, 7, 8]),
    ],
)
def test_time_ranges(readings, time_range, want):
    assert ids(flt.filter_time_range(readings, time_range, NOW)) == want


def test_sensor_choices(readings):
    assert ids(flt.filter_sensors(readings, ["sensor_2"])) == [3, 4, 8]
    assert ids(flt.filter_sensors(readings, [])) == list(range(1, 9))
    assert ids(flt.filter_sensors(readings, ["All", "sensor_2"])) == list(range(1, 9))
    assert ids(flt.filter_sensors(readings, None)) == list(range(1, 9))
    assert ids(flt.filter_sensors(readings, [None])) == []
    assert ids(flt.filter_sensors(readings, ["Sensor_2", " sensor_2", "unknown"])) == []


def test_temperature_filters(readings):
    assert ids(flt.filter_above(readings)) == [2, 5, 6]
    assert ids(flt.filter_below(readings)) == [4]
    assert ids(flt.filter_between(readings, 20, 40)) == [1, 2, 3, 5]
    assert ids(flt.filter_between(readings, 40, 20)) == []
    assert ids(flt.filter_between(readings, None, 40)) == list(range(1, 9))


def test_label_filters(readings):
    assert ids(flt.filter_label(readings, "anomalies_only")) == [4, 6]
    assert ids(flt.filter_label(readings, "normal_only")) == [1, 2, 3, 5, 7, 8]
    assert ids(flt.filter_label(readings, "all_data")) == list(range(1, 9))


def test_combined_request_and_summary(readings):
    req = flt.DashboardRequest("last_7_days", ("sensor_2",), "below_20", None, None, "anomalies_only", NOW)
    rows = flt.query_readings(readings, req)
    assert [r["timestamp"] for r in rows.collect()] == [1706055300.0]
    summary = summaries.summarize(flt.query_readings(readings, flt.DashboardRequest(now=NOW))).first()
    assert summary["rows"] == 6 and summary["anomalies"] == 1
    assert summary["first_time"].timestamp() == 1706055300.0
    assert summary["last_time"].timestamp() == 1706660160.0


def test_empty_match_gives_typed_zero_summary(readings):
    empty = flt.query_readings(readings, flt.DashboardRequest("last_hour", ("nobody",), now=NOW))
    s = summaries.summarize(empty).first()
    assert (s["rows"], s["first_time"], s["last_time"], s["anomalies"]) == (0, None, None, 0)
    assert summaries.anomaly_count(empty).first()["anomalies"] == 0


@pytest.mark.parametrize("bad", [{"time_range": "last_week"}, {"time_range": " last_hour"}, {"temp_filter": "ABOVE_30"}, {"anomaly_filter": "anomalies"}])
def test_unknown_options_raise(bad):
    with pytest.raises(ValueError):
        flt.DashboardRequest(**bad).validate()


def test_sorted_sensor_list_is_code_point_order(spark):
    # Sensor ids made up for the test, including case, space and composed/decomposed forms.
    names = ["sensor_2", "sensor_10", "Sensor_1", " sensor_1", "sensör", "sensör", "sensor_1"]
    df = spark.createDataFrame([(n, float(i)) for i, n in enumerate(names)], "sensor_id string, timestamp double")
    got = [r["sensor_id"] for r in summaries.sorted_sensor_list(df).orderBy("position").collect()]
    assert got == sorted(set(names))
