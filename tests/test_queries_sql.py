"""Each job against its reference SQL statement, run by DuckDB over the same tables."""

import pytest

from thermograph.plans import dashboard, ingest, training, upkeep, views
from tests.support import assert_same_rows, duck

CASES = [
    (training.assemble_training_set_job, training.TRAINING_SET_SQL),
    (dashboard.filter_time_range, dashboard.LAST_7_DAYS_SQL),
    (dashboard.filter_sensors, dashboard.ALL_SENSORS_SQL),
    (dashboard.filter_above_30, dashboard.ABOVE_30_SQL),
    (dashboard.filter_below_20, dashboard.BELOW_20_SQL),
    (dashboard.filter_temperature_range, dashboard.BETWEEN_20_AND_40_SQL),
    (dashboard.filter_label, dashboard.CURRENT_ANOMALIES_SQL),
    (dashboard.dashboard_query, dashboard.DEFAULT_VIEW_ROWS_SQL),
    (dashboard.temperature_series, dashboard.DEFAULT_VIEW_SERIES_SQL),
    (dashboard.anomaly_series, dashboard.DEFAULT_VIEW_ANOMALY_SERIES_SQL),
    (dashboard.sensor_time_order, dashboard.SENSOR_TIME_ORDER_SQL),
    (ingest.read_landed_log_job, ingest.UNIQUE_LOG_RECORDS_SQL),
    (dashboard.epoch_to_utc_time_job, dashboard.EVENT_TIMES_SQL),
    (ingest.append_results, ingest.STORED_WRITES_SQL),
    (dashboard.latest_by_key_job, dashboard.LATEST_BY_KEY_SQL),
    (dashboard.scan_results_job, dashboard.SCAN_RESULTS_SQL),
    (ingest.compact_results, dashboard.LATEST_BY_KEY_SQL),
    (dashboard.find_anomalies, dashboard.CURRENT_ANOMALIES_SQL),
    (ingest.report_anomalies, dashboard.CURRENT_ANOMALIES_SQL),
    (dashboard.distinct_sensors, dashboard.DISTINCT_SENSORS_SQL),
    (dashboard.sorted_sensor_list, dashboard.SORTED_SENSORS_SQL),
    (dashboard.time_span, dashboard.DEFAULT_VIEW_SPAN_SQL),
    (dashboard.anomaly_count, dashboard.DEFAULT_VIEW_ANOMALY_COUNT_SQL),
    (dashboard.dashboard_summary, dashboard.DEFAULT_VIEW_SUMMARY_SQL),
    (dashboard.default_view_summary, dashboard.DEFAULT_VIEW_SUMMARY_SQL),
    (dashboard.sensor_daily_summary, dashboard.SENSOR_DAILY_SUMMARY_SQL),
    (dashboard.sensor_anomaly_rate, dashboard.SENSOR_ANOMALY_RATE_SQL),
    (dashboard.anomaly_episodes_job, dashboard.ANOMALY_EPISODES_SQL),
    (upkeep.nightly_store_upkeep, upkeep.DAILY_SUMMARIES_SQL),
    (upkeep.sensor_silences, upkeep.SENSOR_SILENCES_SQL),
    (views.validate_view_requests, views.VALIDATED_REQUESTS_SQL),
    (views.answer_saved_views, views.SAVED_VIEW_ANSWERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), duck(tables), sql)
