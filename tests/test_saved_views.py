"""Saved-view answers against a direct evaluation of every request, on rows built here."""

import math
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from thermograph.operators import filters as flt
from thermograph.operators import saved_views
from thermograph.operators.saved_views import answer_saved_views, block_split


def test_blocks_tile_the_range(spark):
    rng = random.Random(11)
    cases = [(0, 0), (0, 1), (5, 6), (0, 16), (1, 31), (15, 17), (0, 4096), (17, 4000), (255, 257)]
    cases += [tuple(sorted((rng.randint(0, 4096), rng.randint(0, 4096)))) for _ in range(300)]
    df = spark.createDataFrame(cases, "a long, b long").select("a", "b", block_split(F.col("a"), F.col("b"), 3).alias("blocks"))
    for r in df.collect():
        covered, per_level = [], {}
        for blk in r["blocks"]:
            size = 16 ** blk["level"]
            covered.extend(range(blk["node"] * size, (blk["node"] + 1) * size))
            per_level[blk["level"]] = per_level.get(blk["level"], 0) + 1
        assert sorted(covered) == list(range(r["a"], r["b"])), (r["a"], r["b"])
        assert all(n <= 30 for n in per_level.values())


def brute(requests, readings):
    out = {}
    for r in requests:
        rid, at, tr, ids, tf, lo, hi, af = r
        try:
            flt.check_time_range(tr)
            flt.check_temp_filter(tf)
            flt.check_anomaly_filter(af)
        except ValueError:
            out[rid] = (False, None, None, None, None)
            continue
        now = at.timestamp()
        cut = flt.time_cutoff(tr, now)
        chosen = flt.sensor_choice(ids)
        hit = []
        for s, ts, t, a in readings:
            if cut is not None and not ts >= cut:
                continue
            if chosen is not None and s not in chosen:
                continue
            nan = t is not None and math.isnan(t)
            if tf == "above_30" and not (t is not None and not nan and t > 30):
                continue
            if tf == "below_20" and not (t is not None and not nan and t < 20):
                continue
            if tf == "custom_range" and lo is not None and hi is not None and not (t is not None and not nan and lo <= t <= hi):
                continue
            if af == "anomalies_only" and not a or af == "normal_only" and a:
                continue
            hit.append((ts, a))
        times = [ts for ts, _ in hit if abs(ts) <= 9223372036]
        out[rid] = (True, len(hit), min(times) if times else None, max(times) if times else None, sum(a for _, a in hit))
    return out


def test_answers_match_direct_evaluation(spark):
    rng = random.Random(7)
    base = 1_700_000_000.0
    # Readings made up for the test: a hot sensor, repeated temperatures, NaN, null,
    # infinities and millisecond epochs.
    sensors = ["hot"] * 6 + ["a", "b", " a", "A"]
    temps = [10.0, 20.0, 25.0, 30.0, 30.0, 45.0, math.nan, None, math.inf, -math.inf]
    readings = {}
    while len(readings) < 1500:
        s = rng.choice(sensors)
        ts = round(base + rng.uniform(-40, 2) * 86400, 3) if rng.random() > 0.02 else base * 1000 + rng.randint(0, 99)
        readings[(s, ts)] = (rng.choice(temps + [rng.uniform(0, 60)]), rng.random() < 0.2)
    rows = [(s, ts, t, a) for (s, ts), (t, a) in readings.items()]
    current = spark.createDataFrame(rows, "sensor_id string, timestamp double, temperature double, is_anomaly boolean")
    ranges = list(flt.TIME_RANGES) + ["last_week"]
    requests = []
    for rid in range(60):
        at = datetime.fromtimestamp(base - rng.uniform(0, 5) * 86400, tz=timezone.utc) + timedelta(microseconds=rng.randint(0, 999999))
        ids = rng.choice([None, [], ["All"], ["hot"], ["a", None, "A"], ["b", "zzz"], [" a", "hot"]])
        tf = rng.choice([None, "above_30", "below_20", "custom_range", "custom_range", "ABOVE_30"])
        lo, hi = rng.choice([(20.0, 30.0), (30.0, 20.0), (None, 40.0), (25.0, 25.0), (-math.inf, math.inf), (None, None)])
        af = rng.choice([None, "all_data", "anomalies_only", "normal_only"])
        requests.append((rid, at, rng.choice(ranges), ids, tf, lo, hi, af))
    reqs = spark.createDataFrame(
        requests,
        "request_id long, requested_at timestamp, time_range string, sensor_ids array<string>, temp_filter string, temp_min double, temp_max double, anomaly_filter string",
    )
    want = brute(requests, rows)
    got = {}
    for r in answer_saved_views(reqs, current).collect():
        first = r["first_time"].replace(tzinfo=timezone.utc).timestamp() if r["first_time"] else None
        last = r["last_time"].replace(tzinfo=timezone.utc).timestamp() if r["last_time"] else None
        got[r["request_id"]] = (r["valid"], r["rows"], first, last, r["anomalies"])
    assert set(got) == set(want)
    for rid, (valid, n, first, last, anomalies) in want.items():
        g = got[rid]
        assert g[0] == valid and g[1] == n and g[4] == anomalies, (rid, g, want[rid])
        for a, b in ((g[2], first), (g[3], last)):
            assert (a is None and b is None) or abs(a - b) < 1e-3, (rid, g, want[rid])


def test_answers_match_reference_sql(spark, sf001):
    from thermograph.operators.resolve import scan_results
    from thermograph.plans.views import SAVED_VIEW_ANSWERS_SQL
    from tests.support import assert_same_rows, duck

    requests = spark.read.parquet(f"{sf001}/view_requests.parquet")
    current = scan_results(spark.read.parquet(f"{sf001}/labelled_readings.parquet"))
    assert_same_rows(answer_saved_views(requests, current), duck(sf001), SAVED_VIEW_ANSWERS_SQL)


def test_more_readings_are_answered_by_more_tasks(spark, monkeypatch):
    setting, seen = "spark.sql.shuffle.partitions", []
    total = saved_views.running_total
    monkeypatch.setattr(saved_views, "running_total", lambda *a: seen.append(int(spark.conf.get(setting))) or total(*a))
    monkeypatch.setattr(saved_views, "ROWS_PER_TASK", 100)
    before = spark.conf.get(setting)
    readings = spark.range(200).selectExpr("'a' AS sensor_id", "double(id) AS timestamp", "double(id) AS temperature", "id % 9 = 0 AS is_anomaly")
    request = spark.createDataFrame(
        [(1, datetime(2025, 1, 1, tzinfo=timezone.utc), "all_time", None, "custom_range", 50.0, 149.0, None)],
        "request_id long, requested_at timestamp, time_range string, sensor_ids array<string>, temp_filter string, temp_min double, temp_max double, anomaly_filter string",
    )
    answer = answer_saved_views(request, readings).first()
    assert (answer["rows"], answer["anomalies"]) == (100, 11)
    assert seen == [(2 * 200 + 60) * 2 // 100 + 1] * 2 and spark.conf.get(setting) == before
