import math
from datetime import datetime

from thermograph.operators.resolve import latest_by_key, scan_results
from thermograph.operators.ordering import with_position
from pyspark.sql import Window
from pyspark.sql import functions as F

T0 = datetime(2025, 1, 1, 0, 0, 0)
# Write history made up for the test: replacements, a later null, late data, a null key.
WRITES = [
    (1, "sensor_1", 100.0, 55.0, True, T0),
    (2, "sensor_1", 100.0, 25.0, False, T0),
    (3, "sensor_2", 100.0, 31.0, False, T0),
    (4, "sensor_2", 100.0, None, False, T0),
    (5, "sensor_1", 50.0, 58.0, True, T0),
    (6, None, 100.0, 22.0, False, T0),
    (7, "sensor_3", math.nan, 1.0, True, T0),
    (8, "sensor_3", math.inf, 1.0, True, T0),
]
SCHEMA = "ingest_seq long, sensor_id string, timestamp double, temperature double, is_anomaly boolean, ingest_ts timestamp"


def test_latest_write_wins(spark):
    df = spark.createDataFrame(WRITES, SCHEMA)
    got = {(r["sensor_id"], r["timestamp"]): r["ingest_seq"] for r in latest_by_key(df).collect()}
    assert got == {("sensor_1", 100.0): 2, ("sensor_2", 100.0): 4, ("sensor_1", 50.0): 5}


def test_anomaly_filter_runs_after_resolution(spark):
    df = spark.createDataFrame(WRITES, SCHEMA)
    anomalies = scan_results(df).filter("is_anomaly").collect()
    assert [(r["sensor_id"], r["timestamp"]) for r in anomalies] == [("sensor_1", 50.0)]


def test_ingest_time_orders_before_sequence(spark):
    later = datetime(2025, 1, 2)
    df = spark.createDataFrame([(10, "a", 1.0, 1.0, False, later), (11, "a", 1.0, 2.0, True, T0)], SCHEMA)
    assert latest_by_key(df).first()["ingest_seq"] == 10


def test_idempotent_and_partition_independent(spark, sf001):
    history = spark.read.parquet(f"{sf001}/labelled_readings.parquet")
    once = latest_by_key(history)
    twice = latest_by_key(once.withColumn("ingest_seq", F.col("ingest_seq")))
    spread = latest_by_key(history.repartition(7, "ingest_seq"))
    a = sorted(map(tuple, once.select("ingest_seq").collect()))
    assert a == sorted(map(tuple, twice.select("ingest_seq").collect()))
    assert a == sorted(map(tuple, spread.select("ingest_seq").collect()))


def test_positions_match_window_ranks_with_a_hot_group(spark):
    # A skewed group made up for the test: one key holds most rows.
    rows = [("hot" if i % 4 else f"k{i % 13}", float(i * 7919 % 10007)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v double").dropDuplicates(["g", "v"])
    got = with_position(df, ["g"], [F.col("v").asc()], ["g", "v"], num_partitions=5)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    total = with_position(df, [], [F.col("g").asc(), F.col("v").asc()], ["g", "v"], num_partitions=3)
    ranks = sorted(r["position"] for r in total.collect())
    assert ranks == list(range(1, df.count() + 1))
