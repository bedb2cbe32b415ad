import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from thermograph.detector import model as dm
from thermograph.detector.forest import Forest, ForestSettings, average_path_length, draw_subsamples, fit_forest, height_limit
from thermograph.detector.training import assemble_training_set, keyed_samples
from thermograph.detector.forest import valid_rows

INF = math.inf
# A hand-built forest over the training values 20, 22, 24 and 55 (psi = 4).
HAND_LEAVES = pd.DataFrame(
    [
        (0, -INF, 21.0, 2, 1),
        (0, 21.0, 40.0, 2, 2),
        (0, 40.0, INF, 1, 1),
        (1, -INF, 21.0, 2, 1),
        (1, 21.0, 23.0, 2, 1),
        (1, 23.0, 30.0, 2, 1),
        (1, 30.0, INF, 2, 1),
    ],
    columns=["tree_id", "lo", "hi", "depth", "size"],
)


@pytest.fixture(scope="module")
def hand_forest():
    return Forest(HAND_LEAVES.copy(), psi=4, n=4, settings=ForestSettings(n_trees=2, max_samples=4, contamination=0.1))


def test_path_length_constants():
    assert average_path_length(1) == 0.0 and average_path_length(2) == 1.0
    assert average_path_length(4) == pytest.approx(1.851656, abs=1e-6)
    assert height_limit(4) == 2 and height_limit(256) == 8


def test_hand_forest_scores_threshold_and_labels(spark, hand_forest):
    temps = [(20.0,), (21.0,), (39.9,), (40.0,), (55.0,), (None,), (math.nan,), (math.inf,)]
    df = spark.createDataFrame(temps, "temperature double")
    scores = {r["temperature"] if r["temperature"] == r["temperature"] else "nan": r["score"] for r in dm.score(df, hand_forest).collect()}
    assert scores[20.0] == pytest.approx(0.472991, abs=1e-6)
    assert scores[21.0] == pytest.approx(0.392253, abs=1e-6)
    assert scores[39.9] == pytest.approx(0.392253, abs=1e-6)
    assert scores[40.0] == pytest.approx(0.570348, abs=1e-6)
    assert scores[55.0] == pytest.approx(0.570348, abs=1e-6)
    assert scores[None] is None and scores["nan"] is None and scores[math.inf] is None
    train = spark.createDataFrame([(20.0,), (22.0,), (24.0,), (55.0,)], "temperature double")
    n, threshold, flagged = dm.calibrate(train, hand_forest)
    assert n == 4 and threshold == pytest.approx(0.541141, abs=1e-6) and flagged == 1
    labels = {r["temperature"] if r["temperature"] == r["temperature"] else "nan": r["is_anomaly"] for r in dm.label(df, dm.Detector(hand_forest, threshold)).collect()}
    assert labels == {20.0: False, 21.0: False, 39.9: False, 40.0: True, 55.0: True, None: False, "nan": False, math.inf: False}
    assert dm.Detector(hand_forest, threshold).flagged_ranges() == [(40.0, INF)]


@pytest.fixture(scope="module")
def samples(spark, sf001):
    base = spark.read.parquet(f"{sf001}/baseline_samples.parquet")
    out = spark.read.parquet(f"{sf001}/outlier_samples.parquet")
    return assemble_training_set(base, out)


@pytest.fixture(scope="module")
def fitted(samples):
    forest = fit_forest(keyed_samples(samples), ForestSettings())
    detector = dm.fit_detector(valid_rows(samples), forest)
    return forest, detector


def test_forest_laws(samples, fitted):
    forest, _ = fitted
    leaves = forest.leaves
    valid = [r["temperature"] for r in valid_rows(samples).collect()]
    assert forest.n == len(valid) and forest.psi == min(256, len(valid))
    for _, tree in leaves.groupby("tree_id"):
        tree = tree.sort_values("lo")
        assert tree["lo"].iloc[0] == -INF and tree["hi"].iloc[-1] == INF
        assert (tree["hi"].to_numpy()[:-1] == tree["lo"].to_numpy()[1:]).all()
        assert tree["size"].sum() == forest.psi
    assert leaves["depth"].max() <= height_limit(forest.psi)
    finite = pd.concat([leaves["lo"], leaves["hi"]])
    finite = finite[finite.abs() != INF]
    assert finite.min() >= min(valid) and finite.max() <= max(valid)
    assert leaves["tree_id"].nunique() == 100


def test_fit_is_independent_of_partitioning(samples, fitted):
    forest, _ = fitted
    again = fit_forest(keyed_samples(samples.repartition(7).orderBy(F.rand(3))), ForestSettings())
    pd.testing.assert_frame_equal(forest.leaves, again.leaves)


def test_calibration_laws(spark, samples, fitted):
    forest, detector = fitted
    valid = valid_rows(samples)
    n, threshold, flagged = dm.calibrate(valid, forest)
    assert flagged <= math.ceil(n / 10)
    labelled = dm.label(valid, detector)
    outliers = labelled.filter("origin = 'outlier'")
    assert outliers.filter("is_anomaly").count() >= 0.95 * outliers.count()
    scored = dm.score(valid, forest).withColumn("by_score", F.col("score") > F.lit(threshold))
    both = dm.label(scored, detector)
    assert both.filter(F.col("by_score") != F.col("is_anomaly")).count() == 0
    _, approx = dm.approx_threshold(valid, forest)
    scores = sorted(r["score"] for r in dm.score(valid, forest).collect())

    def quantile(q):
        pos = q * (len(scores) - 1)
        lo = math.floor(pos)
        return scores[lo] + (pos - lo) * (scores[min(lo + 1, len(scores) - 1)] - scores[lo])

    assert quantile(0.899) <= approx <= quantile(0.901)


def test_label_predicates_agree_with_scores_on_readings(spark, sf001, fitted):
    forest, detector = fitted
    readings = spark.read.parquet(f"{sf001}/labelled_readings.parquet").select("temperature")
    scored = dm.score(readings, forest)
    flat = dm.label(scored, detector)
    wide = scored.withColumn("is_anomaly", dm.label_expr(F.col("temperature"), detector.flagged_ranges(), flat_limit=0))
    want = F.coalesce(F.col("score") > F.lit(detector.threshold), F.lit(False))
    assert flat.filter(F.col("is_anomaly") != want).count() == 0
    assert wide.filter(F.col("is_anomaly") != want).count() == 0
    dm.register_sql_function(spark, detector)
    readings.createOrReplaceTempView("forest_test_readings")
    via_sql = spark.sql("SELECT temperature, detect_anomaly(temperature) AS flagged FROM forest_test_readings")
    joined = dm.label(via_sql, detector)
    assert joined.filter(F.col("flagged") != F.col("is_anomaly")).count() == 0
    assert via_sql.filter(F.col("flagged").isNull()).count() == 0


def test_model_round_trip_and_missing_model(spark, scratch, fitted):
    forest, detector = fitted
    path = f"{scratch}/model"
    dm.save(detector, spark, path)
    dm.save(detector, spark, path)
    loaded = dm.load(spark, path)
    pd.testing.assert_frame_equal(loaded.forest.leaves, forest.leaves)
    assert loaded.threshold == detector.threshold
    assert (loaded.forest.scores == forest.scores).all()
    with pytest.raises(dm.ModelNotFound):
        dm.load(spark, f"{scratch}/nothing-here")


def test_every_tree_draws_from_all_rows(spark):
    # 30,000 rows are more than all trees hold together.
    rows = spark.range(30_000).select(F.col("id").cast("string").alias("row_key"), F.col("id").cast("double").alias("temperature"))
    settings = ForestSettings(n_trees=50, max_samples=64)
    drawn = draw_subsamples(rows, settings)
    picked = drawn.rows.toPandas()
    assert drawn.psi == 64 and drawn.n == 30_000
    assert (picked.groupby("tree_id").row_key.nunique() == 64).all() and len(picked) == 50 * 64
    # Independent draws of 64 out of 30,000 rows rarely meet: about 170 of 3,200 rows are drawn again.
    assert picked.row_key.nunique() > 2_900
    assert 14_000 < picked.temperature.mean() < 16_000


def test_too_few_rows_is_an_error(spark):
    df = spark.createDataFrame([("a", 1.0)], "row_key string, temperature double")
    with pytest.raises(ValueError):
        fit_forest(df, ForestSettings())
