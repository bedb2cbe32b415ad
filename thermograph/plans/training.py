"""Detector jobs: assemble training data, fit, score, calibrate, label and persist.

Each job takes a session and the folder holding the tables. The detector is fitted on
``baseline_samples`` and ``outlier_samples`` unless stated otherwise.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.detector import model as dm
from thermograph.detector import registry
from thermograph.detector.daily import fit_daily_detectors
from thermograph.detector.forest import Forest, ForestSettings, draw_subsamples, fit_forest, valid_rows
from thermograph.detector.grouped import fit_detectors, label_by_group
from thermograph.detector.registry import current_detector
from thermograph.detector.training import assemble_training_set, keyed_readings, keyed_samples
from thermograph.functions.time import MICROS_PER_DAY
from thermograph.functions.values import finite_or_null
from thermograph.operators.resolve import has_valid_key, keep_latest, latest_by_key
from thermograph.plans.dashboard import history, results
from thermograph.schema import KEY
from thermograph.session import checkpoint_root, new_work_dir
from thermograph.sources.tables import load, table_path

SETTINGS = ForestSettings()
FOLDS = 5
log = logging.getLogger(__name__)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assemble_training_set(load(spark, tables_dir, "baseline_samples"), load(spark, tables_dir, "outlier_samples"))


def fitted_forest(spark: SparkSession, tables_dir: str, settings: ForestSettings = SETTINGS) -> Forest:
    return fit_forest(keyed_samples(training_set(spark, tables_dir)), settings)



def trained_model(spark: SparkSession, tables_dir: str, settings: ForestSettings = SETTINGS) -> str:
    """Path of the detector for the present sample tables, which is trained first if there is none."""
    return saved_detector(spark, tables_dir, settings=settings)[1]


def saved_detector(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, settings: ForestSettings = SETTINGS
) -> tuple[dm.Detector, str]:
    """The detector saved at ``model_path`` (an error if none is), and its path.

    Without a path: the one for the present sample tables, trained and saved on first use.
    """
    if model_path is not None:
        return dm.load(spark, model_path), model_path
    inputs = _sample_tables(tables_dir)
    return current_detector(spark, inputs, settings, lambda path: train(spark, tables_dir, path, settings))


def _sample_tables(tables_dir: str) -> list[str]:
    return [table_path(tables_dir, "baseline_samples"), table_path(tables_dir, "outlier_samples")]


def assemble_training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_set(spark, tables_dir)


def tree_subsamples(spark: SparkSession, tables_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    drawn = draw_subsamples(keyed_samples(training_set(spark, tables_dir)), settings)
    return drawn.rows.select("tree_id", "sample_id", "temperature")


def fit_isolation_forest(spark: SparkSession, tables_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    return dm.leaves_frame(spark, fitted_forest(spark, tables_dir, settings))


def score_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    forest = saved_detector(spark, tables_dir)[0].forest
    return dm.score(results(spark, tables_dir), forest).select("sensor_id", "timestamp", "temperature", "score")


def calibrate_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    forest = saved_detector(spark, tables_dir)[0].forest
    n, threshold, flagged = dm.calibrate(valid_rows(training_set(spark, tables_dir)), forest)
    return spark.createDataFrame([(n, threshold, flagged)], "n long, threshold double, flagged long")


def approx_calibrate_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    forest = saved_detector(spark, tables_dir)[0].forest
    n, threshold = dm.approx_threshold(valid_rows(training_set(spark, tables_dir)), forest)
    return spark.createDataFrame([(n, threshold)], "n long, threshold double")


def label_readings(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    detector, _ = saved_detector(spark, tables_dir, model_path)
    return dm.label(results(spark, tables_dir).drop("is_anomaly"), detector).select(
        "sensor_id", "timestamp", "temperature", "is_anomaly"
    )


def sql_detect_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``detect_anomaly`` and call it from a SQL statement over the current readings."""
    name = dm.register_sql_function(spark, saved_detector(spark, tables_dir)[0])
    view = f"current_readings_{abs(hash(tables_dir)) % 10**8}"
    results(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT sensor_id, timestamp, temperature, {name}(temperature) AS flagged FROM {view}")


def flagged_temperature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.ranges_frame(spark, saved_detector(spark, tables_dir)[0].flagged_ranges())


def persist_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the fitted detector (replacing any model at ``path``), load it back, return its leaves."""
    target = path or new_work_dir(spark, "model")
    dm.save(saved_detector(spark, tables_dir)[0], spark, target)
    return dm.leaves_frame(spark, dm.load(spark, target).forest)


def train(spark: SparkSession, tables_dir: str, model_path: str, settings: ForestSettings = SETTINGS) -> tuple[dm.Detector, DataFrame]:
    """Fit and calibrate on the sample tables, save to ``model_path``; return the detector and
    the valid training rows scored and labelled."""
    training = training_set(spark, tables_dir)
    forest = fit_forest(keyed_samples(training), settings)
    valid = valid_rows(training)
    detector = dm.fit_detector(valid, forest)
    dm.save(detector, spark, model_path)
    scored = dm.label(dm.score(valid, forest), detector)
    return detector, scored.select("sample_id", "origin", "temperature", "score", "is_anomaly")


def train_detector(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Training entry point: assemble, drop invalid rows, fit, calibrate, save.

    Without a path the detector is saved where the labelling jobs look for it.
    """
    _, scored = train(spark, tables_dir, model_path or registry.model_path(spark, _sample_tables(tables_dir), SETTINGS))
    return scored


def fit_detector_on_readings(spark: SparkSession, tables_dir: str, model_path: str | None = None, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Fit and calibrate on the resolved readings' own finite temperatures, and save the model."""
    keyed = keyed_readings(latest_by_key(history(spark, tables_dir))).checkpoint(eager=True)
    forest = fit_forest(keyed, settings)
    n, threshold, flagged = dm.calibrate(keyed, forest)
    dm.save(dm.Detector(forest, threshold), spark, model_path or new_work_dir(spark, "model"))
    return spark.createDataFrame([(n, threshold, flagged)], "n long, threshold double, flagged long")


def evaluate_detector(spark: SparkSession, tables_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Label every valid sample with a detector fitted without its fold; no saved detector is touched.

    Rows of one ``sample_id`` share a fold. The flagged share per origin is logged.
    """
    fold = F.pmod(F.xxhash64("sample_id"), F.lit(FOLDS)).cast("int")
    samples = keyed_samples(training_set(spark, tables_dir)).withColumn("fold", fold)
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda k: k != F.col("fold"))
    detectors = fit_detectors(samples.select(F.explode(others).alias("fold"), "row_key", "temperature"), "fold", settings)
    judged = label_by_group(samples, detectors, "fold").select("sample_id", "origin", "temperature", "fold", "is_anomaly")
    for row in flagged_shares(judged).collect():
        log.info("%s samples flagged: %.4f", row["origin"], row["flagged_share"])
    return judged


def detector_per_sensor(spark: SparkSession, tables_dir: str, model_path: str | None = None, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Label each sensor's current readings by a detector fitted on that sensor alone.

    What is normal in a cold room differs from what is normal beside an oven. The detectors, one row
    per exact sensor id, are written to ``model_path``, which must not exist yet, and read from there.
    """
    path = model_path or new_work_dir(spark, "sensor-detectors")
    latest = latest_by_key(history(spark, tables_dir))
    fit_detectors(keyed_readings(latest, "sensor_id"), "sensor_id", settings).write.parquet(path)
    labelled = label_by_group(latest.drop("is_anomaly"), spark.read.parquet(path), "sensor_id")
    return labelled.select("sensor_id", "timestamp", "temperature", "is_anomaly")


def backtest_nightly_retraining(spark: SparkSession, tables_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    """What a detector refitted every night on the table so far would have flagged the next day.

    One row per UTC day with writes: ``write_date``, ``trained_on`` (finite temperatures stored when
    the day began), ``readings`` (keys written that day) and ``anomalies`` among them, null where there
    were fewer than two temperatures to learn from. A write trains the nights from the next day until
    the day on which its key is written again. No saved detector is touched.
    """
    day = F.floor(F.unix_micros("ingest_ts") / MICROS_PER_DAY).cast("int")
    writes = history(spark, tables_dir).where(has_valid_key()).withColumn("added", day)
    daily = keep_latest(writes, [*KEY, "added"], [F.col("ingest_ts").desc(), F.col("ingest_seq").desc()])
    replaced = F.lead("added").over(Window.partitionBy(*KEY).orderBy("added"))
    checkpoint_root(spark)
    daily = daily.select("added", replaced.alias("removed"), "ingest_seq", "temperature").checkpoint()
    days = sorted(row["added"] for row in daily.select("added").distinct().collect())  # a number a day
    detectors = fit_daily_detectors(keyed_readings(daily, "added", "removed"), days, settings)
    detectors = detectors.withColumn("write_date", F.date_from_unix_date("day")).drop("day").checkpoint()
    daily = daily.withColumn("write_date", F.date_from_unix_date("added"))
    flagged = label_by_group(daily, detectors, "write_date").groupBy("write_date").agg(
        F.count("*").alias("readings"), F.count_if("is_anomaly").alias("anomalies")
    )
    trained_on = F.coalesce("n", F.lit(0).cast("long"))
    return flagged.join(detectors, "write_date", "left").select(
        "write_date", trained_on.alias("trained_on"), "readings", F.when(trained_on >= 2, F.col("anomalies")).alias("anomalies")
    )


def flagged_shares(judged: DataFrame) -> DataFrame:
    """The share of rows labelled anomalous, per ``origin``."""
    return judged.groupBy("origin").agg(F.avg(F.col("is_anomaly").cast("int")).alias("flagged_share"))


def model_compare(spark: SparkSession, tables_dir: str, first_path: str | None = None, second_path: str | None = None) -> DataFrame:
    """Label changes from one saved detector to another, per whole degree of the current readings.

    A given path must hold a detector. By default the first is the one for the present sample
    tables, the second is fitted on the readings themselves.
    """
    first, _ = saved_detector(spark, tables_dir, first_path)
    if second_path is None:
        second_path = new_work_dir(spark, "model")
        fit_detector_on_readings(spark, tables_dir, second_path)
    return label_changes(results(spark, tables_dir), first, dm.load(spark, second_path))


def label_changes(readings: DataFrame, first: dm.Detector, second: dm.Detector) -> DataFrame:
    """Per range ``lo <= temperature < lo + 1`` (null: no finite temperature), the labels that change each way."""
    t = finite_or_null(F.col("temperature"))
    part = t % 1
    old, new = (dm.label_expr(F.col("temperature"), d.flagged_ranges()) for d in (first, second))
    return readings.groupBy((t - part - F.when(part < 0, 1.0).otherwise(0.0)).alias("lo")).agg(
        F.count("*").alias("readings"), F.count_if(~old & new).alias("to_anomaly"), F.count_if(old & ~new).alias("to_normal")
    )


# -- reference SQL (DuckDB) --------------------------------------------------------------------

TRAINING_SET_SQL = """
SELECT sample_id, temperature, 'baseline' AS origin FROM baseline_samples
UNION ALL
SELECT sample_id, temperature, 'outlier' AS origin FROM outlier_samples
"""
