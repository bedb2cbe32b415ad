"""Scoring, calibrating and applying a fitted forest on Spark, and saving it as data.

Scores: a finite temperature is bucketed with Spark ML's ``Bucketizer`` over the forest's
split points, then takes its bucket's score from a broadcast table (at most
one row per leaf, so ``n_trees * max_samples``, bounded by the settings, not the data).

Labels: the buckets scoring above the threshold merge into disjoint ranges, and the label
is a native range predicate, evaluated inside whole-stage code generation with no Python
worker on the path; it works unchanged on streams and as the SQL function
``detect_anomaly``.
"""

from __future__ import annotations

import math
import time
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from thermograph.detector.forest import LEAF_COLUMNS, LEAF_SCHEMA, Forest, ForestSettings
from thermograph.functions.values import finite_or_null, is_finite

# Up to this many ranges the label is a flat OR of comparisons; beyond it, a balanced
# CASE tree over the range boundaries keeps the expression depth logarithmic.
FLAT_RANGES = 16


@dataclass
class Detector:
    """A forest with its anomaly threshold: anomalous exactly when score > threshold."""

    forest: Forest
    threshold: float

    def flagged_ranges(self) -> list[tuple[float, float]]:
        """Maximal half-open intervals [lo, hi) of temperatures labelled anomalous."""
        return flagged_ranges(self.forest, self.threshold)


def _bucket_table(spark: SparkSession, forest: Forest) -> DataFrame:
    pdf = pd.DataFrame({"_bucket": np.arange(forest.n_buckets, dtype=float), "score": forest.scores})
    return spark.createDataFrame(pdf, "_bucket double, score double")


def bucketize(df: DataFrame, forest: Forest, value_col: str = "temperature") -> DataFrame:
    """Add ``_bucket``: the forest bucket of a finite value, null otherwise."""
    if forest.n_buckets == 1:  # all training values were equal; Bucketizer needs a split
        return df.withColumn("_bucket", F.when(is_finite(F.col(value_col)), 0.0))
    splits = [-math.inf, *forest.bounds.tolist(), math.inf]
    staged = df.withColumn("_finite", finite_or_null(F.col(value_col)))
    return Bucketizer(splits=splits, inputCol="_finite", outputCol="_bucket", handleInvalid="keep").transform(staged).drop("_finite")


def score(df: DataFrame, forest: Forest, value_col: str = "temperature", name: str = "score") -> DataFrame:
    """Add the anomaly score in (0, 1); null for null, NaN or infinite values."""
    table = F.broadcast(_bucket_table(df.sparkSession, forest).withColumnRenamed("score", name))
    return bucketize(df, forest, value_col).join(table, "_bucket", "left").drop("_bucket")


def interpolated_quantile(scores: np.ndarray, counts: np.ndarray, q: float) -> float:
    """The ``q`` quantile of a multiset given as distinct sorted values and their counts:
    linear interpolation between order statistics at position ``q * (n - 1)`` (from 0)."""
    ends = np.cumsum(counts)
    pos = q * (int(ends[-1]) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    v_lo = scores[np.searchsorted(ends, lo, side="right")]
    v_hi = scores[np.searchsorted(ends, hi, side="right")]
    return float(v_lo) if lo == hi or v_lo == v_hi else float(v_lo + (pos - lo) * (v_hi - v_lo))


def calibrate(train: DataFrame, forest: Forest, value_col: str = "temperature") -> tuple[int, float, int]:
    """``(n, threshold, flagged)``: threshold is the interpolated ``1 - contamination`` quantile
    of the training rows' scores (position ``q * (n - 1)``), flagged counts scores above it.

    ``train`` holds valid rows only; repeats count as often as they occur. One pass counts
    the rows per forest bucket; the counts (one row per occupied bucket, bounded by the
    forest's size) come back to the driver, where the quantile is read off them.
    """
    q = 1.0 - forest.settings.contamination
    counts = bucketize(train.select(value_col), forest, value_col).groupBy("_bucket").count().collect()
    if not counts:
        raise ValueError("cannot calibrate on an empty training set")
    per_score: dict[float, int] = {}
    for row in counts:
        score_ = float(forest.scores[int(row["_bucket"])])
        per_score[score_] = per_score.get(score_, 0) + int(row["count"])
    scores = np.array(sorted(per_score))
    weights = np.array([per_score[x] for x in scores], dtype=np.int64)
    threshold = interpolated_quantile(scores, weights, q)
    flagged = int(weights[scores > threshold].sum())
    return int(weights.sum()), threshold, flagged


def approx_threshold(train: DataFrame, forest: Forest, value_col: str = "temperature", accuracy: int = 100_000) -> tuple[int, float]:
    """``(n, threshold)`` with an approximate quantile: rank error at most ``n / accuracy``.

    The quantile lies between two neighbouring ranks, whose approximate scores are interpolated.
    """
    scored = score(train.select(value_col), forest, value_col)
    n = scored.count()
    place = (1.0 - forest.settings.contamination) * (n - 1)
    below = math.floor(place)
    # The middle of a rank's share, so that rounding cannot lead to its neighbour.
    shares = [(rank + 0.5) / n for rank in (below, min(below + 1, n - 1))]
    low, high = scored.agg(F.percentile_approx("score", shares, accuracy).alias("t")).first()["t"]
    return n, low + (place - below) * (high - low)


def fit_detector(train: DataFrame, forest: Forest, value_col: str = "temperature") -> Detector:
    _, threshold, _ = calibrate(train, forest, value_col)
    return Detector(forest, threshold)


def flagged_ranges(forest: Forest, threshold: float) -> list[tuple[float, float]]:
    lows = np.r_[-math.inf, forest.bounds]
    highs = np.r_[forest.bounds, math.inf]
    hot = forest.scores > threshold
    ranges: list[tuple[float, float]] = []
    for lo, hi, flag in zip(lows.tolist(), highs.tolist(), hot.tolist()):
        if not flag:
            continue
        if ranges and ranges[-1][1] == lo:
            ranges[-1] = (ranges[-1][0], hi)
        else:
            ranges.append((lo, hi))
    return ranges


def ranges_frame(spark: SparkSession, ranges: list[tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame([(float(lo), float(hi)) for lo, hi in ranges], "lo double, hi double")


def _in_range(t: Column, lo: float, hi: float) -> Column:
    conds = []
    if lo != -math.inf:
        conds.append(t >= F.lit(lo))
    if hi != math.inf:
        conds.append(t < F.lit(hi))
    if not conds:
        return F.lit(True)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _case_tree(t: Column, edges: list[float], start: int, stop: int, inside_at_start: bool) -> Column:
    # edges[start:stop] are sorted range boundaries; crossing each one flips inside/outside.
    if start == stop:
        return F.lit(inside_at_start)
    mid = (start + stop) // 2
    left = _case_tree(t, edges, start, mid, inside_at_start)
    right_state = inside_at_start if (mid - start + 1) % 2 == 0 else not inside_at_start
    right = _case_tree(t, edges, mid + 1, stop, right_state)
    return F.when(t < F.lit(edges[mid]), left).otherwise(right)


def label_expr(t: Column, ranges: list[tuple[float, float]], flat_limit: int = FLAT_RANGES) -> Column:
    """True exactly when ``t`` is finite and inside one of ``ranges``; never null."""
    if not ranges:
        return F.lit(False)
    if len(ranges) <= flat_limit:
        inside = _in_range(t, *ranges[0])
        for lo, hi in ranges[1:]:
            inside = inside | _in_range(t, lo, hi)
    else:
        edges = [e for lo, hi in ranges for e in (lo, hi) if math.isfinite(e)]
        starts_inside = ranges[0][0] == -math.inf
        inside = _case_tree(t, edges, 0, len(edges), starts_inside)
    return is_finite(t) & inside


def label(df: DataFrame, detector: Detector, value_col: str = "temperature", name: str = "is_anomaly") -> DataFrame:
    """Add the label from the value alone; false for null, NaN or infinite values."""
    return df.withColumn(name, label_expr(F.col(value_col), detector.flagged_ranges()))


def _sql_double(x: float) -> str:
    return f"CAST('{repr(float(x)) if math.isfinite(x) else ('Infinity' if x > 0 else '-Infinity')}' AS DOUBLE)"


def _sql_label(arg: str, ranges: list[tuple[float, float]]) -> str:
    finite = f"({arg} IS NOT NULL AND NOT isnan({arg}) AND abs({arg}) != CAST('Infinity' AS DOUBLE))"
    if not ranges:
        return "false"
    edges = [e for lo, hi in ranges for e in (lo, hi) if math.isfinite(e)]
    starts_inside = ranges[0][0] == -math.inf

    def tree(start: int, stop: int, inside: bool) -> str:
        if start == stop:
            return "true" if inside else "false"
        mid = (start + stop) // 2
        right_state = inside if (mid - start + 1) % 2 == 0 else not inside
        return f"(CASE WHEN {arg} < {_sql_double(edges[mid])} THEN {tree(start, mid, inside)} ELSE {tree(mid + 1, stop, right_state)} END)"

    return f"({finite} AND {tree(0, len(edges), starts_inside)})"


def register_sql_function(spark: SparkSession, detector: Detector, name: str = "detect_anomaly") -> str:
    """Register ``name(temperature DOUBLE) RETURNS BOOLEAN`` for this session's SQL.

    The body is a SQL expression inlined into each query, batch or streaming.
    """
    body = _sql_label("temperature", detector.flagged_ranges())
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(temperature DOUBLE) RETURNS BOOLEAN RETURN {body}")
    return name


# -- persistence -----------------------------------------------------------------------------

MODEL_SCHEMA = f"""model_id string, saved_at long, n_trees int, max_samples int, seed long, contamination double,
    psi int, n long, threshold double, leaves array<struct<{LEAF_SCHEMA.replace(" ", ":").replace(",:", ", ")}>>"""


class ModelNotFound(FileNotFoundError):
    """No saved model at the given path."""


def save(detector: Detector, spark: SparkSession, path: str) -> str:
    """Add the detector as the newest model at ``path``; returns the model id.

    A model is one row of a Parquet table, appended as one file. Readers take the newest row, so
    they see the old model until the new one is complete, and a failed save changes nothing.
    """
    model_id = uuid.uuid4().hex
    f, s = detector.forest, detector.forest.settings
    leaves = list(f.leaves[LEAF_COLUMNS].itertuples(index=False, name=None))
    row = (model_id, time.time_ns(), s.n_trees, s.max_samples, s.seed, s.contamination, int(f.psi), int(f.n), float(detector.threshold), leaves)
    spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return model_id


def _newest(spark: SparkSession, path: str, *columns: str) -> Row:
    try:
        models = spark.read.schema(MODEL_SCHEMA).parquet(path)
    except AnalysisException as exc:
        raise ModelNotFound(f"no model saved at {path}") from exc
    newest = models.agg(F.max_by(F.struct(*columns), F.struct("saved_at", "model_id")).alias("model")).first()["model"]
    if newest is None:
        raise ModelNotFound(f"no model saved at {path}")
    return newest


def saved_model_id(spark: SparkSession, path: str) -> str:
    """The id of the newest model at ``path``, without reading its leaves."""
    return _newest(spark, path, "model_id")["model_id"]


def load(spark: SparkSession, path: str) -> Detector:
    """Load the newest saved model. Only Parquet data is read; no stored code is ever run."""
    m = _newest(spark, path, "*")
    settings = ForestSettings(m["n_trees"], m["max_samples"], m["seed"], m["contamination"])
    return Detector(Forest(pd.DataFrame(m["leaves"], columns=LEAF_COLUMNS), m["psi"], m["n"], settings), m["threshold"])


def leaves_frame(spark: SparkSession, forest: Forest) -> DataFrame:
    return spark.createDataFrame(forest.leaves, LEAF_SCHEMA)
