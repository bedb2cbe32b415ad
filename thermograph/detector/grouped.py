"""Many detectors at once: one Isolation Forest per group of readings, fitted in one Spark job.

Each group gets the detector that ``fit_forest`` and ``calibrate`` would give on its rows alone,
since every random choice is a hash of the seed and a row key or node id. Groups can be sensors or
folds of samples, and a row may be in several groups.

A group of up to ``WHOLE_GROUP`` rows is fitted and calibrated in one task. Of a larger group that
task gets only the rows that its trees may draw, about ``2 * psi`` a tree; the other rows are then
scored in slices, and only their counts per score come together again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.detector import model
from thermograph.detector.forest import Forest, ForestSettings, height_limit, split_fraction
from thermograph.detector.model import flagged_ranges, interpolated_quantile
from thermograph.functions.values import is_finite
from thermograph.session import checkpoint_root, tasks_for

# As for growing single forests, executors need not have this package installed.
for _module in (sys.modules[__name__], model):
    cloudpickle.register_pickle_by_value(_module)

#: Rows of one group that one task takes whole; larger groups are scored in slices of this size.
WHOLE_GROUP = 50_000
#: Rows per task when groups are fitted. A row can carry several KB of draws.
TASK_ROWS = 100_000
_STEPS = "bounds array<double>, scores array<double>"
_DETECTOR = "n long, threshold double, ranges array<struct<lo:double, hi:double>>"


@dataclass(frozen=True)
class Steps:
    """A forest as the step function of its scores: ``scores[i]`` holds from ``bounds[i - 1]`` on."""

    bounds: np.ndarray
    scores: np.ndarray

    def count(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct scores of ``values``, ascending, and how many values have each."""
        return np.unique(self.scores[np.searchsorted(self.bounds, values, side="right")], return_counts=True)


def fit_detectors(rows: DataFrame, group: str, settings: ForestSettings = ForestSettings(), whole_group: int = WHOLE_GROUP) -> DataFrame:
    """One detector per value of ``group``: that column, ``n``, ``threshold`` and ``ranges``.

    ``rows`` holds ``group``, ``row_key`` (a string, unique in its group) and a finite
    ``temperature``; rows without a group are ignored. ``n`` counts a group's rows and ``ranges``
    are the temperatures ``lo <= t < hi`` that it labels anomalous. A group of one row cannot be
    fitted: its threshold and ranges are null. No rows give no detectors.
    """
    checkpoint_root(rows.sparkSession)
    kind = rows.schema[group].dataType.simpleString()
    rows = rows.where(F.col(group).isNotNull()).select(F.col(group).alias("grp"), "row_key", "temperature").checkpoint()
    sized = rows.join(rows.groupBy("grp").agg(F.count("*").alias("n")), "grp")
    # Exploding an array of one keeps the filter below from working out the draws a second time.
    drawn = sized.select("grp", "n", "temperature", F.explode(F.array(_draws(settings))).alias("draws"))
    needed = drawn.where((F.col("n") <= whole_group) | (F.size("draws") > 0))
    needed = needed.repartition(tasks_for(rows.sparkSession, rows.count(), TASK_ROWS), "grp")
    fitted = needed.groupBy("grp").applyInArrow(fitter(settings, whole_group), f"grp {kind}, {_DETECTOR}, {_STEPS}").checkpoint()
    whole = fitted.where(F.col("n") <= whole_group).select("grp", "n", "threshold", "ranges")
    large = fitted.where(F.col("n") > whole_group).select("grp", "n", "bounds", "scores")
    return whole.unionByName(_calibrated(sized, large, kind, settings, whole_group)).withColumnRenamed("grp", group)


def label_by_group(df: DataFrame, detectors: DataFrame, group: str, name: str = "is_anomaly") -> DataFrame:
    """Add the label that the detector of a row's ``group`` gives its ``temperature``; never null.

    False for null, NaN or infinite temperatures and for groups without a fitted detector.
    """
    t = F.col("temperature")
    hit = F.exists("_ranges", lambda r: (t >= r["lo"]) & (t < r["hi"]))
    ranges = detectors.select(group, F.col("ranges").alias("_ranges"))
    return df.join(ranges, group, "left").withColumn(name, is_finite(t) & F.coalesce(hit, F.lit(False))).drop("_ranges")


def _draws(settings: ForestSettings) -> Column:
    """The trees that may draw a row, with its rank there; null where every tree takes all rows."""
    n, most = F.col("n"), settings.max_samples
    share = (2.0 * most + 32.0) / n
    cut = F.when(share < 1.0, (share * float(1 << 62)).cast("long") * 2).otherwise(F.lit((1 << 63) - 1))
    return F.when(n > most, tree_ranks(settings, cut))


def tree_ranks(settings: ForestSettings, cut: Column) -> Column:
    """The trees in whose order a row's rank is at most ``cut``, with that rank."""
    rank = lambda i: F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), i, F.col("row_key")), 1)
    trees = F.filter(F.sequence(F.lit(0), F.lit(settings.n_trees - 1)), lambda i: rank(i) <= cut)
    return F.transform(trees, lambda i: F.struct(i.alias("tree"), rank(i).alias("rank")))


def _samples(table: pa.Table, n: int, settings: ForestSettings) -> np.ndarray:
    """Each tree's rows, sorted: an array of trees by ``psi``."""
    values = table.column("temperature").to_numpy()
    if n <= settings.max_samples:
        return np.tile(np.sort(values), (settings.n_trees, 1))
    draws = table.column("draws").combine_chunks()
    value = np.repeat(values, draws.value_lengths().to_numpy())
    tree, rank = (draws.flatten().field(k).to_numpy() for k in ("tree", "rank"))
    order = np.lexsort((rank, tree))
    starts = np.searchsorted(tree[order], np.arange(settings.n_trees + 1))
    if np.diff(starts).min() < settings.max_samples:
        raise RuntimeError("a tree has too few rows to draw from")  # about 17 standard deviations from the mean
    return np.sort(value[order][starts[:-1, None] + np.arange(settings.max_samples)], axis=1)


def node_fractions(settings: ForestSettings) -> np.ndarray:
    """Where each node of each tree splits the span of its rows: an array of trees by node ids."""
    nodes = range(1 << height_limit(settings.max_samples))
    return np.array([[split_fraction(settings.seed, tree, node) for node in nodes] for tree in range(settings.n_trees)])


def grow_forest(samples: np.ndarray, fractions: np.ndarray) -> pd.DataFrame:
    """The leaves of all trees, grown together level by level from each tree's sorted rows."""
    n_trees, psi = samples.shape
    limit = height_limit(psi)
    x = samples.ravel()
    tree, node = np.arange(n_trees), np.ones(n_trees, np.int64)
    start, size = tree * psi, np.full(n_trees, psi)
    lo, hi = np.full(n_trees, -np.inf), np.full(n_trees, np.inf)
    leaves = []
    for depth in range(limit + 1):
        low, high = x[np.minimum(start, len(x) - 1)], x[np.maximum(start + size - 1, 0)]
        leaf = (size <= 1) | (low == high) | (depth == limit)
        leaves.append(pd.DataFrame({"tree_id": tree[leaf], "lo": lo[leaf], "hi": hi[leaf], "depth": depth, "size": size[leaf]}))
        tree, node, start, size, lo, hi, low, high = (v[~leaf] for v in (tree, node, start, size, lo, hi, low, high))
        if not len(tree):
            break
        split = low + fractions[tree, node] * (high - low)
        owner = np.repeat(np.arange(len(tree)), size)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + start[owner]
        left = np.bincount(owner[x[place] < split[owner]], minlength=len(tree))
        tree, node = np.tile(tree, 2), np.concatenate((2 * node, 2 * node + 1))
        start, size = np.concatenate((start, start + left)), np.concatenate((left, size - left))
        lo, hi = np.concatenate((lo, split)), np.concatenate((split, hi))
    return pd.concat(leaves, ignore_index=True)


def detector_row(schema: pa.Schema, group: pa.Scalar, *values) -> pa.Table:
    return pa.table([pa.array([v], f.type) for v, f in zip((group.as_py(), *values), schema, strict=True)], schema=schema)


def detector_schema(group: pa.DataType, steps: bool) -> pa.Schema:
    numbers = pa.list_(pa.float64())
    ranges = pa.list_(pa.struct([("lo", pa.float64()), ("hi", pa.float64())]))
    fields = [("grp", group), ("n", pa.int64()), ("threshold", pa.float64()), ("ranges", ranges)]
    return pa.schema(fields + [("bounds", numbers), ("scores", numbers)] * steps)


def threshold_and_ranges(steps: Steps, scores: np.ndarray, counts: np.ndarray, contamination: float) -> tuple[float, list[dict[str, float]]]:
    threshold = interpolated_quantile(scores, counts, 1.0 - contamination)
    return threshold, [{"lo": lo, "hi": hi} for lo, hi in flagged_ranges(steps, threshold)]


def fitter(settings: ForestSettings, whole_group: int) -> Callable[[pa.Table], pa.Table]:
    fractions = node_fractions(settings)

    def fit(table: pa.Table) -> pa.Table:
        group, n = table.column("grp")[0], table.column("n")[0].as_py()
        schema = detector_schema(group.type, steps=True)
        if n < 2:
            return detector_row(schema, group, n, None, None, None, None)
        samples = _samples(table, n, settings)
        forest = Forest(grow_forest(samples, fractions), samples.shape[1], n, settings)
        steps = Steps(forest.bounds, forest.scores)
        if n > whole_group:
            return detector_row(schema, group, n, None, None, steps.bounds, steps.scores)
        found = threshold_and_ranges(steps, *steps.count(table.column("temperature").to_numpy()), settings.contamination)
        return detector_row(schema, group, n, *found, None, None)

    return fit


def _calibrated(sized: DataFrame, large: DataFrame, kind: str, settings: ForestSettings, slice_rows: int) -> DataFrame:
    """Thresholds and ranges of the ``large`` groups from counts per score, taken slice by slice."""

    def steps_of(table: pa.Table) -> Steps:
        return Steps(*(table.column(c)[0].values.to_numpy() for c in ("bounds", "scores")))

    def count(rows: pa.Table, forest: pa.Table) -> pa.Table:
        scores, counts = steps_of(forest).count(rows.column("temperature").to_numpy()) if rows.num_rows else ([], [])
        group = pa.array([forest.column("grp")[0].as_py()] * len(scores), forest.column("grp").type)
        return pa.table({"grp": group, "score": pa.array(scores, pa.float64()), "rows": pa.array(counts, pa.int64())})

    def finish(counts: pa.Table, forest: pa.Table) -> pa.Table:
        order = np.argsort(counts.column("score").to_numpy())
        scores, weights = (counts.column(c).to_numpy()[order] for c in ("score", "rows"))
        group = forest.column("grp")[0]
        found = threshold_and_ranges(steps_of(forest), scores, weights, settings.contamination)
        return detector_row(detector_schema(group.type, steps=False), group, forest.column("n")[0].as_py(), *found)

    n_slices = F.ceil(F.col("n") / slice_rows)
    rows = sized.where(F.col("n") > slice_rows).select("grp", F.pmod(F.xxhash64("row_key"), n_slices).alias("slice"), "temperature")
    forests = large.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), n_slices - 1)))
    counted = rows.groupBy("grp", "slice").cogroup(forests.groupBy("grp", "slice")).applyInArrow(count, f"grp {kind}, score double, rows long")
    summed = counted.groupBy("grp", "score").agg(F.sum("rows").alias("rows"))
    return summed.groupBy("grp").cogroup(large.groupBy("grp")).applyInArrow(finish, f"grp {kind}, {_DETECTOR}")
