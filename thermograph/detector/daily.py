"""A detector for every day of a table that changes from day to day, fitted in one Spark job.

Each day gets the detector that ``fit_forest`` and ``calibrate`` would give on the rows the table
held when the day began. A row is read once, not once for each day that it stays: trees need few rows,
and the rows per score follow from what each day added and removed. Temperatures are cut into slices of
about ``SLICE_CHANGES`` such changes, and each slice counts its own rows below the scores' bounds.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.detector.forest import ForestSettings
from thermograph.detector.grouped import Steps, detector_row, detector_schema, fitter, threshold_and_ranges, tree_ranks
from thermograph.session import checkpoint_root

# As for growing single forests, executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_CHANGES = 500_000
_FITTED = "grp int, n long, threshold double, ranges array<struct<lo:double, hi:double>>"


def fit_daily_detectors(
    rows: DataFrame, days: Sequence[int], settings: ForestSettings = ForestSettings(), slice_changes: int = SLICE_CHANGES
) -> DataFrame:
    """One detector per day of ``days``, numbers in ascending order: ``day``, ``n``, ``threshold``, ``ranges``.

    ``rows`` holds ``row_key`` (a unique string), a finite ``temperature``, and ``added`` and ``removed``,
    which are among ``days``. A row belongs to the days after ``added`` up to and including ``removed``, or to
    all later ones if that is null. Days without rows have no detector; one row gives null threshold and ranges.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    change = F.explode(F.array(F.struct(F.col("added").alias("day"), F.lit(1).alias("by")), F.struct(F.col("removed").alias("day"), F.lit(-1).alias("by"))))
    changes = rows.select("temperature", change.alias("c")).where("c.day IS NOT NULL").groupBy("temperature", "c.day").agg(F.sum("c.by").alias("by")).checkpoint()
    by_day = {r["day"]: r["by"] for r in changes.groupBy("day").agg(F.sum("by").alias("by")).collect()}  # a number a day
    sizes = np.cumsum([0, *(by_day.get(d, 0) for d in days)])[:-1].tolist()
    fitted = _drawn_rows(rows, days, sizes, settings).groupBy("grp").applyInArrow(
        fitter(settings, settings.max_samples), f"{_FITTED}, bounds array<double>, scores array<double>"
    ).checkpoint()
    small = fitted.where(F.col("n") <= settings.max_samples).select("grp", "n", "threshold", "ranges")
    large = fitted.where(F.col("n") > settings.max_samples).select("grp", "n", "bounds", "scores")
    return small.unionByName(_calibrated(changes, large, days, settings, slice_changes)).withColumnRenamed("grp", "day")


def _drawn_rows(rows: DataFrame, days: Sequence[int], sizes: Sequence[int], settings: ForestSettings) -> DataFrame:
    """Per day, as ``grp``, the rows that its trees may draw: about ``2 * max_samples`` a tree."""
    shares = [(2.0 * settings.max_samples + 32.0) / max(n, 1) for n in sizes]
    cuts = [int(s * float(1 << 62)) * 2 if s < 1.0 else (1 << 63) - 1 for s in shares]
    later = [max(cuts[i + 1 :], default=-1) for i in range(len(days))]
    nights = rows.sparkSession.createDataFrame(list(zip(days, sizes, cuts, later, strict=True)), "grp int, n long, cut long, later long")
    # Exploding an array of one keeps the filters below from working out the draws again.
    ever = rows.join(F.broadcast(nights.select(F.col("grp").alias("added"), "later")), "added")
    ever = ever.withColumn("ever", F.explode(F.array(tree_ranks(settings, F.col("later"))))).where(F.size("ever") > 0)
    stored = (F.col("grp") > F.col("added")) & (F.col("removed").isNull() | (F.col("grp") <= F.col("removed")))
    draws = F.filter("ever", lambda d: d["rank"] <= F.col("cut"))
    each = ever.join(F.broadcast(nights.drop("later")), stored).select("grp", "n", "temperature", draws.alias("draws"))
    return each.where(F.size("draws") > 0)


def sum_before(day: np.ndarray, by: np.ndarray, upto: np.ndarray, night: np.ndarray) -> np.ndarray:
    """For each pair of ``upto`` and ``night``: the sum of ``by`` over the first ``upto`` rows with ``day < night``.

    Rows are split by one binary digit of their day after the other, so a pair costs a step per digit.
    """
    first, last, total = np.zeros_like(upto), upto, np.zeros(len(upto), np.int64)
    for bit in reversed(range(int(max(day.max(initial=0), night.max(initial=0))).bit_length())):
        late, above = (day >> bit) & 1 == 1, (night >> bit) & 1 == 1
        early, sums = np.r_[0, np.cumsum(~late)], np.r_[0, np.cumsum(np.where(late, 0, by))]
        total += np.where(above, sums[last] - sums[first], 0)
        first, last = (np.where(above, early[-1] + p - early[p], early[p]) for p in (first, last))
        day, by = (np.concatenate((v[~late], v[late])) for v in (day, by))
    return total


def _calibrated(changes: DataFrame, large: DataFrame, days: Sequence[int], settings: ForestSettings, slice_changes: int) -> DataFrame:
    """Thresholds and ranges from each day's number of rows below every bound of its scores."""
    nights = np.array(days, np.int64)
    n_slices = math.ceil(changes.count() / slice_changes)
    edges = changes.approxQuantile("temperature", [i / n_slices for i in range(1, n_slices)], 0.2 / n_slices) if n_slices > 1 else []
    # Zero splits nothing that matters, but the bucketizer needs a split.
    splits = [-math.inf, *sorted(set(edges) or {0.0}), math.inf]

    def sliced(df: DataFrame, value: str) -> DataFrame:
        return Bucketizer(splits=splits, inputCol=value, outputCol="slice").transform(df)

    def count(rows: pa.Table, bounds: pa.Table) -> pa.Table:
        value, day, by = (rows.column(c).to_numpy() for c in ("temperature", "day", "by"))
        order = np.argsort(value)
        day = np.searchsorted(nights, day[order])
        # The place -1 stands for all rows of the slice.
        night = np.r_[np.searchsorted(nights, bounds.column("grp").to_numpy()), np.arange(len(nights))]
        place = np.r_[bounds.column("place").to_numpy(), np.full(len(nights), -1)]
        upto = np.r_[np.searchsorted(value[order], bounds.column("bound").to_numpy()), np.full(len(nights), len(value))]
        part = (rows if rows.num_rows else bounds).column("slice")[0].as_py()
        below = sum_before(day, by[order], upto, night)
        return pa.table({"grp": pa.array(nights[night], pa.int32()), "slice": np.full(len(night), part), "place": pa.array(place, pa.int32()), "below": below})

    def finish(counts: pa.Table, forest: pa.Table) -> pa.Table:
        schema = detector_schema(pa.int32(), steps=False)
        if not forest.num_rows:  # a day of few rows
            return schema.empty_table()
        part, place, below = (counts.column(c).to_numpy() for c in ("slice", "place", "below"))
        whole = place < 0
        order = np.argsort(part[whole])
        before = np.r_[0, np.cumsum(below[whole][order])]
        below = below + before[np.searchsorted(part[whole][order], part)]
        n = forest.column("n")[0].as_py()
        steps = Steps(*(forest.column(c)[0].values.to_numpy() for c in ("bounds", "scores")))
        per_step = np.diff(np.r_[0, below[~whole][np.argsort(place[~whole])], n])
        scores, same = np.unique(steps.scores, return_inverse=True)
        weights = np.zeros(len(scores), np.int64)
        np.add.at(weights, same, per_step)
        return detector_row(schema, forest.column("grp")[0], n, *threshold_and_ranges(steps, scores, weights, settings.contamination))

    bounds = sliced(large.select("grp", F.posexplode("bounds").alias("place", "bound")), "bound")
    counted = sliced(changes, "temperature").groupBy("slice").cogroup(bounds.groupBy("slice")).applyInArrow(count, "grp int, slice double, place int, below long")
    return counted.groupBy("grp").cogroup(large.groupBy("grp")).applyInArrow(finish, _FITTED)
