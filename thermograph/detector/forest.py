"""A seeded Isolation Forest on one feature (Liu, Ting and Zhou, ICDM 2008), fitted on Spark.

Fitting
    1. Valid training rows are those with a finite value; each needs a unique string key.
    2. Each tree takes the ``psi`` rows with the lowest hash for that tree, out of all valid
       rows. A row is copied only to trees where its hash is low enough to be a candidate, so
       the shuffle carries about ``2 * psi`` rows per tree, whatever the size of the input.
    3. Trees grow in ``applyInPandas``, one group per tree: a node splits at a value drawn
       uniformly between its rows' minimum and maximum (smaller values go left) and stops
       at one row, equal values, or the height limit ``ceil(log2 psi)``.

Every random choice comes from a hash of the seed and a row key or node id, so the same
input and seed give the same forest however the input is partitioned or ordered.

The fitted forest is small (at most ``n_trees * 2**height`` leaves) and is kept on the
driver as the model, as Spark ML keeps its tree models.
"""

from __future__ import annotations

import hashlib
import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions.values import is_finite
from thermograph.session import checkpoint_root

# Tree growth runs in Python workers; shipping this module by value means executors need
# only PySpark, NumPy and pandas installed, not this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

EULER_GAMMA = 0.5772156649
# Raised whenever the same rows and settings would give another forest, so that saved models are not reused.
FITTING_VERSION = 2
LEAF_SCHEMA = "tree_id int, lo double, hi double, depth int, size long"
LEAF_COLUMNS = ["tree_id", "lo", "hi", "depth", "size"]


@dataclass(frozen=True)
class ForestSettings:
    """Isolation Forest settings; defaults are 100 trees of at most 256 rows, seed 42."""

    n_trees: int = 100
    max_samples: int = 256
    seed: int = 42
    contamination: float = 0.1


def average_path_length(m: int | np.ndarray) -> np.ndarray | float:
    """c(m): the mean path length of an unsuccessful search in a binary search tree of m rows."""
    arr = np.asarray(m, dtype=float)
    out = np.zeros_like(arr)
    out = np.where(arr == 2, 1.0, out)
    big = arr > 2
    safe = np.where(big, arr, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out if out.ndim else float(out)


def height_limit(psi: int) -> int:
    return max(1, math.ceil(math.log2(psi))) if psi > 1 else 0


def split_fraction(seed: int, tree_id: int, node: int) -> float:
    """A uniform draw in [0, 1) for one node: the first 13 hex digits of an MD5 over 2**52."""
    digest = hashlib.md5(f"{seed}:split:{tree_id}:{node}".encode()).hexdigest()
    return int(digest[:13], 16) / float(1 << 52)


def _rank(*cols) -> F.Column:
    # A non-negative 63-bit hash: ordering rows by it is a seeded random permutation.
    return F.shiftrightunsigned(F.xxhash64(*cols), 1)


def valid_rows(df: DataFrame, value_col: str = "temperature") -> DataFrame:
    """Rows whose value is non-null and finite."""
    return df.filter(is_finite(F.col(value_col)))


@dataclass(frozen=True)
class Subsamples:
    rows: DataFrame  # tree_id plus the training columns
    n: int
    psi: int


def draw_subsamples(train: DataFrame, settings: ForestSettings, key_col: str = "row_key") -> Subsamples:
    """Per-tree subsamples of ``psi = min(max_samples, n)`` rows, drawn without replacement.

    ``train`` holds valid rows only, with a unique string ``key_col``. Every row has the same
    chance in every tree. A row becomes a candidate for a tree when its hash for that tree falls
    below a cut that admits about ``2 * psi`` rows. Candidates are the start of the tree's hash
    order, so the lowest ``psi`` of them are the lowest of all rows; should a tree have fewer, the
    cut is doubled.
    """
    checkpoint_root(train.sparkSession)
    n = train.count()
    if n < 2:
        raise ValueError(f"an isolation forest needs at least 2 valid training rows, got {n}")
    psi = min(settings.max_samples, n)
    trees = F.sequence(F.lit(0), F.lit(settings.n_trees - 1))
    share = (2.0 * psi + 32.0) / n
    while True:
        cut = F.lit(int(share * float(1 << 62)) * 2 if share < 1.0 else (1 << 63) - 1)
        picks = F.filter(trees, lambda i: _rank(F.lit(settings.seed), i, F.col(key_col)) <= cut)
        candidates = train.withColumn("tree_id", F.explode(picks)).checkpoint(eager=True)
        sizes = candidates.groupBy("tree_id").count().where(F.col("count") >= psi)
        if share >= 1.0 or sizes.count() == settings.n_trees:
            break
        share *= 2.0
    order = Window.partitionBy("tree_id").orderBy(_rank(F.lit(settings.seed), F.col("tree_id"), F.col(key_col)), key_col)
    drawn = candidates.withColumn("_k", F.row_number().over(order)).filter(F.col("_k") <= psi).drop("_k")
    return Subsamples(drawn.withColumn("tree_id", F.col("tree_id").cast("int")), n, psi)


def _grower(seed: int, psi: int, value_col: str):
    limit = height_limit(psi)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree_id"].iloc[0])
        x = np.sort(pdf[value_col].to_numpy(dtype=float))
        leaves = []
        stack = [(1, 0, len(x), -math.inf, math.inf, 0)]
        while stack:
            node, a, b, lo, hi, depth = stack.pop()
            size = b - a
            if size <= 1 or depth >= limit or x[a] == x[b - 1]:
                leaves.append((tree, lo, hi, depth, size))
                continue
            low, high = x[a], x[b - 1]
            split = low + split_fraction(seed, tree, node) * (high - low)
            mid = a + int(np.searchsorted(x[a:b], split, side="left"))
            stack.append((2 * node, a, mid, lo, split, depth + 1))
            stack.append((2 * node + 1, mid, b, split, hi, depth + 1))
        return pd.DataFrame(leaves, columns=LEAF_COLUMNS)

    return grow


def grow_trees(samples: Subsamples, settings: ForestSettings, value_col: str = "temperature") -> DataFrame:
    """Leaves ``(tree_id, lo, hi, depth, size)``; each tree's leaves tile the real line as [lo, hi)."""
    rows = samples.rows.select("tree_id", value_col)
    return rows.groupBy("tree_id").applyInPandas(_grower(settings.seed, samples.psi, value_col), LEAF_SCHEMA)


@dataclass
class Forest:
    """A fitted forest: its leaves and the step function of scores they define."""

    leaves: pd.DataFrame
    psi: int
    n: int
    settings: ForestSettings

    def __post_init__(self):
        self.leaves = self.leaves[LEAF_COLUMNS].sort_values(["tree_id", "lo"], kind="mergesort").reset_index(drop=True)
        self.leaves = self.leaves.astype({"tree_id": "int32", "lo": "float64", "hi": "float64", "depth": "int32", "size": "int64"})
        self.bounds, self.scores = step_scores(self.leaves, self.settings.n_trees, self.psi)

    @property
    def n_buckets(self) -> int:
        return len(self.scores)


def step_scores(leaves: pd.DataFrame, n_trees: int, psi: int) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the forest into buckets: finite lower bounds and one score per bucket.

    Bucket 0 is [-inf, bounds[0]), bucket i is [bounds[i-1], bounds[i]), the last ends at
    +inf. Path lengths are summed as integers in units of 1e-9, so the order of addition
    cannot change a score.
    """
    h = leaves["depth"].to_numpy(dtype=float) + average_path_length(leaves["size"].to_numpy())
    h_units = np.rint(h * 1e9).astype(np.int64)
    tree = leaves["tree_id"].to_numpy()
    first = np.r_[True, tree[1:] != tree[:-1]]
    delta = np.where(first, h_units, h_units - np.r_[0, h_units[:-1]])
    lo = leaves["lo"].to_numpy(dtype=float)
    edges, inverse = np.unique(lo, return_inverse=True)
    per_edge = np.zeros(len(edges), dtype=np.int64)
    np.add.at(per_edge, inverse, delta)
    total = np.cumsum(per_edge)
    mean_h = total.astype(float) / 1e9 / n_trees
    scores = np.exp2(-mean_h / average_path_length(psi))
    if len(edges) == 0 or edges[0] != -math.inf:
        raise ValueError("every tree must have a leaf starting at -inf")
    return edges[1:], scores


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings(), key_col: str = "row_key", value_col: str = "temperature") -> Forest:
    """Fit on ``train`` (valid rows with a unique ``key_col``); the leaves come back to the driver.

    The two training columns are written once to the checkpoint folder, so the count
    and the draws read them instead of recomputing ``train``'s lineage.
    """
    checkpoint_root(train.sparkSession)
    rows = train.select(key_col, value_col).checkpoint(eager=True)
    samples = draw_subsamples(rows, settings, key_col)
    leaves = grow_trees(samples, settings, value_col).toPandas()
    return Forest(leaves, samples.psi, samples.n, settings)
