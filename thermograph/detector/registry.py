"""Saved detectors keyed by the training data they were fitted on.

Labelling jobs use the *current* detector: the one saved for the present contents of the
training tables. The key is a digest of the fitting method's version, the settings and each input file's path, size
and modification time, so a changed table gets a newly trained model and an unchanged one
reuses the saved model instead of refitting.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from thermograph.detector import model as dm
from thermograph.detector.forest import FITTING_VERSION, ForestSettings
from thermograph.session import checkpoint_root


def _file_signature(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return sorted(out)


def fingerprint(spark: SparkSession, paths: list[str], settings: ForestSettings) -> str:
    h = hashlib.sha256(f"{FITTING_VERSION} {settings!r}".encode())
    for path in paths:
        for line in _file_signature(spark, path):
            h.update(line.encode())
    return h.hexdigest()[:24]


def model_path(spark: SparkSession, paths: list[str], settings: ForestSettings) -> str:
    return os.path.join(checkpoint_root(spark), "models", fingerprint(spark, paths, settings))


# Detectors already loaded in this process, by path, with the id of the saved model they hold.
_loaded: dict[str, tuple[str, dm.Detector]] = {}


def newest_detector(spark: SparkSession, path: str) -> dm.Detector:
    """The detector saved last at ``path``; it is read again only if another one was saved since."""
    model_id = dm.saved_model_id(spark, path)
    cached = _loaded.get(path)
    if cached is None or cached[0] != model_id:
        cached = _loaded[path] = (model_id, dm.load(spark, path))
    return cached[1]


def current_detector(spark: SparkSession, paths: list[str], settings: ForestSettings, train) -> tuple[dm.Detector, str]:
    """Load the detector saved for these inputs, or call ``train(path)`` to fit and save one.
    """
    path = model_path(spark, paths, settings)
    try:
        return newest_detector(spark, path), path
    except dm.ModelNotFound:
        train(path)
        return newest_detector(spark, path), path
