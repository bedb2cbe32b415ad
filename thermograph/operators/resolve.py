"""Keyed-upsert semantics over an append-only write history.

The results table is stored as a log of writes; a reader sees, for each exact
``(sensor_id, timestamp)`` key, only the latest write. Rows that cannot form a key
(null sensor id, or a null, NaN or infinite timestamp) are never part of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions.values import is_finite
from thermograph.schema import HISTORY_COLUMNS, KEY, RESULT_COLUMNS


def has_valid_key(sensor_id: Column | None = None, timestamp: Column | None = None) -> Column:
    """True when a row can be stored under a results key."""
    sid = sensor_id if sensor_id is not None else F.col("sensor_id")
    ts = timestamp if timestamp is not None else F.col("timestamp")
    return sid.isNotNull() & is_finite(ts)


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``order`` (give descending orders for "latest").

    Plans as one shuffle on the key followed by a sort within partitions; predicates on key
    columns placed above the result are pushed below it, down to the scan.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_latest", F.row_number().over(w)).filter(F.col("_latest") == 1).drop("_latest")


def latest_by_key(history: DataFrame) -> DataFrame:
    """Latest write per key: greatest ``ingest_ts``, then greatest ``ingest_seq``.

    A later write wins even when its temperature is null or NaN. Idempotent.
    """
    valid = history.filter(has_valid_key())
    latest = keep_latest(valid, KEY, [F.col("ingest_ts").desc(), F.col("ingest_seq").desc()])
    return latest.select(*HISTORY_COLUMNS)


def scan_results(history: DataFrame) -> DataFrame:
    """Current values of the results table: one row per key, four columns."""
    return latest_by_key(history).select(*RESULT_COLUMNS)
