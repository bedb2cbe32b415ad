"""Looking after the sensors themselves: silent ones, and ones known under several names."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.operators.resolve import has_valid_key, keep_latest
from thermograph.schema import RESULT_COLUMNS

# The characters that Unicode counts as white space.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def sensor_silences(readings: DataFrame, now: float, min_silence: float) -> DataFrame:
    """Times of more than ``min_silence`` seconds without a reading, up to ``now``.

    ``readings`` may be a write history: repeated keys change nothing. A silence cannot lie between two
    readings of one stretch of half that length, so of each stretch only the first and last reading
    are compared. A busy sensor thus comes down to a few rows before it is put in order.
    """
    if min_silence <= 0:
        raise ValueError("min_silence must be positive")
    time = F.col("timestamp")
    heard = readings.filter(has_valid_key() & (time <= now))
    stretches = heard.groupBy("sensor_id", F.floor(time * 2 / min_silence).alias("stretch")).agg(
        F.min(time).alias("first"), F.max(time).alias("last_seen")
    )
    back = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    waited = stretches.withColumn("back_at", back).withColumn("seconds", F.coalesce("back_at", F.lit(float(now))) - F.col("last_seen"))
    return waited.where(F.col("seconds") > min_silence).select("sensor_id", "last_seen", "back_at", "seconds")


def spelling_key(sensor_id: str) -> str:
    """Equal for spellings of one id: outer white space, case and composed characters do not count."""
    decomposed = unicodedata.normalize("NFD", sensor_id.strip(_WHITE_SPACE))
    return unicodedata.normalize("NFD", decomposed.casefold())


def sensor_names(writes: DataFrame) -> DataFrame:
    """Each ``sensor_id`` with the name of its device: the spelling with most rows, then the first in code point order."""

    def add_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(device=frame["sensor_id"].map(spelling_key))

    # One row per spelling reaches Python, not one per reading.
    spellings = writes.groupBy("sensor_id").agg(F.count("*").alias("n")).mapInPandas(add_keys, "sensor_id string, n long, device string")
    names = spellings.groupBy("device").agg(F.min(F.struct(-F.col("n"), "sensor_id"))["sensor_id"].alias("name"))
    return spellings.join(names, "device").select("sensor_id", "name")


def merge_sensor_spellings(current: DataFrame) -> DataFrame:
    """One row per device and timestamp, from the latest write of any of its spellings.

    ``current`` holds the latest write per exact key. Only readings under another spelling than the
    device's name take its name.
    """
    respelled = sensor_names(current).where("sensor_id != name")
    named = current.join(respelled, "sensor_id", "left").withColumn("sensor_id", F.coalesce("name", "sensor_id"))
    return keep_latest(named, ["sensor_id", "timestamp"], [F.col("ingest_ts").desc(), F.col("ingest_seq").desc()]).select(*RESULT_COLUMNS)
