"""Epoch-second conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest |seconds| whose microsecond count fits a signed 64-bit integer.
MAX_EPOCH_SECONDS = 9223372036
MICROS_PER_DAY = 86_400_000_000


def epoch_micros(seconds: Column) -> Column:
    """Fractional epoch seconds rounded half away from zero to whole microseconds.

    Null for null, NaN, infinite or out-of-range input (millisecond epochs included).
    """
    return F.when(F.abs(seconds) <= F.lit(MAX_EPOCH_SECONDS), F.round(seconds * F.lit(1e6)).cast("long"))


def epoch_to_utc_time(seconds: Column) -> Column:
    """The UTC instant ``seconds`` after 1970-01-01T00:00:00Z, at microsecond precision."""
    return F.timestamp_micros(epoch_micros(seconds))


def epoch_to_utc_date(seconds: Column) -> Column:
    """The UTC calendar date of ``epoch_to_utc_time(seconds)``; null where that is null."""
    micros = epoch_micros(seconds)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def timestamp_to_epoch(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds, microseconds kept."""
    return F.unix_micros(ts) / F.lit(1e6)
