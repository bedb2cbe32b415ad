"""How long readings take from the sensor to the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions.time import MICROS_PER_DAY, epoch_micros
from thermograph.operators.ordering import with_position
from thermograph.operators.resolve import has_valid_key


def arrival_delays(decoded: DataFrame) -> DataFrame:
    """Per UTC date of the record time: readings, those ahead of the log's clock, median and 99th percentile delay.

    ``decoded`` holds each log record once. Records without a results key or a calendar time are
    left out. Quantiles are exact and interpolated; they are read off distributed positions, so a
    day is never gathered in one task.
    """
    sent, event = F.unix_micros("record_time"), epoch_micros(F.col("timestamp"))
    delays = decoded.where(has_valid_key() & event.isNotNull()).select(
        F.date_from_unix_date(F.floor(sent / F.lit(MICROS_PER_DAY)).cast("int")).alias("record_date"),
        ((sent - event) / F.lit(1e6)).alias("delay"),
        "partition",
        "offset",
    )
    order = [F.col(c).asc() for c in ("delay", "partition", "offset")]
    placed = with_position(delays, ["record_date"], order, ["record_date", "delay"])
    days = placed.groupBy("record_date").agg(F.count("*").alias("readings"), F.count_if(F.col("delay") < 0).alias("early"))

    def at(place: Column) -> Column:
        return F.max(F.when(F.col("position") == place + 1, F.col("delay")))

    shares = {"median_delay": 0.5, "p99_delay": 0.99}
    place = {name: F.lit(q) * (F.col("readings") - 1) for name, q in shares.items()}
    ends = [at(f(p)).alias(f"{name}_{end}") for name, p in place.items() for end, f in (("low", F.floor), ("high", F.ceil))]
    found = placed.join(days, "record_date").groupBy("record_date", "readings", "early").agg(*ends)
    between = {
        name: F.col(f"{name}_low") + (p - F.floor(p)) * (F.col(f"{name}_high") - F.col(f"{name}_low")) for name, p in place.items()
    }
    return found.select("record_date", "readings", "early", *[value.alias(name) for name, value in between.items()])
