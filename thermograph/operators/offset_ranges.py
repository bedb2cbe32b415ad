"""Which log records were taken in already, kept as ranges of offsets.

A log may be landed twice, whole or in part and in any order. Offsets next to each other merge into one
range, so what must be remembered does not grow with the records but with the gaps between them: one
row per ``BLOCK`` records of an unbroken log. Ranges end at block borders, so that all work on a
long log partition is dealt over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 18
RANGE_SCHEMA = "partition int, block long, offset long, last long"
_BLOCK = ["partition", "block"]


def _with_reach(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Ranges and records, each with the highest offset that those before it reach (``reach``).

    Rows of ``ranges`` have no ``record``.
    """
    columns = F.struct(*records.columns)
    marks = records.select("partition", F.floor(F.col("offset") / BLOCK).alias("block"), "offset", F.col("offset").alias("last"), columns.alias("record"))
    # At equal offsets, ranges come first.
    before = Window.partitionBy(*_BLOCK).orderBy("offset", F.col("record").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    return marks.unionByName(ranges, allowMissingColumns=True).withColumn("reach", F.max("last").over(before))


def unseen(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``records`` whose position no range holds, each position once.

    ``records`` has ``partition`` and ``offset``, which are never null; rows with equal ones are copies.
    """
    new = _with_reach(records, ranges).where("record IS NOT NULL AND (reach IS NULL OR reach < offset)")
    return new.select("record.*")


def add_to_ranges(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """``ranges`` with the positions of ``records``, merged where nothing lies between them."""
    reached = _with_reach(records.select("partition", "offset").dropna(), ranges)
    after_gap = F.coalesce(F.col("offset") > F.col("reach") + 1, F.lit(True)).cast("int")
    order = Window.partitionBy(*_BLOCK).orderBy("offset", F.col("record").isNotNull())
    pieces = reached.withColumn("gap", after_gap).withColumn("piece", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy(*_BLOCK, "piece").agg(F.min("offset").alias("offset"), F.max("last").alias("last")).drop("piece")
