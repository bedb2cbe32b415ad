"""Grouped running totals in a global sort order, without putting a group in one task.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task. Here rows are
range-partitioned on ``(group, order)`` and sorted; each task slice sums its weights, a
small table of slices gives every slice the total of the slices before it, and a window
over ``(task, group)`` (balanced, since a hot group spans many tasks) adds the running
total inside the slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import checkpoint_root


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    weight: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: the sum of ``weight`` over rows of the same group up to and
    including this one, in ``order`` (which must be total within a group)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slices = tagged.groupBy("_part", *group_cols).agg(F.sum(weight).alias("_s"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_s").over(before), F.lit(0))).drop("_s")
    joined = tagged.join(slices, ["_part", *group_cols])
    within = Window.partitionBy("_part", *group_cols).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    total = (F.col("_offset") + F.sum(weight).over(within)).cast("long")
    return joined.withColumn(name, total).drop("_part", "_idx", "_offset")
