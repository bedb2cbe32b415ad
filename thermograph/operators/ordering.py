"""Row positions (1-based ranks) that stay distributed when one group is hot.

A window with ``partitionBy(group).orderBy(...)`` puts every row of a group into one task,
and a global ``orderBy`` window puts the whole table there. Instead the rows are
range-partitioned on ``(group, order)``, so a hot group spreads over many tasks; each task
slice then learns its offset from a small table with one row per (task, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import checkpoint_root


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    output_cols: Sequence[str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df[output_cols]`` plus ``name``: each row's rank within ``group_cols`` under ``order``.

    ``order`` must be total within a group (ties are ranked arbitrarily otherwise), and
    group columns must be non-null. The sorted rows are checkpointed so that positions
    and offsets come from the same materialised partitioning.
    """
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
    slices = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = tagged.join(slices, ["_part", *group_cols])
    position = (F.col("_offset") + F.col("_idx") - F.col("_first") + F.lit(1)).cast("long")
    return ranked.select(*[F.col(c) for c in output_cols], position.alias(name))
