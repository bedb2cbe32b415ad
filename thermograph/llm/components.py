"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.session import checkpoint_root, new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from a new Parquet table in the shared folder, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node``, ``component``.

    ``links`` has two columns of one ordered type; direction, repeats and self-links do not
    matter, and rows with a null end are ignored. Nodes without a link are not returned. Each
    round hangs nodes under their smallest neighbour, first from the side of larger nodes, then
    of smaller ones, so long chains shrink to stars in a number of rounds that grows with the
    logarithm of their length. Rounds are cut by checkpoints in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = _hang_lower(_hang_higher(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _hang_higher(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return (
        both.where("near > node")
        .join(least, "node")
        .select(F.col("near").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        edges.join(least, "high")
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
