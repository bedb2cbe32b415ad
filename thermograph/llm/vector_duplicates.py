"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors of a label by the signs of their projections on random directions,
read as one number. Vectors at a small angle agree in most signs and so often stand close together;
each is compared with a bounded number of followers. Passes use different directions, and pairs
verified in any pass are united. Equal vectors are compared once. Inside each group found, links
are then counted exactly, block by block, so that a vector's number of links does not depend on
which pairs the passes met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.components import connected_components
from thermograph.llm.vectors import as_matrix, is_usable
from thermograph.session import checkpoint_root

ROWS_AT_ONCE = 2048


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return link_similar_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def link_similar_vectors(vectors: DataFrame, cosine: float = 0.93, passes: int = 16, window: int = 128, seed: int = 1) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link when their labels are equal and their cosine, in double precision, reaches
    ``cosine``. ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` marks
    that vector. A vector that is null, empty, all zeros or holds a null or non-finite component,
    or whose label is null, links with nothing. More ``passes`` or a wider ``window`` find more of
    the links that connect groups. Columns other than ``vec_id``, ``embedding``, ``label`` are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", "label")
    usable = rows.where(is_usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull())
    keyed = usable.withColumn("same", F.xxhash64("label", "embedding"))
    distinct = keyed.groupBy("same").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")
    ).checkpoint()
    groups = connected_components(_linked_in_passes(distinct, cosine, passes, window, seed)).checkpoint()
    links = _count_links(distinct.join(groups.withColumnRenamed("node", "same"), "same"), cosine)
    named = (
        rows.join(keyed.select("vec_id", "same").distinct(), "vec_id", "left")
        .join(groups.withColumnRenamed("node", "same"), "same", "left")
        .join(distinct.select("same", "copies").join(links, "same", "left"), "same", "left")
        .withColumn("component", F.coalesce("component", "same"))
    )
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("first_id"))
    return named.join(smallest, "component", "left").select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("first_id", "vec_id").alias("component_id"),
        (F.coalesce("first_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def _unit(column: pa.Array) -> np.ndarray:
    m = as_matrix(column)
    m /= np.abs(m).max(axis=1, keepdims=True)  # first, so that no square overflows or vanishes
    return m / np.sqrt(np.einsum("ij,ij->i", m, m))[:, None]


def _linked_in_passes(distinct: DataFrame, cosine: float, passes: int, window: int, seed: int) -> DataFrame:
    """Links that hold together what the passes find: columns ``a``, ``b``."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(batch.column("embedding"))
            for k in range(passes):
                # Row by row, so that the first components of every direction stay the same at any width.
                sides = np.random.default_rng([seed, k]).standard_normal((unit.shape[1], 62))
                key = ((unit @ sides) > 0) @ (1 << np.arange(61, -1, -1, dtype=np.int64))
                turn = pa.array(np.full(len(key), k, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [turn, batch.column("label"), pa.array(key), batch.column("same"), batch.column("embedding")],
                    ["turn", "label", "key", "same", "embedding"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.Table | None = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = pa.Table.from_batches([batch.slice(at, ROWS_AT_ONCE)])
                if before is not None:
                    part = pa.concat_tables([before, part])
                before = part.slice(max(0, part.num_rows - window))
                yield _links_in_order(part, cosine, window)

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    projected = distinct.select("label", "same", "embedding").mapInArrow(
        project, f"turn int, label {kinds['label']}, key long, same long, embedding {kinds['embedding']}"
    )
    order = ["turn", "label", "key", "same"]
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return projected.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long").distinct()


def _links_in_order(part: pa.Table, cosine: float, window: int) -> pa.RecordBatch:
    """Compare each row with its next ``window`` rows; link each one found to its group's first row."""
    unit, same = _unit(part.column("embedding")), part.column("same").to_numpy()
    turn = part.column("turn").to_numpy()
    label = part.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
    left, right = [], []
    for at in range(0, len(unit), window):
        block = unit[at : at + window] @ unit[at : at + 2 * window].T
        i, j = np.nonzero(block >= cosine)
        ahead = (j > i) & (j <= i + window)
        i, j = i[ahead] + at, j[ahead] + at
        alike = (turn[i] == turn[j]) & (label[i] == label[j])
        left.append(i[alike])
        right.append(j[alike])
    i, j = np.concatenate(left), np.concatenate(right)
    first = np.arange(len(unit))
    while True:
        lower = first.copy()
        least = np.minimum(first[i], first[j])
        np.minimum.at(lower, i, least)
        np.minimum.at(lower, j, least)
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    linked = np.flatnonzero(first != np.arange(len(unit)))
    return pa.RecordBatch.from_arrays([pa.array(same[linked]), pa.array(same[first[linked]])], ["a", "b"])


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """For each distinct vector of a group, how many other rows reach the cosine: ``same``, ``n``.

    A large group is cut into chunks, and each pair of chunks is compared by one task, so no task
    holds a whole group. Small groups share a task.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    chunks = F.ceil(F.col("size") / ROWS_AT_ONCE)
    dealt = (
        members.join(sizes, "component")
        .withColumn("own", F.pmod(F.xxhash64("same"), chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select(
            F.when(chunks > 1, F.col("component")).otherwise(F.pmod("component", F.lit(997))).alias("task"),
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            "component", "own", "same", "copies", "embedding",
        )
    )

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        unit, copies = _unit(table.column("embedding")), table.column("copies").to_numpy()
        own, component = table.column("own").to_numpy(), table.column("component").to_numpy()
        across = table.column("low")[0] != table.column("high")[0]
        found = np.zeros(len(unit), np.int64)
        heads = np.append(np.flatnonzero(np.diff(component, prepend=component[0] - 1)), len(unit))
        for lo, hi in zip(heads[:-1], heads[1:], strict=True):
            near = unit[lo:hi] @ unit[lo:hi].T >= cosine
            if across:
                near &= own[lo:hi, None] != own[None, lo:hi]
            else:
                np.fill_diagonal(near, False)
            found[lo:hi] = near @ copies[lo:hi]
        return pa.table({"same": table.column("same"), "n": found})

    counted = dealt.groupBy("task", "low", "high").applyInArrow(count, "same long, n long")
    return counted.groupBy("same").agg(F.sum("n").alias("n"))
