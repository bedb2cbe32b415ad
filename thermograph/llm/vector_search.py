"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are stored in blocks of neighbouring ids. Each block keeps, for every component, its
largest and smallest value; summed over a query's components they bound every score in the block.
A query visits blocks from the highest bound down and stops when the next bound is below its
k-th score, so blocks that cannot change the answer are never scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.llm.vectors import as_matrix, is_usable

BLOCK_ROWS = 256
#: Rows of a segment, which one task searches for one batch of queries.
SEGMENT_ROWS = 8192
QUERIES_AT_ONCE = 1024


def top_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100, among all other vectors."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return search(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def search(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """Per query its ``k`` highest scores: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Components count as
    ``floor(scale * x)``, and scores are exact integers as long as they fit 64 bits. Equal scores
    rank by smaller id. A query never matches rows of its own id; with fewer than ``k`` others all
    are returned. Null or empty vectors and vectors with null or non-finite components take no part.
    """
    segments = _packed(vectors, SEGMENT_ROWS, "segment")
    n_segments = segments.agg(F.max("segment")).first()[0]
    batches = _packed(queries, QUERIES_AT_ONCE, "batch").withColumnsRenamed({"ids": "query_ids", "rows": "query_rows"})
    pairs = batches.withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_segments or 0).cast("long")))).join(segments, "segment")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                get = lambda name: part.column(name)[i].values
                whole = lambda name: np.floor(scale * as_matrix(get(name)))
                yield _best(get("query_ids").to_numpy(), whole("query_rows"), get("ids").to_numpy(), whole("rows"), k)

    found = pairs.select("query_ids", "query_rows", "ids", "rows").mapInArrow(run, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Usable vectors in packs of about ``rows`` neighbouring ids, numbered from 0 in column ``name``."""
    usable = vectors.where(is_usable("embedding")).where("vec_id IS NOT NULL").select("vec_id", "embedding")
    span = usable.agg(F.min("vec_id"), F.max("vec_id"), F.count("*")).first()
    packs = max(1, -(-span[2] // rows))
    low, width = span[0] or 0, ((span[1] or 0) - (span[0] or 0)) // packs + 1
    pack = F.floor((F.col("vec_id") - F.lit(low)) / F.lit(width)).cast("long")
    return usable.groupBy(pack.alias(name)).agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "embedding"))).alias("members")
    ).select(name, F.col("members.vec_id").alias("ids"), F.col("members.embedding").alias("rows"))


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pa.RecordBatch:
    """The best ``k`` rows of one segment for each query."""
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, rows))
    if np.abs(queries).max() * np.abs(rows).max() * width >= 2.0**53:  # doubles would round
        queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    top = np.maximum.reduceat(rows, starts)
    bottom = np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ bottom.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    lowest = -np.iinfo(np.int64).max
    scores = np.full((len(queries), k), lowest)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[active, turn]
        active = active[bounds[active, block] >= scores[active, -1]]
        for b in np.unique(order[active, turn]):
            asking = active[order[active, turn] == b]
            at = slice(starts[b], starts[b] + BLOCK_ROWS)
            new = (queries[asking] @ rows[at].T).astype(np.int64)
            own_ids = np.broadcast_to(ids[at], new.shape)
            new = np.where(own_ids == query_ids[asking, None], lowest, new)
            all_scores = np.concatenate((scores[asking], new), axis=1)
            all_ids = np.concatenate((found[asking], own_ids), axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[asking] = np.take_along_axis(all_scores, best, 1)
            found[asking] = np.take_along_axis(all_ids, best, 1)
    real = scores != lowest
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(query_ids, real.sum(axis=1))), pa.array(found[real]), pa.array(scores[real])],
        ["query_id", "vec_id", "score"],
    )
