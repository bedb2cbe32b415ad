"""Mixing sources to target weights with proportionate-fair schedules.

Documents of a source form blocks. Blocks are dealt in frames, in which every source has exactly as
many turns as its weight asks for, so no rounding adds up from frame to frame. Within a frame of ``L`` turns, block ``j`` of a source with ``q``
blocks may start at turn ``floor(j * L / q)`` and must be placed before turn
``ceil((j + 1) * L / q)``; each turn goes to the released block with the earliest deadline. All
blocks meet their deadlines, so at any turn a source is less than one block away from its share.
Frames start and end on whole blocks and are scheduled independently of each other.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.operators.ordering import with_position

BLOCK_DOCUMENTS = 16
FRAME_BLOCKS = 100
#: Weights may have a ratio like 1 to 9999, but no finer one.
LONGEST_FRAME = 10_000

# The earliest deadline first, one turn after the other. ``quotas`` holds each source's blocks in
# the frame and ``turns`` their sum; ``given`` counts the blocks a source has had.
_TURNS_OF_FRAME = """
aggregate(
  sequence(0, turns - 1),
  named_struct('given', transform(quotas, q -> 0), 'picked', cast(array() as array<int>)),
  (state, turn) -> transform(
    array(array_min(transform(quotas, (q, i) -> if(
      state.given[i] < q and state.given[i] * turns div greatest(q, 1) <= turn,
      named_struct('deadline', ((state.given[i] + 1) * turns + q - 1) div greatest(q, 1), 'source', i),
      null)))),
    next -> named_struct(
      'given', transform(state.given, (n, i) -> if(i = next.source, n + 1, n)),
      'picked', array_append(state.picked, next.source)))[0],
  state -> state.picked)
"""


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The order in which documents enter training, a source's share growing with the root of its size.

    Large sources thus lead without drowning the small ones.
    """
    return mix_order(spark.read.parquet(f"{tables}/documents.parquet"), size_power=0.5)


def mix_order(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
    frame_blocks: int = FRAME_BLOCKS,
    size_power: float = 0.0,
) -> DataFrame:
    """Each document's place in the mix: ``doc_id``, ``source``, ``frame``, ``turn``, ``mix_order``.

    ``weights`` maps sources to positive target weights; sources not named, or all without it,
    weigh 1. With a ``size_power`` instead, a source's target is its size to that power, in whole
    shares of ``frame_blocks``, one at least. A null source is a source of its own. While all sources
    last, each is at any turn less than one block away from its target share. Each document is placed once; when a source
    runs out, the others share its turns. Within a source the order is a hash of ``doc_id``.
    ``mix_order`` grows along the mix but may skip numbers. Rows that agree in ``doc_id`` and
    ``source`` have one place, and rows without ``doc_id`` come first in their source.
    """
    if weights and size_power:
        raise ValueError("give weights or a size_power, not both")
    whole, other = _whole_weights(weights or {})
    key = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "source"))
    items = docs.select("doc_id", "source").distinct().withColumn("source_key", key)
    placed = with_position(
        items, ["source_key"], [F.xxhash64("doc_id"), F.col("doc_id")], ["doc_id", "source", "source_key"]
    ).withColumn("block", F.floor((F.col("position") - 1) / block_documents))
    sources = _source_quotas(placed, whole, other, frame_blocks, size_power)
    turns = _turns(sources).withColumnRenamed("source_key", "turn_source")
    order = (F.col("frame") * F.col("longest_frame") + F.col("turn")) * block_documents
    return (
        placed.join(turns, (F.col("source_key") == F.col("turn_source")) & (placed["block"] == turns["source_block"]))
        .select("doc_id", "source", "frame", "turn", (order + (F.col("position") - 1) % block_documents).alias("mix_order"))
    )


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``docs``, whole and with its own columns, sorted into the order of the mix."""
    order = mix_order(docs, weights).select(
        F.col("doc_id").alias("_mix_doc"), F.col("source").alias("_mix_source"), F.col("mix_order").alias("_mix_order")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_mix_doc")) & F.col("source").eqNullSafe(F.col("_mix_source"))
    return docs.join(order, same).orderBy("_mix_order").select(*(docs[c] for c in docs.columns))


def _whole_weights(weights: Mapping[str | None, float]) -> tuple[dict[str | None, int], int]:
    """The weights, and that of sources not named, as the smallest whole numbers of the same ratio."""
    if weights and not 0 < min(weights.values()) <= max(weights.values()) < math.inf:
        raise ValueError("weights must be positive and finite")
    exact = {source: Fraction(w).limit_denominator(LONGEST_FRAME) for source, w in weights.items()}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    whole = {source: int(w * scale) for source, w in exact.items()}
    shared = math.gcd(scale, *whole.values())
    if sum(whole.values()) + scale > 2 * LONGEST_FRAME * shared or 0 in whole.values():
        raise ValueError(f"the weights' ratio needs whole numbers beyond {LONGEST_FRAME}; round the weights")
    return {source: w // shared for source, w in whole.items()}, scale // shared


def _source_quotas(placed: DataFrame, weights: Mapping[str | None, int], other: int, frame_blocks: int, size_power: float) -> DataFrame:
    """Per source its number of blocks and its turns in a frame."""
    weight = F.lit(other)
    for source, w in weights.items():
        weight = F.when(F.col("source_key") == ("" if source is None else f"={source}"), w).otherwise(weight)
    if size_power:
        weight = F.pow("n_blocks", F.lit(size_power))
    sources = placed.groupBy("source_key").agg((F.max("block") + 1).alias("n_blocks")).withColumn("weight", weight)
    total = sources.agg(F.sum("weight").alias("total"))
    if size_power:
        quota = F.greatest(F.lit(1), F.round(F.col("weight") * frame_blocks / F.col("total")))
    else:
        quota = F.col("weight") * F.greatest(F.lit(1), F.floor(frame_blocks / F.col("total")))
    return sources.crossJoin(F.broadcast(total)).select("source_key", "n_blocks", quota.cast("int").alias("quota"))


def _turns(sources: DataFrame) -> DataFrame:
    """The turn of every block: ``source_key``, ``source_block``, ``frame``, ``turn``, ``longest_frame``."""
    longest = sources.agg(F.sum("quota").alias("longest_frame"))
    frames = (
        sources.withColumn("frame", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(n_blocks - 1) div quota"))))
        .withColumn("blocks", F.least("quota", F.col("n_blocks") - F.col("frame") * F.col("quota")).cast("int"))
        .groupBy("frame")
        .agg(F.sort_array(F.collect_list(F.struct("source_key", "quota", "blocks"))).alias("members"))
        .withColumn("quotas", F.col("members.blocks"))
        .withColumn("turns", F.expr("cast(aggregate(quotas, 0, (a, b) -> a + b) as int)"))
        .select("frame", "members", F.posexplode(F.expr(_TURNS_OF_FRAME)).alias("turn", "picked"))
    )
    member = F.col("members")[F.col("picked")]
    # A source's blocks in a frame are taken in order, so its n-th turn is its n-th block.
    nth = F.row_number().over(Window.partitionBy("frame", "source_key").orderBy("turn"))
    return (
        frames.select("frame", "turn", member["source_key"].alias("source_key"), member["quota"].alias("quota"))
        .withColumn("source_block", F.col("frame") * F.col("quota") + nth - 1)
        .drop("quota")
        .crossJoin(F.broadcast(longest))
    )
