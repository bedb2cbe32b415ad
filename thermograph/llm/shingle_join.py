"""Near-duplicate documents by exact Jaccard similarity of their word-shingle sets.

Most sets have no partner, and part of their shingles shows it: two similar sets share many of the
shingles with the lowest hashes. Only sets that pass this test go on.

Their shingles are ordered by how many of these sets hold them, rarest first, and the front of the order
are a set's index keys. Where two sets meet in a key that is the first they share, they have nothing in
common before it, so what follows bounds their similarity. Sets that only share a frequent passage differ
in what comes before it and are told apart without a comparison, and no similar pair is missed.

Sets that share a key are then verified. A group of many near copies is first gathered around
leaders, one comparison per set and round; a key all of whose sets are in one group has done its
work and is dropped. Only sets that share a key but are still in different groups are compared
pairwise. The result is the set of connected groups, not the list of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.components import connected_components, written
from thermograph.llm.words import DEALT, WordHasher, deal_hashes, dealt_hashes, shingle_set
from thermograph.session import checkpoint_root

#: Shingles that one task counts together.
SHINGLES_PER_BUCKET = 1 << 21
#: Bytes of a shingle's hash that are shuffled. Two given shingles look equal with a chance below 2**-40.
HASH_BYTES = 5
DOCUMENTS_AT_ONCE = 1000
#: Bits of the filter that finds rows again, for each row and at most (16 MB).
BITS_PER_ROW = 64
MOST_BITS = 1 << 27
#: Comparing with leaders goes on while more than one in so many comparisons finds a link.
WORTH_A_ROUND = 10


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, Jaccard similarity 0.75 or more."""
    return link_similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))


def link_similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when their shingle sets share at least ``percent`` (75 or more) percent
    of their union. ``component_id`` is the smallest ``doc_id`` that links lead to. A text with
    fewer words than ``width`` is one shingle; null texts and texts without words have none and are
    linked with nothing. Rows that repeat are kept; a null ``doc_id`` never names a group if the
    group has another. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if not 75 <= percent <= 100:  # below, texts are not near copies, and most of each set would be index keys
        raise ValueError("percent must be from 75 to 100")
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sets = texts.mapInArrow(_set_ids(width), "doc_id long, row_key long, set_id long, n_shingles long")
    sets = written(sets, "shingle-sets")
    groups = _groups(written(_sets_to_compare(texts, sets, width, percent), "shared-shingles"), percent)
    named = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))
    )
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group that ``link_similar_documents`` finds.

    The document with the smallest ``doc_id`` stays. Documents without words stay, as do rows
    that have no ``doc_id``, and of rows that share that smallest ``doc_id`` one stays if their
    texts are similar.
    """
    groups = link_similar_documents(docs, width, percent)
    gone = groups.where("n_shingles > 0 AND component_id != doc_id").select(F.col("doc_id").alias("_gone_id"))
    return docs.join(gone.distinct(), F.col("doc_id") == F.col("_gone_id"), "left_anti")


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Some documents at a time: their rows, shingle sets and set ids (a hash of the whole set)."""
    hasher = WordHasher()
    for batch in batches:
        for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            part = batch.slice(at, DOCUMENTS_AT_ONCE)
            found = [shingle_set(w, width) for w in hasher.documents(x.as_py() for x in part.column(1))]
            ids = np.fromiter((xxhash.xxh3_64_intdigest(s) for s in found), np.uint64, len(found))
            yield part, found, ids.view(np.int64)


def _set_ids(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets, ids in _sets(batches, width):
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).cast(pa.int64()), part.column(2), pa.array(ids), sizes], ["doc_id", "row_key", "set_id", "n_shingles"]
            )

    return run


def _overlap(n, percent: int):
    """The fewest shingles that a set of ``n`` shares with any similar set; no similar set is smaller."""
    return -(n * -percent // 100)


def _sets_to_compare(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets that could have a partner, with those of their shingles that other such sets hold too.

    Columns: ``set_id``, ``n`` (set size), ``shingles``, ``n_sets`` (how many of these sets hold each).
    """

    def front(shingles: np.ndarray) -> np.ndarray:
        # All but the last of these can be missing in a similar set, and an eighth of the common ones come on top.
        least = _overlap(len(shingles), percent)
        return shingles[: len(shingles) - least + 1 + least // 8]

    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    smallest = F.ceil(F.ceil(F.col("n") * percent / 100) * percent / 100)  # what the smallest similar set must share
    likely = (
        _shared_shingles(texts, width, total * (100 - percent * 7 // 8) // 100, front)
        .groupBy("set_id").agg(F.first("n").alias("n"), F.count("*").alias("shared"))
        .where(F.col("shared") >= 1 + F.floor(smallest / 8))
    )
    # One row of each set is read again, where it is. A few others pass the filter too, which does no harm.
    rows = sets.join(likely, "set_id").groupBy("set_id", "row_key").agg(F.sum("n_shingles").alias("n"))
    rows = written(rows.groupBy("set_id").agg(F.min(F.struct("row_key", "n")).alias("row")).select("row.*"), "likely-sets")
    n_rows, wanted = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = _row_bits(rows, n_rows)
    others = total * int(np.bitwise_count(bits).sum()) // (8 * len(bits))
    return (
        _shared_shingles(texts, width, wanted + others, lambda shingles: shingles, bits)
        .groupBy("set_id")
        .agg(F.first("n").alias("n"), F.collect_list(F.struct("shingle", "n_sets")).alias("found"))
        .where(F.size("found") * 100 >= F.col("n") * percent)
        .select("set_id", "n", F.col("found.shingle").alias("shingles"), F.col("found.n_sets").alias("n_sets"))
    )


def _row_bits(rows: DataFrame, n_rows: int) -> np.ndarray:
    """A bitmap in which the ``row_key`` of each of the ``rows`` is marked, at its remainder by the number of bits."""
    n_bits = min(MOST_BITS, 1 << max(15, (BITS_PER_ROW * n_rows).bit_length()))
    places = rows.select((F.pmod("row_key", F.lit(n_bits)) + 1).alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros((n_bits >> 15, 4096), np.uint8)
    for part in parts.collect():
        bits[part.part - 1] = np.frombuffer(part.bits, np.uint8)
    return bits.ravel()


def _marked(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    """The rows of ``batch`` whose ``row_key`` is marked in ``bits``."""
    place = batch.column("row_key").to_numpy() & (8 * len(bits) - 1)
    return batch.filter(pa.array((bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))


def _shared_shingles(
    texts: DataFrame, width: int, total: int, chosen: Callable[[np.ndarray], np.ndarray], bits: np.ndarray | None = None
) -> DataFrame:
    """The ``chosen`` shingles of each set, about ``total`` in all, that are chosen in another set too.

    Columns: ``set_id``, ``n`` (set size), ``shingle``, ``n_sets``. Shingles travel packed, by ranges of
    their hash, as most of them occur in one set only and are not needed again. With ``bits``, only
    texts marked there are read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, ids in _sets(batches if bits is None else (_marked(b, bits) for b in batches), width):
            ids, first = np.unique(ids, return_index=True)  # of copies, one is enough
            sets = [sets[i] for i in first]
            yield deal_hashes(ids, np.array([len(s) for s in sets]), [chosen(s) for s in sets], buckets, HASH_BYTES)

    def shared(table: pa.Table) -> pa.Table:
        hashes, sets, sizes = dealt_hashes(table, HASH_BYTES)
        order = np.lexsort((sets, hashes)) if len(hashes) else np.zeros(0, np.int64)
        hashes, sets, sizes = hashes[order], sets[order], sizes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (sets[1:] != sets[:-1])  # copies have one set id
        hashes, sets, sizes = hashes[new], sets[new], sizes[new]
        heads = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
        runs = np.diff(heads, append=len(hashes))
        n_sets = np.repeat(runs, runs)
        keep = n_sets > 1
        return pa.table(
            {"set_id": sets[keep], "n": sizes[keep], "shingle": hashes[keep].view(np.int64), "n_sets": n_sets[keep].astype(np.int32)}
        )

    buckets = 2 + total // SHINGLES_PER_BUCKET
    return texts.mapInArrow(pack, DEALT).groupBy("bucket").applyInArrow(shared, "set_id long, n int, shingle long, n_sets int")


def _index_keys(shared: DataFrame, percent: int) -> DataFrame:
    """The keys under which each set is indexed: columns ``key``, ``set_id``, ``n``, ``left``, ``weight``.

    ``left`` is how many of the set's shingles do not come before the key. Of keys with the same sets,
    as the shingles of one shared passage have, the first stays; ``weight`` is their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for set_id, n, shingles, n_sets in zip(*(batch.column(k) for k in range(4)), strict=True):
                h, c, n = np.asarray(shingles.values), np.asarray(n_sets.values), n.as_py()
                # Shingles of this set only stand first in the order. A similar set shares one of the first keys.
                order = np.lexsort((h, c))[: len(h) - _overlap(n, percent) + 1]
                columns.append((h[order], c[order], np.full(len(order), set_id.as_py()), np.full(len(order), n), len(h) - np.arange(len(order))))
            if columns:
                key, rank, sets, sizes, left = map(np.concatenate, zip(*columns, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(rank, pa.int32()), pa.array(sets, pa.int64()), pa.array(sizes, pa.int32()), pa.array(left, pa.int32())],
                    ["key", "rank", "set_id", "n", "left"],
                )

    found = written(shared.mapInArrow(run, "key long, rank int, set_id long, n int, left int"), "first-keys")
    # A key is of use to a set if the smallest set there is small enough for what both can still share.
    sizes = found.groupBy("key").agg(F.min("n").alias("least"), F.count("*").alias("sets")).where("sets > 1")
    found = written(found.join(sizes, "key").where(_can_be_similar(F.col("left"), F.col("n") + F.col("least"), percent)).drop("least", "sets"), "useful-keys")
    sets = F.count("*").alias("sets"), F.bit_xor("set_id").alias("ids"), F.bit_xor(F.xxhash64("set_id")).alias("hashes")
    different = (
        found.groupBy("key").agg(F.first("rank").alias("rank"), *sets).where("sets > 1")
        .groupBy("sets", "ids", "hashes").agg(F.min(F.struct("rank", "key"))["key"].alias("key"), F.count("*").alias("weight"))
    )
    return found.join(different.select("key", "weight"), "key").drop("rank")


def _can_be_similar(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with this sum of ``sizes`` are similar if they have ``shared`` shingles in common."""
    return shared * (100 + percent) >= sizes * percent


def _verified(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets ``a``, ``b`` that reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, x, m, y in zip(*(batch.column(k) for k in range(2, 6)), strict=True):
                both = len(np.intersect1d(np.asarray(x.values), np.asarray(y.values), assume_unique=True))
                keep.append(100 * both >= percent * (n.as_py() + m.as_py() - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: shared.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"s_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "s_a", "n_b", "s_b")
    return both.mapInArrow(run, "a long, b long")


def _groups(shared: DataFrame, percent: int) -> DataFrame:
    """Connected groups of similar sets: ``node``, ``component``; sets without a partner are left out."""
    both = F.col("n_a") + F.col("n_b")
    links = shared.sparkSession.createDataFrame([], "a long, b long")
    tested, groups = links, links.toDF("node", "component")
    members = written(_index_keys(shared, percent), "index-keys")
    for turn in count():
        # Keys that more than one group shares, with the key's leader: first the set with the fewest shingles that
        # others lack, then another set of the smallest group each time.
        members = _with_groups(members.select("key", "set_id", "n", "left", "weight"), groups)
        order = F.struct("component", F.xxhash64("set_id", F.lit(turn)).alias("turn")) if turn else -F.col("left")
        leaders = members.groupBy("key").agg(
            F.min(F.struct(order.alias("order"), "component", "set_id", "n")).alias("lead"),
            F.min("component").alias("least"), F.max("component").alias("last"),
        )
        members = written(members.join(leaders.where("last != least").drop("last", "least"), "key"), "open-keys")
        # One member of each other group in a key is compared with the leader.
        pairs = (
            members.where("component != lead.component")
            .groupBy("key", "component")
            .agg(F.min(F.struct("set_id", "n")).alias("m"), F.first("lead").alias("lead"), F.first("weight").alias("weight"))
            .select("component", "weight", F.col("lead.set_id").alias("a"), F.col("m.set_id").alias("b"), F.col("lead.n").alias("n_a"), F.col("m.n").alias("n_b"))
            .where(_can_be_similar(F.least("n_a", "n_b"), both, percent))
            .groupBy("component", "a", "b")
            .agg(F.sum("weight").alias("n_keys"))
            .join(tested, ["a", "b"], "left_anti")
            .groupBy("component")
            .agg(F.max(F.struct("n_keys", "a", "b")).alias("best"))
            .select("best.a", "best.b")
        )
        pairs = written(pairs, "likely-pairs")
        new = written(_verified(pairs, shared, percent), "links")
        tested = tested.union(pairs)
        links = links.union(new)
        groups = written(connected_components(links), "groups")
        if new.count() * WORTH_A_ROUND <= pairs.count():
            break
    # What still shares a key across groups is compared pair by pair.
    members = _with_groups(members.drop("component", "lead"), groups)
    side = lambda s: members.select("key", *(F.col(c).alias(f"{name}_{s}") for c, name in (("n", "n"), ("left", "left"), ("component", "c"))), F.col("set_id").alias(s))
    rest = (
        side("a").join(side("b"), "key").where(F.col("c_a") < F.col("c_b"))
        .where(_can_be_similar(F.least("left_a", "left_b"), both, percent))
        .select("a", "b").distinct().join(tested, ["a", "b"], "left_anti")
    )
    rest = written(rest, "other-pairs")
    return connected_components(links.union(_verified(rest, shared, percent)))


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the ``component`` of each set, which is the set itself as long as it has no link."""
    named = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    return named.withColumn("component", F.coalesce("component", "set_id"))
