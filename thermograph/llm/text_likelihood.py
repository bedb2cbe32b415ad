"""How likely texts are: under word frequencies of the corpus, and under a self-attention model."""

from __future__ import annotations

import base64
import os
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.attention_model import LEARNT, AttentionModel, Trainer
from thermograph.llm.words import DEALT, WordHasher, deal_hashes, dealt_hashes
from thermograph.session import checkpoint_root

#: About so many documents, chosen by a hash, give the attention model its start. It then reads all.
FIRST_DOCUMENTS = 3000
#: All training documents are read once, in so many parts; after each, the models of all tasks are averaged.
ROUNDS = 4
LEARNING_RATE = 0.003
_SUMS_AT_ONCE = 16
WORDS_PER_BUCKET = 1 << 21
#: A word is frequent if it is more than one in so many words, so there are fewer frequent words than this.
FREQUENT_WORDS = 1 << 16
TEXTS_AT_ONCE = 200
#: How rank files of byte-pair vocabularies split a text.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; four fifths of them, by a checksum of the id, are learnt from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_likelihood(docs.select("doc_id", "text", held_out.alias("held_out")))


def score_likelihood(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Log10 probabilities of every text under two models that learn from rows not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. Words are runs of other characters than white
    space, after lower-casing A-Z; every text ends with an end token. Result per row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (word frequencies with 0.5 added to each count) and ``score`` (the attention model on subwords,
    which reads the text as written). Null texts count as empty. Rows that repeat get equal scores.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "held_out").withColumn("row_key", F.xxhash64("doc_id", "text", "held_out"))
    ranks = _read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = _encode(texts, ranks).checkpoint()
    scored = _with_model_scores(encoded, _fit_model(encoded, max(ranks.values()) + 1)).checkpoint()
    sums = _word_sums(texts, scored).checkpoint()
    totals = scored.where("NOT held_out").agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("train_tokens"), F.count("*").alias("ends")
    ).crossJoin(sums.where("row_key IS NULL").agg(F.coalesce(F.sum("n_distinct"), F.lit(0)).alias("n_words")))
    copies = scored.groupBy("row_key").agg(F.count("*").alias("copies"))
    by_row = sums.where("row_key IS NOT NULL").join(copies, "row_key")
    n_distinct = F.col("n_words") + F.when(F.col("ends") > 0, 1).otherwise(0)
    own = F.coalesce(F.col("log_sum") / F.col("copies"), F.lit(0.0)) + F.log10(F.col("ends") + 0.5)
    return (
        scored.join(by_row, "row_key", "left")
        .crossJoin(F.broadcast(totals))
        .select(
            "doc_id", "held_out", "n_tokens",
            (F.coalesce((F.col("n_seen") / F.col("copies")).cast("long"), F.lit(0)) + F.when(F.col("ends") > 0, 1).otherwise(0)).cast("long").alias("n_known"),
            "train_tokens",
            (own - F.col("n_tokens") * F.log10(F.col("train_tokens") + 0.5 * (n_distinct + 1))).alias("base_score"),
            "score",
        )
    )


def _word_sums(texts: DataFrame, scored: DataFrame) -> DataFrame:
    """Per row key the sum of log10(count + 0.5) of its words and how many were seen in training.

    Frequent words are counted first and looked up where the texts are. The others travel packed, by
    ranges of their hash; a range holds all occurrences of its words, so counts are complete there,
    and no word fills a range. Rows without key hold the number of distinct training words.
    """
    n_words = scored.agg(F.sum("n_tokens")).first()[0] or 0
    frequent, learnt = _frequent_words(texts, n_words)
    logs = np.log10(learnt + 0.5)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sums, seen = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for row, words in enumerate(hasher.documents(t.as_py() for t in batch.column(0))):
                place, found = _places(frequent, words)
                sums[row], seen[row] = logs[place[found]].sum(), (learnt[place[found]] > 0).sum()
            columns = [batch.column(2), pa.array(sums), pa.array(seen), pa.array(np.zeros(len(seen), np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "log_sum", "n_seen", "n_distinct"])

    def count(table: pa.Table) -> pa.Table:
        words, rows, learn = dealt_hashes(table)
        _, place, = np.unique(words, return_inverse=True)
        counts = np.bincount(place, weights=learn)
        keys, row = np.unique(rows, return_inverse=True)
        sums = np.bincount(row, weights=np.log10(counts + 0.5)[place])
        seen = np.bincount(row, weights=(counts > 0)[place]).astype(np.int64)
        return pa.table(
            {
                "row_key": pa.array([*keys.tolist(), None], pa.int64()),
                "log_sum": np.append(sums, 0.0),
                "n_seen": np.append(seen, 0),
                "n_distinct": np.append(np.zeros(len(keys), np.int64), (counts > 0).sum()),
            }
        )

    kind = "row_key long, log_sum double, n_seen long, n_distinct long"
    found = (
        _deal_rare_words(texts, frequent, 2 + n_words // WORDS_PER_BUCKET).groupBy("bucket").applyInArrow(count, kind)
        .union(texts.select("text", "held_out", "row_key").mapInArrow(look_up, kind))
        .union(texts.sparkSession.range(1).selectExpr("cast(null AS long)", "0D", "0L", f"{(learnt > 0).sum()}L"))
    )
    return found.groupBy("row_key").agg(*(F.sum(c).alias(c) for c in ("log_sum", "n_seen", "n_distinct")))


def _frequent_words(texts: DataFrame, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of frequent words, and how often each occurs in training."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            words = list(hasher.documents(t.as_py() for t in batch.column(0)))
            learn = np.repeat(~batch.column(1).to_numpy(zero_copy_only=False).astype(bool), [len(w) for w in words])
            found, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_inverse=True)
            columns = found.view(np.int64), np.bincount(place, minlength=len(found)), np.bincount(place, weights=learn, minlength=len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "learnt"])

    counted = texts.select("text", "held_out").mapInArrow(count, "word long, n long, learnt long")
    frequent = counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt")).where(F.col("n") > n_words / FREQUENT_WORDS).toPandas()
    words = frequent.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], frequent.learnt.to_numpy(np.int64)[order]


def _places(frequent: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word would stand in the sorted ``frequent``, and whether it does."""
    if not len(frequent):
        return np.zeros(len(words), int), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return place, frequent[place] == words


def _deal_rare_words(texts: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """All occurrences of words that are not ``frequent``, packed by ranges of their hash."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                words = [w[~_places(frequent, w)[1]] for w in hasher.documents(t.as_py() for t in part.column(0))]
                learn = ~part.column(1).to_numpy(zero_copy_only=False).astype(bool)
                if any(map(len, words)):
                    yield deal_hashes(part.column(2).to_numpy(), learn.astype(np.int32), words, buckets)

    return texts.select("text", "held_out", "row_key").mapInArrow(pack, DEALT)


def _read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


def _encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("subwords", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoder.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


def _encode(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``held_out``, ``row_key``, ``n_tokens`` (words and end) and packed subword ``ids`` of each row."""
    width = np.min_scalar_type(max(ranks.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, hasher = _encoder(ranks), WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                read = part.column("text").to_pylist()
                n_tokens = np.array([len(w) + 1 for w in hasher.documents(read)], np.int64)
                ids = pa.array([_ids(encoder, t).astype(width).tobytes() for t in read], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), part.column("row_key"), pa.array(n_tokens), ids],
                    ["doc_id", "held_out", "row_key", "n_tokens", "ids"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, held_out boolean, row_key long, n_tokens long, ids binary")


def _unpacked(column: pa.Array, n_ids: int) -> Iterator[list[np.ndarray]]:
    """The subword ids of some texts at a time."""
    width = np.min_scalar_type(n_ids - 1)
    for at in range(0, len(column), TEXTS_AT_ONCE):
        yield [np.frombuffer(x, width).astype(np.int64) for x in column.slice(at, TEXTS_AT_ONCE).to_pylist()]


def _subword_counts(learn: DataFrame, n_ids: int) -> np.ndarray:
    """How often each subword occurs in all rows of ``learn``; the last count is that of ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_ids + 1, np.int64)
        for batch in batches:
            total[n_ids] += batch.num_rows
            for texts in _unpacked(batch.column(0), n_ids):
                total += np.bincount(np.concatenate(texts), minlength=n_ids + 1)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counts = np.zeros(n_ids + 1)
    for row in learn.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def _fit_model(encoded: DataFrame, n_ids: int) -> dict[str, np.ndarray]:
    """The attention model's arrays, learnt from all rows that are not held out.

    One task makes a first model from a few documents. Then every task improves it on its own
    documents, and the mean of their models, by the windows each has read, is what all go on with.
    """
    learn = encoded.where("NOT held_out")
    counts = _subword_counts(learn, n_ids)
    if not counts.any():
        return AttentionModel.fit([], counts).parts
    highest = min(2**63 - 1, int(-(2**63) + 2**64 * FIRST_DOCUMENTS / counts[n_ids]))
    first = learn.where(F.col("row_key") <= highest).select("row_key", "ids").distinct()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        texts = [t for part in _unpacked(pa.array(pdf.sort_values("row_key").ids, pa.binary()), n_ids) for t in part]
        return pd.DataFrame({"model": [pickle.dumps(AttentionModel.fit(texts, counts).parts)]})

    fitted = first.groupBy().applyInPandas(fit, "model binary").first()
    parts = pickle.loads(fitted.model) if fitted else AttentionModel.fit([], counts).parts
    for n in range(ROUNDS):
        parts = _improve(learn.where(F.pmod("row_key", F.lit(ROUNDS)) == n).select("ids"), parts, LEARNING_RATE * (1 - n / ROUNDS))
    return parts


def _improve(learn: DataFrame, parts: dict[str, np.ndarray], rate: float) -> dict[str, np.ndarray]:
    """``parts`` after all rows of ``learn`` were read once, by all tasks at the same time."""
    n_ids = len(parts["inputs"]) - 1

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(AttentionModel(parts))
        for batch in batches:
            for texts in _unpacked(batch.column(0), n_ids):
                trainer.read_once(texts, rate)
        if trainer.n_windows:
            sums = {k: trainer.model.parts[k] * np.float64(trainer.n_windows) for k in LEARNT}
            row = [[TaskContext.get().partitionId()], [trainer.n_windows], [pickle.dumps(sums)]]
            yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1], pa.int64()), pa.array(row[2], pa.binary())], ["task", "n", "sums"])

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total: dict[str, np.ndarray] = {}
        for packed in pdf.sort_values("task").sums:
            total = {k: v + total.get(k, 0) for k, v in pickle.loads(packed).items()}
        return pd.DataFrame({"task": [pdf.task.min()], "n": [pdf.n.sum()], "sums": [pickle.dumps(total)]})

    kind = "task int, n long, sums binary"
    found = learn.mapInArrow(train, kind).groupBy(F.col("task") % _SUMS_AT_ONCE).applyInPandas(add, kind).toPandas()
    if found.empty:
        return parts
    total = pickle.loads(add(found).sums[0])
    return parts | {k: (v / found.n.sum()).astype(np.float32) for k, v in total.items()}


def _with_model_scores(encoded: DataFrame, parts: dict[str, np.ndarray]) -> DataFrame:
    """``encoded`` with the ``score`` of each row in place of its ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = AttentionModel(parts)
        for batch in batches:
            scores = [model.log10_probabilities(texts) for texts in _unpacked(batch.column("ids"), len(parts["inputs"]) - 1)]
            kept = batch.select(["doc_id", "held_out", "row_key", "n_tokens"])
            yield kept.append_column("score", pa.array(np.concatenate([np.zeros(0), *scores])))

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, held_out boolean, row_key long, n_tokens long, score double")
