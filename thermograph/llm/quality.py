"""Text quality without hand-made labels.

Several simple rules vote on a text; each may abstain and each errs in its own way. From how often
their votes agree over the whole corpus, expectation-maximisation estimates how far each rule can
be trusted, and so how likely each pattern of votes means a good text. These likelihoods are the
labels on which a linear scorer over hashed character shapes is trained, which then also judges
texts on which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Documents that the scorer is trained on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8000
DIMENSIONS = 1024
ACCEPT_AT = 0.5
_BAD, _GOOD, _SILENT = 0, 1, 2

# Shapes of characters: white space, newline, small letters (and all beyond ASCII), capitals,
# digits, the punctuation of prose, and every other sign by itself.
_SPACE, _LINE, _SMALL, _CAPITAL, _DIGIT, _PROSE = range(6)
_SHAPES = np.full(256, _SMALL, np.int64)
_SHAPES[33:128] = np.arange(6, 101)
_SHAPES[:33] = _SPACE
_SHAPES[10] = _LINE
_SHAPES[97:123] = _SMALL
_SHAPES[65:91] = _CAPITAL
_SHAPES[48:58] = _DIGIT
_SHAPES[[ord(c) for c in ".,;:'\"()-?"]] = _PROSE


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document and whether a training corpus should take it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    weights = fit_quality(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(batch.column("text"), weights)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(scores >= ACCEPT_AT)], ["doc_id", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, accepted boolean")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the scorer accepts, unchanged.

    Null and empty texts show no fault and stay. All columns are carried along whatever they are.
    """
    weights = fit_quality(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), weights) >= ACCEPT_AT))

    return docs.mapInArrow(run, docs.schema)


def _shapes(text: str | None) -> np.ndarray:
    return _SHAPES[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]


def votes(text: str | None) -> tuple[int, ...]:
    """What each rule says of a text: bad (0), good (1) or nothing (2)."""
    counts = np.bincount(_shapes(text), minlength=101)
    small, capital = counts[_SMALL], counts[_CAPITAL]
    written, signs = counts[2:].sum(), counts[6:]
    if written < 20:
        return (_SILENT,) * 5
    judge = lambda share, good, bad: _GOOD if share < good else _BAD if share > bad else _SILENT
    lines = [line for line in text.split("\n") if line]
    words = text.split()
    return (
        judge(signs.sum() / written, 0.04, 0.08),
        judge(signs.max() / written, 0.02, 0.05),
        judge(capital / max(1, small + capital), 0.15, 0.4),
        judge(1 - len(set(lines)) / len(lines), 0.05, 0.3) if len(lines) > 3 else _SILENT,
        judge(1 - len(set(words)) / len(words), 0.7, 0.9) if len(words) > 50 else _SILENT,
    )


def estimate_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of good texts, vote probabilities [rule, class, vote], and P(good) of each pattern."""
    said = np.stack([(patterns == v) for v in (_BAD, _GOOD, _SILENT)], axis=2).astype(float)
    # Start from the majority: on average, a rule is right more often than wrong.
    good = (1 + (patterns == _GOOD).sum(axis=1)) / (2 + (patterns != _SILENT).sum(axis=1))
    for _ in range(rounds):
        weight = np.stack((counts * (1 - good), counts * good))
        share = (weight[1].sum() + 1) / (counts.sum() + 2)
        rates = np.einsum("cp,prv->rcv", weight, said) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        likely = np.einsum("prv,rcv->pc", said, np.log(rates)) + np.log([1 - share, share])
        good = 1 / (1 + np.exp(np.clip(likely[:, 0] - likely[:, 1], -50, 50)))
    return share, rates, good


def fit_quality(docs: DataFrame) -> np.ndarray:
    """Weights of the scorer, learnt from the texts alone; all zero for an empty table."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ["".join(map(str, votes(t.as_py()))) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["pattern"])

    # At most 3 to the power of the number of rules, however many documents there are.
    table = docs.select("text").mapInArrow(vote, "pattern string").groupBy("pattern").count().orderBy("pattern").toPandas()
    if table.empty:
        return np.zeros(DIMENSIONS + 1)
    patterns = np.array([[int(c) for c in p] for p in table.pattern])
    good = dict(zip(table.pattern, estimate_rules(patterns, table["count"].to_numpy(float))[2], strict=True))
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(chosen, "doc_id")
    rows = sample.groupBy().applyInPandas(lambda pdf: _train(pdf, good), "place int, weight double").orderBy("place").toPandas()
    return rows.weight.to_numpy() if len(rows) else np.zeros(DIMENSIONS + 1)


def shape_features(text: str | None) -> np.ndarray:
    """How often each (hashed) sequence of three character shapes occurs; repeats of one shape count once."""
    shapes = _shapes(text)
    shapes = shapes[np.diff(shapes, prepend=-1) != 0]
    if len(shapes) < 3:
        return np.zeros(DIMENSIONS, np.float32)
    triples = (shapes[:-2] * 10_201 + shapes[1:-1] * 101 + shapes[2:]) * 2_654_435_761 % (1 << 32) >> 22
    return np.sqrt(np.bincount(triples, minlength=DIMENSIONS) / len(triples)).astype(np.float32)


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    linear = np.array([shape_features(t.as_py()) @ weights[:-1] + weights[-1] for t in texts], float)
    empty = np.array([not (t.as_py() or "").strip() for t in texts], bool)
    return np.where(empty, 1.0, 1 / (1 + np.exp(-np.clip(linear, -50, 50))))


def _train(pdf: pd.DataFrame, good: dict[str, float]) -> pd.DataFrame:
    """Logistic regression on the posterior of each text's votes, by accelerated gradient steps."""
    pdf = pdf.sort_values("doc_id").head(2 * TRAINING_DOCUMENTS)
    found = [votes(t) for t in pdf.text]
    spoken = np.array([any(v != _SILENT for v in f) for f in found], bool)
    if not spoken.any():
        return pd.DataFrame({"place": np.arange(DIMENSIONS + 1), "weight": np.zeros(DIMENSIONS + 1)})
    x = np.stack([shape_features(t) for t, s in zip(pdf.text, spoken, strict=True) if s])
    x = np.concatenate((x, np.ones((len(x), 1), np.float32)), axis=1)
    y = np.array([good["".join(map(str, f))] for f, s in zip(found, spoken, strict=True) if s], np.float32)
    weights = step = np.zeros(DIMENSIONS + 1, np.float32)
    for _ in range(500):
        error = y - 1 / (1 + np.exp(-x @ weights))
        step = 0.9 * step + (x.T @ error / len(x) - 1e-5 * weights)
        weights = weights + step
    return pd.DataFrame({"place": np.arange(DIMENSIONS + 1), "weight": weights.astype(float)})
