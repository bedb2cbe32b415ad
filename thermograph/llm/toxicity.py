"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike signs (``1d10t``), spacing (``i d i o t``) and repetition
(``idiooot``). Such a string is a lattice: each sign may stand for itself or another letter, or for
nothing. The most probable reading under a character model of the corpus is found by dynamic
programming, and the restored text is scored. The scorer learns from labelled documents which words
and word beginnings mark the toxic ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents of each class that the scorer is fitted on, chosen by a hash of their id.
DOCUMENTS_PER_CLASS = 4000
PREFIXES = (3, 4, 5)
#: A feature needs so many toxic documents to count.
MIN_DOCUMENTS = 4
TOXIC_AT = 0.7

# Signs that stand for letters that look like them.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
_SPACED = re.compile(r"(?<![^\W_])[a-z](?:[ ._*-][a-z]){2,}(?![^\W_])")
# Runs are tried from their starts only, so that long ones take no more than a few passes.
_MIXED = re.compile(r"(?<![^\s])[a-z0-9@$!|+*]*(?:[a-z][0-9@$!|+*]++[a-z]|(?<![0-9@$!|])[0-9@$!|]++[a-z]{2})[a-z0-9@$!|+*]*(?![0-9])")
_REPEATED = re.compile(r"(?<![a-z])[a-z]*([a-z])\1\1[a-z]*")
_LONG_REPEAT = re.compile(r"([a-z])(\1{2})\1+")
#: A longer string may hold several words. It is read in blocks of so many signs, each from the best reading so far.
WORD_SIGNS = 40
_WORD = re.compile(r"[^\W\d_]+")


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents, learnt from two thirds of the labelled ones (by a checksum of the id)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return score_toxicity(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7) for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 or 0; null rows are left out) of documents to learn
    from. Only texts are inputs of a score; null texts are scored as empty ones. Without toxic or
    without other labelled documents, nothing can be learnt and every score is the share of toxic
    labels. Other columns are ignored.
    """
    letters = _letter_model(docs)
    sample = _sample(docs, labels)
    fitted = sample.groupBy().applyInPandas(lambda pdf: _fit(pdf, letters), "feature string, weight double").toPandas()
    weights = dict(zip(fitted.feature, fitted.weight, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(letters)
        scorer = Scorer(weights)
        for batch in batches:
            scores = np.array([scorer.score(reader.restore(t.as_py() or "")) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= TOXIC_AT).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


# The character model: how often each letter follows two others, in words of a-z.

_CODES = np.zeros(256, np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)


def _letter_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities [before last, last, next] of letters (1 to 26) and word ends (0), from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_triples(text.as_py() or "") for batch in batches for text in batch.column(0)), np.zeros(27**3, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(27**3)), pa.array(total)], ["cell", "n"])

    rows = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(27**3)
    counts[rows.cell] = rows.n
    return _log_probabilities(counts)


def _triples(text: str) -> np.ndarray:
    codes = _CODES[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    codes = np.concatenate(([0, 0], codes, [0]))
    return np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    counts = (counts + 0.1).reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Reader:
    """Restores disguised words in lower-cased texts."""

    def __init__(self, letters: np.ndarray) -> None:
        self._letters = letters.tolist()
        self._decode = lru_cache(50_000)(self._best_reading)

    def restore(self, text: str) -> str:
        text = text.lower()
        for pattern in (_SPACED, _MIXED, _REPEATED):
            text = pattern.sub(lambda m: self._read(m[0]), text)
        return text

    def _read(self, written: str) -> str:
        written = _LONG_REPEAT.sub(r"\1\2", written)
        if len(written) <= WORD_SIGNS:
            return self._decode(written)
        words, context = [], (0, 0)
        for at in range(0, len(written), WORD_SIGNS):
            context, part = self._likeliest(written[at : at + WORD_SIGNS], context, several=True)
            words.append(part)
        return "".join(words)

    def _best_reading(self, written: str) -> str:
        return self._likeliest(written, (0, 0), several=False)[1]

    def _likeliest(self, written: str, context: tuple[int, int], several: bool) -> tuple[tuple[int, int], str]:
        """The likeliest letters behind the signs after two earlier ones, and the last two of them.

        With ``several``, a word may end at a space or sign between letters; else the signs are one word.
        """
        best: dict[tuple[int, int], tuple[float, str]] = {context: (0.0, "")}
        for k, sign in enumerate(written):
            options = [(c, -1.0) for c in LOOKALIKES.get(sign, "")] or ([(sign, 0.0)] if "a" <= sign <= "z" else [])
            skip = 0.0 if sign in " ._-" else -0.5 if k and written[k - 1] == sign else -9.0
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, word) in best.items():
                if several and skip == 0.0:
                    end = (cost + self._letters[a][b][0], word + " ")
                    after[b, 0] = max(after.get((b, 0), (-np.inf, "")), end)
                if word or skip == 0.0:
                    after[a, b] = max(after.get((a, b), (-np.inf, "")), (cost + skip, word))
                for letter, channel in options:
                    c = ord(letter) - 96
                    new = (cost + channel + self._letters[a][b][c], word + letter)
                    after[b, c] = max(after.get((b, c), (-np.inf, "")), new)
            best = after or best
        whole = 0.0 if several else 1.0
        _, word, last = max((cost + whole * self._letters[a][b][0], word, (a, b)) for (a, b), (cost, word) in best.items())
        return last, word


def features(text: str) -> set[str]:
    """The words of a restored text, and their beginnings marked by a hyphen."""
    words = set(_WORD.findall(text))
    return words | {f"{w[:n]}-" for w in words for n in PREFIXES if len(w) > n}


class Scorer:
    """Turns the strongest feature of a text into a probability."""

    def __init__(self, weights: dict[str, float]) -> None:
        self._weights = weights
        self._slope, self._shift = weights.get("slope:", 0.0), weights.get("shift:", 0.0)
        self._word = lru_cache(200_000)(self._word_weight)

    def _word_weight(self, word: str) -> float:
        keys = [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)]
        return max(self._weights.get(k, 0.0) for k in keys)

    def score(self, text: str) -> float:
        strongest = max(map(self._word, set(_WORD.findall(text))), default=0.0)
        return float(1 / (1 + np.exp(-self._slope * strongest - self._shift)))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of at most ``DOCUMENTS_PER_CLASS`` documents of each class, equally likely ones."""
    order: Column = F.xxhash64("doc_id")
    known = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(DOCUMENTS_PER_CLASS) for c in (0, 1)]
    return docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id")


def _log_odds(found: list[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """Features of toxic documents and how much more often they occur there, as a logarithm."""
    inside = Counter(f for s, t in zip(found, toxic, strict=True) if t for f in s)
    inside = {f: n for f, n in inside.items() if n >= MIN_DOCUMENTS}
    outside = Counter(f for s, t in zip(found, toxic, strict=True) if not t for f in s & inside.keys())
    size_in, size_out = toxic.sum() + 1, (~toxic).sum() + 1
    odds = {f: float(np.log((n + 0.5) / size_in) - np.log((outside[f] + 0.5) / size_out)) for f, n in inside.items()}
    return {f: w for f, w in odds.items() if w > 1}


def _fit(pdf: pd.DataFrame, letters: np.ndarray) -> pd.DataFrame:
    """Feature weights, and the slope and shift that turn the strongest weight into a probability."""
    pdf = pdf.sort_values("doc_id")
    reader, toxic = Reader(letters), pdf.toxic.to_numpy() == 1
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not 0 < toxic.sum() < len(toxic):
        return pd.DataFrame({"feature": ["shift:"], "weight": [np.log(share / (1 - share))]})
    found = [features(reader.restore(t or "")) for t in pdf.text]
    # Each half is scored with the weights of the other, as new documents will be.
    half = np.arange(len(toxic)) % 2 == 0
    strongest = np.zeros(len(toxic))
    for part in (half, ~half):
        odds = _log_odds([f for f, p in zip(found, ~part, strict=True) if p], toxic[~part])
        strongest[part] = [max((odds[f] for f in s & odds.keys()), default=0.0) for s, p in zip(found, part, strict=True) if p]
    slope = shift = 0.0
    for _ in range(2000):
        error = toxic - 1 / (1 + np.exp(-slope * strongest - shift))
        slope += 0.05 * float((error * strongest).mean() - 0.001 * slope)
        shift += 0.5 * float(error.mean())
    odds = _log_odds(found, toxic) | {"slope:": slope, "shift:": shift}
    return pd.DataFrame({"feature": list(odds), "weight": list(odds.values())})
