"""Language of texts, read byte by byte in both directions.

A small gated recurrent network reads pieces of a text from the left and from the right. At every
byte, what it has read on both sides gives a probability for each language; their mean over the whole
text decides. It learns from labelled documents by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents of each language that the network learns from, chosen by a hash of their text: one piece of
#: each. Up to 1000, Spark sorts out the others before it brings the documents of a language together.
DOCUMENTS_PER_LANGUAGE = 1000
STEPS = 160
HIDDEN = 8
#: Bytes read in one go; each byte of a text lies in one such piece.
PIECE = 64
PIECES_AT_ONCE = 2048
UNKNOWN = "und"


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of the labelled ones (by a checksum of the id)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return identify_languages(docs, docs.where(~held_out), held_out)


def identify_languages(docs: DataFrame, labelled: DataFrame, held_out: Column | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``; ``held_out`` if given.

    ``labelled`` has columns ``text`` and ``lang``; rows with a null in either teach nothing. Only
    texts are inputs of a prediction. A text that is null or has no letter is ``und`` with score 0, as
    is every text if nothing could be learnt. Of equally likely languages, the first by name is taken.
    Rows with equal ids are treated one by one; other columns are ignored.
    """
    network = _fit(labelled)
    kind = docs.schema["doc_id"].dataType.simpleString()
    extra = [] if held_out is None else [held_out.alias("held_out")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = network.languages(batch.column("text"))
            columns = [*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "score"])

    kinds = [f"doc_id {kind}", *(["held_out boolean"] if extra else []), "lang_pred string", "score double"]
    return docs.select("doc_id", *extra, "text").mapInArrow(read, ", ".join(kinds))


def _fit(labelled: DataFrame) -> Network:
    """A network for the languages of ``labelled``, trained by one task on a bounded sample."""
    hashed = labelled.where("text IS NOT NULL AND lang IS NOT NULL").withColumn("turn", F.xxhash64("text"))
    # Long texts stay where they are: only a piece of each is sent, from a place that its hash gives.
    place = F.pmod("turn", F.greatest(F.length("text") - PIECE, F.lit(1))).cast("int")
    pieces = hashed.select("lang", "turn", F.substring("text", place + 1, F.lit(PIECE)).alias("piece"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("turn", "piece")))
    sample = ranked.where(F.col("rank") <= DOCUMENTS_PER_LANGUAGE).select("lang", "piece")

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["lang", "piece"])
        names = sorted(set(pdf.lang))
        data = np.frombuffer(b"".join(p.encode()[:PIECE].ljust(PIECE) for p in pdf.piece), np.uint8).reshape(-1, PIECE)
        network = Network.untrained(names)
        network.train(data, np.searchsorted(names, pdf.lang))
        return pd.DataFrame({"names": [names], "weights": [network.weights.tolist()]})

    rows = sample.groupBy().applyInPandas(train, "names array<string>, weights array<float>").collect()
    return Network(list(rows[0]["names"]), np.array(rows[0]["weights"], np.float32)) if rows else Network.untrained([])


def _bytes_to_read(text: str | None) -> bytes:
    """The bytes of a text, or none if it has no letter."""
    return text.encode() if text and any(map(str.isalpha, text)) else b""


def _squash(x: np.ndarray) -> None:
    """Bring numbers between -1 and 1, in place."""
    size = np.abs(x)
    size += 1
    x /= size


def _slope_at(squashed: np.ndarray) -> np.ndarray:
    """The slope of the above, from its result."""
    return np.square(1 - np.abs(squashed))


class Network:
    """A forward and a backward reader of ``HIDDEN`` numbers each, and a layer that names the language.

    A reader keeps a state h. A byte x proposes n = s(X_n[x] + r * h U_n) and moves the state to
    z * h + (1 - z) * n, where the gates z and r are (1 + s(X[x] + h U)) / 2 and s(a) is a / (1 + |a|),
    which bounds a number as the hyperbolic tangent does, at a fraction of the time.
    """

    def __init__(self, names: list[str], weights: np.ndarray) -> None:
        self.names, self.weights = names, weights
        shapes = [(2, 3, 256, HIDDEN), (2, 3, HIDDEN, HIDDEN), (2, HIDDEN, len(names)), (len(names),)]
        parts = np.split(weights, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
        # Views: a change of the weights changes them too.
        self.by_byte, self.by_state, self.naming, self.bias = (p.reshape(s) for p, s in zip(parts, shapes, strict=True))

    @classmethod
    def untrained(cls, names: list[str]) -> Network:
        size = 6 * HIDDEN * (256 + HIDDEN) + (2 * HIDDEN + 1) * len(names)
        return cls(names, np.random.default_rng(1).normal(0, 0.3, size).astype(np.float32))

    def _read(self, side: int, data: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States after each byte of ``data`` [place, piece]; ``steps`` takes what training needs."""
        (xz, xr, xn), (uz, ur, un) = self.by_byte[side], self.by_state[side]
        h = np.zeros((data.shape[1], HIDDEN), np.float32)
        states = np.empty((*data.shape, HIDDEN), np.float32)
        for t in range(len(data)) if side == 0 else range(len(data) - 1, -1, -1):
            x = data[t]
            z = h @ uz
            z += xz.take(x, 0)
            _squash(z)
            z += 1
            z *= 0.5
            r = h @ ur
            r += xr.take(x, 0)
            _squash(r)
            r += 1
            r *= 0.5
            inner = h @ un
            n = r * inner
            n += xn.take(x, 0)
            _squash(n)
            if steps is not None:
                steps.append((t, h, z, r, inner, n))
            h = np.subtract(h, n, out=states[t])
            h *= z
            h += n
        return states

    def _probabilities(self, states: list[np.ndarray]) -> np.ndarray:
        """Probability of each language [language, place, piece]."""
        p = sum(s.reshape(-1, HIDDEN) @ part for s, part in zip(states, self.naming, strict=True))
        p = np.ascontiguousarray(p.T) + self.bias[:, None]
        p -= p.max(axis=0)
        np.exp(p, p)
        p /= p.sum(axis=0)
        return p.reshape(-1, *states[0].shape[:2])

    def languages(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text, and its mean probability over all bytes."""
        raw = [_bytes_to_read(t.as_py()) for t in texts]
        sizes = np.array([len(r) for r in raw], np.int64)
        owner = np.repeat(np.arange(len(raw)), -(-sizes // PIECE))
        first = np.searchsorted(owner, owner)
        filled = np.minimum(PIECE, sizes[owner] - PIECE * (np.arange(len(owner)) - first))
        data = np.frombuffer(b"".join(r.ljust(-(-len(r) // PIECE) * PIECE) for r in raw), np.uint8).reshape(-1, PIECE)
        sums = np.zeros((len(raw), max(1, len(self.names))))
        if self.names:
            for at in range(0, len(data), PIECES_AT_ONCE):
                block = slice(at, at + PIECES_AT_ONCE)
                np.add.at(sums, owner[block], self._sums(data[block], filled[block]))
        means = sums / np.maximum(1, sizes)[:, None]
        best, scores = means.argmax(axis=1), np.minimum(means.max(axis=1), 1)
        return [self.names[b] if s > 0 else UNKNOWN for b, s in zip(best, scores, strict=True)], scores

    def _sums(self, pieces: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """For each piece, the sum of the probabilities at its first ``filled`` bytes."""
        data = np.ascontiguousarray(pieces.T)
        p = self._probabilities([self._read(side, data) for side in (0, 1)])
        p *= np.arange(PIECE)[:, None] < filled
        return p.sum(axis=1).T

    def train(self, data: np.ndarray, language: np.ndarray, batch: int = 256) -> None:
        """Adapt the weights to pieces of known language, by steps scaled to each weight's own gradients.

        Every language is seen equally often.
        """
        rng = np.random.default_rng(2)
        rarity = 1 / np.bincount(language)[language] / len(self.names)
        mean = square = np.zeros_like(self.weights)
        for step in range(1, STEPS + 1):
            chosen = rng.choice(len(data), batch, p=rarity)
            slope = self._slope(np.ascontiguousarray(data[chosen].T), language[chosen])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
            rate = 0.03 * (1 - step / (STEPS + 1))
            self.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def _slope(self, data: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Gradient of the mean log loss over all bytes."""
        slope = Network(self.names, np.zeros_like(self.weights))
        steps: tuple[list, list] = ([], [])
        states = [self._read(side, data, steps[side]) for side in (0, 1)]
        error = self._probabilities(states)
        error[language, :, np.arange(len(language))] -= 1
        flat = error.reshape(len(self.names), -1).T / data.size
        slope.bias[:] = flat.sum(axis=0)
        for side in (0, 1):
            slope.naming[side] = states[side].reshape(-1, HIDDEN).T @ flat
            self._slope_of_reader(side, data, steps[side], (flat @ self.naming[side].T).reshape(states[side].shape), slope)
        return slope.weights

    def _slope_of_reader(self, side: int, data: np.ndarray, steps: list, back: np.ndarray, slope: Network) -> None:
        uz, ur, un = self.by_state[side]
        inputs = np.empty((3, *back.shape), np.float32)
        dh = np.zeros(back.shape[1:], np.float32)
        for t, h, z, r, inner, n in reversed(steps):
            dh = dh + back[t]
            dn = dh * (1 - z) * _slope_at(n)
            dz = dh * (h - n) * _slope_at(2 * z - 1) / 2
            dr = dn * inner * _slope_at(2 * r - 1) / 2
            inputs[:, t] = dz, dr, dn
            slope.by_state[side] += np.stack((h.T @ dz, h.T @ dr, h.T @ (dn * r)))
            dh = dh * z + dz @ uz.T + dr @ ur.T + (dn * r) @ un.T
        for k in range(3):
            for unit in range(HIDDEN):
                slope.by_byte[side, k, :, unit] = np.bincount(data.ravel(), inputs[k, :, :, unit].ravel(), 256)
