"""Stretches in which a text repeats itself: a passage said four times or more in a row.

A word that comes again after q words, with all words between, belongs to a run of period q. To find
every run without comparing all distances, each text is cut into overlapping blocks of 1, 2, 4, 8 ...
words. A run holds a block at least as long as its period, and the next place at which this block
occurs is exactly one period further on. The equal blocks of a text lie side by side in its suffix
array, and a wavelet tree over that array gives the next place among them in a few steps, so the work
on a text of n words grows with n log n, however repetitive it is. Neighbouring blocks that come
again at one distance form a progression; only its ends are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period so many times at least, and has so many words.
REPEATS = 4
MIN_WORDS = 6

BYTES_AT_ONCE = 1 << 20
_RUNS = "array<struct<start:long,length:long,period:long>>"
# Space, tab, newline, vertical tab, form feed and carriage return part words.
_SPACES = bytes(32 if b in (9, 10, 11, 12, 13) else b for b in range(256))


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    A run is a longest stretch of at least ``MIN_WORDS`` words in which words ``period`` apart are
    equal (no smaller period holds) and which has the length of ``REPEATS`` periods or more. Runs are
    listed by start, then period; words are numbered from 0. ``collapsed`` is the text, words parted
    by single spaces, without what any run repeats after its first period. A null text has no words
    and stays null; an empty one stays empty. Rows with equal ids are treated one by one, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_read, f"doc_id {kind}, n_words long, runs {_RUNS}, collapsed string")


def strongest_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the one that repeats most often, and checksums.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of length by period, rounded
    down) describe the run with the most repetitions, of equal ones the first, then the shortest
    period; they are null without runs. ``runs_sha256`` covers one line ``start,length,period`` per
    run, ``collapsed_sha256`` the collapsed text, so that two editions of a corpus can be compared.
    """
    found = find_runs(docs)
    # The quotient of two such numbers is equal in double precision only if the fractions are.
    strength = F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("by"), r.start, r.period, r.length))
    best = F.array_min(strength)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select("*", best.alias("best"), F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))).alias("listed")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"),
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]) if len(texts) else []
        # A long text is read alone, short ones together.
        part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            counts, runs, collapsed = _runs_of_texts(texts[lo:hi])
            columns = [batch.column("doc_id")[lo:hi], counts, runs, collapsed]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def _runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Numbers of words, runs and collapsed texts."""
    raw = [t.as_py() or b"" for t in texts]
    data = np.frombuffer((b" ".join(raw) + b" ").translate(_SPACES), np.uint8)
    inside = data != 32
    after = np.concatenate(([False], inside[:-1]))
    starts, ends = np.flatnonzero(inside & ~after), np.flatnonzero(after & ~inside)
    spaced = data[inside | after]  # every word with one space behind it
    sizes = ends - starts + 1
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(spaced)])
    ids = words.dictionary_encode().indices.to_numpy()
    bounds = np.concatenate(([0], np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw]))))
    text, start, length, period = word_runs(ids, bounds)

    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, bounds[text] + start + period, 1)
    np.add.at(edges, bounds[text] + start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    byte_kept = np.repeat(kept, sizes)
    at = np.concatenate(([0], np.cumsum(np.where(kept, sizes, 0))))[bounds]  # where texts begin in the kept bytes
    left = spaced[byte_kept]
    some = np.diff(at) > 0
    left = np.delete(left, at[1:][some] - 1)  # the space behind a text's last word
    at -= np.concatenate(([0], np.cumsum(some)))

    missing = np.array([not t.is_valid for t in texts], bool)
    valid = pa.py_buffer(np.packbits(~missing, bitorder="little"))
    collapsed = pa.Array.from_buffers(pa.string(), len(raw), [valid, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(left)])
    each = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in (start, length, period)], ["start", "length", "period"])
    first = np.searchsorted(text, np.arange(len(raw) + 1)).astype(np.int32)
    return pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(first), each), collapsed


def word_runs(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of all runs, in this order, of texts given as numbers of words.

    Text k is ``ids[bounds[k] : bounds[k + 1]]``.
    """
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(ids)) - bounds[text]
    order, levels = _suffix_array(ids, text, place, sizes)
    tree = WaveletTree(place[order])
    found = [np.zeros((0, 4), np.int64)]
    for size, block, low, high in levels:
        distance = tree.next_above(low, high, place[block]) - place[block]
        near = (distance <= size) & (2 * distance > size)
        found.append(_join_blocks(ids, bounds, text, block[near], distance[near], size))
    runs = np.concatenate(found)
    return tuple(runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))].T)


def _suffix_array(ids: np.ndarray, text: np.ndarray, place: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list]:
    """Suffixes sorted by text and words, as far as blocks can lie in a run, and the repeated blocks.

    For each block size: the size, the blocks' positions, and the part of the array that begins with
    the same words (first entry, and the one behind the last).
    """
    n = len(ids)
    key = text * (ids.max(initial=0) + 1) + ids
    order = np.argsort(key, kind="stable")
    slots, key = np.arange(n), key[order]
    rank = np.empty(n + 1, np.int64)
    levels, size = [], 1
    while len(slots):
        # Equal keys stand side by side; a suffix ranks as the first of its equals.
        heads = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        counts = np.diff(heads, append=len(slots))
        low = np.repeat(slots[heads], counts)
        rank[order[slots]] = low
        counts = np.repeat(counts, counts)
        repeated = counts > 1
        slots, low, counts = slots[repeated], low[repeated], counts[repeated]
        suffixes = order[slots]
        long_enough = sizes[text[suffixes]] >= max(MIN_WORDS, 2 * size)
        slots, low, counts, suffixes = (x[long_enough] for x in (slots, low, counts, suffixes))
        blocks = place[suffixes] % max(1, size // 2) == 0
        levels.append((size, suffixes[blocks], low[blocks], (low + counts)[blocks]))
        # Twice the size: sort equals by the rank of what follows; the end of a text comes first.
        follows = suffixes + size
        ends = place[suffixes] + size >= sizes[text[suffixes]]
        key = low * (n + 1) + np.where(ends, 0, rank[np.minimum(follows, n - 1)] + 1)
        turn = np.argsort(key, kind="stable")
        order[slots], key = suffixes[turn], key[turn]
        size *= 2
    return order, levels


def _join_blocks(ids: np.ndarray, bounds: np.ndarray, text: np.ndarray, block: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """Runs whose blocks of one size come again at the given distances."""
    turn = np.argsort(block)
    block, distance = block[turn], distance[turn]
    apart = (np.diff(block) > size) | (np.diff(distance) != 0) | (np.diff(text[block]) != 0)
    heads = np.flatnonzero(np.concatenate(([True], apart))) if len(block) else np.zeros(0, np.int64)
    lasts = np.append(heads[1:], len(block))[: len(heads)] - 1
    start, end, period = block[heads], block[lasts] + distance[heads] + size, distance[heads]
    # A run goes on for less than the distance between two blocks, as the next block would be in it.
    spare = max(1, size // 2) - 1
    least = np.maximum(MIN_WORDS, REPEATS * period)
    hopeful = np.flatnonzero(end - start + 2 * spare >= least)
    runs = []
    for lo, hi, q, enough in zip(*(x[hopeful].tolist() for x in (start, end, period, least)), strict=True):
        k = int(text[lo])
        begin, stop = int(bounds[k]), int(bounds[k + 1])
        if spare:
            first, last = max(begin, lo - spare), min(stop, hi + spare)
            before = ids[first:lo] != ids[first + q : lo + q]
            lo -= int(np.argmax(before[::-1])) if before.any() else lo - first
            behind = ids[hi:last] != ids[hi - q : last - q]
            hi += int(np.argmax(behind)) if behind.any() else last - hi
        if hi - lo >= enough:
            runs.append((k, lo - begin, hi - lo, q))
    return np.array(runs, np.int64).reshape(-1, 4)


class WaveletTree:
    """Finds, in any part of a sequence of whole numbers, the smallest one above a given number.

    Each level sorts the numbers by one more bit, from the highest on, and counts the zeros so far.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.bits = list(range(int(values.max(initial=0)).bit_length() - 1, -1, -1))
        self.zeros = []
        for bit in self.bits:
            zero = values >> bit & 1 == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(zero, dtype=np.int32))).astype(np.int32))
            values = np.concatenate((values[zero], values[~zero]))

    def next_above(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest entry above ``value`` among entries ``low`` to ``high``; a huge number if there is none.

        ``value`` itself must be among them, once.
        """
        place = self._count_below(low, high, value) + 1
        found = np.full(len(value), np.iinfo(np.int64).max // 4)
        some = place < high - low
        found[some] = self._by_place(low[some], high[some], place[some])
        return found

    def _count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        below = np.zeros(len(value), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b = zeros[low], zeros[high]
            one = value >> bit & 1 == 1
            below += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return below

    def _by_place(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        value = np.zeros(len(place), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b = zeros[low], zeros[high]
            one = place >= b - a
            value |= one.astype(np.int64) << bit
            place = np.where(one, place - (b - a), place)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value
