"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return, after lower-casing A-Z. Texts are joined into one byte buffer, so that a few array
operations per buffer replace a Python call per word. Equal words always get equal hashes;
different words share one with a chance of about 2**-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Bytes as the tokeniser sees them: every white space becomes a space, capitals become small.
_FOLD = bytes(
    32 if b in (9, 10, 11, 12, 13) else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20  # bytes hashed at once; the arrays of one chunk stay in the processor's cache


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a one-to-one mapping)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """Hashes the words of buffers; keeps the power tables between calls."""

    def __init__(self) -> None:
        self._grow(_CHUNK + 1)

    def _grow(self, n: int) -> None:
        self._up = _powers(_BASE, n)
        self._down = _powers(pow(_BASE, -1, 1 << 64), n)

    def hash_buffer(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start position of every word of ``data`` (folded bytes)."""
        if len(data) > len(self._up):
            self._grow(len(data))
        raw = np.frombuffer(data, dtype=np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = raw != 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * self._up[: len(raw)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts]), starts

    def documents(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The word hashes of each text in turn; a null text has none."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            raw = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)
            if group and size + len(raw) > _CHUNK:
                yield from self._group(group)
                group, size = [], 0
            group.append(raw)
            size += len(raw) + 1
        if group:
            yield from self._group(group)

    def _group(self, group: list[bytes]) -> Iterator[np.ndarray]:
        hashes, starts = self.hash_buffer(b" ".join(group))
        bounds = np.cumsum([len(g) + 1 for g in group])
        yield from np.split(hashes, np.searchsorted(starts, bounds[:-1]))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct ``width``-word shingles; a shorter text is one shingle, no words none."""
    if len(words) == 0:
        return words
    span = min(width, len(words))
    n = len(words) - span + 1
    h = np.full(n, span, dtype=np.uint64)
    for k in range(span):
        h = (h + words[k : k + n]) * np.uint64(_BASE)
        h ^= h >> np.uint64(29)
    h = np.sort(mix(h))
    return h[np.concatenate(([True], h[1:] != h[:-1]))]


#: Schema of rows that carry the hashes of many texts which fall into one range ("bucket").
DEALT = "bucket int, owners binary, notes binary, counts binary, hashes binary"


def deal_hashes(
    ids: np.ndarray, notes: np.ndarray, hashes: Sequence[np.ndarray], buckets: int, width: int = 8
) -> pa.RecordBatch:
    """Pack the hashes of some texts by range, with each text's 64-bit id and a 32-bit note.

    Packed, a hash costs little more than ``width`` bytes in a shuffle. With fewer than eight, only
    its low bytes travel; the range it falls into stands for the rest.
    """
    owner = np.repeat(np.arange(len(ids)), [len(h) for h in hashes])
    flat = np.concatenate(hashes)
    bucket = (flat // np.uint64((1 << 64) // buckets + 1)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    owner, flat, bucket = owner[order], flat[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows = []
    for lo, hi in zip(cuts, [*cuts[1:], len(flat)], strict=True):
        heads = lo + np.flatnonzero(np.diff(owner[lo:hi], prepend=-1))
        who, counts = owner[heads], np.diff(heads, append=hi).astype(np.int32)
        low = flat[lo:hi].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        parts = ids[who].astype(np.int64), notes[who].astype(np.int32), counts, low
        rows.append([p.tobytes() for p in parts])
    columns = [pa.array(bucket[cuts], pa.int32())] + [pa.array([r[k] for r in rows], pa.binary()) for k in range(4)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "owners", "notes", "counts", "hashes"])


def dealt_hashes(table: pa.Table, width: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the rows of one bucket: every hash with its text's id and note."""

    def read(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_py() for x in table.column(name)), dtype=kind)

    low = read("hashes", np.uint8).reshape(-1, width)
    hashes = np.zeros((len(low), 8), np.uint8)
    hashes[:, :width] = low
    hashes = hashes.view("<u8").ravel()
    if width < 8 and len(hashes):
        hashes |= np.uint64(table.column("bucket")[0].as_py() << 8 * width)
    counts = read("counts", np.int32)
    return hashes, np.repeat(read("owners", np.int64), counts), np.repeat(read("notes", np.int32), counts)
