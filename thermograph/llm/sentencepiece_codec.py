"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file is a protobuf. Its pieces, scores and normaliser settings are read here and rebuilt
as a ``tokenizers`` pipeline: normaliser, white space as a visible marker, unigram scores or merges
in the order of their scores, and single bytes for characters outside the vocabulary. A task encodes
in one thread, as it has one core, and each thread would keep memory of its own. A share of the
documents is encoded by the ``sentencepiece`` library too, and a difference stops the job.
"""

from __future__ import annotations

import ctypes
import os
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

MARK = "▁"  # stands for a space
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
#: One document in so many is also encoded by the sentencepiece library.
COMPARE_ONE_IN = 64
TEXTS_AT_ONCE = 256
#: Bytes of words and ids that a worker remembers.
BYTES_KEPT = 32 << 20


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document, with the 32,000-piece model in the folder ``TOKENIZER_DIR``."""
    return encode(spark.read.parquet(f"{tables}/documents.parquet"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every row's whole text.

    A null text has null ids and no count; an empty one has no ids. Other columns are ignored. The
    model file is read once by the caller and travels with the job, so workers need not see it.
    Names of control pieces in a text are ordinary text.
    """
    model = _read(model_file or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, original = _encoders(model)
        try:
            yield from encoded(batches, encoder, original)
        finally:
            encoder.forget()

    def encoded(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, original: sentencepiece.SentencePieceProcessor) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = part.column(1).to_pylist()
                found = encoder.encode([t or "" for t in texts])
                for text, ids in zip(texts, found, strict=True):
                    if text and zlib.crc32(text[:200].encode()) % COMPARE_ONE_IN == 0 and original.encode(text) != ids.tolist():
                        raise ValueError(f"token ids differ from the sentencepiece library for {text[:80]!r}")
                offsets = np.cumsum([0, *map(len, found)])
                missing = pa.array([t is None for t in texts])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)), mask=missing)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.list_value_length(ids).cast(pa.int64()), ids], ["doc_id", "n_tokens", "token_ids"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, token_ids array<int>")


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` for the ids that ``encode`` returns; null ids give a null text."""
    model = _read(model_file or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_tokenizer(model)
        for batch in batches:
            texts = [None if i is None else tokenizer.decode(i, skip_special_tokens=False) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


@lru_cache(maxsize=1)
def _encoders(model: bytes) -> tuple[WordEncoder, sentencepiece.SentencePieceProcessor]:
    """The encoder and the library to compare it with, built once per worker, not once per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at : at + size]
            at += size


def build_tokenizer(model: bytes) -> Tokenizer:
    """The ``tokenizers`` pipeline that encodes as the serialised SentencePiece model does."""
    pieces: list[tuple[str, float, int]] = []
    trainer: dict = {}
    rules: dict = {}
    for number, value in _fields(model):
        if number == 1:
            p = dict(_fields(value))
            pieces.append((p[1].decode(), struct.unpack("<f", p.get(2, b"\0\0\0\0"))[0], p.get(3, _NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            rules = dict(_fields(value))
    byte_fallback = any(kind == _BYTE for _, _, kind in pieces)
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == _UNKNOWN)
    if trainer.get(3, _UNIGRAM) == _UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in pieces], unknown, byte_fallback)
    elif trainer[3] == _BPE:
        core = models.BPE(
            {p: i for i, (p, _, _) in enumerate(pieces)}, _merges(pieces), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=byte_fallback
        )
    else:
        raise ValueError("only unigram and byte-pair models are supported")
    tokenizer = Tokenizer(core)
    steps: list = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if rules.get(4, 1):
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.get(3, 1):
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    ends = [decoders.Strip(" ", 1, 0)] if rules.get(3, 1) else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ends])
    return tokenizer


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best score of the joined piece first."""
    ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind in (_NORMAL, _USER_DEFINED)}
    found = [
        (-pieces[i][1], ids[p[:k]], ids[p[k:]], p[:k], p[k:])
        for p, i in ids.items()
        for k in range(1, len(p))
        if p[:k] in ids and p[k:] in ids
    ]
    return [(left, right) for *_, left, right in sorted(found)]


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    If no piece of the model reaches over the start of a word, the words of a text can be encoded
    on their own with the same result; otherwise whole texts are encoded.
    """

    def __init__(self, model: bytes) -> None:
        self._tokenizer = build_tokenizer(model)
        self._normalizer, self._tokenizer.normalizer = self._tokenizer.normalizer, normalizers.Sequence([])
        self._by_word = not any(MARK in piece.lstrip(MARK) for piece in self._tokenizer.get_vocab())
        self._ids: dict[str, bytes] = {}
        self._bytes = 0

    def _words(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text)
        if not self._by_word:
            return [text]
        words = text.split(MARK)
        if "" in words[1:]:  # several spaces in a row belong to the word after them
            return re.findall(f"{MARK}+[^{MARK}]*|[^{MARK}]+", text)
        return words[:1] * bool(words[0]) + [MARK + w for w in words[1:]]

    def forget(self) -> None:
        """Drop the words and give their memory back, which later tasks of this worker may need for other work."""
        self._ids.clear()
        self._bytes = 0
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
            trim(0)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        split = [self._words(t) if t else [] for t in texts]
        if self._bytes > BYTES_KEPT:
            self._ids.clear()
            self._bytes = 0
        new = list(set(chain.from_iterable(split)).difference(self._ids))
        found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._ids.update((word, np.array(e.ids, np.int32).tobytes()) for word, e in zip(new, found, strict=True))
        # A word and its ids take about 100 bytes besides their own.
        self._bytes += sum(100 + len(word) + len(self._ids[word]) for word in new)
        return [np.frombuffer(b"".join(map(self._ids.__getitem__, words)), np.int32) for words in split]
