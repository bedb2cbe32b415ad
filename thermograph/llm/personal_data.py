"""Personal data in texts, and terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. Removing
them is not enough if other words of a text point to the same person, so the corpus is asked how much
a term anywhere in the text tells about an entity: with ``N`` documents, ``d`` of which name the entity, ``t``
hold the term and ``c`` both, the term discloses ``log(N * c / (t * d)) / log(N / d)`` of what there
is to know about the entity. 1 means that the term never occurs without it. Terms over one threshold are
generalised, over a higher one removed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.words import WordHasher
from thermograph.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: later starts end in the same place.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^ \t\n\v\f\r]+")

#: Characters on each side of an entity that are its surroundings.
CONTEXT_CHARS = 60
#: Different surroundings that an entity must have in company of a term; copies count once. Of a
#: text in which the term stands further away, one of the entity's surroundings counts.
MIN_CONTEXTS = 3
GENERALISE_AT, REMOVE_AT = 0.5, 0.9
_FILTER_BITS = 1 << 23


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many spans of each kind it has, a digest of them, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, leftmost first and without overlap, in time proportional to the text."""
    floor = 0
    at = text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def form_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all data found by its form, by start and then in the order of kinds."""
    spans = [(a, b, 0) for a, b in emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((*m.span(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
                spans.append((*m.span(), 3))
    return [(a, b, KINDS[k]) for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))]


def _terms(text: str, spans: list[dict], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word that is no part of personal data."""
    found = [m.span() for m in _TERM.finditer(text)]
    starts, ends = np.array(found, np.int64).reshape(-1, 2).T
    fit = np.ones(len(found), bool)
    for s in spans:
        fit[np.searchsorted(ends, s["start"], "right") : np.searchsorted(starts, s["end"], "left")] = False
    if not text.isprintable():
        fit &= [text[a:b].isascii() <= text[a:b].isprintable() for a, b in found]
    words = next(hasher.documents([text])).view(np.int64)
    return words[fit], starts[fit], ends[fit]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: dict[str, list] = {"spans": [], "named": [], "text": []}
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = form_spans(text)
            named = []
            for x, y, kind in spans:
                name = f"{kind}:{text[x:y].lower() if kind == 'email' else re.sub('[^0-9.]', '', text[x:y])}"
                around = text[max(0, x - CONTEXT_CHARS) : y + CONTEXT_CHARS]
                named.append({"entity": _digest(name), "context": _digest(around), "start": x, "end": y})
            rows["spans"].append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
            rows["named"].append(named)
            rows["text"].append(text if spans else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(rows["spans"], _SPANS), pa.array(rows["named"], _NAMED), pa.array(rows["text"], pa.string())],
            ["doc_id", "text_key", "spans", "named", "text"],
        )


_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}))
_NAMED = pa.list_(pa.struct({"entity": pa.int64(), "context": pa.int64(), "start": pa.int32(), "end": pa.int32()}))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text) and ``spans``.

    A span has ``start``, ``end`` (code points, end exclusive) and ``kind``: one of ``KINDS``, or
    ``general`` or ``remove`` for terms that disclose an entity of the same document. Spans are
    sorted by start. Null and empty texts have none. Terms count as they stand between spaces,
    without regard to the case of A-Z. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<start:int,end:int,kind:string>>"
    named = "array<struct<entity:long,context:long,start:int,end:int>>"
    scanned = (
        texts.mapInArrow(_scan, f"doc_id {id_type}, text_key long, spans {span}, named {named}, text string")
        .withColumn("doc", F.xxhash64("doc_id", "text_key"))
        .checkpoint()
    )
    holders = scanned.where("text IS NOT NULL").select("doc", "text", "spans", "named").dropDuplicates(["doc"])
    entities = holders.select("doc", F.explode("named").alias("n")).select("doc", "n.*")
    told = _disclosing(holders, entities, texts, scanned.count())
    by_entity = told.groupBy("entity").agg(F.collect_list(F.struct("term", "share")).alias("told"))
    by_doc = entities.select("doc", "entity").distinct().join(by_entity, "entity").groupBy("doc").agg(F.flatten(F.collect_list("told")).alias("told"))
    extra = holders.drop("named").join(by_doc, "doc").select("doc", "text", "spans", "told").mapInArrow(_mark, f"doc long, extra {span}")
    order = {k: i for i, k in enumerate((*KINDS, "general", "remove"))}
    rank = lambda s: F.array_position(F.array(*map(F.lit, order)), s.kind)
    compare = lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise((rank(a) - rank(b)).cast("int"))
    joined = F.array_sort(F.concat("spans", F.coalesce("extra", F.array().cast(span))), compare)
    return scanned.drop("text", "named").join(extra, "doc", "left").select("doc_id", "text_key", joined.alias("spans"))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every place of the terms that disclose an entity of the same text."""
    hasher = WordHasher()
    for batch in batches:
        extra = []
        for text, spans, told in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "told")), strict=True):
            share: dict[int, float] = {}
            for t in told:
                share[t["term"]] = max(t["share"], share.get(t["term"], 0))
            places = zip(*(x.tolist() for x in _terms(text, spans, hasher)), strict=True)
            extra.append([{"start": a, "end": b, "kind": "remove" if share[w] >= REMOVE_AT else "general"} for w, a, b in places if w in share])
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(extra, _SPANS)], ["doc", "extra"])


def _disclosing(holders: DataFrame, entities: DataFrame, texts: DataFrame, n_docs: int) -> DataFrame:
    """``entity``, ``term``, ``share``: terms that tell at least ``GENERALISE_AT`` of an entity.

    A term can tell that much of an entity in ``d`` documents only if it is in at most
    ``N * (d / N) ** GENERALISE_AT`` documents itself; more common ones are not paired with it.
    """
    known = (
        entities.groupBy("entity")
        .agg(F.countDistinct("context").alias("contexts"), F.countDistinct("doc").alias("n_entity"))
        .where((F.col("contexts") >= MIN_CONTEXTS) & (F.col("n_entity") < n_docs))
        .select("entity", "n_entity")
        .checkpoint()
    )
    most = lambda d: n_docs * (d / max(n_docs, 1)) ** GENERALISE_AT * (1 + 1e-9)
    common = _count_documents(texts).groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") > most(1)).toPandas().sort_values("term")
    common_terms, common_counts = common.term.to_numpy(np.int64), common.n.to_numpy(np.int64)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for text, spans, held in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "held")), strict=True):
                words, starts, ends = _terms(text, spans, hasher)
                terms, place = np.unique(words, return_inverse=True)
                n = np.zeros(len(terms), np.int64)
                if len(common_terms):
                    at = np.minimum(np.searchsorted(common_terms, terms), len(common_terms) - 1)
                    n = np.where(common_terms[at] == terms, common_counts[at], 0)
                places: dict[int, list[dict]] = {}
                for h in held:
                    places.setdefault(h["entity"], []).append(h)
                for entity, mentions in places.items():
                    rare = n <= most(mentions[0]["n_entity"])
                    context = np.full(len(terms), min(m["context"] for m in mentions))
                    rows = []
                    for m in mentions:
                        near = np.unique(place[(starts >= m["start"] - CONTEXT_CHARS) & (ends <= m["end"] + CONTEXT_CHARS)])
                        near = near[rare[near]]
                        context[near] = m["context"]
                        if len(mentions) > 1:
                            rows.append((terms[near], np.full(len(near), m["context"]), np.zeros(len(near), np.int64)))
                    rows.append((terms[rare], context[rare], np.ones(rare.sum(), np.int64)))
                    columns = [np.concatenate(c) for c in zip(*rows, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(columns[0]), entity)), *map(pa.array, columns)], ["entity", "term", "context", "documents"]
                    )

    held = entities.join(known, "entity").groupBy("doc").agg(F.collect_list(F.struct("entity", "context", "start", "end", "n_entity")).alias("held"))
    together = (
        holders.drop("named").join(held, "doc").select("text", "spans", "held")
        .mapInArrow(pair, "entity long, term long, context long, documents long")
        .groupBy("entity", "term")
        .agg(F.countDistinct("context").alias("contexts"), F.sum("documents").alias("both"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
        .checkpoint()
    )
    n_term = _documents_with(together.select("term").distinct(), texts)
    told = F.log(F.lit(float(n_docs)) * F.col("both") / (F.col("n_term") * F.col("n_entity")))
    share = told / F.log(F.lit(float(n_docs)) / F.col("n_entity"))
    found = together.join(known, "entity").join(n_term, "term")
    return found.select("entity", "term", share.alias("share")).where(F.col("share") >= GENERALISE_AT).checkpoint()


def _documents_with(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """In how many documents each wanted term occurs: ``term``, ``n_term``.

    A bit table of fixed size goes to all tasks and holds back most words that nobody asked for;
    the join removes the few that pass by chance.
    """
    bit = F.pmod("term", F.lit(_FILTER_BITS))
    cells = wanted.groupBy(F.floor(bit / 32).cast("int").alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(term, 32) as int))")).alias("bits")
    )
    table = np.zeros(_FILTER_BITS // 32, np.uint32)
    for row in cells.toLocalIterator():
        table[row.cell] = row.bits
    flags = np.unpackbits(table.view(np.uint8), bitorder="little")
    return _count_documents(texts, flags).join(wanted, "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n_term"))


def _count_documents(texts: DataFrame, flags: np.ndarray | None = None) -> DataFrame:
    """``term`` and ``n``, the documents of one batch with that term; with ``flags``, only of terms whose bit is set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for words in hasher.documents(t.as_py() for t in batch.column(0)):
                found.append(np.unique(words if flags is None else words[flags[words % np.uint64(_FILTER_BITS)] == 1]))
            terms, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    return texts.select("text").mapInArrow(count, "term long, n long")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets, telling terms by ``[TERM]`` or nothing."""
    found = find_personal_data(docs).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "spans").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    # From the last span to the first, so that earlier positions stay valid; overlaps are cut once.
    pieces = F.aggregate(
        F.reverse("spans"),
        F.struct(F.col("text").alias("text"), (F.length("text") + 1).alias("upto")),
        lambda state, s: F.struct(
            F.concat(
                F.substring(state.text, F.lit(1), s.start),
                F.when(s.kind == "remove", "").when(s.kind == "general", "[TERM]").otherwise(F.concat(F.lit("["), F.upper(s.kind), F.lit("]"))),
                F.substring(state.text, F.least(s.end, state.upto - 1) + 1, F.length(state.text)),
            ).alias("text"),
            s.start.alias("upto"),
        ),
    )
    joined = docs.join(found, same, "left")
    return joined.select(*(F.coalesce(pieces.text, F.col("text")).alias(c) if c == "text" else docs[c] for c in docs.columns))
