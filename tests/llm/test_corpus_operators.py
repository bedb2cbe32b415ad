"""Corpus operators on small invented tables, against plain Python. All texts are made up for these tests."""

from __future__ import annotations

import itertools
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from thermograph.llm import (
    attention_model,
    line_dedup,
    personal_data,
    quality,
    sentencepiece_codec,
    shingle_join,
    source_mix,
    text_likelihood,
    toxicity,
    vector_duplicates,
    vector_search,
)
from thermograph.llm.words import WordHasher

DOCS = "doc_id long, text string, source string, score string, component_id long"


def documents(spark, texts, sources=itertools.repeat("s")):
    """A table with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", 7) for (i, t), s in zip(texts, sources)], DOCS)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone apple cloud green paper light seven").capitalize()[: rng.randint(2, 6)] + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def copies():
    """Texts with near and exact copies, ties, empty, null, short and long ones."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "  \n", "one two", "ONE  two", "a b c d e", prose(1, 5000)]
    for group in range(12):
        words = prose(100 + group, 60).split()
        for _ in range(1 + group):
            changed = list(words)
            for _ in range(rng.randint(0, 2)):
                changed[rng.randrange(60)] = f"new{rng.random()}"
            texts.append(" ".join(changed))
    return list(enumerate(texts))


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_match_all_pairs(spark, copies):
    sets = {i: shingles(t) for i, t in copies}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = shingle_join.link_similar_documents(documents(spark, copies)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_documents_of_an_empty_table(spark):
    assert shingle_join.link_similar_documents(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        shingle_join.link_similar_documents(documents(spark, []), percent=74)


def test_repeated_lines_keep_the_earliest(spark):
    docs = documents(spark, [(1, "a b c d e f\nshort"), (2, "short\na b X d e f"), (3, "a b c d e f\na b c d e"), (4, None), (5, ""), (6, "q w e r t y u i\na b c d e f g h")])
    found = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no, r.word_edits) for r in line_dedup.find_repeated_lines(docs).collect()}
    assert found == {(2, 0): (1, 1, 0), (2, 1): (1, 0, 1), (3, 0): (1, 0, 0), (3, 1): (1, 0, 1)}
    left = line_dedup.remove_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: "a b c d e f\nshort", 4: None, 5: "", 6: "q w e r t y u i\na b c d e f g h"}


def one_word_apart(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_removed_lines_are_close_to_a_line_that_stays(spark):
    rng = random.Random(11)
    lines = ["a b c d e f g", "a b c d e f X", "a b c d e Y X", "a b c d Z Y X", "", "  ", "tiny", "tiny", "two words", "two birds"]
    for _ in range(250):  # chains of edits over few words, so that many lines are close to removed ones
        words = rng.choice(lines[:4] + lines[10:]).split()
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [rng.choice("abcXYZ")] * (rng.random() < 0.8)
        lines.append(" ".join(words))
    stays, expected = [], {}
    for i, line in enumerate(lines):
        if line.strip():
            words = line.split(" ")
            close = [k for k in stays if lines[k] == line or min(len(words), len(lines[k].split(" "))) >= 5 and one_word_apart(words, lines[k].split(" "))]
            if close:
                expected[i] = close[0]
            else:
                stays.append(i)
    docs = documents(spark, [(d, "\n".join(lines[d * 20 : d * 20 + 20])) for d in range(13)])
    found = {r.doc_id * 20 + r.line_no: r.kept_doc_id * 20 + r.kept_line_no for r in line_dedup.find_repeated_lines(docs).collect()}
    assert found == expected
    assert line_dedup.find_repeated_lines(docs.limit(0)).count() == 0


def test_mix_keeps_each_source_within_a_block_of_its_share(spark):
    sources = ["big"] * 600 + ["mid"] * 200 + [None] * 100
    docs = documents(spark, [(i, "t") for i in range(900)], sources)
    rows = source_mix.mix_order(docs, {"big": 3, "mid": 2}, block_documents=5, frame_blocks=30).orderBy("mix_order").collect()
    assert sorted(r.doc_id for r in rows) == list(range(900))
    turns = [r.source for r in rows if r.frame == 0][::5]
    for source, share in (("big", 0.5), ("mid", 1 / 3), (None, 1 / 6)):
        given = np.cumsum([t == source for t in turns])
        assert np.abs(given - share * np.arange(1, len(turns) + 1)).max() < 1
    assert sorted(source_mix.mix(docs).select("doc_id").toPandas().doc_id) == list(range(900))


def test_mix_keeps_very_unequal_targets(spark):
    docs = documents(spark, [(i, "t") for i in range(3000)], ["rare"] * 3 + ["common"] * 2997)
    rows = source_mix.mix_order(docs, {"rare": 0.001, "common": 0.999}, block_documents=1).orderBy("mix_order").collect()
    given = np.cumsum([r.source == "rare" for r in rows])
    assert len(rows) == 3000 and np.abs(given - np.arange(1, 3001) / 1000).max() < 1
    for weights in ({"rare": 0}, {"rare": 1, "common": 1e6}, {"rare": float("nan")}):
        with pytest.raises(ValueError):
            source_mix.mix_order(docs, weights)


def test_mix_by_the_root_of_the_size(spark):
    docs = documents(spark, [(i, "t") for i in range(1000)], ["big"] * 900 + ["small"] * 100)
    rows = source_mix.mix_order(docs, block_documents=1, frame_blocks=20, size_power=0.5).orderBy("mix_order").collect()
    given = np.cumsum([r.source == "small" for r in rows])
    assert sorted(r.doc_id for r in rows) == list(range(1000)) and np.abs(given - np.arange(1, 1001) / 4)[:400].max() < 1


def test_encoded_documents_keep_their_place_in_the_mix(spark, tmp_path):
    docs = documents(spark, [(i, prose(i, 5 + i)) for i in range(300)], itertools.cycle("aab"))
    mixed = source_mix.mix(docs)
    expected = [r.doc_id for r in mixed.collect()]
    mixed.write.option("maxRecordsPerFile", 40).parquet(str(tmp_path / "mixed"))
    encoded = corpus_pipeline.encode_documents(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert [r.doc_id for r in encoded.orderBy("mix_file", "mix_row").collect()] == expected


def test_personal_data_by_form_and_by_company(spark):
    assert [k for *_, k in personal_data.form_spans("a@b.com_x@y.org 1.2.3.4 300.1.1.1, 4111-1111-1111-1111 +1 (415) 555-2671")] == ["email", "email", "ip", "card", "phone"]
    texts = [(i, f"{prose(i, 12)} Zorblat jo@mail.example {prose(50 + i, 12)}") for i in range(5)]
    texts += [(i, prose(i, 30)) for i in range(5, 40)] + [(40, None), (41, "")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    text = texts[0][1]
    terms = {text[s.start : s.end] for s in found[0] if s.kind in ("general", "remove")}
    assert terms == {"Zorblat"} and found[40] == found[41] == [] == found[7]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents(spark, texts)).collect()}
    assert "[EMAIL]" in clean[0] and "Zorblat" not in clean[0] and clean[7] == texts[7][1] and clean[40] is None


def test_telling_terms_are_marked_in_the_whole_text(spark):
    # Names and addresses are made up for this test.
    texts = [(i, f"Quibbly {prose(i, 40)} Zorblat jo@mail.example {prose(50 + i, 40)} zorblat") for i in range(5)]
    texts += [(i, prose(i, 30)) for i in range(5, 60)] + [(60, f"al@mail.example {prose(60, 9)} al@mail.example {prose(61, 9)} al@mail.example onlyhere")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for i, text in texts[:5]:
        assert [text[s.start : s.end] for s in found[i] if s.kind == "remove"] == ["Quibbly", "Zorblat", "zorblat"]
    assert "onlyhere" not in [texts[60][1][s.start : s.end] for s in found[60]]
    clean = personal_data.sanitise(documents(spark, texts)).where("doc_id < 5").toPandas().text
    assert not clean.str.contains("zorblat|quibbly", case=False).any()


def test_token_ids_round_trip(spark):
    texts = [(0, None), (1, ""), (2, "  two  spaces "), (3, "日本 <s> é\n\t😀"), (4, prose(4, 3000))]
    encoded = sentencepiece_codec.encode(documents(spark, texts))
    assert {r.doc_id: r.text for r in sentencepiece_codec.decode(encoded).collect()} == dict(texts)
    with open(sentencepiece_codec.default_model(), "rb") as f:
        original = sentencepiece_codec.sentencepiece.SentencePieceProcessor(model_proto=f.read())
    assert all(r.token_ids == original.encode(dict(texts)[r.doc_id]) for r in encoded.where("doc_id > 0").collect())


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_agrees_with_labels(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality.document_quality(spark, tables).join(labels, "doc_id").toPandas()
    assert rows[rows.quality == 1].accepted.mean() > 0.98
    assert rows[rows.quality == 0].accepted.mean() < 0.3
    odd = documents(spark, [(0, None), (1, ""), (2, prose(1, 40))])
    assert quality.keep_good_documents(odd).columns == odd.columns
    assert quality.keep_good_documents(odd.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark, tables):
    rows = toxicity.toxicity(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert rows[rows.toxic == 1].predicted.mean() > 0.6
    assert rows[rows.toxic == 0].predicted.mean() < 0.02
    reader = toxicity.Reader(toxicity._letter_model(spark.createDataFrame([("you stupid idiot moron",)] * 9, "text string")))
    assert [reader.restore(t) for t in ("1d10t", "i d i o t", "stuuupid m0r0n", "4 idiot")] == ["idiot", "idiot", "stupid moron", "4 idiot"]


def test_endless_strings_take_little_time():
    """Letters, digits and signs without an end are made up for this test, as are the disguised words."""
    letters = toxicity._log_probabilities(9 * toxicity._triples("you stupid idiot moron are an idiot"))
    reader = toxicity.Reader(letters)
    assert reader.restore("id" + 38 * "i" + "ot") == "idiot"
    assert "idiot" in reader.restore(" ".join("you are an idiot you stupid moron".replace(" ", "")))
    started = time.monotonic()
    n = 100_000
    for text in ("ab" * n, "a" + "1" * n, "1" * n, "a1" * n, "a " * n, "@" * n, "+" * n, "0" * n + ".0.0.1", "1-" * n, "+1" + " " * n, "a@" * n, "." * n):
        reader.restore(text)
        personal_data.form_spans(text)
    assert time.monotonic() - started < 60
    assert personal_data.form_spans("0" * n + ".0.0.1") == [(0, n + 6, "ip")]


def test_likelihood_counts_words_and_prefers_prose(spark):
    texts = [(i, "the cat sat on the mat") for i in range(30)] + [(30, None), (31, "mat cat the on sat the"), (32, "zz")]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id >= 30 AS held_out")
    rows = {r.doc_id: r for r in text_likelihood.score_likelihood(docs).collect()}
    n, v = 30 * 7, 6
    part = lambda c: np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
    assert rows[0].train_tokens == n and rows[32].n_known == 1 and rows[32].n_tokens == 2
    assert rows[31].base_score == pytest.approx(2 * part(60) + 5 * part(30))
    assert rows[30].base_score == pytest.approx(part(30))
    assert rows[0].score > rows[31].score


def test_frequent_words_are_counted_without_gathering_them(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "FREQUENT_WORDS", 8)
    texts = [(i, f"the word{i % 50} the held" if i % 5 else "the held held") for i in range(400)] + [(400, None), (401, "new")]
    docs = documents(spark, texts).selectExpr("doc_id AS row_key", "coalesce(text, '') AS text", "doc_id % 5 = 0 AS held_out")
    words = {i: (t or "").split() for i, t in texts}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    scored = docs.selectExpr("size(filter(split(text, ' '), w -> w != '')) + 1 AS n_tokens")
    found = {r.row_key: r for r in text_likelihood._word_sums(docs, scored).collect()}
    assert found.pop(None).n_distinct == len(counts)
    for i, r in found.items():
        assert r.log_sum == pytest.approx(sum(np.log10(counts[w] + 0.5) for w in words[i])) and r.n_seen == sum(counts[w] > 0 for w in words[i])
    frequent, learnt = text_likelihood._frequent_words(docs, 1800)
    assert sorted(learnt) == [counts["held"], counts["the"]]
    sent = text_likelihood._deal_rare_words(docs, frequent, 2).selectExpr("sum(length(hashes)) / 8 AS n").first().n
    assert sent == sum(w not in ("the", "held") for ws in words.values() for w in ws)


def test_likelihood_learns_from_every_document(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "FIRST_DOCUMENTS", 5)
    texts = [(i, f"{prose(i, 20)} zebra") for i in range(200)] + [(200, "zebra zebra zebra"), (201, "quartz quartz quartz")]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id >= 200 AS held_out")
    ranks = text_likelihood._read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = text_likelihood._encode(docs.selectExpr("*", "xxhash64(doc_id) AS row_key"), ranks)
    n_ids = max(ranks.values()) + 1
    ids = [text_likelihood._ids(text_likelihood._encoder(ranks), t) for _, t in texts[:200]]
    counts = text_likelihood._subword_counts(encoded.where("NOT held_out"), n_ids)
    assert counts.tolist() == np.bincount(np.concatenate([*ids, np.full(200, n_ids)]), minlength=n_ids + 1).tolist()
    read_all = text_likelihood._fit_model(encoded, n_ids)
    monkeypatch.setattr(text_likelihood, "ROUNDS", 0)
    started = text_likelihood._fit_model(encoded, n_ids)
    likely = lambda parts: text_likelihood.AttentionModel(parts).log10_probabilities(ids).sum()
    assert likely(read_all) > likely(started)


def test_attention_model_learns_from_few_windows_at_a_time(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 300, n) for n in (0, 1, 15, 16, 500, 90)]
    counts = np.bincount(np.concatenate([*texts, np.full(6, 300)]), minlength=301)
    model = attention_model.AttentionModel.fit(texts, counts, steps=20)
    x, y, wanted, _ = model._windows(texts)
    classes = model.parts["classes"][y]
    monkeypatch.setattr(attention_model, "_WINDOWS_AT_ONCE", len(x))
    at_once = model._slopes(x, classes, wanted)
    sizes, forward = [], model._forward
    monkeypatch.setattr(model, "_forward", lambda part: sizes.append(len(part)) or forward(part))
    monkeypatch.setattr(attention_model, "_WINDOWS_AT_ONCE", 8)
    in_parts = model._slopes(x, classes, wanted)
    assert max(sizes) == 8 and sum(sizes) == len(x)

    def loss():
        z = forward(x)[-1].astype(float)
        chosen = z[np.arange(len(z)), classes.ravel()] - np.log(np.exp(z).sum(axis=1))
        return -chosen[wanted.ravel()].mean()

    for name, slope in at_once.items():
        assert in_parts[name] == pytest.approx(slope, abs=1e-6)
        place, moved = np.unravel_index(np.abs(slope).argmax(), slope.shape), model.parts[name]
        before = moved[place]
        moved[place] = before + 0.01
        higher = loss()
        moved[place] = before - 0.01
        assert (higher - loss()) / 0.02 == pytest.approx(slope[place], rel=0.02)
        moved[place] = before


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], "vec_id long, embedding array<float>, label int, same string")


def test_vector_search_and_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.1 * rng.standard_normal(16)).tolist(), i % 40 % 3) for i in range(600)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, rows[0][1], 0), (604, rows[0][1], None)]
    x = {i: np.float32(v).astype(float) for i, v, _ in rows if v and np.isfinite(v).all()}
    label = {i: k for i, _, k in rows}
    table = vectors(spark, rows)
    found = [(r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.search(table.where("vec_id % 100 = 0"), table).collect()]
    whole = {i: np.floor(1024 * v).astype(int) for i, v in x.items()}
    expected = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(found) == sorted(expected)
    unit = {i: v / np.linalg.norm(v) for i, v in x.items() if v.any() and label[i] is not None}
    links = {i: sum(j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93 for j in unit) for i in unit}
    got = {r.vec_id: r.n_links for r in vector_duplicates.link_similar_vectors(table).collect()}
    assert got == {i: links.get(i, 0) for i in label}


def test_words_split_only_at_ascii_white_space():
    texts = ["A b\x0bc", None, "x y z", "a B c"]
    found = [w.tolist() for w in WordHasher().documents(texts)]
    assert [len(w) for w in found] == [3, 0, 2, 3] and found[0] == found[3]


def test_texts_with_a_frequent_passage_are_not_compared_in_pairs(spark, monkeypatch):
    """Made-up texts that share most of their words, each with changes of its own."""
    rng = random.Random(5)
    base = prose(77, 150).split()
    texts = [" ".join(base)]
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(5, 145, 10), 1 if i % 2 else 7):
            words[at] = f"own{i}x{at}"
        texts.append(" ".join(words))
    compared = []
    verified = shingle_join._verified
    monkeypatch.setattr(shingle_join, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    found = shingle_join.link_similar_documents(documents(spark, enumerate(texts))).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i % 2 else 0 for i in range(151)}
    assert sum(compared) < 4 * len(texts)


def test_texts_stay_where_they_are_when_shingles_are_counted(spark, monkeypatch):
    """Tables too large to broadcast must not make Spark shuffle whole texts."""
    read = []
    counted = shingle_join._shared_shingles
    monkeypatch.setattr(shingle_join, "_shared_shingles", lambda texts, *rest: read.append(texts) or counted(texts, *rest))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = documents(spark, [(i, prose(i % 30, 60)) for i in range(40)])
        found = {r.doc_id: r.component_id for r in shingle_join.link_similar_documents(docs).collect()}
        plans = [t._jdf.queryExecution().toString() for t in read]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {i: i % 30 for i in range(40)}
    assert len(plans) == 2 and not any("Exchange" in p for p in plans)


def test_marked_rows_are_found_again(spark):
    keys = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 3000)
    rows = spark.createDataFrame([(int(k),) for k in keys[:1000]], "row_key long")
    found = shingle_join._marked(pa.record_batch({"row_key": keys}), shingle_join._row_bits(rows, 1000))
    found = found.column(0).to_pylist()
    assert found[:1000] == keys[:1000].tolist() and len(found) < 1100


def test_workers_keep_no_words_after_encoding(spark):
    sentencepiece_codec.encode(documents(spark, [(i, prose(i, 50)) for i in range(80)])).collect()
    model = sentencepiece_codec._read(sentencepiece_codec.default_model())

    def kept(batches):
        for batch in batches:
            n = sentencepiece_codec._encoders(model)[0]._bytes
            yield pa.RecordBatch.from_arrays([pa.array([n] * batch.num_rows, pa.int64())], ["n"])

    assert {r.n for r in spark.range(0, 16, 1, 16).mapInArrow(kept, "n long").collect()} == {0}


def test_only_lines_with_a_close_one_carry_their_places(spark, monkeypatch):
    rows = {}
    kind = type(spark.range(1))
    checkpoint = kind.checkpoint

    def noted(table, *args):
        table = checkpoint(table, *args)
        if {"variant", "first"} <= set(table.columns):
            rows[tuple(table.columns)] = table.count()
        return table

    monkeypatch.setattr(kind, "checkpoint", noted)
    # Equal halves make these lines candidates; only the last two are one word apart.
    docs = documents(spark, [(1, "a b c d e f g h"), (2, "a b c d p q r s"), (3, "k l m n o t u v"), (4, "k l m n o t u w")])
    assert [(r.doc_id, r.kept_doc_id) for r in line_dedup.find_repeated_lines(docs).collect()] == [(4, 3)]
    assert list(rows.values()) == [2]
