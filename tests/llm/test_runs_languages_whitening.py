"""Run detection, language identification and whitening on small tables made up for these tests."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from thermograph.llm import language_id, periodic_runs, whitening


def runs_by_trying_all_periods(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        same = [words[i] == words[i + period] for i in range(n - period)]
        for equal, places in itertools.groupby(range(len(same)), key=same.__getitem__):
            places = list(places)
            start, length = places[0], len(places) + period
            stretch = words[start : start + length]
            smallest = all(any(a != b for a, b in zip(stretch, stretch[p:])) for p in range(1, period))
            if equal and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng: random.Random) -> list[str]:
    different = rng.choice([1, 2, 3, 40])
    words = [f"w{rng.randrange(different)}" for _ in range(rng.choice([0, 1, 5, 6, 7, 30, 150]))]
    for _ in range(rng.randint(0, 3)):
        if len(words) > 8:
            start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 3)
            for i in range(start, rng.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_a_trial_of_all_periods(spark):
    rng = random.Random(7)
    texts = {i: repetitive_words(rng) for i in range(1200)}
    rows = [(i, rng.choice([" ", "\n", " \t\x0b"]).join(w), "x") for i, w in texts.items()]
    docs = spark.createDataFrame([*rows, (5000, None, "x"), rows[7]], "doc_id int, text string, runs string")
    found = periodic_runs.find_runs(docs).collect()
    assert len(found) == 1202
    total = 0
    for r in found:
        words = texts.get(r.doc_id, [])
        expected = runs_by_trying_all_periods(words)
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == expected and r.n_words == len(words)
        assert r.collapsed == (None if r.doc_id == 5000 else " ".join(w for i, w in enumerate(words) if i not in repeated))
        total += len(expected)
    assert total > 200


def test_runs_of_very_long_texts(spark):
    rng = random.Random(8)
    start = [str(rng.random()) for _ in range(1000)]
    texts = [(1, " ".join(["a"] * 400_000)), (2, " ".join(start * 150)), (3, "x" * 2_000_000), (4, "a a a a a A")]
    found = {r.doc_id: r for r in periodic_runs.strongest_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [found[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 0, 400_000, 1, 400_000_000]
    assert [found[2][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 0, 150_000, 1000, 150_000]
    assert found[3].n_runs == found[4].n_runs == 0 and found[3].start is None
    assert periodic_runs.strongest_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_wavelet_tree_finds_the_next_number():
    values = np.random.default_rng(1).permutation(500)
    low, high = np.random.default_rng(2).integers(0, 500, (2, 300))
    low, high = np.minimum(low, high), np.maximum(low, high) + 1
    own = values[low]
    found = periodic_runs.WaveletTree(values).next_above(low, high, own)
    for a, b, v, f in zip(low, high, own, found, strict=True):
        above = [x for x in values[a:b] if x > v]
        assert f == min(above) if above else f > 500


def test_languages_of_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = language_id.document_languages(spark, tables).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").toPandas()
    assert len(rows) > 200 and (rows.lang_pred == rows.lang).mean() > 0.98
    assert rows.score.between(0, 1).all()


def test_languages_of_odd_texts(spark):
    texts = [(1, "der die das und " * 9, "de"), (2, "the of and to in " * 9, "en"), (3, "nichts", None), (4, None, "fr")] * 20
    labelled = spark.createDataFrame(texts, "doc_id int, text string, lang string")
    odd = [(1, None), (1, None), (2, ""), (3, "12 + 3!"), (4, "the and of the " * 20_000), (5, "das und die das"), (6, "é")]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in odd], "doc_id int, text string, lang string, score double")
    found = [(r.doc_id, r.lang_pred) for r in language_id.identify_languages(docs, labelled).orderBy("doc_id").collect()]
    assert found[:5] == [(1, "und"), (1, "und"), (2, "und"), (3, "und"), (4, "en")] and found[5] == (5, "de") and found[6][1] in ("de", "en")
    unlearnt = language_id.identify_languages(docs, labelled.where("lang IS NULL")).collect()
    assert {(r.lang_pred, r.score) for r in unlearnt} == {("und", 0.0)}
    assert language_id.identify_languages(docs.limit(0), labelled).count() == 0


def test_gradients_of_the_language_network():
    rng = np.random.default_rng(0)
    data, language = rng.integers(0, 4, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    network = language_id.Network.untrained(["a", "b", "c"])

    def loss(weights: np.ndarray) -> float:
        changed = language_id.Network(network.names, weights)
        p = changed._probabilities([changed._read(side, data) for side in (0, 1)])
        return -np.log(p[language, :, np.arange(5)]).mean()

    slope = network._slope(data, language)
    for i in np.argsort(-np.abs(slope))[:60:4]:
        step = np.zeros_like(slope)
        step[i] = 0.01
        assert slope[i] == pytest.approx((loss(network.weights + step) - loss(network.weights - step)) / 0.02, abs=2e-4)


def test_whitening_matches_a_direct_solution(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((500, 40)) @ rng.standard_normal((40, 40)) + 3
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [float("nan")] * 40, 1), (902, [1.0, None], 1), (903, [float("inf")], 1), (904, [], 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id int, embedding array<double>, component int")
    found = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 500 * 32 and set(found.n) == {500} and found.identity_error.max() < 1e-9

    x = np.floor(64 * vectors).astype(int)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 500)
    expected = (centred @ directions / np.sqrt(values))[:, ::-1][:, :32]
    got = found.whitened.to_numpy().reshape(500, 32)
    assert np.abs(got - expected * np.sign((got * expected).sum(axis=0))).max() < 1e-8
    assert np.allclose(found.explained[:32], values[::-1][:32] / values.sum(), rtol=1e-9)
    assert (found.deviation.to_numpy().reshape(500, 32).T == ((500 * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()


def test_whitening_of_tables_without_variance(spark):
    schema = "vec_id int, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    # Shorter vectors end in zeros; one direction varies here.
    found = whitening.whiten(spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0]), (2, [3.0])], schema)).toPandas()
    assert len(found) == 3 and set(found.component) == {1} and np.allclose(found.explained, 1)


def test_exact_deviations_beyond_double_precision():
    x = np.array([[2**40, 1], [2**40 + 1, -5]])
    sums = [int(s) for s in x.sum(axis=0)]
    assert whitening._deviations(x, 2, sums) == [1 + 36, 1 + 36]
    assert whitening._deviations(np.array([[2**50], [0]]), 2, [2**50]) == [None, None]


@pytest.mark.parametrize("kind", ["spread", "equal", "groups", "split", "single"])
def test_leading_eigenvectors(kind):
    rng = np.random.default_rng(6)
    a = rng.standard_normal((30, 60))
    turn = np.linalg.qr(a[:, :30])[0]
    matrix = {
        "spread": a @ a.T,
        "equal": 3 * np.eye(30),
        "groups": turn @ np.diag([5.0] * 9 + [2.0] * 21) @ turn.T,
        "split": np.kron(np.eye(10), [[2.0, 1, 0], [1, 2, 0], [0, 0, 3]]),
        "single": np.array([[4.0]]),
    }[kind]
    values, vectors = whitening.leading_eigenvectors(matrix, 20)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:20], atol=1e-12 * values[0])
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_empty_batches():
    assert len(periodic_runs.word_runs(np.zeros(0, int), np.array([0]))[0]) == 0
    batch = pa.record_batch({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    assert list(periodic_runs._read(iter([batch]))) == []
