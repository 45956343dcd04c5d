"""Held-out accuracy of the language and toxicity models on made-up texts, and their odd cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm.language import HIDDEN, ByteTagger, fit_languages, identify_languages, language_totals
from basketry.llm.toxicity import drop_toxic, fit, fit_toxicity, toxicity_scores
from basketry.llm.words import slices

SOUNDS = {"xx": ("ka ti mo su", 11), "yy": ("blen strag üß orp", 12), "zz": ("éla oui çan vré", 13)}


def sentence(draw, language, n):
    parts = SOUNDS[language][0].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n))


def test_gradients_equal_differences():
    model = ByteTagger(["a", "b", "c"])
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    pieces, labels = np.random.default_rng(1).integers(97, 105, (4, 5)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, slopes = model.gradients(pieces, labels)
    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        value, losses = weight[at], []
        for step in (1e-4, -1e-4):
            weight[at] = value + step
            losses.append(model.gradients(pieces, labels)[0])
        weight[at] = value
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-3)


def read_plainly(model, text, skip=16):
    """Probabilities added up over the bytes of a text but for the first ``skip`` and the last sixteen, read one byte at a time."""
    weights, states = model.weights, {}
    for way in "fb":
        state, out = np.zeros(HIDDEN), []
        for byte in text if way == "f" else text[::-1]:
            x, h = weights[way + "x"][byte], state @ weights[way + "h"]
            update, reset = np.split(1 / (1 + np.exp(-x[: 2 * HIDDEN] - h[: 2 * HIDDEN])), 2)
            state = update * state + (1 - update) * np.tanh(x[2 * HIDDEN :] + reset * h[2 * HIDDEN :])
            out.append(state @ weights[way + "o"])
        states[way] = out if way == "f" else out[::-1]
    raw = np.exp(np.array(states["f"]) + np.array(states["b"]) + weights["b"])
    return (raw / raw.sum(1, keepdims=True))[skip:-16].sum(0)


def test_every_byte_of_a_text_counts_wherever_pieces_begin():
    draw = random.Random(2)
    known = [(lang, sentence(draw, lang, 60).encode()[:48]) for lang in list(SOUNDS) * 100]
    model = ByteTagger(list(SOUNDS)).fit(np.stack([np.frombuffer(t, np.uint8) for _, t in known]), np.tile(np.arange(3), 100), steps=150)
    texts = [" 12, 7! ".join(sentence(draw, lang, 6) for lang in draw.choices(list(SOUNDS), k=n)) for n in (1, 2, 9, 30)] + ["", "x"]
    (packed,) = slices(pa.array(texts))
    found = language_totals(model, packed)
    for text, got in zip(texts, found):
        size = len(text.encode())
        assert got.sum() == pytest.approx(size, abs=1e-3 * size)
        padded = b" " * 16 + text.encode() + b" " * 144
        parts = [read_plainly(model, padded[at : at + 160]) for at in range(0, size - 127, 128)]
        if rest := size % 128:
            # The last piece: its own bytes, then the spaces after the text, which don't count.
            begin = size - rest
            whole = read_plainly(model, padded[begin : begin + 160])
            parts.append(whole - read_plainly(model, padded[begin : begin + 160], skip=16 + rest))
        assert got == pytest.approx(sum(parts, np.zeros(3)), abs=1e-3 * size)
    alone = [language_totals(model, next(slices(pa.array([t]))))[0] for t in texts if t]
    assert np.allclose(alone, found[[0, 1, 2, 3, 5]], atol=1e-2)


def test_languages_of_held_out_texts(spark):
    draw = random.Random(8)
    rows = [(i, sentence(draw, lang, draw.randint(3, 60)), lang, 0.5) for i, lang in enumerate(list(SOUNDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = fit_languages(docs.where("doc_id < 120"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows[120:]]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — 3!"), (4, "ka" * 50000), (None, "üß")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(odd, model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[4][0] == "xx" and found[None][0] == "yy" and 0 < found[4][1] <= 1
    assert fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(odd, None).collect()} == {"und"}


def test_pairs_of_terms_count_beyond_their_parts():
    draw = np.random.default_rng(6)
    rows = [np.unique(np.append(draw.integers(10, 60, 8), np.flatnonzero(draw.random(2) < 0.5))).astype(np.int32) for _ in range(3000)]
    labels = np.array([float({0, 1} <= set(r.tolist())) for r in rows])
    model = fit(rows[:2000], labels[:2000], epochs=300)
    test = rows[2000:]
    scores = model.scores(np.concatenate(test), np.repeat(np.arange(1000), [len(r) for r in test]), 1000)
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.98


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(4)
    rows = []
    for i in range(600):
        words = sentence(draw, "xx", 40).split()
        if i % 6 == 0:
            words[draw.randrange(40)] = draw.choice(["vilegrunt", "Vilegrunts!", "mudsnout"])
        rows.append((i, " ".join(words), 9.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    found = {r.doc_id: r.score for r in toxicity_scores(docs, model).collect()}
    assert all((found[i] >= 0.5) == (i % 6 == 0) for i in range(400, 600))
    assert drop_toxic(docs, model).count() == 500
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity_scores(odd, model).collect()) and drop_toxic(odd, model).count() == 3
    constant = fit_toxicity(docs, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in toxicity_scores(odd, constant).collect())
