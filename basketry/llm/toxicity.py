"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term. A factorization machine also gives every term a short vector
and adds the dot product of each pair of terms present, so a pair such as an insult and the mention of a
group can count for more than its two parts. The sum over all pairs costs no more than the linear part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_column
from .words import NOT_ALPHANUMERIC, find_words, slices

TERM_BITS = 22
#: Besides whole words, their first bytes count as terms, so that inflected and compound forms share one.
STEM_BYTES = (4, 5)
#: Rows that the model is fitted on at most; also bounds what the driver receives.
MAX_TRAINING_ROWS = 6000


@dataclass
class FactorizationMachine:
    """``terms`` (sorted) have a weight and a vector each; all other terms count for nothing."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, terms: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability per row from its distinct terms (``row`` names the row of each term)."""
        at = np.searchsorted(self.terms, terms)
        known = np.flatnonzero(at < len(self.terms))
        known = known[self.terms[at[known]] == terms[known]]
        at, row = at[known], row[known]
        raw = self.bias + np.bincount(row, self.weights[at], n_rows)
        for v in self.vectors.T:
            raw += 0.5 * (np.bincount(row, v[at], n_rows) ** 2 - np.bincount(row, v[at] ** 2, n_rows))
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def distinct_terms(column: pa.Array):
    """For some megabytes of texts at a time: hashed terms (lower case, letters and digits), each once per
    text, the text each belongs to, and the number of texts."""
    for texts in slices(column):
        words = find_words(texts, NOT_ALPHANUMERIC, fold_case=True, stem_bytes=STEM_BYTES)
        owner = words.text.astype(np.uint64) << np.uint64(TERM_BITS)
        key = np.unique(np.concatenate([owner | (h >> np.uint64(64 - TERM_BITS)) for h in (words.hashes, *words.stems)]))
        yield (key & np.uint64((1 << TERM_BITS) - 1)).astype(np.int32), (key >> np.uint64(TERM_BITS)).astype(np.int64), len(texts)


def fit(
    rows: list[np.ndarray],
    labels: np.ndarray,
    factors: int = 4,
    min_rows: int = 4,
    max_terms: int = 2000,
    epochs: int = 60,
    rate: float = 0.1,
    decay: float = 0.001,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit on the distinct terms of each row by AdaGrad on the log loss. Only the ``max_terms`` terms that
    tell most about the label, of those in ``min_rows`` rows or more, get weights. Both labels weigh the
    same in total, so 0.5 is a fair threshold however rare the positive label is. Without rows of both
    labels the result is a constant."""
    labels = np.asarray(labels, float)
    n = len(labels)
    positive = labels.sum()
    bias = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    nothing = FactorizationMachine(bias, np.zeros(0, np.int32), np.zeros(0), np.zeros((0, factors)))
    if not 0 < positive < n:
        return nothing
    row = np.repeat(np.arange(n), [len(r) for r in rows])
    terms, column = np.unique(np.concatenate(rows), return_inverse=True)
    both = np.bincount(column, labels[row], len(terms))
    count = np.bincount(column, minlength=len(terms))
    expected = count * positive / n
    surprise = np.where(count >= min_rows, (both - expected) ** 2 / (expected * (1 - positive / n) + 1e-9), 0)
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:max_terms])
    chosen = chosen[surprise[chosen] > 4]
    if not len(chosen):
        return nothing
    place = np.full(len(terms), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    row, column = row[used], place[column[used]]
    balance, bias = np.where(labels > 0, n / (2 * positive), n / (2 * (n - positive))), 0.0
    weights, vectors = np.zeros(len(chosen)), np.random.default_rng(seed).normal(0, 0.01, (len(chosen), factors))
    seen_b, seen_w, seen_v = 1e-6, np.full(len(chosen), 1e-6), np.full(vectors.shape, 1e-6)
    for _ in range(epochs):
        sums = np.stack([np.bincount(row, v[column], n) for v in vectors.T], 1)
        squares = sum(np.bincount(row, v[column] ** 2, n) for v in vectors.T)
        raw = bias + np.bincount(row, weights[column], n) + 0.5 * ((sums**2).sum(1) - squares)
        error = balance * (1 / (1 + np.exp(-np.clip(raw, -500, 500))) - labels)
        each = np.bincount(column, error[row], len(chosen))
        slope_w = each / n + decay * weights
        slope_v = np.stack([np.bincount(column, error[row] * s[row], len(chosen)) for s in sums.T], 1)
        slope_v = (slope_v - vectors * each[:, None]) / n + decay * vectors
        slope_b = error.mean()
        seen_b, seen_w, seen_v = seen_b + slope_b**2, seen_w + slope_w**2, seen_v + slope_v**2
        bias -= rate * slope_b / np.sqrt(seen_b)
        weights -= rate * slope_w / np.sqrt(seen_w)
        vectors -= rate * slope_v / np.sqrt(seen_v)
    return FactorizationMachine(float(bias), terms[chosen], weights, vectors)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id so that every run takes
    the same. Rows with a null id or label are ignored. The chosen labels are broadcast: two numbers for
    each of ``max_rows`` rows at most."""
    chosen = (
        labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_rows)
    )
    sample = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id")

    def compute(column: pa.Array) -> list:
        out = []
        for terms, row, n in distinct_terms(column):
            out += np.split(terms, np.searchsorted(row, np.arange(1, n)))
        return [out]

    got = map_column(sample, "_text", ["_id", "_label"], "terms array<int>", compute).toArrow().sort_by([("_id", "ascending"), ("_label", "ascending")])
    terms = [x.values.to_numpy() for x in got["terms"]]
    return fit(terms, got["_label"].to_numpy()) if terms else fit([], np.zeros(0))


def toxicity_scores(
    docs: DataFrame, model: FactorizationMachine, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, score)`` for every row of ``docs``, from its whole text. A null or empty text gets the score
    of a text without known terms; repeated rows are scored each. The model (a few thousand terms) is
    broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list:
        return [np.concatenate([shared.value.scores(*part) for part in distinct_terms(column)])]

    return map_column(docs, text_column, [id_column], "score double", compute)


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = np.concatenate([shared.value.scores(*part) for part in distinct_terms(batch.column(place))])
                yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
