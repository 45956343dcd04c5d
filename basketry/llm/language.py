"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text forwards and backwards, one byte at a time, spaces and digits included, and gives every
byte position a probability per language; a document's probabilities are the mean over all its positions. It
is trained here in numpy by backpropagation through time.

Texts are read in pieces, many at once. The network enters a piece from either side with the state that it reaches
over the sixteen bytes before, so words cut by a piece's ends are still read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import map_column
from .words import UPPER_TO_LOWER, Texts, slices

HIDDEN = 8
PIECE_BYTES = 128
#: Bytes on either side of a piece that the network reads to reach its state there.
CONTEXT_BYTES = 16
PIECES_AT_ONCE = 1024
MAX_TRAINING_ROWS = 800
WINDOWS_PER_TRAINING_ROW = 24
TRAINING_BYTES = 48
UNDETERMINED = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteTagger:
    """Parameters by name: for each direction ``x`` (bytes to gates), ``h`` (state to gates), ``o`` (state to
    languages), and the bias ``b``. Gates are ordered update, reset, candidate."""

    def __init__(self, languages: list[str], seed: int = 3):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"b": np.zeros(len(languages), np.float32)}
        for way in "fb":
            self.weights[way + "x"] = draw.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
            self.weights[way + "h"] = draw.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
            self.weights[way + "o"] = draw.normal(0, HIDDEN**-0.5, (HIDDEN, len(languages))).astype(np.float32)

    def _run(self, way: str, pieces: np.ndarray, steps: list | None = None) -> list[np.ndarray]:
        """States after each byte, in reading order; ``steps`` receives what each step needs on the way back."""
        split = lambda name: map(np.ascontiguousarray, np.split(self.weights[way + name], [2 * HIDDEN], 1))
        (gates_in, candidate_in), (gates_across, candidate_across) = split("x"), split("h")
        columns = np.ascontiguousarray(pieces.T, np.intp)
        state, states = np.zeros((len(pieces), HIDDEN), np.float32), []
        for column in columns if way == "f" else columns[::-1]:
            gates = sigmoid(gates_in.take(column, 0) + state @ gates_across)
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            h = state @ candidate_across
            candidate = np.tanh(candidate_in.take(column, 0) + reset * h)
            if steps is not None:
                steps.append((column, state, update, reset, h, candidate))
            state = candidate + update * (state - candidate)
            states.append(state)
        return states

    def probabilities(self, pieces: np.ndarray, context: int = 0) -> np.ndarray:
        """For equally long pieces of bytes (rows): probability by row, position and language. The first and last
        ``context`` bytes only lead up to the positions between them."""
        size = pieces.shape[1]
        forwards = np.stack(self._run("f", pieces[:, : size - context])[context:])
        backwards = np.stack(self._run("b", pieces[:, context:])[context:][::-1])
        raw = forwards @ self.weights["fo"] + backwards @ self.weights["bo"] + self.weights["b"]
        raw = np.exp(raw.clip(-40, 40))
        return (raw / (raw @ np.ones((raw.shape[2], 1), raw.dtype))).swapaxes(0, 1)

    def gradients(self, pieces: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over all positions and its gradient, by backpropagation through time."""
        steps = {"f": [], "b": []}
        states = {way: np.stack(self._run(way, pieces, steps[way]), 1) for way in "fb"}
        states["b"] = states["b"][:, ::-1]
        raw = states["f"] @ self.weights["fo"] + states["b"] @ self.weights["bo"] + self.weights["b"]
        raw = np.exp(raw - raw.max(2, keepdims=True))
        error = raw / raw.sum(2, keepdims=True)
        rows = np.arange(len(pieces))
        loss = float(-np.log(error[rows, :, labels] + 1e-9).mean())
        error[rows, :, labels] -= 1
        error /= error.shape[0] * error.shape[1]
        out = {"b": error.sum((0, 1))}
        for way in "fb":
            across = self.weights[way + "h"]
            out[way + "o"] = np.einsum("nth,ntl->hl", states[way], error)
            into, back = np.zeros_like(self.weights[way + "x"]), np.zeros_like(across)
            from_above = error @ self.weights[way + "o"].T
            from_above = from_above if way == "f" else from_above[:, ::-1]
            later = np.zeros((len(pieces), HIDDEN), np.float32)
            for t in range(pieces.shape[1] - 1, -1, -1):
                column, state, update, reset, h, candidate = steps[way][t]
                slope = from_above[:, t] + later
                d_candidate = slope * (1 - update) * (1 - candidate**2)
                d_update = slope * (state - candidate) * update * (1 - update)
                d_reset = d_candidate * h * reset * (1 - reset)
                np.add.at(into, column, np.concatenate([d_update, d_reset, d_candidate], 1))
                d_h = np.concatenate([d_update, d_reset, d_candidate * reset], 1)
                back += state.T @ d_h
                later = slope * update + d_h @ across.T
            out[way + "x"], out[way + "h"] = into, back
        return loss, out

    def fit(self, pieces: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.01, seed: int = 4) -> ByteTagger:
        """Train with Adam on random batches of equally long pieces. A quarter of them are cut to a few bytes among
        spaces, as very short texts look."""
        draw, at = np.random.default_rng(seed), np.arange(pieces.shape[1])
        first = len(at) // 3
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(pieces), batch)
            end = np.where(draw.random(batch) < 0.25, first + draw.integers(2, first + 1, batch), 0)[:, None]
            shown = np.where((end == 0) | ((at >= first) & (at < end)), pieces[chosen], np.uint8(32))
            _, slopes = self.gradients(shown, labels[chosen])
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                self.weights[k] -= (now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def bytes_around(texts: Texts, which: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` bytes for each start, in lower case, from the text that ``which`` names; spaces beyond its ends."""
    at = starts[:, None] + np.arange(size)
    inside = (at >= texts.offsets[which, None]) & (at < texts.offsets[which + 1, None])
    return np.where(inside, UPPER_TO_LOWER[texts.data[at.clip(0, len(texts.data) - 1)]], np.uint8(32))


def language_totals(model: ByteTagger, texts: Texts) -> np.ndarray:
    """The probabilities of each text's languages, added up over all its positions."""
    lengths = np.diff(texts.offsets)
    pieces = -(-lengths // PIECE_BYTES)
    which = np.repeat(np.arange(len(texts)), pieces)
    number = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = texts.offsets[which] + number * PIECE_BYTES
    total = np.zeros((len(texts), len(model.languages)))
    for lo in range(0, len(which), PIECES_AT_ONCE):
        own, begin = which[lo : lo + PIECES_AT_ONCE], starts[lo : lo + PIECES_AT_ONCE]
        around = bytes_around(texts, own, begin - CONTEXT_BYTES, PIECE_BYTES + 2 * CONTEXT_BYTES)
        each = model.probabilities(around, CONTEXT_BYTES)
        each *= (begin[:, None] + np.arange(PIECE_BYTES) < texts.offsets[own + 1, None])[:, :, None]
        np.add.at(total, own, each.sum(1, dtype=np.float64))
    return total


def _has_letter(texts: Texts, i: int) -> bool:
    return any(map(str.isalpha, texts.bytes_of(i).decode("utf-8", "replace")))


def fit_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ByteTagger | None:
    """Train on at most ``max_rows`` documents of each language, picked by a hash of their id:
    ``WINDOWS_PER_TRAINING_ROW`` stretches of each, evenly spread over the text. None without such documents."""
    rows = docs.where(F.col(language_column).isNotNull() & (F.length(text_column) > 0)).select(
        F.col(id_column).alias("_id"), F.col(language_column).alias("_lang"), F.col(text_column).alias("_text")
    )
    place = F.row_number().over(Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id"))
    chosen = rows.select("_id", "_lang").withColumn("_place", place).where(F.col("_place") <= max_rows).select("_id", "_lang").distinct()

    def compute(column: pa.Array) -> list:
        out = []
        for texts in slices(column):
            for i, (a, b) in enumerate(np.lib.stride_tricks.sliding_window_view(texts.offsets, 2)):
                starts = np.unique(np.linspace(a, max(a, b - TRAINING_BYTES), WINDOWS_PER_TRAINING_ROW).astype(int))
                out.append([w.tobytes() for w in bytes_around(texts, np.full(len(starts), i), starts, TRAINING_BYTES)])
        return [out]

    known = F.col("_id").eqNullSafe(F.col("_chosen_id")) & (F.col("_lang") == F.col("_chosen_lang"))
    sample = rows.join(F.broadcast(chosen.toDF("_chosen_id", "_chosen_lang")), known, "left_semi")
    got = map_column(sample, "_text", ["_id", "_lang"], "pieces array<binary>", compute).toArrow()
    pairs = sorted((lang, piece) for lang, pieces in zip(got["_lang"].to_pylist(), got["pieces"].to_pylist()) for piece in pieces)
    if not pairs:
        return None
    languages, labels = np.unique([lang for lang, _ in pairs], return_inverse=True)
    pieces = np.frombuffer(b"".join(piece for _, piece in pairs), np.uint8).reshape(len(pairs), -1)
    return ByteTagger(languages.tolist()).fit(pieces, labels)


def identify_languages(
    docs: DataFrame, model: ByteTagger | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, lang_pred, score)`` for every row of ``docs``: the likeliest language of the whole text and its
    probability. ``und`` with score 0 for a text that is null or has no letter, or without a model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list:
        model = shared.value
        if model is None:
            return [[UNDETERMINED] * len(column), np.zeros(len(column))]
        names, scores = [], []
        for texts in slices(column):
            total, size = language_totals(model, texts), np.diff(texts.offsets)
            ascii_letter = np.zeros(len(texts.data) + 1, np.int64)
            np.cumsum(((texts.data | 32) >= 97) & ((texts.data | 32) <= 122), out=ascii_letter[1:])
            plain = ascii_letter[texts.offsets[1:]] > ascii_letter[texts.offsets[:-1]]
            for i in range(len(texts)):
                if plain[i] or _has_letter(texts, i):
                    best = int(total[i].argmax())
                    names.append(model.languages[best])
                    scores.append(min(1.0, float(total[i, best]) / size[i]))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
        return [names, np.array(scores)]

    return map_column(docs, text_column, [id_column], "lang_pred string, score double", compute)
