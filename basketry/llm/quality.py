"""Text statistics and compression bands that tell ordinary prose from repetitive or random text.

Natural language compresses within a narrow range that rises slowly with length. A text far above it
repeats itself; a text far below it is noise (keys, encoded data). Both the whole text and fixed chunks
of it are compressed, so a long article with a spammed tail is seen as well as one that loops throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_column
from .words import Texts, find_words, slices, window_hashes

SYMBOLS = b"[#*$%&|<>]"
MARKS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class CompressionBands:
    """Allowed ratio of plain to compressed size. ``whole`` and ``chunk`` list (bytes below which the
    band applies, lowest ratio, highest ratio), shortest first; the last band has no upper length.
    A text is rejected if its own ratio leaves its band or more than ``max_outside`` of its chunks do. A last
    chunk under half the full length counts by its length, so that a short tail alone decides nothing."""

    level: int = 3
    chunk_bytes: int = 4096
    max_outside: float = 0.25
    whole: tuple[tuple[float, float, float], ...] = (
        (256, 0.0, 3.0),
        (1024, 1.1, 3.5),
        (4096, 1.3, 4.0),
        (65536, 1.4, 4.5),
        (float("inf"), 1.4, 6.0),
    )
    chunk: tuple[tuple[float, float, float], ...] = ((1024, 0.0, 4.0), (float("inf"), 1.25, 4.5))


def in_band(bands, size: int, ratio: float) -> bool:
    low, high = next((low, high) for below, low, high in bands if size < below)
    return low <= ratio <= high


def compression_verdict(text: bytes, bands: CompressionBands, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """The whole text's ratio, the share of chunks outside their band, and whether the text passes.
    An empty text has ratio 1 and passes."""
    if not text:
        return 1.0, 0.0, True
    ratio = len(text) / len(packer.compress(text))
    chunks = [text[i : i + bands.chunk_bytes] for i in range(0, len(text), bands.chunk_bytes)]
    weights = [1.0] * len(chunks)
    if len(chunks) > 1 and len(chunks[-1]) < bands.chunk_bytes // 2:
        weights[-1] = len(chunks[-1]) / bands.chunk_bytes
    outside = sum(w for w, c in zip(weights, chunks) if not in_band(bands.chunk, len(c), len(c) / len(packer.compress(c)))) / sum(weights)
    return ratio, outside, in_band(bands.whole, len(text), ratio) and outside <= bands.max_outside


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\x0b\f\r")]
    return len(lines) - len(set(lines))


def _counts(texts: Texts) -> list[np.ndarray]:
    """Words, code points in words, symbols, and words inside a repeated window, of each text."""
    n = len(texts)
    words = find_words(texts)
    leads = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=leads[1:])
    chars = np.bincount(words.text, leads[words.ends] - leads[words.starts], n)
    marks = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(np.isin(texts.data, np.frombuffer(MARKS, np.uint8)), out=marks[1:])
    windows, at = window_hashes(words.hashes, words.text, REPEAT_WINDOW)
    owner = words.text[at]
    order = np.lexsort((windows, owner))
    same = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    covered = np.zeros(len(words.hashes), bool)
    for k in range(REPEAT_WINDOW):
        covered[at[twice] + k] = True
    return [
        np.bincount(words.text, minlength=n),
        chars.astype(np.int64),
        marks[texts.offsets[1:]] - marks[texts.offsets[:-1]],
        np.bincount(words.text[covered], minlength=n),
    ]


def text_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """One row per row of ``docs``: its id, the counts the base rules use, the compression figures and
    the verdicts.

    Words are runs without ASCII white space. ``base_failed`` marks texts under 50 words or with over
    half of their words in three-word windows that occur more than once. ``kept`` is true for texts that
    pass both the base rules and the compression bands. A null text counts as empty: no words, so it
    fails the base rules. Repeated ids give repeated rows."""

    def compute(column: pa.Array) -> list:
        packer = zstandard.ZstdCompressor(level=bands.level)
        counts, lines, verdicts = [], [], []
        for texts in slices(column):
            counts.append(_counts(texts))
            for i in range(len(texts)):
                text = texts.bytes_of(i)
                lines.append(repeated_lines(text))
                verdicts.append(compression_verdict(text, bands, packer))
        words, chars, symbols, repeated = (np.concatenate(x) for x in zip(*counts))
        return [words, chars, symbols, np.array(lines), repeated, *(np.array(x) for x in zip(*verdicts))]

    found = map_column(
        docs,
        text_column,
        [id_column],
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "compression_ratio double, chunks_outside double, in_bands boolean",
        compute,
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("in_bands"))
