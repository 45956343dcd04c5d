"""Words of many texts at once, as arrays of 64-bit hashes and byte positions.

Arrow keeps a column of texts as one run of UTF-8 bytes, so the words of thousands of texts can be
found and hashed with a few array operations instead of one Python object per word. The hash of a word
is a polynomial in its bytes, read off running sums; equal words have equal hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: For operators that hold many arrays with one entry per word.
SMALL_SLICE_BYTES = 1 << 18
BLOCK_BYTES = 1 << 20
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: ASCII characters that are neither letters nor digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
UPPER_TO_LOWER = np.arange(256, dtype=np.uint8)
UPPER_TO_LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES or len(_TABLES["up"]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        _TABLES["up"], _TABLES["down"] = _powers(BASE, size), _powers(INVERSE, size)
    return _TABLES["up"], _TABLES["down"]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Texts:
    """UTF-8 bytes of several texts and where each begins; ``offsets`` has one entry more than texts."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """One entry per word: its hash, its first byte and the byte after it, and the index of its text;
    ``stems`` has one more hash per word for each prefix length asked for."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    stems: tuple[np.ndarray, ...] = ()

    def bounds(self, n_texts: int) -> np.ndarray:
        """Where each text's words begin in the arrays."""
        return np.searchsorted(self.text, np.arange(n_texts + 1))


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column, some megabytes at a time; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + slice_bytes, "right")) - 1)
        hi = min(hi, len(column))
        yield Texts(data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo], lo)
        lo = hi


def find_words(
    texts: Texts, separators: bytes = WHITE_SPACE, fold_case: bool = False, stem_bytes: tuple[int, ...] = ()
) -> Words:
    """Every longest run of bytes that holds no separator and lies in one text.

    A stem hash covers at most the given number of leading bytes; a shorter word is its own stem.

    Works through blocks of about a megabyte that end between words, so one very long text needs no
    more working memory than many short ones.
    """
    between = np.zeros(256, bool)
    between[list(separators)] = True
    data, offsets = texts.data, texts.offsets
    parts, start, total = [], 0, len(data)
    while start < total:
        stop = min(start + BLOCK_BYTES, total)
        while stop < total and not between[data[stop]]:
            edge = offsets[np.searchsorted(offsets, stop)]
            found = np.flatnonzero(between[data[stop : stop + 4096]])
            stop = min(edge, stop + (int(found[0]) if len(found) else 4096), total)
            if stop == edge:
                break
        parts.append(_block(data[start:stop], start, offsets, between, fold_case, stem_bytes))
        start = stop
    if not parts:
        none, no_hash = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return Words(no_hash, none, none, none, (no_hash,) * len(stem_bytes))
    starts, ends, hashes, *stems = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, starts, ends, np.searchsorted(offsets, starts, "right") - 1, tuple(stems))


def _block(data, start, offsets, between, fold_case, stem_bytes):
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    edges = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, start + len(data))] - start
    joined = edges[inside[edges] & inside[edges + 1]]
    begins[joined] = finishes[joined] = True
    s, e = np.flatnonzero(begins), np.flatnonzero(finishes)
    up, down = _tables(len(data) + 1)
    if fold_case:
        data = UPPER_TO_LOWER[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])

    def hashed(end):
        return mix((sums[end] - sums[s]) * down[s] + (end - s).astype(np.uint64))

    return s + start, e + start, hashed(e), *(hashed(np.minimum(e, s + n)) for n in stem_bytes)


def window_hashes(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of one text, and the index of each window's first word."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(m, np.uint64)
    for k in range(n):
        out = mix(out + hashes[k : k + m] + np.uint64(k + 1))
    at = np.flatnonzero(text[:m] == text[n - 1 :])
    return out[at], at
