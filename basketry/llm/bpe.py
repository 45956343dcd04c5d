"""Byte-level byte-pair encoding and decoding with a published vocabulary.

A text is cut into pieces (words with their leading space, numbers, punctuation, white space), each piece
starts as one symbol per byte, and the pair of neighbours with the lowest merge rank is joined until none
is left. Candidate pairs wait in a priority queue over a doubly linked list of symbols; an entry whose
symbols have meanwhile been merged away is skipped. Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .frames import map_column

#: The split pattern that this family of vocabularies is defined with.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_PIECES = 1 << 18
CACHED_LENGTH = 64


def printable_bytes() -> dict[int, str]:
    """The character that stands for each byte in a vocabulary file: printable bytes stand for
    themselves, the others for the characters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceIds(dict):
    """Piece to its ids as packed 32-bit integers; a missing piece is encoded and, if short, kept."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece.encode()), np.int32).tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class BytePairEncoder:
    """Encoder and decoder for the JSON text of a byte-level BPE tokenizer file."""

    def __init__(self, description: str):
        spec = json.loads(description)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("only byte-level BPE files without normalizer and prefix space are supported")
        byte_of = {c: b for b, c in printable_bytes().items()}
        vocabulary = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for token, i in vocabulary.items():
            self.strings[i] = bytes(byte_of[c] for c in token)
        for token, i in added.items():
            self.strings[i] = token.encode()
        self.of_byte = [vocabulary[c] for _, c in sorted(printable_bytes().items())]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = {token: np.array([i], np.int32).tobytes() for token, i in added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.pieces = PieceIds(self.encode_piece)

    def encode_piece(self, piece: bytes) -> list[int]:
        symbols: list[int] = [self.of_byte[b] for b in piece]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges, queue = self.merges, []
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                queue.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, joined = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j == n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = joined, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((joined, symbols[k])):
                    heapq.heappush(queue, (found[0], i, joined, symbols[k], found[1]))
            p = before[i]
            if p >= 0 and (found := merges.get((symbols[p], joined))):
                heapq.heappush(queue, (found[0], p, symbols[p], joined, found[1]))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as packed 32-bit integers; added tokens in the text get their own ids."""
        if self.cut is None or not self.cut.search(text):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        return b"".join(self.added[part] if part in self.added else b"".join(map(self.pieces.__getitem__, PIECES.findall(part))) for part in self.cut.split(text))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(description: str) -> BytePairEncoder:
    """The encoder for a tokenizer file's text, built once per process."""
    return BytePairEncoder(description)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids)`` for every row of ``docs``: the token ids of its whole text. A null or empty text has
    no ids; repeated rows are encoded each. The tokenizer file (of fixed size) is read once on the driver
    and broadcast."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(column: pa.Array) -> list:
        encode = encoder(shared.value).encode
        packed = [encode(text.as_py() or "") for text in column]
        lengths = np.array([len(x) // 4 for x in packed])
        offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        return [pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))]

    return map_column(docs, text_column, [id_column], "ids array<int>", compute)


def decode_ids(tokens: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id", "ids"), ids_column: str = "ids") -> DataFrame:
    """The ``keep`` columns and ``decoded``, the text of every row's ids (null ids: an empty text)."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = tokens.sparkSession.sparkContext.broadcast(file.read())

    def compute(column: pa.Array) -> list:
        decode = encoder(shared.value).decode
        return [[decode(row.values.to_numpy()) if row.is_valid else "" for row in column]]

    return map_column(tokens, ids_column, keep, "decoded string", compute)
