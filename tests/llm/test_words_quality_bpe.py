"""Word hashing, text statistics and tokenization against plain Python. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from basketry.llm import words as words_module
from basketry.llm.bpe import BytePairEncoder, decode_ids, encode_texts
from basketry.llm.quality import CompressionBands, compression_verdict, text_quality
from basketry.llm.words import find_words, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "A b\nA b\n\n \nA b",
    "x " * 5000,
    "é" * 9000 + " end",
    "a b c d a b c e\x0ba b c",
    "# | <tag> & 100% $5 *",
    " no-break\x85next\x1cfield \u3000wide",
    "<|endoftext|> inside <|endoftext|>",
    "naïve 😀 中文 text's isn't 123 ½",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(ODD_TEXTS)] + [(0, None, None, None), (3, "one", "x", 2.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, ids double").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_match_a_regular_expression_in_small_blocks(monkeypatch):
    monkeypatch.setattr(words_module, "BLOCK_BYTES", 7)
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab é\n\t", k=draw.randint(0, 40))) for _ in range(300)]
    seen = {}
    for part in slices(pa.array(texts), slice_bytes=50):
        found = find_words(part)
        bounds = found.bounds(len(part))
        for i in range(len(part)):
            text = part.bytes_of(i).decode()
            own = slice(bounds[i], bounds[i + 1])
            plain = [part.data[a:b].tobytes().decode() for a, b in zip(found.starts[own], found.ends[own])]
            assert plain == WORD.findall(text)
            for word, h in zip(plain, found.hashes[own].tolist()):
                assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


def plain_statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 100 else None
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(words) if inside is None else len(inside),
    )


def test_quality_statistics_match_plain_python(odd_docs):
    rows = text_quality(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(ODD_TEXTS[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_compression_bands_keep_prose_and_reject_loops_and_noise(spark):
    draw = random.Random(1)
    syllables = [a + b for a in "bdfglmnprst" for b in "aeiou"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    vocabulary = [word() for _ in range(2000)]
    prose = lambda n: " ".join(vocabulary[int(2000 * draw.random() ** 3)] for _ in range(n))
    noise = "".join(chr(draw.randrange(0x4E00, 0x9FFF)) + " " * (draw.random() < 0.3) for _ in range(3000))
    half = prose(600) + " the same line again, for ever and ever" * 400
    docs = spark.createDataFrame(
        [(1, prose(60)), (2, prose(400)), (3, prose(8000)), (4, "buy now! " * 300), (5, noise), (6, half)], "doc_id long, text string"
    )
    bands = {r.doc_id: r.in_bands for r in text_quality(docs).collect()}
    assert bands == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_encoding_equals_the_tokenizers_library(tokenizer):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer)
    own = BytePairEncoder(open(tokenizer, encoding="utf-8").read())
    draw = random.Random(3)
    alphabet = ["a", "the", " ", " th", "\n", "\x1c", "\x85", "\u3000", "é", "中", "😀", "'s", "1", "½", "_", "<|endoftext|>"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(draw.choices(alphabet, k=draw.randint(1, 15))) for _ in range(2000)]
    for text in texts:
        ids = np.frombuffer(own.encode(text), np.int32)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert own.decode(ids) == text
    loose = np.array([draw.randrange(50257) for _ in range(500)])
    assert own.decode(loose) == library.decode(loose.tolist(), skip_special_tokens=False)


def test_documents_survive_encoding_and_decoding(odd_docs, tokenizer):
    both = decode_ids(encode_texts(odd_docs, tokenizer), tokenizer).collect()
    assert len(both) == odd_docs.count()
    assert all(r.decoded == (ODD_TEXTS[r.doc_id] or "") for r in both)
    none = encode_texts(odd_docs.limit(0), tokenizer)
    assert none.columns == ["doc_id", "ids"] and none.count() == 0


def test_a_short_last_chunk_counts_by_its_length():
    draw = random.Random(6)
    prose = " ".join("".join(draw.choices("etaoinshr", k=draw.randrange(2, 9))) for _ in range(2000)).encode()
    passes = lambda text: compression_verdict(text, CompressionBands(), zstandard.ZstdCompressor(level=3))[2]
    assert passes(prose[:6000]) and passes(prose[:4096] + b"=" * 100)
    assert not passes(prose[:4096] + b"buy now " * 238)
