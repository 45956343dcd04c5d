"""Remove lines and passages that earlier documents already hold.

Every line of some length is normalised (capitals and white space don't count) and hashed, and the digests of all
documents are grouped: a line stays where it stands first, in the document with the smallest id, and is cut
everywhere else. What was cut is recorded in offsets of the original text.

Passages are also pasted into the middle of lines or broken anew. So every run of as many words as a passage must
have is hashed too. Where a text's run is a repetition its words are cut, so overlapping runs add up to the whole
passage, to the word at both ends. Few runs repeat, so not all of them are compared. A run is marked by the smallest
hash of the short word groups in it. Equal runs have equal marks and neighbouring runs mostly share one, so a text
has far fewer marks than words; only runs whose mark two documents hold are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .frames import key_filter, map_column, passing
from .near_duplicates import stored
from .words import SMALL_SLICE_BYTES, Texts, Words, find_words, mix, slices, window_hashes

MIN_WORDS = 25
MIN_LINE_WORDS = 10


def find_runs(texts: Texts, n: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts``, and for every ``n`` consecutive words of one text the run's hash, its mark and
    the index of its first word."""
    words = find_words(texts, fold_case=True)
    m = len(words.hashes) - n + 1
    if m <= 0:
        return words, np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = -(-n // 3)
    groups, _ = window_hashes(words.hashes, np.zeros(len(words.hashes), np.int8), size)
    runs = np.zeros(m, np.uint64)
    for k in (*range(0, n - size, size), n - size):
        runs = mix(runs + groups[k : k + m] + np.uint64(k + 1))
    low, span, held = groups, 1, n - size + 1
    while 2 * span <= held:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    marks = np.minimum(low[:m], low[held - span : held - span + m])
    at = np.flatnonzero(words.text[:m] == words.text[n - 1 :])
    return words, runs[at], marks[at], at


def find_lines(texts: Texts, words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first word and number of words of every line of at least ``min_words`` words."""
    if not len(words.hashes):
        return words.hashes, words.text, words.text
    breaks = np.append(0, np.cumsum(texts.data == 10))[words.starts]
    first = np.flatnonzero(np.append(True, (np.diff(breaks) > 0) | (np.diff(words.text) > 0)))
    length = np.diff(np.append(first, len(breaks)))
    place = np.arange(len(breaks)) - np.repeat(first, length)
    digests = mix(np.add.reduceat(mix(words.hashes + mix(place.astype(np.uint64) + np.uint64(1))), first) + length.astype(np.uint64))
    long = length >= min_words
    return digests[long], first[long], length[long]


def _distinct(min_words: int, min_line_words: int, wanted: np.ndarray | None = None):
    """Distinct lines and marks of each text; with ``wanted``, the distinct lines whose bit is set there and the runs
    whose mark's bit is."""

    def compute(column: pa.Array) -> list:
        out = []
        for texts in slices(column, SMALL_SLICE_BYTES):
            words, runs, marks, at = find_runs(texts, min_words)
            lines, first, _ = find_lines(texts, words, min_line_words)
            units, keys, owner = np.append(lines, runs), np.append(lines, marks), np.append(words.text[first], words.text[at])
            if wanted is None:
                units = keys
            else:
                found = passing(wanted, keys)
                units, owner = units[found], owner[found]
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(len(texts) + 1))
            out += [np.unique(units[order[a:b]]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
        return [out]

    return compute


def _held_twice(keys: DataFrame, label: str) -> DataFrame:
    """``(_key, _owner)`` of every key that several documents hold, with the smallest of their ids."""
    held = keys.groupBy("_key").agg(F.min("_id").alias("_owner"), F.max("_id").alias("_last"))
    return stored(held.where("_owner < _last").select("_key", "_owner"), label)


def repeated_words(units: np.ndarray, first: np.ndarray, length: np.ndarray, known: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of a text's ``n`` words are in units that earlier texts hold, in units that stand earlier in this text,
    and in the first occurrence of the latter. A unit covers ``length`` words from ``first``."""
    found, at, place, times = np.unique(units.view(np.int64), return_index=True, return_inverse=True, return_counts=True)
    old = np.isin(found, known)
    once = np.zeros(len(units), bool)
    once[at] = True
    again = (times > 1) & ~old
    covered = []
    for which in (old[place], again[place] & ~once, again[place] & once):
        steps = np.bincount(first[which], minlength=n + 1) - np.bincount((first + length)[which], minlength=n + 1)
        covered.append(np.cumsum(steps)[:n] > 0)
    return tuple(covered)


def cut_passages(texts: Texts, known: list[np.ndarray], min_words: int, min_line_words: int) -> Iterator[tuple[str, list[dict]]]:
    """Each text without its repeated lines and passages, and their places as code point offsets.
    ``known`` has the hashes of the lines and runs that earlier texts hold. One that occurs again in its own text
    counts as repeated too, but the words of its first occurrence stay."""
    words, runs, _, at = find_runs(texts, min_words)
    lines, first, length = find_lines(texts, words, min_line_words)
    bounds, by_run, by_line = words.bounds(len(texts)), *(np.searchsorted(words.text[x], np.arange(len(texts) + 1)) for x in (at, first))
    for i in range(len(texts)):
        low, n = bounds[i], bounds[i + 1] - bounds[i]
        r, l = slice(by_run[i], by_run[i + 1]), slice(by_line[i], by_line[i + 1])
        if not len(known[i]) and all(len(np.unique(units)) == len(units) for units in (runs[r], lines[l])):
            yield texts.bytes_of(i).decode("utf-8", "replace"), []
            continue
        covered = [
            repeated_words(runs[r], at[r] - low, np.full(r.stop - r.start, min_words), known[i], n),
            repeated_words(lines[l], first[l] - low, length[l], known[i], n),
        ]
        old, again, kept_once = (a | b for a, b in zip(*covered))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], old | (again & ~kept_once), [False]]).astype(np.int8)))
        text, spans, kept, end = texts.bytes_of(i), [], [], 0
        for a, b in zip(edges[::2] + low, edges[1::2] + low - 1):
            start, stop = int(words.starts[a] - texts.offsets[i]), int(words.ends[b] - texts.offsets[i])
            spans.append((start, stop))
            kept.append(text[end:start])
            end = stop
        points = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) if spans else None
        count = lambda x: int(points[x - 1]) if x else 0
        yield b"".join([*kept, text[end:]]).decode("utf-8", "replace"), [{"start": count(a), "end": count(b)} for a, b in spans]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_line_words: int = MIN_LINE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with repeated lines and passages cut from the text, and a column ``removed`` (replacing one of that
    name) that lists their places as ``(start, end)`` in code points of the original text.

    A line or passage stays in the document with the smallest id, at its first place there. Lines of fewer than
    ``min_line_words`` words and passages of fewer than ``min_words`` stay everywhere. A null text stays null, with nothing removed. Rows
    without an id are compared within themselves only. Rows that share an id count as one document to
    others, so exact repeats of a row keep the same text."""

    def keys(compute) -> DataFrame:
        found = map_column(docs.where(F.col(id_column).isNotNull()), text_column, [id_column], "keys array<long>", compute)
        return found.select(F.col(id_column).alias("_id"), F.explode("keys").alias("_key"))

    shared = docs.sparkSession.sparkContext.broadcast(key_filter(_held_twice(keys(_distinct(min_words, min_line_words)), "shared-marks")))
    runs = keys(lambda column: _distinct(min_words, min_line_words, shared.value)(column))
    repeated = runs.join(_held_twice(runs, "repeated-runs"), "_key").where("_owner < _id")
    repeated = stored(repeated.groupBy("_id").agg(F.collect_set("_key").alias("_known")), "runs-by-document")
    columns = [c for c in docs.columns if c != "removed"]
    # Numbered names, so that no column of ``docs`` can clash with those of the join.
    numbered = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    joined = numbered.join(repeated, F.col(f"c{columns.index(id_column)}") == F.col("_id"), "left").drop("_id")
    spans = StructType.fromDDL("removed array<struct<start: long, end: long>>")
    schema = StructType([docs.schema[c] for c in columns] + spans.fields)
    place = columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema).types
        for batch in batches:
            for texts in slices(batch.column(place), SMALL_SLICE_BYTES):
                part = batch.slice(texts.first, len(texts))
                known = [x.values.to_numpy() if x.is_valid else np.zeros(0, np.int64) for x in part.column(len(columns))]
                done = list(cut_passages(texts, known, min_words, min_line_words))
                out = list(part.columns)
                out[place] = pa.array([t if v else None for (t, _), v in zip(done, out[place].is_valid().to_pylist())], types[place])
                out[-1] = pa.array([s for _, s in done], types[-1])
                yield pa.RecordBatch.from_arrays(out, schema.names)

    return joined.mapInArrow(run, schema)
