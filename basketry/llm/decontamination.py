"""Find documents that hold benchmark questions, also with other numbers, names or units filled in.

Every text becomes a template: numbers, names and units of measurement give way to typed placeholders.
Windows of five template words are hashed and joined with the benchmark's windows. Capitals mark a name only where
most words around are in lower case, so a window with names is looked for with the names as they stand too, and
a question is found in capitals as well. A window must hold a word of its own: one of placeholders alone would fit
any list of numbers or names, and is compared word for word. A match of placeholders
counts only where the filled-in values are consistent: each value of the question must stand for one and
the same value throughout an occurrence. A document may hold a question several times with different values,
as exercise pages do, so windows are told apart by where they lie in the document and in the question.
A question shorter than a window is looked for word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import map_column
from .near_duplicates import stored
from .words import NOT_ALPHANUMERIC, SMALL_SLICE_BYTES, Texts, Words, find_words, mix, slices, window_hashes

WINDOW = 5
#: Words on either side of a capital letter that tell whether it marks a name.
AROUND = 4
MIN_PERCENT = 80
#: Units of measurement and currency that follow a number.
UNITS = (
    "mm cm m km in inch inches ft feet yard yards mile miles mg g kg lb lbs oz pound pounds gram grams ton tons "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years meter meters metre metres percent dollar dollars cent cents euro euros usd eur"
).split()
NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64))[0] for k in (11, 12, 13))
#: Bits of the filter that tells tasks which windows can occur in the benchmark: 2 MB whatever the benchmark's size.
FILTER_BITS = 24


def _unit_hashes() -> np.ndarray:
    return find_words(next(slices(pa.array([" ".join(UNITS)])))).hashes


def word_kinds(texts: Texts, words: Words) -> np.ndarray:
    """1 for a number, 2 for a name, 3 for a unit of measurement, 0 for any other word.

    A word of digits is a number, and a unit is a word of ``UNITS`` after a number. A name starts with a capital
    letter inside a sentence, while at most half of the ``AROUND`` words on either side do."""
    n, data = len(words.hashes), texts.data
    kind = np.zeros(n, np.int8)
    if not n:
        return kind
    digits = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data >= 48) & (data <= 57), out=digits[1:])
    stops = np.zeros(len(data) + 1, np.int64)
    np.cumsum(np.isin(data, np.frombuffer(b".!?:\n\"", np.uint8)), out=stops[1:])
    number = digits[words.ends] - digits[words.starts] == words.ends - words.starts
    capital = (data[words.starts] >= 65) & (data[words.starts] <= 90)
    follows = np.zeros(n, bool)
    follows[1:] = (words.text[1:] == words.text[:-1]) & (stops[words.starts[1:]] == stops[words.ends[:-1]])
    capitals, bounds, at = np.append(0, np.cumsum(capital)), words.bounds(len(texts)), np.arange(n)
    low = np.maximum(at - AROUND, bounds[words.text])
    high = np.minimum(at + AROUND + 1, bounds[words.text + 1])
    mostly_lower = 2 * (capitals[high] - capitals[low] - capital) <= high - low - 1
    after_number = np.zeros(n, bool)
    after_number[1:] = number[:-1] & (words.text[1:] == words.text[:-1])
    kind[capital & follows & mostly_lower] = 2
    kind[after_number & np.isin(words.hashes, _unit_hashes())] = 3
    kind[number] = 1
    return kind


def template_windows(texts: Texts, short: Collection[int] | None = None) -> tuple[dict[str, np.ndarray], Callable]:
    """Every window, and a function that lists the filled-in values of the windows at given positions.

    For each window: its hash, the hash of the ``template`` that counts as one window of a question however it is
    written, its text, its place there (in words), and its ``literal`` length. Words are runs of letters and digits,
    lower-cased. A text with fewer words than a window is one window. Literal windows hold the words themselves and
    no values; there is one for each run of as many words as a length in ``short`` says, or by default for each text
    shorter than a window. Other windows have literal length 0."""
    words = find_words(texts, NOT_ALPHANUMERIC, fold_case=True)
    n, data = len(words.hashes), texts.data
    kind = word_kinds(texts, words)
    bounds = words.bounds(len(texts))
    counts = np.diff(bounds)[words.text]
    # The words as they are, with numbers and units replaced, and with names replaced too.
    written = [words.hashes, *(np.choose(k, [words.hashes, NUMBER, NAME, UNIT]) if n else words.hashes for k in (kind * (kind != 2), kind))]
    held = np.append(0, np.cumsum(kind > 0)), np.append(0, np.cumsum(kind == 2))
    parts = []

    def add(which: np.ndarray, size: int, literal: int = 0) -> None:
        """Windows of ``size`` words from the words ``which``."""
        forms = [window_hashes(form[which], words.text[which], size) for form in written]
        first = which[forms[0][1]]
        if literal:
            return parts.append((forms[0][0], forms[0][0], first, np.zeros(len(first), int), size, size))
        alone = held[0][first + size] - held[0][first] == size
        template = np.where(alone, forms[0][0], forms[2][0])
        parts.append((template, template, first, np.where(alone, 0, 2), size, 0))
        named = ~alone & (held[1][first + size] > held[1][first])
        parts.append((forms[1][0][named], template[named], first[named], np.ones(named.sum(), int), size, 0))

    add(np.arange(n), WINDOW)
    for size in range(1, WINDOW):
        whole = np.flatnonzero(counts == size)
        add(whole, size)
        if short is None or size in short:
            add(whole if short is None else np.arange(n), size, size)
    hashes, template, at, form = (np.concatenate([x[k] for x in parts]) for k in range(4))
    length, literal = (np.repeat([x[k] for x in parts], [len(x[0]) for x in parts]) for k in (4, 5))
    replaced = [(), (1, 3), (1, 2, 3)]

    def values(which: np.ndarray) -> list[list[str]]:
        return [
            [data[words.starts[k] : words.ends[k]].tobytes().decode("utf-8", "replace").lower() for k in range(at[w], at[w] + length[w]) if kind[k] in replaced[form[w]]]
            for w in which
        ]

    owner = words.text[at] if n else at
    return {"window": hashes, "template": template, "text": owner, "at": at - bounds[owner], "literal": literal}, values


def _windows(wanted: np.ndarray | None = None, short: Collection[int] | None = None):
    """Window, values and place of every window of each text; with ``wanted``, only windows whose bit is set there."""

    def compute(column: pa.Array) -> list:
        out = []
        for texts in slices(column, SMALL_SLICE_BYTES):
            windows, values = template_windows(texts, short)
            found = np.arange(len(windows["window"]))
            if wanted is not None:
                bit = windows["window"] >> np.uint64(64 - FILTER_BITS)
                found = np.flatnonzero((wanted[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1))
            rows = [[] for _ in range(len(texts))]
            columns = [windows[c][found] for c in ("text", "window", "template", "at", "literal")]
            columns[1:3] = [c.view(np.int64) for c in columns[1:3]]
            for i, w, template, at, n, filled in zip(*(c.tolist() for c in columns), values(found)):
                rows[i].append({"window": w, "template": template, "filled": filled, "at": at, "literal": n})
            out += rows
        return [out]

    return compute


def _occurrences() -> Column:
    """The groups of windows that a match is judged in; one consistent group is enough.

    Windows of one occurrence lie equally far ahead of their places in the question, or nearly so where words
    were put in or left out; those of another occurrence are about a question's length away. Groups are: equal
    distances; distances within half the question's length, in overlapping ranges; the whole document, for
    questions with much text in between; and all windows with the question's own values."""
    ahead, step = F.col("_at") - F.col("_place"), F.greatest(F.lit(1), F.floor(F.col("_windows") / 4))
    group = lambda kind, at: F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at"))
    near = F.floor(ahead / step)
    same = F.when(F.col("_theirs") == F.col("_ours"), group("own values", F.lit(0)))
    return F.array_compact(F.array(group("equal", ahead), group("near", near), group("near", near + 1), group("document", F.lit(0)), same))


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int = MIN_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """``(id, item, matched, windows)`` for every document that holds at least ``min_percent`` of a benchmark
    item's distinct template windows with values that are consistent in one occurrence; ``windows`` counts the
    item's windows.

    Null or empty texts and rows without an id match nothing. Rows that share an id count as one text.
    A filter of fixed size, built from the benchmark, is broadcast so that only windows which may match
    leave the tasks that read the documents; the join on window hashes decides."""
    fields = "found array<struct<window: long, template: long, filled: array<string>, at: long, literal: int>>"
    items = map_column(benchmark.where(F.col(item_column).isNotNull()), item_text_column, [item_column], fields, _windows())
    items = items.select(F.col(item_column).alias("_item"), F.explode("found").alias("_f"))
    names = {"window": "_written", "template": "_window", "filled": "_theirs", "at": "_place", "literal": "_literal"}
    items = stored(items.select("_item", *[F.col(f"_f.{c}").alias(name) for c, name in names.items()]).distinct(), "benchmark-windows")
    sizes = items.groupBy("_item").agg(F.count_distinct(F.when(F.col("_literal") == 0, F.col("_window"))).alias("_windows"))
    bit = F.shiftrightunsigned("_written", 64 - FILTER_BITS)
    blocks = items.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(_written, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    wanted = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for at, bits in blocks.toLocalIterator():
        wanted[at] = np.uint64(bits & (2**64 - 1))
    short = {r._literal for r in items.where("_literal > 0").select("_literal").distinct().collect()}
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    hits = map_column(docs.where(F.col(id_column).isNotNull()), text_column, [id_column], fields, lambda column: _windows(shared.value, short)(column))
    hits = hits.select(F.col(id_column).alias("_id"), F.explode("found").alias("_f"))
    hits = hits.select("_id", F.col("_f.window").alias("_written"), F.col("_f.filled").alias("_ours"), F.col("_f.at").alias("_at"))
    matches = stored(hits.join(items, "_written"), "window-matches")

    enough = F.col("matched") * 100 >= F.col("_windows") * min_percent
    likely = matches.groupBy("_id", "_item").agg(F.count_distinct("_window").alias("matched")).join(sizes, "_item").where(enough)
    matches = matches.join(likely.drop("matched"), ["_id", "_item"]).withColumn("_group", F.explode(_occurrences()))
    matches = stored(matches.select("_id", "_item", "_group", "_windows", "_window", "_theirs", "_ours"), "likely-matches")

    group = ["_id", "_item", "_group"]
    pairs = matches.select(*group, F.explode(F.arrays_zip("_theirs", "_ours")).alias("_p"))
    pairs = pairs.groupBy(*group, F.col("_p._theirs").alias("_value"), F.col("_p._ours").alias("_stands_for")).count()
    fixed = pairs.groupBy(*group, "_value").agg(F.max(F.struct("count", "_stands_for")).alias("_best"))
    fixed = fixed.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("_value", "_best._stands_for"))).alias("_map"))
    agree = F.forall(F.arrays_zip("_theirs", "_ours"), lambda p: F.element_at("_map", p["_theirs"]) == p["_ours"])
    consistent = matches.join(fixed, group, "left").where((F.size("_theirs") == 0) | agree)
    matched = consistent.groupBy(*group, "_windows").agg(F.count_distinct("_window").alias("matched"))
    found = matched.groupBy("_id", "_item", "_windows").agg(F.least(F.max("matched"), F.col("_windows")).alias("matched")).where(enough)
    return found.select(F.col("_id").alias(id_column), F.col("_item").alias(item_column), "matched", F.col("_windows").alias("windows"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_percent: int = MIN_PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = leaked_items(docs, benchmark, min_percent, id_column, text_column).select(id_column).distinct()
    return docs.join(leaked, id_column, "left_anti")
