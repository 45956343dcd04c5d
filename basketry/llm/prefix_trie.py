"""The trie of conversation beginnings: which conversations start alike, for how long, and what sharing them saves.

Every prefix of a conversation has a 128-bit digest. A count-min sketch of all digests never counts too low, so a
prefix with an estimate of one belongs to a single conversation, and so does everything after it. Those tails make
their trie nodes on the spot. Only the prefixes that may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the trie. Each node hands its value to its smallest member; a node's
subtree sum is then what its members hold from that depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .near_duplicates import stored

#: Turn numbers that are scanned together, so that a very long conversation is spread over many tasks.
CHUNK = 4096
#: Counters in one piece of the sketch.
PIECE = 1 << 14
#: At most this many counters in each of the sketch's two rows (one byte each). With more prefixes than that, more
#: of them are grouped exactly than need be.
WIDEST = 1 << 24

NODE = ["digest", "check"]
PARENT = ["parent_digest", "parent_check"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def running(rows: DataFrame, order: list[str | Column], columns: list[str], fold: Callable, combine: Callable) -> DataFrame:
    """For each of ``columns``, add ``<column>_upto``, folded over the rows of a conversation up to this one, and
    ``<column>_all``, folded over all. Windows cover one chunk of turns; chunks are joined through their totals."""
    every = Window.partitionBy("conv")
    before = every.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("conv", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    chunks = rows.groupBy("conv", "chunk").agg(*[fold(c).alias(c) for c in columns])
    chunks = chunks.select(
        "conv",
        "chunk",
        *[F.coalesce(fold(c).over(before), F.lit(0)).alias(f"{c}_before") for c in columns],
        *[fold(c).over(every).alias(f"{c}_all") for c in columns],
    )
    for c in columns:
        rows = rows.withColumn(f"{c}_upto", fold(c).over(upto))
    rows = rows.join(chunks, ["conv", "chunk"])
    for c in columns:
        rows = rows.withColumn(f"{c}_upto", combine(F.col(f"{c}_before"), F.col(f"{c}_upto")))
    return rows.drop(*[f"{c}_before" for c in columns])


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth from 1: the digests of this prefix, its parent and the whole conversation,
    the length of its last text and the number of turns."""
    turns = turns.withColumn("one", F.lit(1).cast("long"))
    turns = running(turns, [F.col("turn").asc_nulls_first(), "first", "second"], ["one"], F.sum, lambda a, b: a + b)
    turns = turns.select(
        "conv",
        "chunk",
        "chars",
        F.col("one_upto").alias("depth"),
        F.col("one_all").alias("turns"),
        F.xxhash64("one_upto", "first", "second").alias("a"),
        F.xxhash64("second", "one_upto", "first").alias("b"),
    )
    turns = running(turns, ["depth"], ["a", "b"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return turns.select(
        "conv",
        "chunk",
        "depth",
        "turns",
        "chars",
        F.col("a_upto").alias("digest"),
        F.col("b_upto").alias("check"),
        F.col("a_upto").bitwiseXOR(F.col("a")).alias("parent_digest"),
        F.col("b_upto").bitwiseXOR(F.col("b")).alias("parent_check"),
        F.col("a_all").alias("last_digest"),
        F.col("b_all").alias("last_check"),
    )


def count_min(frame: DataFrame, width: int) -> np.ndarray:
    """Two rows of ``width`` counters over ``NODE`` digests. Counters stop at two, since only one matters. Every task
    counts its own rows; pieces of equal place are then added up in parallel."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((2, width), np.uint8)
        for batch in batches:
            for row, column in enumerate(batch.columns):
                cells, seen = np.unique(column.to_numpy().view(np.uint64) % np.uint64(width), return_counts=True)
                counters[row, cells] = np.minimum(counters[row, cells] + np.minimum(seen, 2), 2)
        pieces = counters.reshape(-1, min(PIECE, width))
        used = np.flatnonzero(pieces.any(1))
        for place in used:
            yield pa.RecordBatch.from_arrays([pa.array([place]), pa.array([pieces[place].tobytes()], pa.binary())], ["place", "counters"])

    def add(pieces: pa.Table) -> pa.Table:
        total = np.zeros(min(PIECE, width), np.uint8)
        for piece in pieces.column("counters"):
            total = np.minimum(total + np.frombuffer(piece.as_buffer(), np.uint8), 2)
        return pa.table({"place": pieces.column("place")[:1], "counters": pa.array([total.tobytes()], pa.binary())})

    schema = "place long, counters binary"
    found = frame.select(*NODE).mapInArrow(count, schema).groupBy("place").applyInArrow(add, schema).collect()
    sketch = np.zeros((2 * width // min(PIECE, width), min(PIECE, width)), np.uint8)
    for place, counters in found:
        sketch[place] = np.frombuffer(counters, np.uint8)
    return sketch.reshape(2, width)


def screened(frame: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Add whether this prefix, its parent and the whole conversation may be shared: estimates of two or more."""
    names = {"shared": NODE, "parent_shared": PARENT, "last_shared": ["last_digest", "last_check"]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = list(batch.columns)
            for pair in names.values():
                cells = [batch.column(c).to_numpy().view(np.uint64) % np.uint64(sketch.shape[1]) for c in pair]
                out.append(pa.array(np.minimum(sketch[0, cells[0]], sketch[1, cells[1]]) > 1))
            yield pa.RecordBatch.from_arrays(out, [*batch.schema.names, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
    return frame.mapInArrow(run, f"{fields}, {', '.join(f'{n} boolean' for n in names)}")


def ends_digests(ends: DataFrame) -> DataFrame:
    """``(digest, check, ends_sha256)`` from the ``conv`` that end at each node: ids in order, joined by commas.
    Ids are joined in ranges of ``CHUNK`` first, and a node's ranges then pass through one running hash."""
    ranges = ends.groupBy(*NODE, F.floor(F.col("conv") / CHUNK).alias("range")).agg(F.sort_array(F.collect_list("conv")).alias("ids"))
    ranges = ranges.select(*NODE, "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ranges = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running_hash = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([running_hash.hexdigest()])], [*NODE, "ends_sha256"])

        for batch in batches:
            for *key, _, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if key == node:
                    running_hash.update(b",")
                else:
                    if node is not None:
                        yield finished()
                    node, running_hash = key, hashlib.sha256()
                running_hash.update(ids.encode())
        if node is not None:
            yield finished()

    return ranges.mapInArrow(run, "digest long, check long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``conv_id`` is the smallest conversation that starts this way and ``depth`` the number of turns; together they
    name the node. ``parent_conv_id`` names the node one turn shorter (null for the empty beginning). ``n_convs``
    conversations start this way, ``n_children`` different turns may follow, ``n_leaves`` beginnings below (or this
    one) are followed by nothing, and ``saved_tokens`` characters are stored once instead of once per conversation
    in the subtree. ``ends_sha256`` is the SHA-256 of the ids of conversations that end here, ascending and joined
    by commas.

    Turns are ordered by number, a missing number first; turns with the same number (repeated rows too) all count,
    in an order that depends only on their role and text. A null role or text equals an empty one. Ids must be
    whole numbers; rows without one are left out. ``conversations`` may list further ids, of conversations without
    turns. Without any conversation the result is empty."""
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_column, text_column))
    number = F.col(f"`{turn_column}`")
    turns = turns.select(
        F.col(f"`{id_column}`").cast("long").alias("conv"),
        number.alias("turn"),
        F.coalesce(F.floor(number / CHUNK).cast("long"), F.lit(-(1 << 62))).alias("chunk"),
        F.length(text).cast("long").alias("chars"),
        F.xxhash64(F.lit(1), role, text).alias("first"),
        F.xxhash64(F.lit(2), text, role).alias("second"),
    ).where("conv is not null")
    rows = stored(prefixes(turns), "prefixes")
    width = min(WIDEST, 1 << max(10, (2 * rows.count()).bit_length()))
    rows = stored(screened(rows, count_min(rows, width)), "screened")

    # Exact nodes, from the prefixes that may be shared.
    maybe = rows.where("shared")
    nodes = maybe.groupBy(*NODE).agg(
        F.min("conv").alias("conv"),
        F.count("*").alias("n_convs"),
        *[F.any_value(c).alias(c) for c in ["depth", "chars", *PARENT]],
        # The parent of a prefix that only seemed shared can be a proven singleton.
        F.bool_and("parent_shared").alias("parent_shared"),
    )
    nodes = stored(nodes, "shared-nodes")
    tails = rows.where("not shared")
    children = nodes.where("parent_shared").select(*PARENT).unionByName(tails.where("parent_shared").select(*PARENT))
    children = children.groupBy(*[F.col(p).alias(c) for p, c in zip(PARENT, NODE)]).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "counted-nodes")

    # What each node adds to the subtrees it is in, held by its smallest member.
    held = nodes.select(
        "conv", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaf")
    )
    below = maybe.select("conv", "chunk", "depth", "last_shared", *NODE).join(held, ["conv", "depth"], "left").fillna(0, ["saved", "leaf"])
    below = running(below, ["depth"], ["saved", "leaf"], F.sum, lambda a, b: a + b)
    sums = below.groupBy(*NODE).agg(
        F.sum(F.col("saved_all") - F.col("saved_upto") + F.col("saved")).alias("saved_tokens"),
        F.sum(F.col("leaf_all") - F.col("leaf_upto") + F.col("leaf") + F.when(F.col("last_shared"), 0).otherwise(1)).alias("n_leaves"),
    )
    ends = ends_digests(maybe.where("depth = turns").select(*NODE, "conv"))

    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(f"`{id_column}`").cast("long").alias("conv")).where("conv is not null"))
    ids = stored(ids.distinct(), "conversation-ids")
    count, smallest = ids.agg(F.count("*"), F.min("conv")).first()

    # Parents' names: the conversation itself, the smallest of all at depth 1, or that of a shared node.
    names = nodes.select(*[F.col(c).alias(p) for p, c in zip(PARENT, NODE)], F.col("conv").alias("parent"))
    own = F.when(F.col("depth") == 1, F.lit(smallest).cast("long")).when(~F.col("parent_shared"), F.col("conv"))
    exact = nodes.join(sums, NODE).join(ends, NODE, "left")
    local = tails.select(
        *["conv", "depth", "parent_shared", *PARENT],
        F.lit(1).cast("long").alias("n_convs"),
        (F.col("depth") < F.col("turns")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("depth") == F.col("turns"), F.sha2(F.col("conv").cast("string"), 256)).alias("ends_sha256"),
    )
    every = exact.select(local.columns).unionByName(local).withColumn("own", own)
    named = every.where("own is not null").withColumn("parent", F.col("own")).unionByName(every.where("own is null").join(names, PARENT))
    columns = ["conv", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    named = stored(named.select(columns), "trie-nodes")

    silent = ids.join(rows.where("depth = 1").select("conv"), "conv", "left_anti")
    silent = ends_digests(silent.select(F.lit(0).cast("long").alias("digest"), F.lit(0).cast("long").alias("check"), "conv")).first()
    root = named.agg(
        F.lit(smallest).cast("long").alias("conv"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent"),
        F.lit(count).cast("long").alias("n_convs"),
        F.count_if(F.col("depth") == 1).alias("n_children"),
        F.greatest(F.count_if(F.col("n_children") == 0), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum(F.when(F.col("depth") == 1, F.col("saved_tokens"))), F.lit(0)).alias("saved_tokens"),
        F.lit(silent and silent["ends_sha256"]).cast("string").alias("ends_sha256"),
    )
    result = named.unionByName(root.where(F.col("n_convs") > 0))
    return result.select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        *columns[3:-1],
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
