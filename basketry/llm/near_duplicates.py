"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidate links.

One pass over a document's word shingles gives its whole signature: hash values are dealt to bins and
each bin keeps its smallest. Empty bins borrow from a bin picked by a fixed random order (optimal
densification), so short texts keep their similarity too. Documents that agree in a whole band of bins
share a bucket; inside a bucket only links to one centre are checked, so a bucket of ``n`` documents
gives ``n - 1`` candidates, and every candidate is confirmed on the full shingle sets.

Two copies may resemble each other but not the centre. Where the documents around a centre did not all end in one
group, those outside the largest group there are compared with all others, in blocks of bounded size that return
one link per document and not the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import scratch_path
from .blocks import groups_within
from .frames import MAX_FILTER_BITS, map_column
from .words import SMALL_SLICE_BYTES, find_words, mix, slices, window_hashes

BANDS = 24
BAND_BINS = 4
BINS = BANDS * BAND_BINS
#: Shingles (2 MB of hashes, and about as much text) and documents in one block of a comparison around a centre.
BLOCK_SHINGLES = 1 << 18
BLOCK_DOCUMENTS = 256
#: Shingles whose holders are counted at once.
COLUMNS = 2048
EDGES = np.array([-(-(i << 64) // BINS) for i in range(BINS)], np.uint64)
#: For every bin, the order in which it looks for a filled bin to borrow from.
BORROW_ORDER = np.argsort(np.random.default_rng(20).random((BINS, BINS)), 1).argsort(1)


def shingle_sets(column: pa.Array, shingle_words: int):
    """The sorted distinct shingle hashes of each text. Words are lower-cased (A-Z) runs without ASCII white
    space. A text with fewer words than a shingle has one shingle, its whole sequence; without words none."""
    for texts in slices(column, SMALL_SLICE_BYTES):
        words = find_words(texts, fold_case=True)
        bounds = words.bounds(len(texts))
        windows, at = window_hashes(words.hashes, words.text, shingle_words)
        first = np.searchsorted(at, bounds)
        for i in range(len(texts)):
            n = bounds[i + 1] - bounds[i]
            if n >= shingle_words:
                yield np.unique(windows[first[i] : first[i + 1]])
            else:
                own = words.hashes[bounds[i] : bounds[i + 1]]
                yield window_hashes(own, np.zeros(n, int), n)[0] if n else own


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle hash in each bin, empty bins filled; ``shingles`` must be sorted and not empty."""
    first = np.searchsorted(shingles, EDGES)
    filled = first < np.append(first[1:], len(shingles))
    out = shingles[np.minimum(first, len(shingles) - 1)]
    empty, full = np.flatnonzero(~filled), np.flatnonzero(filled)
    if len(empty):
        out[empty] = out[full[BORROW_ORDER[np.ix_(empty, full)].argmin(1)]]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band; equal keys mean equal bins throughout the band."""
    bins = signatures.reshape(len(signatures), BANDS, BAND_BINS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for k in range(BAND_BINS):
        keys = mix(keys + bins[:, :, k])
    return keys.view(np.int64)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the shared scratch folder and read back: computed once, safe from lost executors,
    and without the partitioning of its last step, so that Spark may split a hot key in a later join."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def signatures(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, set_key, bands)`` per row: the size and a 128-bit digest of the shingle set, and its
    band keys (none for an empty set)."""

    def compute(column: pa.Array) -> list:
        sizes, digests, found = [], [], []
        # One text's shingles at a time: together they would take more memory than the texts.
        for shingles in shingle_sets(column, shingle_words):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            if len(shingles):
                found.append(signature(shingles))
        keys = iter(band_keys(np.stack(found)) if found else ())
        return [np.array(sizes, np.int64), digests, [next(keys) if n else np.zeros(0, np.int64) for n in sizes]]

    return map_column(docs, text_column, [id_column], "n_shingles long, set_key binary, bands array<long>", compute)


def candidate_links(members: DataFrame) -> DataFrame:
    """Distinct ``(node, hub)`` pairs from ``(node, bands)`` rows: in every bucket, each member with the hub, the
    member that shares its buckets with the most documents (ties: the smallest id). The text that a group was
    copied from shares more buckets than any of its copies, so copies meet it rather than one another."""
    rows = members.select("node", F.explode("bands").alias("bucket"))
    shared = stored(rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    rows = stored(rows.join(shared, "bucket"), "bucket-members")
    company = stored(rows.groupBy("node").agg(F.sum("size").alias("company")), "company")
    hubs = rows.join(company, "node").groupBy("bucket").agg(F.min(F.struct(-F.col("company"), F.col("node").alias("hub"))).alias("best"))
    hubs = stored(hubs.select("bucket", "best.hub"), "hubs")
    return rows.join(hubs, "bucket").where("node <> hub").select("node", "hub").distinct()


def texts_of(nodes: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(_id, _text)``, repeated rows once, of the documents that ``nodes`` names. A filter of the ids' hashes (at
    most ``MAX_FILTER_BITS``, in rows of 64) is broadcast, so that hardly any other text is shuffled."""
    ids = stored(nodes.toDF("_id").distinct(), "named-documents")
    bits = min(MAX_FILTER_BITS, max(1 << 16, 1 << (16 * ids.count()).bit_length()))
    key = F.xxhash64("_id").bitwiseAND(F.lit(bits - 1))
    rows = ids.select(key.alias("_key")).groupBy(F.shiftright("_key", 6).alias("_row"))
    rows = rows.agg(F.bit_or(F.expr("shiftleft(1L, cast(_key & 63 as int))")).alias("_bits"))
    texts = docs.select(F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text_column}`").alias("_text"))
    texts = texts.withColumn("_key", key).withColumn("_row", F.shiftright("_key", 6)).join(F.broadcast(rows), "_row")
    texts = texts.where("(shiftright(_bits, cast(_key & 63 as int)) & 1) = 1").select("_id", "_text")
    return texts.join(ids, "_id", "left_semi").distinct()


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``."""
    sides = [(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)) for sets in (left, right)]
    common = np.intersect1d(*(hashes for _, hashes in sides))
    held = []
    for rows, hashes in sides:
        place = np.searchsorted(common, hashes)
        known = common[np.minimum(place, len(common) - 1)] == hashes if len(common) else np.zeros(len(hashes), bool)
        order = np.argsort(place[known], kind="stable")
        held.append((rows[known][order], place[known][order]))
    shared = np.zeros((len(left), len(right)))
    for start in range(0, len(common), COLUMNS):
        tables = []
        for (rows, place), sets in zip(held, (left, right)):
            part = slice(*np.searchsorted(place, [start, start + COLUMNS]))
            table = np.zeros((len(sets), COLUMNS), np.float32)
            table[rows[part], place[part] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def links_around_centres(
    candidates: DataFrame, groups: DataFrame, sizes: DataFrame, docs: DataFrame, shingle_words: int, percent: int, id_column: str, text_column: str
) -> DataFrame:
    """``(node, hub)`` links between documents of different ``groups`` that share a centre among ``candidates``.
    ``sizes`` has each node's ``n_shingles``. Documents of one bucket share its centre, so no two are missed."""
    members = candidates.select(F.col("hub").alias("centre"), "node").join(groups, "node", "left").join(sizes, "node")
    members = stored(members.select("node", "centre", F.coalesce("component", "node").alias("component"), "n_shingles"), "around-centres")
    parts = members.groupBy("centre", "component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    apart = parts.groupBy("centre").agg(
        F.max(F.struct("members", "component")).alias("largest"), F.count("*").alias("groups"), F.sum("members").alias("members"), F.sum("shingles").alias("shingles")
    ).where("groups > 1")
    blocks = F.greatest(F.ceil(F.col("shingles") / BLOCK_SHINGLES), F.ceil(F.col("members") / BLOCK_DOCUMENTS))
    apart = apart.select("centre", F.col("largest.component").alias("_largest"), blocks.alias("_blocks"))
    rows = members.join(apart, "centre").withColumn("outside", F.col("component") != F.col("_largest"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), "_blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)
    right = rows.withColumn("left", F.explode(every)).select("centre", "left", F.col("block").alias("right"), "node", "component", F.lit(False).alias("outside"))
    left = rows.where("outside").withColumn("right", F.explode(every)).select("centre", F.col("block").alias("left"), "right", "node", "component", "outside")
    rows = stored(left.unionByName(right), "blocks-around-centres")
    texts = stored(texts_of(rows.select("node"), docs, id_column, text_column), "texts-around-centres")

    def compare(table: pa.Table) -> pa.Table:
        outside = table.column("outside").to_numpy()
        sides = [table.filter(pa.array(outside)).combine_chunks(), table.filter(pa.array(~outside)).combine_chunks()]
        if not all(side.num_rows for side in sides):
            return pa.table({"node": table.column("node")[:0], "hub": table.column("node")[:0]})
        sets = [list(shingle_sets(side.column("_text").chunk(0), shingle_words)) for side in sides]
        shared = shared_shingles(*sets)
        total = np.add.outer(*(np.array([len(s) for s in side]) for side in sets))
        parts = [side.column("component").to_numpy(zero_copy_only=False) for side in sides]
        linked = (100 * shared >= percent * (total - shared)) & (parts[0][:, None] != parts[1][None])
        rows, columns = groups_within(linked)
        found, joined = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        nodes, hubs = sides[0].column("node").take(pa.array(found)), sides[1].column("node")
        node = pa.chunked_array([*nodes.chunks, *hubs.take(pa.array(joined)).chunks], nodes.type)
        return pa.table({"node": node, "hub": hubs.take(pa.array(np.append(rows[found], columns[joined])))})

    kind = members.schema["node"].dataType.simpleString()
    pairs = rows.join(texts, F.col("node") == F.col("_id")).drop("_id")
    return pairs.groupBy("centre", "left", "right").applyInArrow(compare, f"node {kind}, hub {kind}").where("node <> hub").distinct()


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after further ``links``, which may also name nodes without a group."""
    for side in ("node", "hub"):
        named = groups.select(F.col("node").alias(side), F.col("component").alias("_c"))
        links = links.join(named, side, "left").withColumn(f"_{side}", F.coalesce("_c", side)).drop("_c")
    links = stored(links, "links-between-groups")
    if links.isEmpty():
        return groups
    merged = connected_components(links, "_node", "_hub").select(F.col("node").alias("component"), F.col("component").alias("_joined"))
    nodes = links.select("node", F.col("_node").alias("component")).union(links.select("hub", "_hub")).union(groups.select("node", "component")).distinct()
    return nodes.join(merged, "component", "left").select("node", F.coalesce("_joined", "component").alias("component"))


def confirmed_links(
    links: DataFrame, docs: DataFrame, shingle_words: int, percent: int, id_column: str, text_column: str
) -> DataFrame:
    """The links whose full shingle sets have a Jaccard similarity of ``percent`` or more."""
    texts = stored(texts_of(links.select("node").union(links.select("hub")), docs, id_column, text_column), "candidate-texts")
    near = links.join(texts, F.col("node") == F.col("_id")).select("node", "hub", F.col("_text").alias("_mine"))
    pairs = near.join(texts, F.col("hub") == F.col("_id")).select("node", "hub", "_mine", "_text")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(shingle_sets(batch.column(2), shingle_words), shingle_sets(batch.column(3), shingle_words))
            shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sets]
            yield batch.select([0, 1]).filter(pa.array([100 * both >= percent * (total - both) for both, total in shared], pa.bool_()))

    return pairs.mapInArrow(check, links.schema)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` or more are linked;
    ``component_id`` is the smallest id reachable over links, and the document with that id is kept. Equal
    shingle sets are one class from the start, so a group of exact copies costs one candidate however
    large it is. Two texts at the threshold share no bucket with a probability of about 3 in a million.

    A text without words (null, empty, blank) is linked with nothing and kept. A row without an id gets no
    component and is kept. Rows that share an id count as one document, and each is returned."""
    rows = stored(signatures(docs, shingle_words, id_column, text_column).withColumnRenamed(id_column, "id"), "signatures")
    worded = rows.where("n_shingles > 0 and id is not null")
    classes = stored(worded.groupBy("set_key").agg(F.min("id").alias("node")), "classes")
    members = worded.join(classes, (worded["set_key"] == classes["set_key"]) & (F.col("id") == F.col("node"))).select("node", "bands")
    candidates = stored(candidate_links(members), "candidates")
    links = stored(confirmed_links(candidates, docs, shingle_words, percent, id_column, text_column), "links")
    groups = stored(connected_components(links, "node", "hub"), "groups")
    sizes = worded.groupBy(F.col("id").alias("node")).agg(F.max("n_shingles").alias("n_shingles"))
    more = links_around_centres(candidates, groups, sizes, docs, shingle_words, percent, id_column, text_column)
    groups = stored(joined_groups(groups, stored(more, "links-around-centres")), "joined-groups")
    classes = classes.join(groups, "node", "left").select(
        F.col("set_key").alias("_key"), F.coalesce("component", "node").alias("_component")
    )
    found = rows.join(stored(classes, "class-groups"), F.col("set_key") == F.col("_key"), "left")
    component = F.when(F.col("n_shingles") > 0, F.least("_component", "id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return found.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose id belongs to a near-duplicate group but isn't its smallest."""
    groups = near_duplicate_groups(docs, shingle_words, percent, id_column, text_column)
    dropped = groups.where(~F.col("kept")).select(F.col(id_column)).distinct()
    return docs.join(dropped, id_column, "left_anti")
