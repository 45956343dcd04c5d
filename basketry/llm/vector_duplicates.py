"""Near-duplicate vectors: spherical k-means cells, blocked cosine products inside them, one vector kept per group.

Cells are shared by all labels and their number grows with the square root of the vectors, so the centroids stay
small enough to broadcast (13 MB for ten billion vectors of 64 components). A vector belongs to the cell of its
nearest centroid. Two similar vectors may lie on both sides of a border, so a vector also visits the cells with a
higher number whose centroid is almost as near; each pair of vectors can then meet in one cell only, the higher
of the two. Inside a cell, vectors of one label are compared in blocks of bounded size. A block returns how many
links each vector has and which local group it belongs to, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .blocks import groups_within
from .near_duplicates import stored

#: Vectors in one block of a comparison; a task holds two blocks and their products (36 MB).
BLOCK = 2048
#: Vectors per cell that the centroids are fitted on.
SAMPLE_PER_CELL = 24


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of ``cells`` groups of unit vectors. A group that loses all members keeps its centroid."""
    centroids = vectors[np.random.default_rng(5).permutation(len(vectors))[:cells]].copy()
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        lengths = np.sqrt((sums**2).sum(1))
        moved = lengths > 1e-9
        centroids[moved] = sums[moved] / lengths[moved, None]
    return centroids


def fit_cells(classes: DataFrame) -> np.ndarray:
    """Centroids for ``classes``: a quarter of the square root of their number, fitted in the driver on a sample of
    ``SAMPLE_PER_CELL`` vectors for each (30 MB for a hundred million vectors)."""
    total = classes.count()
    cells = math.ceil(math.sqrt(total) / 4)
    wanted = SAMPLE_PER_CELL * cells
    part = classes.where(F.pmod(F.xxhash64("first", "second"), F.lit(max(total, 1))) < wanted)
    rows = [row.values.to_numpy() for row in part.orderBy("first", "second").select("vector").toArrow().column(0)]
    if not rows:
        return np.ones((1, 1))
    vectors = np.zeros((len(rows), max(map(len, rows))))
    for i, row in enumerate(rows):
        vectors[i, : len(row)] = row
    return spherical_kmeans(unit(vectors), cells)


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def cells_of(vectors: np.ndarray, centroids: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and cells: each vector's own cell, and every later one whose centroid is nearly as close."""
    shared = min(vectors.shape[1], centroids.shape[1])
    closeness = unit(vectors)[:, :shared] @ centroids[:, :shared].T
    own = closeness.argmax(1)
    visits = closeness >= closeness.max(1, keepdims=True) - reach
    visits &= np.arange(len(centroids)) > own[:, None]
    visits[np.arange(len(own)), own] = True
    return np.nonzero(visits)


def in_cells(classes: DataFrame, centroids: np.ndarray, reach: float) -> DataFrame:
    """``classes`` once per cell they belong to or visit; ``own`` tells which of the two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                rows, cells = cells_of(matrix(part.column("vector")), centroids, reach)
                own = np.append(True, rows[1:] != rows[:-1])
                placed = [*part.take(pa.array(rows)).columns, pa.array(cells.astype(np.int32)), pa.array(own)]
                yield pa.RecordBatch.from_arrays(placed, [*batch.schema.names, "cell", "own"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return classes.mapInArrow(run, f"{fields}, cell int, own boolean")


def in_blocks(placed: DataFrame) -> DataFrame:
    """Rows copied to each comparison (``left`` block with ``right`` block) that they take part in. Blocks of a
    cell's own vectors come first and meet all blocks; blocks of visitors meet only those."""
    place = ["label", "size", "cell"]
    placed = placed.withColumn("size", F.size("vector"))
    sizes = placed.groupBy(*place).agg(F.count_if("own").alias("owned"), F.count_if(~F.col("own")).alias("visiting"))
    sizes = sizes.where("owned > 0 and owned + visiting > 1").select(
        *place, F.ceil(F.col("owned") / BLOCK).alias("blocks"), F.ceil(F.col("visiting") / BLOCK).alias("visitors")
    )
    salt = F.xxhash64("first", "second", F.lit(1))
    block = F.when(F.col("own"), F.pmod(salt, "blocks")).otherwise(F.col("blocks") + F.pmod(salt, F.greatest("visitors", F.lit(1))))
    # A cell's own block is the right side for itself and all later blocks, and the left side for earlier ones.
    earlier = F.when(F.col("block") > 0, F.sequence(F.lit(0).cast("long"), F.least("block", "blocks") - 1)).otherwise(F.array().cast("array<long>"))
    later = F.when(F.col("own"), F.sequence("block", F.col("blocks") + F.col("visitors") - 1)).otherwise(F.array().cast("array<long>"))
    meetings = F.concat(
        F.transform(earlier, lambda right: F.struct(F.col("block").alias("left"), right.alias("right"))),
        F.transform(later, lambda left: F.struct(left.alias("left"), F.col("block").alias("right"))),
    )
    rows = placed.join(sizes, place).withColumn("block", block).withColumn("meeting", F.explode(meetings))
    return rows.select(*place, "meeting.left", "meeting.right", "block", "first", "second", "node", "copies", "vector")


def compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links of one comparison: per vector that has any, their number and one member of its local group."""
    table = table.combine_chunks()
    left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
    block = table.column("block").to_numpy()
    mine, theirs = np.flatnonzero(block == left), np.flatnonzero(block == right)
    vectors, copies = unit(matrix(table.column("vector").chunk(0))), table.column("copies").to_numpy()
    linked = vectors[mine] @ vectors[theirs].T >= threshold
    if left == right:
        np.fill_diagonal(linked, False)
    group_left, group_right = groups_within(linked)
    at, links, hub = mine, linked @ copies[theirs], group_left
    if left != right:
        at, links, hub = np.append(at, theirs), np.append(links, copies[mine] @ linked), np.append(hub, group_right)
    found = links > 0
    at, hub = pa.array(at[found]), pa.array(theirs[hub[found]])
    rows = table.select(["first", "second", "label", "node"]).take(at)
    return rows.append_column("links", pa.array(links[found].astype(np.int64))).append_column("hub", table.column("node").take(hub))


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    reach: float = 0.2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors of one label and length whose cosine, in double precision, is at least ``threshold`` are linked.
    ``component_id`` is the smallest id that links reach, and the vector with that id is kept. Equal vectors are
    compared once, however many there are. ``reach`` says how much farther (in cosine) than the nearest one a
    centroid may be for a vector to visit its cell: two vectors at the threshold whose difference has no special
    direction among 64 dimensions miss each other less than once in a thousand borders. Vectors with few
    independent dimensions need more; with 2.0 every pair is compared.

    A vector links with nothing and is kept if it or its label is null, it is empty or all zero, or holds a
    component that is null or not finite. A row without an id gets no component and is kept. Repeated rows are
    vectors of their own and link with each other; rows that share an id belong to one group."""
    rows = vectors.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").alias("label"), F.col(f"`{vector_column}`").alias("vector")
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite, F.lit(False))
    # Two checksums with different seeds stand for a vector, so that it need not be shuffled again.
    rows = rows.select("*", *[F.when(usable, F.xxhash64(F.lit(seed), "vector")).alias(name) for seed, name in enumerate(["first", "second"])])
    key = ["label", "first", "second"]
    classes = rows.where("first is not null").groupBy(*key).agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    )
    classes = stored(classes, "vector-classes")
    blocks = in_blocks(stored(in_cells(classes, fit_cells(classes), reach), "vector-cells"))
    types = {f.name: f.dataType.simpleString() for f in classes.schema}
    links = blocks.groupBy("label", "size", "cell", "left", "right").applyInArrow(
        lambda table: compare(table, threshold),
        f"first long, second long, label {types['label']}, node {types['node']}, links long, hub {types['node']}",
    )
    links = stored(links, "vector-links")
    groups = connected_components(links.where("node <> hub").select("node", "hub").distinct(), "node", "hub")
    counts = links.groupBy(*key).agg(F.sum("links").alias("links"))
    found = classes.drop("vector").join(counts, key, "left").join(groups, "node", "left")
    found = stored(
        found.select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")),
        "vector-groups",
    )
    component = F.coalesce("component", "id")
    return rows.drop("vector").join(found, key, "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
