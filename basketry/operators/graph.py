"""Iterative graph algorithms over edge DataFrames: connected components and weighted PageRank.

Both iterate joins and aggregations of Spark DataFrames from the driver, check convergence with one
scalar per round, and cut lineage with ``checkpoint()`` into the session's checkpoint folder so a lost
executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _both_ways(edges: DataFrame, src: str, dst: str, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    return edges.select(F.col(src).alias("_u"), F.col(dst).alias("_v"), *extra).unionByName(
        edges.select(F.col(dst).alias("_u"), F.col(src).alias("_v"), *extra)
    )


def _roots(parents: DataFrame) -> DataFrame:
    """``(node, label)`` with every chain of labels followed to its end, in steps of doubling length."""
    while True:
        above = parents.select(F.col("node").alias("label"), F.col("label").alias("_above"))
        step = parents.join(above, "label").select("node", F.col("_above").alias("label"), (F.col("_above") != F.col("label")).alias("_moved"))
        step = step.checkpoint()
        parents = step.select("node", "label")
        if step.where("_moved").isEmpty():
            return parents


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 1000
) -> DataFrame:
    """``(node, component)`` with ``component`` the smallest node id reachable from ``node``.

    Each round every node joins its smallest neighbour, if that is smaller than itself. What joined becomes one
    node, named by its smallest, and only edges between different nodes are kept for the next round. So all edges are
    read in the first round alone. Stops when no edge is left. Each round's edges and labels are checkpointed, so the
    next round reads them back instead of replaying earlier ones."""
    checkpoint_root(edges.sparkSession)
    left = _both_ways(edges, src, dst).distinct().checkpoint()
    labels = None
    for _ in range(max_rounds):
        nearest = left.groupBy(F.col("_u").alias("node")).agg(F.min("_v").alias("_m"))
        roots = _roots(nearest.select("node", F.least("node", "_m").alias("label")).checkpoint())
        if labels is None:
            labels = roots
        else:
            moved = roots.select(F.col("node").alias("label"), F.col("label").alias("_root"))
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("_root", "label").alias("label")).checkpoint()
        ends = [roots.select(F.col("node").alias(c), F.col("label").alias(f"{c}_root")) for c in ("_u", "_v")]
        left = left.join(ends[0], "_u").join(ends[1], "_v").where("_u_root <> _v_root")
        left = left.select(F.col("_u_root").alias("_u"), F.col("_v_root").alias("_v")).distinct().checkpoint()
        if left.isEmpty():
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"components still changed after {max_rounds} rounds")


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "w",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """``(node, rank)`` solving ``r(v) = (1-d)/N + d * sum_u r(u) w(u,v) / W(u)`` on an undirected
    weighted graph (every node has an edge, so no rank leaks). Power iteration until the largest
    change of a round is below ``tol``; ranks sum to 1."""
    checkpoint_root(edges.sparkSession)
    adj = _both_ways(edges, src, dst, [F.col(weight).cast("double").alias("_w")])
    out_weight = adj.groupBy("_u").agg(F.sum("_w").alias("_total"))
    share = adj.join(out_weight, ["_u"]).select("_u", "_v", (F.col("_w") / F.col("_total")).alias("_p"))
    share = share.checkpoint()
    nodes = share.select(F.col("_u").alias("node")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    base = (1.0 - damping) / n
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for rnd in range(1, max_rounds + 1):
        flow = share.join(ranks.select(F.col("node").alias("_u"), "rank"), ["_u"]).groupBy(
            F.col("_v").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        new = nodes.join(flow, ["node"], "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
        )
        if rnd % check_every == 0:
            new = new.checkpoint()
            delta = new.join(ranks.select("node", F.col("rank").alias("_old")), ["node"]).agg(
                F.max(F.abs(F.col("rank") - F.col("_old")))
            ).first()[0]
            ranks = new
            if delta is None or delta < tol:
                break
        else:
            ranks = new
    else:
        raise RuntimeError(f"ranks still changed by {tol} or more after {max_rounds} rounds")
    return ranks
