"""Influence and communities in the repost graph, as iterative DataFrame jobs.

Both algorithms keep one row per node and one row per edge, join them once
per iteration and aggregate by node; lineage is cut with ``checkpoint()``
every iteration (``spark.checkpoint.dir`` must name a shared folder), so a lost
executor recomputes at most one iteration and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_EVERY = 5


def influence_rank(pairs: DataFrame, damping: float = 0.85, tol: float = 1e-5,
                   max_iter: int = 200) -> DataFrame:
    """Weighted PageRank with dangling-node redistribution.

    ``pairs``: ``(user_id, author_id, reposts)``; self-pairs are ignored.  An
    edge runs from the reposter to the author with weight ``reposts``; a node
    whose outgoing weights sum to 0 is treated as having no outgoing edge.
    score(v) = (1-d)/N + d * (sum_u score(u) w(u,v)/W(u) + dangling/N), where
    ``dangling`` is the total score of nodes without outgoing edges.  Scores
    sum to 1.  Iterates until the largest relative change of a score over the
    last iteration is below ``tol`` (checked every few iterations); the
    remaining error is then below about ``tol * d / (1 - d)``, under 1e-4
    relative for the default.
    """
    links = (pairs.filter(F.col("user_id") != F.col("author_id"))
             .select(F.col("user_id").alias("src"), F.col("author_id").alias("dst"),
                     F.col("reposts").cast("double").alias("w")))
    # Every endpoint is a node; an edge of weight 0 carries no influence, so a
    # node whose outgoing weight is 0 counts as having no outgoing edge.
    nodes = (links.select(F.col("src").alias("node"))
             .union(links.select(F.col("dst").alias("node"))).distinct())
    weighted = links.filter(F.col("w") > 0)
    out_w = weighted.groupBy("src").agg(F.sum("w").alias("w_total"))
    edges = (weighted.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("w_total")).alias("p"))
             .checkpoint())
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("user_id"), F.lit(0.0).alias("score"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("score"))
    for i in range(1, max_iter + 1):
        contrib = (edges.join(ranks.select(F.col("node").alias("src"), "score"), "src")
                   .groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("c")))
        # Total score of nodes without outgoing edges: one number per
        # iteration, read back and used as a literal.
        dangling = ranks.filter(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
        new = (ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
               .select("node", "has_out",
                       (F.lit((1.0 - damping) / n)
                        + F.lit(damping) * (F.coalesce("c", F.lit(0.0))
                                            + F.lit(dangling / n))).alias("score"),
                       F.col("score").alias("_old")))
        # Each step refers to the previous ranks twice, so the plan
        # would grow geometrically without a checkpoint per iteration.
        new = new.checkpoint()
        ranks = new.drop("_old")
        if i % CHECK_EVERY == 0:
            delta = new.agg(F.max(F.abs(F.col("score") - F.col("_old"))
                                  / F.col("score"))).first()[0]
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"scores still change after {max_iter} iterations")
    return ranks.select(F.col("node").alias("user_id"), "score")


def connected_components(pairs: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Components of the undirected repost graph by minimum-label propagation.

    Every node starts with the smallest id among itself and its neighbours; each
    round it takes the smallest label among its neighbours and its label's node
    (pointer jumping), which shortens long chains quickly. A label is looked up the
    same way for both, so a round is one join and one aggregate.
    Stops when no label changes.  Output: ``user_id, component_id,
    component_size`` with ``component_id`` the smallest id in the component.
    """
    there = F.struct(F.col("user_id").alias("a"), F.col("author_id").alias("b"))
    back = F.struct(F.col("author_id").alias("a"), F.col("user_id").alias("b"))
    edges = (pairs.where("user_id IS NOT NULL AND author_id IS NOT NULL")
             .select(F.inline(F.array(there, back))).distinct().checkpoint())
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    links = edges.where("a != b").select("a", "b", F.lit(None).cast(edges.schema["a"].dataType).alias("old"))
    for _ in range(max_iter):
        asked = links.union(labels.select("node", "label", "label"))
        step = (asked.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("label"), F.max("old").alias("old"))
                .checkpoint())
        labels = step.drop("old")
        if step.where("label != old").isEmpty():
            break
    else:
        raise RuntimeError(f"labels still change after {max_iter} iterations")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("component_id"),
        "component_size")
