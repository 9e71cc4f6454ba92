"""Graph jobs over the compound co-usage graph, as iterative DataFrame plans.

Every iteration is a handful of joins and partial aggregates keyed by node id.  Results are
checkpointed into the shared checkpoint folder every few iterations, so plans stay short and
a lost executor costs only the iterations since.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.session import cut_lineage

ITERATIONS_PER_CHECKPOINT = 10
SCORE_ROW_BYTES = 40  # an id and two doubles plus row overhead, as held in a broadcast


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (0 or less disables broadcasting)."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        return int(value)
    except ValueError:
        units = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
        v = value.strip().lower().rstrip("b")
        return int(float(v[:-1]) * units[v[-1]]) if v and v[-1] in units else 10 << 20


def _both_ways(edges: DataFrame) -> DataFrame:
    """Directed (u, v) pairs for an undirected edge list (a, b)."""
    return (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node around u."""
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (d.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Each node has at most one parent (a -> b, b < a) and no parent has a parent."""
    multi = edges.groupBy("a").count().where(F.col("count") > 1).limit(1).count()
    if multi:
        return False
    chained = edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
    return chained.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component_id, component_size`` with component_id = smallest node reachable.

    ``nodes`` has column ``node``; ``edges`` has ``a, b`` (undirected, any order).
    Alternating large-star and small-star rounds (Kiveris et al., 2014) shrink every
    component to a star around its smallest node in O(log^2 n) rounds.
    """
    e = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where(F.col("a") != F.col("b")).distinct())
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    parent = e.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    labelled = (nodes.select("node").distinct().join(parent, "node", "left")
                .select("node", F.coalesce("component_id", "node").alias("component_id")))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("node", "component_id", "component_size")


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                      tol: float = 1e-10, max_iter: int = 300) -> DataFrame:
    """``node, score``: stationary distribution of the damped weighted random walk.

    With probability ``damping`` the walk moves to a neighbour chosen in proportion to
    edge weight (``edges``: undirected ``a, b, w``), otherwise it jumps to a uniformly
    chosen node; a node without edges always jumps.  Up to a common factor, a node's score is therefore
    one plus ``damping`` times what flows in from its neighbours.

    As edges go both ways, the walk's eigenvalues are real and at most ``damping`` in size, so
    Chebyshev's iteration applies: each step also uses the scores before the last, and needs fewer
    steps than repeating the walk.  It starts from scores in proportion to edge weight and ends when a
    step changes the scores by less than ``tol`` (L1) of their sum, looked at every
    ``ITERATIONS_PER_CHECKPOINT`` steps.  The transition list is partitioned by source once, so each step
    shuffles only the scores and the contributions, and sorts neither.
    """
    spark = nodes.sparkSession
    edges = cut_lineage(edges.select("a", "b", "w"))
    d = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w")
         .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")))
    out_w = d.groupBy("src").agg(F.sum("w").alias("_wsum"))
    info = cut_lineage(nodes.select("node").distinct().join(out_w.withColumnRenamed("src", "node"), "node", "left"))
    n, linked, weight = info.agg(F.count(F.lit(1)), F.count("_wsum"), F.sum("_wsum")).first()
    if n == 0:
        return info.select("node", F.lit(0.0).alias("score"))
    parts = max(spark.sparkContext.defaultParallelism, 1)
    # A row without ``p`` hands a node's own scores on, so each step reads the scores once.
    own = info.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(None).cast("double").alias("p"))
    links = cut_lineage(d.join(info.withColumnRenamed("node", "src"), "src")
                        .select("src", "dst", (F.col("w") / F.col("_wsum")).alias("p")).unionByName(own)
                        .repartition(parts, "src")).persist(StorageLevel.MEMORY_AND_DISK)
    share = F.lit(damping / (1.0 - damping) * linked / (weight or 1)) * F.coalesce("_wsum", F.lit(0))
    scores = info.select("node", (F.lit(1.0) + share).alias("score"), F.lit(0.0).alias("before"))
    # The score vector has exactly n rows; broadcast it when that proven size fits the session's
    # broadcast threshold, otherwise each partition looks it up in a hash table of its part.
    small = n * SCORE_ROW_BYTES <= broadcast_limit(spark)
    pull = 1.0
    for first in range(0, max_iter, ITERATIONS_PER_CHECKPOINT):
        for step in range(first, first + ITERATIONS_PER_CHECKPOINT):
            if step:
                pull = 1.0 / (1.0 - damping ** 2 * (pull / 4 if step > 1 else 0.5))
            vector = scores.withColumnRenamed("node", "src")
            kept = F.col("p").isNull()
            flow = (links.join(F.broadcast(vector) if small else vector.hint("shuffle_hash"), "src").groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("score") * F.col("p")).alias("_in"), F.sum(F.when(kept, F.col("score"))).alias("_score"),
                         F.sum(F.when(kept, F.col("before"))).alias("_before")))
            walked = F.lit(1.0) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
            scores = flow.select("node", (F.lit(pull) * (walked - F.col("_before")) + F.col("_before")).alias("score"),
                                 F.col("_score").alias("before"))
        scores = cut_lineage(scores)
        change, total = scores.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score")).first()
        if change < tol * total:
            break
    else:
        raise RuntimeError(f"scores did not converge within {max_iter} iterations")
    links.unpersist()
    return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))
