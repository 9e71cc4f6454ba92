"""Connected components and walk scores on hand-built graphs that need many rounds to converge."""

import random

import pytest

from assayflow.operators.graph import connected_components, weighted_pagerank


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_long_chain_hub_and_isolated_nodes(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1400))
    rng.shuffle(chain)                      # a path whose labels are in random order
    edges = list(zip(chain, chain[1:]))
    edges += [(5, x) for x in range(6, 60)]  # a hub
    edges += [(70, 71), (71, 70), (72, 72)]  # repeated edge, both directions, self loop
    nodes = set(chain) | set(range(5, 60)) | {70, 71, 72, 90, 91}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node BIGINT"),
                               spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == _union_find(nodes, edges)


def test_scores_of_a_star_need_few_steps(spark):
    # The walk swings between the middle and its leaves, so repeating it settles slowly.
    leaves, weights = range(1, 6), [1, 2, 3, 4, 5]
    nodes = spark.createDataFrame([(n,) for n in range(7)], "node BIGINT")  # node 6 has no edges
    edges = spark.createDataFrame([(0, n, w) for n, w in zip(leaves, weights)], "a BIGINT, b BIGINT, w BIGINT")
    got = dict(weighted_pagerank(nodes, edges, 0.85, max_iter=60).collect())
    middle = (1 + 0.85 * 5) / (1 - 0.85 ** 2)
    want = [middle, *[1 + 0.85 * middle * w / 15 for w in weights], 1]
    assert [got[n] for n in range(7)] == pytest.approx([x / sum(want) for x in want], rel=1e-8)
