"""Connected components against a plain union of links, and the rounds they take."""

from __future__ import annotations

import random

import pytest

from loanlens.config import reliable_checkpoint
from loanlens.operators.components import connected_components
from loanlens.operators.contacts import shared_contact_clusters
from loanlens.schemas import USER_DETAILS


def smallest_reachable(links):
    root = {}

    def find(v):
        root.setdefault(v, v)
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {v: find(v) for v in root}


def chain(order):
    return list(zip(order, order[1:]))


@pytest.mark.parametrize("order", [[1, *range(1000, 1, -1)], list(range(1, 1001))])
def test_long_chains_take_few_rounds(spark, order):
    kept = []

    def keep(df):
        kept.append(1)
        return reliable_checkpoint(df)

    found = connected_components(spark.createDataFrame(chain(order), "a long, b long"), keep)
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(order, 1)
    # Two tables at the start and three a round.
    assert len(kept) <= 2 + 3 * 12


def test_random_links(spark):
    rng = random.Random(8)
    links = [(rng.randrange(900), rng.randrange(900)) for _ in range(420)] + [(5000, k) for k in range(1000, 1300)] + [(7, 7)]
    odd = [*links, links[0], (None, 3), (4, None)]
    found = connected_components(spark.createDataFrame(odd, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == smallest_reachable(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_contact_clusters_of_a_long_chain(spark):
    """Made-up contacts: each client shares an e-mail with the one before and a phone with the one after."""
    order = [1, *range(300, 1, -1)]
    rows = [(u, None, f"chain{k // 2}@example.org", None, f"555{(k + 1) // 2:05d}") for k, u in enumerate(order)]
    found = shared_contact_clusters(spark.createDataFrame(rows, USER_DETAILS)).collect()
    assert {(r.user_id, r.cluster_id, r.cluster_size) for r in found} == {(u, 1, 300) for u in order}
