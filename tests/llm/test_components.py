"""Connected components against a plain search, with blocks of links from one to all."""

from __future__ import annotations

import random

import pytest

from martworks.llm.components import connected_components


def plain_components(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        front = [] if node in found else [node]
        while front:
            at = front.pop()
            if at not in found:
                found[at] = node
                front += near[at]
    return found


def graph():
    """Links of a long chain, a hub, a clique, scattered pairs, repeated links and loops."""
    rng = random.Random(5)
    chain = rng.sample(range(-1000, 0), 150)
    links = list(zip(chain, chain[1:])) + [(5000, n) for n in range(4000, 4200)]
    links += [(a, b) for a in range(12) for b in range(12)]
    links += [(rng.randrange(100, 700), rng.randrange(100, 700)) for _ in range(250)]
    links += links[:40] + [(9999, 9999)]
    rng.shuffle(links)
    return links


@pytest.mark.parametrize("block", [1_000_000, 300, 20, 1])
def test_components_match_a_plain_search(spark, block):
    links = graph()
    frame = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = connected_components(frame, block).collect()
    found = {r["node"]: r["component"] for r in got}
    assert len(got) == len(found) and found == plain_components(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
