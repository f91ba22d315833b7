"""Entity resolution equals a union-find over the same links."""

from __future__ import annotations

import random

import pytest

from ledgerloom.operators.components import connected_components
from ledgerloom.plans import integration
from ledgerloom.session import table


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return find


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_small_graph_with_a_chain_and_a_hub(spark, max_broadcast):
    # Records 1-2-3-4 chained through keys, 10..14 sharing one hub key, 20 alone.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"),
             *[(n, "hub") for n in range(10, 15)]]
    nodes = spark.createDataFrame([((n, n),) for n in (1, 2, 3, 4, 10, 11, 12, 13, 14, 20)],
                                  "node struct<rank:int,id:bigint>")
    e = spark.createDataFrame([((n, n), k) for n, k in edges], "node struct<rank:int,id:bigint>, key string")
    out = {r.node.id: r.label.id for r in connected_components(nodes, e, max_broadcast=max_broadcast).collect()}
    assert out == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 12: 10, 13: 10, 14: 10, 20: 20}


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_long_chain_and_random_links_match_union_find(spark, max_broadcast):
    draw = random.Random(5)
    links = [*zip(range(60), range(1, 60)), *((draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(50))]
    edges = [(node, key) for key, pair in enumerate(links) for node in pair]
    find, smallest = _union_find(links), {}
    for n in range(200):
        smallest.setdefault(find(n), n)
    out = connected_components(spark.createDataFrame([(n,) for n in range(200)], "node long"), spark.createDataFrame(edges, "node long, key long"),
                               max_rounds=10, max_broadcast=max_broadcast).collect()
    assert sorted(map(tuple, out)) == [(n, smallest[find(n)]) for n in range(200)]


def test_account_entities_match_union_find(spark, sf):
    crm, web, landing = (table(spark, sf, n) for n in ("crm_accounts", "web_signups", "landing_lines"))
    got = {(r.source, r.source_id): (r.entity_source, r.entity_id, r.entity_size)
           for r in integration.account_entities(crm, web, landing).collect()}
    rank = {"crm": 1, "web": 2, "partner": 3}
    recs = integration.integrate_sources(
        crm.dropDuplicates(["crm_row_id"]), web,
        integration.valid_partner_records(landing).where("partner_id IS NOT NULL")).collect()
    links = []
    nodes = set()
    for r in recs:
        node = (rank[r.source], r.source_id)
        nodes.add(node)
        e = (r.email or "").strip(" ").lower()
        a = (r.account_ref or "").strip(" ").upper()
        if e:
            links.append((node, ("e", e)))
        if a:
            links.append((node, ("a", a)))
    find = _union_find([(n, k) for n, k in links])
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    names = {v: k for k, v in rank.items()}
    expected = {}
    for members in comp.values():
        head = min(members)
        for m in members:
            expected[(names[m[0]], m[1])] = (names[head[0]], head[1], len(members))
    assert got == expected
