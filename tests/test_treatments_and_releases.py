"""Path search, walk scores, similar sets, conflicts, growth and releases on small graphs made up for these tests."""

import datetime
from collections import defaultdict, deque

import numpy as np
import pytest

from tests.helpers import rows
from typedgraph.model import Graph
from typedgraph.operators import diameter
from typedgraph.operators.components import connected_components
from typedgraph.operators.diameter import reach
from typedgraph.operators.reingest import HIGHEST_ID, keep_ids
from typedgraph.operators.restart_walk import walk_scores
from typedgraph.operators.treatments import similar_sets, treatment_conflicts
from typedgraph.storage import materialize


def random_edges(n, count, seed):
    return [tuple(map(int, e)) for e in np.random.default_rng(seed).integers(0, n, (count, 2))]


def test_walk_equals_a_matrix_product_with_a_hub_in_pieces(spark):
    edges = random_edges(30, 60, 2) + [(0, i) for i in range(30)] * 2
    links = np.zeros((30, 30))
    for a, b in edges:
        if a != b:
            links[a, b] += 1
            links[b, a] += 1
    start = np.zeros(30)
    start[[3, 4]] = 0.5
    value = start
    for _ in range(20):
        value = 0.15 * start + 0.85 * (links / np.maximum(links.sum(axis=1, keepdims=True), 1)).T @ value
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    starts = spark.createDataFrame([(3,), (4,), (4,)], "id bigint")
    got = {r.id: r.score for r in walk_scores(e, starts, links_per_piece=7).collect()}
    assert np.allclose([got.get(i, 0) for i in range(30)], value)
    assert {r.score for r in walk_scores(e, starts.limit(0)).collect()} == {0.0}


def test_a_common_member_does_not_pair_all_sets(spark):
    sets = {i: {0, 1, 2, *(range(10 * i, 10 * i + 4 + i % 2))} for i in range(1, 9)} | {50: {0, 1, 2}, 51: {0, 1, 2, 3}, 52: {0, 1}}
    members = spark.createDataFrame([(i, m) for i, s in sets.items() for m in s], "owner bigint, member bigint")
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a in sets for b in sets
        if a < b and len(sets[a] & sets[b]) >= 3 and 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    ]
    assert expected == [(50, 51, 3, 0.75)]
    assert rows(similar_sets(members)) == expected


def test_conflicts_count_edges_both_ways(spark):
    v = spark.createDataFrame([(0, "Disease", "d"), (1, "Drug", "a"), (2, "Drug", "b"), (3, "Drug", "c"), (4, None, None)], "id bigint, type string, code string")
    edges = [(0, 1), (0, 1), (0, 2), (0, 4), (1, 2), (2, 1), (2, 1), (2, 3), (2, 2), (4, 2)]
    e = spark.createDataFrame([(*x, 1) for x in edges], "src bigint, dst bigint, attr int")
    assert rows(treatment_conflicts(Graph(v, e))) == [(0, 1, 2, 1, 2)]


def farthest(n, edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    seen, out = set(), []
    for v in range(n):
        if v not in seen:
            found, queue = {v: 0}, deque([v])
            while queue:
                x = queue.popleft()
                for y in near[x] - found.keys():
                    found[y] = found[x] + 1
                    queue.append(y)
            seen |= found.keys()
            out.append((v, len(found), max(found.values())))
    return out


def test_reach_of_chains_rings_and_random_graphs(spark):
    ring = [(i, (i + 1) % 9) for i in range(9)]
    chain = [(10 + i, 11 + i) for i in range(3000)] + [(500, 9), (10, 2500)]
    edges = ring + chain + [(a + 3020, b + 3020) for a, b in random_edges(40, 36, 3)]
    v = spark.range(3060)
    found, rounds = reach(v, spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert sorted(map(tuple, found.collect())) == farthest(3060, edges)
    assert rounds < 30


def test_search_rounds_write_only_what_is_left(spark, monkeypatch):
    # A star of 300 leaves, and a ladder that takes a round per rung.
    ladder = [(301, 0), (302, 0)] + [(i, i + 2) for i in range(301, 323)] + [(i, i + 1) for i in range(301, 325, 2)]
    edges = [(0, i) for i in range(1, 301)] + ladder
    written = []

    def counted(df, name, *args):
        out = materialize(df, name, *args)
        if name in ("search-steps", "distances"):
            written.append(out.count())
        return out

    monkeypatch.setattr(diameter, "materialize", counted)
    found, rounds = reach(spark.range(325), spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert sorted(map(tuple, found.collect())) == farthest(325, edges)
    assert rounds > 10
    assert sum(written) < 8 * len(edges)


def test_saved_ids_stay_and_new_ones_are_free(spark):
    names = spark.createDataFrame([("Drug", "a"), ("Drug", "b"), ("Disease", "a")], "type string, code string")
    saved = spark.createDataFrame([(9, "Drug", "a"), (5, "Drug", "a")], "id bigint, type string, code string")
    used = spark.createDataFrame([(5,), (9,), (HIGHEST_ID - 1,)], "id bigint")
    first = keep_ids(names, saved, used)
    ids = {(r.type, r.code): r.id for r in first.collect()}
    assert ids == {("Drug", "a"): 5, ("Disease", "a"): 3, ("Drug", "b"): 4}
    again = keep_ids(names, first.select("id", "type", "code"), used)
    assert {(r.type, r.code): r.id for r in again.collect()} == ids
