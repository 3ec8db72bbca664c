"""Similarity join, connected components and prediction against brute force and held-out data."""

from __future__ import annotations

import itertools
import random

import pytest

from goldrecord.operators.graph import connected_components


def _grams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    # One hub linked to many nodes, as a shared placeholder value would be.
    edges += [("n000", n) for n in nodes[100:160]]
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
    members = {}
    for n in {x for e in edges for x in e}:
        members.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want
