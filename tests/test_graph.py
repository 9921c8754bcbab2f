"""Connected components against a brute-force union-find."""

from __future__ import annotations

import random

import pytest

from tradepanel.operators.graph import connected_components
from tradepanel.plans.agreements import agreement_blocs_by_year, agreement_panel
from tradepanel.sources.tables import read_table


def union_find(edges):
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
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    vertices = [f"v{i:03d}" for i in range(60)]
    edges = [(g, rng.choice(vertices), rng.choice(vertices)) for g in (1, 2) for _ in range(45)]
    # A long chain, so labels must travel far.
    edges += [(3, f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(edges, "g int, src string, dst string")
    got = {(r.g, r.vertex): r.component for r in connected_components(df, ["g"]).collect()}
    expected = {}
    for g in (1, 2, 3):
        for v, root in union_find([(a, b) for gg, a, b in edges if gg == g]).items():
            expected[(g, v)] = root
    assert got == expected


def test_blocs_cover_in_force_countries(spark, small_tables):
    panel = agreement_panel(read_table(spark, small_tables, "treaty_dyads"), read_table(spark, small_tables, "country_names"))
    blocs = agreement_blocs_by_year(panel).collect()
    in_force = panel.where("rta = 1").collect()
    vertices = {(r.year, r.country1) for r in in_force} | {(r.year, r.country2) for r in in_force}
    assert {(r.year, r.country) for r in blocs} == vertices
    for r in blocs:
        assert r.bloc <= r.country
    sizes = {}
    for r in blocs:
        sizes.setdefault((r.year, r.bloc), set()).add(r.country)
    assert all(len(sizes[(r.year, r.bloc)]) == r.bloc_size for r in blocs)
