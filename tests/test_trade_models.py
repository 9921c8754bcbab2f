"""Trade models against direct solutions on small networks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tradepanel.plans import trade_models as models

PAIRS = "year int, exporter_iso string, importer_iso string, exports_usd long, rta int"


def network(seed: int, countries: int = 7, years: int = 6) -> pd.DataFrame:
    """Made-up exports that agreements raise by half, with gaps and zeros."""
    random = np.random.default_rng(seed)
    names = [f"c{i:02}" for i in range(countries)]
    starts = {frozenset((a, b)): random.integers(1, 2 * years) for a in names for b in names if a != b}
    rows = []
    for year in range(years):
        for a in names:
            for b in names:
                if a != b and random.random() < 0.9:
                    rta = int(year >= starts[frozenset((a, b))])
                    mean = 40 * math.exp(0.4 * rta) * (1 + int(a[1:])) * (1 + int(b[1:]) % 3)
                    rows.append((2002 + year, a, b, int(random.poisson(mean) * (random.random() > 0.1)), rta))
    return pd.DataFrame(rows, columns=[part.split()[0] for part in PAIRS.split(", ")])


def dummy_regression(data: pd.DataFrame) -> float:
    """The same model with a column for every factor, fitted by Newton steps."""
    groups = [data.year.astype(str) + data.exporter_iso, data.year.astype(str) + data.importer_iso, data.exporter_iso + data.importer_iso]
    x = np.column_stack([data.rta, *[pd.get_dummies(g).to_numpy(float) for g in groups]])
    y = data.exports_usd.to_numpy(float)
    expected = y + y.mean()
    for _ in range(60):
        target = np.log(expected) + (y - expected) / expected
        weight = np.sqrt(expected)
        beta = np.linalg.lstsq(x * weight[:, None], target * weight, rcond=None)[0]
        expected = np.exp(x @ beta)
    return beta[0]


def test_structural_gravity_equals_a_dummy_regression(spark):
    data = network(1)
    row = models.structural_gravity(spark.createDataFrame(data, PAIRS)).first()
    assert math.isclose(row.rta_effect, dummy_regression(data), abs_tol=1e-6)
    assert math.isclose(row.export_change, math.expm1(row.rta_effect)) and 0 < row.standard_error < 0.5
    assert (row.n_rows, row.n_zero_rows) == (len(data), int((data.exports_usd == 0).sum()))
    # A pair that never trades, a missing value, and another unit of money change nothing.
    more = [(2002 + t, "c00", "new", 0, t % 2) for t in range(4)] + [(2003, "c01", "new", None, 1)]
    scaled = data.assign(exports_usd=data.exports_usd * 1000)
    table = spark.createDataFrame(scaled, PAIRS).union(spark.createDataFrame(more, PAIRS))
    other = models.structural_gravity(table).first()
    assert math.isclose(other.rta_effect, row.rta_effect, abs_tol=1e-7) and other.n_rows == len(data) + 4


def test_an_effect_that_flows_cannot_tell_is_missing(spark):
    data = network(2)
    always = data.assign(rta=(data.exporter_iso < "c03").astype(int))  # the pairs' factors explain it
    never = data.assign(rta=0)
    for case in (always, never, data.head(0)):
        row = models.structural_gravity(spark.createDataFrame(case, PAIRS) if len(case) else spark.createDataFrame([], PAIRS)).first()
        assert row.rta_effect is row.standard_error is row.export_change is None and row.n_rows == len(case)


def test_trade_without_agreements_keeps_all_totals(spark):
    data = network(3)
    pairs = spark.createDataFrame(data, PAIRS)
    found = models.trade_without_agreements(pairs, 0.4).toPandas()
    assert len(found) == (data.exports_usd > 0).sum()
    for side in ("exporter_iso", "importer_iso"):
        totals = found.groupby(["year", side])[["exports_usd", "exports_without"]].sum()
        assert np.allclose(totals.exports_usd, totals.exports_without, rtol=1e-9)
    # The flows' cross ratios lose exactly the effect of the agreements.
    year = found[found.year == found[found.rta == 1].year.max()].set_index(["exporter_iso", "importer_iso"])
    change = (np.log(year.exports_without / year.exports_usd) + 0.4 * year.rta).unstack()
    change = change.dropna(thresh=4).dropna(axis=1)
    centred = change.sub(change.mean(axis=1), axis=0)
    assert np.allclose(centred - centred.mean(), 0, atol=1e-8)
    assert models.trade_without_agreements(pairs, None).where("exports_without is not null").count() == 0


def test_balanced_matrix_meets_both_totals(spark):
    random = np.random.default_rng(4)
    names = list("abcdef")
    exports = [(2002, a, b, int(random.integers(1, 1000))) for a in names for b in names]
    imports = [(2002, b, "010110", int(random.integers(1000, 9000))) for b in "abcd"] + [(2002, "a", "010121", None)]
    found = models.balanced_trade_matrix(
        spark.createDataFrame(exports, "year int, exporter_iso string, importer_iso string, exports_usd long"),
        spark.createDataFrame(imports, "year int, importer_iso string, commodity_code string, imports_usd long"),
    ).toPandas()
    by_exporter = found.groupby("exporter_iso")[["exports_usd", "balanced_usd"]].sum()
    by_importer = found.groupby("importer_iso").agg(exports=("exports_usd", "sum"), balanced=("balanced_usd", "sum"), total=("importer_total", "first"))
    assert np.allclose(by_exporter.exports_usd, by_exporter.balanced_usd) and np.allclose(by_importer.balanced, by_importer.total)
    reported = by_importer.total[list("abcd")] / [r[3] for r in imports[:4]]
    assert np.allclose(reported, reported.iloc[0]) and np.allclose(by_importer.total[["e", "f"]], by_importer.exports[["e", "f"]])


@pytest.mark.parametrize("factor", [1, 1000])
def test_centrality_solves_its_equations(spark, factor):
    flows = [("a", "b", 30), ("a", "c", 10), ("b", "c", 5), ("c", "a", 7), ("b", "d", 5), ("d", "d", 9), ("d", "a", 0), ("a", "b", None), ("a", "c", 20)]
    rows = [(2002, a, b, v and v * (factor if a == "b" else 1)) for a, b, v in flows] + [(2003, "x", "y", 1)]
    table = spark.createDataFrame(rows, "year int, exporter_iso string, importer_iso string, exports_usd long")
    found = {(r.year, r.country_iso): (r.centrality, r.trade_rank) for r in models.trade_centrality(table).collect()}
    # Of the shares that a country passes on, d passes all to everyone, as it exports nothing.
    shares = np.array([[0, 0.5, 0.5, 0], [0, 0, 0.5, 0.5], [1, 0, 0, 0], [0.25] * 4])
    expected = np.linalg.solve(np.eye(4) - 0.85 * shares.T, np.full(4, 0.15 / 4))
    assert np.allclose([found[2002, c][0] for c in "abcd"], expected, atol=1e-12)
    assert [found[2002, c][1] for c in "abcd"] == (4 - expected.argsort().argsort()).tolist()
    assert found[2003, "y"][1] == 1 and math.isclose(found[2003, "x"][0] + found[2003, "y"][0], 1)
