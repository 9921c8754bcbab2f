"""Tariff regimes and range statistics against plain searches."""

from __future__ import annotations

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from tradepanel.plans import range_statistics as ranges
from tradepanel.plans.publishing import TARIFF_PANEL_SCHEMA
from tradepanel.plans.tariff_studies import tariff_regimes
from tradepanel.plans.tariffs import PANEL_KEYS, concordance_table, lines_table, tariff_panel
from tradepanel.sources.partitioned import publish_partitioned

RATES = "reporter_iso string, commodity_code string, year int, avg_rate double"


def best_cut(rates: list[float], penalty: float) -> tuple[int, ...]:
    """The ends of the stretches, found by trying every way to cut the series."""
    options = []
    for n in range(len(rates)):
        for cuts in combinations(range(1, len(rates)), n):
            ends = (*cuts, len(rates))
            parts = [rates[a:b] for a, b in zip((0, *cuts), ends)]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts)
            options.append((round(cost, 9), len(ends), ends))
    return min(options)[2]


def test_regimes_equal_a_search_of_all_cuts(spark):
    pick = random.Random(6)
    series = {str(i): [pick.choice((0.0, 1.0, 2.0, 5.0, 5.5, 12.25)) for _ in range(pick.randrange(1, 9))] for i in range(150)}
    series |= {"steady": [5.0] * 8, "tie": [0.0, 2.0, 0.0, 2.0]}
    rows = [("aaa", code, 2002 + 2 * t, rate) for code, rates in series.items() for t, rate in enumerate(rates)]
    for penalty in (1.0, 2.0):
        found = {}
        for r in tariff_regimes(spark.createDataFrame(rows, RATES).repartition(3), penalty).orderBy("first_year").collect():
            found.setdefault(r.commodity_code, []).append(r)
        for code, rates in series.items():
            ends = best_cut(rates, penalty)
            expected = [(2002 + 2 * a, 2002 + 2 * (b - 1), b - a, sum(rates[a:b]) / (b - a)) for a, b in zip((0, *ends), ends)]
            got = [(r.first_year, r.last_year, r.n_years, r.rate) for r in found[code]]
            assert [g[:3] for g in got] == [e[:3] for e in expected]
            assert all(math.isclose(g[3], e[3], abs_tol=1e-12) for g, e in zip(got, expected))
    assert tariff_regimes(spark.createDataFrame([], RATES)).count() == 0


def assert_ranges_fit(panel, found) -> None:
    rows = panel.select("reporter_iso", "year", "commodity_code", "simple_average").toPandas()
    expected = 0
    for reporter, own in rows.groupby("reporter_iso"):
        years = sorted(own.year.unique())
        expected += len(years) * (len(years) + 1) // 2
        for r in found[found.reporter_iso == reporter].itertuples():
            part = own[own.year.between(r.first_year, r.last_year)]
            rates = part.simple_average.dropna().sort_values().to_numpy()
            codes = part.commodity_code.nunique()
            assert r.first_year in years and r.last_year in years and r.n_rates == len(rates)
            assert abs(r.approx_commodities - codes) <= (max(1, 0.05 * codes) if codes else 0)
            if not len(rates):
                assert r.approx_median is None or math.isnan(r.approx_median)
                continue
            low, high = rates.searchsorted(r.approx_median) + 1, rates.searchsorted(r.approx_median, side="right")
            target = math.ceil(0.5 * len(rates))
            assert low <= high and max(low - target, target - high, 0) <= max(1, 0.02 * len(rates))
    assert len(found) == expected > 0


def test_ranges_are_answered_from_summaries(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    panel = tariff_panel(lines_table(spark, tables), concordance_table(spark, tables)).cache()
    publish_partitioned(panel, f"{scratch}/panel", PANEL_KEYS)
    ranges.publish_summaries(spark, f"{scratch}/panel", f"{scratch}/summaries")
    assert_ranges_fit(panel, ranges.range_statistics(ranges.read_summaries(spark, f"{scratch}/summaries")).toPandas())


def test_only_republished_folders_get_new_summaries(spark, scratch):
    # Made-up rows: one reporter without any rate, one folder that is published again with other rows.
    def rows(*keys):
        values = [(y, r, c, *[None] * 3, a, *[None] * 7) for y, r, c, a in keys]
        return spark.createDataFrame(values, TARIFF_PANEL_SCHEMA)

    old = rows((2002, "aaa", "010110", 5.0), (2003, "aaa", "010110", 7.0), (2002, "bbb", None, None))
    publish_partitioned(old, f"{scratch}/panel", PANEL_KEYS)
    first = ranges.publish_summaries(spark, f"{scratch}/panel", f"{scratch}/summaries")
    assert len(first.written) == 3
    new = rows((2003, "aaa", "010110", 1.0), (2003, "aaa", "010121", 1.0))
    published = publish_partitioned(new, f"{scratch}/panel", PANEL_KEYS, retire=[("2002", "bbb")])
    renewed = ranges.publish_summaries(spark, f"{scratch}/panel", f"{scratch}/summaries", published)
    assert renewed.written == [("2003", "aaa")] and renewed.retired == [("2002", "bbb")]
    found = ranges.range_statistics(ranges.read_summaries(spark, f"{scratch}/summaries")).orderBy("first_year", "last_year").collect()
    assert [tuple(r) for r in found] == [("aaa", 2002, 2002, 1, 1, 5.0), ("aaa", 2002, 2003, 3, 2, 1.0), ("aaa", 2003, 2003, 2, 2, 1.0)]
    assert ranges.range_statistics(ranges.summarise_panel(old.where(F.lit(False)))).count() == 0
