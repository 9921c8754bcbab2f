"""Analyses without an exact SQL statement: checked against brute force or their error bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tradepanel.operators.relational import unnest_groups
from tradepanel.plans.agreements import agreement_panel, in_force_pairs, load_agreement_inputs
from tradepanel.plans.analytics import (
    approx_distinct_products,
    approx_rate_quantiles,
    gravity_rta_effect,
    total_exports,
    trade_weighted_tariff,
)
from tradepanel.plans.concordance import concordance_nested, concordance_unpivot
from tradepanel.plans.tariffs import concordance_long, concordance_table, lines_table, tariff_panel
from tradepanel.sources.tables import read_table


def panel_of(spark, tables_dir):
    return tariff_panel(lines_table(spark, tables_dir), concordance_table(spark, tables_dir))


def test_approx_distinct_within_bounds(spark, data_root):
    panel = panel_of(spark, os.path.join(data_root, "sf0.01"))
    exact = panel.groupBy("year", "reporter_iso").agg(F.count_distinct("commodity_code").alias("exact"))
    joined = approx_distinct_products(panel).join(exact, ["year", "reporter_iso"], "full").collect()
    assert joined
    for r in joined:
        assert r.approx_commodities is not None and r.exact is not None
        assert abs(r.approx_commodities - r.exact) <= max(1, 0.05 * r.exact)


def test_approx_quantiles_within_bounds(spark, data_root):
    panel = panel_of(spark, os.path.join(data_root, "sf0.01"))
    values = panel.where("simple_average IS NOT NULL").select("year", "simple_average").toPandas()
    for r in approx_rate_quantiles(panel).collect():
        v = np.sort(values[values.year == r.year].simple_average.values)
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(v))
            positions = np.nonzero(v == got)[0] + 1
            assert positions.size
            best = min(abs(p - target) for p in positions)
            assert best <= 0.01 * len(v) + 1e-9


def test_gravity_matches_dummy_regression(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    trade = read_table(spark, tables, "trade_flows")
    panel = agreement_panel(*load_agreement_inputs(spark, tables))
    got = gravity_rta_effect(trade, panel).first()
    flows = total_exports(trade).groupBy("year", "reporter_iso", "partner_iso").agg(
        F.sum("trade_value_usd").alias("v")).where("v > 0")
    pairs = in_force_pairs(panel).select(
        "year", F.col("country").alias("reporter_iso"), F.col("partner").alias("partner_iso"), F.lit(1.0).alias("x"))
    pdf = flows.join(pairs, ["year", "reporter_iso", "partner_iso"], "left").fillna(0.0, ["x"]).toPandas()
    dummies = pd.get_dummies(pdf.reporter_iso + "|" + pdf.partner_iso).astype(float)
    years = pd.get_dummies(pdf.year.astype(str), drop_first=True).astype(float)
    design = np.column_stack([pdf.x.values, dummies.values, years.values])
    coef, *_ = np.linalg.lstsq(design, np.log(pdf.v.values.astype(float)), rcond=None)
    assert got.n_obs == len(pdf)
    assert math.isclose(got.estimate, coef[0], rel_tol=1e-6, abs_tol=1e-9)


def test_nesting_round_trips(spark, small_tables):
    conc = concordance_table(spark, small_tables)
    nested = concordance_nested(conc)
    assert nested.count() == 5
    back = unnest_groups(nested).select("hs12", "value").collect()
    flat = concordance_unpivot(conc).select("hs12", "value").collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, flat), key=repr)


def test_trade_weights_by_hand(spark):
    # Made-up imports: 010110 goes to two later codes, of which one has no rate; 020110 to one; 999999 to none.
    trade = spark.createDataFrame(
        [(6, "import", 2005, "are", "chl", "010110", 60), (6, "import", 2005, "are", "per", "010110", 40), (6, "import", 2005, "are", "chl", "020110", 50),
         (6, "import", 2005, "are", "chl", "999999", 7), (6, "import", 2005, "are", "wld", "010110", 900), (6, "export", 2005, "are", "chl", "010110", 900)],
        "aggregate_level int, trade_flow string, year int, reporter_iso string, partner_iso string, commodity_code string, trade_value_usd long",
    )
    triples = spark.createDataFrame(
        [("H2", "010110", "010121"), ("H2", "010110", "010129"), ("H2", "020110", "020110"), ("H1", "010110", "777777")],
        "nomen_code string, product_code string, commodity_code string",
    )
    panel = spark.createDataFrame(
        [(2005, "are", "010121", 4.0), (2005, "are", "010121", 6.0), (2005, "are", "020110", 20.0), (2006, "are", "010129", 9.0)],
        "year int, reporter_iso string, commodity_code string, simple_average double",
    )
    # 50 of 010121 at 5% and 50 of 020110 at 20%.
    assert [tuple(r) for r in trade_weighted_tariff(trade, panel, triples).collect()] == [(2005, "are", 12.5, 12.5, 100.0, 157.0)]


def test_trade_weights_do_not_exceed_imports(spark, small_tables):
    trade = read_table(spark, small_tables, "trade_flows")
    out = trade_weighted_tariff(trade, panel_of(spark, small_tables), concordance_long(concordance_table(spark, small_tables)))
    for r in out.collect():
        if r.covered_imports is not None:
            assert r.covered_imports <= r.total_imports * (1 + 1e-9)
        if r.weighted_rate is not None:
            assert r.weighted_rate >= 0
