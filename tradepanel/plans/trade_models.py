"""Models of bilateral trade: what agreements do to exports, and where trade converges.

* :func:`structural_gravity` estimates the effect of agreements with zero flows counted.
* :func:`trade_without_agreements` works out the flows had there been no agreement.
* :func:`balanced_trade_matrix` reconciles exports with the imports that countries report.
* :func:`trade_centrality` ranks countries by their place in the export network.

A year of trade has at most one row for each ordered pair of countries, so steps
that need a whole year's network take it as one group; everything that spans years is
joined, summed and windowed by Spark.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.plans.agreements import agreement_panel, load_agreement_inputs
from tradepanel.plans.datasets import trade_pairs
from tradepanel.sources.storage import shared_dir
from tradepanel.sources.tables import read_table

PAIR = ["exporter_iso", "importer_iso"]
MOST_ROUNDS = 200
#: The estimate is final when a round moves it by less than the first and all factors, in logarithms, by less
#: than the second value.  It settles with the square of the factors' error.
SETTLED = (1e-10, 1e-5)
DAMPING = 0.85

# The functions that run in Python workers travel with the tasks by value, so
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_totals(flows: np.ndarray, row: np.ndarray, column: np.ndarray, rows: np.ndarray, columns: np.ndarray, most: int = 20_000) -> np.ndarray:
    """Scale the flows by a factor per row and one per column until they add up to the given totals."""
    flows = flows.astype(np.float64)
    for _ in range(most):
        by_row = rows / np.bincount(row, flows, len(rows))
        flows = flows * by_row[row]
        by_column = columns / np.bincount(column, flows, len(columns))
        flows *= by_column[column]
        if max(np.abs(by_row - 1).max(), np.abs(by_column - 1).max()) < 1e-12:
            break
    return flows


# ---------------------------------------------------------------------------
# The effect of agreements.


def telling_rows(rows: DataFrame) -> DataFrame:
    """The rows that can tell something about the effect, checkpointed.

    Rows are ``(year, exporter_iso, importer_iso, flow, rta)``.  A factor whose flows are all
    zero goes to zero, and one with a single row fits it whatever the effect, so both
    kinds of rows are left out, until none is left.
    """
    groups = [["year", "exporter_iso"], ["year", "importer_iso"], PAIR]
    size = -1
    while True:
        rows = rows.checkpoint(eager=True)
        if size == (size := rows.count()):
            return rows
        keep = F.lit(True)
        for keys in groups:
            window = Window.partitionBy(*keys)
            keep &= (F.count(F.lit(1)).over(window) > 1) & (F.sum("flow").over(window) > 0)
        rows = rows.withColumn("keep", keep).where("keep").drop("keep")


def _settle_year(step: float):
    """Fit one year to its exporters' and importers' totals, after a step of the effect.

    ``expected`` are the expected flows.  ``free`` is the agreement indicator less its
    projection on the factors; here its means per exporter and per importer are taken out.
    """

    def settle(year: pd.DataFrame) -> pd.DataFrame:
        row, column = pd.factorize(year["exporter_iso"])[0], pd.factorize(year["importer_iso"])[0]
        flow, free = year["flow"].to_numpy(), year["free"].to_numpy()
        expected = year["expected"].to_numpy() * np.exp(step * free)
        expected = fit_totals(expected, row, column, np.bincount(row, flow), np.bincount(column, flow))
        weights = [(of, np.bincount(of, expected)) for of in (row, column)]
        for _ in range(20_000):
            before = free
            for of, weight in weights:
                free = free - (np.bincount(of, expected * free) / weight)[of]
            if np.abs(free - before).max() < 1e-12:
                break
        return year.assign(expected=expected, free=free)

    return settle


def structural_gravity(pairs: DataFrame) -> DataFrame:
    """One row with the effect of an agreement in force on exports, by Poisson regression.

    ``pairs`` holds ``exports_usd`` and ``rta`` per year and ordered pair.  Expected exports are
    ``exp(rta_effect * rta)`` times a factor per exporter and year, one per importer and year
    and one per pair.  Each round fits the years' factors, then the pairs', and moves the
    effect by the step that the part of ``rta`` which no factor explains asks for.  The
    standard error allows for related errors within a pair.  The estimates are NULL if
    the flows can't tell the effect from the factors.
    """
    shared_dir(pairs.sparkSession)
    flows = pairs.where("exports_usd >= 0")
    n_rows, n_zero = flows.agg(F.count(F.lit(1)), F.count_if(F.col("exports_usd") == 0)).first()
    flows = flows.select("year", *PAIR, F.col("exports_usd").cast("double").alias("flow"), F.col("rta").cast("double").alias("rta"))
    state = telling_rows(flows)
    with_rta, without = state.agg(F.sum(F.col("flow") * F.col("rta")), F.sum(F.col("flow") * (1 - F.col("rta")))).first()
    effect = error = None
    if with_rta and without:
        effect, error = _fit_effect(state)
    row = (effect, error, None if effect is None else math.expm1(effect), n_rows, n_zero)
    schema = "rta_effect double, standard_error double, export_change double, n_rows bigint, n_zero_rows bigint"
    return pairs.sparkSession.createDataFrame([row], schema)


def _fit_effect(rows: DataFrame) -> tuple[float | None, float | None]:
    """The effect and its standard error, or ``(None, None)`` if the factors explain all of ``rta``."""
    pair = Window.partitionBy(*PAIR)
    state = rows.withColumn("expected", F.lit(1.0)).withColumn("free", F.col("rta"))
    residual = F.col("free") * (F.col("flow") - F.col("expected"))
    effect = step = 0.0
    for _ in range(MOST_ROUNDS):
        years = state.groupBy("year").applyInPandas(_settle_year(step), state.schema)
        scale = F.sum("flow").over(pair) / F.sum("expected").over(pair)
        mean = F.sum(F.col("expected") * F.col("free")).over(pair) / F.sum("expected").over(pair)
        moved = years.select(
            "year", *PAIR, "flow", "rta", (F.col("expected") * scale).alias("expected"), (F.col("free") - mean).alias("free"),
            F.greatest(F.abs(F.log(scale)), F.abs(mean)).alias("moved"),
        ).checkpoint(eager=True)
        pull, weight, all_weight, change = moved.agg(
            F.sum(residual), F.sum(F.col("expected") * F.col("free") ** 2), F.sum(F.col("expected") * F.col("rta")), F.max("moved")
        ).first()
        state = moved.drop("moved")
        if weight <= 1e-10 * all_weight:
            return None, None
        step = max(-1.0, min(1.0, pull / weight))
        effect += step
        if abs(step) < SETTLED[0] and change < SETTLED[1]:
            break
    # Flows that near zero for ever keep a few factors moving, but hardly the effect.
    if abs(step) > 1e-6:
        raise RuntimeError(f"the effect of agreements did not settle within {MOST_ROUNDS} rounds")
    within = state.groupBy(*PAIR).agg(F.sum(residual).alias("pull"))
    return effect, math.sqrt(within.agg(F.sum(F.col("pull") ** 2)).first()[0]) / weight


def _without(effect: float):
    def rescale(year: pd.DataFrame) -> pd.DataFrame:
        flow = year["exports_usd"].to_numpy(np.float64)
        row, column = pd.factorize(year["exporter_iso"])[0], pd.factorize(year["importer_iso"])[0]
        base = flow * np.exp(-effect * year["rta"].to_numpy())
        return year.assign(exports_without=fit_totals(base, row, column, np.bincount(row, flow), np.bincount(column, flow)))

    return rescale


def trade_without_agreements(pairs: DataFrame, effect: float | None) -> DataFrame:
    """Each positive flow with ``exports_without``, its value had no agreement been in force.

    Flows with an agreement lose its ``effect``; then all flows of a year are scaled by exporter
    and by importer until everyone's totals are what they were.  Without an effect the value
    is NULL.
    """
    flows = pairs.where("exports_usd > 0").select("year", *PAIR, "exports_usd", "rta")
    result = flows.withColumn("exports_without", F.lit(None).cast("double"))
    return result if effect is None else flows.groupBy("year").applyInPandas(_without(effect), result.schema)


# ---------------------------------------------------------------------------
# Reconciled totals and centrality.


def _balance(year: pd.DataFrame) -> pd.DataFrame:
    row, column = pd.factorize(year["exporter_iso"])[0], pd.factorize(year["importer_iso"])[0]
    flow, reported = year["exports_usd"].to_numpy(np.float64), year["imports_usd"].to_numpy(np.float64)
    into = np.bincount(column, flow)
    imports = np.full(len(into), np.nan)
    imports[column] = reported
    known = imports > 0
    # Reported imports hold freight and goods of unknown origin: only their proportions count.
    if known.any():
        into = np.where(known, np.where(known, imports, 0) * (into[known].sum() / imports[known].sum()), into)
    flows = fit_totals(flow, row, column, np.bincount(row, flow), into, most=2000)
    return year.assign(balanced_usd=flows, importer_total=into[column]).drop(columns="imports_usd")


def balanced_trade_matrix(exports: DataFrame, imports: DataFrame) -> DataFrame:
    """Exports per year and ordered pair, scaled to agree with the imports that countries report.

    ``exports`` are yearly records per pair, which add up, and ``imports`` yearly records per
    importer.  Exporters keep their totals.  Importers that report get totals in proportion to
    their reports, which together equal the exports to them; the others keep theirs.
    ``balanced_usd`` is the reconciled flow and ``importer_total`` what the importer's flows should
    add up to.  They do, and so do the exporters', unless countries trade with so few
    partners that no scaling can meet all totals; then importers' totals are met first.
    """
    flows = exports.where(F.col("exporter_iso") != F.col("importer_iso")).groupBy("year", *PAIR)
    flows = flows.agg(F.sum("exports_usd").alias("exports_usd")).where("exports_usd > 0")
    reported = imports.groupBy("year", "importer_iso").agg(F.sum("imports_usd").cast("double").alias("imports_usd"))
    joined = flows.join(reported, ["year", "importer_iso"], "left").select("year", *PAIR, "exports_usd", "imports_usd")
    schema = "year int, exporter_iso string, importer_iso string, exports_usd bigint, balanced_usd double, importer_total double"
    return joined.groupBy("year").applyInPandas(_balance, schema)


def _rank_countries(year: pd.DataFrame) -> pd.DataFrame:
    names, codes = np.unique(np.concatenate([year["exporter_iso"], year["importer_iso"]]).astype(object), return_inverse=True)
    source, target = np.split(codes, 2)
    value = year["exports_usd"].to_numpy(np.float64)
    total = np.bincount(source, value, len(names))
    share = value / total[source]
    score = np.full(len(names), 1 / len(names))
    while True:
        passed = np.bincount(target, score[source] * share, len(names)) + score[total == 0].sum() / len(names)
        after = (1 - DAMPING) / len(names) + DAMPING * passed
        settled = np.abs(after - score).sum() < 1e-14
        score = after / after.sum()
        if settled:
            break
    rank = np.empty(len(names), np.int32)
    rank[np.lexsort((names, -score))] = np.arange(1, len(names) + 1)
    return pd.DataFrame({"year": year["year"].iloc[0], "country_iso": names, "centrality": score, "trade_rank": rank})


def trade_centrality(exports: DataFrame) -> DataFrame:
    """PageRank of the countries in each year's export network, and their rank by it.

    Exporters pass their score on to importers in proportion to their exports, so a
    country stands high if much of the trade of countries that stand high goes to it.
    """
    flows = exports.where(F.col("exporter_iso") != F.col("importer_iso")).groupBy("year", *PAIR)
    flows = flows.agg(F.sum("exports_usd").alias("exports_usd")).where("exports_usd > 0")
    return flows.groupBy("year").applyInPandas(_rank_countries, "year int, country_iso string, centrality double, trade_rank int")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_pairs(
        read_table(spark, tables_dir, "bilateral_exports"), agreement_panel(*load_agreement_inputs(spark, tables_dir))
    )


def structural_gravity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structural_gravity(_pairs(spark, tables_dir))


def trade_without_agreements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    pairs = _pairs(spark, tables_dir).checkpoint(eager=True)
    return trade_without_agreements(pairs, structural_gravity(pairs).first()["rta_effect"])


def balanced_trade_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balanced_trade_matrix(
        read_table(spark, tables_dir, "bilateral_exports"), read_table(spark, tables_dir, "commodity_imports")
    )


def trade_centrality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_centrality(read_table(spark, tables_dir, "bilateral_exports"))
