"""Studies of tariff schedules: lasting reforms, shared schedules and duties that agreements save.

All start from the yearly rates per reporter and commodity that
:func:`tradepanel.plans.analytics.tariff_change_yoy` derives from the tariff panel.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.plans.agreements import agreement_panel, in_force_pairs, load_agreement_inputs
from tradepanel.plans.analytics import tariff_change_yoy
from tradepanel.plans.tariffs import MIN_YEAR, concordance_long, concordance_table, spread_lines_table, tariff_panel
from tradepanel.sources.tables import read_table

#: What each stretch of a rate series costs, in squared percentage points.
PENALTY = 1.0
#: Costs and rates that differ by less are equal.
EQUAL = 1e-9
#: Parts into which the commodities of a year are dealt to compare schedules.
COMMODITY_PARTS = 16

# The functions that run in Python workers travel with the tasks by value, so
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------------------
# Tariff regimes.


def cut_series(rates: np.ndarray, penalty: float) -> np.ndarray:
    """Where to cut series of equal length: for each start of a stretch, where it ends.

    ``rates`` has a row per series.  The best cut of a series' end is found from the last year
    backwards; a stretch that starts at ``i`` is followed by the best cut of what comes after it.
    """
    n, length = rates.shape
    cost, stretches = np.zeros((length + 1, n)), np.zeros((length + 1, n), np.int64)
    until = np.zeros((length, n), np.int64)
    for start in range(length - 1, -1, -1):
        mean, spread = np.zeros(n), np.zeros(n)
        costs, counts = np.empty((length - start, n)), np.empty((length - start, n), np.int64)
        for i in range(length - start):
            off = rates[:, start + i] - mean
            mean = mean + off / (i + 1)
            spread = spread + off * (rates[:, start + i] - mean)
            costs[i], counts[i] = spread + penalty + cost[start + i + 1], stretches[start + i + 1] + 1
        # Least cost, then fewest stretches, then the earliest end.
        least = costs.min(axis=0)
        counts[costs - least >= EQUAL] = length + 1
        best = counts.argmin(axis=0)
        every = np.arange(n)
        cost[start], stretches[start], until[start] = costs[best, every], counts[best, every], start + best + 1
    return until


def _cut_batches(penalty: float):
    def cut(batches):
        for batch in batches:
            sizes = batch["rates"].map(len).to_numpy()
            for size in np.unique(sizes):
                part = batch[sizes == size]
                rates, years = np.stack(part["rates"].to_numpy()), np.stack(part["years"].to_numpy())
                until = cut_series(rates, penalty)
                start, rows = np.zeros(len(part), np.int64), np.arange(len(part))
                while len(rows):
                    end = until[start, rows]
                    total = [rates[r, a:b].mean() for r, a, b in zip(rows, start, end)]
                    yield pd.DataFrame({
                        "reporter_iso": part["reporter_iso"].to_numpy()[rows], "commodity_code": part["commodity_code"].to_numpy()[rows],
                        "first_year": years[rows, start], "last_year": years[rows, end - 1], "n_years": end - start, "rate": total,
                    })
                    start, rows = end[end < size], rows[end < size]

    return cut


def tariff_regimes(rates: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Stretches of years with a steady rate, per reporter and commodity.

    The series are cut so that the squared differences between rates and the mean of their
    stretch, plus the ``penalty`` for each stretch, add up to least.  A higher penalty gives
    fewer, longer regimes.  A series has at most one rate a year.
    """
    in_order = F.sort_array(F.collect_list(F.struct("year", "avg_rate"))).alias("series")
    series = rates.groupBy("reporter_iso", "commodity_code").agg(in_order).select(
        "reporter_iso", "commodity_code", F.col("series.year").alias("years"), F.col("series.avg_rate").alias("rates")
    )
    schema = "reporter_iso string, commodity_code string, first_year int, last_year int, n_years bigint, rate double"
    return series.mapInPandas(_cut_batches(penalty), schema)


# ---------------------------------------------------------------------------
# Shared schedules.


def _compare(part: pd.DataFrame) -> pd.DataFrame:
    names, reporter = np.unique(part["reporter_iso"].to_numpy(object), return_inverse=True)
    codes, commodity = np.unique(part["commodity_code"].to_numpy(object), return_inverse=True)
    rates = np.full((len(names), len(codes)), np.nan)
    rates[reporter, commodity] = part["avg_rate"]
    found = [np.empty((5, 0))]
    for i in range(len(names) - 1):
        own = np.flatnonzero(~np.isnan(rates[i]))
        apart = np.abs(rates[i + 1 :, own] - rates[i, own])
        common = np.count_nonzero(~np.isnan(apart), axis=1)
        some = np.flatnonzero(common)
        equal, total = np.count_nonzero(apart[some] < EQUAL, axis=1), np.nansum(apart[some], axis=1)
        found.append(np.stack([np.full(len(some), i), i + 1 + some, common[some], equal, total]))
    first, second, common, equal, total = np.concatenate(found, axis=1)
    return pd.DataFrame({
        "year": part["year"].iloc[0], "reporter_a": names[first.astype(int)], "reporter_b": names[second.astype(int)],
        "n_common": common.astype(int), "n_equal": equal.astype(int), "difference": total,
    })


def tariff_schedule_similarity(rates: DataFrame) -> DataFrame:
    """Per year and pair of reporters with common commodities: how many, how many equal, and the mean difference.

    A year's commodities are dealt into parts; each part compares whole schedules at a time and
    returns one row per pair, so no row is made for a pair and a commodity.
    """
    parts = rates.withColumn("part", F.pmod(F.xxhash64("commodity_code"), F.lit(COMMODITY_PARTS)))
    schema = "year int, reporter_a string, reporter_b string, n_common bigint, n_equal bigint, difference double"
    found = parts.select("year", "part", "reporter_iso", "commodity_code", "avg_rate").groupBy("year", "part").applyInPandas(_compare, schema)
    return found.groupBy("year", "reporter_a", "reporter_b").agg(
        F.sum("n_common").alias("n_common"), F.sum("n_equal").alias("n_equal"),
        (F.sum("difference") / F.sum("n_common")).alias("mean_difference"),
    )


# ---------------------------------------------------------------------------
# Duties saved.


def agreement_duty_savings(
    trade: DataFrame, rates: DataFrame, triples: DataFrame, agreements: DataFrame, min_year: int = MIN_YEAR
) -> DataFrame:
    """Import duty at MFN rates per importer, partner and year, and what an agreement in force saves of it.

    Imports are classified in HS 2002 and rates in HS 2012: the value of a code is spread
    evenly over the codes that ``triples`` lead it to.  Values without a rate count as
    imports but carry no duty.  It is summed per pair and code before it is spread, so the
    joins see one row for each.
    """
    keys = ["year", "importer_iso", "partner_iso"]
    imports = (
        trade.where(
            (F.col("aggregate_level") == 6) & (F.col("trade_flow") == "import") & (F.col("year") >= min_year)
            & F.col("trade_value_usd").isNotNull() & ~F.col("partner_iso").isin("wld") & (F.col("partner_iso") != F.col("reporter_iso"))
        )
        .groupBy("year", F.col("reporter_iso").alias("importer_iso"), "partner_iso", F.col("commodity_code").alias("product_code"))
        .agg(F.sum("trade_value_usd").alias("value"))
    )
    targets = (
        triples.where((F.col("nomen_code") == "H2") & F.col("product_code").isNotNull() & F.col("commodity_code").isNotNull())
        .groupBy("product_code").agg(F.collect_set("commodity_code").alias("targets"))
    )
    parts = imports.join(targets, "product_code", "left").select(
        *keys, "value", (F.col("value") / F.size("targets")).alias("part"), F.posexplode_outer("targets").alias("place", "commodity_code")
    )
    rated = parts.join(rates.select("year", F.col("reporter_iso").alias("importer_iso"), "commodity_code", "avg_rate"), ["year", "importer_iso", "commodity_code"], "left")
    has_rate = F.col("avg_rate").isNotNull()
    sums = rated.groupBy(*keys).agg(
        F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("value"))).alias("imports_usd"),
        F.coalesce(F.sum(F.when(has_rate, F.col("part"))), F.lit(0.0)).alias("rated_imports_usd"),
        F.sum(F.col("part") * F.col("avg_rate") / 100).alias("mfn_duty_usd"),
    )
    in_force = in_force_pairs(agreements).select(
        "year", F.col("country").alias("importer_iso"), F.col("partner").alias("partner_iso"), F.lit(1).alias("rta")
    )
    return sums.join(in_force, keys, "left").select(
        *keys, "imports_usd", "rated_imports_usd", "mfn_duty_usd", F.coalesce("rta", F.lit(0)).alias("rta"),
        F.when(F.col("rta") == 1, F.col("mfn_duty_usd")).otherwise(0.0).alias("duty_saved_usd"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def yearly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = tariff_panel(spread_lines_table(spark, tables_dir), concordance_table(spark, tables_dir))
    return tariff_change_yoy(panel).select("year", "reporter_iso", "commodity_code", "avg_rate")


def tariff_regimes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tariff_regimes(yearly_rates(spark, tables_dir))


def tariff_schedule_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tariff_schedule_similarity(yearly_rates(spark, tables_dir))


def agreement_duty_savings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agreement_duty_savings(
        read_table(spark, tables_dir, "trade_flows"), yearly_rates(spark, tables_dir),
        concordance_long(concordance_table(spark, tables_dir)), agreement_panel(*load_agreement_inputs(spark, tables_dir)),
    )
