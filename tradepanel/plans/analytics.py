"""Analyses over the published panels and the trade flows.

Every function takes panel rows (``tariff_panel`` / ``agreement_panel``
output, published or not) and aggregates with partial, map-side combining, so
a reporter that holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.plans.agreements import (
    agreement_panel,
    in_force_pairs,
    load_agreement_inputs,
    rta_partner_counts,
)
from tradepanel.plans.tariffs import (
    MIN_YEAR,
    concordance_long,
    concordance_table,
    recode_products,
    spread_lines_table,
    tariff_panel,
    typed_lines_job,
)
from tradepanel.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ sketch behind the
# approximate distinct count: 1%, well inside a 5% error budget.
APPROX_DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def reporter_year_tariff_summary(panel: DataFrame) -> DataFrame:
    """Per year and reporter: rows, distinct commodities, mean rate, duty-free share, peak rate."""
    both = F.col("nbr_free_lines").isNotNull() & F.col("total_no_of_valid_lines").isNotNull()
    free = F.sum(F.when(both, F.col("nbr_free_lines")))
    valid = F.sum(F.when(both, F.col("total_no_of_valid_lines")))
    return panel.groupBy("year", "reporter_iso").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("commodity_code").alias("n_commodities"),
        F.avg("simple_average").alias("mean_simple_average"),
        F.when(valid != 0, free / valid).alias("free_line_share"),
        F.max("max_rate").alias("max_rate_peak"),
    )


def chapter_tariff_profile(panel: DataFrame) -> DataFrame:
    """Mean applied rate per year and HS chapter (first two digits) across reporters."""
    rows = panel.where(F.col("commodity_code").isNotNull() & F.col("simple_average").isNotNull())
    return rows.groupBy("year", F.substring("commodity_code", 1, 2).alias("chapter")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("reporter_iso").alias("n_reporters"),
        F.avg("simple_average").alias("mean_simple_average"),
    )


def tariff_change_yoy(panel: DataFrame) -> DataFrame:
    """Each reporter's rate per commodity and year, with the change since the previous year seen.

    The window partitions by (reporter, commodity): each partition holds at
    most one row per year.
    """
    rows = panel.where(F.col("commodity_code").isNotNull() & F.col("simple_average").isNotNull())
    per_year = rows.groupBy("reporter_iso", "commodity_code", "year").agg(
        F.avg("simple_average").alias("avg_rate")
    )
    w = Window.partitionBy("reporter_iso", "commodity_code").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rate = F.lag("avg_rate").over(w)
    return per_year.select(
        "reporter_iso",
        "commodity_code",
        "year",
        "avg_rate",
        prev_year.alias("prev_year"),
        (F.col("avg_rate") - prev_rate).alias("change"),
    )


def reporter_year_coverage(panel: DataFrame) -> DataFrame:
    """Per reporter: first and last year in the panel, years present, and gap years."""
    years = panel.select("reporter_iso", "year").distinct()
    return years.groupBy("reporter_iso").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
    ).select(
        "reporter_iso",
        "first_year",
        "last_year",
        "n_years",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("bigint").alias("n_gaps"),
    )


def approx_distinct_products(panel: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct commodity codes per year and reporter (HyperLogLog++ sketch)."""
    return panel.groupBy("year", "reporter_iso").agg(
        F.approx_count_distinct("commodity_code", rsd).alias("approx_commodities")
    )


def approx_rate_quantiles(panel: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and sketched median and 90th percentile of the average rate per year."""
    rows = panel.where(F.col("simple_average").isNotNull())
    q = F.percentile_approx("simple_average", [0.5, 0.9], accuracy)
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "year", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def tariff_rta_panel(summary: DataFrame, partner_counts: DataFrame) -> DataFrame:
    """The yearly reporter tariff summary with the reporter's number of agreement partners."""
    partners = partner_counts.select(
        "year", F.col("country").alias("reporter_iso"), "n_rta_partners"
    )
    joined = summary.join(partners, ["year", "reporter_iso"], "left")
    return joined.select(
        "year",
        "reporter_iso",
        "n_commodities",
        "mean_simple_average",
        F.coalesce("n_rta_partners", F.lit(0)).cast("bigint").alias("n_rta_partners"),
    )


def total_exports(trade: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Total-level export values to named partners, from ``min_year``."""
    return trade.where(
        (F.col("aggregate_level") == 0)
        & (F.col("trade_flow") == "export")
        & (F.col("year") >= min_year)
        & (F.col("partner_iso") != "wld")
        & F.col("trade_value_usd").isNotNull()
    ).select("year", "reporter_iso", "partner_iso", "trade_value_usd")


def rta_trade_share(trade: DataFrame, panel: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Share of each reporter's exports going to partners with an agreement in force.

    Exports are first summed per (year, reporter, partner), so the join with
    the in-force pairs sees one row per pair rather than one per record.
    """
    flows = (
        total_exports(trade, min_year)
        .groupBy("year", "reporter_iso", "partner_iso")
        .agg(F.sum("trade_value_usd").alias("value"))
    )
    pairs = in_force_pairs(panel).select(
        "year", F.col("country").alias("reporter_iso"), F.col("partner").alias("partner_iso"),
        F.lit(True).alias("__in_force"),
    )
    joined = flows.join(pairs, ["year", "reporter_iso", "partner_iso"], "left")
    out = joined.groupBy("year", "reporter_iso").agg(
        F.sum("value").alias("total_exports"),
        F.coalesce(F.sum(F.when(F.col("__in_force"), F.col("value"))), F.lit(0)).alias("rta_exports"),
    )
    return out.select(
        "year",
        "reporter_iso",
        F.col("total_exports").cast("bigint").alias("total_exports"),
        F.col("rta_exports").cast("bigint").alias("rta_exports"),
        F.when(F.col("total_exports") != 0, F.col("rta_exports") / F.col("total_exports")).alias("rta_share"),
    )


def trade_weighted_tariff(
    trade: DataFrame, panel: DataFrame, triples_to_hs12: DataFrame, min_year: int = MIN_YEAR
) -> DataFrame:
    """Import-weighted MFN rate per reporter and year, HS 2002 trade weighting HS 2012 rates.

    Six-digit import values from single partners (not the world total) are summed per (year, reporter, HS 2002 code),
    spread evenly over the HS 2012 codes the concordance maps each code to
    (so a split does not count the value twice), and joined to the reporter's
    mean rate for that commodity and year.  Output per (year, reporter):
    the weighted rate, the simple mean rate over the matched commodities, the
    covered import value and the total six-digit import value.
    """
    imports = (
        trade.where(
            (F.col("aggregate_level") == 6)
            & (F.col("trade_flow") == "import")
            & (F.col("year") >= min_year)
            & (F.col("partner_iso") != "wld")
            & F.col("trade_value_usd").isNotNull()
        )
        .groupBy("year", "reporter_iso", F.col("commodity_code").alias("hs02"))
        .agg(F.sum("trade_value_usd").alias("value"))
    )
    links = (
        triples_to_hs12.where(
            (F.col("nomen_code") == "H2") & F.col("product_code").isNotNull() & F.col("commodity_code").isNotNull()
        )
        .select(F.col("product_code").alias("hs02"), F.col("commodity_code").alias("hs12"))
        .distinct()
    )
    fan = links.groupBy("hs02").agg(F.count(F.lit(1)).alias("__targets"))
    links = links.join(fan, "hs02")
    # One row per commodity, however many source codes feed it.
    weighted = (
        imports.join(links, "hs02", "left")
        .groupBy("year", "reporter_iso", "hs12")
        .agg(F.sum(F.col("value") / F.coalesce(F.col("__targets"), F.lit(1))).alias("weight"))
    )
    rates = (
        panel.where(F.col("commodity_code").isNotNull() & F.col("simple_average").isNotNull())
        .groupBy("year", "reporter_iso", F.col("commodity_code").alias("hs12"))
        .agg(F.avg("simple_average").alias("rate"))
    )
    joined = weighted.join(rates, ["year", "reporter_iso", "hs12"], "left")
    matched = F.col("rate").isNotNull()
    out = joined.groupBy("year", "reporter_iso").agg(
        F.sum(F.when(matched, F.col("weight") * F.col("rate"))).alias("__wr"),
        F.sum(F.when(matched, F.col("weight"))).alias("covered_imports"),
        F.avg(F.when(matched, F.col("rate"))).alias("simple_mean_rate"),
        F.sum("weight").alias("total_imports"),
    )
    return out.select(
        "year",
        "reporter_iso",
        F.when(F.col("covered_imports") > 0, F.col("__wr") / F.col("covered_imports")).alias("weighted_rate"),
        "simple_mean_rate",
        "covered_imports",
        "total_imports",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tariff_panel(spread_lines_table(spark, tables_dir), concordance_table(spark, tables_dir))


def reporter_year_tariff_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporter_year_tariff_summary(_panel(spark, tables_dir))


def chapter_tariff_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chapter_tariff_profile(_panel(spark, tables_dir))


def tariff_change_yoy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tariff_change_yoy(_panel(spark, tables_dir))


def reporter_year_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporter_year_coverage(_panel(spark, tables_dir))


def approx_distinct_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows don't change a distinct count, so the panel is not deduplicated first."""
    triples = concordance_long(concordance_table(spark, tables_dir))
    return approx_distinct_products(recode_products(typed_lines_job(spark, tables_dir), triples))


def approx_rate_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rate_quantiles(_panel(spark, tables_dir))


def tariff_rta_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = reporter_year_tariff_summary(_panel(spark, tables_dir))
    partners = rta_partner_counts(agreement_panel(*load_agreement_inputs(spark, tables_dir)))
    return tariff_rta_panel(summary, partners)


def rta_trade_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rta_trade_share(
        read_table(spark, tables_dir, "trade_flows"), agreement_panel(*load_agreement_inputs(spark, tables_dir))
    )


def trade_weighted_tariff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_weighted_tariff(
        read_table(spark, tables_dir, "trade_flows"),
        _panel(spark, tables_dir),
        concordance_long(concordance_table(spark, tables_dir)),
    )


def gravity_rta_effect(trade: DataFrame, panel: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Effect of an agreement in force on bilateral exports, from a gravity equation.

    ``log(exports)`` of each (year, reporter, partner) is regressed on a 0/1
    agreement-in-force indicator with pair and year fixed effects.  By the
    Frisch-Waugh theorem the slope equals that of the regression of the
    pair-demeaned outcome on the pair-demeaned indicator and year dummies.
    Pair demeaning is a window per pair (bounded by the number of years);
    every cross-product the normal equations need is then summed in a single
    aggregation, and only that small (years + 1) square matrix reaches the
    driver, where it is solved.  Exact, one pass, no iteration.

    Output: one row with the estimate, its classical standard error, the
    t statistic, the implied proportional change in exports and the sample
    sizes.  Estimate and error are NULL when the indicator does not vary
    within pairs.
    """
    import numpy as np

    flows = (
        total_exports(trade, min_year)
        .groupBy("year", "reporter_iso", "partner_iso")
        .agg(F.sum("trade_value_usd").alias("value"))
        .where(F.col("value") > 0)
    )
    pairs = in_force_pairs(panel).select(
        "year", F.col("country").alias("reporter_iso"), F.col("partner").alias("partner_iso"),
        F.lit(1.0).alias("__rta"),
    )
    data = flows.join(pairs, ["year", "reporter_iso", "partner_iso"], "left").select(
        "year", "reporter_iso", "partner_iso",
        F.log("value").alias("y"),
        F.coalesce("__rta", F.lit(0.0)).alias("x"),
    )
    # One row per pair-year; kept for the three small aggregations below.
    data = data.cache()
    years = sorted(r.year for r in data.select("year").distinct().collect())
    pair = Window.partitionBy("reporter_iso", "partner_iso")

    def within(col):
        return col - F.avg(col).over(pair)

    # Regressors: the indicator and all year dummies but the first.
    names = ["x"] + [f"d{t}" for t in years[1:]]
    columns = [within(F.col("x")).alias("x")]
    columns += [within((F.col("year") == t).cast("double")).alias(f"d{t}") for t in years[1:]]
    demeaned = data.select(within(F.col("y")).alias("y"), *columns)
    sums = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(names):
        sums.append(F.sum(F.col(a) * F.col("y")).alias(f"xy_{i}"))
        for j in range(i, len(names)):
            sums.append(F.sum(F.col(a) * F.col(names[j])).alias(f"xx_{i}_{j}"))
    sums.append(F.sum(F.col("y") * F.col("y")).alias("yy"))
    counts = data.agg(F.count_distinct("reporter_iso", "partner_iso").alias("n_pairs")).first()
    totals = demeaned.agg(*sums).first() if years else None

    estimate = std_error = None
    n_obs = int(totals["n"]) if totals else 0
    if totals and n_obs:
        k = len(names)
        xx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xx[i, j] = xx[j, i] = totals[f"xx_{i}_{j}"] or 0.0
        xy = np.array([totals[f"xy_{i}"] or 0.0 for i in range(k)])
        rank = np.linalg.matrix_rank(xx, tol=1e-9 * max(1.0, float(np.abs(xx).max())))
        # The indicator is identified when dropping it lowers the rank.
        rank_without = np.linalg.matrix_rank(xx[1:, 1:], tol=1e-9 * max(1.0, float(np.abs(xx).max()))) if k > 1 else 0
        if rank > rank_without:
            beta = np.linalg.pinv(xx) @ xy
            estimate = float(beta[0])
            dof = n_obs - int(counts["n_pairs"]) - int(rank)
            sse = float(totals["yy"] - beta @ xy)
            if dof > 0:
                cov = np.linalg.pinv(xx) * max(sse, 0.0) / dof
                std_error = float(np.sqrt(cov[0, 0]))
    row = (
        "rta_in_force",
        estimate,
        std_error,
        estimate / std_error if estimate is not None and std_error else None,
        float(np.expm1(estimate)) if estimate is not None else None,
        n_obs,
        int(counts["n_pairs"]) if counts else 0,
        len(years),
    )
    data.unpersist()
    schema = (
        "term string, estimate double, std_error double, t_stat double, export_change double, "
        "n_obs bigint, n_pairs bigint, n_years bigint"
    )
    return trade.sparkSession.createDataFrame([row], schema)


def gravity_rta_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gravity_rta_effect(
        read_table(spark, tables_dir, "trade_flows"), agreement_panel(*load_agreement_inputs(spark, tables_dir))
    )
