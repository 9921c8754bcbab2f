"""Data sets for analysts, derived from the published panels.

* :func:`tariff_series_filled` closes the gaps in each reporter's tariff series.
* :func:`gravity_dataset` joins exports, agreements and tariffs per country pair.
* :func:`tariff_release_diff` shows what later deliveries of a member changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.functions.codes import fix_iso_codes, reporter_token
from tradepanel.plans.agreements import agreement_panel, in_force_pairs, load_agreement_inputs
from tradepanel.plans.analytics import reporter_year_tariff_summary, tariff_change_yoy
from tradepanel.plans.publishing import stage_table
from tradepanel.plans.tariffs import (
    MIN_YEAR,
    PANEL_COLUMNS,
    concordance_long,
    concordance_table,
    is_csv_member,
    recode_products,
    spread_lines_table,
    tariff_ingest,
    tariff_panel,
)
from tradepanel.sources.partitioned import publish_partitioned, read_partitioned
from tradepanel.sources.storage import fresh_dir
from tradepanel.sources.tables import read_table

GRAVITY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("exporter_iso", T.StringType()),
        T.StructField("importer_iso", T.StringType()),
        T.StructField("exports_usd", T.LongType()),
        T.StructField("rta", T.IntegerType()),
        T.StructField("importer_mfn_rate", T.DoubleType()),
    ]
)


def tariff_series_filled(rates: DataFrame) -> DataFrame:
    """Each reporter's rate per commodity for every calendar year from its first to its last.

    ``rates`` holds ``(reporter_iso, commodity_code, year, avg_rate)``, and its distinct
    years are the calendar.  A year without a rate takes the latest earlier one;
    ``source_year`` tells which.  Each known rate is repeated for the calendar years up
    to the next known one, so a series needs one window and no join.
    """
    calendar = rates.agg(F.collect_set("year")).scalar()
    series = Window.partitionBy("reporter_iso", "commodity_code").orderBy("year")
    known = rates.select(
        "reporter_iso",
        "commodity_code",
        F.col("avg_rate").alias("rate"),
        F.col("year").alias("source_year"),
        F.coalesce(F.lead("year").over(series), F.col("year") + 1).alias("until"),
        calendar.alias("calendar"),
    )
    covered = F.filter("calendar", lambda year: (year >= F.col("source_year")) & (year < F.col("until")))
    return known.select("reporter_iso", "commodity_code", F.explode(covered).alias("year"), "rate", "source_year")


def trade_pairs(exports: DataFrame, agreements: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Exports and agreement in force per year and ordered country pair.

    ``exports`` holds yearly records per ``(exporter_iso, importer_iso)``, which add up
    (missing values are skipped), and ``agreements`` the agreement panel, in either
    order of a pair.
    """
    keys = ["year", "exporter_iso", "importer_iso"]
    flows = (
        exports.where((F.col("year") >= min_year) & (F.col("exporter_iso") != F.col("importer_iso")))
        .groupBy(*keys)
        .agg(F.sum("exports_usd").alias("exports_usd"))
    )
    pairs = in_force_pairs(agreements).select(
        "year", F.col("country").alias("exporter_iso"), F.col("partner").alias("importer_iso"), F.lit(1).alias("rta")
    )
    return flows.join(pairs, keys, "left").select(*keys, "exports_usd", F.coalesce("rta", F.lit(0)).alias("rta"))


def gravity_dataset(exports: DataFrame, agreements: DataFrame, tariffs: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Exports, agreement in force and the importer's mean MFN rate per year and country pair.

    The pairs are those of :func:`trade_pairs`; ``tariffs`` is the tariff panel.  Every pair
    and year of ``exports`` gives one row, with or without an agreement or a tariff.
    """
    rates = reporter_year_tariff_summary(tariffs).select(
        "year", F.col("reporter_iso").alias("importer_iso"), F.col("mean_simple_average").alias("importer_mfn_rate")
    )
    joined = trade_pairs(exports, agreements, min_year).join(rates, ["year", "importer_iso"], "left")
    return joined.select("year", "exporter_iso", "importer_iso", "exports_usd", "rta", "importer_mfn_rate")


def released_copies(lines: DataFrame) -> DataFrame:
    """``(filename, archive, __current, __first)``: the copies of members that the two releases take.

    Only reporters with a member that was delivered again can differ, so members of others are left out.
    """
    members = (
        lines.where(is_csv_member(F.col("filename")))
        .select("filename", "archive")
        .distinct()
        .groupBy("filename")
        .agg(F.min("archive").alias("first"), F.max("archive").alias("last"))
        .withColumn("reporter", F.coalesce(fix_iso_codes(reporter_token(F.col("filename"))), F.lit("")))
    )
    again = (F.col("first") != F.col("last")) & (F.col("reporter") != "")
    changed = members.groupBy(F.col("reporter").alias("changed")).agg(F.max(again).alias("again")).where("again")
    # A null-safe join, as Spark would look for missing reporters in every line otherwise.
    scope = members.join(changed, F.col("reporter").eqNullSafe(F.col("changed")), "left_semi")
    copies = scope.withColumn("archive", F.explode(F.array_distinct(F.array("first", "last"))))
    return copies.select(
        "filename",
        "archive",
        (F.col("archive") == F.col("last")).alias("__current"),
        (F.col("archive") == F.col("first")).alias("__first"),
    )


def tariff_release_diff(lines: DataFrame, concordance: DataFrame) -> DataFrame:
    """Panel rows that only the current or only the first release holds.

    The current release takes a member from its latest archive, the first one from its
    earliest.  Lines are typed and recoded once for both releases, and one aggregation finds
    which of the two hold a row.
    """
    typed = tariff_ingest(lines, members=released_copies(lines))
    rows = recode_products(typed, concordance_long(concordance), extra_columns=("remarks", "__current", "__first"))
    held = rows.groupBy(*PANEL_COLUMNS).agg(F.max("__current").alias("current"), F.max("__first").alias("first"))
    return held.where(F.col("current") != F.col("first")).select(
        F.when(F.col("current"), "added").otherwise("removed").alias("change"), *PANEL_COLUMNS
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def tariff_series_filled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled series of the tariff panel; the known rates are staged, as they are read twice."""
    panel = tariff_panel(spread_lines_table(spark, tables_dir), concordance_table(spark, tables_dir))
    rates = tariff_change_yoy(panel).select("reporter_iso", "commodity_code", "year", "avg_rate")
    return tariff_series_filled(stage_table(rates, f"{fresh_dir(spark, 'tariff_series')}/rates"))


def gravity_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the gravity data set, one folder per year, and return the tree read back."""
    root = fresh_dir(spark, "gravity_dataset")
    rows = gravity_dataset(
        read_table(spark, tables_dir, "bilateral_exports"),
        agreement_panel(*load_agreement_inputs(spark, tables_dir)),
        tariff_panel(spread_lines_table(spark, tables_dir), concordance_table(spark, tables_dir)),
    )
    publish_partitioned(rows, root, ["year"])
    return read_partitioned(spark, root, GRAVITY_SCHEMA, ["year"])


def tariff_release_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tariff_release_diff(spread_lines_table(spark, tables_dir), concordance_table(spark, tables_dir))
