"""Small summaries beside the published tariff panel that answer questions about any range of years.

Each year and reporter folder of the panel has a summary of three values: the number of
rates, a sketch of the distinct commodity codes and a sketch of the rates' distribution.
Sketches of several years merge into one as exact as if it had seen all their rows, so a
range of years is answered without reading the panel again.  When folders are published
anew, only their summaries are renewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.plans.publishing import TARIFF_PANEL_SCHEMA, tariff_panel_job
from tradepanel.plans.tariffs import PANEL_KEYS
from tradepanel.sources.partitioned import PublishResult, publish_partitioned, read_partitioned
from tradepanel.sources.storage import fresh_dir

#: Registers of a distinct-count sketch, as a power of two: a standard error of 0.8%.
COUNT_POWER = 14
#: Size of a distribution sketch: a rank error of about 0.4%.
QUANTILE_SIZE = 800

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("reporter_iso", T.StringType()),
        T.StructField("n_rates", T.LongType()),
        T.StructField("commodities", T.BinaryType()),
        T.StructField("rates", T.BinaryType()),
    ]
)


def summarise_panel(panel: DataFrame) -> DataFrame:
    """One summary per year and reporter of tariff panel rows."""
    return panel.groupBy(*PANEL_KEYS).agg(
        F.count("simple_average").alias("n_rates"),
        F.hll_sketch_agg("commodity_code", COUNT_POWER).alias("commodities"),
        F.kll_sketch_agg_double("simple_average", QUANTILE_SIZE).alias("rates"),
    )


def publish_summaries(spark: SparkSession, panel_root: str, root: str, published: PublishResult | None = None) -> PublishResult:
    """Store the summaries of a published panel under ``root``, one folder per year and reporter.

    With ``published``, the outcome of publishing some folders of the panel, only these are read
    and renewed, and summaries of retired folders are retired.
    """
    if published is None:
        panel = read_partitioned(spark, panel_root, TARIFF_PANEL_SCHEMA, PANEL_KEYS)
        return publish_partitioned(summarise_panel(panel), root, PANEL_KEYS, retire_unwritten=True)
    years, reporters = ({values[i] for values in published.written} for i in (0, 1))
    where = {"year": lambda v: v in years, "reporter_iso": lambda v: v in reporters}
    panel = read_partitioned(spark, panel_root, TARIFF_PANEL_SCHEMA, PANEL_KEYS, where=where)
    folders = spark.createDataFrame([(int(y), r) for y, r in published.written], "year int, reporter_iso string")
    panel = panel.join(F.broadcast(folders), list(PANEL_KEYS), "left_semi")
    return publish_partitioned(summarise_panel(panel), root, PANEL_KEYS, retire=published.retired)


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, root, SUMMARY_SCHEMA, PANEL_KEYS)


def range_statistics(summaries: DataFrame) -> DataFrame:
    """Rates, distinct commodities and median rate of each reporter, for every range of its years.

    A range starts and ends in a year with a summary.  It is the window of a row that reaches
    some rows back, so the summaries are shuffled once, however many ranges there are.
    """
    most = summaries.groupBy("reporter_iso").count().agg(F.max("count")).first()[0] or 0
    by_year = Window.partitionBy("reporter_iso").orderBy("year")
    ranges = []
    for back in range(most):
        reach = by_year.rowsBetween(-back, 0)
        n = F.sum("n_rates").over(reach)
        median = F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("rates").over(reach), F.lit(0.5))
        values = F.struct(
            F.lag("year", back).over(by_year).alias("first_year"), F.col("year").alias("last_year"), n.alias("n_rates"),
            F.hll_sketch_estimate(F.hll_union_agg("commodities").over(reach)).alias("approx_commodities"),
            F.when(n > 0, median).alias("approx_median"),
        )
        ranges.append(F.when(F.row_number().over(by_year) > back, values))
    schema = "first_year int, last_year int, n_rates bigint, approx_commodities bigint, approx_median double"
    found = F.filter(F.array(*ranges), lambda r: r.isNotNull()) if ranges else F.array().cast(f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")
    return summaries.select("reporter_iso", found.alias("ranges")).select("reporter_iso", F.inline("ranges"))


def tariff_range_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tariff panel and its summaries, and answer all ranges from the summaries alone."""
    panel_root, root = fresh_dir(spark, "tariff_panel"), fresh_dir(spark, "tariff_summaries")
    tariff_panel_job(spark, tables_dir, panel_root)
    publish_summaries(spark, panel_root, root)
    return range_statistics(read_summaries(spark, root))
