"""Views of the HS product concordance: long form, nesting and recoding risk.

The concordance has one column per HS revision; a row says its codes
correspond.  No column is unique: splits (one source code, several targets),
merges (several sources, one target) and many-to-many links occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.functions.codes import LABEL_OF_COLUMN, REVISION_COLUMNS, recode_or_null
from tradepanel.operators.relational import nest_groups, unpivot_keep_nulls
from tradepanel.plans.tariffs import TARGET_LABEL, concordance_long, concordance_table

TARGET_COLUMN = "hs12"
SOURCE_COLUMNS = tuple(c for c in REVISION_COLUMNS if c != TARGET_COLUMN)


def concordance_unpivot(concordance: DataFrame) -> DataFrame:
    """``(hs12, equivalence, value)``: one row per source revision column, NULLs kept.

    A projection with no shuffle: the output has exactly five rows per input row.
    """
    return unpivot_keep_nulls(
        concordance.select(TARGET_COLUMN, *SOURCE_COLUMNS), [TARGET_COLUMN], SOURCE_COLUMNS, "equivalence", "value"
    ).select(TARGET_COLUMN, "equivalence", "value")


def concordance_nested(concordance: DataFrame) -> DataFrame:
    """One row per revision label with all its ``(hs12, value)`` pairs nested.

    Each label holds one element per concordance row, so a group is bounded
    by the size of the (fixed-size) concordance; expanding ``data`` gives the
    unpivoted rows back.
    """
    long = concordance_unpivot(concordance).select(
        recode_or_null(F.col("equivalence"), LABEL_OF_COLUMN.items()).alias("equivalence"),
        TARGET_COLUMN,
        "value",
    )
    return nest_groups(long, "equivalence", "data")


def concordance_quality(triples: DataFrame) -> DataFrame:
    """Per source revision: source codes, splits, merged targets and missing sources."""
    known = triples.where(F.col("product_code").isNotNull() & F.col("commodity_code").isNotNull())
    pairs = known.select("nomen_code", "product_code", "commodity_code").distinct()
    splits = (
        pairs.groupBy("nomen_code", "product_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("nomen_code")
        .agg(F.count(F.when(F.col("n") >= 2, 1)).alias("n_split"))
    )
    merges = (
        pairs.groupBy("nomen_code", "commodity_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("nomen_code")
        .agg(F.count(F.when(F.col("n") >= 2, 1)).alias("n_merged_targets"))
    )
    base = triples.groupBy("nomen_code").agg(
        F.count_distinct("product_code").alias("n_sources"),
        F.count(F.when(F.col("product_code").isNull(), 1)).alias("n_null_source"),
    )
    out = base.join(splits, "nomen_code", "left").join(merges, "nomen_code", "left")
    return out.select(
        "nomen_code",
        "n_sources",
        F.coalesce("n_split", F.lit(0)).cast("bigint").alias("n_split"),
        F.coalesce("n_merged_targets", F.lit(0)).cast("bigint").alias("n_merged_targets"),
        "n_null_source",
    )


def concordance_fan_in(triples: DataFrame) -> DataFrame:
    """Target codes fed by more than one source code of the same revision."""
    return (
        triples.where(F.col("product_code").isNotNull())
        .select("nomen_code", "commodity_code", "product_code")
        .distinct()
        .groupBy("nomen_code", "commodity_code")
        .agg(F.count(F.lit(1)).alias("n_sources"))
        .where(F.col("n_sources") > 1)
    )


def fan_in_sources(triples: DataFrame, revision: str, target_code: str) -> DataFrame:
    """Distinct source codes of ``revision`` that feed ``target_code``."""
    return (
        triples.where(
            (F.col("nomen_code") == revision)
            & (F.col("commodity_code") == target_code)
            & F.col("product_code").isNotNull()
        )
        .select("product_code")
        .distinct()
    )


def widest_fan_in_sources(triples: DataFrame, revision: str = "H0") -> DataFrame:
    """Source codes of the target with the most sources in ``revision``.

    The target is chosen by Spark (most distinct sources, then smallest
    code) and semi-joined back, so no value passes through the driver.
    """
    fan = concordance_fan_in(triples).where((F.col("nomen_code") == revision) & F.col("commodity_code").isNotNull())
    top = fan.orderBy(F.col("n_sources").desc(), F.col("commodity_code").asc()).limit(1)
    picked = triples.where(F.col("nomen_code") == revision).join(
        top.select("nomen_code", "commodity_code"), ["nomen_code", "commodity_code"], "left_semi"
    )
    return picked.where(F.col("product_code").isNotNull()).select("product_code").distinct()


def concordance_first_per_source(triples: DataFrame) -> DataFrame:
    """One target per source code: the smallest target code, NULL when all are NULL."""
    return (
        triples.where(F.col("product_code").isNotNull())
        .groupBy("nomen_code", "product_code")
        .agg(F.min("commodity_code").alias("commodity_code"))
    )


def first_target_row(triples: DataFrame) -> DataFrame:
    """The same choice as :func:`concordance_first_per_source`, keeping the whole row."""
    w = Window.partitionBy("nomen_code", "product_code").orderBy(F.col("commodity_code").asc_nulls_last())
    ranked = triples.where(F.col("product_code").isNotNull()).withColumn("__rn", F.row_number().over(w))
    return ranked.where("__rn = 1").drop("__rn")


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def concordance_unpivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concordance_unpivot(concordance_table(spark, tables_dir))


def concordance_nested_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concordance_nested(concordance_table(spark, tables_dir))


def concordance_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concordance_quality(concordance_long(concordance_table(spark, tables_dir), TARGET_LABEL))


def concordance_fan_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concordance_fan_in(concordance_long(concordance_table(spark, tables_dir)))


def fan_in_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return widest_fan_in_sources(concordance_long(concordance_table(spark, tables_dir)), "H0")


def concordance_first_per_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concordance_first_per_source(concordance_long(concordance_table(spark, tables_dir)))
