"""Data-quality audits of the raw tariff lines and of the recoding step.

Each audit is a ``DataFrame -> DataFrame`` function over the raw lines
(``mfn_tariff_lines``), the typed lines of :func:`tariff_ingest` or the
panel.  They aggregate before they join wherever possible, so the joins see
one row per member, code or key rather than one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.functions.codes import REVISION_LABELS, fix_iso_codes, reporter_token
from tradepanel.functions.text import (
    MISSING_TOKENS,
    clean_field,
    clean_name,
    clean_names,
    is_plain_number,
    lenient_int,
    trim_whitespace,
)
from tradepanel.operators.relational import bounded_broadcast, duplicate_keys, null_safe_anti_join
from tradepanel.plans.tariffs import (
    CONCORDANCE_MAX_ROWS,
    MIN_YEAR,
    TARGET_LABEL,
    concordance_long,
    concordance_table,
    is_csv_member,
    lines_table,
    select_members,
    spread_lines_table,
    tariff_panel,
    typed_lines_job,
)
from tradepanel.sources.tables import read_table


def member_inventory(lines: DataFrame) -> DataFrame:
    """One row per ``(archive, filename)`` with its raw line count and the winning archive."""
    inv = lines.groupBy("archive", "filename").agg(F.count(F.lit(1)).alias("n_lines"))
    return inv.withColumn("__latest", F.max("archive").over(Window.partitionBy("filename")))


def file_inventory(lines: DataFrame) -> DataFrame:
    """Archive members: line counts, whether each is read, and its reporter token."""
    inv = member_inventory(lines)
    is_csv = is_csv_member(F.col("filename"))
    return inv.select(
        "archive",
        "filename",
        "n_lines",
        is_csv.alias("is_csv"),
        (is_csv & (F.col("archive") == F.col("__latest"))).alias("selected"),
        reporter_token(F.col("filename")).alias("reporter_token"),
    )


def superseded_members(lines: DataFrame) -> DataFrame:
    """Members delivered in more than one archive and the archive whose copy wins."""
    inv = member_inventory(lines)
    return (
        inv.groupBy("filename")
        .agg(
            F.count(F.lit(1)).alias("n_archives"),
            F.max("archive").alias("kept_archive"),
            F.sum(F.when(F.col("archive") != F.col("__latest"), F.col("n_lines")).otherwise(0))
            .cast("bigint")
            .alias("n_dropped_lines"),
        )
        .where(F.col("n_archives") > 1)
    )


def repeated_raw_lines(lines: DataFrame) -> DataFrame:
    """Line positions delivered more than once within one member.

    Only keys seen at least twice are compared in full: a first aggregation
    on the three position columns finds them, and only their rows are then
    grouped on every column (NULLs equal) to tell copies from conflicts.
    """
    keys = ["archive", "filename", "line_no"]
    repeated = duplicate_keys(lines, keys, "n")
    rows = lines.join(repeated.select(*keys), keys, "left_semi")
    variants = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = variants.groupBy(*keys).agg(
        F.sum("__copies").cast("bigint").alias("n"), F.count(F.lit(1)).alias("__variants")
    )
    return per_key.select(*keys, "n", (F.col("__variants") == 1).alias("identical"))


# Raw numeric headers, audited under their snake_case names.
NUMERIC_HEADERS = (
    "Year",
    "Reporter_ISO_N",
    "Sum_Of_Rates",
    "Min_Rate",
    "Max_Rate",
    "SimpleAverage",
    "Nbr_NA_Lines",
    "Nbr_Free_Lines",
    "Nbr_AVE_Lines",
    "Nbr_Dutiable_Lines",
    "TotalNoOfValidLines",
    "TotalNoOfLines",
)
INTEGER_HEADERS = ("Year", "Reporter_ISO_N")


def numeric_parse_audit(lines: DataFrame) -> DataFrame:
    """Per numeric field of the read members: missing values and unparseable values.

    One pass over the selected members computes all 24 counts in a single
    aggregation; the one-row result is then unpivoted to one row per field.
    """
    selected = select_members(lines)
    aggs = []
    for header in NUMERIC_HEADERS:
        text = trim_whitespace(F.col(header))
        missing = text.isNull() | text.isin(*MISSING_TOKENS)
        if header in INTEGER_HEADERS:
            ok = lenient_int(text).isNotNull()
        else:
            ok = is_plain_number(text)
        name = clean_name(header)
        aggs.append(F.count(F.when(missing, 1)).alias(f"{name}__missing"))
        aggs.append(F.count(F.when(~missing & ~ok, 1)).alias(f"{name}__bad"))
    wide = selected.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(clean_name(h)).alias("field"),
                    F.col(f"{clean_name(h)}__missing").alias("n_missing"),
                    F.col(f"{clean_name(h)}__bad").alias("n_bad"),
                )
                for h in NUMERIC_HEADERS
            ]
        )
    )
    return wide.select(stack.alias("r")).select("r.field", "r.n_missing", "r.n_bad")


def product_code_audit(typed: DataFrame) -> DataFrame:
    """Typed lines whose product code is missing, short or malformed, per reporter."""
    code = F.col("product_code")
    problem = (
        F.when(code.isNull(), "null")
        .when(code.rlike(r"^[0-9]{1,5}$"), "short")
        .when(~code.rlike(r"^[0-9]{6}$"), "malformed")
    )
    return (
        typed.select("reporter_iso3", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("reporter_iso3", "problem")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def reporter_code_mismatch(typed: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Lines whose numeric reporter code disagrees with the reporter in the member name.

    Lines are first counted per ``(reporter_iso3, reporter_iso_n)``, so the
    joins with the code list see one row per combination.
    """
    counts = (
        typed.where(F.col("reporter_iso_n").isNotNull())
        .groupBy("reporter_iso3", "reporter_iso_n")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    codes = country_codes.select(
        F.col("country_code").cast("bigint").alias("__code"),
        F.lower("iso3_digit_alpha").alias("__iso"),
    )
    matching = codes.where(F.col("__iso").isNotNull())
    unmatched = counts.join(
        matching,
        (counts["reporter_iso_n"].cast("bigint") == matching["__code"])
        & (counts["reporter_iso3"] == matching["__iso"]),
        "left_anti",
    )
    known = codes.select("__code").distinct()
    flagged = unmatched.join(known, unmatched["reporter_iso_n"].cast("bigint") == known["__code"], "left")
    return flagged.select(
        "reporter_iso3", "reporter_iso_n", "n_lines", F.col("__code").isNotNull().alias("known")
    )


def revision_inventory(typed: DataFrame) -> DataFrame:
    """Revision labels of the typed lines, their line and file counts, and whether known."""
    per_file = typed.groupBy("nomen_code", "filename").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("nomen_code").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_files"),
    ).select(
        "nomen_code",
        "n_lines",
        "n_files",
        F.coalesce(F.col("nomen_code").isin(*REVISION_LABELS), F.lit(False)).alias("known"),
    )


def tariff_rejects(lines: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Every raw line that never reaches recoding, with the first reason that applies.

    Reasons, in order: ``not_csv``, ``superseded``, ``bad_year``,
    ``before_2002`` (the year floor) and ``unknown_revision``.
    """
    latest = (
        lines.select("filename", "archive").distinct().groupBy("filename").agg(F.max("archive").alias("__latest"))
    )
    tagged = lines.join(latest, "filename", "left")
    year_col = [c for c in lines.columns if clean_name(c) == "year"][0]
    nomen_col = [c for c in lines.columns if clean_name(c) == "nomen_code"][0]
    year = lenient_int(clean_field(F.col(year_col)))
    nomen = trim_whitespace(F.col(nomen_col))
    reason = (
        F.when(~is_csv_member(F.col("filename")), "not_csv")
        .when(F.col("archive") < F.col("__latest"), "superseded")
        .when(year.isNull(), "bad_year")
        .when(year < min_year, "before_2002" if min_year == 2002 else f"before_{min_year}")
        .when(~F.coalesce(nomen.isin(*REVISION_LABELS), F.lit(False)), "unknown_revision")
    )
    return (
        tagged.select("archive", "filename", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def panel_lineage(typed: DataFrame) -> DataFrame:
    """Which archive members feed each year and reporter folder of the panel."""
    return (
        typed.where(F.col("nomen_code").isin(*REVISION_LABELS))
        .groupBy("year", F.col("reporter_iso3").alias("reporter_iso"), "archive", "filename")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def first_n_files(typed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` member names of the typed lines, with their reporter code."""
    names = typed.select("filename", "reporter_iso3").distinct()
    top = names.orderBy("filename").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("filename")).cast("int").alias("rank"),
        "filename",
        "reporter_iso3",
    )


def tariff_line_lookup(typed: DataFrame, reporter_code: int, product_code: str) -> DataFrame:
    """Typed lines of one numeric reporter code and one exact product code text."""
    return typed.where(
        (F.col("reporter_iso_n") == F.lit(reporter_code)) & (F.col("product_code") == F.lit(product_code))
    )


def unmatched_products(typed: DataFrame, triples: DataFrame, target_label: str = TARGET_LABEL) -> DataFrame:
    """Product codes the concordance cannot recode, per revision.

    Lines are first counted per ``(nomen_code, product_code, reporter)``;
    the anti join against the size-checked triples then runs on that.
    """
    sources = [label for label in REVISION_LABELS if label != target_label]
    counts = (
        typed.where(F.col("nomen_code").isin(*sources))
        .groupBy("nomen_code", "product_code", "reporter_iso3")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = bounded_broadcast(triples.select("nomen_code", "product_code").distinct(), CONCORDANCE_MAX_ROWS)
    missing = null_safe_anti_join(counts, keys, ["nomen_code", "product_code"])
    return missing.groupBy("nomen_code", "product_code").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_reporters")
    )


def reporter_from_filename(lines: DataFrame) -> DataFrame:
    """Each distinct member name with its reporter token (no code fix) and whether it has one."""
    names = lines.select("filename").distinct()
    token = reporter_token(F.col("filename"))
    return names.select("filename", token.alias("token"), token.isNotNull().alias("has_token"))


def reporter_code_fixes(lines: DataFrame) -> DataFrame:
    """Each distinct reporter token of the member names and its current ISO3 code."""
    tokens = (
        lines.select(F.col("filename")).distinct()
        .select(reporter_token(F.col("filename")).alias("token"))
        .where(F.col("token").isNotNull())
        .distinct()
    )
    return tokens.select("token", fix_iso_codes(F.col("token")).alias("fixed"))


def header_names(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Position, raw name and snake_case name of every column of the raw lines."""
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("raw_name", T.StringType(), False),
            T.StructField("clean_name", T.StringType(), False),
        ]
    )
    rows = [(i + 1, raw, clean) for i, (raw, clean) in enumerate(zip(lines.columns, clean_names(lines.columns)))]
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_inventory(lines_table(spark, tables_dir))


def superseded_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return superseded_members(lines_table(spark, tables_dir))


def repeated_raw_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_raw_lines(lines_table(spark, tables_dir))


def numeric_parse_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numeric_parse_audit(spread_lines_table(spark, tables_dir))


def product_code_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_code_audit(typed_lines_job(spark, tables_dir))


def reporter_code_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporter_code_mismatch(
        typed_lines_job(spark, tables_dir), read_table(spark, tables_dir, "country_codes")
    )


def revision_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_inventory(typed_lines_job(spark, tables_dir))


def panel_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_lineage(typed_lines_job(spark, tables_dir))


def first_n_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_n_files(typed_lines_job(spark, tables_dir))


# A spot check of one numeric reporter and one product code, which some lines give without its leading zero.
LOOKUP_REPORTER_CODE = 324
LOOKUP_PRODUCT_CODE = "049899"


def tariff_line_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tariff_line_lookup(
        typed_lines_job(spark, tables_dir), LOOKUP_REPORTER_CODE, LOOKUP_PRODUCT_CODE
    )


def unmatched_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_products(
        typed_lines_job(spark, tables_dir), concordance_long(concordance_table(spark, tables_dir))
    )


def reporter_from_filename_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporter_from_filename(lines_table(spark, tables_dir))


def fix_iso_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporter_code_fixes(lines_table(spark, tables_dir))


def clean_header_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_names(spark, lines_table(spark, tables_dir))


def tariff_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = tariff_panel(spread_lines_table(spark, tables_dir), concordance_table(spark, tables_dir))
    return duplicate_keys(panel, ["year", "reporter_iso", "commodity_code"], "n")
