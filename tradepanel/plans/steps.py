"""The building blocks of the two pipelines, each run on its own over the input tables.

Every job applies one step the way the panel pipelines use it (a lookup,
a filter, a recoding, a stacking), so a step can be inspected, timed and
tested in isolation.  Each has a reference query in DuckDB SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.functions.codes import (
    LABEL_OF_COLUMN,
    REVISION_COLUMNS,
    fix_iso_codes,
    recode_or_null,
    reporter_token,
)
from tradepanel.functions.text import lenient_double, lenient_int, trim_whitespace
from tradepanel.operators.relational import (
    bounded_broadcast,
    column_range,
    distinct_near,
    first_per_key,
    map_string_columns,
    move_to_front,
    natural_left_join,
    sort_rows,
    union_by_name,
    union_distinct,
    unnest_groups,
)
from tradepanel.plans.agreements import agreement_rows, country_lookup, resolve_side
from tradepanel.plans.concordance import concordance_nested
from tradepanel.plans.sql_fragments import (
    AGREEMENT_PANEL_CTE,
    MEASURE_LIST,
    TRIPLES_CTE,
    TYPED_LINES_CTE,
    clean_sql,
    integer_sql,
    number_sql,
    quote,
    token_sql,
    trim_sql,
    fix_sql,
)
from tradepanel.plans.tariffs import (
    CONCORDANCE_MAX_ROWS,
    clean_headers,
    concordance_long,
    concordance_table,
    is_csv_member,
    lines_table,
    spread_lines_table,
    type_fields,
    typed_lines_job,
)
from tradepanel.sources.tables import read_table

# Lines of a member that are brought together to find repeated ones.
LINES_PER_BLOCK = 4096

MIN_YEAR = 2002


def _dyads(spark, tables_dir):
    return read_table(spark, tables_dir, "treaty_dyads")


def _countries(spark, tables_dir):
    return read_table(spark, tables_dir, "country_names")


# --- Scans -------------------------------------------------------------------


def glob_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member names a case-sensitive ``*CSV`` pattern selects."""
    return lines_table(spark, tables_dir).where(is_csv_member(F.col("filename"))).select("filename").distinct()


GLOB_SCAN_SQL = "SELECT DISTINCT filename FROM mfn_tariff_lines WHERE ends_with(filename, 'CSV')"


def file_provenance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dyad rows tagged with the name of the file each was read from."""
    return _dyads(spark, tables_dir).select("*", F.col("_metadata.file_name").alias("source_file"))


FILE_PROVENANCE_SQL = "SELECT *, 'treaty_dyads.parquet' AS source_file FROM treaty_dyads"


def dimension_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric code list, checked for its columns, with lower-cased letters."""
    codes = read_table(spark, tables_dir, "country_codes")
    return codes.select("country_code", F.lower("iso3_digit_alpha").alias("iso3_digit_alpha"))


DIMENSION_SCAN_SQL = "SELECT country_code, lower(iso3_digit_alpha) AS iso3_digit_alpha FROM country_codes"


# --- Projections and filters ------------------------------------------------


def project_alias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country dimension as the lookup of the first side: ``countryx``, ``country1``."""
    return _countries(spark, tables_dir).select(
        F.col("country_iso").alias("countryx"), F.col("country_name_english").alias("country1")
    )


PROJECT_ALIAS_SQL = "SELECT country_iso AS countryx, country_name_english AS country1 FROM country_names"


def drop_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tariff lines without the numeric reporter code, which the panel does not use."""
    return typed_lines_job(spark, tables_dir).drop("reporter_iso_n")


DROP_COLUMNS_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT archive, filename, line_no, nomen_code, year, reporter_iso3, product_code, {MEASURE_LIST}, remarks FROM typed"""


def rename_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tariff lines with the reporter under its published name."""
    return typed_lines_job(spark, tables_dir).withColumnsRenamed({"reporter_iso3": "reporter_iso"})


RENAME_COLUMNS_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT archive, filename, line_no, nomen_code, year, reporter_iso_n, reporter_iso3 AS reporter_iso, product_code,
       {MEASURE_LIST}, remarks FROM typed"""


def move_to_front_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tariff lines with revision and reporter first, the other columns in order."""
    return move_to_front(typed_lines_job(spark, tables_dir), "nomen_code", "reporter_iso3")


MOVE_TO_FRONT_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT nomen_code, reporter_iso3, archive, filename, line_no, year, reporter_iso_n, product_code,
       {MEASURE_LIST}, remarks FROM typed"""


def column_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision columns of the concordance, ``hs92`` through ``hs17`` by position."""
    return column_range(concordance_table(spark, tables_dir), "hs92", "hs17")


COLUMN_RANGE_SQL = "SELECT hs92, hs96, hs02, hs07, hs12, hs17 FROM hs_concordance"


def derive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member names with the reporter token, then the fixed code derived from it."""
    names = lines_table(spark, tables_dir).select("filename").distinct()
    return names.withColumn("token", reporter_token(F.col("filename"))).withColumn(
        "reporter_iso3", fix_iso_codes(F.col("token"))
    )


DERIVE_COLUMNS_SQL = f"""
SELECT filename, {token_sql('filename')} AS token, {fix_sql(token_sql('filename'))} AS reporter_iso3
FROM (SELECT DISTINCT filename FROM mfn_tariff_lines)"""


def map_columns_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tariff lines with every text column trimmed of Unicode white space."""
    return map_string_columns(lines_table(spark, tables_dir), trim_whitespace)


_RAW_TEXT = (
    "archive", "filename", "NomenCode", "Year", "Reporter_ISO_N", "ProductCode", "Sum_Of_Rates", "Min_Rate",
    "Max_Rate", "SimpleAverage", "Nbr_NA_Lines", "Nbr_Free_Lines", "Nbr_AVE_Lines", "Nbr_Dutiable_Lines",
    "TotalNoOfValidLines", "TotalNoOfLines", "Remarks",
)
MAP_COLUMNS_BY_TYPE_SQL = "SELECT " + ", ".join(
    "line_no" if c == "line_no" else f'{trim_sql(chr(34) + c + chr(34))} AS "{c}"'
    for c in ("archive", "filename", "line_no") + _RAW_TEXT[2:]
) + " FROM mfn_tariff_lines"


def clean_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tariff lines under their snake_case column names."""
    return clean_headers(lines_table(spark, tables_dir))


CLEAN_NAMES_SQL = """
SELECT archive, filename, line_no, NomenCode AS nomen_code, "Year" AS year, Reporter_ISO_N AS reporter_iso_n,
  ProductCode AS product_code, Sum_Of_Rates AS sum_of_rates, Min_Rate AS min_rate, Max_Rate AS max_rate,
  SimpleAverage AS simple_average, Nbr_NA_Lines AS nbr_na_lines, Nbr_Free_Lines AS nbr_free_lines,
  Nbr_AVE_Lines AS nbr_ave_lines, Nbr_Dutiable_Lines AS nbr_dutiable_lines,
  TotalNoOfValidLines AS total_no_of_valid_lines, TotalNoOfLines AS total_no_of_lines, Remarks AS remarks
FROM mfn_tariff_lines"""


def year_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dyad rows from 2002 on; a missing year is dropped."""
    return _dyads(spark, tables_dir).where(F.col("year") >= MIN_YEAR)


YEAR_FILTER_SQL = "SELECT * FROM treaty_dyads WHERE year >= 2002"


def equality_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records of the total level and the export flow (two equalities)."""
    trade = read_table(spark, tables_dir, "trade_flows")
    return trade.where((F.col("aggregate_level") == 0) & (F.col("trade_flow") == "export"))


EQUALITY_FILTER_SQL = "SELECT * FROM trade_flows WHERE aggregate_level = 0 AND trade_flow = 'export'"


def drop_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved dyad rows with no missing column (before the year floor)."""
    return agreement_rows(_dyads(spark, tables_dir), _countries(spark, tables_dir)).dropna("any")


DROP_MISSING_SQL = f"""WITH {AGREEMENT_PANEL_CTE}
SELECT year, country1, country2, rta FROM resolved
WHERE year IS NOT NULL AND country1 IS NOT NULL AND country2 IS NOT NULL AND rta IS NOT NULL"""


# --- Joins -------------------------------------------------------------------


def natural_left_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dyads left-joined to the first-side lookup on the shared column ``country1``."""
    lookup = project_alias_job(spark, tables_dir)
    return natural_left_join(_dyads(spark, tables_dir), lookup)


NATURAL_LEFT_JOIN_SQL = """
SELECT d.year, d.country1, d.country2, d.at_least_one_valid_treaty, c.country_iso AS countryx
FROM treaty_dyads d LEFT JOIN country_names c ON d.country1 IS NOT DISTINCT FROM c.country_name_english"""


def dyad_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dyads with the exact dimension lookup of both sides, before any alias."""
    lookup = country_lookup(_countries(spark, tables_dir))
    d = resolve_side(_dyads(spark, tables_dir), "country1", "countryx", lookup, aliases=())
    return resolve_side(d, "country2", "countryy", lookup, aliases=())


DYAD_LOOKUP_SQL = """
SELECT d.year, d.country1, d.country2, d.at_least_one_valid_treaty, c1.country_iso AS countryx, c2.country_iso AS countryy
FROM treaty_dyads d
LEFT JOIN country_names c1 ON d.country1 IS NOT DISTINCT FROM c1.country_name_english
LEFT JOIN country_names c2 ON d.country2 IS NOT DISTINCT FROM c2.country_name_english"""


def concordance_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of the five source revisions with every matching HS 2012 code, before deduplication."""
    typed = typed_lines_job(spark, tables_dir).where(F.col("nomen_code").isin("H0", "H1", "H2", "H3", "H5"))
    triples = concordance_long(concordance_table(spark, tables_dir)).select(
        F.col("nomen_code").alias("__nc"), F.col("product_code").alias("__pc"), "commodity_code"
    )
    cond = (typed["nomen_code"] == triples["__nc"]) & typed["product_code"].eqNullSafe(triples["__pc"])
    return typed.join(bounded_broadcast(triples, CONCORDANCE_MAX_ROWS), cond, "left").drop("__nc", "__pc")


CONCORDANCE_JOIN_SQL = f"""WITH {TYPED_LINES_CTE},{TRIPLES_CTE}
SELECT t.*, c.commodity_code FROM typed t LEFT JOIN triples c
  ON c.nomen_code = t.nomen_code AND c.product_code IS NOT DISTINCT FROM t.product_code
WHERE t.nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H5')"""


def anti_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporter tokens of the typed lines missing from the lower-cased code list."""
    reporters = typed_lines_job(spark, tables_dir).select(
        reporter_token(F.col("filename")).alias("reporter_iso3")
    ).distinct()
    codes = read_table(spark, tables_dir, "country_codes").select(F.lower("iso3_digit_alpha").alias("code"))
    return reporters.join(codes, reporters["reporter_iso3"] == codes["code"], "left_anti")


ANTI_JOIN_SQL = f"""WITH {TYPED_LINES_CTE},
reporters AS (SELECT DISTINCT {token_sql('filename')} AS reporter_iso3 FROM typed)
SELECT reporter_iso3 FROM reporters r
WHERE NOT EXISTS (SELECT 1 FROM country_codes c WHERE lower(c.iso3_digit_alpha) = r.reporter_iso3)"""


# --- Aggregations, reshaping, sorting, sets -----------------------------------


def distinct_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tariff lines with repeated lines removed."""
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    return distinct_near(lines_table(spark, tables_dir), "archive", "filename", block)


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM mfn_tariff_lines"


def distinct_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision labels occurring in the typed lines."""
    return typed_lines_job(spark, tables_dir).select("nomen_code").distinct()


DISTINCT_VALUES_SQL = f"WITH {TYPED_LINES_CTE}\nSELECT DISTINCT nomen_code FROM typed"


def first_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole concordance triple per source code: the first in HS 2012 order, NULLs last."""
    triples = concordance_long(concordance_table(spark, tables_dir)).where(F.col("product_code").isNotNull())
    return first_per_key(triples, ["nomen_code", "product_code"], [F.col("commodity_code").asc_nulls_last()])


FIRST_PER_KEY_SQL = f"""WITH {TRIPLES_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY nomen_code, product_code ORDER BY commodity_code NULLS LAST) AS rn
           FROM triples WHERE product_code IS NOT NULL)
SELECT nomen_code, product_code, commodity_code FROM ranked WHERE rn = 1"""


def unnest_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested concordance expanded back into one row per unpivoted code."""
    return unnest_groups(concordance_nested(concordance_table(spark, tables_dir)))


UNNEST_GROUPS_SQL = "SELECT equivalence, hs12, value FROM (" + " UNION ALL ".join(
    f"SELECT {quote(LABEL_OF_COLUMN[c])} AS equivalence, hs12, {c} AS value FROM hs_concordance"
    for c in REVISION_COLUMNS
    if c != "hs12"
) + ")"


def sort_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country code list in ascending order of letters and code, missing values last."""
    codes = dimension_scan_job(spark, tables_dir)
    return sort_rows(codes, "iso3_digit_alpha", "country_code")


SORT_ROWS_SQL = DIMENSION_SCAN_SQL + " ORDER BY iso3_digit_alpha NULLS LAST, country_code"


def union_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export totals of country pairs and commodity imports from the world, stacked by column name."""
    exports = read_table(spark, tables_dir, "bilateral_exports").select("year", "importer_iso", "exporter_iso", "exports_usd")
    imports = read_table(spark, tables_dir, "commodity_imports").select("imports_usd", "commodity_code", "importer_iso", "year")
    return union_by_name([exports, imports])


UNION_BY_NAME_SQL = """
SELECT year, importer_iso, exporter_iso, exports_usd FROM bilateral_exports
UNION ALL BY NAME
SELECT imports_usd, commodity_code, importer_iso, year FROM commodity_imports"""


def union_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporters with total-level export or import records in 2002-2020, stacked and deduplicated."""
    trade = read_table(spark, tables_dir, "trade_flows")
    base = trade.where((F.col("aggregate_level") == 0) & F.col("year").between(2002, 2020))
    slices = [base.where(F.col("trade_flow") == flow).select("reporter_code", "reporter_iso") for flow in ("export", "import")]
    return union_distinct(slices)


UNION_DISTINCT_SQL = """
SELECT reporter_code, reporter_iso FROM trade_flows WHERE aggregate_level = 0 AND year BETWEEN 2002 AND 2020 AND trade_flow = 'export'
UNION
SELECT reporter_code, reporter_iso FROM trade_flows WHERE aggregate_level = 0 AND year BETWEEN 2002 AND 2020 AND trade_flow = 'import'"""


# --- Scalar steps ---------------------------------------------------------------


def lowercase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct first-side treaty name and its lower-case form."""
    names = _dyads(spark, tables_dir).select(F.col("country1").alias("name")).distinct()
    return names.select("name", F.lower("name").alias("lower"))


LOWERCASE_SQL = "SELECT name, lower(name) AS lower FROM (SELECT DISTINCT country1 AS name FROM treaty_dyads)"


def trim_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw average rate and its trimmed form."""
    values = lines_table(spark, tables_dir).select(F.col("SimpleAverage").alias("raw")).distinct()
    return values.select("raw", trim_whitespace(F.col("raw")).alias("trimmed"))


TRIM_WHITESPACE_SQL = f"SELECT raw, {trim_sql('raw')} AS trimmed FROM (SELECT DISTINCT SimpleAverage AS raw FROM mfn_tariff_lines)"


def lenient_int_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw year and the integer it reads as."""
    values = lines_table(spark, tables_dir).select(F.col("Year").alias("raw")).distinct()
    return values.select("raw", lenient_int(trim_whitespace(F.col("raw"))).alias("value"))


LENIENT_INT_SQL = f'SELECT raw, {integer_sql(clean_sql("raw"))} AS value FROM (SELECT DISTINCT "Year" AS raw FROM mfn_tariff_lines)'


def lenient_double_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw average rate and the number it reads as."""
    values = lines_table(spark, tables_dir).select(F.col("SimpleAverage").alias("raw")).distinct()
    return values.select("raw", lenient_double(trim_whitespace(F.col("raw"))).alias("value"))


LENIENT_DOUBLE_SQL = f"SELECT raw, {number_sql(clean_sql('raw'))} AS value FROM (SELECT DISTINCT SimpleAverage AS raw FROM mfn_tariff_lines)"


def regex_replace_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member name cut to its last underscore-enclosed token, underscores kept.

    Two first-match replacements: everything before the last ``_token_``,
    then everything after the first one left.  A name without such a token
    passes through unchanged.
    """
    names = lines_table(spark, tables_dir).select("filename").distinct()
    step = F.regexp_replace(F.col("filename"), r"^.*(_[^_]+_)", "$1")
    return names.select("filename", F.regexp_replace(step, r"^(_[^_]+_).*", "$1").alias("enclosed"))


REGEX_REPLACE_FIRST_SQL = """
SELECT filename, regexp_replace(regexp_replace(filename, '^.*(_[^_]+_)', '\\1'), '^(_[^_]+_).*', '\\1') AS enclosed
FROM (SELECT DISTINCT filename FROM mfn_tariff_lines)"""


def regex_replace_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enclosed token with every underscore deleted (the raw reporter token)."""
    enclosed = regex_replace_first_job(spark, tables_dir)
    return enclosed.select("filename", F.regexp_replace("enclosed", "_", "").alias("token"))


REGEX_REPLACE_ALL_SQL = f"SELECT filename, replace(enclosed, '_', '') AS token FROM ({REGEX_REPLACE_FIRST_SQL})"


def concat_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder label of every trade year, such as ``year=2002``."""
    years = read_table(spark, tables_dir, "trade_flows").select("year").distinct()
    return years.select("year", F.concat(F.lit("year="), F.col("year").cast("string")).alias("label"))


CONCAT_LABEL_SQL = "SELECT year, concat('year=', CAST(year AS VARCHAR)) AS label FROM (SELECT DISTINCT year FROM trade_flows)"


def recode_or_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each revision label of the raw lines with the concordance column of its codes; unknown labels get none."""
    labels = lines_table(spark, tables_dir).select(F.col("NomenCode").alias("label")).distinct()
    columns = [(LABEL_OF_COLUMN[c], c) for c in REVISION_COLUMNS]
    return labels.select("label", recode_or_null(F.col("label"), columns).alias("equivalence"))


RECODE_OR_NULL_SQL = (
    "SELECT label, CASE label " + " ".join(f"WHEN {quote(LABEL_OF_COLUMN[c])} THEN {quote(c)}" for c in REVISION_COLUMNS)
    + " END AS equivalence FROM (SELECT DISTINCT NomenCode AS label FROM mfn_tariff_lines)"
)


def type_tariff_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line of every member, with clean headers and typed fields, from 2002 on."""
    return type_fields(clean_headers(spread_lines_table(spark, tables_dir))).where(F.col("year") >= MIN_YEAR)


TYPE_TARIFF_RECORDS_SQL = f"""
SELECT archive, filename, line_no, {clean_sql('NomenCode')} AS nomen_code, year, reporter_iso_n,
       {clean_sql('ProductCode')} AS product_code, {MEASURE_LIST}, {clean_sql('Remarks')} AS remarks
FROM (SELECT archive, filename, line_no, NomenCode, ProductCode, Remarks,
      {integer_sql(clean_sql('"Year"'))} AS year, {integer_sql(clean_sql('Reporter_ISO_N'))} AS reporter_iso_n,
      {", ".join(f"{number_sql(clean_sql(h))} AS {n}" for h, n in (
          ("Sum_Of_Rates", "sum_of_rates"), ("Min_Rate", "min_rate"), ("Max_Rate", "max_rate"),
          ("SimpleAverage", "simple_average"), ("Nbr_NA_Lines", "nbr_na_lines"), ("Nbr_Free_Lines", "nbr_free_lines"),
          ("Nbr_AVE_Lines", "nbr_ave_lines"), ("Nbr_Dutiable_Lines", "nbr_dutiable_lines"),
          ("TotalNoOfValidLines", "total_no_of_valid_lines"), ("TotalNoOfLines", "total_no_of_lines")))}
      FROM mfn_tariff_lines) WHERE year >= 2002"""


STEP_SQL: dict[str, str] = {
    "glob_scan": GLOB_SCAN_SQL,
    "file_provenance": FILE_PROVENANCE_SQL,
    "dimension_scan": DIMENSION_SCAN_SQL,
    "project_alias": PROJECT_ALIAS_SQL,
    "drop_columns": DROP_COLUMNS_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "move_to_front": MOVE_TO_FRONT_SQL,
    "column_range": COLUMN_RANGE_SQL,
    "derive_columns": DERIVE_COLUMNS_SQL,
    "map_columns_by_type": MAP_COLUMNS_BY_TYPE_SQL,
    "clean_names": CLEAN_NAMES_SQL,
    "year_filter": YEAR_FILTER_SQL,
    "equality_filter": EQUALITY_FILTER_SQL,
    "drop_missing": DROP_MISSING_SQL,
    "natural_left_join": NATURAL_LEFT_JOIN_SQL,
    "dyad_lookup": DYAD_LOOKUP_SQL,
    "concordance_join": CONCORDANCE_JOIN_SQL,
    "anti_join": ANTI_JOIN_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "first_per_key": FIRST_PER_KEY_SQL,
    "unnest_groups": UNNEST_GROUPS_SQL,
    "sort_rows": SORT_ROWS_SQL,
    "union_by_name": UNION_BY_NAME_SQL,
    "union_distinct": UNION_DISTINCT_SQL,
    "lowercase": LOWERCASE_SQL,
    "trim_whitespace": TRIM_WHITESPACE_SQL,
    "lenient_int": LENIENT_INT_SQL,
    "lenient_double": LENIENT_DOUBLE_SQL,
    "regex_replace_first": REGEX_REPLACE_FIRST_SQL,
    "regex_replace_all": REGEX_REPLACE_ALL_SQL,
    "concat_label": CONCAT_LABEL_SQL,
    "recode_or_null": RECODE_OR_NULL_SQL,
    "type_tariff_records": TYPE_TARIFF_RECORDS_SQL,
}
