"""SQL text for the reference queries that state the jobs' results in DuckDB SQL.

The reference queries restate each job's result in plain SQL over the input
tables (registered as views under their table names), independently of the
Spark plans, and serve as test oracles.  The fragments here spell out, in
SQL, the same cleaning rules as :mod:`tradepanel.functions`; the constant
tables (aliases, code fixes, fold characters) are rendered from the same
Python values, so the two cannot drift apart.
"""

from __future__ import annotations

from tradepanel.functions.codes import COUNTRY_ALIASES, ISO_CODE_FIXES, REPORTER_TOKEN_PATTERN
from tradepanel.functions.text import (
    _FOLD_FROM,
    _FOLD_TO,
    MULTI_LETTER_FOLDS,
    PLAIN_NUMBER,
    UNICODE_WHITESPACE,
)


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def fold_sql(expr: str) -> str:
    """The ASCII fold of ``expr`` (see ``tradepanel.functions.text.ascii_fold``)."""
    out = f"translate(lower({expr}), {quote(_FOLD_FROM)}, {quote(_FOLD_TO)})"
    for src, dst in MULTI_LETTER_FOLDS.items():
        out = f"replace({out}, {quote(src)}, {quote(dst)})"
    return f"regexp_replace({out}, '[^\\x00-\\x7F]', '', 'g')"


WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE_SQL})"


def clean_sql(expr: str) -> str:
    """Trimmed text with empty text and ``NA`` as NULL."""
    t = trim_sql(expr)
    return f"(CASE WHEN {t} IN ('', 'NA') THEN NULL ELSE {t} END)"


def number_sql(expr: str) -> str:
    """Lenient DOUBLE of already clean text."""
    return f"(CASE WHEN regexp_matches({expr}, {quote(PLAIN_NUMBER)}) THEN try_cast({expr} AS DOUBLE) END)"


def integer_sql(expr: str) -> str:
    """Lenient INT of already clean text: truncated toward zero, NULL out of range."""
    v = number_sql(expr)
    return f"(CASE WHEN {v} > -2147483649 AND {v} < 2147483648 THEN CAST(trunc({v}) AS INTEGER) END)"


def token_sql(expr: str) -> str:
    """Lower-cased reporter token of a member name, NULL when it has none."""
    return f"lower(nullif(regexp_extract({expr}, {quote(REPORTER_TOKEN_PATTERN)}, 1), ''))"


def fix_sql(expr: str) -> str:
    cases = " ".join(f"WHEN {quote(a)} THEN {quote(b)}" for a, b in ISO_CODE_FIXES)
    return f"(CASE {expr} {cases} ELSE {expr} END)"


ALIASES_SQL = "aliases(alias_name, code) AS (VALUES " + ", ".join(
    f"({quote(name)}, {quote(code)})" for name, code in COUNTRY_ALIASES
) + ")"

MEASURE_HEADERS = (
    ("Sum_Of_Rates", "sum_of_rates"),
    ("Min_Rate", "min_rate"),
    ("Max_Rate", "max_rate"),
    ("SimpleAverage", "simple_average"),
    ("Nbr_NA_Lines", "nbr_na_lines"),
    ("Nbr_Free_Lines", "nbr_free_lines"),
    ("Nbr_AVE_Lines", "nbr_ave_lines"),
    ("Nbr_Dutiable_Lines", "nbr_dutiable_lines"),
    ("TotalNoOfValidLines", "total_no_of_valid_lines"),
    ("TotalNoOfLines", "total_no_of_lines"),
)
MEASURE_LIST = ", ".join(name for _, name in MEASURE_HEADERS)

# Typed tariff lines: selected members, clean and typed fields, years from 2002.
TYPED_LINES_CTE = f"""
selected AS (
  SELECT l.* FROM mfn_tariff_lines l
  JOIN (SELECT filename, max(archive) AS archive FROM mfn_tariff_lines
        WHERE ends_with(filename, 'CSV') GROUP BY filename) w
    ON l.filename = w.filename AND l.archive = w.archive),
typed_all AS (
  SELECT archive, filename, line_no,
    {clean_sql('NomenCode')} AS nomen_code,
    {integer_sql(clean_sql('"Year"'))} AS year,
    {integer_sql(clean_sql('Reporter_ISO_N'))} AS reporter_iso_n,
    {fix_sql(token_sql('filename'))} AS reporter_iso3,
    {clean_sql('ProductCode')} AS product_code,
    {", ".join(f"{number_sql(clean_sql(h))} AS {n}" for h, n in MEASURE_HEADERS)},
    {clean_sql('Remarks')} AS remarks
  FROM selected),
typed AS (SELECT * FROM typed_all WHERE year >= 2002)"""

# Distinct recoding triples to HS 2012.
TRIPLES_CTE = """
triples AS (
  SELECT DISTINCT nomen_code, product_code, commodity_code FROM (
    SELECT 'H0' AS nomen_code, hs92 AS product_code, hs12 AS commodity_code FROM hs_concordance
    UNION ALL SELECT 'H1', hs96, hs12 FROM hs_concordance
    UNION ALL SELECT 'H2', hs02, hs12 FROM hs_concordance
    UNION ALL SELECT 'H3', hs07, hs12 FROM hs_concordance
    UNION ALL SELECT 'H5', hs17, hs12 FROM hs_concordance))"""

# The tariff panel, revision by revision: H4 lines pass through, the other
# five revisions each join their own triples.
PANEL_CTE = f"""
recoded AS (
  SELECT t.year, t.reporter_iso3 AS reporter_iso, c.commodity_code, {", ".join("t." + n for _, n in MEASURE_HEADERS)}, t.remarks
  FROM typed t LEFT JOIN triples c
    ON c.nomen_code = t.nomen_code AND c.product_code IS NOT DISTINCT FROM t.product_code
  WHERE t.nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H5')
  UNION ALL
  SELECT year, reporter_iso3, product_code, {MEASURE_LIST}, remarks FROM typed WHERE nomen_code = 'H4'),
panel AS (SELECT DISTINCT * FROM recoded)"""

# The agreement panel: exact lookups on both sides, alias override, drops.
AGREEMENT_PANEL_CTE = f"""
{ALIASES_SQL},
looked_up AS (
  SELECT d.year, d.country1 AS name1, d.country2 AS name2, d.at_least_one_valid_treaty AS rta,
         c1.country_iso AS iso1, c2.country_iso AS iso2
  FROM treaty_dyads d
  LEFT JOIN country_names c1 ON d.country1 IS NOT DISTINCT FROM c1.country_name_english
  LEFT JOIN country_names c2 ON d.country2 IS NOT DISTINCT FROM c2.country_name_english),
resolved AS (
  SELECT l.year, coalesce(a1.code, l.iso1) AS country1, coalesce(a2.code, l.iso2) AS country2, l.rta
  FROM looked_up l
  LEFT JOIN aliases a1 ON a1.alias_name = {fold_sql('l.name1')}
  LEFT JOIN aliases a2 ON a2.alias_name = {fold_sql('l.name2')}),
agreements AS (
  SELECT year, country1, country2, rta FROM resolved
  WHERE year IS NOT NULL AND country1 IS NOT NULL AND country2 IS NOT NULL AND rta IS NOT NULL
    AND year >= 2002)"""
