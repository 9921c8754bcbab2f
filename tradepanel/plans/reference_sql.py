"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one query over the input tables registered as views under
their own names (``treaty_dyads``, ``country_names``, ``country_codes``,
``hs_concordance``, ``mfn_tariff_lines``, ``trade_flows``).  They are written
independently of the Spark plans, for example the tariff panel revision by
revision instead of with one join, and the tests compare every job with its
query.  Jobs whose result has no exact statement (sketches, graph
components) have no constant here.
"""

from __future__ import annotations

from tradepanel.plans.sql_fragments import (
    AGREEMENT_PANEL_CTE,
    ALIASES_SQL,
    MEASURE_LIST,
    PANEL_CTE,
    TRIPLES_CTE,
    TYPED_LINES_CTE,
    clean_sql,
    fix_sql,
    fold_sql,
    integer_sql,
    number_sql,
    quote,
    token_sql,
    trim_sql,
)

AGREEMENT_PANEL_SQL = f"WITH {AGREEMENT_PANEL_CTE}\nSELECT * FROM agreements"

RESOLVE_COUNTRY_SQL = f"""
WITH {ALIASES_SQL},
names AS (SELECT country1 AS name FROM treaty_dyads UNION SELECT country2 FROM treaty_dyads),
looked AS (
  SELECT n.name, c.country_iso FROM names n
  LEFT JOIN country_names c ON n.name IS NOT DISTINCT FROM c.country_name_english)
SELECT DISTINCT l.name, coalesce(a.code, l.country_iso) AS iso3
FROM looked l LEFT JOIN aliases a ON a.alias_name = {fold_sql('l.name')}"""

ASCII_FOLD_SQL = f"""
WITH names AS (
  SELECT country1 AS name FROM treaty_dyads UNION SELECT country2 FROM treaty_dyads
  UNION SELECT country_name_english FROM country_names)
SELECT name, {fold_sql('name')} AS folded FROM names WHERE name IS NOT NULL"""

UNRESOLVED_COUNTRIES_SQL = f"""
WITH resolved AS ({RESOLVE_COUNTRY_SQL}),
unresolved AS (
  SELECT name FROM resolved WHERE name IS NOT NULL GROUP BY name HAVING count(iso3) = 0)
SELECT u.name, count(*) AS n_rows
FROM unresolved u JOIN treaty_dyads d ON d.country1 = u.name OR d.country2 = u.name
GROUP BY u.name"""

UNRESOLVED_NAME_SUGGESTIONS_SQL = f"""
WITH {ALIASES_SQL},
unresolved AS (SELECT name FROM ({UNRESOLVED_COUNTRIES_SQL})),
candidates AS (
  SELECT trim({fold_sql('country_name_english')}) AS candidate_name, country_iso AS code
  FROM country_names WHERE country_name_english IS NOT NULL
  UNION ALL SELECT alias_name, code FROM aliases),
scored AS (
  SELECT u.name, c.code, c.candidate_name,
         CAST(levenshtein(trim({fold_sql('u.name')}), c.candidate_name) AS INTEGER) AS distance
  FROM unresolved u CROSS JOIN candidates c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY distance, code, candidate_name) AS rn FROM scored)
SELECT name, code AS suggested_iso3, candidate_name, distance FROM ranked WHERE rn = 1"""

ALIAS_USAGE_SQL = f"""
WITH {ALIASES_SQL},
sides AS (
  SELECT country1 AS name FROM treaty_dyads WHERE country1 IS NOT NULL
  UNION ALL SELECT country2 FROM treaty_dyads WHERE country2 IS NOT NULL),
matched AS (
  SELECT a.alias_name, a.code, s.name,
    EXISTS (SELECT 1 FROM country_names c
            WHERE c.country_name_english = s.name AND c.country_iso <> a.code) AS overrides
  FROM sides s JOIN aliases a ON a.alias_name = {fold_sql('s.name')})
SELECT a.alias_name, a.code,
       CAST(count(m.name) AS BIGINT) AS n_sides,
       CAST(count(CASE WHEN m.overrides THEN 1 END) AS BIGINT) AS n_overrides
FROM aliases a LEFT JOIN matched m ON m.alias_name = a.alias_name
GROUP BY a.alias_name, a.code"""

AGREEMENT_YEARLY_TOTALS_SQL = f"""
WITH {AGREEMENT_PANEL_CTE}
SELECT year, count(*) AS n_rows,
       count(DISTINCT (country1, country2)) AS n_pairs,
       count(DISTINCT CASE WHEN rta = 1 THEN (country1, country2) END) AS n_in_force
FROM agreements GROUP BY year"""

AGREEMENT_PANEL_SYMMETRIC_SQL = f"""
WITH {AGREEMENT_PANEL_CTE},
both_ways AS (
  SELECT year, country1, country2, rta FROM agreements
  UNION ALL SELECT year, country2, country1, rta FROM agreements)
SELECT year, country1, country2, max(rta) AS rta FROM both_ways GROUP BY year, country1, country2"""

DYAD_FLAG_CONFLICTS_SQL = f"""
WITH {AGREEMENT_PANEL_CTE}
SELECT year, country1, country2, count(*) AS n_rows, count(CASE WHEN rta = 1 THEN 1 END) AS n_in_force
FROM agreements GROUP BY year, country1, country2
HAVING count(CASE WHEN rta = 1 THEN 1 END) > 0 AND count(CASE WHEN rta = 0 THEN 1 END) > 0"""

RTA_PARTNER_COUNTS_SQL = f"""
WITH {AGREEMENT_PANEL_CTE},
both_ways AS (
  SELECT year, country1 AS country, country2 AS partner, rta FROM agreements
  UNION ALL SELECT year, country2, country1, rta FROM agreements)
SELECT year, country, count(DISTINCT partner) AS n_partners,
       count(DISTINCT CASE WHEN rta = 1 THEN partner END) AS n_rta_partners
FROM both_ways GROUP BY year, country"""

AGREEMENT_SPELLS_SQL = f"""
WITH {AGREEMENT_PANEL_CTE},
years AS (SELECT DISTINCT country1, country2, year FROM agreements WHERE rta = 1),
runs AS (
  SELECT *, year - row_number() OVER (PARTITION BY country1, country2 ORDER BY year) AS run FROM years)
SELECT country1, country2, min(year) AS start_year, max(year) AS end_year,
       CAST(max(year) - min(year) + 1 AS INTEGER) AS n_years
FROM runs GROUP BY country1, country2, run"""

AGREEMENT_CHANGES_SQL = f"""
WITH {AGREEMENT_PANEL_CTE},
yearly AS (
  SELECT year, least(country1, country2) AS country1, greatest(country1, country2) AS country2, max(rta) AS rta
  FROM agreements GROUP BY ALL),
compared AS (
  SELECT *, lag(year) OVER pair AS previous_year, lag(rta) OVER pair AS before
  FROM yearly WINDOW pair AS (PARTITION BY country1, country2 ORDER BY year))
SELECT year, country1, country2, rta, previous_year FROM compared WHERE rta <> before"""

# The feed has not closed the youngest year yet.
AGREEMENT_CHANGES_STREAM_SQL = AGREEMENT_CHANGES_SQL + " AND year < (SELECT max(year) FROM agreements)"

AGREEMENT_CHECKPOINT_SQL = AGREEMENT_PANEL_SQL

TARIFF_INGEST_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT archive, filename, line_no, nomen_code, year, reporter_iso_n, reporter_iso3, product_code,
       {MEASURE_LIST}, remarks
FROM typed"""

HARMONIZE_PRODUCTS_SQL = f"WITH {TYPED_LINES_CTE},{TRIPLES_CTE},{PANEL_CTE}\nSELECT * FROM panel"

TARIFF_PANEL_SQL = HARMONIZE_PRODUCTS_SQL

CONCORDANCE_LONG_SQL = f"WITH {TRIPLES_CTE}\nSELECT * FROM triples"

TARIFF_PANEL_RETARGET_SQL = f"""
WITH {TYPED_LINES_CTE},
triples AS (
  SELECT DISTINCT nomen_code, product_code, commodity_code FROM (
    SELECT 'H0' AS nomen_code, hs92 AS product_code, hs07 AS commodity_code FROM hs_concordance
    UNION ALL SELECT 'H1', hs96, hs07 FROM hs_concordance
    UNION ALL SELECT 'H2', hs02, hs07 FROM hs_concordance
    UNION ALL SELECT 'H4', hs12, hs07 FROM hs_concordance
    UNION ALL SELECT 'H5', hs17, hs07 FROM hs_concordance)),
recoded AS (
  SELECT t.year, t.reporter_iso3 AS reporter_iso, c.commodity_code, {", ".join("t." + m for m in MEASURE_LIST.split(", "))}, t.remarks
  FROM typed t LEFT JOIN triples c
    ON c.nomen_code = t.nomen_code AND c.product_code IS NOT DISTINCT FROM t.product_code
  WHERE t.nomen_code IN ('H0', 'H1', 'H2', 'H4', 'H5')
  UNION ALL
  SELECT year, reporter_iso3, product_code, {MEASURE_LIST}, remarks FROM typed WHERE nomen_code = 'H3')
SELECT DISTINCT * FROM recoded"""

CONCORDANCE_UNPIVOT_SQL = """
SELECT hs12, 'hs92' AS equivalence, hs92 AS value FROM hs_concordance
UNION ALL SELECT hs12, 'hs96', hs96 FROM hs_concordance
UNION ALL SELECT hs12, 'hs02', hs02 FROM hs_concordance
UNION ALL SELECT hs12, 'hs07', hs07 FROM hs_concordance
UNION ALL SELECT hs12, 'hs17', hs17 FROM hs_concordance"""

CONCORDANCE_QUALITY_SQL = f"""
WITH {TRIPLES_CTE},
known AS (SELECT * FROM triples WHERE product_code IS NOT NULL AND commodity_code IS NOT NULL),
splits AS (SELECT nomen_code, product_code FROM known GROUP BY ALL HAVING count(DISTINCT commodity_code) >= 2),
merges AS (SELECT nomen_code, commodity_code FROM known GROUP BY ALL HAVING count(DISTINCT product_code) >= 2)
SELECT t.nomen_code,
       count(DISTINCT t.product_code) AS n_sources,
       (SELECT count(*) FROM splits s WHERE s.nomen_code = t.nomen_code) AS n_split,
       (SELECT count(*) FROM merges m WHERE m.nomen_code = t.nomen_code) AS n_merged_targets,
       count(*) FILTER (WHERE t.product_code IS NULL) AS n_null_source
FROM triples t GROUP BY t.nomen_code"""

CONCORDANCE_FAN_IN_SQL = f"""
WITH {TRIPLES_CTE}
SELECT nomen_code, commodity_code, count(DISTINCT product_code) AS n_sources
FROM triples WHERE product_code IS NOT NULL
GROUP BY nomen_code, commodity_code HAVING count(DISTINCT product_code) > 1"""

FAN_IN_SOURCES_SQL = f"""
WITH {TRIPLES_CTE},
fan AS (
  SELECT commodity_code, count(DISTINCT product_code) AS n FROM triples
  WHERE nomen_code = 'H0' AND product_code IS NOT NULL AND commodity_code IS NOT NULL
  GROUP BY commodity_code HAVING count(DISTINCT product_code) > 1),
top AS (SELECT commodity_code FROM fan ORDER BY n DESC, commodity_code LIMIT 1)
SELECT DISTINCT product_code FROM triples
WHERE nomen_code = 'H0' AND product_code IS NOT NULL AND commodity_code IN (SELECT commodity_code FROM top)"""

CONCORDANCE_FIRST_PER_SOURCE_SQL = f"""
WITH {TRIPLES_CTE}
SELECT nomen_code, product_code, min(commodity_code) AS commodity_code
FROM triples WHERE product_code IS NOT NULL GROUP BY nomen_code, product_code"""

REPORTER_UNIVERSE_SQL = """
SELECT DISTINCT reporter_code, reporter_iso FROM trade_flows
WHERE aggregate_level = 0 AND trade_flow = 'export' AND year BETWEEN 2002 AND 2020"""

REPORTER_AUDIT_SQL = f"""
WITH {TYPED_LINES_CTE},
reporters AS (SELECT DISTINCT {token_sql('filename')} AS reporter_iso3 FROM typed),
universe AS ({REPORTER_UNIVERSE_SQL})
SELECT reporter_iso3, 'country_codes' AS missing_from FROM reporters r
WHERE NOT EXISTS (SELECT 1 FROM country_codes c WHERE lower(c.iso3_digit_alpha) = r.reporter_iso3)
UNION ALL
SELECT reporter_iso3, 'reporter_universe' FROM reporters r
WHERE NOT EXISTS (SELECT 1 FROM universe u WHERE u.reporter_iso = r.reporter_iso3)"""

FILE_INVENTORY_SQL = f"""
WITH inv AS (SELECT archive, filename, count(*) AS n_lines FROM mfn_tariff_lines GROUP BY archive, filename),
latest AS (SELECT filename, max(archive) AS latest FROM mfn_tariff_lines GROUP BY filename)
SELECT i.archive, i.filename, i.n_lines, ends_with(i.filename, 'CSV') AS is_csv,
       ends_with(i.filename, 'CSV') AND i.archive = l.latest AS selected,
       {token_sql('i.filename')} AS reporter_token
FROM inv i JOIN latest l ON l.filename = i.filename"""

SUPERSEDED_MEMBERS_SQL = """
WITH latest AS (SELECT filename, max(archive) AS kept_archive, count(DISTINCT archive) AS n_archives
                FROM mfn_tariff_lines GROUP BY filename HAVING count(DISTINCT archive) > 1)
SELECT l.filename, l.n_archives, l.kept_archive,
       CAST(count(*) FILTER (WHERE m.archive <> l.kept_archive) AS BIGINT) AS n_dropped_lines
FROM latest l JOIN mfn_tariff_lines m ON m.filename = l.filename
GROUP BY l.filename, l.n_archives, l.kept_archive"""

REPEATED_RAW_LINES_SQL = """
WITH variants AS (SELECT *, count(*) AS copies FROM mfn_tariff_lines GROUP BY ALL)
SELECT archive, filename, line_no, CAST(sum(copies) AS BIGINT) AS n, count(*) = 1 AS identical
FROM variants GROUP BY archive, filename, line_no HAVING sum(copies) >= 2"""

_NUMERIC_FIELDS = (
    ("Year", "year", True),
    ("Reporter_ISO_N", "reporter_iso_n", True),
    ("Sum_Of_Rates", "sum_of_rates", False),
    ("Min_Rate", "min_rate", False),
    ("Max_Rate", "max_rate", False),
    ("SimpleAverage", "simple_average", False),
    ("Nbr_NA_Lines", "nbr_na_lines", False),
    ("Nbr_Free_Lines", "nbr_free_lines", False),
    ("Nbr_AVE_Lines", "nbr_ave_lines", False),
    ("Nbr_Dutiable_Lines", "nbr_dutiable_lines", False),
    ("TotalNoOfValidLines", "total_no_of_valid_lines", False),
    ("TotalNoOfLines", "total_no_of_lines", False),
)


def _parse_audit_branch(header: str, field: str, integer: bool) -> str:
    raw = f'"{header}"'
    missing = f"({trim_sql(raw)} IS NULL OR {trim_sql(raw)} IN ('', 'NA'))"
    parsed = integer_sql(clean_sql(raw)) if integer else number_sql(clean_sql(raw))
    return (
        f"SELECT {quote(field)} AS field, count(*) FILTER (WHERE {missing}) AS n_missing, "
        f"count(*) FILTER (WHERE NOT {missing} AND {parsed} IS NULL) AS n_bad FROM selected"
    )


NUMERIC_PARSE_AUDIT_SQL = (
    "WITH selected AS (SELECT l.* FROM mfn_tariff_lines l JOIN (SELECT filename, max(archive) AS archive "
    "FROM mfn_tariff_lines WHERE ends_with(filename, 'CSV') GROUP BY filename) w "
    "ON l.filename = w.filename AND l.archive = w.archive)\n"
    + "\nUNION ALL ".join(_parse_audit_branch(*f) for f in _NUMERIC_FIELDS)
)

PRODUCT_CODE_AUDIT_SQL = f"""
WITH {TYPED_LINES_CTE},
flagged AS (
  SELECT reporter_iso3,
    CASE WHEN product_code IS NULL THEN 'null'
         WHEN regexp_full_match(product_code, '[0-9]{{1,5}}') THEN 'short'
         WHEN NOT regexp_full_match(product_code, '[0-9]{{6}}') THEN 'malformed' END AS problem
  FROM typed)
SELECT reporter_iso3, problem, count(*) AS n_lines FROM flagged WHERE problem IS NOT NULL GROUP BY ALL"""

REPORTER_CODE_MISMATCH_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT t.reporter_iso3, t.reporter_iso_n, count(*) AS n_lines,
       EXISTS (SELECT 1 FROM country_codes c WHERE c.country_code = t.reporter_iso_n) AS known
FROM typed t
WHERE t.reporter_iso_n IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM country_codes c
  WHERE c.country_code = t.reporter_iso_n AND lower(c.iso3_digit_alpha) = t.reporter_iso3)
GROUP BY t.reporter_iso3, t.reporter_iso_n"""

REVISION_INVENTORY_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT nomen_code, count(*) AS n_lines, count(DISTINCT filename) AS n_files,
       coalesce(nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H4', 'H5'), false) AS known
FROM typed GROUP BY nomen_code"""

TARIFF_REJECTS_SQL = f"""
WITH latest AS (SELECT filename, max(archive) AS latest FROM mfn_tariff_lines GROUP BY filename),
tagged AS (
  SELECT m.archive, m.filename, m.line_no,
    CASE WHEN NOT ends_with(m.filename, 'CSV') THEN 'not_csv'
         WHEN m.archive < l.latest THEN 'superseded'
         WHEN {integer_sql(clean_sql('m."Year"'))} IS NULL THEN 'bad_year'
         WHEN {integer_sql(clean_sql('m."Year"'))} < 2002 THEN 'before_2002'
         WHEN coalesce({trim_sql('m.NomenCode')} IN ('H0', 'H1', 'H2', 'H3', 'H4', 'H5'), false) = false
           THEN 'unknown_revision' END AS reason
  FROM mfn_tariff_lines m JOIN latest l ON l.filename = m.filename)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

PANEL_LINEAGE_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT year, reporter_iso3 AS reporter_iso, archive, filename, count(*) AS n_lines
FROM typed WHERE nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H4', 'H5') GROUP BY ALL"""

FIRST_N_FILES_SQL = f"""
WITH {TYPED_LINES_CTE},
names AS (SELECT DISTINCT filename, reporter_iso3 FROM typed ORDER BY filename LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY filename) AS INTEGER) AS rank, filename, reporter_iso3 FROM names"""

TARIFF_LINE_LOOKUP_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT archive, filename, line_no, nomen_code, year, reporter_iso_n, reporter_iso3, product_code,
       {MEASURE_LIST}, remarks
FROM typed WHERE reporter_iso_n = 324 AND product_code = '049899'"""

UNMATCHED_PRODUCTS_SQL = f"""
WITH {TYPED_LINES_CTE},{TRIPLES_CTE}
SELECT t.nomen_code, t.product_code, count(*) AS n_lines, count(DISTINCT t.reporter_iso3) AS n_reporters
FROM typed t
WHERE t.nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H5') AND NOT EXISTS (
  SELECT 1 FROM triples c WHERE c.nomen_code = t.nomen_code AND c.product_code IS NOT DISTINCT FROM t.product_code)
GROUP BY t.nomen_code, t.product_code"""

REPORTER_FROM_FILENAME_SQL = f"""
SELECT filename, {token_sql('filename')} AS token, {token_sql('filename')} IS NOT NULL AS has_token
FROM (SELECT DISTINCT filename FROM mfn_tariff_lines)"""

FIX_ISO_CODES_SQL = f"""
WITH tokens AS (SELECT DISTINCT {token_sql('filename')} AS token FROM mfn_tariff_lines)
SELECT token, {fix_sql('token')} AS fixed FROM tokens WHERE token IS NOT NULL"""

_PANEL = f"WITH {TYPED_LINES_CTE},{TRIPLES_CTE},{PANEL_CTE}"

TARIFF_DUPLICATE_KEYS_SQL = f"""{_PANEL}
SELECT year, reporter_iso, commodity_code, count(*) AS n FROM panel GROUP BY ALL HAVING count(*) > 1"""

REPORTER_YEAR_TARIFF_SUMMARY_SQL = f"""{_PANEL}
SELECT year, reporter_iso, count(*) AS n_rows, count(DISTINCT commodity_code) AS n_commodities,
       avg(simple_average) AS mean_simple_average,
       CASE WHEN sum(total_no_of_valid_lines) FILTER (WHERE nbr_free_lines IS NOT NULL AND total_no_of_valid_lines IS NOT NULL) <> 0
            THEN sum(nbr_free_lines) FILTER (WHERE nbr_free_lines IS NOT NULL AND total_no_of_valid_lines IS NOT NULL)
               / sum(total_no_of_valid_lines) FILTER (WHERE nbr_free_lines IS NOT NULL AND total_no_of_valid_lines IS NOT NULL)
       END AS free_line_share,
       max(max_rate) AS max_rate_peak
FROM panel GROUP BY year, reporter_iso"""

CHAPTER_TARIFF_PROFILE_SQL = f"""{_PANEL}
SELECT year, substr(commodity_code, 1, 2) AS chapter, count(*) AS n_rows,
       count(DISTINCT reporter_iso) AS n_reporters, avg(simple_average) AS mean_simple_average
FROM panel WHERE commodity_code IS NOT NULL AND simple_average IS NOT NULL GROUP BY ALL"""

TARIFF_CHANGE_YOY_SQL = f"""{_PANEL},
per_year AS (
  SELECT reporter_iso, commodity_code, year, avg(simple_average) AS avg_rate FROM panel
  WHERE commodity_code IS NOT NULL AND simple_average IS NOT NULL GROUP BY ALL)
SELECT reporter_iso, commodity_code, year, avg_rate,
       lag(year) OVER w AS prev_year, avg_rate - lag(avg_rate) OVER w AS change
FROM per_year WINDOW w AS (PARTITION BY reporter_iso, commodity_code ORDER BY year)"""

REPORTER_YEAR_COVERAGE_SQL = f"""{_PANEL}
SELECT reporter_iso, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,
       CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS BIGINT) AS n_gaps
FROM panel GROUP BY reporter_iso"""

TARIFF_RTA_PANEL_SQL = f"""{_PANEL}, {AGREEMENT_PANEL_CTE},
both_ways AS (
  SELECT year, country1 AS country, country2 AS partner, rta FROM agreements
  UNION ALL SELECT year, country2, country1, rta FROM agreements),
partners AS (
  SELECT year, country, count(DISTINCT CASE WHEN rta = 1 THEN partner END) AS n_rta_partners
  FROM both_ways GROUP BY year, country),
summary AS (
  SELECT year, reporter_iso, count(DISTINCT commodity_code) AS n_commodities,
         avg(simple_average) AS mean_simple_average FROM panel GROUP BY year, reporter_iso)
SELECT s.year, s.reporter_iso, s.n_commodities, s.mean_simple_average,
       coalesce(p.n_rta_partners, 0) AS n_rta_partners
FROM summary s LEFT JOIN partners p ON p.year = s.year AND p.country = s.reporter_iso"""

TARIFF_SERIES_FILLED_SQL = f"""{_PANEL},
known AS (
  SELECT reporter_iso, commodity_code, year, avg(simple_average) AS rate FROM panel
  WHERE commodity_code IS NOT NULL AND simple_average IS NOT NULL GROUP BY ALL),
spans AS (SELECT reporter_iso, commodity_code, min(year) AS a, max(year) AS b FROM known GROUP BY ALL),
wanted AS (
  SELECT s.reporter_iso, s.commodity_code, c.year
  FROM spans s JOIN (SELECT DISTINCT year FROM known) c ON c.year BETWEEN s.a AND s.b)
SELECT w.reporter_iso, w.commodity_code, w.year, k.rate, k.year AS source_year
FROM wanted w ASOF JOIN known k
  ON w.reporter_iso = k.reporter_iso AND w.commodity_code = k.commodity_code AND w.year >= k.year"""

GRAVITY_DATASET_SQL = f"""{_PANEL}, {AGREEMENT_PANEL_CTE},
flows AS (
  SELECT year, exporter_iso, importer_iso, CAST(sum(exports_usd) AS BIGINT) AS exports_usd
  FROM bilateral_exports WHERE year >= 2002 AND exporter_iso <> importer_iso GROUP BY ALL),
rates AS (SELECT year, reporter_iso, avg(simple_average) AS rate FROM panel GROUP BY ALL)
SELECT f.year, f.exporter_iso, f.importer_iso, f.exports_usd,
       CAST((f.year, f.exporter_iso, f.importer_iso) IN (
         SELECT (year, country1, country2) FROM agreements WHERE rta = 1
         UNION SELECT (year, country2, country1) FROM agreements WHERE rta = 1) AS INTEGER) AS rta,
       r.rate AS importer_mfn_rate
FROM flows f LEFT JOIN rates r ON r.year = f.year AND r.reporter_iso = f.importer_iso"""

# The first release is the panel of the same text with the least archive of each member.
_FIRST_PANEL_SQL = HARMONIZE_PRODUCTS_SQL.replace("max(archive)", "min(archive)")
TARIFF_RELEASE_DIFF_SQL = f"""
WITH current AS ({HARMONIZE_PRODUCTS_SQL}), first AS ({_FIRST_PANEL_SQL})
SELECT 'added' AS change, * FROM (FROM current EXCEPT FROM first)
UNION ALL SELECT 'removed', * FROM (FROM first EXCEPT FROM current)"""

RTA_TRADE_SHARE_SQL = f"""
WITH {AGREEMENT_PANEL_CTE},
in_force AS (
  SELECT DISTINCT year, country1 AS a, country2 AS b FROM agreements WHERE rta = 1
  UNION SELECT DISTINCT year, country2, country1 FROM agreements WHERE rta = 1),
flows AS (
  SELECT t.year, t.reporter_iso, t.trade_value_usd,
         EXISTS (SELECT 1 FROM in_force f WHERE f.year = t.year AND f.a = t.reporter_iso AND f.b = t.partner_iso) AS rta
  FROM trade_flows t
  WHERE t.aggregate_level = 0 AND t.trade_flow = 'export' AND t.year >= 2002 AND t.partner_iso <> 'wld'
    AND t.trade_value_usd IS NOT NULL)
SELECT year, reporter_iso, CAST(sum(trade_value_usd) AS BIGINT) AS total_exports,
       CAST(coalesce(sum(trade_value_usd) FILTER (WHERE rta), 0) AS BIGINT) AS rta_exports,
       CASE WHEN sum(trade_value_usd) <> 0
            THEN coalesce(sum(trade_value_usd) FILTER (WHERE rta), 0) / sum(trade_value_usd) END AS rta_share
FROM flows GROUP BY year, reporter_iso"""

# Queries with an exact statement in SQL, by query name.
_YEARLY_RATES = f"""{_PANEL},
rates AS (
  SELECT reporter_iso, commodity_code, year, avg(simple_average) AS rate FROM panel
  WHERE commodity_code IS NOT NULL AND simple_average IS NOT NULL GROUP BY ALL)"""

TARIFF_SCHEDULE_SIMILARITY_SQL = f"""{_YEARLY_RATES}
SELECT a.year, a.reporter_iso AS reporter_a, b.reporter_iso AS reporter_b, count(*) AS n_common,
       count(*) FILTER (WHERE abs(a.rate - b.rate) < 1e-9) AS n_equal, avg(abs(a.rate - b.rate)) AS mean_difference
FROM rates a JOIN rates b ON a.year = b.year AND a.commodity_code = b.commodity_code AND a.reporter_iso < b.reporter_iso
GROUP BY ALL"""

AGREEMENT_DUTY_SAVINGS_SQL = f"""{_YEARLY_RATES}, {AGREEMENT_PANEL_CTE},
in_force AS (
  SELECT year, country1 AS a, country2 AS b FROM agreements WHERE rta = 1
  UNION SELECT year, country2, country1 FROM agreements WHERE rta = 1),
targets AS (
  SELECT product_code, commodity_code, count(*) OVER (PARTITION BY product_code) AS n FROM triples
  WHERE nomen_code = 'H2' AND product_code IS NOT NULL AND commodity_code IS NOT NULL),
imports AS (
  SELECT row_number() OVER () AS id, year, reporter_iso, partner_iso, commodity_code, trade_value_usd AS value FROM trade_flows
  WHERE aggregate_level = 6 AND trade_flow = 'import' AND year >= 2002 AND trade_value_usd IS NOT NULL
    AND partner_iso <> 'wld' AND partner_iso <> reporter_iso),
duties AS (
  SELECT i.id, sum(i.value / t.n) AS rated, sum(i.value / t.n * r.rate / 100) AS duty
  FROM imports i JOIN targets t ON t.product_code = i.commodity_code
  JOIN rates r ON r.year = i.year AND r.reporter_iso = i.reporter_iso AND r.commodity_code = t.commodity_code
  GROUP BY i.id),
sums AS (
  SELECT year, reporter_iso AS importer_iso, partner_iso, CAST(sum(value) AS BIGINT) AS imports_usd,
         coalesce(sum(rated), 0.0) AS rated_imports_usd, sum(duty) AS mfn_duty_usd
  FROM imports LEFT JOIN duties USING (id) GROUP BY ALL)
SELECT s.*, CASE WHEN f.a IS NULL THEN 0 ELSE 1 END AS rta, CASE WHEN f.a IS NULL THEN 0.0 ELSE mfn_duty_usd END AS duty_saved_usd
FROM sums s LEFT JOIN in_force f ON f.year = s.year AND f.a = s.importer_iso AND f.b = s.partner_iso"""

REFERENCE_SQL: dict[str, str] = {
    "agreement_panel": AGREEMENT_PANEL_SQL,
    "agreement_checkpoint": AGREEMENT_CHECKPOINT_SQL,
    "resolve_country": RESOLVE_COUNTRY_SQL,
    "ascii_fold": ASCII_FOLD_SQL,
    "unresolved_countries": UNRESOLVED_COUNTRIES_SQL,
    "unresolved_name_suggestions": UNRESOLVED_NAME_SUGGESTIONS_SQL,
    "alias_usage": ALIAS_USAGE_SQL,
    "agreement_yearly_totals": AGREEMENT_YEARLY_TOTALS_SQL,
    "agreement_panel_symmetric": AGREEMENT_PANEL_SYMMETRIC_SQL,
    "dyad_flag_conflicts": DYAD_FLAG_CONFLICTS_SQL,
    "rta_partner_counts": RTA_PARTNER_COUNTS_SQL,
    "agreement_spells": AGREEMENT_SPELLS_SQL,
    "agreement_changes": AGREEMENT_CHANGES_SQL,
    "agreement_changes_stream": AGREEMENT_CHANGES_STREAM_SQL,
    "tariff_ingest": TARIFF_INGEST_SQL,
    "harmonize_products": HARMONIZE_PRODUCTS_SQL,
    "tariff_panel": TARIFF_PANEL_SQL,
    "tariff_panel_retarget": TARIFF_PANEL_RETARGET_SQL,
    "concordance_long": CONCORDANCE_LONG_SQL,
    "concordance_unpivot": CONCORDANCE_UNPIVOT_SQL,
    "concordance_quality": CONCORDANCE_QUALITY_SQL,
    "concordance_fan_in": CONCORDANCE_FAN_IN_SQL,
    "fan_in_sources": FAN_IN_SOURCES_SQL,
    "concordance_first_per_source": CONCORDANCE_FIRST_PER_SOURCE_SQL,
    "reporter_universe": REPORTER_UNIVERSE_SQL,
    "reporter_audit": REPORTER_AUDIT_SQL,
    "file_inventory": FILE_INVENTORY_SQL,
    "superseded_members": SUPERSEDED_MEMBERS_SQL,
    "repeated_raw_lines": REPEATED_RAW_LINES_SQL,
    "numeric_parse_audit": NUMERIC_PARSE_AUDIT_SQL,
    "product_code_audit": PRODUCT_CODE_AUDIT_SQL,
    "reporter_code_mismatch": REPORTER_CODE_MISMATCH_SQL,
    "revision_inventory": REVISION_INVENTORY_SQL,
    "tariff_rejects": TARIFF_REJECTS_SQL,
    "panel_lineage": PANEL_LINEAGE_SQL,
    "first_n_files": FIRST_N_FILES_SQL,
    "tariff_line_lookup": TARIFF_LINE_LOOKUP_SQL,
    "unmatched_products": UNMATCHED_PRODUCTS_SQL,
    "reporter_from_filename": REPORTER_FROM_FILENAME_SQL,
    "fix_iso_codes": FIX_ISO_CODES_SQL,
    "tariff_duplicate_keys": TARIFF_DUPLICATE_KEYS_SQL,
    "reporter_year_tariff_summary": REPORTER_YEAR_TARIFF_SUMMARY_SQL,
    "chapter_tariff_profile": CHAPTER_TARIFF_PROFILE_SQL,
    "tariff_change_yoy": TARIFF_CHANGE_YOY_SQL,
    "reporter_year_coverage": REPORTER_YEAR_COVERAGE_SQL,
    "tariff_rta_panel": TARIFF_RTA_PANEL_SQL,
    "rta_trade_share": RTA_TRADE_SHARE_SQL,
    "tariff_series_filled": TARIFF_SERIES_FILLED_SQL,
    "gravity_dataset": GRAVITY_DATASET_SQL,
    "tariff_panel_release_diff": TARIFF_RELEASE_DIFF_SQL,
    "tariff_panel_hive_layout": TARIFF_PANEL_SQL,
    "agreement_panel_hive_layout": AGREEMENT_PANEL_SQL,
    "tariff_schedule_similarity": TARIFF_SCHEDULE_SIMILARITY_SQL,
    "agreement_duty_savings": AGREEMENT_DUTY_SAVINGS_SQL,
}
