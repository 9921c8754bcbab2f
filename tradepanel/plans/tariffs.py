"""The tariff panel: MFN applied rates per year, reporter and HS 2012 product.

Raw input is one row per data line of a CSV member of an inner ZIP archive,
every field as text (see :mod:`tradepanel.sources.archives` for reading the
archives themselves).  The pipeline:

1. **select members**: only members named ``*CSV``; when several archives
   deliver the same member, the greatest archive name wins;
2. **type**: clean the headers to snake_case, trim every field, read empty
   text and ``NA`` as missing, parse numbers leniently, keep years from 2002
   and derive the reporter from the member name (outdated codes fixed);
3. **recode**: lines of revisions H0-H5 join the distinct concordance
   triples on (revision, product code), a missing code matching a missing
   source code; H4 (HS 2012) lines keep their code;
4. **deduplicate** the panel columns and **publish** one folder per year
   and reporter.

Scale notes: member selection aggregates only the ``(archive, filename)``
columns and semi-joins the winners back (broadcast when the member list is
size-checked to be small, a shuffle join otherwise); the recoding join broadcasts the
size-checked concordance, so the large table is shuffled once, for the
``distinct`` on all panel columns, which spreads a hot reporter evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.functions.codes import (
    ISO_CODE_FIXES,
    LABEL_OF_COLUMN,
    REVISION_COLUMNS,
    REVISION_LABELS,
    COLUMN_OF_LABEL,
    fix_iso_codes,
    recode_or_null,
    reporter_token,
)
from tradepanel.functions.text import (
    clean_field,
    clean_names,
    trimmed_double,
)
from tradepanel.operators.relational import bounded_broadcast, spread_if_narrow
from tradepanel.sources.tables import read_table, require_columns

MIN_YEAR = 2002

# Target revision of the published panel: HS 2012.
TARGET_LABEL = "H4"

PROVENANCE_COLUMNS = ("archive", "filename")
MEASURES = (
    "sum_of_rates",
    "min_rate",
    "max_rate",
    "simple_average",
    "nbr_na_lines",
    "nbr_free_lines",
    "nbr_ave_lines",
    "nbr_dutiable_lines",
    "total_no_of_valid_lines",
    "total_no_of_lines",
)
INTEGER_FIELDS = ("year", "reporter_iso_n")
TEXT_FIELDS = ("nomen_code", "product_code")
REQUIRED_FIELDS = ("nomen_code", "year", "reporter_iso_n", "product_code") + MEASURES

TYPED_COLUMNS = (
    "archive",
    "filename",
    "line_no",
    "nomen_code",
    "year",
    "reporter_iso_n",
    "reporter_iso3",
    "product_code",
) + MEASURES + ("remarks",)

PANEL_KEYS = ("year", "reporter_iso")
PANEL_COLUMNS = ("year", "reporter_iso", "commodity_code") + MEASURES + ("remarks",)

# Upper bound on concordance triples for a broadcast join (five per
# concordance row; the concordance has one row per product correlation).
CONCORDANCE_MAX_ROWS = 2_000_000

# Upper bound on archive members for a broadcast join (about 100 bytes each).
MEMBERS_MAX_ROWS = 500_000


def is_csv_member(filename: Column) -> Column:
    """Members named ``...CSV`` (upper case) are read; others are ignored."""
    return filename.endswith("CSV")


def latest_members(lines: DataFrame, fixes=ISO_CODE_FIXES) -> DataFrame:
    """``(filename, archive, __reporter)`` of the winning copy of each CSV member.

    Only two columns are read.  The pairs are made distinct first with a hash
    aggregate (map-side combined), so the string ``max`` that follows, which
    Spark runs as a sort aggregate, sees one row per delivered member rather
    than one per line.  The reporter code (token of the member name with
    outdated codes fixed, NULL when the name has none) is derived here, once
    per member, instead of once per line.  It is an aggregate too, as Spark
    would run a later filter on it for every line otherwise.
    """
    return (
        lines.where(is_csv_member(F.col("filename")))
        .select("filename", "archive")
        .distinct()
        .groupBy("filename")
        .agg(
            F.max("archive").alias("archive"),
            F.max(fix_iso_codes(reporter_token(F.col("filename")), fixes)).alias("__reporter"),
        )
    )


def select_members(lines: DataFrame, fixes=ISO_CODE_FIXES, members: DataFrame | None = None) -> DataFrame:
    """Lines of CSV members, each member taken from the greatest archive name only.

    The lines also carry ``__reporter``, their member's reporter code, from
    the one-row-per-member table they are joined with (broadcast when it is
    small, a shuffle join otherwise).  ``members`` may supply the winning
    ``(filename, archive)`` pairs when they are known from elsewhere (an
    index of every delivery), for lines that hold only part of the history;
    its further columns, named ``__...``, are added to the lines.
    Lines without a ``line_no``, as extracted files have none, get a missing one.
    """
    require_columns(lines, PROVENANCE_COLUMNS, "tariff lines")
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("int"))
    csv = lines.where(is_csv_member(F.col("filename")))
    if members is None:
        winners = latest_members(lines, fixes)
    else:
        winners = members.withColumn("__reporter", fix_iso_codes(reporter_token(F.col("filename")), fixes))
    return csv.join(bounded_broadcast(winners, MEMBERS_MAX_ROWS), ["filename", "archive"], "inner")


def clean_headers(lines: DataFrame) -> DataFrame:
    """Rename every column to its unique snake_case name."""
    return lines.toDF(*clean_names(lines.columns))


def type_fields(lines: DataFrame) -> DataFrame:
    """Trim and type the CSV fields of cleaned-header lines (no rows dropped).

    Text fields are trimmed of Unicode white space with empty text and ``NA``
    as NULL; measures become DOUBLE and year/reporter code INT, leniently.
    Extra text columns stay trimmed text.  Every field is trimmed and
    matched once; filters on the typed columns (the year floor) are pushed
    toward the scan by the optimizer and stay one parse per line.
    """
    require_columns(lines, REQUIRED_FIELDS, "tariff lines")
    if "remarks" not in lines.columns:
        lines = lines.withColumn("remarks", F.lit(None).cast("string"))
    provenance = [*PROVENANCE_COLUMNS, *[c for c in lines.columns if c == "line_no"]]
    known = {*provenance, *REQUIRED_FIELDS, "remarks"}
    internal = [c for c in lines.columns if c.startswith("__")]
    extras = [c for c in lines.columns if c not in known and c not in internal]
    string_cols = {f.name for f in lines.schema.fields if f.dataType.simpleString() == "string"}

    def text(c: str) -> Column:
        return clean_field(F.col(c)) if c in string_cols else F.col(c)

    def number(c: str) -> Column:
        # The missing tokens are not numbers, so trimming is all they need.
        return trimmed_double(F.col(c)) if c in string_cols else F.col(c).cast("double")

    def integer(c: str) -> Column:
        return trimmed_double(F.col(c)).try_cast("int") if c in string_cols else F.col(c).cast("int")

    return lines.select(
        *provenance,
        text("nomen_code").alias("nomen_code"),
        integer("year").alias("year"),
        integer("reporter_iso_n").alias("reporter_iso_n"),
        text("product_code").alias("product_code"),
        *[number(c).alias(c) for c in MEASURES],
        text("remarks").alias("remarks"),
        *[text(c).alias(c) for c in extras],
        *internal,
    )


def tariff_ingest(
    lines: DataFrame, min_year: int = MIN_YEAR, fixes=ISO_CODE_FIXES, members: DataFrame | None = None
) -> DataFrame:
    """Typed tariff lines: selected members, clean headers, typed fields, years from ``min_year``.

    ``reporter_iso3`` is the member name's reporter token, lower-cased, with
    outdated codes fixed (derived once per member); a kept line whose member
    name has no token fails the job.  One row per kept line; repeated lines
    stay.  ``members`` optionally gives the winning ``(filename, archive)``
    pairs (see :func:`select_members`).
    """
    typed = type_fields(select_members(clean_headers(lines), fixes, members))
    typed = typed.where(F.col("year") >= min_year)
    missing = F.concat(F.lit("tariff file name carries no reporter token: "), F.col("filename"))
    typed = typed.withColumn(
        "reporter_iso3", F.when(F.col("__reporter").isNull(), F.raise_error(missing)).otherwise(F.col("__reporter"))
    ).drop("__reporter")
    extras = [c for c in typed.columns if c not in TYPED_COLUMNS]
    return typed.select(*TYPED_COLUMNS, *extras)


def concordance_long(concordance: DataFrame, target_label: str = TARGET_LABEL) -> DataFrame:
    """Distinct ``(nomen_code, product_code, commodity_code)`` recoding triples.

    Every concordance row yields one row per source revision column (all but
    the target), labelled H0..H5, with that column's code (NULL kept) as
    ``product_code`` and the target column's code as ``commodity_code``.
    """
    target_col = COLUMN_OF_LABEL[target_label]
    sources = [c for c in REVISION_COLUMNS if c != target_col]
    require_columns(concordance, list(REVISION_COLUMNS), "concordance")
    long = concordance.select(target_col, *sources).unpivot(
        [target_col], sources, "__column", "product_code"
    )
    return long.select(
        recode_or_null(F.col("__column"), LABEL_OF_COLUMN.items()).alias("nomen_code"),
        F.col("product_code"),
        F.col(target_col).alias("commodity_code"),
    ).distinct()


def recode_products(
    typed: DataFrame,
    triples: DataFrame,
    target_label: str = TARGET_LABEL,
    extra_columns=("remarks",),
) -> DataFrame:
    """Recode typed lines to the target revision, repeated rows included.

    Lines of unknown revisions vanish.  Target-revision lines keep their
    product code; others take every matching target code (a split copies the
    measures to each target, unweighted) or one NULL code when nothing matches.
    """
    lines = typed.where(F.col("nomen_code").isin(*REVISION_LABELS))
    crosswalk = bounded_broadcast(
        triples.select(
            F.col("nomen_code").alias("__nc"),
            F.col("product_code").alias("__pc"),
            F.col("commodity_code").alias("__cc"),
        ),
        CONCORDANCE_MAX_ROWS,
    )
    cond = (lines["nomen_code"] == crosswalk["__nc"]) & lines["product_code"].eqNullSafe(crosswalk["__pc"])
    joined = lines.join(crosswalk, cond, "left")
    commodity = F.when(F.col("nomen_code") == target_label, F.col("product_code")).otherwise(F.col("__cc"))
    return joined.select(
        "year",
        F.col("reporter_iso3").alias("reporter_iso"),
        commodity.alias("commodity_code"),
        *MEASURES,
        *extra_columns,
    )


def harmonize_products(
    typed: DataFrame,
    triples: DataFrame,
    target_label: str = TARGET_LABEL,
    extra_columns=("remarks",),
) -> DataFrame:
    """The distinct rows of :func:`recode_products`: the tariff panel, NULLs equal to each other."""
    return recode_products(typed, triples, target_label, extra_columns).distinct()


def tariff_panel(lines: DataFrame, concordance: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """The tariff panel from raw lines and the wide concordance, unpublished."""
    return harmonize_products(tariff_ingest(lines, min_year), concordance_long(concordance))


def reporter_universe(
    trade: DataFrame, level: int = 0, flow: str = "export", years: tuple[int, int] = (2002, 2020)
) -> DataFrame:
    """Distinct ``(reporter_code, reporter_iso)`` with total-level records of one flow.

    Only the partition columns and ``reporter_code`` are read; the filters
    reach the Parquet scan (or prune partition folders of a partitioned tree).
    """
    require_columns(trade, ("aggregate_level", "trade_flow", "year", "reporter_iso", "reporter_code"), "trade")
    return (
        trade.where(
            (F.col("aggregate_level") == level)
            & (F.col("trade_flow") == flow)
            & F.col("year").between(years[0], years[1])
        )
        .select("reporter_code", "reporter_iso")
        .distinct()
    )


def reporter_audit(typed: DataFrame, country_codes: DataFrame, universe: DataFrame) -> DataFrame:
    """Tariff reporters missing from the numeric code list or the trade universe.

    Reporters are the member-name tokens before any code fix.  A NULL in
    either code list never hides a reporter (anti joins, not ``NOT IN``).
    """
    # Names are made distinct first, so that each is taken apart once and not for every line.
    names = typed.select("filename").distinct()
    reporters = names.select(reporter_token(F.col("filename")).alias("reporter_iso3")).distinct()
    codes = country_codes.select(F.lower("iso3_digit_alpha").alias("code")).where(F.col("code").isNotNull())
    known = universe.select(F.col("reporter_iso").alias("code")).where(F.col("code").isNotNull())
    missing_codes = reporters.join(codes, reporters["reporter_iso3"] == codes["code"], "left_anti")
    missing_trade = reporters.join(known, reporters["reporter_iso3"] == known["code"], "left_anti")
    return missing_codes.select("reporter_iso3", F.lit("country_codes").alias("missing_from")).union(
        missing_trade.select("reporter_iso3", F.lit("reporter_universe").alias("missing_from"))
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw tariff lines as stored, for jobs that do little with each line."""
    return read_table(spark, tables_dir, "mfn_tariff_lines")


def spread_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw tariff lines on enough tasks to type every field in parallel."""
    return spread_if_narrow(lines_table(spark, tables_dir), (*PROVENANCE_COLUMNS, "line_no"))


def concordance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hs_concordance")


def typed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tariff lines computed from the input tables (not staged)."""
    return tariff_ingest(spread_lines_table(spark, tables_dir))


def harmonize_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tariff_panel(spread_lines_table(spark, tables_dir), concordance_table(spark, tables_dir))


def concordance_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concordance_long(concordance_table(spark, tables_dir))


def reporter_universe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporter_universe(read_table(spark, tables_dir, "trade_flows"))


def reporter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporter_audit(
        tariff_ingest(lines_table(spark, tables_dir)),
        read_table(spark, tables_dir, "country_codes"),
        reporter_universe(read_table(spark, tables_dir, "trade_flows")),
    )
