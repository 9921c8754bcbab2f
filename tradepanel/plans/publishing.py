"""Publishing the panels: full builds, restarts, slices and upserts.

Both panels are published as Parquet trees with one folder per key value
(``<year>/`` for agreements, ``<year>/<reporter_iso>/`` for tariffs) and a
success marker written last; see :mod:`tradepanel.sources.partitioned`.

* A full build is skipped when the tree already carries a success marker.
  A tree without one (a build stopped part-way) is rebuilt: every folder the
  new build writes replaces the old one whole, and visible folders it does
  not write are retired, so the tree ends equal to one clean run.
* An upsert replaces only the folders its new input touches.
* Intermediate tables (typed lines, audits) are written under a work folder
  and read back, which cuts the lineage between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.functions.codes import COUNTRY_ALIASES, fix_iso_codes, reporter_token
from tradepanel.functions.text import clean_name, lenient_int, trim_whitespace
from tradepanel.plans.agreements import MIN_YEAR as FIRST_AGREEMENT_YEAR, agreement_panel
from tradepanel.plans.tariffs import (
    MEASURES,
    MIN_YEAR,
    PANEL_KEYS,
    TARGET_LABEL,
    TYPED_COLUMNS,
    concordance_long,
    harmonize_products,
    is_csv_member,
    reporter_audit,
    reporter_universe,
    spread_lines_table,
    tariff_ingest,
    typed_lines_job,
)
from tradepanel.plans.audits import tariff_rejects
from tradepanel.sources.archives import read_csv_members, read_tariff_archives
from tradepanel.sources.partitioned import (
    PublishResult,
    is_published,
    publish_partitioned,
    read_partitioned,
)
from tradepanel.sources.storage import fresh_dir
from tradepanel.sources.tables import read_table
from tradepanel.streaming.sinks import append_batch

AGREEMENT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("country1", T.StringType()),
        T.StructField("country2", T.StringType()),
        T.StructField("rta", T.IntegerType()),
    ]
)
AGREEMENT_KEYS = ("year",)

TARIFF_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("reporter_iso", T.StringType()),
        T.StructField("commodity_code", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("remarks", T.StringType()),
    ]
)


# ---------------------------------------------------------------------------
# Agreement panel.


def publish_agreement_panel(
    dyads: DataFrame,
    countries: DataFrame,
    root: str,
    layout: str = "bare",
    aliases=COUNTRY_ALIASES,
    min_year: int = FIRST_AGREEMENT_YEAR,
) -> PublishResult:
    """Build the agreement panel and publish it under ``root``, one folder per year.

    Only the year folders present in the new panel are replaced; other years
    stay as they were.  The success marker is written last.
    """
    panel = agreement_panel(dyads, countries, aliases, min_year)
    return publish_partitioned(panel, root, AGREEMENT_KEYS, layout)


def in_years(years: tuple[int, int]):
    """A test for year folders from the first to the last year, both included."""
    first, last = years
    return lambda name: name.lstrip("-").isdigit() and first <= int(name) <= last


def read_agreement_panel(
    spark: SparkSession, root: str, layout: str = "bare", years: tuple[int, int] | None = None
) -> DataFrame:
    """Read a published agreement tree, opening only the folders of the ``(first, last)`` years, both included."""
    where = None if years is None else {"year": in_years(years)}
    return read_partitioned(spark, root, AGREEMENT_SCHEMA, AGREEMENT_KEYS, layout, where)


def agreement_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the agreement panel from the input tables and return the tree read back."""
    root = fresh_dir(spark, "agreement_panel")
    publish_agreement_panel(
        read_table(spark, tables_dir, "treaty_dyads"), read_table(spark, tables_dir, "country_names"), root
    )
    return read_agreement_panel(spark, root)


def agreement_panel_hive_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the agreement panel under ``year=2002/`` folders and return the tree read back."""
    root = fresh_dir(spark, "agreement_panel_hive")
    publish_agreement_panel(
        read_table(spark, tables_dir, "treaty_dyads"), read_table(spark, tables_dir, "country_names"), root, "hive"
    )
    return read_agreement_panel(spark, root, "hive")


def save_checkpoint(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as one unpartitioned Parquet dataset at ``path`` and read it back.

    Saving again over an existing dataset replaces it whole (the old files
    are moved under ``_replaced/``).
    """
    publish_partitioned(df, path, [], "bare")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def agreement_checkpoint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agreement panel saved as a restart point and read back unchanged."""
    panel = agreement_panel(read_table(spark, tables_dir, "treaty_dyads"), read_table(spark, tables_dir, "country_names"))
    return save_checkpoint(panel, fresh_dir(spark, "agreement_checkpoint"))


def upsert_agreement_years(
    new_dyads: DataFrame, countries: DataFrame, root: str, layout: str = "bare", aliases=COUNTRY_ALIASES
) -> PublishResult:
    """Republish the years present in ``new_dyads``; every other year stays as it was.

    A year whose new rows all drop out (unresolved, incomplete or before the
    floor) keeps its old folder.
    """
    return publish_agreement_panel(new_dyads, countries, root, layout, aliases)


# ---------------------------------------------------------------------------
# Tariff panel.


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet staging table at ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def tariff_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tariff lines, written as a staging table and read back."""
    typed = typed_lines_job(spark, tables_dir)
    return stage_table(typed, f"{fresh_dir(spark, 'tariff_ingest')}/typed_lines")


def build_tariff_panel(
    spark: SparkSession,
    lines: DataFrame,
    concordance: DataFrame,
    country_codes: DataFrame,
    trade: DataFrame,
    root: str,
    work_dir: str,
    layout: str = "bare",
    target_label: str = TARGET_LABEL,
) -> PublishResult:
    """Build the tariff panel end to end and publish it under ``root``.

    Steps: run the reporter audit on the typed lines (written to
    ``work_dir/reporter_audit``); recode and deduplicate; publish one folder
    per year and reporter, retiring visible folders the build did not write;
    write the success marker last.  The audit needs only the member names and
    years of the kept lines, so column pruning reduces its scan to those
    columns, and the panel is one pass over the raw lines: no staging copy
    of the whole table is written.  Inputs are never modified or removed.

    Callers that want the run skipped when the tree is complete check
    :func:`is_published` first (as :func:`tariff_panel_job` does) so that no
    input is read.
    """
    typed = tariff_ingest(lines)
    audit = reporter_audit(typed, country_codes, reporter_universe(trade))
    audit.write.mode("errorifexists").parquet(f"{work_dir}/reporter_audit")
    panel = harmonize_products(typed, concordance_long(concordance, target_label), target_label)
    return publish_partitioned(panel, root, PANEL_KEYS, layout, retire_unwritten=True)


def read_tariff_panel(
    spark: SparkSession, root: str, layout: str = "bare", years=None, reporters=None
) -> DataFrame:
    """Read a published tariff tree, opening only the folders of the requested slice.

    ``years`` is a ``(first, last)`` pair (inclusive) and ``reporters`` a set
    of codes; either may be omitted.  An empty slice returns no rows with the
    full schema.
    """
    where = {}
    if years is not None:
        where["year"] = in_years(years)
    if reporters is not None:
        wanted = set(reporters)
        where["reporter_iso"] = lambda v: v in wanted
    return read_partitioned(spark, root, TARIFF_PANEL_SCHEMA, PANEL_KEYS, layout, where or None)


def tariff_panel_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the tariff panel from the input tables and return the tree read back.

    When ``root`` already carries a success marker, the inputs are not read
    and the published tree is returned as it is.
    """
    root = root or fresh_dir(spark, "tariff_panel")
    if not is_published(spark, root):
        build_tariff_panel(
            spark,
            spread_lines_table(spark, tables_dir),
            read_table(spark, tables_dir, "hs_concordance"),
            read_table(spark, tables_dir, "country_codes"),
            read_table(spark, tables_dir, "trade_flows"),
            root,
            fresh_dir(spark, "tariff_work"),
        )
    return read_tariff_panel(spark, root)


def tariff_panel_hive_layout_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the tariff panel under ``year=2002/reporter_iso=are/`` folders and return the tree read back.

    A tree with a success marker is returned as it is, without reading the inputs.
    """
    root = root or fresh_dir(spark, "tariff_panel_hive")
    if not is_published(spark, root):
        typed = typed_lines_job(spark, tables_dir)
        panel = harmonize_products(typed, concordance_long(read_table(spark, tables_dir, "hs_concordance")))
        publish_partitioned(panel, root, PANEL_KEYS, "hive", retire_unwritten=True)
    return read_tariff_panel(spark, root, "hive")


def publish_lines(lines: DataFrame, concordance: DataFrame, root: str, layout: str = "bare") -> DataFrame:
    """Publish the tariff panel of ``lines`` under ``root`` and return the tree read back.

    Every column that the panel doesn't know stays in it as trimmed text.
    """
    typed = tariff_ingest(lines)
    further = [c for c in typed.columns if c not in TYPED_COLUMNS]
    panel = harmonize_products(typed, concordance_long(concordance), extra_columns=("remarks", *further))
    publish_partitioned(panel, root, PANEL_KEYS, layout, retire_unwritten=True)
    schema = T.StructType([*TARIFF_PANEL_SCHEMA, *[T.StructField(c, T.StringType()) for c in further]])
    return read_partitioned(lines.sparkSession, root, schema, PANEL_KEYS, layout)


def publish_deliveries(spark: SparkSession, deliveries, concordance: DataFrame, root: str, work_dir: str) -> DataFrame:
    """Publish the tariff panel from delivery archives, which stay as they are.

    The parsed lines are staged under ``work_dir``, so each member is parsed once.
    """
    lines = stage_table(read_tariff_archives(spark, deliveries).drop("other_fields"), f"{work_dir}/lines")
    return publish_lines(lines, concordance, root)


def publish_csv_files(spark: SparkSession, folders, concordance: DataFrame, root: str) -> DataFrame:
    """Publish the tariff panel from extracted CSV files, one folder per archive, which stay as they are.

    The parsed lines are staged in the shared folder, so each file is parsed once.
    """
    lines = stage_table(read_csv_members(spark, folders), f"{fresh_dir(spark, 'tariff_work')}/lines")
    return publish_lines(lines, concordance, root)


def tariff_panel_retarget_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tariff panel in HS 2007 codes (H3 lines pass through), unpublished."""
    typed = typed_lines_job(spark, tables_dir)
    triples = concordance_long(read_table(spark, tables_dir, "hs_concordance"), "H3")
    return harmonize_products(typed, triples, "H3")


def tariff_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines left out before recoding, with reasons, written as a side table and read back."""
    rejects = tariff_rejects(spread_lines_table(spark, tables_dir))
    return stage_table(rejects, f"{fresh_dir(spark, 'tariff_rejects')}/rejects")


# ---------------------------------------------------------------------------
# Folding new deliveries into a published tariff panel.

# Partition keys of the line store, and the key value for lines without one.
STORE_KEY = "reporter_token"
YEAR_KEY = "year_key"
NO_KEY = "none"
MEMBER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("filename", "archive", STORE_KEY, YEAR_KEY)])


def year_header(lines: DataFrame) -> str:
    """The raw column holding the year (``Year`` in the delivered files)."""
    return next(c for c in lines.columns if clean_name(c) == "year")


def store_tariff_lines(lines: DataFrame, delivery: int, store: str) -> DataFrame:
    """Append the raw lines of a delivery to the line store, and return its members.

    The store keeps every line delivered, partitioned by reporter and year, beside a small
    index ``(filename, archive, reporter, year)`` of the members that are read.  ``delivery``
    numbers the deliveries: storing one again replaces what it stored before.  The lines are
    read once; the index comes from the files just stored.
    """
    spark = lines.sparkSession
    # The name is taken apart in a column of its own, which Spark then works out once a line.
    token = lines.withColumn(STORE_KEY, reporter_token(F.col("filename")))
    year_text = lenient_int(trim_whitespace(F.col(year_header(lines)))).cast("string")
    keyed = token.withColumn(STORE_KEY, F.coalesce(fix_iso_codes(F.col(STORE_KEY)), F.lit(NO_KEY))).withColumn(
        YEAR_KEY, F.coalesce(year_text, F.lit(NO_KEY))
    )
    stored = append_batch(keyed, f"{store}/lines", [STORE_KEY, YEAR_KEY], delivery, "hive")
    written = spark.createDataFrame([], MEMBER_SCHEMA)
    if stored:
        written = spark.read.schema(MEMBER_SCHEMA).option("basePath", f"{store}/lines").parquet(*stored)
    index = written.where(is_csv_member(F.col("filename"))).distinct()
    files = append_batch(index, f"{store}/members", [STORE_KEY], delivery, "hive")
    if not files:
        return spark.createDataFrame([], MEMBER_SCHEMA)
    return spark.read.schema(MEMBER_SCHEMA).option("basePath", f"{store}/members").parquet(*files)


def upsert_tariff_archives(
    new_lines: DataFrame, delivery: int, store: str, concordance: DataFrame, root: str, layout: str = "bare"
) -> PublishResult | None:
    """Fold newly delivered archives into a published tariff tree; None if they touch none of its folders.

    ``store`` holds the lines of the earlier deliveries (:func:`store_tariff_lines`) and takes
    in the new ones.  The year/reporter folders that any copy of a delivered member falls in
    are found in its index.  Only their lines are read back and only they are replaced, or
    retired when left empty, so the work follows the delivery and not all lines ever
    delivered.  A member delivered twice keeps the greatest archive name.
    """
    spark = new_lines.sparkSession
    index = store_tariff_lines(new_lines, delivery, store)
    # All deliveries of a member belong to one reporter, so only the new lines' reporters are looked up.
    reporters = [r[STORE_KEY] for r in index.select(STORE_KEY).distinct().collect()]
    if not reporters:
        return None
    members = spark.read.schema(MEMBER_SCHEMA).parquet(f"{store}/members").where(F.col(STORE_KEY).isin(reporters))
    affected = (
        members.join(index.select("filename"), "filename", "left_semi")
        .where((F.col(YEAR_KEY) != NO_KEY) & (F.col(YEAR_KEY).cast("int") >= MIN_YEAR))
        .select(YEAR_KEY, STORE_KEY)
        .distinct()
    )
    folders = [tuple(r) for r in affected.toLocalIterator()]
    if not folders:
        return None
    paths = [f"{store}/lines/{STORE_KEY}={reporter}/{YEAR_KEY}={year}" for year, reporter in folders]
    lines = spark.read.option("basePath", f"{store}/lines").parquet(*paths).drop(STORE_KEY, YEAR_KEY)
    winners = members.groupBy("filename").agg(F.max("archive").alias("archive"))
    panel = harmonize_products(tariff_ingest(lines, members=winners), concordance_long(concordance))
    return publish_partitioned(panel, root, PANEL_KEYS, layout, retire=folders)
