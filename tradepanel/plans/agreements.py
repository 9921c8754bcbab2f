"""The agreement panel: which country pairs have a trade agreement in force.

Country names in the treaty source are free text.  Each side of a pair is
resolved in two steps:

1. an exact lookup of the raw name in the country dimension (case, spaces and
   accents count; a NULL name matches a NULL name; several matching rows
   multiply the pair);
2. the name is folded to lower-case ASCII and, when the folded name is in the
   alias table, the alias code replaces whatever the lookup found.

The plan is one scan of the dyads with the year floor pushed into it and two
broadcast hash joins against the size-checked country dimension: no shuffle
until the panel is published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.functions.codes import COUNTRY_ALIASES, alias_code, alias_table
from tradepanel.functions.text import ascii_fold
from tradepanel.operators.graph import connected_components
from tradepanel.operators.relational import bounded_broadcast
from tradepanel.sources.tables import read_table, require_columns

MIN_YEAR = 2002

# Upper bound on the country dimension for a broadcast join; the dimension
# holds one row per country code (a few hundred).
COUNTRY_DIMENSION_MAX_ROWS = 100_000

AGREEMENT_PANEL_COLUMNS = ("year", "country1", "country2", "rta")


def country_lookup(countries: DataFrame) -> DataFrame:
    """The country dimension as ``(__name, __iso)``, marked for broadcast if small."""
    require_columns(countries, ("country_iso", "country_name_english"), "country dimension")
    dim = countries.select(
        F.col("country_name_english").alias("__name"), F.col("country_iso").alias("__iso")
    )
    return bounded_broadcast(dim, COUNTRY_DIMENSION_MAX_ROWS)


def resolve_side(
    df: DataFrame, name_col: str, out_col: str, lookup: DataFrame, aliases=COUNTRY_ALIASES
) -> DataFrame:
    """Add ``out_col``: the ISO3 code of the country named in ``name_col``.

    The exact lookup is a left join on the raw name (NULL matching NULL);
    the alias of the folded name, when there is one, replaces its result.
    """
    side = lookup.select(F.col("__name").alias(f"__name_{out_col}"), F.col("__iso").alias(f"__iso_{out_col}"))
    joined = df.join(side, df[name_col].eqNullSafe(side[f"__name_{out_col}"]), "left")
    code = F.coalesce(alias_code(ascii_fold(F.col(name_col)), aliases), F.col(f"__iso_{out_col}"))
    return joined.withColumn(out_col, code).drop(f"__name_{out_col}", f"__iso_{out_col}")


def agreement_rows(dyads: DataFrame, countries: DataFrame, aliases=COUNTRY_ALIASES) -> DataFrame:
    """Every dyad row with both sides resolved, before any row is dropped.

    Columns: ``year, country1, country2, rta`` with the codes in place of the
    names (NULL when a side is unresolved).
    """
    require_columns(dyads, ("year", "country1", "country2", "at_least_one_valid_treaty"), "treaty dyads")
    lookup = country_lookup(countries)
    d = dyads.select("year", "country1", "country2", "at_least_one_valid_treaty")
    d = resolve_side(d, "country1", "__code1", lookup, aliases)
    d = resolve_side(d, "country2", "__code2", lookup, aliases)
    return d.select(
        "year",
        F.col("__code1").alias("country1"),
        F.col("__code2").alias("country2"),
        F.col("at_least_one_valid_treaty").alias("rta"),
    )


def agreement_panel(
    dyads: DataFrame, countries: DataFrame, aliases=COUNTRY_ALIASES, min_year: int = MIN_YEAR
) -> DataFrame:
    """The yearly country-pair agreement panel, unpublished.

    One row per dyad row and per pair of codes found for its two names; rows
    with any NULL column are dropped, then rows before ``min_year``.  Repeated
    rows and unmirrored pairs stay as they are.
    """
    floor = dyads.where(F.col("year") >= min_year)
    return agreement_rows(floor, countries, aliases).dropna("any")


def dyad_names(dyads: DataFrame) -> DataFrame:
    """Distinct country spellings on either side of the dyads, NULL included."""
    return (
        dyads.select(F.col("country1").alias("name"))
        .union(dyads.select(F.col("country2").alias("name")))
        .distinct()
    )


def resolve_names(names: DataFrame, countries: DataFrame, aliases=COUNTRY_ALIASES) -> DataFrame:
    """``(name, iso3)`` for a table of names: one row per code found.

    A name with no candidate and no alias gives one row with NULL ``iso3``.
    Other columns of ``names`` are carried along.
    """
    resolved = resolve_side(names, "name", "iso3", country_lookup(countries), aliases)
    return resolved


def resolve_country(dyads: DataFrame, countries: DataFrame, aliases=COUNTRY_ALIASES) -> DataFrame:
    """Every spelling in the treaty data with the ISO3 codes it resolves to."""
    return resolve_names(dyad_names(dyads), countries, aliases).select("name", "iso3").distinct()


def folded_names(dyads: DataFrame, countries: DataFrame) -> DataFrame:
    """Each distinct non-NULL country name of both sources and its ASCII fold."""
    names = (
        dyads.select(F.col("country1").alias("name"))
        .union(dyads.select(F.col("country2").alias("name")))
        .union(countries.select(F.col("country_name_english").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return names.select("name", ascii_fold(F.col("name")).alias("folded"))


def side_name_counts(dyads: DataFrame, one_per_row: bool) -> DataFrame:
    """``(name, n)``: how many dyad rows carry each non-NULL name on a side.

    With ``one_per_row`` a row naming the same country on both sides counts
    once; otherwise each side counts.  Counts combine map-side, so a name
    that fills a third of the table still costs one partial count per task.
    """
    sides = F.array("country1", "country2")
    if one_per_row:
        sides = F.array_distinct(sides)
    return (
        dyads.select(F.explode(sides).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unresolved_countries(dyads: DataFrame, countries: DataFrame, aliases=COUNTRY_ALIASES) -> DataFrame:
    """Spellings that resolve to no code, with the number of dyad rows naming them."""
    counts = side_name_counts(dyads, one_per_row=True)
    resolved = resolve_names(counts, countries, aliases)
    return (
        resolved.groupBy("name")
        .agg(F.max("n").alias("n_rows"), F.count("iso3").alias("__codes"))
        .where(F.col("__codes") == 0)
        .select("name", "n_rows")
    )


def alias_usage(dyads: DataFrame, countries: DataFrame, aliases=COUNTRY_ALIASES) -> DataFrame:
    """How often each alias entry is used, and how often it overrides a lookup.

    ``n_sides`` counts non-NULL dyad sides whose folded name is the alias
    name; ``n_overrides`` counts those where the exact lookup found at least
    one code other than the alias code.
    """
    counts = side_name_counts(dyads, one_per_row=False)
    lookup = country_lookup(countries)
    spark = dyads.sparkSession
    table = F.broadcast(alias_table(spark, aliases))
    named = counts.withColumn("folded", ascii_fold(F.col("name")))
    named = named.join(table, named["folded"] == table["alias_name"], "inner")
    # Per name: did the exact lookup find a code other than the alias code?
    found = named.join(lookup, named["name"] == lookup["__name"], "left")
    per_name = found.groupBy("name", "alias_name", "n").agg(
        F.max(F.coalesce(F.col("__iso") != F.col("code"), F.lit(False))).alias("overrides")
    )
    usage = per_name.groupBy("alias_name").agg(
        F.sum("n").alias("n_sides"),
        F.sum(F.when(F.col("overrides"), F.col("n")).otherwise(0)).alias("n_overrides"),
    )
    out = table.join(usage, "alias_name", "left")
    return out.select(
        "alias_name",
        "code",
        F.coalesce(F.col("n_sides"), F.lit(0)).cast("bigint").alias("n_sides"),
        F.coalesce(F.col("n_overrides"), F.lit(0)).cast("bigint").alias("n_overrides"),
    )


def candidate_names(countries: DataFrame, aliases=COUNTRY_ALIASES) -> DataFrame:
    """Known names to suggest: folded, trimmed dimension names and alias names."""
    spark = countries.sparkSession
    dim = countries.where(F.col("country_name_english").isNotNull()).select(
        F.trim(ascii_fold(F.col("country_name_english"))).alias("candidate_name"),
        F.col("country_iso").alias("code"),
    )
    return dim.union(alias_table(spark, aliases).select(F.col("alias_name").alias("candidate_name"), "code"))


# Suggestion candidates (one per country name and alias) that are shipped with a task at a time.
CANDIDATE_BLOCK = 100_000


def unresolved_name_suggestions(
    dyads: DataFrame, countries: DataFrame, aliases=COUNTRY_ALIASES
) -> DataFrame:
    """For each unresolved spelling, the closest known country by edit distance.

    The candidate list (the country dimension plus the alias table) is gathered by
    a scalar subquery, in one block as a rule, and every unresolved name is scored
    against it with ``levenshtein`` inside one expression; ties go to the
    smallest code, then the smallest candidate name.
    """
    cands = candidate_names(countries, aliases)
    unresolved = unresolved_countries(dyads, countries, aliases).select("name")
    blocks = max(1, -(-cands.count() // CANDIDATE_BLOCK))
    block_of = F.pmod(F.xxhash64("candidate_name", "code"), F.lit(blocks))
    parts = [_closest(unresolved, cands.where(block_of == block) if blocks > 1 else cands) for block in range(blocks)]
    best = parts[0] if blocks == 1 else reduce(DataFrame.union, parts).groupBy("name").agg(F.min("b").alias("b"))
    return best.select(
        "name",
        F.col("b.code").alias("suggested_iso3"),
        F.col("b.candidate_name").alias("candidate_name"),
        F.col("b.distance").cast("int").alias("distance"),
    )


def _closest(names: DataFrame, cands: DataFrame) -> DataFrame:
    """``(name, b)``: the distance, code and name of the closest of the candidates."""
    packed = cands.agg(F.collect_list(F.struct("candidate_name", "code")).alias("c")).scalar()
    names = names.select("name", packed.alias("__cands"))
    probe = F.trim(ascii_fold(F.col("name")))
    best = F.array_min(
        F.transform(
            F.col("__cands"),
            lambda c: F.struct(
                F.levenshtein(probe, c["candidate_name"]).alias("distance"),
                c["code"].alias("code"),
                c["candidate_name"].alias("candidate_name"),
            ),
        )
    )
    return names.select("name", best.alias("b"))


# ---------------------------------------------------------------------------
# Analyses over the agreement panel rows.


def both_directions(panel: DataFrame) -> DataFrame:
    """Each panel row as ``(year, country, partner, rta)`` from both sides."""
    return panel.select(
        "year", F.col("country1").alias("country"), F.col("country2").alias("partner"), "rta"
    ).union(panel.select("year", F.col("country2"), F.col("country1"), "rta"))


def agreement_panel_symmetric(panel: DataFrame) -> DataFrame:
    """Both directions of every pair, one row each, in force if any row says so."""
    return (
        both_directions(panel)
        .groupBy("year", F.col("country").alias("country1"), F.col("partner").alias("country2"))
        .agg(F.max("rta").alias("rta"))
    )


def agreement_yearly_totals(panel: DataFrame) -> DataFrame:
    """Per year: rows, distinct ordered pairs, and pairs with an agreement in force."""
    per_pair = panel.groupBy("year", "country1", "country2").agg(
        F.count(F.lit(1)).alias("n"), F.max((F.col("rta") == 1).cast("int")).alias("in_force")
    )
    return per_pair.groupBy("year").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("in_force").cast("bigint").alias("n_in_force"),
    )


def dyad_flag_conflicts(panel: DataFrame) -> DataFrame:
    """Resolved pair-years whose rows disagree on the agreement flag."""
    return (
        panel.groupBy("year", "country1", "country2")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("rta") == 1, 1)).alias("n_in_force"),
            F.count(F.when(F.col("rta") == 0, 1)).alias("__n_off"),
        )
        .where((F.col("n_in_force") > 0) & (F.col("__n_off") > 0))
        .drop("__n_off")
    )


def rta_partner_counts(panel: DataFrame) -> DataFrame:
    """Per year and country: distinct partners, and partners with an agreement in force."""
    per_partner = both_directions(panel).groupBy("year", "country", "partner").agg(
        F.max((F.col("rta") == 1).cast("int")).alias("in_force")
    )
    return per_partner.groupBy("year", "country").agg(
        F.count(F.lit(1)).alias("n_partners"), F.sum("in_force").cast("bigint").alias("n_rta_partners")
    )


def agreement_spells(panel: DataFrame) -> DataFrame:
    """Maximal runs of consecutive in-force years per ordered country pair.

    Gaps and islands: within a pair, ``year - rank`` is constant along a run
    of consecutive years.  Each window partition is one pair, bounded by the
    number of years, so no partition grows with the table.
    """
    in_force = (
        panel.where(F.col("rta") == 1).select("country1", "country2", "year").distinct()
    )
    w = Window.partitionBy("country1", "country2").orderBy("year")
    runs = in_force.withColumn("__run", F.col("year") - F.row_number().over(w))
    return runs.groupBy("country1", "country2", "__run").agg(
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
    ).select(
        "country1",
        "country2",
        "start_year",
        "end_year",
        (F.col("end_year") - F.col("start_year") + 1).cast("int").alias("n_years"),
    )


def agreement_changes(panel: DataFrame) -> DataFrame:
    """``(year, country1, country2, rta, previous_year)``: the years in which a pair's agreement began or ended.

    Pairs count in one direction, ``country1`` first in order, and a pair has an agreement
    in force if any row of the year says so.  ``rta`` is the new flag and
    ``previous_year`` the last year before that lists the pair, which held the other flag.  The
    first listed year of a pair is no change.
    """
    pair = [F.least("country1", "country2").alias("country1"), F.greatest("country1", "country2").alias("country2")]
    yearly = panel.groupBy("year", *pair).agg(F.max("rta").alias("rta"))
    in_order = Window.partitionBy("country1", "country2").orderBy("year")
    before = yearly.withColumn("previous_year", F.lag("year").over(in_order)).withColumn("__before", F.lag("rta").over(in_order))
    return before.where(F.col("__before") != F.col("rta")).drop("__before")


def in_force_pairs(panel: DataFrame) -> DataFrame:
    """Distinct ``(year, country, partner)`` with an agreement in force, both directions."""
    return (
        both_directions(panel)
        .where(F.col("rta") == 1)
        .select("year", "country", "partner")
        .distinct()
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def load_agreement_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "treaty_dyads"), read_table(spark, tables_dir, "country_names")


def agreement_panel_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agreement panel computed from the input tables, without publishing."""
    return agreement_panel(*load_agreement_inputs(spark, tables_dir))


def resolve_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_country(*load_agreement_inputs(spark, tables_dir))


def ascii_fold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folded_names(*load_agreement_inputs(spark, tables_dir))


def unresolved_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unresolved_countries(*load_agreement_inputs(spark, tables_dir))


def unresolved_name_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unresolved_name_suggestions(*load_agreement_inputs(spark, tables_dir))


def alias_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alias_usage(*load_agreement_inputs(spark, tables_dir))


def agreement_panel_symmetric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agreement_panel_symmetric(agreement_panel_rows_job(spark, tables_dir))


def agreement_yearly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agreement_yearly_totals(agreement_panel_rows_job(spark, tables_dir))


def dyad_flag_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dyad_flag_conflicts(agreement_panel_rows_job(spark, tables_dir))


def rta_partner_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rta_partner_counts(agreement_panel_rows_job(spark, tables_dir))


def agreement_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agreement_spells(agreement_panel_rows_job(spark, tables_dir))


def agreement_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agreement_changes(agreement_panel_rows_job(spark, tables_dir))


def agreement_blocs_by_year(panel: DataFrame) -> DataFrame:
    """Per year, the groups of countries linked directly or indirectly by agreements in force.

    A bloc is a connected component of that year's in-force pairs (direction
    and repeats ignored), named by its smallest code.
    """
    edges = (
        panel.where(F.col("rta") == 1)
        .select("year", F.col("country1").alias("src"), F.col("country2").alias("dst"))
        .distinct()
    )
    comps = connected_components(edges, groups=["year"])
    sizes = comps.groupBy("year", "component").agg(F.count(F.lit(1)).alias("bloc_size"))
    return comps.join(sizes, ["year", "component"]).select(
        "year", F.col("vertex").alias("country"), F.col("component").alias("bloc"), "bloc_size"
    )


def agreement_blocs_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agreement_blocs_by_year(agreement_panel_rows_job(spark, tables_dir))
