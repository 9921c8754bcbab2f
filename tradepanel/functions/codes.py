"""Code tables and code-deriving column expressions.

The constants below are data that the panels depend on: change them and the
published codes change.  They are plain Python values so that callers can
override them (every function that uses one takes it as a parameter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Country aliases: folded (lower-case ASCII) country name -> ISO3 code.  An
# alias beats a successful exact lookup in the country dimension.  Fifty
# names, 48 codes: two spellings each for Côte d'Ivoire and São Tomé, one
# with the accents converted and one with them deleted.  "north korea" maps
# to "pkr" (the ISO code is "prk"); it is kept so that published panels stay
# comparable with earlier releases, and callers may pass their own table.
COUNTRY_ALIASES: tuple[tuple[str, str], ...] = (
    ("antigua & barbuda", "atg"),
    ("belgium", "bel"),
    ("bosnia & herzegovina", "bih"),
    ("british indian ocean territory", "iot"),
    ("brunei", "brn"),
    ("cayman islands", "cym"),
    ("central african republic", "caf"),
    ("congo - brazzaville", "cog"),
    ("congo - kinshasa", "cod"),
    ("cook islands", "cok"),
    ("cote d'ivoire", "civ"),
    ("czechia", "cze"),
    ("cte divoire", "civ"),
    ("dominican republic", "dom"),
    ("falkland islands", "flk"),
    ("french southern territories", "atf"),
    ("hong kong sar china", "hkg"),
    ("kazakhstan", "kaz"),
    ("laos", "lao"),
    ("libya", "lby"),
    ("macao sar china", "mac"),
    ("macedonia", "mkd"),
    ("mayotte", "myt"),
    ("marshall islands", "mhl"),
    ("micronesia (federated states of)", "fsm"),
    ("moldova", "mda"),
    ("montenegro", "mne"),
    ("myanmar (burma)", "mmr"),
    ("netherlands antilles", "ant"),
    ("pitcairn islands", "pcn"),
    ("north korea", "pkr"),
    ("russia", "rus"),
    ("sao tome & principe", "stp"),
    ("serbia", "srb"),
    ("solomon islands", "slb"),
    ("south georgia & south sandwich islands", "sgs"),
    ("south korea", "kor"),
    ("st. helena", "shn"),
    ("st. kitts & nevis", "kna"),
    ("st. pierre & miquelon", "spm"),
    ("st. lucia", "lca"),
    ("st. vincent & grenadines", "vct"),
    ("syria", "syr"),
    ("so tom & prncipe", "stp"),
    ("tanzania", "tza"),
    ("trinidad & tobago", "tto"),
    ("turks & caicos islands", "tca"),
    ("united states", "usa"),
    ("vietnam", "vnm"),
    ("wallis & futuna", "wlf"),
)

# Outdated ISO3 codes still used in tariff file names -> current codes:
# Romania, East Timor, Serbia, Sudan, Congo (Democratic Republic of the).
ISO_CODE_FIXES: tuple[tuple[str, str], ...] = (
    ("rom", "rou"),
    ("tmp", "tls"),
    ("ser", "srb"),
    ("sud", "sdn"),
    ("zar", "cod"),
)

# Harmonized System revision labels used in tariff files -> concordance
# column: H0 = HS 1992, H1 = HS 1996, H2 = HS 2002, H3 = HS 2007,
# H4 = HS 2012, H5 = HS 2017.
HS_REVISIONS: tuple[tuple[str, str], ...] = (
    ("H0", "hs92"),
    ("H1", "hs96"),
    ("H2", "hs02"),
    ("H3", "hs07"),
    ("H4", "hs12"),
    ("H5", "hs17"),
)

REVISION_LABELS = tuple(label for label, _ in HS_REVISIONS)
REVISION_COLUMNS = tuple(column for _, column in HS_REVISIONS)
LABEL_OF_COLUMN = {column: label for label, column in HS_REVISIONS}
COLUMN_OF_LABEL = {label: column for label, column in HS_REVISIONS}

# The last token of a file name that has an underscore immediately before
# and after it: "MFN_H2_S0003_ARE_2005.CSV" -> "ARE".
REPORTER_TOKEN_PATTERN = r"^.*_([^_]+)_"


def literal_map(pairs, key_type: str = "string", value_type: str = "string") -> Column:
    """A constant ``MAP`` column from ``(key, value)`` pairs (first key wins)."""
    seen = {}
    for key, value in pairs:
        seen.setdefault(key, value)
    if not seen:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    return F.create_map(*[F.lit(x) for kv in seen.items() for x in kv])


def recode_or_null(col: Column, pairs) -> Column:
    """Look the value up in a constant table; NULL when it is not there."""
    return F.try_element_at(literal_map(pairs), col)


def recode_with_default(col: Column, pairs, default: Column | None = None) -> Column:
    """Look the value up in a constant table; fall back to ``default``.

    ``default`` is the input itself when not given, so unknown values pass
    through unchanged.
    """
    return F.coalesce(recode_or_null(col, pairs), col if default is None else default)


def fix_iso_codes(code: Column, fixes=ISO_CODE_FIXES) -> Column:
    """Replace outdated ISO3 codes (``rom`` -> ``rou`` ...); others pass through.

    Matching is exact, so callers lower-case first.  Applying the fix twice
    changes nothing, because no fixed code is itself outdated.
    """
    return recode_with_default(code, fixes)


def alias_code(folded_name: Column, aliases=COUNTRY_ALIASES) -> Column:
    """The alias code of an already folded country name, or NULL."""
    return recode_or_null(folded_name, aliases)


def base_name(path: Column) -> Column:
    """The last component of a path (the name itself when it has no slash)."""
    return F.regexp_extract(path, r"[^/\\]*$", 0)


def reporter_token(filename: Column) -> Column:
    """Lower-cased reporter token of a tariff file name, NULL when it has none.

    The token is the last substring with an underscore immediately before and
    after it and no underscore inside: ``MFN_H2_ARE_2005.CSV`` -> ``are``,
    ``MFN_H2_ARE_2005_v2.CSV`` -> ``2005``, ``ARE.CSV`` -> NULL.
    """
    token = F.regexp_extract(base_name(filename), REPORTER_TOKEN_PATTERN, 1)
    return F.when(token != "", F.lower(token))


def require_reporter_token(filename: Column) -> Column:
    """As :func:`reporter_token`, but a name without a token fails the job."""
    token = reporter_token(filename)
    message = F.concat(F.lit("tariff file name carries no reporter token: "), filename)
    return F.when(token.isNull(), F.raise_error(message)).otherwise(token)


def alias_table(spark: SparkSession, aliases=COUNTRY_ALIASES) -> DataFrame:
    """The alias table as a DataFrame ``(alias_name, code)``."""
    schema = T.StructType(
        [T.StructField("alias_name", T.StringType()), T.StructField("code", T.StringType())]
    )
    return spark.createDataFrame(list(aliases), schema)
