"""Loading the input tables, each checked for the columns the jobs need."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns each input table must provide.  Other columns may be present; the
# jobs select what they need, so Parquet reads only those columns.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "treaty_dyads": ("year", "country1", "country2", "at_least_one_valid_treaty"),
    "country_names": ("country_iso", "country_name_english"),
    "country_codes": ("country_code", "iso3_digit_alpha"),
    "hs_concordance": ("hs92", "hs96", "hs02", "hs07", "hs12", "hs17"),
    "mfn_tariff_lines": ("archive", "filename", "line_no"),
    "trade_flows": ("aggregate_level", "trade_flow", "year", "reporter_iso", "reporter_code"),
}


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs."""


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail at plan time, naming the missing columns, unless ``df`` has all of them."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}; it has {df.columns}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, required=None) -> DataFrame:
    """Read one Parquet table from ``tables_dir`` and check its required columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return require_columns(df, REQUIRED_COLUMNS.get(name, ()) if required is None else required, name)
