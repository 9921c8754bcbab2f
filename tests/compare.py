"""Comparing a Spark result with a DuckDB query as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("treaty_dyads", "country_names", "country_codes", "hs_concordance", "mfn_tariff_lines", "trade_flows", "bilateral_exports", "commodity_imports")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def ordered_duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in TABLES:
            path = os.path.join(tables_dir, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]
    finally:
        con.close()


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    cols, rows = ordered_duckdb_rows(sql, tables_dir)
    return cols, Counter(rows)


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
    return a == b


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Drop pairs of leftover rows that differ only by float rounding."""
    missing, extra = Counter(missing), Counter(extra)
    for row in list(missing.elements()):
        for other in extra:
            if extra[other] and len(other) == len(row) and all(_close(a, b) for a, b in zip(row, other)):
                missing[row] -= 1
                extra[other] -= 1
                break
    return +missing, +extra
