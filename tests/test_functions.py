"""Scalar functions: folding, trimming, lenient numbers, header names, codes."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.functions.codes import (
    COUNTRY_ALIASES,
    ISO_CODE_FIXES,
    fix_iso_codes,
    require_reporter_token,
    reporter_token,
)
from tradepanel.functions.text import (
    ascii_fold,
    clean_field,
    clean_name,
    clean_names,
    fold_python,
    lenient_double,
    lenient_int,
    trim_whitespace,
)


def one_column(spark, values, type_=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", type_)]))


def apply(spark, fn, values):
    df = one_column(spark, values)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_fold_examples(spark):
    out = apply(spark, ascii_fold, ["Côte d’Ivoire", "São Tomé & Príncipe", None, "Ærø ‘Straße’ Œuvre"])
    assert out == ["cote d'ivoire", "sao tome & principe", None, "aero 'strasse' oeuvre"]


def test_fold_deletes_other_non_ascii(spark):
    assert apply(spark, ascii_fold, ["Ελλάδα Peru", "日本 x"]) == [" peru", " x"]


def test_fold_matches_python_twin(spark):
    names = ["Côte d’Ivoire", "ÅLAND", "Curaçao", "Việt Nam", "Łódź", "İstanbul"]
    assert apply(spark, ascii_fold, names) == [fold_python(n) for n in names]


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_fold_is_idempotent_and_ascii(text):
    once = fold_python(text)
    assert fold_python(once) == once
    assert once.isascii()


def test_trim_unicode_white_space(spark):
    assert apply(spark, trim_whitespace, ["\t a ", " 　b ", "c"]) == ["a", "b", "c"]


def test_missing_tokens(spark):
    assert apply(spark, clean_field, [" NA ", "", "\t", None, "x "]) == [None, None, None, None, "x"]


def test_lenient_int(spark):
    out = apply(spark, lenient_int, ["008", "2002.7", "1e3", "NA", "3000000000", "-2.9", "2147483647.5", " 5"])
    assert out == [8, 2002, 1000, None, None, -2, 2147483647, None]


def test_lenient_double(spark):
    out = apply(spark, lenient_double, ["2.5", "1,5", "5f", "", "Inf", "NaN", "0x1A", ".5", "5.", "+1E-2", "1e", "-"])
    assert out == [2.5, None, None, None, None, None, None, 0.5, 5.0, 0.01, None, None]


@pytest.mark.parametrize(
    "raw, clean",
    [
        ("NomenCode", "nomen_code"),
        ("Reporter_ISO_N", "reporter_iso_n"),
        ("Nbr_AVE_Lines", "nbr_ave_lines"),
        ("TotalNoOfValidLines", "total_no_of_valid_lines"),
        ("SimpleAverage", "simple_average"),
        ("line_no", "line_no"),
        ("a.b c", "a_b_c"),
    ],
)
def test_clean_name(raw, clean):
    assert clean_name(raw) == clean


def test_clean_names_are_unique():
    assert clean_names(["Year", "year", "YEAR", "x"]) == ["year", "year_2", "year_3", "x"]


def test_reporter_token(spark):
    out = apply(spark, reporter_token, ["MFN_H2_ARE_2005.CSV", "MFN_H2_ARE_2005_v2.CSV", "ARE.CSV", "dir/MFN_H0_rom_1.CSV"])
    assert out == ["are", "2005", None, "rom"]


def test_missing_reporter_token_fails_the_job(spark):
    df = one_column(spark, ["ARE.CSV"]).select(require_reporter_token(F.col("x")))
    with pytest.raises(Exception, match="reporter token"):
        df.collect()


def test_fix_iso_codes(spark):
    out = apply(spark, fix_iso_codes, ["rom", "tmp", "ser", "sud", "zar", "are", None])
    assert out == ["rou", "tls", "srb", "sdn", "cod", "are", None]
    fixed = [b for _, b in ISO_CODE_FIXES]
    assert apply(spark, fix_iso_codes, fixed) == fixed


def test_alias_table_shape():
    names = [n for n, _ in COUNTRY_ALIASES]
    assert len(names) == 50 and len(set(names)) == 50
    assert len({c for _, c in COUNTRY_ALIASES}) == 48
    assert dict(COUNTRY_ALIASES)["north korea"] == "pkr"
    assert all(fold_python(n) == n for n in names)


def test_letters_with_two_marks_fold_to_their_base(spark):
    row = spark.range(1).select(ascii_fold(F.lit("Việt Nam")).alias("x")).first()
    assert row.x == "viet nam"


def test_cleaned_names_stay_unique():
    names = clean_names(["Year", "Year_2", "year"])
    assert len(set(names)) == 3 and names[:2] == ["year", "year_2"]


def test_trimmed_double_reads_fields_as_trimming_first_does(spark):
    from tradepanel.functions.text import lenient_double, trim_whitespace, trimmed_double

    fields = ["1.5", " 0\t", "\u00a07\u3000", "1e3", "e", "", " ", "NA", "5f", "1 2", "-.5", "1,5", "Infinity", None]
    df = spark.createDataFrame([(f,) for f in fields], "field string")
    rows = df.select(trimmed_double(F.col("field")), lenient_double(trim_whitespace(F.col("field")))).collect()
    assert [r[0] for r in rows] == [r[1] for r in rows]
    assert [r[0] for r in rows[:4]] == [1.5, 0.0, 7.0, 1000.0]
