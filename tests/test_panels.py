"""Hand-worked cases of the two panels, built from small invented rows."""

from __future__ import annotations

from pyspark.sql import types as T

from tradepanel.operators.relational import duplicate_keys
from tradepanel.plans import agreements
from tradepanel.plans.agreements import agreement_panel, resolve_country
from tradepanel.plans.tariffs import concordance_long, harmonize_products, tariff_ingest, tariff_panel

MEASURE_HEADERS = (
    "Sum_Of_Rates", "Min_Rate", "Max_Rate", "SimpleAverage", "Nbr_NA_Lines", "Nbr_Free_Lines",
    "Nbr_AVE_Lines", "Nbr_Dutiable_Lines", "TotalNoOfValidLines", "TotalNoOfLines",
)
LINE_SCHEMA = T.StructType(
    [T.StructField("archive", T.StringType()), T.StructField("filename", T.StringType()),
     T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ("NomenCode", "Year", "Reporter_ISO_N", "ProductCode")]
    + [T.StructField(c, T.StringType()) for c in MEASURE_HEADERS]
    + [T.StructField("Remarks", T.StringType())]
)


def countries(spark):
    rows = [("chl", "Chile"), ("per", "Peru"), ("blx", "Belgium"), ("sdn", "Sudan"), ("xsd", "Sudan")]
    return spark.createDataFrame(rows, "country_iso string, country_name_english string")


def dyads(spark, rows):
    return spark.createDataFrame(rows, "year int, country1 string, country2 string, at_least_one_valid_treaty int")


def test_agreement_panel_cases(spark):
    rows = [
        (2002, "Chile", "Peru", 1),
        (2002, "Chile", "Peru", 1),
        (2001, "Chile", "Peru", 1),
        (2003, "Belgium", "Côte d’Ivoire", 0),
        (2003, "São Tomé & Príncipe", "North Korea", 1),
        (2004, "CHILE", "Peru", 1),
        (2004, "RUSSIA", "Chile", 1),
        (2004, "Chile", "Peru", None),
        (2005, "Sudan", "Chile", 0),
        (2005, "Atlantis", "Chile", 1),
    ]
    got = sorted(tuple(r) for r in agreement_panel(dyads(spark, rows), countries(spark)).collect())
    assert got == sorted(
        [
            (2002, "chl", "per", 1),
            (2002, "chl", "per", 1),
            (2003, "bel", "civ", 0),
            (2003, "stp", "pkr", 1),
            (2004, "rus", "chl", 1),
            (2005, "sdn", "chl", 0),
            (2005, "xsd", "chl", 0),
        ]
    )


def test_null_name_matches_null_dimension_name(spark):
    dim = spark.createDataFrame([("ant", None), ("chl", "Chile")], "country_iso string, country_name_english string")
    got = agreement_panel(dyads(spark, [(2010, None, "Chile", 1)]), dim).collect()
    assert [tuple(r) for r in got] == [(2010, "ant", "chl", 1)]


def test_alias_replaces_every_candidate(spark):
    got = resolve_country(dyads(spark, [(2010, "Belgium", "Atlantis", 1)]), countries(spark)).collect()
    assert sorted(tuple(r) for r in got) == [("Atlantis", None), ("Belgium", "bel")]


def line(archive, filename, n, nomen, year, product, simple_average):
    # Invented tariff lines; the other nine measures are equal everywhere.
    measures = ["10", "1", "9", simple_average, "0", "0", "0", "2", "2", "2"]
    return (archive, filename, n, nomen, year, "642", product, *measures, None)


def concordance(spark):
    rows = [
        ("010110", "010110", "010110", "010110", "010121", "010121"),
        ("010110", "010110", "010110", "010110", "010130", "010130"),
        ("020110", "020110", "020110", "020110", "020100", "020110"),
        ("020120", "020120", "020120", "020120", "020100", "020120"),
        (None, "030110", "030110", "030110", "030111", "030111"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("hs92", "hs96", "hs02", "hs07", "hs12", "hs17")))


def tariff_lines(spark):
    rows = [
        line("A_00000001.zip", "MFN_H0_ROM_2002.CSV", 1, "H0", "2002", "010110", "5"),
        line("A_00000001.zip", "MFN_H0_ROM_2002.CSV", 2, "H0", "2002", "020110", "7"),
        line("A_00000001.zip", "MFN_H0_ROM_2002.CSV", 3, "H0", "2002", "020120", "9"),
        line("A_00000001.zip", "MFN_H0_ROM_2002.CSV", 4, "H0", "2002", None, "1"),
        line("A_00000001.zip", "MFN_H2_ZAR_2005.CSV", 1, "H2", "2005", "020110", "4"),
        line("A_00000001.zip", "MFN_H2_ZAR_2005.CSV", 2, "H2", "2005", "020120", "4"),
        line("A_00000001.zip", "MFN_H3_ZAR_2005.CSV", 1, "H3", "2005", "020120", "4"),
        line("A_00000001.zip", "MFN_H2_ZAR_2005.CSV", 3, "H2", "2005", "999999", "3"),
        line("A_00000001.zip", "MFN_H4_ARE_2013.CSV", 1, "H4", "2013", "888888", "n/a"),
        line("A_00000001.zip", "MFN_H6_ARE_2022.CSV", 1, "H6", "2022", "010110", "2"),
        line("A_00000001.zip", "MFN_H1_ARE_2001.CSV", 1, "H1", "2001", "010110", "2"),
        # A member delivered again: only the later archive's copy is read.
        line("A_00000001.zip", "MFN_H4_ARE_2014.CSV", 1, "H4", "2014", "777777", "8"),
        line("A_00000002.zip", "MFN_H4_ARE_2014.CSV", 1, "H4", "2014", "777777", "6"),
        # Not a CSV member.
        line("A_00000002.zip", "MFN_H4_ARE_2015.csv", 1, "H4", "2015", "777777", "6"),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_tariff_panel_cases(spark):
    panel = tariff_panel(tariff_lines(spark), concordance(spark))
    got = sorted(((r.year, r.reporter_iso, r.commodity_code, r.simple_average) for r in panel.collect()), key=repr)
    expected = [
        (2002, "rou", "010121", 5.0),
        (2002, "rou", "010130", 5.0),
        (2002, "rou", "020100", 7.0),
        (2002, "rou", "020100", 9.0),
        (2002, "rou", "030111", 1.0),
        (2005, "cod", "020100", 4.0),
        (2005, "cod", None, 3.0),
        (2013, "are", "888888", None),
        (2014, "are", "777777", 6.0),
    ]
    assert got == sorted(expected, key=repr)
    dupes = duplicate_keys(panel, ["year", "reporter_iso", "commodity_code"]).collect()
    assert [tuple(r) for r in dupes] == [(2002, "rou", "020100", 2)]


def test_panel_ignores_row_order_and_partitioning(spark):
    lines = tariff_lines(spark)
    conc = concordance(spark)
    base = sorted(map(tuple, tariff_panel(lines, conc).collect()), key=repr)
    for n in (1, 3, 7):
        shuffled = lines.repartition(n).sortWithinPartitions("ProductCode", ascending=False)
        assert sorted(map(tuple, tariff_panel(shuffled, conc).collect()), key=repr) == base


def test_typed_lines_keep_leading_zeros_and_extras(spark):
    lines = tariff_lines(spark).withColumn("Source Note", lines_note())
    typed = tariff_ingest(lines)
    assert "source_note" in typed.columns
    rows = typed.collect()
    assert "010110" in {r.product_code for r in rows}
    assert {r.source_note for r in rows} == {"from the 2014 delivery"}


def lines_note():
    from pyspark.sql import functions as F

    return F.lit("  from the 2014 delivery\t")


def test_single_join_matches_revision_by_revision(spark):
    typed = tariff_ingest(tariff_lines(spark))
    triples = concordance_long(concordance(spark))
    one_join = harmonize_products(typed, triples)
    parts = None
    for label in ("H0", "H1", "H2", "H3", "H4", "H5"):
        part = harmonize_products(typed.where(typed.nomen_code == label), triples)
        parts = part if parts is None else parts.unionByName(part)
    assert sorted(map(tuple, one_join.collect()), key=repr) == sorted(map(tuple, parts.distinct().collect()), key=repr)


def test_suggestions_from_several_blocks_of_candidates(spark, monkeypatch):
    # Invented spellings that resolve to nothing.
    names = dyads(spark, [(2002, "Chille", "Peru", 1), (2002, "Perou", "Sudaan", 1)])
    whole = sorted(map(tuple, agreements.unresolved_name_suggestions(names, countries(spark)).collect()))
    monkeypatch.setattr(agreements, "CANDIDATE_BLOCK", 20)
    assert sorted(map(tuple, agreements.unresolved_name_suggestions(names, countries(spark)).collect())) == whole
    assert [row[:2] for row in whole] == [("Chille", "chl"), ("Perou", "per"), ("Sudaan", "sdn")]


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_filter_on_reporters_is_not_run_for_every_line(spark):
    from tradepanel.plans.tariffs import latest_members

    plan = optimized_plan(latest_members(tariff_lines(spark)).where("__reporter < 'm'"))
    below = plan[plan.rindex("Aggregate"):].partition("\n")[2]
    assert "regexp_extract" not in below


def test_release_diff_types_the_lines_once(spark):
    from tradepanel.plans.datasets import tariff_release_diff

    plan = optimized_plan(tariff_release_diff(tariff_lines(spark), concordance(spark)))
    assert sum("carries no reporter token" in row for row in plan.splitlines()) == 1


def test_distinct_near_shuffles_rows_once_and_keeps_each_once(spark):
    from pyspark.sql import functions as F

    from tradepanel.operators.relational import distinct_near

    rows = [("a", 1, None), ("a", 1, None), ("a", 1, "x"), ("b", 9, "x"), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "name string, n int, remark string")
    found = distinct_near(df, "name", F.floor(F.col("n") / 4))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(set(rows), key=repr)
    assert found.columns == df.columns
    fresh = distinct_near(df, "name", F.floor(F.col("n") / 4))
    assert fresh._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
