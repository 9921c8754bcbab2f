"""Partitioned publishing: layouts, key checks, markers, partial replacement, slices."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tradepanel.plans.publishing import (
    TARIFF_PANEL_SCHEMA,
    read_tariff_panel,
    save_checkpoint,
    tariff_panel_job,
)
from tradepanel.sources.partitioned import (
    SUCCESS_MARKER,
    is_published,
    publish_partitioned,
    read_partitioned,
)
from tradepanel.sources.storage import FileSystem

SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("reporter_iso", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
KEYS = ["year", "reporter_iso"]


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.mark.parametrize("layout", ["bare", "hive"])
def test_round_trip(spark, scratch, layout):
    data = [(2002, "are", 1.0), (2002, "chl", None), (2003, "are", 3.0), (2003, "are", 3.0)]
    result = publish_partitioned(rows(spark, data), scratch, KEYS, layout)
    assert sorted(result.written) == [("2002", "are"), ("2002", "chl"), ("2003", "are")]
    back = read_partitioned(spark, scratch, SCHEMA, KEYS, layout)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(data, key=repr)
    top = sorted(n for n in os.listdir(local(scratch)) if not n.startswith((".", "_")))
    assert top == (["2002", "2003"] if layout == "bare" else ["year=2002", "year=2003"])
    assert is_published(spark, scratch)


def test_keys_are_not_stored_in_files(spark, scratch):
    publish_partitioned(rows(spark, [(2002, "are", 1.0)]), scratch, KEYS)
    files = spark.read.parquet(f"{scratch}/2002/are")
    assert files.columns == ["value"]


@pytest.mark.parametrize("bad", [None, "", "_x", ".x", "a/b", "a=b"])
def test_unpublishable_keys_are_rejected(spark, scratch, bad):
    with pytest.raises(Exception, match="cannot publish partition key"):
        publish_partitioned(rows(spark, [(2002, bad, 1.0)]), scratch, KEYS)


def test_only_written_partitions_are_replaced(spark, scratch):
    publish_partitioned(rows(spark, [(2002, "are", 1.0), (2003, "are", 2.0)]), scratch, KEYS)
    result = publish_partitioned(rows(spark, [(2003, "are", 5.0), (2004, "chl", 6.0)]), scratch, KEYS)
    assert result.replaced == [("2003", "are")]
    back = sorted(map(tuple, read_partitioned(spark, scratch, SCHEMA, KEYS).collect()))
    assert back == [(2002, "are", 1.0), (2003, "are", 5.0), (2004, "chl", 6.0)]


def test_full_rebuild_retires_unwritten_folders(spark, scratch):
    publish_partitioned(rows(spark, [(2002, "are", 1.0), (2003, "old", 2.0)]), scratch, KEYS)
    publish_partitioned(rows(spark, [(2002, "are", 7.0)]), scratch, KEYS, retire_unwritten=True)
    assert [tuple(r) for r in read_partitioned(spark, scratch, SCHEMA, KEYS).collect()] == [(2002, "are", 7.0)]


def test_slice_opens_only_matching_folders(spark, scratch):
    data = [(y, r, float(y)) for y in (2002, 2003, 2004) for r in ("are", "chl", "per")]
    publish_partitioned(rows(spark, data), scratch, KEYS)
    where = {"year": lambda v: 2003 <= int(v) <= 2004, "reporter_iso": lambda v: v in {"chl"}}
    df = read_partitioned(spark, scratch, SCHEMA, KEYS, "bare", where)
    assert sorted(map(tuple, df.collect())) == [(2003, "chl", 2003.0), (2004, "chl", 2004.0)]
    folders = {tuple(os.path.dirname(local(f)).split(os.sep)[-2:]) for f in df.inputFiles()}
    assert folders == {("2003", "chl"), ("2004", "chl")}


def test_empty_slice_has_full_schema(spark, scratch):
    publish_partitioned(rows(spark, [(2002, "are", 1.0)]), scratch, KEYS)
    df = read_partitioned(spark, scratch, SCHEMA, KEYS, "bare", {"year": lambda v: False})
    assert df.count() == 0 and df.schema == SCHEMA


def test_checkpoint_is_replaced_whole(spark, scratch):
    first = save_checkpoint(rows(spark, [(2002, "are", 1.0), (2003, "chl", 2.0)]), scratch)
    assert first.count() == 2
    second = save_checkpoint(rows(spark, [(2010, "per", 3.0)]), scratch)
    assert [tuple(r) for r in second.collect()] == [(2010, "per", 3.0)]


def test_published_panel_is_not_rebuilt(spark, small_tables, scratch):
    first = tariff_panel_job(spark, small_tables, scratch).count()
    FileSystem(spark, scratch).touch(f"{scratch}/2002/marker-check.txt", "left alone")
    # A complete tree is returned as it is, without reading the inputs.
    again = tariff_panel_job(spark, "/nonexistent-input-folder", scratch)
    assert again.count() == first
    assert os.path.exists(local(f"{scratch}/2002/marker-check.txt"))


def test_tree_without_marker_is_rebuilt(spark, small_tables, scratch):
    expected = tariff_panel_job(spark, small_tables, scratch).collect()
    fs = FileSystem(spark, scratch)
    fs.move(f"{scratch}/{SUCCESS_MARKER}", f"{scratch}/_moved_marker")
    year = [d for d in fs.list_dirs(scratch) if not d.startswith("_")][0]
    reporter = fs.list_dirs(f"{scratch}/{year}")[0]
    # A cut-off file, made up for the test, as left by a stopped run.
    fs.touch(f"{scratch}/{year}/{reporter}/part-cut-off.parquet", "PAR1 truncated")
    rebuilt = tariff_panel_job(spark, small_tables, scratch)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, expected), key=repr)


def test_panel_slice_reader(spark, small_tables, scratch):
    full = tariff_panel_job(spark, small_tables, scratch)
    some = sorted({r.reporter_iso for r in full.select("reporter_iso").distinct().collect()})[:2]
    part = read_tariff_panel(spark, scratch, years=(2005, 2010), reporters=some)
    want = full.where(full.year.between(2005, 2010) & full.reporter_iso.isin(some))
    assert sorted(map(tuple, part.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert part.schema == TARIFF_PANEL_SCHEMA


def test_archive_upsert_replaces_only_affected_folders(spark, scratch):
    from pyspark.sql import functions as F

    from test_panels import LINE_SCHEMA, concordance, line, tariff_lines
    from tradepanel.plans.publishing import store_tariff_lines, upsert_tariff_archives
    from tradepanel.plans.tariffs import PANEL_KEYS, tariff_panel

    earlier = tariff_lines(spark)
    conc = concordance(spark)
    publish_partitioned(tariff_panel(earlier, conc), scratch, PANEL_KEYS)
    store_tariff_lines(earlier, 0, f"{scratch}-store")
    untouched = sorted(os.listdir(local(f"{scratch}/2005/cod")))
    # An invented later delivery: the 2002 member comes again, now for 2003.
    later = spark.createDataFrame(
        [line("A_00000003.zip", "MFN_H0_ROM_2002.CSV", 1, "H0", "2003", "010110", "6")], LINE_SCHEMA
    )
    every = earlier.unionByName(later)
    result = upsert_tariff_archives(later, 1, f"{scratch}-store", conc, scratch)
    assert ("2002", "rou") in result.retired
    # The same delivery once more changes nothing, and neither does one without members.
    upsert_tariff_archives(later, 1, f"{scratch}-store", conc, scratch)
    assert upsert_tariff_archives(later.limit(0), 2, f"{scratch}-store", conc, scratch) is None
    back = read_tariff_panel(spark, scratch)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, tariff_panel(every, conc).collect()), key=repr)
    assert sorted(os.listdir(local(f"{scratch}/2005/cod"))) == untouched
    assert back.where(F.col("year") == 2002).count() == 0


def test_agreement_year_upsert(spark, scratch):
    from test_panels import countries, dyads
    from tradepanel.plans.publishing import publish_agreement_panel, read_agreement_panel, upsert_agreement_years

    dim = countries(spark)
    old = dyads(spark, [(2002, "Chile", "Peru", 0), (2003, "Chile", "Peru", 0), (2004, "Peru", "Chile", 1)])
    publish_agreement_panel(old, dim, scratch)
    kept_2002 = sorted(os.listdir(local(f"{scratch}/2002")))
    # New rows for 2003 (resolvable) and 2004 (unresolvable, so 2004 keeps its folder).
    new = dyads(spark, [(2003, "Chile", "Peru", 1), (2004, "Atlantis", "Chile", 1)])
    upsert_agreement_years(new, dim, scratch)
    back = sorted(map(tuple, read_agreement_panel(spark, scratch).collect()))
    assert back == [(2002, "chl", "per", 0), (2003, "chl", "per", 1), (2004, "per", "chl", 1)]
    years = lambda *pair: sorted(r.year for r in read_agreement_panel(spark, scratch, years=pair).collect())
    assert years(2002, 2004) == [2002, 2003, 2004] and years(2003, 2003) == [2003] and years(1990, 2001) == []
    assert sorted(os.listdir(local(f"{scratch}/2002"))) == kept_2002


def test_hive_layout_restores_any_code_as_text(spark, scratch):
    # Invented codes that look like numbers or hold characters that folder names can't.
    rows = [(2002, code, i) for i, code in enumerate(["007", "2005", "a/b", "50%", "x=y", "c d+e", "\u00e9", "_u"])]
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("code", T.StringType()), T.StructField("n", T.IntegerType())])
    publish_partitioned(spark.createDataFrame(rows, schema), scratch, ["year", "code"], "hive")
    assert sorted(map(tuple, read_partitioned(spark, scratch, schema, ["year", "code"], "hive").collect())) == sorted(rows)
    some = read_partitioned(spark, scratch, schema, ["year", "code"], "hive", {"code": lambda v: v == "a/b"})
    assert [tuple(r) for r in some.collect()] == [(2002, "a/b", 2)]


def test_storing_lines_reads_them_once(spark, scratch):
    from pyspark.sql import functions as F

    from test_panels import tariff_lines
    from tradepanel.plans.publishing import store_tariff_lines

    read = spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    lines = tariff_lines(spark)
    counted = lines.withColumn("archive", F.udf(seen, "string").asNondeterministic()(F.col("archive")))
    members = store_tariff_lines(counted, 0, f"{scratch}-store")
    csv = lines.where(F.col("filename").endswith("CSV"))
    assert {(r.filename, r.archive) for r in members.collect()} == {(r.filename, r.archive) for r in csv.collect()}
    assert read.value == lines.count()


def test_csv_files_are_parsed_once(spark, scratch, tmp_path, monkeypatch):
    from test_panels import concordance
    from tradepanel.plans import publishing

    folder = tmp_path / "ARE_00000001.zip"
    folder.mkdir()
    # An invented member.
    (folder / "MFN_H4_ARE_2012.CSV").write_text("NomenCode,Year,ProductCode\nH4,2012,010110\n")
    taken = []
    monkeypatch.setattr(publishing, "publish_lines", lambda lines, *rest: taken.append(lines))
    publishing.publish_csv_files(spark, [str(folder)], concordance(spark), scratch)
    assert taken[0].count() == 1 and all(name.endswith(".parquet") for name in taken[0].inputFiles())
