"""The pipeline from raw documents to token ids, on small tables of its own."""

from __future__ import annotations

import corpus_pipeline
from tradepanel.sources.tables import read_table, table_path


def test_each_stage_does_its_part_and_keeps_all_columns(spark, small_tables, scratch, tokenizers):
    # Documents made up for the test: two copies, one with a benchmark item, one without text.
    docs = read_table(spark, small_tables, "documents", ("doc_id",))
    good = docs.join(read_table(spark, small_tables, "labels", ("quality",)).where("quality = 1"), "doc_id").where("lang = 'en'")
    text, other = (r.text for r in good.orderBy("doc_id").limit(2).collect())
    item = read_table(spark, small_tables, "benchmark", ("text",)).orderBy("item_id").first()["text"]
    made = [(-1, text + " a"), (-2, text + " a"), (-3, f"{other}\n{item}\n{other}"), (-4, None)]
    extra = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in made], docs.schema)
    # Columns with the names of those that the stages add.
    names = ("_score", "score", "n_tokens", "token_ids", "dropped_lines", "_site", "_kept", "row", "fingerprint")
    whole = docs.union(extra).selectExpr("*", *[f"doc_id as {name}" for name in names])
    whole.write.parquet(table_path(scratch, "documents"))
    for name in ("labels", "benchmark"):
        read_table(spark, small_tables, name, ()).write.parquet(table_path(scratch, name))

    result = corpus_pipeline.run(spark, scratch)
    rows = {r["doc_id"]: r for r in result.collect()}
    assert result.columns == [c for c in whole.columns if c != "text"] + ["token_ids_", "n_tokens_"]
    assert all(r[name] == i for i, r in rows.items() for name in names)
    assert all(len(r["token_ids_"]) == r["n_tokens_"] for r in rows.values())
    assert 20 < len(rows) < docs.count() and len({-1, -2} & set(rows)) <= 1 and -3 not in rows
    assert result.count() == len(rows)


def test_empty_tables_go_through(spark, small_tables, scratch, tokenizers):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_tables, name, ()).limit(0).write.parquet(table_path(scratch, name))
    assert corpus_pipeline.run(spark, scratch).count() == 0
