"""Near-duplicates, quality, line dedup, decontamination and sharding against plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from tradepanel.llm import decontamination, line_dedup, quality, sharding, simhash
from tradepanel.llm.storage import running_total
from tradepanel.sources.tables import read_table


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_a_search_of_all_pairs(spark, small_tables):
    docs = read_table(spark, small_tables, "documents", ("doc_id",))
    prints = {r.doc_id: plain_fingerprint(r.text or "") for r in docs.collect()}
    least = {i: i for i in prints}
    for _ in prints:
        before = dict(least)
        for i, a in prints.items():
            least[i] = min(least[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
        if least == before:
            break
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], least[i]) for i in prints}


def test_large_shards_are_cut_into_trees_without_losing_links(spark):
    # Invented fingerprints: a chain whose members differ from the next in one bit.
    chain = [sum(1 << j for j in range(i)) for i in range(40)]
    points = spark.createDataFrame([(x,) for x in chain], "fingerprint long")
    links = simhash.link_fingerprints(points, 3, tree_size=4).collect()
    groups = simhash.connect(40, [(np.array([chain.index(r.src)]), np.array([chain.index(r.dst)])) for r in links])
    assert set(groups.tolist()) == {0}


def test_every_choice_of_blocks_finds_the_same_links(spark):
    # Random values and others up to three bits away from them.
    pick = random.Random(2)
    values = [pick.getrandbits(64) for _ in range(300)]
    values += [x ^ sum(1 << bit for bit in pick.sample(range(64), pick.randrange(1, 4))) for x in values[:150]]
    for kept in (1, 3):
        masks = [mask % (1 << 64) for mask in simhash.shared_bits(3, kept)]
        assert all(any(not (a ^ b) & mask for mask in masks) for a, b in zip(values, values[300:]))
    assert len(simhash.shared_bits(3, 3)) == 20
    points = spark.createDataFrame([(x - (x >> 63 << 64),) for x in set(values)], "fingerprint long")
    crowded = {frozenset(r) for r in simhash.link_fingerprints(points, 3, kept=3).collect()}
    assert crowded == {frozenset(r) for r in simhash.link_fingerprints(points, 3).collect()} and len(crowded) == 150


def test_simhash_odd_rows(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2)} == {0}
    assert {r.component_id for r in rows if r.doc_id in (3, 4, None)} == {3}
    kept = [r.doc_id for r in simhash.without_near_duplicates(odd_docs).collect()]
    assert sorted(kept) == [0, 3, 5, 6, 7, 8]
    clash = odd_docs.where("doc_id = 3").union(odd_docs.where("doc_id = 8").withColumn("doc_id", F.lit(3).cast("long")))
    assert simhash.without_near_duplicates(clash).count() == 2
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = read_table(spark, tables, "labels", ("quality",))
    judged = quality.score_documents_job(spark, tables).where("held_out").join(labels, "doc_id").dropna(subset=["quality"])
    assert judged.where("predicted = quality").count() >= 0.95 * judged.count() > 0


def test_quality_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(3, 1), (7, 0), (0, None), (1, 0)], "doc_id long, quality int")
    scored = quality.score(odd_docs, quality.train(odd_docs, labels)).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality.train(odd_docs, labels.limit(0)) is None
    assert {r.score for r in quality.score(odd_docs, None).collect()} == {0.5}


def test_lines_are_judged_by_their_site(spark, odd_docs):
    # Invented pages: "menu" is on all pages of site a and on one of site b; one page of a came many times.
    pages = [(i, f"menu\npage {i}", "a") for i in range(10)] + [(99, "menu\npage 0", "a")] * 20
    pages += [(20 + i, f"text {i}" + "\nmenu" * (i == 0), "b") for i in range(10)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, max_ratio=0.5).collect()}
    assert texts[3] == "page 3" and texts[99] == "page 0" and texts[20] == "text 0\nmenu"
    rows = line_dedup.drop_boilerplate(odd_docs).collect()
    assert sorted(str(r.text) for r in rows) == sorted(str(r.text) for r in odd_docs.collect())
    named = docs.selectExpr("*", "1 as _site", "2 as _kept", "3 as site", "4 as kept", "5 as drop")
    assert {tuple(r)[3:] for r in line_dedup.drop_boilerplate(named, max_ratio=0.5).collect()} == {(1, 2, 3, 4, 5, 1), (1, 2, 3, 4, 5, 0)}
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_line_dedup_equals_a_plain_version(spark, small_tables):
    docs = read_table(spark, small_tables, "documents", ("doc_id",))
    pages = [(r.doc_id, r.source or "", r.text) for r in docs.collect()]
    on, total = Counter(), Counter()
    for source, text in {(source, text) for _, source, text in pages if text is not None}:
        total[source] += 1
        on.update((source, line) for line in {line.strip(" ") for line in text.split("\n")} - {""})
    repeated = {key for key, n in on.items() if n >= 2 and n > 0.1 * total[key[0]]}
    expected = {
        i: text and "\n".join(line for line in text.split("\n") if (source, line.strip(" ")) not in repeated)
        for i, source, text in pages
    }
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, max_ratio=0.1, min_pages=2).collect()}
    assert found == expected and found != {i: text for i, _, text in pages}


def test_an_item_deep_inside_a_long_document_is_found(spark, odd_docs):
    # Invented item: five-word shingles of a passage that sits deep inside a long document.
    passage = " ".join(f"token{i * i}" for i in range(30))
    docs = [(1, "filler " * 5000 + passage.upper() + "! " + "more " * 5000), (2, "token0 token1 token4 token9"), (3, None), (4, passage)]
    items = spark.createDataFrame([(7, passage), (8, "too short"), (9, None), (7, passage)], "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(1, 7, 1.0)] * 2 + [(4, 7, 1.0)] * 2
    short = spark.createDataFrame([(5, "Token9? TOKEN16"), (6, "token16 token9"), (7, "!")], "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), short).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 5), (4, 5)]
    assert decontamination.without_items(odd_docs, short).count() == odd_docs.count()
    assert decontamination.without_items(odd_docs, items).count() == odd_docs.count()
    assert decontamination.find_items(odd_docs, items.limit(0)).count() == 0


def test_items_in_several_blocks_are_all_found(spark, monkeypatch):
    # Invented items, each in a document of its own, and one document without any.
    items = [(i, " ".join(f"i{i}w{j}" for j in range(8))) for i in range(20)]
    docs = spark.createDataFrame([*[(i, f"so {text} then") for i, text in items], (99, "none of them at all here")], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    table = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_items(docs, table).collect()) == [(i, i) for i in range(20)]
    assert [r.doc_id for r in decontamination.without_items(docs, table).collect()] == [99]


def test_items_in_documents_equal_a_plain_search():
    # Invented texts of few different words, in lower and upper case; some items are cut from them.
    pick = random.Random(4)
    words = ["sea", "Ähre", "ΟΔΟΣ", "οδος", "İstanbul", "ışık", "STRASSE", "río", "x1", "tide"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randrange(60))) for _ in range(60)]
    items = [" ".join(pick.choice(words) for _ in range(pick.randrange(1, 4))) for _ in range(20)]
    for text in texts[:40]:
        cut = text.split()[pick.randrange(20) :][: pick.randrange(1, 30)]
        items.append(" ".join(cut).upper() if pick.random() < 0.5 else " ".join(cut))

    def plain(text, n):
        tokens = pc.utf8_lower(text).as_py().replace("ς", "σ").split()
        return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}

    expected = set()
    for j, item in enumerate(items):
        own = plain(item, min(5, len(item.split()))) if item.strip() else set()
        for i, text in enumerate(texts):
            if own and len(own & plain(text, len(next(iter(own))))) >= 0.8 * len(own):
                expected.add((i, j))
    found = decontamination.ItemIndex(list(range(len(items))), items, 0.8).search(pa.array(texts))
    assert {(i, j) for i, j, _ in found} == expected and len(found) == len(expected) > 40


def test_capitals_of_any_language_are_found():
    greek, turkish = "ο δρόμος προς τους μύλους είναι μακρύς", "bu yıl istanbul ışıkları çok güzel"
    index = decontamination.ItemIndex([1, 2], [greek.upper(), "BU YIL İSTANBUL IŞIKLARI ÇOK GÜZEL"], 0.8)
    found = index.search(pa.array([f"so {greek.upper()} there", "well, BU YIL İSTANBUL IŞIKLARI ÇOK GÜZEL!"]))
    assert [(row, item) for row, item, _ in found] == [(0, 0), (1, 1)]


def test_the_shortest_items_are_found_in_a_long_document():
    # Invented items of five words each, one after another in one document.
    items = [" ".join(f"w{i}x{j}" for j in range(5)) for i in range(2000)]
    found = decontamination.ItemIndex(list(range(2000)), items, 0.8).search(pa.array([" and so on it goes ".join(items)]))
    assert len(found) == 2000


@pytest.mark.parametrize("copies", [1, 2, 300])
def test_shards_are_even_and_keep_groups(spark, copies):
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), F.floor(F.col("id") / copies)).alias("text"))
    rows = sharding.shard_documents(docs, shards=8).collect()
    sizes = np.bincount([r["shard"] for r in rows], minlength=8)
    assert len(rows) == 1200 and sizes.max() - sizes.min() <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(8) for i in range(sizes[s])]
    if copies == 2:
        homes = {}
        for r in rows:
            homes.setdefault(r["text_crc32"], set()).add(r["shard"])
        assert np.mean([len(x) == 1 for x in homes.values()]) > 0.5


def test_a_large_group_fills_as_few_shards_as_it_needs(spark):
    # A third of all rows has one text: 13.3 of 40 shards.
    text = F.when(F.col("id") % 3 == 0, F.lit("same")).otherwise(F.concat(F.lit("t"), F.col("id")))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    placed = sharding.shard_documents(docs).groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("doc_id") % 3 == 0).alias("same"))
    rows = placed.collect()
    assert len(rows) == 40 and {r["n"] for r in rows} == {150}
    assert sum(r["same"] > 0 for r in rows) == 14


def test_shard_odd_rows(spark, odd_docs):
    rows = sharding.shard_documents(odd_docs, shards=40).collect()
    assert len(rows) == odd_docs.count() and {r["size"] for r in rows if r.doc_id in (0, 1)} == {16}
    assert sharding.shard_documents(odd_docs.limit(0)).count() == 0


def test_running_total_counts_each_row_once(spark):
    rows = running_total(spark.range(100), "at", [], ["id"]).collect()
    assert sorted(r["at"] for r in rows) == list(range(100))
