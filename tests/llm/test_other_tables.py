"""Neighbours, URL verdicts and quotation links."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tradepanel.llm import neighbours, quotation, url_filter
from tradepanel.sources.tables import read_table


def test_neighbours_recall_ties_and_odd_vectors(spark):
    points = np.random.default_rng(3).standard_normal((600, 24)).astype(np.float32)
    points[100:140] = points[0]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, [None] * 24), (None, [1.0] * 24), (1080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, recall = points.astype(float), []
    for query in range(0, 600, 20):
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        recall.append(len(set(best) & {i for i, _ in found[query]}) / 20)
        assert np.allclose([s for _, s in found[query]], [scores[i] for i, _ in found[query]])
    assert np.mean(recall) >= 0.9 and set(found) == set(range(0, 600, 20))
    assert [i for i, _ in found[0]] == list(range(100, 120))
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_small_groups_of_vectors_give_all_candidates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    random = np.random.default_rng(5)
    rows = [(i, random.standard_normal(8 if i < 900 else 12 if i < 925 else 16).tolist()) for i in range(932)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") >= 890).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {i: 20 if i < 925 else 6 for i in range(890, 932)}


def test_url_rules_and_learned_verdicts(spark):
    # Invented URLs; the labelled ones are blocked under de/ and allowed under fr/.
    urls = ["http://WWW.Example.org/es/1?x", "https://example.org/en/12", "http://a.example.org/xx", "http://notexample.com", "no scheme", None, "", "http://x.net/a#b"]
    urls += [f"http://site{i}.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert found[1][2:] == ("example.org/en/1", "block") and found[2][2:] == ("org/", "allow")
    assert found[3][:3] == ("notexample.com", "", None) and found[4][:3] == found[5][:3] == ("", "", None)
    assert len(found) == len(urls) and {v[3] for v in found.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages.where("page_id >= 3 and page_id < 8")).collect()} == {"allow"}


def test_quotes_are_linked_and_cut_out(spark):
    # Invented mails: 1 answers 0, 2 answers 1 and nests the quote of 0, 3 quotes nothing known.
    mails = [
        (1, 0, "user", "Shall we meet?\nOn Monday."),
        (1, 1, "other", "> shall we  meet?\n> On Monday.\nYes."),
        (1, 2, "user", ">> Shall we meet?\n> Yes.\nGood."),
        (1, 3, "user", "> never written\nHello"),
        (2, 1, "user", "> Yes.\nAnother mailbox"),
        (None, None, None, None),
    ]
    table = spark.createDataFrame(mails, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): (r.text, r.reply_to, r.root, r.depth) for r in quotation.link_quotations(table).collect()}
    assert found == {
        (1, 0): ("Shall we meet?\nOn Monday.", None, 0, 0), (1, 1): ("Yes.", 0, 0, 1), (1, 2): ("Good.", 1, 0, 2),
        (1, 3): ("Hello", None, 3, 0), (2, 1): ("Another mailbox", None, 1, 0), (None, None): ("", None, None, 0),
    }
    assert quotation.link_quotations(table.limit(0)).count() == 0


def test_long_threads_reach_their_start(spark):
    # Invented mails: each answers the one before it.
    mails = [(1, i, "user", f"> mail {i - 1}\nmail {i}") for i in range(21)] + [(2, i, "user", f"> mail {i - 1}\nmail {i}") for i in range(2)]
    table = spark.createDataFrame(mails, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): (r.reply_to, r.root, r.depth) for r in quotation.link_quotations(table).collect()}
    assert found == {(c, i): (i - 1 if i else None, 0, i) for c, i, *_ in mails}


def replies(spark, mails):
    table = spark.createDataFrame([(1, at, "user", text) for at, text in mails], "conv_id long, turn long, role string, text string")
    return {r.turn: (r.reply_to, r.root, r.depth) for r in quotation.link_quotations(table).collect()}


def test_nested_quotes_link_replies_to_missing_messages(spark):
    # Invented mails: 2 answers a mail that is missing and 3 one without text; both nest the quote of 0.
    found = replies(spark, [(0, "Shall we meet?"), (1, None), (2, ">> Shall we meet?\n> Lost.\nGood."), (3, ">>> never sent\n>> Shall we meet?\nFine.")])
    assert found == {0: (None, 0, 0), 1: (None, 1, 0), 2: (0, 0, 1), 3: (0, 0, 1)}


def test_repeated_texts_are_answered_at_their_latest_copy(spark):
    # Invented mails: "Thanks" comes again and again; 5 quotes all of 2, whose last line 4 repeats.
    mails = [(0, "Thanks"), (1, "> Thanks\nWelcome"), (2, "A plan\nThanks"), (3, "> Thanks\nSure"), (4, "Thanks"), (5, "> A plan\n> Thanks\nYes")]
    assert {at: link[0] for at, link in replies(spark, mails).items()} == {0: None, 1: 0, 2: None, 3: 2, 4: None, 5: 2}


def test_a_passage_of_many_messages_is_searched_in_ranges(spark):
    uses = spark.range(4000).select(F.lit(1).alias("scope"), F.lit(7).alias("passage"), F.col("id").alias("at"), (F.col("id") % 900 == 5).alias("wrote"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["at"]: r["author"] for r in quotation.latest_authors(uses).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {at: (at - 6) // 900 * 900 + 5 if at > 5 else None for at in range(4000)}


def test_url_features_equal_plain_ones(spark):
    urls = ["https://a-b.example.com/en/17/?x=1&y=2#t", "", "http://ü.org//é/", "aaaa", "http://x.net/7?a?b=1"]
    rows = url_filter.describe_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    for row in rows:
        url = urls[row["id"]]
        entropy = -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
        digits = sum(c in "0123456789" for c in url) / max(1, len(url))
        assert (row["length"], round(row["entropy"], 9), row["digits"]) == (len(url), round(entropy, 9), digits)
    found = {r["id"]: (r["depth"], r["parameters"], r["hyphens"], r["labels"], r["first_digit"], r["suffix"], r["segment"]) for r in rows}
    assert found[0] == (2, 2, 1, 3, 1, "com", "en") and found[4] == (1, 1, 0, 2, 7, "net", "7")


def test_blocked_urls_are_found_without_their_rules(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "sf0.1"), "pages", ("url",))
    hidden = F.pmod(F.xxhash64(F.lit(3), "hash"), F.lit(5)) == 0
    rows = url_filter.describe_urls(pages).withColumn("truth", F.col("label")).withColumn("label", F.when(~hidden, F.col("label")))
    judged = url_filter.learn_verdicts(rows).where(hidden & F.col("truth").isNotNull()).groupBy("truth", "judged").count().collect()
    count = {(r["truth"], r["judged"]): r["count"] for r in judged}
    blocked, allowed = (count.get((t, "block"), 0) + count.get((t, "allow"), 0) for t in (1, 0))
    assert blocked > 20 and count[1, "block"] >= 0.9 * blocked and count[0, "allow"] >= 0.95 * allowed
