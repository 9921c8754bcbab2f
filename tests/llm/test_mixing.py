"""Mixing sources to target weights."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradepanel.llm import mixing


def plain_targets(sizes: dict, weights, limit: int) -> dict:
    """Share everything by weight, cut at the limit, and share the excess among the others again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        share, left = left / sum(weight[name] for name in open_), 0.0
        for name in sorted(open_, key=str):
            target[name] += share * weight[name]
            if target[name] >= limit * sizes[name]:
                left += target[name] - limit * sizes[name]
                target[name] = float(limit * sizes[name])
                open_.discard(name)
    return target


def test_targets_equal_a_plain_reshare(spark):
    cases = [
        {"a": 10, "b": 500, "c": 90, "d": 3, "é": 1000, "Z": 0, None: 77}, {"a": 5}, {None: 0}, {"a": 0, "b": 9},
        {f"s{i:02}": 2**i for i in range(12)},
    ]
    for sizes in cases:
        rows = spark.createDataFrame([*sizes.items()], "source string, source_size long")
        found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
        expected = plain_targets(sizes, mixing.WEIGHTS, mixing.MOST_COPIES)
        assert found.keys() == expected.keys() and all(abs(found[k] - expected[k]) < 1e-6 for k in found)


def test_each_source_gives_its_target(spark):
    # Source a holds most rows, b is small and goes in three times, and c has one long row among short ones.
    rows = [(i, "a", i % 50) for i in range(3000)] + [(i, "b", 7) for i in range(3000, 3040)] + [(i, None, 5) for i in range(4000, 4400)]
    docs = spark.createDataFrame([*rows, (4400, "c", 900), *[(i, "c", 10) for i in range(4401, 4600)]], "doc_id long, source string, words long")
    mixed = mixing.mix_sources(docs.repartition(5), F.col("words")).cache()
    assert mixed.count() == docs.count() and mixed.where("size != words").count() == 0
    for r in mixed.groupBy("source").agg(*[F.first(c).alias(c) for c in ("source_size", "target")], F.max("size").alias("most"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("copies")).collect():
        assert abs(r["taken"] - r["target"]) <= r["most"] and r["copies"] <= 3
        if r["source"] == "b":
            assert r["taken"] == r["target"] == 3 * r["source_size"]
    again = mixing.mix_sources(docs.repartition(2), F.col("words"))
    assert again.exceptAll(mixed).count() == 0
    taken = mixing.take_copies(mixed).groupBy("doc_id").count()
    assert taken.join(mixed, "doc_id").where("count != copies").count() == 0
    assert taken.count() == mixed.where("copies > 0").count()


def test_mixing_odd_rows(spark, odd_docs):
    sized = odd_docs.withColumn("words", mixing.word_count(F.col("text")))
    words = {r["doc_id"]: r["words"] for r in sized.collect()}
    assert [words[i] for i in (0, 1, 2, 3, 7, 8)] == [0, 0, 0, 22, 30_000, 1]
    assert words[6] == 4
    mixed = mixing.mix_sources(sized, F.col("words"))
    assert mixed.count() == odd_docs.count() and mixed.columns[: len(sized.columns)] == sized.columns
    assert mixed.where("target is null or copies is null or copies > 3").count() == 0
    assert mixing.mix_sources(sized.limit(0), F.col("words")).count() == 0
