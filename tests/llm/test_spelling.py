"""Spelling variants against plain searches."""

from __future__ import annotations

import random
from itertools import combinations

from tradepanel.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_the_composition_accepts_all_pairs_one_edit_apart():
    pick = random.Random(1)
    acceptor = spelling.Acceptor()
    for _ in range(60):
        words = sorted({"".join(pick.choice("abÿ") for _ in range(pick.randrange(6))) for _ in range(40)})
        found = {frozenset((words[i], words[j])) for i, j in acceptor.one_edit(acceptor.add(words))}
        assert found == {frozenset(pair) for pair in combinations(words, 2) if one_edit(*pair)}


def test_long_words_need_no_deep_recursion():
    acceptor = spelling.Acceptor()
    words = ["a" * 5000, "a" * 5001, "a" * 5003, "a" * 2000 + "b" + "a" * 2999]
    assert {tuple(sorted(pair)) for pair in acceptor.one_edit(acceptor.add(words))} == {(0, 1), (0, 3)}


def test_variants_equal_a_plain_grouping(spark):
    # Invented words of three letters' alphabet, so that most have several near words.
    pick = random.Random(3)
    words = ["".join(pick.choice("aéb") for _ in range(pick.randrange(4, 8))) for _ in range(250)]
    rows = [(w,) for w in words for _ in range(pick.choice((1, 3, 4, 7, 20, 60)))] + [(None,), ("",)]
    n = {}
    for (word,) in rows:
        n[word] = n.get(word, 0) + 1
    n = {word: count for word, count in n.items() if word and len(word) >= 5 and count >= 3}
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    form = {}
    for a in n:
        best = min(near[a], key=lambda b: (-n[b], b), default=None)
        form[a] = best if best and n[best] >= 2 * n[a] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    table = spark.createDataFrame(rows, "word string").repartition(4)
    found = {tuple(r) for r in spelling.group_variants(table).collect()}
    assert found == {(a, form[a], root(a), n[a], len(near[a]), n.get(form[a])) for a in n}
    assert any(form[a] and form[form[a]] for a in n)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_of_odd_texts(spark, odd_docs):
    words = [r["word"] for r in spelling.word_runs(odd_docs).where("doc_id in (0, 1, 2, 6)").collect()]
    assert words == ["Ünï", "çödé", "x"]
    assert spelling.group_variants(spelling.word_runs(odd_docs)).count() > 0
