"""Grouping spelling variants: words that differ by one letter, led to their commonest form.

The vocabulary is kept as a minimised acceptor, a deterministic automaton whose equal
ends are merged.  It is composed with a transducer that passes a word on with exactly one
letter inserted, deleted or replaced, and with the acceptor again.  What the composition
accepts are all pairs of words that are one edit apart.

The work is divided at the first states of the automaton.  Two words one edit apart share
all letters before the edit and all letters after it, so they share the first half of the
shorter word or its second half.  Each word goes to the parts of its halves, and a part
holds only words that have the half in common, whatever the size of the vocabulary.
"""

from __future__ import annotations

import string
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.storage import map_batches, materialise

RUN = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: An automaton with more states is finished, and a new one begins with the next part.
MOST_STATES = 200_000


class Acceptor:
    """A minimised automaton, built from sorted words, and its composition with one edit.

    States are numbered from their ends, so each comes after all states that it leads to.
    A word is known by its rank among the words that a state accepts.
    """

    def __init__(self):
        self.arcs, self.final, self.size = [], [], []
        self._known, self._common, self._edits = {}, {}, []

    def _state(self, final: bool, arcs: list) -> int:
        key = (final, *arcs)
        found = self._known.setdefault(key, len(self.arcs))
        if found == len(self.arcs):
            # Each arc gets the rank of the first word that it leads to.
            placed, rank = {}, int(final)
            for letter, target in arcs:
                placed[letter] = (target, rank)
                rank += self.size[target]
            self.arcs.append(placed)
            self.final.append(final)
            self.size.append(rank)
        return found

    def add(self, words: list[str]) -> int:
        """The first state of the automaton that accepts ``words``, which are sorted and distinct."""
        path, last = [[False, []]], ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            close(shared)
            path += [[False, []] for _ in word[shared:]]
            path[-1][0], last = True, word
        close(0)
        return self._state(*path[0])

    def common(self, first: int, second: int) -> list[tuple[int, int]]:
        """The words that both states accept, as pairs of ranks."""
        if first == second:
            return [(i, i) for i in range(self.size[first])]
        known, todo = self._common, [(first, second)]
        while todo:
            a, b = todo[-1]
            if (a, b) in known:
                todo.pop()
                continue
            met = [(*self.arcs[a][c], *self.arcs[b][c]) for c in self.arcs[a].keys() & self.arcs[b].keys()]
            missing = [(p, q) for p, _, q, _ in met if p != q and (p, q) not in known]
            if missing:
                todo += missing
                continue
            found = [(0, 0)] if self.final[a] and self.final[b] else []
            for p, i, q, j in met:
                pairs = known[p, q] if p != q else [(x, x) for x in range(self.size[p])]
                found += [(i + x, j + y) for x, y in pairs]
            known[a, b] = found
            todo.pop()
        return known[first, second]

    def one_edit(self, start: int) -> list[tuple[int, int]]:
        """All pairs of words from state ``start`` that are one edit apart, as ranks; some twice."""
        for state in range(len(self._edits), start + 1):
            pairs = []
            for target, rank in self.arcs[state].values():
                pairs += [(rank + i, rank + j) for i, j in self._edits[target]]  # the edit comes later
                pairs += [(rank + i, j) for i, j in self.common(target, state)]  # this letter is left out
            for (one, i), (other, j) in combinations(self.arcs[state].values(), 2):  # this letter is replaced
                pairs += [(i + x, j + y) for x, y in self.common(one, other)]
            self._edits.append(pairs)
        return self._edits[start]


def _near_words(batches):
    """Pairs of words one edit apart, from rows sorted by part and by the letters outside the shared half."""
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    acceptor, part, held, found = Acceptor(), None, [], []

    def search():
        nonlocal acceptor
        if len(held) > 1:
            if len(acceptor.arcs) > MOST_STATES:
                acceptor = Acceptor()
            shorter, by_start, _ = part
            half = shorter // 2
            for i, j in set(acceptor.one_edit(acceptor.add([row[0] for row in held]))):
                (_, a, n), (_, b, m) = held[i], held[j]
                # Longer pairs belong to another part, and so do those that share both halves.
                if min(len(a), len(b)) == shorter and (by_start or a[:half] != b[:half]):
                    found.extend([(a, b, m), (b, a, n)])
        held.clear()

    def take():
        table = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), schema.types)], schema=schema)
        found.clear()
        return table

    for batch in batches:
        for *key, rest, word, n in zip(*[column.to_pylist() for column in batch.columns]):
            if key != part:
                search()
                part = key
                if len(found) > 50_000:
                    yield take()
            held.append((rest, word, n))
    search()
    if found:
        yield take()


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, word)`` for each run of Latin letters in the texts, with A to Z in lower case."""
    lower = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(id_col, F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("word"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``(word, n)`` that are one edit apart, both ways.

    The words are distinct and have at least two letters.
    """
    length = F.char_length("word")
    parts = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        kept = shorter - half
        start, end = F.substring("word", F.lit(1), half), F.substring("word", length - kept + 1, kept)
        after, before = F.substring("word", half + 1, length), F.substring("word", F.lit(1), length - kept)
        for by_start, shared, rest in ((True, start, after), (False, end, before)):
            parts.append(F.struct(shorter.alias("shorter"), F.lit(by_start).alias("by_start"), shared.alias("shared"), rest.alias("rest")))
    key = ["shorter", "by_start", "shared"]
    rows = vocabulary.select("word", "n", F.inline(F.array(*parts))).select(*key, "rest", "word", "n").where("shorter > 1")
    return map_batches(
        rows.repartition(*key).sortWithinPartitions(*key, "rest"), _near_words, "word string, near string, near_n long"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, root)`` pairs that name the next form; each round doubles the step."""
    while True:
        hop = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = materialise(
            forms.join(hop, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")


def group_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the distinct values of the ``word`` column of ``words``.

    ``words`` has a row for each occurrence.  Words of fewer letters or occurrences, and
    missing ones, are left out.  ``form`` is the commonest word one edit away (ties: the
    first in code-point order), if it occurs at least twice as often; ``root`` is where
    the forms lead in the end, the word itself if it has none.  Other columns of ``words``
    play no part, and an empty table gives an empty result.
    """
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialise(counted.where(F.col("n") >= least_count), "spelling-vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    is_form = -F.col("best.rank") >= 2 * F.col("n")
    linked = materialise(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(linked.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
