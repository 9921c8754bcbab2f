"""Token counts of whole texts by a tokenizer compiled into finite-state transducers.

Counting needs no tokens, only how many there are.  Two deterministic transducers
give that number:

* The **splitter** reads classes of characters and marks where a word of the
  tokenizer starts.  It has eight states, so what a chunk of text does to it is a
  map of eight entries.  All chunks of a batch are read at the same time for every
  state they could start in, the maps are composed by a parallel prefix scan, and
  a second reading from the right states yields the marks.  A text of any length is
  read in that way.
* The **counter** reads the bytes of a word.  Each of its transitions carries the
  change in the number of tokens, which can be negative when a byte lets earlier
  tokens merge.  Its states are compiled on demand from the merge rules and
  shared by all words that end alike.

Every distinct word of a batch is counted once.  The work is a scan without a
shuffle, so hot sources or repeated texts do not matter.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.llm.batches import by_bytes, run_keys, text_list
from tradepanel.llm.merges import MergeRules
from tradepanel.llm.storage import map_batches
from tradepanel.sources.tables import read_table

# Classes of characters.  A white-space character counts as "last" when a visible
# character follows it; an apostrophe can open a contraction of one or two letters.
LETTER, DIGIT, OTHER, SPACE, BLANK, LAST_SPACE, LAST_BLANK, SHORT, LONG, END = range(10)
# States of the splitter: what the word that is being read may still take in.
CLOSED, LETTERS, DIGITS, OTHERS, OPENED, BLANKS, ONE_MORE, TWO_MORE = range(8)
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
CHUNK = 512


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a word starts here" for each (class, state)."""
    state = np.zeros((10, 8), np.uint8)
    starts = np.ones((10, 8), np.uint8)
    for kind, own in ((LETTER, LETTERS), (DIGIT, DIGITS), (OTHER, OTHERS), (SHORT, OTHERS), (LONG, OTHERS)):
        state[kind] = own
        starts[kind, [own, OPENED]] = 0
    for kind, after in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        state[kind, [s for s in range(8) if s not in (OTHERS, OPENED)]] = after
    state[LETTER, [TWO_MORE, ONE_MORE]] = ONE_MORE, CLOSED
    starts[LETTER, [TWO_MORE, ONE_MORE]] = 0
    for kind in (SPACE, BLANK):
        state[kind] = BLANKS
        starts[kind, BLANKS] = 0
    state[LAST_SPACE], state[LAST_BLANK], state[END] = OPENED, CLOSED, CLOSED
    return state, starts


NEXT_STATE, STARTS_WORD = _splitter()


def _character_classes() -> np.ndarray:
    """The class of every code point, by its Unicode properties."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            first, last = ord(run[0][0]), ord(run[0][-1])
            classes[first : last + 1] = kind
    classes[ord(" ")] = SPACE
    return classes


def word_starts(points: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Mark the characters at which a word starts.

    ``points`` holds the code points of all texts with one extra character after
    each, whose positions are ``ends``; those positions are marked too.
    """
    kind = classes[points]
    kind[ends] = END
    blank = (kind == SPACE) | (kind == BLANK)
    seen = np.append(~blank[1:] & (kind[1:] != END), False)
    kind[blank & seen] += LAST_SPACE - SPACE
    quotes = np.flatnonzero((points == ord("'")) & (kind == OTHER))
    if len(quotes):
        padded = np.append(points, [0, 0])
        first, second = padded[quotes + 1], padded[quotes + 2]
        inside = kind[quotes + 1] != END
        for text in CONTRACTIONS:
            fits = inside & (first == ord(text[0]))
            if len(text) == 2:
                fits &= (second == ord(text[1])) & (kind[np.minimum(quotes + 2, len(kind) - 1)] != END)
            kind[quotes[fits]] = SHORT if len(text) == 1 else LONG

    # One column per chunk: all chunks take a step together, for all eight states.
    chunks = -(-len(kind) // CHUNK)
    grid = np.full(chunks * CHUNK, END, np.uint8)
    grid[: len(kind)] = kind
    grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    flat = NEXT_STATE.ravel()
    for row in grid:
        maps = flat[row[:, None] * np.uint8(8) + maps]
    state = np.concatenate([[CLOSED], _prefix_compose(maps)[:-1, CLOSED]]).astype(np.uint8)
    marks = np.empty(grid.shape, np.uint8)
    for i, row in enumerate(grid):
        at = row * np.uint8(8) + state
        marks[i] = STARTS_WORD.ravel()[at]
        state = flat[at]
    return marks.T.reshape(-1)[: len(kind)].astype(bool)


def _prefix_compose(maps: np.ndarray) -> np.ndarray:
    """Row ``i`` becomes the effect of rows ``0 .. i`` after one another."""
    step = 1
    while step < len(maps):
        joined = maps.copy()
        joined[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        maps, step = joined, 2 * step
    return maps


class WordCounter:
    """The transducer that counts the tokens of one word.

    A state lists the places where a token that is still being read may have
    started: the node of the token trie reached from there, the token that ends
    there, and how many tokens lie before it, relative to the tokens so far.
    """

    MOST_TRANSITIONS = 250_000

    def __init__(self, tokens: dict[bytes, int], rules: MergeRules):
        self.rules = rules
        self.trie: dict[int, int] = {}
        self.token = [-1]
        for text, token in tokens.items():
            node = 0
            for byte in text:
                key = node << 8 | byte
                node = self.trie.get(key, 0)
                if not node:
                    node = self.trie[key] = len(self.token)
                    self.token.append(-1)
            self.token[node] = token
        self._forget()

    def _forget(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.ids, self.steps = [start], {start: 0}, {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition of ``state`` on ``byte``: next state and change in tokens."""
        still, found, change = [], None, 0
        for node, before, count in self.states[state]:
            child = self.trie.get(node << 8 | byte)
            if child is None:
                continue
            still.append((child, before, count))
            token = self.token[child]
            if found is None and token >= 0 and (before < 0 or self.rules.stay_apart(before, token)):
                found, change = token, count + 1
        after = (*((node, before, count - change) for node, before, count in still), (0, found, 0))
        number = self.ids.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        step = self.steps[state << 8 | byte] = (number, change)
        return step

    def count(self, word: bytes) -> int:
        if len(self.steps) > self.MOST_TRANSITIONS:
            self._forget()
        steps, state, tokens = self.steps, 0, 0
        for byte in word:
            state, change = steps.get(state << 8 | byte) or self._compile(state, byte)
            tokens += change
        return tokens


class Counter:
    """Counts the tokens of many texts at once; remembers the words it has seen."""

    SLOTS = 1 << 21

    def __init__(self, tokens: dict[bytes, int], rules: MergeRules, special: list[str]):
        self.words = WordCounter(tokens, rules)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.classes = _character_classes()
        # A word's slot is given by its hash; a later word may take the slot over.
        self.hashes, self.counts = np.zeros(self.SLOTS, np.uint64), np.zeros(self.SLOTS, np.int32)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        pieces, owner, extra = texts, np.arange(len(texts)), np.zeros(len(texts), np.int64)
        if self.special and any(map(self.special.search, texts)):
            split = [self.special.split(text) for text in texts]
            pieces = [piece for parts in split for piece in parts]
            owner = np.repeat(owner, [len(parts) for parts in split])
            extra += [len(parts) - 1 for parts in split]
        joined = "\0".join(pieces) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1) - 1
        starts = np.flatnonzero(word_starts(points, ends, self.classes))
        symbols = points + np.uint32(1)
        symbols[ends] = 0
        found = run_keys(symbols, starts)
        real = symbols[starts] != 0
        counts = np.zeros(len(starts), np.int64)
        counts[real] = self._look_up(found[real], starts[real], np.append(starts, len(points))[1:][real], joined)
        at = np.searchsorted(starts, np.concatenate([[0], ends[:-1] + 1]))
        return np.bincount(owner, np.add.reduceat(counts, at), len(texts)).astype(np.int64) + extra

    def _look_up(self, found, starts, ends, joined) -> np.ndarray:
        """Tokens of each word; words that hold no slot are counted once each."""
        slots = (found & np.uint64(self.SLOTS - 1)).astype(np.int64)
        counts = self.counts[slots]
        new = np.flatnonzero(self.hashes[slots] != found)
        if len(new):
            fresh, where, which = np.unique(found[new], return_index=True, return_inverse=True)
            first = new[where]
            spans = zip(starts[first].tolist(), ends[first].tolist())
            counted = np.array([self.words.count(joined[a:b].encode()) for a, b in spans], np.int32)
            counts[new] = counted[which]
            # One word per slot, so that hash and count always belong together.
            taken, winner = np.unique(slots[first], return_index=True)
            self.hashes[taken], self.counts[taken] = fresh[winner], counted[winner]
        return counts


def read_byte_tokenizer(path: str) -> tuple[dict[bytes, int], MergeRules, list[str]]:
    """Tokens, merge rules and special strings of a byte-level tokenizer file.

    The file writes each byte as a printable character: bytes that are printable
    in Latin-1 as themselves, the others as U+0100 onwards.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    vocabulary = content["model"]["vocab"]
    special = [token["content"] for token in content["added_tokens"]]
    pairs, made = {}, {}
    for rank, merge in enumerate(content["model"]["merges"]):
        left, right = merge if isinstance(merge, list) else merge.split(" ")
        parts = vocabulary[left], vocabulary[right]
        pairs[parts] = rank
        made.setdefault(vocabulary[left + right], (rank, *parts))
    tokens = {bytes(byte_of[c] for c in text): i for text, i in vocabulary.items() if text not in special}
    return tokens, MergeRules(pairs, made), special


@lru_cache(maxsize=1)
def _counter(shared) -> Counter:
    """The counter of a broadcast tokenizer; a worker keeps what it learned between tasks."""
    return Counter(*shared.value)


def count_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer file, read once by the
    session and sent to the tasks.  A missing text counts as an empty one: no
    bytes and no tokens.  Special strings inside a text count as one token each.
    Repeated rows are counted as often as they occur; a missing id stays missing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_byte_tokenizer(tokenizer))
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType)]
        + [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )

    def count(batches):
        counter = _counter(shared)
        for batch in by_bytes(batches, "text"):
            texts = batch.column("text")
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            tokens = pa.array(counter.count(text_list(texts)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, tokens], schema.names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of ``documents`` by the byte-level tokenizer in ``TOKENIZER_DIR``."""
    documents = read_table(spark, tables_dir, "documents", ("doc_id", "text"))
    return count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
