"""Find benchmark items inside documents by MinHash containment search.

A short item inside a long document has next to no Jaccard similarity with it, so
plain MinHash can't find it.  Items are therefore partitioned by size, and for each
size class every document is read in windows of twice the class's length, one
length apart.  An item of the class lies whole in one of them, and its
similarity with that window has a known lower bound (0.19 at a containment of 0.8),
whatever the length of the document.  A window that shares the minimum of
any of the hash functions with an item is a candidate: with 48 functions one
pair in 25,000 at that lowest bound is missed, and far fewer above it.  Candidates
are then verified by their exact shingle containment in the whole document.  Items of
fewer words than a shingle are looked up whole.

The items are a stated query set.  They are sent to the tasks in blocks of bounded
size, and each block reads the documents once: no shuffle, no pairs of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.llm.batches import by_bytes, mix, run_hashes, text_bytes
from tradepanel.llm.storage import map_batches, materialise
from tradepanel.sources.tables import read_table

WORDS = 5
CONTAINMENT = 0.8
HASHES = 48
#: Text of the items that are held by the session and every task at a time.
BLOCK_BYTES = 16 << 20

# White space and ASCII punctuation separate words; everything else belongs to them.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_SPACE = bytes(0x20 if b in SEPARATORS else b for b in range(256))
SYMBOL = np.array([0 if b in SEPARATORS else b + 1 for b in range(256)], np.uint16)


def folded(texts: pa.Array) -> pa.Array:
    """The texts in lower case, a missing one empty, and with one form of the Greek sigma."""
    return pc.replace_substring(pc.utf8_lower(pc.fill_null(texts, "")), "\u03c2", "\u03c3")


def shingles(text: str, words: int = WORDS) -> set[tuple[bytes, ...]]:
    """The word shingles of a folded text."""
    found = text.encode().translate(TO_SPACE).split()
    return set(zip(*(found[i:] for i in range(words))))


def shingle_hashes(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the folded texts in a row, and where each text's start (one more entry)."""
    data, bounds = text_bytes(texts)
    symbols = SYMBOL[data]
    inside = symbols != 0
    starts = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    hashes = run_hashes(symbols, starts)
    first_word = np.searchsorted(starts, bounds)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(words):
            joined += hashes[i : i + len(joined)] * np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64))
    sizes = np.maximum(np.diff(first_word) - (words - 1), 0)
    first = np.cumsum(sizes) - sizes
    keep = np.repeat(first_word[:-1] - first, sizes) + np.arange(sizes.sum())
    return mix(joined[keep]), np.append(first, sizes.sum())


def _minima(hashes: np.ndarray, starts: np.ndarray, function: int) -> np.ndarray:
    """The least value of one hash function over each run of shingles."""
    with np.errstate(over="ignore"):
        return np.minimum.reduceat(hashes * np.uint64(pow(0xA0761D6478BD642F, 2 * function + 1, 1 << 64)), starts)


class ItemIndex:
    """MinHash values of a block of items, by size class."""

    def __init__(self, ids: list, texts: list[str], containment: float, least_words: int = 1):
        self.containment = containment
        plain = folded(pa.array(texts, pa.string()))
        words = [len(text.encode().translate(TO_SPACE).split()) for text in plain.to_pylist()]
        self.words = [min(n, WORDS) for n in words]
        self.shingles = [shingles(text, n) if n else set() for text, n in zip(plain.to_pylist(), self.words)]
        self.ids = ids
        # Items shorter than a shingle: the hash of all their words, by their number of words.
        self.short = {}
        for n in set(range(least_words, WORDS)) & set(self.words):
            members = np.flatnonzero(np.array(self.words) == n)
            values, _ = shingle_hashes(plain.take(pa.array(members)), n)
            order = np.argsort(values)
            self.short[n] = values[order], members[order]
        hashes, bounds = shingle_hashes(plain)
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        length = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        self.classes = {}
        minima = np.stack([_minima(hashes, bounds[some], k) for k in range(HASHES)]) if len(some) else None
        for size in np.unique(length[some]).tolist():
            members = np.flatnonzero(length[some] == size)
            tables = []
            for k in range(HASHES):
                values = minima[k, members]
                order = np.argsort(values)
                seen = np.zeros(1 << 16, bool)
                seen[(values & np.uint64(0xFFFF)).astype(np.int64)] = True
                tables.append((values[order], some[members[order]], seen))
            self.classes[size] = tables

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct ``(document, item)`` numbers that share a minimum in some window."""
        pairs = [np.empty(0, np.int64)]
        some = np.flatnonzero(np.diff(bounds))
        sizes = np.diff(bounds)[some]
        for length, tables in self.classes.items():
            blocks = -(-sizes // length)
            document = np.repeat(some, blocks)
            starts = np.repeat(bounds[some] - length * (np.cumsum(blocks) - blocks), blocks)
            starts = starts + length * np.arange(len(starts))
            same = document[1:] == document[:-1]
            for k, (values, items, seen) in enumerate(tables):
                least = _minima(hashes, starts, k)
                least[:-1][same] = np.minimum(least[:-1], least[1:])[same]
                maybe = np.flatnonzero(seen[(least & np.uint64(0xFFFF)).astype(np.int64)])
                low = np.searchsorted(values, least[maybe])
                width = np.searchsorted(values, least[maybe], side="right") - low
                at = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
                pairs.append(np.repeat(document[maybe], width) * len(self.ids) + items[at])
        return np.unique(np.concatenate(pairs))

    def short_candidates(self, texts: pa.Array) -> np.ndarray:
        """Distinct ``(document, item)`` numbers for the items shorter than a shingle."""
        pairs = [np.empty(0, np.int64)]
        for n, (values, items) in self.short.items():
            hashes, bounds = shingle_hashes(texts, n)
            low = np.searchsorted(values, hashes)
            width = np.searchsorted(values, hashes, side="right") - low
            at = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
            document = np.repeat(np.arange(len(texts)), np.diff(bounds))
            pairs.append(np.repeat(document, width) * len(self.ids) + items[at])
        return np.unique(np.concatenate(pairs))

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """``(row, item, containment)`` for every item that a text holds."""
        plain = folded(texts)
        found, row, own = [], -1, {}
        for pair in np.union1d(self.candidates(*shingle_hashes(plain)), self.short_candidates(plain)).tolist():
            if pair // len(self.ids) != row:
                row, own = pair // len(self.ids), {}
            item = pair % len(self.ids)
            words = self.words[item]
            if words not in own:
                own[words] = shingles(plain[row].as_py(), words)
            share = len(self.shingles[item] & own[words]) / len(self.shingles[item])
            if share >= self.containment:
                found.append((row, item, share))
        return found


def _search_blocks(items: DataFrame, id_col: str, text_col: str, containment: float, least_words: int, search):
    """Yield what ``search(index)`` returns for each block of items, whose index is shared with the tasks.

    If there are several blocks, each result is written before the next block is read, so
    that the session holds one index at a time.
    """
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == block).collect()
        index = ItemIndex([row["id"] for row in part], [row["text"] for row in part], containment, least_words)
        shared = items.sparkSession.sparkContext.broadcast(vars(index))
        found = search(shared)
        if blocks > 1:
            found = materialise(found, "item-block")
            shared.destroy()
        yield found


def _opened(shared) -> ItemIndex:
    """The index behind a broadcast value, which holds plain arrays only."""
    index = ItemIndex.__new__(ItemIndex)
    vars(index).update(shared.value)
    return index


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """``(id, item, containment)`` for each item of which a document holds at least that share.

    Texts are compared in lower case and without punctuation, in shingles of five
    words.  An item of fewer words is found where its words stand in a row.  Missing texts
    hold nothing, and items without words are never found.  Repeated documents or items
    each give rows.
    """
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField(item_col, items.schema[item_col].dataType)]
        + [T.StructField("containment", T.DoubleType())]
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(shared) -> DataFrame:
        def run(batches):
            index = _opened(shared)
            for batch in by_bytes(batches, "text"):
                if found := index.search(batch.column("text")):
                    row, item, share = zip(*found)
                    columns = [batch.column("id").take(pa.array(row)), pa.array([index.ids[i] for i in item]), pa.array(share)]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

        return map_batches(rows, run, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    for found in _search_blocks(items, item_col, text_col, containment, 1, search):
        result = result.union(found)
    return result


def without_items(
    docs: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", containment: float = CONTAINMENT
) -> DataFrame:
    """The rows of ``docs`` that hold none of the items, with all their columns.

    Items of fewer than five words stand in many clean texts and remove nothing.
    """

    def search(shared) -> DataFrame:
        def run(batches):
            index = _opened(shared)
            for batch in by_bytes(batches, text_col):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in index.search(batch.column(text_col))]] = False
                yield batch.filter(pa.array(clean))

        return map_batches(docs, run, docs.schema)

    for left in _search_blocks(items, item_col, text_col, containment, WORDS, search):
        docs = left  # the next block searches what this one left
    return docs


def find_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items of ``benchmark`` that each of the ``documents`` holds."""
    documents = read_table(spark, tables_dir, "documents", ("doc_id", "text"))
    return find_items(documents, read_table(spark, tables_dir, "benchmark", ("item_id", "text")))
