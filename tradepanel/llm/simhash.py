"""SimHash near-duplicate groups, found with BK-trees.

A fingerprint of 64 bits sums up the word shingles of a text; near copies differ in
few bits.  If the bits are cut into more blocks than the radius, two fingerprints within
it agree in all blocks but ``radius``, so each fingerprint joins one shard for every choice
of the blocks that stay, keyed by their values.  One block stays as a rule; when that would
fill the shards, as many stay as the radius, which gives more shards that are far smaller.
Each shard is searched through a BK-tree: a tree over
a metric in which the children of a node are keyed by their integer distance to it,
so that a search follows only the edges within the radius of its own distance.

Nothing grows with the size of a group: texts with equal fingerprints are one
node; a shard that many fingerprints share is cut into trees of bounded size, each
sent to all the shard's members; and a tree reports one link per node that connects
what it found, not all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.llm.batches import by_bytes, text_list
from tradepanel.llm.storage import map_batches, materialise, unused_name
from tradepanel.operators.graph import connected_components
from tradepanel.sources.tables import read_table

SEED = 42
LOWER = bytes(range(256)).lower()
EACH_BYTE = np.uint64(0x0101010101010101)
#: Members of a shard that are indexed in one tree.
TREE_SIZE = 4096
#: Most words of a text that are hashed at a time.
PIECE_WORDS = 1 << 20


def shingle_hashes(text: str, words: int) -> list[np.ndarray]:
    """XXH64 of each run of ``words`` words, joined by spaces; of all words if there are fewer."""
    digest = xxhash.xxh64_intdigest
    found = text.encode().translate(LOWER).split()
    if not found:
        return []
    if len(found) < words:
        return [np.array([digest(b" ".join(found), SEED)], np.uint64)]
    hashes = []
    for first in range(0, len(found) - words + 1, PIECE_WORDS):
        part = found[first : first + PIECE_WORDS + words - 1]
        line = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        spans = zip(starts, ends[words - 1 :].tolist())
        hashes.append(np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64))
    return hashes


def fingerprints(texts: list[str], words: int) -> np.ndarray:
    """A bit is set if it is set in over half of the text's shingle hashes; no words: zero."""
    parts = [shingle_hashes(text, words) for text in texts]
    sizes = np.array([sum(map(len, part)) for part in parts], np.int64)
    result = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(sizes)
    if not len(some):
        return result
    hashes = np.concatenate([h for part in parts for h in part])
    # Eight counters of a byte each are summed in one 64-bit word, so a run of
    # 255 hashes is the most that can be added up before they are widened.
    sizes = sizes[some]
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(sizes) - sizes, runs) + 255 * within
    for bit in range(8):
        counts = np.add.reduceat((hashes >> np.uint64(bit)) & EACH_BYTE, starts).view(np.uint8).reshape(-1, 8)
        over_half = 2 * np.add.reduceat(counts.astype(np.int64), first_run) > sizes[:, None]
        for byte in range(8):
            result[some] |= over_half[:, byte].astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


class Forest:
    """BK-trees over the members of many shards at once, as arrays.

    ``shard`` holds small integers in ascending order and ``points`` distinct
    fingerprints within each shard.
    """

    EDGES = 65

    def __init__(self, shard: np.ndarray, points: np.ndarray):
        self.points = points
        first = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        self.root = np.repeat(first, np.diff(np.append(first, len(shard))))
        # All members sink from their root at the same time: along the edge of their
        # distance, until the edge is free and they become the node below it.
        slot = np.full(len(points), -1, np.int64)
        at, sinking = self.root.copy(), np.flatnonzero(self.root != np.arange(len(points)))
        while len(sinking):
            edge = at[sinking] * self.EDGES + np.bitwise_count(points[sinking] ^ points[at[sinking]])
            taken, winner, which = np.unique(edge, return_index=True, return_inverse=True)
            slot[sinking[winner]] = taken
            at[sinking] = sinking[winner][which]
            left = np.ones(len(sinking), bool)
            left[winner] = False
            sinking = sinking[left]
        nodes = np.flatnonzero(slot >= 0)
        self.child = nodes[np.argsort(slot[nodes], kind="stable")]
        self.slot = slot[self.child]

    def links(self, radius: int, most: int = 1 << 21):
        """Yield arrays of pairs within the radius, a block of searches at a time."""
        sizes = np.bincount(self.root, minlength=len(self.points))[self.root]
        block = np.cumsum(sizes) // most
        for queries in np.split(np.arange(len(self.points)), np.flatnonzero(np.diff(block)) + 1):
            nodes = self.root[queries]
            while len(queries):
                distance = np.bitwise_count(self.points[queries] ^ self.points[nodes]).astype(np.int64)
                near = (distance <= radius) & (queries != nodes)
                if near.any():
                    yield queries[near], nodes[near]
                low = np.searchsorted(self.slot, nodes * self.EDGES + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.slot, nodes * self.EDGES + np.minimum(distance + radius, 64), side="right")
                width = high - low
                queries = np.repeat(queries, width)
                nodes = self.child[np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())]


def connect(size: int, links) -> np.ndarray:
    """For each of ``size`` members the smallest member that the links connect it with."""
    label = np.arange(size)
    for a, b in links:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while not np.array_equal(label, label[label]):
                label = label[label]
    return label


def _search_shards(radius: int):
    """A task: build the trees of its shards and yield the links that connect their members."""

    def search(shards: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        fresh = np.append(True, shards[1:] != shards[:-1])
        alone = fresh & np.append(fresh[1:], True)
        shards, points = np.cumsum(fresh)[~alone], points[~alone].view(np.uint64)
        a = b = np.empty(0, np.int64)
        if len(points):
            label = connect(len(points), Forest(shards, points).links(radius))
            moved = np.flatnonzero(label != np.arange(len(label)))
            a, b = points[moved].view(np.int64), points[label[moved]].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["src", "dst"])

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            held.append([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            rows += batch.num_rows
            if rows >= 1 << 18:  # search the shards that are complete
                shards, points = (np.concatenate(x) for x in zip(*held))
                cut = int(np.searchsorted(shards, shards[-1]))
                if cut:
                    yield search(shards[:cut], points[:cut])
                held, rows = [[shards[cut:], points[cut:]]], len(shards) - cut
        if rows:
            yield search(*(np.concatenate(x) for x in zip(*held)))

    return run


def shared_bits(radius: int, kept: int) -> list[int]:
    """Masks of ``kept`` of ``radius + kept`` blocks of bits; values within the radius agree under one."""
    cuts = [64 * i // (radius + kept) for i in range(radius + kept + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, kept)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def link_fingerprints(points: DataFrame, radius: int, tree_size: int = TREE_SIZE, kept: int | None = None) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    The links span the groups; they are not all pairs.  ``kept`` blocks of bits make up the
    key of a shard: one, unless the average shard would then hold over ``tree_size`` members.
    """
    if kept is None:
        kept = radius if points.count() > tree_size << 64 // (radius + 1) else 1
    masks = shared_bits(radius, kept)
    blocks = [F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(mask)), F.lit(i)) for i, mask in enumerate(masks)]
    members = points.select("fingerprint", F.explode(F.array(*blocks)).alias("block"))
    # A large shard is cut into parts of the tree size, and every two parts meet
    # in one tree.  Shards of one part, nearly all, stay as they are.
    parts = (
        members.groupBy("block").count().where(F.col("count") > tree_size)
        .select("block", F.ceil(F.col("count") / F.lit(tree_size // 2)).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other),
    )
    dealt = members.join(parts, "block", "left").select(
        "fingerprint", "block", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(meetings)).alias("tree")
    )
    shards = dealt.select(F.xxhash64("block", "tree").alias("shard"), "fingerprint")
    return map_batches(
        shards.repartition("shard").sortWithinPartitions("shard"), _search_shards(radius), "src long, dst long"
    )


def mark(docs: DataFrame, keep: list[str], name: str, text_col: str = "text", words: int = 3) -> DataFrame:
    """The columns ``keep`` and the fingerprint of each text as ``name``; a missing text is an empty one."""
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, T.LongType())])

    def run(batches):
        for batch in by_bytes(batches, text_col):
            found = fingerprints(text_list(batch.column(text_col)), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(found)], schema.names)

    return map_batches(docs, run, schema)


def group_fingerprints(points: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, component)`` for distinct fingerprints; equal where links of ``max_bits`` lead."""
    groups = connected_components(link_fingerprints(points, max_bits))
    joined = points.join(groups, F.col("fingerprint") == F.col("vertex"), "left")
    return joined.select(*points.columns, F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest id that
    can be reached over fingerprints at most ``max_bits`` apart.  A missing text is an
    empty one, and texts without words share the fingerprint zero.  A missing id
    is never a ``component_id``, but its text still links others.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = materialise(mark(rows, ["id"], "fingerprint", words=words), "simhash-fingerprints")
    points = materialise(marked.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "simhash-points")
    joined = materialise(group_fingerprints(points, max_bits), "simhash-groups")
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    group_of = joined.join(least, "component").select("fingerprint", "component_id")
    return marked.join(group_of, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows are told apart by their place, not by their id: of repeated rows one stays, and a
    row that shares its id with a removed one is not touched.  A row without an id stays
    only if its group has no row with one.
    """
    mark_col, row_col = unused_name(docs, "fingerprint"), unused_name(docs, "row")
    marked = materialise(
        mark(docs, docs.columns, mark_col, text_col, words).withColumn(row_col, F.monotonically_increasing_id()), "simhash-marked"
    )
    rows = marked.select(F.col(mark_col).alias("fingerprint"), F.struct(F.col(id_col).isNull(), id_col, row_col).alias("row"))
    points = rows.groupBy("fingerprint").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    joined = materialise(group_fingerprints(materialise(points, "simhash-points"), max_bits), "simhash-groups")
    best = joined.groupBy("component").agg(F.min("first").alias("stays"), F.sum("n").alias("all"))
    copied = joined.join(best.where(F.col("all") > 1), "component").select("fingerprint", "stays")
    removed = rows.join(copied, "fingerprint").where(F.col("row") != F.col("stays")).select(F.col("row")[row_col].alias(row_col))
    return marked.join(materialise(removed, "simhash-removed"), row_col, "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: shingles of three words, at most three bits apart."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ("doc_id", "text")))
