"""Hard negatives for contrastive training, mined with a packed tree of bounding boxes.

For an anchor and one of its positives, a hard negative is a row of another label that is
nearly as close to the anchor as the positive, but no closer.  Vectors are packed into a
sort-tile-recursive R-tree.  The box around a group of vectors gives an interval for each
coordinate, and with it the least and the greatest inner product that any vector of the
group can have with the anchor.  A queue opens the most promising box first, and skips
boxes that lie outside the wanted scores or strictly below the worst row still needed.

Components are scaled and rounded down to whole numbers, so scores are exact (up to
2**53) and equal scores are really equal.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.llm.storage import materialise
from tradepanel.llm.vector_blocks import is_usable, matrix, search_blocks

SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative's score is at least this many hundredths of the positive's.
LEAST_PERCENT = 80
BLOCK_ROWS = 20_000
LEAF_ROWS, FAN_OUT = 128, 8


def tiles(points: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
    """``rows`` in groups of leaf size: sorted and cut along one axis after another."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1 or not len(axes):
        return [rows]
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    slabs = int(np.ceil(leaves ** (1 / len(axes))))
    width = -(-leaves // slabs) * LEAF_ROWS
    return [tile for start in range(0, len(rows), width) for tile in tiles(points, rows[start : start + width], axes[1:])]


class BoxTree:
    """An R-tree of labelled vectors; each level holds the boxes around groups of the level below."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        axes = np.argsort(-points.var(axis=0), kind="stable")
        by_label = np.argsort(labels, kind="stable")
        groups = np.split(by_label, np.flatnonzero(np.diff(labels[by_label])) + 1)
        order = np.concatenate([tile for group in groups for tile in tiles(points, group, axes)])
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        # Of a box: the least and greatest value of each coordinate, and of the label.
        box, step, self.levels = (self.points, self.points, self.labels, self.labels), LEAF_ROWS, []
        while not self.levels or len(box[0]) > 1:
            starts = np.arange(0, len(box[0]), step)
            box = tuple(f.reduceat(x, starts) for f, x in zip((np.minimum, np.maximum) * 2, box))
            self.levels.append(box)
            step = FAN_OUT

    def search(self, own_id, label, query: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int):
        """For each window ``low[i] <= score <= high[i]``: ids and scores of the ``k`` best rows.

        They are the rows of the query's ``label``, or else of the ``same`` false: all others.
        Higher scores come first, then smaller ids.
        """
        above, below = np.maximum(query, 0), np.minimum(query, 0)
        needed = low.astype(np.float64)  # what a row must score to be among the best of a window
        best = [(np.empty(0, self.ids.dtype), np.empty(0)) for _ in low]
        queue = [(-np.inf, -np.inf, len(self.levels), 0)]
        while queue:
            most, least, level, node = heappop(queue)
            open_ = (-most >= needed) & (least <= high)
            if not open_.any():
                continue
            if level:
                step = FAN_OUT if level < len(self.levels) else len(self.levels[-1][0])
                part = slice(node * step, (node + 1) * step)
                lows, highs, label_low, label_high = (x[part] for x in self.levels[level - 1])
                greatest, smallest = highs @ above + lows @ below, lows @ above + highs @ below
                of_label = (label_low <= label) & (label <= label_high)
                fits = of_label if same else ~(of_label & (label_low == label_high))
                fits &= ((greatest[:, None] >= needed) & (smallest[:, None] <= high)).any(axis=1)
                for i in np.flatnonzero(fits):
                    heappush(queue, (-greatest[i], smallest[i], level - 1, part.start + int(i)))
                continue
            part = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores, ids = self.points[part] @ query, self.ids[part]
            fits = ((self.labels[part] == label) == same) & (ids != own_id)
            for i in np.flatnonzero(open_):
                chosen = fits & (scores >= needed[i]) & (scores <= high[i])
                if chosen.any():
                    all_ids, all_scores = (np.concatenate(x) for x in zip(best[i], (ids[chosen], scores[chosen])))
                    order = np.lexsort((all_ids, -all_scores))[:k]
                    best[i] = all_ids[order], all_scores[order]
                    if len(order) == k:
                        needed[i] = all_scores[order[-1]]
        return best


def _search(same: bool, k: int, least_percent: int):
    """A search of a block for :func:`search_blocks`: the best rows in each window of a query."""

    def build(block: pa.Table):
        tree = BoxTree(block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"]))

        def search(asked: pa.RecordBatch) -> pa.RecordBatch:
            found = []
            highs = asked.column("highs").to_pylist()
            for own, label, query, high in zip(asked.column("id").to_pylist(), asked.column("label").to_pylist(), matrix(asked.column("vector")), highs):
                high = np.array([np.inf if x is None else x for x in high], np.float64)
                low = np.ceil(high * least_percent / 100) if not same else np.full(len(high), -np.inf)
                for place, (ids, scores) in enumerate(tree.search(own, label, query, same, low, high, k)):
                    found += [(own, place, i, int(s)) for i, s in zip(ids.tolist(), scores.tolist())]
            columns = zip(*found) if found else [[]] * 4
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "place", "id", "score"])

        return search

    return build


def hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows that ``is_anchor`` holds for.  An anchor's positives are the
    ``positives`` best other rows of its label, and the negatives of each are the
    ``negatives`` best rows of other labels with at least ``least_percent`` of the
    positive's score and at most that score.  Best means the greatest inner product with
    the anchor, then the smaller id.  A positive that has no such rows is left out.

    Rows without id, label or vector, or with missing or infinite components, take no part,
    and vectors meet only vectors of their own length.  Equal rows are separate candidates,
    but an anchor's id counts once, with its smallest vector, and never meets itself.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = is_usable(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
    names = (F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))
    anchors = rows.where(usable & F.coalesce(is_anchor, F.lit(False))).select(*names)
    anchors = anchors.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.*")
    anchors = materialise(anchors, "negatives-anchors")
    # Equal vectors have equal scores, so only their smallest ids can be among the best.
    first = Window.partitionBy("vector", "label").orderBy("id")
    candidates = materialise(
        rows.where(usable).select(*names).withColumn("copy", F.row_number().over(first))
        .where(F.col("copy") <= max(positives + 1, negatives)).drop("copy"),
        "negatives-candidates",
    )
    schema = "query_id long, place int, id long, score long"

    def best(queries: DataFrame, same: bool, k: int) -> DataFrame:
        found = search_blocks(candidates, queries, _search(same, k, least_percent), schema, BLOCK_ROWS)
        order = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    everything = F.array(F.lit(None).cast("long")).alias("highs")  # one window without a bound
    chosen = materialise(best(anchors.select("*", everything), True, positives), "negatives-positives")
    in_order = F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")
    wanted = chosen.groupBy(F.col("query_id").alias("id")).agg(in_order)
    wanted = materialise(anchors.join(wanted, "id"), "negatives-wanted")
    found = best(wanted.select("id", "vector", "label", F.col("positives.score").alias("highs")), False, negatives)
    positive = chosen.select("query_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["query_id", "place"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
