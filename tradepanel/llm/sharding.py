"""Shards of equal row counts that keep linked documents together.

Documents with the same text are linked.  Balanced label propagation moves them to
where most of their neighbours are: in each round every pile (the documents of one
group in one shard) asks for the largest pile of its group that lies in a shard
with room, the smallest piles first; a group that needs several shards asks for as many
at once.  Quotas for each pair of shards let in as many as the capacities
allow, counting what leaves in the same round.  Documents only ever move to larger piles
of their group, so the rounds come to an end by themselves, when no pile can move.  The
documents that are linked to nothing then fill the shards up, so that the counts differ by
one at most.

The state is a table of piles, never of pairs: a group of any size has at most one
pile for each shard.  Only the flows between shards reach the session.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.llm.storage import materialise, running_total
from tradepanel.sources.tables import read_table

SHARDS = 40
#: Rows of one key that are numbered in one task.
BUCKET_ROWS = 1_000_000


def quotas(wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The largest share of the wanted flows ``[from, to]`` found that overfills no shard."""
    flow = wanted.copy()
    while True:
        excess = flow.sum(axis=0) - flow.sum(axis=1) - room
        if (excess <= 0).all():
            return flow
        for shard in np.flatnonzero(excess > 0):
            # Turn away just the excess, in proportion, with the remainder from the largest flows.
            into = flow[:, shard]
            kept = into - into * excess[shard] // into.sum()
            kept[np.argsort(-kept)[: excess[shard] - (into - kept).sum()]] -= 1
            flow[:, shard] = kept


def _constant(values) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])


def propagate(piles: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Move piles ``(link, shard, n)`` together until none can move; no shard gets over ``capacity``."""
    by_size = Window.partitionBy("link").orderBy(F.desc("n"), F.xxhash64("link", "shard"))
    larger = by_size.rowsBetween(Window.unboundedPreceding, -1)
    smaller = by_size.rowsBetween(1, Window.unboundedFollowing)
    swaps = False
    while True:
        loads = np.zeros(shards, np.int64)
        for row in piles.groupBy("shard").agg(F.sum("n").alias("n")).collect():
            loads[row["shard"]] = row["n"]
        room = np.maximum(capacity - loads, 0)
        # Full shards still take in as many as leave them, up to all that is not of the group.
        swaps = swaps or not room.any()
        space = F.greatest(F.lit(0), capacity - F.col("n")) if swaps else F.get(_constant(room), F.col("shard"))
        targets = F.filter(F.collect_list(F.struct("shard", F.col("space"), "upto")).over(larger), lambda t: t["space"] > 0)
        # The smaller piles go first; a pile asks for the first target that they leave room in.
        first_with_place = F.get(F.filter("targets", lambda t: t["upto"] > F.col("before")), F.lit(0))
        last = F.element_at(F.when(F.size("targets") > 0, F.col("targets")), -1)
        asked = materialise(
            piles.withColumn("space", space)
            .withColumn("upto", F.sum("space").over(by_size.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("before", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
            .withColumn("targets", targets)
            .withColumn("to", F.coalesce(first_with_place, last)["shard"])
            .select("link", "shard", "n", "to"),
            "shard-wishes",
        )
        wanted = np.zeros((shards, shards), np.int64)
        for row in asked.where("to is not null").groupBy("shard", "to").agg(F.sum("n").alias("n")).collect():
            wanted[row["shard"], row["to"]] = row["n"]
        flow = quotas(wanted, room)
        if not flow.any():
            if swaps:
                return piles
            swaps = True
            continue
        movers = running_total(asked.where("to is not null"), "before", ["shard", "to"], ["link"], F.col("n"))
        quota = F.get(_constant(flow.ravel()), F.col("shard") * shards + F.col("to"))
        moved = movers.withColumn("go", F.greatest(F.lit(0), F.least("n", quota - F.col("before"))))
        piles = materialise(
            asked.where("to is null").select("link", "shard", "n")
            .union(moved.select("link", "shard", F.col("n") - F.col("go")))
            .union(moved.select("link", F.col("to").alias("shard"), "go"))
            .where("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n")),
            "shard-piles",
        )


def shard_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS
) -> DataFrame:
    """``(id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``docs``.

    The law is ``rows``: shards differ by one row at most.  ``size`` is the bytes of the
    text plus 16, ``slot`` numbers the rows of a shard from 0, and ``grown_shard`` is
    null, since under this law another shard takes rows from all.  Missing texts
    count as empty ones.  Repeated rows are rows of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("link"),
    )
    total = docs.count()
    buckets = max(512, total // BUCKET_ROWS)
    rows = materialise(running_total(rows, "in_group", ["link"], ["id", "size"], buckets=buckets), "shard-rows")
    groups = rows.groupBy("link").agg(F.count(F.lit(1)).alias("all")).where("all > 1")
    linked = running_total(rows.join(groups.select("link"), "link", "left_semi"), "at", [], ["link", "in_group"], buckets=buckets)
    piles = linked.groupBy("link", (F.col("at") % shards).cast("int").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    piles = propagate(materialise(piles, "shard-piles"), total // shards, shards)

    # Deal the places of each pile out to the documents of its group.
    upto = Window.partitionBy("link").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    places = (
        piles.withColumn("end", F.sum("n").over(upto)).groupBy("link")
        .agg(F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("places"))
    )
    joined = materialise(rows.join(places, "link", "left"), "shard-places")
    settled = joined.where("places is not null").withColumn(
        "shard", F.array_min(F.filter("places", lambda p: p["end"] > F.col("in_group")))["shard"]
    )
    room = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    for row in piles.groupBy("shard").agg(F.sum("n").alias("n")).collect():
        room[row["shard"]] -= row["n"]
    free = running_total(joined.where("places is null"), "at", [], ["link", "in_group"], buckets=buckets)
    filled = free.withColumn(
        "shard", F.size(F.filter(_constant(np.cumsum(room)), lambda end: end <= F.col("at")))
    )
    columns = ["id", "size", "text_crc32", "link", "in_group", "shard"]
    placed = materialise(settled.select(columns).union(filled.select(columns)), "shard-placed")
    return running_total(placed, "slot", ["shard"], ["id", "link", "in_group"], buckets=buckets).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` in 40 shards."""
    return shard_documents(read_table(spark, tables_dir, "documents", ("doc_id", "text")))
