"""Build conversations from messages that quote each other.

In exported mail and forum posts a reply carries what it answers as quoted lines, marked
by one ``>`` for each level.  The quotes are parsed into passages by level, normalised
and hashed, and joined to the latest earlier message that wrote the passage.  The message
that a reply quotes at its first level is the one it answers; if that one is missing, the
reply belongs to the nearest one quoted below it.  Following these links to their start
gives the conversation.  The quotes themselves are cut out.

Passages are single lines and every two successive lines, so that a short line which many
messages hold does not draw a reply away from the message that holds its neighbours too.
Their authors are found by a search along the order of sending.  A passage that very many
messages hold is searched in several ranges of that order, and makes no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.llm.storage import materialise

MARKS = r"^\s*((?:>\s?)+)"


def parse_lines(text: Column) -> Column:
    """``array<struct(level, line)>``: the quote level of each line, and the line without marks."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", "")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("line"),
        ),
    )


def normalised(line: Column) -> Column:
    """A line in lower case with single spaces, so that rewrapped quotes of one line still match."""
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def passages(lines: Column) -> Column:
    """``array<struct(level, wide, passage)>``: hashes of each line and, ``wide``, of every two successive lines of a level."""
    said = F.transform(lines, lambda x, i: F.struct(x["level"].alias("level"), i.alias("place"), normalised(x["line"]).alias("line")))
    said = F.array_sort(F.filter(said, lambda x: x["line"] != ""))
    found = lambda level, wide, *texts: F.struct(level.alias("level"), wide.alias("wide"), F.xxhash64(*texts).alias("passage"))
    single = F.transform(said, lambda x: found(x["level"], F.lit(False), x["line"]))
    double = F.zip_with(said, F.slice(said, 2, F.size(lines)), lambda x, y: found(x["level"], x["level"] == y["level"], x["line"], y["line"]))
    return F.array_distinct(F.concat(single, F.filter(double, lambda x: x["wide"])))


def latest_authors(uses: DataFrame) -> DataFrame:
    """Add ``author`` to ``(scope, passage, at, wrote, ...)``: the last ``at`` before the row's own whose message wrote the passage.

    The three first columns are unique.  Rows are dealt out by ranges of them, so that one
    passage can fill any number of ranges; only the last author of each range is handed on.
    """
    key = ["scope", "passage"]
    uses = materialise(uses.repartitionByRange(*key, "at").withColumn("range", F.spark_partition_id()), "quotation-passages")
    wrote = F.max(F.when(F.col("wrote"), F.col("at")))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        uses.groupBy(*key, "range").agg(wrote.alias("last"))
        .withColumn("before", F.max("last").over(earlier(key, "range"))).where("before is not null").drop("last")
    )
    inside = uses.withColumn("inside", wrote.over(earlier([*key, "range"], "at")))
    return inside.join(handed_on, [*key, "range"], "left").withColumn("author", F.coalesce("inside", "before")).drop("range", "inside", "before")


def link_quotations(
    messages: DataFrame, scope_col: str = "conv_id", order_col: str = "turn", text_col: str = "text", role_col: str = "role"
) -> DataFrame:
    """``(scope, order, role, text, reply_to, root, depth, quoted_lines)`` for every message.

    ``scope_col`` names the mailbox or board within which quotes are looked up, and
    ``order_col`` the order of sending.  ``reply_to`` is the message that wrote most of
    what is quoted at the first level (the latest at a tie), or at the next level of
    which an author is known.  Of messages with the same text the latest before the
    reply counts.  ``root`` is the first message of the conversation and ``depth`` the replies between them; sorting by
    ``root``, ``depth`` and ``order`` gives the conversation in reply order.  Messages that
    quote nothing known start a conversation.  Missing texts are empty; repeated
    messages are answered as one; messages without scope or order stay alone.
    """
    rows = messages.select(
        F.col(scope_col).alias("scope"), F.col(order_col).alias("at"), F.col(role_col).alias("role"), parse_lines(F.col(text_col)).alias("lines")
    )
    own = F.filter("lines", lambda x: x["level"] == 0)
    rows = materialise(
        rows.select(
            "scope", "at", "role", F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n")).alias("text"),
            passages(F.col("lines")).alias("passages"), F.size(F.filter("lines", lambda x: x["level"] > 0)).alias("quoted_lines"),
        ),
        "quotation-messages",
    )
    uses = (
        rows.where("scope is not null and at is not null").select("scope", "at", F.inline("passages"))
        .groupBy("scope", "passage", "at", "wide")
        .agg(F.max(F.col("level") == 0).alias("wrote"), F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level"))
    )
    answers = (
        latest_authors(uses).where("level is not null and author is not null")
        .groupBy("scope", "at", "level", "author")
        .agg(F.count_if("wide").alias("wide"), F.count(F.lit(1)).alias("all"))
        .groupBy("scope", "at").agg(F.max(F.struct(-F.col("level"), "wide", "all", "author"))["author"].alias("reply_to"))
    )
    # A link is open while the message it leads to is a reply itself.  Every round follows
    # the open links twice as far; the others are set aside, so long threads cost no extra
    # rounds for short ones.
    answers = materialise(answers, "quotation-answers")
    replies = answers.select("scope", F.col("at").alias("reply_to"), F.lit(True).alias("open"))
    links = materialise(
        answers.join(replies, ["scope", "reply_to"], "left").select(
            "scope", "at", "reply_to", F.col("reply_to").alias("root"), F.lit(1).alias("depth"), F.coalesce("open", F.lit(False)).alias("open")
        ),
        "quotation-links",
    )
    ended, going = links.where("not open"), links.where("open")
    while not going.isEmpty():
        above = ended.union(going).select(
            "scope", F.col("at").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("next_open")
        )
        links = materialise(
            going.join(above, ["scope", "root"]).select(
                "scope", "at", "reply_to", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("next_open").alias("open")
            ),
            "quotation-links",
        )
        ended, going = ended.union(links.where("not open")), links.where("open")
    links = ended.drop("open")
    return rows.join(links, ["scope", "at"], "left").select(
        F.col("scope").alias(scope_col), F.col("at").alias(order_col), F.col("role").alias(role_col), F.col("text").alias(text_col),
        "reply_to", F.coalesce("root", "at").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"), "quoted_lines",
    )
