"""Allow or block pages by their URL: rules first, a learned verdict for the rest.

Rules name a host and the start of a path; the longest one that fits decides.  URLs
that a rule decides are also the labelled examples for all the others: gradient-boosted
trees learn what a blocked one looks like.  They see lexical features of the URL and how
often labelled URLs of the same suffix, of the same first path segment and of both are
blocked.  The URLs are dealt into folds by their text, and what a labelled URL is told
comes from the other folds, so that no statistic holds its own label.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm.storage import materialise
from tradepanel.sources.tables import read_table

#: Verdict, host and start of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Most labelled URLs that the trees are fitted on, chosen by a hash of the URL.
SAMPLE = 50_000
#: Labelled URLs that a group counts as having besides its own, with the overall share blocked.
PRIOR = 5
FOLDS = 5
#: What groups of URLs have in common, for each statistic.
GROUPS = {"suffix_blocked": ["suffix"], "segment_blocked": ["segment"], "both_blocked": ["suffix", "segment"]}


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``struct(length, rule, verdict)`` of the longest rule that fits, or null."""
    fits = [
        F.when(
            F.endswith(F.concat(F.lit("."), host), F.lit(f".{site}")) & F.startswith(path, F.lit(start)),
            F.struct(F.lit(len(site + start)).alias("length"), F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, site, start in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def entropy(text: Column) -> Column:
    """Bits per character by how often each character of the text occurs."""
    size = F.length(text)
    shares = F.transform(
        F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")),
        lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size,
    )
    return F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe the characters of a URL."""
    size, query = F.length(url), F.coalesce(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(""))
    count = lambda text, characters: F.length(text) - F.length(F.translate(text, characters, ""))
    first_digit = F.regexp_extract(path, r"[0-9]", 0)
    return {
        "length": size,
        "depth": count(F.rtrim(path, F.lit("/")), "/"),
        "digits": F.coalesce(count(url, "0123456789") / F.nullif(size, F.lit(0)), F.lit(0)),
        "first_digit": F.when(first_digit == "", -1).otherwise(first_digit.try_cast("int")),
        "entropy": entropy(url),
        "parameters": count(query, "="),
        "hyphens": count(host, "-"),
        "labels": count(host, ".") + 1,
    }


def describe_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES) -> DataFrame:
    """One row per page: ``id``, host, path, the rule that fits with its verdict and ``label``, and the features.

    ``label`` is 1 for a URL that a rule blocks, 0 for one that it allows, else null.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    return rows.select(
        "id", "host", "path", "found.rule", "found.verdict", F.xxhash64("url").alias("hash"),
        F.substring_index("host", ".", -1).alias("suffix"), F.substring_index(F.substring("path", 2, 1 << 30), "/", 1).alias("segment"),
        (F.col("found.verdict") == "block").cast("double").alias("label"),
        *[column.cast("double").alias(name) for name, column in features.items()],
    )


def _blocked_share(rows: DataFrame, keys: list[str], name: str, share: float) -> DataFrame:
    """Add the share blocked among the labelled URLs that have the ``keys`` in common and lie in other folds."""
    folds = rows.where("label is not null").groupBy(*keys, "fold").agg(F.sum("label").alias("blocked"), F.count("label").alias("n"))
    totals = folds.groupBy(*keys).agg(F.sum("blocked").alias("all_blocked"), F.sum("n").alias("all_n"))
    own = F.when(F.col("label").isNotNull(), F.col("fold"))  # an unlabelled URL learns from all folds
    told = rows.withColumn("own", own).join(totals, keys, "left").join(folds.withColumnRenamed("fold", "own"), [*keys, "own"], "left")
    others = [F.coalesce(f"all_{c}", F.lit(0)) - F.coalesce(c, F.lit(0)) for c in ("blocked", "n")]
    return told.select(*rows.columns, ((others[0] + PRIOR * share) / (others[1] + PRIOR)).alias(name))


def learn_verdicts(rows: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add ``judged``, ``allow`` or ``block``, to rows of :func:`describe_urls`, learned from their labels.

    If no URL has a label, or all have the same, there is nothing to learn: all rows get
    that one verdict, or else ``allow``.
    """
    count, blocked = rows.agg(F.count("label"), F.sum("label")).first()
    if not count or blocked in (0, count):
        return rows.withColumn("judged", F.lit("block" if count and blocked else "allow"))
    told = rows.withColumn("fold", F.pmod(F.col("hash"), F.lit(FOLDS)))
    for name, keys in GROUPS.items():
        told = _blocked_share(told, keys, name, blocked / count)
    told = materialise(told, "url-statistics")
    features = [*lexical_features(*[F.lit("")] * 3), *GROUPS]
    described = VectorAssembler(inputCols=features, outputCol="features").transform(told)
    chosen = materialise(
        described.where("label is not null").select("hash", "id", "label", "features").orderBy("hash", "id").limit(sample),
        "url-sample",
    )
    model = GBTClassifier(maxIter=20, maxDepth=5, seed=1).fit(chosen)
    block = vector_to_array(F.col("probability"))[1] >= 0.5
    return model.transform(described).select(*rows.columns, F.when(block, "block").otherwise("allow").alias("judged"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES, sample: int = SAMPLE) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    The verdict is the rule's, or else the learned one of :func:`learn_verdicts`.  A missing
    URL counts as an empty one, and each of several equal rows gets a row of its own.
    """
    rows = materialise(describe_urls(pages, id_col, url_col, rules), "url-features")
    return learn_verdicts(rows, sample).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict")
    )


def judge_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every URL of ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages", ("page_id", "url")))
