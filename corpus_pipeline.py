"""Turn raw documents into token ids for training a language model.

Each stage is a function ``(spark, docs, tables_dir)`` that returns the documents it
keeps, with their columns; the last one returns token ids instead of texts.
``run`` applies them in order and writes each result as Parquet to the shared folder,
so a restarted or interrupted job loses one stage at most.

Columns that the documents have besides their own pass through all stages.  A new column
whose name is taken gets an underscore at its end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm import decontamination, line_dedup, quality, sentencepiece_codec, simhash
from tradepanel.llm.storage import materialise, temporary_tables, unused_name
from tradepanel.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from ``labels``, takes for junk."""
    labels = read_table(spark, tables_dir, "labels", ("doc_id", "quality")).where(~quality.is_held_out())
    score = unused_name(docs, "score")
    scored = quality.score(docs, quality.train(docs, labels), score_col=score)
    return scored.where(F.col(score) >= quality.THRESHOLD).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that a source repeats on many of its documents out of the texts."""
    dropped = unused_name(docs, "dropped_lines")
    cut = line_dedup.drop_boilerplate(docs, dropped_col=dropped).drop(dropped)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return decontamination.without_items(docs, read_table(spark, tables_dir, "benchmark", ("item_id", "text")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the texts by token ids of the SentencePiece model in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = unused_name(docs, "token_ids")
    encoded = sentencepiece_codec.encode(docs, model, ids_col=ids)
    return encoded.withColumn(unused_name(docs, "n_tokens"), F.size(ids))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; of each stage only its result stays on disk."""
    docs = read_table(spark, tables_dir, "documents", ("doc_id", "text", "source", "n_chars"))
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = materialise(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}", keep=True)
    return docs
