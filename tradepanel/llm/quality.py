"""A quality classifier that finds the passages that speak against a document.

Labels are given per document, but it is often one passage that is junk.  This is
attention-based multiple-instance learning: a text is a bag of passages of equal
length; each passage is encoded from counts of its characters and words; gated
attention weighs the passages; and the weighted sum of their encodings is scored.  The
attention is learned from the document labels alone, together with the rest.

The model has a few hundred numbers.  It is fitted by the session on a bounded
sample of labelled documents, read whole, and applied to every document in one scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.llm.batches import by_bytes, run_hashes, text_bytes
from tradepanel.llm.storage import map_batches
from tradepanel.sources.tables import read_table

PASSAGE_BYTES = 512
#: Most labelled documents that the model is fitted on, chosen by a hash of their id.
SAMPLE = 6000
#: Scores from here on count as good; low, because only clear junk should go.
THRESHOLD = 0.3
UNITS = 16
FEATURES = 14

LOWER, UPPER, DIGIT, BLANK, LINE, PIPE, BANG, SIGN, POINT, FOREIGN, CLOSING = range(11)
KIND = np.full(256, FOREIGN, np.uint8)
KIND[:128] = POINT
for kind, symbols in (
    (LOWER, b"abcdefghijklmnopqrstuvwxyz"), (UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (DIGIT, b"0123456789"),
    (BLANK, b" \t"), (LINE, b"\n\r"), (PIPE, b"|"), (BANG, b"!?"), (SIGN, b"#$%&*@^~=+<>"), (CLOSING, b"\0"),
):
    KIND[list(symbols)] = kind


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages in a row, and where each text's passages start (one more entry).

    Every text has at least one passage.  The features are the shares of the kinds of
    characters, the share of words, of words that repeat the one before, and of
    distinct words among the words, and the length of the passage.
    """
    data, bounds = text_bytes(texts)
    sizes = np.maximum(1, -(-(np.diff(bounds) - 1) // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.repeat(bounds[:-1] - PASSAGE_BYTES * first[:-1], sizes) + PASSAGE_BYTES * np.arange(first[-1])
    lengths = np.diff(np.append(starts, len(data)))
    kind = KIND[data]
    owner = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    counts = np.bincount(owner * np.int32(11) + kind, minlength=11 * len(starts)).reshape(-1, 11)
    symbols = np.where((kind == BLANK) | (kind == LINE) | (kind == CLOSING), 0, data.astype(np.uint16) + 1)
    inside = symbols != 0
    words_at = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    hashes, of = run_hashes(symbols, words_at), owner[words_at]
    words = np.bincount(of, minlength=len(starts))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    distinct = np.unique(hashes ^ (of.astype(np.uint64) << np.uint64(40)), return_index=True)[1]
    features = np.column_stack([
        counts[:, :CLOSING] / np.maximum(lengths, 1)[:, None],
        words / np.maximum(lengths, 1),
        np.bincount(of[again], minlength=len(starts)) / np.maximum(words, 1),
        np.bincount(of[distinct], minlength=len(starts)) / np.maximum(words, 1),
        np.log1p(lengths),
    ])
    return features, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def forward(model: dict, x: np.ndarray, first: np.ndarray) -> dict:
    """Encode the passages, weigh them within their document and score the weighted sum."""
    starts, sizes = first[:-1], np.diff(first)
    h = np.tanh((x - model["mean"]) / model["scale"] @ model["encode"] + model["shift"])
    look, gate = np.tanh(h @ model["look"]), _sigmoid(h @ model["gate"])
    weight = (look * gate) @ model["weigh"]
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    bag = np.add.reduceat(weight[:, None] * h, starts)
    score = _sigmoid(bag @ model["score"] + model["bias"])
    return {"h": h, "look": look, "gate": gate, "weight": weight, "bag": bag, "score": score}


def fit(x: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = 400, rate: float = 0.02) -> dict:
    """Learn all parts of the model from document labels, by Adam on the logistic loss."""
    random = np.random.default_rng(0)
    starts, sizes, n = first[:-1], np.diff(first), len(label)
    size = x.shape[1]
    model = {
        "mean": x.mean(axis=0), "scale": x.std(axis=0) + 1e-3,
        "encode": random.normal(0, size**-0.5, (size, UNITS)), "shift": np.zeros(UNITS),
        "look": random.normal(0, UNITS**-0.5, (UNITS, UNITS)), "gate": random.normal(0, UNITS**-0.5, (UNITS, UNITS)),
        "weigh": random.normal(0, UNITS**-0.5, UNITS), "score": np.zeros(UNITS), "bias": np.zeros(1),
    }
    scaled = (x - model["mean"]) / model["scale"]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.items() if k not in ("mean", "scale")}
    for step in range(1, steps + 1):
        at = forward(model, x, first)
        h, look, gate, weight = at["h"], at["look"], at["gate"], at["weight"]
        error = (at["score"] - label) / n
        to_bag = np.repeat(error[:, None] * model["score"], sizes, axis=0)
        pull = (h * to_bag).sum(axis=1)
        pull = weight * (pull - np.repeat(np.add.reduceat(weight * pull, starts), sizes))
        gated = pull[:, None] * model["weigh"]
        to_look, to_gate = gated * gate * (1 - look**2), gated * look * gate * (1 - gate)
        to_h = (weight[:, None] * to_bag + to_look @ model["look"].T + to_gate @ model["gate"].T) * (1 - h**2)
        slopes = {
            "encode": scaled.T @ to_h, "shift": to_h.sum(axis=0), "look": h.T @ to_look, "gate": h.T @ to_gate,
            "weigh": (look * gate).T @ pull, "score": at["bag"].T @ error, "bias": error.sum(keepdims=True),
        }
        for name, slope in slopes.items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            model[name] = model[name] - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample: int = SAMPLE,
) -> dict | None:
    """Fit the model on at most ``sample`` labelled documents; ``None`` if none has a label."""
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(sample)
    )
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")

    def run(batches):
        for batch in by_bytes(batches, "text"):
            features, first = passages(batch.column("text"))
            bags = [features[a:b].ravel() for a, b in zip(first, first[1:])]
            ids = batch.column("_id").cast(pa.string())
            yield pa.RecordBatch.from_arrays([ids, batch.column("_label"), pa.array(bags)], ["id", "label", "x"])

    found = sorted(map(tuple, map_batches(rows, run, "id string, label double, x array<double>").collect()))
    if not found:
        return None
    bags = [np.array(x).reshape(-1, FEATURES) for _, _, x in found]
    first = np.concatenate([[0], np.cumsum([len(bag) for bag in bags])])
    return fit(np.concatenate(bags), first, np.array([label for _, label, _ in found]))


def score(docs: DataFrame, model: dict | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; higher means better.

    A missing text is scored as an empty one.  Without a model all texts score
    0.5.  An existing column ``score_col`` is replaced.
    """
    rest = docs.drop(score_col)
    if model is None:
        return rest.withColumn(score_col, F.lit(0.5))
    schema = T.StructType([*rest.schema, T.StructField(score_col, T.DoubleType())])

    def run(batches):
        for batch in by_bytes(batches, text_col):
            scores = forward(model, *passages(batch.column(text_col)))["score"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    return map_batches(rest, run, schema)


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by their id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for ``documents``, learned from ``labels``."""
    documents = read_table(spark, tables_dir, "documents", ("doc_id", "text")).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", ("doc_id", "quality")).where(~is_held_out())
    return score(documents, train(documents, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
