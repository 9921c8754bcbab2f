"""SentencePiece encoding and decoding of whole texts with numpy.

The pieces of a byte-pair SentencePiece model are laid out as sorted hash keys.  A
batch of texts is cut wherever two neighbouring characters occur together in no
piece; no token can cross such a seam.  Each distinct stretch is then encoded once,
in a Viterbi search over all stretches of the same length at a time:

* the hashes of all substrings up to the longest piece are looked up in the keys;
* stretches advance together character by character; a piece may follow the best
  path to its start if the two tokens at the seam stay apart under the model's merge
  order.  Under that rule one path is left for each position, the encoding the model
  itself gives, and a vectorised maximum stores it as the back pointer.

Characters outside the model are written as their UTF-8 bytes, as the model does.
Runs of spaces are joined last, because their pieces have the lowest scores.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.llm.batches import BASE, by_bytes, mix, powers, run_hashes, run_keys, text_list
from tradepanel.llm.merges import MergeRules
from tradepanel.llm.storage import map_batches
from tradepanel.sources.tables import read_table

SPACE = "▁"


def read_pieces(path: str) -> dict:
    """The pieces of a byte-pair model with byte fallback, and the merges they imply."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [i for i in range(model.get_piece_size()) if model.is_byte(i)]
    plain = [
        i for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    text = {i: model.id_to_piece(i) for i in plain}
    runs = {len(s): i for i, s in text.items() if set(s) == {SPACE}}
    ids = {s: i for i, s in text.items() if len(s) == 1 or set(s) != {SPACE}}
    longer = sorted((s for s in ids if len(s) > 1), key=lambda s: -model.get_score(ids[s]))
    pairs: dict[tuple[int, int], int] = {}
    for rank, piece in enumerate(longer):
        for cut in range(1, len(piece)):
            if piece[:cut] in ids and piece[cut:] in ids:
                pairs[ids[piece[:cut]], ids[piece[cut:]]] = rank
    made = {}
    for rank, piece in enumerate(longer):
        parts = [ids[c] for c in piece]
        while len(parts) > 2:
            ranks = [pairs.get(pair, rank) for pair in zip(parts, parts[1:])]
            first = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[first] >= rank:
                break
            parts[first : first + 2] = [ids[longer[ranks[first]]]]
        if len(parts) == 2:
            made[ids[piece]] = (rank, *parts)
    return {"text": text, "ids": ids, "runs": runs, "bytes": byte_ids, "rules": MergeRules(pairs, made), "made": made}


class Codec:
    """Encodes and decodes batches of texts with the pieces of one model."""

    PAIR_SLOTS = 1 << 20
    WORD_SLOTS = 1 << 20
    POOL = 1 << 21

    def __init__(self, model: dict):
        self.rules, self.runs, self.byte_ids = model["rules"], model["runs"], np.array(model["bytes"], np.int32)
        # A piece that its own merges never build can't come out of an encoding.
        usable = {s: i for s, i in model["ids"].items() if len(s) == 1 or i in model["made"]}
        self.longest = max(map(len, usable))
        points = np.array([ord(c) + 1 for s in usable for c in s], np.uint32)
        starts = np.cumsum([0, *map(len, usable)])[:-1]
        keys = run_hashes(points, starts)
        order = np.argsort(keys)
        self.keys, self.piece = keys[order], np.array(list(usable.values()), np.int32)[order]
        self.maybe_key = self._bitmap(self.keys)
        together = {(s[i], s[i + 1]) for s in usable for i in range(len(s) - 1)}
        self.pairs = np.unique(np.array([(ord(a) + 1) << 21 | (ord(b) + 1) for a, b in together], np.uint64))
        self.maybe_pair = self._bitmap(mix(self.pairs))
        self.space = self.runs[1]
        self.pair_keys = np.full(self.PAIR_SLOTS, -1, np.int64)
        self.pair_apart = np.zeros(self.PAIR_SLOTS, bool)
        # Stretches that were encoded before: hash, first token in the pool, tokens.
        self.word_keys = np.zeros(self.WORD_SLOTS, np.uint64)
        self.word_at = np.zeros((self.WORD_SLOTS, 2), np.int64)
        self.pool, self.filled = np.empty(2 * self.POOL, np.int32), 0
        out = {i: s.replace(SPACE, " ").encode() for i, s in model["text"].items()}
        out |= {i: bytes([b]) for b, i in enumerate(model["bytes"])}
        self.out = pa.array([out.get(i, b"") for i in range(max(out) + 1)], pa.binary())

    @staticmethod
    def _bitmap(hashes: np.ndarray) -> np.ndarray:
        """Which low parts of a hash occur at all: a cheap first test of a probe."""
        seen = np.zeros(1 << 20, bool)
        seen[(hashes & np.uint64(0xFFFFF)).astype(np.int64)] = True
        return seen

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        some = np.flatnonzero(self.maybe_key[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
        hit = self.keys[at] == hashes[some]
        found[some[hit]] = self.piece[at[hit]]
        return found

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``MergeRules.stay_apart`` for many pairs; answers are kept in slots."""
        keys = left.astype(np.int64) << 20 | right
        slots = (mix(keys.view(np.uint64)) & np.uint64(self.PAIR_SLOTS - 1)).astype(np.int64)
        apart = self.pair_apart[slots]
        new = np.flatnonzero(self.pair_keys[slots] != keys)
        if len(new):
            fresh, where, which = np.unique(keys[new], return_index=True, return_inverse=True)
            told = np.array([self.rules.stay_apart(k >> 20, k & 0xFFFFF) for k in fresh.tolist()], bool)
            apart[new] = told[which]
            taken, winner = np.unique(slots[new[where]], return_index=True)
            self.pair_keys[taken], self.pair_apart[taken] = fresh[winner], told[winner]
        return apart

    def _search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of equal length (a row of symbols each): tokens, and how many per word."""
        n, length = words.shape
        reach = min(self.longest, length)
        with np.errstate(over="ignore"):
            sums = np.zeros((n, length + 1), np.uint64)
            np.cumsum(words.astype(np.uint64) * powers(BASE, length), axis=1, out=sums[:, 1:])
            back = powers(pow(BASE, -1, 1 << 64), length)
            # piece[size - 1][:, start]: the piece of that size that starts there.
            piece = [
                self._probe(mix((sums[:, size:] - sums[:, :-size]) * back[: length - size + 1]).ravel()).reshape(n, -1)
                for size in range(1, reach + 1)
            ]
        best = np.zeros((length + 1, n), np.int64)
        for end in range(1, length + 1):
            for size in range(1, min(reach, end) + 1):
                start = end - size
                token = piece[size - 1][:, start]
                some = np.flatnonzero(token >= 0)
                if start and len(some):
                    before = best[start][some]
                    some = some[(before > 0) & self._apart((before >> 8) - 1, token[some])]
                best[end][some] = np.maximum(best[end][some], (token[some].astype(np.int64) + 1) << 8 | size)
        if not best[length].all():
            raise ValueError("the model's pieces do not cover all of its characters")
        # Walk the back pointers of all words at once, from the last token to the first.
        tokens = np.full((n, length), -1, np.int32)
        at, rows = np.full(n, length), np.arange(n)
        while len(rows):
            step = best[at, rows]
            at = at - (step & 0xFF)
            tokens[rows, at] = (step >> 8) - 1
            rows, at = rows[at > 0], at[at > 0]
        used = tokens >= 0
        return tokens[used], used.sum(axis=1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids start (one entry more)."""
        joined = "".join([f"{SPACE}{text}\0" if text else "\0" for text in texts]).replace(" ", SPACE)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32) + np.uint32(1)
        ends = np.cumsum(np.fromiter((len(t) + 1 + bool(t) for t in texts), np.int64, len(texts)))
        both = points[:-1].astype(np.uint64) << np.uint64(21) | points[1:]
        seam = ~self.maybe_pair[(mix(both) & np.uint64(0xFFFFF)).astype(np.int64)]
        some = np.flatnonzero(~seam)
        at = np.minimum(np.searchsorted(self.pairs, both[some]), len(self.pairs) - 1)
        seam[some] = self.pairs[at] != both[some]
        seam[ends[:-1] - 1] = True
        starts = np.concatenate([[0], np.flatnonzero(seam) + 1])
        offset, counts = self._stretches(points, starts, np.diff(np.append(starts, len(points))))

        # Put the tokens of the stretches in a row; the character after each text has none.
        closing = np.zeros(len(starts), bool)
        closing[np.searchsorted(starts, ends - 1)] = True
        per = np.where(closing, 0, counts)
        total = np.concatenate([[0], np.cumsum(per)])
        ids = self.pool[np.repeat(offset - total[:-1], per) + np.arange(total[-1])]
        bounds = np.concatenate([[0], total[np.searchsorted(starts, ends - 1)]])
        return self._join_spaces(ids, bounds)

    def _stretches(self, points, starts, sizes) -> tuple[np.ndarray, np.ndarray]:
        """Where in the pool the tokens of each stretch start, and how many there are."""
        if self.filled > self.POOL:
            self.word_keys[:], self.filled = 0, 0
        hashes = run_keys(points, starts)
        slots = (hashes & np.uint64(self.WORD_SLOTS - 1)).astype(np.int64)
        at = self.word_at[slots]
        new = np.flatnonzero(self.word_keys[slots] != hashes)
        if len(new):
            fresh, where, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[where]
            told = self._encode_distinct(points, starts[first], sizes[first])
            at[new] = told[which]
            taken, winner = np.unique(slots[first], return_index=True)
            self.word_keys[taken], self.word_at[taken] = fresh[winner], told[winner]
        return at[:, 0], at[:, 1]

    def _encode_distinct(self, points, starts, sizes) -> np.ndarray:
        """Encode each stretch once and add its tokens to the pool: offset and count of each."""
        tokens, counts = [], np.zeros(len(starts), np.int64)
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            length = int(sizes[group[0]])
            if length == 1:
                symbols = points[starts[group]]
                alone = self._probe(mix(symbols.astype(np.uint64)))
                found = [
                    alone[i : i + 1] if alone[i] >= 0 else self.byte_ids[list(chr(symbols[i] - 1).encode())]
                    for i in range(len(group))
                ]
                counts[group] = [len(ids) for ids in found]
                tokens += found
                continue
            for part in np.array_split(group, -(-len(group) * length // (1 << 20))):
                found, counts[part] = self._search(points[starts[part][:, None] + np.arange(length)])
                tokens.append(found)
        joined = np.concatenate(tokens)
        if self.filled + len(joined) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.filled], np.empty(len(joined) + self.POOL, np.int32)])
        self.pool[self.filled : self.filled + len(joined)] = joined
        offset = np.empty(len(starts), np.int64)
        offset[order] = self.filled + np.cumsum(counts[order]) - counts[order]
        self.filled += len(joined)
        return np.stack([offset, counts], axis=1)

    def _join_spaces(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace runs of single spaces inside a text by the longest pieces of spaces."""
        lone = ids == self.space
        opens = lone.copy()
        opens[1:] &= ~lone[:-1]
        inner = bounds[bounds < len(ids)]
        opens[inner] = lone[inner]
        starts = np.flatnonzero(opens)
        breaks = ~lone | opens
        ends = np.append(np.flatnonzero(breaks), len(ids))
        sizes = ends[np.searchsorted(ends, starts, side="right")] - starts
        long = sizes > 1
        if not long.any():
            return ids, bounds
        ids, keep = ids.copy(), np.ones(len(ids), bool)
        for start, size in zip(starts[long].tolist(), sizes[long].tolist()):
            keep[start : start + size] = False
            at = start
            for length in sorted(self.runs, reverse=True):
                while size >= length:
                    ids[at], keep[at] = self.runs[length], True
                    at, size = at + 1, size - length
        return ids[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become U+FFFD."""
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        bounds = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(bounds, self.out.take(lists.flatten())), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)  # without the space that opens each encoding


@lru_cache(maxsize=1)
def _codec(shared) -> Codec:
    return Codec(shared.value)


def encode(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text instead of the text.

    ``model`` is the path of a SentencePiece model, read once by the session and
    sent to the tasks.  A missing or empty text has no tokens.  Other columns pass
    through unchanged, except one that is already called ``ids_col``, which the ids
    replace.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model))
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]
    schema = T.StructType([*(docs.schema[c] for c in rest), T.StructField(ids_col, T.ArrayType(T.IntegerType()))])

    def run(batches):
        codec = _codec(shared)
        for batch in by_bytes(batches, text_col):
            ids, bounds = codec.encode(text_list(batch.column(text_col)))
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), column], schema.names)

    return map_batches(docs.select(*rest, text_col), run, schema)


def decode(
    tokens: DataFrame, model: str, ids_col: str = "token_ids", text_col: str = "text", keep_ids: bool = False
) -> DataFrame:
    """The inverse of :func:`encode`; a missing list of ids becomes an empty text.

    U+2581, by which the model writes a space, comes back as a space.  The ids go unless
    ``keep_ids`` is set.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(read_pieces(model))
    rest = [c for c in tokens.columns if c != text_col and (keep_ids or c != ids_col)]
    schema = T.StructType([*(tokens.schema[c] for c in rest), T.StructField(text_col, T.StringType())])

    def run(batches):
        codec = _codec(shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = codec.decode(part.column(ids_col))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), texts], schema.names)

    return map_batches(tokens.select(*dict.fromkeys([*rest, ids_col])), run, schema)


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, token_ids, n_tokens, text)`` of ``documents`` by the model in ``TOKENIZER_DIR``.

    The text is decoded from the ids.
    """
    documents = read_table(spark, tables_dir, "documents", ("doc_id", "text"))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(documents.select("doc_id", "text"), model).withColumn("n_tokens", F.size("token_ids"))
    return decode(encoded, model, keep_ids=True)
