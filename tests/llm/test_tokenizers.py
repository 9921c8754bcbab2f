"""Token counts and SentencePiece ids against the public libraries."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from tradepanel.llm.sentencepiece_codec import Codec, decode, encode, encode_documents_job, read_pieces
from tradepanel.llm.token_counts import Counter, count_tokens, read_byte_tokenizer
from tradepanel.sources.tables import read_table

# Invented strings of the characters that tokenizers treat in special ways.
SYMBOLS = "asterdvlm'' \n\t.0é<|Ⅷ　漢𝕏▁ "


@pytest.fixture(scope="module")
def strings() -> list[str]:
    pick = random.Random(5)
    made = ["".join(pick.choice(SYMBOLS) for _ in range(pick.randrange(16))) for _ in range(3000)]
    # Two words of a regular pattern, each the mirror of the other, that weak hashes take for equal.
    regular = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    return [*made, regular, regular.translate(str.maketrans("ab", "ba")), "", "don't we'll 'sre !'s", "a<|endoftext|> b", "  x   y  ", "q" * 3000, " " * 70 + "a"]


def test_counts_equal_the_library(tokenizers, strings):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(strings, add_special_tokens=False)]
    assert Counter(*read_byte_tokenizer(path)).count(strings).tolist() == expected


def test_ids_equal_the_library_and_decode_to_the_text(tokenizers, strings):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    codec = Codec(read_pieces(path))
    ids, bounds = codec.encode(strings)
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == sentencepiece.SentencePieceProcessor(model_file=path).encode(strings)
    assert codec.decode(pa.array(found)).to_pylist() == [s.replace("▁", " ") for s in strings]


def test_odd_rows(spark, odd_docs, tokenizers):
    counted = count_tokens(odd_docs, os.path.join(tokenizers, "byte_bpe_50k.json")).collect()
    assert len(counted) == odd_docs.count()
    assert {(r.n_bytes, r.n_tokens, r.over_limit) for r in counted if r.doc_id in (0, 1)} == {(0, 0, False)}
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    back = decode(encode(odd_docs, model), model)
    assert sorted(r.text for r in back.collect()) == sorted(r.text or "" for r in odd_docs.collect())
    assert encode(odd_docs.limit(0), model).count() == 0
    assert count_tokens(odd_docs.limit(0), os.path.join(tokenizers, "byte_bpe_50k.json")).count() == 0


def test_documents_are_encoded_and_decoded(spark, small_tables):
    rows = {r["doc_id"]: r for r in encode_documents_job(spark, small_tables).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, small_tables, "documents").collect()}
    assert {i: r["text"] for i, r in rows.items()} == texts
    assert all(len(r["token_ids"]) == r["n_tokens"] for r in rows.values())
