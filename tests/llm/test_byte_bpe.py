"""Ids equal those of the tokenizer library on whole texts, and decoding returns the bytes."""

from __future__ import annotations

import hashlib
import os

import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcast.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab 'sé1$\n\t　-", max_size=300), st.integers(3, 40), st.integers(2, 20))
def test_pieces_hold_whole_pre_tokens(text, chunk, overlap):
    pattern = regex.compile(byte_bpe.PATTERN)
    pieces = byte_bpe.stitched_pieces(text, pattern, chunk, overlap)
    assert "".join(pieces) == text
    assert [t for p in pieces for t in pattern.findall(p)] == pattern.findall(text)


def test_ids_and_round_trip(spark):
    """Made-up odd texts: NULL, empty, special-token strings, very long words and white space."""
    texts = [None, "", "<|endoftext|> it's 12345 ", "é" * 70000, "word  \n\n next " * 20000, " " * 70000 + "x", "日本語"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(1, "again", "x")],
                                 "doc_id long, text string, ids string")
    whole = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS),
                              special_tokens={})
    expected = sorted((i, whole.encode_ordinary(t or "")) for i, t in [*enumerate(texts), (1, "again")])
    encoded = byte_bpe.encode_documents(docs, RANKS)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == expected
    decoded = sorted((r.doc_id, bytes(r.text_bytes).decode()) for r in byte_bpe.decode_documents(encoded, RANKS).collect())
    assert decoded == sorted((i, t or "") for i, t in [*enumerate(texts), (1, "again")])
    digests = sorted(byte_bpe.round_trip_digests(docs, RANKS).collect())
    assert [(r.n_tokens, r.ids_sha256) for r in digests] == [
        (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        for _, ids in sorted(expected, key=lambda x: (x[0], len(x[1])))]
    assert byte_bpe.round_trip_digests(docs.limit(0), RANKS).count() == 0
