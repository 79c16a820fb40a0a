"""Token counts against the tokenizers library's unigram model over the same pieces."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from rollcast.llm import token_counts as tc

PIECES_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PIECES = tc.read_pieces(PIECES_FILE)
UNIGRAM = Tokenizer(models.Unigram([*PIECES.scores.items(), ("<unk>", -1e4)], unk_id=len(PIECES.scores)))


def by_library(word):
    return len(UNIGRAM.encode(word).ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="thereandsingoutio", min_size=1, max_size=30), min_size=1, max_size=20, unique=True))
def test_counts_equal_library(words):
    words = sorted(tc.WORD_START + w for w in words)
    counts = tc.count_words(words, PIECES)
    assert counts.tolist() == [tc.count_word(w, PIECES) for w in words] == [by_library(w) for w in words]


def test_documents(spark):
    """Made-up texts: odd letters, NULL, empty, very long words and texts."""
    texts = ["the other thing", None, "", " \n ", "x" * 5000 + " the", "日本 é\0 ͸", "the thing " * 40000, "the other thing"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "the", 0)],
                                 "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in tc.count_tokens(docs, PIECES_FILE).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").split(" ") if w.strip()]
        assert got[i] == (len(words), sum(tc.count_word(tc.WORD_START + w, PIECES) for w in words))
    assert got[0] == got[7] and got[None] == (1, by_library(tc.WORD_START + "the"))
    assert tc.count_tokens(docs.limit(0), PIECES_FILE).count() == 0
    assert np.array_equal(tc.count_words([], PIECES), [])
