"""Token files against the tokenizer library on whole texts, and keyed access."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcast.llm import token_files as tf

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(VOCABULARY)
WHOLE.encode_special_tokens = True
with open(VOCABULARY, encoding="utf-8") as file:
    ENCODER = tf.WordEncoder(file.read(), 2)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aAéÉößʼnİ'sΣ1.& \n\t\x01\x1c ́<|endoftx>日-", max_size=40), min_size=1, max_size=5))
def test_word_by_word_equals_whole_text(texts):
    counts, ids = ENCODER.encode(pa.array(texts, pa.string()))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [WHOLE.encode(t, add_special_tokens=False).ids + [2] for t in texts]


def test_known_words_are_not_encoded_again(monkeypatch):
    calls, encode_words = [], tf._encode_words
    monkeypatch.setattr(tf, "_encode_words", lambda t, words: calls.append(len(words)) or encode_words(t, words))
    monkeypatch.setattr(tf, "HELD_WORDS", 1000)
    encode = tf._word_ids.__wrapped__(WHOLE.to_str())
    words = [f"{i}th" for i in range(1000)]
    for batch, encoded in ((words[:600], 600), (words[300:], 1000), (words, 2000), (words[::-1], 3000)):
        begins, sizes, flat = encode(batch)
        assert [flat[b:b + n].tolist() for b, n in zip(begins, sizes)] == [
            WHOLE.encode(w, add_special_tokens=False).ids for w in batch]
        assert sum(calls) == encoded
    assert len(calls) < 20


def test_accented_words_need_the_model_alone(monkeypatch):
    calls, encode_words = [], tf._encode_words
    monkeypatch.setattr(tf, "_encode_words", lambda t, words: calls.extend(words) or encode_words(t, words))
    words = ["größe", "élève", "señor", "naïve", tf.LETTERS, "plain", "Élève", "ʼn"]
    begins, sizes, flat = tf._word_ids.__wrapped__(WHOLE.to_str())(words)
    assert [flat[b:b + n].tolist() for b, n in zip(begins, sizes)] == [
        WHOLE.encode(w, add_special_tokens=False).ids for w in words]
    assert sorted(calls) == sorted(["Élève", "ʼn"])


@settings(max_examples=50, deadline=None)
@given(st.integers(0, 3000), st.integers(0, 1 << 30))
def test_hash_is_minimal_and_perfect(n, seed):
    ids = np.random.default_rng(seed).integers(-1 << 62, 1 << 62, n)
    keys = tf.key_hashes(np.unique(ids), np.zeros(len(np.unique(ids)), np.int64))
    slots = tf.find_slots(keys, tf.build_hash(keys), len(keys)) if len(keys) else np.zeros(0)
    assert sorted(slots) == list(range(len(keys)))


def test_files(spark, tmp_path):
    """Made-up rows: ids that repeat, a missing id, NULL, empty and very long texts, over many small shards."""
    texts = [f"Word number {i}, it's number {i % 7}" for i in range(300)] + [None, "", "long word " * 30000]
    rows = [(i * 7 - 900, t) for i, t in enumerate(texts)] + [(-900, "again")] * 40 + [(None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(4)
    path = str(tmp_path / "ids")
    tf.write_token_files(docs, path, VOCABULARY, shard_ids=100)
    assert spark.read.parquet(path).count() > 20
    got = sorted(tf.document_checksums(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()

    def expected(text):
        ids = WHOLE.encode(text or "", add_special_tokens=False).ids + [2]
        return len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())

    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in got) == sorted((i or 0, *expected(t)) for i, t in rows)
    found = {r.doc_id: r.ids for r in tf.read_documents(spark, path, [-893, -892, 500]).collect()}
    assert found == {i: WHOLE.encode(t, add_special_tokens=False).ids + [2] for i, t in rows if i in (-893, 500)}
    assert list(found) == [-893, 500]
    tf.write_token_files(docs.limit(0), str(tmp_path / "none"), VOCABULARY)
    assert tf.document_checksums(spark, str(tmp_path / "none")).count() == 0
