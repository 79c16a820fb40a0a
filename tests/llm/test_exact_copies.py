"""Groups of exact copies against a plain comparison of all texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from rollcast.llm import exact_copies as ec


def brute_force(rows):
    """Groups by the text itself, without white space."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {i: (min(group)[1], len(group), hashlib.sha256(bare.encode()).hexdigest())
            for bare, group in groups.items() for _, i in group}


def made_up_rows():
    """Made-up texts: copies with other white space, equal blocks in other orders, empty, NULL and long texts."""
    texts = ["a b c", "abc", "ab\tc\n\n", "abd", "", None, " \n\x0b", "é è", "éè", " ", "abcabc", "abc" * 7, "abc" * 7 + "x",
             "x" + "abc" * 7, "long text " * 3000, "long  text " * 3000, "long text " * 2999 + "long texT ", "𝄞𝄞 𝄞", "𝄞𝄞𝄞"]
    return [(i * 7 % 23, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block,broadcast", [(4096, 10), (2, 0), (3, 10)])
def test_groups_equal_brute_force(spark, block, broadcast, monkeypatch):
    monkeypatch.setattr(ec, "BLOCK_CHARS", block)
    monkeypatch.setattr(ec, "BROADCAST_CHECKSUMS", broadcast)
    rows = made_up_rows() if block > 2 else [r for r in made_up_rows() if len(r[1] or "") < 100]
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], "doc_id long, text string, name string, row string")
    got = ec.exact_copies(docs.repartition(4)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_texts_with_equal_checksums_stay_apart(spark, monkeypatch):
    """All blocks get the same checksum, so only their text can tell them apart."""
    real = ec.F.xxhash64
    monkeypatch.setattr(ec.F, "xxhash64", lambda *_: ec.F.lit(5).cast("long"))
    rows = made_up_rows()[:9]
    got = ec.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    monkeypatch.setattr(ec.F, "xxhash64", real)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "same"), (1, "same"), (1, "other"), (None, "other"), (None, None)]
    got = ec.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 1, 2, False), (1, 1, 2, True), (1, 1, 2, True), (1, 1, 2, True)]


def test_empty_table(spark):
    assert ec.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
