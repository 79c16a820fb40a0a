"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from rollcast.llm import near_duplicates as nd


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows if i is not None}
    name = {i: i for i in sets}

    def top(i):
        while name[i] != i:
            i = name[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                name[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: groups of edited copies, exact copies, short, empty, NULL and very long texts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    out = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 120, 400]))]
        for _ in range(rng.choice([1, 3, 20])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    out += ["", None, " \n", "one two", "One TWO", "one", "é É", "é é", "long word " * 20000, "x" * 100000]
    order = list(range(len(out)))
    rng.shuffle(order)
    return [(i * 3, out[k]) for i, k in enumerate(order)] + [(None, "no id here at all")]


@pytest.mark.parametrize("size,block", [(4, 256), (5, 4)])
def test_groups_equal_brute_force(spark, rows, size, block, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCS", block)
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], "doc_id long, text string, component string, band string")
    got = nd.near_duplicates(docs.repartition(5), size, 80).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == brute_force(rows, size, 80)
    assert all(r.kept == (r.component_id == r.doc_id) for r in got if r.doc_id is not None)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    left = nd.without_near_duplicates(docs)
    assert left.columns == docs.columns
    expected = {i for i, (_, c) in brute_force(rows, 5, 80).items() if i == c}
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(expected)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(docs).count() == 0
    assert nd.without_near_duplicates(docs).count() == 0
