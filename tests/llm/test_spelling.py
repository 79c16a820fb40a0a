"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rollcast.llm import spelling as sp


def near(a, b):
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def brute_force(counts, times):
    out, forms = {}, {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        best = others[0] if others and -others[0][0] >= times * n else (None, None)
        forms[word] = best[1]
        out[word] = (n, len(others), best[1], None if best[0] is None else -best[0])
    for word in out:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (*out[word], root)
    return out


def made_up_counts(alphabet, seed, size):
    """Made-up words over few letters, so that many are near, with counts of all sizes and many ties."""
    rng = random.Random(seed)
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 11))) for _ in range(size)}
    words |= {w[:i] + w[i + 1:] for w in list(words)[::5] for i in range(len(w)) if len(w) > 1}
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500}
    return {w: 10 ** rng.randint(0, 4) + rng.randint(0, 1) for w in sorted(words)}


@pytest.mark.parametrize("alphabet,seed,bucket,part", [("ab", 1, 100_000, 20_000), ("abé", 2, 300, 17), ("abcdefgh", 3, 900, 100)])
def test_variants_equal_brute_force(spark, alphabet, seed, bucket, part, monkeypatch):
    monkeypatch.setattr(sp, "BUCKET_WORDS", bucket)
    monkeypatch.setattr(sp, "SLICE_WORDS", part)
    counts = made_up_counts(alphabet, seed, 500)
    words = spark.createDataFrame([(*r, "z") for r in [*counts.items(), (None, 5), ("", 5)]], "word string, n long, root string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in sp.spelling_variants(words, times=10).collect()}
    assert got == brute_force(counts, 10)


def test_runs_of_letters(spark):
    # Made-up text with signs between letters, upper case in and beyond ASCII, and a letter outside the range.
    rows = [(1, "Wonderful, wonderFUL ÉCOLIERE écoliere short naïveté9 abcdefgŁhijklmn ×÷abcdef"), (2, None), (3, "")]
    runs = sp.letter_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]{7,}", rows[0][1])]
    assert sorted(r.word for r in runs.collect()) == sorted(expected)
    assert {r.word: r.n for r in sp.frequent_words(runs).collect()} == {w: n for w, n in Counter(expected).items() if n > 1}


def test_no_words(spark):
    assert sp.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
