"""The backoff model against its definition on a small made-up corpus."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from rollcast.llm import katz


def tokens(text):
    return [*(text or "").lower().split(), "</end>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(40)], k=rng.randrange(0, 60))) for _ in range(200)]


def definition(train):
    """Probability of any word after any history, from plain counts."""
    words, pairs = Counter(t for x in train for t in tokens(x)), Counter()
    for x in train:
        pairs.update(zip(["</end>", *tokens(x)], tokens(x)))
    discounts = katz.good_turing(Counter(pairs.values()))
    weight = sum(words.values()) + len(words) + 1
    unigram = lambda w: (words[w] + 1) / weight
    after = {}
    for (h, w), r in pairs.items():
        after.setdefault(h, {})[w] = r

    def probability(h, w):
        seen = after.get(h)
        if not seen:
            return unigram(w)
        count, mass = sum(seen.values()), sum(r * discounts[min(r, 6)] for r in seen.values())
        count += count - mass < 1e-9
        if w in seen:
            return discounts[min(seen[w], 6)] * seen[w] / count
        return (count - mass) / count / (1 - sum(map(unigram, seen))) * unigram(w)

    return words, probability


@pytest.mark.parametrize("vocabulary,frequent,bucket", [(1000, 5, 300), (12, 20, 500), (0, 20, 400), (1000, 0, 10**6)])
def test_scores_follow_the_definition(spark, texts, vocabulary, frequent, bucket):
    train, held = texts[:150], texts[150:] + [None, "", "unseen words w1", "W1 w1 " * 20000]
    frame = lambda rows: spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(rows)], "doc_id long, text string, score double")
    model, words, pairs = katz.fit(frame(train).repartition(3), vocabulary=vocabulary, frequent_pairs=frequent, bucket_tokens=bucket)
    counts, probability = definition(train)
    total, types = sum(counts.values()), len(counts)
    assert (model.total, model.types) == (total, types)
    # After every history the probabilities of all words, with one for unseen ones, add up to one.
    assert all(math.isclose(sum(probability(h, w) for w in [*counts, "unseen"]), 1) for h in [*counts, "unseen"])

    got = {r.doc_id: r for r in katz.score(frame(held), model, words, pairs).collect()}
    assert len(got) == len(held)
    for i, text in enumerate(held):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        expected = sum(n * math.log10(probability(*p)) for p, n in Counter(zip(["</end>", *own], own)).items())
        assert math.isclose(got[i].score, expected, rel_tol=1e-9)


def test_word_order_is_learned_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g h " * 5) for i in range(50)], "doc_id long, text string")
    out = katz.held_out_scores(docs, katz.F.col("doc_id") % 7 == 2).collect()
    assert len(out) == 50 and all(r.score > r.base_score / 2 for r in out) and {r.held_out for r in out} == {True, False}
    assert katz.held_out_scores(docs.limit(0), katz.F.col("doc_id") % 7 == 2).count() == 0
    assert katz.held_out_scores(docs, katz.F.lit(True)).count() == 50


def test_packed_numbers_come_back_and_take_few_bytes():
    rng = np.random.default_rng(3)
    hashes, small = rng.integers(-1 << 63, 0, 1000), rng.integers(0, 1 << 16, 9000)
    mixed = rng.permutation(np.concatenate([hashes, small]))
    ends = np.array([-1 << 63, (1 << 63) - 1])
    for values in (mixed, np.sort(mixed), ends, ends[::-1], small[:1], small[:0], rng.random(9).view(np.int64)):
        assert np.array_equal(katz.unpack(katz.pack(values)), values)
    # Hashes cost eight bytes, small numbers two and telling them apart a bit each; ascending numbers cost their steps.
    assert len(katz.pack(mixed)) < 1.02 * (8 * 1000 + 2 * 9000 + 10000 / 8)
    assert len(katz.pack(np.sort(small))) < 9000
