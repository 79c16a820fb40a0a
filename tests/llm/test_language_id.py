"""Held-out accuracy on made-up languages, and defined results for odd texts."""

from __future__ import annotations

import random

import numpy as np

from rollcast.llm import language_id as li


def made_up(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(words))


SYLLABLES = {"aa": ["tha", "ing", "er", "ou"], "bb": ["ción", "os", "ña", "ue"], "cc": ["sch", "en", "ü", "ung"]}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(5)
    rows = [(made_up(rng, s, rng.randrange(5, 60)), lang, 1.0) for lang, s in SYLLABLES.items() for _ in range(150)]
    rng.shuffle(rows)
    schema = "text string, lang string, score double"
    train = rows[:300] + [(None, "aa", 1.0), ("thing", None, 1.0), ("123", "dd", 1.0)]
    profiles = li.fit_profiles(spark.createDataFrame(train, schema), 60)
    assert profiles.languages == ["aa", "bb", "cc"]
    out = li.identify_languages(spark.createDataFrame(rows[300:], schema), profiles).collect()
    assert np.mean([r.lang == r.lang_pred for r in out]) > 0.98 and all(0 < r.score <= 1 for r in out)
    odd = [(None, None, 1.0), ("", None, 1.0), ("12 &", None, 1.0), ("thing " * 50000, None, 1.0), ("x", None, 1.0)]
    out = {(r.text or "-")[:5]: r.lang_pred for r in
           li.identify_languages(spark.createDataFrame(odd, schema), profiles).collect()}
    assert out["thing"] == "aa" and out["-"] == out["12 &"] == "und" and out["x"] in profiles.languages
    assert li.identify_languages(spark.createDataFrame([], schema), profiles).count() == 0
    nothing = li.fit_profiles(spark.createDataFrame([], schema))
    assert li.identify_languages(spark.createDataFrame(odd, schema), nothing).where("lang_pred = 'und'").count() == 5


def test_languages_of_repeated_texts_are_learned(spark):
    """Every language has one text, made up for the test, under 60 ids."""
    rows = [(k * 100 + i, f"{chr(97 + k) * 3} {chr(98 + k) * 4} words", f"l{k}") for k in range(8) for i in range(60)]
    profiles = li.fit_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)
    assert profiles.languages == [f"l{k}" for k in range(8)]


def test_cosine_equals_written_out_vectors():
    import pyarrow as pa

    texts = pa.array(["thing thou", "ción ño"])
    rng = np.random.default_rng(0)
    prototype = rng.normal(size=li.DIMENSIONS)
    prototype /= np.linalg.norm(prototype)
    codes = np.arange(li.SYMBOLS ** 3)
    numbers, used, counts = li.trigram_counts(texts)
    products = np.zeros((len(codes), 1), np.float32)
    products[used, 0] = li.bound_vectors(used) @ prototype
    starts = np.cumsum(numbers) - numbers
    vectors = np.add.reduceat(li.bound_vectors(used) * counts[:, None], starts, axis=0)
    cosines = vectors @ prototype / np.linalg.norm(vectors, axis=1)
    _, scores = li.LanguageProfiles(["aa"], products).predict(texts)
    assert np.allclose(scores, np.clip(cosines, 0, 1), atol=0.05)
