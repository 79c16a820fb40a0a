"""Learned insults, clause marks and held-out scores on texts made up for these tests."""

from __future__ import annotations

import random

from rollcast.llm.toxicity import Grammar, fit_grammar, score_toxicity


def test_clauses_are_marked_not_words():
    grammar = Grammar(frozenset({"zork"}), frozenset({"blarg"}))
    assert grammar.clauses("A zork. You blargish thing! It is not a zork; he said zork") == [
        {"insult"}, {"addressed"}, {"negated"}, {"reported"}]
    assert grammar.clauses("I will hurt you. I never hurt you. hurt") == [{"threat"}, {"negated"}]
    assert grammar.clauses("") == grammar.clauses("zorks are fine") == []
    assert grammar.score("zork") > 0.5 > grammar.score("not a zork") > grammar.score("fine") == 0


def test_learned_grammar_on_held_out_texts(spark):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}{c}" for a in ("ta", "re", "no", "li") for b in ("mo", "su", "ka") for c in ("n", "rt", "l")]
    endings = ["ish", "en", "um", "ard", "o", "er", "ette"]

    def text(toxic):
        words = rng.choices(vocabulary, k=rng.randrange(20, 80))
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zork", "blarg" + rng.choice(endings)]))
        return " ".join(words)

    rows = [(text(i % 6 == 0), int(i % 6 == 0)) for i in range(900)]
    copied = [(" ".join(rng.sample(vocabulary, 9)) + " innocent word", 1)] * 40
    labelled = spark.createDataFrame(rows[:600] + copied + [(None, 1), ("zork", None)], "text string, toxic int")
    grammar = fit_grammar(labelled)
    assert grammar.words == {"zork"} and grammar.stems == {"blarg"}
    held = spark.createDataFrame([(*r, 0.5) for r in rows[600:]], "text string, toxic int, toxicity double")
    assert all((r.toxicity >= 0.5) == (r.toxic == 1) for r in score_toxicity(held, grammar).collect())
    odd = spark.createDataFrame([(None,), ("",), ("blargen " * 50000,)], "text string")
    assert sorted(r.toxicity >= 0.5 for r in score_toxicity(odd, grammar).collect()) == [False, False, True]
    assert score_toxicity(odd.limit(0), fit_grammar(labelled.limit(0))).count() == 0
