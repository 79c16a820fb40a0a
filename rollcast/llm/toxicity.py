"""Toxicity by a weighted finite-state grammar over clauses.

A lexical transducer turns words into symbols: insults (learned from labelled texts, as words or as stems with open
endings), threat verbs, people addressed, negations and reporting verbs.  Four small transducers are composed into one
table that reads the symbols of a clause and marks each insult as plain, addressed, negated or reported, and each
addressed threat.  Every mark has a weight, also learned; a text's score combines its matched clauses.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rollcast.llm.text import bound_batches, drawn, map_batches

TRAINING_DOCS = 10_000
NEGATION_REACH = 3
SHORTEST_STEM, LONGEST_STEM = 4, 8
LEAST_CONTEXTS = 4

# English, German, French and Spanish words of each class that the grammar knows without labels.
THREATS = {"kill", "hurt", "destroy", "murder", "töten", "umbringen", "tuer", "tuerai", "matar", "mataré"}
TARGETS = {"you", "your", "he", "she", "they", "du", "dich", "ihr", "euch", "tu", "toi", "vous", "usted", "te", "ustedes"}
NEGATIONS = {"not", "never", "isn", "aren", "nicht", "kein", "keine", "pas", "jamais", "nunca", "tampoco"}
REPORTS = {"said", "says", "called", "wrote", "sagte", "nannte", "schrieb", "dit", "écrit", "dijo", "escribió", "llamó"}

#: Chance that a clause with this mark makes a text toxic, and how many texts that belief is worth while learning.
PRIOR = {"insult": 0.9, "addressed": 0.95, "negated": 0.4, "reported": 0.4, "threat": 0.9}
PRIOR_TEXTS = 4.0

_TOKENS = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_ENDS = frozenset(".!?;:\n")
SYMBOLS = ("insult", "threat", "target", "negation", "report", "other", "end",
           "addressed", "negated", "reported", "threatened")


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, symbol) to (state, symbol written); a symbol without an arc is copied and keeps the state."""

    arcs: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))


def compose(parts: list[Transducer]) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]]:
    """One table for a chain of transducers, each reading what the one before it writes, from the all-zero state."""
    start = (0,) * len(parts)
    table, todo, seen = {}, [start], {start}
    while todo:
        states = todo.pop()
        for symbol in SYMBOLS[:7]:
            written, after = symbol, []
            for part, state in zip(parts, states):
                state, written = part.step(state, written)
                after.append(state)
            table[states, symbol] = tuple(after), written
            if tuple(after) not in seen:
                seen.add(tuple(after))
                todo.append(tuple(after))
    return table


def _clause_table():
    addressing = Transducer({(0, "target"): (1, "target"), (1, "insult"): (1, "addressed"), (1, "end"): (0, "end")})
    threatening = Transducer({(0, "threat"): (1, "threat"), (1, "target"): (0, "threatened"), (1, "end"): (0, "end")})
    negating = {}
    for left in range(NEGATION_REACH + 1):
        negating[left, "negation"] = (NEGATION_REACH, "negation")
        negating[left, "end"] = (0, "end")
        if left:
            for symbol in SYMBOLS:
                negating.setdefault((left, symbol), (left - 1, symbol))
            for symbol in ("insult", "addressed", "threatened"):
                negating[left, symbol] = (left - 1, "negated")
    reporting = {(0, "report"): (1, "report"), (1, "end"): (0, "end")}
    reporting |= {(1, mark): (1, "reported") for mark in ("insult", "addressed", "threatened")}
    return compose([addressing, threatening, Transducer(negating), Transducer(reporting)])


CLAUSES = _clause_table()
MARKS = {"insult": "insult", "addressed": "addressed", "negated": "negated", "reported": "reported",
         "threatened": "threat"}


@dataclass
class Grammar:
    """Learned insults (whole words, and stems that any ending may follow), mark weights and the score without a mark."""

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    weights: dict[str, float] = field(default_factory=lambda: dict(PRIOR))
    base: float = 0.0

    def __post_init__(self):
        self.lengths = sorted({len(s) for s in self.stems})
        self.known = {w: name for name, group in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS),
                                                  ("threat", THREATS), ("insult", self.words)) for w in group}
        # A text without any of these has no mark; this linear-time search spares it the walk.
        self.hint = "|".join(map(re.escape, sorted(self.words | self.stems | THREATS)))

    def symbol(self, word: str) -> str:
        if word in _ENDS:
            return "end"
        found = self.known.get(word)
        if found is None:
            found = "insult" if any(word[:n] in self.stems for n in self.lengths) else "other"
        return found

    def clauses(self, text: str) -> list[set[str]]:
        """The marks of each clause that has any."""
        state, out, marks = (0,) * 4, [], set()
        for token in _TOKENS.findall(text.lower()):
            state, written = CLAUSES[state, self.symbol(token)]
            if written in MARKS:
                marks.add(MARKS[written])
            elif written == "end" and marks:
                out.append(marks)
                marks = set()
        return [*out, marks] if marks else out

    def score(self, text: str) -> float:
        clean = 1 - self.base
        for marks in self.clauses(text):
            clean *= 1 - max(self.weights[m] for m in marks)
        return 1 - clean

    def scores(self, texts: pa.Array) -> list[float]:
        texts = pc.fill_null(texts, "")
        hinted = pc.match_substring_regex(texts, self.hint, ignore_case=True).to_pylist()
        return [self.score(texts[i].as_py()) if hit else self.base for i, hit in enumerate(hinted)]


def _contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Distinct (word, next word) pairs on either side, so that copied passages count once."""
    rows = set()
    for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
        words = [w for w in _TOKENS.findall(text.lower()) if w not in _ENDS]
        rows.update(zip(words, [*words[1:], ""], [toxic] * len(words)))
    words, following, toxic = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(following, pa.string()),
                                       pa.array(toxic, pa.int32())], ["word", "next", "toxic"])


def choose_insults(words: dict[str, tuple[int, int]], stems: dict[str, tuple[int, int, int]], share: float
                   ) -> tuple[set[str], set[str]]:
    """Words and stems that occur in toxic texts far too often for chance.

    ``words`` has toxic and clean contexts, ``stems`` also the number of different words; ``share`` is the toxic share
    of all contexts.  A stem is taken where many words share it, and then as the longest beginning common to them.
    """
    candidates = len(words) + len(stems)

    def telling(toxic: int, clean: int) -> bool:
        chance = (toxic + clean) * math.log(toxic + clean) - toxic * math.log(toxic / share)
        chance -= clean * math.log(clean / (1 - share)) if clean else 0
        return toxic >= 0.9 * (toxic + clean) and chance + math.log(candidates) < math.log(0.01)

    chosen = {w for w, (toxic, clean) in words.items() if toxic >= LEAST_CONTEXTS and telling(toxic, clean)}
    good = {s: toxic for s, (toxic, clean, forms) in stems.items() if forms >= 5 and telling(toxic, clean)}
    longer = Counter()
    for stem, toxic in good.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], toxic)
    # A stem whose one continuation covers it says no more than that continuation.
    good = {s for s, toxic in good.items() if longer[s] < 0.95 * toxic}
    good = {s for s in good if not any(s[:n] in good for n in range(SHORTEST_STEM, len(s)))}
    return {w for w in chosen if not any(w[:n] in good for n in range(SHORTEST_STEM, len(w) + 1))}, good


def fit_grammar(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> Grammar:
    """Learn insults and weights from ``text`` and ``toxic`` (0 or 1); rows with a NULL in either are left out.

    ``training_docs`` bounds the sample: of more rows about so many are taken, chosen by a hash of id and text.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("text IS NOT NULL AND toxic IN (0, 1)")
    sample = drawn(labelled, min(1.0, training_docs / max(1, labelled.count()))).select("text", F.col("toxic").cast("int"))

    pairs = map_batches(sample, _contexts, "word string, next string, toxic int").distinct()
    words = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    words = words.persist()
    total = words.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0] or not total[1]:
        return Grammar()
    lengths = F.sequence(F.lit(SHORTEST_STEM), F.least(F.lit(LONGEST_STEM), F.length("word")))
    stems = words.where(F.length("word") >= SHORTEST_STEM).select(
        F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"), "toxic", "clean")
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                      F.count("*").alias("forms"))
    rare = f"toxic >= {LEAST_CONTEXTS} AND toxic >= 0.9 * (toxic + clean)"
    found, stems = words.where(rare).collect(), stems.where(rare).collect()
    words.unpersist()
    insults = choose_insults({r.word: (r.toxic, r.clean) for r in found},
                             {r.stem: (r.toxic, r.clean, r.forms) for r in stems}, total[0] / (total[0] + total[1]))
    grammar = Grammar(frozenset(insults[0]), frozenset(insults[1]))

    def strongest(batch: pa.RecordBatch) -> pa.RecordBatch:
        marks = []
        for text in batch.column("text").to_pylist():
            found = set().union(*grammar.clauses(text))
            marks.append(max(found, key=lambda m: (PRIOR[m], m), default="none"))
        return pa.RecordBatch.from_arrays([pa.array(marks, pa.string()), batch.column("toxic")], ["mark", "toxic"])

    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for r in map_batches(sample, strongest, "mark string, toxic int").groupBy("mark", "toxic").count().collect():
        seen[r.mark][r.toxic] += r["count"]
    weights = {m: (PRIOR_TEXTS * p + seen[m][1]) / (PRIOR_TEXTS + sum(seen[m])) for m, p in PRIOR.items()}
    clean, toxic = seen["none"]
    return Grammar(grammar.words, grammar.stems, weights, min(0.49, toxic / max(1, clean + toxic)))


def score_toxicity(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) in place of a column of that name; one row per input row.

    A text without a matched clause, also a NULL or empty one, gets the share of toxic texts among such texts.
    """
    bound_batches(docs.sparkSession)
    kept = docs.drop("toxicity")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = grammar.scores(batch.column(batch.schema.names.index(text_col)))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                          [*batch.schema.names, "toxicity"])

    return map_batches(kept, run, StructType([*kept.schema, StructField("toxicity", DoubleType())]))
