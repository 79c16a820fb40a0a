"""Language identification with hyperdimensional profiles of letter n-grams.

Every letter has a random vector of +1 and -1.  A trigram is bound as the product of its letters' vectors, the first
permuted twice and the second once, so order counts.  A language prototype bundles (adds) the trigram vectors of its
training documents; a document is compared with the prototypes by cosine.

A document's vector is the sum of its trigrams' vectors, so its inner product with a prototype is the sum of theirs.
These are computed once for all trigrams and sent to the tasks, which look them up; the documents' long vectors are never
written out.  Bound vectors are nearly orthogonal, so a document's length follows from its trigram counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rollcast.llm.text import bound_batches, drawn, map_batches, slices

DIMENSIONS = 4096
TRAINING_DOCS = 2000
UNDETERMINED = "und"
SYMBOLS = 64


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of every code point: 0 between words, 1 to 26 for a to z, and 27 to 63 shared by all other letters."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))


def trigram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams of each document: their number, codes and counts.  Gaps between words count as one symbol."""
    numbers, codes, counts = [], [], []
    table = _symbols()
    for text in texts.to_pylist():
        points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        found = table[points]
        found = found[np.concatenate([[True], (found[1:] > 0) | (found[:-1] > 0)])].astype(np.int32)
        code = (found[:-2] * SYMBOLS + found[1:-1]) * SYMBOLS + found[2:]
        code.sort()
        edges = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else code
        numbers.append(len(edges))
        codes.append(code[edges])
        counts.append(np.diff(np.append(edges, len(code))))
    return np.array(numbers, np.int64), np.concatenate(codes), np.concatenate(counts)


def bound_vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram code."""
    letters = _letter_vectors()
    first, second, third = codes // SYMBOLS ** 2, codes // SYMBOLS % SYMBOLS, codes % SYMBOLS
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def _bundle(table: pa.Table) -> pa.Table:
    total = np.zeros(SYMBOLS ** 3)
    for chunk in table.column("text").chunks:
        for _, texts in slices(chunk):
            numbers, codes, counts = trigram_counts(texts)
            doc = np.repeat(np.arange(len(numbers)), numbers)
            length = np.sqrt(np.bincount(doc, counts.astype(float) ** 2, len(numbers)))
            np.add.at(total, codes, counts / length[doc])
    used = np.flatnonzero(total)
    prototype = np.zeros(DIMENSIONS)
    for part in np.array_split(used, len(used) // 4096 + 1):
        prototype += total[part] @ bound_vectors(part)
    return pa.table({"lang": table.column("lang")[:1], "prototype": pa.array([prototype.tobytes()], pa.binary())})


@dataclass
class LanguageProfiles:
    """Learned languages and, for every trigram, its inner product with each unit-length prototype."""

    languages: list[str]
    products: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language with the highest cosine and that cosine (0 to 1); ``und`` and 0 without any letter."""
        names, scores = [], []
        for _, part in slices(texts):
            numbers, codes, counts = trigram_counts(part)
            name, score = np.full(len(part), UNDETERMINED, object), np.zeros(len(part))
            some = np.flatnonzero(numbers)
            if len(some) and self.languages:
                starts = (np.cumsum(numbers) - numbers)[some]
                dots = np.add.reduceat(self.products[codes] * counts[:, None].astype(np.float32), starts, axis=0)
                length = np.sqrt(np.add.reduceat(counts.astype(float) ** 2, starts) * DIMENSIONS)
                best = dots.argmax(axis=1)
                name[some] = np.array(self.languages, object)[best]
                score[some] = np.clip(dots[np.arange(len(some)), best] / length, 0, 1)
            names.extend(name)
            scores.append(score)
        return names, np.concatenate([np.zeros(0), *scores])


def fit_profiles(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageProfiles:
    """Learn a prototype for each non-null ``lang`` from its ``text``.

    ``docs_per_language`` bounds the sample: of a larger language about so many documents are taken, chosen by a hash
    of id and text.  Only one prototype a language comes to the driver.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    share = labelled.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("__share"))
    sample = drawn(labelled.join(F.broadcast(share), "lang"), F.col("__share"))
    rows = sample.select("lang", "text").groupBy("lang").applyInArrow(_bundle, "lang string, prototype binary").collect()
    rows = sorted((r.lang, np.frombuffer(r.prototype)) for r in rows if any(np.frombuffer(r.prototype)))
    letters = _letter_vectors()
    pairs = (np.roll(letters, 2, axis=1)[:, None] * np.roll(letters, 1, axis=1)[None]).reshape(-1, DIMENSIONS)
    products = np.zeros((SYMBOLS ** 3, len(rows)), np.float32)
    for k, (_, prototype) in enumerate(rows):
        unit = (prototype / np.linalg.norm(prototype)).astype(np.float32)
        products[:, k] = (pairs @ (letters * unit).T).ravel()
    return LanguageProfiles([name for name, _ in rows], products)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of columns of these names; one row per input row.

    A NULL text, or one without a letter, is ``und`` with score 0; of equal cosines the first language by name wins.
    """
    bound_batches(docs.sparkSession)
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = shared.value.predict(batch.column(batch.schema.names.index(text_col)))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                          [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return map_batches(kept, run, StructType([*kept.schema, *added]))
