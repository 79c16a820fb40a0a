"""Groups of spelling variants: which words of a vocabulary differ by one letter, and which of them is the usual form.

Two words at distance one agree in their first half or in their last half, whichever the edit spares.  Every word is
therefore placed by both halves, and only words that share one meet in a task.  There the words are sorted, and each is
compared with all others in one descent along their common prefixes:

* a row of the edit matrix is computed once for a whole range of words that share the prefix up to it, and only the
  three cells around the diagonal are kept, as all others exceed one edit;
* a range whose row has no cell of at most one edit is skipped with all its words.

The descent takes one letter at a time for all words at once, in numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcast.llm.tables import stored

#: Words placed in one task on average, and words that descend at once within it.
BUCKET_WORDS = 100_000
SLICE_WORDS = 20_000


class SortedWords(NamedTuple):
    """Sorted, distinct words as one array of letters: each word's letters end in a 0."""

    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    shared: np.ndarray  # letters in common with the word before
    short: np.ndarray  # length class: the word has so many letters or one more; never falls


def sorted_words(words: list[str], short: np.ndarray, turned: np.ndarray) -> SortedWords:
    """``words`` that are sorted by length class, direction and letters; only words alike in the first two share any."""
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(sizes + 1) - sizes - 1
    shared = np.full(len(words), -1, np.int64)
    open_ = np.flatnonzero((short[1:] == short[:-1]) & (turned[1:] == turned[:-1])) + 1
    shared[open_] = 0
    depth = 0
    while len(open_):
        same = letters[starts[open_] + depth] == letters[starts[open_ - 1] + depth]
        open_ = open_[same & (depth < sizes[open_])]
        depth += 1
        shared[open_] = depth
    return SortedWords(letters, starts, sizes, shared, short)


def near_pairs(words: SortedWords, first: int, last: int, agreed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, other) at distance one for the words ``first`` to ``last``, the other being any word of the same
    group that begins with the same ``agreed`` letters."""
    letters, starts, sizes, shared, short = words
    count = len(sizes)
    query = np.arange(first, last)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    # A range of words is named by its first one.  Its row holds the edits at the cells before, on and after the diagonal.
    waiting = {int(d): query[agreed[query] == d] for d in np.unique(agreed[first:last])}
    depth = min(waiting, default=0)
    empty = np.zeros(0, np.int64)
    at, low, row = empty, empty, np.zeros((3, 0), np.int8)
    while len(at) or any(d >= depth for d in waiting):
        long_enough = int(np.searchsorted(short, depth - 1))
        heads = long_enough + np.flatnonzero(shared[long_enough:] < depth)
        fresh = waiting.pop(depth, empty)
        if len(fresh):
            at = np.concatenate([at, fresh])
            low = np.concatenate([low, heads[np.searchsorted(heads, fresh, "right") - 1]])
            row = np.concatenate([row, np.tile(np.array([[1], [0], [1]], np.int8), len(fresh))], axis=1)
        # Each range falls into the ranges of its next letter.
        inner = long_enough + np.flatnonzero(shared[long_enough:] <= depth)
        begin = np.searchsorted(inner, low)
        ends = np.append(heads, count)[np.searchsorted(heads, low) + 1]
        children = np.searchsorted(inner, ends) - begin
        parent = np.repeat(np.arange(len(at)), children)
        child = inner[begin[parent] + np.arange(len(parent)) - (np.cumsum(children) - children)[parent]]
        at, before = at[parent], row[:, parent]
        letter = letters[starts[child] + depth]

        # A word that ends here is near when its last cell for the whole query is one edit.
        ended = letter == 0
        offset = sizes[at] - depth
        hit = ended & (np.abs(offset) <= 1)
        hit[hit] = before[offset[hit] + 1, np.flatnonzero(hit)] == 1
        found.append((at[hit], child[hit]))

        own = starts[at] + depth
        end = starts[at] + sizes[at]
        differs = [letters[np.clip(own + k, 0, end)] != letter for k in (-1, 0, 1)]
        left = np.minimum(before[0] + differs[0], before[1] + 1)
        middle = np.minimum(np.minimum(before[1] + differs[1], before[2] + 1), left + 1)
        right = np.minimum(before[2] + differs[2], middle + 1)
        row = np.stack([left, middle, right]).astype(np.int8)
        # Cells beyond the query's end do not exist.
        row[1:][np.stack([offset < 1, offset < 2])] = 2
        alive = ~ended & (row.min(axis=0) <= 1)
        at, low, row = at[alive], child[alive], np.minimum(row[:, alive], 2)
        depth += 1
    return np.concatenate([a for a, _ in found] or [empty]), np.concatenate([b for _, b in found] or [empty])


def placed_words(words: DataFrame, buckets: int) -> DataFrame:
    """Every word once for each half and each length class that it can meet near words in.

    Class ``short`` compares words of that length with each other and with those one letter longer.  ``turned`` places
    hold the word backwards, so that it begins with the last half.
    """
    size = F.char_length("word")
    places = F.explode(F.array(*[F.struct((size - less).alias("short"), F.lit(turned).alias("turned"))
                                 for less in (0, 1) for turned in (False, True)]))
    out = words.select("word", "n", places.alias("place")).select("word", "n", "place.*").where("short > 0")
    part = F.when(F.col("turned"), F.expr("right(word, short div 2)")).otherwise(F.expr("left(word, short div 2)"))
    return out.withColumn("bucket", F.pmod(F.xxhash64("short", "turned", part), F.lit(buckets)))


def near_in_bucket(table: pa.Table) -> pa.Table:
    """Number of near words and the most frequent one, for each word of a bucket that has any in it."""
    words, counts = table["word"].to_pylist(), table["n"].to_numpy()
    short, turned = table["short"].to_pylist(), table["turned"].to_pylist()
    faced = [w[::-1] if t else w for w, t in zip(words, turned)]
    order = sorted(range(len(words)), key=list(zip(short, turned, faced)).__getitem__)
    short, turned, counts = np.array(short)[order], np.array(turned)[order], counts[order]
    half = short // 2
    words, faced = [words[i] for i in order], [faced[i] for i in order]
    laid = sorted_words(faced, short, turned)
    by_word = np.empty(len(words), np.int64)
    by_word[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    best_first = np.empty(len(words), np.int64)
    best_first[np.lexsort((by_word, -counts))] = np.arange(len(words))

    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for first in range(0, len(words), SLICE_WORDS):
        a, b = near_pairs(laid, first, min(first + SLICE_WORDS, len(words)), half)
        # Two longer words meet in their own class; words that agree in both halves count where they stand forwards.
        keep = (laid.sizes[a] == short[a]) | (laid.sizes[b] == short[a])
        twice = np.flatnonzero(keep & turned[a])
        keep[twice] = [words[i][:half[i]] != words[j][:half[i]] for i, j in zip(a[twice], b[twice])]
        a, b = a[keep], b[keep]
        near += np.bincount(a, minlength=len(words))
        np.minimum.at(best, a, best_first[b])
    has = np.flatnonzero(near)
    form = np.argsort(best_first)[best[has]]
    return pa.table({"word": pa.array([words[i] for i in has], pa.string()), "n_near": near[has],
                     "form": pa.array([words[i] for i in form], pa.string()), "form_n": counts[form]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` of each of the distinct ``words`` (``word, n``) that has near words: their number,
    and the most frequent of them (ties: the first in code-point order) with its count."""
    buckets = max(1, -(-4 * words.count() // BUCKET_WORDS))
    found = placed_words(words, buckets).groupBy("bucket").applyInArrow(
        near_in_bucket, "word string, n_near long, form string, form_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of each row of ``forms`` (``word, form``), the root being the end of the chain of forms.

    Each pass doubles the steps taken, and a chain is short, as every form is far more frequent than the one before.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(reached.join(onward, "root", "left"), "roots")
        if step.where("further IS NOT NULL").isEmpty():
            return reached
        reached = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every row of ``words``, distinct words with their counts ``n``.

    Near words differ by exactly one inserted, deleted or replaced code point.  ``form`` is the most frequent near word,
    if it occurs at least ``times`` as often as the word itself; ``root`` follows forms to the last one.  A word without
    a form is its own root.  Rows whose word is NULL or empty are left out.
    """
    words = stored(words.where("word != ''").select("word", F.col("n").cast("long")), "vocabulary")
    usual = F.col("form_n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"),
        F.when(usual, F.col("form_n")).alias("form_n"))
    found = stored(found, "forms")
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def frequent_words(runs: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """``word, n`` of the distinct values of ``word`` with at least so many code points and occurrences."""
    return runs.where(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least)


def letter_runs(docs: DataFrame, letters: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of Latin letters of at least so many code points, with A-Z in lower case.

    Letters are ``A-Z``, ``a-z`` and U+00C0 to U+00FF.  A NULL text has none.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-zÀ-ÿ]{{{letters},}}"), F.lit(0))
    runs = docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", upper, upper.lower())).otherwise(F.col("word"))
    return runs.select("doc_id", lowered.alias("word"))
