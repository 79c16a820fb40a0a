"""Katz backoff bigram model: corpus counts, Good-Turing discounts, exact backoff weights and document scores.

Tokens are words (runs without ASCII white space, A-Z read as a-z) and one end per document.  Every word has its own pair
counts, however rare it is; words that training never saw share one unigram weight.

    P(w | h) = d(r) r / c(h)     where the pair was seen r > 0 times, d being Good-Turing discounts up to r = 5
             = a(h) P(w)         elsewhere, with a(h) such that the probabilities after h add up to one

Pair counts are a table of buckets by history; a history too frequent for one bucket is spread over several by its next
word.  The most frequent words, as many as fit ``VOCABULARY``, are known to every task and written as small numbers; all
others are written as their hashes, and what belongs to them as histories lies in their bucket.  Scores are computed the
same way round: the most frequent pairs are looked up where the text is, and all others travel once, packed by bucket, to
the counts that they need; only sums per document come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcast.llm.tables import stored
from rollcast.llm.text import id_text, map_batches, mix, slices, word_hashes

VOCABULARY = 1 << 19
FREQUENT_PAIRS = 1 << 19
BUCKET_TOKENS = 1 << 19
DISCOUNTED = 5
END = np.uint64(0)
_WORD = np.uint64(1 << 63)  # set in every word's hash, so that hashes are negative numbers and classes are not

_CODEC = pa.Codec("zstd")


def _planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as compressed byte planes; sorted or small values take few bytes.

    Ascending values are written as their steps, and negative ones (hashes) apart from the others.
    """
    values = np.ascontiguousarray(values, np.int64)
    steps = bool((values[1:] >= values[:-1]).all())
    if steps:
        values = np.diff(values, prepend=0)
    negative = values < 0
    data = np.packbits(negative).tobytes() + _planes(values[negative]) + _planes(values[~negative])
    return (2 * len(values) + steps).to_bytes(8, "little") + _CODEC.compress(data, asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size, steps = divmod(int.from_bytes(data[:8], "little"), 2)
    mask = -(-size // 8)
    planes = np.frombuffer(_CODEC.decompress(data[8:], mask + 8 * size, asbytes=True), np.uint8)
    negative = np.unpackbits(planes[:mask], count=size).astype(bool)
    edge = mask + 8 * int(negative.sum())
    values = np.empty(size, np.int64)
    for where, part in ((negative, planes[mask:edge]), (~negative, planes[edge:])):
        values[where] = np.ascontiguousarray(part.reshape(8, -1).T).view(np.int64).ravel() if len(part) else 0
    return np.cumsum(values) if steps else values


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text (their number, with the end) and the hashes of all tokens in order."""
    counts, words = [], []
    for _, part in slices(texts):
        n, hashes = word_hashes(part)
        counts.append(n)
        words.append(np.insert(hashes | _WORD, np.cumsum(n), END))
    return np.concatenate([np.zeros(0, np.int64), *counts]) + 1, np.concatenate([np.zeros(0, np.uint64), *words])


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, counts = np.unique(token_stream(batch.column("text"))[1], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def good_turing(pairs_seen: dict[int, int]) -> np.ndarray:
    """Discount d(r) for r = 0 .. DISCOUNTED + 1 (the last one, 1, is for all higher counts).

    ``pairs_seen[r]`` is the number of pairs seen r times.  Where a small corpus gives no discount between 0 and 1, half a
    count is taken off instead.
    """
    n = [float(pairs_seen.get(r, 0)) for r in range(DISCOUNTED + 2)]
    cut = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    out = np.ones(DISCOUNTED + 2)
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 1.0
        discount = (ratio - cut) / (1 - cut) if cut < 1 else 1.0
        out[r] = discount if 0 < discount < 1 else (r - 0.5) / r
    return out


def pair_keys(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair."""
    return mix(mix(histories.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + mix(words.view(np.uint64) + np.uint64(1)))


@dataclass
class Model:
    """What every task knows besides the table of pair counts; its size is bounded by the vocabulary."""

    words: np.ndarray  # hashes of the frequent words, the most frequent first; a word's place is its class
    counts: np.ndarray
    total: int  # all tokens
    types: int  # distinct tokens
    buckets: int
    discounts: np.ndarray = field(default_factory=lambda: np.ones(DISCOUNTED + 2))
    scale: np.ndarray = field(default_factory=lambda: np.zeros(0))  # what pair counts of a history are divided by
    backoff: np.ndarray = field(default_factory=lambda: np.zeros(0))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # frequent pairs and their counts
    pair_counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __post_init__(self):
        self.weight = self.total + self.types + 1  # of all words: each count and one, and one for unseen words
        # Parts of a history's pairs, so that none exceeds the fair share of a bucket.
        self.parts = (self.counts * self.buckets // max(1, self.total) + 1).astype(np.int64)
        self.by_hash = np.argsort(self.words)
        self.hashes = self.words[self.by_hash]

    def classes(self, words: np.ndarray) -> np.ndarray:
        """Classes of frequent words, and the hashes of others as negative numbers."""
        distinct, where = np.unique(words, return_inverse=True)
        found, at = _find(self.hashes, distinct)
        out = distinct.view(np.int64)
        out[found] = self.by_hash[at]
        return out[where]

    def histories(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The token before each one; a text begins after an end."""
        before = np.empty_like(classes)
        before[1:] = classes[:-1]
        before[np.cumsum(counts) - counts] = self.classes(np.array([END]))[0]
        return before

    def bucket(self, histories: np.ndarray, words: np.ndarray) -> np.ndarray:
        parts = np.where(histories >= 0, self.parts[np.maximum(histories, 0)], 1)
        spread = mix(histories.view(np.uint64)) + (words % parts).view(np.uint64)
        return (mix(spread) % np.uint64(self.buckets)).astype(np.int64)

    def seen_log(self, seen: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """log10 P(word | history) of pairs seen so many times."""
        return np.log10(self.discounts[np.minimum(seen, DISCOUNTED + 1)] * seen / scale)


def _by_bucket(model: Model, histories: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the pairs of each bucket, in order."""
    buckets = model.bucket(histories, words)
    order = np.lexsort((words, histories, buckets))
    edges = np.flatnonzero(np.diff(buckets[order])) + 1
    for part in np.split(order, edges) if len(order) else ():
        yield int(buckets[part[0]]), part


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted are among the sorted keys, and the places of those."""
    at = np.searchsorted(keys, wanted)
    found = at < len(keys)
    found[found] = keys[at[found]] == wanted[found]
    return found, at[found]


def _column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """All packed values of a column."""
    return np.concatenate([np.zeros(0, np.int64), *(unpack(x) for x in table.column(name).to_pylist())])


PAIRS = "bucket long, histories binary, words binary, counts binary"
_PAIRS_SCHEMA = pa.schema([("bucket", pa.int64()), *((n, pa.binary()) for n in ("histories", "words", "counts"))])


def _pair_counts(texts: DataFrame, model: Model) -> DataFrame:
    """The table of pair counts: one row per bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        numbers, tokens = token_stream(batch.column("text"))
        words = model.classes(tokens)
        histories = model.histories(numbers, words)
        _, first, times = np.unique(pair_keys(histories, words), return_index=True, return_counts=True)
        histories, words = histories[first], words[first]
        return pa.RecordBatch.from_pylist(
            [{"bucket": b, "histories": pack(histories[at]), "words": pack(words[at]), "counts": pack(times[at])}
             for b, at in _by_bucket(model, histories, words)], _PAIRS_SCHEMA)

    def merge(table: pa.Table) -> pa.Table:
        histories, words, times = (_column(table, n) for n in ("histories", "words", "counts"))
        _, first, at = np.unique(pair_keys(histories, words), return_index=True, return_inverse=True)
        times = np.bincount(at, times).astype(np.int64)
        histories, words = histories[first], words[first]
        order = np.lexsort((words, histories))
        return pa.table([[table.column("bucket")[0].as_py()], *([pack(x[order])] for x in (histories, words, times))],
                        schema=_PAIRS_SCHEMA)

    return stored(map_batches(texts, count, PAIRS).groupBy("bucket").applyInArrow(merge, PAIRS), "pair_counts")


def _histories(pairs: DataFrame, words: DataFrame, model: Model) -> DataFrame:
    """``history, bucket, scale, backoff`` of every word that another one follows."""
    shared = pairs.sparkSession.sparkContext.broadcast(model)

    def sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, out = shared.value, []
        for row in batch.to_pylist():
            history, at = np.unique(unpack(row["histories"]), return_inverse=True)
            word, counts = unpack(row["words"]), unpack(row["counts"])
            weights = np.where(word >= 0, model.counts[np.maximum(word, 0)] + 1, 0)
            out.append((np.full(len(history), row["bucket"]), history, np.bincount(at, counts),
                        np.bincount(at, model.discounts[np.minimum(counts, DISCOUNTED + 1)] * counts),
                        np.bincount(at, weights).astype(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                          ["bucket", "history", "count", "mass", "weight"])

    def rare_followers(batch: pa.RecordBatch) -> pa.RecordBatch:
        history, word = _column(batch, "histories"), _column(batch, "words")
        return pa.RecordBatch.from_arrays([pa.array(history[word < 0]), pa.array(word[word < 0])], ["history", "word"])

    rare = map_batches(pairs, rare_followers, "history long, word long").join(words, "word").groupBy("history").agg(
        F.sum(F.col("count") + 1).alias("weight"))
    known = map_batches(pairs, sums, "bucket long, history long, count double, mass double, weight long")
    after = known.unionByName(rare, allowMissingColumns=True).groupBy("history").agg(
        F.min("bucket").alias("bucket"), *[F.sum(c).alias(c) for c in ("count", "mass", "weight")])
    # Where all counts are high and nothing is left for unseen words, one count is.
    short = F.when(F.col("count") - F.col("mass") < 1e-9, 1.0).otherwise(0.0)
    scale = F.col("count") + short
    unseen = (F.lit(model.weight) - F.col("weight")) / F.lit(float(model.weight))
    return stored(after.select("history", "bucket", scale.alias("scale"),
                               ((scale - F.col("mass")) / scale / unseen).alias("backoff")), "histories")


def _least_count(histogram: dict[int, int], most: int) -> int:
    """The smallest count such that at most ``most`` entries have it or a higher one."""
    held, least = 0, max(histogram, default=0) + 1
    for count in sorted(histogram, reverse=True):
        held += histogram[count]
        if held > most:
            break
        least = count
    return least


def fit(training: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: int = VOCABULARY,
        frequent_pairs: int = FREQUENT_PAIRS, bucket_tokens: int = BUCKET_TOKENS) -> tuple[Model, DataFrame, DataFrame]:
    """Learn from every text of ``training``; returns the model, its word counts and its table of pair counts.

    The last three arguments bound memory and do not change any score.
    """
    texts = id_text(training, id_col, text_col)
    words = stored(map_batches(texts, _count_words, "word long, count long").groupBy("word").agg(
        F.sum("count").alias("count")), "word_counts")
    histogram = {r["count"]: r["n"] for r in words.groupBy("count").agg(F.count("*").alias("n")).collect()}
    total, types = sum(c * n for c, n in histogram.items()), sum(histogram.values())
    least = _least_count(histogram, vocabulary)
    own = words.where((F.col("count") >= least) | (F.col("word") == int(END))).toArrow()
    hashes, counts = own.column("word").to_numpy().view(np.uint64), own.column("count").to_numpy()
    if not len(hashes):
        hashes, counts = np.array([END]), np.zeros(1, np.int64)
    order = np.argsort(-counts)
    model = Model(hashes[order], counts[order], total, types, -(-total // bucket_tokens) or 1)
    pairs = _pair_counts(texts, model)

    def seen(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(unpack(c), return_counts=True) for c in batch.column("counts").to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["count", "n"])

    histogram = {r["count"]: r["n"] for r in map_batches(pairs, seen, "count long, n long").groupBy("count").agg(
        F.sum("n").alias("n")).collect()}
    model.discounts = good_turing(histogram)
    least = _least_count(histogram, frequent_pairs)

    def frequent(batch: pa.RecordBatch) -> pa.RecordBatch:
        history, word, counts = (_column(batch, n) for n in ("histories", "words", "counts"))
        kept = (counts >= least) & (history >= 0) & (word >= 0)
        return pa.RecordBatch.from_arrays([pa.array(history[kept] * len(model.words) + word[kept]), pa.array(counts[kept])],
                                          ["code", "count"])

    top = map_batches(pairs, frequent, "code long, count long").toArrow()
    histories = _histories(pairs, words, model)
    own = histories.where("history >= 0").toArrow()
    model.scale, model.backoff = np.ones(len(model.words)), np.ones(len(model.words))
    model.scale[own.column("history").to_numpy()] = own.column("scale").to_numpy()
    model.backoff[own.column("history").to_numpy()] = own.column("backoff").to_numpy()
    order = np.argsort(top.column("code").to_numpy())
    model.pairs, model.pair_counts = top.column("code").to_numpy()[order], top.column("count").to_numpy()[order]
    return model, words, pairs.unionByName(histories.where("history < 0"), allowMissingColumns=True)


_PER_DOC = "doc_ids binary, n_tokens binary, n_known binary, base binary, score binary"
ASKED = f"batch long, bucket long, histories binary, words binary, docs binary, {_PER_DOC}"
PARTS = f"batch long, docs binary, rare_docs binary, rare_words binary, backed binary, {_PER_DOC}"
_ASKED_SCHEMA, _PARTS_SCHEMA = (pa.schema([(n, pa.int64() if k == "long" else pa.binary()) for n, k in map(
    str.split, columns.split(", "))]) for columns in (ASKED, PARTS))
NO_ID = -(1 << 63)


def score(docs: DataFrame, model: Model, words: DataFrame, pairs: DataFrame, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every whole text, one row per input row.

    ``base_score`` adds log10((c + 1) / (N + V + 1)) over the tokens, ``score`` the model's log10 probabilities; ``n_known``
    counts tokens that training had.  A NULL or wordless text is its end alone.

    What a batch of texts can sum itself goes along with its questions to some bucket and on from there, so that the
    questions, the largest part of the work, are written once only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def local(batch: pa.RecordBatch) -> pa.RecordBatch:
        """One row with what a batch can sum itself, and its other pairs for each bucket."""
        model = shared.value
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        numbers, tokens = token_stream(batch.column("text"))
        words = model.classes(tokens)
        histories = model.histories(numbers, words)
        doc = np.repeat(np.arange(len(ids)), numbers)
        own = words >= 0
        counts = model.counts[words[own]]
        found, at = _find(model.pairs, np.where(own & (histories >= 0), histories * len(model.words) + words, -1))
        known = model.seen_log(model.pair_counts[at], model.scale[histories[found]])
        # The same whenever a lost task is repeated, and another one if its texts then come in another order.
        key = blake2b(b"".join(x.tobytes() for x in (batch.column("row").to_numpy(), ids, tokens)), digest_size=8).digest()
        key = int.from_bytes(key, "little", signed=True)
        base = np.bincount(doc[own], np.log10(counts + 1), len(ids)) - numbers * np.log10(model.weight)
        rows = [{"batch": key, "bucket": key % model.buckets, "doc_ids": ids.tobytes(), "n_tokens": numbers.tobytes(),
                 "n_known": np.bincount(doc[own][counts > 0], minlength=len(ids)).tobytes(), "base": base.tobytes(),
                 "score": np.bincount(doc[found], known, len(ids)).tobytes()}]
        histories, words, doc = histories[~found], words[~found], doc[~found]
        rows += [{"batch": key, "bucket": b, "histories": pack(histories[part]), "words": pack(words[part]),
                  "docs": pack(doc[part])} for b, part in _by_bucket(model, histories, words)]
        return pa.RecordBatch.from_pylist(rows, _ASKED_SCHEMA)

    def by_pair(asked: pa.Table, held: pa.Table) -> pa.Table:
        """Sums by document, without the unigram counts of rare words, and those words (backed: the sum needs the count)."""
        model, out = shared.value, []
        table = held.filter(pc.is_valid(held.column("counts")))
        keys, counts = pair_keys(_column(table, "histories"), _column(table, "words")), _column(table, "counts")
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        rare = held.filter(pc.is_valid(held.column("history"))).sort_by("history")
        rare, rare_scale, rare_backoff = (rare.column(n).to_numpy() for n in ("history", "scale", "backoff"))
        for row in asked.to_pylist():
            if row["doc_ids"] is not None:
                out.append(row)
                continue
            history, word, doc = unpack(row["histories"]), unpack(row["words"]), unpack(row["docs"])
            scale, backoff = (x[np.maximum(history, 0)] for x in (model.scale, model.backoff))
            scale[history < 0] = backoff[history < 0] = 1  # after a word that training never saw, the unigram counts
            found, at = _find(rare, history)
            scale[found], backoff[found] = rare_scale[at], rare_backoff[at]
            found, at = _find(keys, pair_keys(history, word))
            score = np.log10(backoff * np.where(word >= 0, model.counts[np.maximum(word, 0)] + 1, 1) / model.weight)
            score[found] = model.seen_log(counts[at], scale[found])
            docs = np.flatnonzero(np.bincount(doc))
            out.append({"batch": row["batch"], "docs": pack(docs),
                        "score": pack(np.bincount(doc, score)[docs].view(np.int64)), "rare_docs": pack(doc[word < 0]),
                        "rare_words": pack(word[word < 0]), "backed": pack(~found[word < 0])})
        return pa.Table.from_pylist(out, _PARTS_SCHEMA)

    def rare_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        docs = [unpack(d) for d in batch.column("rare_docs").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("batch").to_numpy(), [len(d) for d in docs])), pa.array(np.concatenate(docs)),
             pa.array(_column(batch, "rare_words")), pa.array(_column(batch, "backed"))], ["batch", "doc", "word", "backed"])

    def finish(home: pa.Table, sums: pa.Table) -> pa.Table:
        rows = home.to_pylist()
        row = next(r for r in rows if r["doc_ids"] is not None)
        total = np.frombuffer(row["score"]).copy()
        for part in rows:
            if part["doc_ids"] is None:
                total[unpack(part["docs"])] += unpack(part["score"]).view(np.float64)
        base, known = np.frombuffer(row["base"]).copy(), np.frombuffer(row["n_known"], np.int64).copy()
        doc = sums.column("doc").to_numpy()
        base[doc] += sums.column("weight").to_numpy()
        total[doc] += sums.column("backed").to_numpy()
        known[doc] += sums.column("known").to_numpy()
        ids = np.frombuffer(row["doc_ids"], np.int64)
        return pa.table({"doc_id": pa.array(ids, mask=ids == NO_ID), "n_tokens": np.frombuffer(row["n_tokens"], np.int64),
                         "n_known": known, "base_score": base, "score": total})

    texts = id_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    parts = stored(map_batches(texts, local, ASKED).groupBy("bucket").cogroup(pairs.groupBy("bucket")).applyInArrow(
        by_pair, PARTS), "pair_scores")
    rare = map_batches(parts.where("docs IS NOT NULL").select("batch", "rare_docs", "rare_words", "backed"), rare_words,
                       "batch long, doc long, word long, backed long")
    weight = F.log10(F.col("count") + 1)
    rare = rare.join(words, "word").groupBy("batch", "doc").agg(
        F.sum(weight).alias("weight"), F.sum(weight * F.col("backed")).alias("backed"), F.count("*").alias("known"))
    home = parts.drop("rare_docs", "rare_words", "backed")
    return home.groupBy("batch").cogroup(rare.groupBy("batch")).applyInArrow(
        finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all ``docs`` by a model of those that are not ``held_out`` (a condition on ``doc_id``).

    Adds ``held_out`` and ``train_tokens`` to the columns of :func:`score`.
    """
    model, words, pairs = fit(docs.where(~held_out))
    return score(docs, model, words, pairs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")
