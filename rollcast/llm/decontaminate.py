"""Benchmark decontamination by spaced-seed hashing.

A seed is a window of words of which a fixed mask ignores a position, so a copied passage is still found when the word
there was replaced.  The masked hashes of the benchmark items are joined with those of every window of every document;
where two hits agree, item and document are aligned word by word and the copy is verified, again tolerating replaced
words.  The seeds are so short that every copy which verification accepts has two hits, wherever its words were replaced.

The benchmark is the query side: it is read in blocks of bounded size, and each block meets all documents in one pass
that moves no text between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcast.llm.text import id_text, mix, slices, word_hashes

MASKS = ("1101", "1011")
LEAST_HITS = 2
SHORTEST_ITEM = 5
CHANCE_WORDS = 8  # fewer equal words than these are no sign of an edited copy
MIN_OVERLAP = 13
MISMATCH_COST = 2
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22
_COMPARED_WORDS = 1 << 22


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of every window of ``len(mask)`` words over the positions that the mask keeps."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, hash_seed(mask), np.uint64)
    for k, kept in enumerate(mask):
        if kept == "1":
            total += words[k:k + n] * np.uint64(2 * (k + 1) * 0x9E3779B97F4A7C1 + 1)
    return mix(total)


def hash_seed(mask: str) -> np.uint64:
    return np.uint64(int(mask, 2) * 64 + len(mask))


def least_equal(item_words: np.ndarray | int) -> np.ndarray | int:
    """Equal words that make a copy of a whole item: four in five, and all of an item of up to ``CHANCE_WORDS``."""
    return np.maximum(item_words - item_words // 5, np.minimum(item_words, CHANCE_WORDS))


class Benchmark:
    """Benchmark items with their seeds, ready to be matched against documents inside tasks."""

    def __init__(self, items: pa.Table):
        texts = pa.concat_arrays(items.column("text").cast(pa.string()).chunks or [pa.array([], pa.string())])
        self.item_ids = items.column("item_id").to_pylist()
        counts, self.words = word_hashes(texts)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        seeds, items_of, places = [], [], []
        for i, n in enumerate(counts):
            if n < SHORTEST_ITEM:
                continue
            for mask in MASKS:
                found = seed_hashes(self.words[self.starts[i]:self.starts[i + 1]], mask)
                seeds.append(found)
                items_of.append(np.full(len(found), i))
                places.append(np.arange(len(found)))
        seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.items_of = np.concatenate([np.zeros(0, np.int64), *items_of])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Rows (item, word position in ``words`` at which the item would start) with enough hits and equal words."""
        lengths = np.diff(self.starts)
        before = int(lengths.max(initial=0))  # an item may start so many words ahead of the text
        span = before + len(words)
        found = [np.zeros(0, np.int64)]
        for mask in MASKS:
            hashes = seed_hashes(words, mask)
            at = np.flatnonzero(self.present[hashes >> np.uint64(64 - _FILTER_BITS)])
            low = np.searchsorted(self.seeds, hashes[at], "left")
            times = np.searchsorted(self.seeds, hashes[at], "right") - low
            at, low = np.repeat(at, times), np.repeat(low, times)
            low += np.arange(len(low)) - np.repeat(np.cumsum(times) - times, times)
            found.append(self.items_of[low] * span + at - self.places[low] + before)
        places, times = np.unique(np.concatenate(found), return_counts=True)
        places = places[times >= LEAST_HITS]
        if not len(places):
            return np.zeros((0, 2), np.int64)
        items, starts = places // span, places % span - before
        sizes = lengths[items]
        kept = []
        for part in np.array_split(np.arange(len(items)), int(sizes.sum()) // _COMPARED_WORDS + 1):
            ends = np.cumsum(sizes[part])
            inner = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes[part], sizes[part])
            at = np.repeat(starts[part], sizes[part]) + inner
            same = (at >= 0) & (at < len(words))
            same &= words[np.clip(at, 0, len(words) - 1)] == self.words[np.repeat(self.starts[items[part]], sizes[part]) + inner]
            equal = np.diff(np.concatenate([[0], np.cumsum(same)])[np.concatenate([[0], ends])])
            kept.append(part[equal >= np.minimum(MIN_OVERLAP, least_equal(sizes[part]))])
        kept = np.concatenate(kept)
        return np.stack([items[kept], starts[kept]], axis=1)

    def overlaps(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Verified copies: document index, item index, first copied word in the document, words, matching words."""
        for first, part in slices(texts):
            counts, words = word_hashes(part)
            ends = np.cumsum(counts)
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for item, start in self.hits(words):
                inner = self.words[self.starts[item]:self.starts[item + 1]]
                # The hit's own window lies in the documents it starts and ends in; each is tried by itself.
                begin = int(np.searchsorted(ends, max(start, 0), "right"))
                final = int(np.searchsorted(ends, min(start + len(inner), len(words)) - 1, "right"))
                for doc in range(begin, final + 1):
                    low = max(start, ends[doc] - counts[doc])
                    high = min(start + len(inner), ends[doc])
                    same = inner[low - start:high - start] == words[low:high]
                    run = copied_part(same, len(inner))
                    if run and run[2] > best.get((doc, item), (0, 0, 0))[2]:
                        best[doc, item] = (low - int(ends[doc] - counts[doc]) + run[0], run[1] - run[0], run[2])
            for (doc, item), (at, length, matching) in sorted(best.items()):
                yield first + doc, int(item), int(at), int(length), int(matching)


def copied_stretch(same: np.ndarray) -> tuple[int, int, int] | None:
    """Start, end and matches of the stretch with the highest matches minus ``MISMATCH_COST`` times replaced words."""
    if not same.any():
        return None
    gain = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH_COST))])
    lowest = np.minimum.accumulate(gain)
    end = int(np.argmax(gain - lowest))
    start = int(np.flatnonzero(gain[:end + 1] == lowest[end])[-1])
    return start, end, int(same[start:end].sum())


def copied_part(same: np.ndarray, item_words: int) -> tuple[int, int, int] | None:
    """Start, end and matches of the copy: the whole item if enough of it is equal, else a stretch that is long enough."""
    equal = np.flatnonzero(same)
    if len(equal) >= least_equal(item_words):
        return int(equal[0]), int(equal[-1]) + 1, len(equal)
    run = copied_stretch(same)
    return run if run and run[2] >= MIN_OVERLAP else None


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, each collected by itself."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        yield Benchmark(own.toArrow())


OVERLAP_SCHEMA = "doc_id long, item_id long, doc_word int, overlap_words int, matching_words int"


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it copies: the longest verified stretch.

    Columns: ``doc_id, item_id``, the first copied word of the document (from 0), the words of the stretch and how many
    of them are equal.  A copy has a stretch with at least 13 equal words, or four in five words of the whole item (all words
    if it has eight or fewer); items under five words and NULL texts never match.  Rows that repeat an id are matched each.
    """
    texts = id_text(docs)
    out = docs.sparkSession.createDataFrame([], OVERLAP_SCHEMA)
    for block in benchmark_blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[d], block.item_ids[i], *rest) for d, i, *rest in block.overlaps(batch.column("text"))]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.int32()] * 3)],
                        ["doc_id", "item_id", "doc_word", "overlap_words", "matching_words"])
        out = out.union(texts.mapInArrow(run, OVERLAP_SCHEMA))
    return out


def decontaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that copy a benchmark item; all columns unchanged, NULL texts stay."""
    id_text(docs, text_col, text_col)
    for block in benchmark_blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.names.index(text_col))
                copied = {row[0] for row in block.overlaps(texts)}
                yield batch.filter(pc.invert(pa.array([i in copied for i in range(len(batch))], pa.bool_())))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
