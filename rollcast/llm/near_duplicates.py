"""Near-duplicate documents by min-max hashing, with every link confirmed on the full shingle sets.

1. Each document becomes its set of distinct word shingles.  Under every hash function both the smallest and the
   largest value are kept, so 75 functions give 150 signature values; bands of five values put similar documents
   into common buckets (a pair at similarity 0.8 is missed with a chance of 7 in a million).
2. Documents with equal sets are one class from here on, so exact copies cost one row, however many there are.
3. The members of a bucket are compared on their full sets inside tasks, by one matrix product per block of
   documents.  A large bucket is split into blocks that meet pairwise, so no task holds a whole bucket, and a block
   returns one row for each document, not its pairs.
4. Links are closed into components with the smallest document id as their name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcast.llm.tables import connected_components, stored
from rollcast.llm.text import binaries, id_text, map_batches, mix, shingle_hashes, slices, word_hashes

FUNCTIONS = 75
BAND_VALUES = 5
BANDS = 2 * FUNCTIONS // BAND_VALUES
BLOCK_DOCS = 256
BLOCK_SHINGLES = 1 << 20
COLUMNS_AT_ONCE = 1 << 13
#: Up to so many ids (about 50 MB) select the texts to compare by broadcast; more do so by a shuffled join.
BROADCAST_IDS = 2_000_000

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_hashes(counts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` band hashes for each document with at least one shingle."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    bands = np.zeros((BANDS, len(starts)), np.uint64)
    for k, factor in enumerate(_FACTORS):
        values = shingles * factor
        # Minimum and maximum of one function fall into different bands, where they count as independent.
        for column, extreme in ((k, np.minimum), (k + FUNCTIONS, np.maximum)):
            band = column % BANDS
            bands[band] = mix(bands[band] + (extreme.reduceat(values, starts) >> np.uint64(24)))
    return bands.T


def _sketch(size: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        numbers, first, second, bands = [], [], [], []
        for _, texts in slices(batch.column("text")):
            counts, shingles = shingle_hashes(*word_hashes(texts), size)
            numbers.append(counts)
            sums = np.zeros((2, len(counts)), np.uint64)
            full = counts > 0
            if full.any():
                starts = (np.cumsum(counts) - counts)[full]
                sums[0, full] = np.add.reduceat(shingles, starts)
                sums[1, full] = np.bitwise_xor.reduceat(mix(shingles), starts)
                bands.append(binaries(band_hashes(counts, shingles).ravel(), np.where(full, BANDS, 0)))
            else:
                bands.append(binaries(shingles, counts))
            first.append(sums[0])
            second.append(sums[1])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.concatenate(numbers)), pa.array(np.concatenate(first).view(np.int64)),
             pa.array(np.concatenate(second).view(np.int64)), pa.concat_arrays(bands)],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _sets(size: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [binaries(*reversed(shingle_hashes(*word_hashes(texts), size)))
                 for _, texts in slices(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.concat_arrays(parts)], ["doc_id", "shingles"])
    return run


def _buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each band of each document; the bucket's hash covers the band's number."""
    values = np.frombuffer(b"".join(batch.column("bands").to_pylist()), np.uint64).reshape(-1, BANDS)
    values = mix(values + np.arange(BANDS, dtype=np.uint64)).view(np.int64).ravel()
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("doc_id").to_numpy(), BANDS)), pa.array(values)],
                                      ["doc_id", "bucket"])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first index of its group, groups being chains of sets that are at least this similar."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        present = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        present[row[a:b], column[a:b] - low] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    near = 100.0 * common >= percent * union.astype(np.float64)
    group = np.full(len(sets), -1)
    for i in range(len(sets)):
        if group[i] >= 0:
            continue
        group[i], fresh = i, near[i]
        while (fresh := fresh & (group < 0)).any():
            group[fresh] = i
            fresh = near[fresh].any(axis=0)
    return group


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when 100 * |A & B| >= percent * |A | B| on their distinct shingles; ``component_id`` is
    the smallest id reachable over links and ``kept`` marks the document that has it.  A text with fewer words than a
    shingle is one shingle; a NULL text or one without words has none and is linked with nothing, nor is a row without
    id.  Rows that repeat an id are listed each, under the component that any of them reaches.
    """
    texts = id_text(docs, id_col, text_col)
    sketches = stored(map_batches(
        texts, _sketch(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, bands binary"), "sketches")
    known = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    firsts = known.join(classes, ["set_a", "set_b"]).where("doc_id = class_id")
    sizes = firsts.select("doc_id", "n_shingles")

    banded = stored(map_batches(firsts.select("doc_id", "bands"), _buckets, "doc_id long, bucket long"), "bands")
    shared = banded.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(banded.join(shared, "bucket").join(sizes, "doc_id"), "members")
    # Bands often gather the very same documents; one such bucket stands for all.
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("total"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"))
    buckets = buckets.groupBy("members", "docs", "total").agg(F.min("bucket").alias("bucket"))
    blocks = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    members = members.join(buckets.select("bucket", blocks.alias("blocks")), "bucket")

    wanted = stored(members.select("doc_id").distinct(), "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = map_batches(texts.join(wanted, "doc_id", "left_semi"), _sets(shingle_words), "doc_id long, shingles binary")
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).cast("int")
    placed = members.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    placed = placed.select("doc_id", "bucket", F.least("own", "other").alias("low"),
                           F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        held = table.column("shingles").to_pylist()
        group = linked_groups([np.frombuffer(held[i], np.uint64) for i in order], percent)
        ids = ids[order]
        linked = group != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    near = (placed.join(sets, "doc_id").groupBy("bucket", "low", "high")
            .applyInArrow(compare, "a long, b long"))
    found = connected_components(near).withColumnRenamed("id", "class_id")
    named = sketches.withColumns({"named": F.col("n_shingles") > 0}).join(
        classes.withColumn("named", F.lit(True)), ["named", "set_a", "set_b"], "left").join(found, "class_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates (the smallest ``doc_id``), all columns unchanged.

    Documents without words and rows without id stay; of rows that repeat an id one stays.
    """
    kept = near_duplicates(docs, shingle_words, percent).where("kept AND doc_id IS NOT NULL")
    kept = kept.select(F.col("doc_id").alias("__kept")).distinct()
    named = docs.where("doc_id IS NOT NULL")
    return (named.join(kept, named["doc_id"] == kept["__kept"], "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))
