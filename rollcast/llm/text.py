"""Vectorised word and shingle hashing over Arrow text columns, shared by the text operators.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z.  Each word gets a 64-bit hash computed
for a whole slice of documents at once: a polynomial over seeded byte values, taken from prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21
MAX_BATCH_ROWS = 1000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS: dict[str, np.ndarray] = {}


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of whole texts small: at most ``MAX_BATCH_ROWS`` rows travel to Python at once."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= MAX_BATCH_ROWS:
        spark.conf.set(key, str(MAX_BATCH_ROWS))


def drawn(docs: DataFrame, share: Column | float) -> DataFrame:
    """About this ``share`` of the rows, drawn by a hash of ``doc_id`` (where there is one) and ``text``, so that copies
    of a text are drawn one by one."""
    keys = [c for c in ("doc_id", "text") if c in docs.columns]
    return docs.where(F.pmod(F.xxhash64(*keys), F.lit(1_000_000)) < share * 1e6)


def id_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (NULL read as empty), under fixed names, so other columns cannot clash."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; a ``None`` result adds no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document offsets (from 0) and the UTF-8 bytes of an Arrow string array without nulls."""
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of documents of at most ``limit`` bytes together (or one longer document)."""
    if not len(texts):
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    offsets, _ = text_buffers(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word count of each document and the 64-bit hashes of all words in order."""
    offsets, data = text_buffers(texts)
    n = len(data)
    if n == 0:
        return np.zeros(len(texts), np.int64), np.zeros(0, np.uint64)
    space = _IS_SPACE[data]
    first = ~space
    last = first.copy()
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] = ~space[edges]
    last[edges - 1] = ~space[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    counts = np.diff(np.searchsorted(starts, offsets))
    return counts, hashes


def shingle_hashes(counts: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles: their number in each document and their hashes, sorted in each document.

    A document with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    n_docs, n = len(counts), len(hashes)
    if n == 0:
        return np.zeros(n_docs, np.int64), hashes
    ends = np.cumsum(counts)
    doc = np.repeat(np.arange(n_docs), counts)
    position = np.arange(n) - (ends - counts)[doc]
    total = np.zeros(n, np.uint64)
    for k in range(size):
        step = mix(hashes[k:] + np.uint64(k + 1))
        inside = doc[k:] == doc[:n - k] if k else slice(None)
        total[:n - k][inside] += step[inside]
    keep = position <= np.maximum(counts - size, 0)[doc]
    doc, total = doc[keep], mix(total[keep])
    edges = np.flatnonzero(doc[1:] != doc[:-1]) + 1
    for part in np.split(total, edges):
        part.sort()
    fresh = np.ones(len(doc), bool)
    fresh[1:] = total[1:] != total[:-1]
    fresh[edges] = True
    return np.bincount(doc[fresh], minlength=n_docs), total[fresh]


def binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Arrow binary array whose element i holds the next ``counts[i]`` values as little-endian bytes."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * values.dtype.itemsize
    data = np.ascontiguousarray(values).tobytes()
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                                            pa.py_buffer(data)])
