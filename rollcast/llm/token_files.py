"""Token-id files with keyed access through a minimal perfect hash.

Documents are ordered by id and their token ids written as raw little-endian payloads, cut into shards.  Each shard is
one row of a Parquet folder and carries its own index: a minimal perfect hash sends the n keys of the shard to n slots
without gaps, so a lookup reads two numbers and compares a stored fingerprint, however many documents there are.

A key is a document id with the number of the copy (0 but for ids that repeat), and the hash is built by displacement:
keys fall into small buckets, and for each bucket, largest first, the first displacement is stored that sends its keys
to free slots.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcast.llm.text import id_text, map_batches, mix
from rollcast.operators.rank import running_totals

SHARD_IDS = 1 << 21
BUCKET_KEYS = 3
NO_ID = -(1 << 63)
HELD_WORDS = 1_000_000
HELD_IDS = 8 * HELD_WORDS
ENCODED_AT_ONCE = 512
#: Lower-case letters that no normal form and no change of case alters.
LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

SHARDS = ("first_id long, first_copy long, last_id long, n_docs int, n_ids long, id_bytes int, doc_ids binary, "
          "displacements binary, fingerprints binary, begins binary, ends binary, payload binary")


def key_hashes(doc_ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return mix(mix(doc_ids.view(np.uint64)) + copies.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def build_hash(keys: np.ndarray) -> np.ndarray:
    """Displacements that send the distinct 64-bit ``keys`` to the slots 0 to n - 1, each once."""
    n = len(keys)
    buckets = n // BUCKET_KEYS + 1
    displacements = np.zeros(buckets, np.int64)
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    groups = np.split(order, np.cumsum(sizes)[:-1])
    free = np.ones(n, bool)
    for b in np.argsort(-sizes, kind="stable"):
        own = keys[groups[b]]
        if len(own) <= 1:
            break
        displacement = 0
        while True:
            slots = _slots(own, displacement, n)
            if free[slots].all() and len(set(slots.tolist())) == len(own):
                break
            displacement += 1
        displacements[b] = displacement
        free[slots] = False
    # Buckets of one key take the slots that are left, written as negative numbers.
    single = np.flatnonzero(sizes == 1)
    displacements[single] = -1 - np.flatnonzero(free)
    return displacements


def _slots(keys: np.ndarray, displacements, n: int) -> np.ndarray:
    moved = mix(keys ^ mix(np.atleast_1d(displacements).astype(np.uint64) + np.uint64(1)))
    return (moved % np.uint64(n)).astype(np.int64)


def find_slots(keys: np.ndarray, displacements: np.ndarray, n: int) -> np.ndarray:
    """Slot of every key; a key that was not built in gets some slot, which its fingerprint gives away."""
    at = displacements[(keys % np.uint64(len(displacements))).astype(np.int64)]
    return np.where(at < 0, -1 - at, _slots(keys, np.maximum(at, 0), n))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(77)) >> np.uint64(32)).astype(np.uint32)


class WordEncoder:
    """Token ids of whole texts by way of their distinct words.

    Neither the tokenizer's normaliser (which lower-cases) nor its split pattern looks past ASCII white space, which it
    drops, so a text's ids are those of its words.  A Python worker remembers the ids of words over all of its tasks, and
    starts afresh before a batch when it holds ``HELD_WORDS`` words or ``HELD_IDS`` ids.
    """

    def __init__(self, vocabulary: str, end_id: int):
        self.vocabulary, self.end_id = vocabulary, end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, with the end id, and all ids in order."""
        # Punctuation that ends a word is a pre-token of its own; apart from it, more words are alike.
        texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9ß-öø-ÿ])([!-/:-@\[-`{-~]+)([ \n]|$)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(texts)
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = pc.dictionary_encode(words.flatten())
        begins, sizes, flat = _word_ids(self.vocabulary)(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        # The end of a text is one more word, whose only id is the end id.
        begins, sizes = np.append(begins, len(flat)), np.append(sizes, 1)
        flat = np.append(flat, np.uint32(self.end_id))
        ends = np.cumsum(per_text)
        word = np.insert(coded.indices.to_numpy(), ends, len(sizes) - 1)
        lengths = sizes[word]
        stops = np.cumsum(lengths)
        ids = flat[np.repeat(begins[word] - (stops - lengths), lengths) + np.arange(int(lengths.sum()))]
        last = ends + np.arange(len(texts))
        return np.diff(np.concatenate([[0], stops[last]])), ids


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, encoded in one call, and their number for each word."""
    coded = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return np.array(coded.ids, np.uint32), np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Encoder of distinct words, with its memory of earlier ones: where each word's ids begin, their number, all ids."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    # Most new words are plain letters.  Where normaliser and split pattern leave those whole, the model alone gives the
    # same ids in a third of the time.
    model, split = tokenizer.model, tokenizer.pre_tokenizer
    spelt = str.maketrans({c: "".join(part for part, _ in split.pre_tokenize_str(c)) for c in LETTERS} if split else {})
    whole = [token.id for token in model.tokenize(LETTERS.translate(spelt))]
    letters = LETTERS if tokenizer.encode(LETTERS, add_special_tokens=False).ids == whole else ""
    known: dict[str, int] = {}
    bounds, flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nonlocal bounds, flat
        if len(known) >= HELD_WORDS or len(flat) >= HELD_IDS:
            known.clear()
            bounds, flat = bounds[:1], flat[:0]
        at = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        new = [words[i] for i in missing.tolist()]
        plain = [w for w in new if w and not w.strip(letters)] if letters else []
        other = list(set(new).difference(plain))
        coded = [[token.id for token in model.tokenize(word if word.isascii() else word.translate(spelt))] for word in plain]
        ids = [flat, np.fromiter(chain.from_iterable(coded), np.uint32)]
        sizes = [np.fromiter(map(len, coded), np.int64, len(coded))]
        for low in range(0, len(other), ENCODED_AT_ONCE):
            tokens, lengths = _encode_words(tokenizer, other[low:low + ENCODED_AT_ONCE])
            ids.append(tokens)
            sizes.append(lengths)
        known.update(zip(chain(plain, other), range(len(known), len(known) + len(new))))
        at[missing] = np.fromiter(map(known.get, new), np.int64, len(new))
        bounds = np.concatenate([bounds, bounds[-1] + np.cumsum(np.concatenate(sizes))])
        flat = np.concatenate(ids)
        return bounds[at], bounds[at + 1] - bounds[at], flat

    return encode


def _shard(ids: np.ndarray, copies: np.ndarray, counts: np.ndarray, payload: np.ndarray) -> dict:
    keys = key_hashes(ids, copies)
    displacements = build_hash(keys)
    slots = find_slots(keys, displacements, len(keys))
    ends, marks = np.cumsum(counts), fingerprints(keys)
    table = {name: np.zeros(len(keys), kind) for name, kind in (("f", np.uint32), ("b", np.int64), ("e", np.int64))}
    table["f"][slots], table["b"][slots], table["e"][slots] = marks, ends - counts, ends
    return {"first_id": int(ids[0]), "first_copy": int(copies[0]), "last_id": int(ids[-1]), "n_docs": len(ids),
            "n_ids": len(payload), "id_bytes": payload.itemsize, "doc_ids": ids.tobytes(),
            "displacements": displacements.tobytes(), "fingerprints": table["f"].tobytes(),
            "begins": table["b"].tobytes(), "ends": table["e"].tobytes(), "payload": payload.tobytes()}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Encode every whole text, append ``end_id`` and write the ids at ``path`` in ascending order of the id.

    A NULL text is empty and has the end id only; rows without an id come first; rows that repeat an id follow one
    another.  Ids take two bytes where the vocabulary allows it; a shard is closed at ``shard_ids`` ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    size = max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1)
    kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
    encoder = WordEncoder(vocabulary, end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        waiting, last, copy = 0, None, 0
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            copies = np.zeros(len(ids), np.int64)
            for i, doc in enumerate(ids.tolist()):
                copy = copy + 1 if doc == last else 0
                copies[i], last = copy, doc
            counts, tokens = encoder.encode(batch.column("text"))
            tokens = tokens.astype(kind)
            ends = np.cumsum(counts)
            start = 0
            while start < len(ids):
                # Fill the shard up to its size; it ends with the document that reaches it.
                before = ends[start] - counts[start]
                end = min(len(ids), int(np.searchsorted(ends, before + shard_ids - waiting)) + 1)
                held.append((ids[start:end], copies[start:end], counts[start:end], tokens[before:ends[end - 1]]))
                waiting += int(ends[end - 1] - before)
                start = end
                if waiting >= shard_ids:
                    yield pa.RecordBatch.from_pylist([_shard(*map(np.concatenate, zip(*held)))], schema)
                    held, waiting = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([_shard(*map(np.concatenate, zip(*held)))], schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[k]) for name, k in map(str.split, SHARDS.split(", "))])
    ordered = id_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARDS).write.option("compression", "zstd").parquet(path)


def lookup(shard: dict, doc_ids: np.ndarray, copies: np.ndarray) -> list[np.ndarray | None]:
    """Token ids of the keys in one shard; ``None`` for a key that the shard does not hold."""
    keys = key_hashes(doc_ids, copies)
    slots = find_slots(keys, np.frombuffer(shard["displacements"], np.int64), shard["n_docs"])
    known = np.frombuffer(shard["fingerprints"], np.uint32)[slots] == fingerprints(keys)
    begins, ends = np.frombuffer(shard["begins"], np.int64)[slots], np.frombuffer(shard["ends"], np.int64)[slots]
    payload = np.frombuffer(shard["payload"], f"<u{shard['id_bytes']}")
    return [payload[b:e] if k else None for b, e, k in zip(begins, ends, known)]


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of the asked documents that exist; only shards whose range covers one of them are read."""
    wanted = np.array(sorted(set(doc_ids)), np.int64)
    near = F.exists(F.array(*map(F.lit, wanted.tolist())), lambda i: i.between(F.col("first_id"), F.col("last_id")))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for shard in batch.to_pylist():
            asked = wanted[(wanted >= shard["first_id"]) & (wanted <= shard["last_id"])]
            found = lookup(shard, asked, np.zeros(len(asked), np.int64))
            rows += [{"doc_id": i, "ids": ids.tolist()} for i, ids in zip(asked.tolist(), found) if ids is not None]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    shards = spark.read.schema(SHARDS).parquet(path)
    return map_batches(shards.where(near) if len(wanted) else shards.limit(0), run, "doc_id long, ids array<long>")


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, each read through its shard's index.

    ``start`` counts the ids of all documents before it, over all shards; the checksum covers the ids as little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for shard in batch.to_pylist():
            ids = np.frombuffer(shard["doc_ids"], np.int64)
            copies = np.arange(len(ids)) - np.searchsorted(ids, ids)
            copies += np.where(ids == shard["first_id"], shard["first_copy"], 0)
            found = lookup(shard, ids, copies)
            sizes = np.array([len(f) for f in found])
            parts.append(pa.table({
                "first_id": np.full(len(ids), shard["first_id"]), "first_copy": np.full(len(ids), shard["first_copy"]),
                "doc_id": pa.array(ids, mask=ids == NO_ID), "inside": np.cumsum(sizes) - sizes, "n_tokens": sizes,
                "ids_crc32": np.array([zlib.crc32(f.astype("<u4").tobytes()) for f in found], np.int64)}))
        return pa.concat_tables(parts).combine_chunks().to_batches()[0]

    rows = map_batches(shards, run, "first_id long, first_copy long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    totals = running_totals(shards.select("first_id", "first_copy", "n_ids"), ["first_id", "first_copy"], ["n_ids"])
    totals = totals.select("first_id", "first_copy", (F.col("cum_n_ids") - F.col("n_ids")).alias("before"))
    return rows.join(totals, ["first_id", "first_copy"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
