"""Byte-level BPE encoding and decoding of whole texts of any length.

A text is cut into overlapping chunks that are pre-tokenised independently.  Neighbouring chunks are stitched at the
first position inside their overlap where both have a pre-token boundary after a letter or digit: from a common boundary
on, the split pattern (which looks ahead, but only past white space, and never back) finds the same pre-tokens in both.  The stitched pieces hold whole pre-tokens, so
encoding them one by one gives the ids of the whole text.  Decoding concatenates the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from rollcast.llm.text import id_text, map_batches

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (one ``base64 id`` pair a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def stitched_pieces(text: str, pattern: regex.Pattern, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """``text`` in pieces that end at pre-token boundaries of the whole text.

    Where two chunks have no common boundary in their overlap (one very long pre-token), the chunk to the left is
    extended by another overlap until they do, at most to the end of the text.
    """
    pieces, start = [], 0
    while len(text) - start > chunk + overlap:
        meet, reach = start + chunk, overlap
        while True:
            end = min(len(text), meet + reach)
            # Boundaries near a cut end may move with the text that follows, so the last pre-token is left out.
            left = [m.end() for m in pattern.finditer(text, start, end)][:-2]
            right = {m.end() for m in pattern.finditer(text, meet, end)}
            cut = next((p for p in left if p > meet and p in right and text[p - 1].isalnum()), None)
            if cut or end == len(text):
                break
            reach *= 2
        if cut is None:
            break
        pieces.append(text[start:cut])
        start = cut
    return [*pieces, text[start:]]


class ByteBpe:
    """Encoder and decoder for one set of ranks; picklable, and built once in each Python worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.key = hashlib.sha256(repr((len(ranks), pattern, sorted(ranks.items())[:1000])).encode()).hexdigest()

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.pattern)

    def encode(self, text: str) -> list[int]:
        encoding, pattern = _encoding(self.key, self)
        if len(text) <= CHUNK + OVERLAP:
            return encoding.encode_ordinary(text)
        return [i for piece in stitched_pieces(text, pattern) for i in encoding.encode_ordinary(piece)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(_bytes_of(self.key, self).__getitem__, ids))


@lru_cache(maxsize=4)
def _compiled(key: str) -> dict:
    return {}


def _encoding(key: str, bpe: ByteBpe) -> tuple[tiktoken.Encoding, regex.Pattern]:
    held = _compiled(key)
    if "encoding" not in held:
        held["encoding"] = (tiktoken.Encoding("own", pat_str=bpe.pattern, mergeable_ranks=bpe.ranks, special_tokens={}),
                            regex.compile(bpe.pattern))
    return held["encoding"]


def _bytes_of(key: str, bpe: ByteBpe) -> dict[int, bytes]:
    held = _compiled(key)
    if "bytes" not in held:
        held["bytes"] = {rank: token for token, rank in bpe.ranks.items()}
    return held["bytes"]


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids``: the token ids of every whole text, one row per input row; NULL reads as empty.

    Special tokens are ordinary text.
    """
    bpe = ByteBpe(read_ranks(ranks_path))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [bpe.encode(text) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
            ["doc_id", "n_tokens", "ids"])

    return map_batches(id_text(docs, id_col, text_col), run, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, text_bytes`` from the ids of :func:`encode_documents`."""
    bpe = ByteBpe(read_ranks(ranks_path))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [bpe.decode(ids or []) for ids in batch.column("ids").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())],
                                          ["doc_id", "text_bytes"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, text_bytes binary")


def round_trip_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every text encoded and decoded again in one pass.

    The digests are lowercase hexadecimal, of the decimal ids joined by commas and of the decoded bytes.
    """
    bpe = ByteBpe(read_ranks(ranks_path))
    decimal = [b"%d" % i for i in range(max(bpe.ranks.values(), default=0) + 1)]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        numbers, encoded, decoded = [], [], []
        for text in batch.column("text"):
            ids = bpe.encode(text.as_py())
            numbers.append(len(ids))
            encoded.append(hashlib.sha256(b",".join(map(decimal.__getitem__, ids))).hexdigest())
            decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(numbers, pa.int64()), pa.array(encoded),
                                           pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(id_text(docs, id_col, text_col), run,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
