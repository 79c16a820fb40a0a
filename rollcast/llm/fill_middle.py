"""Fill-in-the-middle training texts by piece tables.

A document is never copied while it is rearranged.  It is a list of pieces, each naming a buffer, a start and an end:
the document's own bytes or those of a sentinel.  Cutting splits a piece in two, an arrangement puts pieces in another
order, and only the finished list is read, once, to build or to digest the text.  Restoring goes the same way: the
sentinels cut the arranged text into pieces, and the inverse order gives the document back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcast.llm.text import id_text, map_batches

PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Order of (prefix, middle, suffix) in each form, every part led by its sentinel.  The middle leads with the sentinel
#: that asks a model to fill it in, so it always comes last.
ORDER = {PSM: (0, 2, 1), SPM: (2, 0, 1)}


class Piece(NamedTuple):
    buffer: bytes
    start: int
    end: int


@dataclass(frozen=True)
class Arrangement:
    """How documents are cut and arranged: sentinels of prefix, middle and suffix, per cent of documents that are
    rearranged at all, and per cent of those that put the suffix first."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"
    rearranged: int = 100
    suffix_first: int = 50
    seed: int = 7

    def __post_init__(self) -> None:
        marks = (self.prefix, self.middle, self.suffix)
        bordered = any(m[:k] == m[-k:] for m in marks for k in range(1, len(m)))
        if not all(marks) or len(set(marks)) < 3 or bordered:
            raise ValueError("sentinels must differ, and none may be empty or end as it begins")

    @property
    def marks(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()


def cut(pieces: Sequence[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and from byte ``at`` of the text that they spell."""
    left: list[Piece] = []
    for i, piece in enumerate(pieces):
        size = piece.end - piece.start
        if at < size:
            middle = piece.start + at
            head = [piece._replace(end=middle)] if at else []
            return left + head, [piece._replace(start=middle), *pieces[i + 1:]]
        left.append(piece)
        at -= size
    return left, []


def spell(pieces: Sequence[Piece]) -> Iterator[memoryview]:
    """The bytes of each piece in turn, without copying them."""
    for piece in pieces:
        yield memoryview(piece.buffer)[piece.start:piece.end]


def digest(pieces: Sequence[Piece]) -> str:
    """SHA-256 of the text that the pieces spell."""
    out = hashlib.sha256()
    for part in spell(pieces):
        out.update(part)
    return out.hexdigest()


def arrange(parts: Sequence[Sequence[Piece]], form: str, marks: Sequence[bytes]) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each after its sentinel."""
    return [piece for k in ORDER[form] for piece in (Piece(marks[k], 0, len(marks[k])), *parts[k])]


def restore(text: bytes, form: str, marks: Sequence[bytes]) -> list[Piece]:
    """Pieces of an arranged text that spell the document it was made from."""
    if form == PLAIN:
        return [Piece(text, 0, len(text))]
    parts: dict[int, Piece] = {}
    start = len(marks[ORDER[form][0]])
    for k, following in zip(ORDER[form], (*ORDER[form][1:], None)):
        end = len(text) if following is None else text.index(marks[following], start)
        parts[k] = Piece(text, start, end)
        start = end + (0 if following is None else len(marks[following]))
    return [parts[k] for k in range(3)]


def line_ends(text: bytes) -> np.ndarray:
    """Byte position after each line; the last line may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def code_points(pieces: Sequence[Piece]) -> int:
    return sum(int(np.count_nonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80)) for part in spell(pieces))


def plan(doc_id: int | None, text: bytes, settings: Arrangement) -> tuple[int, str, int | None, int | None, list[Piece]]:
    """Number of lines, form, code points of prefix and middle, and the arranged pieces of one document."""
    whole = [Piece(text, 0, len(text))]
    ends = line_ends(text)
    n = len(ends)
    key = f"{settings.seed}:{'' if doc_id is None else doc_id}"
    draws = hashlib.sha256(key.encode()).digest()
    first, second, rearranged, order = (int.from_bytes(draws[k:k + 4], "big") for k in (0, 4, 8, 12))
    if not text or rearranged % 100 >= settings.rearranged or any(mark in text for mark in settings.marks):
        return n, PLAIN, None, None, whole
    low, high = sorted((first % (n + 1), second % (n + 1)))
    at = np.concatenate([[0], ends])
    head, suffix = cut(whole, int(at[high]))
    prefix, middle = cut(head, int(at[low]))
    form = SPM if order % 100 < settings.suffix_first else PSM
    pieces = arrange((prefix, middle, suffix), form, settings.marks)
    return n, form, code_points(prefix), code_points(middle), pieces


def fill_in_middle(docs: DataFrame, settings: Arrangement = Arrangement(), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n, form, prefix_chars, middle_chars, output, output_sha256``.

    A text of ``n`` lines is cut at two line ends drawn from its id into prefix, middle and suffix.  ``form`` says in
    which order ``output`` has them: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    the text as it is.  Plain are NULL and empty texts, those that contain a sentinel, and the share that the settings
    leave alone; their part lengths are NULL.  A NULL id draws like an empty one; rows that repeat an id draw alike.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [plan(i, t.encode(), settings) for i, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())]
        n, form, prefix, middle, pieces = zip(*rows) if rows else ((),) * 5
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
             pa.array(middle, pa.int64()), pa.array([b"".join(spell(p)) for p in pieces], pa.binary()).cast(pa.string()),
             pa.array([digest(p) for p in pieces], pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return map_batches(id_text(docs, id_col, text_col), run,
                       "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, "
                       "output_sha256 string")


def restored_texts(arranged: DataFrame, settings: Arrangement = Arrangement()) -> DataFrame:
    """``arranged`` with ``restored``, the document rebuilt from ``output`` and ``form`` alone, and
    ``restored_sha256``, in place of ``output``."""
    schema = arranged.drop("output").schema
    kept = list(schema.names)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = zip(batch["output"].to_pylist(), batch["form"].to_pylist())
        pieces = [restore(text.encode(), form, settings.marks) for text, form in texts]
        return pa.RecordBatch.from_arrays(
            [*(batch[c] for c in kept), pa.array([b"".join(spell(p)) for p in pieces], pa.binary()).cast(pa.string()),
             pa.array([digest(p) for p in pieces], pa.string())],
            [*kept, "restored", "restored_sha256"])

    return map_batches(arranged, run, schema.add("restored", "string").add("restored_sha256", "string"))
