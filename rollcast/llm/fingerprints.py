"""Document fingerprints by winnowing, in built-in SQL functions only.

Every run of ``gram`` words gets a hash; of each window of ``window`` neighbouring hashes the smallest is selected, the
rightmost one where several are equal.  Two texts that share at least ``gram + window - 1`` words in a row therefore
share a selected hash, and no hash of fewer than ``gram`` words counts.  Each selected hash keeps its word position.

A fingerprint is an array of longs: the upper 40 bits hold the hash, the lower 24 count down from the position, so the
plain minimum of a window is its rightmost smallest hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 8
POSITION_BITS = 24
_LAST = (1 << POSITION_BITS) - 1


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's inner functions read it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Selected hashes of a text in word order.

    Words are lower-cased runs without ASCII white space.  A text with fewer words than ``gram`` is one run; a NULL or
    wordless one has an empty fingerprint.  Positions count modulo 2^24.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def grams(hashes: Column) -> Column:
        runs = F.greatest(F.size(hashes) - gram + 1, F.least(F.size(hashes), F.lit(1)))
        return F.transform(F.slice(hashes, 1, runs), lambda _, i: F.xxhash64(F.slice(hashes, i + 1, gram))
                           .bitwiseAND(F.lit(~_LAST)).bitwiseOR(F.lit(_LAST) - i.bitwiseAND(F.lit(_LAST))))

    def selected(hashes: Column) -> Column:
        windows = F.greatest(F.size(hashes) - window + 1, F.least(F.size(hashes), F.lit(1)))
        return F.array_distinct(F.transform(F.slice(hashes, 1, windows),
                                            lambda _, i: F.array_min(F.slice(hashes, i + 1, window))))

    return _with(_with(F.transform(words, lambda w: F.xxhash64(w)), grams), selected)


def hashes_of(prints: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(prints, lambda p: F.shiftrightunsigned(p, POSITION_BITS)))


def positions_of(prints: Column) -> Column:
    """Word position of each selected hash."""
    return F.transform(prints, lambda p: F.lit(_LAST) - p.bitwiseAND(F.lit(_LAST)))


def fingerprint_text(prints: Column) -> Column:
    """A fingerprint as text: ``hash@position`` in word order, the hash in hexadecimal."""
    return F.array_join(F.transform(prints, lambda p: F.concat_ws(
        "@", F.hex(F.shiftrightunsigned(p, POSITION_BITS)), F.lit(_LAST) - p.bitwiseAND(F.lit(_LAST)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    return _with(F.struct(hashes_of(a).alias("a"), hashes_of(b).alias("b")), lambda s: F.when(
        F.size(s["a"]) + F.size(s["b"]) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(s["a"], s["b"])) / F.size(F.array_union(s["a"], s["b"]))))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every whole text, one row per input row."""
    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fingerprint"))
