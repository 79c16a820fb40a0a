"""Fill-in-the-middle texts against a plain version on strings, and restored exactly."""

from __future__ import annotations

import hashlib
import re

import pytest

from rollcast.llm import fill_middle as fm

# Made-up texts: without a last line feed, with sentinels or parts of them, empty, NULL, long and with wide letters.
TEXTS = ["one\ntwo\nthree", "one\n\n\n", "\n", "a", "", None, "has <S> inside\nb", "<P", "ends with <\n<\n<S\n<M", "é\n𝄞è\nx\n" * 50,
         "line\n" * 40000, "no line feed " * 20000, "\r\n\r\n", *(f"text {i}\n" * i for i in range(40))]


def plain_version(doc_id, text, settings):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"{settings.seed}:{doc_id}".encode()).hexdigest()
    h = [int(digits[k:k + 8], 16) for k in (0, 8, 16, 24)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= settings.rearranged:
        return len(units), "plain", None, None, text
    if h[3] % 100 < settings.suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("settings", [fm.Arrangement(), fm.Arrangement(rearranged=60, suffix_first=20, seed=3)])
def test_equals_plain_version_and_restores(spark, settings):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, output string").repartition(3)
    arranged = fm.fill_in_middle(docs, settings)
    got = {r.doc_id: r for r in arranged.collect()}
    back = {r.doc_id: r for r in fm.restored_texts(arranged, settings).collect()}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for doc_id, text in rows:
        r = got[doc_id]
        expected = plain_version(doc_id, text, settings)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert r.output_sha256 == hashlib.sha256(expected[-1].encode()).hexdigest()
        assert back[doc_id].restored == (text or "")
        assert back[doc_id].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_cuts_split_pieces():
    whole = [fm.Piece(b"abcdef", 0, 6), fm.Piece(b"xyz", 1, 3)]
    for at in range(9):
        left, right = fm.cut(whole, at)
        assert b"".join(fm.spell(left)) == b"abcdefyz"[:at] and b"".join(fm.spell(right)) == b"abcdefyz"[at:]


def test_missing_id_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a\nb\n"), (None, None)], "doc_id long, text string")
    assert sorted(r.restored for r in fm.restored_texts(fm.fill_in_middle(rows)).collect()) == ["", "a\nb\n"]
    assert fm.restored_texts(fm.fill_in_middle(rows.where("false"))).count() == 0


def test_ambiguous_sentinels_are_refused():
    for marks in ({"prefix": "aba"}, {"middle": ""}, {"suffix": "<P>"}):
        with pytest.raises(ValueError):
            fm.Arrangement(**marks)
