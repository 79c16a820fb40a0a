"""Winnowing against a plain version, and its match guarantee."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rollcast.llm import fingerprints as fp


def expected(hashes, window):
    """Positions of the rightmost minimum of every window."""
    out = []
    for i in range(max(1, len(hashes) - window + 1) if hashes else 0):
        part = hashes[i:i + window]
        at = i + max(j for j, h in enumerate(part) if h == min(part))
        if at not in out:
            out.append(at)
    return out


def test_selected_positions(spark):
    """Made-up texts, some with a word repeated so that windows hold equal hashes."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices("ab", k=n)) for n in (0, 1, 2, 3, 4, 9, 30, 200)] + ["a " * 60, None, " \n", "a" * 70000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, fingerprint string")
    rows = docs.select("text", fp.positions_of(fp.fingerprint(F.col("text"), 3, 4)).alias("at"),
                       fp.fingerprint(F.col("text"), 3, 1).alias("all")).collect()
    for r in rows:
        n = len((r.text or "").split())
        assert len(r["all"]) == (max(1, n - 2) if n else 0)
        assert list(r["at"]) == expected([h >> fp.POSITION_BITS for h in r["all"]], 4)
    assert fp.fingerprint_documents(docs.limit(0)).count() == 0


def test_shared_passage_is_always_found(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(100):
        shared = [f"s{rng.random()}" for _ in range(fp.GRAM + fp.WINDOW - 1)]
        rows.append(tuple(" ".join([f"{rng.random()}" for _ in range(rng.randrange(40))] + shared
                                   + [f"{rng.random()}" for _ in range(rng.randrange(40))]) for _ in "ab"))
    near = fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b")))
    assert spark.createDataFrame(rows, "a string, b string").where(near > 0).count() == len(rows)
    alike = spark.createDataFrame([("x Y z", "X y Z"), ("", None), ("a", ""), ("a b", "c d")], "a string, b string")
    assert [r[0] for r in alike.coalesce(1).select(near).collect()] == [1.0, 1.0, 0.0, 0.0]
