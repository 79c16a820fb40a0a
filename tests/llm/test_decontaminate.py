"""Planted benchmark passages are found, with replaced words, and nothing else."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from rollcast.llm.decontaminate import Benchmark, benchmark_overlaps, copied_part, decontaminated


def made_up(rng, n):
    return [f"w{rng.randrange(400)}" for _ in range(n)]


def test_planted_passages(spark):
    """Texts are made up; documents 0-3 hold item 0 whole, edited, in part and not at all."""
    rng = random.Random(1)
    item, other, short = made_up(rng, 30), made_up(rng, 15), made_up(rng, 7)
    edited = list(item)
    edited[10] = edited[21] = "replaced"
    docs = [
        (0, " ".join(made_up(rng, 50) + item + made_up(rng, 20))), (1, "\n".join(edited).upper()),
        (2, " ".join(item[:16])), (3, " ".join(item[:9] + made_up(rng, 5000))), (4, None), (5, ""), (6, "w1"),
        (7, " ".join(made_up(rng, 9) + short)), (8, " ".join(other + item)), (8, " ".join(other)),
        (9, " ".join(item[:15])), (10, " ".join(item[15:])), (None, " ".join(item))]
    docs = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, item_id int").coalesce(1)
    items = [(0, " ".join(item)), (1, " ".join(other)), (2, " ".join(short)), (3, "w1"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_overlaps(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.item_id) for r in rows), key=str) == sorted(
        [(0, 0), (1, 0), (2, 0), (7, 2), (8, 0), (8, 1), (8, 1), (9, 0), (10, 0), (None, 0)], key=str)
    first = next(r for r in rows if r.doc_id == 0)
    assert (first.doc_word, first.overlap_words, first.matching_words) == (50, 30, 30)
    assert next(r.matching_words for r in rows if r.doc_id == 1) == 28
    left = decontaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6]
    assert decontaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def items_table(*items):
    return pa.table({"item_id": list(range(len(items))), "text": [" ".join(i) for i in items]})


def test_short_items_are_found_wherever_words_were_replaced():
    """Every way to replace up to a fifth of the words of made-up items of 5 to 18 words."""
    for n in range(5, 19):
        item = [f"i{k}" for k in range(n)]
        most = n // 5 if n > 8 else 0
        copies = [["x", *("new" if k in gone else w for k, w in enumerate(item)), "y"]
                  for r in range(most + 2) for gone in combinations(range(n), r)]
        found = {row[0] for row in Benchmark(items_table(item)).overlaps(pa.array([" ".join(c) for c in copies]))}
        allowed = {i for i, c in enumerate(copies) if c.count("new") <= most}
        assert allowed <= found and (n > 13 or found == allowed), n


def test_parts_of_long_items_are_found_whenever_verification_accepts_them():
    """Made-up copies of parts of an item, with few to very many replaced words."""
    rng = random.Random(4)
    item = [f"i{k}" for k in range(45)]
    docs, expected = [], set()
    for i in range(3000):
        low, rate = rng.randrange(30), rng.choice([0.1, 0.25, 0.35, 0.45])
        same = np.array([rng.random() > rate for _ in item[low:low + rng.randrange(13, 40)]])
        docs.append(" ".join(w if s else "new" for w, s in zip(item[low:], same)))
        if copied_part(same, len(item)):
            expected.add(i)
    found = {row[0] for row in Benchmark(items_table(item)).overlaps(pa.array(docs))}
    assert found == expected and 500 < len(found) < 2900
