"""Combining feature tables: key resolution by name, first-wins left joins and checked one-to-one merges."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _norm(name: str) -> str:
    return re.sub(r"[^0-9a-z]", "", name.lower())


def resolve_key(columns: Sequence[str], key: str, aliases: dict[str, Sequence[str]] | None = None) -> str:
    """The column of ``columns`` that stands for ``key``: exact name, then equal after dropping
    non-alphanumerics and case, then a declared alias.  Anything else is an error."""
    if key in columns:
        return key
    matches = [c for c in columns if _norm(c) == _norm(key)]
    if len(matches) == 1:
        return matches[0]
    for alias in (aliases or {}).get(key, ()):
        if alias in columns:
            return alias
    raise KeyError(f"cannot resolve key column {key!r} among {list(columns)}")


def combine_features(base: DataFrame, tables: Sequence[tuple[DataFrame, Sequence[str]]],
                     aliases: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Left-join each (table, keys) to ``base`` in order; the first of any same-named column wins.

    Key columns of a table are resolved by name (see :func:`resolve_key`) and renamed to the base's names.
    """
    out = base
    order = list(base.columns)
    for table, keys in tables:
        mapping = {resolve_key(table.columns, k, aliases): k for k in keys}
        renamed = table.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in table.columns])
        taken = set(out.columns)
        new_cols = [c for c in renamed.columns if c not in keys and c not in taken]
        out = out.join(renamed.select(*keys, *new_cols), list(keys), "left")
        order += new_cols
    return out.select(*[F.col(f"`{c}`") for c in order])


def merge_parts(parts: Sequence[DataFrame], keys: Sequence[str], how: str = "left"
                ) -> tuple[DataFrame, list[dict]]:
    """Merge parts one-to-one on ``keys`` after reducing each part to one row per key.

    Columns of a later part that an earlier part already has are dropped from it.  Returns the merged frame
    and a coverage report per part (rows matched and unmatched against the first part); a merge that is not
    one-to-one raises.
    """
    keys = list(keys)
    first = parts[0].dropDuplicates(keys)
    out = first
    report = []
    base_rows = first.count()
    for i, part in enumerate(parts[1:], start=1):
        p = part.dropDuplicates(keys)
        extra = [c for c in p.columns if c not in out.columns]
        p = p.select(*keys, *extra)
        tagged = p.withColumn(f"__in_{i}", F.lit(True))
        merged = out.join(tagged, keys, how)
        counts = merged.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col(f"__in_{i}").isNotNull()).alias("matched")).first()
        if how == "left" and counts["rows"] != base_rows:
            raise ValueError(f"part {i} does not merge one-to-one on {keys}")
        report.append({"part": i, "matched": int(counts["matched"]), "unmatched": int(counts["rows"] - counts["matched"])})
        log.info("part %d: %d matched, %d unmatched", i, counts["matched"], counts["rows"] - counts["matched"])
        out = merged.drop(f"__in_{i}")
    return out, report
