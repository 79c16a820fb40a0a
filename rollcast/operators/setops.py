"""Set operations: harmonised unions of several logs, distinct unions, source preference, aligned unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import json_str
from .normalize import digits_id, parse_date


def harmonize_union(notice_log: DataFrame) -> DataFrame:
    """One typed notice list from three logs: sheet (JSON payload), tracker (JSON payload) and archive.

    Loan ids must be digits after trimming and dates must parse; other rows are dropped.  Types are trimmed
    and upper-cased.  Duplicates within and across logs stay (``UNION ALL``).
    """
    sheet = notice_log.filter(F.col("log_source") == "sheet").select(
        "notice_row_id", "log_source",
        digits_id(json_str("payload", "$.loan_id")).alias("loan_id"),
        parse_date(json_str("payload", "$.issuance_date")).alias("notice_date"),
        F.upper(F.trim(json_str("payload", "$.notice_type"))).alias("notice_type"),
    )
    tracker = notice_log.filter(F.col("log_source") == "tracker").select(
        "notice_row_id", "log_source",
        digits_id(json_str("payload", "$.loan_id")).alias("loan_id"),
        parse_date(json_str("payload", "$.date"), ("yyyy-MM-dd",)).alias("notice_date"),
        F.upper(F.trim(F.col("notice_type"))).alias("notice_type"),
    )
    archive = notice_log.filter(F.col("log_source") == "archive").select(
        "notice_row_id", "log_source", "loan_id",
        F.col("issuance_date").alias("notice_date"),
        F.upper(F.trim(F.col("notice_type"))).alias("notice_type"),
    )
    out = sheet.unionByName(tracker).unionByName(archive)
    return out.filter(F.col("loan_id").isNotNull() & F.col("notice_date").isNotNull())


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``UNION``: each distinct row once (NULL equals NULL)."""
    return a.unionByName(b).distinct()


def prefer_source(primary: DataFrame, fallback: DataFrame, key: str) -> DataFrame:
    """All primary rows plus fallback rows whose key is absent from the primary (a plain anti join)."""
    missing = fallback.join(primary.select(key).dropna().distinct(), key, "left_anti")
    return primary.unionByName(missing, allowMissingColumns=True)


def union_aligned(frames: Sequence[DataFrame]) -> DataFrame:
    """Cast every frame to the first frame's schema (by column name) and concatenate them."""
    first = frames[0]
    out = first
    for df in frames[1:]:
        out = out.unionByName(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                          for f in first.schema.fields]))
    return out
