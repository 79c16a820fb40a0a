"""Sequence operators: running sums, runs of consecutive days, incident dedupe, gaps, milestones and
interval concurrency.

Windows are always partitioned by an entity key whose rows are naturally bounded (a mandate's events, a
loan's mandates, one lookback of one counterparty).  Runs of days are found with an anti join against the
day before instead of an ordered window, so a user with many bounce days is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_balance(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str = "amount",
                    out: str = "balance") -> DataFrame:
    """Cumulative ``amount`` over each key's rows in ``order`` (that row and all before it)."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(amount).over(w))


def collapse_consecutive_days(days: DataFrame, keys: Sequence[str], date: str, out: str | None = None
                              ) -> DataFrame:
    """First day of each run of consecutive days per key: keep a day when the day before is absent."""
    distinct = days.select(*keys, date).distinct()
    before = distinct.select(*keys, F.date_add(F.col(date), 1).alias(date))
    kept = distinct.join(before, [*keys, date], "left_anti")
    return kept.withColumnRenamed(date, out) if out else kept


def event_gaps(df: DataFrame, key: str, ts: str, tie: str, rapid: int = 60, slow: int = 86400) -> DataFrame:
    """Whole seconds since the key's previous event, with rapid (< ``rapid``) and slow (> ``slow``) flags."""
    w = Window.partitionBy(key).orderBy(ts, tie)
    gap = F.timestamp_diff("SECOND", F.lag(ts).over(w), F.col(ts))
    out = df.withColumn("gap_seconds", gap)
    return out.withColumns({
        "rapid": F.when(F.col("gap_seconds").isNotNull(), (F.col("gap_seconds") < rapid).cast("int")),
        "slow": F.when(F.col("gap_seconds").isNotNull(), (F.col("gap_seconds") > slow).cast("int")),
    })


def milestone_split(df: DataFrame, key: str, ts: str, is_milestone: Column, is_after_event: Column,
                    first: str = "first_active") -> DataFrame:
    """First milestone time per key; flags for events before it (or never reached) and events after it."""
    w = Window.partitionBy(key)
    out = df.withColumn(first, F.min(F.when(is_milestone, F.col(ts))).over(w))
    return out.withColumns({
        "before_active": (F.col(first).isNull() | (F.col(ts) < F.col(first))).cast("int"),
        "cancel_after_active": F.coalesce(is_after_event & (F.col(ts) > F.col(first)), F.lit(False)).cast("int"),
    })


def max_concurrency(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Peak number of intervals open at once per key, 0 when none overlap.

    Each interval becomes a +1 point at its start and a -1 point at its end; ends sort before starts at the
    same instant, so touching or empty intervals never overlap.  The peak is the running-sum maximum.
    """
    pts = df.select(
        *keys,
        F.explode(F.array(
            F.struct(F.col(start).alias("t"), F.lit(1).alias("d")),
            F.struct(F.col(end).alias("t"), F.lit(-1).alias("d")),
        )).alias("p"),
    ).select(*keys, "p.t", "p.d")
    w = Window.partitionBy(*keys).orderBy("t", "d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = pts.withColumn("open", F.sum("d").over(w))
    peak = run.groupBy(*keys).agg(F.max("open").alias("peak"))
    return peak.withColumn("peak", F.greatest(F.col("peak"), F.lit(0)).cast("bigint"))


PERIOD_LOG_SCHEMA = "array<struct<START_DATE: string, END_DATE: string>>"


def interval_log_stats(df: DataFrame, log: str) -> DataFrame:
    """From a JSON list of {START_DATE, END_DATE}: periods kept, total days and the sum of positive gaps.

    Items missing either date are skipped.  An empty, NULL or unparsable log gives 0 periods and NULL sums.
    """
    items = F.from_json(F.col(log), PERIOD_LOG_SCHEMA)
    dated = F.transform(items, lambda x: F.struct(
        F.try_to_date(x.getField("START_DATE"), "yyyy-MM-dd").alias("s"),
        F.try_to_date(x.getField("END_DATE"), "yyyy-MM-dd").alias("e"),
    ))
    kept = F.array_sort(F.filter(dated, lambda x: x.getField("s").isNotNull() & x.getField("e").isNotNull()))
    n = F.when(kept.isNotNull(), F.size(kept)).otherwise(0)
    total = F.aggregate(kept, F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.datediff(x.getField("e"), x.getField("s")))
    pairs = F.arrays_zip(F.slice(kept, F.lit(2), n).alias("cur"), kept.alias("prev"))
    gaps = F.aggregate(
        F.filter(pairs, lambda p: p.getField("cur").isNotNull()), F.lit(0).cast("bigint"),
        lambda acc, p: acc + F.greatest(
            F.datediff(p.getField("cur").getField("s"), p.getField("prev").getField("e")), F.lit(0)),
    )
    return df.withColumns({
        "periods": n.cast("bigint"),
        "total_days": F.when(n > 0, total),
        "gap_days": F.when(n > 0, gaps),
    })
