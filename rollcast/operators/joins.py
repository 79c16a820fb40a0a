"""Joins: lookback (range) joins, as-of picks, rule matching, anti and semi joins, key normalisation.

Range joins are written as equi-joins.  A lookback of ``days`` days explodes the (small) spine to one row
per lookback day and joins the events on ``(key, day)``.  The join key is then as fine as the data allows:
a heavy user spreads over all of their active days rather than landing in one task, and no theta join or
cartesian product is planned.  Events should be pre-aggregated per key and day first wherever the measure
allows, which bounds the rows per join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bracket_list, phone10


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def lookback_days(spine: DataFrame, days: int = 30, min_lag: int = 1, cutoff: str = "cutoff_date",
                  day: str = "day", lag: str = "lag") -> DataFrame:
    """Each spine row once per lookback day: ``lag`` in [min_lag, days] and ``day = cutoff - lag``."""
    out = spine.withColumn(lag, F.explode(F.sequence(F.lit(min_lag), F.lit(days))))
    return out.withColumn(day, F.date_sub(F.col(cutoff), F.col(lag)))


def lookback_join(spine: DataFrame, events: DataFrame, key, event_day: str, days: int = 30, min_lag: int = 1,
                  cutoff: str = "cutoff_date") -> DataFrame:
    """Pair each spine row with the events of the same key dated ``min_lag`` to ``days`` days before the cutoff.

    Adds ``lag``.  Events on the cutoff day or later never match.  Repeated events give repeated rows.
    """
    keys = _keys(key)
    exploded = lookback_days(spine.select(*keys, cutoff), days, min_lag, cutoff, "__day", "lag")
    ev = events.withColumnRenamed(event_day, "__day") if event_day != "__day" else events
    return exploded.join(ev, [*keys, "__day"], "inner").drop("__day")


def asof_join(spine: DataFrame, versions: DataFrame, key, ts: str, tie: str, min_lag: int | None = None,
              max_lag: int | None = None, cutoff: str = "cutoff_date", payload: Sequence[str] = ()) -> DataFrame:
    """Newest version of the same key dated ``min_lag`` or more days before the cutoff (0 = the cutoff day
    counts), optionally at most ``max_lag`` days before it.  Ties on the timestamp go to the largest ``tie``.

    Exact and linear in the data, without pairing a spine row with every version of its key:

    * versions are reduced to the best one per (key, day) and per (key, month) in map-side combined
      aggregations;
    * a spine row is paired only with the version days of its own calendar month (at most 31 x 31 pairs
      per key and month);
    * the best version of all earlier months is carried forward by a window over each key's *months*
      (a handful of rows per key, however many versions it has) and spread to the months it covers, the
      months after a key's last version month being matched on the key alone (one row per key).

    Only ids and timestamps take part; the payload columns are fetched by id afterwards, so large
    documents never pass through a join or sort of the pick.
    """
    keys = _keys(key)
    lo = min_lag or 0
    best = F.struct(F.col(ts).alias("t"), F.col(tie).alias("i"))
    v = versions.select(*keys, tie, ts).withColumn("__eff", F.date_add(F.to_date(F.col(ts)), lo))
    per_day = v.groupBy(*keys, "__eff").agg(F.max(best).alias("__b")).withColumn(
        "__m", F.trunc("__eff", "month"))
    sp = spine.select(*keys, cutoff).withColumn("__m", F.trunc(F.col(cutoff), "month"))
    same = (sp.join(per_day, [*keys, "__m"]).filter(F.col("__eff") <= F.col(cutoff))
            .groupBy(*keys, cutoff).agg(F.max("__b").alias("__same")))
    per_month = per_day.groupBy(*keys, "__m").agg(F.max("__b").alias("__mb"))
    w = Window.partitionBy(*keys).orderBy("__m")
    carry = per_month.withColumns({
        "__cum": F.max("__mb").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "__next": F.lead("__m").over(w)})
    # Months after a version month, up to the next version month, inherit its running best; months after
    # a key's last version month take that month's running best (one row per key, joined on the key).
    inner = carry.filter(F.col("__next").isNotNull()).select(
        *keys, "__cum", F.explode(F.sequence(F.add_months("__m", 1), F.col("__next"),
                                             F.expr("INTERVAL 1 MONTH"))).alias("__m"))
    tail = carry.filter(F.col("__next").isNull()).select(*keys, F.col("__m").alias("__last"), "__cum")
    before = sp.join(inner, [*keys, "__m"]).select(*keys, cutoff, F.col("__cum").alias("__before")).unionByName(
        sp.join(tail, keys).filter(F.col("__m") > F.col("__last")).select(
            *keys, cutoff, F.col("__cum").alias("__before")))
    picked = (sp.select(*keys, cutoff).join(same, [*keys, cutoff], "left").join(before, [*keys, cutoff], "left")
              .withColumn("__p", F.greatest("__same", "__before")).filter(F.col("__p").isNotNull()))
    lag = F.datediff(F.col(cutoff), F.to_date(F.col("__p.t")))
    picked = picked.select(*keys, cutoff, F.col("__p.i").alias(tie), F.col("__p.t").alias(ts), lag.alias("lag"))
    if max_lag is not None:
        picked = picked.filter(F.col("lag") <= max_lag)
    if payload:
        picked = picked.join(versions.select(tie, *payload), tie, "inner")
    return picked


def rule_match_join(df: DataFrame, rules: DataFrame, dpd: str = "actual_dpd", date: str = "collect_date",
                    risk: str = "risk_band", language: str = "language") -> DataFrame:
    """Left theta join of loan-days to dated calling rules; unmatched loan-days keep one row with NULL rule.

    The rule table is a small dimension of dated rules (tens of rows), so it is broadcast.  List criteria are
    parsed once on the rule side.
    """
    r = rules.select(
        "rule_id", "start_dpd", "end_dpd", "start_date", "end_date", "call_type", "cohort_size",
        bracket_list("risk_bucket").alias("__risk"), bracket_list("language").alias("__lang"),
    )
    cond = (
        F.col(dpd).between(F.col("start_dpd"), F.col("end_dpd"))
        & (F.col(date) >= F.col("start_date"))
        & (F.col("end_date").isNull() | (F.col(date) <= F.col("end_date")))
        & F.coalesce(F.array_contains(F.col("__risk"), F.lower(F.trim(F.col(risk)))), F.lit(False))
        & F.coalesce(F.array_contains(F.col("__lang"), F.lower(F.trim(F.col(language)))), F.lit(False))
    )
    return df.join(F.broadcast(r), cond, "left").drop(
        "start_dpd", "end_dpd", "start_date", "end_date", "__risk", "__lang"
    )


def prefilter_events(events: DataFrame, spine: DataFrame, key: str = "user_id", ts: str = "date",
                     days: int = 30, cutoff: str = "cutoff_date") -> DataFrame:
    """Semi-join events to spine keys, limited to days in [min cutoff - days, max cutoff)."""
    return within_lookbacks(events, spine, ts, days, cutoff).join(spine.select(key).distinct(), key, "left_semi")


def within_lookbacks(events: DataFrame, spine: DataFrame, ts: str = "date", days: int = 30, cutoff: str = "cutoff_date"
                     ) -> DataFrame:
    """Events on the days that the lookbacks of any spine row can reach.

    The two bounds are computed once (a two-value aggregate) and applied as literals, so they reach the
    Parquet scan as pushed filters.
    """
    bounds = spine.agg(F.min(cutoff).alias("lo"), F.max(cutoff).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return events.limit(0)
    import datetime as dt

    lo = bounds["lo"] - dt.timedelta(days=days)
    hi = bounds["hi"]
    return events.filter((F.col(ts) >= F.lit(dt.datetime.combine(lo, dt.time()))) &
                         (F.col(ts) < F.lit(dt.datetime.combine(hi, dt.time()))))


def exclude_keys(df: DataFrame, blocked: DataFrame, on) -> DataFrame:
    """Drop rows whose key appears in ``blocked`` (a plain anti join, safe with NULL keys)."""
    return df.join(blocked.select(*_keys(on)).dropna().distinct(), _keys(on), "left_anti")


def band_anti_join(left: DataFrame, right: DataFrame, key, date: str, days: int = 1, later: bool = True) -> DataFrame:
    """Drop left rows with a right row of the same key dated within ±``days`` days.

    The right side is exploded to the days it blocks (at most ``2 * days + 1``), so the anti join is an equi-join.
    Without ``later``, right rows after the left row's day are ignored, as features of a past cutoff need.
    """
    keys = _keys(key)
    blocked = right.select(*keys, F.col(date).alias("__d")).distinct().withColumn(
        "__off", F.explode(F.sequence(F.lit(-days if later else 0), F.lit(days)))
    ).select(*keys, F.date_add(F.col("__d"), F.col("__off")).alias(date)).distinct()
    return left.join(blocked, [*keys, date], "left_anti")


def normalized_key_join(left: DataFrame, right: DataFrame, left_phone: str = "phone", right_phone: str = "phone",
                        out: str = "phone10") -> DataFrame:
    """Equi-join on the normal form of two phone spellings (see :func:`phone10`)."""
    lft = left.filter(F.col(left_phone).isNotNull()).withColumn(out, phone10(left_phone))
    rgt = right.withColumn(out, phone10(right_phone)).drop(right_phone) if right_phone != out else right
    return lft.join(rgt, out, "inner")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join where a NULL key matches a NULL key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def predecessor_join(loans: DataFrame) -> DataFrame:
    """Previous loan's amount, tenure and instalment, the amount ratio and the days between disbursals."""
    prev = loans.select(
        F.col("loan_id").alias("last_loan_id"),
        F.col("loan_amount").alias("prev_loan_amount"),
        F.col("tenure_months").alias("prev_tenure_months"),
        F.col("actual_ideal_edi").alias("prev_ideal_edi"),
        F.col("loan_disbursed_date").alias("prev_disbursed_date"),
    )
    out = loans.join(prev, "last_loan_id", "left")
    return out.select(
        "loan_id", "prev_loan_amount", "prev_tenure_months", "prev_ideal_edi",
        F.when(F.col("prev_loan_amount") != 0, F.try_divide(F.col("loan_amount"), F.col("prev_loan_amount")))
        .alias("amount_ratio"),
        F.datediff("loan_disbursed_date", "prev_disbursed_date").alias("days_between_disbursals"),
    )


def densify_days(spine: DataFrame, daily: DataFrame, key: str = "user_id", day: str = "day", days: int = 30,
                 fill: dict | None = None, cutoff: str = "cutoff_date") -> DataFrame:
    """Every spine row with all ``days`` lookback days, left-joined to per-day facts (filled where absent)."""
    grid = lookback_days(spine.select(key, cutoff), days, 1, cutoff, day, "lag")
    out = grid.join(daily, [key, day], "left")
    return out.fillna(fill) if fill else out


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Top-1 per group by descending ``order`` (a row_number filter Spark plans as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def interval_overlap_latest(loans: DataFrame, leads: DataFrame, key: str = "phone10") -> DataFrame:
    """Newest lead of the same key whose ``[lead_created_at, lead_updated_at]`` overlaps the loan's lifetime.

    A loan lives from its disbursal to its end date, and without end while open.  The lead changed last wins, then the
    largest id.
    """
    ended = F.to_date("lead_created_at") > F.col("actual_loan_end_date")
    j = loans.join(leads, key, "inner").filter(
        (F.to_date("lead_updated_at") >= F.col("loan_disbursed_date")) & ~F.coalesce(ended, F.lit(False)))
    return latest_per_group(j, ["loan_id"], [F.col("lead_updated_at").desc(), F.col("lead_id").desc()])
