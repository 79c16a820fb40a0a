"""Model evaluation over distributed scored rows: threshold sweep, best threshold, KS at coverage,
classification metrics, gains table and score summaries.

Scored rows carry a label ``y`` (0/1) and a score ``p``.  Rank-based metrics find exact cuts of the order by
score with :mod:`rollcast.operators.rank`; threshold metrics reduce the rows to at most 362 grid cells first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.rank import GlobalOrder, running_totals

N_THRESHOLDS = 361


def threshold_at(k) -> Column:
    """Threshold k of the sweep: 0.01 + k * 0.98 / 360 (evaluated left to right, as doubles)."""
    kc = k if isinstance(k, Column) else F.lit(k)
    return F.lit(0.01) + kc.cast("double") * F.lit(0.98) / F.lit(360.0)


def _cell(p: Column) -> Column:
    """Number of sweep thresholds <= p, found from an estimate and corrected against the exact thresholds."""
    k0 = F.floor((p - F.lit(0.01)) * F.lit(360.0) / F.lit(0.98)).cast("int")
    k0 = F.least(F.greatest(k0, F.lit(-1)), F.lit(N_THRESHOLDS - 1))
    c = k0 + 1
    c = c - F.when((k0 >= 0) & (threshold_at(k0) > p), 1).otherwise(0)
    c = c + F.when((k0 + 1 <= N_THRESHOLDS - 1) & (threshold_at(k0 + 1) <= p), 1).otherwise(0)
    return c


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def threshold_sweep(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Precision, recall and F1 of ``p >= t`` for the 361 thresholds from 0.01 to 0.99."""
    spark = scored.sparkSession
    cells = scored.groupBy(_cell(F.col(p)).alias("cell")).agg(
        F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) != 1).alias("neg"))
    grid = spark.range(N_THRESHOLDS).select(F.col("id").cast("int").alias("k"))
    # Both sides are bounded by 362 rows; a row is predicted positive at threshold k when its cell > k.
    j = grid.join(F.broadcast(cells), F.col("cell") > F.col("k"), "left")
    agg = j.groupBy("k").agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"),
                             F.coalesce(F.sum("neg"), F.lit(0)).alias("fp"))
    total = cells.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"))
    out = agg.crossJoin(F.broadcast(total))
    prec = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio(F.col("tp"), F.col("P"))
    out = out.select(threshold_at(F.col("k")).alias("threshold"), prec.alias("precision"), rec.alias("recall"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).orderBy("threshold")


def best_threshold(sweep: DataFrame, floor: float = 0.2) -> DataFrame:
    """Best F1 (then recall, precision, smaller threshold) among rows meeting the precision floor; when none
    does, the best over all rows with ``satisfied`` false."""
    meets = F.col("precision") >= F.lit(floor)
    any_meets = F.max(meets.cast("int")).over(Window.partitionBy())
    ranked = sweep.withColumn("satisfied", any_meets == 1).filter(~F.col("satisfied") | meets)
    return ranked.orderBy(F.col("f1").desc(), F.col("recall").desc(), F.col("precision").desc(),
                          F.col("threshold").asc()).limit(1).select("threshold", "precision", "recall", "f1",
                                                                    "satisfied")


def ks_at_coverage(scored: DataFrame, coverage: float = 0.5, y: str = "y", p: str = "p",
                   tie: tuple[str, ...] = ("loan_id", "cutoff_date")) -> DataFrame:
    """KS = |TP_top / P - FP_top / N| within the top ``ceil(n * coverage)`` rows by descending score."""
    spark = scored.sparkSession
    ranked = GlobalOrder(scored, [-F.col(p), *tie])
    if ranked.rows == 0:
        return spark.createDataFrame([(0, 0.0)], "rows_covered bigint, ks double")
    top = int(math.ceil(ranked.rows * coverage))
    covered = ranked.band([top]) == 0
    agg = scored.agg(
        F.count_if(covered & (F.col(y) == 1)).alias("tp"), F.count_if(covered & (F.col(y) != 1)).alias("fp"),
        F.count_if(F.col(y) == 1).alias("P"), F.count_if(F.col(y) != 1).alias("N"))
    ks = F.abs(_ratio(F.col("tp"), F.col("P")) - _ratio(F.col("fp"), F.col("N")))
    return agg.select(F.lit(top).cast("bigint").alias("rows_covered"), ks.alias("ks"))


def score_table(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Positives and negatives per distinct score (a map-side combined aggregate)."""
    return scored.groupBy(F.col(p).alias("p")).agg(F.count_if(F.col(y) == 1).alias("pos"),
                                                   F.count_if(F.col(y) != 1).alias("neg"))


def roc_auc_and_ap(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """ROC-AUC (ties count half) and average precision (step sum over distinct scores, descending)."""
    table = score_table(scored, y, p)
    cum = running_totals(table, [F.col("p").desc()], ["pos", "neg"])
    tot = table.agg(F.sum("pos").alias("tot_pos"), F.sum("neg").alias("tot_neg"))
    j = cum.crossJoin(F.broadcast(tot))
    # Negatives scored strictly below p = N - cum_neg; ties add half.
    auc_term = F.col("pos") * ((F.col("tot_neg") - F.col("cum_neg")) + F.lit(0.5) * F.col("neg"))
    ap_term = _ratio(F.col("pos"), F.col("tot_pos")) * _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    agg = j.agg(F.sum(auc_term).alias("a"), F.sum(ap_term).alias("ap"), F.first("tot_pos").alias("tp_"),
                F.first("tot_neg").alias("tn_"))
    return agg.select(_ratio(F.col("a"), F.col("tp_") * F.col("tn_")).alias("roc_auc"),
                      F.coalesce(F.col("ap"), F.lit(0.0)).alias("average_precision"))


def classification_metrics(scored: DataFrame, threshold: float = 0.5, y: str = "y", p: str = "p") -> DataFrame:
    """ROC-AUC, average precision and the confusion matrix with per-class scores at ``threshold``."""
    pred = F.col(p) >= F.lit(threshold)
    conf = scored.agg(
        F.count_if(pred & (F.col(y) == 1)).alias("tp"), F.count_if(pred & (F.col(y) != 1)).alias("fp"),
        F.count_if(~pred & (F.col(y) != 1)).alias("tn"), F.count_if(~pred & (F.col(y) == 1)).alias("fn"))
    out = roc_auc_and_ap(scored, y, p).crossJoin(conf)

    def f1(pr, rc):
        return _ratio(2 * pr * rc, pr + rc)

    p1 = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r1 = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0 = _ratio(F.col("tn"), F.col("tn") + F.col("fn"))
    r0 = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    return out.select("roc_auc", "average_precision", "tp", "fp", "tn", "fn",
                      p1.alias("precision_1"), r1.alias("recall_1"), f1(p1, r1).alias("f1_1"),
                      p0.alias("precision_0"), r0.alias("recall_0"), f1(p0, r0).alias("f1_0"))


def decile_ends(n: int, buckets: int = 10) -> list[int]:
    """End position (1-based, inclusive) of each bucket: round(d * n / buckets), halves to even."""
    return [int(round(d * n / buckets)) for d in range(1, buckets + 1)]


def decile_lift_ks(scored: DataFrame, y: str = "y", p: str = "p", tie: tuple[str, ...] = ("loan_id", "cutoff_date"),
                   buckets: int = 10) -> DataFrame:
    """Gains table by descending score in ``buckets`` position buckets."""
    ranked = GlobalOrder(scored, [-F.col(p), *tie])
    decile = ranked.band(decile_ends(ranked.rows, buckets)[:-1]) + 1
    per = scored.withColumn("decile", decile).groupBy("decile").agg(
        F.max(p).alias("score_max"), F.min(p).alias("score_min"), F.count(F.lit(1)).alias("count"),
        F.count_if(F.col(y) == 1).alias("events"), F.count_if(F.col(y) != 1).alias("non_events"))
    # At most ``buckets`` rows from here on.
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    allw = Window.partitionBy()
    out = per.withColumns({
        "cum_events": F.sum("events").over(w), "cum_nonevents": F.sum("non_events").over(w),
        "cum_count": F.sum("count").over(w), "E": F.sum("events").over(allw), "NE": F.sum("non_events").over(allw),
        "T": F.sum("count").over(allw)})
    overall = _ratio(F.col("E"), F.col("T"))
    out = out.withColumns({
        "event_rate": _ratio(F.col("events"), F.col("count")),
        "cum_events_pct": _ratio(F.col("cum_events"), F.col("E")),
        "cum_nonevents_pct": _ratio(F.col("cum_nonevents"), F.col("NE"))})
    out = out.withColumns({
        "lift": _ratio(F.col("event_rate"), overall),
        "cum_lift": _ratio(_ratio(F.col("cum_events"), F.col("cum_count")), overall),
        "ks": F.abs(F.col("cum_events_pct") - F.col("cum_nonevents_pct"))})
    return out.select(F.col("decile").cast("int"), "score_max", "score_min", "count", "events", "non_events",
                      "event_rate", "cum_events", "cum_nonevents", "cum_events_pct", "cum_nonevents_pct", "lift",
                      "cum_lift", "ks").orderBy("decile")


def score_summary(scored: DataFrame, p: str = "risk_probability", label: str = "risk_label") -> DataFrame:
    """Rows, risky count and share, and the minimum, median (mean of the middle two) and maximum score.

    The median is read at the middle positions of the order by score instead of buffering every score of the batch in
    one aggregate.
    """
    ranked = GlobalOrder(scored, [p])
    n = ranked.rows
    middle = sum(ranked.key_at(k)[0] for k in ((n - 1) // 2, n // 2)) / 2 if n else None
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("risky"), F.min(p).alias("min_p"),
                     F.max(p).alias("max_p"))
    return agg.select("rows", "risky", _ratio(F.col("risky"), F.col("rows")).alias("risky_share"), "min_p",
                      F.lit(middle).cast("double").alias("median_p"), "max_p")
