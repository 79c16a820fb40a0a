"""Jobs over versioned documents: bank statements and credit-bureau reports.

The as-of pick runs on ids and timestamps only; the JSON payload is fetched and parsed after the pick, so
large documents never pass through a sort.  Nested nodes are flattened with ``explode``; report-level
aggregates are computed once per report and then attached to every cutoff that picked the report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bands import B3, Band
from ..functions.columns import json_int, json_str
from ..functions.division import divide
from ..operators import aggregates as A
from ..operators import joins as J
from ..operators import nested as Nst
from ..operators import normalize as N
from ..operators.setops import prefer_source as prefer_rows
from ..sources.tables import Sources


def user_spine(src: Sources) -> DataFrame:
    return src.loan_daily.filter(F.col("actual_dpd") == 3).select(
        "user_id", F.col("collect_date").alias("cutoff_date")).dropna().distinct()


# ---------------------------------------------------------------- bank statements


def flatten_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per transaction of each bank statement, with positions, amount, balance, mode, time and type."""
    return Nst.flatten_statement(Sources(spark, source_dir).bank_statements)


def map_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel label of each statement transaction's mode (exact, case-sensitive; 'NA' otherwise)."""
    tx = Nst.flatten_statement(Sources(spark, source_dir).bank_statements)
    return tx.select("statement_id", "account_pos", "txn_pos", "mode",
                     N.map_codes("mode", N.STATEMENT_CHANNELS, "NA").alias("channel"))


def statement_pick(src: Sources, spine: DataFrame) -> DataFrame:
    return J.asof_join(spine, src.bank_statements, "user_id", "created_at", "statement_id", min_lag=0,
                       payload=["data"])


def asof_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: the newest bank statement fetched on or before the cutoff day."""
    src = Sources(spark, source_dir)
    return statement_pick(src, user_spine(src)).select("user_id", "cutoff_date", "statement_id", "created_at", "data")


def statement_measures() -> tuple[A.Measure, ...]:
    """Measures of statement transactions per band: direction totals, balances and channels by direction."""
    base = (
        A.Measure("credit_count", F.col("credit"), "count"),
        A.Measure("debit_count", F.col("debit"), "count"),
        A.Measure("credit_sum", F.col("credit"), "sum", 0.0),
        A.Measure("debit_sum", F.col("debit"), "sum", 0.0),
        A.Measure("credit_max", F.col("credit"), "max", None),
        A.Measure("debit_max", F.col("debit"), "max", None),
        A.Measure("balance_min", F.col("current_balance"), "min", None),
        A.Measure("balance_max", F.col("current_balance"), "max", None),
        A.Measure("txn_count", None, "count"),
    )
    channels = tuple(
        A.Measure(f"{ch}_{d}_{agg}", F.when(F.col("channel") == ch, F.col(d)), agg, None if agg == "count" else 0.0)
        for ch in N.STATEMENT_CHANNELS for d in ("credit", "debit") for agg in ("count", "sum")
    )
    return base + channels


def statement_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    picked = J.asof_join(spine, src.bank_statements, "user_id", "created_at", "statement_id", min_lag=0)
    # Statement texts are read once per picked statement, not carried through the cutoffs that share one.
    docs = src.bank_statements.select("statement_id", "user_id", "data").join(
        picked.select("statement_id").distinct(), "statement_id", "left_semi").dropDuplicates(["statement_id"])
    tx = Nst.flatten_statement(docs)
    typ = F.upper(F.trim("txn_type"))
    tx = tx.withColumns({
        "credit": F.when(typ == "CREDIT", F.col("amount")),
        "debit": F.when(typ == "DEBIT", F.col("amount")),
        "channel": N.map_codes("mode", N.STATEMENT_CHANNELS, "NA"),
        "txn_day": F.to_date("txn_time"),
    })
    j = picked.select("user_id", "cutoff_date", "statement_id").join(tx.drop("user_id"), "statement_id")
    j = j.withColumn("lag", F.datediff("cutoff_date", "txn_day")).filter(F.col("lag").between(1, 30))
    keys = ["user_id", "cutoff_date"]
    means = A.band_day_means(j, keys, {"credit_avg": F.col("credit"), "debit_avg": F.col("debit"),
                                       "balance_avg": F.col("current_balance")}, B3)
    return A.band_aggregate(j, keys, statement_measures(), B3).join(means, keys)


def statement_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: counts, amounts, balances and channel totals by direction over three bands of the
    newest statement fetched on or before the cutoff (transactions of the cutoff day excluded)."""
    src = Sources(spark, source_dir)
    return statement_features_frame(src, user_spine(src))


# ---------------------------------------------------------------- bureau reports


def flatten_tradelines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per credit account of each report with parsed amounts, dates and segment flags."""
    return Nst.flatten_tradelines(Sources(spark, source_dir).bureau_reports)


def flatten_payment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per account-month of each tradeline's payment history with DPD and lag to the report."""
    tl = Nst.flatten_tradelines(Sources(spark, source_dir).bureau_reports, keep_history=True)
    return Nst.flatten_payment_history(tl)


def bureau_pick(src: Sources, spine: DataFrame) -> DataFrame:
    return J.asof_join(spine, src.bureau_reports, "user_id", "created_at", "report_id", min_lag=0, max_lag=90)


def asof_bureau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: the newest credit report pulled 0 to 90 days before the cutoff."""
    src = Sources(spark, source_dir)
    return bureau_pick(src, user_spine(src)).select("user_id", "cutoff_date", "report_id",
                                                    F.col("lag").cast("int"))


SEGMENT_NAMES = ("all", "active", "closed", "secured", "unsecured", "active_secured", "active_unsecured",
                 "closed_secured", "closed_unsecured")


def segments() -> dict:
    """The nine overlapping account segments (active, closed, secured and unsecured are not exclusive)."""
    active, closed, secured = F.col("is_active"), F.col("is_closed"), F.col("is_secured")
    return {
        "all": F.lit(True),
        "active": active,
        "closed": closed,
        "secured": secured,
        "unsecured": ~secured,
        "active_secured": active & secured,
        "active_unsecured": active & ~secured,
        "closed_secured": closed & secured,
        "closed_unsecured": closed & ~secured,
    }


SEGMENT_MEASURES = ("amount_past_due", "current_balance", "charge_off_amount", "original_amount", "tenure")
SEGMENT_AGGS = ("sum", "max", "min", "avg")


def segment_stats_frame(tl: DataFrame) -> DataFrame:
    """Long form first: each tradeline once per segment it belongs to, one grouped pass, then widened."""
    member = F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in segments().items()]))
    long = tl.select("*", member.alias("segment")).filter(F.col("segment").isNotNull())
    long = long.withColumn("days_since_payment",
                           F.when(F.col("is_active"), F.datediff("report_date", "last_payment_date")))
    aggs = [getattr(F, a)(m).alias(f"{m}_{a}") for m in SEGMENT_MEASURES for a in SEGMENT_AGGS]
    aggs += [F.count(F.lit(1)).alias("accounts"), F.min("days_since_payment").alias("min_days_since_payment"),
             F.max("days_since_payment").alias("max_days_since_payment")]
    per = long.groupBy("report_id", "segment").agg(*aggs)
    metrics = [f"{m}_{a}" for m in SEGMENT_MEASURES for a in SEGMENT_AGGS] + ["accounts"]
    wide = per.groupBy("report_id").pivot("segment", list(SEGMENT_NAMES)).agg(
        *[F.first(c).alias(c) for c in metrics + ["min_days_since_payment", "max_days_since_payment"]])
    cols = [F.col(f"{s}_{m}").alias(f"{s}_{m}") for s in SEGMENT_NAMES for m in metrics]
    cols += [F.col("active_min_days_since_payment").alias("active_min_days_since_payment"),
             F.col("active_max_days_since_payment").alias("active_max_days_since_payment")]
    return wide.select("report_id", *cols)


def segment_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report: sum, max, min and mean of past due, balance, charge-off, original amount and tenure, and the
    account count, in nine overlapping segments; plus days since the last payment on active accounts."""
    tl = Nst.flatten_tradelines(Sources(spark, source_dir).bureau_reports, keep_history=True)
    return segment_stats_frame(tl)


VINTAGE_HORIZONS = (60, 90, 120, 180, 360)


def vintage_counts_frame(reports: DataFrame, tl: DataFrame) -> DataFrame:
    age_open = F.datediff("report_date", "open_date")
    age_closed = F.datediff("report_date", "closed_date")
    agg = tl.groupBy("report_id").agg(
        *[F.count_if(age_open.between(0, h)).alias(f"opened_{h}d") for h in VINTAGE_HORIZONS],
        *[F.count_if(age_closed.between(0, h)).alias(f"closed_{h}d") for h in VINTAGE_HORIZONS])
    cols = [f"{k}_{h}d" for k in ("opened", "closed") for h in VINTAGE_HORIZONS]
    out = reports.select("report_id").join(agg, "report_id", "left").fillna(0, subset=cols)
    return out.select("report_id", *[F.col(c).cast("bigint") for c in cols])


def vintage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report: tradelines opened or closed within 60, 90, 120, 180 and 360 days of the report date."""
    br = Sources(spark, source_dir).bureau_reports
    return vintage_counts_frame(br, Nst.flatten_tradelines(br))


def history_months(src: Sources) -> DataFrame:
    return Nst.flatten_payment_history(Nst.flatten_tradelines(src.bureau_reports, keep_history=True))


def delinquency_max_frame(hist: DataFrame) -> DataFrame:
    h = hist.filter(F.col("days_past_due").isNotNull() & (F.col("lag") > 0) & (F.col("lag") <= 720))
    return h.groupBy("report_id", F.ceil(F.col("lag") / 30).cast("int").alias("band")).agg(
        F.max("days_past_due").alias("max_dpd"))


def delinquency_max_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report and 30-day band of the last 720 days: the largest DPD of any account-month.

    Later pulls count beside the first reports; a report found in both counts from the later pulls.
    """
    src = Sources(spark, source_dir)
    columns = src.bureau_updates.columns
    reports = prefer_rows(src.bureau_updates, src.bureau_reports.select(*columns), "report_id")
    return delinquency_max_frame(Nst.flatten_payment_history(Nst.flatten_tradelines(reports, keep_history=True)))


def prefer_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary fields of every credit report, and the ones computed earlier for applications without a report."""
    src = Sources(spark, source_dir)
    primary = src.bureau_reports.select("report_id", "user_id", "loan_application_id", F.to_date("created_at").alias(
        "as_of_date")).join(report_summary(src.bureau_reports), "report_id").withColumn("source", F.lit("report"))
    score = F.when(F.col("bureau_score") >= 0, F.col("bureau_score")).cast("double")
    fallback = src.bureau_fallback.withColumns({"bureau_score": score, "source": F.lit("fallback")}).withColumnsRenamed({
        "accounts_total": "credit_account_total", "accounts_active": "credit_account_active",
        "total_current_balance": "outstanding_balance_all"})
    return prefer_rows(primary, fallback, "loan_application_id")


DPD_THRESHOLDS = (30, 60, 90, 120)


def delinquency_count_frame(hist: DataFrame) -> DataFrame:
    """Counts per 30-day bucket, then prefix sums over each report's 24 buckets (a 24-row window)."""
    inside = (F.col("lag") > 0) & (F.col("lag") <= 720)
    per = hist.filter(inside).groupBy("report_id", F.ceil(F.col("lag") / 30).cast("int").alias("bucket")).agg(
        *[F.count_if(F.col("days_past_due") > t).alias(f"b_{t}") for t in DPD_THRESHOLDS])
    reports = hist.select("report_id").distinct()
    grid = reports.withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(24))))
    g = grid.join(per, ["report_id", "bucket"], "left").fillna(0)
    w = Window.partitionBy("report_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = g.select("report_id", (F.col("bucket") * 30).alias("horizon"),
                   *[F.sum(f"b_{t}").over(w).cast("bigint").alias(f"over_{t}") for t in DPD_THRESHOLDS])
    return out.withColumn("horizon", F.col("horizon").cast("int"))


def delinquency_count_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report and cumulative horizon up to 720 days: account-months past 30, 60, 90 and 120 DPD."""
    return delinquency_count_frame(history_months(Sources(spark, source_dir)))


MAX_GRID_SEGMENTS = ("all", "active", "closed", "secured", "unsecured", "active_secured", "active_unsecured")
COUNT_GRID_SEGMENTS = ("all", "active", "secured", "unsecured", "active_secured", "active_unsecured")


def _segment_member(names: Sequence[str]) -> F.Column:
    seg = segments()
    return F.explode(F.array(*[F.when(seg[n], F.lit(n)) for n in names]))


def delinquency_max_segments(hist: DataFrame) -> DataFrame:
    """Per report: the largest DPD in each 30-day band of the last 720 days, for seven account segments.

    Long form (report, segment, band) first, widened by one pivot over the fixed (segment, band) list.
    """
    h = hist.filter(F.col("days_past_due").isNotNull() & (F.col("lag") > 0) & (F.col("lag") <= 720))
    h = h.select("report_id", "days_past_due", F.ceil(F.col("lag") / 30).cast("int").alias("band"),
                 _segment_member(MAX_GRID_SEGMENTS).alias("segment")).filter(F.col("segment").isNotNull())
    per = h.groupBy("report_id", F.concat_ws("|", "segment", F.col("band").cast("string")).alias("cell")).agg(
        F.max("days_past_due").alias("max_dpd"))
    cells = [f"{s}|{k}" for s in MAX_GRID_SEGMENTS for k in range(1, 25)]
    wide = per.groupBy("report_id").pivot("cell", cells).agg(F.first("max_dpd"))
    bands = _month_bands()
    return wide.select("report_id", *[F.col(f"`{s}|{k}`").alias(f"max_dpd_{s}{bands[k - 1].suffix}")
                                      for s in MAX_GRID_SEGMENTS for k in range(1, 25)])


def delinquency_count_segments(hist: DataFrame) -> DataFrame:
    """Per report: account-months past 30, 60, 90 and 120 DPD within each cumulative horizon up to 720 days,
    for six account segments; counts per 30-day bucket, then prefix sums over each (report, segment)'s 24
    buckets, then one pivot."""
    inside = (F.col("lag") > 0) & (F.col("lag") <= 720)
    h = hist.filter(inside).select("report_id", "days_past_due", F.ceil(F.col("lag") / 30).cast("int").alias("bucket"),
                                   _segment_member(COUNT_GRID_SEGMENTS).alias("segment"))
    h = h.filter(F.col("segment").isNotNull())
    per = h.groupBy("report_id", "segment", "bucket").agg(
        *[F.count_if(F.col("days_past_due") > t).alias(f"b_{t}") for t in DPD_THRESHOLDS])
    keys = hist.select("report_id").distinct().withColumn("segment", F.explode(
        F.array(*[F.lit(s) for s in COUNT_GRID_SEGMENTS])))
    grid = keys.withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(24))))
    g = grid.join(per, ["report_id", "segment", "bucket"], "left").fillna(0)
    w = Window.partitionBy("report_id", "segment").orderBy("bucket").rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)
    cum = g.select("report_id", F.concat_ws("|", "segment", (F.col("bucket") * 30).cast("string")).alias("cell"),
                   *[F.sum(f"b_{t}").over(w).alias(f"over_{t}") for t in DPD_THRESHOLDS])
    cells = [f"{s}|{30 * k}" for s in COUNT_GRID_SEGMENTS for k in range(1, 25)]
    wide = cum.groupBy("report_id").pivot("cell", cells).agg(*[F.first(f"over_{t}").alias(f"o{t}")
                                                               for t in DPD_THRESHOLDS])
    counts = [f"CAST(`{s}|{30 * k}_o{t}` AS BIGINT) AS dpd_over_{t}_{s}_last_{30 * k}_days"
              for s in COUNT_GRID_SEGMENTS for t in DPD_THRESHOLDS for k in range(1, 25)]
    out = wide.selectExpr("report_id", *counts)
    # Each cumulative horizon over the 30-day one, -1 when the 30-day count is 0 (the sentinel policy).
    # Over a thousand generated columns are written as SQL expressions: one call builds the projection.
    ratios = []
    for s in COUNT_GRID_SEGMENTS:
        for t in DPD_THRESHOLDS:
            base = f"dpd_over_{t}_{s}_last_30_days"
            for k in range(2, 25):
                num = f"dpd_over_{t}_{s}_last_{30 * k}_days"
                ratios.append(f"CASE WHEN {base} = 0 THEN CASE WHEN {num} IS NOT NULL THEN -1.0 END "
                              f"ELSE try_divide(CAST({num} AS DOUBLE), CAST({base} AS DOUBLE)) END "
                              f"AS dpd_over_{t}_{s}_ratio_{30 * k}_to_30")
    return out.selectExpr("*", *ratios)


OPEN_HORIZONS = (60, 120, 180, 360, 720)


def opened_by_kind(tl: DataFrame) -> DataFrame:
    """Per report: tradelines opened within 60 to 720 days by security and by original amount."""
    age = F.datediff("report_date", "open_date")
    amt = F.col("original_amount")
    kinds = {"secured": F.col("is_secured"), "unsecured": ~F.col("is_secured"),
             "amount_lt_50k": amt < 50000, "amount_ge_50k": amt >= 50000,
             "amount_lt_100k": amt < 100000, "amount_ge_100k": amt >= 100000}
    return tl.groupBy("report_id").agg(*[F.count_if(age.between(0, h) & cond).alias(f"opened_{h}d_{k}")
                                         for h in OPEN_HORIZONS for k, cond in kinds.items()])


SUMMARY_FIELDS = {
    "bureau_score": "$.INProfileResponse.SCORE.BureauScore",
    "credit_account_total": "$.INProfileResponse.CAIS_Account.CAIS_Summary.Credit_Account.CreditAccountTotal",
    "credit_account_active": "$.INProfileResponse.CAIS_Account.CAIS_Summary.Credit_Account.CreditAccountActive",
    "outstanding_balance_all": "$.INProfileResponse.CAIS_Account.CAIS_Summary.Total_Outstanding_Balance.Outstanding_Balance_All",
    "enquiries_7d": "$.INProfileResponse.CAPS.CAPS_Summary.CAPSLast7Days",
    "enquiries_30d": "$.INProfileResponse.CAPS.CAPS_Summary.CAPSLast30Days",
    "enquiries_90d": "$.INProfileResponse.CAPS.CAPS_Summary.CAPSLast90Days",
    "enquiries_180d": "$.INProfileResponse.CAPS.CAPS_Summary.CAPSLast180Days",
}


def report_summary(reports: DataFrame) -> DataFrame:
    cols = [json_str("report", path).try_cast("double").alias(name) for name, path in SUMMARY_FIELDS.items()]
    out = reports.select("report_id", *cols)
    return out.withColumn("bureau_score", F.when(F.col("bureau_score") >= 0, F.col("bureau_score")))


def bureau_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    picked = bureau_pick(src, spine)
    ids = picked.select("report_id").distinct()
    reports = src.bureau_reports.join(ids, "report_id", "left_semi")
    tl = Nst.flatten_tradelines(reports, keep_history=True)
    hist = Nst.flatten_payment_history(tl, flags=True)
    maxg = delinquency_max_segments(hist)
    cnt = delinquency_count_segments(hist)
    out = (picked.select("user_id", "cutoff_date", "report_id", F.col("lag").alias("report_age_days"))
           .join(report_summary(reports), "report_id", "left")
           .join(segment_stats_frame(tl), "report_id", "left")
           .join(vintage_counts_frame(reports.select("report_id"), tl), "report_id", "left")
           .join(opened_by_kind(tl), "report_id", "left")
           .join(maxg, "report_id", "left")
           .join(cnt, "report_id", "left"))
    secured = divide("secured_current_balance_sum", "unsecured_current_balance_sum", "sentinel")
    return out.withColumn("secured_to_unsecured_balance", secured)


def _month_bands() -> tuple[Band, ...]:
    from ..functions.bands import MONTH24

    return MONTH24


def bureau_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan application and cutoff: the user's newest report within 90 days, its summary fields, segment
    aggregates, vintage counts, monthly DPD maxima, cumulative DPD counts and their ratios."""
    src = Sources(spark, source_dir)
    days = src.loan_daily.filter(F.col("actual_dpd") == 3).select("loan_id", "user_id",
                                                                 F.col("collect_date").alias("cutoff_date"))
    applications = days.join(src.loans.select("loan_id", "loan_application_id"), "loan_id").select(
        "loan_application_id", "user_id", "cutoff_date").distinct()
    return applications.join(bureau_features_frame(src, user_spine(src)), ["user_id", "cutoff_date"])


def decrypt_reports(reports: DataFrame, payload: str = "payload") -> DataFrame:
    """Decrypt each report with its user id as passphrase and parse the score; undecryptable rows give NULL."""
    dec = N.decrypt_payload(reports, payload, "user_id", "report")
    return dec.select("report_id", "user_id", "report",
                      json_int("report", "$.INProfileResponse.SCORE.BureauScore").alias("bureau_score"))
