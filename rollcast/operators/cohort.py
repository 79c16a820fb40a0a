"""Cohorts: active loan-days, the repayment pick of a loan-day, next-day labels and the feature spines.

All steps are narrow projections, one shuffle on ``loan_id`` for the per-loan windows and one aggregation of
repayments on ``(loan_id, day)`` with map-side combining; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN_START = dt.date(2024, 1, 1)
TRAIN_END = dt.date(2024, 6, 30)
MIN_LOAN_START = dt.date(2023, 10, 1)

# Priority orders for the repayment pick of a loan-day.  Both put non-AUTO types first.
PICK_BY_TIME = ("collect_at", "repayment_id")
PICK_BY_ID = ("repayment_id",)


def _lit_date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def dedupe_loan_days(loan_daily: DataFrame) -> DataFrame:
    """One row per (loan_id, collect_date); repeated snapshot rows are exact copies."""
    return loan_daily.dropDuplicates(["loan_id", "collect_date"])


def active_loan_days(loan_daily: DataFrame, start=None, end=None) -> DataFrame:
    """Loan-days that are active, not held by the lender (``is_hcb_loan_ondate = 0``) and have an instalment."""
    cond = (F.col("loan_active_as_on_date")) & (F.col("is_hcb_loan_ondate") == 0) & F.col("ideal_amount").isNotNull()
    if start is not None:
        cond = cond & (F.col("collect_date") >= _lit_date(start))
    if end is not None:
        cond = cond & (F.col("collect_date") <= _lit_date(end))
    return dedupe_loan_days(loan_daily.filter(cond))


def modes_used(split_json: str | Column = "repayments_transactions_split") -> Column:
    """Number of top-level keys of the repayment-mode split; 0 when NULL, unparsable or not an object."""
    c = F.col(split_json) if isinstance(split_json, str) else split_json
    keys = F.json_object_keys(c)
    return F.when(keys.isNotNull(), F.size(keys)).otherwise(0).cast("int")


def repayment_candidates(repayments: DataFrame) -> DataFrame:
    """Real collections or dues: succeeded with a positive amount, or had an amount due (exact comparisons)."""
    return repayments.filter(
        ((F.col("status") == "SUCCESS") & (F.col("collected_amount_su") > 0)) | (F.col("ideal_amount_su") > 0)
    )


def priority_dedupe(repayments: DataFrame, order: Sequence[str] = PICK_BY_TIME) -> DataFrame:
    """One repayment per (loan_id, calendar day of collect_at): non-AUTO beats AUTO, then ``order`` ascending.

    A NULL type counts as not AUTO.  Implemented as a grouped ``min`` over an ordering struct, so each map task
    combines its candidates before the shuffle.
    """
    cands = repayment_candidates(repayments).withColumn("collect_day", F.to_date("collect_at"))
    is_auto = F.coalesce(F.col("type") == "AUTO", F.lit(False))
    payload = ["repayment_id", "type", "collect_at", "lender_lead_flag", "settlement_mis_flag"]
    ordering = [is_auto.alias("__auto")] + [F.col(c).alias(f"__o_{c}") for c in order]
    best = F.min(F.struct(*ordering, *[F.col(c).alias(c) for c in payload])).alias("__best")
    picked = cands.groupBy("loan_id", "collect_day").agg(best)
    return picked.select("loan_id", "collect_day", *[F.col(f"__best.{c}").alias(c) for c in payload])


def forward_max(df: DataFrame, key: str = "loan_id", date: str = "collect_date", value: str = "actual_dpd",
                horizon: int = 1, out: str = "future_max_dpd") -> DataFrame:
    """Maximum of ``value`` over rows of the same key dated in (date, date + horizon]; NULL when none.

    A range frame over the day number matches by date, never by position, so missing days give NULL.
    """
    w = Window.partitionBy(key).orderBy(F.unix_date(F.col(date))).rangeBetween(1, horizon)
    return df.withColumn(out, F.max(value).over(w))


def cohort_rows(base: DataFrame, repayments: DataFrame, pick_order: Sequence[str] = PICK_BY_ID) -> DataFrame:
    """Cohort columns of base loan-days, with the day's repayment pick attached (NULL flags when none)."""
    pick = priority_dedupe(repayments, pick_order).select(
        "loan_id",
        F.col("collect_day").alias("cutoff_date"),
        F.col("type").alias("repayment_type"),
        "lender_lead_flag",
        "settlement_mis_flag",
    )
    rows = base.select(
        "user_id",
        "loan_id",
        F.col("collect_date").alias("cutoff_date"),
        "loan_status",
        F.datediff("collect_date", "first_edi_date").alias("no_of_days_since_first_edi"),
        F.col("ideal_amount").alias("edi"),
        F.col("due_amount").alias("due_amount_bod"),
        F.col("collected_amount").alias("collected_amount_eod"),
        "unpaid_amount",
        "pos",
        "actual_dpd",
        "tilldate_max_dpd",
        modes_used().alias("no_of_modes_of_repayments_used"),
        *[c for c in ("future_max_dpd",) if c in base.columns],
    )
    return rows.join(pick, ["loan_id", "cutoff_date"], "left")


TRAINING_COLUMNS = (
    "user_id", "loan_id", "cutoff_date", "loan_status", "no_of_days_since_first_edi", "edi", "due_amount_bod",
    "collected_amount_eod", "unpaid_amount", "pos", "actual_dpd", "tilldate_max_dpd",
    "no_of_modes_of_repayments_used", "lender_lead_flag", "settlement_mis_flag", "target_risk_bucket_3d",
)


def labelled_cohort(loan_daily: DataFrame, repayments: DataFrame, dpd: int = 3, horizon: int = 1, bad_dpd: int = 4,
                    start=TRAIN_START, end=TRAIN_END, full: bool = False) -> DataFrame:
    """Loan-days at ``dpd`` with label 1 when the maximum DPD in (cutoff, cutoff + horizon] reaches ``bad_dpd``.

    Rows without a base observation in the horizon are dropped, so the last day and loans inactive the next
    day fall out.  ``full`` keeps ``future_max_dpd`` and ``repayment_type`` for leakage-aware preparation.
    """
    base = forward_max(active_loan_days(loan_daily, start, end), horizon=horizon)
    base = base.filter((F.col("actual_dpd") == dpd) & F.col("future_max_dpd").isNotNull())
    rows = cohort_rows(base, repayments).withColumn(
        "target_risk_bucket_3d", (F.col("future_max_dpd") >= bad_dpd).cast("int")
    )
    if full:
        return rows
    return rows.select(*TRAINING_COLUMNS)


def scoring_cohort(loan_daily: DataFrame, repayments: DataFrame, run_date="2024-06-30", dpd: int = 3,
                   full: bool = False) -> DataFrame:
    """Loan-days of ``run_date - 1`` at ``dpd`` for daily scoring: label -1 and no future DPD."""
    day = F.date_sub(_lit_date(run_date), 1)
    base = active_loan_days(loan_daily.filter(F.col("collect_date") == day)).filter(F.col("actual_dpd") == dpd)
    rows = cohort_rows(base, repayments).withColumns({
        "future_max_dpd": F.lit(None).cast("int"),
        "target_risk_bucket_3d": F.lit(-1).cast("int"),
    })
    if full:
        return rows
    return rows.select("user_id", "loan_id", "cutoff_date", "actual_dpd", "tilldate_max_dpd", "repayment_type",
                       "future_max_dpd", "target_risk_bucket_3d")


def loan_day_base(loan_daily: DataFrame, repayments: DataFrame, loans: DataFrame,
                  min_loan_start=MIN_LOAN_START) -> DataFrame:
    """Active loan-days of loans disbursed on or after ``min_loan_start`` with loan age and remaining days."""
    loans_sel = loans.filter(F.col("loan_disbursed_date") >= _lit_date(min_loan_start)).select(
        "loan_id", "loan_disbursed_date", "actual_loan_end_date"
    )
    pick = priority_dedupe(repayments).select(
        "loan_id", F.col("collect_day").alias("collect_date"), "lender_lead_flag"
    )
    base = active_loan_days(loan_daily).join(loans_sel, "loan_id", "inner")
    return base.join(pick, ["loan_id", "collect_date"], "left").select(
        "user_id",
        "loan_id",
        F.col("collect_date").alias("cutoff_date"),
        "actual_dpd",
        F.datediff("collect_date", "loan_disbursed_date").alias("days_since_loan_start"),
        F.datediff("actual_loan_end_date", "collect_date").alias("days_remaining_for_loan_end"),
        modes_used().alias("no_of_modes_of_repayments_used"),
        "lender_lead_flag",
    )


def key_spine(df: DataFrame, keys: Sequence[str] = ("user_id",), date: str = "collect_date", dpd: int | None = 3,
              out: str = "cutoff_date") -> DataFrame:
    """Distinct non-null (keys, cutoff) rows that features are computed for."""
    if dpd is not None:
        df = df.filter(F.col("actual_dpd") == dpd)
    sel = df.select(*keys, F.col(date).alias(out))
    return sel.dropna(subset=[*keys, out]).distinct()


def class_distribution(cohort: DataFrame, label: str = "target_risk_bucket_3d") -> DataFrame:
    """Count and percentage share of each label value."""
    counts = cohort.groupBy(label).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.withColumn("perc_cnt", F.col("cnt") * 100.0 / F.sum("cnt").over(Window.partitionBy()))
