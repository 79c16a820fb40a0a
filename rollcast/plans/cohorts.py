"""Jobs that build and report the loan-day cohorts and the spines features are computed for.

Each job is a function of ``(spark, source_dir)`` returning a DataFrame; ``source_dir`` holds one Parquet
folder per source table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import phone10
from ..operators import cohort as C
from ..operators.aggregates import grain_report as _grain_report
from ..session import source_path, work_database, work_path
from ..sources import io
from ..sources.tables import Sources

log = logging.getLogger(__name__)


def training_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled loan-days at 3 DPD; label 1 when the loan is at 4+ DPD the next day.

    The cohort replaces the ``cohort_base`` table as a whole and its label counts and shares are logged.
    """
    src = Sources(spark, source_dir)
    cohort = C.labelled_cohort(src.loan_daily, src.repayments)
    table = io.replace_table(cohort, "cohort_base", database=work_database(spark, source_dir))
    stored = spark.table(table)
    for row in C.class_distribution(stored).collect():
        log.info("label %s: %s rows (%.2f%%)", row[0], row[1], row[2])
    return stored


def training_cohort_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled cohort as a lazy frame (no table written)."""
    src = Sources(spark, source_dir)
    return C.labelled_cohort(src.loan_daily, src.repayments)


def scoring_cohort(spark: SparkSession, source_dir: str, run_date: str = "2024-06-30", dpd: int = 3,
                   history: str | None = None) -> DataFrame:
    """Yesterday's loans at 3 DPD with label -1, appended to a cohort history partitioned by cutoff date.

    Re-running a day replaces that day's partition; the day is also exposed as the ``cohort_day_scoring``
    table.
    """
    src = Sources(spark, source_dir)
    day = C.scoring_cohort(src.loan_daily, src.repayments, run_date, dpd)
    history = history or source_path(spark, "scoring_cohorts", source_dir)
    cutoff = dt.date.fromisoformat(run_date) - dt.timedelta(days=1)
    io.append_daily(day, history, day=cutoff)
    sliced = io.daily_history(spark, history, day.schema, day=cutoff)
    table = io.replace_table(sliced, "cohort_day", scoring=True, database=work_database(spark, source_dir))
    return spark.table(table)


def loan_day_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active loan-days with an instalment due, loan age, remaining days and repayment modes used."""
    src = Sources(spark, source_dir)
    return C.loan_day_base(src.loan_daily, src.repayments, src.loans)


def priority_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """One repayment per loan and day, non-automatic first, then earliest time and smallest id."""
    src = Sources(spark, source_dir)
    return C.priority_dedupe(src.repayments, C.PICK_BY_TIME)


def forward_max(spark: SparkSession, source_dir: str, horizon: int = 1) -> DataFrame:
    """Highest DPD of each loan in the following ``horizon`` days, matched by date."""
    src = Sources(spark, source_dir)
    days = C.dedupe_loan_days(src.loan_daily.select("loan_id", "collect_date", "actual_dpd"))
    return C.forward_max(days, horizon=horizon)


def key_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null (user, cutoff) rows of loan-days at 3 DPD."""
    return C.key_spine(Sources(spark, source_dir).loan_daily)


def class_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and percentage share per label of the training cohort."""
    return C.class_distribution(training_cohort_frame(spark, source_dir))


def grain_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct users and distinct (loan, day) keys of the daily snapshot."""
    return _grain_report(Sources(spark, source_dir).loan_daily, "user_id", ["loan_id", "collect_date"])


def exclude_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan-days without paused collection or open foreclosure (no end date)."""
    return collectable_days(Sources(spark, source_dir))


def collectable_days(src: Sources) -> DataFrame:
    from ..operators.joins import exclude_keys as _exclude

    days = src.loan_daily.select("loan_id", "collect_date", "actual_dpd").distinct()
    blocked = src.loans.filter(
        F.coalesce(F.col("collection_paused"), F.lit(False))
        | (F.col("foreclosure_status").isNotNull() & F.col("actual_loan_end_date").isNull())
    ).select("loan_id")
    return _exclude(days, blocked, "loan_id")


def compact_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot columns the model reads, doubles as float and integers in the narrowest type holding their range."""
    from ..model.prepare import compact_numeric as _compact

    return _compact(Sources(spark, source_dir).loan_daily).select(
        "loan_id", "actual_dpd", "is_hcb_loan_ondate", "due_amount")


def dpd_window_profile(days: DataFrame) -> DataFrame:
    """Per loan-day, the DPD profile of the previous 30 days over four weekly bands.

    The history and the spine are the same snapshot, so the bands are range windows over the day number of
    one loan: a single shuffle on ``loan_id`` and one sort serve every band.
    """
    from ..functions.bands import B4, FULL30

    order = F.unix_date(F.col("collect_date"))
    base = Window.partitionBy("loan_id").orderBy(order)
    cols = {}
    for band in (*B4, FULL30):
        w = base.rangeBetween(-band.hi, -band.lo)
        suffix = band.suffix
        cols[f"days{suffix}"] = F.count(F.lit(1)).over(w)
        cols[f"max_dpd{suffix}"] = F.max("actual_dpd").over(w)
    return days.withColumns(cols)


DPD_PROFILE_COLUMNS = (
    "loan_id", "cutoff_date", "days_w1", "days_w2", "days_w3", "days_w4",
    "max_dpd_w1", "max_dpd_w2", "max_dpd_w3", "max_dpd_w4", "days_30d", "max_dpd_30d",
)


def dpd_profile_frame(src: Sources) -> DataFrame:
    days = C.dedupe_loan_days(src.loan_daily.select("loan_id", "collect_date", "actual_dpd"))
    prof = dpd_window_profile(days).filter(F.col("actual_dpd") == 3)
    return prof.withColumnRenamed("collect_date", "cutoff_date").select(*DPD_PROFILE_COLUMNS)


def dpd_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan at 3 DPD: observed days and maximum DPD in weekly bands of the last 30 days."""
    return dpd_profile_frame(Sources(spark, source_dir))


def sorted_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """The DPD profile written sorted by its keys (a range-partitioned global sort, not one task)."""
    prof = dpd_profile_frame(Sources(spark, source_dir)).select("loan_id", "cutoff_date", "max_dpd_30d")
    return prof.orderBy("loan_id", "cutoff_date")


def latest_vs_old(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend features of the weekly DPD profile: recent against older weeks."""
    from ..operators.derived import latest_vs_old as _trend

    return _trend(dpd_profile_frame(Sources(spark, source_dir)))


def window_pair_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratio a / (|b| + 1) and difference a - b for pairs of DPD-profile band columns."""
    from ..model.prepare import window_pair_features as _pairs

    prof = dpd_profile_frame(Sources(spark, source_dir))
    out = _pairs(prof, [("max_dpd_w1", "max_dpd_w2"), ("days_w1", "days_w4")])
    return out.select("loan_id", "cutoff_date", *[c for c in out.columns if c.startswith(("ratio__", "delta__"))])


def rule_match_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loan-day with each dated calling rule it meets (DPD, dates, risk and language lists); a loan-day
    meeting none keeps one row with a NULL rule."""
    from ..operators.joins import rule_match_join as _match

    src = Sources(spark, source_dir)
    days = src.loan_daily.select("loan_id", "collect_date", "actual_dpd", "risk_band").dropDuplicates(
        ["loan_id", "collect_date"])
    lang = src.loans.select("loan_id", F.col("primary_language").alias("language"))
    left = days.join(lang, "loan_id", "left")
    return _match(left, src.calling_rules).select("loan_id", "collect_date", "rule_id", "call_type")


def loan_leads(src: Sources, leads: DataFrame) -> DataFrame:
    """Each loan with the newest of ``leads`` that has its phone and overlaps its lifetime; loans without one are absent."""
    from ..operators.joins import interval_overlap_latest as _overlap

    loans = src.loans.filter(F.col("phone").isNotNull()).select(
        "loan_id", "loan_disbursed_date", "actual_loan_end_date", phone10("phone").alias("phone10"))
    leads = leads.filter(F.col("phone").isNotNull()).select(
        phone10("phone").alias("phone10"), "lead_id", "product", "calling_type",
        F.col("created_at").alias("lead_created_at"), F.col("updated_at").alias("lead_updated_at"))
    return _overlap(loans, leads).select("loan_id", "phone10", "lead_id", "product", "calling_type", "lead_created_at",
                                         "lead_updated_at")


def interval_overlap_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loan with the newest call lead of its phone whose interval overlaps the loan's lifetime."""
    src = Sources(spark, source_dir)
    return loan_leads(src, src.leads)


# Call types counted per loan; a loan without a collections lead is not allocated.
CALL_TYPES = ("manual", "ivr", "no_call", "not_allocated")


def call_type_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: collectable days of the loans then at 3 DPD, by the loan's call type, in three bands."""
    from ..functions.bands import B3
    from ..operators.aggregates import keep_all
    from ..operators.joins import lookback_join

    src = Sources(spark, source_dir)
    leads = src.leads.filter((F.col("product") == "COLLECTIONS") & F.col("calling_type").isNotNull())
    types = loan_leads(src, leads).select("loan_id", F.lower("calling_type").alias("call_type"))
    days = collectable_days(src).join(types, "loan_id", "left").fillna("not_allocated", ["call_type"])
    spine = C.key_spine(src.loan_daily, ["user_id", "loan_id"])
    users = spine.select("loan_id", "cutoff_date", "user_id")
    per_loan = lookback_join(spine.select("loan_id", "cutoff_date").distinct(), days, "loan_id", "collect_date")
    names = {f"{t}{b.suffix}": (F.col("call_type") == t) & b.contains("lag") for t in CALL_TYPES for b in B3}
    per_loan = per_loan.groupBy("loan_id", "cutoff_date").agg(*[F.count_if(c).alias(n) for n, c in names.items()])
    counts = users.join(per_loan, ["loan_id", "cutoff_date"]).groupBy("user_id", "cutoff_date").agg(
        *[F.sum(n).alias(n) for n in names])
    return keep_all(C.key_spine(src.loan_daily), counts, ["user_id", "cutoff_date"], zero=list(names)).select(
        "user_id", "cutoff_date", *names)


def roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and DPD: loan-days observed again the next day, and how many rolled to a higher or lower DPD."""
    days = C.forward_max(C.active_loan_days(Sources(spark, source_dir).loan_daily, C.TRAIN_START, C.TRAIN_END))
    days = days.filter(F.col("future_max_dpd").isNotNull())
    out = days.groupBy(F.trunc("collect_date", "month").alias("month"), "actual_dpd").agg(
        F.count(F.lit(1)).alias("loan_days"),
        F.count_if(F.col("future_max_dpd") > F.col("actual_dpd")).alias("rolled"),
        F.count_if(F.col("future_max_dpd") < F.col("actual_dpd")).alias("recovered"))
    return out.withColumn("roll_rate", F.col("rolled") / F.col("loan_days"))


# Days past due whose first time marks how far a loan has fallen behind.
SERIOUS_DPD = (4, 15, 30)


def vintage_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of disbursal and age in blocks of 30 days: the loans, and how many had been 4, 15 and 30 days past due.

    Only loans whose days are all on record count, and only ages that every loan of the month has reached.
    """
    src = Sources(spark, source_dir)
    first, last = src.loan_daily.agg(F.min("collect_date"), F.max("collect_date")).first()
    reached = {dpd: F.min(F.when(F.col("tilldate_max_dpd") >= dpd, F.col("collect_date"))) for dpd in SERIOUS_DPD}
    behind = src.loan_daily.groupBy("loan_id").agg(*[day.alias(f"day_{dpd}") for dpd, day in reached.items()])
    loans = src.loans.where(F.col("loan_disbursed_date") >= F.lit(first)).select(
        "loan_id", "loan_disbursed_date", F.trunc("loan_disbursed_date", "month").alias("vintage"))
    oldest_age = F.floor(F.datediff(F.lit(last), F.max("loan_disbursed_date")) / 30).cast("int")
    ages = loans.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"), oldest_age.alias("ages")).where("ages > 0")
    ages = ages.select("vintage", "loans", F.explode(F.sequence(F.lit(1), "ages")).alias("age"))
    # The age at which each loan reached each level, counted per month: the running totals need no loan again.
    age_at = lambda day: F.ceil(F.datediff(day, "loan_disbursed_date") / 30)
    levels = F.explode(F.array(*[F.struct(F.lit(dpd).alias("dpd"), age_at(f"day_{dpd}").alias("at")) for dpd in SERIOUS_DPD]))
    counts = loans.join(behind, "loan_id").select("vintage", levels.alias("level")).select("vintage", "level.*").where(
        "at IS NOT NULL").groupBy("vintage", "dpd", "at").agg(F.count(F.lit(1)).alias("n"))
    total = lambda dpd: F.coalesce(F.sum(F.when((F.col("dpd") == dpd) & (F.col("at") <= F.col("age")), F.col("n"))), F.lit(0))
    out = ages.join(counts, "vintage", "left").groupBy("vintage", "age", "loans").agg(
        *[total(dpd).alias(f"reached_{dpd}") for dpd in SERIOUS_DPD])
    return out.select("vintage", "age", "loans", *[f"reached_{dpd}" for dpd in SERIOUS_DPD],
                      (F.col("reached_30") / F.col("loans")).alias("share_30"))


def delinquency_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spell of a loan past due: first and last late day, depth, the day it was cured and the money collected
    until then.

    Late days belong to the spell that ends with the loan's next day on time, so the number of on-time days before a day
    names its spell: one window and one aggregation over the same shuffle by loan.
    """
    days = C.dedupe_loan_days(Sources(spark, source_dir).loan_daily.select(
        "loan_id", "collect_date", "actual_dpd", "collected_amount"))
    late, day = F.col("actual_dpd") > 0, F.col("collect_date")
    before = Window.partitionBy("loan_id").orderBy("collect_date").rowsBetween(Window.unboundedPreceding, -1)
    spells = days.withColumn("spell", F.count_if(~late).over(before)).groupBy("loan_id", "spell").agg(
        F.min(F.when(late, day)).alias("started"), F.max(F.when(late, day)).alias("last_late"),
        F.count_if(late).alias("late_days"), F.min_by("actual_dpd", "collect_date").alias("opening_dpd"),
        F.max("actual_dpd").alias("peak_dpd"), F.max(F.when(~late, day)).alias("cured_on"),
        F.coalesce(F.sum("collected_amount"), F.lit(0.0)).alias("collected"))
    return spells.where("late_days > 0").drop("spell")


def repayment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan-days where the money booked on the loan differs from the repayments received, in rupees.

    Both sides are summed in whole paise.  The differing loan-days replace the table ``repayment_differences``; the
    totals of each day are written as a CSV report.
    """
    src = Sources(spark, source_dir)
    received = src.repayments.filter(F.col("status") == "SUCCESS").dropDuplicates(["repayment_id"]).groupBy(
        "loan_id", F.to_date("collect_at").alias("collect_date")).agg(F.sum("collected_amount_su").alias("received"))
    booked = C.dedupe_loan_days(src.loan_daily).select(
        "loan_id", "collect_date", F.round(F.round("collected_amount", 2) * 100).cast("bigint").alias("booked"))
    sides = booked.join(received, ["loan_id", "collect_date"], "full").fillna(0, ["booked", "received"])
    path = work_path(spark, "reconciliation")
    io.write_parquet(sides, path)
    sides = spark.read.parquet(path)
    rupees = lambda paise: (paise / 100).cast("double")
    io.write_report(sides.groupBy("collect_date").agg(
        rupees(F.sum("booked")).alias("booked"), rupees(F.sum("received")).alias("received")).orderBy("collect_date"),
        source_path(spark, "reconciliation_days", source_dir))
    issue = F.when(F.col("booked") == 0, "not_booked").when(F.col("received") == 0, "not_received").otherwise("amount")
    out = sides.filter(F.col("booked") != F.col("received")).select(
        "loan_id", "collect_date", rupees(F.col("booked")).alias("booked"), rupees(F.col("received")).alias("received"),
        rupees(F.col("received") - F.col("booked")).alias("difference"), issue.alias("issue"))
    return spark.table(io.replace_table(out, "repayment_differences", database=work_database(spark, source_dir)))


def predecessor_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loan with its previous loan's amount, tenure and instalment, the amount ratio and the days
    between the two disbursals."""
    from ..operators.joins import predecessor_join as _prev

    return _prev(Sources(spark, source_dir).loans)
