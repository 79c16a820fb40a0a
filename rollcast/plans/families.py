"""Feature families: each turns the sources into point-in-time features of a spine of cutoffs.

Every family follows one plan: events are reduced per (entity, day) in map-side combined aggregations, the
spine is paired with its 30 lookback days by an equi-join on (entity, day), and bands are folded in one
grouped pass (conditional aggregates for three or four bands, long form then pivot for the ten overlapping
bands).  Only events strictly before the cutoff day enter an event feature.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from ..functions.bands import B3, B4, B10, B10_LOAN, FULL30, Band
from ..functions.columns import json_str, local_date
from ..functions.division import divide
from ..model import prepare as M
from ..operators import aggregates as A
from ..operators import derived as D
from ..operators import joins as J
from ..operators import normalize as N
from ..operators import sequences as S
from ..operators.cohort import dedupe_loan_days, labelled_cohort
from ..session import work_path
from ..sources import io
from ..sources.tables import Sources
from . import core_features, documents, events, legal, mandates

log = logging.getLogger(__name__)

USER_KEYS = ("user_id", "cutoff_date")
LOAN_KEYS = ("loan_id", "cutoff_date")


def user_spine(src: Sources) -> DataFrame:
    return events.user_spine(src)


def loan_spine(src: Sources) -> DataFrame:
    return src.loan_daily.filter(F.col("actual_dpd") == 3).select(
        "loan_id", F.col("collect_date").alias("cutoff_date")).dropna().distinct()


def _keep_spine(spine: DataFrame, feats: DataFrame, keys: Sequence[str], zero: Sequence[str] = ()) -> DataFrame:
    return A.keep_all(spine, feats, keys, zero)


# ---------------------------------------------------------------- renewal (per loan)

DPD_BUCKETS = (("days_dpd_0", 0, 0), ("days_dpd_1_2", 1, 2), ("days_dpd_3_5", 3, 5), ("days_dpd_6_10", 6, 10),
               ("days_dpd_gt_10", 11, None))


def dpd_profile_columns(bands: Sequence[Band], lag: str = "lag") -> list:
    cols = []
    for b in bands:
        inb = b.contains(lag)
        dpd = F.col("actual_dpd")
        cols += [F.count_if(inb).alias(f"days{b.suffix}"),
                 F.max(F.when(inb, dpd)).alias(f"max_dpd{b.suffix}"),
                 F.min(F.when(inb, dpd)).alias(f"min_dpd{b.suffix}"),
                 F.avg(F.when(inb, dpd)).alias(f"avg_dpd{b.suffix}")]
        for name, lo, hi in DPD_BUCKETS:
            cond = dpd >= lo if hi is None else dpd.between(lo, hi)
            cols.append(F.count_if(inb & cond).alias(f"{name}{b.suffix}"))
        cols += [F.max(F.when(inb, (dpd == 0).cast("int"))).alias(f"ever_current{b.suffix}"),
                 F.max(F.when(inb, (dpd > 0).cast("int"))).alias(f"ever_late{b.suffix}")]
    return cols


def renewal_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    days = dedupe_loan_days(src.loan_daily.select("loan_id", "collect_date", "actual_dpd"))
    joined = J.lookback_join(spine, days, "loan_id", "collect_date", 30)
    prof = joined.groupBy(*LOAN_KEYS).agg(*dpd_profile_columns((*B4, FULL30)))
    loans = src.loans.select("loan_id", "loan_amount", "tenure_months", "actual_ideal_edi", "loan_disbursed_date")
    prev = J.predecessor_join(src.loans)
    out = spine.join(loans, "loan_id", "left").join(prev, "loan_id", "left").join(prof, list(LOAN_KEYS), "left")
    out = out.withColumn("days_since_disbursal", F.datediff("cutoff_date", "loan_disbursed_date")).drop(
        "loan_disbursed_date")
    return out.withColumns({
        "late_share_30d": divide(F.col("days_30d") - F.col("days_dpd_0_30d"), "days_30d", "null"),
        "edi_per_max_dpd": divide("actual_ideal_edi", "max_dpd_30d", "smoothed"),
        "avg_dpd_delta_w1_w2": F.col("avg_dpd_w1") - F.col("avg_dpd_w2"),
        "avg_dpd_delta_w1_w4": F.col("avg_dpd_w1") - F.col("avg_dpd_w4"),
        "late_flag_w1": F.coalesce(F.col("ever_late_w1"), F.lit(0)),
        "trend_sum": divide(F.col("max_dpd_w1") + F.col("max_dpd_w2"), F.col("max_dpd_w3") + F.col("max_dpd_w4"),
                            "null"),
    })


def renewal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan and cutoff: current and previous loan attributes, an 11-measure DPD profile over four weekly
    bands and the 30 days, late share, instalment per maximum DPD and week-over-week deltas."""
    src = Sources(spark, source_dir)
    return renewal_features_frame(src, loan_spine(src))


# ---------------------------------------------------------------- legal (per loan)


def legal_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    ld = dedupe_loan_days(src.loan_daily).select("loan_id", "collect_date", "actual_dpd", "collected_amount",
                                                 "due_amount", "unpaid_amount")
    pay = J.lookback_join(spine, ld, "loan_id", "collect_date", 30)
    paid = F.col("collected_amount") > 0
    full = F.col("collected_amount") >= F.col("due_amount")
    pay_measures = [
        A.Measure("collected_sum", "collected_amount", "sum", 0.0),
        A.Measure("due_sum", "due_amount", "sum", 0.0),
        A.Measure("unpaid_sum", "unpaid_amount", "sum", 0.0),
        A.Measure("days_paid", F.when(paid, 1), "count"),
        A.Measure("days_full_paid", F.when(full, 1), "count"),
        A.Measure("days_partial_paid", F.when(paid & ~full, 1), "count"),
        A.Measure("days_late", F.when(F.col("actual_dpd") > 0, 1), "count"),
        A.Measure("max_dpd", "actual_dpd", "max", None),
    ]
    # Each side is aggregated on its own before the two meet, so neither multiplies the other.
    pay_agg = A.band_aggregate(pay, list(LOAN_KEYS), pay_measures, B3)
    hu = legal.notices(src).select("loan_id", "notice_date", "notice_type")
    nj = J.lookback_join(spine, hu, "loan_id", "notice_date", 30)
    t = F.col("notice_type")
    notice_measures = [
        A.Measure("notices", None, "count"),
        A.Measure("dunning_notices", F.when(t == "DUNNING", 1), "count"),
        A.Measure("lrn_notices", F.when(t == "LRN", 1), "count"),
        A.Measure("others_notices", F.when(t == "OTHERS", 1), "count"),
        A.Measure("avoid_notices", F.when(t == "AVOID", 1), "count"),
    ]
    notice_agg = A.band_aggregate(nj, list(LOAN_KEYS), notice_measures, B3)
    cand = legal.notice_candidates_frame(src).withColumnRenamed("collect_date", "cutoff_date")
    recency = legal.days_since_last_frame(src, spine)
    out = spine.join(pay_agg, list(LOAN_KEYS), "left").join(notice_agg, list(LOAN_KEYS), "left")
    out = out.join(cand, list(LOAN_KEYS), "left").join(recency, list(LOAN_KEYS), "left")
    zero = [f"{m.name}{b.suffix}" for m in notice_measures for b in B3] + ["dunning", "lrn"]
    out = out.fillna(0, subset=zero)
    return out.withColumnsRenamed({"dunning": "dunning_candidate", "lrn": "lrn_candidate"})


def legal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan and cutoff: banded repayment and legal-notice measures, notice-candidate flags and days since
    the last notice."""
    src = Sources(spark, source_dir)
    return legal_features_frame(src, loan_spine(src))


# ---------------------------------------------------------------- ledger (per user)


def ledger_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    le = events.ledger_entries(src).select("user_id", "customer_id", "transaction_id", "created_at_ts", "amount",
                                           "create_date", "description", "credit_amount", "debit_amount")
    joined = J.lookback_join(spine, le, "user_id", "create_date", 30)
    # The balance restarts at zero in each lookback, so it depends on the cutoff and is computed per pair.
    joined = S.running_balance(joined, ["user_id", "cutoff_date", "customer_id"], ["created_at_ts", "transaction_id"])
    credit = F.when(F.col("amount") > 0, F.col("amount"))
    debit = F.when(F.col("amount") < 0, -F.col("amount"))
    measures = [
        A.Measure("entries", None, "count"),
        A.Measure("credit_count", credit, "count"),
        A.Measure("debit_count", debit, "count"),
        A.Measure("credit_sum", "credit_amount", "sum", 0.0),
        A.Measure("debit_sum", "debit_amount", "sum", 0.0),
        A.Measure("balance_min", "balance", "min", None),
        A.Measure("balance_max", "balance", "max", None),
        A.Measure("described_entries", F.when(F.length(F.trim("description")) > 0, 1), "count"),
        A.Measure("counterparties", "customer_id", "count_distinct"),
    ]
    means = A.band_day_means(joined, list(USER_KEYS), {"credit_avg": credit, "debit_avg": debit,
                                                       "balance_avg": F.col("balance")}, B3)
    return A.band_aggregate(joined, list(USER_KEYS), measures, B3).join(means, list(USER_KEYS))


def ledger_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: bookkeeping entry counts, credit and debit totals, means over daily means, running-balance
    statistics, described entries and counterparties over three bands (users with entries only)."""
    src = Sources(spark, source_dir)
    return ledger_features_frame(src, user_spine(src))


# ---------------------------------------------------------------- calling (per user)


def calling_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    days = dedupe_loan_days(src.loan_daily).select("user_id", "loan_id", "collect_date", "actual_dpd", "risk_band",
                                                   "due_amount")
    blocked = src.loans.filter(
        F.coalesce(F.col("collection_paused"), F.lit(False))
        | (F.col("foreclosure_status").isNotNull() & F.col("actual_loan_end_date").isNull())).select("loan_id")
    days = J.exclude_keys(days, blocked, "loan_id")
    risk = F.coalesce(F.upper(F.trim("risk_band")), F.when(F.col("actual_dpd") > 6, F.lit("H")))
    days = days.withColumn("risk", risk).withColumn("risk_band", F.col("risk"))
    lang = src.loans.select("loan_id", F.lower(F.trim("primary_language")).alias("language"))
    alloc = J.rule_match_join(days.join(lang, "loan_id", "left"), src.calling_rules)
    ctype = F.lower(F.trim("call_type"))
    per_day = alloc.groupBy("user_id", F.col("collect_date").alias("day")).agg(
        F.max(F.col("rule_id").isNotNull().cast("int")).alias("eligible"),
        F.max((ctype == "bot").cast("int")).alias("bot"),
        F.max((ctype == "human").cast("int")).alias("human"),
        F.max((ctype == "ivr").cast("int")).alias("ivr"),
        F.count_distinct("rule_id").alias("rules"),
        F.max("actual_dpd").alias("dpd"),
        F.max((F.col("risk") == "H").cast("int")).alias("risk_h"),
        F.max((F.col("risk") == "M").cast("int")).alias("risk_m"),
        F.max((F.col("risk") == "L").cast("int")).alias("risk_l"),
        F.count_distinct("language").alias("languages"),
        F.count_distinct("loan_id").alias("loans"),
        F.max((F.col("rule_id").isNotNull() & (F.col("risk") == "H")).cast("int")).alias("eligible_h"),
        F.max((F.col("rule_id").isNotNull() & (F.col("risk") == "M")).cast("int")).alias("eligible_m"),
        F.max((F.col("rule_id").isNotNull() & (F.col("risk") == "L")).cast("int")).alias("eligible_l"),
        F.sum("cohort_size").alias("cohort_size"),
        F.max((F.col("actual_dpd") > 6).cast("int")).alias("dpd_gt_6"),
    )
    # Dues are summed over loan-days, before the rule join repeats a loan-day once per matching rule.
    dues = days.groupBy("user_id", F.col("collect_date").alias("day")).agg(F.sum("due_amount").alias("due"))
    per_day = per_day.join(dues, ["user_id", "day"], "left")
    joined = J.lookback_join(spine, per_day, "user_id", "day", 30)
    measures = [
        A.Measure("eligible_days", F.when(F.col("eligible") == 1, 1), "count"),
        A.Measure("bot_days", F.when(F.col("bot") == 1, 1), "count"),
        A.Measure("human_days", F.when(F.col("human") == 1, 1), "count"),
        A.Measure("ivr_days", F.when(F.col("ivr") == 1, 1), "count"),
        A.Measure("rule_matches", "rules", "sum", 0),
        A.Measure("allocated_days", None, "count"),
        A.Measure("max_dpd", "dpd", "max", None),
        A.Measure("min_dpd", "dpd", "min", None),
        A.Measure("avg_dpd", "dpd", "avg", None),
        A.Measure("due_sum", "due", "sum", 0.0),
        A.Measure("due_max", "due", "max", None),
        A.Measure("risk_h_days", F.when(F.col("risk_h") == 1, 1), "count"),
        A.Measure("risk_m_days", F.when(F.col("risk_m") == 1, 1), "count"),
        A.Measure("risk_l_days", F.when(F.col("risk_l") == 1, 1), "count"),
        A.Measure("max_languages", "languages", "max", None),
        A.Measure("max_loans", "loans", "max", None),
        A.Measure("eligible_h_days", F.when(F.col("eligible_h") == 1, 1), "count"),
        A.Measure("eligible_m_days", F.when(F.col("eligible_m") == 1, 1), "count"),
        A.Measure("eligible_l_days", F.when(F.col("eligible_l") == 1, 1), "count"),
        A.Measure("cohort_size_sum", "cohort_size", "sum", 0.0),
        A.Measure("max_rules", "rules", "max", None),
        A.Measure("days_dpd_gt_6", F.when(F.col("dpd_gt_6") == 1, 1), "count"),
    ]
    extra = [F.min(F.when(F.col("eligible") == 1, F.col("lag"))).alias("days_since_last_eligible"),
             F.min(F.when(F.col("human") == 1, F.col("lag"))).alias("days_since_last_human_call")]
    agg = A.band_aggregate(joined, list(USER_KEYS), measures, B3, extra=extra)
    zero = [f"{m.name}{b.suffix}" for m in measures if m.agg == "count" or m.empty == 0 for b in B3]
    return _keep_spine(spine, agg, USER_KEYS, zero)


def calling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: collection-call allocation history from the dated calling rules (eligibility,
    bot, human and IVR calls, DPD, dues, risk with 'H' for an unbanded loan past 6 DPD, languages) over three
    bands, and days since the last eligible and human-call day."""
    src = Sources(spark, source_dir)
    return calling_features_frame(src, user_spine(src))


# ---------------------------------------------------------------- activity (per user)

# App events counted by the activity family, by their normalised (lower-case) name.
ACTIVITY_EVENTS = ("app_open", "ledger_entry_added", "reminder_sent", "loan_offer_view", "repay_clicked",
                   "payment_page_view", "feature_used", "loan_explore", "contact_added")
# Event groups of the composite scores.
ACTIVITY_GROUPS = {
    "payment_intent": ("repay_clicked", "payment_page_view"),
    "business_health": ("ledger_entry_added", "contact_added", "reminder_sent"),
    "engagement": ("app_open", "feature_used"),
    "awareness": ("loan_offer_view", "loan_explore"),
}


# Counters split by an event property: (counter name, event name, property key, property value lower-cased).
PROPERTY_COUNTERS = (
    ("feature_staff", "feature_used", "feature", "staff"),
    ("feature_invoice", "feature_used", "feature", "invoice"),
    ("feature_qr_payment", "feature_used", "feature", "qr_payment"),
    ("feature_bulk_sms", "feature_used", "feature", "bulk_sms"),
    ("offer_view_loan_home", "loan_offer_view", "screen", "loan_home"),
    ("offer_view_offer_card", "loan_offer_view", "screen", "offer_card"),
    ("explore_loan_home", "loan_explore", "screen", "loan_home"),
    ("explore_offer_card", "loan_explore", "screen", "offer_card"),
    ("reminder_sms", "reminder_sent", "medium", "sms"),
    ("reminder_whatsapp", "reminder_sent", "medium", "whatsapp"),
)
# Campaign events reach users through their normalised phone.
CAMPAIGN_COUNTERS = ("campaign_delivered", "campaign_read", "campaign_failed")


def activity_counters(src: Sources, spine: DataFrame) -> DataFrame:
    ev = src.app_events.filter(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
    ev = ev.select("user_id", F.lower(F.trim("event_name")).alias("name"), local_date("event_time").alias("day"),
                   "event_properties")
    ev = ev.filter(F.col("name").isin(list(ACTIVITY_EVENTS)))
    prop = {k: F.lower(F.trim(json_str("event_properties", f"$.{k}"))) for k in ("feature", "screen", "medium")}
    daily = ev.groupBy("user_id", "day").agg(
        *[F.count_if(F.col("name") == e).alias(f"num_{e}") for e in ACTIVITY_EVENTS],
        *[F.count_if((F.col("name") == e) & (prop[k] == v)).alias(f"num_{n}") for n, e, k, v in PROPERTY_COUNTERS],
        F.sum(F.when(F.col("name") == "reminder_sent",
                     json_str("event_properties", "$.count").try_cast("int"))).alias("num_reminder_messages"))
    # Repeated event rows count once (a phone shared by two users still reaches both).
    camp = events.campaign_events_of_users(src).dropDuplicates(["event_id", "user_id"])
    camp = camp.withColumn("day", local_date("event_time")).groupBy(
        "user_id", "day").agg(*[F.count_if(F.col("event_name") == c).alias(f"num_{c}") for c in CAMPAIGN_COUNTERS])
    daily = daily.join(camp, ["user_id", "day"], "full")
    joined = J.lookback_join(spine, daily, "user_id", "day", 30)
    names = ([f"num_{e}" for e in ACTIVITY_EVENTS] + [f"num_{n}" for n, *_ in PROPERTY_COUNTERS]
             + ["num_reminder_messages"] + [f"num_{c}" for c in CAMPAIGN_COUNTERS])
    measures = [A.Measure(c, c, "sum", 0) for c in names]
    measures.append(A.Measure("active_days", F.when(F.col("num_app_open") > 0, 1), "count"))
    return A.band_aggregate(joined, list(USER_KEYS), measures, B3)


def composite_frame(counters: DataFrame) -> DataFrame:
    groups = {g: [f"num_{e}" for e in members] for g, members in ACTIVITY_GROUPS.items()}
    out = D.composite_scores(counters, groups, "_1_to_7_d", "_16_to_30_d")
    repay = F.col("num_repay_clicked_1_to_7_d") + F.col("num_payment_page_view_1_to_7_d")
    total = sum((F.col(f"num_{e}_1_to_7_d") for e in ACTIVITY_EVENTS), F.lit(0))
    return out.withColumn("repayment_focus", divide(repay, total, "smoothed"))


def composite_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: sums of app-event groups (payment intent, business health, engagement, awareness)
    in the newest and oldest band, their recent-over-old trends and the repayment focus."""
    src = Sources(spark, source_dir)
    comp = composite_frame(activity_counters(src, user_spine(src)))
    keep = [c for c in comp.columns if c.endswith(("_score_recent", "_score_old", "_trend"))]
    return comp.select(*USER_KEYS, *keep, "repayment_focus")


def activity_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    out = composite_frame(activity_counters(src, spine))
    out = out.withColumns({
        "opens_per_active_day_1_to_7_d": divide("num_app_open_1_to_7_d", "active_days_1_to_7_d", "null"),
        "repay_per_open_1_to_7_d": divide("num_repay_clicked_1_to_7_d", "num_app_open_1_to_7_d", "smoothed"),
        "explore_per_open_1_to_7_d": divide("num_loan_explore_1_to_7_d", "num_app_open_1_to_7_d", "smoothed"),
        "ledger_per_open_1_to_7_d": divide("num_ledger_entry_added_1_to_7_d", "num_app_open_1_to_7_d", "smoothed"),
    })
    return D.risk_flags(out, {
        "engagement_drop_off": (F.col("engagement_score_old") > 3) & (F.col("engagement_score_recent") == 0),
        "no_payment_activity": F.col("payment_intent_score_recent") == 0,
        "rising_payment_intent": F.col("payment_intent_score_recent") > F.col("payment_intent_score_old"),
    })


def activity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: app-event counters over three bands, composite scores, ratios and drop-off flags
    (users with events in the lookback only)."""
    src = Sources(spark, source_dir)
    return activity_features_frame(src, user_spine(src))


# ---------------------------------------------------------------- SMS transactions (per user)


def transactional_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    sms = events.sms_messages(src).filter(F.col("category").isin("bank_account", "credit_card"))
    sms = sms.withColumnRenamed("sms_day", "day")
    bank = F.col("category") == "bank_account"
    card = F.col("category") == "credit_card"
    deb = F.when(bank & (F.col("label") == "debit"), F.col("debit_amount"))
    cre = F.when(bank & (F.col("label") == "credit"), F.col("credit_amount"))
    ch = events.sms_channel("mode_of_transaction")
    daily = sms.groupBy("user_id", "day").agg(
        F.count_if(bank).alias("bank_sms"), F.count_if(card).alias("card_sms"),
        F.count(deb).alias("debits"), F.sum(deb).alias("debit_sum"), F.max(deb).alias("debit_max"),
        F.count(cre).alias("credits"), F.sum(cre).alias("credit_sum"), F.max(cre).alias("credit_max"),
        F.count_if(deb > 1).alias("debits_gt_1"), F.count_if(cre > 1).alias("credits_gt_1"),
        F.sum(F.when(bank, F.col("available_balance"))).alias("balance_sum"),
        F.min(F.when(bank, F.col("available_balance"))).alias("balance_min"),
        F.max(F.when(bank, F.col("available_balance"))).alias("balance_max"),
        F.max(F.when(card, F.col("available_limit"))).alias("limit_max"),
        F.min(F.when(card, F.col("available_limit"))).alias("limit_min"),
        F.max(F.when(card, F.col("total_due_amount"))).alias("card_due_max"),
        F.count_if(card & (F.col("label") == "spend")).alias("card_spends"),
        *[F.sum(F.when(ch == c, F.coalesce(deb, cre))).alias(f"{c}_amount") for c in
          ("upi", "atm", "transfer", "cheque", "cash")],
        *[F.count_if(ch == c).alias(f"{c}_count") for c in ("upi", "atm", "transfer", "cheque", "cash")],
        F.count_if(card & (F.col("label") == "statement")).alias("card_statements"),
        F.count_if(F.lower(F.col("bill_overdue")).isin("true", "1", "yes")).alias("bill_overdue_sms"),
        F.min(F.when(bank, F.col("min_balance"))).alias("min_balance_min"),
    )
    # Distinct senders per day in a pass of their own: a distinct count inside the wide aggregate above
    # would make Spark expand every row once per distinct group.
    senders = sms.select("user_id", "day", "sender_group").distinct().groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("senders"))
    daily = daily.join(senders, ["user_id", "day"], "left")
    joined = J.lookback_join(spine, daily, "user_id", "day", 30)
    measures = [A.Measure(c, c, "sum", 0) for c in ("bank_sms", "card_sms", "debits", "credits", "debits_gt_1",
                                                   "credits_gt_1", "card_statements", "card_spends",
                                                   "bill_overdue_sms")]
    measures += [A.Measure("min_balance_min", "min_balance_min", "min", None),
                 A.Measure("max_daily_senders", "senders", "max", None)]
    measures += [A.Measure(c, c, "sum", 0.0) for c in ("debit_sum", "credit_sum")]
    measures += [A.Measure(c, c, "max", None) for c in ("debit_max", "credit_max", "balance_max", "limit_max",
                                                       "card_due_max")]
    measures += [A.Measure(c, c, "min", None) for c in ("balance_min", "limit_min")]
    # Average balance is the mean of the daily balance sums (kept as defined).
    measures.append(A.Measure("balance_avg", "balance_sum", "avg", None))
    measures += [A.Measure(f"{c}_amount", f"{c}_amount", "sum", 0.0) for c in
                 ("upi", "atm", "transfer", "cheque", "cash")]
    measures += [A.Measure(f"{c}_count", f"{c}_count", "sum", 0) for c in ("upi", "atm", "transfer", "cheque",
                                                                             "cash")]
    measures.append(A.Measure("sms_days", None, "count"))
    return A.band_aggregate(joined, list(USER_KEYS), measures, B3)


def transactional_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: bank and card SMS volumes, amounts, limits, dues, balances and channel totals
    over three bands (users with such SMS only)."""
    src = Sources(spark, source_dir)
    return transactional_features_frame(src, user_spine(src))


# ---------------------------------------------------------------- loan SMS (per user, ten bands)

LOAN_LABELS = ("disburse", "reminder", "closed", "approved", "rejected", "applied", "repayment", "enquiry",
               "ready_for_disbursal")
# Loan SMS labels whose messages carry a loan amount.
AMOUNT_LABELS = ("disburse", "approved", "applied", "ready_for_disbursal")


def loan_sms_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    # Messages are cut to the reachable days only and summed per user and day before they meet the spine: a join of
    # the messages themselves would gather a heavy user's messages in one task.
    sms = events.sms_messages(src).filter((F.col("category") == "loan") & F.col("template_matched"))
    sms = J.within_lookbacks(sms, spine, "date", 30)
    lab = F.col("label")
    daily = sms.groupBy("user_id", F.col("sms_day").alias("day")).agg(
        F.count(F.lit(1)).alias("loan_sms"),
        *[F.count_if(lab == x).alias(f"{x}_sms") for x in LOAN_LABELS],
        F.sum("overdue_amount").alias("overdue_amount"),
        F.sum("emi_amount").alias("emi_amount"),
        F.sum("loan_amount").alias("loan_amount"),
        F.max("days_past_due").alias("max_sms_dpd"),
        *[F.sum(F.when(lab == x, F.col("loan_amount"))).alias(f"{x}_amount") for x in AMOUNT_LABELS],
        F.sum(F.when(lab == "reminder", F.col("overdue_amount"))).alias("reminder_overdue_amount"),
    )
    grid = J.densify_days(spine, daily, "user_id", "day", 30)
    measures = [A.Measure("loan_sms", "loan_sms", "sum", 0)]
    measures += [A.Measure(f"{x}_sms", f"{x}_sms", "sum", 0) for x in LOAN_LABELS]
    measures += [A.Measure(f"{x}_amount", f"{x}_amount", "sum", 0.0) for x in AMOUNT_LABELS]
    measures.append(A.Measure("reminder_overdue_amount", "reminder_overdue_amount", "sum", 0.0))
    measures += [A.Measure("overdue_amount", "overdue_amount", "sum", 0.0),
                 A.Measure("emi_amount", "emi_amount", "sum", 0.0),
                 A.Measure("loan_amount", "loan_amount", "sum", 0.0),
                 A.Measure("max_sms_dpd", "max_sms_dpd", "max", None)]
    wide = A.band_aggregate_long(grid, list(USER_KEYS), measures, B10_LOAN)
    senders = sms.select("user_id", F.col("sms_day").alias("day"), "sender_group", "label").distinct()
    sj = J.lookback_join(spine, senders, "user_id", "day", 30)
    # Distinct senders per band: deduplicate (band, label, sender) and (band, sender) first, then count, so
    # no distinct aggregate is planned.
    idx = F.filter(F.array(*[F.when(b.contains("lag"), F.lit(i)) for i, b in enumerate(B10_LOAN)]),
                   lambda x: x.isNotNull())
    banded = sj.select(*USER_KEYS, "label", "sender_group", F.explode(idx).alias("__band"))
    by_label = banded.distinct().groupBy(*USER_KEYS, "__band").agg(
        *[F.count_if(F.col("label") == x).alias(f"{x}_senders") for x in LOAN_LABELS])
    overall = banded.select(*USER_KEYS, "__band", "sender_group").distinct().groupBy(*USER_KEYS, "__band").agg(
        F.count(F.lit(1)).alias("senders"))
    per_band = overall.join(by_label, [*USER_KEYS, "__band"], "left")
    sender_cols = ["senders"] + [f"{x}_senders" for x in LOAN_LABELS]
    dist = per_band.groupBy(*USER_KEYS).pivot("__band", list(range(len(B10_LOAN)))).agg(
        *[F.first(c).alias(c) for c in sender_cols])
    dist = dist.select(*USER_KEYS, *[F.col(f"{i}_{c}").alias(f"{c}{b.suffix}") for c in sender_cols
                                     for i, b in enumerate(B10_LOAN)])
    out = wide.join(dist, list(USER_KEYS), "left").fillna(
        0, subset=[f"{c}{b.suffix}" for c in sender_cols for b in B10_LOAN])
    day_bands, week_bands = B10_LOAN[:6], B10_LOAN[6:]
    for m in ("loan_sms", "reminder_sms", "repayment_sms", "disburse_sms", "approved_sms", "rejected_sms",
              "enquiry_sms", "applied_sms", "senders"):
        out = D.band_ratios(out, m, day_bands[0], day_bands[1:], "positive")
        out = D.band_ratios(out, m, week_bands[0], week_bands[1:], "positive")
    means = {f"emi_per_sms{b.suffix}": divide(f"emi_amount{b.suffix}", f"loan_sms{b.suffix}", "positive")
             for b in B10_LOAN}
    means.update({f"sms_per_day{b.suffix}": F.col(f"loan_sms{b.suffix}") / F.lit(float(b.days)) for b in B10_LOAN})
    means.update({f"amount_per_disbursal{b.suffix}": divide(f"disburse_amount{b.suffix}", f"disburse_sms{b.suffix}",
                                                            "positive") for b in B10_LOAN})
    means.update({f"overdue_per_reminder{b.suffix}": divide(f"reminder_overdue_amount{b.suffix}",
                                                            f"reminder_sms{b.suffix}", "positive") for b in B10_LOAN})
    return out.withColumns(means)


def loan_sms_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff (every spine row): template-matched loan SMS by label and sender over ten
    overlapping day and week bands, with per-message and per-day means and newest-band ratios."""
    src = Sources(spark, source_dir)
    return loan_sms_features_frame(src, user_spine(src))


# ---------------------------------------------------------------- bank SMS on the dominant device (per user)


def _truthy(c: str) -> F.Column:
    return F.lower(F.col(c).cast("string")).isin("true", "1", "yes")


def _bounces(w: str) -> F.Column:
    return F.coalesce(F.col(f"cheque_bounces{w}"), F.lit(0)) + F.coalesce(F.col(f"nach_bounces{w}"), F.lit(0))


def bank_sms_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    """Bank, card and loan messages of each spine row's dominant device.

    Loan messages bring the overdue, default, legal-action, late-fee and instalment signals.  Messages are summed per
    user, device and day first, so a user with very many messages is combined in the map tasks.
    """
    sms = events.sms_messages(src).filter(F.col("category").isin("bank_account", "credit_card", "loan"))
    every = sms.withColumn("device_key", events.device_key())
    sms = J.within_lookbacks(every, spine, "date", 30)
    dom = events.dominant_device_frame(src, spine).select("user_id", "cutoff_date",
                                                          events.device_key().alias("device_key"))
    lab = F.col("label")
    bank = F.col("category") == "bank_account"
    card = F.col("category") == "credit_card"
    deb = F.when(bank & (lab == "debit"), F.col("debit_amount"))
    cre = F.when(bank & (lab == "credit"), F.col("credit_amount"))
    ch = events.sms_channel("mode_of_transaction")
    daily = sms.groupBy("user_id", "device_key", F.col("sms_day").alias("day")).agg(
        F.count(deb).alias("debits"), F.sum(deb).alias("debit_sum"),
        F.count(cre).alias("credits"), F.sum(cre).alias("credit_sum"),
        F.count_if(lab == "cheque_bounce").alias("cheque_bounces"),
        F.count_if(_truthy("min_balance_breach")).alias("min_balance_sms"),
        F.count_if(_truthy("loan_default")).alias("default_sms"),
        F.count_if(_truthy("emi_overdue") | _truthy("bill_overdue")).alias("overdue_sms"),
        F.count_if(_truthy("legal_action_taken")).alias("legal_sms"),
        F.avg("available_balance").alias("balance_avg"),
        F.min("available_balance").alias("balance_min"),
        F.max(deb).alias("debit_max"), F.max(cre).alias("credit_max"),
        F.sum("bounce_amount").alias("bounce_amount"),
        F.count_if(card).alias("card_sms"),
        F.count_if(F.col("category") == "loan").alias("loan_sms"),
        F.count_if(lab == "alert").alias("alert_sms"),
        F.max("available_balance").alias("balance_max"),
        F.count_if(card & (lab == "statement")).alias("card_statements"),
        F.count_if(card & (lab == "spend")).alias("card_spends"),
        F.max(F.when(card, F.col("total_due_amount"))).alias("card_due_max"),
        F.min(F.when(card, F.col("available_limit"))).alias("card_limit_min"),
        F.max(F.when(card, F.col("available_limit"))).alias("card_limit_max"),
        F.sum("overdue_amount").alias("overdue_amount"),
        F.sum("late_fee").alias("late_fee"),
        F.sum("emi_amount").alias("emi_amount"),
        F.max("days_past_due").alias("max_sms_dpd"),
        F.sum(F.when(lab == "cheque_bounce", F.col("bounce_amount"))).alias("cheque_bounce_amount"),
        F.sum(F.when(lab == "nach_bounce", F.col("bounce_amount"))).alias("nach_bounce_amount"),
        F.count_if(deb > 1).alias("debits_gt_1"), F.count_if(cre > 1).alias("credits_gt_1"),
        *[F.count_if(ch == c).alias(f"{c}_count") for c in ("upi", "atm", "transfer", "cheque", "cash")],
        *[F.sum(F.when(ch == c, deb)).alias(f"{c}_debit_amount") for c in ("upi", "atm", "transfer", "cheque", "cash")],
        *[F.sum(F.when(ch == c, cre)).alias(f"{c}_credit_amount") for c in ("upi", "atm", "transfer", "cheque",
                                                                           "cash")],
        *A.amount_bucket_counts(deb, events.AMOUNT_EDGES, "debit"),
        *A.amount_bucket_counts(cre, events.AMOUNT_EDGES, "credit"),
    )
    device_day = ["user_id", "device_key", "day"]
    # Distinct senders per device-day in a pass of their own (see the transactional family).
    senders = sms.select("user_id", "device_key", F.col("sms_day").alias("day"), "sender_group").distinct().groupBy(
        *device_day).agg(F.count(F.lit(1)).alias("senders"))
    # Bounces count once per incident, however many messages report them.  A run of days may have begun before the
    # lookback, so incidents are found over all bounce messages.
    cheques = every.where(lab == "cheque_bounce").select(
        "user_id", "device_key", F.col("sms_day").alias("bounce_day"), F.col("cheque_number").alias("f_cheque_number"),
        F.col("bounce_reason").alias("f_bounce_reason"))
    cheques = events.cheque_incidents(cheques, ["user_id", "device_key"], later=False)
    nach = events.nach_incidents(every, later=False)
    daily = (daily.join(senders, device_day)
             .join(cheques.withColumnsRenamed({"bounce_day": "day", "incidents": "cheque_incidents"}), device_day, "left")
             .join(nach.withColumnsRenamed({"bounce_day": "day", "incidents": "nach_bounces"}), device_day, "left")
             .fillna(0, subset=["cheque_incidents", "nach_bounces"]))
    # A spine row keeps the days of its dominant device only.
    joined = J.lookback_days(dom, 30, 1, "cutoff_date", "day", "lag").join(daily, device_day)
    channels = ("upi", "atm", "transfer", "cheque", "cash")
    sums = ("debits", "debit_sum", "credits", "credit_sum", "cheque_bounces", "nach_bounces", "min_balance_sms",
            "default_sms", "overdue_sms", "legal_sms", "bounce_amount", "card_sms", "loan_sms", "alert_sms",
            "card_statements", "card_spends", "overdue_amount", "late_fee", "emi_amount", "cheque_incidents",
            "cheque_bounce_amount", "nach_bounce_amount", "debits_gt_1", "credits_gt_1",
            *[f"{c}_count" for c in channels], *[f"{c}_debit_amount" for c in channels],
            *[f"{c}_credit_amount" for c in channels],
            *[f"{d}_b{i}" for d in ("debit", "credit") for i in range(1, 7)])
    # An empty band is NULL in this family.
    measures = [A.Measure(c, c, "sum", None) for c in sums]
    measures += [A.Measure("balance_avg", "balance_avg", "avg", None),
                 A.Measure("balance_min", "balance_min", "min", None),
                 A.Measure("debit_max", "debit_max", "max", None), A.Measure("credit_max", "credit_max", "max", None),
                 A.Measure("balance_max", "balance_max", "max", None),
                 A.Measure("card_due_max", "card_due_max", "max", None),
                 A.Measure("card_limit_min", "card_limit_min", "min", None),
                 A.Measure("card_limit_max", "card_limit_max", "max", None),
                 A.Measure("max_sms_dpd", "max_sms_dpd", "max", None),
                 A.Measure("max_daily_senders", "senders", "max", None),
                 A.Measure("sms_days", None, "count")]
    wide = A.band_aggregate_long(joined, list(USER_KEYS), measures, B10)
    out = spine.join(wide, list(USER_KEYS), "left")
    w1, w2 = "_last_1_week", "_last_2_week"
    # Every derived column is added in one projection: each separate step would analyse the wide plan again.
    # The four week bands cover the 30 days without overlap, so their sum is the whole lookback.
    buckets = [f"{d}_b{i}" for d in ("debit", "credit") for i in range(1, 7)]
    derived = {f"{m}_30d": sum((F.coalesce(f"{m}{b.suffix}", F.lit(0)) for b in B10[6:]), F.lit(0))
               for m in (*buckets, "cheque_incidents", "nach_bounces")}
    derived.update(D.cross_ratio_columns("debit_sum", "credit_sum", B10, "zero", "debit_credit_ratio"))
    derived.update(D.cross_ratio_columns("debit_sum", "debits", B10, "null", "avg_debit"))
    derived.update(D.cross_ratio_columns("credit_sum", "credits", B10, "null", "avg_credit"))
    derived.update(D.cross_ratio_columns("upi_debit_amount", "debit_sum", B10, "null", "upi_debit_share"))
    derived.update({f"small_debit_share{b.suffix}": divide(F.col(f"debit_b1{b.suffix}") + F.col(f"debit_b2{b.suffix}"),
                                                           f"debits{b.suffix}", "null") for b in B10})
    derived.update(D.cross_ratio_columns("card_due_max", "card_limit_max", B10, "null", "card_utilisation"))
    for total, count in (("debit_sum", "debits"), ("credit_sum", "credits")):
        derived.update(D.band_mean_columns(total, count, B10, name=f"_{total}"))
    weeks = B10[6:]
    for m in ("debit_sum", "credit_sum", "debits", "credits", "cheque_bounces", "nach_bounces", "overdue_sms",
              "card_spends", "balance_avg", "upi_count"):
        w = [F.col(f"{m}{b.suffix}") for b in weeks]
        derived.update({
            f"{m}_latest_vs_old": divide(w[0] + w[1], w[2] + w[3], "null"),
            f"{m}_peak_vs_trough": divide(F.greatest(w[0], w[1]), F.least(w[2], w[3]), "null"),
            f"{m}_w1_vs_w3": divide(w[0], w[2], "null"),
        })
    derived.update({
        "debit_trend": divide(F.col(f"debit_sum{w1}") + F.col(f"debit_sum{w2}"),
                              F.col("debit_sum_last_3_week") + F.col("debit_sum_last_4_week"), "null"),
        "balance_trend": divide(F.col(f"balance_avg{w1}"), F.col("balance_avg_last_3_week"), "null"),
    })
    out = out.withColumns(derived)
    return D.risk_flags(out, {
        "recent_bounce_flag": _bounces(w1) > 0,
        "rising_bounce_flag": _bounces(w1) > _bounces(w2),
        "falling_balance_flag": F.col(f"balance_avg{w1}") < F.col("balance_avg_last_3_week"),
        "no_payment_flag": F.coalesce(F.col(f"debits{w1}"), F.lit(0)) == 0,
        "overdue_flag": F.coalesce(F.col(f"overdue_sms{w1}"), F.lit(0)) > 0,
        "high_card_utilisation_flag": F.col(f"card_utilisation{w1}") > 0.7,
        "late_fee_flag": F.coalesce(F.col(f"late_fee{w1}"), F.lit(0)) > 0,
    })


def bank_sms_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: bank, card and loan SMS of the dominant device over ten bands (empty bands NULL):
    flows, bounces, overdue, default and minimum-balance messages, channels, amount buckets, deduplicated
    cheque and auto-debit incidents, ratios, trends and risk flags."""
    src = Sources(spark, source_dir)
    return bank_sms_features_frame(src, user_spine(src))


# ---------------------------------------------------------------- in-app (per user, ten bands)


def inapp_features_frame(src: Sources, spine: DataFrame, audience_only: bool = True) -> DataFrame:
    """In-app behaviour over ten bands.  With ``audience_only`` events count only for users of the eligible
    audience (whitelisted since 2023-01-01, not QR-tagged) and only from their whitelist date."""
    ev = events.app_events_dated(src).filter(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
    ev = ev.withColumn("name", F.lower(F.trim("event_name")))
    matched = events.match_events_frame(src).select("event_id", "matched_rule").distinct()
    explore = matched.filter(F.col("matched_rule") == "loan_explore").select("event_id").withColumn(
        "__explore", F.lit(1))
    ev = ev.join(explore, "event_id", "left")
    daily = ev.groupBy("user_id", F.col("event_date").alias("day")).agg(
        F.count_if(F.col("name") == "app_open").alias("app_opens"),
        F.count_if(F.col("name") == "feature_used").alias("feature_uses"),
        F.count_distinct(F.when(F.col("name") == "feature_used",
                                json_str("event_properties", "$.feature"))).alias("features_used"),
        F.count_if(F.col("name") == "reminder_sent").alias("reminders_sent"),
        F.sum(F.when(F.col("name") == "reminder_sent",
                     json_str("event_properties", "$.count").try_cast("int"))).alias("reminder_count"),
        F.count_if(F.col("__explore") == 1).alias("loan_explorations"),
        F.count(F.lit(1)).alias("events"),
    )
    # Campaign events carry a phone and no user; they reach users through the normalised phone.
    # Repeated event rows count once (a phone shared by two users still reaches both).
    camp = events.campaign_events_of_users(src).dropDuplicates(["event_id", "user_id"]).join(matched, "event_id", "left")
    camp = camp.withColumn("day", local_date("event_time")).groupBy("user_id", "day").agg(
        F.count_if(F.col("event_name") == "campaign_delivered").alias("campaigns_delivered"),
        F.count_if(F.col("event_name") == "campaign_read").alias("campaigns_read"),
        F.count_if(F.col("event_name") == "campaign_failed").alias("campaigns_failed"),
        F.count_if(F.col("matched_rule") == "loan_campaign").alias("loan_campaigns_delivered"))
    le = events.ledger_entries(src).groupBy("user_id", F.col("create_date").alias("day")).agg(
        F.sum("credit_amount").alias("inapp_credit"), F.sum(-F.col("debit_amount")).alias("inapp_debit"),
        F.count(F.lit(1)).alias("ledger_entries"))
    loan_sms = events.sms_messages(src).filter(F.col("category") == "loan").groupBy(
        "user_id", F.col("sms_day").alias("day")).agg(F.count(F.lit(1)).alias("loan_messages"))
    daily = (daily.join(camp, ["user_id", "day"], "full").join(le, ["user_id", "day"], "full")
             .join(loan_sms, ["user_id", "day"], "full"))
    if audience_only:
        aud = events.audience_frame(src)
        daily = daily.join(aud, "user_id").filter(F.col("day") >= F.col("counts_from")).drop("counts_from")
    joined = J.lookback_join(spine, daily, "user_id", "day", 30)
    cols = ("app_opens", "feature_uses", "reminders_sent", "reminder_count", "loan_explorations", "events",
            "ledger_entries", "loan_messages", "campaigns_delivered", "campaigns_read", "campaigns_failed",
            "loan_campaigns_delivered")
    measures = [A.Measure(c, c, "sum", 0) for c in cols]
    measures += [A.Measure("inapp_credit", "inapp_credit", "sum", 0.0),
                 A.Measure("inapp_debit", "inapp_debit", "sum", 0.0),
                 A.Measure("max_features_used", "features_used", "max", None),
                 A.Measure("active_days", F.when(F.col("events") > 0, 1), "count")]
    wide = A.band_aggregate_long(joined, list(USER_KEYS), measures, B10)
    contacts = events.first_seen_frame(src, spine, B10)
    out = spine.join(wide, list(USER_KEYS), "left").join(contacts, list(USER_KEYS), "left")
    zero = [f"{m.name}{b.suffix}" for m in measures if m.empty is not None or m.agg == "count" for b in B10]
    out = out.fillna(0, subset=zero)
    first = src.app_events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(local_date("event_time")).alias("__first"))
    out = out.join(first, "user_id", "left").withColumn(
        "account_age_days", F.when(F.col("__first") < F.col("cutoff_date"),
                                   F.datediff("cutoff_date", "__first"))).drop("__first")
    weeks = B10[6:]
    for m, name in (("app_opens", "open_index"), ("feature_uses", "feature_index"),
                    ("new_contacts", "contact_index")):
        out = D.intensity_index(out, [f"{m}{b.suffix}" for b in weeks], [b.days for b in weeks]).withColumnsRenamed(
            {"latest": f"{name}_latest", "old": f"{name}_old", "ratio": f"{name}_ratio"})
    out = D.cross_ratios(out, "app_opens", "active_days", weeks, "null", "opens_per_active_day")
    out = D.cross_ratios(out, "loan_explorations", "app_opens", weeks, "smoothed", "explore_per_open")
    out = D.cross_ratios(out, "campaigns_read", "campaigns_delivered", weeks, "null", "campaign_read_rate")
    trends = {}
    for m in ("app_opens", "feature_uses", "ledger_entries", "loan_messages", "reminders_sent"):
        w = [F.col(f"{m}{b.suffix}") for b in weeks]
        trends[f"{m}_trend"] = divide(w[0] + w[1], w[2] + w[3], "null")
        trends[f"{m}_peak_trend"] = divide(F.greatest(w[0], w[1]), F.least(w[2], w[3]), "null")
    trends["credit_debit_ratio_1_week"] = divide(F.abs(F.col("inapp_debit_last_1_week")),
                                                 "inapp_credit_last_1_week", "null")
    return out.withColumns(trends)


def inapp_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff (every spine row): in-app ledger credits and debits, app opens, feature use,
    contacts added, loan messages, loan exploration and reminders over ten bands, with account age, an
    open-intensity index and trends."""
    src = Sources(spark, source_dir)
    return inapp_features_frame(src, user_spine(src))


# ---------------------------------------------------------------- the training matrix

USER_FAMILIES = ("activity", "ledger", "transactional", "statement", "calling", "loan_sms", "bank_sms", "inapp",
                 "bureau")
LOAN_FAMILIES = ("renewal", "legal", "mandate")


ALL_FAMILIES = (*USER_FAMILIES, *LOAN_FAMILIES)
SMS_FAMILIES = ("transactional", "loan_sms", "bank_sms", "inapp")
LONGEST_FIRST = ("bureau", "bank_sms", "loan_sms", "inapp", "statement", "activity", "transactional")


def _grain(name: str) -> tuple[str, str]:
    return LOAN_KEYS if name in LOAN_FAMILIES else USER_KEYS


def family_frame(src: Sources, name: str, spine: DataFrame) -> DataFrame:
    """The named family over a spine of its own grain."""
    builders = {
        "activity": activity_features_frame,
        "ledger": ledger_features_frame,
        "transactional": transactional_features_frame,
        "statement": documents.statement_features_frame,
        "calling": calling_features_frame,
        "loan_sms": loan_sms_features_frame,
        "bank_sms": bank_sms_features_frame,
        "inapp": inapp_features_frame,
        "bureau": documents.bureau_features_frame,
        "renewal": renewal_features_frame,
        "legal": legal_features_frame,
        "mandate": mandates.mandate_features_frame,
    }
    return builders[name](src, spine)


def prefixed(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Feature columns prefixed with the family name, so equal names from two families never collide."""
    return df.selectExpr(*keys, *[f"`{c}` AS `{name}__{c}`" for c in df.columns if c not in keys])


def family_tables(src: Sources, cohort: DataFrame, families: Sequence[str] | None = None, path: str | None = None,
                  refresh: bool = False, form: Callable[[str, DataFrame], DataFrame] = lambda name, df: df
                  ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The cohort and each family over the cohort's own keys, so no feature is computed for a cutoff outside it.

    Both are stored as tables of their own below ``path`` (a fresh folder when none is given) and read back: every family
    is its own job with a small plan, and a failed join never recomputes a family.  Tables that ``path`` already holds
    are used as they are, also when the sources have changed since, until a ``refresh``.  ``form`` changes a family's
    frame before it is stored.
    """
    spark = src.spark
    path = path or work_path(spark, "matrix")
    rows = io.cached_dataset(spark, f"{path}/cohort", lambda: cohort, refresh)
    names = list(families or ALL_FAMILIES)
    missing = [n for n in names if refresh or not io.path_exists(spark, f"{path}/{n}/_SUCCESS")]
    if set(missing) & set(SMS_FAMILIES):
        events.sms_messages(src)

    def stored(name: str) -> DataFrame:
        keys = _grain(name)
        spine = rows.select(*keys).dropna().distinct()
        return io.cached_dataset(spark, f"{path}/{name}", lambda: form(name, N.scrub_non_finite(
            prefixed(name, family_frame(src, name, spine), keys))), refresh)

    # The families do not depend on each other: they are submitted side by side, so that one is planned or finishes its
    # last tasks while others keep the executors busy.  Those that take longest start first.
    order = sorted(names, key=lambda n: LONGEST_FIRST.index(n) if n in LONGEST_FIRST else len(LONGEST_FIRST))
    with ThreadPool(8) as pool:
        parts = dict(zip(order, pool.map(inheritable_thread_target(spark)(stored), order, chunksize=1)))
    for name in names:
        log.info("family %s: %s", name, "built" if name in missing else "reused")
    return rows, {name: parts[name] for name in names}


def training_matrix_frame(src: Sources, cohort: DataFrame, families: Sequence[str] | None = None,
                          path: str | None = None, refresh: bool = False, features: Sequence[str] | None = None
                          ) -> DataFrame:
    """The cohort left-joined to every family on that family's grain (users on (user_id, cutoff_date),
    loans on (loan_id, cutoff_date)), with all family columns or only those named in ``features``."""
    out, parts = family_tables(src, cohort, families, path, refresh)
    for name, part in parts.items():
        keys = _grain(name)
        if features is not None:
            part = part.select(*keys, *[c for c in part.columns if c in set(features)])
        if len(part.columns) > len(keys):
            out = out.join(part, list(keys), "left")
    return out


def feature_vectors_frame(src: Sources, cohort: DataFrame, families: Sequence[str] | None = None
                          ) -> tuple[DataFrame, list[str]]:
    """Labelled cohort rows with all numeric features of cohort and families in one array ``x``, and its names in order.

    Thousands of features are one column here, so that joins, splits and fits stay as cheap to plan as over a few.  Keys,
    label and categorical columns stay as they are.
    """
    names: dict[str, list[str]] = {}

    def packed(name: str, df: DataFrame, fixed: Sequence[str] = ()) -> DataFrame:
        fixed = fixed or _grain(name)
        names[name] = [f.name for f in df.schema.fields
                       if isinstance(f.dataType, (NumericType, BooleanType)) and f.name not in fixed]
        values = ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in names[name])
        return df.selectExpr(*fixed, f"array({values}) AS {name}")

    rows, parts = family_tables(src, cohort, families, form=packed)
    rows = M.prepare_matrix(rows)
    fixed = [*M.KEYS, M.LABEL, *[c for c, t in rows.dtypes if t == "string" and c not in M.KEYS]]
    out = packed("x", rows, fixed)
    for name, part in parts.items():
        out = out.join(part, list(_grain(name)), "left")
    vectors = [F.coalesce(name, F.array_repeat(F.lit(None).cast("double"), len(names[name]))) for name in ("x", *parts)]
    return out.select(*fixed, F.concat(*vectors).alias("x")), [c for name in ("x", *parts) for c in names[name]]


def training_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled cohort joined with every feature family into one wide matrix (one row per cohort row).

    The core features, whose meaning is fixed, take the place of a family's columns of the same name.
    """
    src = Sources(spark, source_dir)
    cohort = labelled_cohort(src.loan_daily, src.repayments)
    core = core_features.core_matrix(src, cohort).drop("user_id")
    wide = training_matrix_frame(src, cohort)
    return wide.drop(*[c for c in core.columns if c not in LOAN_KEYS]).join(core, list(LOAN_KEYS), "left")
