"""Jobs over the event sources: parsed SMS, bookkeeping ledger entries and in-app or campaign events.

Lookback features follow one plan: pre-aggregate the events per (user, day) in map-side combined
aggregations, pair each spine row with its 30 lookback days by an equi-join on (user, day), then fold the
bands in one grouped aggregation.  Raw events never meet the spine unaggregated unless the job's output is
row-level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bands import B3, B10, Band
from ..functions.columns import json_str, local_date, phone10
from ..operators import aggregates as A
from ..operators import derived as D
from ..operators import joins as J
from ..operators import normalize as N
from ..operators import sequences as S
from ..operators.cohort import key_spine as _key_spine
from ..operators.setops import union_distinct as _union_distinct
from ..session import source_path, work_path
from ..sources import io
from ..sources.tables import Sources
from . import sms_store


def user_spine(src: Sources) -> DataFrame:
    """Distinct (user_id, cutoff_date) of loan-days at 3 DPD."""
    return _key_spine(src.loan_daily)


def sms_typed(src: Sources) -> DataFrame:
    """SMS rows with the typed fact fields and the calendar day of sending."""
    typed = N.extract_json(src.sms_facts, "fact", N.SMS_FIELDS)
    return typed.withColumn("sms_day", F.to_date("date"))


def sms_messages(src: Sources) -> DataFrame:
    """Every SMS with all fact fields typed, from the lasting table that all SMS families share."""
    stored = src.once("sms_messages", lambda: sms_store.stored_messages(src.spark, src.base_dir))
    return stored.withColumns({c: F.col(c).try_cast(t) for c, t in N.MESSAGE_FIELDS.items()
                               if sms_store.FACT_FIELDS[c] != t})


# ---------------------------------------------------------------- SMS


def extract_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed category, label, channel, amounts, balance, dues and DPD from the SMS fact payload."""
    typed = N.extract_json(Sources(spark, source_dir).sms_facts, "fact", N.SMS_FIELDS, keep=True)
    return typed.select("user_id", "device_id", "date", *N.SMS_FIELDS)


def _bank_daily(messages: DataFrame) -> DataFrame:
    bank = messages.filter(F.col("category") == "bank_account")
    debit = F.when((F.col("label") == "debit"), F.col("debit_amount"))
    credit = F.when((F.col("label") == "credit"), F.col("credit_amount"))
    return bank.groupBy("user_id", "sms_day").agg(
        F.count(debit).alias("debit_count"),
        F.coalesce(F.sum(debit), F.lit(0.0)).alias("debit_sum"),
        F.min(debit).alias("debit_min"),
        F.max(debit).alias("debit_max"),
        F.avg(debit).alias("debit_avg"),
        F.count(credit).alias("credit_count"),
        F.coalesce(F.sum(credit), F.lit(0.0)).alias("credit_sum"),
        F.min(credit).alias("credit_min"),
        F.max(credit).alias("credit_max"),
        F.avg(credit).alias("credit_avg"),
    )


def daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and day: count, sum, min, max and mean of bank SMS debits and credits."""
    return _bank_daily(sms_typed(Sources(spark, source_dir)))


def refresh_sms_days(spark: SparkSession, source_dir: str, since: str = "2024-06-20 00:00:00") -> DataFrame:
    """The stored daily bank SMS totals after taking in the messages received from ``since`` on.

    The first run stores the totals of all earlier messages by day.  A refresh computes anew only the user-days that late
    messages touch, from all of their messages, and publishes those days together with the untouched users' totals as
    they were.  It can be stopped and run again at any point: a message never counts twice and no total is lost.
    ``refreshed`` marks the user-days that late bank messages touched.
    """
    messages = sms_typed(Sources(spark, source_dir))
    late = F.coalesce(F.col("received_at") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    path, keys = source_path(spark, "sms_days", source_dir), ["user_id", "sms_day"]
    schema = _bank_daily(messages).schema
    if not io.has_days(spark, path):
        io.append_daily(_bank_daily(messages.filter(~late)).hint("rebalance", "sms_day"), path, "sms_day")
    touched = messages.filter(late & (F.col("category") == "bank_account")).select(*keys).distinct()
    stage = work_path(spark, "sms_days_touched")
    io.write_parquet(touched, stage)
    touched = spark.read.parquet(stage)
    first = touched.agg(F.min("sms_day")).first()[0]
    if first is not None:
        fresh = _bank_daily(messages.filter(F.col("date") >= F.lit(first).cast("timestamp_ntz")).join(
            touched, keys, "left_semi"))
        days = touched.select("sms_day").distinct()
        kept = io.daily_history(spark, path, schema, "sms_day").join(days, "sms_day", "left_semi").join(
            touched, keys, "left_anti")
        io.append_daily(kept.unionByName(fresh).hint("rebalance", "sms_day"), path, "sms_day")
    marks = touched.withColumn("refreshed", F.lit(1))
    return io.daily_history(spark, path, schema, "sms_day").join(marks, keys, "left").fillna(0, ["refreshed"]).select(
        *keys, "debit_count", "debit_sum", "credit_count", "credit_sum", "refreshed")


AMOUNT_EDGES = (1.0, 100.0, 500.0, 2000.0, 5000.0, 10000.0)


def amount_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: bank SMS debits and credits in six amount buckets over the last 30 days."""
    src = Sources(spark, source_dir)
    return amount_histogram_frame(src, user_spine(src))


def amount_histogram_frame(src: Sources, spine: DataFrame) -> DataFrame:
    bank = sms_typed(src).filter(F.col("category") == "bank_account")
    debit = F.when(F.col("label") == "debit", F.col("debit_amount"))
    credit = F.when(F.col("label") == "credit", F.col("credit_amount"))
    daily = bank.groupBy("user_id", "sms_day").agg(
        *A.amount_bucket_counts(debit, AMOUNT_EDGES, "debit"),
        *A.amount_bucket_counts(credit, AMOUNT_EDGES, "credit"),
    )
    joined = J.lookback_join(spine, daily, "user_id", "sms_day")
    names = [f"{d}_b{i}" for d in ("debit", "credit") for i in range(1, 7)]
    return joined.groupBy("user_id", "cutoff_date").agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


# Bank SMS transaction modes and the channel each counts as (matched ignoring case).
SMS_CHANNELS = {"UPI": "upi", "ATM": "atm", "NEFT": "transfer", "IMPS": "transfer", "CHEQUE": "cheque",
                "CASH": "cash"}


def sms_channel(mode) -> "F.Column":
    m = F.upper(mode if not isinstance(mode, str) else F.col(mode))
    expr = None
    for code, label in SMS_CHANNELS.items():
        expr = F.when(m == code, F.lit(label)) if expr is None else expr.when(m == code, F.lit(label))
    return expr


def channel_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, cutoff, direction and channel: count and amount of bank SMS in the last 30 days."""
    src = Sources(spark, source_dir)
    bank = sms_typed(src).filter((F.col("category") == "bank_account") & F.col("label").isin("debit", "credit"))
    bank = bank.withColumns({
        "direction": F.col("label"),
        "channel": sms_channel("mode_of_transaction"),
        "amt": F.when(F.col("label") == "debit", F.col("debit_amount")).otherwise(F.col("credit_amount")),
    }).filter(F.col("channel").isNotNull())
    daily = bank.groupBy("user_id", "sms_day", "direction", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amount"))
    joined = J.lookback_join(user_spine(src), daily, "user_id", "sms_day")
    return joined.groupBy("user_id", "cutoff_date", "direction", "channel").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("amount").alias("amount"))


def band_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: exact distinct loan-SMS senders and active days in the 1-7 and 8-30 day bands."""
    src = Sources(spark, source_dir)
    loan = sms_typed(src).filter((F.col("category") == "loan") & F.col("template_matched"))
    pairs = loan.select("user_id", "sms_day", "sender_group").distinct()
    joined = J.lookback_join(user_spine(src), pairs, "user_id", "sms_day")
    bands = (Band(1, 7, "_1_7"), Band(8, 30, "_8_30"))
    agg = joined.groupBy("user_id", "cutoff_date").agg(
        *[F.count_distinct(F.when(b.contains("lag"), F.col("sender_group"))).alias(f"senders{b.suffix}")
          for b in bands],
        *[F.count_distinct(F.when(b.contains("lag"), F.col("lag"))).alias(f"active_days{b.suffix}")
          for b in bands],
    )
    out = A.keep_all(user_spine(src), agg, ["user_id", "cutoff_date"],
                     zero=[f"{m}{b.suffix}" for m in ("senders", "active_days") for b in bands])
    return out.select("user_id", "cutoff_date", "senders_1_7", "senders_8_30", "active_days_1_7",
                      "active_days_8_30")


def densify_days_frame(src: Sources) -> DataFrame:
    loan = sms_typed(src).filter(F.col("category") == "loan")
    daily = loan.groupBy("user_id", F.col("sms_day").alias("day")).agg(F.count(F.lit(1)).alias("loan_sms"))
    out = J.densify_days(user_spine(src), daily, "user_id", "day", 30, fill={"loan_sms": 0})
    return out.select("user_id", "cutoff_date", F.col("lag").cast("int"), "day", "loan_sms")


def densify_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spine row with all 30 lookback days and that day's loan-SMS count (0 when none)."""
    return densify_days_frame(Sources(spark, source_dir))


def dominant_device_frame(src: Sources, spine: DataFrame | None = None) -> DataFrame:
    days = src.sms_facts.select("user_id", "device_id", F.to_date("date").alias("sms_day")).distinct()
    joined = J.lookback_join(user_spine(src) if spine is None else spine, days, "user_id", "sms_day")
    per = joined.groupBy("user_id", "cutoff_date", "device_id").agg(F.count(F.lit(1)).alias("active_days"))
    return A.dominant_value(per, ["user_id", "cutoff_date"], "device_id", "active_days").select(
        "user_id", "cutoff_date", "device_id", "active_days")


def dominant_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: the SMS device with the most active days in the lookback (NULL is a device)."""
    return dominant_device_frame(Sources(spark, source_dir))


# Signals of distress: category and label of the messages, and the fact fields of which one must be given.
DISTRESS_SIGNALS = {
    "loan_overdue": ("loan", "reminder", ("emi_overdue", "late_fee", "overdue_amount", "days_past_due")),
    "loan_default": ("loan", None, ("loan_default", "legal_action_taken")),
    "card_overdue": ("credit_card", "reminder", ("bill_overdue", "days_past_due")),
    "card_default": ("credit_card", None, ("loan_default", "legal_action_taken")),
    "low_balance": ("bank_account", None, ("min_balance", "min_balance_breach")),
}


def sms_distress_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, cutoff and lookback band: messages on the dominant device about overdue loans and cards, defaults, legal
    action and low balances.  Counts are NULL in a band without any message from the device."""
    src = Sources(spark, source_dir)
    fields = dict.fromkeys(["category", "label", *[f for s in DISTRESS_SIGNALS.values() for f in s[2]]], "string")
    messages = N.extract_json(src.sms_facts, "fact", fields, prefix="f_")
    signals = []
    for name, (category, label, given) in DISTRESS_SIGNALS.items():
        hit = (F.col("f_category") == category) & F.coalesce(*[F.col(f"f_{f}") for f in given]).isNotNull()
        signals.append(F.count_if(hit & (F.col("f_label") == label) if label else hit).alias(name))
    daily = messages.groupBy("user_id", device_key().alias("device_key"), F.to_date("date").alias("sms_day")).agg(*signals)
    spine = dominant_device_frame(src).select("user_id", device_key().alias("device_key"), "cutoff_date")
    joined = J.lookback_join(spine, daily, ["user_id", "device_key"], "sms_day")
    bands = F.array(*[F.struct(F.lit(f"{b.lo}-{b.hi}").alias("band"), *[
        F.sum(F.when(b.contains("lag"), F.col(s))).alias(s) for s in DISTRESS_SIGNALS]) for b in B10])
    return joined.groupBy("user_id", "cutoff_date").agg(bands.alias("bands")).select(
        "user_id", "cutoff_date", F.inline("bands"))


def null_safe_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-device SMS day counts of each user's dominant devices, a NULL device matching a NULL device."""
    src = Sources(spark, source_dir)
    counts = src.sms_facts.groupBy("user_id", "device_id", F.to_date("date").alias("sms_day")).agg(
        F.count(F.lit(1)).alias("messages"))
    dominant = dominant_device_frame(src).select("user_id", "device_id").distinct()
    return J.null_safe_join(counts, dominant, ["user_id", "device_id"]).select(
        "user_id", "device_id", "sms_day", "messages")


def prefilter_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """SMS rows of cohort users within the days the lookbacks can reach."""
    src = Sources(spark, source_dir)
    cut = J.prefilter_events(src.sms_facts, user_spine(src), "user_id", "date", 30)
    return cut.select("user_id", "device_id", "date", "fact")


def device_key(device="device_id") -> "F.Column":
    """A key that is never NULL: messages without a device share one key that no device id has."""
    return F.coalesce(F.concat(F.lit("="), F.col(device)), F.lit(""))


# Reasons of a bounce that say nothing about the balance.
OTHER_BOUNCE_REASONS = ("not_related_to_insufficient_balance", "damaged_cheque", "signature_mismatch")


def nach_incidents(messages: DataFrame, later: bool = True) -> DataFrame:
    """Bounced auto-debits per user, device and day, each counted once however many messages report it.

    Banks report a bounce with its amount, lenders as a reminder with the overdue amount.  Reports of one sender with
    the same whole rupees on consecutive days are one incident, dated on the first day.  Reports without an amount
    count once per run of days, and only where the sender reports no amount within a day (``later``: also the day
    after).
    """
    by_bank = ((F.col("category") == "bank_account") & (F.col("label") == "nach_bounce")
               & (F.coalesce("purpose", F.lit("")) != "non_credit"))
    by_lender = ((F.col("category") == "loan") & (F.col("label") == "reminder")
                 & (F.col("bounce_type") == "nach_bounce"))
    b = messages.where((by_bank | by_lender)
                       & ~F.coalesce("bounce_reason", F.lit("")).isin(*OTHER_BOUNCE_REASONS))
    amount = F.floor(F.when(by_bank, F.col("bounce_amount")).otherwise(F.col("overdue_amount")))
    sender = ["user_id", "device_key", "sender_key"]
    b = b.select("user_id", device_key().alias("device_key"), device_key("sender_group").alias("sender_key"),
                 F.col("sms_day").alias("bounce_day"), amount.alias("rupees"))
    known = b.where("rupees IS NOT NULL")
    unknown = S.collapse_consecutive_days(b.where("rupees IS NULL"), sender, "bounce_day")
    kept = S.collapse_consecutive_days(known, [*sender, "rupees"], "bounce_day").select(*sender, "bounce_day").unionByName(
        J.band_anti_join(unknown, known, sender, "bounce_day", 1, later))
    return kept.groupBy("user_id", "device_key", "bounce_day").agg(F.count(F.lit(1)).alias("incidents"))


def nach_bounce_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounced auto-debits per user, device and day, counted once however many messages report them."""
    src = Sources(spark, source_dir)
    typed = N.extract_json(src.sms_facts, "fact", N.MESSAGE_FIELDS).withColumn("sms_day", F.to_date("date"))
    device = F.when(F.col("device_key") != "", F.substring("device_key", 2, 2**31 - 1))
    return nach_incidents(typed).select("user_id", device.alias("device_id"), "bounce_day", "incidents")


def _bounces(src: Sources, label: str) -> DataFrame:
    fields = {"label": "string", "cheque_number": "string", "bounce_reason": "string"}
    rows = N.extract_json(src.sms_facts, "fact", fields, prefix="f_")
    return rows.filter(F.col("f_label") == label).withColumn("bounce_day", F.to_date("date"))


def _numbered(cheque) -> "F.Column":
    c = F.trim(cheque)
    return c.isNotNull() & (c != "") & ~c.rlike(r"^0+$")


def band_anti_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unnumbered cheque-bounce days with no numbered bounce of the same user within one day."""
    b = _bounces(Sources(spark, source_dir), "cheque_bounce")
    numbered = b.filter(_numbered(F.col("f_cheque_number"))).select("user_id", "bounce_day")
    unnumbered = b.filter(~_numbered(F.col("f_cheque_number"))).select("user_id", "bounce_day").distinct()
    return J.band_anti_join(unnumbered, numbered, "user_id", "bounce_day", 1)


def collapse_consecutive_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """First day of each run of consecutive NACH-bounce days per user."""
    b = _bounces(Sources(spark, source_dir), "nach_bounce")
    return S.collapse_consecutive_days(b, ["user_id"], "bounce_day", out="run_start")


def _incident_sets(bounces: DataFrame, keys: list[str], later: bool = True) -> tuple[DataFrame, DataFrame]:
    reason = F.lower(F.col("f_bounce_reason"))
    b = bounces.filter(reason.contains("insufficient") | reason.contains("funds"))
    ident = b.filter(_numbered(F.col("f_cheque_number"))).withColumn("identifier", F.trim("f_cheque_number"))
    ident_kept = S.collapse_consecutive_days(ident, [*keys, "identifier"], "bounce_day")
    unident = b.filter(~_numbered(F.col("f_cheque_number")))
    unident_runs = S.collapse_consecutive_days(unident, keys, "bounce_day")
    unident_kept = J.band_anti_join(unident_runs, ident.select(*keys, "bounce_day"), keys, "bounce_day", 1,
                                      later)
    return (ident_kept.select(*keys, "bounce_day", "identifier"),
            unident_kept.select(*keys, "bounce_day", F.lit(None).cast("string").alias("identifier")))


def union_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identified and unidentified cheque-bounce incidents, each distinct row once."""
    ident, unident = _incident_sets(_bounces(Sources(spark, source_dir), "cheque_bounce"), ["user_id"])
    return _union_distinct(ident, unident)


def dedupe_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cheque-bounce incidents per user and day, counted once across numbered and unnumbered messages."""
    return incident_counts(Sources(spark, source_dir))


def incident_counts(src: Sources) -> DataFrame:
    return cheque_incidents(_bounces(src, "cheque_bounce"), ["user_id"])


def cheque_incidents(bounces: DataFrame, keys: list[str], later: bool = True) -> DataFrame:
    ident, unident = _incident_sets(bounces, keys, later)
    both = _union_distinct(ident, unident)
    return both.groupBy(*keys, "bounce_day").agg(
        (F.count_distinct("identifier") + F.max(F.col("identifier").isNull().cast("int"))).cast("bigint")
        .alias("incidents"))


def risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: recent or rising bounces, no payment activity and a falling balance."""
    src = Sources(spark, source_dir)
    t = sms_typed(src)
    bounce = F.col("label").isin("cheque_bounce", "nach_bounce")
    daily = t.groupBy("user_id", "sms_day").agg(
        F.count_if(bounce).alias("bounces"),
        F.count_if(F.col("label") == "debit").alias("debits"),
        F.sum("available_balance").alias("bal_sum"),
        F.count("available_balance").alias("bal_n"),
    )
    joined = J.lookback_join(user_spine(src), daily, "user_id", "sms_day")
    lag = F.col("lag")
    agg = joined.groupBy("user_id", "cutoff_date").agg(
        F.sum(F.when(lag <= 7, F.col("bounces"))).alias("b1"),
        F.sum(F.when(lag.between(8, 14), F.col("bounces"))).alias("b2"),
        F.sum("debits").alias("debits"),
        F.try_divide(F.sum(F.when(lag <= 7, F.col("bal_sum"))), F.sum(F.when(lag <= 7, F.col("bal_n"))))
        .alias("bal1"),
        F.try_divide(F.sum(F.when(lag >= 8, F.col("bal_sum"))), F.sum(F.when(lag >= 8, F.col("bal_n"))))
        .alias("bal2"),
    )
    out = A.keep_all(user_spine(src), agg, ["user_id", "cutoff_date"], zero=["b1", "b2", "debits"])
    flags = D.risk_flags(out, {
        "recent_bounce": F.col("b1") > 0,
        "rising_bounce": F.col("b1") > F.col("b2"),
        "no_payment": F.col("debits") == 0,
        "falling_balance": F.col("bal1") < F.col("bal2"),
    })
    return flags.select("user_id", "cutoff_date", "recent_bounce", "rising_bounce", "no_payment", "falling_balance")


# ---------------------------------------------------------------- ledger


def ledger_entries(src: Sources) -> DataFrame:
    """Live, non-zero entries keyed by their book owner (the borrower) and local creation day."""
    le = src.ledger_entries.filter((F.col("deleted") == 0) & (F.col("amount") != 0))
    return N.split_credit_debit(le).withColumnRenamed("book_owner_id", "user_id")


def split_credit_debit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit and debit columns of signed ledger amounts."""
    return N.split_credit_debit(Sources(spark, source_dir).ledger_entries).select(
        "transaction_id", "credit_amount", "debit_amount")


BAND_AGG_COLUMNS = tuple(
    f"{m}{b.suffix}" for m in ("entries", "credit_sum", "debit_sum", "credit_avg") for b in B3
)


def ledger_band_frame(src: Sources) -> DataFrame:
    le = ledger_entries(src)
    credit = F.when(F.col("amount") > 0, F.col("amount"))
    daily = le.groupBy("user_id", "create_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(credit), F.lit(0.0)).alias("credit_sum"),
        F.sum("debit_amount").alias("debit_sum"),
        F.avg(credit).alias("credit_day_mean"),
    )
    joined = J.lookback_join(user_spine(src), daily, "user_id", "create_date")
    measures = [
        A.Measure("entries", "entries", "sum", 0),
        A.Measure("credit_sum", "credit_sum", "sum", 0.0),
        A.Measure("debit_sum", "debit_sum", "sum", 0.0),
        A.Measure("credit_avg", "credit_day_mean", "avg", None),
    ]
    out = A.band_aggregate(joined, ["user_id", "cutoff_date"], measures, B3)
    return out.withColumns({f"entries{b.suffix}": F.col(f"entries{b.suffix}").cast("bigint") for b in B3}).select(
        "user_id", "cutoff_date", *BAND_AGG_COLUMNS)


def band_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: ledger entry counts, credit and debit totals and mean daily credit per band."""
    return ledger_band_frame(Sources(spark, source_dir))


def band_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries in the newest band over each older band (0 unless the older band has entries)."""
    agg = ledger_band_frame(Sources(spark, source_dir))
    out = D.band_ratios(agg, "entries", B3[0], B3[1:], "positive")
    return out.select("user_id", "cutoff_date", "entries_r_8_to_15", "entries_r_16_to_30")


def cross_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit over credit per band under the zero, null and smoothed division policies."""
    agg = ledger_band_frame(Sources(spark, source_dir))
    for policy, name in (("zero", "dc_zero"), ("null", "dc_null"), ("smoothed", "dc_smooth")):
        agg = D.cross_ratios(agg, "debit_sum", "credit_sum", B3, policy, name)
    return agg.select("user_id", "cutoff_date",
                      *[f"{n}{b.suffix}" for n in ("dc_zero", "dc_null", "dc_smooth") for b in B3])


def band_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean credit per entry and per day of each band."""
    agg = ledger_band_frame(Sources(spark, source_dir))
    out = D.band_means(agg, "credit_sum", "entries", B3)
    return out.select("user_id", "cutoff_date", *[f"per_entry{b.suffix}" for b in B3],
                      *[f"per_day{b.suffix}" for b in B3])


def running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running signed amount per user, counterparty and cutoff over the 30-day lookback."""
    src = Sources(spark, source_dir)
    le = ledger_entries(src).select("user_id", "customer_id", "transaction_id", "created_at_ts", "amount",
                                    "create_date")
    joined = J.lookback_join(user_spine(src), le, "user_id", "create_date")
    out = S.running_balance(joined, ["user_id", "cutoff_date", "customer_id"], ["created_at_ts", "transaction_id"])
    return out.select("user_id", "cutoff_date", "customer_id", "transaction_id", "balance")


def normalize_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger creation times from epoch milliseconds, and sheet notice dates and loan ids from text."""
    src = Sources(spark, source_dir)
    ledger = src.ledger_entries.select(
        F.lit("ledger").alias("source"), F.col("transaction_id").alias("id"),
        N.epoch_millis_to_ts("created_at").alias("created_at_norm"),
        F.lit(None).cast("date").alias("notice_date"), F.lit(None).cast("bigint").alias("sheet_loan_id"),
    )
    sheet = src.notice_log.filter(F.col("log_source") == "sheet").select(
        F.lit("sheet").alias("source"), F.col("notice_row_id").cast("string").alias("id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at_norm"),
        N.parse_date(json_str("payload", "$.issuance_date")).alias("notice_date"),
        N.digits_id(json_str("payload", "$.loan_id")).alias("sheet_loan_id"),
    )
    return ledger.unionByName(sheet)


# ---------------------------------------------------------------- app and campaign events


def app_events_dated(src: Sources) -> DataFrame:
    return src.app_events.withColumn("event_date", local_date("event_time"))


def lookback_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each spine row paired with its user's app events 1 to 30 local days before the cutoff."""
    src = Sources(spark, source_dir)
    ev = app_events_dated(src).filter(F.col("user_id").isNotNull()).select(
        "user_id", "event_date", "event_id", "event_name")
    out = J.lookback_join(user_spine(src), ev, "user_id", "event_date")
    return out.select("user_id", "cutoff_date", "event_id", "event_name", F.col("lag").cast("int"))


def first_seen_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and cutoff: contacts added for the first time in each band."""
    src = Sources(spark, source_dir)
    return first_seen_frame(src, user_spine(src))


def first_seen_frame(src: Sources, spine: DataFrame, bands=B3) -> DataFrame:
    ev = app_events_dated(src).filter(F.col("event_name") == "contact_added")
    ev = ev.withColumn("contact", json_str("event_properties", "$.contact_phone")).filter(
        F.col("contact").isNotNull() & F.col("user_id").isNotNull())
    first = ev.groupBy("user_id", "contact").agg(F.min("event_date").alias("first_day"))
    daily = first.groupBy("user_id", "first_day").agg(F.count(F.lit(1)).alias("new_contacts"))
    joined = J.lookback_join(spine, daily, "user_id", "first_day")
    agg = A.band_aggregate(joined, ["user_id", "cutoff_date"], [A.Measure("new_contacts", "new_contacts")], bands)
    cols = [f"new_contacts{b.suffix}" for b in bands]
    out = A.keep_all(spine, agg, ["user_id", "cutoff_date"], zero=cols)
    return out.select("user_id", "cutoff_date", *[F.col(c).cast("bigint").alias(c) for c in cols])


WEEKS = (Band(1, 7, "_c1"), Band(8, 14, "_c2"), Band(15, 21, "_c3"), Band(22, 30, "_c4"))


def intensity_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly app-open rates over the smallest non-zero weekly rate; latest, old and their ratio."""
    src = Sources(spark, source_dir)
    ev = app_events_dated(src).filter((F.col("event_name") == "app_open") & F.col("user_id").isNotNull())
    daily = ev.groupBy("user_id", "event_date").agg(F.count(F.lit(1)).alias("opens"))
    joined = J.lookback_join(user_spine(src), daily, "user_id", "event_date")
    agg = A.band_aggregate(joined, ["user_id", "cutoff_date"], [A.Measure("opens", "opens")], WEEKS)
    cols = [f"opens{b.suffix}" for b in WEEKS]
    out = D.intensity_index(agg, cols, [b.days for b in WEEKS]).select("user_id", "cutoff_date", "latest", "old", "ratio")
    return A.keep_all(user_spine(src), out, ["user_id", "cutoff_date"], zero=["latest", "old", "ratio"])


def local_time_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local dates of app events, and dates with business-hour flags of mandate status events."""
    src = Sources(spark, source_dir)
    app = src.app_events.select(F.lit("app").alias("source"), F.col("event_id").alias("id"),
                                local_date("event_time").alias("local_date"),
                                F.lit(None).cast("int").alias("business_hours"))
    mh = src.mandate_history.select(F.lit("mandate").alias("source"), F.col("history_id").cast("string").alias("id"),
                                    F.to_date("updated_at").alias("local_date"),
                                    N.business_hours("updated_at").alias("business_hours"))
    return app.unionByName(mh)


def match_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """App and campaign events that match a rule: delivered loan campaigns or loan exploration."""
    return match_events_frame(Sources(spark, source_dir))


def match_events_frame(src: Sources) -> DataFrame:
    ev = src.app_events
    ev = N.extract_json(ev, "event_properties", {"campaign_type": "string", "screen": "string"}, prefix="p_")
    screen = F.lower(F.col("p_screen"))
    campaign = ((F.col("event_name") == "campaign_delivered") & (F.col("p_campaign_type") == "loan")
                & F.col("channel").ilike("%whatsapp%"))
    explore = (F.col("event_name").isin("loan_offer_view", "loan_explore")
               & (screen.startswith("loan") | screen.startswith("offer")))
    rule = F.when(F.coalesce(campaign, F.lit(False)), F.lit("loan_campaign")).when(
        F.coalesce(explore, F.lit(False)), F.lit("loan_explore"))
    return ev.withColumn("matched_rule", rule).filter(F.col("matched_rule").isNotNull()).select(
        "event_id", "user_id", "phone", "event_time", "matched_rule")


def normalized_key_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone-keyed campaign events joined to users after normalising both phone spellings."""
    return campaign_events_of_users(Sources(spark, source_dir))


def campaign_events_of_users(src: Sources) -> DataFrame:
    users = src.loans.filter(F.col("phone").isNotNull()).select(
        "user_id", phone10("phone").alias("phone10")).distinct()
    ev = src.app_events.filter(F.col("phone").isNotNull()).select(
        "event_id", "event_name", "event_time", phone10("phone").alias("phone10"))
    return ev.join(users, "phone10", "inner").select("event_id", "event_name", "event_time", "user_id", "phone10")


def eligible_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whitelisted since 2023-01-01 without a QR tag, with the date their events count from."""
    return audience_frame(Sources(spark, source_dir))


def audience_frame(src: Sources) -> DataFrame:
    loans = src.loans.filter(F.col("user_id").isNotNull())
    qr = loans.filter(F.lower(F.col("user_tags")).contains("qr")).select("user_id")
    white = loans.filter(F.col("whitelisted_date") >= F.lit("2023-01-01").cast("date"))
    firsts = white.groupBy("user_id").agg(F.min("whitelisted_date").alias("counts_from"))
    return firsts.join(qr, "user_id", "left_anti")
