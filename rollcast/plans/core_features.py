"""The fixed core of the training matrix: a few columns of every feature family whose names and meaning never change, and
reports on how well they are filled and how far they drift.

A core feature is a column of a small job of its own (a band aggregate, a profile, a count), so its definition can be
read and tested there.  Each family is computed and stored as one table, and all are joined to the cohort by its keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins as J
from ..operators import nested
from ..operators.cohort import labelled_cohort
from ..operators.rank import running_totals
from ..session import work_path
from ..sources import io
from ..sources.tables import Sources
from . import cohorts, documents, events, legal, mandates

KEYS = ("user_id", "loan_id", "cutoff_date")
USER, LOAN = ["user_id", "cutoff_date"], ["loan_id", "cutoff_date"]

_BANDS = ("1_to_7_d", "8_to_15_d", "16_to_30_d")
_WEEKS = ("w1", "w2", "w3", "w4")
_CHANNELS = [(d, c) for d in ("debit", "credit") for c in ("upi", "atm", "transfer", "cheque", "cash")]

#: Core features of each family, without the family's prefix.
CORE_FEATURES = {
    "activity": ["events"],
    "ledger": [f"{m}_{b}" for m in ("entries", "credit_sum", "debit_sum", "credit_avg") for b in _BANDS],
    "transactional": [f"{d}_{c}_{m}" for d, c in _CHANNELS for m in ("n", "amount")],
    "statement": ["transactions"],
    "calling": ["rule_matches"],
    "loan_sms": ["senders_1_7", "senders_8_30", "active_days_1_7", "active_days_8_30"],
    "bank_sms": [*[f"{d}_b{k}" for d in ("debit", "credit") for k in range(1, 7)],
                 "recent_bounce", "rising_bounce", "no_payment", "falling_balance"],
    "inapp": [*[f"new_contacts_{b}" for b in _BANDS], "latest", "old", "ratio"],
    "bureau": ["lag", *[f"{k}_{h}d" for k in ("opened", "closed") for h in documents.VINTAGE_HORIZONS]],
    "renewal": [*[f"days_{w}" for w in _WEEKS], *[f"max_dpd_{w}" for w in _WEEKS], "days_30d", "max_dpd_30d"],
    "legal": ["days_since_last_notice"],
    "mandate": ["attempts", "successes", "success_rate", "modes_tried", "events"],
}
LOAN_FAMILIES = ("calling", "renewal", "legal", "mandate")


def event_counts(src: Sources) -> DataFrame:
    """App events in the 30 days before each cutoff; users without any are absent."""
    daily = events.app_events_dated(src).where("user_id IS NOT NULL").groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("n"))
    return J.lookback_join(events.user_spine(src), daily, "user_id", "event_date").groupBy(*USER).agg(
        F.sum("n").alias("events"))


def channel_columns(channels: DataFrame) -> DataFrame:
    """Count and amount of every direction and channel as columns; NULL where a user has no such message."""
    at = lambda d, c: (F.col("direction") == d) & (F.col("channel") == c)
    return channels.groupBy(*USER).agg(*[F.max(F.when(at(d, c), F.col(m))).alias(f"{d}_{c}_{m}")
                                         for d, c in _CHANNELS for m in ("n", "amount")])


def statement_sizes(src: Sources) -> DataFrame:
    """Transactions in the newest bank statement as of each cutoff."""
    pick = J.asof_join(events.user_spine(src), src.bank_statements, "user_id", "created_at", "statement_id", min_lag=0)
    sizes = nested.flatten_statement(src.bank_statements).groupBy("statement_id").agg(
        F.count(F.lit(1)).alias("transactions"))
    return pick.join(sizes, "statement_id").select(*USER, "transactions")


def rule_matches(src: Sources) -> DataFrame:
    """Calling rules that a loan met in the 30 days before each cutoff, each day's counted."""
    daily = cohorts.rule_match_join(src.spark, src.base_dir).where("rule_id IS NOT NULL").groupBy(
        "loan_id", "collect_date").agg(F.count(F.lit(1)).alias("n"))
    return J.lookback_join(mandates.loan_spine(src), daily, "loan_id", "collect_date").groupBy(*LOAN).agg(
        F.sum("n").alias("rule_matches"))


def report_vintages(src: Sources) -> DataFrame:
    """Age of the newest credit report as of each cutoff, and the accounts opened and closed shortly before it."""
    pick = documents.bureau_pick(src, events.user_spine(src)).select(*USER, "report_id", "lag")
    return pick.join(documents.vintage_counts(src.spark, src.base_dir), "report_id", "left").drop("report_id")


def core_tables(src: Sources) -> dict[str, Callable[[], DataFrame]]:
    """How each family's core features are computed, one row per key of the family."""
    job = lambda fn: fn(src.spark, src.base_dir)
    both = lambda a, b: job(a).join(job(b), USER, "full")
    return {
        "activity": lambda: event_counts(src),
        "ledger": lambda: job(events.band_aggregate),
        "transactional": lambda: channel_columns(job(events.channel_breakdown)),
        "statement": lambda: statement_sizes(src),
        "calling": lambda: rule_matches(src),
        "loan_sms": lambda: job(events.band_distinct),
        "bank_sms": lambda: both(events.amount_histogram, events.risk_flags),
        "inapp": lambda: both(events.first_seen_counts, events.intensity_index),
        "bureau": lambda: report_vintages(src),
        "renewal": lambda: cohorts.dpd_profile_frame(src),
        "legal": lambda: legal.days_since_last_frame(src, mandates.loan_spine(src)),
        "mandate": lambda: job(mandates.entity_rollup),
    }


def core_matrix(src: Sources, cohort: DataFrame) -> DataFrame:
    """Keys of the cohort's rows with every core feature as ``<family>__<feature>``; NULL where a family has no row.

    Fails when a family lacks one of its core features.
    """
    root = work_path(src.spark, "core_features")

    def store(item: tuple[str, Callable[[], DataFrame]]) -> DataFrame:
        name, build = item
        keys = LOAN if name in LOAN_FAMILIES else USER
        io.write_parquet(build().select(*keys, *[F.col(c).cast("double").alias(f"{name}__{c}") for c in CORE_FEATURES[name]]),
                         f"{root}/{name}")
        return src.spark.read.parquet(f"{root}/{name}").alias(name)

    with ThreadPool(4) as pool:
        tables = pool.map(inheritable_thread_target(src.spark)(store), core_tables(src).items(), chunksize=1)
    out = cohort.select(*KEYS)
    for table in tables:
        out = out.join(table, LOAN if "loan_id" in table.columns else USER, "left")
    path = f"{root}/matrix"
    io.write_sized(out, path)
    return src.spark.read.parquet(path)


def core_values(matrix: DataFrame) -> DataFrame:
    """``family, feature, cutoff_date, value``: every core feature of every matrix row."""
    cells = [F.struct(F.lit(family).alias("family"), F.lit(c).alias("feature"), F.col(f"{family}__{c}").alias("value"))
             for family, names in CORE_FEATURES.items() for c in names]
    return matrix.select("cutoff_date", F.explode(F.array(*cells)).alias("cell")).select("cutoff_date", "cell.*")


def core_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(family, c) for family, names in CORE_FEATURES.items() for c in names],
                                 "family string, feature string")


def cohort_core(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return core_matrix(src, labelled_cohort(src.loan_daily, src.repayments))


def training_matrix_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every core feature of the training matrix with the number of filled rows and their mean."""
    filled = core_values(cohort_core(spark, source_dir)).groupBy("family", "feature").agg(
        F.count("value").alias("filled"), F.avg("value").alias("mean"))
    return core_names(spark).join(filled, ["family", "feature"], "left").fillna(0, ["filled"])


def baseline_edges(values: DataFrame) -> DataFrame:
    """Up to nine values per feature that cut its non-NULL values into tenths, equal ones once.

    Distinct values are counted first and ranked over all features by one distributed sort, so neither a feature nor a
    frequent value meets in one task.
    """
    keys = ["family", "feature"]
    counts = values.where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, [*keys, "value"], ["n"])
    whole = ranked.groupBy(*keys).agg(F.min(F.col("cum_n") - F.col("n")).alias("before"), F.sum("n").alias("all"))
    share = (F.col("cum_n") - F.col("before")) * 10
    tenths = [F.min(F.when(share >= k * F.col("all"), F.col("value"))) for k in range(1, 10)]
    return ranked.join(F.broadcast(whole), keys).groupBy(*keys).agg(F.array_distinct(F.array(*tenths)).alias("edges"))


def drift_frame(values: DataFrame, until: dt.date) -> DataFrame:
    """Population stability index of each feature and month from ``until`` on, against all rows before.

    Bins are cut at the tenths of the earlier values, each up to and including its upper edge; NULL is a bin of its own.
    """
    keys = ["family", "feature"]
    early = F.col("cutoff_date") < F.lit(until)
    values = values.withColumn("value", F.round("value", 6))
    # At most nine numbers for each of a fixed list of features.
    edges = F.broadcast(baseline_edges(values.where(early)))
    bins = F.when(F.col("value").isNull(), -1).otherwise(
        F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda e: e < F.col("value"))))
    path = work_path(values.sparkSession, "drift_bins")
    io.write_parquet(values.join(edges, keys, "left").groupBy(
        *keys, F.when(~early, F.trunc("cutoff_date", "month")).alias("month"), bins.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")), path)
    # From here on, a few bins for each feature and month.
    counts = values.sparkSession.read.parquet(path)
    months = counts.where("month IS NOT NULL").groupBy(*keys, "month").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("bin") == -1, F.col("n")).otherwise(0)).alias("nulls"))
    base = counts.where("month IS NULL").select(*keys, "bin", F.col("n").alias("base_n"))
    total = base.groupBy(*keys).agg(F.sum("base_n").alias("base_rows"))
    cells = months.join(counts.select(*keys, "bin").distinct(), keys).join(total, keys, "left").join(
        base, [*keys, "bin"], "left").join(counts.where("month IS NOT NULL"), [*keys, "month", "bin"], "left")
    a = F.coalesce(F.col("n") / F.col("rows"), F.lit(0.0))
    b = F.coalesce(F.col("base_n") / F.col("base_rows"), F.lit(0.0))
    return cells.groupBy(*keys, "month", "rows", (F.col("nulls") / F.col("rows")).alias("null_share")).agg(
        F.sum((a - b) * F.log((a + 1e-8) / (b + 1e-8))).alias("psi"))


def feature_drift(spark: SparkSession, source_dir: str, until: str = "2024-04-01") -> DataFrame:
    """How far each core feature's distribution has moved in every month since ``until`` from what it was before."""
    return drift_frame(core_values(cohort_core(spark, source_dir)), dt.date.fromisoformat(until))
