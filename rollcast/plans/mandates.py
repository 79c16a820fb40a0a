"""Jobs over auto-debit mandates and their status histories: reason buckets, presence flags, gaps,
milestones, concurrency, period logs, per-mandate lifecycles and point-in-time per-loan rollups.

A mandate's history is a handful of status events, so windows partitioned by ``mandate_id`` stay small.
Point-in-time rollups start from :func:`history_until_cutoff`, which keeps only mandates created and events
logged before the cutoff day's midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import json_str
from ..operators import aggregates as A
from ..operators import normalize as N
from ..operators import sequences as S
from ..session import source_path
from ..sources import io
from ..sources.tables import Sources

MODES = ("UPI", "ENACH", "PNACH", "PDC")
# End of an interval whose mandate has neither an end time nor any status event: the end of the data window.
OPEN_END = dt.datetime(2024, 7, 1)


def reason_buckets(src: Sources) -> DataFrame:
    return src.mandates.select("mandate_id", N.classify_reason("mandate_status_reason").alias("reason_bucket"))


def classify_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each mandate's cancellation or failure reason bucket by the first matching keyword rule."""
    return reason_buckets(Sources(spark, source_dir))


def presence_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """0/1 flags per status event: mandate number, payment address, positive activation debit, refund."""
    mh = Sources(spark, source_dir).mandate_history
    return N.presence_signals(mh).select("history_id", "has_umrn", "has_vpa", "has_activation_debit",
                                         "refund_required")


def event_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds since the previous status event of the same mandate, with rapid and slow flags."""
    mh = Sources(spark, source_dir).mandate_history
    return S.event_gaps(mh, "mandate_id", "updated_at", "history_id").select(
        "history_id", "mandate_id", "gap_seconds", F.col("rapid").cast("int"), F.col("slow").cast("int"))


def milestones(mh: DataFrame) -> DataFrame:
    return S.milestone_split(mh, "mandate_id", "updated_at", F.col("status") == "ACTIVE",
                             F.col("status") == "CANCELLED")


def milestone_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per status event: the mandate's first activation, whether the event precedes it, cancellations after it."""
    return milestones(Sources(spark, source_dir).mandate_history).select(
        "history_id", "first_active", "before_active", "cancel_after_active")


def mandate_intervals(src: Sources) -> DataFrame:
    last = src.mandate_history.groupBy("mandate_id").agg(F.max("updated_at").alias("last_event"))
    m = src.mandates.join(last, "mandate_id", "left")
    end = F.coalesce("mandate_end_at", "last_event", F.lit(OPEN_END))
    end = F.greatest(end, F.col("mandate_created_at"))
    return m.select("loan_id", "mode", "mandate_id", F.col("mandate_created_at").alias("start"), end.alias("end"))


def max_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan: peak number of mandates alive at once, overall ('ALL') and per mode."""
    iv = mandate_intervals(Sources(spark, source_dir))
    both = iv.unionByName(iv.withColumn("mode", F.lit("ALL")))
    return S.max_concurrency(both, ["loan_id", "mode"], "start", "end")


def interval_log_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mandate: active periods in its log, their total days and the gaps between them."""
    m = Sources(spark, source_dir).mandates
    return S.interval_log_stats(m, "active_duration_log").select("mandate_id", "periods", "total_days", "gap_days")


def id_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan: sorted comma-joined mandate ids and the newest mandate id."""
    return A.id_list(Sources(spark, source_dir).mandates, "loan_id", "mandate_id", "mandate_created_at")


def top_k(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The 20 loans with the most cancelled mandates (ties to the smaller loan id)."""
    m = Sources(spark, source_dir).mandates
    counts = m.groupBy("loan_id").agg(F.count_if(F.col("status") == "CANCELLED").alias("cancelled")).filter(
        F.col("cancelled") > 0)
    return A.top_k(counts, [F.col("cancelled").desc(), F.col("loan_id").asc()], k)


BUCKET_COLUMNS = tuple(b.lower() for b in N.REASON_BUCKETS)
LOAN_END_BUCKETS = ("settlement_closure", "bulk_operation")


def cancelled_after_active(mh: DataFrame) -> DataFrame:
    """Mandates whose history has an ACTIVE event and a later CANCELLED event."""
    per = mh.groupBy("mandate_id").agg(
        F.min(F.when(F.col("status") == "ACTIVE", F.col("updated_at"))).alias("first_active"),
        F.max(F.when(F.col("status") == "CANCELLED", F.col("updated_at"))).alias("last_cancel"))
    return per.filter(F.col("last_cancel") > F.col("first_active")).select("mandate_id")


def pivot_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan: post-activation cancellations by reason bucket, zero-filled, with loan-end and problem sums."""
    src = Sources(spark, source_dir)
    m = src.mandates.select("loan_id", "mandate_id", N.classify_reason("mandate_status_reason").alias("bucket"))
    counted = m.join(cancelled_after_active(src.mandate_history).withColumn("__c", F.lit(True)), "mandate_id", "left")
    counted = counted.withColumn("bucket", F.when(F.col("__c"), F.col("bucket")))
    out = A.pivot_counts(counted, "loan_id", "bucket", list(N.REASON_BUCKETS), list(BUCKET_COLUMNS))
    loan_end = sum((F.col(c) for c in LOAN_END_BUCKETS), F.lit(0))
    problem = sum((F.col(c) for c in BUCKET_COLUMNS if c not in LOAN_END_BUCKETS), F.lit(0))
    return out.select("loan_id", *[F.col(c).cast("bigint") for c in BUCKET_COLUMNS],
                      loan_end.cast("bigint").alias("loan_end"), problem.cast("bigint").alias("problem"))


def loan_spine(src: Sources) -> DataFrame:
    return src.loan_daily.filter(F.col("actual_dpd") == 3).select(
        "loan_id", F.col("collect_date").alias("cutoff_date")).dropna().distinct()


def midnight(date_col: str = "cutoff_date") -> F.Column:
    return F.col(date_col).cast("timestamp_ntz")


def history_until_cutoff_frame(src: Sources, spine: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    m = src.mandates.select("mandate_id", "loan_id", "mode", "mandate_created_at", *extra)
    created = spine.join(m, "loan_id").filter(F.col("mandate_created_at") <= midnight())
    mh = src.mandate_history.select("mandate_id", "history_id", "status", "updated_at", "raw_response")
    out = created.join(mh, "mandate_id").filter(F.col("updated_at") <= midnight())
    return out.withColumn("days_since_created", F.datediff("cutoff_date", F.to_date("mandate_created_at")))


def history_until_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan-day at 3 DPD: every status event up to its midnight of the loan's mandates created by then."""
    src = Sources(spark, source_dir)
    out = history_until_cutoff_frame(src, loan_spine(src))
    return out.select("loan_id", "cutoff_date", "mandate_id", "history_id", "status", "updated_at",
                      "days_since_created")


def entity_rollup_frame(hist: DataFrame) -> DataFrame:
    agg = hist.groupBy("loan_id", "cutoff_date").agg(
        F.count_distinct("mandate_id").alias("attempts"),
        F.count_distinct(F.when(F.col("status") == "ACTIVE", F.col("mandate_id"))).alias("successes"),
        F.count_distinct("mode").alias("modes_tried"),
        F.count(F.lit(1)).alias("events"))
    return agg.select("loan_id", "cutoff_date", "attempts", "successes",
                      (F.col("successes") / F.col("attempts")).alias("success_rate"), "modes_tried", "events")


def entity_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan-day at 3 DPD: mandate attempts, successes, success rate, modes tried and events so far."""
    src = Sources(spark, source_dir)
    return entity_rollup_frame(history_until_cutoff_frame(src, loan_spine(src)))


def created_summary(src: Sources, spine: DataFrame) -> DataFrame:
    """Mandates created before each cutoff's midnight and their distinct modes; zeros when none."""
    m = src.mandates.select("loan_id", "mode", "mandate_created_at")
    j = spine.join(m, "loan_id").filter(F.col("mandate_created_at") < midnight())
    agg = j.groupBy("loan_id", "cutoff_date").agg(F.count(F.lit(1)).alias("mandates_created"),
                                                   F.count_distinct("mode").alias("modes_tried"))
    out = spine.join(agg, ["loan_id", "cutoff_date"], "left").fillna(0, subset=["mandates_created", "modes_tried"])
    return out.select("loan_id", "cutoff_date", F.col("mandates_created").cast("bigint"),
                      F.col("modes_tried").cast("bigint"))


def incremental_build(spark: SparkSession, source_dir: str, output: str | None = None,
                      stop_after: int | None = None) -> DataFrame:
    """Per-loan mandate summary for the cohort, written in restartable pieces by cutoff date.

    Keys already present in ``output`` are skipped, so a stopped run resumes without repeating keys.
    Returns the whole table as stored.
    """
    src = Sources(spark, source_dir)
    output = output or source_path(spark, "mandate_summary", source_dir)
    spine = loan_spine(src)
    io.incremental_build(spark, spine, output, lambda part: created_summary(src, part),
                         ["loan_id", "cutoff_date"], "cutoff_date", stop_after=stop_after)
    schema = "loan_id bigint, mandates_created bigint, modes_tried bigint, cutoff_date date"
    if not io.path_exists(spark, output):
        return spark.createDataFrame([], schema).select("loan_id", "cutoff_date", "mandates_created", "modes_tried")
    stored = spark.read.schema(schema).parquet(output)
    return stored.select("loan_id", "cutoff_date", "mandates_created", "modes_tried")


def mandate_states_frame(src: Sources) -> DataFrame:
    """One row per mandate and moment with status events, valid from then until just before the next such moment.

    Every figure counts the events up to and including that moment, so a mandate's whole past at any cutoff is one row,
    however many cutoffs ask.  Payloads are parsed once per event.
    """
    events = src.mandate_history.select(
        "mandate_id", "history_id", "status", "updated_at",
        json_str("raw_response", "$.raw_response.auth_sub_mode").alias("auth_sub_mode"),
        F.lower(F.trim(json_str("raw_response", "$.raw_response.mandate_details.customer_account_type")))
        .alias("account_type"),
        json_str("raw_response", "$.raw_response.status_desc").alias("status_desc"))
    by_mandate = Window.partitionBy("mandate_id")
    in_order = by_mandate.orderBy("updated_at", "history_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def first_time(status: str) -> F.Column:
        return F.min(F.when(F.col("status") == status, F.col("updated_at")))

    def count(condition: F.Column) -> F.Column:
        return F.count_if(condition).over(so_far)

    gap = F.timestamp_diff("SECOND", F.lag("updated_at").over(in_order), F.col("updated_at"))
    rules = F.array(*map(F.lit, N.REASON_BUCKETS))
    events = events.withColumns({
        "gap": gap, "activation": first_time("ACTIVE").over(by_mandate), "valid_to": F.lead("updated_at").over(in_order),
        "reason_rule": F.array_position(rules, N.classify_reason("status_desc"))})
    before = F.col("activation").isNull() | (F.col("updated_at") < F.col("activation"))
    states = events.select(
        "mandate_id", F.col("updated_at").alias("valid_from"), "valid_to", "status",
        *[F.last(c, ignorenulls=True).over(so_far).alias(f"last_{c}") for c in ("auth_sub_mode", "account_type", "status_desc")],
        F.min("reason_rule").over(so_far).alias("reason_rule"),
        F.min("updated_at").over(so_far).alias("first_event"),
        first_time("ACTIVE").over(so_far).alias("first_success"),
        first_time("CANCELLED").over(so_far).alias("first_cancel"),
        F.count(F.lit(1)).over(so_far).alias("events"),
        *[count(F.col("status") == status).alias(name) for status, name in (
            ("PENDING", "pending"), ("ACTIVE", "activations"), ("CANCELLED", "cancellations"))],
        *[count(before & (F.col("status") == status)).alias(f"{status.lower()}_before_success")
          for status in ("PENDING", "IN_PROGRESS", "CREATE_SUCCESS")],
        count(F.col("gap") < 60).alias("rapid_events"), count(F.col("gap") > 86400).alias("slow_events"),
        count(F.hour("updated_at").between(9, 18)).alias("business_hour_events"))
    # Of the events of one moment the last one has counted all.
    return states.where("valid_to IS NULL OR valid_to > valid_from")


def mandate_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every mandate's states with the time each was valid, its running event counts and first activation."""
    src = Sources(spark, source_dir)
    return mandate_states_frame(src).join(src.mandates.select("mandate_id", "loan_id", "mode"), "mandate_id", "left").select(
        "mandate_id", "loan_id", "mode", "valid_from", "valid_to", "status", "events", "pending", "activations",
        "cancellations", F.col("first_success").alias("first_active"))


def lifecycle(states: DataFrame) -> DataFrame:
    """``states`` with retries, durations in days (NULL while an end is missing, never negative) and milestone flags."""
    def days(a: str, b: str) -> F.Column:
        between = F.datediff(F.to_date(b), F.to_date(a))
        return F.when(between < 0, 0).otherwise(between)

    return states.withColumns({
        "retries": (F.greatest(F.col("pending_before_success") - 1, F.lit(0)) + F.col("in_progress_before_success")
                    + F.col("create_success_before_success")),
        "days_to_success": days("first_event", "first_success"),
        "days_success_to_cancel": days("first_success", "first_cancel"),
        "days_active_span": days("first_event", "valid_from"),
        "ever_active": F.col("first_success").isNotNull().cast("int"),
        "ever_cancelled": F.col("first_cancel").isNotNull().cast("int"),
        "cancel_after_active": F.coalesce(F.col("first_cancel") > F.col("first_success"), F.lit(False)).cast("int"),
    })


def lifecycle_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per mandate over its whole history: last attributes, milestones, retries and durations,
    with the mandate's mode, loan and reason bucket."""
    src = Sources(spark, source_dir)
    life = lifecycle(mandate_states_frame(src).where("valid_to IS NULL")).withColumnRenamed("valid_from", "last_event")
    m = src.mandates.select("mandate_id", "loan_id", "mode", N.classify_reason("mandate_status_reason")
                            .alias("reason_bucket"))
    return m.join(life.drop("valid_to", "status", "reason_rule", "pending", "activations", "cancellations"), "mandate_id",
                  "left")


def lifecycles_as_of(src: Sources, spine: DataFrame) -> DataFrame:
    """Per spine row: each mandate of the loan created by the cutoff's midnight, in the state valid at that midnight."""
    states = src.derived("mandate_states", lambda: mandate_states_frame(src))
    m = src.mandates.select("mandate_id", "loan_id", "mode", "mandate_created_at", "mandate_end_at", "bank_name",
                            "mandate_status_reason")
    created = spine.join(m, "loan_id").where(F.col("mandate_created_at") <= midnight())
    valid = (F.col("valid_from") <= midnight()) & (F.col("valid_to").isNull() | (F.col("valid_to") > midnight()))
    return lifecycle(created.join(states, "mandate_id").where(valid))


STRATIFIED_METRICS = ("attempts", "successes", "cancels", "retries", "events", "rapid_events",
                      "avg_days_to_success", "max_days_success_to_cancel", "business_hour_share",
                      "banks", "auth_modes")


def stratified_rollup_frame(per: DataFrame) -> DataFrame:
    agg = per.groupBy("loan_id", "cutoff_date", "mode").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("ever_active").alias("successes"),
        F.sum("ever_cancelled").alias("cancels"),
        F.sum("retries").alias("retries"),
        F.sum("events").alias("events"),
        F.sum("rapid_events").alias("rapid_events"),
        F.avg("days_to_success").alias("avg_days_to_success"),
        F.max("days_success_to_cancel").alias("max_days_success_to_cancel"),
        (F.sum("business_hour_events") / F.sum("events")).alias("business_hour_share"),
        F.count_distinct(F.lower(F.trim("bank_name"))).alias("banks"),
        F.count_distinct("last_auth_sub_mode").alias("auth_modes"),
    )
    # One block per mode: a fixed value list, so the pivot needs no discovery pass.
    wide = agg.groupBy("loan_id", "cutoff_date").pivot("mode", list(MODES)).agg(
        *[F.first(m).alias(m) for m in STRATIFIED_METRICS])
    renamed = [F.col(f"{mode}_{m}").alias(f"{mode.lower()}__{m}") for mode in MODES for m in STRATIFIED_METRICS]
    return wide.select("loan_id", "cutoff_date", *renamed)


def stratified_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan-day at 3 DPD: friction, cancel, timing, bank and auth aggregates for each mandate mode,
    as ``<mode>__<metric>`` columns (NULL for a mode the loan never tried)."""
    src = Sources(spark, source_dir)
    return stratified_rollup_frame(lifecycles_as_of(src, loan_spine(src)))


def concurrency_as_of(per: DataFrame) -> DataFrame:
    """Per loan-day: peak mandates alive at once, from creation and from activation, overall and per mode.

    Only what is known at the cutoff counts: an interval ends at the mandate's end time, else its last
    event so far, and never after the cutoff's midnight.
    """
    end = F.least(F.coalesce("mandate_end_at", "valid_from"), midnight())
    basis = F.explode(F.array(
        F.struct(F.lit("created").alias("basis"), F.col("mandate_created_at").alias("start")),
        F.struct(F.lit("activated").alias("basis"), F.col("first_success").alias("start"))))
    iv = per.select("loan_id", "cutoff_date", "mode", end.alias("end"), basis.alias("b")).select(
        "loan_id", "cutoff_date", "mode", "b.basis", "b.start", "end").filter(F.col("start").isNotNull())
    iv = iv.withColumn("end", F.greatest("end", "start"))
    both = iv.unionByName(iv.withColumn("mode", F.lit("ALL")))
    peaks = S.max_concurrency(both, ["loan_id", "cutoff_date", "basis", "mode"], "start", "end")
    cells = [f"{b}|{m}" for b in ("created", "activated") for m in ("ALL", *MODES)]
    keyed = peaks.withColumn("cell", F.concat_ws("|", "basis", "mode"))
    wide = keyed.groupBy("loan_id", "cutoff_date").pivot("cell", cells).agg(F.first("peak"))
    return wide.select("loan_id", "cutoff_date", *[
        F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(
            f"peak_concurrent_{c.split('|')[1].lower()}_from_{c.split('|')[0]}") for c in cells])


def mandate_features_frame(src: Sources, spine: DataFrame) -> DataFrame:
    per = lifecycles_as_of(src, spine)
    # An empty reason falls back to the first rule that any status description logged so far meets.
    logged = F.element_at(F.array(*map(F.lit, N.REASON_BUCKETS)), F.col("reason_rule").cast("int"))
    blank = F.coalesce(F.trim("mandate_status_reason"), F.lit("")) == ""
    per = per.withColumn("bucket", F.when(blank, logged).otherwise(N.classify_reason("mandate_status_reason")))
    cancel = F.col("cancel_after_active") == 1
    timing = per.groupBy("loan_id", "cutoff_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("ever_active").alias("successes"),
        F.avg("ever_active").alias("success_rate"),
        F.count_distinct("mode").alias("modes_tried"),
        F.sum("events").alias("events"),
        F.sum("retries").alias("total_retries"),
        F.max("retries").alias("max_retries"),
        F.avg("days_to_success").alias("avg_days_to_success"),
        F.sum("rapid_events").alias("rapid_events"),
        F.sum("slow_events").alias("slow_events"),
        F.count_if(F.col("ever_cancelled") == 1).alias("cancelled_mandates"),
        *[F.count_if(cancel & (F.col("bucket") == b)).alias(f"cancel_{b.lower()}") for b in N.REASON_BUCKETS],
        F.min("first_success").alias("__first_success"),
        F.count_if(F.col("ever_active") == 0).alias("never_active_mandates"),
    )
    out = spine.join(timing, ["loan_id", "cutoff_date"], "left")
    out = out.join(stratified_rollup_frame(per), ["loan_id", "cutoff_date"], "left")
    out = out.join(concurrency_as_of(per), ["loan_id", "cutoff_date"], "left")
    out = out.withColumn("days_since_first_success",
                         F.datediff(F.col("cutoff_date"), F.to_date("__first_success"))).drop("__first_success")
    return N.scrub_non_finite(out)


def mandate_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan-day at 3 DPD: mandate set-up friction, cancellation reasons, timing and per-mode blocks,
    computed only from mandates and events before the cutoff."""
    src = Sources(spark, source_dir)
    return mandate_features_frame(src, loan_spine(src))
