"""Call leads, fallback credit rows and daily SMS totals against plain Python over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcast.functions.columns import phone10
from rollcast.plans import cohorts, documents, events
from rollcast.session import source_path
from rollcast.sources import io


def test_newest_overlapping_lead(spark, mid_dir):
    got = {r["loan_id"]: r["lead_id"] for r in cohorts.interval_overlap_latest(spark, mid_dir).collect()}
    leads = spark.read.parquet(f"{mid_dir}/leads.parquet").withColumn("p", phone10("phone")).collect()
    loans = spark.read.parquet(f"{mid_dir}/loans.parquet").withColumn("p", phone10("phone")).collect()
    want = {}
    for loan in loans:
        end = loan["actual_loan_end_date"]
        fit = [(x["updated_at"], x["lead_id"]) for x in leads
               if x["p"] is not None and x["p"] == loan["p"] and x["updated_at"].date() >= loan["loan_disbursed_date"]
               and (end is None or x["created_at"].date() <= end)]
        if fit:
            want[loan["loan_id"]] = max(fit)[1]
    assert got and got == want


def test_fallback_rows_only_without_a_report(spark, mid_dir):
    rows = documents.prefer_source(spark, mid_dir).collect()
    reports = spark.read.parquet(f"{mid_dir}/bureau_reports.parquet").collect()
    earlier = spark.read.parquet(f"{mid_dir}/bureau_fallback.parquet").collect()
    known = {r["loan_application_id"] for r in reports}
    assert sum(r["source"] == "report" for r in rows) == len(reports)
    assert sorted(r["loan_application_id"] for r in rows if r["source"] == "fallback") == sorted(
        r["loan_application_id"] for r in earlier if r["loan_application_id"] not in known)


@pytest.fixture
def refreshed(spark, small_dir):
    return lambda: sorted(map(tuple, events.refresh_sms_days(spark, small_dir).collect()))


def test_refreshing_twice_counts_once_and_leaves_other_days(spark, small_dir, refreshed):
    first = refreshed()
    path = source_path(spark, "sms_days", small_dir)
    touched = {day for _, day, *_, mark in first if mark}
    schema = spark.createDataFrame([], "user_id string, sms_day date").schema
    files = lambda: {(r[0], r[1]) for r in io.daily_history(spark, path, schema, "sms_day").select(
        "sms_day", F.input_file_name()).distinct().collect() if r[0] not in touched}
    before = files()
    assert before
    assert refreshed() == first
    assert files() == before
