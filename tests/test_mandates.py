"""Mandate lifecycles on a made-up loan, with every expected value worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rollcast.plans import mandates


def day(d, hour=12):
    return dt.datetime(2024, 3, d, hour)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made up for the test: mandate a is set up after a retry and cancelled, b is never active, c comes later."""
    path = str(tmp_path_factory.mktemp("mandates"))
    spark.createDataFrame(
        [("a", 1, "UPI", "CANCELLED", day(1), None, "", "HDFC "), ("b", 1, "ENACH", "PENDING", day(2), None, "Bank reject", "hdfc"),
         ("c", 1, "UPI", "ACTIVE", day(9), None, None, "SBI")],
        "mandate_id string, loan_id long, mode string, status string, mandate_created_at timestamp_ntz, "
        "mandate_end_at timestamp_ntz, mandate_status_reason string, bank_name string").write.parquet(f"{path}/mandates.parquet")
    text = '{"raw_response": {"status_desc": "%s"}}'
    spark.createDataFrame(
        [(1, "a", "PENDING", day(1), None), (2, "a", "PENDING", day(3), text % "timeout"), (3, "a", "IN_PROGRESS", day(3), None),
         (4, "a", "ACTIVE", day(4), "{"), (5, "a", "PENDING", day(5), None), (6, "a", "CANCELLED", day(7), text % "user cancel"),
         (7, "b", "PENDING", day(2), None), (8, "c", "ACTIVE", day(9), None)],
        "history_id long, mandate_id string, status string, updated_at timestamp_ntz, raw_response string"
    ).write.parquet(f"{path}/mandate_history.parquet")
    spark.createDataFrame(
        [("u", 1, dt.date(2024, 3, d), 3) for d in (2, 5, 8)], "user_id string, loan_id long, collect_date date, actual_dpd int"
    ).write.parquet(f"{path}/loan_daily.parquet")
    return path


def test_missing_durations_stay_null(spark, folder):
    got = {r.mandate_id: r for r in mandates.lifecycle_summary(spark, folder).collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a.days_to_success, a.days_success_to_cancel, a.days_active_span, a.retries) == (3, 3, 6, 2)
    assert (b.days_to_success, b.days_success_to_cancel, b.days_active_span, b.retries) == (None, None, 0, 0)
    assert (c.days_to_success, c.days_success_to_cancel) == (0, None)
    assert (a.events, a.ever_active, a.cancel_after_active, a.last_status_desc) == (6, 1, 1, "user cancel")


def test_each_cutoff_knows_only_its_past(spark, folder):
    rolled = {r.cutoff_date.day: r for r in mandates.stratified_rollup(spark, folder).collect()}
    assert rolled[2].upi__attempts == 1
    assert (rolled[2].upi__successes, rolled[2].upi__events, rolled[2].enach__attempts) == (0, 1, None)
    assert (rolled[5].upi__successes, rolled[5].upi__events, rolled[5].upi__avg_days_to_success) == (1, 4, 3.0)
    assert (rolled[5].upi__max_days_success_to_cancel, rolled[5].enach__avg_days_to_success) == (None, None)
    assert (rolled[8].upi__attempts, rolled[8].upi__cancels, rolled[8].upi__max_days_success_to_cancel) == (1, 1, 3)


def test_features_of_a_loan(spark, folder):
    got = {r.cutoff_date.day: r for r in mandates.mandate_features(spark, folder).collect()}
    assert [got[d].attempts for d in (2, 5, 8)] == [1, 2, 2]
    assert [got[d].success_rate for d in (2, 5, 8)] == [0.0, 0.5, 0.5]
    assert [got[d].days_since_first_success for d in (2, 5, 8)] == [None, 1, 4]
    # The reason of mandate a is empty, so the first matching rule of its logged descriptions counts.
    assert (got[5].cancel_customer_action, got[8].cancel_customer_action, got[8].cancel_technical_error) == (0, 1, 0)
    assert [got[d].peak_concurrent_all_from_created for d in (5, 8)] == [1, 1]
