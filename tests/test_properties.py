"""Properties of the feature plans: events on or after the cutoff never change a feature, keys stay unique,
and the partitioning of the input does not matter."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcast.plans import families

CUTOFF = dt.date(2024, 3, 31)
LEDGER = ("transaction_id string, book_id string, book_owner_id string, customer_id string, created_by_user string, "
          "amount double, description string, created_at long, created_at_ts timestamp_ntz, create_date date, "
          "deleted int")

entries = st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["c1", "c2", "c3"]),
                             st.integers(-40, 5), st.sampled_from([-250.0, -10.5, 0.0, 7.25, 300.0]),
                             st.sampled_from([0, 1])), min_size=1, max_size=40)


def _ledger(spark, rows):
    out = []
    for i, (user, cust, off, amt, deleted) in enumerate(rows):
        d = CUTOFF + dt.timedelta(days=off)
        ts = dt.datetime.combine(d, dt.time(10, i % 60))
        out.append((f"t{i:03d}", "b", user, cust, user, amt, None, 0, ts, d, deleted))
    return spark.createDataFrame(out, LEDGER)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=entries)
def test_ledger_features_ignore_events_from_cutoff_on(spark, rows):
    spine = spark.createDataFrame([("u1", CUTOFF), ("u2", CUTOFF)], "user_id string, cutoff_date date")
    full = _ledger(spark, rows)
    before = full.filter(full.create_date < CUTOFF)
    a = families.ledger_features_frame(SimpleNamespace(ledger_entries=full), spine)
    b = families.ledger_features_frame(SimpleNamespace(ledger_entries=before.repartition(3)), spine)
    assert _rows(a) == _rows(b)
    assert a.count() == a.dropDuplicates(["user_id", "cutoff_date"]).count()


dpd_days = st.lists(st.tuples(st.integers(-35, 4), st.integers(0, 12)), min_size=1, max_size=30,
                    unique_by=lambda t: t[0])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=dpd_days)
def test_renewal_profile_ignores_days_from_cutoff_on(spark, days):
    schema = "user_id string, loan_id long, collect_date date, actual_dpd int"
    rows = [("u1", 7, CUTOFF + dt.timedelta(days=off), dpd) for off, dpd in days]
    loan_daily = spark.createDataFrame(rows, schema)
    loans = spark.createDataFrame([(7, "u1", None, 1000.0, 3, 50.0, dt.date(2024, 1, 1))],
                                  "loan_id long, user_id string, last_loan_id long, loan_amount double, "
                                  "tenure_months int, actual_ideal_edi double, loan_disbursed_date date")
    spine = spark.createDataFrame([(7, CUTOFF)], "loan_id long, cutoff_date date")
    a = families.renewal_features_frame(SimpleNamespace(loan_daily=loan_daily, loans=loans), spine)
    early = loan_daily.filter(loan_daily.collect_date < CUTOFF)
    b = families.renewal_features_frame(SimpleNamespace(loan_daily=early, loans=loans), spine)
    assert _rows(a) == _rows(b)
