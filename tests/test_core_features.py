"""Core features of the training matrix: all are there, filled rows are counted, drift follows its definition."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from rollcast.plans import core_features as core
from rollcast.plans import events

EARLY, LATE = dt.date(2024, 2, 10), dt.date(2024, 5, 3)


def test_every_core_feature_is_reported(spark, mid_dir):
    report = {(r["family"], r["feature"]): r for r in core.training_matrix_columns(spark, mid_dir).collect()}
    assert len(report) == 88
    cohort = core.cohort_core(spark, mid_dir).select(*core.KEYS)
    flags = cohort.join(events.risk_flags(spark, mid_dir), core.USER, "left")
    expected = flags.agg(F.count("no_payment"), F.avg("no_payment")).first()
    got = report["bank_sms", "no_payment"]
    assert got["filled"] == expected[0] > 0
    assert math.isclose(got["mean"], expected[1])


def psi(month: dict, base: dict) -> float:
    share = lambda counts, b: counts.get(b, 0) / max(1, sum(counts.values()))
    return sum((share(month, b) - share(base, b)) * math.log((share(month, b) + 1e-8) / (share(base, b) + 1e-8))
               for b in {*month, *base})


def drift(spark, rows: list) -> dict:
    values = spark.createDataFrame([("f", name, day, v) for name, day, v in rows],
                                   "family string, feature string, cutoff_date date, value double")
    return {r["feature"]: r for r in core.drift_frame(values, dt.date(2024, 4, 1)).collect()}


def test_drift_of_made_up_values(spark):
    # Tenths of 1 .. 20 are 2, 4, .. 18; of the month's values, 2 falls in the first bin, 19 and 99 in the last.
    rows = [("moved", EARLY, float(v)) for v in range(1, 21)] + [("moved", LATE, v) for v in (2.0, 19.0, 99.0, None)]
    rows += [("same", day, v) for day in (EARLY, LATE) for v in (1.0, 1.0, None, 5.0)]
    rows += [("new", LATE, 3.0), ("new", LATE, 4.0), ("empty", EARLY, None), ("empty", LATE, None)]
    out = drift(spark, rows)
    assert math.isclose(out["moved"]["psi"], psi({0: 1, 9: 2, -1: 1}, {b: 2 for b in range(10)}))
    assert out["moved"]["null_share"] == 0.25 and out["moved"]["rows"] == 4
    assert out["same"]["psi"] == out["empty"]["psi"] == 0
    assert math.isclose(out["new"]["psi"], psi({0: 2}, {}))
    assert out["new"]["month"] == dt.date(2024, 5, 1)
