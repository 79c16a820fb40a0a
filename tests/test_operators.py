"""Hand-computed cases for operators: boundaries, NULLs and the worked examples of the job definitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rollcast.functions.bands import B3
from rollcast.model import evaluation as E
from rollcast.model import prepare as M
from rollcast.operators import aggregates as A
from rollcast.operators import derived as D
from rollcast.operators import joins as J
from rollcast.operators import sequences as S
from rollcast.operators.merge import combine_features, resolve_key
from rollcast.operators.rank import GlobalOrder, row_positions, running_totals
from rollcast.plans import events
from rollcast.sources.tables import scan_table

D0 = dt.date(2024, 3, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def test_interval_log_stats_example(spark):
    df = spark.createDataFrame([
        ("a", '[{"START_DATE": "2024-01-15", "END_DATE": "2024-01-20"}, {"START_DATE": "2024-01-01", "END_DATE": "2024-01-10"}]'),
        ("b", "[]"), ("c", None), ("d", "not json"),
        ("e", '[{"START_DATE": "2024-01-01"}]'),
    ], "mandate_id string, log string")
    got = {r[0]: tuple(r[1:]) for r in S.interval_log_stats(df, "log").select("mandate_id", "periods", "total_days",
                                                                               "gap_days").collect()}
    assert got["a"] == (2, 14, 5)
    for k in "bcde":
        assert got[k] == (0, None, None)


def test_intensity_index_example(spark):
    df = spark.createDataFrame([(14, 7, 0, 9), (0, 0, 0, 0)], "c1 int, c2 int, c3 int, c4 int")
    rows = D.intensity_index(df, ["c1", "c2", "c3", "c4"], [7, 7, 7, 9]).collect()
    assert (rows[0]["latest"], rows[0]["old"], rows[0]["ratio"]) == pytest.approx((3.0, 1.0, 3.0))
    assert (rows[1]["latest"], rows[1]["old"], rows[1]["ratio"]) == (0.0, 0.0, 0.0)


def test_window_pair_example(spark):
    df = spark.createDataFrame([(6, -2), (None, 1)], "max_dpd_w1 int, max_dpd_w2 int")
    rows = M.window_pair_features(df, [("max_dpd_w1", "max_dpd_w2")]).collect()
    assert rows[0]["ratio__max_dpd_w1_vs_w2"] == 2.0 and rows[0]["delta__max_dpd_w1_vs_w2"] == 8.0
    assert rows[1]["ratio__max_dpd_w1_vs_w2"] is None


def test_ks_at_coverage_example(spark):
    labels = [1, 1, 0, 1, 0]
    df = spark.createDataFrame([(i, day(0), y, 1.0 - i / 10) for i, y in enumerate(labels)],
                               "loan_id long, cutoff_date date, y int, p double")
    row = E.ks_at_coverage(df, 0.5).first()
    assert row["rows_covered"] == 3
    assert row["ks"] == pytest.approx(1 / 6)


def test_decile_ends_half_to_even():
    ends = E.decile_ends(46358)
    sizes = [b - a for a, b in zip([0] + ends, ends)]
    assert sizes[2] == 4635 and sizes[7] == 4635 and ends[-1] == 46358


def test_dedupe_incidents_example(spark):
    # Made-up bounce messages for the test: cheque A on days 1, 2, 3, 6; unnumbered bounces on days 4 and 9.
    fact = '{{"label": "cheque_bounce", "cheque_number": {num}, "bounce_reason": "insufficient funds"}}'
    rows = [("u", dt.datetime(2024, 3, d, 10), fact.format(num='"A"')) for d in (1, 2, 3, 6)]
    rows += [("u", dt.datetime(2024, 3, d, 10), fact.format(num="null")) for d in (4, 9)]
    sms = spark.createDataFrame(rows, "user_id string, date timestamp_ntz, fact string")

    class Src:
        sms_facts = sms

    got = sorted((r["bounce_day"].day, r["incidents"]) for r in events.incident_counts(Src).collect())
    assert got == [(1, 1), (6, 1), (9, 1)]


def test_collapse_and_anti_join(spark):
    days = spark.createDataFrame([("u", day(d)) for d in (0, 1, 2, 5, 5, 7)], "user_id string, d date")
    starts = sorted(r["d"] for r in S.collapse_consecutive_days(days, ["user_id"], "d").collect())
    assert starts == [day(0), day(5), day(7)]
    right = spark.createDataFrame([("u", day(6))], "user_id string, d date")
    kept = sorted(r["d"] for r in J.band_anti_join(days.distinct(), right, "user_id", "d", 1).collect())
    assert kept == [day(0), day(1), day(2)]


def test_lookback_join_excludes_cutoff_day(spark):
    spine = spark.createDataFrame([("u", day(40))], "user_id string, cutoff_date date")
    ev = spark.createDataFrame([("u", day(40 - lag), lag) for lag in (0, 1, 30, 31)],
                               "user_id string, d date, tag int")
    lags = sorted(r["lag"] for r in J.lookback_join(spine, ev, "user_id", "d", 30).collect())
    assert lags == [1, 30]


def test_disjoint_bands_sum_to_total(spark):
    rows = [("u", day(40), lag, float(lag)) for lag in range(0, 35)]
    j = spark.createDataFrame(rows, "user_id string, cutoff_date date, lag int, x double")
    out = A.band_aggregate(j, ["user_id", "cutoff_date"], [A.Measure("x", "x", "sum", 0.0)], B3).first()
    assert sum(out[f"x{b.suffix}"] for b in B3) == sum(range(1, 31))


def test_row_positions_and_running_totals(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randint(0, 20), rnd.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(data, "id int, k int, v int").repartition(7)
    ranked = {r["id"]: r["pos"] for r in row_positions(df, [F.col("k").desc(), F.col("id")]).collect()}
    expect = sorted(data, key=lambda t: (-t[1], t[0]))
    assert [ranked[t[0]] for t in expect] == list(range(500))
    cum = {r["id"]: r["cum_v"] for r in running_totals(df, [F.col("k"), F.col("id")], ["v"]).collect()}
    total = 0
    for t in sorted(data, key=lambda t: (t[1], t[0])):
        total += t[2]
        assert cum[t[0]] == total


@pytest.mark.parametrize("fetched", [0, 7, 10_000])
def test_rows_at_positions_of_an_order(spark, fetched):
    rnd = random.Random(5)
    # Scores with many ties, missing ones among them, and ids that only exact arithmetic tells apart.
    data = [(rnd.choice([None, 0.1, 0.25, rnd.random()]), (1 << 60) + i, day(i % 3)) for i in range(300)]
    df = spark.createDataFrame(data, "p double, id long, d date").repartition(5)
    order = GlobalOrder(df, ["d", "p", "id"], cells=4, fetched=fetched)
    expect = sorted(data, key=lambda t: (t[2], t[0] is not None, t[0] or 0, t[1]))
    assert [order.key_at(k)[1:] for k in (0, 150, 299)] == [expect[k][:2] for k in (0, 150, 299)]
    cuts = [0, 40, 41, 299, 300]
    bands = {r["id"]: r["band"] for r in df.withColumn("band", order.band(cuts)).collect()}
    assert [bands[t[1]] for t in expect] == [sum(c <= k for c in cuts) for k in range(300)]


def test_temporal_split_positions(spark):
    df = spark.createDataFrame([(i, day(i // 3)) for i in range(10)], "loan_id long, cutoff_date date")
    got = {r["loan_id"]: r["split"] for r in M.temporal_split(df).collect()}
    assert [got[i] for i in range(10)] == ["train"] * 6 + ["validation"] * 2 + ["test"] * 2


def test_stratified_cap_exact_size(spark):
    rows = [(f"u{i}", i, day(0), 1 if i % 10 == 0 else 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "user_id string, loan_id long, cutoff_date date, target_risk_bucket_3d int")
    out = M.stratified_cap(df, 1000, 7)
    assert out.count() == 1000
    assert out.filter("target_risk_bucket_3d = 1").count() == 100
    assert out.dropDuplicates(["loan_id"]).count() == 1000


def test_resolve_key_and_combine(spark):
    assert resolve_key(["CustomerId", "x"], "customer_id") == "CustomerId"
    with pytest.raises(KeyError):
        resolve_key(["a", "b"], "customer_id")
    base = spark.createDataFrame([(1, "a")], "customer_id int, v string")
    other = spark.createDataFrame([(1, "b", 5)], "CustomerId int, v string, w int")
    out = combine_features(base, [(other, ["customer_id"])]).first()
    assert out["v"] == "a" and out["w"] == 5


def test_scan_table_fails_on_missing_key(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "LOAN_ID long, Phone string")
    path = str(tmp_path / "loans.parquet")
    df.write.parquet(path)
    with pytest.raises(ValueError, match="user_id"):
        scan_table(spark, "loans", str(tmp_path), required=("loan_id", "user_id"))
    out = scan_table(spark, "loans", str(tmp_path), required=("loan_id",))
    assert "loan_id" in out.columns and "phone" in out.columns


@pytest.mark.parametrize("min_lag,max_lag", [(0, None), (1, None), (0, 90), (2, 40)])
def test_asof_join_matches_brute_force(spark, min_lag, max_lag):
    import random

    rnd = random.Random(min_lag * 7 + (max_lag or 0))
    start = dt.datetime(2023, 10, 1)
    versions = [(f"u{rnd.randint(0, 3)}", f"v{i:03d}", start + dt.timedelta(days=rnd.randint(0, 200),
                                                                          hours=rnd.choice([0, 5, 5, 23])))
                for i in range(120)]
    spine = sorted({(f"u{rnd.randint(0, 4)}", (start + dt.timedelta(days=rnd.randint(-5, 260))).date())
                    for _ in range(80)})
    vdf = spark.createDataFrame(versions, "user_id string, vid string, created_at timestamp_ntz").withColumn(
        "doc", F.concat(F.lit("doc-"), "vid"))
    sdf = spark.createDataFrame(spine, "user_id string, cutoff_date date")
    got = {(r["user_id"], r["cutoff_date"]): (r["vid"], r["lag"], r["doc"]) for r in
           J.asof_join(sdf, vdf, "user_id", "created_at", "vid", min_lag, max_lag, payload=["doc"]).collect()}
    want = {}
    for user, cut in spine:
        cands = [(t, v) for u, v, t in versions if u == user and (cut - t.date()).days >= min_lag
                 and (max_lag is None or (cut - t.date()).days <= max_lag)]
        if cands:
            t, v = max(cands)
            want[(user, cut)] = (v, (cut - t.date()).days, f"doc-{v}")
    assert got == want


def test_long_form_bands_equal_conditional_bands(spark):
    from rollcast.functions.bands import B10

    rows = [("u", day(40), lag, float(lag % 7), lag % 3) for lag in range(1, 31) for _ in range(lag % 3)]
    j = spark.createDataFrame(rows, "user_id string, cutoff_date date, lag int, x double, k int")
    measures = [A.Measure("x_sum", "x", "sum", 0.0), A.Measure("x_max", "x", "max", None),
                A.Measure("n", None, "count"), A.Measure("kinds", "k", "count_distinct")]
    wide = A.band_aggregate(j, ["user_id", "cutoff_date"], measures, B10).first().asDict()
    long = A.band_aggregate_long(j, ["user_id", "cutoff_date"], measures, B10).first().asDict()
    assert set(wide) == set(long)
    for c in wide:
        assert wide[c] == long[c], c
