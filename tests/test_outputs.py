"""Sinks: round trips, table modes, daily partitions and restartable builds keep every row exactly once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rollcast.plans import mandates, outputs


@pytest.fixture(scope="module")
def small(small_dir):
    return small_dir


def test_parquet_roundtrip_is_exact(spark, small):
    out = outputs.parquet_roundtrip(spark, small)
    src = spark.read.parquet(os.path.join(small, "sms_facts.parquet"))
    assert out.exceptAll(src.select(*out.columns)).count() == 0
    assert src.select(*out.columns).exceptAll(out).count() == 0


def test_write_table_modes_doubles_rows(spark, small):
    out = outputs.write_table_modes(spark, small)
    src = spark.read.parquet(os.path.join(small, "mandates.parquet"))
    assert out.count() == 2 * src.count()


def test_cached_dataset_reuses_copy(spark, small, tmp_path):
    path = str(tmp_path / "cohort")
    first = sorted(outputs.cached_dataset(spark, small, path).collect())
    again = sorted(outputs.cached_dataset(spark, small, path).collect())
    assert first == again
    refreshed = outputs.cached_dataset(spark, small, path, refresh=True)
    assert sorted(refreshed.collect()) == first


def test_append_daily_replaces_rerun_day(spark, mid_dir):
    out = outputs.append_daily(spark, mid_dir, ("2024-06-29", "2024-06-30", "2024-06-29"))
    assert out.count() == out.dropDuplicates(["loan_id", "cutoff_date"]).count()


def test_incremental_build_resumes(spark, small, tmp_path):
    path = str(tmp_path / "summary")
    partial = mandates.incremental_build(spark, small, path, stop_after=1)
    full = mandates.incremental_build(spark, small, path)
    once = mandates.incremental_build(spark, small, str(tmp_path / "once"))
    assert partial.count() <= full.count()
    assert sorted(full.collect()) == sorted(once.collect())
    assert full.count() == full.dropDuplicates(["loan_id", "cutoff_date"]).count()
