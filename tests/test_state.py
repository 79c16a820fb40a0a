"""Stored outputs over several runs: days are replaced, also by nothing, and sources stay apart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rollcast.operators import nested
from rollcast.operators.cohort import modes_used
from rollcast.plans import cohorts, events, mandates, outputs
from rollcast.session import checkpoint_root, source_path, work_database
from rollcast.sources import io

DAY, OTHER = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def test_a_day_is_replaced_also_by_no_rows(spark, tmp_path):
    path = str(tmp_path / "days")
    rows = spark.createDataFrame([(1, DAY), (2, OTHER)], "loan_id int, cutoff_date date")
    io.append_daily(rows, path, day=DAY)
    io.append_daily(rows, path, day=OTHER)
    read = lambda: sorted(tuple(r) for r in io.daily_history(spark, path, rows.schema).collect())
    assert read() == [(1, DAY), (2, OTHER)]
    io.append_daily(rows.limit(0), path, day=DAY)
    assert read() == [(2, OTHER)]
    assert io.daily_history(spark, path, rows.schema, day=DAY).isEmpty()


@pytest.mark.parametrize("stopped_at", ["the rows", "the list of days"])
def test_a_stopped_run_leaves_every_day_as_it_was(spark, tmp_path, monkeypatch, stopped_at):
    path = str(tmp_path / "days")
    rows = lambda loan: spark.createDataFrame([(loan, DAY), (loan + 1, OTHER)], "loan_id int, cutoff_date date")
    io.append_daily(rows(1), path)
    before = io.daily_history(spark, path, rows(1).schema)
    write = io.write_parquet

    def stop(df, target, *args, **kwargs):
        if stopped_at == "the rows" or target.endswith("/published"):
            raise InterruptedError
        write(df, target, *args, **kwargs)

    monkeypatch.setattr(io, "write_parquet", stop)
    with pytest.raises(InterruptedError):
        io.append_daily(rows(5), path)
    monkeypatch.undo()
    read = lambda df: sorted(tuple(r) for r in df.collect())
    assert read(io.daily_history(spark, path, rows(1).schema)) == [(1, DAY), (2, OTHER)]
    io.append_daily(rows(5), path)
    assert read(io.daily_history(spark, path, rows(1).schema)) == [(5, DAY), (6, OTHER)]
    assert read(before) == [(1, DAY), (2, OTHER)]


def test_a_stopped_refresh_ends_in_the_same_totals(spark, small_dir, tmp_path, monkeypatch):
    source = str(tmp_path / "source")
    os.symlink(small_dir, source)
    expected = sorted(map(tuple, events.refresh_sms_days(spark, small_dir).collect()))
    append, calls = io.append_daily, []

    def stop_second(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        append(*args, **kwargs)

    monkeypatch.setattr(io, "append_daily", stop_second)
    with pytest.raises(InterruptedError):
        events.refresh_sms_days(spark, source)
    monkeypatch.undo()
    for _ in range(2):
        assert sorted(map(tuple, events.refresh_sms_days(spark, source).collect())) == expected


def test_second_runs_update_the_same_output(spark, small_dir):
    first = sorted(map(tuple, mandates.incremental_build(spark, small_dir).collect()))
    assert sorted(map(tuple, mandates.incremental_build(spark, small_dir).collect())) == first
    cohorts.scoring_cohort(spark, small_dir, "2024-06-29")
    cohorts.scoring_cohort(spark, small_dir, "2024-06-30")
    second = cohorts.scoring_cohort(spark, small_dir, "2024-06-30")
    history = io.daily_history(spark, source_path(spark, "scoring_cohorts", small_dir), second.schema)
    assert history.groupBy("cutoff_date", "loan_id").count().where("count > 1").count() == 0
    assert source_path(spark, "x", small_dir) != source_path(spark, "x", "elsewhere")


def test_cohort_table_keeps_its_columns(spark, small_dir):
    columns = cohorts.training_cohort(spark, small_dir).columns
    assert len(outputs.replace_table(spark, small_dir).columns) == 4
    assert spark.table(f"{work_database(spark, small_dir)}.cohort_base").columns == columns


def test_statement_times_are_utc_in_any_session_zone(spark):
    data = '{"account": {"transactions": {"transaction": [{"transactionTimestamp": "2024-05-01T10:00:00+05:30"}]}}}'
    frame = spark.createDataFrame([("s", "u", data)], "statement_id string, user_id string, data string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            times = nested.flatten_statement(frame).select(F.col("txn_time").cast("string")).collect()
            assert [r[0] for r in times] == ["2024-05-01 04:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_no_modes_without_ansi(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        frame = spark.createDataFrame([(None,), ("{}",), ('{"a": 1}',)], "s string").coalesce(1)
        assert [r[0] for r in frame.select(modes_used("s")).collect()] == [0, 0, 1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_csv_keeps_line_breaks_quotes_and_empty_text(spark, tmp_path):
    rows = [(1, 'two\nlines, "quoted"'), (2, ""), (3, None), (4, " spaced "), (5, "back\\slash"), (None, "x\r\ny")]
    frame = spark.createDataFrame(rows, "a int, b string")
    io.write_csv(frame, str(tmp_path / "csv"))
    assert sorted(map(tuple, io.read_csv(spark, str(tmp_path / "csv"), frame.schema).collect()), key=str) == sorted(rows, key=str)
