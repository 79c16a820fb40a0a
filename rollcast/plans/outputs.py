"""Jobs that read and write tables: declared-schema scans, Parquet and CSV round trips, cached datasets,
replaced and appended tables, daily partitions and the combined feature matrix.

Every output lives below the cluster's shared checkpoint folder (``spark.checkpoint.dir``), written through
Spark's committers, so a lost executor never leaves a partial table behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import prepare as M
from ..operators import cohort as C
from ..operators import joins as J
from ..operators.merge import combine_features as _combine
from ..session import source_path, work_database, work_path
from ..sources import io
from ..sources.tables import Sources, scan_table as _scan
from . import events


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loans table with its declared schema and lower-case names; fails when loan_id or user_id is absent."""
    return _scan(spark, "loans", source_dir, required=("loan_id", "user_id"))


def parquet_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """All SMS rows written to a new Parquet folder and read back unchanged."""
    sms = Sources(spark, source_dir).sms_facts
    path = work_path(spark, "sms_copy")
    io.write_parquet(sms, path)
    return io.read_parquet(spark, path)


COHORT_CACHE_COLUMNS = ("user_id", "loan_id", "cutoff_date", "actual_dpd", "target_risk_bucket_3d")


def cached_dataset(spark: SparkSession, source_dir: str, path: str | None = None, refresh: bool = False
                   ) -> DataFrame:
    """The training cohort from a materialised copy at ``path``; built and stored when absent or on refresh."""
    path = path or work_path(spark, "cohort_cache", uuid.uuid5(uuid.NAMESPACE_URL, source_dir).hex, unique=False)

    def build() -> DataFrame:
        src = Sources(spark, source_dir)
        return C.labelled_cohort(src.loan_daily, src.repayments).select(*COHORT_CACHE_COLUMNS)

    return io.cached_dataset(spark, path, build, refresh)


def replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace cohort_base with the training cohort and cohort_base_scoring with the scoring cohort."""
    src = Sources(spark, source_dir)
    db = work_database(spark, source_dir)
    train = C.labelled_cohort(src.loan_daily, src.repayments)
    score = C.scoring_cohort(src.loan_daily, src.repayments)
    name = io.replace_table(train, "cohort_base", database=db)
    io.replace_table(score, "cohort_base", scoring=True, database=db)
    return spark.table(name).select("user_id", "loan_id", "cutoff_date", "target_risk_bucket_3d")


def write_table_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A new table written in overwrite, then append, then error-if-exists mode (which fails and changes
    nothing); returns the table's content."""
    m = Sources(spark, source_dir).mandates.select("mandate_id", "loan_id", "mode", "status")
    table = f"{work_database(spark, source_dir)}.mandates_copy_{uuid.uuid4().hex[:12]}"
    io.write_table(m, table, "overwrite")
    io.write_table(m, table, "append")
    try:
        io.write_table(m, table, "errorifexists")
    except Exception as exc:  # the table exists, so this write must fail
        if "already exists" not in str(exc).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError(f"error-if-exists write to {table} did not fail")
    return spark.table(table)


def append_daily(spark: SparkSession, source_dir: str, run_dates=("2024-06-29", "2024-06-30", "2024-06-29")
                 ) -> DataFrame:
    """Scoring cohorts of several run dates appended to a history partitioned by cutoff date; a re-run day
    replaces its partition.  The last run's day is exposed as the cohort_day_scoring table."""
    src = Sources(spark, source_dir)
    history = source_path(spark, "cohort_days", source_dir)
    cols = ["user_id", "loan_id", "cutoff_date", "actual_dpd", "target_risk_bucket_3d"]
    day = None
    for run_date in run_dates:
        day = C.scoring_cohort(src.loan_daily, src.repayments, run_date).select(*cols)
        cutoff = dt.date.fromisoformat(run_date) - dt.timedelta(days=1)
        io.append_daily(day, history, day=cutoff)
        sliced = io.daily_history(spark, history, day.schema, day=cutoff)
        io.replace_table(sliced, "cohort_day", scoring=True, database=work_database(spark, source_dir))
    return io.daily_history(spark, history, day.schema)


def write_report_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The label distribution written as a headed CSV report and read back with its schema."""
    src = Sources(spark, source_dir)
    dist = C.class_distribution(C.labelled_cohort(src.loan_daily, src.repayments))
    path = work_path(spark, "reports", "class_distribution")
    io.write_report(dist, path)
    return io.read_csv(spark, path, dist.schema)


def combine_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    base = C.labelled_cohort(src.loan_daily, src.repayments).select(
        "user_id", "loan_id", "cutoff_date", "target_risk_bucket_3d")
    sms = events.densify_days_frame(src).groupBy("user_id", "cutoff_date").agg(
        F.sum("loan_sms").cast("bigint").alias("loan_sms_30d"))
    prev = J.predecessor_join(src.loans).select("loan_id", "amount_ratio", "days_between_disbursals")
    return _combine(base, [(sms, ["user_id", "cutoff_date"]), (prev, ["loan_id"])])


def combine_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training cohort left-joined to the 30-day loan-SMS count (per user) and the predecessor loan's
    ratios (per loan); the first of any same-named column wins."""
    return combine_frame(spark, source_dir)


def drop_high_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null rate of each combined feature on the train split, and whether it stays (rate <= 0.8)."""
    rows = M.temporal_split(combine_frame(spark, source_dir))
    train = rows.filter(F.col("split") == "train")
    feats = M.feature_columns(rows)
    return M.drop_high_null(train, feats, 0.8)
