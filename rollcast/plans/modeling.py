"""Jobs that prepare the training matrix: roles, splits, encodings, weights, samples, folds and feature scores.

Each job is a function of ``(spark, source_dir)`` and works on the labelled cohort built from the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import prepare as M
from ..operators import cohort as C
from ..sources.tables import Sources


def cohort_frame(spark: SparkSession, source_dir: str, full: bool = False) -> DataFrame:
    src = Sources(spark, source_dir)
    return C.labelled_cohort(src.loan_daily, src.repayments, full=full)


def split_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled cohort with its time-ordered split."""
    return M.temporal_split(cohort_frame(spark, source_dir))


def prepare_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort columns reduced to keys, label and model features: leakage and free-text columns removed."""
    full = cohort_frame(spark, source_dir, full=True)
    cols = ["user_id", "loan_id", "cutoff_date", M.LABEL, "loan_status", "edi", "actual_dpd", "tilldate_max_dpd",
            "future_max_dpd", "repayment_type"]
    return M.prepare_matrix(full.select(*cols))


def temporal_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train (first 60%), validation (next 20%) and test (newest 20%) by row position in time order."""
    return split_frame(spark, source_dir).select("loan_id", "cutoff_date", "split")


def encode_categoricals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan status levels learned on the train split; missing spellings and unseen values are the missing level."""
    rows = split_frame(spark, source_dir)
    train = rows.filter(F.col("split") == "train")
    out, _ = M.encode_categoricals(rows, train, ["loan_status"])
    return out.select("loan_id", "cutoff_date", "loan_status_level", "loan_status_code")


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive-class weight on the train split: negatives over positives."""
    return M.class_weights(split_frame(spark, source_dir).filter(F.col("split") == "train"))


def stratified_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    """At most 1,000 cohort rows with the cohort's class ratio and at least one positive."""
    cohort = cohort_frame(spark, source_dir).select("user_id", "loan_id", "cutoff_date", M.LABEL)
    return M.stratified_cap(cohort, 1000, 7)


IV_FEATURES = ("edi", "unpaid_amount", "pos", "tilldate_max_dpd")


def information_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Information value of four cohort measures against the label over eight quantile bins."""
    return M.information_value(cohort_frame(spark, source_dir), IV_FEATURES, bins=8)


def time_series_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four expanding time-ordered folds over the newest train rows."""
    train = split_frame(spark, source_dir).filter(F.col("split") == "train").drop("split")
    return M.time_series_folds(train).select("loan_id", "cutoff_date", F.col("fold").cast("int"), "role")


ALIGN_FEATURES = ("tilldate_max_dpd", "edi", "amount_ratio")


def align_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scoring cohort reduced to the keys and a model's feature list, absent features as NULL."""
    src = Sources(spark, source_dir)
    day = C.scoring_cohort(src.loan_daily, src.repayments)
    return M.align_schema(day, ALIGN_FEATURES)
