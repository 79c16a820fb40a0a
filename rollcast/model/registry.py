"""Trained models of one source by date, so that a day is scored by the newest model that knew only earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import source_path
from ..sources import io

SCHEMA = "version date, path string, saved_at timestamp"


def versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """``version, path, saved_at`` of every registered model: the first day it may score, and its bundle's folder."""
    path = source_path(spark, "models", source_dir)
    if not io.path_exists(spark, f"{path}/_SUCCESS"):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(path)


def register(spark: SparkSession, source_dir: str, version: dt.date, path: str) -> None:
    """Add a model whose bundle is complete; from then on it is found."""
    row = spark.createDataFrame([(version, path)], "version date, path string").withColumn("saved_at", F.now())
    io.write_parquet(row.coalesce(1), source_path(spark, "models", source_dir), "append")


def newest(spark: SparkSession, source_dir: str, day: dt.date | None = None) -> str | None:
    """The bundle of the newest version dated on or before ``day`` (any, if None); of one date, the last one saved."""
    known = versions(spark, source_dir)
    known = known if day is None else known.where(F.col("version") <= F.lit(day))
    row = known.orderBy(F.col("version").desc(), F.col("saved_at").desc()).first()
    return row["path"] if row else None
