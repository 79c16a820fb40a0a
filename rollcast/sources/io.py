"""Sinks and re-usable sources: Parquet and CSV folders, catalog tables, daily partitions, restartable builds.

All writers go through Spark's file committer, so a failed task or executor is retried without leaving
partial output, and outputs live wherever the caller points them (a shared folder on a cluster).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

log = logging.getLogger(__name__)

SCORING_SUFFIX = "_scoring"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system (local, HDFS or object store)."""
    return _exists(spark, path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sized(df: DataFrame, path: str) -> None:
    """Parquet files of about the session's advisory partition size, so that a job of many short passes over the table,
    such as growing trees, starts no more tasks than its bytes need."""
    write_parquet(df.hint("rebalance"), path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# NULL has a mark of its own, so that it differs from empty text; a quote inside a string is doubled.
CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "emptyValue": "", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header row; strings are quoted and keep their spaces and line breaks, NULL is ``\\N``."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; columns follow the declared names."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_report(df: DataFrame, path: str) -> None:
    """A CSV report of a result with a bounded row count (threshold sweep, gains table, importances, label
    counts) as one file with a header.  Results that grow with the data go through :func:`write_csv`."""
    write_csv(df.coalesce(1), path)


def replace_table(df: DataFrame, name: str, scoring: bool = False, database: str | None = None) -> str:
    """Create or replace a table as a whole.  Scoring outputs get a fixed suffix so they never overwrite
    training outputs.  Returns the qualified name."""
    table = f"{name}{SCORING_SUFFIX}" if scoring else name
    qualified = f"{database}.{table}" if database else table
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified)
    return qualified


def write_table(df: DataFrame, name: str, mode: str = "errorifexists") -> None:
    """Write to a table in ``overwrite``, ``append`` or ``errorifexists`` mode, creating it when needed."""
    if mode not in ("overwrite", "append", "errorifexists", "error"):
        raise ValueError(f"unsupported write mode {mode!r}")
    df.write.mode(mode).format("parquet").saveAsTable(name)


#: Folder name, and so partition column, of the run that wrote a day.
RUN = "written_by"
PUBLISHED = "version int, day date, run string, filled boolean"


def _published(spark: SparkSession, path: str) -> DataFrame:
    """One row per day and run that published it; small, as it grows by days and not by rows."""
    if not _exists(spark, f"{path}/published"):
        return spark.createDataFrame([], PUBLISHED)
    return spark.read.schema(PUBLISHED).parquet(f"{path}/published")


def has_days(spark: SparkSession, path: str) -> bool:
    """Whether any run has published days in the history at ``path``."""
    return not _published(spark, path).isEmpty()


def append_daily(df: DataFrame, path: str, date_col: str = "cutoff_date", day: dt.date | None = None) -> None:
    """Add the days present in ``df`` to the history at ``path``, replacing those that it already has.

    The rows go to a folder of this run.  Only then does one small file name the run's days, and from that moment
    readers find them there.  A run stopped at any point leaves every day as it was, and frames read before keep their
    rows.  Replaced folders stay until someone removes them.  With ``day``, exactly that day is replaced, also when
    ``df`` has no rows of it.  One run at a time may write to a history.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    rows = df if day is None else df.where(F.col(date_col) == F.lit(day))
    write_parquet(rows, f"{path}/days/{RUN}={run}", partition_by=[date_col])
    written = spark.read.schema(df.schema).parquet(f"{path}/days/{RUN}={run}").select(date_col).distinct()
    filled = {r[0] for r in written.collect()}
    version = (_published(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    days = [(version, d, run, d in filled) for d in (filled if day is None else {day})]
    if days:
        write_parquet(spark.createDataFrame(days, PUBLISHED).coalesce(1), f"{path}/published", "append")


def daily_history(spark: SparkSession, path: str, schema: StructType, date_col: str = "cutoff_date",
                  day: dt.date | None = None) -> DataFrame:
    """The newest version of every day of a history, or of one ``day``; ``schema`` is that of the written frame.

    Only the folders of those days are read.  A history without days is an empty frame.
    """
    known = _published(spark, path)
    known = known if day is None else known.where(F.col("day") == F.lit(day))
    newest = known.groupBy("day").agg(F.max_by(F.struct("run", "filled"), "version").alias("at")).select("day", "at.*")
    folders = [f"{path}/days/{RUN}={r['run']}/{date_col}={r['day'] or '__HIVE_DEFAULT_PARTITION__'}"
               for r in newest.where("filled").collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(StructType([*schema.fields, StructField(RUN, StringType())]))
    return reader.option("basePath", f"{path}/days").parquet(*folders).select(*schema.names)


def cached_dataset(spark: SparkSession, path: str, build: Callable[[], DataFrame], refresh: bool = False
                   ) -> DataFrame:
    """Reuse a materialised dataset at ``path``; build and store it when absent or on ``refresh``."""
    if refresh or not _exists(spark, f"{path}/_SUCCESS"):
        log.info("building dataset at %s", path)
        write_parquet(build(), path)
    return spark.read.parquet(path)


def incremental_build(spark: SparkSession, spine: DataFrame, output: str, build: Callable[[DataFrame], DataFrame],
                      keys: Sequence[str], partition: str = "cutoff_date", days_per_piece: int = 30,
                      stop_after: int | None = None) -> int:
    """Compute only spine keys not yet in ``output`` and append them piece by piece, by ``partition`` value.

    Each piece is a contiguous range of partition values written in one committed append, so a stopped run
    leaves whole pieces behind and the next run resumes with the keys still missing.  ``stop_after`` ends the
    run after that many pieces (a planned stop).  Returns the number of pieces written.
    """
    todo = spine.select(*keys).distinct()
    if _exists(spark, f"{output}/_SUCCESS"):
        done = spark.read.parquet(output).select(*keys)
        todo = todo.join(done, list(keys), "left_anti")
    # Partition values are calendar days, so their list is small and bounded by the time span.
    days = sorted(r[0] for r in todo.select(partition).distinct().collect())
    pieces = [days[i:i + days_per_piece] for i in range(0, len(days), days_per_piece)]
    written = 0
    for piece in pieces:
        if stop_after is not None and written >= stop_after:
            break
        part = todo.filter(F.col(partition).isin(piece))
        build(part).write.mode("append").partitionBy(partition).parquet(output)
        written += 1
    return written
