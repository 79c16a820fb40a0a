"""Tables stored on the way."""

from __future__ import annotations

from rollcast.llm.tables import SHUFFLE_CLEANUP, stored


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, "false")
    out = stored(spark.range(10_000).selectExpr("id % 100 AS key").groupBy("key").count(), "counts")
    assert shuffle_files(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert out.count() == 100 and {r["count"] for r in out.collect()} == {100}
