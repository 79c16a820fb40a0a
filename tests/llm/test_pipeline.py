"""The whole corpus pipeline on the smallest tables, with a few rows added that one stage each has to drop."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline

COPY, LEAK, NO_WORDS = 900_001, 900_002, 900_003


def test_each_stage_drops_its_rows_and_clean_documents_stay(spark, small_dir, tmp_path):
    for table in ("labels", "benchmark"):
        os.symlink(f"{small_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    longest = docs.where("text IS NOT NULL").orderBy(F.length("text").desc(), "doc_id").first()
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    item = items.orderBy(F.length("text").desc()).first()["text"]
    # Made up for the test: a near copy, a benchmark item between other words, and a text without letters.
    added = {COPY: longest["text"] + " and so on", LEAK: f"As someone wrote to me last week, {item} That was all.",
             NO_WORDS: "12 34 & 56"}
    rows = spark.createDataFrame(list(added.items()), "doc_id long, text string")
    docs = docs.unionByName(rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)),
                            allowMissingColumns=True)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = [r["doc_id"] for r in out.select("doc_id").collect()]
    assert len(kept) == len(set(kept))
    assert not {LEAK, NO_WORDS} & set(kept)
    assert len({COPY, longest["doc_id"]} & set(kept)) <= 1
    toxic = spark.read.parquet(f"{small_dir}/labels.parquet").where("toxic = 1").select("doc_id")
    clean = docs.join(toxic, "doc_id", "left_anti").count()
    assert len(kept) > 0.5 * clean
    assert set(kept) <= {r["doc_id"] for r in docs.select("doc_id").collect()}
