"""Training corpus pipeline: from raw documents to token ids in five stages.

Each stage takes the documents that the one before it kept, and is written as Parquet in the cluster's shared folder
before the next one reads it, so a lost executor or a restarted job repeats one stage at most.

1. toxicity: drops documents that the clause grammar scores 0.5 or more.
2. language: drops documents that resemble no learned language (no letters, or a cosine under ``LEAST_COSINE``).
3. near_duplicates: keeps one document of each group that shares 80 % of its five-word shingles.
4. decontamination: drops documents that copy a benchmark item.
5. byte_bpe: token ids of every remaining text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcast.llm import byte_bpe, decontaminate, language_id, near_duplicates, queries, toxicity
from rollcast.llm.tables import stored

LEAST_COSINE = 0.05


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    grammar = queries.toxicity_grammar(docs, queries.table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, grammar).where("toxicity < 0.5").drop("toxicity")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    profiles = language_id.fit_profiles(docs)
    found = language_id.identify_languages(docs, profiles)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_COSINE)).select(
        docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.decontaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_bpe.encode_documents(docs, queries.tokenizer_file(queries.RANKS_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the token ids of the documents that remain."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
