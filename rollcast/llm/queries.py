"""Jobs over a folder of corpus tables: each applies one operator to a whole table and returns plain result rows.

Tables are Parquet folders named ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcast.llm import (
    byte_bpe, decontaminate, exact_copies, fill_middle, html_text, katz, language_id, near_duplicates,
    token_counts, token_files, toxicity)
from rollcast.session import work_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold number, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that copy benchmark items: one row per document and item."""
    return decontaminate.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer_file(RANKS_FILE))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by profiles learned from four of five folds."""
    docs = table(spark, folder, "documents")
    profiles = language_id.fit_profiles(docs.where(fold(5) != 0))
    out = language_id.identify_languages(docs.select("doc_id", "text"), profiles)
    return out.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_grammar(docs: DataFrame, labels: DataFrame, training_docs: int = toxicity.TRAINING_DOCS
                     ) -> toxicity.Grammar:
    """The clause grammar learned from labelled documents in four of five folds.

    The labels are sampled first (``training_docs`` of them, by a hash of the id), so that they can be broadcast and the
    texts of all other documents stay where they are.
    """
    labels = labels.where(fold(5) != 0).where("toxic IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, training_docs / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1e6)
    return toxicity.fit_grammar(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), training_docs)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and whether it is 0.5 or more."""
    docs = table(spark, folder, "documents")
    grammar = toxicity_grammar(docs, table(spark, folder, "labels"))
    out = toxicity.score_toxicity(docs.select("doc_id", "text"), grammar)
    return out.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                      (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links at similarity 0.8 on four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=4, percent=80)


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words and unigram tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as token-id files and read back through the files' index."""
    path = work_path(spark, "llm", "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.document_checksums(spark, path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Katz backoff and unigram scores of every document, by counts of six of seven folds."""
    return katz.held_out_scores(table(spark, folder, "documents"), fold(7) == 2)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, white space aside, and the document of it that stays."""
    return exact_copies.exact_copies(table(spark, folder, "documents"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form, part lengths and digests of every document, arranged and restored."""
    arranged = fill_middle.restored_texts(fill_middle.fill_in_middle(table(spark, folder, "documents")))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
