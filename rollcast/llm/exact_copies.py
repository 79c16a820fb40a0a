"""Exact copies of documents by deterministic naming, in built-in SQL functions only.

Texts are compared without white space.  Each is cut into blocks of fixed size, and the sorted distinct blocks are
numbered: equal blocks share a name, different ones never do.  Then neighbouring names are joined in pairs and the sorted
distinct pairs are numbered in turn, until every document has one name.  Two documents are equal exactly when they have
the same number of blocks and the same name.

Blocks are sorted by checksum first.  Their text is only compared, and only leaves its partition, where several blocks
have the same checksum.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcast.llm.tables import stored

BLOCK_CHARS = 4096
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Up to so many checksums (about 50 MB) are broadcast to mark repeated blocks; more are joined by a shuffle.
BROADCAST_CHECKSUMS = 2_000_000


def named(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``name``, one integer for each distinct value of ``keys`` (NULL counts as a value), in their place.

    Equal keys are reduced before they are shuffled, and the names are written down before rows refer to them.
    """
    distinct = rows.select(*keys).distinct().sortWithinPartitions(*keys)
    names = stored(distinct.withColumn("name", F.monotonically_increasing_id()), "names").alias("n")
    same = reduce(lambda a, b: a & b, [F.col(f"r.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys])
    kept = [F.col(f"r.{c}") for c in rows.columns if c not in keys]
    return rows.alias("r").join(names, same).select(*kept, "n.name")


def named_blocks(texts: DataFrame) -> DataFrame:
    """``row, blocks, position, name`` of every block of ``texts``."""
    blocks = texts.select("row", F.size("sums").alias("blocks"), F.posexplode(F.arrays_zip("sums", "parts")))
    blocks = blocks.select("row", "blocks", F.col("pos").alias("position"), "col.sums", "col.parts")
    repeated = texts.select(F.explode("sums").alias("sums")).groupBy("sums").count().where("count > 1")
    repeated = stored(repeated.select("sums", F.lit(True).alias("repeated")), "repeated")
    if repeated.count() <= BROADCAST_CHECKSUMS:
        repeated = F.broadcast(repeated)
    blocks = blocks.join(repeated, "sums", "left").withColumn("parts", F.when(F.col("repeated"), F.col("parts")))
    return named(blocks.drop("repeated"), ["sums", "parts"])


def named_documents(blocks: DataFrame) -> DataFrame:
    """``row, blocks, name``: the names of each document's blocks joined pair by pair into one."""
    names = stored(blocks.withColumn("width", F.col("blocks")), "level")
    done = [names.where("width = 1")]
    while not (rest := names.where("width > 1")).isEmpty():
        even = F.col("position") % 2 == 0
        pairs = rest.groupBy("row", "blocks", F.expr("(width + 1) div 2").alias("width"),
                             F.expr("position div 2").alias("position")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right"))
        names = stored(named(pairs, ["left", "right"]), "level")
        done.append(names.where("width = 1"))
    return reduce(DataFrame.unionByName, [level.select("row", "blocks", "name") for level in done])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same without ASCII white space; a NULL text counts as empty.  Of equal texts the
    longest original stays, then the smallest ``doc_id`` (a NULL id comes last): ``keep_id`` names it and ``kept`` marks
    it.  ``text_sha256`` is the digest of the text without white space.  Of rows that repeat an id, each that equals the
    row to keep in length and id is marked.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.char_length(text).alias("chars"),
                        F.translate(text, WHITE_SPACE, "").alias("bare"))
    texts = texts.select("doc_id", "chars", F.sha2("bare", 256).alias("text_sha256"), F.when(F.col("bare") == "", F.array(
        F.lit(""))).otherwise(F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))).alias("parts"))
    texts = texts.withColumns({"sums": F.transform("parts", lambda part: F.xxhash64(part)),
                               "row": F.monotonically_increasing_id()})
    texts = stored(texts, "blocks")

    found = stored(named_documents(named_blocks(texts)).join(texts.drop("parts", "sums"), "row"), "identities")
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id"))
    groups = found.groupBy("blocks", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    # Written down first, so that the join has a shuffle of its own, in which a group of many copies can be split.
    groups = stored(groups, "groups")
    out = found.join(groups, ["blocks", "name"])
    kept = (F.col("chars") == -F.col("best.col1")) & F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
    return out.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")
