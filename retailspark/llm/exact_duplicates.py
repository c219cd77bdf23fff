"""Exact duplicates: documents whose texts are equal up to runs of white space.

Texts are grouped by a 128-bit content hash together with the text itself, so
Spark's aggregate compares the bytes of every two texts that share a hash and a
collision never joins different texts.  Copies are folded inside each map task
before the shuffle: however many documents share one text, a task sends it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """128 bits that depend on every byte of the text."""
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hashed=content_hash) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    ``keep_id`` is the smallest id among the documents of equal text and
    ``group_size`` their number.  Each run of ASCII white space counts as one
    space; NULL counts as empty, and empty texts equal each other.  Rows that
    repeat an id and its text count each and are kept or dropped together.  A
    NULL id is never the smallest, unless the group has no other.  Other
    columns are ignored, whatever their names.

    ``hashed`` makes the content hash of a text column.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("hash", hashed(F.col("text")))
    digest = F.sha2("text", 256).alias("text_sha256")
    # One row per text.  Texts that collide share the hash and differ in the digest;
    # should two ever agree in both, the repeated key below ends the job.
    texts = rows.groupBy("hash", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = (
        texts.select("hash", digest, "keep_id", "group_size")
        .groupBy("hash", "text_sha256")
        .agg(F.count(F.lit(1)).alias("texts"), F.min("keep_id").alias("keep_id"), F.min("group_size").alias("group_size"))
        .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.lit("different texts share both hashes")).cast("bigint")
        ))
    )
    return (
        rows.select("id", "hash", digest)
        .join(groups, ["hash", "text_sha256"])
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
