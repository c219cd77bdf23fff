"""Bounded training samples for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_rows(docs: DataFrame, ratings: DataFrame, rating: Column, max_rows: int, seed: int = 1) -> DataFrame:
    """``(text, rating)`` of at most ``max_rows`` rated documents, in one
    partition and a fixed random order.

    ``ratings`` holds ``doc_id`` and what ``rating`` reads; rows where either
    is NULL are left out, and a document rated several times counts once, with
    its lowest rating.
    """
    rated = ratings.select("doc_id", rating.alias("rating")).where("doc_id is not null and rating is not null")
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    chosen = rated.groupBy("doc_id").agg(F.min("rating").alias("rating")).orderBy(order, "doc_id").limit(max_rows)
    # At most max_rows ids and numbers are sent to the tasks that scan the texts.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    return rows.repartition(1).sortWithinPartitions(order, "doc_id", "text").select("text", "rating")
