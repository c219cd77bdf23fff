"""Whole-table queries of ``(spark, base_dir)`` over the operators of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm import (
    bpe,
    decontaminate,
    divergence,
    exact_duplicates,
    near_duplicates,
    quality,
    repeats,
    secrets,
    shards,
    toxicity,
    vectors,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def word_bpe_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text per document."""
    encoded = bpe.encode_texts(_table(spark, base_dir, "documents"), word_bpe_file())
    return bpe.decode_ids(encoded, word_bpe_file()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _written(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document, with models trained on the documents' own credentials."""
    docs = _table(spark, base_dir, "documents")
    found = secrets.find_secrets(docs, secrets.fit_markov(secrets.labelled_tokens(docs)))

    def count(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = found.withColumn("both", F.sort_array(F.concat("known", "random")))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_written("known"), 256).alias("base_sha256"),
        _written("both").alias("spans"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in 40 contiguous shards of nearly equal bytes."""
    placed = shards.balanced_shards(_table(spark, base_dir, "documents"), 40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, base_dir, "documents"), words=4, percent=80).drop("text_key")


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return vectors.near_duplicate_vectors(_table(spark, base_dir, "embeddings"), min_cosine=0.98)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.CumulativeLink:
    """A model of three grades from 0/1 ratings of quality and toxicity."""
    # Grade 0 is junk, 1 readable but toxic, 2 clean.
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0)))
    return quality.fit_quality(docs, labels, grade, grades=3)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade per document and whether it is more likely readable than junk."""
    docs = _table(spark, base_dir, "documents")
    graded = quality.quality_grades(docs, quality_model(docs, _table(spark, base_dir, "labels")))
    readable = F.col("tails")[0]
    return graded.select("doc_id", "expected_grade", readable.alias("p_readable"), (readable >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity per document; a quarter of the ids is held out from learning."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = toxicity.fit_toxicity(docs, _table(spark, base_dir, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, exact or paraphrased."""
    return decontaminate.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document without passages of 400 bytes that occur twice."""
    return repeats.remove_repeats(_table(spark, base_dir, "documents")).drop("kept")


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the word use of each source is from that of the others of its language."""
    return divergence.source_divergences(_table(spark, base_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with the same text, white space aside."""
    return exact_duplicates.duplicate_groups(_table(spark, base_dir, "documents"))
