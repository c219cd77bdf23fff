"""From raw documents to token ids: the corpus operators applied in sequence.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go
on, with their columns; the last one returns token ids.  ``run`` writes every
stage as Parquet to the shared checkpoint folder and reads it again, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm import bpe, decontaminate, near_duplicates, quality, queries, secrets
from retailspark.session import ensure_checkpoint_dir


def drop_junk(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are more likely readable than junk."""
    model = queries.quality_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.where(quality.text_tails(F.col("text"), model)[0] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets masked and the length set anew."""
    redacted = secrets.redact_secrets(docs, secrets.fit_markov(secrets.labelled_tokens(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids per document, and a digest of the text they decode to."""
    ensure_checkpoint_dir(spark)
    # Written in between, so that a task needs one Python worker at a time.
    encoded = bpe.encode_texts(docs, queries.word_bpe_file()).checkpoint()
    decoded = bpe.decode_ids(encoded, queries.word_bpe_file())
    return decoded.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


# Texts go to Python workers in batches of at most so many rows and bytes; workers
# keep the memory of their largest batch from one stage to the next.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Writers and readers of long texts hold a row group at a time.
FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the documents of ``base_dir`` that every stage keeps."""
    before = {name: spark.conf.get(name) for name in BATCH_LIMITS}
    try:
        for name, limit in BATCH_LIMITS.items():
            spark.conf.set(name, limit)
        return _run_stages(spark, base_dir)
    finally:
        for name, limit in before.items():
            spark.conf.set(name, limit)


def _run_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.options(**FILE_OPTIONS).parquet(path)
        docs = spark.read.parquet(path)
    return docs
