"""Idempotent micro-batch sinks on plain Parquet folders.

Each micro-batch writes into its own ``_batch=N`` partition with dynamic
partition overwrite.  Structured Streaming replays a failed batch with the
same batch id and the same input, so the replay rewrites the same partition
and never duplicates rows.

``UpsertTable`` keeps a keyed table: a batch writes only the rows that
changed, and readers take the winning row per key across batches (merge on
read).  ``AppendTable`` keeps every row written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


def _write_batch(df: DataFrame, path: str, batch_id: int, parts: Sequence[str] = ()) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts, BATCH)
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


class AppendTable:
    """Rows appended once per micro-batch; a replayed batch replaces itself.

    Readers that filter on the columns ``parts`` open only the folders they need.
    """

    def __init__(self, path: str, schema: T.StructType, parts: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.schema = schema
        self.parts = tuple(parts)

    def write(self, df: DataFrame, batch_id: int) -> None:
        _write_batch(df.select(*self.schema.fieldNames()), self.path, batch_id, self.parts)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows written, or those of the micro-batches ``before`` one."""
        rows = _read_batches(spark, self.path, self.schema)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        return (rows if before is None else rows.where(F.col(BATCH) < before)).drop(BATCH)


class UpsertTable:
    """A keyed table maintained by upserts from micro-batches.

    ``wins`` orders the candidate rows of one key, best first; by default the
    row of the latest batch wins.  A rule such as "highest revision, then
    latest batch" makes stale rows arriving later lose.
    """

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str], wins: Sequence[Column] | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.wins = tuple(wins or ())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        _write_batch(df.select(*self.schema.fieldNames()), self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        rows = _read_batches(spark, self.path, self.schema)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        best = Window.partitionBy(*self.keys).orderBy(*self.wins, F.col(BATCH).desc())
        return (
            rows.withColumn("_pick", F.row_number().over(best))
            .where(F.col("_pick") == 1)
            .select(*self.schema.fieldNames())
        )


class OverwriteTable:
    """A table replaced as a whole by every micro-batch.

    Each batch writes its own version; readers take the newest complete one.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        _write_batch(df.select(*self.schema.fieldNames()), self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        rows = _read_batches(spark, self.path, self.schema)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        latest = rows.agg(F.max(BATCH)).scalar()
        return rows.where(F.col(BATCH) == latest).drop(BATCH)
