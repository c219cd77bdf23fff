"""Keyed tables on plain Parquet folders, kept current by merging batches.

A version of the table names the folders that make it up: a snapshot with one
row per key, and the rows that later batches changed.  Readers take the newest
version, so a merge shows at once or not at all.  When the changes have grown
to a share of the snapshot, they are folded into a new one; reading therefore
costs as much as the table is large, however long its history.

Folders that no version needs any more stay on disk, as earlier readers may
still use them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSIONS = "number long, parts array<struct<folder: string, rows: long>>"
_WRITTEN = "_written"


class KeyedTable:
    """One row per ``keys`` (NULL is a key like any other).

    A row replaces the stored one only with a higher ``revision``; without that
    column, whenever any value differs.  One job at a time may write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: Sequence[str],
        revision: str | None = None,
        fold_at: float = 0.2,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.revision = revision
        self.fold_at = fold_at

    def parts(self) -> list[tuple[str, int]]:
        """Folder and row count of the snapshot and of each later batch."""
        try:
            versions = self.spark.read.schema(_VERSIONS).parquet(f"{self.path}/versions")
            newest = versions.agg(F.max_by("parts", "number")).head()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return [tuple(part) for part in newest or ()]

    def read(self) -> DataFrame:
        """The table as of its newest version."""
        return self._rows(self.parts())

    def merge(self, batch: DataFrame, fold: bool = True) -> int:
        """Insert the new keys of ``batch`` and replace the rows it supersedes;
        returns how many rows changed.  Merging a batch again changes none.

        Of several merges in a row, only the last needs to ``fold``.
        """
        parts = self.parts()
        batch = batch.select(*self.schema.names).withColumn(_WRITTEN, F.lit(0))
        if self.revision:
            if parts:
                # Stored versions win ties.  They take part with key and revision only, in the batch's own shuffle.
                versions = self._versions(parts).select(*self.keys, self.revision, _WRITTEN)
                batch = batch.unionByName(versions, allowMissingColumns=True)
            batch = self._newest(batch).where(F.col(_WRITTEN) == 0)
        else:
            batch = self._newest(batch)
            if parts:
                batch = self._changed(batch, self._rows(parts))
        part = self._write(batch)
        if not part[1]:
            return 0
        parts.append(part)
        self._publish(self._folded(parts) if fold else parts)
        return part[1]

    def fold(self) -> None:
        """Write a new snapshot if the changes have grown to a share of the old one."""
        parts = self.parts()
        folded = self._folded(parts)
        if folded != parts:
            self._publish(folded)

    def _folded(self, parts: list[tuple[str, int]]) -> list[tuple[str, int]]:
        grown = parts and sum(rows for _, rows in parts[1:]) > self.fold_at * parts[0][1]
        return [self._write(self._rows(parts))] if grown else parts

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        rows = rows.select(*self.schema.names).withColumn(_WRITTEN, F.lit(0))
        self._publish([self._write(self._newest(rows))])

    def _changed(self, batch: DataFrame, stored: DataFrame) -> DataFrame:
        """The rows of ``batch`` that are new or differ from the stored ones."""
        values = F.struct(*(c for c in self.schema.names if c not in self.keys))
        stored = stored.select(*(F.col(k).alias(f"_key_{k}") for k in self.keys), values.alias("_stored"))
        same_key = F.lit(True)
        for key in self.keys:
            same_key &= F.col(key).eqNullSafe(F.col(f"_key_{key}"))
        return batch.join(stored, same_key, "left").where(F.col("_stored").isNull() | ~values.eqNullSafe(F.col("_stored")))

    def _versions(self, parts: list[tuple[str, int]]) -> DataFrame:
        """All rows of ``parts``, replaced ones too."""
        stored = T.StructType([*self.schema.fields, T.StructField(_WRITTEN, T.LongType())])
        return self.spark.read.schema(stored).parquet(*(f"{self.path}/data/{folder}" for folder, _ in parts))

    def _rows(self, parts: list[tuple[str, int]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self._versions(parts)
        return (rows if len(parts) == 1 else self._newest(rows)).select(*self.schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        order = [self.revision] * bool(self.revision) + [_WRITTEN]
        best = Window.partitionBy(*self.keys).orderBy(*(F.col(c).desc() for c in order))
        return rows.withColumn("_pick", F.row_number().over(best)).where("_pick = 1").drop("_pick")

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        folder = str(uuid.uuid4())
        path = f"{self.path}/data/{folder}"
        rows.select(*self.schema.names, F.lit(time.time_ns()).alias(_WRITTEN)).write.parquet(path)
        return folder, self.spark.read.schema(self.schema).parquet(path).count()

    def _publish(self, parts: list[tuple[str, int]]) -> None:
        # A single file, which readers see whole or not at all.
        version = self.spark.createDataFrame([(time.time_ns(), parts)], _VERSIONS).coalesce(1)
        version.write.mode("append").parquet(f"{self.path}/versions")
