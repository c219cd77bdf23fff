"""Keys of document rows, for stages that drop some of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_col: str, text_md5: str | Column) -> Column:
    """Equal for rows of equal id and text, NULL included."""
    return F.concat_ws(":", F.col(id_col).cast("string"), text_md5)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the key of each row, in a column whose name ``docs`` lacks."""
    name, taken = "_row", {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return docs.withColumn(name, row_key("doc_id", F.md5("text"))), name
