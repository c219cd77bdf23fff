"""Copies of the raw tables that name no person, with ids replaced by tokens.

A token is a keyed hash (HMAC-SHA-256) of an id and its kind, so equal ids have
equal tokens in all tables and runs, and nobody without the key can tell which.
The key reaches the executors as the value of a scalar subquery: plans, logs and
event files show the subquery, never its value.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.sources.tables import TABLE_NAMES, Tables

# Ids that point to a person or their home, and the column that takes their place.
TOKENS = {"customer_id": "customer_token", "contact_id": "contact_token", "address_id": "address_token"}
PERSONAL = {
    "accounts": ("account_number",),
    "contacts": ("title", "first_name", "middle_name", "last_name", "email", "phone"),
    "addresses": ("address_line1", "address_line2", "postal_code"),
    "sales_orders": ("purchase_order_number", "comment"),
}
TOKEN_DIGITS = 32
_BLOCK = 64


class Tokenizer:
    """Makes tokens with one secret key."""

    def __init__(self, spark: SparkSession, key: bytes):
        if not key:
            raise ValueError("the key must not be empty")
        padded = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
        pads = [bytearray(b ^ mask for b in padded) for mask in (0x36, 0x5C)]
        # Rows of an RDD, unlike those of a local relation, are no part of a plan.
        rows = spark.sparkContext.parallelize([pads], 1)
        self._pads = spark.createDataFrame(rows, "inner binary, outer binary")

    def token(self, column: str) -> Column:
        """The token of an id column; NULL for NULL."""
        inner, outer = (self._pads.select(side).scalar() for side in ("inner", "outer"))
        message = F.concat(F.lit(f"{column}:"), F.col(column).cast("string")).cast("binary")
        hashed = F.unhex(F.sha2(F.concat(inner, message), 256))
        return F.substring(F.sha2(F.concat(outer, hashed), 256), 1, TOKEN_DIGITS)


def pseudonymized(tables: Tables, key: bytes) -> dict[str, DataFrame]:
    """All ten tables by name, row for row, without personal columns and with
    tokens for the ids of customers, contacts and addresses."""
    tokenizer = Tokenizer(tables.sales_orders.sparkSession, key)

    def copy(name: str) -> DataFrame:
        table = getattr(tables, name)
        kept = [c for c in table.columns if c not in PERSONAL.get(name, ())]
        return table.select(*(tokenizer.token(c).alias(TOKENS[c]) if c in TOKENS else F.col(c) for c in kept))

    return {name: copy(name) for name in TABLE_NAMES}
