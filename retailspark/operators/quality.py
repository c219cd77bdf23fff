"""Data-quality audits over the raw tables: key statistics, dangling
references and contact cleanliness.

Each audit is one aggregate per table or link; the small per-link results are
stacked with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.columns import has_non_ascii, is_padded
from retailspark.sources.tables import TABLE_NAMES, Tables

# Foreign-key style links checked by the integrity report:
# (link name, child table, child column, parent table, parent column).
LINKS = (
    ("account_contacts.customer_id->accounts", "account_contacts", "customer_id", "accounts", "customer_id"),
    ("account_contacts.contact_id->contacts", "account_contacts", "contact_id", "contacts", "contact_id"),
    ("account_addresses.customer_id->accounts", "account_addresses", "customer_id", "accounts", "customer_id"),
    ("account_addresses.address_id->addresses", "account_addresses", "address_id", "addresses", "address_id"),
    ("addresses.province_id->provinces", "addresses", "province_id", "provinces", "province_id"),
    ("provinces.country_code->countries", "provinces", "country_code", "countries", "country_code"),
    ("tax_rates.province_id->provinces", "tax_rates", "province_id", "provinces", "province_id"),
    ("accounts.territory_id->territories", "accounts", "territory_id", "territories", "territory_id"),
    ("sales_orders.customer_id->accounts", "sales_orders", "customer_id", "accounts", "customer_id"),
    ("sales_orders.territory_id->territories", "sales_orders", "territory_id", "territories", "territory_id"),
)


def table_key_stats(name: str, df: DataFrame) -> DataFrame:
    """Row, distinct-row, NULL-key and repeated-key counts of one table.

    The first column is the table's key.  Distinct rows and distinct keys are
    counted by exact aggregation (shuffle on the row or key hash).
    """
    key = df.columns[0]
    totals = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("null_key_rows"),
        F.count_distinct(key).alias("_distinct_keys"),
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    return totals.select(
        F.lit(name).alias("table_name"),
        "row_count",
        distinct_rows.alias("distinct_rows"),
        "null_key_rows",
        (F.col("row_count") - F.col("null_key_rows") - F.col("_distinct_keys")).alias("repeated_key_rows"),
    )


def link_orphans(link: str, child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a value, those matching no parent, and distinct such values."""
    rows = child.select(F.col(child_col).alias("_value")).where(F.col("_value").isNotNull())
    values = rows.groupBy("_value").agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_col).alias("_value")).distinct().withColumn("_found", F.lit(True))
    matched = values.join(parents, "_value", "left")
    orphan = F.col("_found").isNull()
    return matched.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_values"),
    ).select(F.lit(link).alias("link"), "child_rows", "orphan_rows", "orphan_values")


def referential_integrity(t: Tables) -> DataFrame:
    """Dangling references for each link between the raw tables."""
    frames = [
        link_orphans(link, getattr(t, child), child_col, getattr(t, parent), parent_col)
        for link, child, child_col, parent, parent_col in LINKS
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def contact_quality(accounts: DataFrame, account_contacts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Completeness and cleanliness of linked contacts per account type as stored."""
    linked = (
        accounts.select("customer_id", "customer_type")
        .join(account_contacts.select("customer_id", "contact_id"), "customer_id")
        .join(contacts.select("contact_id", "title", "first_name", "last_name", "email"), "contact_id")
    )
    names_padded = F.coalesce(is_padded("first_name"), F.lit(False)) | F.coalesce(is_padded("last_name"), F.lit(False))
    names_non_ascii = F.coalesce(has_non_ascii("first_name"), F.lit(False)) | F.coalesce(
        has_non_ascii("last_name"), F.lit(False)
    )
    return linked.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("linked"),
        F.count(F.when(F.col("first_name").isNull(), F.lit(1))).alias("missing_first"),
        F.count(F.when(F.col("last_name").isNull(), F.lit(1))).alias("missing_last"),
        F.count(F.when(F.col("email").isNull(), F.lit(1))).alias("missing_email"),
        F.count(F.when(F.col("title") == F.lit(""), F.lit(1))).alias("empty_title"),
        F.count(F.when(names_padded, F.lit(1))).alias("padded_names"),
        F.count(F.when(names_non_ascii, F.lit(1))).alias("non_ascii_names"),
    )
