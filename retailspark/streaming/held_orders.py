"""Orders that wait for their customer's account.

Orders and accounts stream in side by side, and either may be far ahead.  What a
later batch needs is kept in tables, not in streaming state: the accounts seen so
far, and the orders that had no account when they arrived.  Each batch joins its
orders with all known accounts and, if it brings new accounts, those with the
waiting orders.  These are ordinary joins, so a customer with a large share of the
orders is split over tasks like in any other job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailspark.sources.tables import struct_of
from retailspark.streaming.jobs import start_query
from retailspark.streaming.tables import AppendTable

_ORDER_COLUMNS = ("order_id", "revision_number", "customer_id", "order_ts", "total_due", "modified_ts")
_ACCOUNT_COLUMNS = ("customer_id", "account_number", "customer_type", "territory_id")
ORDER_SCHEMA = T.StructType([struct_of("sales_orders")[name] for name in _ORDER_COLUMNS])
ACCOUNT_SCHEMA = T.StructType([struct_of("accounts")[name] for name in _ACCOUNT_COLUMNS])
RELEASED_SCHEMA = T.StructType(
    [
        *ORDER_SCHEMA.fields,
        T.StructField("account_number", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("home_territory_id", T.LongType()),
    ]
)

# What has been released once both streams have been read to the end.
RELEASED_ORDERS_SQL = """
SELECT o.order_id, o.revision_number, o.customer_id, o.order_ts, o.total_due, o.modified_ts,
       a.account_number, a.customer_type, a.territory_id AS home_territory_id
FROM sales_orders o
JOIN accounts a ON a.customer_id = o.customer_id
"""


def released_orders_table(out_dir: str) -> AppendTable:
    """Orders with their account data, each written once."""
    return AppendTable(f"{out_dir}/released_orders", RELEASED_SCHEMA)


def quarantined_orders_table(out_dir: str) -> AppendTable:
    """Orders without a customer id, which no account can release."""
    return AppendTable(f"{out_dir}/quarantined_orders", ORDER_SCHEMA)


def _accounts_table(out_dir: str) -> AppendTable:
    return AppendTable(f"{out_dir}/known_accounts", ACCOUNT_SCHEMA)


def _early_orders_table(out_dir: str) -> AppendTable:
    return AppendTable(f"{out_dir}/early_orders", ORDER_SCHEMA)


def _with_account(orders: DataFrame, accounts: DataFrame, how: str = "inner") -> DataFrame:
    known = accounts.withColumnRenamed("territory_id", "home_territory_id").withColumn("_known", F.lit(True))
    return orders.join(known, "customer_id", how)


def start_held_orders(
    spark: SparkSession,
    orders_dir: str,
    accounts_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Release each order with its account data once the account has arrived.

    Exact repeats of an order are released like any other row.  An account that
    arrives again changes nothing.  A batch that is run again after a stop
    rewrites its own part of every table from the same input.
    """
    early, accounts = _early_orders_table(out_dir), _accounts_table(out_dir)
    released, quarantined = released_orders_table(out_dir), quarantined_orders_table(out_dir)

    def stream(folder: str, table: str, columns: tuple[str, ...]) -> DataFrame:
        reader = spark.readStream.schema(struct_of(table))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(folder).select(F.struct(*columns).alias(table))

    both = stream(orders_dir, "sales_orders", _ORDER_COLUMNS).unionByName(
        stream(accounts_dir, "accounts", _ACCOUNT_COLUMNS), allowMissingColumns=True
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = batch.where("accounts is not null").select("accounts.*")
        known = accounts.read(session, before=batch_id)
        # Of copies with different values, the least one counts, so that a rerun picks the same.
        new = (
            arrived.groupBy("customer_id")
            .agg(F.min(F.struct(*_ACCOUNT_COLUMNS)).alias("_a"))
            .select("_a.*")
            .join(known, "customer_id", "left_anti")
            .persist()
        )
        orders = _with_account(
            batch.where("sales_orders is not null").select("sales_orders.*"), known.unionByName(new), "left"
        ).persist()
        try:
            ready = orders.where("_known")
            if not new.isEmpty():
                ready = ready.unionByName(_with_account(early.read(session, before=batch_id), new))
            released.write(ready, batch_id)
            quarantined.write(orders.where("customer_id is null"), batch_id)
            early.write(orders.where("_known is null and customer_id is not null"), batch_id)
            # Last, so that an order is seen as held until it has been released.
            accounts.write(new, batch_id)
        finally:
            orders.unpersist()
            new.unpersist()

    return start_query(both, f"{checkpoint_dir}/held_orders", sink, "append")


def read_held_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The orders whose account hasn't arrived yet."""
    known = _accounts_table(out_dir).read(spark).select("customer_id")
    return _early_orders_table(out_dir).read(spark).join(known, "customer_id", "left_anti").select(*_ORDER_COLUMNS)
