"""Jobs that write: raw-table loading, report tables, partitioned exports and
the day-by-day order merge.

Tables are Parquet folders registered in the session catalog.  Each table's
data sits at a fixed location (by default where the warehouse would keep a
managed table of that name), so a rerun in a new session overwrites it
instead of failing on a leftover folder, and nothing is ever appended twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.operators import contacts as N
from retailspark.operators import customers as C
from retailspark.operators import erasure as E
from retailspark.operators import history as H
from retailspark.operators import orders as O
from retailspark.operators import pseudonyms as P
from retailspark.operators import warehouse as W
from retailspark.plans import reports as R
from retailspark.operators.quality import table_key_stats
from retailspark.sources.keyed import KeyedTable
from retailspark.sources.tables import TABLE_NAMES, Tables, load_tables, struct_of

RAW_DATABASE = "retail_raw"
REPORT_DATABASE = "retail_reports"
WAREHOUSE_DATABASE = "retail_warehouse"
EXPORT_DATABASE = "retail_export"
RETAINED_DATABASE = "retail_retained"

# The eight customer and sales reports run by the report suite, in order.
REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "top_customers": R.top_customers,
    "top_lapsed_customers": R.top_lapsed_customers,
    "customer_activity": R.customer_activity,
    "valuable_active_customers": R.valuable_active_customers,
    "monthly_sales_report": R.monthly_sales_report,
    "cumulative_sales_report": R.cumulative_sales_report,
    "ranked_sales_report": R.ranked_sales_report,
    "sales_tax_report": R.sales_tax_report,
}


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, database: str, table: str, root: str | None = None) -> str:
    """Where the data of ``database.table`` is kept."""
    base = root.rstrip("/") if root else _warehouse(spark)
    return f"{base}/{database}.db/{table}"


def write_table(
    df: DataFrame,
    database: str,
    table: str,
    root: str | None = None,
    partition_by: tuple[str, ...] = (),
    managed: bool = False,
) -> str:
    """Overwrite ``database.table`` with ``df``; returns the qualified name.

    The table is managed unless ``root`` names another place for its data.  A
    session without a metastore starts with an empty catalog over a warehouse
    that still holds earlier data.  The table then overwrites its old folder in
    place, as an external one; with ``managed`` it stays managed, and the
    database moves to a fresh folder, since only Spark's catalog may clear the
    old one.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if not root:
        try:
            writer.saveAsTable(name)
            return name
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
    if managed and not root:
        fresh = f"{_warehouse(spark)}/{database}.db/{uuid.uuid4()}"
        spark.sql(f"ALTER DATABASE `{database}` SET LOCATION '{fresh}'")
        writer.saveAsTable(name)
        return name
    writer.option("path", table_location(spark, database, table, root)).saveAsTable(name)
    return name


def write_report(df: DataFrame, table: str, database: str = REPORT_DATABASE, root: str | None = None) -> str:
    """Write an ordered report as a table (a rerun replaces it).

    The written files follow the report's sort; readers that need the order
    sort again on the same keys.
    """
    return write_table(df, database, table, root)


def published(df: DataFrame, table: str, *order: Column, database: str = REPORT_DATABASE) -> DataFrame:
    """Write ``df`` as a table and return what it then holds, in ``order``."""
    written = df.sparkSession.table(write_table(df, database, table))
    return written.orderBy(*order) if order else written


def validated_orders(tables: Tables, database: str = REPORT_DATABASE) -> DataFrame:
    """Write the order rows that pass every rule to ``clean_orders`` and the
    others, with their reason, to ``quarantined_orders``; returns the latter."""
    inputs = (tables.sales_orders, tables.accounts, tables.territories)
    write_table(O.accepted_orders(*inputs), database, "clean_orders")
    return published(O.quarantined_orders(*inputs), "quarantined_orders", database=database)


# --- raw tables --------------------------------------------------------------------


def load_raw_tables(
    spark: SparkSession, base_dir: str, database: str = RAW_DATABASE, root: str | None = None
) -> DataFrame:
    """Load the ten raw tables with their declared schemas, write each as a
    table, and report row and key counts of what was written.

    Every table is checked before any is written, so a missing column or a
    type mismatch fails the job without partial output.
    """
    tables = load_tables(spark, base_dir)
    names = {name: write_table(getattr(tables, name), database, name, root, managed=True) for name in TABLE_NAMES}
    frames = [table_key_stats(name, spark.table(names[name])) for name in TABLE_NAMES]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# --- sales warehouse ----------------------------------------------------------------


def sales_star_schema(tables: Tables, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Write the order facts and their customer, address, territory and date
    dimensions as five tables; returns the facts with NULL for unknown keys.

    In the written facts those keys name the unknown member, so that an inner
    join with all dimensions keeps every order once.
    """
    keys = ("customer_id", "address_id", "territory_id")
    facts = W.order_facts(tables).withColumns({k: F.coalesce(k, F.lit(W.UNKNOWN).cast("long")) for k in keys})
    written = facts.sparkSession.table(write_table(facts, database, "fact_orders"))
    dimensions = {
        "dim_customer": W.with_unknown(tables.accounts, "customer_id"),
        "dim_address": W.with_unknown(W.usable_addresses(tables.addresses, tables.provinces, tables.countries), "address_id"),
        "dim_territory": W.with_unknown(tables.territories, "territory_id"),
        "dim_date": W.calendar(F.min("order_date"), F.max("order_date"), written),
    }
    for name, members in dimensions.items():
        write_table(members, database, name)
    return written.withColumns({k: F.nullif(k, F.lit(W.UNKNOWN).cast("long")) for k in keys})


def customer_monthly_snapshots(tables: Tables, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Write the month-end history of all customers, one partition per month, and return it."""
    history = H.customer_monthly_snapshots(tables.sales_orders)
    # Rebalancing gives each month few files and splits the large ones.
    name = write_table(history.hint("rebalance", "month"), database, "customer_monthly_snapshots", partition_by=("month",))
    return history.sparkSession.table(name).select(*history.columns)


def repaired_order_feed(tables: Tables, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Write the order feed with repaired territories, which every sales report
    can read in place of ``sales_orders``; returns where each territory comes from."""
    repaired = published(W.repaired_territories(tables), "sales_orders_with_territory", database=database)
    return repaired.select(
        "order_id", "revision_number", "customer_id", "order_ts", "total_due", "stored_territory_id", "territory_id", "territory_source"
    )


# --- contacts and exports -------------------------------------------------------------


def merge_duplicate_contacts(tables: Tables, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Write one contact per person and the account links that point at them; returns the contacts."""
    people = published(N.merged_contacts(tables.contacts, tables.account_contacts), "merged_contacts", database=database)
    write_table(N.merged_links(tables.account_contacts, tables.contacts, people), database, "merged_account_contacts")
    return people


# Keeps white space, quotes, line breaks and microseconds as they are.
_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def winback_mailing_list(tables: Tables, out_dir: str) -> DataFrame:
    """Write the lapsed customers who accept promotions as CSV files; returns what these hold."""
    people = N.lapsed_subscribers(tables.contacts, tables.account_contacts, tables.sales_orders)
    people.write.mode("overwrite").options(**_CSV).csv(out_dir)
    return people.sparkSession.read.schema(people.schema).options(**_CSV).csv(out_dir)


def erase_expired_customers(tables: Tables, database: str = RETAINED_DATABASE) -> DataFrame:
    """Write the tables without the personal data of expired customers, and the log
    of deleted rows, which is returned.  The input tables stay as they are."""
    remaining, log = E.without_expired(tables)
    for name, rows in remaining.items():
        write_table(rows, database, name)
    return published(log, "deletion_log", database=database)


def pseudonymized_export(tables: Tables, key: bytes, database: str = EXPORT_DATABASE) -> DataFrame:
    """Write copies of all ten tables that name no person; returns that of the order feed.

    The same key gives the same tokens in every run.  It is part of no table,
    plan or log.
    """
    written = {name: write_table(copy, database, name) for name, copy in P.pseudonymized(tables, key).items()}
    return tables.sales_orders.sparkSession.table(written["sales_orders"])


# --- report suite ------------------------------------------------------------------


def report_suite_run(
    spark: SparkSession, base_dir: str, database: str = REPORT_DATABASE, root: str | None = None
) -> DataFrame:
    """Build the eight reports from the raw tables and write each to its own
    table; returns the row count of every written report.

    All inputs are loaded and checked before the first write.  The order feed
    is summed up once per customer and once per month, for all reports.  Each
    report overwrites its table, so a rerun after a stop leaves no duplicates.
    """
    tables = R.with_totals(load_tables(spark, base_dir))
    written = {name: write_report(build(tables), name, database, root) for name, build in REPORTS.items()}
    frames = [
        spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name, table in written.items()
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# --- partitioned export --------------------------------------------------------------

EXPORT_SCHEMA = (
    "month date, region string, order_count bigint, customer_count bigint, salesperson_count bigint, "
    "total_with_tax bigint, year int, country_code string"
)


def export_monthly_sales(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Write the monthly sales report into ``year=/country_code=`` folders and
    return what reading the folders written in this run gives.

    Dynamic partition overwrite replaces only the partitions present in this
    run; a NULL country goes to Spark's default partition and reads back NULL.
    """
    monthly = R.monthly_sales_report(tables).withColumn("year", F.year("month"))
    (
        monthly.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "country_code")
        .parquet(out_dir)
    )
    # Folders of earlier runs stay on disk but are no part of this run's result.
    own = monthly.select(F.col("year").alias("_year"), F.col("country_code").alias("_country")).distinct()
    back = spark.read.schema(EXPORT_SCHEMA).parquet(out_dir)
    same = (F.col("year") == F.col("_year")) & F.col("country_code").eqNullSafe(F.col("_country"))
    return back.join(own, same, "left_semi").select(
        "year",
        "month",
        "country_code",
        "region",
        "order_count",
        "customer_count",
        "salesperson_count",
        "total_with_tax",
    )


def default_output(spark: SparkSession, job: str, base_dir: str) -> str:
    """A fixed output folder under the warehouse for ``job`` over ``base_dir``."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{_warehouse(spark)}/retailspark_jobs/{job}/{tag}"


# --- day-by-day order merge -------------------------------------------------------------

_COMMIT_SCHEMA = "batch_date date, rows long, digest string, number long"


def orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current orders under ``path``: one row per order id, its highest revision."""
    return KeyedTable(spark, path, struct_of("sales_orders"), ("order_id",), "revision_number")


def current_sales_orders(orders: DataFrame, path: str) -> DataFrame:
    """Merge the feed into the orders table under ``path`` and return that table.

    Orders that the feed no longer holds stay.
    """
    table = orders_table(orders.sparkSession, path)
    table.merge(orders)
    return table.read()


def customer_sales_current(orders: DataFrame, orders_path: str, path: str) -> DataFrame:
    """Merge the feed into the current orders, and the sales of the customers
    these now have into the table under ``path``; returns the latter.

    Only customers whose figures changed are written.  One whose orders all
    went to others by a revision is stored with no orders and not returned.
    """
    sales = C.customer_sales(current_sales_orders(orders, orders_path))
    table = KeyedTable(orders.sparkSession, path, sales.schema, ("customer_id",))
    gone = table.read().where("order_count > 0").alias("stored").join(
        sales.select(F.col("customer_id").alias("_id")), F.col("customer_id").eqNullSafe(F.col("_id")), "left_anti"
    )
    emptied = gone.select(
        "customer_id",
        F.lit(0).cast("long").alias("order_count"),
        *(F.lit(None).cast(sales.schema[c].dataType).alias(c) for c in sales.columns[2:]),
    )
    table.merge(sales.unionByName(emptied))
    return table.read().where("order_count > 0")


class OrderBatchMerge:
    """Applies the order feed to a current orders table one modification day
    at a time, resumably.

    ``state_dir`` holds the table and ``commits/``, with one row per applied
    day: the number and an order-independent hash of its rows, appended after
    the table has them.  ``run`` applies every day whose rows differ from its
    last commit: new days, days that gained late rows, and days whose input was
    replaced or removed.  A repeat, or a stop between merging and committing,
    changes nothing.  Up to ``days_per_job`` days are merged at once.
    """

    def __init__(self, spark: SparkSession, orders: DataFrame, state_dir: str, days_per_job: int = 366):
        self.spark = spark
        self.orders = orders
        self.table = orders_table(spark, f"{state_dir.rstrip('/')}/orders")
        self.days_per_job = days_per_job
        self._commits_dir = f"{state_dir.rstrip('/')}/commits"

    def _commits(self) -> dict:
        """Row count and hash of each day at its last commit."""
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits_dir)
            last = log.groupBy("batch_date").agg(F.max_by(F.struct("rows", "digest"), "number").alias("last"))
            return {r[0]: tuple(r["last"]) for r in last.collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}

    def committed_days(self) -> list:
        """The applied days that have rows, ascending."""
        return sorted(day for day, (rows, _) in self._commits().items() if rows)

    def _feed(self) -> dict:
        """Row count and hash of each modification day of the feed."""
        day = F.to_date("modified_ts").alias("batch_date")
        digest = F.sum(F.xxhash64(*self.orders.columns).cast("decimal(38,0)")).cast("string")
        days = self.orders.where("modified_ts is not null").groupBy(day)
        return {r[0]: (r[1], r[2]) for r in days.agg(F.count(F.lit(1)), digest).collect()}

    def feed_days(self) -> list:
        """The modification days of the feed, ascending (one value per day)."""
        return sorted(self._feed())

    @staticmethod
    def _of_days(orders: DataFrame, days: list) -> DataFrame:
        # The range on the column itself reaches the scan.
        first, after = min(days), max(days) + dt.timedelta(days=1)
        within = (F.col("modified_ts") >= F.lit(str(first))) & (F.col("modified_ts") < F.lit(str(after)))
        return orders.where(within & F.to_date("modified_ts").isin(days))

    def _lost_rows(self, days: list) -> bool:
        """Whether the table holds rows of ``days`` that the feed lacks by now."""
        stored, feed = (
            self._of_days(df, days).select("order_id", F.xxhash64(*self.table.schema.names).alias("digest"))
            for df in (self.table.read(), self.orders)
        )
        return not stored.join(feed, ["order_id", "digest"], "left_anti").isEmpty()

    def apply(self, days: list, feed: dict | None = None, fold: bool = True) -> None:
        """Merge the rows of ``days`` and then record them as committed."""
        if not days:
            return
        feed = feed or self._feed()
        done = self.committed_days()
        again = sorted(set(done) & set(days))
        if again and self._lost_rows(again):
            # An order may have to go back to an earlier revision, which only the feed knows.
            self.table.replace(self._of_days(self.orders, sorted({*done, *days})))
        else:
            self.table.merge(self._of_days(self.orders, days), fold)
        number = time.time_ns()
        commits = [(day, *feed.get(day, (0, "0")), number) for day in days]
        self.spark.createDataFrame(commits, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._commits_dir)

    def run(self, max_jobs: int | None = None) -> int:
        """Apply every changed day in ascending order; returns the number of
        days applied.  ``max_jobs`` stops early (as a stop would)."""
        done, feed = self._commits(), self._feed()
        pending = sorted(d for d in done.keys() | feed.keys() if done.get(d, (0, "0")) != feed.get(d, (0, "0")))
        starts = range(0, len(pending), self.days_per_job)[:max_jobs]
        for start in starts:
            self.apply(pending[start : start + self.days_per_job], feed, fold=False)
        # Merges need only keys and revisions of the table, so one new snapshot serves them all.
        self.table.fold()
        return min(len(pending), len(starts) * self.days_per_job)

    def current(self) -> DataFrame:
        """The current orders over the applied days."""
        return self.table.read()


def merge_order_batches(spark: SparkSession, tables: Tables, state_dir: str, days_per_job: int = 366) -> DataFrame:
    """Run the day-by-day merge of the feed into ``state_dir`` and return the
    current orders table."""
    merge = OrderBatchMerge(spark, tables.sales_orders, state_dir, days_per_job)
    merge.run()
    return merge.current()


__all__ = [
    "EXPORT_SCHEMA",
    "OrderBatchMerge",
    "RAW_DATABASE",
    "REPORTS",
    "REPORT_DATABASE",
    "default_output",
    "erase_expired_customers",
    "export_monthly_sales",
    "load_raw_tables",
    "merge_order_batches",
    "WAREHOUSE_DATABASE",
    "current_sales_orders",
    "customer_monthly_snapshots",
    "customer_sales_current",
    "merge_duplicate_contacts",
    "orders_table",
    "pseudonymized_export",
    "published",
    "repaired_order_feed",
    "sales_star_schema",
    "report_suite_run",
    "table_location",
    "validated_orders",
    "write_report",
    "winback_mailing_list",
    "write_table",
]
