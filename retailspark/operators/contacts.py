"""One record per person from contacts entered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailspark.functions.columns import addressing_title, days_after
from retailspark.operators.customers import as_of_value

# White space at either end, Unicode's included.
_ENDS = r"(?U)^\s+|\s+\z"
KEPT_FROM_NEWEST = ("title", "first_name", "middle_name", "last_name", "phone")


def _bare(text: str) -> Column:
    """The trimmed text; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(text, _ENDS, ""), F.lit(""))


def person_key(email: str = "email") -> Column:
    """What contacts of one person share: the trimmed, lower-case email.  NULL without one."""
    return F.lower(_bare(email))


def _grouped(contacts: DataFrame) -> DataFrame:
    # A contact without an email is a person of its own.
    alone = F.when(F.col("_email").isNull(), F.col("contact_id"))
    return contacts.withColumn("_email", person_key()).withColumn("_alone", alone)


def persons(contacts: DataFrame) -> DataFrame:
    """``contact_id`` and ``person``, a text that all contacts of one person share."""
    person = F.coalesce(F.concat(F.lit("email "), "_email"), F.concat(F.lit("contact "), F.col("_alone").cast("string")))
    return _grouped(contacts.select("contact_id", "email")).select("contact_id", person.alias("person"))


def merged_contacts(contacts: DataFrame, account_contacts: DataFrame) -> DataFrame:
    """One row per person, under the smallest of their contact ids.

    Names, title and phone each come from the person's newest contact that has
    one, ``email_promotion`` from the newest of all.  ``account_count`` counts
    the account links that name any of the contacts.  Everything is a maximum or
    a sum, so contacts that share an email are combined before the shuffle.
    """
    links = account_contacts.groupBy("contact_id").agg(F.count(F.lit(1)).alias("_links"))
    age = F.struct("modified_ts", "contact_id")
    newest = [F.max_by(c, F.when(_bare(c).isNotNull(), age)).alias(c) for c in KEPT_FROM_NEWEST]
    return (
        _grouped(contacts.join(links, "contact_id", "left"))
        .groupBy("_email", "_alone")
        .agg(
            F.min("contact_id").alias("contact_id"),
            *newest,
            F.max_by("email_promotion", age).alias("email_promotion"),
            F.count(F.lit(1)).alias("merged_contacts"),
            F.coalesce(F.sum("_links"), F.lit(0)).cast("bigint").alias("account_count"),
        )
        .select(
            "contact_id",
            "title",
            "first_name",
            "middle_name",
            "last_name",
            F.col("_email").alias("email"),
            "phone",
            "email_promotion",
            "merged_contacts",
            "account_count",
        )
    )


def merged_links(account_contacts: DataFrame, contacts: DataFrame, people: DataFrame) -> DataFrame:
    """``account_contacts`` with each contact id replaced by that of the person's
    row in ``people``; ids of no contact stay as they are."""
    # Only contacts that gave way to another one change a link.
    kept = people.where("merged_contacts > 1").select(F.col("email").alias("_email"), F.col("contact_id").alias("_kept"))
    moved = (
        _grouped(contacts.select("contact_id", "email"))
        .join(kept, "_email")
        .where("contact_id != _kept")
        .select("contact_id", "_kept")
    )
    return account_contacts.join(moved, "contact_id", "left").select(
        *(F.coalesce("_kept", "contact_id").alias(c) if c == "contact_id" else c for c in account_contacts.columns)
    )


def lapsed_subscribers(contacts: DataFrame, account_contacts: DataFrame, orders: DataFrame, days: int = 365) -> DataFrame:
    """Persons who accept promotions, have an email and ordered last more than
    ``days`` x 24 hours before the newest order, with salutation and past sales.

    Orders through any account of any of a person's contacts count.  They are
    summed up per customer before the persons are looked up.
    """
    people = merged_contacts(contacts, account_contacts)
    links = merged_links(account_contacts, contacts, people).select("contact_id", "customer_id").distinct()
    sales = orders.groupBy("customer_id").agg(F.sum("total_due").alias("total"), F.max("order_ts").alias("last"))
    past = (
        links.join(sales, "customer_id")
        .groupBy("contact_id")
        .agg(F.max("last").alias("last_order_ts"), F.round(F.sum("total"), 3).cast("decimal(38,3)").alias("total_with_tax"))
        .where(days_after("last_order_ts", days) < as_of_value(orders))
    )
    return (
        people.where("email is not null and email_promotion > 0")
        .join(past, "contact_id")
        .select("contact_id", "email", addressing_title().alias("salutation"), "last_order_ts", "total_with_tax")
    )
