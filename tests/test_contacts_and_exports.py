"""Merged contacts, pseudonymized copies and anomaly scores."""

from __future__ import annotations

import hashlib
import hmac
import io
import uuid
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from retailspark.operators import contacts as N
from retailspark.operators.anomalies import order_anomaly_scores
from retailspark.operators.orders import current_orders
from retailspark.plans import jobs as J
from retailspark.sources.tables import TABLE_NAMES, load_tables
from tests.conftest import data_root

# A key made up for the test.
KEY = b"k3y for tests only, 0451"


@pytest.fixture
def database(spark):
    name = "t_" + uuid.uuid4().hex[:10]
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_no_contact_or_link_is_lost(spark, database):
    tables = load_tables(spark, f"{data_root()}/odd")
    people = J.merge_duplicate_contacts(tables, database)
    links = spark.table(f"{database}.merged_account_contacts")
    assert people.agg(F.sum("merged_contacts")).first()[0] == tables.contacts.count() > people.count()
    assert links.columns == tables.account_contacts.columns and links.count() == tables.account_contacts.count()
    known = tables.account_contacts.join(tables.contacts, "contact_id", "left_semi").count()
    assert people.agg(F.sum("account_count")).first()[0] == known == links.join(people, "contact_id").count()


def test_person_key_trims_unicode_spaces(spark):
    # Made-up emails padded in several ways.
    emails = ["  Ana@Shop.example\n", "ana@shop.example", "　", "", None]
    rows = spark.createDataFrame([(e,) for e in emails], "email string")
    assert [r[0] for r in rows.select(N.person_key()).collect()] == ["ana@shop.example"] * 2 + [None] * 3


def test_export_keeps_joins_and_totals_and_hides_the_key(spark, database):
    tables = load_tables(spark, f"{data_root()}/odd")
    orders = J.pseudonymized_export(tables, KEY, database)
    copies = {name: spark.table(f"{database}.{name}") for name in TABLE_NAMES}
    for name, copy in copies.items():
        assert copy.count() == getattr(tables, name).count(), name
    by_type = [
        accounts.join(feed, key).groupBy("customer_type").agg(F.count(F.lit(1)), F.sum("total_due"), F.count_distinct(key))
        for accounts, feed, key in (
            (tables.accounts, tables.sales_orders, "customer_id"),
            (copies["accounts"], orders, "customer_token"),
        )
    ]
    assert sorted(map(tuple, by_type[0].collect()), key=repr) == sorted(map(tuple, by_type[1].collect()), key=repr)
    assert orders.where("customer_token is null").count() == tables.sales_orders.where("customer_id is null").count()
    some_id = tables.accounts.first().customer_id
    token = hmac.new(KEY, f"customer_id:{some_id}".encode(), hashlib.sha256).hexdigest()[:32]
    assert copies["accounts"].where(F.col("customer_token") == token).count() == 1


def test_plans_do_not_show_the_key(spark):
    tables = load_tables(spark, f"{data_root()}/sf0.001")
    copy = J.P.pseudonymized(tables, KEY)["accounts"]
    copy.count()
    with redirect_stdout(io.StringIO()) as shown:
        copy.explain("extended")
        copy.explain("codegen")
    inner = bytes(b ^ 0x36 for b in KEY)
    for secret in (KEY, inner, bytes(b ^ 0x5C for b in KEY)):
        for form in (secret.hex(), secret.hex().upper(), secret.decode("latin-1"), " ".join(f"{b:02X}" for b in secret)):
            assert form not in shown.getvalue()


def test_entry_errors_score_highest(spark):
    orders = load_tables(spark, f"{data_root()}/sf0.001", ("sales_orders",)).sales_orders
    scores = order_anomaly_scores(orders.unionByName(orders))
    rows = {r.order_id: r for r in scores.collect()}
    assert len(rows) == current_orders(orders).where("total_due is not null").count()
    assert all(0 <= r.anomaly_score < 1 for r in rows.values())
    by_customer: dict = {}
    for r in rows.values():
        by_customer.setdefault(r.customer_id, []).append(r.total_due)
    middle = sorted(r.total_due for r in rows.values())[len(rows) // 2]
    high = [i for i, r in rows.items() if r.total_due >= max(middle, *sorted(by_customer[r.customer_id])[len(by_customer[r.customer_id]) // 2 :][:1])]
    singles = [i for i in high if len(by_customer[rows[i].customer_id]) == 1][:2]
    for wrong in [high[0], high[-1], *singles]:
        changed = orders.withColumn(
            "total_due", F.when(F.col("order_id") == wrong, F.col("total_due") * 1000).otherwise(F.col("total_due")).cast("decimal(19,4)")
        )
        ranked = [r.order_id for r in order_anomaly_scores(changed).orderBy(F.col("anomaly_score").desc()).limit(len(rows) // 100).collect()]
        assert wrong in ranked
