"""Connected components against a brute-force union-find."""

from __future__ import annotations

import re

import duckdb
import pytest

from retailspark.operators import graph as G
from retailspark.plans import queries as Q
from tests.conftest import data_root


def union_find(edges, nodes=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in nodes:
        find(n)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def expected_households(base):
    rows = duckdb.sql(
        f"SELECT customer_id, address_id FROM read_parquet('{base}/account_addresses.parquet') "
        "WHERE customer_id IS NOT NULL AND address_id IS NOT NULL"
    ).fetchall()
    by_address = {}
    for customer, address in rows:
        by_address.setdefault(address, []).append(customer)
    edges = [(members[0], m) for members in by_address.values() for m in members[1:]]
    return union_find(edges)


def expected_contact_clusters(base):
    rows = duckdb.sql(f"SELECT contact_id, email, phone FROM read_parquet('{base}/contacts.parquet')").fetchall()
    keys = {}
    for contact, email, phone in rows:
        if email is not None:
            e = re.sub(r"^\s+|\s+$", "", email).lower()
            if e:
                keys.setdefault(("e", e), []).append(contact)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 7:
                keys.setdefault(("p", digits), []).append(contact)
    edges = [(members[0], m) for members in keys.values() for m in members[1:]]
    return union_find(edges)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_households_match_union_find(spark, dataset):
    base = f"{data_root()}/{dataset}"
    got = {r.customer_id: (r.household_id, r.household_size) for r in Q.shared_address_households(spark, base).collect()}
    assert got == expected_households(base)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_contact_clusters_match_union_find(spark, dataset):
    base = f"{data_root()}/{dataset}"
    got = {r.contact_id: (r.cluster_id, r.cluster_size) for r in Q.duplicate_contact_clusters(spark, base).collect()}
    assert got == expected_contact_clusters(base)


def test_long_chain_and_hub_converge(spark):
    # A 300-node path (shuffled ids) plus a hub group and isolated pairs.
    import random

    rng = random.Random(3)
    ids = list(range(1000, 1300))
    rng.shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)]
    edges += [(5, n) for n in range(6, 200)]
    edges += [(9000, 9001), (9002, 9001), (9003, 9003)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in G.connected_components(df).collect()}
    want = union_find(edges)
    assert {n: c for n, (c, _) in want.items()} == got


def test_star_edges_do_not_pair_members(spark):
    # One group with many members yields one edge per member, not all pairs.
    members = [(1, m) for m in range(100, 400)]
    df = spark.createDataFrame(members, "g long, m long")
    edges = G.star_edges(df, "g", "m")
    assert edges.count() == 299
