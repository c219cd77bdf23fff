"""Connected components over DataFrames: households and duplicate contacts.

Links are never expanded into all pairs of a group.  Each group (an address,
an email, a phone number) becomes a star: every member gets one edge to the
smallest member, so the edge count equals the membership count even when one
group holds a third of all rows.

Components come from the alternating large-star / small-star method
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): each
round is two grouped minimums and two joins, it needs O(log^2 n) rounds, and
it ends with every node linked straight to the smallest node of its
component.  The edge set is checkpointed each round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.session import ensure_checkpoint_dir

MAX_ROUNDS = 200


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Edges ``(a, b)`` linking each member of a group to the group's smallest
    member.  The grouped minimum is pre-aggregated before its shuffle."""
    pairs = memberships.select(F.col(group).alias("_g"), F.col(member).alias("_m")).where(
        F.col("_g").isNotNull() & F.col("_m").isNotNull()
    )
    centers = pairs.groupBy("_g").agg(F.min("_m").alias("_c"))
    return pairs.join(centers, "_g").select(F.col("_c").alias("a"), F.col("_m").alias("b")).where(
        F.col("a") != F.col("b")
    )


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest node it sees.
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node and its smaller neighbours all link to the smallest of them.
    smaller = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    smallest = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def _is_star_forest(edges: DataFrame) -> bool:
    # Converged when no parent is itself a child and every child has one parent.
    parents = edges.groupBy("b").agg(F.count(F.lit(1)).alias("k"))
    several = parents.where(F.col("k") > 1).limit(1).count()
    if several:
        return False
    nested = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi").limit(1).count()
    return nested == 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, component)`` for every node on an edge of ``edges(a, b)``;
    ``component`` is the smallest node of the component."""
    ensure_checkpoint_dir(edges.sparkSession)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    children = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return children.unionByName(roots)


def components_with_size(components: DataFrame) -> DataFrame:
    """Components with their node count, sizes taken by a grouped count."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")


def households(account_addresses: DataFrame) -> DataFrame:
    """Customers linked through shared addresses, followed transitively; one
    row per customer in a household of at least two."""
    edges = star_edges(account_addresses, "address_id", "customer_id")
    return components_with_size(connected_components(edges)).select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("household_id"),
        F.col("size").alias("household_size"),
    )


def normalized_email(email: str = "email"):
    """Email trimmed of white space at both ends and lower-cased; NULL when empty."""
    trimmed = F.lower(F.regexp_replace(F.col(email), r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed != F.lit(""), trimmed)


def normalized_phone(phone: str = "phone", min_digits: int = 7):
    """The phone's digits only; NULL with fewer than ``min_digits`` digits."""
    digits = F.regexp_replace(F.col(phone), r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts linked through an equal normalized email or phone, followed
    transitively; one row per contact in a cluster of at least two."""
    keys = contacts.select(
        "contact_id",
        F.concat(F.lit("e:"), normalized_email()).alias("_email"),
        F.concat(F.lit("p:"), normalized_phone()).alias("_phone"),
    )
    memberships = keys.select("contact_id", F.col("_email").alias("_key")).unionByName(
        keys.select("contact_id", F.col("_phone").alias("_key"))
    )
    edges = star_edges(memberships, "_key", "contact_id")
    return components_with_size(connected_components(edges)).select(
        F.col("node").alias("contact_id"),
        F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )
