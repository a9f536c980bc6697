"""Customer identity: duplicate sign-ups by e-mail and households linked by shared cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.columns import cents_to_money, email_key, sum_cents


def customer_email_duplicates(customers: DataFrame) -> DataFrame:
    """E-mail keys held by two or more customer ids, with the ids sorted."""
    ids = (customers.select(email_key("email_address").alias("email_key"), "customerID")
           .where(F.col("email_key").isNotNull() & F.col("customerID").isNotNull())
           .distinct())
    return (ids.groupBy("email_key")
            .agg(F.array_sort(F.collect_list("customerID")).alias("customer_ids"),
                 F.count(F.lit(1)).alias("n_customers"))
            .where(F.col("n_customers") >= 2))


def smallest_linked_id(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Per ``node``, the smallest node reachable through shared ``via`` values, as ``label``.

    Pointer jumping: every node points at a smaller node of its group, at first itself. Each round it
    takes the smallest target that its neighbours' targets point at, hands that on to its own target, and
    skips one step ahead. So chains shrink by half, and the rounds needed grow with the
    logarithm of a group's size, not with its length. ``edges`` holds distinct pairs without nulls. Pointers
    are checkpointed every round so lineage does not grow.
    """
    shared = (edges.groupBy(via).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2).select(via))
    edges = edges.join(shared, via).checkpoint()
    # label: the node pointed at; ahead: the one that it points at in turn.
    pointers = edges.select(node, F.col(node).alias("label"), F.col(node).alias("ahead")).distinct()
    while True:
        offered = edges.join(pointers, node).groupBy(via).agg(F.min("ahead").alias("offer"))
        nearest = edges.join(offered, via).groupBy(node).agg(F.min("offer").alias("offer"))
        offers = pointers.join(nearest, node).select(F.explode(F.array(
            F.struct(F.col(node), F.col("offer").alias("label")),
            F.struct(F.col("label").alias(node), F.col("offer").alias("label")))).alias("_o")).select("_o.*")
        labels = offers.groupBy(node).agg(F.min("label").alias("label"))
        ahead = labels.select(F.col(node).alias("label"), F.col("label").alias("ahead"))
        following = labels.join(ahead, "label").select(node, "label", "ahead").checkpoint()
        changed = (following.join(pointers.select(node, F.col("ahead").alias("_old")), node)
                   .where(F.col("ahead") != F.col("_old")).limit(1).count())
        pointers = following
        if not changed:
            return pointers.select(node, F.col("ahead").alias("label"))


def card_identity_clusters(sales: DataFrame) -> DataFrame:
    """Connected groups of customer ids that paid with a shared card.

    The links are distinct (customer, card) pairs, so a card used in a large share of the sales
    is still one small group of them.
    """
    edges = (sales.where(F.col("customerID").isNotNull() & F.col("cardNumber").isNotNull())
             .select("customerID", "cardNumber").distinct())
    cust = smallest_linked_id(edges, "customerID", "cardNumber")
    sizes = cust.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (cust.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select("customerID", F.col("label").alias("cluster_id"),
                    F.col("cluster_size").cast("long")))


def customer_master(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per person: customer ids linked by e-mail addresses, also through further ids.

    ``master_id`` is the smallest id. Names and addresses come together from one of the person's
    rows. Sales are added up per customer id before they meet the people.
    """
    rows = customers.select("customerID", "first_name", "last_name", "email_address", "address",
                            email_key("email_address").alias("_key"))
    labels = smallest_linked_id(rows.where(F.col("_key").isNotNull()).select("customerID", "_key").distinct(),
                                "customerID", "_key")
    details = ["first_name", "last_name", "email_address", "address"]
    ids = (rows.groupBy("customerID").agg(F.min(F.struct(*details)).alias("_details"))
           .join(labels, "customerID", "left")
           .withColumn("master_id", F.coalesce("label", "customerID")))
    spent = (sales.where(F.col("customerID").isNotNull()).groupBy("customerID")
             .agg(F.count(F.lit(1)).alias("_orders"), sum_cents("totalprice").alias("_cents")))
    people = (ids.join(spent, "customerID", "left").groupBy("master_id")
              .agg(F.array_sort(F.collect_list("customerID")).alias("customer_ids"),
                   F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
                   cents_to_money(F.coalesce(F.sum("_cents"), F.lit(0))).alias("revenue"),
                   F.min("_details").alias("_details")))
    return people.select("master_id", "customer_ids", "orders", "revenue", "_details.*")
