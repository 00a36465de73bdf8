"""Shared contact details and the clusters of clients they link.

Contact keys: the e-mail trimmed and lower-cased, the phone with every
non-digit removed. Empty or NULL keys link nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.components import connected_components


def contact_keys(user_details: DataFrame) -> DataFrame:
    """Distinct ``(contact_type, contact_value, user_id)`` rows of usable keys."""
    email = user_details.select(
        F.lit("email").alias("contact_type"), F.lower(F.trim("user_email")).alias("contact_value"), "user_id"
    )
    phone = user_details.select(
        F.lit("phone").alias("contact_type"),
        F.regexp_replace("phone_number", "[^0-9]", "").alias("contact_value"),
        "user_id",
    )
    keys = email.unionByName(phone)
    return keys.where(
        F.col("contact_value").isNotNull() & (F.col("contact_value") != "") & F.col("user_id").isNotNull()
    ).distinct()


def shared_contact_details(user_details: DataFrame) -> DataFrame:
    """E-mails and phones used by two or more clients, with the ids that share them.

    Rows are deduplicated per (key, client) before grouping, so the list of
    ids in a group holds each client once.
    """
    keys = contact_keys(user_details)
    grouped = keys.groupBy("contact_type", "contact_value").agg(
        F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("user_id")).alias("user_ids")
    )
    return grouped.where(F.col("users") >= 2).select(
        "contact_type",
        "contact_value",
        F.col("users").cast("long"),
        F.col("user_ids").cast("array<bigint>"),
    )


def shared_contact_clusters(user_details: DataFrame) -> DataFrame:
    """Connected groups of clients linked by shared contact keys, chains included.

    Each client of a key is linked with the key's smallest client, so a key shared
    by very many clients gives as many links and no pairs of clients. The groups
    are the connected components of these links, named by their smallest id.
    """
    keys = contact_keys(user_details)
    first = keys.groupBy("contact_type", "contact_value").agg(F.min("user_id").alias("a"))
    links = keys.join(first, ["contact_type", "contact_value"]).select("a", F.col("user_id").alias("b")).where("a <> b")
    labels = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, on="label")
        .where(F.col("cluster_size") >= 2)
        .select(
            F.col("user_id").cast("long"),
            F.col("label").cast("long").alias("cluster_id"),
            F.col("cluster_size").cast("long"),
        )
    )
