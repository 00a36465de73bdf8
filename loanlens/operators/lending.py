"""Lending decisions for the clients on file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _status() -> Column:
    return F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))


def _history(loans: DataFrame) -> DataFrame:
    """Per client with loans: ``_default``, whether one defaulted, and ``_open``, whether one is open."""
    # Grouping by loan first spreads a client with very many loans over all tasks.
    per_loan = loans.groupBy("user_id", "loan_id").agg(
        F.max(_status() == "default").alias("_default"),
        F.max(_status() == "ongoing").alias("_ongoing"),
        F.max(_status().isin("paid", "default")).alias("_closed"),
    )
    return per_loan.groupBy("user_id").agg(
        F.max("_default").alias("_default"), F.max(F.col("_ongoing") & ~F.col("_closed")).alias("_open")
    )


def new_loan_eligibility(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Whether each client may take a new loan now, and up to what amount.

    A client must be approved on every row, have no default and no open loan. A
    loan is open if some row says 'ongoing' and none says it was settled or
    defaulted since. Case and surrounding white space of statuses do not matter.
    """
    clients = borrowers.groupBy("user_id").agg(
        F.bool_and(F.coalesce(_status() == "approved", F.lit(False))).alias("is_approved"),
        F.min("credit_limit").alias("_limit"),
    )
    decided = clients.join(_history(loans), on="user_id", how="left").select(
        "user_id",
        "is_approved",
        F.coalesce("_default", F.lit(False)).alias("has_default"),
        F.coalesce("_open", F.lit(False)).alias("has_open_loan"),
        "_limit",
    )
    may_borrow = F.col("is_approved") & ~F.col("has_default") & ~F.col("has_open_loan")
    return decided.select(
        "user_id",
        "is_approved",
        "has_default",
        "has_open_loan",
        may_borrow.alias("may_borrow"),
        F.when(may_borrow, F.col("_limit")).otherwise(F.lit(0)).cast("long").alias("max_new_loan"),
    )


def related_account_screening(borrowers: DataFrame, loans: DataFrame, clusters: DataFrame) -> DataFrame:
    """Clients who may borrow by their own record although an account related to theirs owes or defaulted.

    ``clusters`` are the groups of related accounts, as from
    :func:`loanlens.operators.contacts.shared_contact_clusters`. An account's loans
    count even if it has no borrowers row.
    """
    members = clusters.join(_history(loans), on="user_id")
    burdened = members.groupBy("cluster_id").agg(
        F.count_if("_open").alias("open_loan_clients"), F.count_if("_default").alias("default_clients")
    ).where("open_loan_clients > 0 or default_clients > 0")
    allowed = new_loan_eligibility(borrowers, loans).where("may_borrow").select("user_id", "max_new_loan")
    return clusters.join(allowed, on="user_id").join(burdened, on="cluster_id").select(
        "user_id", "cluster_id", "open_loan_clients", "default_clients", "max_new_loan"
    )
