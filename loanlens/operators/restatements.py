"""The current state of loans whose rows were exported more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_loans(loans: DataFrame, **seen: Column) -> DataFrame:
    """One row per loan_id: its latest known state.

    A loan may have an older 'ongoing' row beside its settled one, and rows may
    repeat. A settled row ('paid' or 'default', exact spelling first) replaces
    any other; among equals the row with the most paid so far wins, as that
    amount only grows, and then the largest values, so that reruns agree.
    ``seen`` adds aggregates over all rows of the loan, by name.
    """
    settled = ("paid", "default")
    ranks = [
        F.coalesce(F.lower(F.trim("status")).isin(*settled), F.lit(False)).alias("_settled"),
        F.coalesce(F.col("status").isin(*settled), F.lit(False)).alias("_exact"),
        F.col("amount_paid").alias("_paid"),
    ]
    latest = F.max(F.struct(*ranks, F.struct(*loans.columns).alias("row"))).alias("latest")
    kept = loans.groupBy("loan_id").agg(latest, *[c.alias(name) for name, c in seen.items()])
    return kept.select("latest.row.*", *seen)
