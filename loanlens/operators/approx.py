"""Approximate and sampled portfolio figures, cheap at any scale.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are built per task and merged, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import pct


def approx_distinct_borrowers_by_month(loans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers and exact loan count per issue month."""
    return (
        loans.groupBy(F.year("created_at").alias("years"), F.month("created_at").alias("months"))
        .agg(
            F.count(F.lit(1)).alias("loan_issued"),
            F.approx_count_distinct("user_id", rsd).alias("distinct_borrowers"),
        )
        .select(
            F.col("years").cast("int"),
            F.col("months").cast("int"),
            F.col("loan_issued").cast("long"),
            F.col("distinct_borrowers").cast("long"),
        )
        .orderBy(F.asc_nulls_last("years"), F.asc_nulls_last("months"))
    )


def month_summaries(loans: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per issue month: its loans rows and a sketch of its distinct borrowers (16 KB, standard error 0.8%).

    Loans without an issue time are left out.
    """
    month = F.trunc("created_at", "month").alias("month")
    return loans.where("created_at is not null").groupBy(month).agg(
        F.count(F.lit(1)).alias("loan_issued"), F.hll_sketch_agg("user_id", lg_k).alias("borrowers")
    )


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("loan_issued").alias("loan_issued"), F.hll_union_agg("borrowers").alias("borrowers"))


def add_summaries(stored: DataFrame | None, more: DataFrame) -> DataFrame:
    """``stored`` with the months of ``more`` added to it; other months keep their summaries."""
    return more if stored is None else _merged(stored.unionByName(more), "month")


def active_borrowers_by_period(summaries: DataFrame) -> DataFrame:
    """Loans and estimated distinct borrowers per quarter, year and trailing twelve months.

    Needs only the output of :func:`month_summaries`. A trailing period ends with
    each month that has loans.
    """
    period = lambda kind, start: F.struct(F.lit(kind).alias("period_type"), start.alias("period_start"))
    calendar = F.array(*[period(kind, F.trunc("month", kind)) for kind in ("quarter", "year")])
    by_calendar = summaries.withColumn("period", F.explode(calendar))
    # A month counts in the twelve periods that end with it or with one of the eleven months after it.
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda n: F.add_months("month", n)))
    trailing = summaries.withColumn("end", ends).join(summaries.select(F.col("month").alias("end")), on="end", how="left_semi")
    by_end = trailing.withColumn("period", period("12_months", F.add_months("end", -11))).drop("end")
    return _merged(by_calendar.unionByName(by_end), "period").select(
        "period.*", "loan_issued", F.hll_sketch_estimate("borrowers").alias("distinct_borrowers")
    )


def approx_settlement_days_quantiles(borrowers: DataFrame, loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to repay per batch.

    Days are fractional (seconds / 86400) from issue to payment of 'paid'
    loans, over borrowers joined to loans. ``accuracy`` bounds the rank error
    at n / accuracy.
    """
    paid = loans.where(
        (F.col("status") == "paid") & F.col("created_at").isNotNull() & F.col("paid_at").isNotNull()
    ).select(
        "user_id",
        (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("paid_at")) / F.lit(86_400_000_000.0)).alias("days"),
    )
    joined = paid.join(borrowers.select("user_id", "batch"), on="user_id", how="inner")
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("batch")
        .agg(F.count(F.lit(1)).alias("paid_loans"), q.alias("_q"))
        .select(
            F.col("batch").cast("int"),
            F.col("paid_loans").cast("long"),
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy(F.asc_nulls_last("batch"))
    )


def approx_loan_amount_quantiles_by_month(loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of principal per issue month."""
    q = F.percentile_approx("loan_amount", [0.25, 0.5, 0.75], accuracy)
    return (
        loans.where(F.col("loan_amount").isNotNull())
        .groupBy(F.year("created_at").alias("years"), F.month("created_at").alias("months"))
        .agg(F.count(F.lit(1)).alias("value_count"), q.alias("_q"))
        .select(
            F.col("years").cast("int"),
            F.col("months").cast("int"),
            F.col("value_count").cast("long"),
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
        .orderBy(F.asc_nulls_last("years"), F.asc_nulls_last("months"))
    )


def sampled_default_rate_by_year(loans: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Default rate per issue year estimated from a Bernoulli sample of loans."""
    sample = loans.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (
        sample.groupBy(F.year("created_at").alias("years"))
        .agg(F.count(F.lit(1)).alias("sampled_loans"), F.count_if(F.col("status") == "default").alias("_d"))
        .select(
            F.col("years").cast("int"),
            F.col("sampled_loans").cast("long"),
            pct(F.col("_d"), F.col("sampled_loans")).alias("est_default_rate"),
        )
        .orderBy(F.asc_nulls_last("years"))
    )


def heavy_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Key values holding at least ``share`` of all rows, with exact counts.

    Counting is a partial aggregation per task followed by one small shuffle
    of per-key counts; the total is a scalar subquery. Useful before a join or
    window to find keys that would make one task hold a large part of the data.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n").cast("double") >= F.lit(share) * total.cast("double")).select(
        F.col(key), F.col("n").alias("count"), F.try_divide(F.lit(100.0) * F.col("n"), total.cast("double")).alias("share")
    )


def heavy_borrowers(loans: DataFrame, share: float = 0.01) -> DataFrame:
    """Borrowers holding at least ``share`` of all loans rows (house or test accounts)."""
    return heavy_keys(loans, "user_id", share).select(
        F.col("user_id").cast("long"), F.col("count").cast("long").alias("est_loans"), "share"
    )
