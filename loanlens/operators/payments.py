"""Reports on the single payments behind the loans' running totals.

Identical repeated payments rows count once. A loan is all loans rows of one
``loan_id``: restated and repeated rows change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.exprs import floor_days, money, pct, r2_exact
from loanlens.operators.sequence import Running, running_before

HORIZONS = (30, 60, 90, 120)


def reconcile_payments(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans whose payments do not add up to their recorded paid amount, and payments on unknown loans.

    The recorded amount is a running total, so its largest value is the latest.
    """
    recorded = loans.groupBy("loan_id").agg(F.coalesce(F.max(money("amount_paid")), F.lit(0)).alias("_recorded"))
    received = payments.distinct().groupBy("loan_id").agg(F.sum(money("amount")).alias("_received"))
    both = recorded.join(received, on="loan_id", how="full_outer").select(
        "loan_id",
        F.round("_recorded", 2).alias("_recorded"),
        F.round(F.coalesce("_received", F.lit(0)), 2).alias("_received"),
    )
    difference = F.col("_received") - F.coalesce("_recorded", F.lit(0))
    unknown = F.col("_recorded").isNull()
    return both.where(unknown | (difference != 0)).select(
        "loan_id",
        F.when(unknown, "unknown_loan").when(difference > 0, "received_more").otherwise("received_less").alias("issue"),
        F.col("_recorded").cast("double").alias("recorded_amount"),
        F.col("_received").cast("double").alias("received_amount"),
        difference.cast("double").alias("difference"),
    )


def _usable(payments: DataFrame) -> DataFrame:
    return payments.where("paid_at is not null and amount is not null").distinct().select("loan_id", "paid_at", money("amount").alias("_amount"))


def rebuilt_loans(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Status, due amount, paid amount and settlement time of every loan, from its payments alone.

    A loan is paid if its payments, reversals included, reach the due amount
    (the largest among its rows); its settlement is the payment time from which
    on it stays covered. Otherwise a recorded default keeps it a default, and
    it is ongoing without one. Payments without time or amount do not count.
    """
    due = loans.groupBy("loan_id").agg(
        F.round(F.max(money("due_amount")), 2).alias("due"),
        F.max(F.coalesce(F.regexp_like("status", F.lit(r"(?i)^\s*default\s*$")), F.lit(False))).alias("defaulted"),
    )
    times = _usable(payments).groupBy("loan_id", "paid_at").agg(F.sum("_amount").alias("_amount"))
    running = running_before(times, ["loan_id"], ["paid_at"], [Running("before", "sum", F.col("_amount"))])
    after = F.round(F.coalesce("before", F.lit(0)) + F.col("_amount"), 2)
    # A covered stretch starts at a payment that reaches the due amount from below, or at the first one.
    starts = (after >= F.col("due")) & (F.col("before").isNull() | (F.round("before", 2) < F.col("due")))
    settled = due.join(running, on="loan_id", how="left").groupBy("loan_id", "due", "defaulted").agg(
        F.round(F.coalesce(F.sum("_amount"), F.lit(0)), 2).alias("received"), F.max(F.when(starts, F.col("paid_at"))).alias("since")
    )
    paid = F.coalesce(F.col("received") >= F.col("due"), F.lit(False))
    return settled.select(
        "loan_id",
        F.when(paid, "paid").when(F.col("defaulted"), "default").otherwise("ongoing").alias("status"),
        F.col("due").cast("double").alias("due_amount"),
        F.col("received").cast("double").alias("amount_paid"),
        F.when(paid, F.col("since")).alias("paid_at"),
    )


def loan_book_roll_forward(loans: DataFrame, payments: DataFrame, as_of: Column) -> DataFrame:
    """How new loans, payments and reversals move the loan book from month to month, up to the last full month.

    A loan counts with its due amount from its issue on; without issue time or
    due amount it is left out, with its payments. A payment dated before the issue
    counts at the issue. Overpaid loans lower the balance.
    """
    issued = (
        loans.groupBy("loan_id")
        .agg(F.min("created_at").alias("_created"), F.max(money("due_amount")).alias("_due"))
        .where("_created is not null and _due is not null")
    )
    last, none = F.add_months(F.trunc(as_of, "month"), -1), F.lit(0)

    def moves(df: DataFrame, time: Column, new: Column, amount: Column) -> DataFrame:
        received, returned = F.greatest(amount, none), F.greatest(-amount, none)
        return df.select(F.trunc(time, "month").alias("_month"), new.alias("_new"), received.alias("_in"), returned.alias("_back"))

    paid = issued.join(_usable(payments), on="loan_id")
    # Every month gets a row of zeros, so those without movement appear too.
    first = issued.agg(F.trunc(F.min("_created"), "month").alias("_first")).where(F.col("_first") <= last)
    calendar = first.select(F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("_month"))
    rows = [
        moves(issued, F.col("_created"), F.col("_due"), none),
        moves(paid, F.greatest("paid_at", "_created"), none, F.col("_amount")),
        moves(calendar, F.col("_month"), none, none),
    ]
    months = reduce(DataFrame.unionByName, rows).where(F.col("_month") <= last).groupBy("_month").agg(
        *[F.sum(c).alias(c) for c in ("_new", "_in", "_back")]
    )
    # One row per month is left here.
    change = F.col("_new") - F.col("_in") + F.col("_back")
    closing = F.sum(change).over(Window.orderBy("_month"))
    amounts = {"opening_balance": closing - change, "issued_amount": F.col("_new"), "received_amount": F.col("_in"),
               "reversed_amount": F.col("_back"), "closing_balance": closing}
    return months.select(
        F.year("_month").alias("years"), F.month("_month").alias("months"), *[r2_exact(a).alias(n) for n, a in amounts.items()]
    ).orderBy("years", "months")


def vintage_collection_curve(loans: DataFrame, payments: DataFrame, as_of: Column) -> DataFrame:
    """Share of the due amount collected within 30 to 120 days of issue, per issue month.

    A month appears at a horizon only once all its loans have had that many days.
    """
    issued = (
        loans.groupBy("loan_id")
        .agg(F.min("created_at").alias("_created"), F.max(money("due_amount")).alias("_due"))
        .where("_created is not null and _due is not null")
    )
    by_then = [
        F.sum(F.when(F.col("paid_at") <= F.col("_created") + F.expr(f"interval {n} days"), F.col("_amount"))).alias(f"_by_{n}")
        for n in HORIZONS
    ]
    # Loans and payments are each summed by month straight away, so no task keeps sums for every loan.
    month = F.trunc("_created", "month").alias("_month")
    lent = issued.groupBy(month).agg(F.count(F.lit(1)).alias("loan_issued"), F.sum("_due").alias("_due"))
    collected = issued.join(_usable(payments), on="loan_id").groupBy(month).agg(*by_then)
    months = lent.join(collected, on="_month", how="left").fillna(0, [f"_by_{n}" for n in HORIZONS])
    points = F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"_by_{n}").alias("collected")) for n in HORIZONS])
    full_time = F.date_add(F.add_months("_month", 1), F.col("_point.n")).cast("timestamp_ntz") <= as_of
    return months.withColumn("_point", F.explode(points)).where(full_time).select(
        F.year("_month").alias("years"),
        F.month("_month").alias("months"),
        F.col("_point.n").alias("days_since_issue"),
        "loan_issued",
        F.col("_due").cast("double").alias("due_amount"),
        F.col("_point.collected").cast("double").alias("collected_amount"),
        pct("_point.collected", "_due").alias("collected_share"),
    )


def open_positions(loans: DataFrame, payments: DataFrame, as_of: Column) -> DataFrame:
    """``(loan_id, cutoff, bucket, balance)`` for every loan open at a month's end before ``as_of``.

    ``cutoff`` is the first day of the next month. Issue and payments are first
    reduced to one change per loan and month; a balance then holds until the
    loan's next change, and only months with an open balance become rows.
    """
    terms = (
        loans.groupBy("loan_id")
        .agg(F.min("created_at").alias("_created"), F.max("due_at").alias("_due_at"), F.max(money("due_amount")).alias("_due"))
        .where("_created is not null and _due_at is not null and _due is not null")
    )
    paid = terms.join(_usable(payments), on="loan_id").select(
        "loan_id", "_due_at", F.greatest("paid_at", "_created").alias("_at"), (-F.col("_amount")).alias("_change")
    )
    changes = terms.select("loan_id", "_due_at", F.col("_created").alias("_at"), F.col("_due").alias("_change")).union(paid)
    last = F.trunc(as_of, "month")
    monthly = (
        changes.groupBy("loan_id", "_due_at", F.add_months(F.trunc("_at", "month"), 1).alias("_from"))
        .agg(F.sum("_change").alias("_change"))
        .where(F.col("_from") <= last)
    )
    in_order = Window.partitionBy("loan_id").orderBy("_from")
    held = monthly.select(
        "loan_id",
        "_due_at",
        "_from",
        F.round(F.sum("_change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)), 2).alias("balance"),
        F.coalesce(F.add_months(F.lead("_from").over(in_order), -1), last).alias("_to"),
    ).where("balance > 0")
    open_loans = held.withColumn("cutoff", F.explode(F.sequence("_from", "_to", F.expr("interval 1 month"))))
    late = floor_days("_due_at", F.col("cutoff").cast("timestamp_ntz"))
    bucket = F.when(late <= 0, "current").when(late <= 30, "1-30").when(late <= 60, "31-60").when(late <= 90, "61-90")
    return open_loans.select("loan_id", "cutoff", bucket.otherwise("over 90").alias("bucket"), "balance")


def month_end_loan_book(loans: DataFrame, payments: DataFrame, as_of: Column) -> DataFrame:
    """Open loans and their balance at every past month end, by days past due."""
    book = open_positions(loans, payments, as_of).groupBy("cutoff", "bucket").agg(
        F.count(F.lit(1)).alias("open_loans"), F.sum("balance").alias("_balance")
    )
    total = F.sum("_balance").over(Window.partitionBy("cutoff"))
    return book.select(
        F.date_sub("cutoff", 1).alias("month_end"),
        "bucket",
        "open_loans",
        r2_exact("_balance").alias("balance"),
        pct("_balance", total).alias("balance_share"),
    )


def delinquency_roll_rates(loans: DataFrame, payments: DataFrame, as_of: Column) -> DataFrame:
    """Where the loans open at one month end stand at the next: share per pair of past-due buckets."""
    in_order = Window.partitionBy("loan_id").orderBy("cutoff")
    stays = F.lead("cutoff").over(in_order) == F.add_months("cutoff", 1)
    moves = (
        open_positions(loans, payments, as_of)
        .withColumn("to_bucket", F.when(stays, F.lead("bucket").over(in_order)).otherwise("settled"))
        .where(F.col("cutoff") < F.trunc(as_of, "month"))
        .groupBy("cutoff", F.col("bucket").alias("from_bucket"), "to_bucket")
        .agg(F.count(F.lit(1)).alias("loan_cnt"), F.sum("balance").alias("_balance"))
    )
    total = F.sum("loan_cnt").over(Window.partitionBy("cutoff", "from_bucket"))
    return moves.select(
        F.date_sub("cutoff", 1).alias("month_end"),
        "from_bucket",
        "to_bucket",
        "loan_cnt",
        r2_exact("_balance").alias("balance"),
        pct("loan_cnt", total).alias("loan_share"),
    )
