"""Portfolio reports: issuance, outcomes, default rates, scores and profitability.

"Joined" reports pair each borrowers row with each loans row of the same
user_id (an inner join; repeated rows repeat, loans without a borrower drop
out). They never join loans to borrowers row by row: loans are first reduced
to one row per borrower (and per period where the report needs it) with
additive measures, and that much smaller table is joined. Because the measures
are sums and counts, the result equals the row-level join, while the join no
longer carries one row per loan and a borrower with a huge number of loans
becomes a single row before any shuffle by user_id.

Loan statuses compare exactly: case and spaces count. Money sums are exact
(see :mod:`loanlens.functions.exprs`) and returned as DOUBLE.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.exprs import floor_days, money, money_step, money_steps, money_total, month_label, pct, r2, trunc_days
from loanlens.operators.restatements import current_loans
from loanlens.operators.sequence import Running, global_position, running_before
from loanlens.schemas import KNOWN_STATUSES

OUTCOMES = ("default", "paid", "ongoing")


def _years(c: str = "created_at") -> Column:
    return F.year(c).alias("years")


def _months(c: str = "created_at") -> Column:
    return F.month(c).alias("months")


def _issue_period(name: str) -> Column:
    """Calendar year or month of the issue time."""
    return {"years": F.year, "months": F.month}[name]("created_at")


def _loan_outcomes_by_user(loans: DataFrame, loan_keys: dict[str, Column]) -> DataFrame:
    """Per user_id (and loan keys): loan counts and principal, in total and by status."""
    aggs = [F.count(F.lit(1)).alias("n"), *money_step("amt", "loan_amount")]
    for s in OUTCOMES:
        aggs.append(F.count_if(F.col("status") == s).alias(f"n_{s}"))
        aggs += money_step(f"amt_{s}", F.when(F.col("status") == s, F.col("loan_amount")).otherwise(0.0))
    return loans.groupBy("user_id", *[c.alias(n) for n, c in loan_keys.items()]).agg(*aggs)


def status_breakdown(
    borrowers: DataFrame,
    loans: DataFrame,
    borrower_keys: list[str] = (),
    loan_keys: dict[str, Column] | None = None,
) -> DataFrame:
    """Joined loan counts and principal by status, grouped by the given keys.

    Columns: the keys, ``loan_issued``, ``{s}_cnt`` and the totals
    ``issued_amount`` and ``{s}_amount`` for s in default, paid, ongoing.
    """
    loan_keys = dict(loan_keys or {})
    per_user = _loan_outcomes_by_user(loans, loan_keys)
    key_names = list(loan_keys)
    joined = per_user.join(borrowers.select("user_id", *borrower_keys), on="user_id", how="inner")
    aggs = [F.sum("n").alias("loan_issued"), money_steps("amt").alias("issued_amount")]
    for s in OUTCOMES:
        aggs.append(F.sum(f"n_{s}").alias(f"{s}_cnt"))
        aggs.append(money_steps(f"amt_{s}").alias(f"{s}_amount"))
    return joined.groupBy(*key_names, *borrower_keys).agg(*aggs)


def _outcome_columns(rounded_rates: bool, with_amount_rates: bool) -> list[Column]:
    cols = [F.col("loan_issued").cast("long").alias("loan_issued")]
    cols += [F.col(f"{s}_cnt").cast("long").alias(f"{s}_cnt") for s in OUTCOMES]
    cols.append(F.col("issued_amount"))
    cols += [F.col(f"{s}_amount") for s in OUTCOMES]
    if with_amount_rates:
        cols += [
            pct(f"{s}_amount", "issued_amount").alias(f"{s}_rate_amount")
            for s in OUTCOMES
        ]
    for s in OUTCOMES:
        rate = pct(F.col(f"{s}_cnt"), F.col("loan_issued"))
        cols.append((r2(rate) if rounded_rates else rate).alias(f"{s}_rate"))
    return cols


def monthly_issuance(loans: DataFrame) -> DataFrame:
    """Loans issued, principal lent and contracted margin per issue month.

    ``expected_earning`` is the sum of due amount minus principal minus tax
    (rows with a NULL operand skipped) and ``expected_earning_rate`` is 100 times
    it over the principal. One row per (years, months); a NULL issue time is its
    own group.
    """
    g = loans.groupBy(_years(), _months()).agg(
        F.count(F.lit(1)).alias("loan_issued"),
        money_total("loan_amount").alias("_p"),
        money_total("due_amount", "loan_amount", "tax").alias("_e"),
    )
    p, e = F.col("_p").cast("double"), F.col("_e").cast("double")
    return g.select(
        F.col("years").cast("int"),
        F.col("months").cast("int"),
        F.col("loan_issued").cast("long"),
        p.alias("total_loan_amount"),
        e.alias("expected_earning"),
        pct(e, p).alias("expected_earning_rate"),
    ).orderBy(F.asc_nulls_last("years"), F.asc_nulls_last("months"))


def best_month(loans: DataFrame, by: str = "amount") -> DataFrame:
    """The issue month with the largest principal (``by="amount"``) or loan count
    (``by="count"``); ties go to the earliest month. No row if there is no month."""
    m = monthly_issuance(loans).where(F.col("years").isNotNull() & F.col("months").isNotNull())
    if by == "amount":
        m = m.where(F.col("total_loan_amount").isNotNull())
        first = F.desc("total_loan_amount")
    elif by == "count":
        first = F.desc("loan_issued")
    else:
        raise ValueError("by must be 'amount' or 'count'")
    return m.orderBy(first, F.asc("years"), F.asc("months")).limit(1)


def batch_adherence(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Counts, principal and shares of defaulted, paid and ongoing loans per client batch."""
    b = status_breakdown(borrowers, loans, borrower_keys=["batch"])
    return b.select(F.col("batch").cast("int"), *_outcome_columns(rounded_rates=False, with_amount_rates=True)).orderBy(
        F.asc_nulls_last("batch")
    )


def best_batch(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """The batch with the lowest default rate by loan count (ties: smallest batch, NULL last)."""
    return (
        batch_adherence(borrowers, loans)
        .where(F.col("default_rate").isNotNull())
        .orderBy(F.asc("default_rate"), F.asc_nulls_last("batch"))
        .limit(1)
    )


def default_rate(
    borrowers: DataFrame,
    loans: DataFrame,
    borrower_keys: list[str] = (),
    periods: tuple[str, ...] = (),
) -> DataFrame:
    """Joined loans, defaults and default rate by borrower keys and issue periods.

    ``periods`` may contain ``"years"`` and ``"months"`` (of the issue time).
    Output: the period columns, then the borrower keys, ``loan_issued``,
    ``default_cnt`` and ``default_rate`` = 100 * defaults / loans, unrounded.
    """
    loan_keys = {p: _issue_period(p) for p in periods}
    b = status_breakdown(borrowers, loans, borrower_keys=list(borrower_keys), loan_keys=loan_keys)
    typed = [F.col(p).cast("int") for p in periods] + [F.col(k) for k in borrower_keys]
    out = b.select(
        *typed,
        F.col("loan_issued").cast("long"),
        F.col("default_cnt").cast("long"),
        pct(F.col("default_cnt"), F.col("loan_issued")).alias("default_rate"),
    )
    return out.orderBy(*[F.asc_nulls_last(c) for c in [*periods, *borrower_keys]])


def default_rate_by_interest_rate(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Default rate per client interest rate (the client's current rate)."""
    return default_rate(borrowers, loans, borrower_keys=["interest_rate"])


def default_rate_by_batch(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Default rate per client batch."""
    return default_rate(borrowers, loans, borrower_keys=["batch"])


def default_rate_by_month(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Default rate per loan issue month."""
    return default_rate(borrowers, loans, periods=("years", "months"))


def default_rate_by_month_and_batch(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Default rate per issue month and client batch together."""
    return default_rate(borrowers, loans, borrower_keys=["batch"], periods=("years", "months"))


def default_rate_by_rate_and_year(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Default rate per client interest rate and issue year."""
    out = default_rate(borrowers, loans, borrower_keys=["interest_rate"], periods=("years",))
    return out.select("interest_rate", "years", "loan_issued", "default_cnt", "default_rate").orderBy(
        F.asc_nulls_last("interest_rate"), F.asc_nulls_last("years")
    )


#: Levels of the default-rate overview, and the columns each groups by.
OVERVIEW_LEVELS = {
    "total": [],
    "interest_rate": ["interest_rate"],
    "batch": ["batch"],
    "year": ["years"],
    "month": ["years", "months"],
    "month_and_batch": ["years", "months", "batch"],
    "rate_and_year": ["years", "interest_rate"],
}


def default_rate_overview(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Default rates at every level of ``OVERVIEW_LEVELS``, from one pass over the loans.

    Columns that a level does not group by are NULL; ``level`` tells them from a
    group whose value is NULL. No joined loans give no rows.
    """
    keys = ["years", "months", "batch", "interest_rate"]
    periods = {p: _issue_period(p) for p in ("years", "months")}
    finest = status_breakdown(borrowers, loans, ["batch", "interest_rate"], periods)
    # The id of a grouping has one bit per key, set where the key is left out.
    ids = {level: int("".join("01"[k not in used] for k in keys), 2) for level, used in OVERVIEW_LEVELS.items()}
    level = F.coalesce(*[F.when(F.col("_id") == i, F.lit(name)) for name, i in ids.items()])
    rows = finest.groupingSets(list(OVERVIEW_LEVELS.values()), *keys).agg(
        F.grouping_id().alias("_id"), F.sum("loan_issued").alias("loan_issued"), F.sum("default_cnt").alias("default_cnt")
    )
    return rows.select(
        level.alias("level"), *keys, "loan_issued", "default_cnt", pct("default_cnt", "loan_issued").alias("default_rate")
    ).orderBy("level", *[F.asc_nulls_last(k) for k in keys])


def client_scores(borrowers: DataFrame, loans: DataFrame, weights: tuple[float, float, float] = (0.5, 0.3, 0.2)) -> DataFrame:
    """Repayment score of every approved client who has settled a loan.

    Per client (approved borrowers rows joined to all their loans): ``paid`` is
    the amount paid on loans with status 'paid', ``ratio`` is paid over all
    principal, and ``days`` the mean of whole days from issue to payment over
    loans with both times set (each loan's days and the mean truncated toward
    zero). Clients without such a loan are left out before the bounds are
    taken. Each measure is min-max scaled (days reversed, so faster is better;
    0 when all clients are equal) and weighted into ``score``, rounded to two
    places.
    """
    w_paid, w_days, w_ratio = weights
    settled = F.col("paid_at").isNotNull() & F.col("created_at").isNotNull()
    per_user = loans.groupBy("user_id").agg(
        *money_step("_paid", F.when(F.col("status") == "paid", F.col("amount_paid")).otherwise(0.0)),
        *money_step("_principal", "loan_amount"),
        F.sum(F.when(settled, trunc_days("created_at", "paid_at"))).alias("_days_sum"),
        F.count(F.when(settled, F.lit(1))).alias("_days_n"),
    )
    approved = borrowers.where(F.col("status") == "approved").select("user_id")
    per_client = (
        per_user.join(approved, on="user_id", how="inner")
        .groupBy("user_id")
        .agg(
            money_steps("_paid").alias("paid"),
            money_steps("_principal").alias("principal"),
            F.sum("_days_sum").alias("_days_sum"),
            F.sum("_days_n").alias("_days_n"),
        )
        .where(F.col("_days_n") > 0)
    )
    measured = per_client.select(
        "user_id",
        "paid",
        F.when(F.col("principal") != 0, F.col("paid") / F.col("principal")).alias("ratio"),
        F.expr("CAST(_days_sum DIV _days_n AS INT)").alias("days"),
    )
    # The bounds are one scalar subquery over the scored clients: no join.
    bounds = measured.select(
        F.struct(
            F.min("paid").alias("paid_lo"),
            F.max("paid").alias("paid_hi"),
            F.min("ratio").alias("ratio_lo"),
            F.max("ratio").alias("ratio_hi"),
            F.min("days").alias("days_lo"),
            F.max("days").alias("days_hi"),
        )
    ).scalar()

    def scale(x: Column, lo: Column, hi: Column, reverse: bool = False) -> Column:
        num = (hi - x) if reverse else (x - lo)
        return F.when(hi == lo, F.lit(0.0)).otherwise(num.cast("double") / (hi - lo).cast("double"))

    score = (
        F.lit(w_paid) * scale(F.col("paid"), bounds["paid_lo"], bounds["paid_hi"])
        + F.lit(w_days) * scale(F.col("days"), bounds["days_lo"], bounds["days_hi"], reverse=True)
        + F.lit(w_ratio) * scale(F.col("ratio"), bounds["ratio_lo"], bounds["ratio_hi"])
    )
    return measured.select(
        F.col("user_id").cast("long"),
        r2("paid").alias("total_paid_amount"),
        r2(F.col("ratio")).alias("repayment_ratio"),
        F.col("days").alias("avg_return_time"),
        r2(score).alias("score"),
    )


def best_clients(borrowers: DataFrame, loans: DataFrame, k: int | None = 10) -> DataFrame:
    """The k best clients by rounded score (NULL first), ties by user_id; all of them if k is None."""
    ranked = client_scores(borrowers, loans).orderBy(F.desc_nulls_first("score"), F.asc("user_id"))
    return ranked if k is None else ranked.limit(k)


def unpaid_on_defaults(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Per client with a defaulted loan: the due amount not yet paid on those loans.

    Defaulted loans are paired with every borrowers row of the client, whatever
    the client's status; rows with a NULL operand are skipped.
    """
    per_user = (
        loans.where(F.col("status") == "default")
        .groupBy("user_id")
        .agg(*money_step("_u", "due_amount", "amount_paid"))
    )
    return (
        per_user.join(borrowers.select("user_id"), on="user_id", how="inner")
        .groupBy("user_id")
        .agg(money_steps("_u").alias("unpaid_amount"))
        .select(F.col("user_id").cast("long"), "unpaid_amount")
    )


def worst_clients(borrowers: DataFrame, loans: DataFrame, k: int | None = 10) -> DataFrame:
    """The k clients leaving the largest unpaid balance on defaulted loans; all of them if k is None."""
    ranked = unpaid_on_defaults(borrowers, loans).orderBy(F.desc_nulls_first("unpaid_amount"), F.asc("user_id"))
    return ranked if k is None else ranked.limit(k)


def worst_clients_ranking(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Every client with a defaulted loan, ranked by unpaid balance (largest first)."""
    return global_position(
        unpaid_on_defaults(borrowers, loans),
        [F.desc_nulls_first("unpaid_amount"), F.asc("user_id")],
        name="rank_position",
    )


def monthly_profitability(loans: DataFrame) -> DataFrame:
    """Principal, defaulted due amount, cash received, cash earning, earning rate
    and month-on-month principal growth per issue month.

    The defaulted amount is the due amount (not the principal) of loans with
    status 'default'. Earning is cash received minus principal minus tax, so
    loans still ongoing count against their month. Growth compares each row
    with the previous row in month order; missing months are not filled, and
    the row of loans without an issue time comes last.
    """
    g = loans.groupBy(_years(), _months()).agg(
        F.count(F.lit(1)).alias("loan_issued"),
        money_total("loan_amount").alias("_p"),
        money_total(F.when(F.col("status") == "default", F.col("due_amount")).otherwise(0)).alias("_d"),
        money_total("amount_paid").alias("_a"),
        money_total("amount_paid", "loan_amount", "tax").alias("_e"),
    )
    # One row per month: ordering the months in a single task is cheap.
    w = Window.orderBy(F.asc_nulls_last("years"), F.asc_nulls_last("months"))
    p = F.col("_p").cast("double")
    prev = F.lag(p).over(w)
    growth = F.when(prev != 0, F.lit(100.0) * (p - prev) / prev)
    return g.select(
        F.col("years").cast("int"),
        F.col("months").cast("int"),
        F.col("loan_issued").cast("long"),
        r2("_p").alias("total_loan_amount"),
        r2("_d").alias("default_amount"),
        r2("_a").alias("total_amount_paid"),
        r2("_e").alias("total_earning"),
        r2(pct(F.col("_e"), F.col("_p"))).alias("earning_rate"),
        r2(growth).alias("growth_percentage"),
    ).orderBy(F.asc_nulls_last("years"), F.asc_nulls_last("months"))


def yearly_summary(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Joined loan counts and principal by status per issue year, with rounded status rates."""
    b = status_breakdown(borrowers, loans, loan_keys={"years": _issue_period("years")})
    return b.select(F.col("years").cast("int"), *_outcome_columns(rounded_rates=True, with_amount_rates=False)).orderBy(
        F.asc_nulls_last("years")
    )


def yearly_growth(loans: DataFrame, before_year: int | None = 2024) -> DataFrame:
    """Year-on-year growth of principal lent, the first year at 0.

    Each year is compared with the latest earlier year that has loans. Years
    from ``before_year`` on are cut (the partial current year).
    """
    g = (
        loans.where(F.col("created_at").isNotNull())
        .groupBy(_years())
        .agg(money_total("loan_amount").alias("_p"))
    )
    w = Window.orderBy("years")
    p = F.col("_p").cast("double")
    prev = F.lag(p).over(w)
    growth = F.when(F.row_number().over(w) == 1, F.lit(0.0)).when(prev != 0, F.lit(100.0) * (p - prev) / prev)
    out = g.select(F.col("years").cast("int"), r2(growth).alias("growth_percentage"))
    if before_year is not None:
        out = out.where(F.col("years") < before_year)
    return out.orderBy("years")


def yearly_issuance(loans: DataFrame, unit: int = 100_000) -> DataFrame:
    """Principal lent per issue year, in units of ``unit``."""
    g = loans.groupBy(_years()).agg(money_total("loan_amount").alias("_p"))
    return g.select(
        F.col("years").cast("int"), (F.col("_p").cast("double") / F.lit(float(unit))).alias("loan_amount_issued")
    ).orderBy(F.asc_nulls_last("years"))


def issuance_series(loans: DataFrame, unit: int = 100_000) -> DataFrame:
    """Monthly issuance with amounts in units of ``unit`` and an 'MM-yyyy' label."""
    m = monthly_issuance(loans)
    return m.select(
        "years",
        "months",
        "loan_issued",
        (F.col("total_loan_amount") / F.lit(float(unit))).alias("total_loan_amount"),
        (F.col("expected_earning") / F.lit(float(unit))).alias("expected_earning"),
        "expected_earning_rate",
        month_label("years", "months").alias("period"),
    ).orderBy(F.asc_nulls_last("years"), F.asc_nulls_last("months"))


def earning_rate_series(loans: DataFrame, before: _dt.date = _dt.date(2023, 11, 1)) -> DataFrame:
    """Monthly earning rate for months before ``before``, profitable months flagged.

    Months are compared as dates, so every December before the cut-off stays.
    """
    m = monthly_profitability(loans).where(F.col("years").isNotNull() & F.col("months").isNotNull())
    m = m.where(F.make_date("years", "months", F.lit(1)) < F.lit(before))
    return m.select(
        "years",
        "months",
        month_label("years", "months").alias("period"),
        "earning_rate",
        (F.col("earning_rate") > 0).alias("is_profitable"),
    ).orderBy("years", "months")


def monthly_repayments(loans: DataFrame) -> DataFrame:
    """Loans paid off and cash received per calendar month of payment."""
    paid = loans.where((F.col("status") == "paid") & F.col("paid_at").isNotNull())
    return (
        paid.groupBy(_years("paid_at"), _months("paid_at"))
        .agg(F.count(F.lit(1)).alias("loans_paid"), money_total("amount_paid").alias("_a"))
        .select(
            F.col("years").cast("int"),
            F.col("months").cast("int"),
            F.col("loans_paid").cast("long"),
            F.col("_a").cast("double").alias("amount_received"),
        )
        .orderBy("years", "months")
    )


def outstanding_exposure_by_batch(borrowers: DataFrame, loans: DataFrame, as_of: Column) -> DataFrame:
    """Money still owed on ongoing loans per batch, split into not yet due and overdue."""
    per_user = (
        loans.where(F.col("status") == "ongoing")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            *money_step("_out", F.when(F.col("due_at") > as_of, F.col("due_amount")), "amount_paid"),
            *money_step("_over", F.when(F.col("due_at") <= as_of, F.col("due_amount")), "amount_paid"),
        )
    )
    return (
        per_user.join(borrowers.select("user_id", "batch"), on="user_id", how="inner")
        .groupBy("batch")
        .agg(F.sum("_n").alias("_n"), money_steps("_out").alias("_out"), money_steps("_over").alias("_over"))
        .select(
            F.col("batch").cast("int"),
            F.col("_n").cast("long").alias("ongoing_cnt"),
            F.coalesce("_out", F.lit(0.0)).alias("outstanding_amount"),
            F.coalesce("_over", F.lit(0.0)).alias("overdue_amount"),
        )
        .orderBy(F.asc_nulls_last("batch"))
    )


def borrower_profile(borrowers: DataFrame, loans: DataFrame, user_details: DataFrame) -> DataFrame:
    """One row per client: contact presence, loans by status, principal, balances,
    first and last loan. Each loan counts once however often the client is listed."""
    clients = borrowers.groupBy("user_id").agg(F.count(F.lit(1)).alias("borrower_rows"))
    contacts = user_details.select("user_id").distinct().withColumn("_has", F.lit(True))
    owed = lambda status: money_total(F.when(F.col("status") == status, F.col("due_amount")), "amount_paid")
    per_user = loans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("loans_total"),
        *[F.count_if(F.col("status") == s).alias(f"{s}_cnt") for s in ("paid", "default", "ongoing")],
        money_total("loan_amount").alias("principal_total"),
        owed("default").alias("unpaid_defaulted"),
        owed("ongoing").alias("outstanding_ongoing"),
        F.min("created_at").alias("first_loan_at"),
        F.max("created_at").alias("last_loan_at"),
    )
    j = clients.join(contacts, on="user_id", how="left").join(per_user, on="user_id", how="left")
    return j.select(
        F.col("user_id").cast("long"),
        F.col("borrower_rows").cast("long"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_contact"),
        F.coalesce(F.col("loans_total"), F.lit(0)).cast("long").alias("loans_total"),
        *[F.coalesce(F.col(f"{s}_cnt"), F.lit(0)).cast("long").alias(f"{s}_cnt") for s in ("paid", "default", "ongoing")],
        "principal_total",
        "unpaid_defaulted",
        "outstanding_ongoing",
        "first_loan_at",
        "last_loan_at",
    )


def credit_limit_utilization(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Per (client, credit limit): the largest loan, loans over the limit, and utilization."""
    limits = borrowers.select("user_id", "credit_limit").distinct()
    per_user = loans.groupBy("user_id").agg(F.max("loan_amount").alias("max_principal"))
    over = (
        loans.select("user_id", "loan_amount")
        .join(limits.where(F.col("credit_limit").isNotNull()), on="user_id", how="inner")
        .groupBy("user_id", "credit_limit")
        .agg(F.count_if(F.col("loan_amount") > F.col("credit_limit")).alias("loans_over_limit"))
    )
    out = (
        limits.join(per_user, on="user_id", how="inner")
        .join(over, on=["user_id", "credit_limit"], how="left")
    )
    return out.select(
        F.col("user_id").cast("long"),
        F.col("credit_limit").cast("long"),
        F.col("max_principal").cast("double"),
        F.coalesce(F.col("loans_over_limit"), F.lit(0)).cast("long").alias("loans_over_limit"),
        F.when(F.col("credit_limit") != 0, F.col("max_principal") / F.col("credit_limit").cast("double")).alias(
            "utilization"
        ),
    )


def settlement_curve_by_batch(borrowers: DataFrame, loans: DataFrame, as_of: Column, horizon: int = 90) -> DataFrame:
    """Share of matured loans settled within each number of days from issue, per batch.

    Matured loans were issued at least ``horizon`` days before ``as_of``. A loan
    settles in w days when it is 'paid' with a payment time, w being whole days
    from issue to payment. One row per batch and day 0..horizon.
    """
    matured = loans.where(F.col("created_at") <= as_of - F.make_dt_interval(F.lit(horizon)))
    w = floor_days("created_at", "paid_at")
    settled_day = F.when(
        (F.col("status") == "paid") & F.col("paid_at").isNotNull() & (w <= horizon), F.greatest(w, F.lit(0))
    )
    per_user = matured.groupBy("user_id", settled_day.alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    by_batch = (
        per_user.join(borrowers.select("user_id", "batch"), on="user_id", how="inner")
        .groupBy("batch", "day")
        .agg(F.sum("_n").alias("_n"))
    )
    # At most (batches x horizon) rows from here on.
    totals = by_batch.groupBy("batch").agg(F.sum("_n").alias("matured_loans"))
    days = totals.select("batch", "matured_loans", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("days_from_issue"))
    settled = by_batch.where(F.col("day").isNotNull())
    grid = (
        days.alias("g")
        .join(
            settled.alias("s"),
            F.col("g.batch").eqNullSafe(F.col("s.batch")) & (F.col("g.days_from_issue") == F.col("s.day")),
            how="left",
        )
        .select(
            F.col("g.batch").alias("batch"),
            "days_from_issue",
            "matured_loans",
            F.coalesce(F.col("s._n"), F.lit(0)).alias("_k"),
        )
    )
    cw = Window.partitionBy("batch").orderBy("days_from_issue").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        F.col("batch").cast("int"),
        F.col("days_from_issue").cast("int"),
        F.col("matured_loans").cast("long"),
        pct(F.sum("_k").over(cw), F.col("matured_loans")).alias("settled_share"),
    ).orderBy(F.asc_nulls_last("batch"), "days_from_issue")


def signup_cohort_outcomes(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Per sign-up month: clients, clients who borrowed, loans and their default rate."""
    per_user = loans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "default").alias("_d")
    )
    j = borrowers.select("user_id", "created_at").join(per_user, on="user_id", how="left")
    g = j.groupBy(F.year("created_at").alias("cohort_year"), F.month("created_at").alias("cohort_month")).agg(
        F.count_distinct("user_id").alias("clients"),
        F.count_distinct(F.when(F.col("_n") > 0, F.col("user_id"))).alias("borrowing_clients"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("loan_issued"),
        F.coalesce(F.sum("_d"), F.lit(0)).alias("default_cnt"),
    )
    return g.select(
        F.col("cohort_year").cast("int"),
        F.col("cohort_month").cast("int"),
        F.col("clients").cast("long"),
        F.col("borrowing_clients").cast("long"),
        F.col("loan_issued").cast("long"),
        F.col("default_cnt").cast("long"),
        pct(F.col("default_cnt"), F.col("loan_issued")).alias("default_rate"),
    ).orderBy(F.asc_nulls_last("cohort_year"), F.asc_nulls_last("cohort_month"))


def denials_by_reason(borrowers: DataFrame) -> DataFrame:
    """Denied clients per denial reason, ignoring case and spacing in reason and status."""
    ws = r"^\s+|\s+$"
    denied = borrowers.where(F.lower(F.regexp_replace("status", ws, "")) == "denied")
    key = F.lower(F.regexp_replace(F.regexp_replace("denied_reason", ws, ""), r"\s+", " "))
    return (
        denied.groupBy(key.alias("reason_key"))
        .agg(
            F.count_distinct("user_id").alias("denied_clients"),
            F.min("denied_at").alias("first_denied_at"),
            F.max("denied_at").alias("last_denied_at"),
        )
        .select("reason_key", F.col("denied_clients").cast("long"), "first_denied_at", "last_denied_at")
        .orderBy(F.asc_nulls_last("reason_key"))
    )


def status_value_profile(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Raw status texts of borrowers and loans with counts and their canonical value."""
    parts = []
    for table, df in (("borrowers", borrowers), ("loans", loans)):
        cleaned = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
        canonical = F.when(cleaned.isin(*KNOWN_STATUSES[table]), cleaned)
        parts.append(
            df.groupBy("status")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(table).alias("table_name"),
                "status",
                F.col("row_count").cast("long"),
                canonical.alias("canonical"),
                F.coalesce(F.col("status") == canonical, F.lit(False)).alias("exact"),
            )
        )
    return parts[0].unionByName(parts[1]).orderBy("table_name", F.asc_nulls_last("status"))


# Total order of a borrower's loans: issue time, loan id, then every other
# column, so that restated rows of one loan are numbered the same way each run.
LOAN_ORDER = ["created_at", "loan_id", "status", "due_at", "paid_at", "loan_amount", "tax", "due_amount", "amount_paid"]


def loan_sequence_history(loans: DataFrame) -> DataFrame:
    """Each borrower's loans in issue order, numbered, with the previous loan's
    status and the whole days since it was issued.

    Identical rows count once and rows without an issue time are left out. The
    numbering uses :func:`loanlens.operators.sequence.running_before`, so a
    borrower with a very large number of loans is spread over many tasks.
    """
    rows = loans.where(F.col("created_at").isNotNull()).distinct()
    numbered = running_before(
        rows,
        keys=["user_id"],
        order=LOAN_ORDER,
        lags={"status": "previous_status", "created_at": "_previous_created_at"},
        position="_position",
    )
    return numbered.select(
        F.col("user_id").cast("long"),
        F.col("loan_id").cast("long"),
        "created_at",
        "status",
        F.col("_position").cast("int").alias("loan_number"),
        "previous_status",
        floor_days(F.col("_previous_created_at"), F.col("created_at")).alias("days_since_previous"),
    )


def daily_cash_position(loans: DataFrame) -> DataFrame:
    """Cash lent and cash received per calendar day, with the net flow.

    Lent: principal of loans issued that day. Received: amount paid on 'paid'
    loans settled that day (the running total of a loan is only known as of its
    settlement, so partial payments of open loans are not dated). Every loan
    counts once, in its current state. One row per day with any movement, in
    day order.
    """
    loans = current_loans(loans)
    lent = loans.where(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("loans_issued"), F.sum(money("loan_amount")).alias("_lent")
    )
    received = (
        loans.where((F.col("status") == "paid") & F.col("paid_at").isNotNull())
        .groupBy(F.to_date("paid_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("loans_paid"), F.sum(money("amount_paid")).alias("_received"))
    )
    both = lent.join(received, on="day", how="full")
    lent_amount = F.coalesce(F.col("_lent"), F.lit(0)).cast("double")
    received_amount = F.coalesce(F.col("_received"), F.lit(0)).cast("double")
    return both.select(
        "day",
        F.coalesce(F.col("loans_issued"), F.lit(0)).cast("long").alias("loans_issued"),
        lent_amount.alias("amount_lent"),
        F.coalesce(F.col("loans_paid"), F.lit(0)).cast("long").alias("loans_paid"),
        received_amount.alias("amount_received"),
        (F.coalesce(F.col("_received"), F.lit(0)) - F.coalesce(F.col("_lent"), F.lit(0))).cast("double").alias(
            "net_flow"
        ),
    ).orderBy("day")


# Days-past-due buckets of the portfolio-at-risk report.
PAR_BUCKETS = ["current", "dpd_1_30", "dpd_31_60", "dpd_61_90", "dpd_over_90"]


def portfolio_at_risk(borrowers: DataFrame, loans: DataFrame, as_of: Column) -> DataFrame:
    """Money owed on ongoing loans per batch, split by days past due.

    A loan not yet due (or due exactly at ``as_of``) is 'current'; otherwise
    its whole days past due put it in 1-30, 31-60, 61-90 or over 90. The
    balance is the due amount minus the amount paid (rows with a NULL operand
    or due time are left out of the sums, not the counts). Every loan counts
    once, in its current state: one that was paid since is not at risk. One row
    per batch; a client exported twice with the same batch counts once.
    """
    dpd = floor_days(F.col("due_at"), as_of)
    late = F.col("due_at") < as_of
    conditions = {
        "current": ~late,
        "dpd_1_30": late & (dpd <= 30),
        "dpd_31_60": late & (dpd > 30) & (dpd <= 60),
        "dpd_61_90": late & (dpd > 60) & (dpd <= 90),
        "dpd_over_90": late & (dpd > 90),
    }
    balance = money("due_amount") - money("amount_paid")
    per_user = (
        current_loans(loans)
        .where(F.col("status") == "ongoing")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("ongoing_cnt"),
            *[F.sum(F.when(conditions[b], balance)).alias(b) for b in PAR_BUCKETS],
        )
    )
    by_batch = (
        per_user.join(borrowers.select("user_id", "batch").distinct(), on="user_id", how="inner")
        .groupBy("batch")
        .agg(F.sum("ongoing_cnt").alias("ongoing_cnt"), *[F.sum(b).alias(b) for b in PAR_BUCKETS])
    )
    amounts = {b: F.coalesce(F.col(b), F.lit(0)) for b in PAR_BUCKETS}
    total = reduce(lambda a, b: a + b, amounts.values())
    at_risk = reduce(lambda a, b: a + b, [amounts[b] for b in PAR_BUCKETS if b != "current"])
    return by_batch.select(
        F.col("batch").cast("int"),
        F.col("ongoing_cnt").cast("long"),
        *[amounts[b].cast("double").alias(f"{b}_amount") for b in PAR_BUCKETS],
        pct(at_risk.cast("double"), total.cast("double")).alias("at_risk_share"),
    ).orderBy(F.asc_nulls_last("batch"))


def collection_rate_by_due_month(loans: DataFrame, as_of: Column) -> DataFrame:
    """Share of the due amount collected, per calendar month of the due date.

    Only loans due at or before ``as_of`` count, whatever their status; the
    rate is 100 * amount paid / amount due over loans with both amounts set.
    Every loan counts once, in its current state.
    """
    due = current_loans(loans).where(F.col("due_at") <= as_of)
    both = F.col("due_amount").isNotNull() & F.col("amount_paid").isNotNull()
    g = due.groupBy(F.year("due_at").alias("years"), F.month("due_at").alias("months")).agg(
        F.count(F.lit(1)).alias("loans_due"),
        F.sum(F.when(both, money("due_amount"))).alias("_due"),
        F.sum(F.when(both, money("amount_paid"))).alias("_paid"),
    )
    return g.select(
        F.col("years").cast("int"),
        F.col("months").cast("int"),
        F.col("loans_due").cast("long"),
        F.col("_due").cast("double").alias("amount_due"),
        F.col("_paid").cast("double").alias("amount_collected"),
        pct(F.col("_paid").cast("double"), F.col("_due").cast("double")).alias("collection_rate"),
    ).orderBy("years", "months")


def next_issue_after_settlement(loans: DataFrame) -> DataFrame:
    """For each settled loan, the client's first loan issue strictly after the payment.

    An as-of lookup written as one ordered scan: issues and settlements of a
    client are ordered from the latest to the earliest (a settlement before
    an issue at the same instant, so an issue exactly at the payment does not
    count), and each settlement takes the smallest issue time among the
    events before it in that order. The scan stays parallel for clients with
    a huge number of loans. Every loan counts once, in its current state.
    """
    rows = current_loans(loans).where(F.col("created_at").isNotNull())
    issues = rows.select("user_id", F.col("created_at").alias("t"), F.lit(1).alias("_kind"), "loan_id")
    settled = rows.where((F.col("status") == "paid") & F.col("paid_at").isNotNull())
    settlements = settled.select("user_id", F.col("paid_at").alias("t"), F.lit(0).alias("_kind"), "loan_id")
    events = issues.unionByName(settlements).withColumn(
        "_back", -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("t"))
    )
    scanned = running_before(
        events,
        keys=["user_id"],
        order=["_back", "_kind", "loan_id"],
        measures=[Running("next_issue_at", "min", F.when(F.col("_kind") == 1, F.col("t")))],
    )
    return scanned.where(F.col("_kind") == 0).select(
        "user_id", "loan_id", F.col("t").alias("paid_at"), "next_issue_at"
    )


def repeat_borrowing_rate(
    borrowers: DataFrame, loans: DataFrame, as_of: Column, windows: tuple[int, ...] = (30, 60, 90)
) -> DataFrame:
    """Share of settled loans followed by a new loan of the client within 30, 60 and 90 days, per batch.

    A settled loan is 'paid' with a payment time; the next loan is the
    client's first issue strictly after that time. Only loans settled at least
    the longest window before ``as_of`` count, so each had the full time to be
    followed. A client exported twice with the same batch counts once.
    """
    followed = F.col("paid_at") <= as_of - F.make_dt_interval(F.lit(max(windows)))
    nxt = next_issue_after_settlement(loans).where(followed)
    gap = floor_days(F.col("paid_at"), F.col("next_issue_at"))
    per_user = nxt.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("next_issue_at").isNotNull() & (gap < w)).alias(f"_r{w}") for w in windows],
    )
    by_batch = (
        per_user.join(borrowers.select("user_id", "batch").distinct(), on="user_id", how="inner")
        .groupBy("batch")
        .agg(F.sum("_n").alias("_n"), *[F.sum(f"_r{w}").alias(f"_r{w}") for w in windows])
    )
    return by_batch.select(
        F.col("batch").cast("int"),
        F.col("_n").cast("long").alias("settled_loans"),
        *[pct(F.col(f"_r{w}"), F.col("_n")).alias(f"repeat_{w}d_share") for w in windows],
    ).orderBy(F.asc_nulls_last("batch"))
