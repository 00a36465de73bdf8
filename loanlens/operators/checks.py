"""Integrity and lending-rule checks.

Each check returns violations as ``(table_name, key_value, rule)`` rows without
repeats; clean input gives no rows. ``key_value`` is the row's user_id for
borrowers and user_details rows and its loan_id for loans rows.

The first four replace constraints a database would enforce (primary key, not
null, foreign key, declared text length); the others check the lending rules
the data is meant to follow. Statuses compare exactly: case and spaces count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.sequence import Running, running_before
from loanlens.schemas import (
    AMOUNT_TOLERANCE,
    CLIENT_STATUSES,
    KEYS,
    LOAN_STATUSES,
    LOAN_TERM_DAYS,
    REQUIRED,
    TAX_RATE,
    TEXT_LIMITS,
)

VIOLATION_COLUMNS = ["table_name", "key_value", "rule"]
STATUS_RULES = ("unknown_status", "denial_fields_on_approved", "paid_at_not_paid")


def _violations(df: DataFrame, table: str, rule: Column | str) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(KEYS[table]).cast("long").alias("key_value"),
        rule_col.alias("rule"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).distinct()


def check_primary_key(df: DataFrame, table: str) -> DataFrame:
    """Key values that occur on two or more rows of ``table``."""
    key = KEYS[table]
    dup = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
    return _violations(dup, table, "duplicate_key")


def check_primary_keys(borrowers: DataFrame, loans: DataFrame, user_details: DataFrame) -> DataFrame:
    """Repeated keys in borrowers, loans and user_details."""
    return _union(
        [
            check_primary_key(borrowers, "borrowers"),
            check_primary_key(loans, "loans"),
            check_primary_key(user_details, "user_details"),
        ]
    )


def check_not_null(borrowers: DataFrame, loans: DataFrame, user_details: DataFrame) -> DataFrame:
    """NULL in a required column: one row per offending row and column."""
    tables = {"borrowers": borrowers, "loans": loans, "user_details": user_details}
    return _union([_broken(df, table, "null_") for table, df in tables.items()])


def check_foreign_key(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Loans whose (non-NULL) user_id matches no borrowers row."""
    orphans = loans.where(F.col("user_id").isNotNull()).join(
        borrowers.select("user_id").where(F.col("user_id").isNotNull()), on="user_id", how="left_anti"
    )
    return _union([_violations(orphans, "loans", "no_borrower")])


def check_lengths(df: DataFrame, table: str) -> DataFrame:
    """Text values longer than the declared length, counted in characters."""
    return _union([_broken(df, table, "too_long_")])


def check_text_lengths(borrowers: DataFrame, loans: DataFrame, user_details: DataFrame) -> DataFrame:
    """Over-long text in borrowers, loans and user_details."""
    return _union(
        [
            check_lengths(borrowers, "borrowers"),
            check_lengths(loans, "loans"),
            check_lengths(user_details, "user_details"),
        ]
    )


def check_status_fields(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Unknown statuses, denial data on approved clients, payment dates on unpaid loans."""
    return _union([_broken(borrowers, "borrowers", *STATUS_RULES), _broken(loans, "loans", *STATUS_RULES)])


def check_loan_term(loans: DataFrame, days: int = LOAN_TERM_DAYS) -> DataFrame:
    """Loans whose due date is not ``days`` calendar days after the issue date."""
    return _union([_broken(loans, "loans", "term_not_", days=days)])


def check_loan_amounts(loans: DataFrame, tax_rate: float = TAX_RATE, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Tax not ``tax_rate`` of principal, or due amount below principal plus tax.

    The interest part of the due amount is not specified, so only that lower
    bound is checked.
    """
    return _union([_broken(loans, "loans", "tax_", "due_below_", tax_rate=tax_rate, tolerance=tolerance)])


def check_credit_limit(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Loans whose principal exceeds the client's current credit limit.

    A loan breaks the rule if it exceeds the limit of any of the client's
    borrowers rows. Those are joined as they are, not reduced first, so that
    Spark can split the join for a client with very many loans.
    """
    limits = borrowers.select("user_id", F.col("credit_limit").alias("_limit"))
    over = loans.join(limits, on="user_id", how="inner").where(F.col("loan_amount") > F.col("_limit"))
    return _union([_violations(over, "loans", "over_credit_limit")])


def loan_timeline(loans: DataFrame) -> DataFrame:
    """Per borrower, loans in issue order with what the earlier loans imply.

    Loans are first reduced to one row per (user_id, created_at, loan_id), so
    identical or restated rows of one loan count once and never count as
    earlier than each other. For each such row the result carries, over the
    strictly earlier loans of the same borrower:

    - ``earlier_never_closes``: some earlier loan is 'ongoing';
    - ``earlier_latest_close``: the latest close time of earlier loans, a loan
      closing at ``paid_at`` if 'paid' and at ``due_at`` if 'default';
    - ``earlier_first_default_due``: the earliest due time of earlier 'default' loans.

    ``has_known_status`` tells whether the loan itself has a known status.
    The scan is :func:`loanlens.operators.sequence.running_before`, which keeps
    a borrower with a very large number of loans spread over many tasks.
    """
    status = F.col("status")
    close_at = F.when(status == "paid", F.col("paid_at")).when(status == "default", F.col("due_at"))
    grouped = (
        loans.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "created_at", "loan_id")
        .agg(
            F.max(status.isin(*LOAN_STATUSES)).alias("has_known_status"),
            F.max(status == "ongoing").alias("_never"),
            F.max(close_at).alias("_close"),
            F.min(F.when(status == "default", F.col("due_at"))).alias("_default_due"),
        )
    )
    return running_before(
        grouped,
        keys=["user_id"],
        order=["created_at", "loan_id"],
        measures=[
            Running("earlier_never_closes", "any", F.coalesce(F.col("_never"), F.lit(False))),
            Running("earlier_latest_close", "max", F.col("_close")),
            Running("earlier_first_default_due", "min", F.col("_default_due")),
        ],
    )


def _open_condition():
    open_at_issue = F.col("earlier_never_closes") | (F.col("earlier_latest_close") > F.col("created_at"))
    return F.coalesce(F.col("has_known_status"), F.lit(False)) & F.coalesce(open_at_issue, F.lit(False))


def _open_loan_violations(timeline: DataFrame) -> DataFrame:
    return _violations(timeline.where(_open_condition()), "loans", "overlapping_open_loan")


def check_single_open_loan(loans: DataFrame) -> DataFrame:
    """Loans issued while an earlier loan of the same client was still open.

    An earlier 'paid' loan is open until ``paid_at`` (no payment time never
    blocks), a 'default' one until ``due_at``, an 'ongoing' one forever. Only
    loans with an issue time and a known status take part.
    """
    known = loans.where(F.col("status").isin(*LOAN_STATUSES))
    return _union([_open_loan_violations(loan_timeline(known))])


def _after_default_violations(timeline: DataFrame) -> DataFrame:
    bad = timeline.where(F.col("earlier_first_default_due") <= F.col("created_at"))
    return _violations(bad, "loans", "issued_after_default")


def _after_denial_rows(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Loans issued after a denial of their client, once per such denial."""
    denials = borrowers.where(F.col("denied_at").isNotNull()).select("user_id", F.col("denied_at").alias("_denied"))
    return loans.where(F.col("created_at").isNotNull()).join(denials, on="user_id", how="inner").where(
        F.col("created_at") > F.col("_denied")
    )


def _after_denial_violations(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    return _violations(_after_denial_rows(loans, borrowers), "loans", "issued_after_denial")


def check_borrower_eligibility(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Loans issued after the client was denied, or on or after an earlier default.

    A default is taken to start at the defaulted loan's due time, as no default
    date is stored.
    """
    return _union([_after_denial_violations(loans, borrowers), _after_default_violations(loan_timeline(loans))])


def lending_rule_violations(loans: DataFrame, borrowers: DataFrame, with_user: bool = False) -> DataFrame:
    """The one-open-loan and eligibility checks together, sharing one ordered scan.

    With ``with_user`` the borrower's user_id is kept as a fourth column, so a
    caller can replace the violations of chosen borrowers.
    """
    timeline = loan_timeline(loans)
    parts = [
        (timeline.where(_open_condition()), "overlapping_open_loan"),
        (timeline.where(F.col("earlier_first_default_due") <= F.col("created_at")), "issued_after_default"),
        (_after_denial_rows(loans, borrowers), "issued_after_denial"),
    ]
    if not with_user:
        return _union([_violations(df, "loans", rule) for df, rule in parts])
    return _union(
        [
            df.select(
                F.lit("loans").alias("table_name"),
                F.col("loan_id").cast("long").alias("key_value"),
                F.lit(rule).alias("rule"),
                F.col("user_id").cast("long").alias("user_id"),
            )
            for df, rule in parts
        ]
    )


def _row_rules(
    table: str, days: int = LOAN_TERM_DAYS, tax_rate: float = TAX_RATE, tolerance: float = AMOUNT_TOLERANCE
) -> list[tuple[Column, str]]:
    """Rules a single row can break, as (condition, rule name)."""
    status = F.col("status")
    rules = [(F.col(c).isNull(), f"null_{c}") for c in REQUIRED[table]]
    rules += [(F.char_length(c) > n, f"too_long_{c}") for c, n in TEXT_LIMITS[table].items()]
    if table == "borrowers":
        rules += [
            (status.isNull() | ~status.isin(*CLIENT_STATUSES), "unknown_status"),
            ((status == "approved") & (F.col("denied_reason").isNotNull() | F.col("denied_at").isNotNull()),
             "denial_fields_on_approved"),
        ]
    elif table == "loans":
        amount, tax, due = F.col("loan_amount"), F.col("tax"), F.col("due_amount")
        term = F.datediff(F.to_date("due_at"), F.to_date("created_at"))
        rules += [
            (status.isNull() | ~status.isin(*LOAN_STATUSES), "unknown_status"),
            (F.col("paid_at").isNotNull() & (status.isNull() | (status != "paid")), "paid_at_not_paid"),
            (F.col("created_at").isNotNull() & F.col("due_at").isNotNull() & (term != days),
             f"term_not_{days}_days"),
            (amount.isNotNull() & tax.isNotNull() & (F.abs(tax - F.lit(tax_rate) * amount) > F.lit(tolerance)),
             "tax_mismatch"),
            (amount.isNotNull() & tax.isNotNull() & due.isNotNull() & (due < amount + tax - F.lit(tolerance)),
             "due_below_principal_plus_tax"),
        ]
    return rules


def _exploded(df: DataFrame, table: str, rules: list[tuple[Column, str]]) -> DataFrame:
    names = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for c, n in rules]), lambda r: r.isNotNull())
    return df.select(
        F.lit(table).alias("table_name"), F.col(KEYS[table]).cast("long").alias("key_value"), F.explode(names).alias("rule")
    )


def _broken(df: DataFrame, table: str, *names: str, **limits) -> DataFrame:
    """Violations of the row rules whose names start with one of ``names``, in one pass over ``df``."""
    return _exploded(df, table, [(c, n) for c, n in _row_rules(table, **limits) if n.startswith(names)])


def all_violations(borrowers: DataFrame, loans: DataFrame, user_details: DataFrame) -> DataFrame:
    """Every integrity and lending-rule check over the three tables, without repeats.

    The same rules as the single checks, evaluated with fewer passes over the
    data: one pass per table for the rules a row can break on its own, in
    which loans are also joined once to the borrowers rows for the
    missing-borrower, limit and denial rules; one aggregation per table for repeated
    keys; and one ordered scan of loans for the open-loan and default rules.

    Borrowers rows are joined as they are, so that Spark can split the join for
    a client with very many loans; a violation found on several of a client's
    rows counts once.
    """
    terms = borrowers.select(
        "user_id", F.col("credit_limit").alias("_limit"), F.col("denied_at").alias("_denied"), F.lit(True).alias("_known")
    )
    with_client = loans.join(terms, on="user_id", how="left")
    client_rules = [
        (F.col("user_id").isNotNull() & F.col("_known").isNull(), "no_borrower"),
        (F.col("loan_amount") > F.col("_limit"), "over_credit_limit"),
        (F.col("created_at").isNotNull() & (F.col("created_at") > F.col("_denied")), "issued_after_denial"),
    ]
    timeline = loan_timeline(loans)
    parts = [
        _exploded(borrowers, "borrowers", _row_rules("borrowers")),
        _exploded(user_details, "user_details", _row_rules("user_details")),
        _exploded(with_client, "loans", _row_rules("loans") + client_rules),
        check_primary_key(borrowers, "borrowers"),
        check_primary_key(loans, "loans"),
        check_primary_key(user_details, "user_details"),
        _violations(timeline.where(_open_condition()), "loans", "overlapping_open_loan"),
        _violations(timeline.where(F.col("earlier_first_default_due") <= F.col("created_at")), "loans",
                    "issued_after_default"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def violation_counts(violations: DataFrame) -> DataFrame:
    """Number of violations per (table_name, rule)."""
    return (
        violations.groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).cast("long").alias("violations"))
        .orderBy("table_name", "rule")
    )
