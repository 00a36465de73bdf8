"""Batch client mutations: additions and updates with validation.

Requests are first classified, then applied:

- :func:`classify_requests` gives every request one outcome: 'inserted',
  'applied', 'superseded' or 'rejected' (with a ``reason``);
- :func:`apply_outcomes` turns the borrowers table and the classified
  requests into the new borrowers table.

``request_seq`` is the call order. Every decision is per user_id, so one pass
over the requests (a window per client over the request table, which is small
next to borrowers) and one lookup of the named ids in borrowers decide a whole
batch, with the same result as making the calls one at a time in order. One
bad request never blocks the others.

The convenience functions return ``(new_borrowers, outcomes)``; ``outcomes``
has ``request_seq``, ``source`` (the request table), ``user_id``, ``outcome``
and ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.schemas import TEXT_LIMITS

_LIMITS = TEXT_LIMITS["borrowers"]
OUTCOME_COLUMNS = ["request_seq", "source", "user_id", "outcome", "reason"]
ADDITIONS = "add_requests"
UPDATES = "update_requests"
#: What a request can change on a client.
REQUESTED_COLUMNS = ["status", "credit_limit", "interest_rate", "denied_reason", "denied_at"]


def normalize_denial(requests: DataFrame, as_of: Column) -> DataFrame:
    """Keep the denial reason and stamp ``denied_at = as_of`` only when status is
    exactly 'denied'; otherwise clear both."""
    denied = F.coalesce(F.col("status") == "denied", F.lit(False))
    return requests.withColumn("denied_reason", F.when(denied, F.col("denied_reason"))).withColumn(
        "denied_at", F.when(denied, as_of)
    )


def _whole(c: str, dtype: str) -> Column:
    """A requested amount as an integer, rounded to the nearest, halves to even
    (NULL when it cannot be represented)."""
    return F.bround(F.col(c), 0).try_cast(dtype)


def _representable(c: str, dtype: str) -> Column:
    return F.col(c).isNull() | _whole(c, dtype).isNotNull()


def _requests(additions: DataFrame | None, updates: DataFrame | None, as_of: Column) -> DataFrame:
    parts = []
    if additions is not None:
        parts.append(
            additions.select(
                "request_seq", "user_id", "status", F.col("batch").cast("int"), "credit_limit", "interest_rate",
                "denied_reason", F.lit(ADDITIONS).alias("source"),
            )
        )
    if updates is not None:
        parts.append(
            updates.select(
                "request_seq", "user_id", "status", F.lit(None).cast("int").alias("batch"), "credit_limit",
                "interest_rate", "denied_reason", F.lit(UPDATES).alias("source"),
            )
        )
    reqs = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return normalize_denial(reqs, as_of)


def classify_requests(
    borrowers: DataFrame, additions: DataFrame | None, updates: DataFrame | None, as_of: Column
) -> DataFrame:
    """Decide every request as if the calls were made one at a time in ``request_seq`` order.

    An addition is rejected for a NULL id ('null_user_id'), a status over 20
    characters ('status_too_long'), a kept reason over 200 ('reason_too_long'),
    a limit or rate that is no representable integer ('amount_out_of_range'),
    an id already in borrowers ('user_exists') or an id a valid earlier
    addition inserted ('duplicate_request'). An update is rejected for the same
    length and NULL faults, or when its client is neither in borrowers nor
    inserted by an earlier addition ('unknown_user'). Of the valid updates of a
    client the last is 'applied' and the others 'superseded'.

    Returns the requests (denial fields normalized) with ``source``,
    ``outcome`` and ``reason``.
    """
    reqs = _requests(additions, updates, as_of)
    named = reqs.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    existing = borrowers.select("user_id").join(named, on="user_id", how="left_semi").distinct()
    reqs = reqs.join(existing.withColumn("_exists", F.lit(True)), on="user_id", how="left").withColumn(
        "_exists", F.coalesce(F.col("_exists"), F.lit(False))
    )
    basic = (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.char_length("status") > _LIMITS["status"], F.lit("status_too_long"))
        .when(F.char_length("denied_reason") > _LIMITS["denied_reason"], F.lit("reason_too_long"))
        .when(
            ~(_representable("credit_limit", "long") & _representable("interest_rate", "int")),
            F.lit("amount_out_of_range"),
        )
    )
    is_add = F.col("source") == ADDITIONS
    per_client = Window.partitionBy("user_id")
    reqs = reqs.withColumn("_basic", basic).withColumn(
        "_added_at",
        F.min(F.when(is_add & F.col("_basic").isNull() & ~F.col("_exists"), F.col("request_seq"))).over(per_client),
    )
    present = F.col("_exists") | F.coalesce(F.col("request_seq") > F.col("_added_at"), F.lit(False))
    reason = (
        F.when(F.col("_basic").isNotNull(), F.col("_basic"))
        .when(is_add & F.col("_exists"), F.lit("user_exists"))
        .when(is_add & (F.col("request_seq") != F.col("_added_at")), F.lit("duplicate_request"))
        .when(~is_add & ~present, F.lit("unknown_user"))
    )
    reqs = reqs.withColumn("reason", reason).withColumn(
        "_last", F.max(F.when(~is_add & F.col("reason").isNull(), F.col("request_seq"))).over(per_client)
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(is_add, F.lit("inserted"))
        .when(F.col("request_seq") == F.col("_last"), F.lit("applied"))
        .otherwise(F.lit("superseded"))
    )
    return reqs.withColumn("outcome", outcome).drop("_exists", "_basic", "_added_at", "_last")


def apply_outcomes(borrowers: DataFrame, classified: DataFrame, as_of: Column) -> DataFrame:
    """The borrowers table after the classified requests.

    Inserted additions become rows with ``created_at = as_of``; each client's
    applied update overwrites status, credit limit, interest rate and both
    denial fields (NULLs too) on every row of that client, keeping
    ``user_id``, ``created_at`` and ``batch``.
    """
    inserted = classified.where(F.col("outcome") == "inserted").select(
        F.col("user_id").cast("long"),
        as_of.alias("created_at"),
        "status",
        F.col("batch").cast("int"),
        _whole("credit_limit", "long").alias("credit_limit"),
        _whole("interest_rate", "int").alias("interest_rate"),
        "denied_reason",
        F.col("denied_at").cast("timestamp_ntz"),
    )
    winners = classified.where(F.col("outcome") == "applied").select(
        "user_id",
        F.lit(True).alias("_hit"),
        F.col("status").alias("_status"),
        _whole("credit_limit", "long").alias("_limit"),
        _whole("interest_rate", "int").alias("_rate"),
        F.col("denied_reason").alias("_reason"),
        F.col("denied_at").alias("_denied_at"),
    )
    rows = borrowers.unionByName(inserted).join(winners, on="user_id", how="left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))

    def pick(new: str, old: str) -> Column:
        return F.when(hit, F.col(new)).otherwise(F.col(old))

    return rows.select(
        "user_id",
        "created_at",
        pick("_status", "status").alias("status"),
        "batch",
        pick("_limit", "credit_limit").alias("credit_limit"),
        pick("_rate", "interest_rate").alias("interest_rate"),
        pick("_reason", "denied_reason").alias("denied_reason"),
        pick("_denied_at", "denied_at").cast("timestamp_ntz").alias("denied_at"),
    )


def outcomes_of(classified: DataFrame) -> DataFrame:
    """One row per request: request_seq, source, user_id, outcome, reason."""
    return classified.select(
        F.col("request_seq").cast("long"), "source", F.col("user_id").cast("long"), "outcome", "reason"
    )


def add_clients(borrowers: DataFrame, requests: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Insert new clients with ``created_at = as_of``; see :func:`classify_requests`."""
    classified = classify_requests(borrowers, requests, None, as_of)
    return apply_outcomes(borrowers, classified, as_of), outcomes_of(classified)


def update_clients(borrowers: DataFrame, requests: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Overwrite status, limit, rate and denial fields of known clients; see :func:`classify_requests`."""
    classified = classify_requests(borrowers, None, requests, as_of)
    return apply_outcomes(borrowers, classified, as_of), outcomes_of(classified)


def apply_requests(
    borrowers: DataFrame, additions: DataFrame, updates: DataFrame, as_of: Column
) -> tuple[DataFrame, DataFrame]:
    """Apply additions and updates together in ``request_seq`` order."""
    classified = classify_requests(borrowers, additions, updates, as_of)
    return apply_outcomes(borrowers, classified, as_of), outcomes_of(classified)


def rejected(outcomes: DataFrame) -> DataFrame:
    """The rejected requests of an outcomes table."""
    return outcomes.where(F.col("outcome") == "rejected").select("request_seq", "source", "user_id", "reason")


def change_log(classified: DataFrame) -> DataFrame:
    """One row per request that changed the borrowers table, in call order per client.

    For inserted additions and for updates that were applied or later
    superseded (each was in force until the next one): ``change`` ('insert' or
    'update') and the status, credit limit and interest rate before and after.
    Before an insertion there is nothing; before a client's first update are
    its borrowers values (kept on the classified rows as ``_before``), and
    before a later update the values the previous change set.
    """
    accepted = classified.where(F.col("outcome").isin("inserted", "applied", "superseded"))
    after = F.struct(
        F.col("status").alias("status"),
        _whole("credit_limit", "long").alias("credit_limit"),
        _whole("interest_rate", "int").alias("interest_rate"),
    )
    in_order = Window.partitionBy("user_id").orderBy("request_seq")
    rows = accepted.select("user_id", "request_seq", "source", after.alias("_after"), "_before").withColumn(
        "_previous", F.lag("_after").over(in_order)
    )
    is_add = F.col("source") == ADDITIONS
    before = F.when(~is_add, F.coalesce(F.col("_previous"), F.col("_before")))
    return rows.select(
        F.col("user_id").cast("long"),
        F.col("request_seq").cast("long"),
        F.when(is_add, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        before.getField("status").alias("status_before"),
        F.col("_after.status").alias("status_after"),
        before.getField("credit_limit").alias("credit_limit_before"),
        F.col("_after.credit_limit").alias("credit_limit_after"),
        before.getField("interest_rate").alias("interest_rate_before"),
        F.col("_after.interest_rate").alias("interest_rate_after"),
    )


def client_change_log(
    borrowers: DataFrame, additions: DataFrame, updates: DataFrame, as_of: Column
) -> DataFrame:
    """The changes additions and updates make to borrowers, with values before and after.

    A client's values before its first update are those of its borrowers
    rows when all its rows agree on status, limit and rate; NULL otherwise.
    """
    classified = classify_requests(borrowers, additions, updates, as_of)
    state = F.struct(
        F.col("status").alias("status"),
        F.col("credit_limit").cast("long").alias("credit_limit"),
        F.col("interest_rate").cast("int").alias("interest_rate"),
    )
    current = borrowers.groupBy("user_id").agg(
        F.count_distinct(state).alias("_states"), F.max(state).alias("_state")
    ).select("user_id", F.when(F.col("_states") == 1, F.col("_state")).alias("_before"))
    with_before = classified.join(current, on="user_id", how="left")
    return change_log(with_before)
