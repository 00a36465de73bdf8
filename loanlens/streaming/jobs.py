"""Streaming ingestion, reporting and alerting over the lending feeds.

Each ``start_*`` function starts a streaming query and returns it; outputs go
to versioned folders under ``target_root`` (see :mod:`loanlens.streaming.sinks`)
and progress to ``checkpoint_dir``. ``read_*`` functions read a job's current
output back as a DataFrame.

Keyed tables (loans, borrowers, contacts) are logs of records: a micro-batch
adds its own, and readers take the last record per key in arrival order or the
whole history (see :mod:`loanlens.streaming.records`). Results do not depend on
how the feed is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from loanlens.config import join_path
from loanlens.functions.exprs import floor_days, money, money_parts, money_sum, pct, r2, r2_exact
from loanlens.operators import checks, clients, servicing
from loanlens.operators.sequence import Running, running_before
from loanlens.schemas import ADD_REQUESTS, SCHEMAS, TEXT_LIMITS, UPDATE_REQUESTS
from loanlens.sources import versions
from loanlens.streaming import records
from loanlens.streaming.feeds import ARRIVAL
from loanlens.streaming.sinks import (
    already_done,
    append_batch,
    append_keyed,
    batch_label,
    merge_into,
    read_appended,
    read_keyed,
)


def _start(df: DataFrame, name: str, checkpoint_dir: str, handler, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    """Start a query whose micro-batches go to ``handler`` with a label that names stream and batch."""

    def labelled(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_label(batch.sparkSession, checkpoint_dir, batch_id))

    writer = df.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.foreachBatch(labelled).start()


def _reasons(rules: list[tuple[Column, str]]) -> Column:
    return F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for c, n in rules]), lambda r: r.isNotNull()
    )


# --- Keyed upserts ------------------------------------------------------------------


def _upsert_handler(key: str, rules_for, target_root: str):
    def handle(batch: DataFrame, label: str) -> None:
        # The micro-batch is read once per write; a replayed batch reads the same files.
        tagged = rules_for(batch)
        bad = tagged.where(F.size("_reasons") > 0).select(key, *ARRIVAL, F.explode("_reasons").alias("reason"))
        append_batch(bad, join_path(target_root, "quarantine"), label)
        good = tagged.where(F.size("_reasons") == 0).select(*batch.columns)
        records.append_records(good, target_root, label, key)

    return handle


def start_loan_upsert(feed: DataFrame, borrowers: DataFrame, target_root: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep a clean loans table from the loans feed; invalid records go to quarantine.

    A record is invalid with a NULL user_id or loan_id, a status over 20
    characters, or a user_id with no borrowers row. The last valid record of a
    loan_id in arrival order wins, so a restatement replaces the earlier row.
    """
    known = borrowers.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_known", F.lit(True))

    def rules_for(batch: DataFrame) -> DataFrame:
        b = batch.join(known, on="user_id", how="left")
        return b.withColumn(
            "_reasons",
            _reasons(
                [
                    (F.col("user_id").isNull(), "null_user_id"),
                    (F.col("loan_id").isNull(), "null_loan_id"),
                    (F.char_length("status") > TEXT_LIMITS["loans"]["status"], "too_long_status"),
                    (F.col("user_id").isNotNull() & F.col("_known").isNull(), "no_borrower"),
                ]
            ),
        )

    handler = _upsert_handler("loan_id", rules_for, target_root)
    return _start(feed, "loan_upsert", checkpoint_dir, handler, available_now=available_now)


def _start_null_key_upsert(feed: DataFrame, table: str, target_root: str, checkpoint_dir: str,
                           available_now: bool) -> StreamingQuery:
    def rules_for(batch: DataFrame) -> DataFrame:
        return batch.withColumn("_reasons", _reasons([(F.col("user_id").isNull(), "null_user_id")]))

    handler = _upsert_handler("user_id", rules_for, target_root)
    return _start(feed, f"{table}_upsert", checkpoint_dir, handler, available_now=available_now)


def start_borrower_upsert(feed: DataFrame, target_root: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep a current borrowers table: the last record per user_id wins, NULLs included."""
    return _start_null_key_upsert(feed, "borrowers", target_root, checkpoint_dir, available_now)


def start_contact_upsert(feed: DataFrame, target_root: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep a current contact table: the last record per user_id wins, values unchanged."""
    return _start_null_key_upsert(feed, "user_details", target_root, checkpoint_dir, available_now)


def read_upserted(spark, target_root: str) -> DataFrame | None:
    """The current table kept by an upsert job: the last record of every key."""
    found = records.read_records(spark, target_root)
    return None if found is None else records.latest_records(found)


def read_history(spark, target_root: str) -> DataFrame | None:
    """Every version of every key that an upsert job has received, with ``version`` and ``is_current``."""
    found = records.read_records(spark, target_root)
    return None if found is None else records.record_versions(found)


# --- Monthly issuance ------------------------------------------------------------------


def start_monthly_issuance(feed: DataFrame, target_root: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep monthly issuance current as loans arrive; late records update their month.

    The running sums live in the streaming state (no watermark, so nothing is
    dropped for lateness; the state holds one row per month). Each micro-batch
    emits the months it changed, which replace those months of the same feed in
    the table; reading adds up the feeds.
    """
    parts = {"lent": money_parts("loan_amount"), "earned": money_parts("due_amount", "loan_amount", "tax")}
    agg = feed.groupBy(F.year("created_at").alias("years"), F.month("created_at").alias("months")).agg(
        F.count(F.lit(1)).alias("loans"),
        *[part.alias(f"{name}_{kind}") for name, both in parts.items() for part, kind in zip(both, ("exact", "rest"))],
    )
    table = join_path(target_root, "table")

    def handle(batch: DataFrame, label: str) -> None:
        rows = batch.withColumn("feed", F.lit(label.rsplit("-", 1)[0]))
        keys = ["feed", "years", "months"]
        versions.update_version(batch.sparkSession, table, label, lambda current: merge_into(current, rows, keys))

    return _start(agg, "monthly_issuance", checkpoint_dir, handle, output_mode="update", available_now=available_now)


def read_monthly_issuance(spark, target_root: str) -> DataFrame | None:
    """The monthly figures of all feeds, as :func:`loanlens.operators.reports.monthly_issuance` gives them."""
    feeds = versions.read_version(spark, join_path(target_root, "table"))
    if feeds is None:
        return None
    total = lambda name: money_sum(F.sum(f"{name}_exact"), F.sum(f"{name}_rest"))
    months = feeds.groupBy("years", "months").agg(
        F.sum("loans").alias("loan_issued"), total("lent").alias("total_loan_amount"), total("earned").alias("expected_earning")
    )
    return months.withColumn("expected_earning_rate", pct("expected_earning", "total_loan_amount")).orderBy(
        F.asc_nulls_last("years"), F.asc_nulls_last("months")
    )


# --- Loan balances ------------------------------------------------------------------------


def start_loan_balances(feed: DataFrame, loans: DataFrame, target_root: str, checkpoint_dir: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Keep the paid total and the open balance of every loan current as payments arrive.

    Identical payments count once, however far apart they arrive: the streaming
    state remembers them, and holds the running totals of each loan. A
    micro-batch appends the new totals of the loans it touched and leaves the
    rest of the table alone. Payments without time or amount, or on an unknown
    loan, go to a quarantine with a reason, written by a second query.
    Identical payments in two feeds on one target count once in each.
    """
    due = loans.groupBy("loan_id").agg(F.max("due_amount").alias("due_amount"), F.lit(True).alias("known"))
    payments = feed.select(*[f.name for f in SCHEMAS["payments"].fields]).join(due, "loan_id", "left")
    valid = F.col("paid_at").isNotNull() & F.col("amount").isNotNull() & F.col("known").isNotNull()
    reason = F.when(F.col("paid_at").isNull(), "null_paid_at").when(F.col("amount").isNull(), "null_amount").otherwise("no_loan")

    exact, rest = money_parts("amount")
    once = payments.where(valid).dropDuplicates(["payment_id", "loan_id", "paid_at", "amount"])
    totals = once.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payment_cnt"), exact.alias("exact"), rest.alias("rest"),
        F.max("paid_at").alias("last_paid_at"), F.max("due_amount").alias("due_amount"),
    )
    table, quarantine = join_path(target_root, "totals"), join_path(target_root, "quarantine")

    def add_totals(batch: DataFrame, label: str) -> None:
        append_batch(batch.withColumn("feed", F.lit(label.rsplit("-", 1)[0])), table, label)

    def set_aside(batch: DataFrame, label: str) -> None:
        append_batch(batch, quarantine, label)

    bad = payments.where(~valid).withColumn("reason", reason).drop("due_amount", "known")
    return [
        _start(totals, "loan_balances", join_path(checkpoint_dir, "totals"), add_totals, "update", available_now),
        _start(bad, "payment_quarantine", join_path(checkpoint_dir, "quarantine"), set_aside, available_now=available_now),
    ]


TOTALS_SCHEMA = (
    "loan_id bigint, payment_cnt bigint, exact decimal(38,10), rest double, last_paid_at timestamp_ntz, due_amount double, feed string"
)


def read_loan_balances(spark, target_root: str) -> DataFrame:
    """Per loan with payments: their number, sum and latest time, and what is still owed."""
    appended = read_appended(spark, join_path(target_root, "totals"), TOTALS_SCHEMA)
    # Every change of a loan's totals adds payments, so the row with the most is the latest.
    latest = appended.groupBy("loan_id", "feed").agg(F.max_by(F.struct(*appended.columns[1:-1]), "payment_cnt").alias("t"))
    paid = money_sum(F.sum("t.exact"), F.sum("t.rest"))
    exact = money(F.max("t.due_amount")) - F.sum("t.exact")
    balance = F.when(F.count("t.rest") == 0, r2_exact(exact))
    return latest.groupBy("loan_id").agg(
        F.sum("t.payment_cnt").alias("payment_cnt"),
        r2(paid).alias("paid_total"),
        F.max("t.last_paid_at").alias("last_paid_at"),
        F.coalesce(balance, r2(F.max("t.due_amount") - paid)).alias("balance"),
    )


# --- Late arrivals -----------------------------------------------------------------------


def start_late_loan_audit(feed: DataFrame, target_root: str, checkpoint_dir: str, tolerance_days: int = 7,
                          available_now: bool = True) -> StreamingQuery:
    """Flag records issued more than ``tolerance_days`` before the newest issue time seen earlier.

    M, the largest issue time among all earlier records in arrival order, is
    a running maximum: within a micro-batch it comes from the ordered scan of
    :func:`loanlens.operators.sequence.running_before`, across micro-batches
    from the maximum kept after each batch.
    """
    late_root = join_path(target_root, "late")
    max_root = join_path(target_root, "_max_seen")

    def handle(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        if already_done(spark, max_root, label):
            return
        prev = versions.read_version(spark, max_root)
        rows = batch.where(F.col("created_at").isNotNull()).select("loan_id", "user_id", "created_at", *ARRIVAL)
        scanned = running_before(
            rows, keys=[], order=ARRIVAL, measures=[Running("_earlier_max", "max", F.col("created_at"))]
        )
        # The newest issue time of earlier micro-batches, as a scalar subquery.
        seen = (
            prev.select(F.max("max_created_at")).scalar()
            if prev is not None
            else F.lit(None).cast("timestamp_ntz")
        )
        newest = F.greatest(seen, F.col("_earlier_max"))
        late = scanned.where(
            newest.isNotNull() & (F.col("created_at") < newest - F.make_dt_interval(F.lit(tolerance_days)))
        ).select(
            F.col("loan_id").cast("long"),
            F.col("user_id").cast("long"),
            "created_at",
            floor_days(F.col("created_at"), newest).alias("lateness_days"),
        )
        append_batch(late, late_root, label)
        seen_here = rows.select(F.col("created_at").alias("max_created_at"))

        def newest_of(current: DataFrame | None) -> DataFrame:
            both = seen_here if current is None else seen_here.unionByName(current)
            return both.agg(F.max("max_created_at").alias("max_created_at"))

        versions.update_version(spark, max_root, label, newest_of)

    return _start(feed, "late_loan_audit", checkpoint_dir, handle, available_now=available_now)


LATE_SCHEMA = "loan_id bigint, user_id bigint, created_at timestamp_ntz, lateness_days int"


def read_late_loans(spark, target_root: str) -> DataFrame:
    return read_appended(spark, join_path(target_root, "late"), LATE_SCHEMA)


# --- Reminders -------------------------------------------------------------------------


def start_reminder_outbox(feed: DataFrame, user_details: DataFrame, as_of: Column, run_date: str, target_root: str,
                          checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write a reminder as soon as an ongoing loan not yet due arrives.

    The loan feed is joined to the static contact table; messages already
    written are dropped by the streaming deduplication state, and each
    micro-batch appends its new messages once.
    """
    due = feed.where((F.col("status") == "ongoing") & (F.col("due_at") > as_of)).select(
        "user_id", "loan_id", "due_amount", "due_at"
    )
    rows = due.join(user_details.select("user_id", "user_name", "user_email"), on="user_id", how="inner").select(
        F.col("user_id").cast("long"),
        "user_name",
        "user_email",
        "due_amount",
        "due_at",
        floor_days(as_of, F.col("due_at")).alias("due_in"),
        F.col("loan_id").cast("long"),
    )
    messages = servicing.reminder_messages(rows, run_date)
    unique = messages.dropDuplicates(
        ["message_key", "recipient", "subject", "body", "user_id", "loan_id", "due_in", "reminder_every_days"]
    )
    out = join_path(target_root, "outbox")

    def handle(batch: DataFrame, label: str) -> None:
        append_batch(batch, out, label)

    return _start(unique, "reminder_outbox", checkpoint_dir, handle, available_now=available_now)


OUTBOX_SCHEMA = (
    "message_key string, recipient string, subject string, body string, attachments array<string>, "
    "user_id bigint, loan_id bigint, due_in int, reminder_every_days int"
)


def read_reminder_outbox(spark, target_root: str) -> DataFrame:
    """All messages so far, each once, also if several feeds brought the same loan."""
    return read_appended(spark, join_path(target_root, "outbox"), OUTBOX_SCHEMA).distinct()


# --- Client requests -------------------------------------------------------------------------


REQUEST_COLUMNS = ["request_seq", "user_id", "status", "batch", "credit_limit", "interest_rate", "denied_reason", "source"]
REQUEST_SCHEMA = (
    "request_seq bigint, user_id bigint, status string, batch int, credit_limit double, interest_rate double, "
    "denied_reason string, source string"
)
REQUEST_STRUCT = StructType(
    [
        StructField("request_seq", LongType()),
        StructField("user_id", LongType()),
        StructField("status", StringType()),
        StructField("batch", IntegerType()),
        StructField("credit_limit", DoubleType()),
        StructField("interest_rate", DoubleType()),
        StructField("denied_reason", StringType()),
        StructField("source", StringType()),
    ]
)


def request_feed(additions: DataFrame, updates: DataFrame) -> DataFrame:
    """The add and update feeds as one stream of requests tagged with their source."""
    a = additions.select(*[c.name for c in ADD_REQUESTS.fields], F.lit("add_requests").alias("source"))
    u = updates.select(
        "request_seq", "user_id", "status", F.lit(None).cast("int").alias("batch"), "credit_limit",
        "interest_rate", "denied_reason", F.lit("update_requests").alias("source")
    )
    return a.unionByName(u).select(*REQUEST_COLUMNS)


def start_client_requests(requests: DataFrame, borrowers: DataFrame, as_of: Column, target_root: str,
                          checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Apply client additions and updates as they arrive, in request_seq order.

    Every request is logged, partitioned by a hash bucket of user_id. For the
    clients a micro-batch names, the borrowers rows and all logged requests of
    those clients (read from their buckets only) are replayed with
    :func:`loanlens.operators.clients.apply_requests`, and the result replaces
    those clients' rows. Clients are independent of each other, so this equals
    applying every request in order, whichever micro-batch a request arrives in.
    """
    log_root = join_path(target_root, "_requests")
    table = join_path(target_root, "table")
    outcome_root = join_path(target_root, "outcomes")
    update_cols = [f.name for f in UPDATE_REQUESTS.fields]
    add_cols = [f.name for f in ADD_REQUESTS.fields]

    def handle(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        if already_done(spark, table, label):
            return
        append_keyed(batch.select(*REQUEST_COLUMNS), log_root, label, "user_id")
        touched = batch.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        mine = (
            read_keyed(spark, log_root, REQUEST_STRUCT, touched, "user_id")
            .where(F.col("request_seq").isNotNull())
            .dropDuplicates(["request_seq", "source"])
        )
        base = borrowers.join(touched, on="user_id", how="left_semi")
        rows, outcomes = clients.apply_requests(
            base,
            mine.where(F.col("source") == "add_requests").select(*add_cols),
            mine.where(F.col("source") == "update_requests").select(*update_cols),
            as_of,
        )
        orphan = batch.where(F.col("user_id").isNull()).select(
            F.col("request_seq").cast("long"), "source", F.col("user_id").cast("long"),
            F.lit("rejected").alias("outcome"), F.lit("null_user_id").alias("reason"),
        )
        new_out = outcomes.unionByName(orphan)

        # The table is written last: it marks the micro-batch as done.
        versions.update_version(
            spark, outcome_root, label, lambda current: merge_into(current, new_out, ["request_seq", "source"])
        )
        versions.update_version(
            spark, table, label,
            lambda current: (borrowers if current is None else current)
            .join(touched, on="user_id", how="left_anti")
            .unionByName(rows),
        )

    return _start(requests, "client_requests", checkpoint_dir, handle, available_now=available_now)


def read_client_requests(spark, target_root: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The current borrowers table and the outcome of every request so far."""
    return (
        versions.read_version(spark, join_path(target_root, "table")),
        versions.read_version(spark, join_path(target_root, "outcomes")),
    )


# --- Lending-rule alerts ---------------------------------------------------------------------


LOG_SCHEMA = SCHEMAS["loans"]


def start_lending_rule_alerts(feed: DataFrame, borrowers: DataFrame, target_root: str, checkpoint_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Alerts for loans that break the one-open-loan rule or follow a denial or default.

    Each borrower's loans are kept in a log partitioned by a hash bucket of
    user_id (the per-borrower state). For the borrowers a micro-batch touches,
    the rules are re-evaluated over all their logged loans, read from their
    buckets only, and their alerts replaced, so an alert that later data no
    longer supports is withdrawn and the order of arrival does not matter.
    """
    log_root = join_path(target_root, "_loans")
    table = join_path(target_root, "alerts")
    columns = [f.name for f in LOG_SCHEMA.fields]

    def handle(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        if already_done(spark, table, label):
            return
        append_keyed(batch.select(*columns), log_root, label, "user_id")
        touched = batch.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        theirs = read_keyed(spark, log_root, LOG_SCHEMA, touched, "user_id")
        alerts = checks.lending_rule_violations(theirs, borrowers, with_user=True)
        versions.update_version(
            spark, table, label,
            lambda current: alerts
            if current is None
            else current.join(touched, on="user_id", how="left_anti").unionByName(alerts),
        )

    return _start(feed, "lending_rule_alerts", checkpoint_dir, handle, available_now=available_now)


def read_lending_rule_alerts(spark, target_root: str) -> DataFrame | None:
    t = versions.read_version(spark, join_path(target_root, "alerts"))
    return None if t is None else t.select("table_name", "key_value", "rule").distinct()
