"""Servicing: due payments, reminder and summary messages, activity figures.

Messages are rows of an outbox table ``(message_key, recipient, subject, body,
attachments)``; building the outbox sends nothing. Every job takes its
as-of time ``as_of`` explicitly, so a re-run for the same date gives the
same rows.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import as_timestamp, floor_days, money_text, money_total, reminder_every_days

REMINDER_SUBJECT = "Loan payment reminder"
SUMMARY_SUBJECT = "Loan operations summary"

# Message bodies; ${name} is replaced by the column of that name.
REMINDER_TEMPLATE = "Hello ${user_name}, your loan payment of ${due_amount} is due on ${due_date}."
SUMMARY_TEMPLATE = (
    "Activity in the ${days} days to ${date}: ${loan_issued} loans issued for ${issued_amount_text}; "
    "${loan_paid} loans paid for ${paid_amount_text}."
)

_PLACEHOLDER = re.compile(r"\$\{([A-Za-z_][A-Za-z0-9_]*)\}")


def render_template(df: DataFrame, template: str) -> Column:
    """One string column filling ``${name}`` placeholders from columns of ``df``.

    The template is split once on the driver into literal pieces and column
    references, so rendering is a single ``concat`` evaluated on the executors.
    A NULL value prints 'n/a'. A placeholder naming a missing column raises
    before any job runs.
    """
    pieces: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        name = m.group(1)
        if name not in df.columns:
            raise ValueError(f"template names unknown column {name!r}")
        if m.start() > pos:
            pieces.append(F.lit(template[pos : m.start()]))
        pieces.append(F.coalesce(F.col(name).cast("string"), F.lit("n/a")))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")


def due_payments(user_details: DataFrame, loans: DataFrame, as_of: Column, *keep: str) -> DataFrame:
    """Ongoing loans due strictly after ``as_of``, with the client's name and e-mail.

    One row per pair of a contact row and a loan of the same client; clients
    without a contact row and overdue loans drop out. ``due_in`` is the number
    of whole days left, rounded down. ``as_of`` may be a column of ``loans``; columns
    named in ``keep`` are passed on.
    """
    due = loans.where((F.col("status") == "ongoing") & (F.col("due_at") > as_of)).select(
        "user_id", "loan_id", "due_amount", "due_at", floor_days(as_of, F.col("due_at")).alias("due_in"), *keep
    )
    joined = due.join(user_details.select("user_id", "user_name", "user_email"), on="user_id", how="inner")
    return joined.select(
        F.col("user_id").cast("long"),
        "user_name",
        "user_email",
        "due_amount",
        "due_at",
        "due_in",
        F.col("loan_id").cast("long"),
        *keep,
    )


def reminder_cadence(due: DataFrame) -> DataFrame:
    """Add ``reminder_every_days``: 14 days if 60 or more are left, 7 if 14 or more, 3 if 7 or more, else 1."""
    return due.withColumn("reminder_every_days", reminder_every_days("due_in"))


def _text(value: str | Column) -> Column:
    return F.lit(value) if isinstance(value, str) else value.cast("string")


def reminder_messages(due: DataFrame, run_date: str | Column, *keep: str) -> DataFrame:
    """Reminder messages for due-payment rows (``due_payments`` columns).

    The body names the client, the full due amount with two decimals and the
    due date; the cadence is carried as ``reminder_every_days``.
    """
    fields = reminder_cadence(due).select(
        "*",
        money_text("due_amount").alias("_amount"),
        F.date_format(F.to_date("due_at"), "yyyy-MM-dd").alias("due_date"),
    ).drop("due_amount").withColumnRenamed("_amount", "due_amount")
    return fields.select(
        F.concat(F.lit("reminder/"), _text(run_date), F.lit("/"), F.col("loan_id").cast("string")).alias("message_key"),
        F.col("user_email").alias("recipient"),
        F.lit(REMINDER_SUBJECT).alias("subject"),
        render_template(fields, REMINDER_TEMPLATE).alias("body"),
        F.array().cast("array<string>").alias("attachments"),
        "user_id",
        "loan_id",
        "due_in",
        "reminder_every_days",
        *keep,
    )


def reminder_outbox(user_details: DataFrame, loans: DataFrame, as_of: Column, run_date: str) -> DataFrame:
    """One reminder message per due loan, with its cadence; identical messages appear once."""
    return reminder_messages(due_payments(user_details, loans, as_of), run_date).distinct()


def activity_digest(loans: DataFrame, as_of: Column, days: int = 70) -> DataFrame:
    """Loans issued and loans paid after ``as_of - days``, with their amounts.

    Always exactly one row, computed in one scan. Both bounds are strict and
    there is no upper bound. Empty sums are NULL and counts 0.
    """
    return loans.agg(*_activity(as_of, days))


def _activity(as_of: Column, days: int) -> list[Column]:
    since = as_of - F.make_dt_interval(F.lit(days))
    issued = F.col("created_at") > since
    paid = F.col("paid_at") > since
    return [
        F.count_if(issued).cast("long").alias("loan_issued"),
        money_total(F.when(issued, F.col("loan_amount"))).alias("total_issued_amount"),
        F.count_if(paid).cast("long").alias("loan_paid"),
        money_total(F.when(paid, F.col("amount_paid"))).alias("total_paid_amount"),
    ]


def summary_outbox(
    loans: DataFrame, as_of: Column, run_date: str, recipient: str, attachments: list[str], days: int = 70
) -> DataFrame:
    """The operations summary message: the activity figures, the period and the attachments."""
    return summary_messages(activity_digest(loans, as_of, days), run_date, recipient, F.array(*map(F.lit, attachments)), days)


def summary_messages(
    digest: DataFrame, run_date: str | Column, recipient: str, attachments: Column, days: int, *keep: str
) -> DataFrame:
    """One summary message for each row of activity figures."""
    fields = digest.select(
        "*",
        F.lit(str(days)).alias("days"),
        _text(run_date).alias("date"),
        money_text("total_issued_amount").alias("issued_amount_text"),
        money_text("total_paid_amount").alias("paid_amount_text"),
    )
    body = render_template(fields, SUMMARY_TEMPLATE)
    return fields.select(
        F.concat(F.lit("summary/"), "date").alias("message_key"),
        F.lit(recipient).alias("recipient"),
        F.lit(SUMMARY_SUBJECT).alias("subject"),
        body.alias("body"),
        attachments.cast("array<string>").alias("attachments"),
        "loan_issued",
        "total_issued_amount",
        "loan_paid",
        "total_paid_amount",
        *keep,
    )


def scheduled_messages(
    user_details: DataFrame, loans: DataFrame, runs: list[_dt.datetime], recipient: str, attachments: dict[_dt.date, list[str]],
    days: int = 70,
) -> DataFrame:
    """Reminders and summaries of several runs: ``run_date`` and the message columns.

    Every run gives the messages it would give alone. Loans are read once for the
    reminders of all runs, each with the runs before its due time, and once for
    all summaries. ``attachments`` names the files of each run date's summary.
    """
    times = F.array(*map(as_timestamp, runs))
    waiting = loans.where(F.col("status") == "ongoing").withColumn("run_at", F.explode(F.filter(times, lambda t: t < F.col("due_at"))))
    waiting = waiting.withColumn("run_date", F.to_date("run_at"))
    due = due_payments(user_details, waiting, F.col("run_at"), "run_date")
    reminders = reminder_messages(due, F.col("run_date"), "run_date").distinct()
    figures = [
        F.struct(F.lit(t.date()).alias("run_date"), F.array(*map(F.lit, attachments[t.date()])).alias("files"), *_activity(as_timestamp(t), days))
        for t in runs
    ]
    digests = loans.agg(F.array(*figures).alias("runs")).select(F.inline("runs"))
    summaries = summary_messages(digests, F.col("run_date"), recipient, F.col("files"), days, "run_date")
    message = ["run_date", "message_key", "recipient", "subject", "body", "attachments"]
    return reminders.select(message).union(summaries.select(message))


def overdue_ongoing_loans(loans: DataFrame, as_of: Column) -> DataFrame:
    """Loans still 'ongoing' at or after their due time, with days overdue and balance."""
    late = loans.where((F.col("status") == "ongoing") & (F.col("due_at") <= as_of))
    return late.select(
        F.col("user_id").cast("long"),
        F.col("loan_id").cast("long"),
        "due_at",
        floor_days(F.col("due_at"), as_of).alias("days_overdue"),
        (F.col("due_amount") - F.col("amount_paid")).alias("balance"),
    )


def reminder_calendar(user_details: DataFrame, loans: DataFrame, as_of: Column) -> DataFrame:
    """Planned reminder dates per due loan: the run date, then every cadence days,
    while strictly before the due date. At most one row per loan and date."""
    due = reminder_cadence(due_payments(user_details, loans, as_of))
    first = F.to_date(as_of)
    last = F.date_sub(F.to_date("due_at"), 1)
    dates = F.when(
        last >= first, F.sequence(first, last, F.make_interval(days=F.col("reminder_every_days")))
    ).otherwise(F.array().cast("array<date>"))
    return (
        due.select("user_id", "loan_id", F.explode(dates).alias("remind_on"))
        .distinct()
    )


def unreachable_borrowers(loans: DataFrame, user_details: DataFrame, as_of: Column) -> DataFrame:
    """Clients with loans awaiting payment whom no reminder can reach.

    Reason 'no_contact_row' when the client has no contact row, 'no_email' when
    every contact row has a NULL or blank e-mail.
    """
    waiting = (
        loans.where((F.col("status") == "ongoing") & (F.col("due_at") > as_of))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("ongoing_loans"))
    )
    usable = F.length(F.regexp_replace(F.coalesce(F.col("user_email"), F.lit("")), r"^\s+|\s+$", "")) > 0
    contacts = user_details.groupBy("user_id").agg(F.max(usable).alias("_usable"))
    j = waiting.join(contacts, on="user_id", how="left")
    reason = F.when(F.col("_usable").isNull(), F.lit("no_contact_row")).when(~F.col("_usable"), F.lit("no_email"))
    return j.select(F.col("user_id").cast("long"), reason.alias("reason"), F.col("ongoing_loans").cast("long")).where(
        F.col("reason").isNotNull()
    )
