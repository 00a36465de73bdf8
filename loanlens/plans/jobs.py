"""Jobs over a folder of lending tables.

Every job here takes ``(spark, source_dir)``: ``source_dir`` holds the tables
as ``<name>.parquet``. Reports return their DataFrame lazily. Jobs that keep
state (loads, mutations, outboxes, violation lists) write under an output
folder (``output_dir``, by default ``<warehouse>/loanlens``) and return what
they wrote, read back from storage.

The as-of time of every job defaults to the moment the portfolio data is
frozen at, 2024-01-25 00:00:00.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import join_path, new_run_folder, output_root, reliable_checkpoint
from loanlens.functions.exprs import as_timestamp
from loanlens.operators import approx, checks, clients, comparison, contacts, lending, modeling, payments, quality, reports, servicing
from loanlens.schemas import DATA_AS_OF
from loanlens.sources import files, jdbc, sql, versions
from loanlens.sources.tables import read_table, read_tables, table_path

AS_OF = _dt.datetime.fromisoformat(DATA_AS_OF)
RUN_DATE = AS_OF.date().isoformat()


def _as_of(as_of: _dt.datetime | None):
    return as_of_literal(as_of or AS_OF)


def as_of_literal(as_of: _dt.datetime):
    return as_timestamp(as_of)


def _out(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or output_root(spark)


# --- Loading -----------------------------------------------------------------


def _exports(spark, source_dir: str, source_format: str, *tables: str) -> list[DataFrame]:
    """Raw exports stored as ``<table>.parquet`` or, with a header line, as ``<table>.csv``."""
    if source_format == "parquet":
        return read_tables(spark, source_dir, *tables)
    if source_format == "csv":
        return [files.read_csv(spark, join_path(source_dir, f"{t}.csv"), t) for t in tables]
    raise ValueError(f"unknown source format {source_format!r}")


def _load(spark, tagged: DataFrame, table: str, columns: list[str], output_dir: str | None) -> DataFrame:
    """Write the passing rows as a new version and the quarantine beside it."""
    root = join_path(_out(spark, output_dir), "tables", table)
    clean, quarantine = quality.split_tagged(tagged, table, columns)
    version = versions.write_version(clean, root)
    versions.write_version(quarantine, join_path(_out(spark, output_dir), "quarantine", table), version)
    return versions.read_version(spark, root, version)


def load_borrowers(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   source_format: str = "parquet") -> DataFrame:
    """Validate the borrowers export, quarantine failing rows, write the clean table as a new version."""
    (raw,) = _exports(spark, source_dir, source_format, "borrowers")
    return _load(spark, quality.tag_borrowers(raw), "borrowers", raw.columns, output_dir)


def load_loans(spark: SparkSession, source_dir: str, output_dir: str | None = None,
               source_format: str = "parquet") -> DataFrame:
    """Validate the loans export against borrowers, quarantine failures, write the clean table."""
    raw, borrowers = _exports(spark, source_dir, source_format, "loans", "borrowers")
    return _load(spark, quality.tag_loans(raw, borrowers), "loans", raw.columns, output_dir)


def load_user_details(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      source_format: str = "parquet") -> DataFrame:
    """Validate the contact export, quarantine failing rows, write the clean table."""
    (raw,) = _exports(spark, source_dir, source_format, "user_details")
    return _load(spark, quality.tag_user_details(raw), "user_details", raw.columns, output_dir)


# --- Client mutations -----------------------------------------------------------


def _mutation(spark, job: str, borrowers: DataFrame, additions, updates, as_of, output_dir: str | None) -> DataFrame:
    """Classify the requests, write the new borrowers version, then the outcomes beside it.

    The classification is a small plan over the requests and the named ids of
    borrowers; it is evaluated per write rather than cached, which keeps
    adaptive execution free to size its shuffles.
    """
    root = join_path(_out(spark, output_dir), "tables", f"borrowers_after_{job}")
    classified = clients.classify_requests(borrowers, additions, updates, as_of)
    outcomes = clients.outcomes_of(classified)
    version = versions.write_version(clients.apply_outcomes(borrowers, classified, as_of), root)
    versions.write_version(outcomes, join_path(root, "_outcomes"), version)
    versions.write_version(clients.rejected(outcomes), join_path(root, "_rejected"), version)
    return versions.read_version(spark, root, version)


def apply_client_additions(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           as_of: _dt.datetime | None = None) -> DataFrame:
    """Insert the add requests into borrowers; write the new version and the rejections."""
    borrowers, requests = read_tables(spark, source_dir, "borrowers", "add_requests")
    return _mutation(spark, "additions", borrowers, requests, None, _as_of(as_of), output_dir)


def apply_client_updates(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         as_of: _dt.datetime | None = None) -> DataFrame:
    """Apply the update requests to borrowers; write the new version and the rejections."""
    borrowers, requests = read_tables(spark, source_dir, "borrowers", "update_requests")
    return _mutation(spark, "updates", borrowers, None, requests, _as_of(as_of), output_dir)


def apply_client_requests(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          as_of: _dt.datetime | None = None) -> DataFrame:
    """Apply additions and updates together in call order; write the new version."""
    borrowers, adds, upds = read_tables(spark, source_dir, "borrowers", "add_requests", "update_requests")
    return _mutation(spark, "requests", borrowers, adds, upds, _as_of(as_of), output_dir)


def borrower_version_changes(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                             as_of: _dt.datetime | None = None) -> DataFrame:
    """Apply the client requests, then list the clients that differ between the old and the new borrowers."""
    (old,) = read_tables(spark, source_dir, "borrowers")
    new = apply_client_requests(spark, source_dir, output_dir, as_of)
    return comparison.version_changes(old, new, "user_id", clients.REQUESTED_COLUMNS)


def lookup_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrowers rows of the clients named by the update requests."""
    borrowers, requests = read_tables(spark, source_dir, "borrowers", "update_requests")
    return sql.lookup_clients(borrowers, requests)


# --- Checks ---------------------------------------------------------------------


def _three(spark, source_dir):
    return read_tables(spark, source_dir, "borrowers", "loans", "user_details")


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values repeated in borrowers, loans or user_details."""
    b, l, u = _three(spark, source_dir)
    return checks.check_primary_keys(b, l, u)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with NULL in a required column, one violation per row and column."""
    b, l, u = _three(spark, source_dir)
    return checks.check_not_null(b, l, u)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose user_id matches no borrowers row."""
    b, l = read_tables(spark, source_dir, "borrowers", "loans")
    return checks.check_foreign_key(l, b)


def check_text_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values longer than their declared length, counted in characters."""
    b, l, u = _three(spark, source_dir)
    return checks.check_text_lengths(b, l, u)


def check_status_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown statuses, denial data on approved clients and payment times on unpaid loans."""
    b, l = read_tables(spark, source_dir, "borrowers", "loans")
    return checks.check_status_fields(b, l)


def check_loan_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose due date is not 90 calendar days after the issue date."""
    (l,) = read_tables(spark, source_dir, "loans")
    return checks.check_loan_term(l)


def check_loan_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose tax is not 4.538% of principal or whose due amount is below principal plus tax."""
    (l,) = read_tables(spark, source_dir, "loans")
    return checks.check_loan_amounts(l)


def check_credit_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose principal exceeds the client's current credit limit."""
    b, l = read_tables(spark, source_dir, "borrowers", "loans")
    return checks.check_credit_limit(l, b)


def check_single_open_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans issued while an earlier loan of the same client was still open."""
    (l,) = read_tables(spark, source_dir, "loans")
    return checks.check_single_open_loan(l)


def check_borrower_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans issued after the client's denial, or on or after an earlier default."""
    b, l = read_tables(spark, source_dir, "borrowers", "loans")
    return checks.check_borrower_eligibility(l, b)


def daily_health_checks(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        run_date: str = RUN_DATE) -> DataFrame:
    """Run every check and write the violation list under the run date (replacing that date)."""
    b, l, u = _three(spark, source_dir)
    root = join_path(_out(spark, output_dir), "health", "violations")
    versions.write_dated(checks.all_violations(b, l, u), root, run_date)
    return versions.read_dated(spark, root, run_date)


def data_quality_scorecard(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           run_date: str = RUN_DATE) -> DataFrame:
    """Violations per table and rule for the run date, written beside the violation list."""
    b, l, u = _three(spark, source_dir)
    root = join_path(_out(spark, output_dir), "health", "scorecard")
    versions.write_dated(checks.violation_counts(checks.all_violations(b, l, u)), root, run_date)
    return versions.read_dated(spark, root, run_date).orderBy("table_name", "rule")


# --- Reports --------------------------------------------------------------------


def _loans(spark, source_dir):
    return read_table(spark, table_path(source_dir, "loans"), "loans")


def _bl(spark, source_dir):
    return read_tables(spark, source_dir, "borrowers", "loans")


def monthly_issuance(spark, source_dir):
    """Loans, principal and contracted margin per issue month."""
    return reports.monthly_issuance(_loans(spark, source_dir))


def best_month(spark, source_dir):
    """The issue month with the largest principal lent."""
    return reports.best_month(_loans(spark, source_dir), by="amount")


def best_month_by_count(spark, source_dir):
    """The issue month with the most loans issued."""
    return reports.best_month(_loans(spark, source_dir), by="count")


def batch_adherence(spark, source_dir):
    """Counts, principal and shares of defaulted, paid and ongoing loans per client batch."""
    return reports.batch_adherence(*_bl(spark, source_dir))


def best_batch(spark, source_dir):
    """The client batch with the lowest default rate by loan count."""
    return reports.best_batch(*_bl(spark, source_dir))


def default_rate_by_interest_rate(spark, source_dir):
    """Default rate per client interest rate."""
    return reports.default_rate_by_interest_rate(*_bl(spark, source_dir))


def client_scores(spark, source_dir):
    """Repayment score (amount, speed, ratio; 0..1) of every approved client who settled a loan."""
    return reports.client_scores(*_bl(spark, source_dir))


def best_clients(spark, source_dir):
    """The ten best clients by repayment score."""
    return reports.best_clients(*_bl(spark, source_dir))


def worst_clients(spark, source_dir):
    """The ten clients leaving the largest unpaid balance on defaulted loans."""
    return reports.worst_clients(*_bl(spark, source_dir))


def worst_clients_ranking(spark, source_dir):
    """Every client with a defaulted loan ranked by unpaid balance, largest first."""
    return reports.worst_clients_ranking(*_bl(spark, source_dir))


def default_rate_by_batch(spark, source_dir):
    """Default rate per client batch."""
    return reports.default_rate_by_batch(*_bl(spark, source_dir))


def default_rate_by_month(spark, source_dir):
    """Default rate per issue month."""
    return reports.default_rate_by_month(*_bl(spark, source_dir))


def default_rate_by_month_and_batch(spark, source_dir):
    """Default rate per issue month and client batch."""
    return reports.default_rate_by_month_and_batch(*_bl(spark, source_dir))


def default_rate_by_rate_and_year(spark, source_dir):
    """Default rate per client interest rate and issue year."""
    return reports.default_rate_by_rate_and_year(*_bl(spark, source_dir))


def default_rate_overview(spark, source_dir):
    """All default-rate tables at once, from the total down to month and batch."""
    return reports.default_rate_overview(*_bl(spark, source_dir))


def publish_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish ten portfolio reports together, from one reading of the tables; return their manifest.

    Readers see the previous set until all ten are written
    (:func:`loanlens.sources.versions.read_written` reads a report). The manifest
    has each report's rows and the sum of its ``loan_issued``, NULL without such a column.
    """
    borrowers, loans = _bl(spark, source_dir)
    published = {
        "monthly_issuance": reports.monthly_issuance(loans),
        "batch_adherence": reports.batch_adherence(borrowers, loans),
        "default_rate_by_interest_rate": reports.default_rate_by_interest_rate(borrowers, loans),
        "best_clients": reports.best_clients(borrowers, loans),
        "worst_clients": reports.worst_clients(borrowers, loans),
        "default_rate_by_batch": reports.default_rate_by_batch(borrowers, loans),
        "default_rate_by_month": reports.default_rate_by_month(borrowers, loans),
        "monthly_profitability": reports.monthly_profitability(loans),
        "yearly_summary": reports.yearly_summary(borrowers, loans),
        "yearly_growth": reports.yearly_growth(loans, before_year=2024),
    }
    root = join_path(_out(spark, output_dir), "reports", "published")
    version = versions.write_tables(published, root)
    rows = []
    for name in published:
        report = versions.read_written(spark, root, name, version)
        issued = F.coalesce(F.sum("loan_issued"), F.lit(0)) if "loan_issued" in report.columns else F.lit(None)
        rows.append(report.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_cnt"), issued.cast("long").alias("loan_issued")))
    return reduce(DataFrame.unionByName, rows)


def monthly_profitability(spark, source_dir):
    """Principal, defaulted due amount, cash received, earning, earning rate and growth per issue month."""
    return reports.monthly_profitability(_loans(spark, source_dir))


def yearly_summary(spark, source_dir):
    """Loan outcomes per issue year with rounded status rates."""
    return reports.yearly_summary(*_bl(spark, source_dir))


def yearly_growth(spark, source_dir):
    """Year-on-year growth of principal, first year 0, the partial year 2024 cut."""
    return reports.yearly_growth(_loans(spark, source_dir), before_year=2024)


def yearly_issuance(spark, source_dir):
    """Principal lent per issue year in units of 100,000."""
    return reports.yearly_issuance(_loans(spark, source_dir))


def issuance_series(spark, source_dir):
    """Monthly issuance in units of 100,000 with an 'MM-yyyy' label, for charts."""
    return reports.issuance_series(_loans(spark, source_dir))


def earning_rate_series(spark, source_dir):
    """Monthly earning rate before November 2023 with profitable months flagged, for charts."""
    return reports.earning_rate_series(_loans(spark, source_dir), before=_dt.date(2023, 11, 1))


def monthly_repayments(spark, source_dir):
    """Loans paid off and cash received per month of payment."""
    return reports.monthly_repayments(_loans(spark, source_dir))


def outstanding_exposure_by_batch(spark, source_dir, as_of: _dt.datetime | None = None):
    """Money owed on ongoing loans per batch, not yet due and overdue."""
    return reports.outstanding_exposure_by_batch(*_bl(spark, source_dir), _as_of(as_of))


def borrower_profile(spark, source_dir):
    """One summary row per client for servicing staff."""
    return reports.borrower_profile(*_three(spark, source_dir))


def credit_limit_utilization(spark, source_dir):
    """Per client and limit: the largest loan, loans over the limit and utilization."""
    return reports.credit_limit_utilization(*_bl(spark, source_dir))


def settlement_curve_by_batch(spark, source_dir, as_of: _dt.datetime | None = None):
    """Share of matured loans settled within each day 0..90 from issue, per batch."""
    return reports.settlement_curve_by_batch(*_bl(spark, source_dir), _as_of(as_of))


def signup_cohort_outcomes(spark, source_dir):
    """Per sign-up month: clients, borrowing clients, loans and default rate."""
    return reports.signup_cohort_outcomes(*_bl(spark, source_dir))


def denials_by_reason(spark, source_dir):
    """Denied clients per normalized denial reason."""
    (b,) = read_tables(spark, source_dir, "borrowers")
    return reports.denials_by_reason(b)


def status_value_profile(spark, source_dir):
    """Raw status texts of borrowers and loans with counts and canonical values."""
    return reports.status_value_profile(*_bl(spark, source_dir))


# --- Servicing ------------------------------------------------------------------


def _ul(spark, source_dir):
    return read_tables(spark, source_dir, "user_details", "loans")


def due_payments(spark, source_dir, as_of: _dt.datetime | None = None):
    """Ongoing loans not yet due with the client's name, e-mail, due amount and days left."""
    return servicing.due_payments(*_ul(spark, source_dir), _as_of(as_of))


def activity_digest(spark, source_dir, as_of: _dt.datetime | None = None):
    """Loans issued and paid, with amounts, in the 70 days before the as-of time."""
    return servicing.activity_digest(_loans(spark, source_dir), _as_of(as_of), days=70)


def weekly_activity_digest(spark, source_dir, as_of: _dt.datetime | None = None):
    """Loans issued and paid, with amounts, in the 7 days before the as-of time."""
    return servicing.activity_digest(_loans(spark, source_dir), _as_of(as_of), days=7)


def overdue_ongoing_loans(spark, source_dir, as_of: _dt.datetime | None = None):
    """Loans still ongoing after their due time, with days overdue and balance (collections list)."""
    return servicing.overdue_ongoing_loans(_loans(spark, source_dir), _as_of(as_of))


def reminder_calendar(spark, source_dir, as_of: _dt.datetime | None = None):
    """Planned reminder dates of every due loan, spaced by its cadence."""
    return servicing.reminder_calendar(*_ul(spark, source_dir), _as_of(as_of))


def unreachable_borrowers(spark, source_dir, as_of: _dt.datetime | None = None):
    """Clients with loans awaiting payment that no reminder can reach."""
    u, l = _ul(spark, source_dir)
    return servicing.unreachable_borrowers(l, u, _as_of(as_of))


def payment_reminder_job(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         as_of: _dt.datetime | None = None) -> DataFrame:
    """Build the reminder outbox for the run date and write it, replacing that date's outbox."""
    moment = as_of or AS_OF
    run_date = moment.date().isoformat()
    outbox = servicing.reminder_outbox(*_ul(spark, source_dir), as_of_literal(moment), run_date)
    root = join_path(_out(spark, output_dir), "outbox", "reminders")
    versions.write_dated(outbox, root, run_date)
    return versions.read_dated(spark, root, run_date)


def operations_summary_job(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           as_of: _dt.datetime | None = None, days: int = 70,
                           recipient: str = "operations@example.org", attachments_dir: str | None = None) -> DataFrame:
    """Export the yearly summary and monthly profitability, then write the summary message.

    The exports go to a new folder for each run (never over an earlier one);
    the message lists them as its attachments.
    """
    moment = as_of or AS_OF
    run_date = moment.date().isoformat()
    borrowers, loans = _bl(spark, source_dir)
    folder = attachments_dir or new_run_folder(join_path(_out(spark, output_dir), "reports"), run_date)
    yearly_path = join_path(folder, "yearly_summary")
    monthly_path = join_path(folder, "monthly_profitability")
    files.export_report(reports.yearly_summary(borrowers, loans), yearly_path)
    files.export_report(reports.monthly_profitability(loans), monthly_path)
    outbox = servicing.summary_outbox(loans, as_of_literal(moment), run_date, recipient, [yearly_path, monthly_path], days)
    root = join_path(_out(spark, output_dir), "outbox", "summaries")
    versions.write_dated(outbox, root, run_date)
    return versions.read_dated(spark, root, run_date)


def scheduled_mail_runs(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        as_of: _dt.datetime | None = None, runs: int = 7, every_days: int = 2, days: int = 70,
                        recipient: str = "operations@example.org") -> DataFrame:
    """Run the reminder and summary jobs on their schedule, each run as of its own time.

    ``runs`` runs start at ``as_of``, ``every_days`` days apart. Every run's messages
    are written under its run date, and the yearly and monthly reports are
    exported for its summary. Repeating a run (``runs=1``) replaces only that
    date's messages.
    """
    times = [(as_of or AS_OF) + _dt.timedelta(days=every_days * k) for k in range(runs)]
    dates = [t.date() for t in times]
    borrowers, loans, user_details = _three(spark, source_dir)
    exports = {"yearly_summary": reports.yearly_summary(borrowers, loans), "monthly_profitability": reports.monthly_profitability(loans)}
    exports = {name: reliable_checkpoint(report) for name, report in exports.items()}
    attachments = {}
    for day in dates:
        folder = new_run_folder(join_path(_out(spark, output_dir), "reports"), day.isoformat())
        attachments[day] = [files.export_report(report, join_path(folder, name)) for name, report in exports.items()]
    messages = servicing.scheduled_messages(user_details, loans, times, recipient, attachments, days)
    root = join_path(_out(spark, output_dir), "outbox", "scheduled")
    versions.write_dates(messages, root, dates)
    return versions.read_dates(spark, root, dates).select("run_date", "message_key", "recipient", "subject", "body")


# --- Sources --------------------------------------------------------------------


def loans_csv_round_trip(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export loans as CSV with a header and read it back with the declared schema."""
    loans = _loans(spark, source_dir)
    target = new_run_folder(join_path(_out(spark, output_dir), "exports"), "loans_csv")
    files.write_csv(loans, target)
    return files.read_csv(spark, target, "loans")


def run_sql_query(spark: SparkSession, source_dir: str, text: str | None = None, args: dict | None = None) -> DataFrame:
    """Run SQL over borrowers, loans and user_details with bound parameters.

    Without ``text`` it runs a parameterized default: loans and principal per
    loan status for clients of a given batch.
    """
    b, l, u = _three(spark, source_dir)
    if text is None:
        text = (
            "SELECT l.status, count(*) AS loans, sum(l.loan_amount) AS principal "
            "FROM loans l JOIN borrowers b ON l.user_id = b.user_id "
            "WHERE b.status = :client_status GROUP BY l.status ORDER BY l.status"
        )
        args = {"client_status": "approved"} if args is None else args
    return sql.run_sql(spark, text, {"borrowers": b, "loans": l, "user_details": u}, args)


#: How early or late clients settle, per interest rate. Sums keep amounts that no decimal holds.
SETTLEMENT_TIMING = """
SELECT b.interest_rate,
       count(*) AS paid_cnt,
       count_if(l.paid_at > l.due_at) AS late_cnt,
       r2(avg(trunc_days(l.paid_at, l.due_at))) AS avg_days_early,
       r2(coalesce(sum(money(l.amount_paid)) + sum(l.amount_paid) FILTER (WHERE money(l.amount_paid) IS NULL),
                   sum(money(l.amount_paid)), sum(l.amount_paid))) AS paid_amount
FROM borrowers b JOIN loans l ON b.user_id = l.user_id
WHERE l.status = :status AND l.paid_at IS NOT NULL AND l.due_at IS NOT NULL
GROUP BY b.interest_rate
"""


def sql_settlement_timing(spark: SparkSession, source_dir: str, text: str = SETTLEMENT_TIMING) -> DataFrame:
    """Run a report written in SQL with the library's functions: by default, settlement timing per interest rate."""
    return run_sql_query(spark, source_dir, text, {"status": "paid"})


def read_loans_from_database(spark: SparkSession, source_dir: str, url: str | None = None,
                             num_partitions: int = 4, properties: dict | None = None) -> DataFrame:
    """Store loans in a relational database, then scan it back in parallel loan_id ranges.

    Without ``url`` an in-memory embedded Derby database is used; it lives in
    the JVM of the Spark driver, so that mode only suits a local session. On a
    cluster, pass the URL and properties of a database every executor reaches.
    """

    loans = _loans(spark, source_dir)
    props = dict(properties or {})
    if url is None:
        import uuid

        url = f"jdbc:derby:memory:loanlens_{uuid.uuid4().hex[:12]};create=true"
        props.setdefault("driver", "org.apache.derby.jdbc.EmbeddedDriver")
    db_table = "LOANS"
    jdbc.write_jdbc(loans, url, db_table, "loans", props)
    return jdbc.read_jdbc(spark, url, db_table, "loans", "loan_id", num_partitions, props)


# --- Contacts, approximate figures and models ------------------------------------


def shared_contact_details(spark, source_dir):
    """E-mails and phones shared by two or more clients."""

    (u,) = read_tables(spark, source_dir, "user_details")
    return contacts.shared_contact_details(u)


def shared_contact_clusters(spark, source_dir):
    """Clients linked directly or through chains of shared contacts."""

    (u,) = read_tables(spark, source_dir, "user_details")
    return contacts.shared_contact_clusters(u)


def approx_distinct_borrowers_by_month(spark, source_dir):
    """Estimated distinct borrowers per issue month."""

    return approx.approx_distinct_borrowers_by_month(_loans(spark, source_dir))


def add_loans_to_summaries(loans: DataFrame, root: str, label: str) -> None:
    """Add new loans to the monthly summaries at ``root``, once for each ``label``; other months stay as they are."""
    more = approx.month_summaries(loans)
    versions.update_version(loans.sparkSession, root, label, lambda stored: approx.add_summaries(stored, more))


def active_borrowers_by_period(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store one summary per issue month; estimate distinct borrowers per quarter, year and twelve months from them."""
    root = join_path(_out(spark, output_dir), "summaries", "borrowers_by_month")
    version = versions.write_version(approx.month_summaries(_loans(spark, source_dir)), root)
    return approx.active_borrowers_by_period(versions.read_version(spark, root, version))


def approx_settlement_days_quantiles(spark, source_dir):
    """Approximate median, 90th and 99th percentile of days to repay per batch."""

    return approx.approx_settlement_days_quantiles(*_bl(spark, source_dir))


def approx_loan_amount_quantiles_by_month(spark, source_dir):
    """Approximate principal quartiles per issue month."""

    return approx.approx_loan_amount_quantiles_by_month(_loans(spark, source_dir))


def sampled_default_rate_by_year(spark, source_dir, seed: int | None = None):
    """Default rate per issue year from a 1% Bernoulli sample of loans."""

    return approx.sampled_default_rate_by_year(_loans(spark, source_dir), fraction=0.01, seed=seed)


def heavy_borrowers(spark, source_dir):
    """Borrowers holding at least 1% of all loans rows."""

    return approx.heavy_borrowers(_loans(spark, source_dir), share=0.01)


def default_risk_scoring(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the default model, write the holdout quality, return the scores."""

    scores, quality = modeling.default_risk_scoring(*_bl(spark, source_dir))
    root = join_path(_out(spark, output_dir), "models", "default_risk")
    version = versions.write_version(scores, join_path(root, "scores"))
    versions.write_version(quality, join_path(root, "quality"), version)
    return versions.read_version(spark, join_path(root, "scores"), version)


def borrower_segments(spark, source_dir):
    """Clients segmented by repayment behaviour with k-means."""

    return modeling.borrower_segments(*_bl(spark, source_dir))


def repayment_forecast(spark, source_dir, as_of: _dt.datetime | None = None):
    """Expected final repayment and loss of each ongoing loan."""

    return modeling.repayment_forecast(*_bl(spark, source_dir), _as_of(as_of))


def loan_sequence_history(spark, source_dir):
    """Each client's loans numbered in issue order with the previous loan's status and gap."""
    return reports.loan_sequence_history(_loans(spark, source_dir))


def daily_cash_position(spark, source_dir):
    """Cash lent and received per calendar day with the net flow."""
    return reports.daily_cash_position(_loans(spark, source_dir))


def portfolio_at_risk(spark, source_dir, as_of: _dt.datetime | None = None):
    """Money owed on ongoing loans per batch by days past due."""
    return reports.portfolio_at_risk(*_bl(spark, source_dir), _as_of(as_of))


def collection_rate_by_due_month(spark, source_dir, as_of: _dt.datetime | None = None):
    """Share of the due amount collected per month of the due date."""
    return reports.collection_rate_by_due_month(_loans(spark, source_dir), _as_of(as_of))


def client_change_log(spark, source_dir, as_of: _dt.datetime | None = None):
    """Changes the add and update requests make to borrowers, with values before and after."""
    borrowers, adds, upds = read_tables(spark, source_dir, "borrowers", "add_requests", "update_requests")
    return clients.client_change_log(borrowers, adds, upds, _as_of(as_of))


def repeat_borrowing_rate(spark, source_dir, as_of: _dt.datetime | None = None):
    """Share of settled loans followed by a new loan within 30, 60 and 90 days, per batch."""
    return reports.repeat_borrowing_rate(*_bl(spark, source_dir), _as_of(as_of))


# --- Payments and lending decisions ---------------------------------------------


def _lp(spark, source_dir):
    return read_tables(spark, source_dir, "loans", "payments")


def reconcile_payments(spark, source_dir):
    """Loans whose payments differ from their recorded paid amount, and payments on unknown loans."""
    return payments.reconcile_payments(*_lp(spark, source_dir))


def rebuild_loans_from_payments(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild every loan's status, paid amount and settlement time from its payments; write them as a new version."""
    root = join_path(_out(spark, output_dir), "tables", "loans_rebuilt")
    version = versions.write_version(payments.rebuilt_loans(*_lp(spark, source_dir)), root)
    return versions.read_version(spark, root, version)


def vintage_collection_curve(spark, source_dir, as_of: _dt.datetime | None = None):
    """Share of the due amount collected by 30, 60, 90 and 120 days after issue, per issue month."""
    return payments.vintage_collection_curve(*_lp(spark, source_dir), _as_of(as_of))


def month_end_loan_book(spark, source_dir, as_of: _dt.datetime | None = None):
    """Open loans and balances at every past month end, by days past due."""
    return payments.month_end_loan_book(*_lp(spark, source_dir), _as_of(as_of))


def delinquency_roll_rates(spark, source_dir, as_of: _dt.datetime | None = None):
    """Share of open loans moving from one past-due bucket to another within a month."""
    return payments.delinquency_roll_rates(*_lp(spark, source_dir), _as_of(as_of))


def new_loan_eligibility(spark, source_dir):
    """Whether each client may take a new loan now, and up to what amount."""
    return lending.new_loan_eligibility(*_bl(spark, source_dir))


def related_account_screening(spark, source_dir):
    """Clients who may borrow by their own record although a related account owes or defaulted."""
    b, l, u = _three(spark, source_dir)
    return lending.related_account_screening(b, l, contacts.shared_contact_clusters(u))


def loan_book_roll_forward(spark, source_dir, as_of: _dt.datetime | None = None):
    """Opening balance, new loans, payments, reversals and closing balance of the loan book per month."""
    return payments.loan_book_roll_forward(*_lp(spark, source_dir), _as_of(as_of))
