"""Streaming jobs run over a folder of lending tables until the feed is drained.

Each job streams a table of ``source_dir`` (the file ``<table>.parquet``, or
the part files in a folder of that name) in stored row order, writes under a fresh run folder of the output root, keeps
its progress under a fresh run folder of the session's checkpoint directory,
and returns its final output. The ``start_*`` functions of
:mod:`loanlens.streaming.jobs` run the same processors continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.config import checkpoint_root, join_path, new_run_folder, output_root
from loanlens.plans.jobs import AS_OF, RUN_DATE, as_of_literal
from loanlens.schemas import LOANS
from loanlens.sources.tables import read_tables, table_path
from loanlens.sources.versions import is_folder, path_exists
from loanlens.streaming import jobs as sj
from loanlens.streaming.feeds import read_feed
from loanlens.streaming.records import compact_records


def _folders(spark: SparkSession, job: str, output_dir: str | None) -> tuple[str, str]:
    target = new_run_folder(join_path(output_dir or output_root(spark), "streams"), job)
    checkpoint = join_path(new_run_folder(join_path(checkpoint_root(spark), "loanlens"), job), "progress")
    return target, checkpoint


def _feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The table's files as a feed, whether it is one file or a folder of part files."""
    path = table_path(source_dir, table)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    if is_folder(spark, path):
        return read_feed(spark, path, table)
    return read_feed(spark, source_dir, table, file_glob=f"{table}.parquet")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_loan_upsert(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean loans table kept from the loans feed; a restated loan replaces its earlier version."""
    target, cp = _folders(spark, "loan_upsert", output_dir)
    (borrowers,) = read_tables(spark, source_dir, "borrowers")
    _drain(sj.start_loan_upsert(_feed(spark, source_dir, "loans"), borrowers, target, cp))
    return sj.read_upserted(spark, target)


def stream_loan_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of each loan kept from the loans feed, numbered, with the current one marked."""
    target, cp = _folders(spark, "loan_history", output_dir)
    (borrowers,) = read_tables(spark, source_dir, "borrowers")
    _drain(sj.start_loan_upsert(_feed(spark, source_dir, "loans"), borrowers, target, cp))
    compact_records(spark, target)
    return sj.read_history(spark, target).select("loan_id", "version", "is_current", *[c for c in LOANS.fieldNames() if c != "loan_id"])


def stream_borrower_upsert(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current borrowers table kept from the borrowers feed; the last record per client wins."""
    target, cp = _folders(spark, "borrower_upsert", output_dir)
    _drain(sj.start_borrower_upsert(_feed(spark, source_dir, "borrowers"), target, cp))
    return sj.read_upserted(spark, target)


def stream_contact_upsert(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current contact table kept from the contact feed; the last record per client wins."""
    target, cp = _folders(spark, "contact_upsert", output_dir)
    _drain(sj.start_contact_upsert(_feed(spark, source_dir, "user_details"), target, cp))
    return sj.read_upserted(spark, target)


def stream_monthly_issuance(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly issuance kept current as loans arrive, late records included."""
    target, cp = _folders(spark, "monthly_issuance", output_dir)
    _drain(sj.start_monthly_issuance(_feed(spark, source_dir, "loans"), target, cp))
    return sj.read_monthly_issuance(spark, target)


def stream_late_loan_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Loan records arriving more than 7 days behind the newest issue time seen before them."""
    target, cp = _folders(spark, "late_loan_audit", output_dir)
    _drain(sj.start_late_loan_audit(_feed(spark, source_dir, "loans"), target, cp))
    return sj.read_late_loans(spark, target)


def stream_reminder_outbox(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """A reminder written as soon as an ongoing loan not yet due arrives."""
    target, cp = _folders(spark, "reminder_outbox", output_dir)
    (user_details,) = read_tables(spark, source_dir, "user_details")
    query = sj.start_reminder_outbox(
        _feed(spark, source_dir, "loans"), user_details, as_of_literal(AS_OF), RUN_DATE, target, cp
    )
    _drain(query)
    return sj.read_reminder_outbox(spark, target)


def stream_client_requests(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Client additions and updates applied as they arrive, in call order."""
    target, cp = _folders(spark, "client_requests", output_dir)
    (borrowers,) = read_tables(spark, source_dir, "borrowers")
    requests = sj.request_feed(_feed(spark, source_dir, "add_requests"), _feed(spark, source_dir, "update_requests"))
    _drain(sj.start_client_requests(requests, borrowers, as_of_literal(AS_OF), target, cp))
    table, _ = sj.read_client_requests(spark, target)
    return table


def stream_lending_rule_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alerts for loans breaking the one-open-loan rule or issued after a denial or default."""
    target, cp = _folders(spark, "lending_rule_alerts", output_dir)
    (borrowers,) = read_tables(spark, source_dir, "borrowers")
    _drain(sj.start_lending_rule_alerts(_feed(spark, source_dir, "loans"), borrowers, target, cp))
    result = sj.read_lending_rule_alerts(spark, target)
    if result is None:
        return spark.createDataFrame([], "table_name string, key_value bigint, rule string")
    return result


def stream_loan_balances(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Paid total and open balance of every loan, kept current as payments arrive."""
    target, cp = _folders(spark, "loan_balances", output_dir)
    (loans,) = read_tables(spark, source_dir, "loans")
    for query in sj.start_loan_balances(_feed(spark, source_dir, "payments"), loans, target, cp):
        _drain(query)
    return sj.read_loan_balances(spark, target)
