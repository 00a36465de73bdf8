"""Streaming jobs: the result does not depend on how the feed is cut into
micro-batches, and a stop and restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import uuid

import pytest

from loanlens.functions.exprs import as_timestamp
from loanlens.operators import checks, reports
from loanlens.plans import streams
from loanlens.sources.tables import read_table, table_path, with_arrival_order
from loanlens.streaming import jobs as sj
from loanlens.streaming.feeds import read_feed
from tests.conftest import rows_of, scale_dir


@pytest.fixture(scope="module")
def loans_parts(spark, scratch):
    """The sf0.001 loans split, in stored order, into five feed files."""
    src = scale_dir("sf0.001")
    loans = with_arrival_order(read_table(spark, table_path(src, "loans"), "loans")).orderBy("arrival_row").collect()
    folder = os.path.join(scratch, f"feed-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    chunk = (len(loans) + 4) // 5
    import pyarrow as pa
    import pyarrow.parquet as pq

    names = [f.name for f in read_table(spark, table_path(src, "loans"), "loans").schema.fields]
    for i in range(5):
        part = loans[i * chunk : (i + 1) * chunk]
        cols = {n: [getattr(r, n) for r in part] for n in names}
        pq.write_table(pa.table(cols), os.path.join(folder, f"part-{i:05d}.parquet"))
    return src, folder


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _dirs(scratch):
    run = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    return os.path.join(run, "out"), os.path.join(run, "checkpoint")


def test_loan_upsert_same_for_any_batching(spark, scratch, loans_parts):
    src, folder = loans_parts
    borrowers = read_table(spark, table_path(src, "borrowers"), "borrowers")
    results = []
    for per_trigger in (1, 5):
        out, cp = _dirs(scratch)
        _run(sj.start_loan_upsert(read_feed(spark, folder, "loans", files_per_trigger=per_trigger), borrowers, out, cp))
        results.append(rows_of(sj.read_upserted(spark, out)))
    assert results[0] == results[1]
    assert len({r[1] for r in results[0]}) == len(results[0])


def test_monthly_issuance_restart_loses_and_repeats_nothing(spark, scratch, loans_parts):
    src, folder = loans_parts
    out, cp = _dirs(scratch)
    partial = os.path.join(scratch, f"partial-{uuid.uuid4().hex[:8]}")
    os.makedirs(partial)
    files = sorted(os.listdir(folder))
    for name in files[:2]:
        os.symlink(os.path.join(folder, name), os.path.join(partial, name))
    _run(sj.start_monthly_issuance(read_feed(spark, partial, "loans", files_per_trigger=1), out, cp))
    for name in files[2:]:
        os.symlink(os.path.join(folder, name), os.path.join(partial, name))
    _run(sj.start_monthly_issuance(read_feed(spark, partial, "loans", files_per_trigger=1), out, cp))
    expected = reports.monthly_issuance(read_table(spark, table_path(src, "loans"), "loans"))
    assert rows_of(sj.read_monthly_issuance(spark, out)) == rows_of(expected)


def test_lending_rule_alerts_equal_batch_checks(spark, scratch, loans_parts):
    src, folder = loans_parts
    borrowers = read_table(spark, table_path(src, "borrowers"), "borrowers")
    out, cp = _dirs(scratch)
    _run(sj.start_lending_rule_alerts(read_feed(spark, folder, "loans", files_per_trigger=2), borrowers, out, cp))
    loans = read_table(spark, table_path(src, "loans"), "loans")
    expected = checks.lending_rule_violations(loans, borrowers)
    assert rows_of(sj.read_lending_rule_alerts(spark, out)) == rows_of(expected)


def test_late_audit_matches_a_loop(spark, scratch, loans_parts):
    src, folder = loans_parts
    out, cp = _dirs(scratch)
    _run(sj.start_late_loan_audit(read_feed(spark, folder, "loans", files_per_trigger=2), out, cp))
    got = {(r.loan_id, r.lateness_days) for r in sj.read_late_loans(spark, out).collect()}
    loans = with_arrival_order(read_table(spark, table_path(src, "loans"), "loans")).orderBy("arrival_row").collect()
    newest, expected = None, set()
    for r in loans:
        if r.created_at is None:
            continue
        if newest is not None and (newest - r.created_at).total_seconds() > 7 * 86400:
            expected.add((r.loan_id, int((newest - r.created_at).total_seconds() // 86400)))
        newest = r.created_at if newest is None else max(newest, r.created_at)
    assert got == expected


def test_reminder_stream_writes_each_message_once(spark, scratch, loans_parts):
    src, folder = loans_parts
    contacts = read_table(spark, table_path(src, "user_details"), "user_details")
    out, cp = _dirs(scratch)
    now = as_timestamp("2024-01-25 00:00:00")
    _run(sj.start_reminder_outbox(read_feed(spark, folder, "loans", files_per_trigger=1), contacts, now,
                                  "2024-01-25", out, cp))
    # A restart on the same checkpoint finds nothing new and writes nothing.
    _run(sj.start_reminder_outbox(read_feed(spark, folder, "loans", files_per_trigger=1), contacts, now,
                                  "2024-01-25", out, cp))
    got = sj.read_reminder_outbox(spark, out)
    assert got.count() == got.distinct().count()
    from loanlens.operators.servicing import reminder_outbox

    loans = read_table(spark, table_path(src, "loans"), "loans")
    assert rows_of(got) == rows_of(reminder_outbox(contacts, loans, now, "2024-01-25"))


def test_client_requests_stream_equals_batch(spark, scratch):
    from loanlens.operators.clients import apply_requests

    src = scale_dir("sf0.01")
    borrowers = read_table(spark, table_path(src, "borrowers"), "borrowers")
    out, cp = _dirs(scratch)
    feed = sj.request_feed(
        read_feed(spark, src, "add_requests", file_glob="add_requests.parquet"),
        read_feed(spark, src, "update_requests", file_glob="update_requests.parquet"),
    )
    now = as_timestamp("2024-01-25 00:00:00")
    _run(sj.start_client_requests(feed, borrowers, now, out, cp))
    table, outcomes = sj.read_client_requests(spark, out)
    adds = read_table(spark, table_path(src, "add_requests"), "add_requests")
    upds = read_table(spark, table_path(src, "update_requests"), "update_requests")
    expected, expected_out = apply_requests(borrowers, adds, upds, now)
    assert rows_of(table) == rows_of(expected)
    assert outcomes.count() == adds.count() + upds.count()


def _last_by_arrival(rows, key):
    latest = {}
    for r in rows:
        if r[key] is not None:
            latest[r[key]] = r
    return latest


@pytest.mark.parametrize("table,key,start", [("borrowers", "user_id", sj.start_borrower_upsert),
                                            ("user_details", "user_id", sj.start_contact_upsert)])
def test_keyed_upserts_keep_the_last_record(spark, scratch, table, key, start):
    src = scale_dir("odd")
    out, cp = _dirs(scratch)
    _run(start(read_feed(spark, src, table, file_glob=f"{table}.parquet"), out, cp))
    got = {r[key]: tuple(r) for r in sj.read_upserted(spark, out).collect()}
    stored = with_arrival_order(read_table(spark, table_path(src, table), table)).orderBy("arrival_row").drop(
        "arrival_file", "arrival_row"
    ).collect()
    expected = {k: tuple(v) for k, v in _last_by_arrival(stored, key).items()}
    assert got == expected


def test_loan_upsert_matches_last_valid_record(spark, scratch):
    src = scale_dir("odd")
    borrowers = read_table(spark, table_path(src, "borrowers"), "borrowers")
    known = {r.user_id for r in borrowers.select("user_id").collect()}
    out, cp = _dirs(scratch)
    _run(sj.start_loan_upsert(read_feed(spark, src, "loans", file_glob="loans.parquet"), borrowers, out, cp))
    got = {r.loan_id: tuple(r) for r in sj.read_upserted(spark, out).collect()}
    stored = with_arrival_order(read_table(spark, table_path(src, "loans"), "loans")).orderBy("arrival_row").drop(
        "arrival_file", "arrival_row"
    ).collect()
    valid = [r for r in stored if r.user_id is not None and r.loan_id is not None
             and (r.status is None or len(r.status) <= 20) and r.user_id in known]
    expected = {k: tuple(v) for k, v in _last_by_arrival(valid, "loan_id").items()}
    assert got == expected
    quarantined = spark.read.parquet(os.path.join(out, "quarantine", "version=00000001"))
    assert quarantined.count() >= len(stored) - len(valid)


def test_folder_table_and_leftover_of_a_failed_write(spark, scratch, loans_parts):
    """A table of part files streams like one file, and an uncommitted folder costs no micro-batch."""
    src, folder = loans_parts
    tables = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")
    os.makedirs(tables)
    os.symlink(folder, os.path.join(tables, "loans.parquet"))
    os.symlink(os.path.join(src, "borrowers.parquet"), os.path.join(tables, "borrowers.parquet"))
    whole = rows_of(streams.stream_loan_upsert(spark, src, os.path.join(scratch, uuid.uuid4().hex)))
    assert rows_of(streams.stream_loan_upsert(spark, tables, os.path.join(scratch, uuid.uuid4().hex))) == whole

    out, cp = _dirs(scratch)
    os.makedirs(os.path.join(out, "table", "version=00000002"))
    borrowers = read_table(spark, table_path(src, "borrowers"), "borrowers")
    _run(sj.start_loan_upsert(read_feed(spark, folder, "loans", files_per_trigger=1), borrowers, out, cp))
    assert rows_of(sj.read_upserted(spark, out)) == whole

    with pytest.raises(FileNotFoundError):
        streams.stream_borrower_upsert(spark, folder)


def _second_feeds(spark, src):
    """For each stream: its start with a feed and folders, the table it reads, and how to read its output."""
    table = lambda name: read_table(spark, table_path(src, name), name)
    now = as_timestamp("2024-01-25 00:00:00")
    requests = lambda adds: sj.request_feed(adds, adds.drop("batch"))
    return {
        "loans": (lambda f, o, c: sj.start_loan_upsert(f, table("borrowers"), o, c), "loans", sj.read_upserted),
        "borrowers": (sj.start_borrower_upsert, "borrowers", sj.read_upserted),
        "contacts": (sj.start_contact_upsert, "user_details", sj.read_upserted),
        "issuance": (sj.start_monthly_issuance, "loans", sj.read_monthly_issuance),
        "late": (sj.start_late_loan_audit, "loans", sj.read_late_loans),
        "reminders": (lambda f, o, c: sj.start_reminder_outbox(f, table("user_details"), now, "2024-01-25", o, c), "loans",
                      sj.read_reminder_outbox),
        "requests": (lambda f, o, c: sj.start_client_requests(requests(f), table("borrowers"), now, o, c), "add_requests",
                     lambda s, o: sj.read_client_requests(s, o)[1]),
        "alerts": (lambda f, o, c: sj.start_lending_rule_alerts(f, table("borrowers"), o, c), "loans", sj.read_lending_rule_alerts),
    }


@pytest.mark.parametrize("stream", ["loans", "borrowers", "contacts", "issuance", "late", "reminders", "requests", "alerts"])
def test_second_feed_with_its_own_checkpoint_adds_its_rows(spark, scratch, stream):
    src = scale_dir("sf0.001")
    start, table, read = _second_feeds(spark, src)[stream]
    rows = read_table(spark, table_path(src, table), table)
    order = {"loans": "created_at", "add_requests": "request_seq"}.get(table, "user_id")
    half = rows.select(order).orderBy(order).collect()[rows.count() // 2][0]
    folder = os.path.join(scratch, f"halves-{uuid.uuid4().hex[:8]}")
    # All loans of a client reach the same feed, so that every output can be compared with one feed.
    from pyspark.sql import functions as F

    first = (F.col("user_id") % 2 == 0) if stream in ("alerts", "reminders") else F.coalesce(F.col(order) < half, F.lit(True))
    rows.where(first).coalesce(1).write.parquet(f"{folder}/1")
    rows.where(~F.coalesce(first, F.lit(False))).coalesce(1).write.parquet(f"{folder}/2")
    out, checkpoint = _dirs(scratch)
    seen = []
    for turn in ("1", "2", "2"):  # the last start finds nothing new
        _run(start(read_feed(spark, f"{folder}/{turn}", table), out, f"{checkpoint}-{turn}"))
        seen.append(rows_of(read(spark, out)))
    assert len(seen[0]) < len(seen[1]) or stream == "late"
    assert seen[2] == seen[1]
    if stream not in ("late", "requests"):
        once, checkpoint = _dirs(scratch)
        _run(start(read_feed(spark, src, table, file_glob=f"{table}.parquet"), once, checkpoint))
        if stream in ("issuance", "reminders", "alerts"):
            assert seen[1] == rows_of(read(spark, once))
        else:
            assert len(seen[1]) == read(spark, once).count()


def test_loan_balances_over_restarts_and_repeats(spark, scratch):
    """Made-up payments: repeats far apart, a reversal, invalid ones, and a stop between two files."""
    from datetime import datetime

    from loanlens.schemas import LOANS, PAYMENTS

    day = lambda d: datetime(2024, 1, d)
    loan = lambda k, due: (1, k, day(1), None, None, "ongoing", 50.0, 1.0, due, 0.0)
    loans = spark.createDataFrame([loan(1, 100.0), loan(1, 110.55), loan(2, None), loan(3, 1e30), loan(4, 9.0)], LOANS)
    files = [
        [(1, 1, day(5), 10.1), (2, 1, day(6), 20.2), (3, 2, day(7), 5.0), (4, 1, None, 3.0)],
        [(1, 1, day(5), 10.1), (5, 1, day(4), -20.2), (6, 9, day(4), 1.0), (7, 3, day(4), 2.0), (8, 2, day(8), None)],
        [(2, 1, day(6), 20.2), (9, 1, day(9), 100.45)],
    ]
    folder = os.path.join(scratch, f"payments-{uuid.uuid4().hex[:8]}")
    out, cp = _dirs(scratch)
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, PAYMENTS).coalesce(1).write.mode("append").parquet(folder)
        if k:
            for query in sj.start_loan_balances(read_feed(spark, folder, "payments", files_per_trigger=1), loans, out, cp):
                _run(query)
    assert rows_of(sj.read_loan_balances(spark, out)) == [
        (1, 4, 110.55, day(9), 0.0), (2, 1, 5.0, day(7), None), (3, 1, 2.0, day(4), 1e30),
    ]
    aside = sj.read_appended(spark, os.path.join(out, "quarantine"), "payment_id bigint, reason string")
    assert rows_of(aside) == [(4, "null_paid_at"), (6, "no_loan"), (8, "null_amount")]
