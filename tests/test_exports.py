"""Loading CSV exports: bad lines, broken rules, and loads that stop half-way; and mail runs written by date."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from loanlens.config import reliable_checkpoint
from loanlens.plans import exports, jobs
from tests.conftest import rows_of, scale_dir

# Made-up exports.
BORROWERS = '''user_id,created_at,status,batch,credit_limit,interest_rate,denied_reason,denied_at
1,2023-01-01T00:00:00.000000,approved,1,100,10,,
1,2023-01-01T00:00:00.000000,approved,1,100,10,,
2,,approved,1,100,10,,
3,2023-01-01T00:00:00.000000,denied,1,100,10," said ""no"",
twice ",2023-02-01T00:00:00.000000
4,2023-01-01T00:00:00.000000,"",1,100,10,,
five,2023-01-01T00:00:00.000000,approved,1,100,10,,
6,2023-01-01T00:00:00.000000,approved
'''
CONTACTS = '''user_id,user_name,user_email,user_address,phone_number
1,Ann,a@example.org,,12345678901
3,Bo,b@example.org,"Road 1, Town",123
'''
LOANS = '''user_id,loan_id,created_at,due_at,paid_at,status,loan_amount,tax,due_amount,amount_paid
1,10,2023-01-02T00:00:00.000000,,,paid,10.5,,,
2,11,2023-01-02T00:00:00.000000,,,paid,1,,,
4,12,2023-01-02T00:00:00.000000,,,paid,1,,,
4,12,2023-01-02T00:00:00.000000,,,default,1,,,
'''


@pytest.fixture
def folder(scratch):
    root = os.path.join(scratch, f"exports-{uuid.uuid4().hex[:8]}")
    os.makedirs(root)
    for name, text in (("borrowers", BORROWERS), ("user_details", CONTACTS), ("loans", LOANS)):
        with open(os.path.join(root, f"{name}.csv"), "w", encoding="utf-8") as file:
            file.write(text)
    return root


def test_bad_lines_and_rows_are_set_aside(spark, folder):
    report = exports.load_csv_exports(spark, folder, folder)
    assert rows_of(report) == [("borrowers", 7, 1, 3, 3), ("loans", 4, 0, 3, 1), ("user_details", 2, 0, 1, 1)]
    read = lambda table: exports.read_loaded(spark, table, folder)
    clean = {r.user_id: r for r in read("borrowers").collect()}
    assert set(clean) == {1, 3, 4}
    assert clean[3].denied_reason == ' said "no",\ntwice ' and clean[4].status is None
    assert sorted(r[0].split(",")[0] for r in read("borrowers_unreadable").collect()) == ["6", "five"]
    assert rows_of(read("loans_quarantine").select("loan_id", "reason")) == [
        (11, "no_borrower"), (12, "duplicate_key"), (12, "duplicate_key"),
    ]
    assert rows_of(exports.load_csv_exports(spark, folder, folder)) == rows_of(report)


def test_stopped_load_leaves_all_tables_as_they_were(spark, folder, monkeypatch):
    exports.load_csv_exports(spark, folder, folder)
    before = {t: rows_of(exports.read_loaded(spark, t, folder)) for t in exports.TABLES}
    with open(os.path.join(folder, "borrowers.csv"), "a", encoding="utf-8") as file:
        file.write("7,2023-01-01T00:00:00.000000,approved,1,100,10,,\n")
    tables = []

    def stop_at_loans(df):
        tables.append(df)
        if len(tables) == 5:
            raise OSError("disk full")
        return reliable_checkpoint(df)

    monkeypatch.setattr(exports, "reliable_checkpoint", stop_at_loans)
    with pytest.raises(OSError):
        exports.load_csv_exports(spark, folder, folder)
    monkeypatch.undo()
    assert {t: rows_of(exports.read_loaded(spark, t, folder)) for t in exports.TABLES} == before

    from loanlens.sources import versions

    mark = versions._mark
    monkeypatch.setattr(versions, "_mark", lambda *a: (_ for _ in ()).throw(OSError("stopped before the commit")))
    with pytest.raises(OSError):
        exports.load_csv_exports(spark, folder, folder)
    monkeypatch.setattr(versions, "_mark", mark)
    assert {t: rows_of(exports.read_loaded(spark, t, folder)) for t in exports.TABLES} == before
    exports.load_csv_exports(spark, folder, folder)
    assert len(rows_of(exports.read_loaded(spark, "borrowers", folder))) == len(before["borrowers"]) + 1


def test_repeating_a_mail_run_replaces_only_its_date(spark, scratch):
    src, out = scale_dir("sf0.001"), os.path.join(scratch, uuid.uuid4().hex[:8])
    runs = rows_of(jobs.scheduled_mail_runs(spark, src, out))
    second = dt.datetime(2024, 1, 27)
    alone = rows_of(jobs.scheduled_mail_runs(spark, src, out, as_of=second, runs=1, recipient="other@example.org"))
    of_second = [r for r in runs if r[0] == second.date()]
    changed = lambda r: (*r[:2], "other@example.org", *r[3:]) if r[1].startswith("summary/") else r
    assert sorted(map(changed, of_second), key=str) == sorted(alone, key=str)
    from loanlens.sources.versions import read_dates

    dates = sorted({r[0] for r in runs})
    now = read_dates(spark, os.path.join(out, "outbox", "scheduled"), dates).select("run_date", "message_key", "recipient", "subject", "body")
    assert sorted(rows_of(now), key=str) == sorted([r for r in runs if r[0] != second.date()] + alone, key=str)
    assert len(dates) == 7 and sum(r[1].startswith("summary/") for r in runs) == 7
