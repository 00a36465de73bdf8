"""Each check fires on the fault it exists for, and only on it."""

from __future__ import annotations

import pytest

from loanlens.operators import checks
from tests.portfolio import CLIENTS, CONTACTS, LOAN_ROWS, frames


def _rules(df):
    return {(r.table_name, r.key_value, r.rule) for r in df.collect()}


def test_repeated_client_is_a_duplicate_key(spark):
    b, l, u = frames(spark, clients=CLIENTS + [CLIENTS[0]])
    assert _rules(checks.check_primary_keys(b, l, u)) == {("borrowers", 1, "duplicate_key")}


def test_null_created_at(spark):
    clients = CLIENTS + [(8, None, "approved", 1, 1000, 20, None, None)]
    b, l, u = frames(spark, clients=clients)
    assert _rules(checks.check_not_null(b, l, u)) == {("borrowers", 8, "null_created_at")}


def test_loan_without_client(spark):
    loans = LOAN_ROWS + [(99,) + LOAN_ROWS[0][1:2] + LOAN_ROWS[0][2:]]
    loans[-1] = (99, 199) + LOAN_ROWS[0][2:]
    b, l, u = frames(spark, loans=loans)
    assert _rules(checks.check_foreign_key(l, b)) == {("loans", 199, "no_borrower")}


def test_long_email_counts_characters(spark):
    contacts = list(CONTACTS)
    contacts[0] = (1, "Client 1", "a" * 9 + "@example.com", None, None)  # 21 characters
    contacts[1] = (2, "Zoë Ünal", "é" * 8 + "@example.co", None, None)  # 19 characters, more bytes
    b, l, u = frames(spark, contacts=contacts)
    assert _rules(checks.check_text_lengths(b, l, u)) == {("user_details", 1, "too_long_user_email")}


def test_status_term_and_amount_faults(spark):
    loans = list(LOAN_ROWS)
    loans[0] = loans[0][:5] + ("late",) + loans[0][6:]
    r = loans[1]
    loans[1] = r[:3] + (r[3].replace(day=11),) + r[4:]  # 91-day term
    r = loans[2]
    loans[2] = r[:7] + (r[7] + 1.0,) + r[8:]  # tax raised by 1.00
    b, l, u = frames(spark, loans=loans)
    assert _rules(checks.check_status_fields(b, l)) == {
        ("loans", 101, "unknown_status"),
        ("loans", 101, "paid_at_not_paid"),
    }
    assert _rules(checks.check_loan_term(l)) == {("loans", 102, "term_not_90_days")}
    assert _rules(checks.check_loan_amounts(l)) == {("loans", 103, "tax_mismatch")}


def test_denial_fields_on_approved_client(spark):
    clients = list(CLIENTS)
    clients[0] = clients[0][:6] + ("left over", None)
    b, l, u = frames(spark, clients=clients)
    assert _rules(checks.check_status_fields(b, l)) == {("borrowers", 1, "denial_fields_on_approved")}


def test_all_violations_is_the_union_without_repeats(spark):
    b, l, u = frames(spark, clients=CLIENTS + [CLIENTS[0]])
    everything = checks.all_violations(b, l, u)
    assert everything.count() == everything.distinct().count()
    assert ("borrowers", 1, "duplicate_key") in _rules(everything)
    counts = {(r.table_name, r.rule): r.violations for r in checks.violation_counts(everything).collect()}
    assert sum(counts.values()) == everything.count()


def test_no_loans_gives_empty_reports_and_a_zero_digest(spark):
    from loanlens.functions.exprs import as_timestamp
    from loanlens.operators import reports, servicing
    from tests.portfolio import AS_OF

    b, l, u = frames(spark, loans=[])
    assert reports.batch_adherence(b, l).count() == 0
    assert reports.monthly_issuance(l).count() == 0
    row = servicing.activity_digest(l, as_timestamp(AS_OF), 70).collect()[0]
    assert tuple(row) == (0, None, 0, None)


def test_one_scorable_client_scores_zero(spark):
    from loanlens.operators import reports

    b, l, u = frames(spark, loans=[LOAN_ROWS[0]])
    rows = reports.client_scores(b, l).collect()
    assert [(r.user_id, r.score) for r in rows] == [(1, 0.0)]


def test_template_with_unknown_name_fails_before_running(spark):
    from loanlens.operators.servicing import render_template

    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        render_template(df, "Hello ${missing}")


@pytest.mark.parametrize("due_in,every", [(0, 1), (6, 1), (7, 3), (13, 3), (14, 7), (59, 7), (60, 14)])
def test_reminder_cadence_bounds(spark, due_in, every):
    from loanlens.operators.servicing import reminder_cadence

    df = spark.createDataFrame([(due_in,)], "due_in int")
    assert reminder_cadence(df).collect()[0].reminder_every_days == every
