"""Known answers on the hand-built portfolio."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.functions.exprs import as_timestamp
from loanlens.operators import checks, reports, servicing
from tests.portfolio import AS_OF, frames


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


def test_monthly_issuance_and_best_month(tables):
    _, loans, _ = tables
    months = reports.monthly_issuance(loans).collect()
    assert len(months) == 7
    best = reports.best_month(loans).collect()
    assert [(r.years, r.months, r.loan_issued, r.total_loan_amount) for r in best] == [(2023, 1, 3, 5000.0)]
    assert best[0].expected_earning == pytest.approx(493.10)


def test_default_rate_by_batch_keeps_null_batch(tables):
    b, loans, _ = tables
    got = {(r.batch, r.loan_issued, r.default_cnt) for r in reports.default_rate_by_batch(b, loans).collect()}
    assert got == {(1, 5, 0), (2, 3, 2), (3, 1, 0), (None, 2, 0)}


def test_best_batch_breaks_ties_by_smallest_batch(tables):
    b, loans, _ = tables
    assert [r.batch for r in reports.best_batch(b, loans).collect()] == [1]


def test_client_scores_use_whole_days(tables):
    b, loans, _ = tables
    got = {r.user_id: (r.avg_return_time, r.score) for r in reports.client_scores(b, loans).collect()}
    assert got == {1: (1, 0.89), 2: (30, 0.36), 3: (65, 0.02)}


def test_worst_clients_include_denied_clients(tables):
    b, loans, _ = tables
    got = [(r.user_id, r.unpaid_amount) for r in reports.worst_clients(b, loans).collect()]
    assert got == [(3, 2000.0), (4, 1900.0)]
    ranked = [(r.user_id, r.rank_position) for r in reports.worst_clients_ranking(b, loans).orderBy("rank_position").collect()]
    assert ranked == [(3, 1), (4, 2)]


def test_monthly_profitability_growth_is_row_to_row(tables):
    _, loans, _ = tables
    rows = reports.monthly_profitability(loans).collect()
    assert [r.growth_percentage for r in rows] == [None, 400.0, -70.0, -33.33, 50.0, -66.67, 600.0]
    jan = [r for r in rows if (r.years, r.months) == (2023, 1)][0]
    assert (jan.default_amount, jan.total_earning, jan.earning_rate) == (2400.0, -1506.9, -30.14)


def test_yearly_growth_first_year_zero(tables):
    _, loans, _ = tables
    rows = reports.yearly_growth(loans, before_year=None).collect()
    assert [(r.years, r.growth_percentage) for r in rows] == [(2022, 0.0), (2023, 850.0), (2024, -63.16)]
    assert [r.years for r in reports.yearly_growth(loans, before_year=2024).collect()] == [2022, 2023]


def test_earning_rate_series_keeps_december(tables):
    _, loans, _ = tables
    rows = reports.earning_rate_series(loans, before=dt.date(2023, 11, 1)).collect()
    assert [(r.period, r.is_profitable) for r in rows] == [
        ("12-2022", True),
        ("01-2023", False),
        ("07-2023", False),
        ("10-2023", False),
    ]


def test_due_payments_and_cadence(tables):
    _, loans, contacts = tables
    due = servicing.reminder_cadence(servicing.due_payments(contacts, loans, as_timestamp(AS_OF)))
    got = sorted((r.loan_id, r.due_in, r.reminder_every_days) for r in due.collect())
    assert got == [(106, 6, 1), (108, 85, 14), (110, 35, 7)]


@pytest.mark.parametrize("days,expected", [(70, (3, 4000.0, 1, 1200.0)), (7, (1, 3000.0, 1, 1200.0))])
def test_activity_digest(tables, days, expected):
    _, loans, _ = tables
    row = servicing.activity_digest(loans, as_timestamp(AS_OF), days).collect()[0]
    assert tuple(row) == expected


def test_lending_rules(tables):
    b, loans, u = tables
    assert {r.key_value for r in checks.check_credit_limit(loans, b).collect()} == {105}
    assert {r.key_value for r in checks.check_single_open_loan(loans).collect()} == {110}
    assert {(r.key_value, r.rule) for r in checks.check_borrower_eligibility(loans, b).collect()} == {
        (105, "issued_after_denial"),
        (107, "issued_after_default"),
    }


def test_integrity_checks_are_silent_on_clean_input(tables):
    b, loans, u = tables
    for df in [
        checks.check_primary_keys(b, loans, u),
        checks.check_not_null(b, loans, u),
        checks.check_foreign_key(loans, b),
        checks.check_text_lengths(b, loans, u),
        checks.check_status_fields(b, loans),
        checks.check_loan_term(loans),
        checks.check_loan_amounts(loans),
    ]:
        assert df.count() == 0


def test_restated_and_repeated_loans_count_once(spark):
    """Loan 101 also has its older ongoing row, loan 106 is repeated: neither changes a figure."""
    b, loans, _ = frames(spark)
    older = loans.where("loan_id = 101").withColumns({"status": F.lit("ongoing"), "amount_paid": F.lit(10.0)})
    rows = older.union(loans).union(loans.where("loan_id = 106"))
    at = as_timestamp(AS_OF)
    risk = {r.batch: (r.ongoing_cnt, r.current_amount, r.at_risk_share) for r in reports.portfolio_at_risk(b, rows, at).collect()}
    assert risk == {1: (2, 3760.0, 0.0), 3: (1, 550.0, 0.0), None: (2, 1680.0, 0.0)}
    day = {str(r.day): (r.loans_issued, r.amount_lent, r.loans_paid, r.amount_received) for r in reports.daily_cash_position(rows).collect()}
    assert day["2022-12-01"] == (1, 1000.0, 0, 0.0) and day["2022-12-02"] == (0, 0.0, 1, 1100.0)
    assert day["2023-11-02"] == (1, 500.0, 0, 0.0)
    march = reports.collection_rate_by_due_month(rows, at).where("years = 2023 and months = 3").collect()
    assert [(r.loans_due, r.amount_due, r.collection_rate) for r in march] == [(1, 1100.0, 100.0)]


def test_repeat_borrowing_leaves_out_recent_settlements(spark):
    b, loans, _ = frames(spark)
    got = {r.batch: (r.settled_loans, r.repeat_30d_share, r.repeat_60d_share) for r in reports.repeat_borrowing_rate(b, loans, as_timestamp(AS_OF)).collect()}
    # Loans 101, 102 and 103; only 101 is followed soon, 38 days later. Loan 107 was settled days ago.
    assert got == {1: (3, 0.0, pytest.approx(100 / 3))}


def test_reminder_message_text(tables):
    _, loans, contacts = tables
    rows = {r.loan_id: r for r in servicing.reminder_outbox(contacts, loans, as_timestamp(AS_OF), "2024-01-25").collect()}
    assert rows[106].body == "Hello Client 2, your loan payment of 560.00 is due on 2024-01-31."
    assert rows[106].message_key == "reminder/2024-01-25/106"
    assert rows[106].attachments == []


def test_summary_message_text(tables):
    _, loans, _ = tables
    row = servicing.summary_outbox(loans, as_timestamp(AS_OF), "2024-01-25", "ops@example.org", ["a", "b"]).collect()[0]
    assert row.body == "Activity in the 70 days to 2024-01-25: 3 loans issued for 4000.00; 1 loans paid for 1200.00."
    assert row.attachments == ["a", "b"]


def test_operations_summary_job_exports_its_attachments(spark, scratch):
    import csv
    import glob
    import os
    import uuid

    from loanlens.plans import jobs
    from tests.conftest import scale_dir

    out = os.path.join(scratch, f"ops-{uuid.uuid4().hex[:8]}")
    row = jobs.operations_summary_job(spark, scale_dir("sf0.001"), output_dir=out).collect()[0]
    assert row.message_key == "summary/2024-01-25" and row.subject == "Loan operations summary"
    yearly, monthly = row.attachments
    for path, first in ((yearly, "years"), (monthly, "years")):
        files = glob.glob(os.path.join(path.replace("file:", ""), "*.csv"))
        assert files
        with open(files[0]) as fh:
            assert next(csv.reader(fh))[0] == first
    again = jobs.operations_summary_job(spark, scale_dir("sf0.001"), output_dir=out).collect()
    # A re-run writes its exports to a new folder and replaces the date's message.
    assert len(again) == 1
    assert {k: v for k, v in again[0].asDict().items() if k != "attachments"} == {
        k: v for k, v in row.asDict().items() if k != "attachments"
    }
    assert again[0].attachments != row.attachments


def test_totals_taken_in_steps_keep_every_amount(spark):
    """Made-up amounts that fit no exact decimal show in totals per batch and client."""
    from datetime import datetime

    from loanlens.functions.exprs import as_timestamp
    from loanlens.operators import reports
    from loanlens.schemas import BORROWERS, LOANS

    t = datetime(2023, 1, 1)
    borrowers = spark.createDataFrame([(k, t, "approved", k, 100, 10, None, None) for k in (1, 2)], BORROWERS)
    loan = lambda user, k, status, amount: (user, k, t, datetime(2024, 3, 1), t if status == "paid" else None, status, amount, 0.0, amount, 0.0 if status != "paid" else amount)
    loans = spark.createDataFrame(
        [loan(1, 1, "paid", 1e30), loan(1, 2, "default", 1e30), loan(1, 3, "ongoing", 1e30), loan(2, 4, "paid", 0.1), loan(2, 5, "paid", 0.2)], LOANS
    )
    adherence = {r.batch: r for r in reports.batch_adherence(borrowers, loans).collect()}
    assert (adherence[1].paid_amount, adherence[1].issued_amount, adherence[2].paid_amount) == (1e30, 1e30 + 1e30 + 1e30, 0.3)
    assert {r.user_id: r.total_paid_amount for r in reports.client_scores(borrowers, loans).collect()} == {1: 1e30, 2: 0.3}
    assert reports.worst_clients(borrowers, loans).first().unpaid_amount == 1e30
    exposure = reports.outstanding_exposure_by_batch(borrowers, loans, as_timestamp("2024-01-25 00:00:00")).collect()
    assert [r.outstanding_amount for r in exposure] == [1e30]
