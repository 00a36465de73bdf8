"""Payment reports and new-loan decisions on a few hand-built rows, made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlens.functions.exprs import as_timestamp
from loanlens.operators import lending, payments
from loanlens.schemas import LOANS, PAYMENTS
from tests.portfolio import d, frames

AS_OF = d("2023-07-15")


@pytest.fixture(scope="module")
def tables(spark):
    """Loan 1 is restated and fully paid; loan 2 has paid 30 of 200 but records 50."""
    loans = [
        (1, 1, d("2023-01-10"), d("2023-04-10"), None, "ongoing", 90.0, 4.08, 100.0, 40.0),
        (1, 1, d("2023-01-10"), d("2023-04-10"), d("2023-04-05"), "paid", 90.0, 4.08, 100.0, 100.0),
        (2, 2, d("2023-01-20"), d("2023-04-20"), None, "default", 180.0, 8.17, 200.0, 50.0),
    ]
    paid = [
        (1, 1, d("2023-02-01"), 40.0),
        (1, 1, d("2023-02-01"), 40.0),
        (2, 1, d("2023-04-05"), 60.0),
        (3, 2, d("2023-05-01"), 30.0),
        (4, 99, d("2023-05-01"), 10.0),
        (5, 2, None, None),
    ]
    return spark.createDataFrame(loans, LOANS), spark.createDataFrame(paid, PAYMENTS)


def found(df):
    return {tuple(r) for r in df.collect()}


def test_reconciliation_names_each_difference(tables):
    assert found(payments.reconcile_payments(*tables)) == {
        (2, "received_less", 50.0, 30.0, -20.0),
        (99, "unknown_loan", None, 10.0, 10.0),
    }


def test_collection_curve_counts_payments_by_age(tables):
    curve = found(payments.vintage_collection_curve(*tables, as_timestamp(AS_OF)))
    assert {(r[2], r[3], r[4], r[5]) for r in curve} == {(30, 2, 300.0, 40.0), (60, 2, 300.0, 40.0), (90, 2, 300.0, 100.0), (120, 2, 300.0, 130.0)}
    early = found(payments.vintage_collection_curve(*tables, as_timestamp(d("2023-04-02"))))
    assert {r[2] for r in early} == {30, 60}


def test_past_loan_books_and_moves_between_them(tables):
    book = found(payments.month_end_loan_book(*tables, as_timestamp(AS_OF)))
    day = dt.date
    assert book == {
        (day(2023, 1, 31), "current", 2, 300.0, 100.0),
        (day(2023, 2, 28), "current", 2, 260.0, 100.0),
        (day(2023, 3, 31), "current", 2, 260.0, 100.0),
        (day(2023, 4, 30), "1-30", 1, 200.0, 100.0),
        (day(2023, 5, 31), "31-60", 1, 170.0, 100.0),
        (day(2023, 6, 30), "61-90", 1, 170.0, 100.0),
    }
    moves = found(payments.delinquency_roll_rates(*tables, as_timestamp(AS_OF)))
    assert moves == {
        (day(2023, 1, 31), "current", "current", 2, 300.0, 100.0),
        (day(2023, 2, 28), "current", "current", 2, 260.0, 100.0),
        (day(2023, 3, 31), "current", "settled", 1, 60.0, 50.0),
        (day(2023, 3, 31), "current", "1-30", 1, 200.0, 50.0),
        (day(2023, 4, 30), "1-30", "31-60", 1, 200.0, 100.0),
        (day(2023, 5, 31), "31-60", "61-90", 1, 170.0, 100.0),
    }


def test_only_clients_without_open_or_defaulted_loans_may_borrow(spark):
    borrowers, loans, _ = frames(spark)
    decided = {r.user_id: (r.has_default, r.has_open_loan, r.may_borrow, r.max_new_loan)
               for r in lending.new_loan_eligibility(borrowers, loans).collect()}
    assert decided == {
        1: (False, True, False, 0),
        2: (False, True, False, 0),
        3: (True, False, False, 0),
        4: (True, False, False, 0),
        5: (False, False, True, 1000),
        6: (False, True, False, 0),
        7: (False, True, False, 0),
    }


def test_loans_rebuilt_from_payments(spark):
    """Made-up payments: a bounced settlement, one that recovers, nothing due, and a recorded default."""
    t = lambda day: dt.datetime(2024, 1, day)
    loan = lambda k, status, due: (1, k, t(1), None, t(31), status, 50.0, 1.0, due, 999.0)
    loans = [loan(1, "paid", 10.0), loan(2, "paid", 10.0), loan(2, "ongoing", 12.5), loan(3, " DEFAULT ", 10.0), loan(4, None, 0.0),
             loan(5, "paid", None), loan(6, "default", 10.0)]
    paid = [(1, 1, t(2), 10.0), (2, 1, t(3), -10.0), (3, 1, t(5), 4.0), (4, 1, t(6), 6.0), (5, 1, t(7), 1.0), (5, 1, t(7), 1.0),
                (6, 2, t(2), 12.5), (7, 2, t(3), -0.01), (8, 3, t(2), 5.0), (9, 3, None, 5.0), (10, 5, t(2), 5.0),
                (11, 6, t(4), 4.0), (12, 6, t(4), 6.0), (13, 9, t(4), 6.0)]
    got = payments.rebuilt_loans(spark.createDataFrame(loans, LOANS), spark.createDataFrame(paid, PAYMENTS)).orderBy("loan_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, "paid", 10.0, 11.0, t(6)), (2, "ongoing", 12.5, 12.49, None), (3, "default", 10.0, 5.0, None),
        (4, "paid", 0.0, 0.0, None), (5, "ongoing", None, 5.0, None), (6, "paid", 10.0, 10.0, t(4)),
    ]


def test_related_accounts_count_without_a_borrowers_row(spark):
    """Accounts 1-3 share contacts: 3 has only an open loan and 2 a default. Accounts 4 and 5 owe nothing."""
    from loanlens.schemas import BORROWERS

    t = dt.datetime(2024, 1, 1)
    client = lambda k: (k, t, "approved", 1, 100 * k, 10, None, None)
    loan = lambda user, k, status: (user, k, t, t, None, status, 50.0, 1.0, 60.0, 0.0)
    borrowers = spark.createDataFrame([client(k) for k in (1, 1, 2, 4, 5)], BORROWERS)
    loans = spark.createDataFrame(
        [loan(2, 1, "default"), loan(2, 2, "Default "), loan(3, 3, "ongoing"), loan(4, 4, "ongoing"), loan(4, 4, "paid")], LOANS)
    clusters = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)],
                                     "user_id bigint, cluster_id bigint, cluster_size bigint")
    got = lending.related_account_screening(borrowers, loans, clusters)
    assert [tuple(r) for r in got.collect()] == [(1, 1, 1, 1, 100)]


def test_roll_forward_keeps_quiet_months(spark):
    """Made-up movements: an early payment, a reversal, a month without any, and one after the last full month."""
    t = lambda month, day: dt.datetime(2023, month, day)
    loan = lambda k, issued, due: (1, k, issued, None, None, "ongoing", 50.0, 1.0, due, 0.0)
    loans = spark.createDataFrame(
        [loan(1, t(1, 5), 100.0), loan(2, t(3, 5), 50.0), loan(3, None, 9.0), loan(4, t(1, 5), None), loan(5, t(4, 2), 7.0)], LOANS)
    paid = [(1, 1, t(1, 1), 30.5), (1, 1, t(1, 1), 30.5), (2, 1, t(3, 9), -10.0), (3, 2, t(3, 9), 60.0), (4, 3, t(1, 9), 1.0),
            (5, 2, None, 1.0), (6, 1, t(4, 1), 5.0)]
    payments_table = spark.createDataFrame(paid, PAYMENTS)
    got = payments.loan_book_roll_forward(loans, payments_table, as_timestamp("2023-04-20"))
    assert [tuple(r) for r in got.collect()] == [
        (2023, 1, 0.0, 100.0, 30.5, 0.0, 69.5), (2023, 2, 69.5, 0.0, 0.0, 0.0, 69.5), (2023, 3, 69.5, 50.0, 60.0, 10.0, 69.5)]
    assert payments.loan_book_roll_forward(loans, payments_table, as_timestamp("2022-04-20")).count() == 0
    assert payments.loan_book_roll_forward(loans.limit(0), payments_table, as_timestamp("2023-04-20")).count() == 0
