"""Distinct borrowers per period, from stored monthly summaries."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from datetime import date

import pytest

from loanlens.operators.approx import active_borrowers_by_period
from loanlens.plans import jobs
from loanlens.sources import versions
from loanlens.sources.tables import read_table, table_path
from tests.conftest import rows_of, scale_dir


def _exact(loans) -> dict:
    """Loans and distinct borrowers of every period, by a plain loop."""
    rows = [(r.created_at.year * 12 + r.created_at.month - 1, r.user_id) for r in loans.collect() if r.created_at]
    start = lambda month: date(month // 12, month % 12 + 1, 1)
    months, found = {m for m, _ in rows}, defaultdict(list)
    for m, user in rows:
        found["quarter", start(m - m % 3)].append(user)
        found["year", start(m - m % 12)].append(user)
        for end in months & set(range(m, m + 12)):
            found["12_months", start(end - 11)].append(user)
    return {k: (len(users), len(set(users))) for k, users in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_are_near_the_exact_counts(spark, scratch, folder):
    src = scale_dir(folder)
    exact = _exact(read_table(spark, table_path(src, "loans"), "loans"))
    got = {(r.period_type, r.period_start): r for r in jobs.active_borrowers_by_period(spark, src).collect()}
    assert got.keys() == exact.keys()
    for key, (issued, borrowers) in exact.items():
        assert got[key].loan_issued == issued
        assert abs(got[key].distinct_borrowers - borrowers) <= (0.05 * borrowers if borrowers >= 40 else 2)


def test_new_loans_change_only_their_own_months(spark, scratch):
    root = os.path.join(scratch, f"summaries-{uuid.uuid4().hex[:8]}")
    loans = read_table(spark, table_path(scale_dir("sf0.001"), "loans"), "loans")
    early, late = "created_at < '2022-05-10'", "created_at >= '2022-05-10'"
    jobs.add_loans_to_summaries(loans.where(early), root, "first")
    first = {r.month: r for r in versions.read_version(spark, root).collect()}
    for _ in range(2):
        jobs.add_loans_to_summaries(loans.where(late), root, "second")
    second = {r.month: r for r in versions.read_version(spark, root).collect()}
    assert versions.committed_versions(spark, root) == [1, 2]
    assert all(second[m].loan_issued == r.loan_issued for m, r in first.items() if m < date(2022, 5, 1))
    whole = jobs.approx.month_summaries(loans)
    assert rows_of(active_borrowers_by_period(versions.read_version(spark, root)).drop("distinct_borrowers")) == rows_of(
        active_borrowers_by_period(whole).drop("distinct_borrowers"))
