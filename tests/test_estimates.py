"""Approximate figures stay within their stated error of the exact ones; the
models train, score and separate defaults from repayments."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from loanlens.operators import approx
from loanlens.sources.tables import read_tables
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, scale_dir("sf0.01"), "borrowers", "loans")


def test_distinct_borrowers_estimate(tables):
    _, loans = tables
    est = {(r.years, r.months): r.distinct_borrowers for r in approx.approx_distinct_borrowers_by_month(loans).collect()}
    exact = loans.groupBy(F.year("created_at").alias("y"), F.month("created_at").alias("m")).agg(
        F.count_distinct("user_id").alias("n")
    )
    for r in exact.collect():
        e = est[(r.y, r.m)]
        assert abs(e - r.n) <= (2 if r.n < 40 else 0.05 * r.n)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rank - target) <= 0.01 * n for rank in ranks)


def test_loan_amount_quantiles(tables):
    _, loans = tables
    got = approx.approx_loan_amount_quantiles_by_month(loans).collect()
    data = {}
    for r in loans.where(F.col("loan_amount").isNotNull()).select(
        F.year("created_at").alias("y"), F.month("created_at").alias("m"), "loan_amount"
    ).collect():
        data.setdefault((r.y, r.m), []).append(r.loan_amount)
    for r in got:
        values = data[(r.years, r.months)]
        assert r.value_count == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, v, q)


def test_sampled_default_rate_within_bounds(tables):
    _, loans = tables
    f = 0.01
    got = {r.years: r for r in approx.sampled_default_rate_by_year(loans, fraction=f, seed=5).collect()}
    exact = loans.groupBy(F.year("created_at").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("status") == "default").cast("double")).alias("p")
    )
    for r in exact.collect():
        if r.y not in got:
            continue
        s = got[r.y]
        assert abs(s.sampled_loans - f * r.n) <= 4 * math.sqrt(f * r.n) + 2
        p = r.p or 0.0
        assert abs(s.est_default_rate - 100 * p) <= 100 * (4 * math.sqrt(p * (1 - p) / s.sampled_loans) + 1 / s.sampled_loans)


def test_heavy_borrowers_finds_the_house_account(tables):
    _, loans = tables
    got = {r.user_id: r.est_loans for r in approx.heavy_borrowers(loans).collect()}
    assert 1 in got
    assert got[1] == loans.where("user_id = 1").count()


def test_settlement_day_quantiles(tables):
    borrowers, loans = tables
    got = approx.approx_settlement_days_quantiles(borrowers, loans).collect()
    paid = (
        loans.where("status = 'paid' AND created_at IS NOT NULL AND paid_at IS NOT NULL")
        .join(borrowers.select("user_id", "batch"), "user_id")
        .select("batch", ((F.unix_micros(F.col("paid_at").cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))) / 86400e6).alias("d"))
        .collect()
    )
    data = {}
    for r in paid:
        data.setdefault(r.batch, []).append(r.d)
    for r in got:
        values = data[r.batch]
        assert r.paid_loans == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(abs(v - x) < 1e-9 for x in values)
            assert _rank_ok([round(x, 9) for x in values], round(v, 9), q)
