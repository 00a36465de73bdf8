"""Properties that hold on any input: counts add up, scores are bounded, and
results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.operators import reports
from loanlens.operators.sequence import Running, running_before
from loanlens.sources.tables import read_tables
from tests.conftest import rows_of, scale_dir


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, scale_dir("odd"), "borrowers", "loans")


def test_status_counts_add_up(tables):
    b, l = tables
    for r in reports.batch_adherence(b, l).collect():
        assert r.default_cnt + r.paid_cnt + r.ongoing_cnt <= r.loan_issued
    known = l.where(F.col("status").isin("paid", "default", "ongoing"))
    for r in reports.batch_adherence(b, known).collect():
        assert r.default_cnt + r.paid_cnt + r.ongoing_cnt == r.loan_issued


def test_months_add_up_to_years(tables):
    b, l = tables
    by_month = reports.default_rate_by_month(b, l).groupBy("years").agg(F.sum("loan_issued").alias("n"))
    by_year = reports.yearly_summary(b, l).select("years", F.col("loan_issued").alias("n"))
    assert rows_of(by_month) == rows_of(by_year)
    by_batch = reports.default_rate_by_month_and_batch(b, l).groupBy("years", "months").agg(
        F.sum("loan_issued").alias("n"), F.sum("default_cnt").alias("d")
    )
    flat = reports.default_rate_by_month(b, l).select("years", "months", F.col("loan_issued").alias("n"),
                                                      F.col("default_cnt").alias("d"))
    assert rows_of(by_batch) == rows_of(flat)


def test_scores_are_between_zero_and_one(tables):
    b, l = tables
    scores = reports.client_scores(b, l)
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.count() == scores.select("user_id").distinct().count()


AS_OF = "2024-01-25 00:00:00"
REPORTS = {
    "monthly_issuance": lambda b, l: reports.monthly_issuance(l),
    "monthly_profitability": lambda b, l: reports.monthly_profitability(l),
    "yearly_summary": reports.yearly_summary,
    "client_scores": reports.client_scores,
    "worst_clients_ranking": reports.worst_clients_ranking,
    "settlement_curve_by_batch": lambda b, l: reports.settlement_curve_by_batch(b, l, F.lit(AS_OF).cast("timestamp_ntz")),
    "loan_sequence_history": lambda b, l: reports.loan_sequence_history(l),
}


@pytest.mark.parametrize("report", sorted(REPORTS))
def test_results_do_not_depend_on_partitioning(spark, tables, report):
    b, l = tables
    fn = REPORTS[report]
    shuffled_l = l.repartition(13, "loan_id").sortWithinPartitions(F.rand(7))
    shuffled_b = b.repartition(5)
    assert rows_of(fn(b, l)) == rows_of(fn(shuffled_b, shuffled_l))


def test_scores_plan_has_no_window(spark, tables):
    b, l = tables
    plan = reports.client_scores(b, l)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 20), st.one_of(st.none(), st.integers(-5, 5))),
        min_size=1,
        max_size=60,
    ),
    blocks=st.integers(1, 6),
)
def test_running_max_matches_a_loop(spark, rows, blocks):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, t int, id int, v int")
    got = {r.id: (r.mx, r.n) for r in running_before(
        df, keys=["k"], order=["t", "id"], measures=[Running("mx", "max", F.col("v")), Running("n", "count")], blocks=blocks
    ).collect()}
    for k, t, i, v in data:
        earlier = [e for e in data if e[0] == k and (e[1], e[2]) < (t, i)]
        vals = [e[3] for e in earlier if e[3] is not None]
        assert got[i] == (max(vals) if vals else None, len(earlier))
