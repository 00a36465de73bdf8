"""Plan shape: no Python in the reports, scans read only needed columns, top-k
reports plan as a bounded sort, and joined reports aggregate loans per
borrower before the join."""

from __future__ import annotations

import pytest

from loanlens.plans import jobs
from tests.conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["batch_adherence", "monthly_issuance", "client_scores", "monthly_profitability", "yearly_summary",
           "default_rate_by_month_and_batch", "due_payments", "check_credit_limit", "borrower_profile"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf(spark, name):
    plan = _plan(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = jobs.monthly_issuance(spark, scale_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "paid_at" not in text and "user_id" not in text


@pytest.mark.parametrize("name", ["best_clients", "worst_clients"])
def test_top_k_is_a_bounded_sort(spark, name):
    df = getattr(jobs, name)(spark, scale_dir("sf0.001"))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_joined_report_aggregates_before_join(spark):
    df = jobs.batch_adherence(spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0
    # Below the join the loans side is already an aggregate per user_id.
    assert "Aggregate [user_id" in plan[join_at:]


def test_filters_reach_the_parquet_scan(spark):
    df = jobs.due_payments(spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    pushed = pushed[: pushed.index("]")]
    assert "EqualTo(status,ongoing)" in pushed and "GreaterThan(due_at" in pushed


def test_loans_do_not_move_to_look_up_broken_rules(spark):
    from loanlens.operators import quality
    from loanlens.sources.tables import read_tables

    loans, borrowers = read_tables(spark, scale_dir("sf0.001"), "loans", "borrowers")
    assert "Exchange hashpartitioning" not in _plan(quality.tag_loans(loans, borrowers))


def test_versions_of_records_take_one_shuffle(spark):
    from loanlens.streaming import records

    rows = spark.range(5).selectExpr("id % 2 record_key", "id loan_id", "1L arrival_batch", "'a' arrival_file", "id arrival_row")
    assert _plan(records.record_versions(rows)).count("Exchange hashpartitioning") == 1


def test_vintages_keep_no_sums_for_each_loan(spark):
    """Above the join of loans and payments, rows are grouped by month only."""
    plan = jobs.vintage_collection_curve(spark, scale_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    above = [line for line in plan[: plan.rindex("Join Inner")].splitlines() if "Aggregate [" in line][-1]
    assert "_by_30" in above and "loan_id" not in above
