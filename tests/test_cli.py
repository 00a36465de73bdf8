"""The command line runs a job and can save its rows."""

from __future__ import annotations

import os
import uuid

from loanlens.__main__ import available_jobs, main
from loanlens.operators import checks
from loanlens.sources.files import write_csv
from loanlens.sources.tables import read_tables
from tests.conftest import scale_dir


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    for name in ("monthly_issuance", "daily_health_checks", "stream_loan_upsert"):
        assert f"{name}:" in printed
    assert len(available_jobs()) >= 80


def test_runs_and_saves_a_job(spark, scratch):
    target = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert main(["monthly_issuance", scale_dir("sf0.001"), "--save", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_as_of_time_changes_what_is_due(spark, scratch):
    found = []
    for moment in ("2024-01-25", "2023-12-01T12:00"):
        target = os.path.join(scratch, f"due-{uuid.uuid4().hex[:8]}")
        assert main(["due_payments", scale_dir("sf0.001"), "--as-of", moment, "--save", target]) == 0
        found.append({tuple(r) for r in spark.read.parquet(target).collect()})
    assert found[0] and found[1] and found[0] != found[1]


def test_runs_given_sql_with_parameters(spark, scratch):
    target = os.path.join(scratch, f"sql-{uuid.uuid4().hex[:8]}")
    text = "SELECT count(*) AS n FROM loans WHERE status = :wanted"
    assert main(["run_sql_query", scale_dir("sf0.001"), "--sql", text, "--param", "wanted=paid", "--save", target]) == 0
    (loans,) = read_tables(spark, scale_dir("sf0.001"), "loans")
    assert spark.read.parquet(target).first().n == loans.where("status = 'paid'").count() > 0


def test_loads_csv_exports_like_parquet(spark, scratch):
    folder = os.path.join(scratch, f"exports-{uuid.uuid4().hex[:8]}")
    for name, df in zip(("loans", "borrowers"), read_tables(spark, scale_dir("sf0.001"), "loans", "borrowers")):
        write_csv(df, os.path.join(folder, f"{name}.csv"))
    found = []
    for source, fmt in ((folder, "csv"), (scale_dir("sf0.001"), "parquet")):
        target = os.path.join(scratch, f"loaded-{uuid.uuid4().hex[:8]}")
        out = os.path.join(scratch, f"out-{uuid.uuid4().hex[:8]}")
        assert main(["load_loans", source, "--format", fmt, "--output", out, "--save", target]) == 0
        found.append(sorted(map(str, spark.read.parquet(target).collect())))
        rejected = spark.read.parquet(os.path.join(out, "quarantine", "loans", "version=*"))
        assert {"reason", "loan_amount", "created_at"} <= set(rejected.columns) and rejected.count() > 0
    assert found[0] == found[1] and found[0]


def test_status_checks_read_each_table_once(spark):
    plan = checks.check_status_fields(*read_tables(spark, scale_dir("sf0.001"), "borrowers", "loans"))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
