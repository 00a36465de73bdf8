"""The library's functions in a caller's SQL give the values of the shared expressions."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loanlens.functions import exprs
from loanlens.sources.sql import run_sql

AMOUNTS = [0.125, -0.125, 1.005, 2.675, -1e-9, 1e30, float("inf"), float("nan"), None, 123456789.995]
START = datetime(2024, 1, 1, 12)
SPANS = [timedelta(0), timedelta(days=1), timedelta(hours=-1), timedelta(days=-1, microseconds=-1),
         timedelta(days=3, microseconds=-1), timedelta(days=-2)]


@pytest.mark.parametrize("name", ["money", "r2"])
def test_amount_functions(spark, name):
    amounts = spark.createDataFrame([(a,) for a in AMOUNTS], "a double")
    got = run_sql(spark, f"SELECT a, {name}(a) AS got FROM amounts", {"amounts": amounts})
    wrong = got.where(~F.col("got").eqNullSafe(getattr(exprs, name)("a")))
    assert wrong.collect() == []
    assert got.schema["got"].dataType == amounts.select(getattr(exprs, name)("a")).schema[0].dataType


@pytest.mark.parametrize("name", ["trunc_days", "floor_days"])
def test_day_functions(spark, name):
    times = spark.createDataFrame([(START, START + s) for s in SPANS] + [(None, START)], "s timestamp_ntz, e timestamp_ntz")
    got = run_sql(spark, f"SELECT s, e, {name}(s, e) AS got FROM times", {"times": times})
    assert got.where(~F.col("got").eqNullSafe(getattr(exprs, name)("s", "e"))).collect() == []
    assert got.schema["got"].dataType == times.select(getattr(exprs, name)("s", "e")).schema[0].dataType


def test_functions_take_bound_parameters_and_aggregates(spark):
    amounts = spark.createDataFrame([(1, 1.0), (1, 1.01), (2, 5.0)], "k int, a double")
    got = run_sql(spark, "SELECT k, r2(avg(a)) AS mean FROM amounts WHERE k < :below GROUP BY k", {"amounts": amounts}, {"below": 2})
    assert [tuple(r) for r in got.collect()] == [(1, 1.01)]
