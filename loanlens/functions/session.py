"""The shared column expressions as functions of a session's SQL.

They carry the names of their counterparts in :mod:`loanlens.functions.exprs`
and give the same values. Spark replaces each call by its body, so a query that
uses them runs like one that spells them out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from loanlens.functions.exprs import MICROS_PER_DAY, MONEY_DECIMAL, ROUNDING_DECIMAL

_MICROS = "timestampdiff(MICROSECOND, started, ended)"

SQL_FUNCTIONS = {
    "money(amount DOUBLE) RETURNS " + MONEY_DECIMAL: f"try_cast(amount AS {MONEY_DECIMAL})",
    "r2(amount DOUBLE) RETURNS DOUBLE": f"coalesce(CAST(round(try_cast(amount AS {ROUNDING_DECIMAL}), 2) AS DOUBLE), amount)",
    "trunc_days(started TIMESTAMP_NTZ, ended TIMESTAMP_NTZ) RETURNS BIGINT": f"{_MICROS} DIV {MICROS_PER_DAY}",
    "floor_days(started TIMESTAMP_NTZ, ended TIMESTAMP_NTZ) RETURNS INT":
        f"CAST(({_MICROS} - pmod({_MICROS}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY} AS INT)",
}


def register_functions(spark: SparkSession) -> None:
    """Make the functions callable by name in the session's SQL, until it ends."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
