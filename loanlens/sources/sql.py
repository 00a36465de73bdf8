"""Run caller-supplied Spark SQL over the lending tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.session import register_functions


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each frame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame], args: Mapping | None = None) -> DataFrame:
    """Run ``text`` with its parameters bound (``:name`` markers), never interpolated.

    The tables are visible to the query under their names, and so are the
    functions of :mod:`loanlens.functions.session`.
    """
    register_functions(spark)
    register_tables(tables)
    return spark.sql(text, args=dict(args or {}))


def lookup_clients(borrowers: DataFrame, ids: DataFrame) -> DataFrame:
    """Borrowers rows whose user_id is among ``ids.user_id``, each once.

    A semi join, so a requested id asked for several times still returns each
    matching borrowers row once, and ids without a row give nothing.
    """
    wanted = ids.select("user_id").where("user_id IS NOT NULL")
    return borrowers.join(wanted, on="user_id", how="left_semi").select(*borrowers.columns)
