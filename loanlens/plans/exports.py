"""Set up the lending tables from their CSV exports, all three together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.config import join_path, output_root, reliable_checkpoint
from loanlens.operators import quality
from loanlens.sources import files, versions

TABLES = ("borrowers", "user_details", "loans")


def exports_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Where :func:`load_csv_exports` writes, under ``output_dir`` or the default output folder."""
    return join_path(output_dir or output_root(spark), "exports")


def load_csv_exports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load clients, contacts and loans from ``<source_dir>/<table>.csv`` and report what was loaded.

    Each ``<table>.csv`` is a file or a folder of files with a header line. Rows
    that break a rule of their table, among them loans whose client did not
    pass, go whole to ``<table>_quarantine`` with every broken rule; lines that do
    not fit the declared types go as text to ``<table>_unreadable``.

    The three tables, what was set aside and the report are one version, which
    appears in one step: readers see all of a load or the load before it. Read
    them with :func:`read_loaded`. Returns the report: per table the rows read,
    repeated, rejected (unreadable lines included) and loaded.
    """
    written, counts, borrowers = {}, [], None
    for table in TABLES:
        rows, unreadable = files.read_csv_lines(spark, join_path(source_dir, f"{table}.csv"), table)
        tag = {"borrowers": quality.tag_borrowers, "user_details": quality.tag_user_details}.get(table)
        tagged = tag(rows) if tag else quality.tag_loans(rows, borrowers)
        lines = reliable_checkpoint(unreadable.groupBy(*unreadable.columns).agg(F.count(F.lit(1)).alias("_rows")))
        clean, quarantine = quality.split_tagged(tagged, table, rows.columns)
        borrowers = clean if table == "borrowers" else borrowers
        written |= {table: clean, f"{table}_quarantine": quarantine, f"{table}_unreadable": lines.select(files.UNREADABLE)}
        rejected = lines.withColumn("_reasons", F.array(F.lit(files.UNREADABLE)))
        counts.append(reliable_checkpoint(quality.load_counts(tagged, table).union(quality.load_counts(rejected, table))))
    totals = [F.sum(c).alias(c) for c in ("rows_read", "rows_repeated", "rows_rejected", "rows_loaded")]
    written["report"] = reduce(DataFrame.union, counts).groupBy("table_name").agg(*totals)
    version = versions.write_tables(written, exports_root(spark, output_dir))
    return read_loaded(spark, "report", output_dir, version)


def read_loaded(spark: SparkSession, table: str, output_dir: str | None = None, version: int | None = None) -> DataFrame | None:
    """A table of the latest (or a given) load; None before the first."""
    return versions.read_written(spark, exports_root(spark, output_dir), table, version)
