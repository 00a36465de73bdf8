"""Delimited-text export and import of the lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanlens.schemas import SCHEMAS

# Timestamps are written with all six fractional digits so that they read back
# to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Text may hold line breaks, so one task reads a whole file; many files spread over the tasks.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write comma-separated files with one header line of column names.

    NULL is written as an empty field and an empty string as ``""``; text with
    commas, quotes or line breaks is quoted. Doubles are written in their
    shortest exact form, so they read back bit-equal.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read comma-separated files with a header using the declared schema of ``table``.

    An empty field is NULL; a quoted empty field is the empty string.
    """
    # The parser hands an unquoted empty field over as the null marker and a
    # quoted empty one as the empty value. With a marker no text can contain,
    # only the unquoted empty field becomes NULL.
    return (
        spark.read.schema(SCHEMAS[table])
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
        .csv(path)
    )


UNREADABLE = "unreadable_line"


def read_csv_lines(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows of comma-separated files with a header, and the lines that do not fit the declared schema.

    An empty field is NULL, quoted or not. A line with a value of another type, or
    with too few or too many fields, does not end the load: it comes back as text
    in the second frame's column ``unreadable_line``. A header with other columns
    does end it.
    """
    schema = StructType([*SCHEMAS[table].fields, StructField(UNREADABLE, StringType())])
    lines = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", UNREADABLE)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
        .csv(path)
    )
    return lines.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE), lines.where(F.col(UNREADABLE).isNotNull())


def export_report(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = True) -> str:
    """Write a report with its column names to ``path``, which must not exist yet.

    Reports meant as attachments are small (one row per year or month), so by
    default a CSV export is one file; pass ``single_file=False`` for large
    outputs, which are then written by all tasks in parallel.
    """
    if fmt == "csv":
        write_csv(df.coalesce(1) if single_file else df, path)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
    return path
