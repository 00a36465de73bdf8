"""Read the lending tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.schemas import SCHEMAS


def table_path(source_dir: str, table: str) -> str:
    """Location of a table stored as ``<source_dir>/<table>.parquet``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table with the declared schema of ``table`` (never inferred)."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_tables(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables of a folder, each with its declared schema."""
    return [read_table(spark, table_path(source_dir, t), t) for t in tables]


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Give a frame the declared columns, order and types of ``table``.

    Missing columns become NULL; extra columns are dropped.
    """
    schema = SCHEMAS[table]
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Add ``arrival_file`` and ``arrival_row``: the order rows were stored in.

    Rows of a file keep their stored position; files are ordered by path.
    """
    return df.withColumn("arrival_file", F.col("_metadata.file_path")).withColumn(
        "arrival_row", F.col("_metadata.row_index")
    )
