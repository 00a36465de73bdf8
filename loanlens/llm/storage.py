"""Tables of a running job, kept in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.config import shared_folder, stored
from loanlens.sources.tables import table_path

__all__ = ["read_corpus", "shared_folder", "stored"]


def read_corpus(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(source_dir, table))
