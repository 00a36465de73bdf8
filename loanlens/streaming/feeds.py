"""Streaming sources: the lending tables as feeds, with arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.schemas import SCHEMAS


def read_feed(
    spark: SparkSession,
    directory: str,
    table: str,
    file_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``directory`` with the declared schema of ``table``.

    ``file_glob`` selects files by name (for example ``"loans.parquet"`` when
    several tables share a folder). Records get ``arrival_file`` and
    ``arrival_row``: files arrive in path order and rows in stored order.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(directory).select(
        "*",
        F.col("_metadata.file_path").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"),
    )


ARRIVAL = ["arrival_file", "arrival_row"]


def arrival_struct() -> "F.Column":
    """A value that orders records by arrival."""
    return F.struct(*[F.col(c) for c in ARRIVAL])
