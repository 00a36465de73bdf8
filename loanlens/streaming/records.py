"""Keyed tables kept as logs of records, so that a micro-batch writes only its own rows.

``<root>/table`` gets one version per micro-batch, holding the valid records
that arrived in it. Readers take the last record of each key, or number all of
its versions. Records are ordered by micro-batch, then by file and row of the feed.

Reading costs more with every small micro-batch. :func:`compact_records` therefore
writes what the log holds once more, as one table under ``<root>/compacted`` whose
number is the last version of the log that it covers. It may run beside the
streams, changes no result, and can be repeated at any time.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from loanlens.config import join_path
from loanlens.sources import versions
from loanlens.streaming.feeds import ARRIVAL

ORDER = ["arrival_batch", *ARRIVAL]


def append_records(df: DataFrame, root: str, label: str, key: str) -> None:
    """Add the records of one micro-batch, which carry their arrival columns (once for each ``label``)."""
    versions.write_version(df.withColumn("record_key", F.col(key)), join_path(root, "table"), label=label)


def read_records(spark: SparkSession, root: str) -> DataFrame | None:
    """All records that count, with ``record_key`` and the columns of ``ORDER``; None before the first micro-batch."""
    log, compacted = join_path(root, "table"), join_path(root, "compacted")
    covered = max(versions.committed_versions(spark, compacted), default=0)
    parts = [versions.read_version(spark, compacted, covered)] if covered else []
    later = [versions.version_path(log, v) for v in versions.committed_versions(spark, log) if v > covered]
    if later:
        # The micro-batch is the folder's version number.
        rows = spark.read.option("basePath", log).parquet(*later)
        parts.append(rows.withColumn("arrival_batch", F.col("version").cast("long")).drop("version"))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _values(records: DataFrame) -> list[str]:
    return [c for c in records.columns if c not in ("record_key", *ORDER)]


def latest_records(records: DataFrame) -> DataFrame:
    """The last record of every key, without the bookkeeping columns."""
    last = F.max_by(F.struct(*_values(records)), F.struct(*ORDER))
    return records.groupBy("record_key").agg(last.alias("_last")).select("_last.*")


def _in_arrival_order() -> WindowSpec:
    """The records of each key in order; those of one key (a loan, say) meet in one task."""
    return Window.partitionBy("record_key").orderBy(*ORDER)


def changed_records(records: DataFrame) -> DataFrame:
    """The records that differ in some column from the record of their key just before; NULL equals NULL."""
    order = _in_arrival_order()
    unchanged = [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in _values(records)]
    repeats = reduce(operator.and_, unchanged, F.row_number().over(order) > 1)
    return records.withColumn("_repeats", repeats).where("not _repeats").drop("_repeats")


def record_versions(records: DataFrame) -> DataFrame:
    """Every version of every key: ``version`` counts from 1 in arrival order, ``is_current`` marks the last.

    A record equal to the one before it is no new version; one that returns to
    older values is.
    """
    order = _in_arrival_order()
    return changed_records(records).select(
        F.row_number().over(order).alias("version"), F.lead("record_key").over(order).isNull().alias("is_current"), *_values(records)
    )


def compact_records(spark: SparkSession, root: str) -> int:
    """Write the changed records of the whole log as one table; returns the last log version it covers (0: none)."""
    log, compacted = join_path(root, "table"), join_path(root, "compacted")
    newest = max(versions.committed_versions(spark, log), default=0)
    if newest and newest not in versions.committed_versions(spark, compacted):
        records = read_records(spark, root).where(F.col("arrival_batch") <= newest)
        versions.write_version(changed_records(records), compacted, newest)
    return newest
