"""Micro-batch sinks on versioned Parquet folders.

Every write is labelled with its stream and micro-batch. A replayed micro-batch
finds its label and writes nothing, and several streams can feed one target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.sources import versions


def batch_label(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """A name for one micro-batch of one stream.

    The stream's id lies in its checkpoint, so a restart goes on under the same
    names, while a second feed or a new checkpoint never takes the names of another.
    """
    stream = spark.read.schema("id string").json(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0]
    return f"{stream}-{batch_id}"


def already_done(spark: SparkSession, root: str, label: str) -> bool:
    return versions.labelled_version(spark, root, label) is not None


def append_batch(df: DataFrame, root: str, label: str, partition_by: list[str] | None = None) -> None:
    """Write the rows of one micro-batch as their own version (skipped if already written)."""
    versions.write_version(df, root, partition_by=partition_by, label=label)


def read_appended(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows appended under ``root`` by committed micro-batches."""
    paths = [versions.version_path(root, v) for v in versions.committed_versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


LOG_BUCKETS = 64


def key_bucket(column: str) -> "F.Column":
    """Hash bucket of a key, for logs partitioned so a few keys read a few folders."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(LOG_BUCKETS)).cast("int")


def append_keyed(df: DataFrame, root: str, label: str, key: str) -> None:
    """Append a micro-batch to a log partitioned by the hash bucket of ``key``.

    Rows are grouped by bucket before the write, so each bucket of a
    micro-batch is one file rather than one file per task.
    """
    bucketed = df.withColumn("bucket", key_bucket(key)).repartition("bucket")
    append_batch(bucketed, root, label, ["bucket"])


def read_keyed(spark: SparkSession, root: str, schema: StructType, keys: DataFrame, key: str) -> DataFrame:
    """The logged rows whose ``key`` is among ``keys[key]``.

    Only the bucket folders of those keys are read: the distinct bucket
    numbers (at most LOG_BUCKETS values) pick the ``bucket=`` folders of each
    committed micro-batch.
    """
    buckets = {r[0] for r in keys.select(key_bucket(key)).distinct().collect()}
    committed = {versions.version_path(root, v).rstrip("/").split("/")[-1]
                 for v in versions.committed_versions(spark, root)}
    paths = [
        path
        for path in versions.glob_paths(spark, f"{root.rstrip('/')}/{versions.VERSION_PREFIX}*/bucket=*")
        if path.split("/")[-2] in committed and path.split("/")[-1] in {f"bucket={b}" for b in buckets}
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    logged = spark.read.schema(schema).parquet(*paths)
    return logged.join(keys.select(key).distinct(), on=key, how="left_semi")


def merge_into(current: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the rows of ``current`` whose keys appear in ``updates``; add the new keys.

    Keys compare NULL-safely.
    """
    if current is None:
        return updates
    cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(updates[k]) for k in keys])
    kept = current.join(updates.select(*keys), cond, how="left_anti")
    return kept.unionByName(updates.select(*current.columns))
