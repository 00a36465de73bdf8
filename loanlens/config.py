"""Session settings and the storage locations jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: adaptive execution (runtime re-planning,
# skew-join splitting, partition coalescing) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "loanlens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    If the session names none (as in a bare local session), a folder under the
    warehouse directory is set as the checkpoint directory and returned.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    fallback = _join(warehouse_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def output_root(spark: SparkSession) -> str:
    """Where jobs run without an explicit target write their tables."""
    return _join(warehouse_root(spark), "loanlens")


def new_run_folder(root: str, job: str) -> str:
    """A fresh folder name for one run of a job under ``root``."""
    return _join(root, job, f"run-{uuid.uuid4().hex[:12]}")


def join_path(root: str, *parts: str) -> str:
    return _join(root, *parts)


def reliable_checkpoint(df):
    """Checkpoint ``df`` eagerly to the shared checkpoint folder and return it.

    The result reads the written files, so every later use sees the same
    rows and partitions, and a lost executor costs a re-read, not a
    recomputation of the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Later steps read the files, so they all see the same rows, and a lost
    executor costs a re-read of its part instead of the work before it.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
