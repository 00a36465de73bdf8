"""Versioned tables and dated outputs on plain Parquet folders.

A versioned table lives in ``<root>/version=<n>/``. Every write goes to a folder
of its own under ``<root>/_attempts/`` and becomes a version by one rename, which
only one writer can make for a given number. A write that stops half-way
therefore leaves every version as it was, and a repeated write takes the number
it was meant for. Renames must be atomic, as on HDFS and local disks.

A write may carry a label that names its origin, such as a micro-batch of a
stream. A label is written once: repeating the write leaves the table alone.

Dated outputs (violation lists, outboxes) live in ``<root>/run_date=<date>/``
as versions of their own; the latest committed version is the date's output.
Nothing here deletes files: a new version supersedes the previous one.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="
# Local disks check and rename in two steps, so writers of one process take turns.
_COMMIT = threading.Lock()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (one listing call)."""
    fs, p = _fs_path(spark, pattern)
    return [str(st.getPath().toString()) for st in (fs.globStatus(p) or [])]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed, ascending.

    One glob over ``version=*/_SUCCESS`` finds them, however many versions
    there are.
    """
    fs, _ = _fs_path(spark, root)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{VERSION_PREFIX}*/_SUCCESS")
    statuses = fs.globStatus(pattern)
    out = []
    for status in statuses or []:
        name = status.getPath().getParent().getName()
        try:
            out.append(int(name[len(VERSION_PREFIX):]))
        except ValueError:
            continue
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """Read a committed version (the latest by default); None if there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    v = versions[-1] if version is None else version
    if v not in versions:
        raise ValueError(f"version {v} of {root} is not committed")
    return spark.read.parquet(version_path(root, v))


def _rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder unless ``target`` exists, in one step of the file system."""
    fs, new = _fs_path(spark, target)
    sc = spark.sparkContext
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    no_overwrite = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    with _COMMIT:
        if fs.exists(new):
            return False
        fs.mkdirs(new.getParent())
        try:
            context.rename(_fs_path(spark, source)[1], new, no_overwrite)
        except Py4JJavaError:
            if fs.exists(new):
                return False
            raise
        return True


def labelled_version(spark: SparkSession, root: str, label: str) -> int | None:
    """The committed version that was written under ``label``, if there is one."""
    found = glob_paths(spark, f"{root.rstrip('/')}/{VERSION_PREFIX}*/_label-{label}")
    return int(found[0].split("/")[-2][len(VERSION_PREFIX):]) if found else None


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    fs, path = _fs_path(spark, f"{folder}/{name}")
    fs.create(path).close()


def write_version(df: DataFrame, root: str, version: int | None = None,
                  partition_by: list[str] | None = None, label: str | None = None) -> int:
    """Write ``df`` as a new committed version of the table at ``root``.

    Without ``version`` it takes the next free number. A given version is
    written once: if it is already committed (a repeated micro-batch, say) the
    call leaves it alone and returns its number. An uncommitted folder in its
    place is set aside under ``_attempts``. With a ``label`` the call does
    nothing if a committed version has that label.
    """
    spark = df.sparkSession
    if label is not None and (done := labelled_version(spark, root, label)) is not None:
        return done
    if version is not None and version in committed_versions(spark, root):
        return version
    attempts = f"{root.rstrip('/')}/_attempts"
    attempt = f"{attempts}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    if label is not None:
        _mark(spark, attempt, f"_label-{label}")
    return _commit(spark, attempt, root, version)


def _commit(spark: SparkSession, attempt: str, root: str, version: int | None) -> int:
    attempts = f"{root.rstrip('/')}/_attempts"
    number = version if version is not None else max(committed_versions(spark, root), default=0) + 1
    while not _rename_new(spark, attempt, version_path(root, number)):
        if version is None:
            number += 1
        elif version in committed_versions(spark, root):
            break
        else:
            _rename_new(spark, version_path(root, number), f"{attempts}/uncommitted-{uuid.uuid4().hex}")
    return number


def update_version(spark: SparkSession, root: str, label: str,
                   change: Callable[[DataFrame | None], DataFrame]) -> None:
    """Write ``change(latest version)`` as the next version, once for each ``label``.

    Should another writer take the next number first, the change is made again
    on that writer's version, so neither is lost.
    """
    while labelled_version(spark, root, label) is None:
        latest = max(committed_versions(spark, root), default=0)
        current = read_version(spark, root, latest) if latest else None
        write_version(change(current), root, latest + 1, label=label)


def write_tables(tables: Mapping[str, DataFrame], root: str) -> int:
    """Write several tables as one new version, committed together; each is a folder in it."""
    spark = next(iter(tables.values())).sparkSession
    attempt = f"{root.rstrip('/')}/_attempts/{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
    _mark(spark, attempt, "_SUCCESS")
    return _commit(spark, attempt, root, None)


def read_written(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame | None:
    """A table of the latest (or a given) version written by :func:`write_tables`."""
    version = version or max(committed_versions(spark, root), default=0)
    return spark.read.parquet(f"{version_path(root, version)}/{table}") if version else None


def _date_folder(root: str, run_date: str | _dt.date) -> str:
    day = run_date.isoformat() if isinstance(run_date, _dt.date) else str(run_date)
    return f"{root.rstrip('/')}/run_date={day}"


def write_dated(df: DataFrame, root: str, run_date: str | _dt.date) -> str:
    """Write ``df`` as the output of ``run_date`` under ``root``.

    Each run writes a new committed version inside the date's folder; the
    latest one is that date's output, so a re-run replaces it for readers
    without deleting what an earlier run wrote, and other dates are untouched.
    """
    folder = _date_folder(root, run_date)
    version = write_version(df, folder)
    return version_path(folder, version)


def write_dates(df: DataFrame, root: str, run_dates: list[_dt.date]) -> None:
    """Write the rows of several run dates (column ``run_date``) in one job.

    Each date's rows become a new version of that date's output; other dates
    keep theirs. A date without rows gets an empty output.
    """
    spark = df.sparkSession
    attempt = f"{root.rstrip('/')}/_attempts/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy("run_date").parquet(attempt)
    for day in run_dates:
        part = f"{attempt}/run_date={day.isoformat()}"
        if path_exists(spark, part):
            _mark(spark, part, "_SUCCESS")
            _commit(spark, part, _date_folder(root, day), None)
        else:
            write_dated(df.limit(0).drop("run_date"), root, day)


def read_dates(spark: SparkSession, root: str, run_dates: list[_dt.date]) -> DataFrame:
    """The latest output of each run date, with its ``run_date``."""
    each = [read_dated(spark, root, day).withColumn("run_date", F.lit(day)) for day in run_dates]
    return reduce(DataFrame.unionByName, each)


def read_dated(spark: SparkSession, root: str, run_date: str | _dt.date) -> DataFrame:
    """Read back the latest output written for ``run_date``."""
    folder = _date_folder(root, run_date)
    df = read_version(spark, folder)
    if df is None:
        raise ValueError(f"nothing written for {run_date} under {root}")
    return df
