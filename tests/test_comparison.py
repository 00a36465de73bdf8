"""Differences between table versions, and reports published together."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from loanlens.operators.comparison import version_changes
from loanlens.sources import versions

SCHEMA = "k bigint, a string, b int, other int"


def test_changes_by_key(spark):
    old = [(1, "x", 1, 0), (1, "x", 1, 9), (2, None, 1, 0), (3, "x", None, 0), (4, "x", 1, 0), (4, "y", 2, 0),
           (5, "x", 1, 0), (6, "a ", 1, 0), (7, "x", 1, 0)]
    new = [(1, "x", 1, 5), (2, None, 1, 0), (3, "x", 3, 0), (4, "y", 2, 0), (6, "a", 1, 0), (8, None, None, 0),
           (7, "p", 5, 0), (7, "q", 5, 0), (7, None, 5, 0)]
    changes = version_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), "k", ["a", "b"])
    assert changes.columns == ["k", "change", "old_a", "new_a", "old_b", "new_b"]
    assert sorted(map(tuple, changes.collect())) == [
        (3, "changed", "x", "x", None, 3),
        (4, "changed", "x", "y", 1, 2),
        (5, "removed", "x", None, 1, None),
        (6, "changed", "a ", "a", 1, 1),
        (7, "changed", "x", None, 1, 5),
        (8, "inserted", None, None, None, None),
    ]


def test_equal_versions_have_no_changes(spark):
    rows = spark.createDataFrame([(1, None, 1, 0), (1, "x", None, 0), (2, "y", 2, 0)], SCHEMA)
    assert version_changes(rows, rows.orderBy(F.desc("k")).union(rows), "k", ["a", "b"]).count() == 0
    assert version_changes(rows.limit(0), rows.limit(0), "k", ["a", "b"]).count() == 0
