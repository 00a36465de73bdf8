"""Logs of records: version histories, compaction, and what a micro-batch writes."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import pytest

from loanlens.plans import streams
from loanlens.schemas import BORROWERS, LOANS
from loanlens.sources.tables import read_table, table_path, with_arrival_order
from loanlens.streaming import jobs as sj
from loanlens.streaming.feeds import read_feed
from loanlens.streaming.records import compact_records
from tests.conftest import rows_of, scale_dir


def _history(rows, valid) -> list[tuple]:
    """The versions of every loan by a plain loop over the records in arrival order."""
    found: dict[int, list[tuple]] = {}
    for row in filter(valid, rows):
        seen = found.setdefault(row[1], [])
        if not seen or seen[-1] != row:
            seen.append(row)
    return [(k, n, n == len(seen), row[0], *row[2:]) for k, seen in found.items() for n, row in enumerate(seen, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loan_history_equals_a_loop(spark, folder):
    src = scale_dir(folder)
    known = {r.user_id for r in read_table(spark, table_path(src, "borrowers"), "borrowers").collect()}
    stored = with_arrival_order(read_table(spark, table_path(src, "loans"), "loans")).orderBy("arrival_row")
    rows = [tuple(r) for r in stored.select(*LOANS.fieldNames()).collect()]
    valid = lambda r: r[0] in known and r[1] is not None and (r[5] is None or len(r[5]) <= 20)
    history = streams.stream_loan_history(spark, src)
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, history.collect()), key=key) == sorted(_history(rows, valid), key=key)
    current = history.where("is_current").drop("version", "is_current").select(*LOANS.fieldNames())
    assert rows_of(current) == rows_of(streams.stream_loan_upsert(spark, src))


def test_restatements_over_restarts_and_compactions(spark, scratch):
    """Made-up loans: restated, repeated and restored values, with compactions between the micro-batches."""
    day = datetime(2024, 1, 1)
    loan = lambda k, status, paid: (1, k, day, None, None, status, 50.0, 1.0, 60.0, paid)
    borrowers = spark.createDataFrame([(1, day, "approved", 1, 100, 10, None, None)], BORROWERS)
    files = [
        [loan(1, "ongoing", 0.0), loan(1, "ongoing", 0.0), loan(2, None, None), (9, 5, *loan(5, "paid", 1.0)[2:])],
        [loan(1, "ongoing", 0.0), loan(2, None, None), loan(2, "paid", None)],
        [loan(1, "paid", 60.0), loan(2, None, None), loan(3, "x" * 21, 0.0)],
        [loan(1, "ongoing", 0.0), loan(4, "default", 0.0)],
    ]
    root = os.path.join(scratch, f"records-{uuid.uuid4().hex[:8]}")
    feed, out, cp = (os.path.join(root, n) for n in ("feed", "out", "checkpoint"))
    assert compact_records(spark, out) == 0
    assert sj.read_history(spark, out) is None
    for k, rows in enumerate(files, 1):
        spark.createDataFrame(rows, LOANS).coalesce(1).write.mode("append").parquet(feed)
        query = sj.start_loan_upsert(read_feed(spark, feed, "loans"), borrowers, out, cp)
        query.awaitTermination()
        before = rows_of(sj.read_history(spark, out)), rows_of(sj.read_upserted(spark, out))
        if k != 2:
            assert compact_records(spark, out) == k
            assert compact_records(spark, out) == k
        assert (rows_of(sj.read_history(spark, out)), rows_of(sj.read_upserted(spark, out))) == before
    got = sj.read_history(spark, out).orderBy("loan_id", "version")
    assert [tuple(r) for r in got.select("loan_id", "version", "is_current", "status").collect()] == [
        (1, 1, False, "ongoing"), (1, 2, False, "paid"), (1, 3, True, "ongoing"),
        (2, 1, False, None), (2, 2, False, "paid"), (2, 3, True, None), (4, 1, True, "default"),
    ]


def test_a_micro_batch_writes_only_its_own_records(spark, scratch):
    """After a large first batch, one more record adds one row to storage."""
    root = os.path.join(scratch, f"records-{uuid.uuid4().hex[:8]}")
    feed, out, cp = (os.path.join(root, n) for n in ("feed", "out", "checkpoint"))
    columns = ["cast(id as bigint) user_id", "timestamp_ntz'2024-01-01' created_at", "'approved' status", "1 batch",
               "cast(5 as bigint) credit_limit", "1 interest_rate", "cast(null as string) denied_reason",
               "cast(null as timestamp_ntz) denied_at"]
    for ids in (spark.range(5000), spark.range(7, 8)):
        ids.selectExpr(*columns).coalesce(1).write.mode("append").parquet(feed)
        sj.start_borrower_upsert(read_feed(spark, feed, "borrowers"), out, cp).awaitTermination()
    assert spark.read.parquet(os.path.join(out, "table", "version=00000002")).count() == 1
    assert sj.read_upserted(spark, out).count() == 5000
