"""Sources and sinks: CSV and database round trips, versioned writes, SQL pass-through."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor


from loanlens.schemas import LOANS
from loanlens.sources import files, sql, versions
from tests.conftest import rows_of

# Made-up loans with awkward text: commas, quotes, line breaks, spaces, empty text.
AWKWARD = [
    (1, 10, dt.datetime(2023, 1, 1, 10, 0, 0, 123456), None, None, " paid", 0.1 + 0.2, 1e-7, 123456789.125, None),
    (2, 11, None, dt.datetime(2023, 4, 1), dt.datetime(2023, 2, 1, 0, 0, 0, 1), 'de"fault', 1.0, 2.0, 3.0, 4.0),
    (3, 12, dt.datetime(2023, 1, 2), None, None, "on,going\nline", None, None, None, 0.0),
    (3, 12, dt.datetime(2023, 1, 2), None, None, "on,going\nline", None, None, None, 0.0),
    (4, 13, dt.datetime(2023, 1, 3), None, None, "", 5.5, None, None, None),
    (5, 14, dt.datetime(2023, 1, 4), None, None, None, -0.0, 1.7976931348623157e308, 5e-324, 2.5),
]


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_csv_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(AWKWARD, LOANS)
    path = _fresh(scratch, "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "loans")
    assert back.schema == LOANS
    assert rows_of(back) == rows_of(df)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == ",".join(f.name for f in LOANS.fields)


def test_failed_version_leaves_previous_readable(spark, scratch):
    root = _fresh(scratch, "table")
    v1 = versions.write_version(spark.createDataFrame([(1,)], "a int"), root)
    # A write that died before committing leaves a folder without _SUCCESS.
    os.makedirs(versions.version_path(root, v1 + 1).replace("file:", ""))
    assert [r.a for r in versions.read_version(spark, root).collect()] == [1]
    v3 = versions.write_version(spark.createDataFrame([(2,)], "a int"), root)
    assert v3 == v1 + 2
    assert [r.a for r in versions.read_version(spark, root).collect()] == [2]
    assert [r.a for r in versions.read_version(spark, root, v1).collect()] == [1]
    # Writing a version that is already committed changes nothing.
    assert versions.write_version(spark.createDataFrame([(3,)], "a int"), root, v3) == v3
    assert [r.a for r in versions.read_version(spark, root).collect()] == [2]


def test_dated_output_replaces_only_its_date(spark, scratch):
    root = _fresh(scratch, "dated")
    versions.write_dated(spark.createDataFrame([(1,)], "a int"), root, "2024-01-24")
    versions.write_dated(spark.createDataFrame([(2,)], "a int"), root, "2024-01-25")
    versions.write_dated(spark.createDataFrame([(3,)], "a int"), root, "2024-01-25")
    assert [r.a for r in versions.read_dated(spark, root, "2024-01-24").collect()] == [1]
    assert [r.a for r in versions.read_dated(spark, root, "2024-01-25").collect()] == [3]


def test_run_sql_binds_parameters(spark):
    loans = spark.createDataFrame(AWKWARD, LOANS)
    hostile = "x' OR '1'='1"  # made up: text that would change the query if interpolated
    out = sql.run_sql(spark, "SELECT count(*) AS n FROM loans WHERE status = :s", {"loans": loans}, {"s": hostile})
    assert out.collect()[0].n == 0
    out = sql.run_sql(spark, "SELECT count(*) AS n FROM loans WHERE loan_id >= :k", {"loans": loans}, {"k": 12})
    assert out.collect()[0].n == 4


def test_lookup_returns_each_row_once(spark):
    from tests.portfolio import CLIENTS, frames

    b, _, _ = frames(spark, clients=CLIENTS + [CLIENTS[1]])
    ids = spark.createDataFrame([(2,), (2,), (99,), (None,)], "user_id long")
    got = sql.lookup_clients(b, ids)
    assert got.columns == b.columns
    assert sorted(r.user_id for r in got.collect()) == [2, 2]


def test_contact_clusters_follow_long_chains(spark):
    from loanlens.operators.contacts import shared_contact_clusters
    from loanlens.schemas import USER_DETAILS

    # Made-up contacts: clients 1..40 form one chain, each sharing an e-mail with
    # the next and a phone with the one after that; 100 and 101 share only a
    # phone written with punctuation; 200 shares nothing.
    rows = []
    for i in range(1, 41):
        rows.append((i, f"n{i}", f"link{i // 2}@example.com", None, f"55{(i + 1) // 2:04d}"))
    rows += [(100, "a", None, None, "(11) 2222-3333"), (101, "b", " ", None, "11 22223333"), (200, "c", "x@example.com", None, None)]
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in shared_contact_clusters(spark.createDataFrame(rows, USER_DETAILS)).collect()}
    assert {u: got[u] for u in range(1, 41)} == {u: (1, 40) for u in range(1, 41)}
    assert got[100] == (100, 2) and got[101] == (100, 2)
    assert 200 not in got


def test_concurrent_writers_all_commit(spark, scratch):
    root = _fresh(scratch, "table")
    with ThreadPoolExecutor(4) as pool:
        written = list(pool.map(lambda k: versions.write_version(spark.createDataFrame([(k,)], "a int"), root), range(4)))
    assert sorted(written) == [1, 2, 3, 4]
    assert sorted(versions.read_version(spark, root, v).first().a for v in written) == [0, 1, 2, 3]


def test_repeated_write_takes_its_own_number(spark, scratch):
    root = _fresh(scratch, "table")
    os.makedirs(versions.version_path(root, 2))
    assert versions.write_version(spark.createDataFrame([(2,)], "a int"), root, 2) == 2
    assert versions.write_version(spark.createDataFrame([(3,)], "a int"), root, 3) == 3
    assert [versions.read_version(spark, root, v).first().a for v in (2, 3)] == [2, 3]


def test_csv_exports_are_split_into_files(spark, scratch, monkeypatch):
    """A file is read by one task, so a large table needs several."""
    monkeypatch.setattr(files, "ROWS_PER_FILE", 4)
    path = _fresh(scratch, "split")
    files.write_csv(spark.range(10).coalesce(1), path)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 3
    assert spark.read.option("header", True).csv(path).count() == 10
