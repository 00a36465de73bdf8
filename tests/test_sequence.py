"""The ordered scans agree with a plain per-key loop, also when one key holds
most rows and is spread over many blocks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loanlens.operators.sequence import Running, global_position, running_before


def _data(n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 12)  # key 1 is hot
        rows.append((key, rng.randint(0, 50), i, rng.choice([None, 1, 5, 9]), rng.random() < 0.3))
    return rows


def _expected(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(items):
            earlier = items[:pos]
            vals = [e[3] for e in earlier if e[3] is not None]
            out[r[2]] = (
                pos + 1,
                len(earlier),
                max(vals) if vals else None,
                min(vals) if vals else None,
                sum(vals) if vals else None,
                any(e[4] for e in earlier),
                earlier[-1][3] if earlier else None,
            )
    return out


def test_running_before_matches_loop(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k long, t int, id int, v int, flag boolean")
    got = running_before(
        df,
        keys=["k"],
        order=["t", "id"],
        measures=[
            Running("n", "count"),
            Running("mx", "max", F.col("v")),
            Running("mn", "min", F.col("v")),
            Running("sm", "sum", F.col("v")),
            Running("anyflag", "any", F.col("flag")),
        ],
        lags={"v": "prev_v"},
        position="pos",
        blocks=7,
    )
    result = {r.id: (r.pos, r.n, r.mx, r.mn, r.sm, r.anyflag, r.prev_v) for r in got.collect()}
    assert result == _expected(rows)


def test_running_before_without_keys_is_a_global_scan(spark):
    rows = [(i, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "pos long, v int")
    got = running_before(df, keys=[], order=["pos"], measures=[Running("mx", "max", F.col("v"))], blocks=5)
    result = {r.pos: r.mx for r in got.collect()}
    running = None
    for pos, v in rows:
        assert result[pos] == running
        running = v if running is None else max(running, v)


def test_global_position_numbers_every_row_once(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("x")).repartition(9)
    got = global_position(df, [F.desc("x")], name="pos").collect()
    assert sorted(r.pos for r in got) == list(range(1, 1001))
    assert all(r.pos == 1000 - r.x for r in got)


def test_next_issue_after_settlement_matches_a_loop(spark):
    import datetime as dt

    from loanlens.operators.reports import next_issue_after_settlement
    from loanlens.schemas import LOANS

    rng = random.Random(5)
    start = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(300):
        user = 1 if rng.random() < 0.5 else rng.randint(2, 6)  # client 1 is hot
        created = start + dt.timedelta(hours=rng.randint(0, 2000))
        paid = created + dt.timedelta(hours=rng.randint(1, 300)) if rng.random() < 0.7 else None
        rows.append((user, 1000 + i, created, created + dt.timedelta(days=90), paid,
                     "paid" if paid else "ongoing", 100.0, 4.54, 110.0, 110.0 if paid else 0.0))
    # An issue exactly at a payment time is not "after" it.
    rows.append((7, 5000, start, start + dt.timedelta(days=90), start + dt.timedelta(days=3), "paid", 1.0, 0.05, 1.1, 1.1))
    rows.append((7, 5001, start + dt.timedelta(days=3), start + dt.timedelta(days=93), None, "ongoing", 1.0, 0.05, 1.1, 0.0))
    got = {r.loan_id: r.next_issue_at for r in next_issue_after_settlement(spark.createDataFrame(rows, LOANS)).collect()}
    expected = {}
    for r in rows:
        if r[5] == "paid" and r[4] is not None:
            later = [o[2] for o in rows if o[0] == r[0] and o[2] > r[4]]
            expected[r[1]] = min(later) if later else None
    assert got == expected
