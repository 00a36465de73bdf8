"""Client additions and updates: edge cases and agreement with applying the
requests one call at a time."""

from __future__ import annotations

import math
import random

from loanlens.functions.exprs import as_timestamp
from loanlens.operators import clients
from loanlens.schemas import ADD_REQUESTS, UPDATE_REQUESTS
from tests.portfolio import AS_OF, frames



def now():
    return as_timestamp(AS_OF)


def _adds(spark, rows):
    return spark.createDataFrame(rows, ADD_REQUESTS)


def _upds(spark, rows):
    return spark.createDataFrame(rows, UPDATE_REQUESTS)


def _by_id(df):
    return {r.user_id: r for r in df.collect()}


def test_addition_rounds_limit_and_clears_reason_when_approved(spark):
    b, _, _ = frames(spark)
    new, out = clients.add_clients(b, _adds(spark, [(1, 8, "approved", 3, 1200.7, 20.5, "not used")]), now())
    row = _by_id(new)[8]
    assert (row.credit_limit, row.interest_rate, row.denied_reason, row.denied_at) == (1201, 20, None, None)
    assert row.created_at == AS_OF
    assert [r.outcome for r in out.collect()] == ["inserted"]


def test_bad_additions_are_rejected_and_do_not_block_others(spark):
    b, _, _ = frames(spark)
    reqs = _adds(
        spark,
        [
            (1, 1, "approved", 1, 1000.0, 20.0, None),
            (2, None, "approved", 1, 1000.0, 20.0, None),
            (3, 9, "denied", 1, 1000.0, 20.0, "x" * 201),
            (4, 8, "approved", 1, 1000.0, 20.0, None),
            (5, 8, "approved", 1, 2000.0, 20.0, None),
        ],
    )
    new, out = clients.add_clients(b, reqs, now())
    outcome = {r.request_seq: (r.outcome, r.reason) for r in out.collect()}
    assert outcome == {
        1: ("rejected", "user_exists"),
        2: ("rejected", "null_user_id"),
        3: ("rejected", "reason_too_long"),
        4: ("inserted", None),
        5: ("rejected", "duplicate_request"),
    }
    assert _by_id(new)[8].credit_limit == 1000
    assert new.count() == 8


def test_add_then_update_to_denied(spark):
    b, _, _ = frames(spark)
    adds = _adds(spark, [(1, 8, "approved", 3, 1000.0, 20.0, None)])
    upds = _upds(spark, [(2, 8, "denied", 500.0, 30.0, "risk_review")])
    new, _ = clients.apply_requests(b, adds, upds, now())
    row = _by_id(new)[8]
    assert (row.status, row.denied_reason, row.denied_at, row.batch, row.created_at) == (
        "denied", "risk_review", AS_OF, 3, AS_OF
    )


def test_updates_overwrite_with_nulls_and_reject_unknown(spark):
    b, _, _ = frames(spark)
    upds = _upds(
        spark,
        [
            (1, 4, "approved", 1000.0, 90.0, "ignored"),
            (2, 2, "approved", None, 30.0, None),
            (3, 99, "approved", 1.0, 1.0, None),
        ],
    )
    new, out = clients.update_clients(b, upds, now())
    rows = _by_id(new)
    assert (rows[4].status, rows[4].denied_reason, rows[4].denied_at) == ("approved", None, None)
    assert rows[2].credit_limit is None
    assert new.count() == b.count()
    assert {r.request_seq: r.reason for r in out.collect()}[3] == "unknown_user"


def _sequential(base, requests, as_of):
    """Apply requests one at a time in request_seq order (plain Python)."""
    table = [dict(r) for r in base]
    for kind, r in sorted(requests, key=lambda x: x[1]["request_seq"]):
        uid = r["user_id"]
        denied = r["status"] == "denied"
        reason = r["denied_reason"] if denied else None
        bad = uid is None or (r["status"] is not None and len(r["status"]) > 20) or (reason is not None and len(reason) > 200)
        present = any(t["user_id"] == uid for t in table)
        limit = None if r["credit_limit"] is None else int(round(r["credit_limit"]))
        rate = None if r["interest_rate"] is None else int(round(r["interest_rate"]))
        if kind == "add":
            if bad or present:
                continue
            table.append(dict(user_id=uid, created_at=as_of, status=r["status"], batch=r["batch"], credit_limit=limit,
                              interest_rate=rate, denied_reason=reason, denied_at=as_of if denied else None))
        else:
            if bad or not present:
                continue
            for t in table:
                if t["user_id"] == uid:
                    t.update(status=r["status"], credit_limit=limit, interest_rate=rate, denied_reason=reason,
                             denied_at=as_of if denied else None)
    return sorted(tuple(t.values()) for t in table)


def test_batch_equals_one_call_at_a_time(spark):
    rng = random.Random(11)
    b, _, _ = frames(spark)
    base = [r.asDict() for r in b.collect()]
    adds, upds = [], []
    statuses = ["approved", "denied", "Denied", " denied", None, "x" * 21]
    for seq in range(1, 121):
        uid = rng.choice([None, 1, 2, 4, 8, 9, 10, 11])
        status = rng.choice(statuses)
        reason = rng.choice([None, "risk", "r" * 201])
        limit = rng.choice([None, 1200.5, 1201.5, 999.7])
        if rng.random() < 0.5:
            adds.append((seq, uid, status, rng.choice([None, 1, 2]), limit, 20.5, reason))
        else:
            upds.append((seq, uid, status, limit, 30.0, reason))
    new, out = clients.apply_requests(b, _adds(spark, adds), _upds(spark, upds), now())
    got = sorted(tuple(r) for r in new.collect())
    requests = [("add", dict(zip(["request_seq", "user_id", "status", "batch", "credit_limit", "interest_rate",
                                  "denied_reason"], a))) for a in adds]
    requests += [("update", dict(zip(["request_seq", "user_id", "status", "credit_limit", "interest_rate",
                                      "denied_reason"], u))) for u in upds]
    assert got == _sequential(base, requests, AS_OF)
    assert out.count() == len(adds) + len(upds)


def test_absurd_amounts_are_rejected_without_failing_the_batch(spark):
    b, _, _ = frames(spark)
    reqs = _adds(
        spark,
        [
            (1, 8, "approved", 1, 1e30, 20.0, None),
            (2, 9, "approved", 1, float("nan"), 20.0, None),
            (3, 10, "approved", 1, 1500.0, 20.0, None),
        ],
    )
    new, out = clients.add_clients(b, reqs, now())
    outcome = {r.request_seq: (r.outcome, r.reason) for r in out.collect()}
    assert outcome == {
        1: ("rejected", "amount_out_of_range"),
        2: ("rejected", "amount_out_of_range"),
        3: ("inserted", None),
    }


def test_non_finite_amounts_show_in_totals(spark):
    from loanlens.operators import reports
    from tests.portfolio import LOAN_ROWS

    loans = list(LOAN_ROWS)
    loans[0] = loans[0][:6] + (float("nan"),) + loans[0][7:]
    loans[1] = loans[1][:6] + (1e30,) + loans[1][7:]
    _, l, _ = frames(spark, loans=loans)
    for report in (reports.monthly_issuance, reports.monthly_profitability):
        totals = {(r.years, r.months): r.total_loan_amount for r in report(l).collect()}
        assert len(totals) == 7
        assert math.isnan(totals[2022, 12]) and totals[2023, 1] == 1e30 and totals[2023, 7] == 1500.0


def test_change_log_follows_each_client_in_call_order(spark):
    b, _, _ = frames(spark)
    adds = _adds(spark, [(1, 8, "approved", 3, 1000.0, 20.0, None)])
    upds = _upds(spark, [(2, 8, "approved", 2000.0, 20.0, None), (3, 8, "denied", 3000.0, 25.0, "risk"),
                         (4, 2, "approved", 2500.0, 30.0, None), (5, 99, "approved", 1.0, 1.0, None)])
    log = {r.request_seq: (r.change, r.status_before, r.credit_limit_before, r.credit_limit_after)
           for r in clients.client_change_log(b, adds, upds, now()).collect()}
    assert log == {
        1: ("insert", None, None, 1000),
        2: ("update", "approved", 1000, 2000),
        3: ("update", "approved", 2000, 3000),
        4: ("update", "approved", 2000, 2500),
    }
