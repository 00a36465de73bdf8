"""Ranked search against scoring every document, on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from loanlens.llm import ranked_search, text

DOCS = "doc_id long, text string, size string"


def terms(value):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, k):
    counts = [(r[0], Counter(terms(r[1]))) for r in docs]
    documents, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, value in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * documents // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(value))
                if c[t]
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return out


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 900}" for _ in range(2000)]
    docs = [(3 * k, " ".join(rng.choices(vocabulary, k=rng.randint(1, 60))), "x") for k in range(700)]
    docs += [(5000 + k, docs[1][1], None) for k in range(30)]
    docs += [(None, docs[2][1], "x"), (9000, None, "x"), (9001, "", "x"), (9002, "?! \n", "x"), (9003, "Été 7 W1-w2_W1", "x"), docs[4]]
    items = [(k, " ".join(rng.choices(vocabulary, k=12)).upper()) for k in range(25)]
    items += [(30, docs[1][1]), (31, None), (32, ""), (33, "unheard"), (34, "été été w1"), (None, "w1 w2")]
    return docs, items


@pytest.mark.parametrize("grid", [1 << 15, 64])
def test_search_finds_the_best_of_all_documents(spark, tables, monkeypatch, grid):
    monkeypatch.setattr(ranked_search, "GRID_DOCUMENTS", grid)
    monkeypatch.setattr(ranked_search, "OPEN", 4 if grid == 64 else 48)
    docs, items = tables
    found = ranked_search.search_documents(
        spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=7
    )
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(docs, items, 7), key=key)


def test_items_in_several_blocks(spark, tables, monkeypatch):
    docs, items = spark.createDataFrame(tables[0], DOCS), spark.createDataFrame(tables[1][:20], "item_id long, text string")
    once = ranked_search.search_documents(docs, items).collect()
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 500)
    assert sorted(ranked_search.search_documents(docs, items).collect()) == sorted(once)


def test_search_in_empty_tables(spark, tables):
    docs, items = spark.createDataFrame(tables[0], DOCS), spark.createDataFrame(tables[1], "item_id long, text string")
    assert ranked_search.search_documents(docs.limit(0), items).collect() == []
    assert ranked_search.search_documents(docs, items.limit(0)).collect() == []


def test_long_texts_are_cut_between_words():
    rng = random.Random(1)
    value = b" ".join(b"x" * rng.choice([1, 2, 5, 70]) for _ in range(400)) + b"\n" + b"y" * 300
    for limit in (16, 64, 1000):
        pieces = list(text.cut_text(value, limit=limit))
        assert b"".join(pieces) == value
        assert [w for p in pieces for w in p.split()] == value.split()
        assert all(len(p) <= limit or len(p.split()) == 1 for p in pieces)


def test_grid_cells_hold_the_largest_impact_inside():
    rng = np.random.default_rng(2)
    points = np.unique(rng.integers(0, 50, (200, 2)), axis=0)
    impact = rng.integers(1, 1000, len(points))
    grid = ranked_search.ImpactGrid(points[:, 0], points[:, 1], impact)
    for row in range(50):
        cells = {0: grid.root}
        for level in range(grid.height, 0, -1):
            side = np.array([(row >> (level - 1)) & 1])
            cells = {2 * c + right: int(x[0]) for c, cell in cells.items() for right, x in enumerate(grid.halves(np.array([cell]), side))}
        held = {int(c): int(i) for (r, c), i in zip(points, impact) if r == row}
        assert {c: int(grid.top[cell]) for c, cell in cells.items() if cell} == held
