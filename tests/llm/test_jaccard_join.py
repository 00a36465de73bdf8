"""Groups of similar documents against comparing every pair, on rows made up here."""

from __future__ import annotations

import random
import re

import pytest

from loanlens.llm import jaccard_join

DOCS = "doc_id long, text string, component string"


def expected(rows, width=5):
    sets = {}
    for k, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in sets}


def found(spark, rows):
    table = spark.createDataFrame(rows, DOCS).repartition(3)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(table).collect()}


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = []
    for size in (3, 9, 30, 120, 300):
        base = words(rng, size)
        for k in range(60):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 20)):
                copy[rng.randrange(size)] = rng.choice(["Changed", *base])
            texts.append(" ".join(copy[: rng.randint(size - size // 9, size)]))
    passage = words(rng, 80)
    texts += [" ".join(words(rng, own) + passage) for own in (2, 5, 8, 10, 12, 15, 20, 40) for _ in range(6)]
    texts += [None, "", " \n", "one", "One", "one two", "é", "x " * 400, "x " * 500, texts[0], texts[0].upper()]
    rng.shuffle(texts)
    rows = [(3 * k, text, "x") for k, text in enumerate(texts)]
    groups = expected(rows)
    assert found(spark, rows) == groups
    assert 30 < len({c for _, c in groups.values()}) < len(rows) - 100


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(20)))
    rows = [(1, text, None), (1, text, None), (None, text, None), (5, text, None), (7, "a b", None)]
    table = jaccard_join.similar_groups(spark.createDataFrame(rows, DOCS)).collect()
    key = lambda r: str(r)
    assert sorted(map(tuple, table), key=key) == sorted([(1, 16, 1), (1, 16, 1), (None, 16, None), (5, 16, 1), (7, 1, 7)], key=key)
    assert jaccard_join.similar_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_pages_of_one_template_give_few_candidates(spark, monkeypatch):
    """Pages with a common template and a fifth of words of their own are not similar, and hardly meet."""
    rng = random.Random(4)
    template = words(rng, 100)
    rows = [(k, " ".join(template + [f"own{k}_{i}" for i in range(25)]), None) for k in range(400)]
    pairs = []
    verified = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda p, *rest: pairs.append(p.count()) or verified(p, *rest))
    assert {c for _, c in found(spark, rows).values()} == set(range(400))
    assert sum(pairs) < 400


def test_later_rounds_read_only_lists_that_are_open(spark, monkeypatch):
    rng, kept = random.Random(6), []
    rows = []
    for family in range(4):
        base = words(rng, 120)
        for k in range(60):
            copy = list(base)
            copy[rng.randrange(120)] = f"changed{k}"
            rows.append((60 * family + k, " ".join(copy), None))
    stored = jaccard_join.stored

    def counted(df, name):
        table = stored(df, name)
        kept.append((name, table.count()))
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    assert found(spark, rows) == expected(rows)
    rounds = [n for name, n in kept if name == "prefixes"]
    assert len(rounds) > 1 and rounds[-1] < rounds[0]
