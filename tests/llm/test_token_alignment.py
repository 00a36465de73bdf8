"""Token alignment against a plain loop with the tokenizers' own libraries, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loanlens.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text):
    """Groups ``(a ids, b ids)`` by comparing all token ends of both sides."""
    a_model = Tokenizer.from_file(PATHS[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    spell_a, spell_b = token_alignment.byte_level_tokenizer(PATHS[0])[1], token_alignment.piece_tokenizer(PATHS[1])[1]
    whole = (" " + text).encode()
    if not text or b"".join(spell_a[k] for k in a) != whole or b"".join(spell_b[k] for k in b) != whole:
        return []
    ends_a, ends_b = np.cumsum([len(spell_a[k]) for k in a]), np.cumsum([len(spell_b[k]) for k in b])
    cuts = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
    inside = lambda ids, ends, low, high: [k for k, e in zip(ids, ends.tolist()) if low < e <= high]
    return [(inside(a, ends_a, x, y), inside(b, ends_b, x, y)) for x, y in zip([0, *cuts], cuts)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    plain = "The quick brown foxes jumped over 12345 lazy dogs; naïve café in São Paulo isn't far. Überraschung".split()
    texts = [" ".join(rng.choices(plain, k=rng.randint(1, 50))) for _ in range(40)]
    odd = ["", None, " ", "  two  spaces  ", "a\n\n\tb \r\n", "日本語のテキスト😀 x", "▁marked", "<|endoftext|> <s> <0x41>", "x" * 3000,
           " nbsp 　wide", "é ﬁ", "\x00 \x01", "ACGT" * 200 + " a b", texts[0], texts[0], "it's they'll 'S don't" * 5]
    return list(enumerate(texts + odd))


def test_alignment_matches_a_plain_loop(spark, rows, monkeypatch):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", 50)
    docs = spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *PATHS).collect()}
    groups = {k: groups_of(text or "") for k, text in [*rows, (None, "no id")]}
    links = {k: Counter((x, y) for a, b in g for x in a for y in b) for k, g in groups.items()}
    documents = Counter(pair for c in links.values() for pair in c)
    most = {}
    for (x, _), n in documents.items():
        most[x] = max(n, most.get(x, 0))
    expected = {}
    for k, g in groups.items():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected[k] = (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), links[k].total(),
            sum(n for p, n in links[k].items() if documents[p] == most[p[0]]),
            sum(n * documents[p] for p, n in links[k].items()),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
        )
    assert found == expected


def test_long_texts_in_pieces_and_wide_groups(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    whole = sorted(token_alignment.align_tokens(docs, *PATHS).collect())
    run = token_alignment._align(*PATHS)
    aligned = lambda: {r["doc_id"]: r for t in (1, 7) for batch in run(iter([docs.toArrow().combine_chunks().to_batches()[0].slice(0, 40 + t)])) for r in batch.to_pylist()}
    first = aligned()
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 1)
    monkeypatch.setattr(token_alignment, "text_slices", lambda batches: token_alignment_slices(batches, 1))
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 20)
    assert aligned() == first
    assert [r.n_a for r in whole][:41] == [first[k]["n_a"] for k in range(41)]


def token_alignment_slices(batches, limit):
    from loanlens.llm.text import text_slices

    return text_slices(batches, limit=limit)


def test_shared_cuts_are_all_common_ends():
    rng = np.random.default_rng(4)
    for density in (0.02, 0.3, 0.9):
        a, b, first_a, first_b, base = [], [], [0], [0], 0
        for size in (1, 2, 50, 3000):
            for side, first in ((a, first_a), (b, first_b)):
                ends = np.flatnonzero(rng.random(size - 1) < density) + 1
                side += [*(base + ends).tolist(), base + size]
                first.append(len(side))
            base += size
        marked = token_alignment.shared_cuts(*(np.array(x) for x in (a, b, first_a, first_b)))
        assert marked.tolist() == np.isin(a, b).tolist()


def test_empty_table(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string, pairs int"), *PATHS).collect() == []
