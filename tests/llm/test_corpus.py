"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from loanlens.llm import decontamination, fingerprints, language_id, lattice, licences, likelihood
from loanlens.llm import near_duplicates, repeated_passages, source_mixing, text, toxicity, web_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"en": "th er on an re he in ed nd ha", "de": "sch ein ung lich der auf zu keit ge", "fr": "eau tion que ou ai elle oi eux"}


def words(rng, n, lang="en"):
    parts = LETTERS[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Three languages, with near copies, repeated passages and odd texts."""
    rng = random.Random(7)
    texts = [(words(rng, rng.randint(20, 90), lang), lang) for lang in LETTERS for _ in range(40)]
    base = texts[0][0].split()
    for k in range(12):
        copy = list(base)
        copy[k] = f"changed{k}"
        texts.append((" ".join(copy), "en"))
    passage = words(rng, 60)
    texts += [(f"{words(rng, 20)} {passage} {words(rng, 20)}", "en") for _ in range(3)]
    texts += [(texts[5][0], "en"), (texts[5][0], None), (None, "en"), ("", None), (" \n\t", "de"), ("é", None), ("12 34 56", "fr"), ("ab ab " * 150, "en"), ("x" * 5000, None)]
    return [(k, text, lang, [None, "a", "b", "c"][k % 4] if k % 3 else "a", len(text or "")) for k, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def near_groups(rows):
    """Groups of ``(doc_id, text, ...)`` rows by comparing every pair of four-word shingle sets."""

    def shingles(text):
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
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
    return {k: (len(sets[k]), find(k), find(k) == k) for k in sets}


def test_near_duplicates_match_all_pairs(docs, none, rows):
    found = near_duplicates.near_duplicate_groups(docs, width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == near_groups(rows)
    assert near_duplicates.near_duplicate_groups(none).collect() == []


def test_near_duplicates_around_the_limit(spark):
    """Copies of one text with more and more changed words: some are linked, some just miss the limit."""
    rng = random.Random(3)
    base = words(rng, 120).split()
    copies = []
    for k in range(150):
        copy = list(base)
        for at in rng.sample(range(120), k % 10):
            copy[at] = rng.choice(base)
        copies.append((k, " ".join(copy)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(copies, "doc_id long, text string"), width=4)
    expected = near_groups(copies)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == expected
    assert 1 < sum(kept for _, _, kept in expected.values()) < 150


def test_parity_bitmaps_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 400, size, dtype=np.uint64)) for size in (0, 1, 50, 300, 300, 2000)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    bitmaps = near_duplicates.parity_bitmaps(np.concatenate(sets), first)
    for a, bits_a in zip(sets, bitmaps):
        for b, bits_b in zip(sets, bitmaps):
            assert np.bitwise_count(bits_a ^ bits_b).sum() <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("crowded", [2048, 1])
def test_repeated_passages_match_counting(docs, none, rows, crowded, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    length = 50
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    expected = {}
    for k, t in texts.items():
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        left = bytes(b for i, b in enumerate(t) if i not in gone)
        expected[k] = (len(t), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest())
    found = repeated_passages.remove_repeated_passages(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected
    assert repeated_passages.remove_repeated_passages(none, length).collect() == []


def test_repeated_passages_in_long_regions_of_one_line(spark):
    """Every text repeats the same line, so that all these regions share one smallest hash and together exceed 4 MiB."""
    rng, length = random.Random(11), 200
    line = words(rng, 14)[:79] + "\n"
    own = lambda: "".join(rng.choices("abcdefghijklmnop", k=230))
    texts = [own() + line * 30 + own() for _ in range(1900)]
    joined = np.frombuffer("".join(texts).encode(), np.uint8)
    size = len(texts[0])
    start = (np.arange(len(texts))[:, None] * size + np.arange(size - length + 1)).reshape(-1)
    _, place, times = np.unique(text.slice_hashes(text.rolling(joined), start, start + length), return_inverse=True, return_counts=True)
    often = start[times[place] > 1]
    edges = np.bincount(often, minlength=len(joined) + length + 1) - np.bincount(often + length, minlength=len(joined) + length + 1)
    expected = (np.cumsum(edges)[: len(joined)] > 0).reshape(len(texts), size).sum(axis=1)
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length)
    assert {r.doc_id: r.n_removed for r in found.select("doc_id", "n_removed").collect()} == dict(enumerate(expected.tolist()))
    with pytest.raises(ValueError):
        repeated_passages.repeated_starts(np.zeros(1 << 21, np.uint8), np.ones(1 << 21, np.int64), length)


def test_repeated_rows_stay_once_in_the_corpus(spark):
    """Rows loaded twice count once, through both stages that look for repeats; rows without an id all stay."""
    rng = random.Random(13)
    once = [(k, words(rng, 60 if k % 2 else 12), "en", "a", 0) for k in range(20)]
    loaded = spark.createDataFrame([*once, *once, once[3], *[(None, once[5][1], "en", "a", 0)] * 2], DOCS).repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, loaded, "")
    left = corpus_pipeline.cut_repeated_passages(spark, left, "").select("doc_id", "text").collect()
    expected = [*((k, text) for k, text, *_ in once), *[(None, once[5][1])] * 2]
    assert Counter(map(tuple, left)) == Counter(expected)


def test_benchmark_items_are_found_and_others_left(spark, docs, none, rows):
    rng = random.Random(3)
    items = [(k, words(rng, 30)) for k in range(40)]
    leaks = [(1000 + k, f"{words(rng, 200)} {items[k][1].upper()} {words(rng, 70)}") for k in range(10)]
    half = [(2000, items[11][1][: len(items[11][1]) // 2])]
    table = spark.createDataFrame([*items, (None, "a b"), (50, None), (51, " ")], "item_id long, text string")
    both = docs.select("doc_id", "text").union(spark.createDataFrame([*leaks, *half], "doc_id long, text string"))
    found = decontamination.find_benchmark_items(both, table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1000 + k, k) for k in range(10)]
    assert decontamination.find_benchmark_items(none, table).collect() == []
    assert decontamination.find_benchmark_items(docs, table.limit(0)).collect() == []


def test_archives_round_trip(spark, scratch):
    html = ["<p>one</p>", "<p>one</p>", "two\r\n\r\nWARC/1.1\r\nWARC-Type: x", None, "", "ü" * 10, "<p>one</p>"]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://a/ {k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    path = f"{scratch}/archives"
    web_archives.write_archives(pages, path)
    found = {r.page_id: r for r in web_archives.read_archives(spark, path).collect()}
    last = {h or "": k for k, h in enumerate(html)}
    for k, h in enumerate(html):
        data, r = (h or "").encode(), found[k]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if last[h or ""] == k:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", last[h or ""], None)


def test_mix_meets_targets_and_agrees(spark, docs, none):
    sizes = source_mixing.sized(docs)
    targets = {r.source: (r.source_size, r.target) for r in source_mixing.source_targets(sizes).collect()}
    total = sum(s for s, _ in targets.values())
    assert math.isclose(sum(t for _, t in targets.values()), total)
    assert all(t <= 3 * s + 1e-6 for s, t in targets.values())
    mixed = source_mixing.mix_sources(docs).collect()
    assert len(mixed) == source_mixing.mix_sources(docs.repartition(5)).count()
    taken = Counter()
    for r in mixed:
        taken[r.source] += len(split(r.text))
    assert all(abs(taken[s] - t) <= 0.1 * t + 100 for s, (_, t) in targets.items())
    assert source_mixing.mix_sources(none).collect() == []


def test_languages_of_held_out_texts(docs, none):
    model = language_id.train_language_model(docs.where("doc_id % 5 <> 0"))
    found = language_id.identify_languages(docs, model).collect()
    judged = [r for r in found if r.doc_id % 5 == 0 and r.doc_id < 120]
    assert all(r.lang_pred == r.lang for r in judged)
    assert {r.lang_pred for r in found if not re.search("[a-zé]", r.text or "")} == {"und"}
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.identify_languages(docs, language_id.train_language_model(none)).where("lang_pred <> 'und'").count() == 0


def test_likelihood_counts_and_lattice(docs, none, rows):
    train = [r for r in rows if r[0] % 4]
    counts = Counter(w.lower() for r in train for w in split(r[1]))
    total, kinds = sum(counts.values()) + len(train), len(counts) + 1
    base = lambda c: math.log10((c + 0.1) / (total + 0.1 * (kinds + 1)))
    for frequent in (1 << 18, 20):
        found = likelihood.score_documents(docs.where("doc_id % 4 <> 0"), docs, frequent=frequent).collect()
        assert len(found) == len(rows)
        for r in found:
            w = [x.lower() for x in split(rows[r.doc_id][1])]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w) + 1, sum(x in counts for x in w) + 1, total)
            assert math.isclose(r.base_score, sum(base(counts[x]) for x in w) + base(len(train)), rel_tol=1e-9)
            assert -math.inf < r.score < 0
            assert -math.inf < r.mixture_score < 0
    untrained = likelihood.score_documents(none, docs).collect()
    assert all(-math.inf < r.mixture_score < 0 for r in untrained)

    # Without training, the score follows from the vocabulary alone: a plain sum over all segmentations.
    pieces = lattice.vocabulary_pieces()
    prior = dict(zip(pieces, lattice.Lattice(pieces).prior().tolist()))
    spelled = {w: _all_segmentations(b" " + w.encode(), prior) for w in {x.lower() for r in rows for x in split(r[1])} if len(w) <= 40}
    compared = 0
    for r in untrained:
        words = [x.lower() for x in split(rows[r.doc_id][1])]
        if all(w in spelled for w in words):
            compared += 1
            assert math.isclose(r.score, sum(spelled[w] for w in words) + math.log10(0.5), rel_tol=1e-9)
    assert compared > 50
    assert sum(r.score for r in found) > sum(r.score for r in untrained)


def _all_segmentations(word: bytes, logp: dict[bytes, float]) -> float:
    """Log10 of the summed probability of all ways to cut ``word`` into pieces."""
    total = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        total[end] = sum(total[k] * math.exp(logp[word[k:end]]) for k in range(end) if word[k:end] in logp)
    return math.log10(total[-1])


def test_fingerprints_tell_edits_from_others(spark, docs):
    a = fingerprints.with_sketch(docs, "text", "sketch").select("doc_id", "text", "sketch").collect()
    by_text = {}
    for r in a:
        assert by_text.setdefault(r.text or "", r.sketch) == r.sketch
        assert bool(r.sketch) == bool(split(r.text))
    after = {r.doc_id: r.next_id for r in fingerprints.next_documents(docs).collect()}
    ids = sorted(after, reverse=True)
    assert after == {k: ids[(i + 1) % len(ids)] for i, k in enumerate(ids)}


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(5)
    made, labels = [], []
    for k in range(600):
        toxic = k % 4 == 0
        text = words(rng, 40).split()
        if toxic:
            # An invented stem stands for insults of a language without a lexicon.
            text[rng.randrange(40)] = "zorgu" + words(rng, 1) if k % 8 else "idiot,"
        made.append((k, " ".join(text)))
        labels.append((k, int(toxic)))
    texts = spark.createDataFrame([*made, (900, None), (901, "")], "doc_id long, text string")
    marked = spark.createDataFrame([*labels, (900, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(texts, toxicity.train_toxicity(texts.where("doc_id % 5 <> 0"), marked)).collect()
    wrong = [r for r in found if r.doc_id % 5 == 0 and r.doc_id < 600 and r.predicted != (r.doc_id % 4 == 0)]
    assert not wrong
    assert all(r.predicted == 0 for r in found if r.doc_id >= 900)
    alone = toxicity.score_toxicity(texts, toxicity.train_toxicity(none, marked))
    assert alone.where("predicted = 1").count() == sum("idiot" in t for _, t in made)


def test_licences_by_line_paragraph_and_text(spark, none):
    notice = licences.TEMPLATES["ISC"]
    wrapped = "\n".join(" ".join(notice.split()[k : k + 9]) for k in range(0, 130, 9))
    texts = ["Released under the MIT License.", f"intro line\n\n{wrapped}\n\nmore", "intro\nlicensed under cc-by-nc 4.0!\nmore", "no licence here", None, ""]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(0, "MIT (short)"), (1, "ISC"), (2, "CC-BY-NC-4.0 (short)")]
    assert licences.find_licences(none).collect() == []


# The notices as their publishers lay them out; the names and the text around them are made up for the test.
LAID_OUT = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "Apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
   See the License for the specific language governing permissions and
   limitations under the License.""",
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.""",
}


def test_licences_across_paragraphs_and_inside_lines(spark):
    rng = random.Random(9)
    around = lambda text, gap: f"{words(rng, 300)}{gap}{text}{gap}{words(rng, 300)}"
    cases = [(around(text, "\n\n"), name, len(re.findall("[A-Za-z0-9]+", text))) for name, text in LAID_OUT.items()]
    cases += [(around(text.replace("software", "library"), "\n"), name, n) for (name, text), (_, _, n) in zip(LAID_OUT.items(), cases)]
    cases += [(around("Released under the MIT License.", " "), "MIT (short)", 5)]
    cases += [(around(f"{LAID_OUT['MIT']}\n\n{words(rng, 9)} licensed under CC BY-SA 4.0", " "), "MIT", cases[0][2])]
    others = [around("Licensed under the Apache License, Version 1.1.", " "), around(LAID_OUT["MIT"][:400], " ")]
    texts = [*(c[0] for c in cases), *others]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    places = {(r.doc_id, r.licence, r.first_word, r.n_words) for r in found}
    last = len(cases) - 1
    assert places == {*((k, name, 300, n) for k, (_, name, n) in enumerate(cases)), (last, "CC-BY-SA-4.0 (short)", 300 + cases[last][2] + 9, 7)}
