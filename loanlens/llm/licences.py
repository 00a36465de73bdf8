"""Find licence texts in documents by their likeness to templates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanlens.llm.licence_texts import TEMPLATES
from loanlens.llm.storage import read_corpus
from loanlens.llm.text import U, mix, split_words, text_slices

#: Lower-case letters, digits and bytes beyond ASCII stay; all else separates words.
LETTERS_ONLY = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def _bigrams(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * U(3) + hashes[1:])


def _previous(values: np.ndarray) -> np.ndarray:
    """For each value, the last place before it where it also stands, or -1."""
    order = np.argsort(values, kind="stable")
    before = np.full(len(values), -1)
    same = values[order[1:]] == values[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    return before


class Templates:
    """The word bigrams of each template, and which bigrams occur in any."""

    def __init__(self, texts: dict[str, str], least: float):
        self.least = least
        self.names = list(texts)
        rows = [_bigrams(split_words([t.encode()], LETTERS_ONLY).hashes()) for t in texts.values()]
        self.sets = [set(r.tolist()) for r in rows]
        self.all = np.array(sorted(set().union(*self.sets)), U)
        self.lengths = list(map(len, rows))
        # How many bigrams of a template stand before and after each one of ``all``; -1 if it has no such bigram.
        self.ahead = np.full((len(rows), len(self.all)), -1)
        self.behind = self.ahead.copy()
        for k, r in enumerate(rows):
            at = np.searchsorted(self.all, r)
            self.ahead[k, at[::-1]] = np.arange(len(r))[::-1]
            self.behind[k, at] = np.arange(len(r))[::-1]
        # Dice d needs a common part of at least d / (2 - d) times the smaller of the two sets' possible partners.
        self.reach = least / (2 - least)
        self.fewest = self.reach * min(map(len, self.sets))

    def stretches(self, pairs: np.ndarray, at: np.ndarray, hits: np.ndarray, texts: np.ndarray, paragraphs: np.ndarray) -> set[tuple[int, int]]:
        """Places ``(a, b)`` in words that are similar enough to a template, wherever lines and paragraphs end.

        A place begins and ends where a template would that has one of its
        bigrams there, but not beyond the paragraph of that bigram. It can be
        longer than the template by as much as the similarity allows. ``at``
        are the bigrams' indexes in ``all``, ``hits`` the places where they are
        equal; ``texts`` and ``paragraphs`` are the words where these begin.
        """
        hits = hits[hits + 1 < texts[np.searchsorted(texts, hits, side="right")]]
        found: set[tuple[int, int]] = set()
        before = None
        for k, length in enumerate(self.lengths):
            own = hits[self.ahead[k, at[hits]] >= 0]
            paragraph = np.searchsorted(paragraphs, own, side="right")
            begins = np.unique(np.maximum(own - self.ahead[k, at[own]], paragraphs[paragraph - 1]))
            ends = np.minimum(own + self.behind[k, at[own]] + 2, paragraphs[paragraph])
            width = int(length / self.reach) + 1
            n = np.searchsorted(own, begins + width) - np.searchsorted(own, begins)
            begins = begins[n >= self.reach * len(self.sets[k])]
            if not len(begins):
                continue
            before = _previous(pairs) if before is None else before
            is_end, is_own = np.zeros(len(pairs) + 2, bool), np.zeros(len(pairs), bool)
            is_end[ends], is_own[own] = True, True
            step = max(1, (1 << 20) // width)
            for a in (begins[i : i + step, None] for i in range(0, len(begins), step)):
                place = np.minimum(a + np.arange(width), len(pairs) - 1)
                new = before[place] < a
                dice = 2 * np.cumsum(new & is_own[place], axis=1) / (np.cumsum(new, axis=1) + len(self.sets[k]))
                inside = place + 2 <= texts[np.searchsorted(texts, a, side="right")]
                dice[~(is_end[place + 2] & inside)] = 0
                best = dice.argmax(axis=1)
                good = dice[np.arange(len(a)), best] >= self.least
                found.update(zip(a[good, 0].tolist(), (place[good, best[good]] + 2).tolist()))
        return found

    def best(self, bigrams: np.ndarray) -> tuple[str, float, int] | None:
        """The most similar template, if similar enough, with the number of common bigrams; only those of a fitting size are compared."""
        own = set(bigrams.tolist())
        found = None
        for name, other in zip(self.names, self.sets):
            if self.reach * len(other) <= len(own) <= len(other) / self.reach:
                common = len(own & other)
                dice = 2 * common / (len(own) + len(other))
                if dice >= self.least and (found is None or dice > found[1]):
                    found = name, dice, common
        return found


def find_licences(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licence texts in ``docs`` (``doc_id``, ``text``), one row for each place and its best template.

    Each line, each paragraph (lines up to an empty one), each whole text and
    each stretch around words of a template, within a line or across lines and
    paragraphs, is compared with the templates by the Dice coefficient of their
    distinct word bigrams, after dropping case and punctuation. Returns
    ``doc_id``, ``licence``, ``similarity``, and the place as ``first_word``
    (from 0) and ``n_words``. Of overlapping places only the one with the
    largest product of similarity and common bigrams is kept, so a notice goes
    before a short licence text that it contains. NULL and empty texts have
    none; ties go to the first template.
    """
    known = Templates(templates, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            words = split_words(texts, LETTERS_ONLY)
            if len(words.starts) < 2:
                continue
            pairs = _bigrams(words.hashes())
            at = np.minimum(np.searchsorted(known.all, pairs), len(known.all) - 1)
            hits = np.flatnonzero(known.all[at] == pairs)
            raw = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
            breaks = np.flatnonzero(raw == 10)
            empty = breaks[1:][np.diff(breaks) == 1]
            paragraphs = np.unique(np.concatenate([words.first, np.searchsorted(words.starts, empty)]))
            places = known.stretches(pairs, at, hits, words.first, paragraphs)
            for cuts in (breaks, empty, breaks[:0]):
                edges = np.unique(np.concatenate([words.first, np.searchsorted(words.starts, cuts)]))
                unit = np.searchsorted(edges, hits, side="right") - 1
                hit_units, n = np.unique(unit[hits + 1 < edges[np.minimum(unit + 1, len(edges) - 1)]], return_counts=True)
                places |= {(int(edges[u]), int(edges[u + 1])) for u in hit_units[n >= known.fewest]}
            rows, taken = [], np.zeros(len(words.starts), bool)
            matches = [(a, b, match) for a, b in sorted(places) if (match := known.best(pairs[a : b - 1]))]
            for a, b, (name, dice, _) in sorted(matches, key=lambda m: (-m[2][1] * m[2][2], m[0], m[1])):
                if not taken[a:b].any():
                    taken[a:b] = True
                    doc = int(np.searchsorted(words.first, a, side="right")) - 1
                    rows.append((doc, name, dice, a - int(words.first[doc]), b - a))
            if rows:
                doc, name, dice, first, n = zip(*rows)
                yield pa.record_batch(
                    {"doc_id": part.column("doc_id").take(pa.array(doc)), "licence": name, "similarity": dice, "first_word": first, "n_words": n}
                )

    schema = "doc_id long, licence string, similarity double, first_word long, n_words long"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, schema)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence texts found in ``documents``."""
    return find_licences(read_corpus(spark, source_dir, "documents"))
