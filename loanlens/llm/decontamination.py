"""Find benchmark items inside training documents.

The benchmark is a BM25 index, and every passage of every document queries it.
Scores are shares of what an item would score against itself, so one threshold
fits all items. As in block-max WAND, bounds keep most passages from being
scored: common terms can only add a known little, so a passage must reach the
rest with an item's rarer terms, and whole blocks of items are ruled out by the
largest share that each term has in the block. Items that stay are scored fully
and confirmed on word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import read_corpus
from loanlens.llm.text import Words, shingle_hashes, split_words, text_slices

BLOCK = 16
#: Benchmark text in one index, which every task holds; a larger benchmark is searched in several parts.
INDEX_BYTES = 8 << 20


def _expand(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of the given rows of a ragged table: which of ``rows``, and the entry's place."""
    n = first[rows + 1] - first[rows]
    return np.repeat(np.arange(len(rows)), n), np.arange(n.sum()) + np.repeat(first[rows] - np.cumsum(n) + n, n)


def _ragged(terms: np.ndarray, n_terms: int) -> np.ndarray:
    return np.searchsorted(terms, np.arange(n_terms + 1))


class ItemIndex:
    """Inverted index of benchmark items with each term's share of an item's own BM25 score."""

    def __init__(self, ids: list[int], texts: list[bytes], least: float, width: int, k1: float = 1.2, b: float = 0.75):
        self.ids, self.least, self.width = np.array(ids, np.int64), least, width
        words = split_words(texts)
        length = np.diff(words.first)
        self.shingles, self.first = shingle_hashes(words, width)
        self.window = int(2 * max(length.max(initial=0), 32))
        self.terms, term = np.unique(words.hashes(), return_inverse=True)
        pair, times = np.unique(term * len(ids) + words.owner, return_counts=True)
        term, item = pair // max(len(ids), 1), pair % max(len(ids), 1)
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (len(ids) - df + 0.5) / (df + 0.5))
        share = idf[term] * times * (k1 + 1) / (times + k1 * (1 - b + b * length[item] / max(length.mean() if len(length) else 1, 1)))
        share /= np.bincount(item, share, len(ids))[item]
        self.item, self.share, self.postings = item, share, _ragged(term, len(self.terms))
        # An item's commonest terms, up to half the threshold, only add to a score; the others lead to the item.
        order = np.lexsort((-df[term], item))
        total = np.cumsum(share[order])
        begin = np.searchsorted(item[order], np.arange(len(ids)))
        total -= np.concatenate([[0.0], total])[begin][item[order]]
        leads = np.ones(len(item), bool)
        leads[order] = total > least / 2
        self.rest = np.zeros(-(-len(ids) // BLOCK))
        np.maximum.at(self.rest, np.arange(len(ids)) // BLOCK, np.bincount(item, np.where(leads, 0, share), len(ids)))
        block, at = np.unique(term[leads] * len(self.rest) + item[leads] // BLOCK, return_inverse=True)
        self.block = block % max(len(self.rest), 1)
        self.block_share = np.zeros(len(block))
        np.maximum.at(self.block_share, at, share[leads])
        self.blocks = _ragged(block // max(len(self.rest), 1), len(self.terms))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and best score of all texts with a passage that reaches the threshold.

        Passages are as long as two of the longest items and overlap by half.
        """
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        token = np.flatnonzero(self.terms[at] == hashes)
        term, owner = at[token], words.owner[token]
        half = self.window // 2
        halves = np.diff(words.first) // half + 2
        start = np.concatenate([[0], np.cumsum(halves)])
        place = start[owner] + (token - words.first[owner]) // half + 1

        def summed(passage, term, rows, first, target, share, n_targets):
            """Sum of shares per passage and target, each term counted once."""
            row, entry = _expand(first, term[rows])
            key, once = np.unique((passage[rows][row] * len(self.terms) + term[rows][row]) * n_targets + target[entry], return_index=True)
            pair, back = np.unique(key // n_targets // len(self.terms) * n_targets + key % n_targets, return_inverse=True)
            return pair // n_targets, pair % n_targets, np.bincount(back, share[entry[once]], len(pair))

        leading = np.flatnonzero(self.blocks[term + 1] > self.blocks[term])
        passage = np.concatenate([place, place - 1])
        term = np.concatenate([term, term])
        leading = np.concatenate([leading, leading + len(place)])
        p, block, bound = summed(passage, term, leading, self.blocks, self.block, self.block_share, len(self.rest))
        alive = np.unique(p[bound + self.rest[block] >= self.least - 1e-9])
        rows = np.flatnonzero(np.isin(passage, alive))
        p, item, score = summed(passage, term, rows, self.postings, self.item, self.share, len(self.ids))
        good = score >= self.least - 1e-9
        text = np.searchsorted(start, p[good], side="right") - 1
        pair, back = np.unique(text * len(self.ids) + item[good], return_inverse=True)
        best = np.zeros(len(pair))
        np.maximum.at(best, back, score[good])
        return pair // len(self.ids), pair % len(self.ids), best


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, least_score: float = 0.5, width: int = 5, least_overlap: float = 0.8
) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. A pair is confirmed if the document has ``least_overlap`` of the
    item's shingles of ``width`` words, and at least half of those in its
    question and in its answer: the first and second half of an item's text.
    Returns ``doc_id``, ``item_id``, ``score``, ``overlap``,
    ``question_overlap`` and ``answer_overlap``. Items and texts without words
    match nothing; one shorter than a shingle only matches a text of the same
    words.
    """
    items = items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("item_id").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // INDEX_BYTES)
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    schema = "doc_id long, item_id long, score double, overlap double, question_overlap double, answer_overlap double"

    def searched(part_number: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part_number).toArrow()
        index = ItemIndex(chosen["item_id"].to_pylist(), [t.encode() for t in chosen["text"].to_pylist()], least_score, width)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for part, texts in text_slices(batches):
                words = split_words(texts)
                found = [] if not len(words.starts) else list(zip(*(x.tolist() for x in index.search(words))))
                if not found:
                    continue
                shingles, first = shingle_hashes(words, width)
                rows = []
                for doc, item, score in found:
                    has = np.isin(index.shingles[index.first[item] : index.first[item + 1]], shingles[first[doc] : first[doc + 1]])
                    middle = (len(has) + 1) // 2
                    question, answer = has[:middle].mean(), has[middle:].mean() if len(has) > 1 else has.mean()
                    if has.mean() >= least_overlap and min(question, answer) >= 0.5:
                        rows.append((doc, int(index.ids[item]), score, has.mean(), question, answer))
                if rows:
                    doc, item, *shares = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(doc)), pa.array(item), *[pa.array(x, pa.float64()) for x in shares]],
                        ["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"],
                    )

        return docs.mapInArrow(run, schema)

    if not parts:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, [searched(k) for k in range(parts)])


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in ``documents``."""
    return find_benchmark_items(read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "benchmark"))
