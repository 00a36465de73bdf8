"""Ranked lexical search: the best documents for each item of a query table.

A document's score for an item sums, over the item's terms, the term's weight
(rare terms weigh more) times its impact in the document (more occurrences and
shorter documents count more). All of it is integer arithmetic, so scores do not
depend on the order of additions.

Documents are indexed in blocks. A block is a grid of terms by documents, kept
as a compressed quadtree: each cell knows which of its quarters hold anything
and the largest impact inside. The rows of an item's terms are followed down
together. A range of documents can score no more than the weighted sum of its
cells' largest impacts, so the most promising ranges are halved first, and
those that cannot reach the best documents found so far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.storage import read_corpus, stored
from loanlens.llm.text import U, split_words, text_pieces

# Letters, digits and everything beyond ASCII make up terms; A-Z are lower-cased.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
# Bytes of item texts that are searched for at a time, and documents of one grid.
ITEM_BYTES = 4 << 20
GRID_DOCUMENTS = 1 << 15
# Ranges that an item opens at a time.
OPEN = 48


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit after every bit of numbers below 2**32."""
    x = x.astype(U)
    for shift, keep in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)
    ):
        x = (x | (x << U(shift))) & U(keep)
    return x


class ImpactGrid:
    """Compressed quadtree over the points ``(row, column, impact)`` of a grid; impacts are above 0.

    Cells of all levels stand in flat arrays. Cell 0 is the empty cell. ``held``
    marks the quarters that hold points, ``first`` is the cell of the first such
    quarter (the others follow it) and ``top`` the largest impact inside.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.height = int(max(row.max(initial=0), column.max(initial=0))).bit_length()
        code = _spread(row) << U(1) | _spread(column)
        order = np.argsort(code)
        code, top = code[order], impact[order].astype(np.int64)
        levels = [(np.zeros(len(code), np.uint8), np.zeros(len(code), np.int64), top)]
        for _ in range(self.height):
            parent = code >> U(2)
            first = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
            held = np.bitwise_or.reduceat(np.uint8(1) << (code & U(3)).astype(np.uint8), first)
            top = np.maximum.reduceat(top, first)
            levels.append((held, first, top))
            code = parent[first]
        begins = np.concatenate([[1], 1 + np.cumsum([len(x[0]) for x in levels])])
        self.root = int(begins[self.height])
        below = [np.zeros(1, np.int64), levels[0][1]] + [x[1] + b for x, b in zip(levels[1:], begins)]
        self.held = np.concatenate([np.zeros(1, np.uint8), *(x[0] for x in levels)])
        self.first = np.concatenate(below)
        self.top = np.concatenate([np.zeros(1, np.int64), *(x[2] for x in levels)])

    def halves(self, cells: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The left and right quarter of every cell, in its upper (0) or lower (1) half; 0 where nothing is."""
        held, first = self.held[cells], self.first[cells]
        out = []
        for right in (0, 1):
            quarter = (2 * sides + right).astype(np.uint8)
            before = np.bitwise_count(held & ((np.uint8(1) << quarter) - np.uint8(1)))
            out.append(np.where((held >> quarter) & 1, first + before, 0))
        return out[0], out[1]

    def search(self, rows, weights, ids, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Improve ``best``, the scores and ids of the ``k`` best columns so far, by the columns of this grid.

        ``rows`` are the item's grid rows with their ``weights``. ``ids`` are the
        columns' ids in ascending order; equal scores go to the smaller id.
        """
        cells = np.full((1, len(rows)), self.root)
        level, column, bound = np.array([self.height]), np.zeros(1, np.int64), (weights * self.top[cells]).sum(axis=1)
        if not self.height:
            return _best(best, bound, ids[:1], k)
        while len(bound):
            if len(bound) > OPEN:
                chosen = np.zeros(len(bound), bool)
                chosen[np.argpartition(-bound, OPEN)[:OPEN]] = True
            else:
                chosen = np.ones(len(bound), bool)
            deeper = level[chosen] - 1
            left, right = self.halves(cells[chosen], (rows >> deeper[:, None]) & 1)
            new_cells = np.concatenate([left, right])
            new_column = np.concatenate([2 * column[chosen], 2 * column[chosen] + 1])
            new_bound = (weights * self.top[new_cells]).sum(axis=1)
            deeper = np.concatenate([deeper, deeper])
            whole = (deeper == 0) & (new_bound > 0)
            if whole.any():
                best = _best(best, new_bound[whole], ids[new_column[whole]], k)
            go_on = (deeper > 0) & (new_bound > 0)
            cells = np.concatenate([cells[~chosen], new_cells[go_on]])
            level = np.concatenate([level[~chosen], deeper[go_on]])
            column = np.concatenate([column[~chosen], new_column[go_on]])
            bound = np.concatenate([bound[~chosen], new_bound[go_on]])
            if len(best[0]) == k:
                last, last_id = best[0][-1], best[1][-1]
                may = (bound > last) | ((bound == last) & (ids[column << level] < last_id))
                cells, level, column, bound = cells[may], level[may], column[may], bound[may]
        return best


def _best(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    scores, ids = np.concatenate([best[0], scores]), np.concatenate([best[1], ids])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _term_counts(vocabulary: np.ndarray):
    """Per document its number of terms, and which of ``vocabulary`` (sorted hashes) it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, pieces, owner in text_pieces(batches, TERM_BYTES):
            size = np.zeros(part.num_rows, np.int64)
            keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for some, of in zip(pieces, owner):
                words = split_words(some, TERM_BYTES)
                size += np.bincount(of, np.diff(words.first), part.num_rows).astype(np.int64)
                hashes = words.hashes()
                at = np.searchsorted(vocabulary, hashes)
                known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes if len(vocabulary) else at < 0
                found = np.concatenate([keys, of[words.owner[known]] * len(vocabulary) + at[known]])
                keys, place = np.unique(found, return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, np.ones(len(found) - len(counts), np.int64)])).astype(np.int64)
            ends = np.searchsorted(keys, np.arange(part.num_rows + 1) * max(len(vocabulary), 1)).astype(np.int32)
            lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
            yield pa.record_batch(
                {"doc_id": part.column("doc_id"), "size": size, "terms": lists(keys % max(len(vocabulary), 1)), "times": lists(counts)}
            )

    return run


def _search(item_ids: list, items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int):
    """Search every item in grids of the documents of a partition; returns each item's ``k`` best of them."""

    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            held, rows = [*held, batch], rows + batch.num_rows
            if rows >= GRID_DOCUMENTS:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(items)
        for table in grids(batches):
            table = table.sort_by("doc_id").combine_chunks()
            ids, size = table["doc_id"].to_numpy(), table["size"].to_numpy()
            terms, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            if not len(terms):
                continue
            column = np.repeat(np.arange(len(ids)), table["terms"].combine_chunks().value_lengths().to_numpy())
            length = 10 + (90 * size * documents) // total
            impact = (1_000_000_000 * times) // (1000 * times + 8 * length[column])
            present = np.unique(terms)
            grid = ImpactGrid(np.searchsorted(present, terms), column, impact)
            ids = np.concatenate([ids, np.full((1 << grid.height) - len(ids), np.iinfo(np.int64).max)])
            for i, wanted in enumerate(items):
                row = np.searchsorted(present, wanted)
                here = present[np.minimum(row, len(present) - 1)] == wanted
                if here.any():
                    best[i] = grid.search(row[here], weights[wanted[here]], ids, best[i], k)
        for i, (scores, ids) in enumerate(best):
            if len(ids):
                yield pa.record_batch(
                    {
                        "item": np.full(len(ids), i, np.int32),
                        "item_id": pa.array([item_ids[i]] * len(ids), pa.int64()),
                        "doc_id": ids,
                        "score": scores,
                    }
                )

    return run


def _search_block(docs: DataFrame, block: DataFrame, k: int) -> DataFrame:
    found = block.toArrow()
    item_ids = found["item_id"].to_pylist()
    words = split_words([(x or "").encode() for x in found["text"].to_pylist()], TERM_BYTES)
    vocabulary, place = np.unique(words.hashes(), return_inverse=True)
    items = [np.unique(place[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]

    counted = stored(
        docs.mapInArrow(_term_counts(vocabulary), "doc_id long, size long, terms array<int>, times array<int>"), "terms"
    )
    documents, total = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    # At most one row for each term of the block.
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    best = counted.where("doc_id is not null").mapInArrow(
        _search(item_ids, items, weights, documents, max(total, 1), k), "item int, item_id long, doc_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. Terms are runs of letters, digits and
    characters beyond ASCII; only A-Z are lower-cased. Documents with a score of
    0 are left out, so an item without terms (NULL, empty, only signs) or with
    unknown terms has no rows. Equal scores rank by ascending ``doc_id``. Rows
    that repeat are ranked each by itself. Documents without an id count in the
    statistics but are not ranked.

    Items are searched in blocks of about 4 MB of text, so the tasks hold a
    bounded number of items however many there are; the documents are read once
    for each block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    blocks = -(-size // ITEM_BYTES) or 1
    if blocks == 1:
        return _search_block(docs, items, k)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for n in range(blocks):
        part = stored(_search_block(docs, items.where(block == n), k), "ranked")
        found = part if found is None else found.union(part)
    return found


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best ``documents`` for every item of ``benchmark``."""
    return search_documents(read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "benchmark"))
