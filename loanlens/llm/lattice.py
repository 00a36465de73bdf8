"""Probability of words under a unigram model of subword pieces, over all segmentations.

The pieces come from a public tokenizer's vocabulary and are never trained;
their probabilities are estimated from word counts. A word is spelled with the
space before it, so the first piece of a word is one that begins with a space,
and a text's probability is the product over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import Words, joined_words, rolling, slice_hashes, split_words, take_slices, text_slices

LONGEST = 16
VOCABULARY = "piece_bpe_32k.model"


def vocabulary_pieces(path: str | None = None) -> list[bytes]:
    """Lower-cased pieces of a sentencepiece model in vocabulary order, with all single bytes first.

    ``path`` defaults to the 32,000-piece model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = [bytes([b]) for b in range(256)]
    for k in range(model.vocab_size()):
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
            pieces.append(model.id_to_piece(k).replace("▁", " ").encode().lower())
    return [p for p in dict.fromkeys(pieces) if len(p) <= LONGEST]


class Lattice:
    """Finds the pieces inside words and sums over segmentations."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths)
        hashes = slice_hashes(rolling(np.frombuffer(b"".join(pieces), np.uint8)), ends - lengths, ends)
        self.tables = {}
        for n in np.unique(lengths).tolist():
            ids = np.flatnonzero(lengths == n)
            ids = ids[np.argsort(hashes[ids])]
            seen = np.zeros(1 << 18, bool)
            seen[(hashes[ids] >> np.uint64(46)).astype(np.int64)] = True
            self.tables[n] = (hashes[ids], ids, seen)

    def prior(self) -> np.ndarray:
        """Log probabilities falling with a piece's place in the vocabulary, which is ordered by frequency."""
        weight = 1.0 / (np.arange(self.size) + 100.0)
        return np.log(weight / weight.sum())

    def _found(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        table, ids, seen = self.tables[length]
        maybe = np.flatnonzero(seen[(hashes >> np.uint64(46)).astype(np.int64)])
        at = np.minimum(np.searchsorted(table, hashes[maybe]), len(table) - 1)
        real = table[at] == hashes[maybe]
        return maybe[real], ids[at[real]]

    def forward(self, words: Words, logp: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word under each column of ``logp`` (pieces x models).

        With ``weights`` (words x groups) and a single model, returns instead
        the expected number of uses of each piece, per group.
        """
        prefix = rolling(words.buffer)
        lengths = words.ends - words.starts + 1
        order = np.argsort(-lengths, kind="stable")
        start, size = words.starts[order] - 1, lengths[order]
        alive = np.searchsorted(-size, -np.arange(size.max(initial=0) + 1), side="right")
        alpha = [np.zeros((len(size), logp.shape[1]))]
        out = np.empty((len(size), logp.shape[1]))
        arcs = []
        for end in range(1, len(alive)):
            m = alive[end]
            here = np.full((m, logp.shape[1]), -np.inf)
            for n in self.tables:
                if n <= end:
                    hit, piece = self._found(n, slice_hashes(prefix, start[:m] + end - n, start[:m] + end))
                    if len(hit):
                        here[hit] = np.logaddexp(here[hit], alpha[end - n][hit] + logp[piece])
                        if weights is not None:
                            arcs.append((end, n, hit, piece))
            alpha.append(here)
            done = alive[end + 1] if end + 1 < len(alive) else 0
            out[done:m] = here[done:]
            if weights is None and end >= LONGEST:
                alpha[end - LONGEST] = None
        if weights is None:
            result = np.empty_like(out)
            result[order] = out
            return result
        weights = weights[order]
        counts = np.zeros((self.size, weights.shape[1]))
        beta = [np.where(size[: len(a)] == k, 0.0, -np.inf) for k, a in enumerate(alpha)]
        for end, n, hit, piece in reversed(arcs):
            after = beta[end][hit] + logp[piece, 0]
            beta[end - n][hit] = np.logaddexp(beta[end - n][hit], after)
            share = np.exp(alpha[end - n][hit, 0] + after - out[hit, 0])
            for g in range(weights.shape[1]):
                counts[:, g] += np.bincount(piece, share * weights[hit, g], self.size)
        return counts


def word_counts(docs: DataFrame, group: str | None = None) -> DataFrame:
    """``(group, word, n)``: how often each lower-cased word occurs in ``text``, per value of a string column.

    Words are counted within slices of text before they are shuffled.
    """
    labelled = docs.select(F.col(group).alias("label") if group else F.lit("").alias("label"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, limit=4 << 20):
            labels = part.column("label").dictionary_encode()
            words = split_words(texts)
            owner = np.repeat(labels.indices.to_numpy(zero_copy_only=False), np.diff(words.first))
            keys = words.hashes() + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            _, at, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.record_batch(
                {
                    "label": labels.dictionary.take(pa.array(owner[at])),
                    "word": take_slices(words.buffer, words.starts[at], words.ends[at]),
                    "n": n,
                }
            )

    counted = labelled.mapInArrow(run, "label string, word binary, n long")
    return counted.groupBy("label", "word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int) -> pa.Table:
    """The ``word`` and ``n`` of words that occur often enough for at most ``most`` to do so.

    ``words`` has one row per word. The limit is found from a histogram of the
    counts in steps of a twentieth, so no task sorts or gathers all words.
    """
    step = F.floor(F.log("n") / float(np.log(1.05)))
    sizes = dict(words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).collect())
    total, lowest = 0, max(sizes, default=0) + 1
    while total + sizes.get(lowest - 1, 0) <= most and lowest > 0:
        lowest -= 1
        total += sizes.get(lowest, 0)
    return words.where(step >= lowest).select("word", "n").toArrow().combine_chunks()


def piece_counts(words: DataFrame, pieces: list[bytes], labels: list[str], logp: np.ndarray | None = None) -> np.ndarray:
    """Expected uses of each piece (rows) in the words of each label (columns).

    ``words`` is a table as from :func:`word_counts`; ``logp`` the current piece
    log probabilities, by default :meth:`Lattice.prior`. The result is as large
    as the vocabulary times the labels, whatever the number of words.
    """
    column = {label: k for k, label in enumerate(labels)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(pieces), np.zeros((len(pieces), len(labels)))
        current = lattice.prior() if logp is None else logp
        for batch in batches:
            weights = np.zeros((batch.num_rows, len(labels)))
            weights[np.arange(batch.num_rows), [column[x] for x in batch.column("label").to_pylist()]] = batch.column("n").to_numpy()
            total += lattice.forward(joined_words(batch.column("word")), current[:, None], weights)
        piece, label = np.nonzero(total)
        yield pa.record_batch({"piece": piece, "label": label, "n": total[piece, label]})

    found = words.mapInArrow(run, "piece long, label long, n double").groupBy("piece", "label").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(pieces), len(labels)))
    counts[found["piece"].to_numpy(), found["label"].to_numpy()] = found["n"].to_numpy()
    return counts


def log_probabilities(counts: np.ndarray, added: float = 0.5) -> np.ndarray:
    """Smoothed log probabilities of the pieces, per column."""
    return np.log((counts + added) / (counts + added).sum(axis=0))
