"""Align the tokens of two tokenizers and count which tokens stand for each other.

Both tokenizers cut the same bytes of a text. Where tokens of both end at the
same byte, the text can be cut for both at once; between two such shared cuts lie
the smallest groups of tokens that cover the same bytes. A text is divided at a
shared cut near its middle, found by bisection in the other tokenizer's cuts, then
each half is divided again. A stretch without a shared cut is one group.

A token of one side is linked with every token of the other side in its group.
The number of documents that hold a pair of linked ids tells usual
correspondences from accidental ones.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import read_corpus, stored
from loanlens.llm.text import SLICE_BYTES, text_slices

# How byte-level BPE splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both tokenizers begin a new token at a space between two such characters.
PLAIN = np.isin(np.arange(256), np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
PLAIN_SPACE = re.compile(rb"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
# Id pairs whose counts are sent to every task; no more can each hold over this share of all links.
COMMON_PAIRS = 1 << 18
WIDE_GROUP = 1 << 12


@lru_cache(maxsize=2)
def byte_level_tokenizer(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a byte-level BPE ``tokenizer.json``, and the bytes of every id."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    ranks = {bytes(byte_of[c] for c in token): k for token, k in ids.items() if all(c in byte_of for c in token)}
    table = [b""] * (max(ids.values()) + 1)
    for token, k in ranks.items():
        table[k] = token
    # Added tokens such as an end-of-text mark are ordinary text here.
    ranks = {token: k for token, k in ranks.items() if not re.fullmatch(rb"<\|\w+\|>", token)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, table


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """The encoder of a SentencePiece model, and the bytes of every id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError(f"{path} has pieces that go on after a space, so texts cannot be cut there")
    table = [
        bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)
    ]
    return lambda texts: model.encode(texts, num_threads=1), table


def shared_cuts(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> np.ndarray:
    """Mark the token ends of ``a`` that are token ends of ``b`` too.

    Both arrays ascend over several texts; text ``i`` has the ends
    ``a[first_a[i]:first_a[i + 1]]``, and its last end is the same in both.
    """
    shared = np.zeros(len(a), bool)
    some = first_a[1:] > first_a[:-1]
    low, high = first_a[:-1][some], first_a[1:][some] - 1
    low_b, high_b = first_b[:-1][some], first_b[1:][some] - 1
    shared[high] = True
    while len(low):
        left = (low < high) & (low_b < high_b)
        low, high, low_b, high_b = low[left], high[left], low_b[left], high_b[left]
        middle, cut, cut_b = (low + high) // 2, np.full(len(low), -1), np.zeros(len(low), np.int64)
        looking, away = np.arange(len(low)), 0
        while len(looking) and away < 16:
            for at in (middle[looking] + away, middle[looking] - away - 1):
                at = np.clip(at, low[looking], high[looking] - 1)
                found = np.searchsorted(b, a[at])
                hit = (b[found] == a[at]) & (cut[looking] < 0)
                cut[looking[hit]], cut_b[looking[hit]] = at[hit], found[hit]
            away += 1
            reach = (middle[looking] + away < high[looking]) | (middle[looking] - away > low[looking])
            looking = looking[(cut[looking] < 0) & reach]
        for k in looking.tolist():
            reach = 32
            while cut[k] < 0:
                start, end = max(low[k], middle[k] - reach), min(high[k], middle[k] + reach)
                found = np.searchsorted(b, a[start:end])
                hits = np.flatnonzero(b[found] == a[start:end])
                if len(hits):
                    best = hits[np.abs(start + hits - middle[k]).argmin()]
                    cut[k], cut_b[k] = start + best, found[best]
                elif end - start == high[k] - low[k]:
                    break
                reach *= 2
        found = cut >= 0
        low, high, low_b, high_b, cut, cut_b = (x[found] for x in (low, high, low_b, high_b, cut, cut_b))
        shared[cut] = True
        # Both halves stand side by side, so that bisection goes through the ends in order.
        halves = lambda left, right: np.stack([left, right], axis=1).reshape(-1)
        low, high, low_b, high_b = halves(low, cut + 1), halves(cut, high), halves(low_b, cut_b + 1), halves(cut_b, high_b)
    return shared


def _ragged(first: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the slices ``first[k]:first[k + 1]`` for each ``k`` in ``pick``, and where each slice begins among them."""
    size = np.diff(first)[pick]
    begin = np.concatenate([[0], np.cumsum(size)])
    return np.arange(begin[-1]) + np.repeat(first[pick] - begin[:-1], size), begin


class Encoded:
    """Token ids of the stretches of text that a process has met, on both sides.

    Most stretches are single words, which return in many texts and are then
    looked up. Beyond ``limit`` bytes of stretches all are forgotten.
    """

    def __init__(self, path_a: str, path_b: str, limit: int = 4 << 20):
        self.encode_a, self.bytes_a = byte_level_tokenizer(path_a)
        self.encode_b, self.bytes_b = piece_tokenizer(path_b)
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.size = 0
        # For each side the ids of all stretches and where each stretch begins.
        self.ids = [array("q"), array("q")]
        self.first = [array("q", [0]), array("q", [0])]
        self.exact = bytearray()

    def look_up(self, parts: list[bytes]) -> np.ndarray:
        """The places of the stretches; each begins with a space. Valid until the next call."""
        if self.size > self.limit:
            self.forget()
        new = list(dict.fromkeys(p for p in parts if p not in self.place))
        texts = [p.decode() for p in new]
        both = ([self.encode_a(t) for t in texts], self.encode_b([t[1:] for t in texts]))
        exact = [True] * len(new)
        for side, (found, table) in enumerate(zip(both, (self.bytes_a, self.bytes_b))):
            exact = [ok and b"".join([table[x] for x in ids]) == part for ok, ids, part in zip(exact, found, new)]
            self.first[side].extend(accumulate(map(len, found[1:]), initial=len(self.ids[side]) + len(found[0])) if found else [])
            self.ids[side].extend(chain.from_iterable(found))
        self.exact.extend(exact)
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.size += sum(map(len, new))
        return np.array([self.place[p] for p in parts], np.int64)


def _tokens(texts: list[bytes], encoded: Encoded):
    """Token ids of both sides per text (flat, with begins), and which texts both sides spell exactly.

    Texts are encoded with a space before them. Stretches between plain spaces
    are encoded independently of each other, so equal ones are encoded once.
    """
    buffer = np.frombuffer(b"".join(b" " + t for t in texts) + b" ", np.uint8)
    text_first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    begins = buffer[:-1] == 32
    begins[1:] &= PLAIN[buffer[:-2]]
    begins &= PLAIN[buffer[1:]]
    begins[text_first[:-1]] = True
    start = np.flatnonzero(begins)
    data, edges = buffer.tobytes(), [*start.tolist(), int(text_first[-1])]
    which = encoded.look_up([data[a:b] for a, b in zip(edges, edges[1:])])
    part_first = np.searchsorted(start, text_first)
    exact = np.logical_and.reduceat(np.array(encoded.exact, bool)[which], part_first[:-1])
    keep = np.repeat(exact, np.diff(part_first))
    part_first = np.concatenate([[0], np.cumsum(np.where(exact, np.diff(part_first), 0))])
    out = []
    for ids, first in zip(encoded.ids, encoded.first):
        at, begin = _ragged(np.array(first), which[keep])
        out += [np.array(ids)[at], begin[part_first]]
    return (*out, exact)


def _pair_counts(a, b, first_a, first_b, owner, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked id pairs of every owner, ``a * width + b``, and how often each is linked there."""
    size_a, size_b = np.diff(first_a), np.diff(first_b)
    wide = size_a * size_b > WIDE_GROUP
    narrow = np.repeat(~wide, size_a)
    group = np.repeat(np.arange(len(size_a)), size_a)[narrow]
    at, begin = _ragged(first_b, group)
    pair = np.repeat(a[narrow] * width, np.diff(begin)) + b[at]
    of, times = np.repeat(owner[group], np.diff(begin)), np.ones(len(pair), np.int64)
    for g in np.flatnonzero(wide).tolist():
        x, times_x = np.unique(a[first_a[g] : first_a[g + 1]], return_counts=True)
        y, times_y = np.unique(b[first_b[g] : first_b[g + 1]], return_counts=True)
        pair = np.concatenate([pair, (x[:, None] * width + y).reshape(-1)])
        times = np.concatenate([times, np.outer(times_x, times_y).reshape(-1)])
        of = np.concatenate([of, np.full(len(x) * len(y), owner[g])])
    return _summed(of, pair, times)


def _summed(of: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(pair, kind="stable")
    order = order[np.argsort(of[order], kind="stable")]
    of, pair, times = of[order], pair[order], times[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (pair[1:] != pair[:-1])
    return of[new], pair[new], np.add.reduceat(times, np.flatnonzero(new)) if len(of) else times


def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of 0 to n-1 as bytes, one number a row, with room for a sign after them; and their lengths."""
    text = [b"%d" % k for k in range(n)]
    width = len(text[-1]) + 1
    return np.frombuffer(b"".join(t.ljust(width, b"\0") for t in text), np.uint8).reshape(n, width), np.array([len(t) for t in text])


def _group_texts(a, b, first_a, first_b, groups: np.ndarray, digits) -> list[bytes]:
    """Per text its groups written as ``a1,a2|b1;a3|b2,b3``; ``groups`` tells where the texts' groups begin."""
    table, length = digits
    group_a, group_b = (np.repeat(np.arange(len(f) - 1), np.diff(f)) for f in (first_a, first_b))
    at_a, at_b = np.arange(len(a)) + first_b[group_a], np.arange(len(b)) + first_a[group_b + 1]
    ids = np.empty(len(a) + len(b), np.int64)
    ids[at_a], ids[at_b] = a, b
    sign = np.full(len(ids), ord(","), np.uint8)
    sign[at_a[first_a[1:] - 1]], sign[at_b[first_b[1:] - 1]] = ord("|"), ord(";")
    written = table[ids]
    written[np.arange(len(ids)), length[ids]] = sign
    ends = np.concatenate([[0], np.cumsum(length[ids] + 1)])[(first_a + first_b)[groups]].tolist()
    data = written[written > 0].tobytes()
    return [data[x : max(x, y - 1)] for x, y in zip(ends[:-1], ends[1:])]


def _pieces(texts: list[bytes], limit: int) -> Iterator[list[bytes]]:
    """The texts, or those of one long text's pieces; a piece ends before a plain space, which is left out."""
    if len(texts) > 1 or len(texts[0]) <= limit:
        yield texts
        return
    start = 0
    while found := PLAIN_SPACE.search(texts[0], start + limit):
        yield [texts[0][start : found.start()]]
        start = found.end()
    yield [texts[0][start:]]


def _align(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = Encoded(path_a, path_b)
        bytes_a, bytes_b = encoded.bytes_a, encoded.bytes_b
        length_a, length_b = (np.array([len(x) for x in table]) for table in (bytes_a, bytes_b))
        digits, width = _decimals(max(len(bytes_a), len(bytes_b))), len(bytes_b)
        for part, texts in text_slices(batches):
            rows = part.num_rows
            counts = np.zeros((4, rows), np.int64)
            exact, digests = np.array([bool(t) for t in texts]), [hashlib.sha256() for _ in texts]
            of = pair = times = np.zeros(0, np.int64)
            for turn, some in enumerate(_pieces(texts, SLICE_BYTES)):
                a, text_a, b, text_b, good = _tokens(some, encoded)
                exact &= good
                ends_a, ends_b = np.cumsum(length_a[a]), np.cumsum(length_b[b])
                cut = shared_cuts(ends_a, ends_b, text_a, text_b)
                last_a = np.flatnonzero(cut)
                first_a = np.concatenate([[0], last_a + 1])
                first_b = np.concatenate([[0], np.searchsorted(ends_b, ends_a[last_a]) + 1])
                groups = np.searchsorted(first_a, text_a)
                links = np.concatenate([[0], np.cumsum(np.diff(first_a) * np.diff(first_b))])
                counts += np.stack([np.diff(text_a), np.diff(text_b), np.diff(groups), np.diff(links[groups])])
                for digest, written in zip(digests, _group_texts(a, b, first_a, first_b, groups, digits)):
                    digest.update(b";" + written if turn else written)
                new = _pair_counts(a, b, first_a, first_b, np.repeat(np.arange(rows), np.diff(groups)), width)
                of, pair, times = _summed(*(np.concatenate(x) for x in zip((of, pair, times), new))) if turn else new
            counts[:, ~exact] = 0
            left = exact[of]
            first = np.searchsorted(of[left], np.arange(rows + 1)).astype(np.int32)
            columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts))
            yield pa.record_batch(
                {"doc_id": part.column("doc_id")}
                | columns
                | {
                    "groups_sha256": [d.hexdigest() if ok else "" for d, ok in zip(digests, exact.tolist())],
                    "pairs": pa.ListArray.from_arrays(pa.array(first), pa.array(pair[left])),
                    "times": pa.ListArray.from_arrays(pa.array(first), pa.array(times[left])),
                }
            )

    return run


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of a byte-level BPE (``path_a``) and a SentencePiece model (``path_b``) in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Both sides
    encode the text with one space before it and without special tokens. Returns
    per input row: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``n_best``, the links whose id pair occurs in the most documents of all pairs
    of its first id (ties included); ``count_sum``, the sum over the links of the
    number of documents that hold their pair; and ``groups_sha256`` of the groups
    written as ``a1,a2|b1;a3|b2,b3``. A text that is NULL or empty, or whose tokens
    do not spell it exactly on both sides, has no tokens: zeros and ''. Repeated
    rows count as documents of their own.
    """
    width = len(piece_tokenizer(path_b)[1])
    schema = (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    )
    aligned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_align(path_a, path_b), schema)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")

    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents")), "pairs")
    id_a = F.expr(f"pair div {width}").alias("a")
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(id_a).agg(F.max("documents").alias("most"))
    counts = counts.withColumn("a", id_a).join(F.broadcast(highest), "a")
    counts = stored(counts.select("pair", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best")), "counts")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") > total // COMMON_PAIRS
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    # At most COMMON_PAIRS pairs can each hold more than that share of the total.
    often = F.broadcast(counts.where(common))
    rest = links.join(F.broadcast(counts.where(common).select("pair")), "pair", "left_anti")
    sums = [F.sum(F.col("best") * F.col("times")).alias("n_best"), F.sum(F.col("documents") * F.col("times")).alias("count_sum")]
    found = links.join(often, "pair").groupBy("row").agg(*sums)
    if not counts.where(~common).isEmpty():
        found = found.union(rest.join(counts.where(~common), "pair").groupBy("row").agg(*sums))
        found = found.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.drop("pairs", "times").join(found, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )


def aligned_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Aligned tokens of ``documents``; ``tokenizers`` is the folder of vocabulary files, by default TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_corpus(spark, source_dir, "documents")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
