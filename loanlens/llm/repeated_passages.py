"""Remove passages that occur more than once in a corpus, by suffix sorting in parts.

Every stretch of ``length`` bytes is routed by the smallest hash among the short
byte strings inside it, so equal stretches meet in one group and every stretch
belongs to exactly one. Neighbouring stretches with the same smallest hash form
a run; runs with the same text are kept once, with their number. The runs whose
hash occurs again are put together in texts of a few hundred kilobytes, and each such
text is searched for repeats of ``length`` bytes through its Burrows-Wheeler
transform: intervals of suffixes with a common prefix are extended backwards,
one more byte per step, which yields the places where longest common prefixes
end in order of their length. The search stops at ``length``; suffixes that
are still together then begin with the same stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.storage import read_corpus, stored
from loanlens.llm.text import rolling, slice_hashes, text_slices

GRAM = 32
CHUNK = 1 << 18
#: Different texts around one anchor, above which they are not searched in one task.
CROWDED = 2048
#: Bytes of such texts, above which they are not searched either: with ``CHUNK`` more they still fit the sort keys.
LONGEST = 1 << 20
SPANS = "array<struct<a:int,b:int>>"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, from running minima of aligned blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _runs(length: int):
    """Cut each text into runs of stretches that share their smallest hash."""
    gram = min(GRAM, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            total = int(offsets[-1])
            if total < length:
                continue
            prefix = rolling(np.frombuffer(b"".join(texts), np.uint8))
            at = np.arange(total - gram + 1)
            grams, width = slice_hashes(prefix, at, at + gram), length - gram + 1
            lowest = _sliding_min(grams, width)
            doc = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
            first = np.concatenate([[0], np.cumsum(np.maximum(sizes - length + 1, 0))])
            start = np.arange(len(doc)) + (offsets[:-1] - first[:-1])[doc]
            key = lowest[start]
            new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])[: len(key)])
            n = np.diff(np.concatenate([new, [len(key)]]))
            begin = start[new]
            # A run may hold a stretch twice only if its smallest hash occurs twice in it.
            windows = np.lib.stride_tricks.sliding_window_view(grams, width)
            head, tail = windows[begin] == key[new][:, None], windows[begin + n - 1] == key[new][:, None]
            single = (head.sum(axis=1) == 1) & (tail.sum(axis=1) == 1) & (begin + head.argmax(axis=1) == begin + n - 1 + tail.argmax(axis=1))
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id").take(pa.array(doc[new])),
                    "start": (begin - offsets[doc[new]]).astype(np.int32),
                    "n": n.astype(np.int32),
                    "anchor": key[new].view(np.int64),
                    "twice": ~single,
                    "content": slice_hashes(prefix, begin, begin + n + length - 1).view(np.int64),
                }
            )

    return run


def _ranks(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order and dense ranks of ``keys``; with its index in the lowest ``bits``, a key sorts as a plain number."""
    packed = np.sort((keys << bits) | np.arange(len(keys)))
    order = packed & ((1 << bits) - 1)
    packed >>= bits
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], packed[1:] != packed[:-1]]))
    return order, ranks


def _suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Suffixes in the order of their first ``depth`` symbols, and ranks by the first ``known`` only, with ``known``.

    ``known`` is about half of ``depth`` and is where the search through the
    transform begins. The text must be shorter than 2**21 symbols.
    """
    bits = len(text).bit_length()
    if 3 * bits > 63:
        raise ValueError(f"{len(text)} symbols are too many to be sorted at once")
    codes = np.cumsum(np.bincount(text) > 0) - 1
    width = int(codes.max()).bit_length() or 1
    known = min((63 - bits) // width, depth)
    padded = np.concatenate([codes[text], np.zeros(known, np.int64)])
    keys = np.zeros(len(text), np.int64)
    for k in range(known):
        keys = (keys << width) | padded[k : k + len(text)]
    order, ranks = _ranks(keys, bits)
    half = ranks, known
    while known < depth:
        half = ranks, known
        step = min(known, depth - known)
        after = np.zeros(len(text), np.int64)
        after[: len(text) - step] = ranks[step:] + 1
        order, ranks = _ranks((ranks << bits) | after, bits)
        known += step
    return order, *half


def repeated_starts(text: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Mark the positions whose next ``length`` bytes begin at positions of a total weight of two or more.

    Positions of weight 0 are neither counted nor marked.
    """
    symbols = np.append(text.astype(np.int16) + 1, np.int16(0))
    order, ranks, level = _suffix_order(symbols, length)
    before = symbols[order - 1]  # the transform: the symbol before each suffix, in suffix order
    following = np.argsort(before, kind="stable")  # row of the suffix that is one symbol shorter
    extended = np.empty_like(following)  # row of the suffix that is one symbol longer
    extended[following] = np.arange(len(following))
    # A border stands between neighbouring suffixes whose common prefix is shorter than the level.
    border = np.concatenate([[True], ranks[order[1:]] != ranks[order[:-1]]])
    fresh = np.flatnonzero(border)
    while level < length and len(fresh):
        edges = np.append(np.flatnonzero(border), len(border))
        sizes = edges[np.searchsorted(edges, fresh, side="right")] - fresh
        left = np.repeat(fresh, sizes)
        rows = extended[left + np.arange(len(left)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
        inside = np.flatnonzero(~border[rows])
        inside = inside[following[rows[inside] - 1] < left[inside]]
        fresh = np.sort(rows[inside])
        border[fresh] = True
        level += 1
    edges = np.flatnonzero(border)
    weight = np.append(weights, 0)[order]
    often = np.add.reduceat(weight, edges) >= 2
    marked = np.zeros(len(symbols), bool)
    marked[order] = np.repeat(often, np.diff(np.append(edges, len(border)))) & (weight > 0)
    return marked[:-1]


def _search(length: int):
    """Find the repeated stretches of runs that arrive ordered by anchor."""

    def searched(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        first = np.cumsum(sizes) - sizes
        n, copies = (batch.column(c).to_numpy().astype(np.int64) for c in ("n", "copies"))
        weights = np.zeros(int(sizes.sum()), np.int64)
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        weights[at] = np.repeat(np.minimum(copies, 2), n)
        marked = repeated_starts(np.frombuffer(b"".join(texts), np.uint8), weights, length)
        edge = np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        owner = np.searchsorted(first, begin, side="right") - 1
        count = np.bincount(owner, minlength=len(texts))
        spans = pa.StructArray.from_arrays(
            [pa.array((begin - first[owner]).astype(np.int32)), pa.array((end - first[owner] + length - 1).astype(np.int32))], ["a", "b"]
        )
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32)), spans)
        found = pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("anchor", "content", "n")], lists], ["anchor", "content", "n", "spans"])
        return found.filter(pa.array(count > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size < CHUNK:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            anchors = table.column("anchor").to_numpy()
            # The last anchor may go on in the next batch.
            starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
            ends = np.cumsum(np.fromiter(map(len, table.column("text").to_pylist()), np.int64, len(anchors)))
            done = 0
            while starts[-1] > done:
                reach = np.searchsorted(ends, (ends[done - 1] if done else 0) + CHUNK)
                stop = int(starts[min(np.searchsorted(starts, max(reach, done + 1)), len(starts) - 1)])
                yield searched(table.slice(done, stop - done))
                done = stop
            waiting = [table.slice(done)]
            size = 0
        if waiting:
            rest = pa.Table.from_batches(waiting).combine_chunks().to_batches()
            yield from (searched(b) for b in rest if b.num_rows)

    return run


def _counted(texts: DataFrame, length: int) -> DataFrame:
    """Repeats among runs whose smallest hash is shared by too many or too long texts for one task.

    Every stretch is hashed and counted by itself, which spreads them evenly.
    Marked stretches that start within ``length`` bytes of each other overlap
    or touch, so each such part of a text gives one span.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, limit=CHUNK):
            prefix = rolling(np.frombuffer(b"".join(texts), np.uint8))
            n = part.column("n").to_numpy().astype(np.int64)
            ends = np.cumsum(n)
            for done in range(0, int(ends[-1]), CHUNK):
                at = np.arange(done, min(done + CHUNK, int(ends[-1])))
                row = np.searchsorted(ends, at, side="right")
                start = at + row * (length - 1)
                columns = [part.column(c).take(pa.array(row)) for c in ("anchor", "content", "n", "copies")]
                hashes = slice_hashes(prefix, start, start + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array((at - (ends - n)[row]).astype(np.int32)), pa.array(hashes)],
                    ["anchor", "content", "n", "copies", "a", "stretch"],
                )

    schema = "anchor long, content long, n int, copies long, a int, stretch long"
    stretches = stored(texts.mapInArrow(run, schema), "stretches")
    again = stored(stretches.groupBy("stretch").agg(F.sum("copies").alias("times")).where("times > 1").select("stretch"), "stretches")
    parts = stretches.join(again, "stretch").groupBy("anchor", "content", "n", F.expr(f"a div {length}").alias("part"))
    spans = parts.agg(F.min("a").alias("a"), (F.max("a") + length).alias("b"))
    return spans.groupBy("anchor", "content", "n").agg(F.collect_list(F.struct("a", "b")).alias("spans"))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, spans)``: the bytes [a, b) of each text covered by a string of ``length`` bytes that also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``, taken as UTF-8 bytes. Only documents
    with such bytes are returned; spans may overlap. Rows that repeat an id must
    repeat the text too, and then repeat each other. Rows without an id are not
    searched.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    runs = stored(docs.mapInArrow(_runs(length), "doc_id long, start int, n int, anchor long, twice boolean, content long"), "runs")
    again = stored(runs.groupBy("anchor").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("runs")).where("runs > 1").select("anchor"), "anchors")
    runs = stored(runs.join(again, "anchor"), "runs")
    contents = stored(
        runs.groupBy("anchor", "content", "n").agg(
            F.count(F.lit(1)).alias("copies"), F.first("doc_id").alias("doc_id"), F.first("start").alias("start")
        ),
        "contents",
    )
    size = F.sum(F.col("n").cast("long") + length - 1).alias("size")
    crowded = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts"), size).where((F.col("texts") > CROWDED) | (F.col("size") > LONGEST))
    crowded = stored(crowded.select("anchor", F.lit(True).alias("crowded")), "crowded")
    wanted = contents.join(crowded, "anchor", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n", "copies", "anchor", "content", "crowded")).alias("runs")
    )
    bytes_of = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(wanted, "doc_id")
    texts = bytes_of.select("text", F.explode("runs").alias("r")).select(
        "r.anchor", "r.content", "r.n", "r.copies", "r.crowded", F.expr(f"substring(text, r.start + 1, r.n + {length - 1})").alias("text")
    )
    if crowded.isEmpty():
        apart = None
    else:
        texts = stored(texts, "texts")
        apart = _counted(texts.where("crowded"), length)
    grouped = texts.where("crowded is null").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    marks = grouped.mapInArrow(_search(length), f"anchor long, content long, n int, spans {SPANS}")
    marks = stored(marks if apart is None else marks.union(apart), "repeats")
    moved = F.transform("spans", lambda s: F.struct((s["a"] + F.col("start")).alias("a"), (s["b"] + F.col("start")).alias("b")))
    placed = runs.join(marks, ["anchor", "content", "n"]).select("doc_id", moved.alias("spans"))
    return placed.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["a"], s["b"]) for s in spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def remove_repeated_passages(docs: DataFrame, length: int = 200, whole_letters: bool = True) -> DataFrame:
    """Cut every repeated passage of ``length`` bytes or more out of ``text``, wherever it occurs.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, the digest
    of the bytes that stay, to ``docs``. With ``whole_letters`` a letter that is
    cut in the middle stays; the digest is taken without this. NULL texts count
    as empty and become empty. Repeats are judged on the input.
    """
    found = repeated_spans(docs, length)
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    joined = docs.drop(*names).join(found.withColumnRenamed("spans", "_spans"), "doc_id", "left")
    kept = [c for c in joined.columns if c != "_spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            rows, new = [], []
            for text, spans in zip(texts, part.column("_spans").to_pylist()):
                spans = _merged(spans or [])
                cuts = [0, *[x for s in spans for x in s], len(text)]
                left = b"".join(text[a:b] for a, b in zip(cuts[0::2], cuts[1::2]))
                rows.append((len(text), len(text) - len(left), len(spans), hashlib.sha256(left).hexdigest()))
                if whole_letters and spans:
                    inside = lambda k: k < len(text) and text[k] & 0xC0 == 0x80
                    pieces, at = [], 0
                    for a, b in spans:
                        while inside(a):
                            a += 1
                        while inside(b):
                            b -= 1
                        pieces.append(text[at:a])
                        at = b
                    left = b"".join([*pieces, text[at:]])
                new.append(left.decode("utf-8", "ignore"))
            columns = [pa.array(new, pa.string()) if c == "text" else part.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, zip(*rows))], [*kept, *names])

    added = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return joined.mapInArrow(run, StructType([*docs.drop(*names).select(*kept).schema, *added]))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of each document without the passages of 200 bytes that repeat."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, whole_letters=False).drop("text")
