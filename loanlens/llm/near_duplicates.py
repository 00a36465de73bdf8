"""Near-duplicate documents by similarity sketches, banding and exact confirmation.

A document is the set of its distinct word shingles. Its sketch has a fixed
number of coordinates, filled in rounds: every round throws each shingle into
one hashed bin, and a coordinate keeps the smallest value of the first round
that reached its bin. Every coordinate therefore fills, also for short texts,
and two sketches agree in about as many coordinates as the sets are similar.

Documents with the same set are one class and are compared once. Classes that
agree in all rows of a band are candidates, and each candidate is confirmed on
the full sets. A bucket's members are not paired with each other at first: each
is compared with one drawn member, then with another, as long as this joins
many. What is left in different components at the end is tested pair by pair
inside the join, so no link is lost, but only pairs that two exact bounds leave
open go on to the full sets. One is the number of shingles that a text has in
common with any other: texts made from one template, each with enough words of
its own, are not paired. The other is a bitmap per text that keeps, for each of
its positions, whether an even or odd number of shingles fell there: two sets
differ in at least as many shingles as their bitmaps differ in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.graph import connected_components
from loanlens.llm.storage import read_corpus, stored
from loanlens.llm.text import U, grouped_sums, mix, shingle_hashes, split_words, text_slices

BANDS, ROWS = 40, 6
# 64-bit words of a text's parity bitmap.
BITMAP_WORDS = 8


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's shingle hashes and keep every value once."""
    keep = np.ones(len(hashes), bool)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        part = hashes[a:b]
        part.sort()
        np.not_equal(part[1:], part[:-1], out=keep[a + 1 : b])
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def similarity_sketches(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Fill ``size`` coordinates for every set ``hashes[first[i]:first[i + 1]]``.

    Rounds 0 to size-1 throw each element into a hashed bin; should bins stay
    empty (sets of a few elements), round size+j offers every element to bin j.
    Later rounds have larger values, so a set stops once it is full. Rows of
    empty sets stay at the largest value.
    """
    sets = len(first) - 1
    table = np.full((sets, size), np.iinfo(np.uint64).max, U)
    flat = table.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(first))
    for turn in range(2 * size):
        if not len(hashes):
            break
        h = mix(hashes ^ mix(np.full(1, turn + 1, U))[0])
        place = ((h >> U(32)) * U(size) >> U(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(flat, owner * size + place, (U(turn) << U(32)) | (h & U(0xFFFFFFFF)))
        if turn < 8 or turn % 8 == 0:
            waiting = (table == np.iinfo(np.uint64).max).any(axis=1)[owner]
            if not waiting.all():
                hashes, owner = hashes[waiting], owner[waiting]
    return table


def _describe(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            hashes, first = _distinct(*shingle_hashes(split_words(texts), width))
            sketch = similarity_sketches(hashes, first, bands * rows).reshape(-1, bands, rows)
            keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=U)), sketch.shape[:2])
            for r in range(rows):
                keys = mix(keys * U(3) + sketch[:, :, r])
            count = np.diff(first)
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": count,
                    "set_a": grouped_sums(mix(hashes), first).view(np.int64),
                    "set_b": grouped_sums(mix(hashes + U(1)), first).view(np.int64),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(np.where(count > 0, bands, 0))]).astype(np.int32)),
                        pa.array(keys[count > 0].reshape(-1).view(np.int64)),
                    ),
                }
            )

    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for part, texts in text_slices(batches, "text_a"):
            hashes, first = _distinct(*shingle_hashes(split_words([x or b"" for x in part.column("text_b").cast(pa.binary()).to_pylist()]), width))
            linked = []
            for k, (a, text) in enumerate(zip(part.column("a").to_pylist(), texts)):
                if a != last:
                    last, last_set = a, _distinct(*shingle_hashes(split_words([text]), width))[0]
                other = hashes[first[k] : first[k + 1]]
                at = np.minimum(np.searchsorted(last_set, other), len(last_set) - 1)
                shared = int((last_set[at] == other).sum()) if len(last_set) else 0
                linked.append(shared > 0 and 100 * shared >= percent * (len(last_set) + len(other) - shared))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").sortWithinPartitions("a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(width, percent), "a long, b long")


def _own_shingles(texts: DataFrame, width: int) -> DataFrame:
    """``(doc_id, own)``: how many shingles of each text occur in no other of ``texts`` (rows only where some do)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, slice_texts in text_slices(batches):
            hashes, first = _distinct(*shingle_hashes(split_words(slice_texts), width))
            ids = np.repeat(part.column("doc_id").to_numpy(), np.diff(first))
            yield pa.record_batch({"doc_id": ids, "shingle": hashes.view(np.int64)})

    seen = texts.select("doc_id", "text").mapInArrow(run, "doc_id long, shingle long")
    once = seen.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    return once.groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))


def parity_bitmaps(hashes: np.ndarray, first: np.ndarray, words: int = BITMAP_WORDS) -> np.ndarray:
    """For every set ``hashes[first[i]:first[i + 1]]``, the parity of its elements at each of ``64 * words`` places."""
    table = np.zeros((len(first) - 1) * words, U)
    spread = mix(hashes ^ U(0x5851F42D4C957F2D))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = ((spread >> U(32)) * U(words) >> U(32)).astype(np.int64)
    np.bitwise_xor.at(table, owner * words + place, U(1) << (spread & U(63)))
    return table.reshape(-1, words)


def _bitmaps(texts: DataFrame, width: int) -> DataFrame:
    """``(doc_id, bits)``: the parity bitmap of each text's shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, slice_texts in text_slices(batches):
            bits = parity_bitmaps(*_distinct(*shingle_hashes(split_words(slice_texts), width)))
            offsets = np.arange(0, bits.size + 1, BITMAP_WORDS, dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bits.reshape(-1).view(np.int64)))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "bits": lists})

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, bits array<long>")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Group documents linked by a shingle-set similarity of ``percent`` or more, chains included.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ASCII
    letters are lower-cased. Returns, per input row, ``doc_id``, ``n_shingles``
    (distinct runs of ``width`` words; a shorter text is one run),
    ``component_id`` (smallest id of the group) and ``kept`` (whether the row
    is that smallest id). Texts that are NULL, empty or blank have no shingles
    and are linked with nothing; so is a row whose id is NULL, which is kept.

    Two sets at the similarity limit share no band with a probability of
    (1 - 0.8**6)**40, about 5 in a million; more similar ones with less.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(
        docs.mapInArrow(
            _describe(width, bands, rows), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        ),
        "sketches",
    )
    filled = described.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = filled.groupBy(*same_set).agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "classes")
    copies = filled.join(classes.where("copies > 1"), same_set).where("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    buckets = filled.join(classes, same_set).where("doc_id = a").select(F.explode("bands").alias("band"), "doc_id", "n_shingles")
    shared = stored(buckets.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("band"), "buckets")
    members = stored(buckets.join(shared, "band"), "members")

    texts = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = stored(texts, "texts")

    links, turn, joining = copies, 0, True
    while True:
        groups = connected_components(links).withColumnRenamed("node", "doc_id")
        placed = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        apart = stored(placed.join(mixed.select("band"), "band"), "apart")
        if apart.isEmpty():
            break
        if joining:
            draw = F.xxhash64("doc_id", F.lit(turn))
            of = lambda column, name: F.min_by(column, draw).alias(name)
            pivots = stored(
                apart.groupBy("band").agg(of("doc_id", "a"), of("component", "from"), of("n_shingles", "other")), "pivots"
            )
            near = F.expr(f"100 * least(n_shingles, other) >= {percent} * greatest(n_shingles, other)")
            pairs = apart.join(pivots, "band").where((F.col("component") != F.col("from")) & near)
        else:
            left = texts.join(apart.select("doc_id").distinct(), "doc_id", "left_semi")
            apart = apart.join(_own_shingles(left, width), "doc_id", "left").join(_bitmaps(left, width), "doc_id")
            apart = stored(apart.withColumn("common", F.expr("n_shingles - coalesce(own, 0)")), "apart")
            second = apart.selectExpr(
                "band", "doc_id as a", "component as from", "n_shingles as other", "common as most", "bits as other_bits"
            )
            near = F.expr(f"100 * least(common, most) >= {percent} * (n_shingles + other - least(common, most))")
            differ = " + ".join(f"bit_count(bits[{k}] ^ other_bits[{k}])" for k in range(BITMAP_WORDS))
            alike = F.expr(f"{100 + percent} * ({differ}) <= {100 - percent} * (n_shingles + other)")
            apart_pair = (F.col("a") < F.col("doc_id")) & (F.col("component") != F.col("from"))
            pairs = apart.join(second, "band").where(apart_pair & near & alike)
        pairs = stored(pairs.select("a", F.col("doc_id").alias("b")).distinct(), "pairs")
        confirmed = stored(_confirmed(pairs, texts, width, percent), "links")
        links, turn = links.union(confirmed), turn + 1
        if not joining:
            break
        joining = 10 * confirmed.count() > pairs.count()
    groups = connected_components(links)
    component = F.coalesce("component", "doc_id")
    return described.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, on shingles of four words."""
    return near_duplicate_groups(read_corpus(spark, source_dir, "documents"), width=4)
