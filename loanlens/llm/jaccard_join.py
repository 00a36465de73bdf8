"""Groups of documents whose word-shingle sets are similar, by adaptive prefixes.

All sets are sorted in one order, rare shingles first. Two sets that are similar
enough share so many elements that at least one of them lies near the beginning
of both; in longer beginnings at least two, three and so on must be shared. A
longer prefix therefore reads more lists of documents but leaves fewer candidates
to verify. Each document picks the length with the smallest estimated cost, and
two documents are verified only if their prefixes share as many elements as the
shorter of the two lengths demands.

The result is the groups of linked documents, so pairs inside a group that is
already joined need no test. Documents with the same shingle are first compared
with one of them, which joins large groups of copies at the cost of their size,
and only what is left in different groups is compared in pairs. A bitmap of each
set, which bounds from below in how many elements two sets differ, is tested
inside that join, so that copies which just miss the limit with each other do not
become candidates. No link is lost by that, and neither by the prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.graph import connected_components
from loanlens.llm.near_duplicates import BITMAP_WORDS, parity_bitmaps
from loanlens.llm.storage import read_corpus, stored
from loanlens.llm.text import U, grouped_sums, mix, shingle_hashes, split_words, text_slices

# What verifying a candidate costs, in entries of a shingle's list of documents.
VERIFY_COST = 30
# Pairs for each entry of the lists up to which all of them are compared at once.
FEW_PAIRS = 8


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each set in ascending order, and where each set begins."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(first)))


def _sets(width: int):
    """Size and two fingerprints of each text's shingle set; equal sets agree in all three."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            hashes, first = _distinct(*shingle_hashes(split_words(texts), width))
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n": np.diff(first),
                    "set_a": grouped_sums(mix(hashes), first).view(np.int64),
                    "set_b": grouped_sums(mix(hashes + U(1)), first).view(np.int64),
                }
            )

    return run


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """How many elements a set of ``n`` shares at least with any similar one."""
    return -(-percent * n // 100)


def _samples(width: int, percent: int):
    """The smallest shingle hashes of each text, about twice as many as it may have of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            hashes, first = _distinct(*shingle_hashes(split_words(texts), width))
            n = np.diff(first)
            place = np.arange(len(hashes)) - np.repeat(first[:-1], n)
            chosen = place < np.repeat(2 * (n - _needed(n, percent)) + 1, n)
            marks = grouped_sums(mix(hashes), first).view(np.int64)
            yield pa.record_batch({"shingle": hashes[chosen].view(np.int64), "set_a": np.repeat(marks, n)[chosen]})

    return run


def _listed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            hashes, first = _distinct(*shingle_hashes(split_words(texts), width))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.record_batch({"doc": part.column("doc_id"), "n": np.diff(first), "shingles": lists})

    return run


def adaptive_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix of every set of ``sets(doc, n, shingles)``: rows ``(doc, n, shingle, place, depth, own)``.

    ``place`` counts from 0 in the order of rising frequency. ``depth`` is the
    number of elements that a similar set must share with the prefix, if its own
    depth is not smaller. Shingles of one set only are left out; ``own`` counts them.
    """
    each = sets.select("doc", "n", F.explode("shingles").alias("shingle"))
    frequency = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    own = Window.partitionBy("doc")
    rising = own.orderBy("documents", "shingle").rowsBetween(Window.unboundedPreceding, 0)
    spare = F.expr(f"n - ({percent} * n + 99) div 100")
    ranked = (
        each.join(frequency, "shingle")
        .withColumn("place", F.col("n") - F.count(F.lit(1)).over(own) + F.count(F.lit(1)).over(rising) - 1)
        .withColumn("entries", F.sum(F.col("documents") - 1).over(rising))
        .withColumn("depth", F.col("place") + 1 - spare)
    )
    # A document with ``depth`` shared elements fills as many entries, which bounds the candidates.
    cost = F.when(F.col("depth") > 0, F.col("entries") * (1 + VERIFY_COST / F.col("depth")))
    chosen = ranked.withColumn("own", F.min("place").over(own)).withColumn("depth", F.min_by("depth", cost).over(own))
    return chosen.where((F.col("own") <= spare) & (F.col("place") < spare + F.col("depth"))).select(
        "doc", "n", "shingle", F.col("place").cast("int"), F.col("depth").cast("int"), F.col("own").cast("int")
    )


def _bitmaps(sets: DataFrame) -> DataFrame:
    """``(doc, bits)``: for each place of a bitmap, whether an odd number of the set's elements fell there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            bits = parity_bitmaps(lists.flatten().to_numpy().view(U), first)
            offsets = pa.array(np.arange(0, bits.size + 1, BITMAP_WORDS, dtype=np.int32))
            yield pa.record_batch(
                {"doc": batch.column("doc"), "bits": pa.ListArray.from_arrays(offsets, pa.array(bits.reshape(-1).view(np.int64)))}
            )

    return sets.select("doc", "shingles").mapInArrow(run, "doc long, bits array<long>")


def _candidates(rows: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different groups whose prefixes share enough; ``others`` has the columns of ``rows``.

    If both have ``bits``, pairs that differ in too many places are left out.
    """
    second = others.select("shingle", *[F.col(c).alias(f"{c}_b") for c in others.columns if c != "shingle"])
    depth = "least(depth, depth_b)"
    # Sets of these sizes must share so many elements; the first ones lie before these places.
    shared = f"({percent} * (n + n_b) + {99 + percent}) div {100 + percent}"
    alike = F.expr(f"component <> component_b and place < n - {shared} + {depth} and place_b < n_b - {shared} + {depth}")
    if "bits" in rows.columns and "bits" in others.columns:
        differ = " + ".join(f"bit_count(bits[{k}] ^ bits_b[{k}])" for k in range(BITMAP_WORDS))
        alike &= F.expr(f"doc < doc_b and {100 + percent} * ({differ}) <= {100 - percent} * (n + n_b)")
    pairs = rows.join(second, "shingle").where(alike)
    counted = pairs.groupBy(F.least("doc", "doc_b").alias("a"), F.greatest("doc", "doc_b").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.min(F.expr(depth)).alias("depth")
    )
    return counted.where("shared >= depth").select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", shared)
    return both.where(f"100 * shared >= {percent} * (n_a + n_b - shared)").select("a", "b")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more, chains included.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ASCII
    letters are lower-cased. Returns, per input row, ``doc_id``, ``n_shingles``
    (distinct runs of ``width`` words; a shorter text is one run) and
    ``component_id`` (the smallest id of the group). Texts that are NULL, empty or
    blank have no shingles and are linked with nothing, and so is a row whose id
    is NULL. Rows that share an id count as linked.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(docs.mapInArrow(_sets(width), "doc_id long, n long, set_a long, set_b long"), "sets")
    filled = described.where("n > 0 and doc_id is not null")
    same = ["n", "set_a", "set_b"]
    classes = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("a")), "classes")
    copies = filled.join(classes, same).where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()

    # A partner has at least ``needed`` elements. Its sample then holds one more of
    # the shared ones than it could have of its own, so the rest bounds what may be single.
    sampled = docs.where("doc_id is not null").mapInArrow(_samples(width, percent), "shingle long, set_a long")
    single = sampled.groupBy("shingle").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("other")).where("set_a = other")
    own = single.groupBy("set_a").agg(F.count(F.lit(1)).alias("own"))
    needed = lambda n: f"(({percent} * {n} + 99) div 100)"
    single_at_most = F.expr(f"2 * (n - {needed('n')}) - ({needed('n')} - {needed(needed('n'))})")
    open_sets = classes.join(own, "set_a", "left").where(F.coalesce("own", F.lit(0)) <= single_at_most).select(F.col("a").alias("doc_id"))
    texts = docs.join(open_sets.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(texts.mapInArrow(_listed(width), "doc long, n long, shingles array<long>"), "shingles")
    rows = adaptive_prefixes(sets, percent)

    links, turn, joining = copies, 0, True
    while True:
        groups = connected_components(links).withColumnRenamed("node", "doc")
        rows = stored(rows.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc")), "prefixes")
        mixed = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        # Groups only grow, so a list that lies within one of them is never needed again.
        rows = stored(rows.join(mixed.select("shingle"), "shingle"), "apart")
        lists = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
        entries, pairs = lists.agg(F.sum("n"), F.sum(F.expr("n * (n - 1) / 2"))).first()
        if not entries:
            break
        joining = joining and pairs > FEW_PAIRS * entries
        if joining:
            # A text without shingles of its own is the likely origin of its copies; after it, any other is as good.
            order = F.struct(F.lit(0) if turn else F.col("own"), F.xxhash64("doc", F.lit(turn)))
            drawn = F.min_by(F.struct("doc", "n", "place", "depth", "component"), order)
            others = rows.groupBy("shingle").agg(drawn.alias("one")).select("shingle", "one.*")
        else:
            left = sets.join(rows.select("doc").distinct(), "doc", "left_semi")
            rows = stored(rows.join(_bitmaps(left), "doc"), "apart")
            others = rows
        pairs = stored(_candidates(rows, others, percent), "candidates")
        found = stored(_verified(pairs, sets, percent), "links")
        links, turn = links.union(found), turn + 1
        if not joining:
            break
        joining = 10 * found.count() > pairs.count()
        rows = rows.drop("component")
    groups = connected_components(links)
    return described.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of similar ``documents``, on shingles of five words."""
    return similar_groups(read_corpus(spark, source_dir, "documents"))
