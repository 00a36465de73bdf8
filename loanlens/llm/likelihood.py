"""Document likelihood under a subword lattice.

A word's probability is the marginal over all its segmentations into a public
vocabulary's pieces, summed by a forward recursion. The pieces' probabilities are
re-estimated from the words of the training texts, each as often as it occurs.

Beside it stands a mixture for texts of mostly known words: a known word gets its
relative frequency in the corpus, less a small discount from its count, and
what the discounts add up to is spread over all words by the lattice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.lattice import Lattice, frequent_words, joined_words, log_probabilities, piece_counts, vocabulary_pieces, word_counts
from loanlens.llm.storage import read_corpus, stored
from loanlens.llm.text import Words, grouped_sums, split_words, text_slices

LN10 = float(np.log(10))
#: Words whose counts and lattice scores every task holds: 6 MB. All others are joined.
FREQUENT = 1 << 18
#: Rounds of re-estimating the pieces' probabilities.
ROUNDS = 3


def score_documents(train: DataFrame, docs: DataFrame, vocabulary: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Score the whole text of every row of ``docs`` with a model learned from all rows of ``train``.

    A text's tokens are its words, with A-Z in lower case, and one end. Returns
    the other columns of ``docs`` with ``n_tokens``; ``n_known``, the tokens seen in training;
    ``train_tokens``; ``base_score``, the log10 probability under word counts
    with 0.1 added; ``score``, that under the lattice, over all segmentations
    of every word; ``mixture_score``, that under word frequencies mixed with the lattice. A NULL text is
    empty, and so scores its end only. If nothing was learned, every word falls
    to the lattice with the vocabulary's own order as piece probabilities.
    Existing columns of these names are replaced, and the text is left out.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "mixture_score"]
    docs = docs.drop(*added)
    words = stored(word_counts(train.select("text")).select("label", "word", "n"), "words")
    ends = train.count()
    types, tokens, once, twice = words.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    distinct, tokens = types + (ends > 0), tokens + ends
    discount = (once + 1) / (once + 2 * twice + 2)

    pieces = vocabulary_pieces(vocabulary)
    logp = Lattice(pieces).prior()
    for _ in range(ROUNDS if types else 0):
        logp = log_probabilities(piece_counts(words, pieces, [""], logp))[:, 0]
    head = frequent_words(words, frequent)
    head_words = joined_words(head["word"].combine_chunks() if head.num_rows else pa.array([], pa.binary()))
    order = np.argsort(head_words.hashes())
    table = (
        head_words.hashes()[order], head["n"].to_numpy()[order].astype(float),
        Lattice(pieces).forward(head_words, logp[:, None])[order, 0],
    )
    shared = docs.sparkSession.sparkContext.broadcast((pieces, logp, table))
    kept = [k for k in docs.columns if k != "text"]
    new = discount * types / tokens if types else 0.5
    base = lambda c: np.log10((c + 0.1) / (tokens + 0.1 * (distinct + 1)))
    full = lambda c, lattice: np.logaddexp(np.log(np.maximum(c - discount, 1e-300) / max(tokens, 1)), np.log(new) + lattice) / LN10
    of_end = (float(base(ends)), float(np.log10(ends / tokens if ends else 0.5)), int(ends > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, logp, (known, count, known_lattice) = shared.value
        lattice = Lattice(pieces)
        for part, texts in text_slices(batches, limit=4 << 20):
            words = split_words(texts)
            hashes = words.hashes()
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            c = np.where(hit, count[place], 0.0) if len(known) else np.zeros(len(hashes))
            sums = [
                grouped_sums(np.where(hit, base(c), 0.0), words.first),
                grouped_sums(np.where(hit, full(c, known_lattice[place]), 0.0) if len(known) else c, words.first),
                grouped_sums(hit.astype(np.int64), words.first),
            ]
            rest = np.flatnonzero(~hit)
            keys, at, back = np.unique(hashes[rest], return_index=True, return_inverse=True)
            at = rest[at]
            marginal = lattice.forward(Words(words.buffer, words.starts[at], words.ends[at], words.first), logp[:, None])[:, 0]
            spelled = np.empty(len(hashes))
            spelled[hit], spelled[rest] = known_lattice[place[hit]], marginal[back]
            sums.append(grouped_sums(spelled / LN10, words.first))
            cuts = np.searchsorted(rest, words.first)
            lists = lambda values: pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [*[part.column(k) for k in kept], pa.array(np.diff(words.first) + 1), pa.array(sums[2]), pa.array(sums[0]), pa.array(sums[1]), pa.array(sums[3]),
                 lists(keys.view(np.int64)[back]), lists(marginal[back])],
                [*kept, "_n_tokens", "_known", "_base", "_full", "_marginal", "_rare", "_lattice"],
            )

    found = StructType.fromDDL("_n_tokens long, _known long, _base double, _full double, _marginal double, _rare array<long>, _lattice array<double>")
    schema = StructType([*docs.select(*kept).schema, *found])
    # The row number is written with the row, so it stays the same however often it is read.
    scored = stored(docs.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("_row", F.explode(F.arrays_zip("_rare", "_lattice")).alias("w")).select("_row", F.col("w._rare").alias("rare"), F.col("w._lattice").alias("lattice"))
    rare = rare.groupBy("_row", "rare").agg(F.count(F.lit(1)).alias("times"), F.first("lattice").alias("lattice"))

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"rare": joined_words(batch.column("word")).hashes().view(np.int64), "c": batch.column("n")})

    counts = words.mapInArrow(with_key, "rare long, c long")
    c = F.coalesce("c", F.lit(0))
    base_column = F.log10((c + 0.1) / F.lit(float(tokens + 0.1 * (distinct + 1))))
    full_column = F.log10(F.greatest(c - discount, F.lit(0.0)) / float(max(tokens, 1)) + F.lit(new) * F.exp("lattice"))
    # Below the range of doubles the lattice's logarithm is used as it is.
    full_column = F.when(c + F.exp("lattice") > 0, full_column).otherwise((F.col("lattice") + float(np.log(new))) / LN10)
    tail = rare.join(counts, "rare", "left").groupBy("_row").agg(
        F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("known_"),
        F.sum(F.col("times") * base_column).alias("base_"),
        F.sum(F.col("times") * full_column).alias("full_"),
    )
    or_none = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(tail, "_row", "left").select(
        *kept, F.col("_n_tokens").alias("n_tokens"), (F.col("_known") + or_none("known_") + of_end[2]).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + or_none("base_") + of_end[0]).alias("base_score"),
        (F.col("_marginal") + of_end[1]).alias("score"),
        (F.col("_full") + or_none("full_") + of_end[1]).alias("mixture_score"),
    )


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model learned from nine tenths of them."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
    return score_documents(docs.where(~F.col("held_out")), docs)
