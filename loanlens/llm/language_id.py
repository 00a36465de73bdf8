"""Language identification by piece probabilities summed over all segmentations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.lattice import Lattice, frequent_words, joined_words, log_probabilities, piece_counts, vocabulary_pieces, word_counts
from loanlens.llm.storage import read_corpus, stored
from loanlens.llm.text import Words, grouped_sums, split_words, text_slices

#: Numbers held for the most frequent words, over all languages: 32 MB.
KEPT_SCORES = 1 << 22


class LanguageModel:
    """Piece log probabilities per language, and the scores of the most frequent words."""

    def __init__(self, pieces: list[bytes], languages: list[str], logp: np.ndarray, frequent: pa.Array):
        self.pieces, self.languages, self.logp = pieces, languages, logp
        words = joined_words(frequent)
        hashes = words.hashes()
        order = np.argsort(hashes)
        self.known, self.scores = hashes[order], Lattice(pieces).forward(words, logp)[order]

    def score_texts(self, lattice: Lattice, texts: list[bytes]) -> np.ndarray:
        """Log probability of each text (rows) in each language (columns)."""
        words = split_words(texts)
        keys, at, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        scores = np.zeros((len(keys), len(self.languages)))
        place = np.minimum(np.searchsorted(self.known, keys), max(len(self.known) - 1, 0))
        hit = self.known[place] == keys if len(self.known) else np.zeros(len(keys), bool)
        scores[hit] = self.scores[place[hit]]
        rest = at[~hit]
        scores[~hit] = lattice.forward(Words(words.buffer, words.starts[rest], words.ends[rest], words.first), self.logp)
        return np.stack([grouped_sums(scores[back, k], words.first) for k in range(len(self.languages))], axis=1)


def train_language_model(docs: DataFrame, vocabulary: str | None = None) -> LanguageModel | None:
    """Estimate each language's piece probabilities from ``text`` and ``lang``.

    Rows without a language or a text teach nothing. All others count, through
    one table of words per language. Returns None if there are none. The model
    holds as many numbers as the vocabulary has pieces for each language.
    """
    words = stored(word_counts(docs.where("lang is not null and text is not null"), "lang"), "words")
    languages = sorted(r[0] for r in words.select("label").distinct().collect())
    if not languages:
        return None
    pieces = vocabulary_pieces(vocabulary)
    logp = log_probabilities(piece_counts(words, pieces, languages))
    totals = words.groupBy("word").agg(F.sum("n").alias("n"))
    frequent = frequent_words(totals, min(1 << 18, KEPT_SCORES // len(languages)))
    column = frequent["word"].combine_chunks() if frequent.num_rows else pa.array([], pa.binary())
    return LanguageModel(pieces, languages, logp, column)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the chosen language's posterior probability, to ``docs``.

    Whole texts are scored. Texts that are NULL or have no letter get ``und``
    and a score of 0, as do all texts where there is no model. Equal scores go
    to the language first in order. Existing columns of these names are replaced.
    """
    if model is None:
        return docs.withColumn("lang_pred", F.lit("und")).withColumn("score", F.lit(0.0))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        lattice = Lattice(model.pieces)
        names = pa.array(model.languages)
        for part, texts in text_slices(batches, limit=4 << 20):
            total = model.score_texts(lattice, texts)
            best = total.argmax(axis=1)
            score = 1.0 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in kept], names.take(pa.array(best)), pa.array(score)], [*kept, "lang_pred", "score"]
            )

    scored = docs.select(*kept).mapInArrow(run, docs.select(*kept).schema.add("lang_pred", "string").add("score", "double"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return scored.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise("und")).withColumn(
        "score", F.when(letters, F.col("score")).otherwise(0.0)
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus(spark, source_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
