"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The fraction is the same for all documents, so a sketch grows with its text,
sketches merge by union, and the share of a short text inside a long one can be
estimated as well as the likeness of equally long ones. Made of Spark's own
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import read_corpus, stored
from loanlens.operators.sequence import global_position

WORD = r"[^\x20\x09-\x0D]+"
FRACTION = 0.25


def with_sketch(df: DataFrame, text: str, name: str, width: int = 5, fraction: float = FRACTION) -> DataFrame:
    """Add the sorted sketch of a text column as an array of 31-bit values.

    Shingles are runs of ``width`` lower-cased words; a shorter text is one
    shingle. Should no hash of a text fall below the fraction, its smallest is
    kept. Texts without words, and NULL, have an empty sketch.
    """
    words = df.withColumn("_words", F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)))
    runs = F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.greatest(F.size("_words") - width, F.lit(0)))).otherwise(
        F.array().cast("array<int>")
    )
    run_hash = lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get("_words", i + k) for k in range(width)]), 33).cast("int")
    hashed = words.withColumn("_hashes", F.transform(runs, run_hash))
    low = F.filter("_hashes", lambda h: h < int(fraction * (1 << 31)))
    kept = hashed.withColumn("_low", low).drop("_words")
    chosen = F.when(F.size("_low") > 0, F.array_sort(F.array_distinct("_low"))).when(
        F.size("_hashes") > 0, F.array(F.array_min("_hashes"))
    )
    return kept.withColumn(name, F.coalesce(chosen, F.array().cast("array<int>"))).drop("_hashes", "_low")


def as_string(sketch: str) -> Column:
    """A sketch as text: eight hexadecimal digits for each value."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def containment(a: str, b: str) -> Column:
    """Estimated share of the smaller text's shingles that the other has too; two empty sketches are alike."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def next_documents(ids: DataFrame) -> DataFrame:
    """``(doc_id, next_id)`` in descending order of doc_id; the last one's next is the first."""
    placed = stored(global_position(ids.select("doc_id"), [F.desc("doc_id")]), "positions")
    after = placed.select(F.col("doc_id").alias("next_id"), F.col("position").alias("at"))
    return placed.join(after, F.col("at") == F.col("position") % F.lit(max(placed.count(), 1)) + 1).select("doc_id", "next_id")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document, and again after its second half gave way to the next document's beginning."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = stored(
        with_sketch(docs.withColumn("n_chars", F.char_length("text").cast("long")), "text", "sketch").drop("text"), "sketches"
    )
    pairs = next_documents(own).join(own.select("doc_id", "n_chars"), "doc_id")
    pairs = stored(pairs.select("next_id", F.col("doc_id").alias("to_id"), F.floor(F.col("n_chars") / 2).cast("int").alias("half")), "pairs")
    # A document's beginning and its sketch travel together to the document before it.
    sketches = own.select("doc_id", "n_chars", "sketch")
    heads = docs.join(pairs, F.col("doc_id") == F.col("next_id")).drop("next_id").join(sketches, "doc_id").select(
        F.col("to_id").alias("doc_id"), "half", F.expr("substring(text, 1, half)").alias("head"), F.col("sketch").alias("next_sketch")
    )
    edited = docs.join(heads, "doc_id").join(sketches, "doc_id").withColumn(
        "edited", F.expr("concat(substring(text, 1, char_length(text) - half), head)")
    )
    edited = edited.withColumn("edited_sha256", F.sha2("edited", 256)).drop("text", "head", "half")
    joined = with_sketch(edited, "edited", "edited_sketch").drop("edited")
    return joined.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_string("sketch").alias("fingerprint"),
        as_string("edited_sketch").alias("edited_fingerprint"),
        containment("sketch", "edited_sketch").alias("near_edited"),
        containment("sketch", "next_sketch").alias("near_next"),
    )
