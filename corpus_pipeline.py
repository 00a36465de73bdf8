"""Prepare a training corpus: filter, deduplicate, decontaminate and mix ``documents``.

Each stage takes the session, the documents left by the stage before and the
folder of the source tables. ``run`` writes every stage's result to the shared
checkpoint folder and goes on from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.decontamination import find_benchmark_items
from loanlens.llm.near_duplicates import near_duplicate_groups
from loanlens.llm.repeated_passages import remove_repeated_passages
from loanlens.llm.source_mixing import mix_sources
from loanlens.llm.storage import read_corpus, stored
from loanlens.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents predicted to be toxic; empty texts stay."""
    voters = train_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return score_toxicity(docs, voters).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows without an id stay.

    Rows that repeat both id and text, as after a load that ran twice, are one
    document and stay once. Different texts need different ids.
    """
    repeats = near_duplicate_groups(docs).where("not kept").select("doc_id")
    left = docs.join(repeats, "doc_id", "left_anti")
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return left.withColumn("_own", own).dropDuplicates(["doc_id", "text", "_own"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document of which no word is left goes."""
    cut = remove_repeated_passages(docs)
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    n_chars = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text"))
    return cut.where(left).withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    found = find_benchmark_items(docs, read_corpus(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that sources meet their target weights; ``copy`` numbers the repeats."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of the folder ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
