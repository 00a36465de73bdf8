"""Mix sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import read_corpus, stored
from loanlens.operators.sequence import global_position

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """Share the size of all documents among the sources by weight.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, NULL
    last, take the ``weights`` in turn. No target exceeds ``cap`` times its
    source's size; what that leaves over is shared by weight among the others.
    Returns ``source``, ``source_size`` and ``target``. The sources themselves
    stay distributed; each step of the sharing reads two sums.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    turn = F.lit([float(w) for w in weights])[(F.col("position") - 1) % len(weights)]
    totals = stored(
        global_position(totals, [F.asc_nulls_last("source")]).select("source", "source_size", turn.alias("weight")), "sources"
    )
    limit = F.lit(float(cap)) * F.col("source_size")
    total = float(totals.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level != before:
        full = limit <= F.lit(level) * F.col("weight")
        held, open_weight = totals.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        level, before = (total - (held or 0.0)) / open_weight if open_weight else level, level
    return totals.select("source", "source_size", F.least(limit, F.lit(level) * F.col("weight")).alias("target"))


def source_rates(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0, seeds: int = 32) -> DataFrame:
    """How often to repeat each source's documents: ``whole`` times, and once more with chance ``part``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. The extra copy is drawn
    by a hash of the id and a seed, so reruns agree. A few very long documents
    can push a draw off its target, so each source uses the one of ``seeds``
    draws whose size comes nearest.
    """
    targets = source_targets(sizes, weights, cap)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(cap)))).otherwise(0.0)
    rates = stored(targets.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)), "rates")
    placed = sizes.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    draws = [F.sum(F.when(drawn(F.lit(k)), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(seeds)]
    sums = placed.groupBy("of", "source_size", "target", "whole", "part").agg(*draws)
    off = lambda k: F.abs(F.col(f"s{k}") - F.col("part") * F.col("source_size"))
    best = F.array_min(F.array(*[F.struct(off(k).alias("off"), F.lit(k).alias("seed")) for k in range(seeds)]))
    return stored(sums.select("of", "source_size", "target", "whole", "part", best["seed"].alias("seed")), "rates")


def drawn(seed: Column) -> Column:
    """Whether the document's hash under ``seed`` falls below ``part``."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) < F.col("part") * F.lit(float(1 << 53))


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``copies``, and the source's ``source_size`` and ``target``, to ``docs``."""
    copies = (F.col("whole") + F.when(drawn(F.col("seed")), 1).otherwise(0)).cast("long")
    placed = docs.join(rates, F.col("source").eqNullSafe(F.col("of")))
    return placed.select(*[docs[c] for c in docs.columns], "source_size", "target", copies.alias("copies"))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the word count ``size`` of every document, stored."""
    return stored(docs.select("doc_id", "source", word_count().alias("size")), "sizes")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, numbered by ``copy`` from 1.

    ``docs`` needs ``doc_id``, ``source`` and ``text`` and keeps its columns.
    Documents without words count nothing towards a target but are repeated at
    their source's rate; a source without any word is left out. Rows whose id
    is NULL share one draw.
    """
    plain = docs.select("doc_id", "source", "text")
    rates = source_rates(sized(plain), weights, cap)
    copies = F.col("whole") + F.when(drawn(F.col("seed")), 1).otherwise(0)
    # The row travels as one value, so that no column of it can clash with those of the rates.
    held = docs.select("doc_id", "source", F.struct("*").alias("row"))
    mixed = held.join(rates.select("of", "whole", "part", "seed"), F.col("source").eqNullSafe(F.col("of")))
    mixed = mixed.where(copies > 0).select("row", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy"))
    return mixed.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "copy"], "copy")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of each document of ``documents``."""
    sizes = sized(read_corpus(spark, source_dir, "documents"))
    mixed = with_copies(sizes, source_rates(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
