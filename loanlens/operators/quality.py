"""Load-time validation: constraint checks with a quarantine.

``tag_*`` takes a raw export read with its declared schema and lists the rules
each row breaks; :func:`split_tagged` makes ``(clean, quarantine)`` of it.
Identical repeated rows first collapse into one. ``quarantine`` holds one row per
failing row and broken rule: the row's key, the ``reason`` and the whole row.
``clean`` holds the passing rows with their values unchanged: no trimming, case
folding or status validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.config import stored
from loanlens.schemas import KEYS, REQUIRED, TEXT_LIMITS


def _tagged(df: DataFrame, table: str, extra: list[tuple[Column, str]] = (), enrich=None) -> DataFrame:
    """Distinct rows with ``_reasons``, the rules each row breaks, and ``_rows``, how often it occurs.

    The distinct rows are written once. The keys that break a rule are a table of
    their own, mostly so small that the rows need not move to look them up.
    """
    key = KEYS[table]
    rows = stored(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows")), "distinct")
    if enrich is not None:
        rows = enrich(rows)
    repeated = stored(
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(key, F.lit(True).alias("_repeated")),
        "repeated",
    )
    rows = rows.join(repeated, on=key, how="left")
    rules: list[tuple[Column, str]] = [(F.coalesce(F.col("_repeated"), F.lit(False)), "duplicate_key")]
    rules += [(F.col(c).isNull(), f"null_{c}") for c in REQUIRED[table]]
    rules += [(F.char_length(c) > n, f"too_long_{c}") for c, n in TEXT_LIMITS[table].items()]
    rules += list(extra)
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in rules]),
        lambda r: r.isNotNull(),
    )
    return rows.withColumn("_reasons", reasons)


def split_tagged(tagged: DataFrame, table: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Passing rows (``columns`` only) and the quarantine of a tagged frame."""
    clean = tagged.where(F.size("_reasons") == 0).select(*columns)
    quarantine = tagged.where(F.size("_reasons") > 0).select(
        F.lit(table).alias("table_name"), F.col(KEYS[table]).cast("long").alias("key_value"),
        F.explode("_reasons").alias("reason"), *columns,
    )
    return clean, quarantine


def load_counts(tagged: DataFrame, table: str) -> DataFrame:
    """One row: how many rows of a tagged frame were read, were repeats, were rejected and passed."""
    failed = F.count_if(F.size("_reasons") > 0)
    read, distinct = F.coalesce(F.sum("_rows"), F.lit(0)), F.count(F.lit(1))
    return tagged.agg(
        read.alias("rows_read"), (read - distinct).alias("rows_repeated"), failed.alias("rows_rejected"),
        (distinct - failed).alias("rows_loaded"),
    ).select(F.lit(table).alias("table_name"), "*")


def tag_borrowers(borrowers: DataFrame) -> DataFrame:
    return _tagged(borrowers, "borrowers")


def tag_user_details(user_details: DataFrame) -> DataFrame:
    return _tagged(user_details, "user_details")


def tag_loans(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """The borrower lookup happens after identical rows have collapsed, once for each client."""

    def look_up(rows: DataFrame) -> DataFrame:
        clients = rows.where("user_id is not null").select("user_id").distinct()
        unknown = stored(clients.join(borrowers, on="user_id", how="left_anti").withColumn("_unknown", F.lit(True)), "unknown")
        return rows.join(unknown, on="user_id", how="left")

    return _tagged(loans, "loans", extra=[(F.col("_unknown"), "no_borrower")], enrich=look_up)
