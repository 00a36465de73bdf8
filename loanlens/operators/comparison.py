"""Differences between two versions of a table, by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_changes(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """What ``new`` changed against ``old`` in ``columns``; NULL equals NULL, text compares exactly.

    Per key: ``inserted``, if only ``new`` has it; ``removed``, if only ``old`` has
    it; ``changed``, once for each combination of old values that no new row of
    the key has. Each column comes as ``old_<name>`` and ``new_<name>``. The new
    values are those that all new rows of the key share, NULL where they
    differ. Row order and repeated rows make no difference. Keys must not be NULL.
    """
    sides = [df.select(key, *columns, F.lit(side == "old").alias("_old"), F.lit(side == "new").alias("_new"))
             for side, df in (("old", old), ("new", new))]
    values = sides[0].unionByName(sides[1]).groupBy(key, *columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))

    # One-field structs keep NULL apart from "no new row" in the smallest and largest value.
    held = {c: F.when(F.col("_new"), F.struct(F.col(c).alias("v"))) for c in columns}
    shared = [F.when(F.min(v) == F.max(v), F.min(v).getField("v")).alias(f"new_{c}") for c, v in held.items()]
    keys = values.groupBy(key).agg(F.max("_old").alias("_had"), F.max("_new").alias("_has"), *shared)

    gone = values.where("_old and not _new").select(key, *[F.col(c).alias(f"old_{c}") for c in columns])
    pairs = [F.col(f"{side}_{c}") for c in columns for side in ("old", "new")]
    replaced = gone.join(keys, on=key).select(key, F.when(F.col("_has"), "changed").otherwise("removed").alias("change"), *pairs)
    empty = {f"old_{c}": F.lit(None).cast(old.schema[c].dataType) for c in columns}
    inserted = keys.where("not _had").withColumns(empty).select(key, F.lit("inserted").alias("change"), *pairs)
    return replaced.unionByName(inserted)
