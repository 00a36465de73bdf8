"""Ordered scans that stay parallel when one key holds a large share of rows.

A window partitioned by a key sends every row of that key to one task. When one
borrower (a house account, say) holds a third of all loans, that task holds a
third of the data. The scans here avoid that:

1. rows are range-partitioned on (key, order), so a hot key's rows are spread
   over several consecutive blocks, each of bounded size;
2. inside each block a window over (block, key) computes the running values;
3. a per-(block, key) summary, one row per block a key touches, is scanned per
   key to give what each block inherits from the blocks before it;
4. the inherited values are joined back and combined with the local ones.

The range-partitioned rows are written once, so every later step reads the same
block assignment.

All measures are associative (count, sum, min, max, any, last value), so the
split into blocks does not change any result. Only a key that begins a block can
go on from the block before, so the summary holds one or two keys per block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.config import reliable_checkpoint, stored


@dataclass(frozen=True)
class Running:
    """A measure over the rows of the same key that come strictly before a row.

    ``kind`` is one of ``count``, ``sum``, ``min``, ``max`` or ``any``; ``expr``
    is the value to aggregate (unused for ``count``).
    """

    name: str
    kind: str
    expr: Column | None = None


_LOCAL = {"sum": F.sum, "min": F.min, "max": F.max, "any": F.max}


def running_before(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    measures: list[Running] = (),
    lags: dict[str, str] | None = None,
    position: str | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Add, for every row, measures over the earlier rows of the same ``keys``.

    ``order`` names the columns that order the rows of a key, ascending with
    NULLs first; it must order them totally (add tie-breakers). ``lags``
    maps a column to the name under which the previous row's value is added.
    ``position`` names a 1-based position column. Key columns must not be NULL.
    ``blocks`` fixes the number of blocks; by default the shuffle partition
    setting and adaptive execution decide.
    """
    lags = dict(lags or {})
    order_cols = [F.asc_nulls_first(o) for o in order]
    order_values = [F.col(o) for o in order]
    measures = list(measures)
    base = df
    for i, m in enumerate(measures):
        expr = F.lit(1) if m.kind == "count" else m.expr
        if m.kind == "any":
            expr = F.coalesce(expr.cast("boolean"), F.lit(False))
        base = base.withColumn(f"_m{i}", expr)

    # The block number is a physical partition id. It is materialized once
    # (compressed, in the checkpoint folder) so that the local scan and the block
    # summary below see the same blocks even if adaptive execution coalesces
    # the two reads of the range exchange differently, or a task is retried.
    range_cols = [*[F.col(k) for k in keys], *order_cols]
    # Without an explicit block count, adaptive execution sizes the blocks
    # (it may coalesce neighbouring ranges, which keeps them in order).
    spread = base.repartitionByRange(blocks, *range_cols) if blocks else base.repartitionByRange(*range_cols)
    ranged = stored(spread.withColumn("_blk", F.spark_partition_id()), "blocks")

    local_w = Window.partitionBy("_blk", *keys).orderBy(*order_cols)
    before_w = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_lrn", F.row_number().over(local_w))
    for i, m in enumerate(measures):
        fn = F.count if m.kind == "count" else _LOCAL[m.kind]
        local = local.withColumn(f"_l{i}", fn(F.col(f"_m{i}")).over(before_w))
    for j, c in enumerate(lags):
        local = local.withColumn(f"_lag{j}", F.lag(c).over(local_w))

    summary_aggs = [F.count(F.lit(1)).alias("_bn")]
    for i, m in enumerate(measures):
        fn = F.count if m.kind == "count" else _LOCAL[m.kind]
        summary_aggs.append(fn(F.col(f"_m{i}")).alias(f"_t{i}"))
    if lags:
        summary_aggs.append(
            F.max_by(F.struct(*[F.col(c).alias(f"_v{j}") for j, c in enumerate(lags)]), F.struct(*order_values)).alias(
                "_last"
            )
        )
    crossing = ranged
    if keys:
        first = ranged.groupBy("_blk").agg(F.min(F.struct(*keys)).alias("_first")).select("_first.*")
        # One row per block.
        crossing = ranged.join(F.broadcast(first), on=keys, how="left_semi")
    summary = crossing.groupBy("_blk", *keys).agg(*summary_aggs)

    carry_w = Window.partitionBy(*keys).orderBy("_blk") if keys else Window.orderBy("_blk")
    carry_before = carry_w.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.col("_blk"), *[F.col(k) for k in keys], F.sum("_bn").over(carry_before).alias("_cn")]
    for i, m in enumerate(measures):
        fn = F.sum if m.kind == "count" else _LOCAL[m.kind]
        carry_cols.append(fn(F.col(f"_t{i}")).over(carry_before).alias(f"_c{i}"))
    if lags:
        carry_cols.append(F.lag("_last").over(carry_w).alias("_clast"))
    carry = summary.select(*carry_cols)

    joined = local.join(F.broadcast(carry), on=["_blk", *keys], how="left")
    out_cols = [F.col(c) for c in df.columns]
    if position:
        out_cols.append((F.coalesce(F.col("_cn"), F.lit(0)) + F.col("_lrn")).cast("long").alias(position))
    for i, m in enumerate(measures):
        lc, cc = F.col(f"_l{i}"), F.col(f"_c{i}")
        if m.kind == "count":
            val = (F.coalesce(cc, F.lit(0)) + F.coalesce(lc, F.lit(0))).cast("long")
        elif m.kind == "sum":
            val = F.when(lc.isNull() & cc.isNull(), F.lit(None)).otherwise(
                F.coalesce(cc, F.lit(0)) + F.coalesce(lc, F.lit(0))
            )
        elif m.kind == "max":
            val = F.greatest(cc, lc)
        elif m.kind == "min":
            val = F.least(cc, lc)
        else:
            val = F.coalesce(F.greatest(cc, lc), F.lit(False))
        out_cols.append(val.alias(m.name))
    for j, (c, alias) in enumerate(lags.items()):
        out_cols.append(F.when(F.col("_lrn") == 1, F.col("_clast").getField(f"_v{j}")).otherwise(F.col(f"_lag{j}")).alias(alias))
    return joined.select(*out_cols)


def global_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without moving them to one task.

    The sorted rows are checkpointed so that the per-partition counts and the
    rows they number come from the same materialization; the table of
    partition offsets has one row per partition.
    """
    cols = df.columns
    staged = reliable_checkpoint(
        df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_before"
        ),
    )
    # ``offsets`` has one row per partition of the sorted rows.
    return staged.join(F.broadcast(offsets), on="_pid").select(
        *cols, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int").alias(name)
    )
