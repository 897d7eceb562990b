"""Skew-safe ranking building blocks.

Several operators need "how many rows come before this one" inside a group
(a product-week, a chain file, a fit) or over a whole table.  A plain window
puts a whole group into one task, so one hot group can stall a job.  The
helpers here bound every task by a constant instead:

* :func:`prefix_within` sums a weight over the rows that precede each row in
  its group, level by level: inside blocks of 2**block_bits order values, then
  over the blocks themselves.  No window partition holds more than one block.
* :func:`global_position` numbers a whole table in a given order from a range
  partitioning plus one offset per partition.
* :func:`weight_below` does the same for sums of a weight.
* :func:`expand_copies` turns a (row, count) pair back into ``count`` rows,
  splitting very large counts across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.session import cut_lineage

_BLOCK = "_pf_block"
_BLOCK_OFF = "_pf_block_off"
_IN_BLOCK = "_pf_in_block"


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def prefix_within(
    df: DataFrame,
    group_cols,
    order_col: str,
    weight: str | Column | None = None,
    out: str = "prefix",
    block_bits: int = 21,
    order_bits: int = 63,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over rows of the same group whose
    integral ``order_col`` is strictly smaller.

    ``(group_cols, order_col)`` must be unique.  ``weight`` defaults to 1, which
    makes ``out + 1`` the dense rank of the row inside its group.  Orders that
    span more than ``block_bits`` bits are cut into blocks of 2**block_bits
    values: rows are ranked inside their block, and the blocks themselves are
    ranked the same way, recursively, until the remaining ``order_bits`` fit
    one block.  Every window partition therefore holds at most 2**block_bits
    rows, however sparse the order values are.
    """
    group_cols = list(group_cols)
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    d = df.withColumn("_pf_w", w.cast("long"))
    if order_bits <= block_bits:
        before = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        d = d.withColumn(out, F.coalesce(F.sum("_pf_w").over(before), F.lit(0)))
        return d.select(*df.columns, out)
    level = f"{_BLOCK}{order_bits}"
    d = d.withColumn(level, F.shiftright(F.col(order_col).cast("long"), block_bits))
    blocks = d.groupBy(*group_cols, level).agg(F.sum("_pf_w").alias("_pf_bw"))
    blocks = prefix_within(blocks, group_cols, level, "_pf_bw", _BLOCK_OFF, block_bits, order_bits - block_bits)
    before_row = Window.partitionBy(*group_cols, level).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn(_IN_BLOCK, F.coalesce(F.sum("_pf_w").over(before_row), F.lit(0)))
    keys = [*group_cols, level]
    blocks = blocks.select(*keys, _BLOCK_OFF)
    joined = d.join(blocks, _null_safe_on(d, blocks, keys), "inner")
    cols = [d[c] for c in df.columns]
    return joined.select(*cols, (d[_IN_BLOCK] + blocks[_BLOCK_OFF]).alias(out))


def global_position(df: DataFrame, order_cols, out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based place of each row in ascending ``order_cols`` order.

    The table is range-partitioned on the order columns (the sampled bounds
    split any hot key range across tasks) and sorted inside each partition.
    Rows are numbered inside their partition and shifted by the number of rows
    in earlier partitions; the offsets table has one row per partition.  The
    ranged table is checkpointed so that both uses see the same layout.
    """
    order_cols = list(order_cols)
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    ranged = ranged.withColumn("_pf_mid", F.monotonically_increasing_id())
    ranged = cut_lineage(ranged)
    ranged = ranged.withColumn("_pf_part", F.shiftright("_pf_mid", 33)).withColumn(
        "_pf_local", F.col("_pf_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = ranged.groupBy("_pf_part").agg(F.count(F.lit(1)).alias("_pf_n"))
    # One row per partition: the window below runs over a table whose size is
    # the partition count, never over data rows.
    earlier = Window.orderBy("_pf_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pf_part", F.coalesce(F.sum("_pf_n").over(earlier), F.lit(0)).alias("_pf_off"))
    numbered = ranged.join(F.broadcast(offsets), "_pf_part")
    return numbered.select(
        *[F.col(c) for c in df.columns], (F.col("_pf_off") + F.col("_pf_local") + 1).alias(out)
    )


def weight_below(df: DataFrame, order_col: str, weight: str, out: str = "below") -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows of the table with a smaller
    ``order_col``, which must be unique.

    Rows are summed inside their range of values, and one row per range carries
    the sum of the ranges before it."""
    ranged = cut_lineage(df.repartitionByRange(order_col).withColumn("_pf_part", F.spark_partition_id()))
    in_part = Window.partitionBy("_pf_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_pf_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_pf_part").agg(F.sum(weight).alias("_pf_w"))
    offsets = totals.select("_pf_part", F.coalesce(F.sum("_pf_w").over(earlier), F.lit(0.0)).alias("_pf_off"))
    summed = ranged.withColumn("_pf_in", F.coalesce(F.sum(weight).over(in_part), F.lit(0.0))).join(F.broadcast(offsets), "_pf_part")
    return summed.select(*df.columns, (F.col("_pf_in") + F.col("_pf_off")).alias(out))


def expand_copies(df: DataFrame, count_col: str, out: str = "copy", chunk: int = 1 << 16) -> DataFrame:
    """Emit each row ``count_col`` times with ``out`` = 0 .. count - 1.

    Counts above ``chunk`` are first cut into chunks that are spread over the
    cluster, so a single row standing for a huge group of identical copies
    never expands inside one task.
    """
    n = F.col(count_col)
    small = df.where(n <= chunk).select("*", F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1)).alias(out))
    big = df.where(n > chunk).select("*", F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1, F.lit(chunk).cast("long"))).alias("_pf_base"))
    big = big.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_pf_base")))
    big = big.select(
        *[F.col(c) for c in df.columns],
        F.explode(
            F.sequence(F.col("_pf_base"), F.least(F.col("_pf_base") + chunk, n.cast("long")) - 1)
        ).alias(out),
    )
    return small.unionByName(big)
