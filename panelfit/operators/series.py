"""Time-series operators over each product's weekly observations.

A product's rows ordered by (t, obs_id) form runs: a run starts at the first
row and wherever ``t`` is not the previous row's ``t + 1`` - a gap or a
repeated week both start a new run.

The run structure is decided at the product-week level, never on raw rows:

* rows collapse to one cell per (product, week) holding the row count and, where
  needed, the rows with the smallest and largest obs_id.  Rows are dealt by product and
  week, so a hot product is spread over many tasks;
* the weeks of one product, at most one per calendar period, are then walked
  by a window partitioned by product.  In week ``w`` with ``c`` rows the first
  row continues the previous run when week ``w - 1`` exists and every further
  row starts a new run, so runs numbered up to week ``w`` are
  ``R_w = sum(starts_new + c - 1)`` and the k-th row of the week is in run
  ``R_w - c + k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.operators.ranking import expand_copies
from panelfit.session import cut_lineage

#: Bits of the row ids that one task orders, and how many copies of a row stay in one task.
BLOCK_BITS, COPIES = 21, 1 << 16


def _run_starts(weeks: DataFrame, key: str, time: str) -> DataFrame:
    """Add ``_first_run`` and ``_last_run`` to a table with one row per
    (key, time) and its row count ``_c``."""
    w = Window.partitionBy(key).orderBy(time)
    prev = F.lag(time).over(w)
    starts_new = F.when(prev == F.col(time) - 1, F.lit(0)).otherwise(F.lit(1))
    weeks = weeks.withColumn("_s", starts_new)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weeks = weeks.withColumn("_last_run", F.sum(F.col("_s") + F.col("_c") - 1).over(upto))
    return weeks.withColumn("_first_run", F.col("_last_run") - F.col("_c") + 1)


def label_runs(panel: DataFrame, key: str = "upc_id", time: str = "t", tiebreak: str = "obs_id", out: str = "run") -> DataFrame:
    """Every input row plus ``out``, the 1-based number of its run within its
    product.  Identical repeated rows are interchangeable and take consecutive run numbers.

    A first pass reads only the key columns and counts rows per product, week and block of
    2**BLOCK_BITS ``tiebreak`` values; it is stored.  The rows themselves are read once and
    find their place within their block."""
    in_week, in_block = [key, time], [key, time, "_block"]
    rows = panel.withColumn("_block", F.shiftright(F.col(tiebreak).cast("long"), BLOCK_BITS))
    blocks = cut_lineage(rows.groupBy(*in_block).agg(F.count(F.lit(1)).alias("_n")))
    few_copies = blocks.where(F.col("_n") > COPIES).isEmpty()
    weeks = _run_starts(blocks.groupBy(*in_week).agg(F.sum("_n").alias("_c")), key, time)
    earlier = Window.partitionBy(*in_week).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(weeks, in_week)
    blocks = blocks.select(*in_block, (F.col("_first_run") + F.col("_before")).alias("_first_run"))
    cells = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).join(blocks, in_block)
    above = Window.partitionBy(*in_block).orderBy(tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_first_run", F.col("_first_run") + F.coalesce(F.sum("_n").over(above), F.lit(0)))
    copies = cells.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_copy")) if few_copies else expand_copies(cells, "_n", "_copy", COPIES)
    return copies.select(*panel.columns, (F.col("_first_run") + F.col("_copy")).cast("int").alias(out))


def keep_longest_run(
    panel: DataFrame, key: str = "upc_id", time: str = "t", tiebreak: str = "obs_id", keep_keys: DataFrame | None = None
) -> DataFrame:
    """Keep each product's run with the most rows; the earliest run wins ties.

    A run holds at most one row per week, so the result has one row per kept
    week: the smallest-obs_id row of the week, or the largest one in the week
    where the run starts at the last of several rows.  The output stays
    partitioned by product, which later per-product rules reuse.

    ``keep_keys`` (a one-column table of keys) restricts the result to those
    products.  It is applied to the product-week cells, after the rows have
    been combined by week, so no product's raw rows are ever shuffled
    together by a join.
    """
    # Nearly every week has one row, so rows are dealt by week before they are combined:
    # combining them while reading would hold a whole input split in memory for little.
    row = F.struct(*[c for c in panel.columns if c not in (key, time)])
    weeks = panel.repartition(key, time).groupBy(key, time).agg(
        F.count(F.lit(1)).alias("_c"), F.min_by(row, tiebreak).alias("_first"), F.max_by(row, tiebreak).alias("_last")
    )
    weeks = weeks.withColumn("_last", F.when(F.col("_c") > 1, F.col("_last")))
    if keep_keys is not None:
        weeks = weeks.join(keep_keys.select(key), key, "left_semi")
    weeks = _run_starts(weeks, key, time)
    # Only the first and last row of a week can belong to a run longer than
    # one row, and the product's very first row starts run 1, so these two
    # ends are enough to find the longest, earliest run.
    ends = F.filter(
        F.array(
            F.struct(F.col("_first_run").alias("run"), F.col("_first").alias("row")),
            F.when(F.col("_c") > 1, F.struct(F.col("_last_run").alias("run"), F.col("_last").alias("row"))),
        ),
        lambda e: e.isNotNull(),
    )
    ends = weeks.select(key, time, F.explode(ends).alias("_e")).select(key, time, "_e.run", "_e.row")
    length = F.count(F.lit(1)).over(Window.partitionBy(key, "run"))
    ends = ends.withColumn("_len", length)
    best = F.max(F.struct(F.col("_len").alias("len"), (-F.col("run")).alias("neg_run"))).over(Window.partitionBy(key))
    kept = ends.withColumn("_best", best).where(F.col("run") == -F.col("_best").getField("neg_run"))
    cols = [F.col(c) if c in (key, time) else F.col("row").getField(c).alias(c) for c in panel.columns]
    return kept.select(*cols)


def add_time_since_start(panel: DataFrame, fit=("thg_category", "brand_id"), key: str = "upc_id", time: str = "t") -> DataFrame:
    """Add ``time_since_start`` = t minus the product's first surviving week
    within its fit (0 for its first row)."""
    w = Window.partitionBy(*fit, key)
    return panel.withColumn("time_since_start", (F.col(time) - F.min(time).over(w)).cast("int"))


def add_upc_in_brand(panel: DataFrame, fit=("thg_category", "brand_id"), key: str = "upc_id") -> DataFrame:
    """Add ``upc_in_brand`` = dense 1-based rank of the product code inside
    its fit.  Ranks are computed on the distinct (fit, product) table, whose
    size is the product count, and joined back to the rows."""
    products = panel.select(*fit, key).distinct()
    ranked = products.withColumn(
        "upc_in_brand", F.dense_rank().over(Window.partitionBy(*fit).orderBy(key)).cast("int")
    )
    joined = panel.join(ranked, [*fit, key])
    return joined.select(*panel.columns, "upc_in_brand")
