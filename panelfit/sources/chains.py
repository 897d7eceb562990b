"""Sampler chain output: text lines -> long-form draws.

A chain file ``<category>/<stem>_<chain>.csv`` holds comment lines (``#``),
one comma-separated header and one line per draw.  Files differ in width and
column order, so every draw line is split and zipped with its own file's
header; nothing relies on a shared column order.

Input is a table of (path, line_no, line) rows - either stored that way or
read from files with :func:`read_chain_files`.  Lines are counted per block of
2**BLOCK_BITS line numbers; the counts give each block its header and its
offsets, and a window inside the block numbers its lines.  So a chain file of any size is
spread over many tasks, and the lines are read twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.functions.names import chain_file_parts, path_dir, path_file, relative_file_path

#: Line numbers of a file that one task orders.
BLOCK_BITS = 16


def read_chain_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """(path, line_no, line) of every chain file under ``root``; ``path`` is relative to it.

    Large files are read in splits by several tasks.  A line's number is its place
    in its split after the lines of all earlier splits, which a first pass counts."""
    text = spark.read.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob)
    lines = text.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    # One row per split, which both passes cut alike.
    splits = lines.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    number = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return lines.join(splits, ["_file", "_split"]).select(relative_file_path(F.col("_file"), root).alias("path"), number.cast("int").alias("line_no"), "line")


def is_content_line(line: Column) -> Column:
    """Not empty and not a comment (first non-space character '#')."""
    return (F.trim(line) != "") & ~F.ltrim(line).startswith("#")


def pooled_file_parts(path: Column) -> dict:
    """Category and stem of a pooled ``<category>/<stem>.csv`` file."""
    return {
        "thg_category": F.regexp_extract(path_dir(path), r"([^/]*)$", 1),
        "stem": F.regexp_replace(path_file(path), r"\.csv$", ""),
        "chain": F.lit(None).cast("int"),
    }


def _cells(line: Column) -> Column:
    return F.transform(F.split(line, ","), lambda c: F.trim(c))


def _headers(content: DataFrame) -> DataFrame:
    return content.groupBy("path").agg(
        F.min_by("line", "line_no").alias("_header"), F.min("line_no").alias("_header_no")
    )


def _commas(line: Column) -> Column:
    return F.length(line) - F.length(F.translate(line, ",", ""))


def draw_lines(lines: DataFrame, pooled_files: bool = False, describe: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per draw line that has as many cells as its header: file parts,
    ``draw`` (1-based, counting every line after the header, broken ones too),
    ``pooled_draw`` (its place among the fit's draw lines by chain, then draw),
    the file's header names and the line's cells.  With ``pooled_files`` the files
    are pooled ``<stem>.csv`` files, whose chain is unknown (NULL).

    ``describe`` may add columns that hold for a whole file: it gets one row per block of
    lines with the file parts and ``_names``, and its result is joined to the lines."""
    content = lines.where(is_content_line(F.col("line"))).select(
        "path", F.shiftright("line_no", BLOCK_BITS).alias("_block"), "line_no", "line", _commas(F.col("line")).alias("_width")
    )
    parts = pooled_file_parts(F.col("path")) if pooled_files else chain_file_parts(F.col("path"))
    # A few rows per block of lines: their number by width, and the first one.
    sizes = content.groupBy("path", "_block", "_width").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("line_no", "line")).alias("_header"))
    sizes = sizes.withColumn("_header", F.min("_header").over(Window.partitionBy("path")))
    is_whole = F.col("_width") == _commas(F.col("_header.line"))
    blocks = sizes.groupBy("path", "_block").agg(F.first("_header").alias("_header"), F.sum("_n").alias("_n"), F.sum(F.when(is_whole, F.col("_n")).otherwise(0)).alias("_whole"))
    own_header = (F.shiftright("_header.line_no", BLOCK_BITS) == F.col("_block")).cast("int")
    blocks = blocks.select("path", "_block", "_header", (F.col("_n") - own_header).alias("_n"), (F.col("_whole") - own_header).alias("_whole"), *[c.alias(n) for n, c in parts.items()])
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda n, window: F.coalesce(F.sum(n).over(window), F.lit(0))
    blocks = blocks.withColumn("_draws_before", before("_n", earlier(["path"], ["_block"])))
    blocks = blocks.withColumn("_pool_before", before("_whole", earlier(["thg_category", "stem"], ["chain", "path", "_block"])))
    blocks = blocks.withColumn("_names", _cells(F.col("_header.line"))).drop("_n", "_whole")
    described = describe(blocks) if describe else blocks
    placed = content.join(described, ["path", "_block"]).where(F.col("line_no") > F.col("_header.line_no"))
    in_block = Window.partitionBy("path", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumns({
        "draw": (F.col("_draws_before") + F.count(F.lit(1)).over(in_block)).cast("int"),
        "pooled_draw": (F.col("_pool_before") + F.count_if(is_whole).over(in_block)).cast("int"),
    })
    more = [c for c in described.columns if c not in blocks.columns]
    return placed.where(is_whole).select(
        "path", "thg_category", "stem", "chain", "draw", "pooled_draw", *more, "_names", _cells(F.col("line")).alias("_cells")
    )


def long_draws(drawn: DataFrame, *more: str) -> DataFrame:
    """A row for each cell of ``drawn``, as :func:`draw_lines` returns it, with the columns ``more``."""
    keys = ["thg_category", "stem", "chain", "draw"]
    cells = drawn.select(*keys, *more, F.explode(F.arrays_zip(F.col("_names").alias("n"), F.col("_cells").alias("c"))).alias("z"))
    return cells.select(*keys, F.col("z.n").alias("name"), F.col("z.c").try_cast("double").alias("value"), *more)


def parse_chain_draws(lines: DataFrame) -> DataFrame:
    """Long-form draws: thg_category, stem, chain, draw, name, value.

    A line whose cell count differs from its header's yields no rows.  'nan'
    reads as NaN and 'inf' as infinity; any other non-number as NULL."""
    return long_draws(draw_lines(lines))


def pool_chains(lines: DataFrame) -> DataFrame:
    """All chains of each fit as one draw sequence, chain identity kept:
    ``pooled_draw`` is the 1-based place of (chain, draw) in the fit."""
    return long_draws(draw_lines(lines), "pooled_draw")


def pooled_csv_lines(lines: DataFrame) -> DataFrame:
    """(path, place, line) of a pooled file ``<category>/<stem>.csv`` per fit of
    the chain lines: a header, then a line per draw in pooled order, its cells as they were.

    Columns stand as in the chains' headers, the lowest chain first; names that
    only later chains have follow, and a chain's draws have empty cells for names it lacks."""
    fit = ["thg_category", "stem"]
    parts = chain_file_parts(F.col("path"))
    headers = _headers(lines.where(is_content_line(F.col("line")))).select("path", *[c.alias(n) for n, c in parts.items()], _cells(F.col("_header")).alias("_names"))
    ordered = F.sort_array(F.collect_list(F.struct("chain", "path", "_names")))
    # As many names as the fit has columns, from one header a chain.
    fits = headers.groupBy(*fit).agg(F.array_distinct(F.flatten(F.transform(ordered, lambda h: h["_names"]))).alias("_all"))
    files = headers.join(fits, fit).select("path", F.transform("_all", lambda n: F.array_position("_names", n).cast("int")).alias("_places"))
    path = F.concat(F.col("thg_category"), F.lit("/"), F.col("stem"), F.lit(".csv")).alias("path")
    cell = lambda p: F.when(p > 0, F.get(F.col("_cells"), p - 1)).otherwise("")
    draws = draw_lines(lines).join(files, "path").select(path, F.col("pooled_draw").alias("place"), F.array_join(F.transform("_places", cell), ",").alias("line"))
    return fits.select(path, F.lit(0).alias("place"), F.array_join("_all", ",").alias("line")).unionByName(draws)


def check_chain_files(lines: DataFrame) -> DataFrame:
    """Per chain file: header width, draw lines, malformed lines and 'nan' cells."""
    content = lines.where(is_content_line(F.col("line")))
    headers = _headers(content)
    with_header = lines.join(headers, "path", "left")
    is_draw = is_content_line(F.col("line")) & (F.col("line_no") > F.col("_header_no"))
    width = F.coalesce(F.size(_cells(F.col("_header"))), F.lit(0))
    cells = _cells(F.col("line"))
    bad = is_draw & (F.size(cells) != width)
    good = is_draw & (F.size(cells) == width)
    nan_cells = F.size(F.filter(cells, lambda c: c == "nan"))
    agg = with_header.groupBy("path").agg(
        F.max(width).cast("int").alias("n_columns"),
        F.count_if(F.coalesce(is_draw, F.lit(False))).cast("int").alias("n_draws"),
        F.count_if(F.coalesce(bad, F.lit(False))).cast("int").alias("n_bad"),
        F.coalesce(F.sum(F.when(good, nan_cells)), F.lit(0)).cast("long").alias("n_nan"),
    )
    parts = chain_file_parts(F.col("path"))
    return agg.select(
        "path",
        parts["thg_category"].alias("thg_category"),
        parts["stem"].alias("stem"),
        parts["chain"].alias("chain"),
        "n_columns",
        "n_draws",
        "n_bad",
        "n_nan",
    )



def header_positions(lines: DataFrame) -> DataFrame:
    """Per category, each column name's place in the headers of the chain-1
    files - the column order of the wide summary tables."""
    content = lines.where(is_content_line(F.col("line")))
    headers = _headers(content)
    parts = chain_file_parts(F.col("path"))
    named = headers.select(
        parts["thg_category"].alias("thg_category"),
        parts["chain"].alias("chain"),
        F.posexplode(_cells(F.col("_header"))).alias("position", "name"),
    )
    # Chain 1 sets the order; names only seen in other chains follow it.
    first_chain = F.min(F.when(F.col("chain") == 1, F.col("position")))
    return named.groupBy("thg_category", "name").agg(
        F.coalesce(first_chain, F.min("position") + F.lit(1 << 20)).alias("position")
    )


def read_pooled_draws(spark: SparkSession, root: str) -> DataFrame:
    """Long-form draws of every pooled ``<category>/<stem>.csv`` under ``root``:
    each file has its own header, so cells align by that file's names; chain
    identity is not stored in pooled files and is NULL."""
    return long_draws(draw_lines(read_chain_files(spark, root), pooled_files=True))


def pooled_header_positions(lines: DataFrame) -> DataFrame:
    """(thg_category, stem, name, position) of every column of the pooled files' headers."""
    headers = _headers(lines.where(is_content_line(F.col("line"))))
    parts = pooled_file_parts(F.col("path"))
    return headers.select(parts["thg_category"].alias("thg_category"), parts["stem"].alias("stem"), F.posexplode(_cells(F.col("_header"))).alias("position", "name"))
