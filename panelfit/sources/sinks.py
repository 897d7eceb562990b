"""Writers for the outputs of the three stages.

Tables are written with Spark's own writers (Parquet by default, partitioned
by category where readers select categories).  Tables whose parts are
replaced over time (a fit's draws, a category's summaries) are written
append-only: each write goes into a new ``version`` folder and readers take
the newest version of each part, so replacing never deletes stored files.  Files that must carry a given
name - a fit's R dump and pooled draws, a category's summaries - are rendered with
Column expressions and written by the executors through PyArrow's file systems,
each to a temporary name first and then moved into place, so a retried task
rewrites the same file instead of leaving a partial one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.functions.names import named_stem, stored_path
from panelfit.functions.rdump import render_model_input
from panelfit.session import ship_package_code


def write_model_inputs(inputs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Model inputs as Parquet, one folder per category."""
    inputs.write.mode(mode).partitionBy("thg_category").parquet(path)


def model_input_documents(inputs: DataFrame) -> DataFrame:
    """(path, content): ``<category>/<stem>.R`` and the R-dump text of each
    model input row; ``brand_id`` is written as a vector of N_obs copies."""
    names = ("t", "time_since_start", "dollars", "units", "acv", "obs_id", "upc_id", "avgunitprice", "upc_in_brand", "N_upc", "N_obs", "obs_per_upc")
    fields = {name: F.col(name) for name in names}
    fields["brand_id"] = F.array_repeat(F.col("brand_id"), F.coalesce(F.col("N_obs"), F.lit(0)))
    return inputs.select(
        F.concat(F.col("thg_category"), F.lit("/"), named_stem("brand_id", "stem"), F.lit(".R")).alias("path"),
        render_model_input(fields).alias("content"),
    )


def _file_system_uri(spark: SparkSession, base: str) -> str:
    """``base`` as Spark's own writers take it: without a scheme it is on the cluster's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(base.rstrip("/"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


@contextmanager
def _new_file(root_uri: str, path: str) -> Iterator:
    """A stream into the file ``path`` under ``root_uri``, which takes its name once all is written."""
    import pyarrow.fs as pafs

    local = root_uri.startswith("file:")
    fs, root = (pafs.LocalFileSystem(), root_uri.removeprefix("file:")) if local else pafs.FileSystem.from_uri(root_uri)
    folder, _, name = f"{root}/{path}".rpartition("/")
    fs.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(unfinished, buffer_size=1 << 20) as out:
        yield out
    fs.move(unfinished, f"{folder}/{name}")


def write_text_files(documents: DataFrame, base: str) -> None:
    """Write each (path, content) row as its own file ``<base>/<path>``.

    Runs on the executors, safe for retries and speculative copies."""
    root_uri = _file_system_uri(documents.sparkSession, base)

    def write_partition(rows):
        for row in rows:
            with _new_file(root_uri, row["path"]) as out:
                out.write(row["content"].encode("utf-8"))

    ship_package_code()
    documents.select(stored_path("path").alias("path"), "content").foreachPartition(write_partition)


def write_line_files(lines: DataFrame, base: str) -> None:
    """Write (path, place, line) rows as files ``<base>/<path>``, the lines of each in ascending ``place``.

    A file is written by one task, line by line, so it may be larger than memory."""
    root_uri = _file_system_uri(lines.sparkSession, base)

    def write_partition(rows):
        for path, own in groupby(rows, lambda row: row["path"]):
            with _new_file(root_uri, path) as out:
                for row in own:
                    out.write(row["line"].encode("utf-8") + b"\n")

    ship_package_code()
    named = lines.select(stored_path("path").alias("path"), "place", "line")
    named.repartition("path").sortWithinPartitions("path", "place").select("path", "line").foreachPartition(write_partition)


def write_rdump_files(inputs: DataFrame, base: str) -> None:
    """One R-dump file per model input at ``<base>/<category>/<stem>.R``."""
    write_text_files(model_input_documents(inputs), base)


def write_category_list(categories: DataFrame, path: str) -> None:
    """Final categories, one per line, in first-appearance order.  The list
    has one row per category, so it is written as a single file."""
    categories.orderBy("position").select("thg_category").coalesce(1).write.mode("errorifexists").text(path)


def write_panel(panel: DataFrame, path: str, format: str = "csv") -> None:
    """The final panel in export order (brand, product, week, obs_id).  The
    global sort range-partitions the rows, so part files follow that order."""
    ordered = panel.orderBy("brand_id", "upc_id", "t", "obs_id")
    writer = ordered.write.mode("errorifexists")
    if format == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def new_version() -> str:
    """A version id that sorts by write time (microseconds, then a random tag)."""
    now = time.time_ns() // 1000
    return f"{now:017d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, parts) -> str:
    """Append ``df`` as a new version of each of its ``parts`` (partition
    columns) at ``path``; returns the version id."""
    version = new_version()
    df.withColumn("version", F.lit(version)).write.mode("append").partitionBy(*parts, "version").parquet(path)
    return version


def read_latest(spark: SparkSession, path: str, parts, schema: T.StructType | None = None) -> DataFrame:
    """The newest version of every part of a versioned table.  Given its
    ``schema``, a table that never got a row reads as an empty one."""
    # Versions may differ in columns: a fit without a parameter has NULL there.
    reader = spark.read.option("mergeSchema", True)
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
    stored = reader.parquet(path)
    # The few versions are found first and then compared: a maximum of texts sorts all rows it gets.
    place = F.row_number().over(Window.partitionBy(*parts).orderBy(F.desc("version")))
    newest = stored.select(*parts, "version").distinct().withColumn("_place", place).where("_place = 1").drop("_place")
    # One row per part, sent to the rows: shuffled by their part, all rows of a part would meet in one task.
    return stored.join(F.broadcast(newest), [*parts, "version"], "left_semi").drop("version")


def single_draws(samples: DataFrame) -> DataFrame:
    """One row per draw from rows whose ``draw`` and ``value`` are arrays."""
    others = [c for c in samples.columns if c not in ("draw", "value")]
    return samples.select(*others, F.inline(F.arrays_zip("draw", "value"))).select(*samples.columns)


def write_pooled_draws(draws: DataFrame, path: str) -> str:
    """:func:`write_samples` for a table with one row per draw."""
    others = [c for c in draws.columns if c not in ("draw", "value")]
    drawn = draws.groupBy(*others).agg(F.sort_array(F.collect_list(F.struct("draw", "value"))).alias("_drawn"))
    return write_samples(drawn.select(*others, F.col("_drawn.draw").alias("draw"), F.col("_drawn.value").alias("value")), path)


def write_samples(samples: DataFrame, path: str) -> str:
    """Store pooled draws under ``path``, one row per chain and parameter element whose
    ``draw`` and ``value`` are arrays; returns the version id.

    A fit written here replaces its earlier draws as a whole, other fits keep theirs.
    The draws go to ``draws``, in files of even size however many fits there are, and then
    each fit's current version to the small table ``fits``: without it, draws do not count."""
    version, fit = new_version(), ["thg_category", "stem"]
    rows = samples.hint("rebalance", *fit).sortWithinPartitions(*fit)
    rows.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{path}/draws")
    stored = samples.sparkSession.read.parquet(f"{path}/draws").where(F.col("version") == version)
    stored.select(*fit, "version").distinct().write.mode("append").parquet(f"{path}/fits")
    return version


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """The current draws of every fit that :func:`write_samples` stored, as it got them."""
    fit = ["thg_category", "stem"]
    current = spark.read.parquet(f"{path}/fits").groupBy(*fit).agg(F.max("version").alias("version"))
    return spark.read.parquet(f"{path}/draws").join(current, [*fit, "version"], "left_semi").drop("version")


def read_pooled_draw_table(spark: SparkSession, path: str) -> DataFrame:
    """The current draws of every stored fit, one row each."""
    return single_draws(read_samples(spark, path))


def write_summaries(brands_wide: DataFrame, upcs_wide: DataFrame, path: str) -> None:
    """Per category a brand table and a product table (Parquet, partitioned
    by category); the categories in this run get a new version, the others
    keep theirs."""
    for name, table in (("brands", brands_wide), ("upcs", upcs_wide)):
        write_version(table, f"{path.rstrip('/')}/{name}", ["thg_category"])


def read_summary_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current rows of every category of a summary table."""
    return read_latest(spark, path, ["thg_category"], schema)


def write_validated(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Split validated observations: one row per valid obs_id to the clean
    table, failing rows with their reason to the quarantine table."""
    cols = [c for c in checked.columns if c not in ("reason",)]
    checked.where(F.col("reason").isNull()).select(*cols).write.mode("errorifexists").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)


def pooled_draw_lines(draws: DataFrame) -> DataFrame:
    """(path, place, line): one wide CSV per fit at ``<category>/<stem>.csv`` - a
    header of parameter names, then one line per pooled draw in chain, then
    draw order.  Columns follow the names' order (parameter elements by index)."""
    base = F.regexp_extract("name", r"^([^.]*)", 1)
    idx = F.regexp_extract("name", r"\.([0-9]+)$", 1).try_cast("int")
    cell = F.struct(base.alias("b"), F.coalesce(idx, F.lit(0)).alias("i"), F.col("name").alias("n"), F.col("value").cast("string").alias("v"))
    path = F.concat("thg_category", F.lit("/"), "stem", F.lit(".csv")).alias("path")
    lines = draws.groupBy(path, F.struct("chain", "draw").alias("place")).agg(F.sort_array(F.collect_list(cell)).alias("_cells"))
    headers = lines.groupBy("path").agg(F.min(F.array_join("_cells.n", ",")).alias("line"))
    return lines.select("path", "place", F.array_join("_cells.v", ",", "nan").alias("line")).unionByName(
        headers.select("path", F.lit(None).cast(lines.schema["place"].dataType).alias("place"), "line")
    )


def write_pooled_csv(draws: DataFrame, base: str) -> None:
    """Pooled draws as one wide CSV per fit beside its input, under ``base``."""
    write_line_files(pooled_draw_lines(draws), base)
