"""Work lists: the input paths a fitting machine is assigned, one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.functions.names import relative_file_path


def read_work_list_files(spark: SparkSession, root: str) -> DataFrame:
    """(list_name, line_no, line) of every work-list file under ``root``;
    ``list_name`` is the file name."""
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    name = F.regexp_extract(relative_file_path(F.col("_metadata.file_path"), root), r"([^/]*)$", 1)
    lines = files.select(name.alias("list_name"), F.posexplode(F.split("value", "\n")).alias("_i", "line"))
    return lines.select("list_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def read_work_list(lines: DataFrame) -> DataFrame:
    """Kept entries: lines longer than 2 bytes in UTF-8 (empty lines, a lone
    '"' or '""' are dropped).  ``path`` is the line unchanged; repeats stay."""
    return lines.where(F.octet_length("line") > 2).select("list_name", "line_no", F.col("line").alias("path"))
