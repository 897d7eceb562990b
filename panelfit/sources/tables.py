"""Readers for the source tables.

Tables are read from a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``) or from a database through Spark's JDBC source.
Either way each table is conformed to its fixed schema, so a missing required
column fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfit.schemas import TABLE_SCHEMAS, conform


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder`` and conform it to its schema."""
    df = spark.read.parquet(table_path(folder, name))
    return conform(df, TABLE_SCHEMAS[name], name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read one source table through JDBC, in parallel slices when a numeric
    partition column and its bounds are given.  Credentials travel in
    ``properties`` and are never logged."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return conform(reader.load(), TABLE_SCHEMAS[name], name)


def read_sales_tables(spark: SparkSession, source: str, format: str = "parquet", **options):
    """Load the observation, product and brand tables.

    ``format="parquet"``: ``source`` is a folder of ``<table>.parquet`` datasets.
    ``format="jdbc"``: ``source`` is a JDBC URL; ``options`` may carry
    ``properties`` (user, password, driver) and, per table, partitioning
    settings under ``partitioning={"obs_table": ("obs_id", lo, hi, n)}``.
    Returns ``(obs, upcs, brands)``.
    """
    names = ("obs_table", "upc_table", "brand_table")
    if format == "parquet":
        return tuple(read_table(spark, source, n) for n in names)
    if format == "jdbc":
        parts = options.get("partitioning", {})
        props = options.get("properties", {})
        out = []
        for n in names:
            col, lo, hi, k = parts.get(n, (None, None, None, None))
            out.append(read_jdbc_table(spark, source, n, col, lo, hi, k, props))
        return tuple(out)
    raise ValueError(f"unsupported source format: {format}")
