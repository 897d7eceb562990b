"""Model input files: R-dump text -> one typed row per fit, and checks.

Files arrive either as a table of (path, content) rows or as a folder tree
of ``<category>/<stem>.R`` files read whole by Spark's text source.  Parsing
is a projection (regular expressions and array transforms), so it runs in the
scan tasks; only the consistency checks that relate slots to each other
explode the vectors and aggregate, which spreads a large file over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.functions.names import path_dir, path_file, relative_file_path
from panelfit.functions.rdump import field_text, parse_fields
from panelfit.schemas import MODEL_INPUT_FIELDS, OBS_VECTOR_FIELDS

ARRAY_FIELDS = ("t", "time_since_start", "upc_in_brand", "obs_id", "upc_id", "dollars", "units", "acv", "avgunitprice", "obs_per_upc")


def read_model_input_tree(spark: SparkSession, root: str) -> DataFrame:
    """(path, content) of every ``*.R`` file under ``root``; ``path`` is
    relative to ``root`` (``<category>/<stem>.R``)."""
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.R")
    return files.select(relative_file_path(F.col("_metadata.file_path"), root).alias("path"), F.col("value").alias("content"))


def parse_model_inputs(files: DataFrame, keep_brand_vector: bool = False) -> DataFrame:
    """One row per file: path, category (the folder holding the file), stem
    (file name without '.R'), ``brand_id`` (first element of its vector), the
    scalars ``N_upc`` and ``N_obs`` and the typed vectors in stored order.
    ``NA`` becomes NULL; an absent field is NULL.  With ``keep_brand_vector``
    the whole ``brand_id`` vector is kept as ``brand_ids``."""
    fields = parse_fields("content")
    cols = [
        F.col("path"),
        F.regexp_extract(path_dir("path"), r"([^/]*)$", 1).alias("thg_category"),
        F.regexp_replace(path_file("path"), r"\.R$", "").alias("stem"),
        F.get(fields["brand_id"], 0).alias("brand_id"),
        F.get(fields["N_upc"], 0).alias("N_upc"),
        F.get(fields["N_obs"], 0).alias("N_obs"),
    ]
    cols += [fields[name].alias(name) for name in ARRAY_FIELDS]
    if keep_brand_vector:
        cols.append(fields["brand_id"].alias("brand_ids"))
    return files.select(*cols)


def model_input_keys(files: DataFrame) -> DataFrame:
    """(path, thg_category, stem, brand_id) of each file, parsing only the
    brand field - what draws need to find their brand."""
    brand = F.regexp_extract(field_text("content", "brand_id"), r"(?s)^c?\s*\(?\s*([^,)\s]+)", 1)
    brand_id = F.coalesce(brand.try_cast("bigint"), brand.try_cast("double").try_cast("bigint"))
    return files.select(
        "path",
        F.regexp_extract(path_dir("path"), r"([^/]*)$", 1).alias("thg_category"),
        F.regexp_replace(path_file("path"), r"\.R$", "").alias("stem"),
        brand_id.alias("brand_id"),
    )


def check_model_inputs(files: DataFrame) -> DataFrame:
    """Consistency checks of every stored model input, one row per file.

    ``fields_ok``: all thirteen fields present; ``lengths_ok``: the ten
    observation vectors have ``N_obs`` elements; ``per_upc_ok``: ``obs_per_upc``
    has ``N_upc`` elements summing to ``N_obs``; ``index_ok``: each slot's
    ``upc_in_brand`` is its product's first-appearance number and the largest
    is ``N_upc``; ``brand_ok``: the brand vector is constant; ``tss_ok``: each
    ``time_since_start`` is t minus the smallest t of its product.  A check
    that cannot run because a field is missing is false.
    """
    parsed = parse_model_inputs(files, keep_brand_vector=True)
    present = {name: field_text("content", name) != "" for name in MODEL_INPUT_FIELDS}
    flags = files.select(
        "path", *[present[name].alias(f"_has_{name}") for name in MODEL_INPUT_FIELDS]
    )
    n_obs = F.col("N_obs")
    lengths = F.lit(True)
    for name in OBS_VECTOR_FIELDS:
        col = "brand_ids" if name == "brand_id" else name
        lengths = lengths & (F.size(col) == n_obs)
    per_upc = (F.size("obs_per_upc") == F.col("N_upc")) & (
        F.aggregate("obs_per_upc", F.lit(0).cast("long"), lambda acc, x: acc + x) == n_obs
    )
    brand_const = F.size(F.array_distinct("brand_ids")) <= 1
    base = parsed.select(
        "path",
        "N_upc",
        F.coalesce(lengths, F.lit(False)).alias("lengths_ok"),
        F.coalesce(per_upc, F.lit(False)).alias("per_upc_ok"),
        F.coalesce(brand_const, F.lit(False)).alias("brand_ok"),
        F.arrays_zip("upc_id", "t", "time_since_start", "upc_in_brand").alias("_slots"),
    )
    # Slot-level checks: explode, derive each product's first position and
    # first week per file, and compare every slot with them.
    slots = base.select("path", F.posexplode("_slots").alias("pos", "s")).select(
        "path", "pos", "s.upc_id", "s.t", "s.time_since_start", "s.upc_in_brand"
    )
    products = slots.groupBy("path", "upc_id").agg(F.min("pos").alias("_first_pos"), F.min("t").alias("_min_t"))
    products = products.withColumn(
        "_number", F.dense_rank().over(Window.partitionBy("path").orderBy("_first_pos")).cast("int")
    )
    joined = slots.join(products, ["path", "upc_id"], "left")
    slot_checks = joined.groupBy("path").agg(
        F.bool_and(F.coalesce(F.col("upc_in_brand") == F.col("_number"), F.lit(False))).alias("_index_slots"),
        F.max("upc_in_brand").alias("_max_index"),
        F.bool_and(F.coalesce(F.col("time_since_start") == F.col("t") - F.col("_min_t"), F.lit(False))).alias("_tss_slots"),
    )
    out = base.join(slot_checks, "path", "left").join(flags, "path")
    has = {name: F.col(f"_has_{name}") for name in MODEL_INPUT_FIELDS}
    fields_ok = F.lit(True)
    for name in MODEL_INPUT_FIELDS:
        fields_ok = fields_ok & has[name]
    index_ok = (
        has["upc_in_brand"] & has["upc_id"] & has["N_upc"]
        & F.coalesce(F.col("_index_slots"), F.lit(True))
        & F.coalesce(F.col("_max_index") == F.col("N_upc"), F.col("_max_index").isNull() & (F.col("N_upc") == 0))
    )
    tss_ok = has["time_since_start"] & has["t"] & has["upc_id"] & F.coalesce(F.col("_tss_slots"), F.lit(True))
    checks = {
        "fields_ok": fields_ok,
        "lengths_ok": F.col("lengths_ok") & has["N_obs"],
        "per_upc_ok": F.col("per_upc_ok") & has["obs_per_upc"] & has["N_upc"] & has["N_obs"],
        "index_ok": index_ok,
        "brand_ok": F.col("brand_ok") & has["brand_id"],
        "tss_ok": tss_ok,
    }
    checks = {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}
    valid = F.lit(True)
    for v in checks.values():
        valid = valid & v
    return out.select("path", *[v.alias(k) for k, v in checks.items()], valid.alias("valid"))
