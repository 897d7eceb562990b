"""Summarize stage: pooled draws -> credible intervals per brand and product.

Draws are long-form (one row per fit, chain, draw and parameter element), so
fits with different parameters share one table.  Statistics are computed per
parameter over all chains of a fit; each exact percentile buffers only the
draws of one parameter element (chains x samples, fixed by the sampler
settings), whatever the number of fits.  No join sees single draws: those read from
lines find their brand and products through their file's header
(:func:`summarize_lines`), stored ones after aggregating (:func:`summarize_fits`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.names import parameter_base, parameter_index
from panelfit.session import cut_lineage
from panelfit.sources.chains import draw_lines


def require_inputs(draws: DataFrame, input_keys: DataFrame) -> DataFrame:
    """``draws``, each row with the ``brand_id`` of its fit's model input in
    ``_input_brand``.  A draw whose fit has no input file fails the job with an error
    naming the fit, whichever columns are read later."""
    keys = input_keys.select("thg_category", "stem", F.col("brand_id").alias("_input_brand"), F.lit(True).alias("_has_input"))
    joined = draws.join(keys, ["thg_category", "stem"], "left")
    message = F.concat(
        F.lit("no model input file for fit "),
        F.coalesce(F.col("thg_category"), F.lit("<null>")),
        F.lit("/"),
        F.coalesce(F.col("stem"), F.lit("<null>")),
    )
    found = F.when(F.col("_has_input").isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return joined.where(found).select(*draws.columns, F.col("_input_brand").cast("long").alias("_input_brand"))


def pair_draws_with_inputs(draws: DataFrame, input_keys: DataFrame) -> DataFrame:
    """Draw rows plus the ``brand_id`` of the model input with the same
    (category, stem).  A draw whose fit has no input file fails the job with
    an error naming the fit."""
    return require_inputs(draws, input_keys).withColumnRenamed("_input_brand", "brand_id")


def brand_parameters(draws: DataFrame) -> DataFrame:
    """Rows of brand-level parameters: names starting with 'brand'
    (case-sensitive, no separator needed; each full name is one parameter)."""
    return draws.where(F.col("name").startswith("brand"))


def upc_parameters(draws: DataFrame) -> DataFrame:
    """Rows of per-product parameters ``upc<...>.i``, split into ``base`` and
    1-based ``idx``; scalars and multi-index names are left out."""
    idx = parameter_index(F.col("name"))
    rows = draws.where(F.col("name").startswith("upc")).withColumn("idx", idx).where(F.col("idx").isNotNull())
    return rows.select(*draws.columns, parameter_base(F.col("name")).alias("base"), "idx")


def resolve_upc_ids(upc_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Attach ``upc_id`` through the fit's product index; indexes beyond the
    fit's product count find no product and are dropped."""
    idx = index.select("thg_category", "stem", "idx", "upc_id")
    return upc_rows.join(idx, ["thg_category", "stem", "idx"]).select(*upc_rows.columns, "upc_id")


def _interval(value: str, low: float, high: float, exact: bool, accuracy: int):
    v = F.when(~F.isnan(value), F.col(value))
    if exact:
        qs = F.percentile(v, F.array(F.lit(low), F.lit(high)))
    else:
        qs = F.percentile_approx(v, [low, high], accuracy)
    return F.count(v).alias("n_draws"), qs.alias("_q"), F.avg(v).alias("mean")


def summarize_draws(draws: DataFrame, keys, param: str, low: float = 0.1, high: float = 0.9, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per ``keys`` and parameter: non-NaN draws used, low quantile, mean and
    high quantile.  Exact quantiles interpolate linearly at (n - 1) q; the
    approximate ones come from a mergeable sketch.  NaN draws are ignored and
    all three are NULL when nothing remains."""
    n, q, mean = _interval("value", low, high, exact, accuracy)
    agg = draws.groupBy(*keys, F.col(param).alias("parameter")).agg(n, q, mean)
    return agg.select(
        *keys,
        "parameter",
        F.col("n_draws").cast("long").alias("n_draws"),
        F.col("_q").getItem(0).cast("double").alias("low"),
        F.col("mean").cast("double").alias("mean"),
        F.col("_q").getItem(1).cast("double").alias("high"),
    )


def summarize_brands(brand_rows: DataFrame, low: float = 0.1, high: float = 0.9, exact: bool = True) -> DataFrame:
    """Brand-parameter summaries: one row per (category, brand, parameter)."""
    out = summarize_draws(brand_rows, ["thg_category", "brand_id"], "name", low, high, exact)
    return out.select("brand_id", "thg_category", "parameter", "n_draws", "low", "mean", "high")


def summarize_upcs(upc_rows: DataFrame, low: float = 0.1, high: float = 0.9, exact: bool = True) -> DataFrame:
    """Product-parameter summaries: one row per (category, product, base name)."""
    out = summarize_draws(upc_rows, ["thg_category", "upc_id"], "base", low, high, exact)
    return out.select("upc_id", "thg_category", "parameter", "n_draws", "low", "mean", "high")


def _element(name: Column, brand_id: str, products: str) -> Column:
    """What a column named ``name`` tells about: (level, parameter, entity_id) of a brand
    parameter or a product's, NULL for all else and for indexes beyond the fit's products."""
    idx = parameter_index(name)
    part = lambda level, parameter, entity: F.struct(F.lit(level).alias("level"), parameter.alias("parameter"), entity.alias("entity_id"))
    found = name.startswith("upc") & (idx <= F.size(products))
    return F.when(name.startswith("brand"), part("brand", name, F.col(brand_id))).when(found, part("upc", parameter_base(name), F.get(F.col(products), idx - 1)))


def _products(inputs: DataFrame) -> DataFrame:
    """The fits of ``inputs`` with their products in index order."""
    return inputs.select("thg_category", "stem", F.col("brand_id").cast("long").alias("brand_id"), F.array_distinct(F.filter("upc_id", lambda u: u.isNotNull())).alias("_products"))


def summarize_lines(lines: DataFrame, inputs: DataFrame, low: float = 0.1, high: float = 0.9, exact: bool = True, pooled_files: bool = False) -> DataFrame:
    """Brand and product summaries of sampler output files, from their lines.

    One row per level ('brand' or 'upc'), category, brand or product, and parameter, with
    ``n_draws``, ``low``, ``mean`` and ``high``.  Brands and products are looked up once for
    each file's header; a file without a model input fails the job, naming the fit."""
    fits = _products(inputs)

    def describe(files: DataFrame) -> DataFrame:
        found = require_inputs(files, fits).drop("_input_brand").join(fits, ["thg_category", "stem"])
        return found.withColumn("_elements", F.transform("_names", lambda n: _element(n, "brand_id", "_products"))).drop("brand_id", "_products")

    drawn = draw_lines(lines, pooled_files, describe)
    cells = F.filter(F.arrays_zip(F.col("_elements").alias("of"), F.col("_cells").alias("cell")), lambda c: c["of"].isNotNull())
    rows = drawn.select("thg_category", F.explode(cells).alias("c")).select("thg_category", "c.of.*", F.col("c.cell").try_cast("double").alias("value"))
    return summarize_draws(rows, ["level", "thg_category", "entity_id"], "parameter", low, high, exact)


def _summarize_samples(samples: DataFrame, keys, low: float, high: float) -> DataFrame:
    """:func:`summarize_draws` for rows whose ``value`` is an array of draws."""
    pooled = samples.groupBy(*keys).agg(F.flatten(F.collect_list("value")).alias("_all"))
    pooled = pooled.select(*keys, F.sort_array(F.filter("_all", lambda v: v.isNotNull() & ~F.isnan(v))).alias("_v"))
    n = F.size("_v")

    def quantile(q: float) -> Column:
        place = (n - 1) * F.lit(float(q))
        below, above = F.get("_v", F.floor(place).cast("int")), F.get("_v", F.ceil(place).cast("int"))
        return F.when(below == above, below).otherwise((F.ceil(place) - place) * below + (place - F.floor(place)) * above)

    mean = F.try_divide(F.aggregate("_v", F.lit(0.0), lambda total, v: total + v), n)
    return pooled.select(*keys, n.cast("long").alias("n_draws"), quantile(low).alias("low"), mean.alias("mean"), quantile(high).alias("high"))


def summarize_fits(samples: DataFrame, inputs: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """The summaries of :func:`summarize_lines` from the draws that
    :func:`panelfit.operators.fitting.sample_with_retries` returns."""
    elements = _summarize_samples(samples, ["thg_category", "stem", "name"], low, high)
    fits = _products(inputs)
    found = require_inputs(elements, fits).drop("_input_brand").join(fits, ["thg_category", "stem"])
    found = cut_lineage(found.withColumn("of", _element(F.col("name"), "brand_id", "_products")).where("of is not null"))
    if found.groupBy("thg_category", "of").count().where("count > 1").isEmpty():
        return found.select("of.level", "thg_category", "of.entity_id", "of.parameter", "n_draws", "low", "mean", "high")
    # Where fits share a product, its draws of all of them count together.
    rows = samples.join(found.select("thg_category", "stem", "name", "of"), ["thg_category", "stem", "name"]).select("thg_category", "of.*", F.explode("value").alias("value"))
    return summarize_draws(rows, ["level", "thg_category", "entity_id"], "parameter", low, high)


def level_of(summary: DataFrame, level: str, id_col: str) -> DataFrame:
    """The brand or the product rows of a summary, their entity named ``id_col``."""
    return summary.where(F.col("level") == level).select(F.col("entity_id").alias(id_col), "thg_category", "parameter", "n_draws", "low", "mean", "high")


def first_places(positions: DataFrame) -> DataFrame:
    """(level, thg_category, parameter, place) from header positions (thg_category, stem, name, position):
    parameters in order of first appearance, fits by stem, within a fit as its header has them."""
    name = F.col("name")
    level = F.when(name.startswith("brand"), "brand").when(name.startswith("upc") & parameter_index(name).isNotNull(), "upc")
    named = positions.select(level.alias("level"), "thg_category", F.when(level == "brand", name).otherwise(parameter_base(name)).alias("parameter"), F.struct("stem", "position").alias("place"))
    return named.where("level is not null").groupBy("level", "thg_category", "parameter").agg(F.min("place").alias("place"))


def summary_csv_lines(summary: DataFrame, places: DataFrame) -> DataFrame:
    """(path, place, line) of the CSV tables ``<category>_brands.csv`` and ``<category>_upcs.csv``.

    A header, then one line per brand or product by ascending id: the id, the category,
    then <parameter>_low, _mean and _high of each parameter of the category in ``places`` order,
    empty where there is none.  Parameters differ between categories, so each table has a header of its own."""
    table, stats = ["level", "thg_category"], ("low", "mean", "high")
    path = F.concat("thg_category", F.lit("_"), "level", F.lit("s.csv")).alias("path")
    category = F.when(F.col("thg_category").rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace("thg_category", F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(F.col("thg_category"))
    shown = summary.select(*table, "parameter").distinct().join(places, [*table, "parameter"], "left")
    # As many names as the table has columns.
    headers = shown.groupBy(*table).agg(F.sort_array(F.collect_list(F.struct("place", "parameter")))["parameter"].alias("_names"))
    fields = F.flatten(F.transform("_names", lambda n: F.array(*[F.concat(n, F.lit(f"_{s}")) for s in stats])))
    value = F.struct(*[F.coalesce(F.col(s).cast("string"), F.lit("")).alias(s) for s in stats])
    rows = summary.groupBy(*table, "entity_id").agg(F.map_from_entries(F.collect_list(F.struct("parameter", value))).alias("_of")).join(headers, table)
    cells = F.flatten(F.transform("_names", lambda n: F.array(*[F.coalesce(F.col("_of")[n][s], F.lit("")) for s in stats])))
    line = lambda first, second, more: F.concat(first, F.lit(","), second, F.lit(","), F.array_join(more, ",")).alias("line")
    place = lambda kind, entity: F.struct(F.lit(kind).alias("kind"), entity.cast("long").alias("id")).alias("place")
    head = headers.select(path, place(0, F.lit(None)), line(F.concat("level", F.lit("_id")), F.lit("thg_category"), fields))
    return head.unionByName(rows.select(path, place(1, F.col("entity_id")), line(F.coalesce(F.col("entity_id").cast("string"), F.lit("")), category, cells)))


def read_summary_lines(lines: DataFrame) -> DataFrame:
    """(file, entity_id, field, position, value) from the (path, line_no, line) rows of such CSV tables."""
    parts = lambda line: [F.regexp_extract(line, r'^([^,]*),("(?:[^"]|"")*+"|[^,]*),(.*)$', i) for i in (1, 3)]
    headers = lines.where("line_no = 1").select("path", F.split(parts(F.col("line"))[1], ",").alias("_fields"))
    entity, cells = parts(F.col("line"))
    rows = lines.where("line_no > 1").join(headers, "path").select(F.col("path").alias("file"), entity.try_cast("long").alias("entity_id"), F.posexplode(F.arrays_zip(F.col("_fields").alias("f"), F.split(cells, ",").alias("v"))).alias("i", "c"))
    return rows.select("file", "entity_id", F.col("c.f").alias("field"), (F.col("i") + 1).alias("position"), F.col("c.v").try_cast("double").alias("value"))


def parameter_order(positions: DataFrame, kind: str) -> DataFrame:
    """Order of the wide table's parameters from header positions
    (thg_category, name, position): brand parameters by full name, product
    parameters by base name; each at its first place over all categories."""
    names = F.col("name")
    if kind == "brand":
        param = F.when(names.startswith("brand"), names)
    else:
        param = F.when(names.startswith("upc") & parameter_index(names).isNotNull(), parameter_base(names))
    return positions.select(param.alias("parameter"), "position").where(F.col("parameter").isNotNull()).groupBy("parameter").agg(
        F.min("position").alias("position")
    )


def ordered_parameters(order: DataFrame) -> list[str]:
    """The parameter names of a wide table in column order.  One name per
    output column group, so the list has the size of a schema, not of data."""
    return [r.parameter for r in order.orderBy("position", "parameter").select("parameter").collect()]


def widen_summary(summary: DataFrame, id_col: str, parameters: list[str]) -> DataFrame:
    """One row per (id, category): ``<p>_low``, ``<p>_mean``, ``<p>_high`` for
    every parameter in ``parameters`` order, aligned by name (NULL where an
    entity lacks a parameter).  ``parameters`` is the column list of the
    output table, a schema-sized list."""
    stats = F.struct("low", "mean", "high")
    wide = summary.groupBy(id_col, "thg_category").pivot("parameter", parameters).agg(F.first(stats))
    cols = [id_col, "thg_category"]
    for p in parameters:
        for s in ("low", "mean", "high"):
            cols.append(F.col(f"`{p}`").getField(s).alias(f"{p}_{s}"))
    return wide.select(*cols)
