"""Summarize-stage jobs: chain output -> draws -> credible intervals.

Each job takes ``(spark, tables_dir)`` and reads ``chain_output_lines`` (and
``model_input_files``, ``upc_table``, ``brand_table`` where needed) from the
folder.  ``*_SQL`` constants state the same results in DuckDB SQL, parsing
the lines with ``string_split`` and ``unnest`` rather than the Spark plan's
header join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.operators import diagnostics as diag
from panelfit.operators import summary as sm
from panelfit.operators.inputs import upc_index as index_products
from panelfit.plans.pipeline import summarize_folder
from panelfit.plans.study import HIGH_Q, LOW_Q
from panelfit.session import scratch_path
from panelfit.sources import chains
from panelfit.sources import model_inputs as mi
from panelfit.sources.sinks import write_line_files, write_text_files
from panelfit.sources.tables import read_table


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "chain_output_lines")


def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "model_input_files")


# ---------------------------------------------------------------------------
# DuckDB statement of draws, their inputs and the summaries.

DRAWS_SQL = r"""
WITH content AS (
  SELECT path, line_no, line FROM chain_output_lines
  WHERE trim(line) <> '' AND NOT starts_with(ltrim(line), '#')
),
headers AS (
  SELECT path, arg_min(line, line_no) AS header, min(line_no) AS header_no FROM content GROUP BY path
),
body AS (
  SELECT c.path, c.line_no, c.line, h.header, row_number() OVER (PARTITION BY c.path ORDER BY c.line_no) AS draw
  FROM content c JOIN headers h ON c.path = h.path WHERE c.line_no > h.header_no
),
split AS (
  SELECT path, draw, string_split(header, ',') AS names, string_split(line, ',') AS cells FROM body
),
cells AS (
  SELECT path, draw, trim(unnest(names)) AS name, trim(unnest(cells)) AS cell FROM split WHERE len(names) = len(cells)
),
draws AS (
  SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS thg_category,
         regexp_extract(path, '([^/]*)_[0-9]+\.csv$', 1) AS stem,
         CAST(regexp_extract(path, '_([0-9]+)\.csv$', 1) AS INTEGER) AS chain,
         CAST(draw AS INTEGER) AS draw, name, TRY_CAST(cell AS DOUBLE) AS value
  FROM cells
),
pooled AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY thg_category, stem ORDER BY chain, draw) AS INTEGER) AS pooled_draw
  FROM draws
),
inputs AS (
  SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS thg_category,
         regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.R$', '') AS stem,
         CAST(TRY_CAST(regexp_extract(content, '(?s)(?:^|[^A-Za-z0-9_.])brand_id\s*<-\s*(?:c\s*\()?\s*([^,)\s]+)', 1) AS DOUBLE) AS BIGINT) AS brand_id,
         regexp_extract(content, '(?s)(?:^|[^A-Za-z0-9_.])upc_id\s*<-\s*(c\s*\([^()]*\)|[^\s]+)', 1) AS upc_text
  FROM model_input_files
),
paired AS (
  SELECT d.*, i.brand_id FROM draws d JOIN inputs i ON d.thg_category = i.thg_category AND d.stem = i.stem
),
brand_rows AS (
  SELECT * FROM paired WHERE starts_with(name, 'brand')
),
upc_rows AS (
  SELECT *, regexp_extract(name, '^([^.]*)\.[0-9]+$', 1) AS base,
         CAST(regexp_extract(name, '^[^.]*\.([0-9]+)$', 1) AS INTEGER) AS idx
  FROM paired
  WHERE starts_with(name, 'upc') AND regexp_matches(name, '^[^.]*\.[0-9]+$')
    AND CAST(regexp_extract(name, '^[^.]*\.([0-9]+)$', 1) AS INTEGER) > 0
),
upc_values AS (
  SELECT thg_category, stem, brand_id,
         list_transform(string_split(regexp_replace(upc_text, '^c\s*\(|\)\s*$', '', 'g'), ','),
                        lambda e: TRY_CAST(regexp_replace(e, '\s', '', 'g') AS DOUBLE)) AS ids
  FROM inputs
),
upc_slots AS (
  SELECT thg_category, stem, brand_id, unnest(ids) AS u, generate_subscripts(ids, 1) AS pos FROM upc_values
),
upc_first AS (
  SELECT thg_category, stem, brand_id, CAST(u AS BIGINT) AS upc_id, min(pos) AS first_pos
  FROM upc_slots WHERE u IS NOT NULL GROUP BY ALL
),
upc_idx AS (
  SELECT thg_category, stem, brand_id,
         CAST(row_number() OVER (PARTITION BY thg_category, stem ORDER BY first_pos) AS INTEGER) AS idx, upc_id
  FROM upc_first
),
resolved AS (
  SELECT r.*, x.upc_id FROM upc_rows r JOIN upc_idx x ON r.thg_category = x.thg_category AND r.stem = x.stem AND r.idx = x.idx
),
brand_summary AS (
  SELECT brand_id, thg_category, name AS parameter,
         count(value) FILTER (WHERE NOT isnan(value)) AS n_draws,
         quantile_cont(value, 0.1) FILTER (WHERE NOT isnan(value)) AS low,
         avg(value) FILTER (WHERE NOT isnan(value)) AS mean,
         quantile_cont(value, 0.9) FILTER (WHERE NOT isnan(value)) AS high
  FROM brand_rows GROUP BY brand_id, thg_category, name
),
upc_summary AS (
  SELECT upc_id, thg_category, base AS parameter,
         count(value) FILTER (WHERE NOT isnan(value)) AS n_draws,
         quantile_cont(value, 0.1) FILTER (WHERE NOT isnan(value)) AS low,
         avg(value) FILTER (WHERE NOT isnan(value)) AS mean,
         quantile_cont(value, 0.9) FILTER (WHERE NOT isnan(value)) AS high
  FROM resolved GROUP BY upc_id, thg_category, base
)
"""


def _draws(spark, tables_dir) -> DataFrame:
    return chains.parse_chain_draws(_lines(spark, tables_dir))


def _paired(spark, tables_dir) -> DataFrame:
    return sm.pair_draws_with_inputs(_draws(spark, tables_dir), mi.model_input_keys(_files(spark, tables_dir)))


def _upc_index(spark, tables_dir) -> DataFrame:
    return index_products(mi.parse_model_inputs(_files(spark, tables_dir)))


def _resolved(spark, tables_dir) -> DataFrame:
    index = _upc_index(spark, tables_dir)
    return sm.resolve_upc_ids(sm.upc_parameters(_paired(spark, tables_dir)), index)


# ---------------------------------------------------------------------------
# Draws

PARSE_CHAIN_DRAWS_SQL = DRAWS_SQL + "SELECT * FROM draws"


def parse_chain_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain output lines as long-form draws, each file aligned by its own header."""
    return _draws(spark, tables_dir)


POOL_CHAINS_SQL = DRAWS_SQL + "SELECT * FROM pooled"


def pool_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws of all chains of a fit in one sequence, chain identity kept."""
    return chains.pool_chains(_lines(spark, tables_dir))


CHECK_CHAIN_FILES_SQL = r"""
WITH classified AS (
  SELECT path, line_no, line, (trim(line) <> '' AND NOT starts_with(ltrim(line), '#')) AS is_content
  FROM chain_output_lines
),
headers AS (
  SELECT path, arg_min(line, line_no) AS header, min(line_no) AS header_no FROM classified WHERE is_content GROUP BY path
),
lines AS (
  SELECT c.*, h.header, h.header_no,
         coalesce(len(string_split(h.header, ',')), 0) AS width,
         len(string_split(c.line, ',')) AS n_cells,
         (c.is_content AND c.line_no > h.header_no) AS is_draw
  FROM classified c LEFT JOIN headers h ON c.path = h.path
)
SELECT path,
       regexp_extract(path, '([^/]*)/[^/]*$', 1) AS thg_category,
       regexp_extract(path, '([^/]*)_[0-9]+\.csv$', 1) AS stem,
       TRY_CAST(regexp_extract(path, '_([0-9]+)\.csv$', 1) AS INTEGER) AS chain,
       CAST(max(width) AS INTEGER) AS n_columns,
       CAST(count(*) FILTER (WHERE is_draw) AS INTEGER) AS n_draws,
       CAST(count(*) FILTER (WHERE is_draw AND n_cells <> width) AS INTEGER) AS n_bad,
       CAST(coalesce(sum(len(list_filter(string_split(line, ','), lambda x: trim(x) = 'nan'))) FILTER (WHERE is_draw AND n_cells = width), 0) AS BIGINT) AS n_nan
FROM lines GROUP BY path
"""


def check_chain_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain file: header width, draws, malformed lines and 'nan' cells."""
    return chains.check_chain_files(_lines(spark, tables_dir))


NONFINITE_DRAWS_SQL = DRAWS_SQL + """
SELECT thg_category, stem, name, count(*) AS draws,
       count(*) FILTER (WHERE isnan(value)) AS nan_draws,
       count(*) FILTER (WHERE isinf(value)) AS inf_draws
FROM draws GROUP BY thg_category, stem, name
HAVING count(*) FILTER (WHERE isnan(value) OR isinf(value)) > 0
"""


def nonfinite_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters with NaN or infinite draws, which the summaries skip."""
    return diag.nonfinite_draws(_draws(spark, tables_dir))


CHAIN_RHAT_SQL = DRAWS_SQL + """
, per_chain AS (
  SELECT thg_category, stem, name, chain, count(*) AS n, avg(value) AS m, var_samp(value) AS v,
         bool_or(value IS NULL OR isnan(value) OR isinf(value)) AS bad
  FROM draws GROUP BY ALL
),
per_name AS (
  SELECT thg_category, stem, name, count(*) AS chains, min(n) AS n_min, max(n) AS n_max,
         avg(v) AS w, var_samp(m) AS var_means, bool_or(bad) AS bad
  FROM per_chain GROUP BY ALL
)
SELECT thg_category, stem, name, CAST(chains AS INTEGER) AS chains,
       CASE WHEN chains >= 2 AND n_min = n_max AND n_min >= 2 AND w <> 0 AND NOT bad
            THEN sqrt(((n_min - 1) / n_min * w + var_means) / w) END AS rhat
FROM per_name
"""


def chain_rhat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Potential scale reduction of every parameter across a fit's chains."""
    return diag.chain_rhat(_draws(spark, tables_dir))


# ---------------------------------------------------------------------------
# Matching draws to inputs

PAIR_DRAWS_WITH_INPUTS_SQL = DRAWS_SQL + "SELECT * FROM paired"


def pair_draws_with_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws with the brand id of their model input; a fit without an input
    file fails the job, naming it."""
    return _paired(spark, tables_dir)


BRAND_PARAMETERS_SQL = DRAWS_SQL + "SELECT * FROM brand_rows"


def brand_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched draws of brand-level parameters."""
    return sm.brand_parameters(_paired(spark, tables_dir))


UPC_PARAMETERS_SQL = DRAWS_SQL + "SELECT * FROM upc_rows"


def upc_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched draws of per-product parameters, split into base and index."""
    return sm.upc_parameters(_paired(spark, tables_dir))


RESOLVE_UPC_IDS_SQL = DRAWS_SQL + "SELECT * FROM resolved"


def resolve_upc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product draws with the product code from the fit's index."""
    return _resolved(spark, tables_dir)


# ---------------------------------------------------------------------------
# Summaries

SUMMARIZE_BRANDS_SQL = DRAWS_SQL + "SELECT * FROM brand_summary"


def _summaries(spark, tables_dir, exact: bool = True) -> DataFrame:
    return sm.summarize_lines(_lines(spark, tables_dir), mi.parse_model_inputs(_files(spark, tables_dir)), LOW_Q, HIGH_Q, exact)


def summarize_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th percentile, mean and 90th percentile of every brand parameter."""
    return sm.level_of(_summaries(spark, tables_dir), "brand", "brand_id")


SUMMARIZE_UPCS_SQL = DRAWS_SQL + "SELECT * FROM upc_summary"


def summarize_upcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th percentile, mean and 90th percentile of every product parameter."""
    return sm.level_of(_summaries(spark, tables_dir), "upc", "upc_id")


SUMMARIZE_POSTERIORS_SQL = DRAWS_SQL + """
SELECT 'brand' AS level, thg_category, brand_id AS entity_id, parameter, low, mean, high FROM brand_summary
UNION ALL
SELECT 'upc', thg_category, upc_id, parameter, low, mean, high FROM upc_summary
"""


def summarize_posteriors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand and product summaries in one long table keyed by level, from a
    single pass over the draws."""
    return _summaries(spark, tables_dir).drop("n_draws")


def approx_posterior_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posterior summaries with quantiles from a mergeable sketch, for
    draw volumes where buffering every draw of a parameter is too costly."""
    return _summaries(spark, tables_dir, exact=False).drop("n_draws")


SUMMARIZE_DRAW_FOLDER_SQL = DRAWS_SQL + """
, chain_names AS (
  SELECT DISTINCT thg_category, stem, chain, name, position FROM (
    SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS thg_category, regexp_extract(path, '([^/]*)_[0-9]+\\.csv$', 1) AS stem,
           CAST(regexp_extract(path, '_([0-9]+)\\.csv$', 1) AS INTEGER) AS chain,
           trim(unnest(string_split(header, ','))) AS name, generate_subscripts(string_split(header, ','), 1) AS position
    FROM headers)
),
levels AS (
  SELECT 'brand' AS level, thg_category, name AS parameter, stem, chain, position FROM chain_names WHERE starts_with(name, 'brand')
  UNION ALL
  SELECT 'upc', thg_category, regexp_extract(name, '^([^.]*)\\.[0-9]+$', 1), stem, chain, position
  FROM chain_names WHERE starts_with(name, 'upc') AND regexp_matches(name, '^[^.]*\\.0*[1-9][0-9]*$')
),
all_summaries AS (
  SELECT 'brand' AS level, thg_category, brand_id AS entity_id, parameter, low, mean, high FROM brand_summary
  UNION ALL
  SELECT 'upc', thg_category, upc_id, parameter, low, mean, high FROM upc_summary
),
placed AS (
  SELECT level, thg_category, parameter, row_number() OVER (PARTITION BY level, thg_category ORDER BY first) AS place
  FROM (SELECT level, thg_category, parameter, min({'s': encode(stem), 'c': chain, 'p': position}) AS first FROM levels GROUP BY ALL)
  SEMI JOIN all_summaries USING (level, thg_category, parameter)
),
grid AS (
  SELECT e.level, e.thg_category, e.entity_id, p.parameter, p.place
  FROM (SELECT DISTINCT level, thg_category, entity_id FROM all_summaries) e JOIN placed p USING (level, thg_category)
)
SELECT thg_category || '_' || level || 's.csv' AS file, entity_id, parameter || '_' || stat AS field,
       CAST(3 * (place - 1) + nr AS INTEGER) AS position, CASE nr WHEN 1 THEN low WHEN 2 THEN mean ELSE high END AS value
FROM grid LEFT JOIN all_summaries USING (level, thg_category, entity_id, parameter)
CROSS JOIN (VALUES (1, 'low'), (2, 'mean'), (3, 'high')) stats(nr, stat)
"""


def summarize_draw_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A folder of pooled sampler output summarized into CSV tables, a brand and a product table per category.

    Each fit's chains are pooled into one CSV file beside its model input, in a new folder under
    the shared work folder; the tables are computed from that folder alone and read back."""
    base = scratch_path(spark, "draw-folder")
    write_line_files(chains.pooled_csv_lines(_lines(spark, tables_dir)), f"{base}/fits")
    own_path = F.concat_ws("/", F.regexp_extract("path", "([^/]*)/[^/]*$", 1), F.regexp_extract("path", "([^/]*)$", 1))
    write_text_files(_files(spark, tables_dir).withColumn("path", own_path), f"{base}/fits")
    summarize_folder(spark, f"{base}/fits", f"{base}/summaries", LOW_Q, HIGH_Q)
    return sm.read_summary_lines(chains.read_chain_files(spark, f"{base}/summaries"))


CREDIBLE_GROWTH_BRANDS_SQL = DRAWS_SQL + """
SELECT s.thg_category, s.brand_id, b.brandhigh, s.low, s.mean, s.high,
       CAST(row_number() OVER (PARTITION BY s.thg_category ORDER BY s.mean DESC, s.brand_id) AS INTEGER) AS rank
FROM brand_summary s LEFT JOIN brand_table b ON s.brand_id = b.brand_id
WHERE s.parameter = 'brand_growth' AND s.low > 0
"""


def credible_growth_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands whose growth is credibly positive, ranked within category."""
    return diag.credible_growth_brands(summarize_brands(spark, tables_dir), read_table(spark, tables_dir, "brand_table"))


UPC_REPORT_SQL = DRAWS_SQL + """
SELECT s.thg_category, s.upc_id, s.parameter, s.low, s.mean, s.high, u.upc_desc, u.brand_id, b.brandhigh
FROM upc_summary s
LEFT JOIN upc_table u ON s.upc_id = u.upc_id
LEFT JOIN brand_table b ON u.brand_id = b.brand_id
"""


def upc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product summaries with product and brand attributes."""
    return diag.upc_report(
        summarize_upcs(spark, tables_dir), read_table(spark, tables_dir, "upc_table"), read_table(spark, tables_dir, "brand_table")
    )


def _positions(spark, tables_dir) -> DataFrame:
    return chains.header_positions(_lines(spark, tables_dir))


def brand_summary_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand table of the summarize stage: brand id, category, then
    <parameter>_low, _mean, _high per brand parameter in header order,
    aligned by name and NULL where a fit lacks the parameter."""
    params = sm.ordered_parameters(sm.parameter_order(_positions(spark, tables_dir), "brand"))
    return sm.widen_summary(summarize_brands(spark, tables_dir), "brand_id", params)


def upc_summary_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table of the summarize stage, in the same wide layout."""
    params = sm.ordered_parameters(sm.parameter_order(_positions(spark, tables_dir), "upc"))
    return sm.widen_summary(summarize_upcs(spark, tables_dir), "upc_id", params)


FIT_CONVERGENCE_SQL = CHAIN_RHAT_SQL.replace(
    "SELECT thg_category, stem, name, CAST(chains AS INTEGER) AS chains,",
    ", rhats AS (SELECT thg_category, stem, name, CAST(chains AS INTEGER) AS chains,",
).rstrip() + """)
SELECT thg_category, stem, CAST(count(*) AS INTEGER) AS parameters, CAST(count(rhat) AS INTEGER) AS with_rhat,
       max(rhat) AS max_rhat,
       CASE WHEN count(rhat) = 0 THEN NULL ELSE count(*) FILTER (WHERE rhat > 1.1) / count(rhat) END AS share_above
FROM rhats GROUP BY thg_category, stem
"""


def fit_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fit, the worst R-hat and the share of parameters above 1.1."""
    return diag.fit_convergence(chain_rhat(spark, tables_dir))


def effective_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How precise each posterior mean is: the independent draws behind it and its standard error."""
    return diag.effective_draws(_draws(spark, tables_dir))
