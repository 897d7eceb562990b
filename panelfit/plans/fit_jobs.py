"""Fit-stage jobs: stored model inputs, work lists, chain run events, fitting.

Each job takes ``(spark, tables_dir)`` and reads the tables it needs from
the folder (``model_input_files``, ``work_list``, ``chain_events``, and for
the comparison of inputs also the sales tables).  ``*_SQL`` constants state
the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.functions.names import path_parts as _path_parts
from panelfit.models import checksum_model, stumbling_model
from panelfit.operators import fitting as fit
from panelfit.operators import runs
from panelfit.operators.inputs import largest_inputs
from panelfit.operators.inputs import upc_index as _upc_index
from panelfit.plans.prepare_jobs import prepare_fit_inputs
from panelfit.plans.summary_jobs import DRAWS_SQL
from panelfit.plans.study import FIRST_SEED, MAX_ATTEMPTS, N_CHAINS
from panelfit.schemas import MODEL_INPUT_FIELDS
from panelfit.session import cut_lineage, scratch_path
from panelfit.sources import model_inputs as mi
from panelfit.sources.tables import read_table
from panelfit.sources.worklist import read_work_list as _read_work_list


def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "model_input_files")


def _kept_entries(spark, tables_dir):
    return _read_work_list(read_table(spark, tables_dir, "work_list"))


def _events(spark, tables_dir):
    return read_table(spark, tables_dir, "chain_events")


# ---------------------------------------------------------------------------
# Stored model inputs


def parse_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored R-dump model input as one typed row."""
    return mi.parse_model_inputs(_files(spark, tables_dir))


def check_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistency checks of every stored model input before fitting."""
    return mi.check_model_inputs(_files(spark, tables_dir))


UPC_INDEX_SQL = DRAWS_SQL + "SELECT thg_category, stem, brand_id, idx, upc_id FROM upc_idx"


def upc_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored input, its products numbered by first appearance."""
    return _upc_index(parse_model_inputs(spark, tables_dir))


LARGEST_FITS_SQL = r"""
WITH sized AS (
  SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS thg_category,
         regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.R$', '') AS stem,
         CAST(TRY_CAST(regexp_extract(content, '(?s)(?:^|[^A-Za-z0-9_.])N_upc\s*<-\s*(?:c\s*\()?\s*([^,)\s]+)', 1) AS DOUBLE) AS INTEGER) AS N_upc,
         CAST(TRY_CAST(regexp_extract(content, '(?s)(?:^|[^A-Za-z0-9_.])N_obs\s*<-\s*(?:c\s*\()?\s*([^,)\s]+)', 1) AS DOUBLE) AS INTEGER) AS N_obs
  FROM model_input_files
)
SELECT CAST(rank AS INTEGER) AS rank, path, thg_category, stem, N_upc, N_obs FROM (
  SELECT *, row_number() OVER (ORDER BY N_obs DESC NULLS LAST, path) AS rank FROM sized
) WHERE rank <= 20
"""


def largest_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest stored inputs by observation count."""
    return largest_inputs(parse_model_inputs(spark, tables_dir), 20)


def changed_fit_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly prepared inputs against the stored files, matched on
    (category, stem): new, removed, changed (any of the thirteen fields
    differs, vectors element by element) or same."""
    current = prepare_fit_inputs(spark, tables_dir).withColumn(
        "brand_ids", F.array_repeat(F.col("brand_id"), F.col("N_obs"))
    )
    stored = mi.parse_model_inputs(_files(spark, tables_dir), keep_brand_vector=True)
    fields = [("brand_ids" if f == "brand_id" else f) for f in MODEL_INPUT_FIELDS]
    cur = current.select("thg_category", "stem", F.struct(*fields).alias("_cur"), F.lit(True).alias("_in_cur"))
    old = stored.select("thg_category", "stem", F.struct(*fields).alias("_old"), F.lit(True).alias("_in_old"))
    both = cur.join(old, ["thg_category", "stem"], "full_outer")
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("new"))
        .when(F.col("_in_cur").isNull(), F.lit("removed"))
        .when(F.col("_cur").eqNullSafe(F.col("_old")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("thg_category", "stem", status.alias("status"))


# ---------------------------------------------------------------------------
# Work lists

KEPT_ENTRIES_SQL = "SELECT list_name, line_no, line AS path FROM work_list WHERE octet_length(encode(line)) > 2"

READ_WORK_LIST_SQL = KEPT_ENTRIES_SQL


def read_work_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-list entries with spurious short lines dropped."""
    return _kept_entries(spark, tables_dir)


PATH_PARTS_SQL = f"""
WITH paths AS (
  SELECT path FROM model_input_files UNION SELECT path FROM ({KEPT_ENTRIES_SQL})
),
split AS (
  SELECT path,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS dir,
         regexp_extract(path, '([^/]*)$', 1) AS file
  FROM paths
)
SELECT path, dir, file,
       CASE WHEN strpos(file, '.') > 0 THEN regexp_extract(file, '^(.*)\\.[^.]*$', 1) ELSE file END AS stem,
       regexp_extract(dir, '([^/]*)$', 1) AS thg_category,
       dir || '/' || (CASE WHEN strpos(file, '.') > 0 THEN regexp_extract(file, '^(.*)\\.[^.]*$', 1) ELSE file END) || '.csv' AS draws_path
FROM split
"""


def path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder, file, stem, category and sibling draws path of every distinct
    input and work-list path."""
    paths = _files(spark, tables_dir).select("path").unionByName(_kept_entries(spark, tables_dir).select("path")).distinct()
    parts = _path_parts(F.col("path"))
    return paths.select("path", *[parts[k].alias(k) for k in ("dir", "file", "stem", "thg_category", "draws_path")])


_KEYED_SQL = f"""
WITH pp AS ({PATH_PARTS_SQL}),
inputs AS (SELECT m.path, p.thg_category, p.stem FROM model_input_files m JOIN pp p ON m.path = p.path),
entries AS (SELECT k.list_name, k.line_no, k.path, p.thg_category, p.stem FROM ({KEPT_ENTRIES_SQL}) k JOIN pp p ON k.path = p.path)
"""

SELECT_ASSIGNED_SQL = _KEYED_SQL + """
SELECT path, thg_category, stem FROM inputs i
WHERE EXISTS (SELECT 1 FROM entries e WHERE e.thg_category = i.thg_category AND e.stem = i.stem)
"""


def select_assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input files named by some work list."""
    return fit.select_assigned(_files(spark, tables_dir), _kept_entries(spark, tables_dir))


UNASSIGNED_ENTRIES_SQL = _KEYED_SQL + """
SELECT list_name, line_no, path FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM inputs i WHERE e.thg_category = i.thg_category AND e.stem = i.stem)
"""


def unassigned_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-list entries that name no existing model input file."""
    return fit.unassigned_entries(_files(spark, tables_dir), _kept_entries(spark, tables_dir))


EXPAND_CHAINS_SQL = f"""
WITH a AS ({SELECT_ASSIGNED_SQL})
SELECT path, thg_category, stem, CAST(c.chain AS INTEGER) AS chain, 1 AS attempt, CAST(561 AS BIGINT) AS seed
FROM a, range(1, 9) AS c(chain)
"""


def expand_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assigned fit with its eight chains and the first attempt's seed."""
    return fit.expand_chains(select_assigned(spark, tables_dir), N_CHAINS, FIRST_SEED)


WORK_LIST_COVERAGE_SQL = _KEYED_SQL.replace(
    "entries AS (SELECT k.list_name, k.line_no, k.path, p.thg_category, p.stem FROM (" + KEPT_ENTRIES_SQL + ") k JOIN pp p ON k.path = p.path)",
    "entries AS (SELECT k.list_name, k.line_no, k.path, p.thg_category, p.stem FROM (" + KEPT_ENTRIES_SQL + ") k JOIN pp p ON k.path = p.path),\n"
    "firsts AS (SELECT list_name, path, min(line_no) AS first_no FROM entries GROUP BY ALL)",
) + """
SELECT w.list_name,
       CAST(count(*) AS INTEGER) AS lines,
       CAST(count(e.line_no) AS INTEGER) AS kept,
       CAST(count(e.line_no) FILTER (WHERE EXISTS (SELECT 1 FROM inputs i WHERE i.thg_category = e.thg_category AND i.stem = e.stem)) AS INTEGER) AS assigned,
       CAST(count(e.line_no) FILTER (WHERE NOT EXISTS (SELECT 1 FROM inputs i WHERE i.thg_category = e.thg_category AND i.stem = e.stem)) AS INTEGER) AS dead,
       CAST(count(e.line_no) FILTER (WHERE e.line_no > f.first_no) AS INTEGER) AS repeated
FROM work_list w
LEFT JOIN entries e ON w.list_name = e.list_name AND w.line_no = e.line_no
LEFT JOIN firsts f ON e.list_name = f.list_name AND e.path = f.path
GROUP BY w.list_name
"""


def work_list_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work list: lines, kept, assigned, dead and repeated entries."""
    return fit.work_list_coverage(_files(spark, tables_dir), read_table(spark, tables_dir, "work_list"))


# ---------------------------------------------------------------------------
# Chain run events

RUN_REPORT_SQL = """
WITH chains AS (
  SELECT fit_path, attempt, chain, max(seed) AS seed,
         min(event_time) FILTER (WHERE event = 'started') AS started_at,
         min(event_time) FILTER (WHERE event = 'finished') AS finished_at,
         bool_or(event = 'failed') AS has_failed,
         bool_or(event = 'killed') AS has_killed
  FROM chain_events GROUP BY fit_path, attempt, chain
),
attempts AS (
  SELECT fit_path, attempt, max(seed) AS seed,
         count(started_at) AS started, count(finished_at) AS finished,
         count(*) FILTER (WHERE has_failed) AS failed, count(*) FILTER (WHERE has_killed) AS killed,
         count(*) FILTER (WHERE finished_at IS NOT NULL AND chain BETWEEN 1 AND 8) AS finished_1_8,
         min(started_at) AS start_at,
         list_sort(list(finished_at) FILTER (WHERE finished_at IS NOT NULL)) AS finishes
  FROM chains GROUP BY fit_path, attempt
),
report AS (
  SELECT fit_path, attempt, seed, CAST(started AS INTEGER) AS started, CAST(finished AS INTEGER) AS finished,
         CAST(failed AS INTEGER) AS failed, CAST(killed AS INTEGER) AS killed,
         CASE WHEN len(finishes) >= 4 THEN (epoch_us(finishes[4]) - epoch_us(start_at)) / 1e6 END AS half_seconds,
         CASE WHEN finished_1_8 = 8 AND failed = 0 AND killed = 0
              THEN (epoch_us(finishes[len(finishes)]) - epoch_us(start_at)) / 1e6 END AS all_seconds,
         (finished_1_8 = 8 AND failed = 0 AND killed = 0) AS complete
  FROM attempts
),
outcomes AS (
  SELECT fit_path, count(DISTINCT attempt) AS attempts, max(attempt) AS last_attempt,
         min(attempt) FILTER (WHERE complete) AS kept_attempt,
         arg_min(seed, attempt) FILTER (WHERE complete) AS kept_seed
  FROM report GROUP BY fit_path
)
"""

FIT_RUN_REPORT_SQL = RUN_REPORT_SQL + "SELECT * FROM report"


def fit_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fit attempt: chains started, finished, failed and killed, time to
    half and to all finished, and whether the attempt is complete."""
    return runs.fit_run_report(_events(spark, tables_dir), N_CHAINS)


def run_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run report's durations as H:MM:SS.ss text."""
    return runs.run_report_text(fit_run_report(spark, tables_dir))


FINAL_ATTEMPT_PER_FIT_SQL = RUN_REPORT_SQL + """
SELECT fit_path, CAST(attempts AS INTEGER) AS attempts, CAST(kept_attempt AS INTEGER) AS kept_attempt,
       CAST(kept_seed AS BIGINT) AS kept_seed,
       CASE WHEN kept_attempt IS NULL THEN 'incomplete' ELSE 'complete' END AS status
FROM outcomes
"""


def final_attempt_per_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fit: the attempt whose chains are kept, or 'incomplete'."""
    return runs.final_attempt_per_fit(_events(spark, tables_dir), N_CHAINS)


REFIT_INCOMPLETE_SQL = RUN_REPORT_SQL + """
SELECT fit_path, CAST(last_attempt + 1 AS INTEGER) AS next_attempt
FROM outcomes WHERE kept_attempt IS NULL AND last_attempt < 3
"""


def refit_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits with no complete attempt that may be tried again."""
    return runs.refit_incomplete(_events(spark, tables_dir), MAX_ATTEMPTS, N_CHAINS)


RESUME_FITTING_SQL = RUN_REPORT_SQL.replace("WITH chains AS", f"WITH assigned AS ({SELECT_ASSIGNED_SQL}),\nchains AS", 1) + """
SELECT a.path, CAST(coalesce(o.last_attempt, 0) + 1 AS INTEGER) AS next_attempt
FROM assigned a LEFT JOIN outcomes o ON a.path = o.fit_path
WHERE o.kept_attempt IS NULL AND coalesce(o.last_attempt, 0) < 3
"""


def resume_fitting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned inputs that still need fitting and the attempt each starts at."""
    return runs.resume_fitting(select_assigned(spark, tables_dir), _events(spark, tables_dir), MAX_ATTEMPTS, N_CHAINS)


# ---------------------------------------------------------------------------
# Fitting


def fit_groups(spark: SparkSession, tables_dir: str, num_samples: int = 25) -> DataFrame:
    """Run the deterministic checksum model over every assigned input and
    chain (8 chains x 25 draws, seed 561) and return the pooled long draws.
    Checks the whole fitting path - task layout, flattening of vector
    parameters, status rows - against values computable by hand."""
    files = _files(spark, tables_dir)
    assigned = select_assigned(spark, tables_dir)
    inputs = mi.parse_model_inputs(files.join(assigned.select("path"), "path", "left_semi"))
    result = fit.fit_groups(inputs, checksum_model, n_chains=N_CHAINS, num_samples=num_samples, num_warmup=0, seed=FIRST_SEED)
    return fit.draws_of(result).select("thg_category", "stem", "chain", "draw", "name", "value")


def fit_with_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit every assigned input on eight chains, all anew on a new seed when one
    fails, and report per file the attempts made and the draws kept.

    A rehearsal of restarts with a model that stumbles on purpose.  Each file is
    a fit of its own, even where two are of one brand.  Chain runs and the
    draws of complete attempts are stored in a new folder under the shared work folder."""
    files = _files(spark, tables_dir)
    assigned = files.join(select_assigned(spark, tables_dir).select("path"), "path", "left_semi")
    # Parsing takes long for few bytes, so the files are dealt to all cores, not by size.
    inputs = mi.parse_model_inputs(assigned.repartition(spark.sparkContext.defaultParallelism * 4, "path"))
    # Stored, as every attempt reads them: the files are parsed once.
    by_file = cut_lineage(inputs.withColumn("stem", F.col("path")).withColumn("thg_category", F.coalesce("thg_category", F.lit(""))))
    draws, chain_runs = fit.fit_with_retries(
        by_file, stumbling_model, max_attempts=MAX_ATTEMPTS, n_chains=N_CHAINS, seed=FIRST_SEED, num_samples=25, num_warmup=0
    )
    base = scratch_path(spark, "fits-with-retries")
    draws.write.parquet(f"{base}/draws")
    chain_runs.write.parquet(f"{base}/runs")
    kept = spark.read.parquet(f"{base}/draws").groupBy("stem").agg(F.count(F.lit(1)).alias("draws"), F.avg("value").alias("value"))
    made = spark.read.parquet(f"{base}/runs").groupBy("stem").agg(F.max("attempt").alias("attempts"))
    status = F.when(F.col("draws").isNull(), "incomplete").otherwise("complete")
    return made.join(kept, "stem", "left").select(
        F.col("stem").alias("path"), "attempts", status.alias("status"), F.coalesce("draws", F.lit(0)).cast("long").alias("draws"), "value"
    )
