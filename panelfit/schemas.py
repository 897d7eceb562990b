"""Fixed schemas, the fit key and the eligibility rules.

Source tables are read with these schemas: required columns must exist (a
missing one is an error, not a silent NULL column) and are cast to the
declared types.  Extra panel columns flow through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A fit is one (final category, brand) group of the cleaned panel.
FIT = ("thg_category", "brand_id")

OBS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("upc_id", T.LongType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("dollars", T.DoubleType()),
        T.StructField("units", T.DoubleType()),
        T.StructField("acv", T.DoubleType()),
        T.StructField("avgunitprice", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

UPC_SCHEMA = T.StructType(
    [
        T.StructField("upc_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("thg_category", T.StringType()),
        T.StructField("upc_desc", T.StringType()),
    ]
)

BRAND_SCHEMA = T.StructType(
    [
        T.StructField("brand_id", T.LongType()),
        T.StructField("brandhigh", T.StringType()),
    ]
)

MODEL_INPUT_FILES_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("content", T.StringType())]
)

CHAIN_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CHAIN_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("fit_path", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("detail", T.StringType()),
    ]
)

WORK_LIST_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

OBS_STORES_SCHEMA = T.StructType([T.StructField("obs_id", T.LongType()), T.StructField("store_id", T.LongType())])

#: Table name -> schema of every source the library reads.
TABLE_SCHEMAS = {
    "obs_table": OBS_SCHEMA,
    "obs_stores": OBS_STORES_SCHEMA,
    "upc_table": UPC_SCHEMA,
    "brand_table": BRAND_SCHEMA,
    "model_input_files": MODEL_INPUT_FILES_SCHEMA,
    "chain_output_lines": CHAIN_LINES_SCHEMA,
    "chain_events": CHAIN_EVENTS_SCHEMA,
    "work_list": WORK_LIST_SCHEMA,
}

#: Columns of the denormalized sales panel, in order.
PANEL_COLUMNS = [f.name for f in OBS_SCHEMA.fields] + [
    "brand_id",
    "thg_category",
    "upc_desc",
    "brandhigh",
]

#: The thirteen fields of a model input, in the order they are written.
MODEL_INPUT_FIELDS = (
    "t",
    "time_since_start",
    "dollars",
    "units",
    "acv",
    "obs_id",
    "upc_id",
    "brand_id",
    "avgunitprice",
    "upc_in_brand",
    "N_upc",
    "N_obs",
    "obs_per_upc",
)

#: Element type of each model input field.  Scalars are N_upc and N_obs.
MODEL_INPUT_TYPES = {
    "t": T.IntegerType(),
    "time_since_start": T.IntegerType(),
    "upc_in_brand": T.IntegerType(),
    "obs_per_upc": T.IntegerType(),
    "N_upc": T.IntegerType(),
    "N_obs": T.IntegerType(),
    "obs_id": T.LongType(),
    "upc_id": T.LongType(),
    "brand_id": T.LongType(),
    "dollars": T.DoubleType(),
    "units": T.DoubleType(),
    "acv": T.DoubleType(),
    "avgunitprice": T.DoubleType(),
}

#: The ten vectors of length N_obs (brand_id included).
OBS_VECTOR_FIELDS = (
    "t",
    "time_since_start",
    "dollars",
    "units",
    "acv",
    "obs_id",
    "upc_id",
    "brand_id",
    "avgunitprice",
    "upc_in_brand",
)

#: Long-form draw columns produced by the chain readers.
DRAW_COLUMNS = ["thg_category", "stem", "chain", "draw", "name", "value"]


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise ``ValueError`` naming every required column ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Check the required columns of ``schema`` and cast them to its types.

    Required columns come first, in schema order; any extra columns follow
    unchanged, so a wider source still flows through.
    """
    require_columns(df, schema.fieldNames(), what)
    required = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*required, *extra)


@dataclass(frozen=True)
class Rules:
    """Eligibility rules of the prepare stage.

    Thresholds are strict (``>``) except ``min_periods`` and the evaluation
    window, which are inclusive.  ``category_regroup`` is an ordered sequence
    of (source, target) pairs applied one after another, so rules cascade.
    """

    categories: tuple[str, ...] | None  # None: every named category
    eval_period_start: int
    eval_period_end: int
    category_regroup: tuple[tuple[str, str], ...] = ()
    min_obs_dollars: float = 0.0
    min_obs_units: float = 0.0
    min_acv: float = 0.0
    min_upc_dollars: float = 0.0
    min_upc_units: float = 0.0
    min_periods: int = 0
    min_brand_dollars_in_period: float = 0.0
    excluded_brands: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self):
        if self.eval_period_start is None or self.eval_period_end is None:
            raise ValueError("both ends of the evaluation window are required")
        object.__setattr__(self, "categories", None if self.categories is None else tuple(self.categories))
        object.__setattr__(self, "excluded_brands", tuple(self.excluded_brands))
        regroup = self.category_regroup
        if isinstance(regroup, dict):
            regroup = tuple(regroup.items())
        object.__setattr__(self, "category_regroup", tuple(tuple(p) for p in regroup))
