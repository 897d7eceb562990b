"""R-dump text as Column expressions.

A model input file is a list of assignments ``name <- value`` where value is
``c(v1, ..., vn)`` or a bare scalar; white space and line breaks may appear
between any tokens, missing values are ``NA`` and numbers may use e notation.
Parsing and rendering are plain string expressions evaluated inside the scan,
so thousands of files are handled by ordinary Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.schemas import MODEL_INPUT_FIELDS, MODEL_INPUT_TYPES


def _assignment_pattern(name: str) -> str:
    # The name must not be the tail of a longer identifier (t vs. time_since_start).
    return r"(?s)(?:^|[^A-Za-z0-9_.])" + name + r"\s*<-\s*(c\s*\([^()]*\)|[^\s]+)"


def field_text(content, name: str) -> Column:
    """Raw value text of ``name`` ('' when the field is absent)."""
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_extract(c, _assignment_pattern(name), 1)


def _elements(value_text: Column) -> Column:
    inner = F.when(
        value_text.startswith("c"), F.regexp_extract(value_text, r"(?s)^c\s*\((.*)\)$", 1)
    ).otherwise(value_text)
    inner = F.trim(F.regexp_replace(inner, r"\s+", " "))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"\s*,\s*"))


def _typed(x: Column, dtype: T.DataType) -> Column:
    x = F.trim(x)
    if isinstance(dtype, T.DoubleType):
        val = x.try_cast("double")
    else:
        target = "bigint" if isinstance(dtype, T.LongType) else "int"
        val = F.coalesce(x.try_cast(target), x.try_cast("double").try_cast(target))
    return F.when(x == "NA", F.lit(None).cast(dtype)).otherwise(val.cast(dtype))


def parse_field(content, name: str) -> Column:
    """Typed array of one field; NULL when the field is absent."""
    text = field_text(content, name)
    dtype = MODEL_INPUT_TYPES[name]
    arr = F.transform(_elements(text), lambda x: _typed(x, dtype))
    return F.when(text != "", arr)


def parse_fields(content) -> dict:
    """All thirteen fields as typed arrays, keyed by field name."""
    return {name: parse_field(content, name) for name in MODEL_INPUT_FIELDS}


def _render_vector(name: str, arr: Column) -> Column:
    items = F.array_join(F.transform(arr, lambda x: x.cast("string")), ", ", "NA")
    return F.concat(F.lit(f"{name} <- c("), items, F.lit(")"))


def _render_scalar(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name} <- "), F.coalesce(value.cast("string"), F.lit("NA")))


def render_model_input(fields: dict) -> Column:
    """R-dump text of one model input.

    ``fields`` maps each of the thirteen names to a Column: arrays for
    vectors, plain values for ``N_upc`` and ``N_obs``.  Vectors are written as
    ``c(...)`` even at length one, NULL as ``NA``; doubles keep their shortest
    round-trip text, so parsing gives back exactly the same values.
    """
    lines = []
    for name in MODEL_INPUT_FIELDS:
        col = fields[name]
        lines.append(_render_scalar(name, col) if name in ("N_upc", "N_obs") else _render_vector(name, col))
    return F.concat(F.concat_ws("\n", *lines), F.lit("\n"))
