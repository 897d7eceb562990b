"""What the Arrow-batched operators share: running a function over batches on
the executors, cutting long batches, and state that outlives one task."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelfit.session import ship_package_code

#: A word: a run of anything but ASCII white space.  ``bytes.split()`` cuts UTF-8 text into the same words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package's code shipped to the executors."""
    ship_package_code()
    return df.mapInArrow(function, schema)


def worker_state(name: str, make: Callable[[], Any]) -> Any:
    """An object kept for the life of a Python worker.

    Workers run many tasks, but task code arrives by value and so has fresh
    module variables each time; a module of its own keeps what is costly to
    build again."""
    home = sys.modules.setdefault("panelfit_worker_state", types.ModuleType("panelfit_worker_state"))
    if not hasattr(home, name):
        setattr(home, name, make())
    return getattr(home, name)


def runs_of(items: list, size: Callable[[Any], int], most: int) -> Iterator[tuple[int, int]]:
    """Cut ``items`` into consecutive slices whose sizes sum to about ``most``;
    an item larger than that is a slice of its own."""
    start = total = 0
    for i, item in enumerate(items):
        n = size(item)
        if total and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(items):
        yield start, len(items)


def beside(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """``df`` as the side of a join that goes to every task if it is small, as it is otherwise.

    For tables of short rows, such as one per source; they are counted, so they should be cheap to compute."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
