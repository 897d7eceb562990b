"""Session helpers: a recommended local session and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is read from the
session; only a local session without one gets a fresh private folder, as in
tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "panelfit") -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Returns ``spark.checkpoint.dir`` (or the context's checkpoint folder) when
    the cluster sets one.  A local session without one gets a new private
    folder; a cluster session without one is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="panelfit-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it.

    Used where a plan reads one intermediate result several times and that
    result must be identical each time (for instance positions derived from
    partition layout), and where a long plan would otherwise be recomputed
    after an executor loss.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package_code() -> None:
    """Pickle this package's functions by value in tasks that run Python on
    executors (the model runner, the named-file writer), so executors need
    only PySpark and the libraries the code imports, not this package."""
    import panelfit
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(panelfit)
