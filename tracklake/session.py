"""Session helpers: the shared work folder and table access.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: that folder is shared by every
executor and survives executor loss, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_BATCH_BOUND = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be configured; a local session without one
    gets a fresh folder of its own, so single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklake-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/tracklake/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: lost executors cost no recomputation of earlier steps,
    and several readers see the same rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Let rows go to Python in batches of about 2 MB from now on, unless the session has a bound of its own.

    A task and its Python worker hold several copies of a batch. Whole texts fill
    batches of Spark's usual bound, 64 MB, which takes hundreds of megabytes an executor.
    """
    if _BATCH_BOUND not in spark.conf.getAll:
        spark.conf.set(_BATCH_BOUND, "2m")


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(folder, name))
