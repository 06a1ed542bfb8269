"""Reading input tables and locating the shared storage the jobs write to.

Jobs read Parquet tables from a data folder given as an argument.  Built
tables, landings, reports and stream checkpoints are written below a
warehouse folder.  Unless the caller passes one, it lives in the shared
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
can reach it and a lost executor never takes written data with it.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


# Version of the stored-table layout.  State written by a different layout
# is never read back: a new layout starts from a clean folder.
LAYOUT_VERSION = "layout-2"


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` of a data folder lies: a Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def ensure_utc(spark: SparkSession) -> None:
    """Dates, hours and weekdays of payments are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local folder would not
    survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass a warehouse path explicitly")
    return path.rstrip("/")


def warehouse_for(spark: SparkSession, data_dir: str, job: str,
                  warehouse: str | None = None) -> str:
    """Folder for one job's stored tables over one input data folder.

    The folder is derived from the input location, so a rerun over the same
    input finds the tables of the previous run (jobs are idempotent), while
    different inputs never share stored state.
    """
    root = warehouse or f"{shared_dir(spark)}/paylake/{LAYOUT_VERSION}"
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{tag}/{job}"


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def has_parquet_data(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path`` and holds at least one row."""
    df = try_read_parquet(spark, path)
    return df is not None and len(df.limit(1).take(1)) > 0


def materialize(df: DataFrame) -> DataFrame:
    """Cut a DataFrame's lineage: store its rows as Parquet in the shared folder and read them back.

    Every call writes to a new folder.  The files survive the loss of any
    executor, and take a fraction of the space of a checkpoint's rows.
    """
    path = f"{shared_dir(df.sparkSession)}/paylake/steps/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
