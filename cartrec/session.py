"""Where jobs keep the files they write, and small plan helpers.

Jobs that store tables, exports, models or streaming progress write below one
shared folder: the session setting ``cartrec.work.dir`` if present, otherwise
the cluster's ``spark.checkpoint.dir``, otherwise, in local mode only, the
catalogue's warehouse folder.  Every run takes a fresh sub-folder so that concurrent runs never
collide and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

WORK_DIR_SETTING = "cartrec.work.dir"

# Largest number of rows a join side may hold to be broadcast.  A catalogue
# day of a few million variants stays well inside executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder below which jobs write."""
    root = spark.conf.get(WORK_DIR_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {WORK_DIR_SETTING} or spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir") + "/cartrec-work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A path that no earlier run used, below the shared work folder."""
    return f"{work_root(spark)}/cartrec/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalogue table or view name that no earlier run used."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Every task counts its own rows, so only counts are exchanged.
    """
    return df.count() <= max_rows


def join_dimension(
    facts: DataFrame, dim: DataFrame, on: list[str], how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only
    when its row count is proven to be at most ``max_rows``.

    Beyond that bound the planner's shuffle join is used, and adaptive
    execution may still split skewed keys.
    """
    side = F.broadcast(dim) if has_at_most(dim, max_rows) else dim
    return facts.join(side, on=on, how=how)


def read_if_present(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: str | T.StructType | None = None, **options: str
) -> DataFrame:
    """The files at ``path``, or no rows if nothing has been written there."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema or T.StructType())


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting lineage
    so that later stages and retries start from stored files."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
