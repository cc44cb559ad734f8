"""Where jobs write their outputs.

Outputs go to a fresh folder per run under a shared root, so a snapshot is never
written over the table it was computed from and a retried run never mixes with an
earlier one. The root is, in order:

1. the session setting ``shopspark.output.dir``;
2. ``<spark.checkpoint.dir>/shopspark`` (the shared folder a cluster names for
   checkpoints);
3. for a local-mode session only, a new temporary folder, which is also set as
   the checkpoint folder.

On a cluster without either setting, jobs that write refuse to start: a folder
local to the driver machine is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "shopspark.output.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (for example on "
            "the cluster's distributed file system) before running shopspark jobs"
        )
    folder = tempfile.mkdtemp(prefix="shopspark-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shopspark"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return it read back (lineage cut)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path)
    )


def write_text(lines: DataFrame, path: str) -> None:
    """Write a single string column as text files, one value per line."""
    lines.write.mode("errorifexists").text(path)
