"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, run helpers.

Streams read the log folders with the declared schemas. Sinks written from
``foreachBatch`` put each micro-batch's output under ``batch_id=<n>`` and overwrite
that folder, so a micro-batch retried after a failure replaces its own output
instead of adding to it; together with the checkpoint this makes every sink
exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopspark import schemas

DEFAULT_DELAY = "24 hours"
BYTES_PER_TRIGGER = 1 << 30


def log_stream(spark: SparkSession, source_dir: str, table: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """A raw request log arriving as Parquet files in ``source_dir``, so many bytes a micro-batch."""
    return (
        spark.readStream.schema(schemas.LOG_TABLES[table])
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(source_dir)
    )


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>``, replacing a retried batch."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All micro-batch outputs under ``path`` with their ``batch_id``."""
    if not _has_batches(spark, path):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).option("basePath", path).parquet(f"{path}/batch_id=*")


def _has_batches(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*"))) > 0


def latest_version(spark: SparkSession, path: str, before: int) -> int | None:
    """The number of the last completely written micro-batch under ``path`` that is lower than ``before``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if n < before:
                versions.append(n)
    return max(versions) if versions else None


def run_available(query: StreamingQuery) -> int:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any.

    Returns how many rows its stateful operators dropped behind the watermark. The progress is read while the
    query runs, as Spark keeps only the latest updates.
    """
    late: dict[int, int] = {}
    finished = False
    while not finished:
        finished = query.awaitTermination(5)
        for p in query.recentProgress:
            dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
            late[p["batchId"]] = max(late.get(p["batchId"], 0), dropped)
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return sum(late.values())


def run_and_record_late(spark: SparkSession, query: StreamingQuery, path: str) -> int:
    """Run the query to its end and append its count of late rows (with its run id) to a small table at ``path``."""
    dropped = run_available(query)
    spark.createDataFrame([(str(query.runId), dropped)], "run_id string, dropped long").write.mode(
        "append"
    ).parquet(path)
    return dropped
