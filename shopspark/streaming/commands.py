"""Cart command log as a stream: de-duplicate, validate, route rejects, hourly demand.

The ingest keeps every command, however late, and drops repeated deliveries by what
it has written before. Hourly demand allows a delay: repeated deliveries carry the same
event_id and ts, so de-duplication on both under a watermark keeps only the keys still
inside the delay in state, and later commands are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopspark.functions.columns import utc_day, utc_hour_start
from shopspark.operators.ingest import validate_commands
from shopspark.streaming.common import (
    DEFAULT_DELAY,
    log_stream,
    read_batches,
    run_and_record_late,
    run_available,
    write_batch,
)

INGESTED = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity_value", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)


def deduplicated_commands(raw: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Commands once per event_id; state kept for ``delay`` behind the largest ts seen."""
    return raw.withWatermark("ts", delay).dropDuplicates(["event_id", "ts"])


def unseen_commands(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Commands of a micro-batch, with their UTC ``day``, that no earlier one has written.

    Deliveries of one command carry the same ts, so only the days that the batch touches are read again.
    """
    day = F.coalesce(utc_day(F.col("ts")), F.lit("1970-01-01").cast("date"))
    fresh = batch.dropDuplicates(["event_id"]).withColumn("day", day)
    days = [r.day for r in fresh.select("day").distinct().collect()]
    earlier = _written(batch.sparkSession, out_dir).where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
    seen = earlier.select(F.col("event_id").alias("seen_id"))
    return fresh.join(seen, fresh.event_id.eqNullSafe(seen.seen_id), "left_anti")


def start_command_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str):
    """Start the ingest stream: valid commands to ``out_dir/commands``, rejects with their reason and
    their raw quantity to ``out_dir/quarantine``; both written per micro-batch, idempotently.

    Repeated deliveries are found among the rows already written, so a command is kept however late it comes.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        commands = unseen_commands(batch, batch_id, out_dir)
        # One file a day: a micro-batch is bounded, so a single day of it fits one task.
        checked = validate_commands(commands, keep=["quantity", "day"]).repartition("day").persist()
        write_batch(checked.where("valid").drop("quantity"), f"{out_dir}/commands", batch_id, ("day",))
        write_batch(checked.where(~F.col("valid")), f"{out_dir}/quarantine", batch_id, ("day",))
        checked.unpersist()

    return (
        log_stream(spark, source_dir, "cart_commands").writeStream.queryName("command_ingest")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def run_command_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str) -> None:
    """Run the ingest over everything that has arrived."""
    run_available(start_command_ingest(spark, source_dir, out_dir, checkpoint))


def _written(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([*INGESTED.fields, T.StructField("day", T.DateType())])
    return read_batches(spark, f"{out_dir}/commands", schema).unionByName(read_batches(spark, f"{out_dir}/quarantine", schema))


def ingested_commands(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the ingest stream has written: valid and quarantined rows."""
    return _written(spark, out_dir).select(*INGESTED.fieldNames())


def start_sku_demand(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, delay: str = DEFAULT_DELAY
):
    """Hourly add demand per SKU: adds, units and distinct users per (sku, UTC hour).

    Two chained windowed aggregations in append mode: per (sku, hour, user) first,
    so the distinct-user count is an ordinary count of the second; each window is
    emitted once the watermark passes its end, and its state is dropped then.
    """
    commands = validate_commands(deduplicated_commands(log_stream(spark, source_dir, "cart_commands"), delay))
    adds = commands.where(F.col("valid") & (F.col("op") == "add"))
    per_user = adds.groupBy("sku", F.window("ts", "1 hour").alias("w"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity_value").alias("q")
    )
    per_sku = per_user.groupBy("sku", "w").agg(
        F.sum("n").cast("long").alias("adds"),
        F.sum("q").cast("long").alias("units"),
        F.count(F.lit(1)).alias("users"),
    )
    out = per_sku.select("sku", utc_hour_start(F.col("w.start")).alias("hour_start"), "adds", "units", "users")
    return (
        out.writeStream.queryName("sku_demand")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_sku_demand(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, dropped_dir: str,
                   delay: str = DEFAULT_DELAY) -> int:
    """Run the demand stream over everything that has arrived; returns (and records under
    ``dropped_dir``) the commands dropped as too late."""
    return run_and_record_late(spark, start_sku_demand(spark, source_dir, out_dir, checkpoint, delay), dropped_dir)
