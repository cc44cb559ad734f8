"""Log ingestion jobs: de-duplicate, validate, decode, and quarantine what fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.operators import ingest as ops
from shopspark.sources import storage
from shopspark.sources.tables import Tables


def cart_commands_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the command log; write valid commands and a quarantine of rejects."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "cart_commands_ingest")
    checked = storage.write_parquet(ops.cart_commands_ingest(t.cart_commands, keep=["quantity"]), f"{run}/all")
    storage.write_parquet(checked.where("valid").drop("reason", "quantity"), f"{run}/commands")
    storage.write_parquet(checked.where(~F.col("valid")), f"{run}/quarantine")
    return checked.drop("quantity")


def quantities_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.quantities_normalize(t.cart_commands)


def order_requests_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode checkout bodies; rejected bodies are quarantined with their reason."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "order_requests_ingest")
    decoded = storage.write_parquet(ops.order_requests_ingest(t.checkout_requests), f"{run}/requests")
    rejected = decoded.where(~F.col("valid")).select("request_id", "reason")
    storage.write_parquet(
        t.checkout_requests.dropDuplicates(["request_id"]).join(rejected, "request_id"), f"{run}/quarantine"
    )
    return decoded


def captures_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per capture; replies that do not parse go to quarantine."""
    t = Tables(spark, tables_dir)
    run = storage.new_run_dir(spark, "captures_ingest")
    rows = storage.write_parquet(ops.captures_ingest(t.capture_calls), f"{run}/captures")
    unparsed = ops.distinct_calls(t.capture_calls).where(F.col("reply").isNull()).drop("reply")
    storage.write_parquet(unparsed.withColumn("reason", F.lit("bad_json")), f"{run}/quarantine")
    return rows


def captures_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.captures_route(t.capture_calls)


def capture_net_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.capture_net_totals(t.capture_calls)


def capture_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.capture_ids(t.capture_calls)


def json_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.json_extract(t.capture_calls)
