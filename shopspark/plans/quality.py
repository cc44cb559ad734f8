"""Snapshot ingest and data-quality audit jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopspark.operators import cleaning
from shopspark.operators import quality as ops
from shopspark.schemas import STORE_TABLES
from shopspark.sources import storage
from shopspark.sources.tables import Tables, table_path


def _store_frames(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in STORE_TABLES}


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def schema_matches(found: T.StructType, declared: T.StructType) -> bool:
    """Every declared column present with its declared type (nested fields included)."""
    have = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    return all(have.get(f.name) == _strip_nullability(f.dataType) for f in declared.fields)


def tables_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the nine store tables with their declared schemas, check them, and write
    them unaltered as one typed snapshot (one folder per table)."""
    run = storage.new_run_dir(spark, "tables_ingest")
    rows = []
    for name, declared in STORE_TABLES.items():
        path = table_path(tables_dir, name)
        found = spark.read.parquet(path).schema
        ok = schema_matches(found, declared)
        df = spark.read.schema(declared).parquet(path) if ok else spark.read.parquet(path)
        stored = storage.write_parquet(df, f"{run}/snapshot/{name}")
        key_cols = ["cart_id", "sku", "product_id"] if name == "cart_items" else [declared.fieldNames()[0]]
        null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols if c in stored.columns])
        rows.append(
            stored.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(null_key).alias("null_key_rows"),
            ).select(
                F.lit(name).alias("table_name"), "row_count",
                F.lit(len(stored.columns)).cast("int").alias("column_count"),
                F.lit(ok).alias("schema_ok"), "null_key_rows",
            )
        )
    summary = reduce(DataFrame.unionByName, rows)
    return storage.write_parquet(summary.coalesce(1), f"{run}/summary")


def column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.column_violations(_store_frames(Tables(spark, tables_dir)))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.key_violations(_store_frames(Tables(spark, tables_dir)))


def fk_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fk_orphans(_store_frames(Tables(spark, tables_dir)))


def data_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every violation row, then the counts per table, check and column."""
    frames = _store_frames(Tables(spark, tables_dir))
    run = storage.new_run_dir(spark, "data_quality_audit")
    cols = storage.write_parquet(ops.column_violations(frames), f"{run}/column_violations")
    keys = storage.write_parquet(ops.key_violations(frames), f"{run}/key_violations")
    orphans = storage.write_parquet(ops.fk_orphans(frames), f"{run}/fk_orphans")
    return storage.write_parquet(ops.audit_summary(cols, keys, orphans), f"{run}/summary")


def snapshot_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store tables without rows that break a declared rule, reference or key, and the removed rows with their
    reason; count both per table."""
    frames = _store_frames(Tables(spark, tables_dir))
    run = storage.new_run_dir(spark, "snapshot_clean")
    kept: dict[str, DataFrame] = {}
    counts = []
    for name in cleaning.ORDER:
        judged = cleaning.mark_duplicates(name, cleaning.mark_broken(name, frames[name], kept))
        judged = storage.write_parquet(judged, f"{run}/judged/{name}")
        kept[name] = storage.write_parquet(judged.where("removed IS NULL").drop("removed"), f"{run}/tables/{name}.parquet")
        storage.write_parquet(judged.where("removed IS NOT NULL"), f"{run}/quarantine/{name}")
        reasons = [F.count_if(F.col("removed") == reason).alias(reason) for reason in ("bad_column", "orphan", "duplicate")]
        counts.append(
            judged.agg(F.count("*").alias("rows_in"), *reasons, F.count_if(F.col("removed").isNull()).alias("kept")).select(F.lit(name).alias("table_name"), "*")
        )
    return storage.write_parquet(reduce(DataFrame.unionByName, counts), f"{run}/summary")
