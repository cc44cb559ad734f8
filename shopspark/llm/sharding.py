"""Shards of near-equal bytes through a fixed number of virtual slots.

Every document hashes into one of a few thousand slots. Only slots are assigned to shards, in a small
versioned table; balancing anew edits that table and moves whole slots, as few as it needs.

Defined results: a null text has no bytes and the CRC of no bytes; a null id hashes like any value;
repeated rows get places of their own; no documents give no rows; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.sources.storage import new_run_dir, write_parquet

VIRTUAL_SLOTS = 4096
#: How far above the mean a shard may be filled before a slot has to leave it.
SLACK = 0.002


def slotted(docs: DataFrame, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual slot of every document."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def assign_slots(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: virtual_slot, shard, version.

    ``slot_bytes`` (virtual_slot, bytes) has at most one row for each virtual slot, so all of it fits in one
    row. Slots are taken largest first. A slot stays where ``current`` has it while that shard is not
    overfull; any other goes to the emptiest shard.
    """
    known = slot_bytes.withColumn("old", F.lit(None).cast("int")).withColumn("version", F.lit(0))
    if current is not None:
        known = slot_bytes.join(current.select("virtual_slot", F.col("shard").alias("old"), "version"), "virtual_slot", "left")
    gathered = known.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "old"))).alias("slots"),
        F.ceil(F.sum("bytes") / shards * (1 + SLACK)).alias("full"),
        (F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"),
    )
    target = "IF(s.old < {n} AND a.filled[s.old] - s.less <= full, s.old, CAST(array_position(a.filled, array_min(a.filled)) - 1 AS INT))"
    step = f"""named_struct(
        'filled', transform(a.filled, (x, i) -> IF(i = {target}, x - s.less, x)),
        'shards', concat(a.shards, array({target})))""".format(n=shards)
    start = f"named_struct('filled', array_repeat(0L, {shards}), 'shards', CAST(array() AS ARRAY<INT>))"
    placed = gathered.withColumn("shards", F.expr(f"aggregate(slots, {start}, (a, s) -> {step}, a -> a.shards)"))
    return placed.select("version", F.explode(F.arrays_zip(F.col("slots.virtual_slot").alias("virtual_slot"), F.col("shards").alias("shard"))).alias("m")).select(
        F.col("m.virtual_slot"), F.col("m.shard"), "version"
    )


def shard_documents(
    docs: DataFrame, shards: int = 8, slots: int = VIRTUAL_SLOTS, current: DataFrame | None = None, map_path: str | None = None
) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (the document's place in its shard, gapless from 0).

    The slot map is written to the new folder ``map_path`` (default: beside the run's other outputs). Given as ``current``
    in a later run, it is edited, so that only the documents of a few slots move.
    """
    spark = docs.sparkSession
    rows = write_parquet(slotted(docs, slots), new_run_dir(spark, "shard_sizes"))
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    slot_map = write_parquet(assign_slots(totals.select("virtual_slot", "bytes"), shards, current), map_path or new_run_dir(spark, "slot_map"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(firsts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot")
    )
