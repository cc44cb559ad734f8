"""Packs tokenised documents into sequences of one length, by the histogram of piece lengths.

Documents are cut into pieces of at most one sequence. Only the number of pieces of each length decides
the packing: lengths are placed longest first, each into the shortest pack that is open, and packs with
equal contents are counted, not listed. The n-th piece of a length then takes the n-th place for it.

Defined results: a null or empty text is a document of the end token alone; repeated rows are packed one
by one; no documents give no sequences; extra columns are ignored. Token ids are little-endian unsigned
32-bit numbers; the ids of a sequence are those of its pieces, by offset.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.llm.batches import bounded, narrow_batches
from shopspark.llm.chunks import PATTERN, Chunks, read_ranks
from shopspark.sources.storage import new_run_dir, write_parquet

_chunks: dict[str, Chunks] = {}


def remembered(ranks_path: str) -> Chunks:
    """One encoder for each vocabulary and worker; a chunk gives its ids as little-endian unsigned 32-bit numbers."""
    if ranks_path not in _chunks:
        codec = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        _chunks[ranks_path] = Chunks(lambda chunk: np.array(codec.encode_ordinary(chunk), dtype="<u4").tobytes())
    return _chunks[ranks_path]


def cut_documents(docs: DataFrame, ranks_path: str, end_id: int, size: int) -> DataFrame:
    """A row per piece: where it lies in its document, its ids, and its task and number among the task's pieces of its length."""
    narrow_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, task, seen = remembered(ranks_path), TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in bounded(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = b"".join([*chunks.of(text or ""), end])
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    length = len(piece) // 4
                    rows.append((doc_id, at // 4, length, len(ids) // 4, task, int(seen[length]), piece))
                    seen[length] += 1
            names = ["doc_id", "start", "length", "doc_tokens", "task", "place", "ids"]
            *numbers, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers), pa.array(ids, pa.binary())], names)

    schema = "doc_id long, start long, length long, doc_tokens long, task long, place long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of piece lengths, each with the number of sequences that follow it."""
    packs: list[tuple[int, tuple[int, ...], int]] = []  # used, lengths, count; the shortest comes first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            used, pattern, count = heapq.heappop(packs) if packs and packs[0][0] + length <= size else (0, (), left)
            taken = min(left, count)
            if taken < count:
                heapq.heappush(packs, (used, pattern, count - taken))
            heapq.heappush(packs, (used + length, (*pattern, length), taken))
            left -= taken
    return [(count, pattern) for _, pattern, count in packs]


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, last rank, first sequence, offset): which pieces of a length lie where."""
    rows, taken, sequence = [], {}, 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            rows.append((length, first, first + count - 1, sequence, offset))
            taken[length] = first + count
            offset += length
        sequence += count
    return rows


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Every piece of every document with its token ids, its sequence and its offset there."""
    spark = docs.sparkSession
    pieces = write_parquet(cut_documents(docs, ranks_path, end_id, size), new_run_dir(spark, "packing_pieces"))
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(starts, ["task", "length"]).withColumn("rank", F.col("earlier") + F.col("place"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    table = spark.createDataFrame(
        places(shortest_pack_first(histogram, size)), "length long, first_rank long, last_rank long, first_sequence long, offset long"
    )
    return ranked.join(F.broadcast(table), "length").where("rank BETWEEN first_rank AND last_rank").select(
        "doc_id", "start", "length", "ids", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
    )
