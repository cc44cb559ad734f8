"""Removes long byte strings that occur more than once anywhere, found by refining buckets of text positions.

A window is ``width`` consecutive bytes of one text. The least q-gram inside it, by a scrambled order, is its anchor,
so equal windows have equal anchors at equal offsets. Windows that share an anchor's place are a range.

1. Initial buckets hold the ranges whose anchors are the same q-gram. A bucket of one range has no repeat.
2. Buckets are refined by the identifiers of the strings at later offsets: ranges that agree from their first window's
   start to their last window's end repeat as a whole, and ranges whose common core stands nowhere else do not repeat.
3. Ranges still open are cut into parts, which are refined in the same way, down to single windows. Only the edges of
   repeats get that far.

Identifiers are 64-bit fingerprints of the strings, compared only within the bucket of one q-gram. Texts are known by
fingerprint and length, so equal texts share one decision.

Defined results: every place of a repeated string loses its bytes, the first one too; texts that are null, empty or
shorter than a window stay; repeated rows are repeats of each other; rows need no ids; extra columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.batches import bounded, narrow_batches
from shopspark.llm.hot_keys import rows_with
from shopspark.llm.lookup import attach, rows_of
from shopspark.llm.words import mix, sequence_codes
from shopspark.sources.storage import new_run_dir, write_parquet

#: Bytes of the q-grams that name the initial buckets.
Q = 64
#: Into how many parts an open range is cut at each refinement.
PARTS = 20
#: Windows that are looked at together; longer texts are read in slices.
SLICE = 1 << 20

KEYS = ["text_code", "n_bytes"]
_ODD = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def least_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The index of the smallest of the ``width`` keys that start at each place."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Scrambled codes of the bytes of all texts, each followed by one more, and where each text starts (one more at the end)."""
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return _BYTE_CODES[np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)], starts


def anchored_ranges(texts: list[bytes], width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ranges of neighbouring windows with one anchor.

    Of each: the text's number; the first window's start, the number of windows, the anchor's place, the fingerprints of
    the anchor's q-gram and of all the range's bytes.
    """
    codes, starts = joined(texts)
    n = len(codes) - width
    if n <= 0:
        return np.zeros(0, np.int64), [np.zeros(0, np.int64)] * 5
    begin = np.arange(len(codes) - Q + 1)
    grams = sequence_codes(codes, begin, begin + Q)
    places = np.uint64((1 << 28) - 1)
    least = least_in_windows(mix(grams) & ~places | begin.astype(np.uint64) & places, width - Q + 1)
    place = (least & places).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    inside = np.flatnonzero(text[:n] == text[width:])  # a text's last window ends before the byte that follows the text
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (inside[1:] != inside[:-1] + 1)
    head = np.flatnonzero(new)
    start, windows = inside[head], np.diff(np.append(head, len(inside)))
    place, owner = place[start], text[start]
    content = sequence_codes(codes, start, start + windows + width - 1)
    return owner, [start - starts[owner], windows, place - starts[owner], grams[place].view(np.int64), content.view(np.int64)]


def parts_of(text: bytes, ranges: dict[str, np.ndarray], width: int, size: int) -> list[np.ndarray]:
    """Open ranges of one text cut into parts of ``size`` windows, at equal distances from the anchor in every text."""
    start, windows, place, bucket = (ranges[c] for c in ("start", "windows", "place", "bucket"))
    near, far = place - start - windows + 1, place - start
    count = far // size - near // size + 1
    row = np.repeat(np.arange(len(start)), count)
    part = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + (near // size)[row]
    low, high = np.maximum(near[row], part * size), np.minimum(far[row], part * size + size - 1)
    codes, slices = joined([text[a : a + n + width - 1] for a, n in zip(start.tolist(), windows.tolist())])
    shift = (slices[:-1] - start)[row]
    begin = place[row] - high
    content = sequence_codes(codes, begin + shift, begin + high - low + width + shift)
    # what all windows of a whole part have in common
    core = place[row] - part * size + shift
    finer = mix(bucket.view(np.uint64)[row] * _ODD + sequence_codes(codes, core, core + width - size + 1) + part.astype(np.uint64))
    return [begin, high - low + 1, place[row], finer.view(np.int64), content.view(np.int64)]


FOUND = ["start", "windows", "place", "bucket", "content"]
SCHEMA = ", ".join(f"{c} long" for c in KEYS + FOUND)


def first_ranges(texts: DataFrame, width: int) -> DataFrame:
    """All ranges of all texts, in the buckets of their anchors' q-grams."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "bytes"):
            slices = [
                (row, a, text[a : a + SLICE + width - 1])
                for row, text in enumerate(batch.column("bytes").to_pylist())
                for a in range(0, len(text) - width + 1, SLICE)
            ]
            for some in [slices] if batch.num_rows > 1 else [[s] for s in slices]:
                rows, offsets, texts = zip(*some)
                owner, (start, windows, place, bucket, content) = anchored_ranges(texts, width)
                offset = np.array(offsets)[owner]
                keys = [batch.column(c).take(pa.array(np.array(rows)[owner])) for c in KEYS]
                columns = [start + offset, windows, place + offset, bucket, content]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], KEYS + FOUND)

    return texts.mapInArrow(find, SCHEMA)


def cut_ranges(texts: DataFrame, width: int, size: int) -> DataFrame:
    """The parts of the ranges in the column ``ranges`` of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "bytes"):
            for row, text in enumerate(batch.column("bytes")):
                ranges = batch.column("ranges")[row].values
                columns = parts_of(text.as_py(), {c: ranges.field(c).to_numpy() for c in FOUND[:4]}, width, size)
                keys = [pa.repeat(batch.column(c)[row], len(columns[0])) for c in KEYS]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], KEYS + FOUND)

    return texts.mapInArrow(cut, SCHEMA)


def repeated_ranges(texts: DataFrame, width: int) -> DataFrame:
    """For each text (text_code, n_bytes) with repeated windows: their ranges (start, windows). ``texts`` also has the bytes."""
    spark = texts.sparkSession
    size = width - Q + 1
    ranges = write_parquet(first_ranges(texts, width), new_run_dir(spark, "byte_ranges"))
    found = []
    while True:
        strings = ranges.groupBy("bucket", "content").agg(F.count("*").alias("n"), F.min(F.struct(*KEYS, *FOUND[:3])).alias("one"))
        strings = write_parquet(strings, new_run_dir(spark, "byte_strings"))
        repeated = strings.where("n > 1").select("bucket", "content", "n")
        found.append(rows_with(ranges, repeated, ["bucket", "content"], ranges.count()).select(*KEYS, "start", "windows"))
        if size == 1:
            break
        size = -(-size // PARTS)
        buckets = strings.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        open_ranges = rows_with(strings.select("bucket", "one"), buckets, ["bucket"], strings.count()).select("one.*", "bucket")
        open_ranges = open_ranges.groupBy(KEYS).agg(F.collect_list(F.struct(FOUND[:4])).alias("ranges"))
        open_ranges = write_parquet(open_ranges, new_run_dir(spark, "byte_open_ranges"))
        again = rows_of(texts, open_ranges, "text_code").dropDuplicates(KEYS).join(open_ranges, KEYS)
        ranges = write_parquet(cut_ranges(again, width, size), new_run_dir(spark, "byte_ranges"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    every = every.groupBy(KEYS).agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))
    return write_parquet(every, new_run_dir(spark, "byte_repeats"))


def without_bytes(text: bytes, start: np.ndarray, windows: np.ndarray, width: int) -> tuple[bytes, int, int]:
    """The text without the bytes of the given windows, how many bytes those are, and in how many runs."""
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edges, start, 1)
    np.subtract.at(edges, start + windows + width - 1, 1)
    gone = np.cumsum(edges)[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def remove_repeated_bytes(docs: DataFrame, width: int = 400) -> DataFrame:
    """``docs`` with four more columns, which replace others of these names.

    n_bytes: the text's length; kept_bytes: what is left of it, not always valid UTF-8; n_removed: how many bytes are
    gone; n_spans: in how many runs.
    """
    if width < 2 * Q:
        raise ValueError(f"width must be at least {2 * Q}")
    narrow_batches(docs.sparkSession)
    added = ["n_bytes", "kept_bytes", "n_removed", "n_spans"]
    others = [c for c in docs.columns if c not in added]
    coded = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others if c != "text"], F.lit(0)).alias("row"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"),
        F.col("text").isNull().alias("no_text"),
        F.xxhash64("text").alias("text_code"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    ranges = repeated_ranges(coded.where(F.col("n_bytes") >= width).select(*KEYS, "bytes"), width)
    rows = attach(coded, ranges, KEYS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "bytes"):
            results = []
            for text, repeats in zip(batch.column("bytes"), batch.column("repeats")):
                results.append(without_bytes(text.as_py(), *(repeats.values.field(c).to_numpy() for c in ("start", "windows")), width))
            kept, removed, spans = zip(*results)
            new = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in before), *new], [*before, *added[1:]])

    before = ["row", "bytes", "no_text", "n_bytes"]
    whole = rows.where("repeats IS NULL").select(*before, F.col("bytes").alias("kept_bytes"), *(F.lit(0).cast("long").alias(c) for c in added[2:]))
    changed = rows.where("repeats IS NOT NULL").select(*before, "repeats").mapInArrow(cut, whole.schema)
    text = F.when(~F.col("no_text"), F.col("bytes").cast("string")).alias("text")
    return whole.union(changed).select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in others), *added)
