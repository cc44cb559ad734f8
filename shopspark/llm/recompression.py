"""Removes passages that repeat across documents, found by recompressing word sequences.

The words of a text are symbols. Rounds alternately replace runs of one symbol and pairs of neighbouring
symbols by new ones. A symbol's name is a fingerprint of what it replaces, and which neighbours pair up
depends on the two names alone, so all executors name equal sequences alike without an exchange, and the
inside of a repeated passage is compressed alike wherever it stands.

For a window of ``width`` words, the symbols that its own words determine are followed upwards through all
rounds, or until none is left; one of the last ones, with its neighbours, is the window's anchor. Neighbouring windows with one
anchor are a unit.

1. Equal units in several documents reveal long repeats: all their windows repeat.
2. Only where different units share an anchor, their windows are compared one by one, at every place in the
   first document that has the unit.

Defined results: the document with the smallest doc_id keeps a passage; repeats within one document or
among rows with one doc_id stay; rows with a null doc_id or text are left as they are; repeated rows get
the same result; extra columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.batches import bounded, narrow_batches
from shopspark.llm.lookup import attach, rows_of
from shopspark.llm.naming import restore, set_aside
from shopspark.llm.words import encode, mix, sequence_codes, word_codes, word_spans
from shopspark.sources.storage import new_run_dir, write_parquet

#: After so many rounds a symbol stands for several words; a window of 50 words still has a few of them.
ROUNDS = 6
#: Symbols on either side that are named together with an anchor, so that only long repeats share it.
NEIGHBOURS = 3

_ODD = np.uint64(0xD6E8FEB86659FD93)


def least_symbols(symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The place of the smallest symbol in each range low:high, by a scrambled order; the first of equals."""
    places = np.uint64((1 << 24) - 1)
    keys = np.append(mix(symbols) & ~places | np.arange(len(symbols), dtype=np.uint64) & places, ~np.uint64(0))
    found = np.minimum.reduceat(keys, np.stack([low, high], axis=1).ravel())[::2] & places
    return low + ((found.astype(np.int64) - low) & int(places))


def anchors(codes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window inside one text: its first word, the number of its anchor's occurrence, and the anchor's name."""
    n_windows = np.maximum(np.diff(bounds) - width + 1, 0)
    first = np.cumsum(n_windows) - n_windows
    start = np.arange(int(n_windows.sum())) + np.repeat(bounds[:-1] - first, n_windows)
    place, name = np.zeros(len(start), dtype=np.int64), np.zeros(len(start), dtype=np.uint64)
    symbols, fixed = codes, np.zeros(len(codes) + 1, dtype=bool)
    fixed[bounds] = True  # no symbol reaches into the next text
    open_, low, high = np.arange(len(start)), start, start + width
    level, serial = 0, 0
    while len(open_):
        right = (mix(symbols + np.uint64(level)) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(symbols) + 1, dtype=bool)
        if level % 2:
            joined[1:-1] = right[1:] & ~right[:-1]
            low_known, high_known = ~right[low], right[high - 1]
        else:
            joined[1:-1] = symbols[1:] == symbols[:-1]
            low_known = high_known = np.zeros(len(low), dtype=bool)
        joined &= ~fixed
        before = np.zeros(len(joined) + 1, dtype=np.int64)
        np.cumsum(~joined, out=before[1:])
        new_low = before[low + 1] - low_known
        new_high = before[high] - 1 + high_known
        done = (new_low >= new_high) | (level == ROUNDS)
        if done.any():
            margin = NEIGHBOURS * (high[done] - low[done] > 2 * NEIGHBOURS)
            at = least_symbols(symbols, low[done] + margin, high[done] - margin)
            place[open_[done]], name[open_[done]] = serial + at, sequence_codes(symbols, at - margin, at + 1 + margin)
        serial += len(symbols)
        starts = np.flatnonzero(~joined)
        size = np.diff(starts)
        if level % 2:
            last = symbols[starts[1:] - 1]
            symbols = np.where(size > 1, mix(symbols[starts[:-1]] * _ODD + last), last)
        else:
            symbols = np.where(size > 1, mix(symbols[starts[:-1]] + size.astype(np.uint64) * _ODD), symbols[starts[:-1]])
        fixed = fixed[starts]
        open_, low, high = open_[~done], new_low[~done], new_high[~done]
        level += 1
    return start, place, name


def text_units(texts: list[str | None], width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many units each text has, and of each unit: first word, number of windows, fingerprint of its words, anchor."""
    codes, bounds = word_codes(texts)
    start, place, name = anchors(codes, bounds, width)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (name[1:] != name[:-1]) | (start[1:] != start[:-1] + 1)
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(start)))
    begin = start[head]
    content = sequence_codes(codes, begin, begin + count + width - 1)
    text = np.searchsorted(bounds, begin, side="right") - 1
    return np.bincount(text, minlength=len(texts)), [begin - bounds[text], count, content.view(np.int64), name[head].view(np.int64)]


def find_units(docs: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            counts, columns = text_units(batch.column("text").to_pylist(), width)
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            keys = [batch.column(c).take(rows) for c in ("doc_id", "text_code")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], ["doc_id", "text_code", "start", "windows", "content", "anchor"])

    return docs.mapInArrow(find, "doc_id long, text_code long, start long, windows long, content long, anchor long")


def window_rows(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_code, start and content of each window in the column ``units`` (start, windows) of docs."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            codes, bounds = word_codes(batch.column("text").to_pylist())
            starts, owners = [], []
            for row, units in enumerate(batch.column("units").to_pylist()):
                own = [np.arange(u["start"], u["start"] + u["windows"]) for u in units]
                starts += own
                owners.append(np.full(sum(map(len, own)), row))
            start, owner = np.concatenate(starts), np.concatenate(owners)
            begin = start + bounds[owner]
            keys = [batch.column(c).take(pa.array(owner)) for c in ("doc_id", "text_code")]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(start), pa.array(sequence_codes(codes, begin, begin + width).view(np.int64))],
                ["doc_id", "text_code", "start", "content"],
            )

    return docs.mapInArrow(expand, "doc_id long, text_code long, start long, content long")


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """For each text (doc_id, text_code) with windows that also start in a document with a smaller id: their ranges."""
    narrow_batches(docs.sparkSession)
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_code"), "text")
    units = write_parquet(find_units(docs, width), new_run_dir(spark, "repeat_units"))
    same = ["content", "anchor"]
    distinct = units.groupBy(same).agg(
        F.min(F.struct("doc_id", "text_code", "start", "windows")).alias("one"), F.max("doc_id").alias("last"), F.count("*").alias("n")
    )
    distinct = write_parquet(distinct, new_run_dir(spark, "repeat_distinct"))

    again = distinct.where("last > one.doc_id").select(*same, F.col("one.doc_id").alias("keeper"))
    whole = rows_of(units, again, "content").join(again, same).where("doc_id > keeper").select("doc_id", "text_code", "start", "windows")

    shared = distinct.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    # a unit can stand several times in the first document that has it, and each place has windows to cut
    compared = rows_of(distinct, shared, "anchor").select("one.*", F.when(F.col("n") > 1, F.xxhash64(*same, "one.doc_id")).alias("place"))
    compared = write_parquet(compared, new_run_dir(spark, "repeat_compared"))
    several = rows_of(units.withColumn("place", F.xxhash64(*same, "doc_id")), compared.where("place IS NOT NULL"), "place")
    places = compared.where("place IS NULL").drop("place").union(several.select("doc_id", "text_code", "start", "windows"))
    open_units = places.groupBy("doc_id", "text_code").agg(F.collect_set(F.struct("start", "windows")).alias("units"))
    open_units = write_parquet(open_units, new_run_dir(spark, "repeat_open"))
    texts = rows_of(docs, open_units, "doc_id").dropDuplicates(["doc_id", "text_code"]).join(open_units, ["doc_id", "text_code"])
    windows = write_parquet(window_rows(texts, width), new_run_dir(spark, "repeat_windows"))
    keepers = windows.groupBy("content").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last")
    single = windows.join(keepers, "content").where("doc_id > keeper").select("doc_id", "text_code", "start", F.lit(1).cast("long").alias("windows"))
    ranges = whole.union(single).groupBy("doc_id", "text_code").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    return write_parquet(ranges, new_run_dir(spark, "repeat_ranges"))


def without_words(text: str, ranges: list[dict], width: int) -> tuple[str, int]:
    """The text without the words of the given windows, and how many words those are."""
    data, _ = encode([text])
    begin, end = word_spans(data)
    edges = np.zeros(len(begin) + 1, dtype=np.int64)
    for r in ranges:
        edges[r["start"]] += 1
        edges[r["start"] + r["windows"] + width - 1] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    flips = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    raw, parts, at = data.tobytes(), [], 0
    for a, b in zip(flips[::2], flips[1::2]):
        if parts:
            parts.append(b"\n" if b"\n" in raw[at : begin[a]] else b" ")
        at = end[b - 1]
        parts.append(raw[begin[a] : at])
    return b"".join(parts).decode("utf-8", "surrogatepass"), int(gone.sum())


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and n_removed, the number of words cut (it replaces a column of that name)."""
    ranges = repeated_windows(docs, width)
    plain = set_aside(docs, "doc_id", "text")
    coded = plain.withColumns({"doc_id": F.col("doc_id").cast("long"), "text_code": F.xxhash64("text")})
    found = attach(coded, ranges, ["doc_id", "text_code"])
    columns = [c for c in plain.columns if c != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist())
            texts, removed = zip(*(without_words(text, repeats, width) for text, repeats in rows))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], [*columns, "text", "n_removed"]
            )

    kept = found.where("repeats IS NULL").select(*columns, "text", F.lit(0).cast("long").alias("n_removed"))
    changed = found.where("repeats IS NOT NULL").select(*columns, "text", "repeats")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return restore(kept.union(changed.mapInArrow(cut, schema)), docs, ("doc_id", "text"), "n_removed")
