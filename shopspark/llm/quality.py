"""Document quality: fixed base rules, then boosted trees over document statistics.

Every document gets its statistics from its whole text. Those that pass the base rules are scored by
trees fitted on labelled documents; more symbols, shouting, repeated lines or repeated words never
raise the score (the trees are constrained).

Defined results: a null or empty text has no words, fails the base rules and is not kept; repeated
rows are judged alike; with no labelled document, or labels of one class only, the base rules decide
alone; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.batches import bounded, narrow_batches
from shopspark.llm.naming import restore, set_aside
from shopspark.llm.trees import Trees, fit
from shopspark.llm.words import SPACE, encode, mix, window_codes, word_codes

TRAINING_ROWS = 12_000
KEEP_FROM = 0.5
MIN_WORDS = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics that the trees see, and whether the score may only fall (-1) as one grows.
FEATURES = {
    "log_words": 0, "mean_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_word_share": -1,
    "upper_share": -1, "digit_share": 0, "marks_per_word": -1, "words_per_line": 0, "non_ascii_share": 0,
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_LEADING = (np.arange(256) & 0xC0) != 0x80


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines)), len(lines)


def document_statistics(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The columns of COUNTS as whole numbers, and those of FEATURES."""
    data, starts = encode(texts)
    codes, bounds = word_codes(texts)
    n_words = np.diff(bounds)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])

    owner = np.repeat(np.arange(len(texts)), n_words)
    threes = window_codes(codes, 3)
    inside = np.flatnonzero(owner[: len(threes)] == owner[2:]) if len(threes) else np.zeros(0, np.int64)
    keys = mix(threes[inside] ^ (owner[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    again = inside[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else inside
    covered = np.zeros(len(codes), dtype=bool)
    for shift in range(3):
        covered[again + shift] = True
    repeat_words = np.bincount(owner[covered], minlength=len(texts))
    raw = data.tobytes()
    lines = np.array([repeated_lines(raw[a : b - 1]) for a, b in zip(starts, starts[1:])]).reshape(-1, 2)
    word_chars = per_text(~SPACE[data] & _LEADING[data])
    symbols = per_text(_SYMBOLS[data])
    counts = np.stack([n_words, word_chars, symbols, lines[:, 0], repeat_words], axis=1).astype(np.int64)
    words, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = np.stack([
        np.log1p(n_words), word_chars / words, symbols / words, lines[:, 0] / np.maximum(lines[:, 1], 1), repeat_words / words,
        per_text(_UPPER[data]) / chars, per_text(_DIGITS[data]) / chars, per_text(_MARKS[data]) / words,
        n_words / np.maximum(lines[:, 1], 1), per_text(data >= 0xC0) / chars,
    ], axis=1)
    return counts, features


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > 50 * counts[:, 0])


def training_sample(docs: DataFrame, labels: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``limit`` labelled documents, chosen by the hash of their id."""
    narrow_batches(docs.sparkSession)
    rows = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            counts, features = document_statistics(batch.column("text").to_pylist())
            use = ~base_failed(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(features[use].tolist(), pa.list_(pa.float64())), batch.column("quality").filter(pa.array(use)).cast(pa.int32())], ["features", "quality"]
            )

    found = texts.mapInArrow(measure, "features array<double>, quality int").toPandas()
    features = np.array(found.features.tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    return features, found.quality.to_numpy(dtype=np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees | None:
    """Trees that tell good documents (quality 1) from poor ones; None without labels of both classes."""
    features, quality = training_sample(docs, labels, training_rows)
    if len(np.unique(quality)) < 2:
        return None
    return fit(features, quality, np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, trees: Trees | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """Every row of ``docs`` with the columns of COUNTS, base_failed, kept and score; these replace columns of the same name."""
    narrow_batches(docs.sparkSession)
    plain = set_aside(docs, "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            counts, features = document_statistics(batch.column("text").to_pylist())
            failed = base_failed(counts)
            score = trees.probability(features) if trees else np.ones(len(failed))
            columns = [*(counts[:, k] for k in range(len(COUNTS))), score, failed, ~failed & (score >= keep_from)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *COUNTS, "score", "base_failed", "kept"]
            )

    counted = ", ".join(f"{c} long" for c in COUNTS)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    judged = plain.mapInArrow(judge, f"{columns}, {counted}, score double, base_failed boolean, kept boolean")
    return restore(judged, docs, ("text",), *COUNTS, "base_failed", "kept", "score")
