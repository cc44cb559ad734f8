"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers, so they are exact. Anchors and rows meet in a grid of blocks of bounded
size. Each cell keeps the scores that can still matter to an anchor: its best positives, then its best negatives in the
window under each positive. These go to the anchor's task as keys (anchor, score from the top, id), which the shuffle
sorts. There an iterator opens a window at each positive and emits the negatives that fall into it, so an anchor's scores
are never held together.

Defined results: rows with a null id or label, without a vector, or with null or non-finite numbers in it take no part,
nor do vectors so long that their scores would not fit in 64 bits; of rows with one id, the one with the smallest label and
vector counts; only vectors of one length are compared; anchors without positives or negatives give no rows; extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.sources.storage import new_run_dir, write_parquet

#: Most rows, and most anchors, that meet in one cell of the grid.
BLOCK = 16384
#: Scores that are looked at together in a cell.
_AT_ONCE = 1 << 21
_NONE = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and codes (each component times ``scale``, rounded down) of the rows that take part."""
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    vectors = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).where(usable)
    codes = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), codes.alias("codes"))
    vectors = vectors.where(F.aggregate("codes", F.lit(0.0), lambda total, x: total + x * x) < float(2**63))
    one = F.min(F.struct("label", "codes")).alias("one")
    return vectors.groupBy("vec_id").agg(one).select("vec_id", "one.label", "one.codes", F.size("one.codes").alias("length"))


def _codes(vectors: pa.Table) -> np.ndarray:
    flat = vectors["codes"].combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), vectors["length"][0].as_py())


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; floating point is used only where it can't round."""
    longest = np.sqrt((anchors**2).sum(axis=1).max(initial=0)) * np.sqrt((rows**2).sum(axis=1).max(initial=0))
    if longest < 2**52:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores in each row; of equal scores, those in the first columns."""
    scores = np.where(allowed, scores, _NONE)
    if count < scores.shape[1]:
        least = np.partition(scores, -count, axis=1)[:, -count, None]
        allowed = allowed & (scores >= least)
    row, column = np.nonzero(allowed)
    order = np.lexsort([column, ~scores[row, column], row])
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < count], column[rank < count]


def window_edges(score: int, low: int, high: int) -> tuple[int, int]:
    """Lowest and highest whole score between low and high percent of ``score``."""
    return -(-low * score // 100), high * score // 100


def _cells(vectors: DataFrame, anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and anchors with the cells of the grid in which they meet."""
    spark = vectors.sparkSession
    n_rows, n_anchors = vectors.count(), anchors.count()
    across = max(-(-n_rows // BLOCK), min(spark.sparkContext.defaultParallelism, -(-n_rows // 1024)), 1)
    down = max(-(-n_anchors // BLOCK), 1)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    return (
        vectors.withColumn("across", block(across)).withColumn("down", every(down)),
        anchors.withColumn("down", block(down)).withColumn("across", every(across)),
    )


def _pairs(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of some anchors at a time: the first anchor's number, scores, equal labels, and equal ids."""
    if not len(anchors) or not len(rows):
        return
    ids, labels, codes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _codes(rows)
    own_ids, own_labels, own_codes = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _codes(anchors)
    step = max(1, _AT_ONCE // max(1, len(ids)))
    for a in range(0, len(own_ids), step):
        part = slice(a, a + step)
        yield a, exact_scores(own_codes[part], codes), own_labels[part, None] == labels, own_ids[part, None] == ids


def _found(anchor: list, score: list, other: list) -> pa.Table:
    columns = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (anchor, score, other)]
    return pa.table(columns, names=["anchor_id", "score", "other_id"])


def best_positives(vectors: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """anchor_id, score and other_id of each anchor's ``count`` best rows of its own label."""

    def score(own: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, own_ids, found = rows["vec_id"].to_numpy(), own["vec_id"].to_numpy(), ([], [], [])
        for a, scores, alike, same in _pairs(own, rows):
            i, j = best(scores, alike & ~same, count)
            for part, values in zip(found, (own_ids[a + i], scores[i, j], ids[j])):
                part.append(values)
        return _found(*found)

    grid, asked = _cells(vectors, anchors)
    cell = ["length", "across", "down"]
    scored = asked.groupBy(cell).cogroup(grid.groupBy(cell)).applyInArrow(score, "anchor_id long, score long, other_id long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def window_negatives(vectors: DataFrame, anchors: DataFrame, count: int, low: int, high: int) -> DataFrame:
    """anchor_id, score and other_id of rows of other labels that may be among the first ``count`` in a window of an anchor.

    ``anchors`` also has the scores of its positives.
    """

    def score(own: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, own_ids, found = rows["vec_id"].to_numpy(), own["vec_id"].to_numpy(), ([], [], [])
        opened = own["scores"].to_pylist()
        most = max(map(len, opened), default=0)
        # an anchor with fewer positives has empty windows instead
        edges = np.array([[window_edges(s, low, high) for s in scores] + [(0, -1)] * (most - len(scores)) for scores in opened])
        for a, scores, alike, same in _pairs(own, rows):
            inside = []
            for k in range(most):
                below, above = edges[a : a + len(scores), k, 0, None], edges[a : a + len(scores), k, 1, None]
                i, j = best(scores, ~alike & ~same & (scores >= below) & (scores <= above), count)
                inside.append(i * len(ids) + j)
            i, j = np.divmod(np.unique(np.concatenate([np.zeros(0, np.int64), *inside])), max(1, len(ids)))
            for part, values in zip(found, (own_ids[a + i], scores[i, j], ids[j])):
                part.append(values)
        return _found(*found)

    grid, asked = _cells(vectors, anchors)
    cell = ["length", "across", "down"]
    return asked.groupBy(cell).cogroup(grid.groupBy(cell)).applyInArrow(score, "anchor_id long, score long, other_id long")


MINED = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def open_windows(keys: Iterator[pa.RecordBatch], count: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive's window, from keys sorted by anchor, score from the top, positives first, and id."""
    anchor, windows = None, []
    for batch in keys:
        mined = []
        for anchor_id, score, negative, other in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "negative", "other_id"))):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not negative:
                windows.append([other, score, *window_edges(score, low, high), 0])
                continue
            for window in windows:
                if window[2] <= score <= window[3] and window[4] < count:
                    window[4] += 1
                    mined.append((anchor_id, window[0], window[4], other, window[1], score))
        columns = zip(*mined) if mined else [[]] * len(MINED)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if name == "rank" else pa.int64()) for name, c in zip(MINED, columns)], MINED)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score low to high percent of the positive.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` selects the anchors among them. Ties go to the smaller id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    vectors = write_parquet(whole_vectors(rows, scale), new_run_dir(spark, "negative_vectors"))
    anchors = vectors.where(is_anchor)
    best_ones = write_parquet(best_positives(vectors, anchors, positives), new_run_dir(spark, "negative_positives"))
    scores = best_ones.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores"))
    opening = write_parquet(anchors.join(scores, "vec_id"), new_run_dir(spark, "negative_anchors"))
    near = window_negatives(vectors, opening, negatives, low, high)
    keys = best_ones.withColumn("negative", F.lit(False)).unionByName(near.withColumn("negative", F.lit(True)))
    keys = keys.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "other_id")
    return keys.mapInArrow(
        lambda batches: open_windows(batches, negatives, low, high),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
