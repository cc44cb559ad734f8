"""Near copies among labelled embeddings, through a pivot-permutation index.

A vector is described by its nearest reference points, in order. Every vector stands in the inverted list of
each of these pivots. Two vectors are compared if they share enough pivots, in the list of the first pivot
that they share, so a pair is looked at once. Their cosine in double precision decides.

The reference points are a bounded sample of the vectors (``PIVOT_SAMPLE`` for each length); all vectors are indexed. Lists
longer than ``BLOCK`` are cut into blocks, and pairs of blocks are compared in tasks of bounded memory.
Links are counted and joined to components inside the tasks; pairs never leave them.

Defined results: vectors that are null, empty, zero or hold null or non-finite numbers, and those with a null label, link
with nothing; each length of vectors has reference points of its own, and only vectors of one length are compared; a
repeated row counts as one vector each time; no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.llm.components import connected_components
from shopspark.sources.storage import new_run_dir, write_parquet

PIVOT_SAMPLE = 256
CLOSE = 0.7
NEAREST = 8
SHARED = 3
BLOCK = 4096
#: Vectors of a block that are compared together with another block.
AT_ONCE = 256


def _unit(vectors: list) -> np.ndarray:
    rows = np.array(vectors, dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread(sample: list) -> np.ndarray:
    """Reference points: the sample without those close to an earlier one, as near copies would order such points at random."""
    points: list[np.ndarray] = []
    for vector in _unit(sample) if sample else []:
        if all(vector @ p < CLOSE for p in points):
            points.append(vector)
    return np.array(points).reshape(len(points), -1)


def compare(left: pd.DataFrame, right: pd.DataFrame | None, pivot: int, cosine: float, shared: int) -> tuple[np.ndarray, ...]:
    """Links between two blocks of one list (or inside one): counts on both sides (by weight), and links enough to join all that are linked."""
    other = left if right is None else right
    x, y = _unit(left.vector.tolist()), _unit(other.vector.tolist())
    p, q = np.array(left.pivots.tolist()), np.array(other.pivots.tolist())
    width = int(max(p.max(), q.max())) + 1
    counts, others, links = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), []
    marks = np.zeros((len(y), width), dtype=np.float32)
    np.put_along_axis(marks, q, 1, axis=1)
    for a in range(0, len(x), AT_ONCE):
        rows = slice(a, a + AT_ONCE)
        own = np.zeros((len(x[rows]), width), dtype=np.float32)
        np.put_along_axis(own, p[rows], 1, axis=1)
        linked = (own @ marks.T >= shared) & (own[:, :pivot] @ marks[:, :pivot].T == 0)
        near = np.flatnonzero(linked.any(axis=0))  # cosines are computed only for vectors that share enough pivots
        linked[:, near] &= x[rows] @ y[near].T >= cosine
        if right is None:
            linked &= np.arange(len(y)) > np.arange(a, a + len(linked))[:, None]
        counts[rows] += linked @ other.weight.to_numpy()
        others += left.weight.to_numpy()[rows] @ linked
        i, j = np.nonzero(linked)
        links.append(spanning(i + a, j + (0 if right is None else len(x))))
    return counts, others, np.concatenate(links)


def spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links that join the same nodes as all links (a, b), one for each node at most."""
    if not len(a):
        return np.zeros((0, 2), dtype=np.int64)
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        grown = root.copy()
        for side in (a, b):
            np.minimum.at(grown, side, low)
            np.minimum.at(grown, root[side], low)
        grown = grown[grown]
        if (grown == root).all():
            return np.stack([nodes, nodes[root]], axis=1)[root != np.arange(len(nodes))]
        root = grown


def near_vectors(rows: DataFrame, cosine: float = 0.93, nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """vec_id, n_links (other vectors linked directly) and component_id of every row (vec_id, embedding, label)."""
    spark = rows.sparkSession
    rows = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = "label IS NOT NULL AND vec_id IS NOT NULL AND forall(vector, v -> v IS NOT NULL AND abs(v) < double('Infinity')) AND exists(vector, v -> v <> 0)"
    good = rows.where(finite)
    good = good.withColumn("length", F.size("vector"))
    by_hash = Window.partitionBy("length").orderBy(F.xxhash64("vector"), "vec_id")
    sample = good.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= PIVOT_SAMPLE).orderBy("length", "place").collect()
    points = {length: spread([r.vector for r in rows]) for length, rows in groupby(sample, lambda r: r.length)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in pc.unique(batch.column("length")).to_pylist():
                some = batch.filter(pc.equal(batch.column("length"), length))
                near = np.argsort(-(_unit(some.column("vector").to_pylist()) @ points[length].T), axis=1, kind="stable")[:, :nearest]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(near.tolist(), pa.list_(pa.int32()))], [*some.schema.names, "pivots"])

    # equal vectors of one label are one entry with a weight
    entries = good.groupBy("label", "length", "vector").agg(F.min("vec_id").alias("entry"), F.count("*").alias("weight"))
    schema = "label int, length int, vector array<double>, entry long, weight long, pivots array<int>"
    entries = entries.select(F.col("label").cast("int"), "length", "vector", F.col("entry").cast("long"), "weight").mapInArrow(describe, schema)
    entries = write_parquet(entries, new_run_dir(spark, "vector_entries"))

    lists = entries.withColumn("pivot", F.explode("pivots"))
    cell = ["label", "length", "pivot"]
    blocks = lists.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    mine = F.pmod(F.xxhash64("entry"), F.col("n_blocks")).cast("int")
    paired = lists.join(blocks, cell).withColumn("block", mine).withColumn("with", F.explode(F.expr("sequence(0, n_blocks - 1)")))
    paired = paired.select("*", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))

    def link(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        _, length, pivot, low, high = key
        left = part[part.block == low]
        right = None if low == high else part[part.block == high]
        if not len(left) or (right is not None and not len(right)):
            return pd.DataFrame({"entry": [], "n": [], "to": []})
        counts, others, tree = compare(left, right, int(pivot), cosine, min(shared, nearest, len(points[int(length)])))
        names = np.concatenate([left.entry.to_numpy(), np.zeros(0, np.int64) if right is None else right.entry.to_numpy()])
        n = counts + others if right is None else np.concatenate([counts, others])
        found = pd.DataFrame({"entry": names, "n": n, "to": names})
        joined = pd.DataFrame({"entry": names[tree[:, 0]], "n": 0, "to": names[tree[:, 1]]})
        return pd.concat([found[found.n > 0], joined])

    found = paired.groupBy(*cell, "low", "high").applyInPandas(link, "entry long, n long, to long")
    found = write_parquet(found, new_run_dir(spark, "vector_links"))
    counts = found.groupBy("entry").agg(F.sum("n").alias("n"))
    parts = connected_components(found.select(F.col("entry").alias("a"), F.col("to").alias("b"))).withColumnRenamed("id", "entry")
    classes = entries.join(counts, "entry", "left").join(parts, "entry", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "entry").alias("component_id")
    )
    return rows.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
