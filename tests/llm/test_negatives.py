"""Hard negatives against a sort of all scores, on vectors made up for the test."""

import math
import random

from pyspark.sql import functions as F

from shopspark.llm import negatives

rng = random.Random(2)


def plain_negatives(rows, is_anchor, positives, count):
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            codes = [math.floor(256 * x) for x in vector]
            if sum(x * x for x in codes) < 2**63:
                usable[i] = min(usable.get(i, (label, codes)), (label, codes))
    for anchor, (label, codes) in usable.items():
        if is_anchor(anchor):
            scores = {i: sum(map(int.__mul__, codes, c)) for i, (_, c) in usable.items() if len(c) == len(codes) and i != anchor}
            order = sorted(scores, key=lambda i: (-scores[i], i))
            for p in [i for i in order if usable[i][0] == label][:positives]:
                near = [i for i in order if usable[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
                for rank, i in enumerate(near[:count], 1):
                    yield anchor, p, rank, i, scores[p], scores[i]


def test_negatives_equal_sorted_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 90)
    monkeypatch.setattr(negatives, "_AT_ONCE", 500)
    rows = [(i, i % 3, [round(rng.uniform(-1, 2), 1) for _ in range(4)]) for i in range(400)]
    rows += [(1000 + i, i % 2, [1.0, 0.5, 0.5, 0.0]) for i in range(60)]  # many ties
    rows += [(2000, 1, None), (2001, None, [1.0] * 4), (None, 1, [1.0] * 4), (2002, 1, [math.nan] * 4), (2003, 1, [1.0, None, 1.0, 1.0])]
    rows += [(2005, 1, [1e7, 1e6, 1.0, 0.0]), (2010, 2, [1e7, -3e6, 5.0, 1.0]), (2015, 2, [1e300] * 4), (2020, 0, [1.0]), (2021, 1, [0.5]), (2025, 0, [2.0]), (2030, 1, []), rows[5], (6, 0, [9.0] * 4)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, score int")
    found = negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, positives=3, negatives=4).collect()
    assert sorted(map(tuple, found)) == sorted(plain_negatives(rows, lambda i: i % 5 == 0, 3, 4))
    assert negatives.mine_hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
