"""Repeated bytes against all windows of all texts, on texts made up for the test."""

import random
from collections import Counter

from shopspark.llm import byte_buckets

rng = random.Random(1)


def prose(n: int) -> str:
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 5) + str(rng.randint(0, 300)) for _ in range(n))


PASSAGE, LONG = prose(150), prose(900)
TEXTS = [
    LONG, LONG, LONG.replace(" a", " b", 1), LONG[:2500] + "X" + LONG[2500:], prose(50) + PASSAGE + prose(60), "é" + PASSAGE[3:] + prose(80),
    PASSAGE, PASSAGE[:401], PASSAGE[:400], PASSAGE[5:404], "a" * 1500, "ab" * 700, None, "", "x" * 399, "é漢" * 300,
    prose(3000) + PASSAGE[50:700] + prose(10) + PASSAGE[40:690],
]


def plainly_removed(texts, width=400):
    places = Counter(text[i : i + width] for text in texts for i in range(len(text) - width + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if places[text[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        yield bytes(x for x, g in zip(text, gone) if not g), sum(gone), sum(1 for run in gone.split(b"\0") if run)


def test_repeats_equal_all_windows(spark, monkeypatch):
    monkeypatch.setattr(byte_buckets, "SLICE", 4000)
    # columns named like the operator's own, inside and outside
    rows = [(i if i % 5 else None, text, "z", 5, i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_code string, n_removed int, row int")
    found = {r.row: r for r in byte_buckets.remove_repeated_bytes(docs).collect()}
    assert len(found) == len(TEXTS)
    expected = plainly_removed([(t or "").encode() for t in TEXTS])
    for i, (text, result) in enumerate(zip(TEXTS, expected)):
        assert (bytes(found[i].kept_bytes), found[i].n_removed, found[i].n_spans) == result, i
        assert found[i].text == text and found[i].text_code == "z" and found[i].n_bytes == len((text or "").encode())
    assert byte_buckets.remove_repeated_bytes(docs.where("false")).count() == 0
