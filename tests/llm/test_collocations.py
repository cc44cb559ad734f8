"""Phrases against a plain count of all word sequences, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from shopspark.llm import collocations

rng = random.Random(5)
WORDS = ["The", "red", "fox", "of", "İx", "a b", "New", "York", "City", "to"]
MARKS = [" ", " ", " ", "\t ", ", ", ".", "\n", " ! ", "\r\n"]
TEXTS = ["".join(rng.choice(WORDS) + rng.choice(MARKS) for _ in range(rng.randint(0, 90))) for _ in range(60)]
TEXTS += ["New York City " * 30, "New York City," * 12, "ha " * 40, None, "", " \t\n", "...", "one"]
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(A_TO_Z)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            inside = [b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 50 * a for b in inside):
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_phrases_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "COUNTED_TOGETHER", 500)
    rows = [(("en", "fr", None, "und")[i % 4], text, i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[0]], "lang string, text string, n int")
    plain = [(lang, text) for lang, text, _ in [*rows, rows[0]]]
    for longest, least, top in ((3, 10, 2000), (4, 3, 7)):
        found = collocations.collocations(docs, longest, least, top=top).collect()
        assert sorted(map(tuple, found)) == sorted(plain_phrases(plain, longest, least, top))
    assert collocations.collocations(docs.where("false")).count() == 0
