"""Phrases whose words belong together, from stripes: for each prefix, a counter of the words that follow it.

Tasks count the words behind every prefix (the empty one too) over some megabytes of text at a time and send one stripe
for each prefix, cut by the following word so that no prefix fills a task. Stripes of one prefix are added up word by
word. The sums hold everything that is asked: how often a phrase occurs is what its last word has in the stripe of the
words before it, and how often its longer phrases occur are the highest counts in stripes that contain it.

A phrase can't be frequent unless its parts are. So stripes of one more word are counted in another pass, only for words
that stand in frequent phrases so far. Those set bits in a filter of fixed size; a full one only lets more phrases through.

A piece of text ends at one of ``.,;:!?`` or a line break; words are separated by spaces and tabs; A-Z are lower-cased.

Defined results: null texts have no words; a null lang is ``und``; repeated rows count each time; a table without words
gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.llm.batches import give_back_memory, narrow_batches
from shopspark.llm.words import mix, sequence_codes
from shopspark.sources.storage import new_run_dir, write_parquet

#: Bytes of text that are counted together before stripes are sent.
COUNTED_TOGETHER = 8 << 20
#: Into how many parts a prefix's following words are dealt.
PARTS = 64
#: Bits of the filter of frequent phrases, in maps of as many bits as Spark's have.
FILTER_MAPS, MAP_BITS = 2048, 32768

BREAKS = b".,;:!?\n\v\f\r"
_BREAK = np.isin(np.arange(256), list(BREAKS))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
STRIPE = ["lang", "prefix", "part", "words", "counts"]


def pieces(text: bytes, size: int) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes, cut at the ends of pieces; a longer piece stays whole."""
    start = 0
    while len(text) - start > size:
        end = max(text.rfind(mark, start, start + size) for mark in map(bytes, zip(BREAKS)))
        if end <= start:
            later = [at for at in (text.find(mark, start + size) for mark in map(bytes, zip(BREAKS))) if at >= 0]
            end = min(later, default=len(text))
        yield text[start:end]
        start = end
    yield text[start:]


def _grouped(first: np.ndarray, second: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs (first, second < n), their counts, and each pair's number among them."""
    keys, numbers, counts = np.unique(first * n + second, return_inverse=True, return_counts=True)
    return keys // n, keys % n, counts, numbers


def likely(phrases: pa.Array, bits: np.ndarray) -> np.ndarray:
    """Which phrases have their bit set in the filter."""
    codes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in phrases.to_pylist()), dtype=np.uint64, count=len(phrases))
    place = codes & np.uint64(len(bits) * 8 - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def stripes(texts: list[bytes], langs: list[str], sizes: range, bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The stripes of all prefixes of ``sizes`` words in these texts; with a filter, only words of likely phrases count."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    gap = np.concatenate([[True], _GAP[data]])
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return
    piece = np.cumsum(_BREAK[data])[start]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    names, lang = np.unique(np.array(langs, dtype=object), return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap[1:]])]).dictionary_encode()
    word, words = words.indices.to_numpy().astype(np.int64), words.dictionary
    bounds = np.frombuffer(words.buffers()[1], dtype=np.int32)[: len(words) + 1].astype(np.int64)
    letters = np.frombuffer(words.buffers()[2], dtype=np.uint8)[: bounds[-1]]
    part = (sequence_codes(_CODES[letters], bounds[:-1], bounds[1:]) % np.uint64(PARTS)).astype(np.int64)

    # all prefixes of one size with their langs, and the number of the prefix that starts at each word (-1: none)
    prefixes, prefix_lang, number = pa.array([b""] * len(names), pa.binary()), np.arange(len(names)), lang[text]
    for size in range(sizes.stop):
        last = len(word) - size
        at = np.flatnonzero((number[:last] >= 0) & (piece[:last] == piece[size:]))
        if size > 1:
            at = at[number[at + 1] >= 0]
        prefix, follower, counts, numbers = _grouped(number[at], word[at + size], len(words))
        if size in sizes and len(at):
            order = np.argsort(prefix * PARTS + part[follower], kind="stable")
            group = (prefix * PARTS + part[follower])[order]
            heads = np.flatnonzero(np.diff(group, prepend=-1))
            cuts = pa.array(np.append(heads, len(group)), pa.int32())
            stripe = group[heads] // PARTS
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names[prefix_lang[stripe]], pa.string()),
                    prefixes.take(pa.array(stripe)),
                    pa.array(group[heads] % PARTS, pa.int32()),
                    pc.binary_join(pa.ListArray.from_arrays(cuts, words.take(pa.array(follower[order]))), b" "),
                    pa.ListArray.from_arrays(cuts, pa.array(counts[order], pa.int32())),
                ],
                STRIPE,
            )
        if size + 1 < sizes.stop:
            ends = words.take(pa.array(follower))
            prefixes = pc.binary_join_element_wise(prefixes.take(pa.array(prefix)), ends, b" ") if size else ends
            prefix_lang = prefix_lang[prefix]
            if size and bits is not None:
                numbers = np.where(likely(prefixes, bits)[numbers], numbers, -1)
            number = np.full(len(word), -1)
            number[at] = numbers


def frequent_bits(phrases: DataFrame) -> np.ndarray:
    """A filter of fixed size with the bits of all phrases."""
    place = F.xxhash64("phrase").bitwiseAND(F.lit(FILTER_MAPS * MAP_BITS - 1))
    maps = phrases.select(F.shiftright(place, 15).alias("map"), F.pmod(place, F.lit(MAP_BITS)).alias("place"))
    bits = np.zeros((FILTER_MAPS, MAP_BITS // 8), dtype=np.uint8)
    for row in maps.groupBy("map").agg(F.bitmap_construct_agg("place").alias("bits")).toLocalIterator():
        bits[row["map"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def merged_stripes(docs: DataFrame, sizes: range, bits: np.ndarray | None) -> DataFrame:
    """lang, prefix of ``sizes`` words, word and n: how often the word follows the prefix within pieces of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, langs, held = [], [], 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for piece in pieces(text.as_py(), COUNTED_TOGETHER):
                    if held and held + len(piece) > COUNTED_TOGETHER:
                        yield from stripes(texts, langs, sizes, bits)
                        texts, langs, held = [], [], 0
                    texts.append(piece)
                    langs.append(lang)
                    held += len(piece)
        if held:
            yield from stripes(texts, langs, sizes, bits)
        give_back_memory()

    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    sent = texts.mapInArrow(count, "lang string, prefix binary, part int, words binary, counts array<int>")
    sent = sent.withColumn("prefix", F.col("prefix").cast("string")).repartition("lang", "prefix", "part")
    pairs = F.inline(F.arrays_zip(F.split(F.col("words").cast("string"), " ").alias("word"), F.col("counts").alias("count")))
    return sent.select("lang", "prefix", "part", pairs).groupBy("lang", "prefix", "part", "word").agg(F.sum("count").alias("n")).drop("part")


def phrase_part(phrase: str, start: str, size: str) -> str:
    """SQL for ``size`` words of the array ``phrase`` from word ``start`` (from 1) on."""
    return f"array_join(slice({phrase}, {start}, {size}), ' ')"


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, subsumed: int = 50, top: int = 2000) -> DataFrame:
    """Each lang's ``top`` phrases of 2 to ``longest`` words that occur at least ``least`` times.

    a is how often the phrase occurs, l and r how often its two parts do at the weakest cut, n the lang's number of words;
    score = floor(1000000 * a * a / (l * r)). A phrase is left out if a longer one that contains it occurs at least
    ``subsumed`` percent as often. Ties of scores go to the more frequent phrase, then to the first in byte order.
    """
    spark = docs.sparkSession
    narrow_batches(spark)
    counted = write_parquet(merged_stripes(docs, range(2), None).where(f"n >= {least} OR prefix = ''"), new_run_dir(spark, "phrase_counts"))
    totals = counted.where("prefix = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    often = counted.where(f"n >= {least}").select("lang", F.expr("if(prefix = '', word, concat(prefix, ' ', word))").alias("phrase"), F.col("n").alias("a"))
    for size in range(2, longest):
        longer = merged_stripes(docs, range(size, size + 1), frequent_bits(often.where("contains(phrase, ' ')"))).where(f"n >= {least}")
        longer = write_parquet(longer.selectExpr("lang", "concat(prefix, ' ', word) AS phrase", "n AS a"), new_run_dir(spark, "phrases"))
        often = often.union(longer)
    phrases = often.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    inner = f"flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> {phrase_part('words', 'i', 's')})))"
    longer = phrases.where("size(words) > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {subsumed} * a")

    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).selectExpr(
        "lang", "phrase", "a", "k", f"{phrase_part('words', '1', 'k')} AS first", f"{phrase_part('words', 'k + 1', 'size(words) - k')} AS rest"
    )
    part = often.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    cuts = cuts.join(part, ["lang", "first"]).join(part.selectExpr("lang", "first AS rest", "l AS r"), ["lang", "rest"])
    score = F.expr("CAST(1000000BD * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)) DIV (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0))) AS LONG)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(order))).where(f"rank <= {top}")
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(order))).where(f"rank <= {top}")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
