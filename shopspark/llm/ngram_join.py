"""Similarity self-join of documents on their word n-grams, by a grouped prefix join.

Two documents are linked when their sets of n-grams have a Jaccard similarity of at least ``percent`` / 100.
All n-grams have one global order, frequent ones last. Linked sets then share an n-gram in their prefixes,
the first quarter or so of each set. The steps:

1. equal sets are one member, and members with the same size and prefix are one group;
2. groups meet where they share a prefix n-gram; size and position filters drop most pairs;
   a bit per n-gram bounds how much two sets can share, and drops nearly all others that aren't similar;
3. every list of groups is first checked against a few of its groups only, which joins large families of
   copies with a few checks for each member;
4. members that stay outside of the largest family on their list are checked against more of that family;
5. pairs that are still in different components are expanded to members and checked one by one.

No link between different components is missed, and no family of copies is expanded into all its pairs.

Defined results: a text without words (or null) has an empty set and links with nothing; a text with
fewer than n words is one n-gram; repeated rows get the same class; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspark.llm.batches import bounded, narrow_batches
from shopspark.llm.components import connected_components
from shopspark.llm.lookup import rows_of
from shopspark.llm.words import mix, sequence_codes, window_codes, word_codes
from shopspark.sources.storage import new_run_dir, write_parquet

#: Counters of the frequency sketch; a fixed number, whatever the size of the corpus.
COUNTER_BITS = 18
#: Groups of each list that all others are checked against first, chosen by a few fixed random orders of all groups.
PIVOTS = 6
#: Members of a list's largest family that those outside of it are checked against next, chosen likewise.
FAMILY_PIVOTS = 24
#: Parity bits of one set at most.
MOST_PARITY_BITS = 1 << 16


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def gram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """The sorted distinct n-grams of each text, as fingerprints."""
    codes, bounds = word_codes(texts, fold_case=True)
    grams = window_codes(codes, n)
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(grams[a : b - n + 1]))
        else:
            sets.append(sequence_codes(codes[a:b], np.zeros(1, np.int64), np.full(1, b - a))[: b - a])
    return sets


def parity(grams: np.ndarray) -> np.ndarray:
    """For each of about as many bits as there are n-grams, whether an odd number of n-grams fall on it.

    Each bit in which two sets differ takes an n-gram that only one of them has.
    """
    bits = min(MOST_PARITY_BITS, max(64, 1 << int(len(grams) - 1).bit_length())) if len(grams) else 64
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def differing_bits(x: str, y: str) -> str:
    """SQL for the number of bits in which two parities differ; the longer one is folded onto the shorter."""

    def folded(a: str, b: str) -> str:
        half = f"CAST(size({a}) / 2 AS INT)"
        return f"IF(size({a}) > size({b}), zip_with(slice({a}, 1, {half}), slice({a}, {half} + 1, {half}), (p, q) -> p ^ q), {a})"

    return f"aggregate(zip_with({folded(x, y)}, {folded(y, x)}, (p, q) -> bit_count(p ^ q)), 0, (n, c) -> n + coalesce(c, 0))"


def frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How often the n-grams of each counter occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in bounded(batches, "text"):
            codes, _ = word_codes(batch.column("text").to_pylist(), fold_case=True)
            total += np.bincount(_counter(window_codes(codes, n)), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    total[counted.counter] = counted.n
    return total


def prefix_table(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_code, group_code, prefix and parity of every document."""
    narrow_batches(docs.sparkSession)
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(frequencies(docs, n))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sizes, sets, groups, prefixes, parities = [], [], [], [], []
            for grams in gram_sets(batch.column("text").to_pylist(), n):
                size = len(grams)
                kept = size - (percent * size + 99) // 100 + 1 if size else 0
                prefix = grams[np.argsort(counts.value[_counter(grams)], kind="stable")[:kept]]
                sizes.append(size)
                sets.append(int(mix(grams).sum(dtype=np.uint64)))
                groups.append(int(mix(prefix + np.uint64(1)).sum(dtype=np.uint64)))
                prefixes.append(prefix.view(np.int64))
                parities.append(parity(grams))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                    *(pa.array(np.array(c, dtype=np.uint64).view(np.int64)) for c in (sets, groups)),
                    *(
                        pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, c)]).astype(np.int32)), pa.array(np.concatenate(c)))
                        for c in (prefixes, parities)
                    ),
                ],
                ["doc_id", "n_shingles", "set_code", "group_code", "prefix", "parity"],
            )

    schema = "doc_id long, n_shingles long, set_code long, group_code long, prefix array<long>, parity array<long>"
    return write_parquet(docs.select("doc_id", "text").mapInArrow(measure, schema), new_run_dir(spark, "gram_prefixes"))


def verified(pairs: DataFrame, members: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of members whose whole texts are similar enough."""
    one, other = (members.select(F.col("doc_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    most = f"floor((size_a + size_b - {differing_bits('parity_a', 'parity_b')}) / 2)"
    pairs = pairs.join(one, "a").join(other, "b").where(f"{100 + percent} * {most} >= {percent} * (size_a + size_b)").select("a", "b")
    pairs = write_parquet(pairs, new_run_dir(docs.sparkSession, "gram_pairs"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = rows_of(docs.select("doc_id", "text"), wanted, "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"))
    texts = write_parquet(texts, new_run_dir(docs.sparkSession, "gram_texts"))
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded(iter([whole]), "text_b"):
                left = gram_sets(batch.column("text_a").to_pylist(), n)
                right = gram_sets(batch.column("text_b").to_pylist(), n)
                keep = []
                for x, y in zip(left, right):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) of every row of ``docs``."""
    spark = docs.sparkSession
    sets = prefix_table(docs, n, percent)
    classes = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "set_code", "group_code").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("parity", "doc_id").alias("parity")
    )
    members = classes.join(
        classes.groupBy("n_shingles", "group_code").agg(F.min("doc_id").alias("head")), ["n_shingles", "group_code"]
    ).select("doc_id", F.col("n_shingles").alias("size"), "head", "parity")
    members = write_parquet(members, new_run_dir(spark, "gram_members"))
    heads = members.where("doc_id = head").select("doc_id").distinct()

    # lists of the groups that share a prefix n-gram; most n-grams stand alone
    postings = sets.where("n_shingles > 0").join(heads, "doc_id", "left_semi")
    postings = postings.select(F.col("doc_id").alias("head"), F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("place", "gram"))
    order = Window.partitionBy("gram").orderBy("head")
    shared = postings.select("*", F.lag("head").over(order).alias("before"), F.lead("head").over(order).alias("after"))
    shared = shared.where("before IS NOT NULL OR after IS NOT NULL").drop("before", "after")
    shared = write_parquet(shared, new_run_dir(spark, "gram_lists"))

    def near(a: str, a_place: str, b: str, b_place: str) -> str:
        """Sizes are close enough, and enough n-grams are left after the shared one."""
        return (
            f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b}) AND "
            f"{100 + percent} * least({a} - {a_place}, {b} - {b_place}) >= {percent} * ({a} + {b})"
        )

    pivots = [F.min(F.struct(F.xxhash64("head", F.lit(k)), "head", "size", "place")) for k in range(PIVOTS)]
    pivots = shared.groupBy("gram").agg(F.array(*pivots).alias("pivots"))
    first_pairs = shared.join(pivots, "gram").select("head", "size", "place", F.explode(F.array_distinct("pivots")).alias("pivot"))
    first_pairs = first_pairs.where("head <> pivot.head").where(near("size", "place", "pivot.size", "pivot.place")).select(
        F.least("head", "pivot.head").alias("a"), F.greatest("head", "pivot.head").alias("b")
    )
    first_pairs = write_parquet(first_pairs.distinct(), new_run_dir(spark, "gram_first_pairs"))
    within = members.where("doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    links = verified(first_pairs.union(within).distinct(), members, docs, n, percent)
    links = write_parquet(links, new_run_dir(spark, "gram_links"))

    def place() -> DataFrame:
        """Every member with its component so far."""
        found = connected_components(links).withColumnRenamed("id", "doc_id")
        placed = members.join(found, "doc_id", "left").select("doc_id", "size", "head", F.coalesce("component_id", "doc_id").alias("component"))
        return write_parquet(placed, new_run_dir(spark, "gram_components"))

    def mixed(lists: DataFrame) -> DataFrame:
        """The lists that still have members of different components."""
        grams = lists.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
        return write_parquet(lists.join(grams, "gram", "left_semi"), new_run_dir(spark, "gram_mixed"))

    placed = place()
    lists = mixed(shared.select("gram", "head", "place").join(placed, "head"))
    families = placed.groupBy("component").agg(F.count("*").alias("family")).where(f"family > {FAMILY_PIVOTS}")
    chosen = [
        F.min(F.struct(-F.col("family"), "component", F.xxhash64("doc_id", F.lit(PIVOTS + k)), "doc_id", "size", "place")) for k in range(FAMILY_PIVOTS)
    ]
    pivots = lists.join(families, "component").groupBy("gram").agg(F.array(*chosen).alias("pivots"))
    next_pairs = lists.join(pivots, "gram").where("component <> pivots[0].component").select(
        "doc_id", "size", "place", F.explode(F.array_distinct("pivots")).alias("pivot")
    )
    next_pairs = next_pairs.where(near("size", "place", "pivot.size", "pivot.place")).select(
        F.least("doc_id", "pivot.doc_id").alias("a"), F.greatest("doc_id", "pivot.doc_id").alias("b")
    )
    next_pairs = write_parquet(next_pairs.distinct().join(first_pairs, ["a", "b"], "left_anti"), new_run_dir(spark, "gram_next_pairs"))
    links = write_parquet(links.union(verified(next_pairs, members, docs, n, percent)), new_run_dir(spark, "gram_links"))

    placed = place()
    lists = mixed(lists.drop("component").join(placed.select("doc_id", "component"), "doc_id"))
    other = lists.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "size", "place", "component")))
    across = lists.join(other, "gram").where("doc_id < other_doc_id AND component <> other_component").where(near("size", "place", "other_size", "other_place"))
    group = placed.join(placed.groupBy("head").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high"), "head")
    inside = group.alias("x").join(group.alias("y"), "head").where("x.doc_id < y.doc_id AND x.component <> y.component")
    rest = across.select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).union(
        inside.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    ).distinct().join(first_pairs.union(next_pairs), ["a", "b"], "left_anti")
    final = connected_components(links.union(verified(rest, members, docs, n, percent)))

    classes = classes.drop("parity").join(final.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "n_shingles", "set_code", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return sets.select("doc_id", "n_shingles", "set_code").join(classes, ["n_shingles", "set_code"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
