"""Encoding and decoding with a byte-level BPE vocabulary, in linear time.

The token list of a word is its BPE encoding exactly when every two neighbouring tokens are compatible:
merging the bytes of both gives the same two tokens again. So the encoder walks the word from left to
right, takes the longest token that starts at each place, steps back to a shorter one where it isn't
compatible with the token before, and remembers places from which no way leads on. An Aho-Corasick
automaton finds all tokens in the word in one pass; it matches bytes written as Latin-1 characters.

Defined results: a null or empty text has no tokens; unpaired surrogates can't occur in a text column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shopspark.llm.batches import bounded, narrow_batches
from shopspark.llm.chunks import LONGEST_REMEMBERED, MOST_REMEMBERED, PATTERN, Chunks, read_ranks


MOST_PAIRS = 1_000_000


class ByteBpe:
    """Exact BPE merges by rank, each match of the split pattern on its own."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]] | None] = {}
        self.starts: dict[int, int] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.longest = max(map(len, ranks))

    def merge(self, data: bytes, stop: int = 1) -> list[bytes]:
        """Merge the neighbours with the lowest rank until none merge, or until ``stop`` parts are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > stop:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == len(self.ranks):
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]] | None:
        """The parts that stand at one end of a token while it is built (side 0: its start, -1: its end), from one byte
        to the whole, each with the rank of the merge that ends it. None if merging never builds the token."""
        if (token, side) not in self.edges:
            part, after, found = self.tokens[token], len(self.ranks), []
            if self.merge(part) != [part]:
                found = None
            else:
                while True:
                    found.append((part, after))
                    if len(part) == 1:
                        break
                    part, after = self.merge(part, 2)[side], self.ranks[part]
                found.reverse()
            self.edges[token, side] = found
        return self.edges[token, side]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging keeps two neighbouring tokens apart; left is -1 at the start of a word."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= MOST_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        starts = self.edge(right, 0)
        if left < 0 or starts is None:
            return starts is not None
        ends, i, j, never = self.edge(left, -1), 0, 0, len(self.ranks)
        while True:
            (x, x_ends), (y, y_ends) = ends[i], starts[j]
            across = self.ranks.get(x + y, never)
            if across < x_ends and across <= y_ends and across < never:
                return False  # of equal ranks, the merge further left comes first
            if x_ends == y_ends == never:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def shorter(self, token: int) -> int:
        """The longest token that is a proper start of this one, or -1."""
        if token not in self.starts:
            whole = self.tokens[token]
            self.starts[token] = next((self.ranks[whole[:n]] for n in range(len(whole) - 1, 0, -1) if whole[:n] in self.ranks), -1)
        return self.starts[token]

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        if word in self.ranks:
            return (self.ranks[word],)
        letters, matches, compatible = word.decode("latin-1"), self.automaton.iter_long, self.compatible
        chosen, at, blocked, before = [], 0, set(), -1
        # Each search copies its text, so it gets only what a token can cover.
        _, (length, token) = next(matches(letters[: self.longest]))
        while True:
            fits = compatible.get((before, token))
            if at + length not in blocked and (self.fits(before, token) if fits is None else fits):
                chosen.append(token)
                at, before = at + length, token
                if at == len(letters):
                    return tuple(chosen)
                _, (length, token) = next(matches(letters[at : at + self.longest]))
                continue
            token = self.shorter(token)
            while token < 0:  # nothing that starts here leads to the end
                blocked.add(at)
                last = chosen.pop()
                at, token = at - len(self.tokens[last]), self.shorter(last)
                before = chosen[-1] if chosen else -1
            length = len(self.tokens[token])

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for word in self.split.findall(text):
            known = self.words.get(word)
            if known is None:
                known = self.encode_word(word.encode())
                if len(word) <= LONGEST_REMEMBERED:
                    if len(self.words) >= MOST_REMEMBERED:
                        self.words.clear()
                    self.words[word] = known
            ids += known
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_chunks: dict[str, Chunks] = {}


def remembered(ranks_path: str) -> Chunks:
    """One encoder for each vocabulary and worker; a chunk gives its ids as text, their number, and the bytes they decode to."""
    if ranks_path not in _chunks:
        bpe = ByteBpe(read_ranks(ranks_path))

        def encode(chunk: str) -> tuple[str, int, bytes]:
            ids = bpe.encode(chunk)
            return ",".join(map(str, ids)), len(ids), bpe.decode(ids)

        _chunks[ranks_path] = Chunks(encode)
    return _chunks[ranks_path]


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the ids (decimal, comma-separated) and of the decoded bytes of every text."""
    narrow_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = remembered(ranks_path)
        for batch in bounded(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                found = chunks.of(text or "")
                ids, counts, decoded = zip(*found) if found else ((), (), ())
                rows.append((sum(counts), hashlib.sha256(",".join(ids).encode()).hexdigest(), hashlib.sha256(b"".join(decoded)).hexdigest()))
            columns = [batch.column("doc_id").cast(pa.int64()), *map(pa.array, zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and the token ids of every text."""
    narrow_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = remembered(ranks_path)
        for batch in bounded(batches, "text"):
            ids = [[int(i) for part, _, _ in chunks.of(text or "") for i in part.split(",")] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")
