"""Benchmark decontamination by greedy string tiling.

Documents that share runs of words with a benchmark item are found by their seeds: the
hashes of all runs of ``min_match`` words. For each such pair the longest run of words that
stands in both and is not yet marked is marked again and again, until no run of
``min_match`` words is left. A running Karp-Rabin hash finds the runs of a given length.
The share of the item's words that the tiles cover decides, so a passage is also caught
when its sentences were reordered or words were put in between.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from landfall.llm.common import add_text_result
from landfall.llm.licenses import words_of

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

TILE = StructType([StructField("item_word", IntegerType()), StructField("doc_word", LongType()), StructField("length", IntegerType())])
MATCH = StructType([StructField("item_id", LongType()), StructField("coverage", DoubleType()), StructField("tiles", ArrayType(TILE))])


class RunHashes:
    """Karp-Rabin hashes of all runs of any length in a sequence of word codes."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        powers = np.full(n, BASE, np.uint64)
        inverses = np.full(n, INVERSE, np.uint64)
        if n:
            powers[0] = inverses[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(powers), dtype=np.uint64)])
        self.inverses = np.cumprod(inverses)

    def of(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.inverses[:n]


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in item, start in doc, length)``, longest first, none overlapping.

    Of equally long runs the first in the item is marked first, at its first free place
    in the document."""
    hashes = RunHashes(item), RunHashes(doc)
    marked = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    tiles: list[tuple[int, int, int]] = []

    def free_runs(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(marked[side])])
        starts = np.flatnonzero(taken[length:] == taken[: len(taken) - length])
        return starts, hashes[side].of(length)[starts]

    def common(length: int) -> bool:
        return bool(np.isin(free_runs(0, length)[1], free_runs(1, length)[1]).any())

    longest = min(len(item), len(doc))
    while longest >= min_match and common(min_match):
        low, high = min_match, longest  # a common run of some length implies all shorter ones
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        at_item, item_hash = free_runs(0, low)
        at_doc, doc_hash = free_runs(1, low)
        places: dict[int, list[int]] = defaultdict(list)
        for k in np.flatnonzero(np.isin(doc_hash, item_hash)).tolist():
            places[int(doc_hash[k])].append(int(at_doc[k]))
        found = False
        for a, h in zip(at_item.tolist(), item_hash.tolist()):
            if h not in places or marked[0][a : a + low].any():
                continue
            for b in places[h]:
                if not marked[1][b : b + low].any() and np.array_equal(item[a : a + low], doc[b : b + low]):
                    marked[0][a : a + low] = marked[1][b : b + low] = True
                    tiles.append((a, b, low))
                    found = True
                    break
        longest = low if found else low - 1
    return tiles


class BenchmarkIndex:
    """Seeds of a block of benchmark items, and the search of one text against them."""

    def __init__(self, items: list[tuple[int, str]], min_match: int, threshold: float):
        self.min_match, self.threshold = min_match, threshold
        words = [(item_id, words_of(text)) for item_id, text in items]
        words = [(item_id, w) for item_id, w in words if len(w) >= min_match]
        self.codes = {w: k + 1 for k, w in enumerate(sorted({w for _, ws in words for w in ws}))}
        self.items = [(item_id, self._encode(w)) for item_id, w in words]
        self.seeds = [RunHashes(codes).of(min_match) for _, codes in self.items]
        owner = np.repeat(np.arange(len(self.seeds)), [len(s) for s in self.seeds])
        every = np.concatenate(self.seeds) if self.seeds else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.sorted_seeds, self.owners = every[order], owner[order]
        self.near = np.zeros(1 << 20, bool)  # quick test on the top bits of a hash
        self.near[every >> np.uint64(44)] = True

    def _encode(self, words: list[bytes]) -> np.ndarray:
        """Word codes, spread over 64 bits; words outside the benchmark share code 0."""
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words))
        return codes * np.uint64(0xD6E8FEB86659FD93)

    def search(self, text: bytes) -> list[dict]:
        words = words_of(text)
        if len(words) < self.min_match or not self.items:
            return []
        doc = self._encode(words)
        runs = RunHashes(doc).of(self.min_match)
        at = np.flatnonzero(self.near[runs >> np.uint64(44)])
        first = np.searchsorted(self.sorted_seeds, runs[at], "left")
        last = np.searchsorted(self.sorted_seeds, runs[at], "right")
        at, first, last = at[last > first], first[last > first], last[last > first]
        if not len(at):
            return []
        shared, once = np.unique(runs[at], return_index=True)
        found = []
        for k in np.unique(np.concatenate([self.owners[a:b] for a, b in zip(first[once], last[once])])).tolist():
            item_id, item = self.items[k]
            # Tiles can only lie where seeds are shared, which bounds the coverage.
            reach = np.zeros(len(item), bool)
            for start in np.flatnonzero(np.isin(self.seeds[k], shared)).tolist():
                reach[start : start + self.min_match] = True
            if reach.mean() < self.threshold:
                continue
            inside = np.zeros(len(doc) + 1, bool)
            for d in range(self.min_match):
                inside[at[np.isin(runs[at], self.seeds[k])] + d] = True
            keep = np.flatnonzero(inside | np.concatenate([[False], inside[:-1]]))  # with a gap after each stretch
            part = np.where(inside[keep], np.append(doc, np.uint64(0))[keep], np.uint64(0))
            tiles = greedy_tiles(item, part, self.min_match)
            coverage = sum(t[2] for t in tiles) / len(item)
            if coverage >= self.threshold:
                found.append({"item_id": item_id, "coverage": coverage, "tiles": [{"item_word": a, "doc_word": int(keep[b]), "length": n} for a, b, n in tiles]})
        return found


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, into: str = "matches", min_match: int = 5, threshold: float = 0.5, block_bytes: int = 16 << 20
) -> DataFrame:
    """Add column ``into`` to ``docs``: the benchmark items that each text holds.

    ``benchmark`` has ``item_id`` and ``text``. A match lists the item, the share of its words
    that is covered and the tiles. Items shorter than ``min_match`` words and null texts match
    nothing; repeated items match each on their own. The benchmark goes to the tasks in
    blocks of about ``block_bytes``, with one pass over ``docs`` for each block.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    others = [c for c in docs.columns if c != into]
    found = docs.select(*[F.col(f"`{c}`") for c in others], F.array().cast(ArrayType(MATCH)).alias(into))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(sorted((tuple(r) for r in own), key=str))

        def prepare(shared=shared):
            return BenchmarkIndex(shared.value, min_match, threshold).search

        more = "_".join(["more", *docs.columns])  # no column has this name
        found = add_text_result(found, more, ArrayType(MATCH), prepare, keep_text=True)
        found = found.select(*[F.col(f"`{c}`") for c in others], F.concat(f"`{into}`", f"`{more}`").alias(into))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return match_benchmark(packed, benchmark, **settings).where(F.size("matches") == 0).select("row.*")
