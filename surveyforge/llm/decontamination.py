"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item that share a run of MIN_TILE words (the seeds)
are compared word by word. The longest common run in which no word is taken yet
becomes a tile, again and again, until no run of MIN_TILE words is left. Tiles
may lie in any order, so a passage whose sentences were moved about is still
found. The item leaked if its tiles cover at least COVERAGE of its words.

As in running Karp-Rabin, runs are found by their hashes: seeds that continue
each other on both sides form one longer run. The hashes of the benchmark go to
every task, in blocks of bounded size, so the corpus itself is never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from surveyforge.llm import words
from surveyforge.llm.workers import arrow_worker

MIN_TILE = 5
COVERAGE = 0.6
#: Bytes of benchmark text that one pass over the corpus compares with.
BLOCK_BYTES = 32 << 20
LEAKS = "array<struct<item_id:bigint,matched_words:int,coverage:double>>"


def greedy_tiles(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Tiles chosen from common runs ``(length, item place, document place)``, longest first.

    Equal lengths go to the earlier place in the item, then in the document. What a
    taken tile leaves of a run on either side competes again if it is long enough.
    """
    heap = [(-length, item, doc) for length, item, doc in runs]
    heapq.heapify(heap)
    item_taken, doc_taken, tiles = set(), set(), []
    while heap:
        length, item, doc = heapq.heappop(heap)
        free = [item + k not in item_taken and doc + k not in doc_taken for k in range(-length)]
        if all(free):
            tiles.append((-length, item, doc))
            item_taken.update(range(item, item - length))
            doc_taken.update(range(doc, doc - length))
            continue
        start = 0
        for k in range(len(free) + 1):
            if k == len(free) or not free[k]:
                if k - start >= MIN_TILE:
                    heapq.heappush(heap, (start - k, item + start, doc + start))
                start = k + 1
    return tiles


class Tiler:
    """Leaked items of each text, for one block of the benchmark."""

    def __init__(self, items: tuple[np.ndarray, pa.Array, float]):
        self.ids, texts, self.coverage = items
        data, bounds = words.text_buffers(texts)
        hashes, ends = words.word_hashes(data, bounds)
        self.sizes = np.diff(ends)
        seeds, seed_ends = words.shingle_hashes(hashes, ends, MIN_TILE)
        counts = np.where(self.sizes >= MIN_TILE, np.diff(seed_ends), 0)
        item = np.repeat(np.arange(len(counts)), np.diff(seed_ends))
        place = np.arange(len(seeds)) - seed_ends[item]
        order = np.argsort(seeds, kind="stable")
        order = order[counts[item[order]] > 0]
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]
        self.common = np.zeros(1 << 20, bool)
        self.common[self.seeds & np.uint64((1 << 20) - 1)] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, bounds = words.text_buffers(texts)
        found = [[] for _ in range(len(texts))]
        for first, end in words.groups(bounds):
            hashes, ends = words.word_hashes(data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first])
            seeds, seed_ends = words.shingle_hashes(hashes, ends, MIN_TILE)
            at = np.flatnonzero(self.common[seeds & np.uint64((1 << 20) - 1)])
            low = np.searchsorted(self.seeds, seeds[at], "left")
            counts = np.searchsorted(self.seeds, seeds[at], "right") - low
            at, low, counts = at[counts > 0], low[counts > 0], counts[counts > 0]
            for doc in np.unique(np.searchsorted(seed_ends, at, "right") - 1):
                own = slice(*np.searchsorted(at, seed_ends[doc:doc + 2]))
                found[first + doc] = self.leaks(at[own] - seed_ends[doc], low[own], counts[own])
        return pa.array(found, pa.list_(pa.struct(
            [("item_id", pa.int64()), ("matched_words", pa.int32()), ("coverage", pa.float64())])))

    def leaks(self, doc_place: np.ndarray, low: np.ndarray, counts: np.ndarray) -> list[dict]:
        """Tile the document with every item that shares enough seeds to reach the coverage."""
        seed = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        doc_place, item, place = np.repeat(doc_place, counts), self.item[seed], self.place[seed]
        order = np.lexsort((place, place - doc_place, item))
        doc_place, item, place = doc_place[order], item[order], place[order]
        found = []
        for lower, upper in ranges(item):
            number = item[lower]
            needed = self.coverage * self.sizes[number]
            own, other = place[lower:upper], doc_place[lower:upper]
            reached = np.unique(own)
            if np.minimum(np.diff(reached, append=reached[-1] + MIN_TILE), MIN_TILE).sum() < needed:
                continue
            new = np.flatnonzero((np.diff(own, prepend=-2) != 1) | (np.diff(other, prepend=-2) != 1))
            lengths = np.diff(new, append=len(own)) + MIN_TILE - 1
            tiles = greedy_tiles(list(zip(lengths.tolist(), own[new].tolist(), other[new].tolist())))
            matched = sum(length for length, _, _ in tiles)
            if matched >= needed:
                found.append({"item_id": self.ids[number], "matched_words": matched,
                              "coverage": matched / int(self.sizes[number])})
        return found


def ranges(sorted_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    yield from zip(starts, [*starts[1:], len(sorted_keys)])


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> Column:
    """Column of the items of ``benchmark`` (``item_id, text``) that leaked into each text of ``docs``.

    Items of fewer than MIN_TILE words, or without text, cannot be told from
    chance and never match; a null or empty text has no leak. Items that repeat
    are each reported. A benchmark of any size is compared in blocks of BLOCK_BYTES.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        model = (rows["item_id"].to_pylist(), rows["text"].combine_chunks(), coverage)
        found.append(arrow_worker(docs.sparkSession, Tiler, model, LEAKS)(docs["text"]))
    return found[0] if len(found) == 1 else F.concat(*found)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, matched_words, coverage``, a row for each item that leaked into a document."""
    return (docs.select("doc_id", leaked_items(docs, benchmark, coverage).alias("leaks"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` into which no benchmark item leaked, all columns kept."""
    return docs.where(F.size(leaked_items(docs, benchmark, coverage)) == 0)
