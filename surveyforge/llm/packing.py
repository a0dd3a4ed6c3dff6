"""Packing of token sequences into as few fixed-length training sequences as possible.

How pieces pack depends on their lengths alone, and there are no more different
lengths than a sequence has places. So Spark counts the pieces of each length,
``pack_lengths`` packs that small table by bin completion, and every piece then
finds its place from its length and its number among the pieces of that length.

Bin completion fills one sequence at a time, around the longest piece left. It
tries only fillings that no other filling dominates, those without waste first,
and gives up a branch whose waste rules out fewer sequences than the best packing
so far. Best-fit decreasing supplies the first such packing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from surveyforge.llm.tables import written
from surveyforge.llm.token_store import pack
from surveyforge.llm.word_ids import text_groups, word_bpe
from surveyforge.operators.ordinal import rank_within_groups
from surveyforge.operators.partitioning import spread

#: Pieces of one length that one task numbers.
RUN_ROWS = 10_000
#: Fillings looked at around one piece before those found are used.
FILLINGS = 300
#: Times that the search turns back before it settles for the best packing found.
RETURNS = 2_000
#: A filling that fits this often is used as often as it fits; rarer ones are placed one by one.
REPEATED = 16

PIECES = "doc_id long, piece int, start long, length long, packed binary"

#: Copies of each length in one sequence.
Filling = tuple[tuple[int, int], ...]


def fewest_sequences(left: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below."""
    counts = np.zeros(capacity + 2, np.int64)
    for length, count in left.items():
        counts[length] = count
    number = np.cumsum(counts[::-1])[::-1]
    tokens = np.cumsum((counts * np.arange(capacity + 2))[::-1])[::-1]
    small = np.arange(capacity // 2 + 1)
    half, alone = capacity // 2 + 1, capacity - small + 1
    # Pieces too long to share with one of ``small`` take a sequence each; the rest at least fill the room left.
    room = (number[half] - number[alone]) * capacity - (tokens[half] - tokens[alone])
    rest = np.maximum(tokens[small] - tokens[half] - room, 0)
    return int((number[half] + -(-rest // capacity)).max())


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """Each piece, longest first, in the fullest sequence that has room; as fillings and how often each occurs."""
    rooms: list[int] = []
    held: dict[int, list[tuple[int, Filling]]] = defaultdict(list)

    def keep(room: int, times: int, filling: Filling) -> None:
        if not held[room]:
            insort(rooms, room)
        held[room].append((times, filling))

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            times, filling = held[room].pop() if at < len(rooms) else (count, ())
            if at < len(rooms) and not held[room]:
                rooms.pop(at)
            copies = min(room // length, count)
            used = min(times, count // copies)
            keep(room - copies * length, used, (*filling, (length, copies)))
            if filling and times > used:
                keep(room, times - used, filling)
            count -= used * copies
    return [pair for pairs in held.values() for pair in pairs]


def fillings(room: int, lengths: list[int], left: dict[int, int]) -> Iterator[tuple[int, Filling]]:
    """Undominated ways to fill ``room`` from the pieces ``left``, with their waste: none first, then the least.

    ``lengths`` are those left, ascending. A filling is dominated if a piece of it, or
    two together, could make way for one longer piece that is left and fits.
    """
    seen, wasteful = 0, []

    def spare(length: int, used: dict[int, int]) -> bool:
        return left[length] > used.get(length, 0)

    def dominated(filling: Filling, waste: int) -> bool:
        used = dict(filling)
        if next((length for length in lengths if spare(length, used)), room + 1) <= waste:
            return True
        single = [length for length, copies in filling for _ in range(min(copies, 2))]
        ways = [(length + 1, length + waste) for length, _ in filling]
        ways += [(a + b, a + b + waste) for i, a in enumerate(single) for b in single[i + 1:]]
        return any(spare(length, used) for low, high in ways for length in lengths[bisect_left(lengths, low):bisect_right(lengths, high)])

    def extend(room: int, end: int, filling: Filling) -> Iterator[tuple[int, Filling]]:
        nonlocal seen
        end = min(end, bisect_right(lengths, room))
        if not end:
            seen += 1
            yield room, filling
        for at in range(end - 1, -1, -1):
            for copies in range(min(left[lengths[at]], room // lengths[at]), 0, -1):
                if seen > FILLINGS:
                    return
                yield from extend(room - copies * lengths[at], at, (*filling, (lengths[at], copies)))

    for waste, filling in extend(room, len(lengths), ()):
        if not dominated(filling, waste):
            if waste:
                wasteful.append((waste, filling))
            else:
                yield waste, filling
    yield from sorted(wasteful)


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """Fillings of sequences of ``capacity`` places, and how often each occurs, that use up all pieces counted by length."""
    left = {length: count for length, count in counts.items() if count}
    lengths = sorted(left)
    tokens = sum(length * count for length, count in left.items())
    best, bound = best_fit(left, capacity), fewest_sequences(left, capacity)
    n_best = sum(times for times, _ in best)
    used = waste = returns = 0

    def take(times: int, filling: Filling) -> None:
        """Remove the pieces of so many sequences from those left; a negative number puts them back."""
        for length, copies in filling:
            if not left[length]:
                insort(lengths, length)
            left[length] -= times * copies
            if not left[length]:
                lengths.pop(bisect_left(lengths, length))

    # Each step is the longest piece left, the fillings around it still to try, and the one in use.
    steps: list[tuple[Filling, Iterator[tuple[int, Filling]]]] = []
    chosen: list[tuple[int, int, Filling]] = []
    while n_best > bound and returns <= RETURNS:
        if lengths:
            longest = ((lengths[-1], 1),)
            steps.append((longest, fillings(capacity - lengths[-1], lengths, left)))
        elif used < n_best:
            best, n_best = [(times, filling) for times, _, filling in chosen], used
        while steps:
            longest, ways = steps[-1]
            if len(chosen) == len(steps):
                times, lost, filling = chosen.pop()
                take(-times, filling)
                used, waste, returns = used - times, waste - times * lost, returns + 1
            take(1, longest)
            lost, filling = next(ways, (capacity, ()))
            take(-1, longest)
            spare = (n_best - 1) * capacity - tokens - waste
            if lost > spare or lost == capacity:
                steps.pop()
                continue
            copies = defaultdict(int, filling)
            copies[longest[0][0]] += 1
            filling = tuple(copies.items())
            times = min(left[length] // n for length, n in filling)
            times = min(times, spare // lost if lost else times) if times >= REPEATED else 1
            take(times, filling)
            chosen.append((times, lost, filling))
            used, waste = used + times, waste + times * lost
            break
        else:
            break
    return best


def cut_documents(definition: Broadcast, end_id: int, capacity: int, bits: int):
    """Token ids of ``doc_id, text``, in pieces of at most ``capacity``, at ``bits`` bits each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_bpe(definition.value)
        for batch in batches:
            for first, texts in text_groups(batch["text"]):
                ids, ends = encode(texts, end_id)
                sizes = np.diff(ends, prepend=0)
                pieces = -(-sizes // capacity)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                cuts = np.append(np.repeat(ends - sizes, pieces) + piece * capacity, len(ids))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][first:first + len(texts)].take(pa.array(np.repeat(np.arange(len(texts)), pieces))),
                    "piece": pa.array(piece, pa.int32()), "start": piece * capacity, "length": np.diff(cuts),
                    "packed": pa.array([pack(ids[a:b], bits) for a, b in zip(cuts, cuts[1:])], pa.binary())})
    return cut


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, bits: int = 16) -> DataFrame:
    """``doc_id, piece, start, length, packed`` of every whole text of ``doc_id, text``, ``end_id`` after each.

    ``packed`` holds the piece's ids at ``bits`` bits each, as ``token_store.unpack`` reads them.
    Only documents of more than ``capacity`` ids are cut; ``start`` counts a document's
    ids before the piece. A null or empty text has only ``end_id``. Repeated rows and
    rows without doc_id are kept. ``tokenizer`` is the path of a definition file.
    """
    with open(tokenizer, encoding="utf-8") as definition:
        model = docs.sparkSession.sparkContext.broadcast(definition.read())
    docs = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    return docs.mapInArrow(cut_documents(model, end_id, capacity, bits), PIECES)


def places(packing: list[tuple[int, Filling]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``length, first, end, copies, sequence, offset``.

    Those numbered ``first`` to ``end`` fill sequences from ``sequence`` on, ``copies`` side by side from ``offset``.
    """
    rows, sequence, numbered = [], 0, defaultdict(int)
    for times, filling in packing:
        offset = 0
        for length, copies in filling:
            first = numbered[length]
            numbered[length] += times * copies
            rows.append((length, first, numbered[length], copies, sequence, offset))
            offset += copies * length
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in as few sequences as were found.

    ``pieces`` has ``doc_id, piece, length`` with lengths from 1 to ``capacity``; other columns come along. A sequence's
    pieces lie one after the other from offset 0, without gaps.
    """
    pieces = written(pieces)
    # One row for each length, so at most ``capacity`` of them.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = F.split(F.lit(",".join(str(counts.get(length, 0) // RUN_ROWS + 1) for length in range(capacity + 1))), ",").cast("array<int>")
    run = F.pmod(F.xxhash64("doc_id", "piece"), F.get(runs, F.col("length").cast("int")))
    numbered = rank_within_groups(pieces, ["length"], ["doc_id", "piece"], [run], "number").alias("piece")
    # A few rows for each length, however many pieces there are.
    plan = pieces.sparkSession.createDataFrame(
        places(pack_lengths(counts, capacity)), "length long, first long, end long, copies long, sequence long, offset long").alias("plan")
    nth = F.col("number") - F.col("first")
    own = (F.col("piece.length") == F.col("plan.length")) & (nth >= 0) & (F.col("number") < F.col("end"))
    return numbered.join(F.broadcast(plan), own).select(
        *[F.col(f"piece.{name}") for name in pieces.columns],
        F.expr("sequence + (number - first) div copies").alias("sequence_id"),
        (F.col("plan.offset") + nth % F.col("copies") * F.col("plan.length")).alias("offset"))
