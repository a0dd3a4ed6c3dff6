"""Packing into sequences, against every possible packing of a few pieces and the tokenizer's own ids."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surveyforge.llm import packing, token_store

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(items: list[int], capacity: int) -> int:
    """The least number of sequences, by trying all ways to place the items."""
    best = len(items)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for at in range(len(rooms)):
            if rooms[at] >= items[i]:
                place(i + 1, [*rooms[:at], rooms[at] - items[i], *rooms[at + 1:]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_few_pieces_take_the_least_number_of_sequences():
    rnd = random.Random(5)
    for _ in range(300):
        capacity = rnd.choice([10, 20, 37, 100])
        items = [rnd.randint(1, rnd.choice([capacity, capacity // 2])) for _ in range(rnd.randint(0, 9))]
        packed = packing.pack_lengths(Counter(items), capacity)
        used = Counter()
        for times, filling in packed:
            assert sum(length * copies for length, copies in filling) <= capacity
            used.update({length: times * copies for length, copies in filling})
        assert used == Counter(items)
        assert sum(times for times, _ in packed) == fewest(sorted(items, reverse=True), capacity)


@pytest.mark.parametrize("run_rows", [packing.RUN_ROWS, 7])
def test_packed_documents_keep_their_ids_and_leave_no_gaps(spark, monkeypatch, run_rows):
    monkeypatch.setattr(packing, "RUN_ROWS", run_rows)
    rnd = random.Random(3)
    texts = [None, "", " \n", "É ß 한국어 😀 x\x1cy", "one, two. 12", *["same text"] * 90, "word " * 700]
    texts += [" ".join(rnd.choices(["alpha", "it's", "beta.", "(gamma)", "delta"], k=rnd.randint(1, 60))) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in enumerate(texts)], "doc_id long, text string, length int, sequence_id string")
    packed = packing.pack_pieces(packing.tokenized_pieces(docs, DEFINITION, 1, 64), 64).collect()
    tokenizer, places, pieces = Tokenizer.from_file(DEFINITION), defaultdict(list), defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, token_store.unpack(r.packed, 16, 0, r.length).tolist()))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert sorted(pieces[i]) == [(n, at, ids[at:at + 64]) for n, at in enumerate(range(0, len(ids), 64))]
    for own in places.values():
        ends = [0, *[offset + length for offset, length in sorted(own)]]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64
    total = sum(r.length for r in packed)
    assert len(places) == -(-total // 64)


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.tokenized_pieces(docs, DEFINITION, 1, 64), 64).select(F.count("*")).first()[0] == 0
