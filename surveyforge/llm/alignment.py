"""Alignment of two tokenizers: which tokens of A and B cover the same bytes of a text.

Both tokenizers cut a text at the same places between words, so a word's tokens are
the same in every text. Each distinct word is tokenized and aligned once, and what
a text needs is gathered from its words.

The ends of all A and B tokens are merged along the merge path: binary searches on its
diagonals cut the merge into pieces of equal work, however long the words are. A piece
gives the pairs of tokens that overlap in it. Where both tokenizers end a token, a group
ends; if a cut falls between two such ends, the next piece leaves out the second one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from surveyforge.llm.tables import written
from surveyforge.llm.word_ids import WordMemory, gathered, text_groups
from surveyforge.operators.partitioning import spread

#: Token ends that one piece of a merge takes.
PIECE_ENDS = 1 << 14
#: First bytes of characters that may be white space in Unicode: no word is cut in front of them.
UNSURE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
#: Pairs whose counts every task gets; more are joined instead.
SHARED_PAIRS = 2_000_000

ALIGNED = "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
SPACES = np.isin(np.arange(256), [*range(0x21)])


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonal`` elements of the merge of sorted ``a`` and ``b`` come from ``a``; ties from ``a`` first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = np.where(open_, middle, 0)
        after = open_ & (a[at] <= b[np.where(open_, diagonals - 1 - middle, 0)])
        low, high = np.where(after, middle + 1, low), np.where(open_ & ~after, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that overlap, as positions in A and B, and which tokens of A and of B end a group.

    ``a`` and ``b`` are the ends of all tokens, ascending, with the same last end.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), PIECE_ENDS), len(a) + len(b))
    from_a = merge_path(a, b, diagonals)
    from_b = diagonals - from_a
    a_ends, b_ends = np.zeros(len(a), bool), np.zeros(len(b), bool)
    links = []
    for a0, a1, b0, b1 in zip(from_a, from_a[1:], from_b, from_b[1:]):
        own_a, own_b = np.arange(a0, a1), np.arange(b0, b1)
        under_b = a0 + np.searchsorted(a[a0:a1], b[b0:b1], side="right")
        # The end before ``under_b`` may lie in the piece before.
        b_ends[b0:b1] = same = (under_b > 0) & (a[under_b - 1] == b[b0:b1])
        a_ends[under_b[same] - 1] = True
        links += [(own_a, b0 + np.searchsorted(b[b0:b1], a[a0:a1])), (under_b[~same], own_b[~same])]
    return *(np.concatenate(x) for x in zip(*links)), a_ends, b_ends


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of a space and each text, with the white space before them, and the number of words in each text."""
    texts = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[:bounds[-1]]
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-2] = np.isin(raw[1:-1], [0x20, 0x0A]) & ~SPACES[raw[:-2]] & ~UNSURE[raw[2:]]
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), data])
    return words, np.diff(np.searchsorted(cuts, bounds))


def byte_characters() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class AlignedWords(WordMemory):
    """Remembers the alignment of every word: its pairs of linked ids, its number of tokens and groups, and the groups as text."""

    def __init__(self, a_definition: str, b_model: bytes):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(a_definition), sentencepiece.SentencePieceProcessor(model_proto=b_model)
        # The strings of special tokens are ordinary text.
        self.a.encode_special_tokens = True
        characters = byte_characters()
        a_tokens = {i: token for token, i in self.a.get_vocab().items()}
        self.a_bytes = [bytes(characters.get(c, 0) for c in a_tokens.get(i, "")) for i in range(max(a_tokens) + 1)]
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        self.names = {mark: np.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes)))], object) for mark in ",|;"}
        super().__init__(self.align)

    def forget(self) -> None:
        super().forget()
        self.ids = np.zeros(0, np.int64)
        #: Number of A tokens, B tokens, groups and links of each word, and 1 if a tokenizer changes its bytes.
        self.facts = np.zeros((0, 5), np.int64)
        self.groups: list[str] = []

    def align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Linked ids of new words, both in one number, and how many links each word has."""
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # B puts a space before what it gets: it takes the place of a word's own one, and is dropped before a line end.
        b = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        b = [ids if w[0] == " " else ids[1:] for w, ids in zip(words, b)]
        changed = np.array([not b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == w.encode()
                            for w, x, y in zip(words, a, b)])
        a, b = ([() if c else ids for ids, c in zip(tokens, changed)] for tokens in (a, b))
        n_a, n_b = (np.array([len(ids) for ids in tokens]) for tokens in (a, b))
        a, b = (np.array([i for ids in tokens for i in ids], np.int64) for tokens in (a, b))
        ends = [np.cumsum(np.array([len(x) for x in table])[ids]) for table, ids in ((self.a_bytes, a), (self.b_bytes, b))]
        link_a, link_b, a_closes, b_closes = overlaps(*ends)

        order = np.argsort(link_a, kind="stable")
        word = np.repeat(np.arange(len(words)), n_a)
        counts = np.bincount(word[link_a], minlength=len(words))
        groups = np.bincount(word[a_closes], minlength=len(words))
        self.facts = np.concatenate([self.facts, np.stack([n_a, n_b, groups, counts, changed], axis=1)])
        # A group's A tokens come before its B tokens.
        shown = np.argsort(np.append(2 * (np.cumsum(a_closes) - a_closes), 2 * (np.cumsum(b_closes) - b_closes) + 1), kind="stable")
        text = np.append(np.where(a_closes, self.names["|"][a], self.names[","][a]),
                         np.where(b_closes, self.names[";"][b], self.names[","][b]))[shown].tolist()
        cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
        self.groups += ["".join(text[x:y])[:-1] for x, y in zip(cuts, cuts[1:])]
        return (a[link_a[order]] << 32) | b[link_b[order]], counts

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of all words, where each text's words start, and the summed facts of each text: none if its bytes change."""
        words, counts = words_of(texts)
        places, starts = self.places_of(words), np.cumsum(counts) - counts
        facts = np.add.reduceat(self.facts[places], starts, axis=0)
        facts[facts[:, 4] > 0, :4] = 0
        return places, starts, facts


@lru_cache(maxsize=1)
def aligned_words(a_definition: str, b_model: bytes) -> AlignedWords:
    """The aligned words of two tokenizers, kept for later tasks of the same process."""
    return AlignedWords(a_definition, b_model)


def document_pairs(models: Broadcast, by_row: bool):
    """Linked pairs of ids: the number of documents with each, or with ``by_row`` the links of each row with it."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligned_words(*models.value)
        for batch in batches:
            for first, texts in text_groups(batch["text"]):
                places, starts, facts = words.documents(texts)
                text = np.repeat(np.arange(len(texts)), np.diff(starts, append=len(places)))
                good = facts[text, 4] == 0
                # Each word of a text once, with its number there; then each pair.
                key, times = np.unique((text[good] << 32) | places[good], return_counts=True) if by_row else (
                    pd.unique((text[good] << 32) | places[good]), None)
                place = key & 0xFFFFFFFF
                pair, known = pd.factorize(gathered(words.ids, words.starts[place], words.counts[place]))
                key = (np.repeat(key >> 32, words.counts[place]) << 32) | pair
                if by_row:
                    key, at = np.unique(key, return_inverse=True)
                    number = np.bincount(at, np.repeat(times, words.counts[place]), len(key)).astype(np.int64)
                    row = batch["row"].to_numpy()[first + (key >> 32)]
                    yield pa.RecordBatch.from_pydict({"row": row, "pair": known[key & 0xFFFFFFFF], "number": number})
                else:
                    number = np.bincount(pd.unique(key) & 0xFFFFFFFF, minlength=len(known))
                    yield pa.RecordBatch.from_pydict({"row": np.zeros(len(known), np.int64), "pair": known.astype(np.int64), "number": number})
    return pairs


def document_groups(models: Broadcast, counts: Broadcast | None):
    """Alignment of each document; with ``counts`` also how common its links are."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligned_words(*models.value)
        for batch in batches:
            for first, texts in text_groups(batch["text"]):
                places, starts, facts = words.documents(texts)
                common = np.zeros((len(texts), 2), np.int64)
                if counts:
                    pairs, number, best = counts.value
                    known, at = np.unique(places, return_inverse=True)
                    links = words.counts[known]
                    pair = np.searchsorted(pairs, gathered(words.ids, words.starts[known], links))
                    # A pair that only texts with changed bytes hold has no count; their sums are not used.
                    pair = np.minimum(pair, max(len(pairs) - 1, 0))
                    totals = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(np.stack([best, number], axis=1)[pair], axis=0)]) if len(pairs) else np.zeros((links.sum() + 1, 2), np.int64)
                    ends = np.cumsum(links)
                    common = np.add.reduceat((totals[ends] - totals[ends - links])[at], starts, axis=0)
                    common[facts[:, 4] > 0] = 0
                cuts = [*starts.tolist(), len(places)]
                listed = places.tolist()
                text = ["" if changed else ";".join(map(words.groups.__getitem__, listed[a:b]))
                        for a, b, changed in zip(cuts, cuts[1:], facts[:, 4].tolist())]
                own = slice(first, first + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][own], batch["row"][own], *map(pa.array, facts.T[:4]), *map(pa.array, common.T), pa.array(text, pa.string())],
                    ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    return groups


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """How the tokens of A and B match in every whole text of ``doc_id, text``, with a space put before the text.

    A is a byte-level BPE in a definition file of the tokenizers library, B a sentencepiece
    model that puts the space there itself. Neither may have tokens that reach over the start of a word.

    - ``n_a``, ``n_b``: tokens; ``n_groups``: groups of tokens that cover the same bytes;
    - ``n_links``: pairs of an A and a B token that overlap;
    - ``count_sum``: for all links, the number of documents of the corpus that link the same two ids;
    - ``n_best``: links whose number of documents is the highest of their A id;
    - ``groups``: ids as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or whose bytes a tokenizer changes, has zeros and an
    empty string. Repeated rows and rows without doc_id count like others. Up to
    ``shared_pairs`` counts of pairs are sent to all tasks; more are joined with the links.
    """
    spark = docs.sparkSession
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    docs = spread(docs.select(F.col("doc_id").cast("long"), "text")).withColumn("row", F.monotonically_increasing_id())
    counts = (docs.mapInArrow(document_pairs(models, False), "row long, pair long, number long")
              .groupBy("pair").agg(F.sum("number").alias("documents")))
    # At most as many rows as B has ids share an A id.
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = written(counts.withColumn("best", (F.col("documents") == F.max("documents").over(same_a)).cast("long")))
    if counts.count() <= shared_pairs:
        table = counts.orderBy("pair").toArrow()
        shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "documents", "best")))
        return docs.mapInArrow(document_groups(models, shared), ALIGNED).drop("row")
    docs = written(docs)
    sums = (docs.mapInArrow(document_pairs(models, True), "row long, pair long, number long").join(counts, "pair")
            .groupBy("row").agg(F.sum(F.col("number") * F.col("best")).alias("n_best"), F.sum(F.col("number") * F.col("documents")).alias("count_sum")))
    aligned = docs.mapInArrow(document_groups(models, None), ALIGNED).drop("n_best", "count_sum")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")
