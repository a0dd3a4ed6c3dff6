"""Byte-level BPE encoding and decoding by recursive DuckDB queries, one database per task.

A text is cut into pieces by the vocabulary's split pattern and each piece is
encoded apart from the others. A batch of texts repeats its pieces many times,
so each distinct piece is encoded once. In the query a piece is a set of
(place, token) rows. Every recursive step joins neighbouring rows to the merge
table and contracts the leftmost pair of lowest rank of each piece, until no
piece has a pair left. Decoding joins tokens to their bytes and puts these
together with an ordered aggregate, once for each distinct run of tokens.

A step contracts one pair of a piece, so a piece of n bytes can take n steps.
Unbroken strings of over LONG_PIECE bytes (encoded images, repeated characters)
would make that quadratic, and the tiktoken library encodes them instead.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

from surveyforge.llm import words
from surveyforge.llm.workers import arrow_worker

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_PIECE = 256
#: Texts that are encoded together; more share more pieces but take more memory.
BATCH_TEXTS = 4000
#: Bytes of distinct pieces, or tokens of distinct runs, that one query takes: about 40 MB of rows.
QUERY_SIZE = 150_000

ENCODE = """
WITH RECURSIVE steps(place, upto, token, piece, done) AS (
  SELECT place, place + 1, token, piece, false FROM pieces
  UNION ALL (
    WITH pairs AS (
      SELECT a.piece, a.place, b.place AS gone, b.upto, m.merged
      FROM steps a JOIN steps b ON b.place = a.upto
      JOIN merges m ON m.pair = (a.token::BIGINT << 32) + b.token
      WHERE NOT a.done),
    lowest AS (SELECT piece, min((merged::BIGINT << 32) + place) AS rank FROM pairs GROUP BY piece),
    chosen AS (SELECT pairs.* FROM pairs JOIN lowest ON rank = (merged::BIGINT << 32) + place)
    SELECT s.place, CASE WHEN s.place = c.place THEN c.upto ELSE s.upto END,
           CASE WHEN s.place = c.place THEN c.merged ELSE s.token END, s.piece, c.piece IS NULL
    FROM steps s LEFT JOIN chosen c ON s.piece = c.piece
    WHERE NOT s.done AND (c.piece IS NULL OR s.place <> c.gone)))
SELECT piece, list(token ORDER BY place) AS ids FROM steps WHERE done GROUP BY piece ORDER BY piece
"""
DECODE = """
SELECT from_hex(string_agg(hex(bytes), '' ORDER BY place)) AS bytes
FROM runs JOIN vocabulary USING (token) GROUP BY run ORDER BY run
"""


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes with their ids (which are also merge ranks), and every pair of tokens that merges."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return vocabulary(ranks, pattern)


def vocabulary(ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Two neighbouring tokens merge if their joined bytes are a token too; its id is the merge's rank."""
    pairs, merged = [], []
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append((left << 32) + right)
                merged.append(rank)
    return Vocabulary(
        pa.table({"token": pa.array(list(ranks.values()), pa.int32()), "bytes": pa.array(list(ranks), pa.binary())}),
        pa.table({"pair": pa.array(pairs, pa.int64()), "merged": pa.array(merged, pa.int32())}), pattern)


def database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads = 1")
    con.execute("SET memory_limit = '500MB'")
    for name, rows in tables.items():
        con.register("given", rows)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        con.unregister("given")
    return con


class Encoder:
    """Token ids of whole texts. Made once in each task."""

    def __init__(self, vocab: Vocabulary):
        self.pattern = regex.compile(vocab.pattern)
        self.ranks = dict(zip(vocab.tokens["bytes"].to_pylist(), vocab.tokens["token"].to_pylist()))
        self.byte_tokens = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.con = database(merges=vocab.merges)
        self.long = tiktoken.Encoding("ranks", pat_str=vocab.pattern, mergeable_ranks=self.ranks, special_tokens={})

    def __call__(self, texts: pa.Array) -> pa.Array:
        """A list of token ids for each text; null and empty texts have no tokens."""
        parts = [self.encode(texts.slice(first, BATCH_TEXTS)) for first in range(0, len(texts), BATCH_TEXTS)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])

    def encode(self, texts: pa.Array) -> pa.Array:
        data, bounds = words.text_buffers(texts)
        starts = chunk_starts(data, bounds)
        chunks = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        chunks = chunks.dictionary_encode()
        ids = self.encode_chunks(chunks.dictionary).take(chunks.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(starts, bounds)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.values)

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Ids of each chunk: those of its pieces in turn, each distinct piece encoded once."""
        pieces, counts = [], []
        for chunk in chunks.to_pylist():
            found = self.pattern.findall(chunk.decode())
            pieces += found
            counts.append(len(found))
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        ids = self.encode_pieces(coded.dictionary.cast(pa.binary())).take(coded.indices)
        ends = ids.offsets.to_numpy()[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.values)

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        whole = [[self.ranks[p]] if p in self.ranks else
                 self.long.encode_ordinary(p.decode()) if len(p) > LONG_PIECE else None for p in pieces.to_pylist()]
        known = pa.array(whole, pa.list_(pa.int32()))
        missing = pc.indices_nonzero(known.is_null())
        if not len(missing):
            return known
        merged = pa.concat_arrays(list(self.merge(pieces.take(missing))))
        at = np.arange(len(pieces))
        at[missing.to_numpy()] = len(pieces) + np.arange(len(missing))
        return pa.concat_arrays([known, merged]).take(pa.array(at))

    def merge(self, pieces: pa.Array) -> Iterator[pa.Array]:
        """Run the recursive query over groups of pieces."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        first = 0
        while first < len(pieces):
            end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + QUERY_SIZE, side="right")) - 1)
            sizes = np.diff(offsets[first:end + 1])
            piece = np.repeat(np.arange(len(sizes)), sizes)
            # A free place after each piece keeps its last row from meeting the next piece's first.
            self.con.register("pieces", pa.table({
                "place": np.arange(len(piece)) + piece, "piece": piece,
                "token": self.byte_tokens[data[offsets[first]:offsets[end]]]}))
            yield self.con.sql(ENCODE).to_arrow_table()["ids"].combine_chunks().cast(pa.list_(pa.int32()))
            first = end


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their pieces: before a single space between two words.

    Only bytes that surely belong to a visible character count as words: ASCII
    and the accented Latin letters. Other places are left uncut, which is safe.
    """
    ascii_word = (data > 0x20) & (data < 0x7F)
    latin = data == 0xC3
    after = np.zeros(len(data), bool)
    after[:-1] = (ascii_word | latin)[1:]
    before = np.zeros(len(data), bool)
    before[1:] = ascii_word[:-1]
    before[2:] |= latin[:-2]
    cut = (data == 0x20) & before & after
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class Decoder:
    """Bytes of lists of token ids. Made once in each task."""

    def __init__(self, vocab: Vocabulary):
        self.con = database(vocabulary=vocab.tokens)
        self.opens = np.zeros(pc.max(vocab.tokens["token"]).as_py() + 1, bool)
        spaced = pc.starts_with(vocab.tokens["bytes"].cast(pa.large_binary()), b" ")
        self.opens[vocab.tokens["token"].filter(spaced).to_numpy()] = True

    def __call__(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list; a null list gives no bytes. Every id must be in the vocabulary."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type)) if ids.null_count else ids
        tokens = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        bounds = ids.offsets.to_numpy().astype(np.int64)
        bounds = bounds - bounds[0]
        cut = self.opens[tokens]
        cut[bounds[:-1][bounds[:-1] < len(tokens)]] = True
        starts = np.flatnonzero(cut)
        runs = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts),
            [None, pa.py_buffer(np.append(starts, len(tokens)) * 4), pa.py_buffer(tokens)]).dictionary_encode()
        parts = pa.concat_arrays([pa.array([], pa.binary()), *self.decode_runs(runs.dictionary)]).take(runs.indices)
        ends = parts.buffers()[1] and np.frombuffer(parts.buffers()[1], np.int32)[np.searchsorted(starts, bounds)]
        if ends is None or not len(parts):
            return pa.array([b""] * len(ids), pa.binary())
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), parts.buffers()[2]])

    def decode_runs(self, runs: pa.Array) -> Iterator[pa.Array]:
        offsets = np.frombuffer(runs.buffers()[1], np.int64)[runs.offset:runs.offset + len(runs) + 1] // 4
        tokens = np.frombuffer(runs.buffers()[2], np.int32) if len(runs) else None
        first = 0
        while first < len(runs):
            end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + QUERY_SIZE, side="right")) - 1)
            sizes = np.diff(offsets[first:end + 1])
            self.con.register("runs", pa.table({
                "run": np.repeat(np.arange(len(sizes)), sizes), "place": np.arange(sizes.sum()),
                "token": tokens[offsets[first]:offsets[end]]}))
            yield self.con.sql(DECODE).to_arrow_table()["bytes"].combine_chunks().cast(pa.binary())
            first = end


def encode(df: DataFrame, vocab: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with a column of the token ids of each whole text, without special tokens.

    Null and empty texts get an empty list. A column of the new name is replaced.
    """
    return df.withColumn(ids, arrow_worker(df.sparkSession, Encoder, vocab, "array<int>")(F.col(text)))


def decode(df: DataFrame, vocab: Vocabulary, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with a column of the bytes that each list of token ids stands for; null gives no bytes."""
    return df.withColumn(decoded, arrow_worker(df.sparkSession, Decoder, vocab, "binary")(F.col(ids)))
