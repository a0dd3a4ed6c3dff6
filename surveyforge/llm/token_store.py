"""Token ids packed at a fixed bit width, in blocks that NumPy unpacks at once.

A store is a folder of Parquet files. Each row is a block of whole documents:

- ``part``, ``start``: file order, and the ids before the block within the part;
- ``bits``: width of an id, the fewest bits that hold every id of the vocabulary;
- ``n_tokens``, ``packed``: the block's ids, one after the other, lowest bit first;
- ``doc_ids``, ``ends``: its documents in order, and the place after the last id of each.

Documents ascend by id across parts, blocks and rows. As every id has the same
width, the id at any place is found by arithmetic, and a reader of one place
needs one block. Spark writes the files, so they land on any file system it
reaches, and a task that is run again replaces its own output.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from surveyforge.llm.word_ids import text_groups, word_bpe

#: A block closes with the document that brings it to this many ids.
BLOCK_TOKENS = 1 << 18
STORE = "part int, start long, bits int, n_tokens long, packed binary, doc_ids array<long>, ends array<long>"
BLOCK = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("bits", pa.int32()), ("n_tokens", pa.int64()),
                   ("packed", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])


def bits_for(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    places = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(places.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids at places ``start`` to ``end`` of a block, reading only their bytes."""
    if bits == 16:
        return np.frombuffer(packed, "<u2", end - start, start * 2).astype(np.uint32)
    first = start * bits // 8
    data = np.frombuffer(packed, np.uint8, -(-end * bits // 8) - first, first)
    places = np.unpackbits(data, bitorder="little")[start * bits - first * 8:][:(end - start) * bits]
    return places.reshape(-1, bits) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def blocks(definition: Broadcast, end_id: int, bits: int):
    """Encode a sorted partition of ``part, doc_id, text`` and pack it into rows of the store."""
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_bpe(definition.value)
        part, start, held, doc_ids, ends = 0, 0, [], [], [0]

        def block() -> pa.RecordBatch:
            row = {"part": part, "start": start, "bits": bits, "n_tokens": ends[-1],
                   "packed": pack(np.concatenate(held), bits), "doc_ids": doc_ids, "ends": ends[1:]}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK)

        for batch in batches:
            for first, texts in text_groups(batch["text"]):
                part = batch["part"][0].as_py()
                ids, own = encode(texts, end_id)
                for doc_id, a, b in zip(batch["doc_id"][first:first + len(texts)].to_pylist(), [0, *own], own):
                    held.append(ids[a:b])
                    doc_ids.append(doc_id)
                    ends.append(ends[-1] + int(b - a))
                    if ends[-1] >= BLOCK_TOKENS:
                        yield block()
                        start, held, doc_ids, ends = start + ends[-1], [], [], [0]
        if held:
            yield block()
    return pack_partition


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``doc_id, text`` and write the ids to a new store at ``path``.

    ``tokenizer`` is the path of a definition file of the tokenizers library.
    ``end_id`` follows each document; a null or empty text has only that id. Rows
    without doc_id come first, and rows that repeat one stand side by side.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as definition:
        model = definition.read()
    bits = bits_for(max(Tokenizer.from_str(model).get_vocab_size(), end_id + 1))
    parts = max(docs.rdd.getNumPartitions(), 1)
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.crc32(F.col("text").cast("binary")))
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(blocks(spark.sparkContext.broadcast(model), end_id, bits), STORE).write.parquet(path))


def id_checksums(bits: int):
    """A column function of ``length, packed``: unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def checksums(lengths: pa.Array, packed: pa.Array) -> pa.Array:
        pairs = zip(lengths.to_pylist(), packed.to_pylist())
        return pa.array([zlib.crc32(unpack(ids, bits, 0, length).astype("<u4")) for length, ids in pairs], pa.int64())

    return F.arrow_udf(checksums, "long", F.ArrowUDFType.SCALAR)


def document_checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["packed"], row["bits"], 0, row["n_tokens"]).astype("<u4")
            bounds = [0, *row["ends"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": pa.array(np.array(bounds[:-1]) + row["before"] + row["start"], pa.int64()),
                "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())})


def stored_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a store with ``before``, the number of ids in all earlier parts."""
    store = spark.read.schema(STORE).parquet(path)
    sizes = store.groupBy("part").agg(F.sum("n_tokens").alias("size")).alias("own")
    # One row per written file: the running total over them is a small table at any size of the store.
    earlier = sizes.selectExpr("part", "coalesce(sum(size) over (order by part rows between unbounded preceding and 1 preceding), 0) as before")
    return store.join(F.broadcast(earlier), "part")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, computed from the packed ids of a store."""
    return stored_blocks(spark, path).mapInArrow(
        document_checks, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_tokens(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """The ids at places ``start`` to ``end`` of the whole store; only the blocks that hold them are read."""
    first = F.col("before") + F.col("start")
    rows = (stored_blocks(spark, path).where((first < end) & (first + F.col("n_tokens") > start))
            .select(first.alias("first"), "bits", "n_tokens", "packed").orderBy("first").toLocalIterator())
    found = [unpack(r["packed"], r["bits"], max(start - r["first"], 0), min(end - r["first"], r["n_tokens"])) for r in rows]
    return np.concatenate(found) if found else np.zeros(0, np.uint32)
