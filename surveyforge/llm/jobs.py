"""Jobs over a folder of Parquet tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from surveyforge.llm import alignment, bpe, decontamination, language, lines, near_duplicates, neighbours, packing, secret_scan, sharding, token_store, toxicity
from surveyforge.llm.workers import bounded_share
from surveyforge.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest measure its accuracy."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(fold(4) != 2))
    return (language.identify_languages(docs, model)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether the document is the one to keep."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def byte_bpe_documents(spark: SparkSession, data_dir: str,
                       tokenizer_dir: str = os.environ.get("TOKENIZER_DIR", "")) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as sizes and checksums."""
    vocab = bpe.read_vocabulary(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, vocab), vocab).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with their toxicity label, from four fifths of the labelled documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    return docs.join(labels, "doc_id").where(fold(5) != 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the fifth that is never learned from measures its accuracy."""
    model = toxicity.learn_toxicity(labelled_documents(spark, data_dir))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity.toxicity_score(docs, model).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str = os.environ.get("TOKENIZER_DIR", "")) -> DataFrame:
    """Every document written to a packed token store and read back: its place, size and checksum there."""
    path = scratch_path(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    token_store.write_store(docs, path, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=2)
    return token_store.stored_documents(spark, path)


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str = os.environ.get("TOKENIZER_DIR", "")) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer match in every document, with the groups as a checksum."""
    a, b = (os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokenizers(table(spark, data_dir, "documents"), a, b).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str = os.environ.get("TOKENIZER_DIR", ""),
                     capacity: int = 4096) -> DataFrame:
    """Every document as token pieces, packed into as few sequences of ``capacity`` as were found."""
    pieces = packing.tokenized_pieces(table(spark, data_dir, "documents"), os.path.join(tokenizer_dir, "word_bpe_49k.json"), 1, capacity)
    return packing.pack_pieces(pieces, capacity).select(
        "doc_id", "piece", "start", "length", token_store.id_checksums(16)("length", "packed").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the share of each item's words that the document holds."""
    return decontamination.contaminated_documents(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document written to one of the shards and read back: its size, checksum and place there."""
    path = scratch_path(spark, "shards")
    docs = table(spark, data_dir, "documents")
    sharding.write_shards(docs, shards, path)
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, path, docs.schema).select(
        "doc_id", (F.octet_length(text) + sharding.ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str, sample_documents: int = 20_000) -> DataFrame:
    """Secrets in every document: counts of the known forms, and the places of all that were found."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    sample = bounded_share(docs, ["doc_id"], sample_documents, docs.count())
    transitions = secret_scan.learn_transitions(secret_scan.labelled_strings(sample))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return secret_scan.find_secrets(docs, transitions).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of the corpus, exactly or nearly, by document and place."""
    return lines.repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "place")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
