"""Tokens, padding, truncation and batches: golden cases, an independent tokenizer and properties."""

import collections
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from surveyforge.operators import encode
from surveyforge.plans import encode_jobs, prepare_jobs

SMALL_VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "tea", "?", "yes", ",", "warm", "##th",
               "좋", "##아요"]


def vocab_df(spark, tokens=SMALL_VOCAB):
    return spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "token_id bigint, token string")


def ids_of(spark, texts):
    vocab = encode.Vocabulary(vocab_df(spark))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, text string")
    return [r.input_ids for r in encode.tokenize(df, vocab).orderBy("k").collect()]


def test_golden_token_ids(spark):
    got = ids_of(spark, ["Tea? Yes, warmth", "좋아요", "warmer", "", "TEA\u0007?"])
    assert got == [[2, 5, 6, 7, 8, 9, 10, 3], [2, 11, 12, 3], [2, 1, 3], [2, 3], [2, 5, 6, 3]]


def test_one_partition_input_is_tokenized_on_every_core_with_the_same_ids(spark):
    vocab = encode.Vocabulary(vocab_df(spark))
    texts = ["Tea? Yes, warmth", "좋아요", "warmer", "", None] * 40
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string").coalesce(1)
    out = encode.tokenize(df, vocab)
    assert out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    got = {r.k: r.input_ids for r in out.collect()}
    want = {r.k: r.input_ids for r in encode.tokenize(df.repartition(3), vocab).collect()}
    assert len(got) == len(texts) and got == want


def test_overlong_word_is_one_unknown(spark):
    assert ids_of(spark, ["tea" * 34]) == [[2, 1, 3]]


def test_invalid_vocabulary_stops_tokenizing(spark):
    bad = vocab_df(spark, ["[UNK]", "[PAD]", "[CLS]", "[SEP]", "[MASK]", "tea", "tea"])
    report = {r.rule: (r.passed, r.n_bad) for r in encode.validate_vocab(bad).collect()}
    assert report == {"special_ids": (False, 2), "dense_ids": (True, 0), "unique_tokens": (False, 1)}
    with pytest.raises(encode.InvalidVocabulary):
        encode.Vocabulary(bad)


def test_padding_per_split(spark):
    df = spark.createDataFrame([("train", 0, [2, 5, 3]), ("train", 1, [2, 3]), ("test", 0, [2, 3])],
                               "split string, row_index long, input_ids array<int>")
    rows = {(r.split, r.row_index): r for r in encode.pad_per_group(df, 0).collect()}
    assert rows["train", 1].input_ids == [2, 3, 0]
    assert rows["train", 1].attention_mask == [1, 1, 0]
    assert rows["train", 0].attention_mask == [1, 1, 1]
    assert rows["train", 0].token_type_ids == [0, 0, 0]
    assert rows["test", 0].input_ids == [2, 3]


def test_seventy_rows_make_twelve_batches(spark):
    df = spark.range(70).select(F.lit("train").alias("split"), F.col("id").alias("row_index"))
    batches = encode.assign_batches(df).collect()
    sizes = collections.Counter((r.epoch, r.batch_id) for r in batches)
    assert len(sizes) == 12
    assert sorted(sizes.values()) == [6] * 4 + [32] * 8


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_tokens_match_an_independent_wordpiece(spark, data_root):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    for scale in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, scale)
        vocab = dict(duckdb.sql(f"SELECT token, token_id FROM read_parquet('{data_dir}/token_vocab.parquet')")
                     .fetchall())
        tok = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=100))
        tok.normalizer = normalizers.BertNormalizer(clean_text=True, handle_chinese_chars=False,
                                                    strip_accents=False, lowercase=True)
        tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        texts = prepare_jobs.compose_text(spark, data_dir).where(F.col("text").isNotNull())
        ids = encode_jobs.tokenize_corpus(spark, data_dir).withColumnRenamed("row_pos", "rp")
        rows = (texts.join(ids, (texts.row_pos == ids.rp) & (texts.phase == ids.phase))
                .select("text", "input_ids", "n_tokens").collect())
        assert rows
        for r in rows:
            want = [vocab["[CLS]"]] + tok.encode(r.text, add_special_tokens=False).ids + [vocab["[SEP]"]]
            assert list(r.input_ids) == want
            assert r.n_tokens == len(want)


def test_padded_and_truncated_examples(spark, sf):
    padded = encode_jobs.pad_sequences(spark, sf)
    lengths = encode_jobs.tokenized_corpus(spark, sf).groupBy("split").agg(
        F.max("n_tokens").alias("width"), F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("used"))
    want = {r.split: r for r in lengths.collect()}
    checks = padded.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size("input_ids")).alias("lo"), F.max(F.size("input_ids")).alias("hi"),
        F.sum(F.aggregate("attention_mask", F.lit(0), lambda a, x: a + x)).alias("mask"),
        F.sum(F.size(F.filter("token_type_ids", lambda x: x != 0))).alias("nonzero_types"),
        F.count_distinct("row_index").alias("keys")).collect()
    for r in checks:
        w = want[r.split]
        assert r.n == w.n == r.keys
        assert r.lo == r.hi == w.width
        assert r.mask == w.used
        assert r.nonzero_types == 0
    cut = encode_jobs.truncate_sequences(spark, sf)
    assert cut.where(F.size("input_ids") > 64).count() == 0
    ends = cut.select(F.element_at(F.filter("input_ids", lambda x: x != 0), -1).alias("last")).distinct().collect()
    assert [r.last for r in ends] == [3]


def test_batches_cover_each_example_once_per_epoch(spark, sf):
    batches = encode_jobs.assign_batches(spark, sf).cache()
    n_examples = {r.split: r.n for r in encode_jobs.build_examples(spark, sf).groupBy("split")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
    per = batches.groupBy("epoch", "split").agg(F.count(F.lit(1)).alias("n"),
                                                F.count_distinct("row_index").alias("d"),
                                                F.max("batch_id").alias("last")).collect()
    assert len(per) == 8
    for r in per:
        assert r.n == r.d == n_examples[r.split]
        assert r.last == math.ceil(r.n / 32) - 1
    sizes = batches.groupBy("epoch", "split", "batch_id").agg(F.count(F.lit(1)).alias("k"))
    short = sizes.join(batches.groupBy("epoch", "split").agg(F.max("batch_id").alias("batch_id")),
                       ["epoch", "split", "batch_id"], "left_anti")
    assert short.where("k != 32").count() == 0
    first = {r.row_index: r.batch_id for r in batches.where("epoch = 1 AND split = 'test'").collect()}
    second = {r.row_index: r.batch_id for r in batches.where("epoch = 2 AND split = 'test'").collect()}
    assert first != second
    again = {r.row_index: r.batch_id for r in encode_jobs.assign_batches(spark, sf)
             .where("epoch = 1 AND split = 'test'").collect()}
    assert again == first


def test_length_reports_match_a_brute_force(spark, sf):
    rows = encode_jobs.tokenized_corpus(spark, sf).select("split", "n_tokens", "input_ids").collect()
    by = collections.defaultdict(list)
    unk = collections.Counter()
    for r in rows:
        by[r.split].append(r.n_tokens)
        unk[r.split] += sum(1 for x in r.input_ids if x == 1)
    stats = {r.split: r for r in encode_jobs.token_length_stats(spark, sf).collect()}
    for split, lens in by.items():
        s = stats[split]
        assert (s.n_rows, s.min_len, s.max_len, s.n_over_64) == (len(lens), min(lens), max(lens),
                                                                sum(1 for x in lens if x > 64))
        assert math.isclose(s.mean_len, sum(lens) / len(lens))
    for r in encode_jobs.token_length_quantiles(spark, sf).collect():
        lens = sorted(by[r.split])
        n = len(lens)
        ranks = [i + 1 for i, v in enumerate(lens) if v == r.value_len]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)
    for r in encode_jobs.unknown_token_rate(spark, sf).collect():
        assert r.n_tokens == sum(by[r.split]) - 2 * len(by[r.split])
        assert r.n_unknown == unk[r.split]
    waste = {r.split: r for r in encode_jobs.padding_waste(spark, sf).collect()}
    for split, lens in by.items():
        w = waste[split]
        assert w.width == max(lens)
        assert w.n_pad == len(lens) * max(lens) - sum(lens)


def test_oov_words_match_a_brute_force(spark, sf):
    from tokenizers import models, normalizers, pre_tokenizers

    vocab = dict(duckdb.sql(f"SELECT token, token_id FROM read_parquet('{sf}/token_vocab.parquet')").fetchall())
    wordpiece = models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=100)
    norm = normalizers.BertNormalizer(clean_text=True, handle_chinese_chars=False, strip_accents=False,
                                      lowercase=True)
    pre = pre_tokenizers.BertPreTokenizer()
    counts = collections.Counter()
    for r in prepare_jobs.compose_text(spark, sf).where(F.col("text").isNotNull()).collect():
        counts.update(w for w, _ in pre.pre_tokenize_str(norm.normalize_str(r.text)))
    unknown = {w: n for w, n in counts.items() if [t.id for t in wordpiece.tokenize(w)] == [vocab["[UNK]"]]}
    want = sorted(unknown.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.word, r.n) for r in encode_jobs.oov_words(spark, sf).orderBy("rank").collect()]
    assert got == want
