"""Alignment of two tokenizers, against a plain merge of the tokens of whole texts."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from surveyforge.llm import alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "one", "two  spaces\n\nand lines \n x", "É ß 한국어 😀 x\x1cy\xa0 z", "a▁b", "<|endoftext|> </s> <0x0A>",
         "the same words, the same words; unbelievable tokenization", "the same words", "the same words", "x" * 5000, "word and " * 3000]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Counts and groups of every text, token by token."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    characters = alignment.byte_characters()
    found, documents = [], Counter()
    for text in texts:
        tokens = [(i, bytes(characters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        others = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                  for i in b.encode(text or "")]
        if not text or not b"".join(x for _, x in tokens) == b"".join(x for _, x in others) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        owner = [[i for i, (_, x) in enumerate(side) for _ in x] for side in (tokens, others)]
        links = [(tokens[i][0], others[j][0]) for i, j in sorted(set(zip(*owner)))]
        ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (tokens, others)]
        groups = defaultdict(lambda: ([], []))
        for k, side in enumerate((tokens, others)):
            end = 0
            for i, x in side:
                end += len(x)
                groups[min(e for e in ends[0] & ends[1] if e >= end) if len(text) < 1000 else end][k].append(str(i))
        found.append((tokens, others, links, ";".join(",".join(x) + "|" + ",".join(y) for _, (x, y) in sorted(groups.items()))))
        documents.update(set(links))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [(len(x), len(y), len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links), groups)
            for x, y, links, groups in found]


@pytest.mark.parametrize("shared_pairs", [alignment.SHARED_PAIRS, 0])
def test_alignment_equals_a_plain_merge(spark, shared_pairs):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, pair string").repartition(3)
    rows = {r.doc_id: r for r in alignment.align_tokenizers(docs, A, B, shared_pairs).collect()}
    assert len(rows) == len(TEXTS)
    for i, (n_a, n_b, n_links, n_best, count_sum, groups) in enumerate(plain_alignment(TEXTS)):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, n_links, n_best, count_sum), TEXTS[i]
        assert r.n_groups == (r.groups.count(";") + 1 if r.groups else 0)
        if len(TEXTS[i] or "") < 1000:
            assert r.groups == groups


def test_no_documents_give_no_rows(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0


@pytest.mark.parametrize("size", [1, 3, 100])
def test_merge_does_not_depend_on_where_it_is_cut(size, monkeypatch):
    random = np.random.default_rng(size)
    a, b = (np.unique(np.append(random.integers(1, 900, 300), 900)) for _ in range(2))
    monkeypatch.setattr(alignment, "PIECE_ENDS", size)
    link_a, link_b, a_closes, b_closes = alignment.overlaps(a, b)
    want = {(np.searchsorted(a, e), np.searchsorted(b, e)) for e in {*a, *b}}
    assert len(link_a) == len(want) and set(zip(link_a, link_b)) == want
    assert (a[a_closes] == np.intersect1d(a, b)).all() and (b[b_closes] == np.intersect1d(a, b)).all()
