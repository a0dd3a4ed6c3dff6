"""Subword tokenization of composed texts: word splitting and greedy WordPiece.

Normalisation and the split into words run as built-in Spark expressions
(JVM side, inside whole-stage code generation). Only the greedy
longest-match cut of each word into vocabulary pieces, a short loop over a
dictionary, runs in Python, as an Arrow-batched iterator pandas UDF with a
per-task memo, so each distinct word of a partition is cut once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Special tokens and the ids they must have in the vocabulary.
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
PAD, UNK, CLS, SEP = "[PAD]", "[UNK]", "[CLS]", "[SEP]"

# Prefix of a piece that continues a word.
CONTINUATION = "##"

# A word longer than this many characters becomes one unknown token.
MAX_WORD_CHARS = 100

# Punctuation: every Unicode punctuation character and every ASCII symbol.
_PUNCT = r"\p{P}\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E"
WORD_OR_PUNCT = rf"[{_PUNCT}]|[^{_PUNCT}\p{{IsWhite_Space}}]+"
# Control and format characters other than tab, newline and carriage return.
CONTROL = r"[\p{Cc}\p{Cf}&&[^\t\n\r]]"


def split_words(text: Column) -> Column:
    """Lower-cased words of a text: runs between white space, with each punctuation mark on its own."""
    cleaned = F.regexp_replace(F.lower(text), CONTROL, "")
    return F.regexp_extract_all(cleaned, F.lit(WORD_OR_PUNCT), 0)


def cut_word(word: str, vocab: dict[str, int], unk_id: int) -> list[int]:
    """Greedy longest-match WordPiece ids of one word; one unknown id if it cannot be cut."""
    if len(word) > MAX_WORD_CHARS:
        return [unk_id]
    ids = []
    start = 0
    while start < len(word):
        end = len(word)
        found = None
        while start < end:
            piece = word[start:end] if start == 0 else CONTINUATION + word[start:end]
            found = vocab.get(piece)
            if found is not None:
                break
            end -= 1
        if found is None:
            return [unk_id]
        ids.append(found)
        start = end
    return ids


def wordpiece_udf(vocab_bc, unk_id: int):
    """Pandas UDF: array of words to the flat array of their piece ids.

    This module is shipped to Python workers by value, so executors need only
    PySpark and pandas, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocab_bc.value
        memo: dict[str, list[int]] = {}
        for words in batches:
            out = []
            for ws in words:
                if ws is None:
                    out.append(None)
                    continue
                ids: list[int] = []
                for w in ws:
                    cut = memo.get(w)
                    if cut is None:
                        cut = cut_word(w, vocab, unk_id)
                        if len(memo) < 200_000:
                            memo[w] = cut
                    ids.extend(cut)
                out.append(ids)
            yield pd.Series(out)

    return pieces
