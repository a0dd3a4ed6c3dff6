"""Token ids of whole texts by way of their distinct words.

Texts repeat their words, so each word is encoded once, its ids are remembered,
and the ids of a text are gathered from them in NumPy passes. A worker process
keeps what it has learned for the tasks that it runs later.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that a process remembers before it starts afresh.
MEMORY = 500_000
#: New words that the tokenizer takes at once; it needs far more memory for each than its ids do.
NEW_WORDS = 20_000
#: Bytes of text whose words are held at once; a longer text is taken alone.
GROUP_BYTES = 4 << 20
#: A full stop or comma at the end of a word is looked up apart from it.
STOPPED = r"([a-z\x{df}-\x{ff}])([.,])(\s|$)"


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[start:start + count]`` of every start and count, one after the other."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


def text_groups(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about GROUP_BYTES, each with the position of its first."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + GROUP_BYTES, side="right")))
        yield first, texts.slice(first, end - first)
        first = end


class WordMemory:
    """Ids of words, from a function that takes a list of new words and returns ids and their number in each."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.counts, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def places_of(self, words: pa.Array) -> np.ndarray:
        """The place of each word in what is remembered, after new ones were added."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.places) > MEMORY:
            self.forget()
        places = np.fromiter(map(self.places.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(places < 0)
        for first in range(0, len(unknown), NEW_WORDS):
            some = unknown[first:first + NEW_WORDS]
            new = [distinct[i] for i in some]
            ids, counts = self.encode(new)
            places[some] = np.arange(len(self.places), len(self.places) + len(new))
            self.places.update(zip(new, places[some].tolist()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
        return places[coded.indices.to_numpy()]

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` in order, and how many each word has."""
        places = self.places_of(words)
        return gathered(self.ids, self.starts[places], self.counts[places]), self.counts[places]


class WordBpe:
    """Encodes texts with a word BPE of the tokenizers library, whose tokens mark the end of a word.

    The tokenizer must lower-case, drop white space, and cut letters from other
    characters, so that a text's ids are those of its words in turn.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.memory = WordMemory(self.encode_words)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One call for all words of letters alone, as each of them ends with its only closing token."""
        plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        joined = self.tokenizer.encode_batch_fast([" ".join(w for w, p in zip(words, plain) if p)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, np.int32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != plain.sum():
            plain[:], ids, ends = False, ids[:0], ends[:0]
        others = [e.ids for e in self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)]
        counts, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        counts[plain], starts[plain] = np.diff(ends, prepend=0), np.concatenate([[0], ends])[:-1]
        counts[~plain] = [len(x) for x in others]
        starts[~plain] = len(ids) + np.cumsum(counts[~plain]) - counts[~plain]
        return gathered(np.concatenate([ids, *[np.array(x, np.int32) for x in others]]), starts, counts), counts

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` with ``end_id`` after each, and the end of each text's ids; a null text is empty."""
        texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), STOPPED, r"\1 \2\3")
        words = pc.ascii_split_whitespace(texts)
        ids, counts = self.memory(words.flatten())
        before = np.concatenate([[0], np.cumsum(counts)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        ends = before[1:] + np.arange(1, len(texts) + 1)
        closed = np.full(len(ids) + len(texts), end_id, np.int32)
        inside = np.ones(len(closed), bool)
        inside[ends - 1] = False
        closed[inside] = ids
        return closed, ends


@lru_cache(maxsize=2)
def word_bpe(definition: str) -> WordBpe:
    """The encoder of a definition, kept for later tasks of the same process."""
    return WordBpe(definition)
