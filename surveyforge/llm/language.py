"""Language identification: word frequencies first, shorter and shorter character n-grams for unseen words.

A known word scores the log of its frequency in each language. An unseen word is
covered from left to right by the longest n-grams that the training texts hold,
with a discount for every character that an n-gram falls short of the longest,
as in stupid backoff. The language with the largest sum over all words wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from surveyforge.llm.tables import written
from surveyforge.llm.workers import arrow_worker, hashed_share

WORD = r"(\p{L}[\p{L}\p{M}]*)"
UNKNOWN = "und"
LONGEST_GRAM = 5
BACKOFF = -0.9
#: Documents to learn from, shared out evenly among the languages and chosen by a hash of their id.
TRAINING_DOCUMENTS = 5_000
#: Documents to learn each language from, however many languages there are.
LEAST_DOCUMENTS = 200
#: Words kept, and n-grams of each length: those with the largest share of any language's words first.
VOCABULARY = 20_000
#: Words whose scores a task remembers before it starts afresh.
MEMORY = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequency of each unit (a word, or ``#`` and an n-gram) in each language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    units: dict[str, int]
    scores: np.ndarray


def training_shares(totals: dict[str, int], documents: int) -> dict[str, float]:
    """Share of each language's documents to learn from. What small languages lack goes to larger ones."""
    shares, left = {}, documents
    for others, lang in zip(range(len(totals), 0, -1), sorted(totals, key=totals.get)):
        rows = min(totals[lang], max(left // others, LEAST_DOCUMENTS))
        shares[lang] = rows / totals[lang]
        left -= rows
    return shares


def learn_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS,
                    vocabulary: int = VOCABULARY) -> LanguageModel:
    """Fit on about ``documents`` of the rows of ``doc_id, text, lang`` that have a text and a lang.

    Every language is learned, however rare: from all its documents if it has few.
    What reaches the driver is bounded by ``vocabulary`` and the number of
    languages. Without usable rows the model knows no language.
    """
    usable = docs.where("text is not null and lang is not null")
    totals = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros(0), {}, np.zeros((0, 0)))
    shares = F.create_map(*[F.lit(x) for pair in training_shares(totals, documents).items() for x in pair])
    chosen = hashed_share(usable, ["doc_id"], F.element_at(shares, F.col("lang")))
    words = (chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD))).alias("unit"))
             .groupBy("lang", "unit").agg(F.count("*").alias("n")))
    edged = F.concat(F.lit(" "), F.col("unit"), F.lit(" "))
    grams = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(edged) - (size - 1), F.lit(1))),
                    lambda at, size=size: F.concat(F.lit("#"), F.substring(edged, at, F.lit(size))))
        for size in range(1, LONGEST_GRAM + 1)]))
    counts = written(words.union(words.select("lang", F.explode(grams).alias("unit"), "n"))
              .groupBy("unit").agg(*[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{k}")
                                     for k, lang in enumerate(languages)]))
    sizes = counts.where(~F.col("unit").startswith("#")).agg(*[F.sum(f"n{k}") for k in range(len(languages))]).first()
    share = F.array_max(F.array(*[F.col(f"n{k}") / (size or 1) for k, size in enumerate(sizes)]))
    units, scores = {}, []
    for size in range(LONGEST_GRAM + 1):
        kind = F.col("unit").startswith("#") & (F.length("unit") == size + 1) if size else ~F.col("unit").startswith("#")
        top = counts.where(kind).orderBy(share.desc(), "unit").limit(vocabulary).toArrow()
        units |= {unit: len(units) + i for i, unit in enumerate(top["unit"].to_pylist())}
        n = np.stack([top[f"n{k}"].to_numpy() for k in range(len(languages))], axis=1)
        # An unseen unit is equally unlikely in all languages, also in those with little text.
        total = np.maximum(n.sum(axis=0), 1)
        scores.append(np.log(n / total + 0.5 / total.max()))
    priors = np.array([totals[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), units, np.concatenate(scores))


class Scorer(dict):
    """Rows of remembered word scores; a missing word is scored when first asked for."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.word = regex.compile(WORD)
        self.rows = np.zeros((MEMORY, len(model.languages)))

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        self.rows[at] = self.score(word)
        return at

    def score(self, word: str) -> np.ndarray:
        units, scores = self.model.units, self.model.scores
        if word in units:
            return scores[units[word]]
        total, at, edged = np.zeros(len(self.model.languages)), 0, f" {word} "
        while at < len(edged):
            for size in range(LONGEST_GRAM, 0, -1):
                unit = units.get("#" + edged[at:at + size])
                if unit is not None:
                    total = total + scores[unit] + BACKOFF * (LONGEST_GRAM - size)
                    break
            at += size
        return total

    def __call__(self, texts: pa.Array) -> pa.Array:
        languages, found, sure = self.model.languages, [], []
        for text in texts:
            words = self.word.findall((text.as_py() or "").lower())
            if not words or not languages:
                found.append(UNKNOWN)
                sure.append(0.0)
                continue
            total = self.model.priors.copy()
            for first in range(0, len(words), MEMORY // 2):
                part = words[first:first + MEMORY // 2]
                if len(self) + len(part) > MEMORY:
                    self.clear()
                total += self.rows[[self[w] for w in part]].sum(axis=0)
            best = int(total.argmax())
            found.append(languages[best])
            sure.append(float(1 / np.exp(total - total[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                                          names=["lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text of ``docs``.

    ``score`` is the language's share of the probability. A text that is null or
    has no letter is ``und`` with score 0, as is every text if no language was
    learned. Equal scores go to the language first in the alphabet.
    """
    predict = arrow_worker(docs.sparkSession, Scorer, model, "struct<lang_pred:string,score:double>")
    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")
