"""Toxicity classifier that is held to equal scores when only an identity term changes.

The features of a text are the words and word parts in it that set toxic and
other training texts apart. Logistic regression over them would learn that a
group's name is toxic if insults often stand beside it. So every labelled
sentence that names a group is paired with its counterfactual, the same sentence
naming another group, and the loss grows with the difference of their scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from surveyforge.llm.tables import written
from surveyforge.llm.workers import arrow_worker, bounded_share

WORD = r"(\p{L}[\p{L}\p{M}]*)"
SENTENCE_END = r"(?<=[.!?\n])\s+"
#: Names that can stand for each other within a group without changing whether a sentence is toxic.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("transgender", "cisgender"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino", "arab"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("immigrants", "refugees", "natives"), ("disabled", "blind", "deaf"), ("old", "young"),
)
PARTS = (4, 5, 6)
#: Labelled documents to learn from, chosen evenly by a hash of their id, and features kept.
TRAINING_DOCUMENTS = 20_000
FEATURES = 1_000
COUNTERFACTUAL_WEIGHT = 1.0
#: How much a toxic document counts against another; toxic ones are the rarer class.
TOXIC_IMPORTANCE = 5.0
DECAY = 3e-4
STEPS = 400
#: Words whose features a task remembers before it starts afresh.
MEMORY = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    units: dict[str, int]
    weights: np.ndarray
    bias: float


class Features(dict):
    """Feature numbers of each word, worked out when a word is first met."""

    def __init__(self, units: dict[str, int]):
        self.units = units
        self.word = regex.compile(WORD)

    def __missing__(self, word: str) -> tuple[int, ...]:
        edged = f" {word} "
        parts = {word, *("#" + edged[i:i + n] for n in PARTS for i in range(len(edged) - n + 1))}
        if len(self) >= MEMORY:
            self.clear()
        found = self[word] = tuple(self.units[p] for p in parts if p in self.units)
        return found

    def of(self, text: str | None) -> list[int]:
        return sorted({f for word in set(self.word.findall((text or "").lower())) for f in self[word]})


def swapped(sentence: str) -> str:
    """The lower-case sentence with every identity term replaced by the next one of its group."""
    return TERMS.sub(lambda m: NEXT_TERM[m[0]], sentence)


NEXT_TERM = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
TERMS = regex.compile(r"\b(?:" + "|".join(NEXT_TERM) + r")\b")


def training_rows(units: dict[str, int]):
    """Per text: its features, and those of each sentence naming a group, before and after the swap."""
    features = Features(units)

    def rows(texts: pa.Array) -> pa.Array:
        found, before, after = [], [], []
        for text in texts.to_pylist():
            named = [s for s in regex.split(SENTENCE_END, (text or "").lower()) if TERMS.search(s)]
            found.append(features.of(text))
            before.append([features.of(s) for s in named])
            after.append([features.of(swapped(s)) for s in named])
        ids = pa.list_(pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(found, ids), pa.array(before, pa.list_(ids)), pa.array(after, pa.list_(ids))],
            names=["found", "before", "after"])
    return rows


def learn_toxicity(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, features: int = FEATURES,
                   counterfactual_weight: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fit on about ``documents`` rows of ``doc_id, text, toxic``; rows without a label are left out.

    The driver receives only feature numbers of that bounded sample. Without
    labelled rows, or with one class only, the model gives the share of toxic rows.
    """
    usable = labelled.where("toxic is not null").select("doc_id", "text", "toxic")
    chosen = written(bounded_share(usable, ["doc_id"], documents, usable.count()))
    units = {unit: i for i, unit in enumerate(telling_features(chosen, features))}
    row = arrow_worker(labelled.sparkSession, training_rows, units,
                       "struct<found:array<int>,before:array<array<int>>,after:array<array<int>>>")
    rows = chosen.select("toxic", row("text").alias("r")).select("toxic", "r.*").toArrow()
    before = [s for text in rows["before"].to_pylist() for s in text]
    after = [s for text in rows["after"].to_pylist() for s in text]
    weights, bias = fitted(rows["found"].to_pylist(), rows["toxic"].to_numpy().astype(float),
                           before, after, len(units), counterfactual_weight)
    return ToxicityModel(units, weights, bias)


def telling_features(chosen: DataFrame, features: int) -> list[str]:
    """Words and word parts whose share of toxic documents is furthest from chance, and all identity terms."""
    words = (chosen.select("toxic", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD)))).alias("unit"))
        .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    edged = F.concat(F.lit(" "), F.col("unit"), F.lit(" "))
    parts = F.array_distinct(F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(edged) - (size - 1), F.lit(1))),
                    lambda at, size=size: F.concat(F.lit("#"), F.substring(edged, at, F.lit(size))))
        for size in PARTS])))
    counts = (words.union(words.select(F.explode(parts).alias("unit"), "toxic", "n"))
              .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where("n >= 3"))
    share = chosen.agg(F.avg("toxic")).first()[0] or 0.0
    distance = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
    top = counts.orderBy(F.abs(distance).desc(), "unit").limit(features).select("unit").toArrow()
    return list(dict.fromkeys([*top["unit"].to_pylist(), *NEXT_TERM]))


class Incidence:
    """Rows of feature numbers as a sparse matrix of ones."""

    def __init__(self, rows: list[list[int]], features: int):
        self.rows, self.features = len(rows), features
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.array([f for r in rows for f in r], np.int64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.rows)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.features)


def fitted(found, labels, before, after, features: int, counterfactual_weight: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss, weight decay and the squared score changes of the swaps."""
    weights = np.zeros(features)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    if labels.min(initial=1) == labels.max(initial=0):
        return weights, bias
    importance = np.where(labels == 1, TOXIC_IMPORTANCE, 1.0)
    importance /= importance.sum()
    texts, old, new = (Incidence(rows, features) for rows in (found, before, after))
    first, second = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, STEPS + 1):
        error = (1 / (1 + np.exp(-texts.times(weights) - bias)) - labels) * importance
        slope = texts.back(error) + 2 * DECAY * weights
        if len(before):
            change = 2 * counterfactual_weight * (old.times(weights) - new.times(weights)) / len(before)
            slope += old.back(change) - new.back(change)
        slope = np.append(slope, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights = weights - move[:-1]
        bias -= move[-1]
    return weights, float(bias)


def scorer(model: ToxicityModel):
    features = Features(model.units)

    def scores(texts: pa.Array) -> pa.Array:
        sums = [model.weights[features.of(text.as_py())].sum() + model.bias for text in texts]
        return pa.array(1 / (1 + np.exp(-np.array(sums, float))), pa.float64())
    return scores


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Probability that the whole text is toxic; a null text scores like an empty one."""
    return arrow_worker(docs.sparkSession, scorer, model, "double")(docs["text"])


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns kept."""
    return docs.where(toxicity_score(docs, model) < threshold)
