"""Secrets in texts: known forms by pattern, and random strings by character Markov models.

Two first-order models are trained from labelled samples, one of random strings
(keys, hashes) and one of ordinary identifiers and words. A long unbroken string
is reported as ``random`` if the log-likelihood ratio of the two exceeds
``THRESHOLD``. This finds keys that no pattern knows, beside those of known form.

All of it is built from Spark's own functions. A pattern's places in a text come
from the lengths of its matches and of the pieces between them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Kinds in the order that spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED_LENGTH = 12
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ORDINARY = r"[A-Za-z][A-Za-z0-9_-]{7,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Natural log of how much likelier the string must be under the model of random strings.
THRESHOLD = 12.0

#: Matches whose places are listed at once.
BLOCK = 128
#: Weight, in samples, of how frequent a character is at all when its frequency after another one is estimated.
BACKOFF = 20.0
#: Least share of a character that the samples lack.
UNSEEN = 0.001

SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, pattern: str, kind: int, passes=None) -> Column:
    """Places of the leftmost non-overlapping matches of ``pattern`` for which ``passes`` holds.

    Places count characters from 0, and ``end`` is the place after the last one.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(so_far: Column, step: Column) -> Column:
        # Appending copies what was found, so it starts afresh for every BLOCK steps.
        start = so_far["at"] + F.length(step["gap"])
        end = start + F.length(step["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        found = F.concat(so_far["found"], span)
        if passes is not None:
            found = F.when(passes(step["match"]), found).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    steps = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    steps = F.filter(steps, lambda step: step["match"].isNotNull())
    nothing = F.array().cast(SPANS)

    def add_block(steps: Column, so_far: Column, first: Column) -> Column:
        block = F.aggregate(F.slice(steps, first, F.lit(BLOCK)), F.struct(so_far["at"].alias("at"), nothing.alias("found")), add)
        return F.get(F.transform(F.array(block), lambda b: F.struct(
            b["at"].alias("at"), F.concat(so_far["found"], F.array(b["found"])).alias("found"))), F.lit(0))

    # The steps are worked out once, as the only element of an array.
    total = F.get(F.transform(F.array(steps), lambda steps: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(BLOCK)),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found")), lambda so_far, first: add_block(steps, so_far, first))), F.lit(0))
    return F.when(text.rlike(pattern), F.flatten(total["found"])).otherwise(nothing)


def known_secrets(text: Column) -> Column:
    """Spans of assigned passwords and tokens, access keys and long hexadecimal strings."""
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGNED, 2)) >= ASSIGNED_LENGTH
    return F.concat(spans(text, ASSIGNED, 0, long_enough), spans(text, ACCESS_KEY, 1), spans(text, HEX, 2))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Samples ``value, is_random`` from texts: values of known secrets, and words and identifiers outside them."""
    text = F.coalesce("text", F.lit(""))
    secret = F.flatten(F.array(
        F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2)), F.regexp_extract_all(text, F.lit(ACCESS_KEY), F.lit(0)),
        F.regexp_extract_all(text, F.lit(HEX), F.lit(0))))
    plain = text
    for pattern in (ASSIGNED, ACCESS_KEY, HEX, r"\S*[0-9+/=]\S*"):
        plain = F.regexp_replace(plain, pattern, " ")
    return (docs.select(F.explode(F.filter(secret, lambda s: F.length(s) >= ASSIGNED_LENGTH)).alias("value"))
            .withColumn("is_random", F.lit(True))
            .union(docs.select(F.explode(F.regexp_extract_all(plain, F.lit(ORDINARY), F.lit(0))).alias("value"))
                   .withColumn("is_random", F.lit(False))))


def learn_transitions(samples: DataFrame) -> list[float]:
    """Log ratio of each character's probability after another, random strings over ordinary ones.

    A pair that the samples lack falls back to how frequent its second character is in them.

    The result has a fixed size. Without samples of both kinds every ratio is 0,
    so that no string is reported.
    """
    size = len(ALPHABET) + 1
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1),
                        lambda at: code(F.substring("value", at, F.lit(1))) * size
                        + code(F.substring("value", at + 1, F.lit(1))))
    counts = (samples.where(F.length("value") > 1).select("is_random", F.explode(pairs).alias("pair"))
              .groupBy("is_random", "pair").count().collect())
    if len({row["is_random"] for row in counts}) < 2:
        return [0.0] * size**2
    chance = {}
    for kind in (True, False):
        pairs = [[0] * size for _ in range(size)]
        for row in counts:
            if row["is_random"] == kind:
                pairs[row["pair"] // size][row["pair"] % size] = row["count"]
        seen = [sum(column) for column in zip(*pairs)]
        share = [(n / sum(seen) + UNSEEN) / (1 + size * UNSEEN) for n in seen]
        chance[kind] = [(n + BACKOFF * share[j]) / (sum(row) + BACKOFF) for row in pairs for j, n in enumerate(row)]
    return [math.log(a / b) for a, b in zip(chance[True], chance[False])]


def code(character: Column) -> Column:
    """Place of a character in ALPHABET, 0 for any other."""
    return F.position(character, F.lit(ALPHABET))


def random_strings(text: Column, transitions: list[float]) -> Column:
    """Spans of long strings that the model of random strings explains better than the ordinary one."""
    size = len(ALPHABET) + 1
    ratios = F.split(F.lit(",".join(f"{r:.4f}" for r in transitions)), ",").cast("array<double>")

    def is_random(match: Column) -> Column:
        pairs = F.sequence(F.lit(1), F.length(match) - 1)
        return F.aggregate(pairs, F.lit(0.0), lambda total, at: total + F.get(
            ratios, code(F.substring(match, at, F.lit(1))) * size + code(F.substring(match, at + 1, F.lit(1))))) > THRESHOLD

    return spans(text, CANDIDATE, 3, is_random)


def find_secrets(docs: DataFrame, transitions: list[float]) -> DataFrame:
    """``doc_id, known, secrets``: spans of known forms, and of all kinds, by place and then kind.

    A span is ``start, kind, end`` with the kind's number in KINDS. A random string
    may lie over a known secret. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", known_secrets(text).alias("known"), random_strings(text, transitions).alias("random"))
    return found.select("doc_id", F.array_sort("known").alias("known"),
                        F.array_sort(F.concat("known", "random")).alias("secrets"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
