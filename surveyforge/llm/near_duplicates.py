"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Two documents are linked when their sets of five-word shingles overlap by a
Jaccard similarity of at least ``SIMILARITY`` percent. Documents with equal sets
form one class, and only one document of a class is compared. Each is posted
under the values of its signature coordinates. Two signatures that agree in
``MATCHES`` of ``COORDINATES`` places share a value among the rarest
``COORDINATES - MATCHES + 1`` of either, so only that prefix is posted, and the
long lists of frequent values are skipped. Agreement is then counted over the
whole signatures, and every link is confirmed on the full shingle sets.

A long list would hold a quadratic number of pairs, so two bounds come before any
pair. Shingles that no other posted document has cannot be shared, which caps the
similarity of a document to all others. And the members of a list are first
compared with its most typical document alone, the one with the fewest shingles
of its own. Whatever that connects needs no further pair: afterwards only
documents of different components are compared, if their caps allow a link.
A link of similarity 0.75 is missed with a probability of about one in 100,000.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from surveyforge.llm import words
from surveyforge.llm.components import connected_components
from surveyforge.llm.tables import written

SHINGLE_WORDS = 5
SIMILARITY = 75
COORDINATES = 48
MATCHES = 22

PROFILE = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,signature:array<int>>"
MULTIPLIERS = words.odd_constants(COORDINATES, 11)
OFFSETS = words.odd_constants(COORDINATES, 13)


def shingle_profile(texts: pa.Array) -> pa.Array:
    """Size, two order-free checksums and MinHash signature of each text's shingle set."""
    data, bounds = words.text_buffers(texts)
    sizes, sums_a, sums_b, signatures = [], [], [], []
    for first, end in words.groups(bounds):
        hashes, ends = shingles_of(data, bounds, first, end)
        signature = np.zeros((end - first, COORDINATES), np.int32)
        filled = np.flatnonzero(np.diff(ends))
        if len(filled):
            for j in range(COORDINATES):
                least = np.minimum.reduceat(hashes * MULTIPLIERS[j] + OFFSETS[j], ends[filled])
                signature[filled, j] = (least >> np.uint64(24)).astype(np.uint32).view(np.int32)
        signatures.append(signature)
        for k in range(end - first):
            distinct = np.unique(hashes[ends[k]:ends[k + 1]])
            sizes.append(len(distinct))
            sums_a.append(distinct.sum(dtype=np.uint64))
            sums_b.append(words.mixed(distinct).sum(dtype=np.uint64))
    flat = np.concatenate(signatures).ravel() if signatures else np.zeros(0, np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES),
                                     pa.array(flat))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(np.array(sums_a, np.uint64).view(np.int64)),
         pa.array(np.array(sums_b, np.uint64).view(np.int64)), lists],
        names=["n_shingles", "set_a", "set_b", "signature"])


def shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingle hashes of each text."""
    data, bounds = words.text_buffers(texts)
    sets = []
    for first, end in words.groups(bounds):
        hashes, ends = shingles_of(data, bounds, first, end)
        sets += [np.unique(hashes[ends[k]:ends[k + 1]]).view(np.int64) for k in range(end - first)]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    values = np.concatenate(sets) if sets else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def shingles_of(data, bounds, first, end):
    part = data[bounds[first]:bounds[end]]
    hashes, ends = words.word_hashes(part, bounds[first:end + 1] - bounds[first])
    return words.shingle_hashes(hashes, ends, SHINGLE_WORDS)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest doc_id reachable over links; ``kept`` marks
    that document. Null or blank texts have no shingles and no links. A row
    without doc_id stands alone: its component is null and it is kept. Rows that
    repeat a doc_id are compared like other documents. Other columns are ignored.
    """
    return placed_documents(docs).drop("text_key")


def placed_documents(docs: DataFrame) -> DataFrame:
    """The rows of :func:`near_duplicates` with ``text_key``, which tells apart the texts of a repeated doc_id."""
    profile = F.arrow_udf(shingle_profile, PROFILE)
    text_key = F.xxhash64("text").alias("text_key")
    profiles = written(docs.select("doc_id", text_key, profile("text").alias("p")).select("doc_id", "text_key", "p.*"))
    document = F.struct("doc_id", "text_key")
    key = ["set_a", "set_b", "n_shingles"]
    classes = written(profiles.where("n_shingles > 0 and doc_id is not null")
                      .groupBy(*key).agg(F.min(document).alias("class_id")))
    first = (profiles.join(classes, [*key]).where(document == F.col("class_id"))
             .select("class_id", "signature").dropDuplicates(["class_id"]))
    postings = written(prefix_postings(first))
    sets = written(
        docs.select(F.struct("doc_id", text_key).alias("class_id"), "text")
        .join(postings.select("class_id").distinct(), "class_id")
        .select("class_id", F.arrow_udf(shingle_set, "array<bigint>")("text").alias("shingles")))
    signed = sets.join(first, "class_id")

    posted = written(postings.join(shareable(sets), "class_id"))
    pivots = (posted.groupBy("value").agg(F.count("*").alias("n"), F.min(F.struct("own", "class_id", "size")).alias("p"))
              .where("n > 1").select("value", "p.*"))
    stars = candidates(pivots, posted, F.col("l.class_id") != F.col("r.class_id"))
    links = written(confirmed(stars, signed))
    parts = connected_components(links)

    placed = (posted.join(parts, posted.class_id == parts.node, "left")
              .select("value", "values", "class_id", "size", "own", F.coalesce("component", "class_id").alias("part")))
    open_lists = (placed.groupBy("value").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                  .where("low < high").select("value"))
    rest = (placed.join(open_lists, "value")
            .join(pivots.select("value", F.col("class_id").alias("pivot")), "value").where("class_id != pivot"))
    # Two documents share many values; their pair is made under the first one only.
    first = F.array_min(F.array_intersect("l.values", "r.values")) == F.col("l.value")
    crossing = candidates(rest, rest, (F.col("l.part") < F.col("r.part")) & first)
    more = written(confirmed(crossing, signed))
    parts = connected_components(links.union(more))

    found = (classes.join(parts, classes.class_id == parts.node, "left")
             .select(*key, F.coalesce("component", "class_id")["doc_id"].alias("class_component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return (profiles.join(found, key, "left")
            .select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def prefix_postings(signatures: DataFrame) -> DataFrame:
    """Each class under the shared values among its rarest coordinates: ``value, class_id, values``.

    Values that only one class has take up prefix places but need no posting. A
    class that shares fewer than MATCHES values with any others is left out.
    """
    posted = signatures.select("class_id", F.posexplode("signature").alias("at", "least")).select(
        "class_id", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("least")).alias("value"))
    shared = posted.groupBy("value").count().where("count > 1")
    places = F.size("values") - (MATCHES - 1)
    return (posted.join(shared, "value").groupBy("class_id")
            .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("values"))
            .where(places > 0)
            .select("class_id", F.slice("values.value", F.lit(1), places).alias("values"))
            .select(F.explode("values").alias("value"), "class_id", "values"))


def shareable(sets: DataFrame) -> DataFrame:
    """``class_id, size, own``: size of each class's set, and how many of its shingles no other class has."""
    # Numbers are hashed where structs would be sorted; the least of a single class is that class.
    own = (sets.select("class_id.*", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"))
           .where("n = 1").groupBy(F.struct("doc_id", "text_key").alias("class_id")).agg(F.count("*").alias("own")))
    return (sets.select("class_id", F.size("shingles").alias("size")).join(own, "class_id", "left")
            .select("class_id", "size", F.coalesce("own", F.lit(0)).alias("own")))


def candidates(left: DataFrame, right: DataFrame, differ: Column) -> DataFrame:
    """Distinct pairs ``a, b`` under one value whose shareable shingles are enough for a link."""
    size = F.col("l.size") + F.col("r.size")
    most = F.least(F.col("l.size") - F.col("l.own"), F.col("r.size") - F.col("r.own"))
    return (left.alias("l").join(right.alias("r"), (F.col("l.value") == F.col("r.value")) & differ
                                 & (most * (100 + SIMILARITY) >= size * SIMILARITY))
            .select(F.least("l.class_id", "r.class_id").alias("a"), F.greatest("l.class_id", "r.class_id").alias("b"))
            .distinct())


def confirmed(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that agree in enough coordinates and whose full sets are similar enough."""
    left = signed.select(F.col("class_id").alias("a"), F.col("shingles").alias("sa"), F.col("signature").alias("ma"))
    right = signed.select(F.col("class_id").alias("b"), F.col("shingles").alias("sb"), F.col("signature").alias("mb"))
    return (pairs.join(left, "a").join(right, "b")
            .where((collisions("ma", "mb") >= MATCHES) & similar("sa", "sb")).select("a", "b"))


def collisions(a: str, b: str) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def similar(a: str, b: str) -> Column:
    both = F.size(F.array_intersect(a, b))
    return both * 100 >= (F.size(a) + F.size(b) - both) * SIMILARITY


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, all columns kept."""
    removed = placed_documents(docs).where("not kept").select(
        F.col("doc_id").alias("_removed_id"), F.col("text_key").alias("_removed_text"))
    same = (docs["doc_id"] == removed["_removed_id"]) & (F.xxhash64(docs["text"]) == removed["_removed_text"])
    return docs.join(removed, same, "left_anti")
