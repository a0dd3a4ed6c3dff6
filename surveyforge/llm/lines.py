"""Removal of repeated and nearly repeated lines across a corpus: an exact set-similarity join.

A line is the set of its words, whatever their case. In scripts without spaces every
character counts as a word. Equal lines are matched by checksum. Two different lines
match if their sets have a Jaccard similarity of at least SIMILARITY.

The words of every line have one order, rarest first. Posting lines under single words
would make lists that grow with the corpus, so they are posted under pairs of words that
follow each other in that order. A word that only one of two lines has breaks at most two
pairs of its own line and one of the other. Lines that match must therefore share a pair
among the first ``2 * (1 - SIMILARITY) * size + 1`` of each. Only that prefix is joined. Each
line also carries its size and a parity of its words in PARITY_BITS bits. A word that only
one of two lines has flips one bit, so two lines are dropped at once if their sizes, the pairs
broken before the shared one or the bits that differ rule the similarity out. The rest is verified on whole sets.

A line goes if it matches any line before it, in order of doc_id and place. The
lines under a shared pair are first compared with the earliest of them, which
settles nearly all copies of a popular line in one comparison each. Only lines
that this leaves open are compared with the others. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from surveyforge.llm.tables import written

SIMILARITY = 0.75
WHITE_SPACE = " \t\r\x0b\x0c"
#: Characters of scripts that put no spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]"
#: Words are counted in so many buckets; a bucket's count stands for the rarity of its words.
BUCKETS = 1 << 16
PARITY_BITS = 128


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(line: Column) -> Column:
    """Hashes of the line's words, repeated ones too."""
    spaced = F.when(F.octet_length(line) == F.length(line), line).otherwise(F.regexp_replace(line, UNSPACED, " $0 "))
    return F.transform(F.split(F.btrim(F.lower(spaced), F.lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+"), lambda w: F.xxhash64(w))


def lines_of(docs: DataFrame) -> DataFrame:
    """``at, line`` for each line that is not blank; ``at`` orders the lines of the corpus."""
    split = docs.where("text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return (split.where(F.col("line").rlike(r"[^\s\p{Z}]"))
            .select(F.struct("doc_id", "place", line_key(F.col("place"), F.col("line")).alias("key")).alias("at"), "line"))


def line_key(place: Column, line: Column) -> Column:
    return F.xxhash64(place, line)


def word_rarity(lines: DataFrame) -> Column:
    """Column of BUCKETS numbers: how frequent the words of each bucket are, on a log scale."""
    counts = (lines.select(F.explode(words(F.col("line"))).alias("word"))
              .groupBy(F.pmod("word", F.lit(BUCKETS)).cast("int").alias("bucket")).count().collect())
    known = {row["bucket"]: row["count"].bit_length() * 16 + (row["count"] * 16 >> row["count"].bit_length()) for row in counts}
    return F.split(F.lit(",".join(str(known.get(b, 0)) for b in range(BUCKETS))), ",").cast("array<bigint>")


def prefix(line: Column, rarity: Column) -> Column:
    """Size and parity of the line's set, and as many pairs of its rarest words as any match must share one of.

    The pair of a line of one word is that word.
    """
    ranked = F.sort_array(F.transform(F.array_distinct(words(line)), lambda w: F.shiftleft(
        F.get(rarity, F.pmod(w, F.lit(BUCKETS)).cast("int")), 52) + F.shiftrightunsigned(w, 12)))
    return bound(ranked, lambda r: F.struct(
        F.size(r).alias("size"), *[parity(r, i).alias(f"parity_{i}") for i in range(PARITY_BITS // 64)],
        F.transform(F.slice(r, F.lit(1), F.least(F.floor(F.size(r) * (2 - 2 * SIMILARITY)).cast("int") + 1,
                                                 F.greatest(F.size(r) - 1, F.lit(1)))),
                    lambda word, at: F.xxhash64(word, F.get(r, at + 1))).alias("pairs")))


def parity(hashes: Column, part: int) -> Column:
    """64 bits, each flipped by every hash that falls on it."""
    bit = lambda h: F.pmod(h, F.lit(PARITY_BITS)).cast("int") - 64 * part
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: F.when(
        bit(h).between(0, 63), bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit(h)))).otherwise(bits))


def can_match(a: str, b: str) -> Column:
    """Whether sizes, places of the first shared pair and parities leave room for a similarity of SIMILARITY.

    With ``m`` words in only one of the lines, at most ``(3 * m + size_a - size_b) / 2`` pairs of ``a`` are broken.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    single = (size_a + size_b) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-9
    flipped = sum(F.bit_count(F.col(f"{a}.parity_{i}").bitwiseXOR(F.col(f"{b}.parity_{i}"))) for i in range(PARITY_BITS // 64))
    broken = F.greatest(2 * F.col(f"{a}.place") - size_a + size_b, 2 * F.col(f"{b}.place") - size_b + size_a)
    return (F.abs(size_a - size_b) <= single) & (broken <= 3 * single) & (flipped <= single)


def matching(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``later``: lines of the pairs ``earlier, later`` whose whole sets are similar enough."""
    pairs = written(pairs)
    compared = written(pairs.select(F.explode(F.array("earlier", "later")).alias("at")).distinct())
    sets = written(lines.join(compared, "at").select("at", F.array_distinct(words(F.col("line"))).alias("words")))
    first = sets.select(F.col("at").alias("earlier"), F.col("words").alias("a"))
    second = sets.select(F.col("at").alias("later"), F.col("words").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return written(pairs.join(first, "earlier").join(second, "later")
                   .where(both >= (F.size("a") + F.size("b") - both) * SIMILARITY).select("later").distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, place, key``: every line that matches an earlier one. ``place`` counts lines from 0.

    ``key`` tells apart rows that repeat a doc_id. Rows without doc_id come first.
    Blank lines part paragraphs and are never repeats. Null and empty texts have no lines to remove.
    """
    lines = lines_of(docs)
    same = [F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")]
    places = written(lines.select("at", *same))
    rarity = word_rarity(lines)
    firsts = written(lines.select("at", *same, prefix(F.col("line"), rarity).alias("prefix"))
                     .groupBy("a", "b").agg(F.min("at").alias("at"), F.first("prefix").alias("prefix")))

    # Most pairs are in one line only. They are dropped while a row is still three numbers.
    posted = firsts.select("a", F.posexplode("prefix.pairs").alias("place", "pair"))
    shared = posted.groupBy("pair").count().where("count > 1").select("pair")
    bounds = ["size", *[f"parity_{i}" for i in range(PARITY_BITS // 64)]]
    postings = written(posted.join(shared, "pair").join(firsts.select("a", "at", *[f"prefix.{c}" for c in bounds]), "a")
                       .select("pair", "place", "at", *bounds))

    earliest = postings.groupBy("pair").agg(F.min(F.struct("at", "place", *bounds)).alias("e")).select("pair", "e.*")
    matched = matching(candidates(earliest, postings), lines)
    rest = postings.join(matched, postings["at"] == matched["later"], "left_anti")
    others = postings.join(earliest.select("pair", F.col("at").alias("earliest")), "pair").where("at > earliest")
    more = matching(candidates(others, rest), lines)

    similar = matched.union(more).distinct()
    kept = firsts.join(similar, firsts["at"] == similar["later"], "left_anti").select("at")
    return places.join(kept, "at", "left_anti").select("at.*")


def candidates(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Distinct pairs ``earlier, later`` of lines under one pair of words that can match."""
    return (earlier.alias("e").join(later.alias("l"), (F.col("e.pair") == F.col("l.pair"))
                                    & (F.col("e.at") < F.col("l.at")) & can_match("e", "l"))
            .select(F.col("e.at").alias("earlier"), F.col("l.at").alias("later")).distinct())


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line gone that matches an earlier one. All rows and columns stay.

    A document that held nothing else keeps an empty text.
    """
    removed = (repeated_lines(docs).groupBy(F.col("doc_id").alias("_removed_from"))
               .agg(F.collect_set("key").alias("_removed_keys")))
    kept = F.filter(F.split(docs["text"], "\n"),
                    lambda line, place: ~F.array_contains("_removed_keys", line_key(place, line)))
    text = F.when(F.col("_removed_keys").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return (docs.join(removed, docs["doc_id"].eqNullSafe(removed["_removed_from"]), "left")
            .select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns]))
