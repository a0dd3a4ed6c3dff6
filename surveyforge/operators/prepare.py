"""Preparation of survey answers into a labelled, split and ordered text corpus.

Each function maps DataFrames to a DataFrame and only builds a lazy plan.
Order is data here: every row carries ``row_pos`` (its place in the load) and
each order-dependent step takes its order from columns, never from the
physical layout of the data.

Scale notes:

* Per-phase offsets are one row per phase and are broadcast.
* The question sheet is a small dimension; the planner broadcasts it by size.
* Per-respondent ranks use :func:`rank_within_groups` with ``row_pos`` blocks,
  so the pilot account that holds a tenth of all rows is ranked in bounded
  pieces rather than in one task.
* Corpus-wide row numbers come from a table of one row per respondent: the rows
  of all earlier respondents plus the row's rank within its own. The texts are
  shuffled once, for that rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from .ordinal import preceding_totals, rank_within_groups

# Rows of one respondent are ranked in blocks of this many row positions.
RANK_BLOCK = 1 << 16
# Respondents are put in order in blocks of this many positions of their first rows.
GROUP_BLOCK = 1 << 22

ANSWER_COLUMNS = ["row_pos", "phase", "source_file", "user_id", "q_number", "short_answer",
                  "answer", "paraphrased_answer", "mbti", "submitted_at", "loaded_at"]


def _passthrough(df: DataFrame, *skip: str) -> list[str]:
    return [c for c in df.columns if c not in skip]


def select_variant(df: DataFrame, keep: str = "original") -> DataFrame:
    """Keep one answer text under the name ``answer`` and drop the other.

    ``keep='original'`` drops ``paraphrased_answer``; ``keep='paraphrase'`` puts the
    supplied paraphrase (null and empty values as they are) in ``answer``.
    """
    if keep == "original":
        return df.drop("paraphrased_answer")
    if keep == "paraphrase":
        cols = [F.col("paraphrased_answer").alias("answer") if c == "answer" else F.col(c)
                for c in df.columns if c != "paraphrased_answer"]
        return df.select(*cols)
    raise ValueError(f"keep must be 'original' or 'paraphrase', not {keep!r}")


def phase_offsets(df: DataFrame, mode: str = "last", id_col: str = "user_id",
                  order_col: str = "row_pos", by: str = "phase") -> DataFrame:
    """One row per ``by`` value with the id offset for paraphrase copies.

    ``mode='last'`` takes the id of the row with the greatest ``order_col`` (which
    may collide with existing ids); ``mode='safe'`` takes max - min + 1 over the
    non-null ids, so every new id exceeds every existing one.
    """
    if mode == "last":
        agg = F.max_by(F.col(id_col), F.col(order_col))
    elif mode == "safe":
        agg = F.max(id_col) - F.min(id_col) + F.lit(1)
    else:
        raise ValueError(f"mode must be 'last' or 'safe', not {mode!r}")
    return df.groupBy(by).agg(agg.alias("_id_offset"))


def offset_ids(df: DataFrame, mode: str = "last", id_col: str = "user_id",
               order_col: str = "row_pos", by: str = "phase") -> DataFrame:
    """Add ``new_user_id`` = id + the phase's offset (null if either is null)."""
    offsets = phase_offsets(df, mode, id_col, order_col, by)
    # One row per phase: a bounded broadcast.
    return (df.join(F.broadcast(offsets), by, "left")
            .withColumn("new_user_id", F.col(id_col) + F.col("_id_offset"))
            .drop("_id_offset"))


def augment_with_paraphrases(df: DataFrame, mode: str = "last") -> DataFrame:
    """Every row twice: ``variant`` 0 with its answer, 1 with the paraphrase and a re-keyed id.

    Built from one scan with ``explode`` rather than a union of two scans.
    Exactly 2N rows; repeats and null or empty paraphrases are kept.
    """
    offsets = phase_offsets(df, mode)
    out_cols = [c for c in df.columns if c != "paraphrased_answer"]
    both = (df.join(F.broadcast(offsets), "phase", "left")
            .withColumn("variant", F.explode(F.array(F.lit(0), F.lit(1)))))
    is_copy = F.col("variant") == 1
    cols = []
    for c in out_cols:
        if c == "answer":
            cols.append(F.when(is_copy, F.col("paraphrased_answer")).otherwise(F.col("answer")).alias("answer"))
        elif c == "user_id":
            cols.append(F.when(is_copy, F.col("user_id") + F.col("_id_offset"))
                        .otherwise(F.col("user_id")).alias("user_id"))
        else:
            cols.append(F.col(c))
    return both.select(*cols, F.col("variant").cast("int").alias("variant"))


def split_question(questions: DataFrame, col: str = "question") -> DataFrame:
    """Cut each question at '?' into ``short_question`` and ``descriptive_question``."""
    q = F.col(col)
    return questions.select(
        "row_pos",
        (F.col("row_pos") + 1).alias("q_number"),
        tx.short_question(q).alias("short_question"),
        tx.descriptive_question(q).alias("descriptive_question"),
    )


def index_questions(questions: DataFrame, order_by: str = "row_pos") -> DataFrame:
    """Number questions 1..n by sheet position.

    The question sheet is a small, fixed-size dimension, so one ordered window
    over it is fine; this is never applied to a fact table.
    """
    w = Window.orderBy(F.col(order_by))
    return questions.select("row_pos", F.row_number().over(w).cast("long").alias("q_number"), "question")


def short_questions(questions: DataFrame) -> DataFrame:
    """Question number to short question, for the lookup join."""
    return questions.select((F.col("row_pos") + 1).alias("_q_number"),
                            tx.short_question(F.col("question")).alias("short_question"))


def attach_question(answers: DataFrame, questions: DataFrame, on_error: str = "null") -> DataFrame:
    """Add ``short_question`` matched on ``q_number``; unmatched numbers give null.

    A left join keeps every answer row. ``on_error='raise'`` fails the job on a
    null, zero, negative or too-large question number instead.
    """
    lookup = short_questions(questions)
    out = answers.join(lookup, answers["q_number"] == lookup["_q_number"], "left").drop("_q_number")
    if on_error == "raise":
        bad = F.col("short_question").isNull()
        guarded = F.when(bad, F.raise_error(F.concat(F.lit("no question for q_number "),
                                                      F.coalesce(F.col("q_number").cast("string"),
                                                                 F.lit("null")))))
        out = out.withColumn("short_question", F.coalesce(guarded, F.col("short_question")))
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return out


def compose_text(df: DataFrame, on_error: str = "null") -> DataFrame:
    """Add ``text`` = short question + ' ' + short answer + ', ' + answer (null if a part is null)."""
    text = tx.compose_text(F.col("short_question"), F.col("short_answer"), F.col("answer"))
    if on_error == "raise":
        text = F.coalesce(text, F.raise_error(F.lit("missing question, short answer or answer")))
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return df.withColumn("text", text)


def _rank_blocks(order: list[str]) -> list[Column]:
    *lead, last = order
    return [F.col(c) for c in lead] + [F.floor(F.col(last) / RANK_BLOCK)]


def split_per_group(df: DataFrame, group_by: list[str] | None = None,
                    order_by: list[str] | None = None, n_train: int = 40) -> DataFrame:
    """Add ``split``: the first ``n_train`` rows of each group (by ``order_by``) are train.

    Rows with a null group key are dropped first, as they match no respondent.
    Position, not question number, decides; a group of ``n_train`` rows or
    fewer has no test rows.
    """
    group_by = group_by or ["phase", "user_id"]
    order_by = order_by or ["row_pos"]
    keyed = df.where(F.col(group_by[-1]).isNotNull())
    ranked = rank_within_groups(keyed, group_by, order_by, _rank_blocks(order_by), "_rank")
    return (ranked.withColumn("split", F.when(F.col("_rank") < n_train, "train").otherwise("test"))
            .drop("_rank"))


# Keys are dealt in the order of their hash, in 2 ** DEAL_BITS blocks.
DEAL_BITS = 12


def deal_into_folds(df: DataFrame, keys: list[str], folds: int, out: str = "fold") -> DataFrame:
    """The distinct ``keys`` of ``df`` with a fold from 0, the same on every run; fold sizes differ by at most one."""
    groups = df.select(*keys).distinct().withColumn("_all", F.lit(0)).withColumn("_deal", F.xxhash64(*keys))
    dealt = rank_within_groups(groups, ["_all"], ["_deal", *keys], [F.shiftright("_deal", 64 - DEAL_BITS)], "_place")
    return dealt.select(*keys, (F.col("_place") % folds).cast("int").alias(out))


def original_ids(df: DataFrame, answers: DataFrame, mode: str = "last") -> DataFrame:
    """Undo the re-keying of paraphrases: ``user_id`` as it is in ``answers``."""
    # One row per phase.
    offsets = F.broadcast(phase_offsets(answers, mode))
    original = F.col("user_id") - F.when(F.col("variant") == 1, F.col("_id_offset")).otherwise(0)
    return df.join(offsets, "phase").withColumn("user_id", original).drop("_id_offset")


def append_train_only(split_df: DataFrame, extra: DataFrame) -> DataFrame:
    """Union a split table with extra rows that all go to train (null ids dropped)."""
    extra = extra.where(F.col("user_id").isNotNull()).withColumn("split", F.lit("train"))
    return split_df.unionByName(extra, allowMissingColumns=True)


def order_by_first_seen(df: DataFrame, by: list[str] | None = None,
                        group_by: str = "user_id", order_by: list[str] | None = None,
                        out: str = "row_index") -> DataFrame:
    """Add ``row_index`` from 0 per ``by``: groups by their first row, then rows in order.

    ``order_by`` is the row order (default ``row_pos``); each group's first row
    is the minimum of ``order_by``. Rows with a null group key are dropped.
    """
    by = by or ["phase"]
    order_by = order_by or ["row_pos"]
    keyed = df.where(F.col(group_by).isNotNull())
    placed = _place_in_groups(keyed, [*by, group_by], order_by, by, {"_start": F.col("_size")})
    return placed.withColumn(out, F.col("_start") + F.col("_rank")).drop("_start", "_rank")


def prepare_corpus(answers: DataFrame, questions: DataFrame, n_train: int = 40,
                   id_mode: str = "last", with_row_index: bool = True) -> DataFrame:
    """The whole preparation: augment, compose, split per respondent and number each split.

    Respondent = (phase, user_id) after re-keying; its rows are ordered by
    (variant, row_pos). In phase 1 its first ``n_train`` rows are train and the
    rest test; phase 2 is all train. ``row_index`` counts each split from 0 by
    phase, then respondents by their first row, then (variant, row_pos).
    ``with_row_index=False`` leaves ``row_index`` null, for summaries that do
    not need the order and should not pay for numbering.
    """
    augmented = augment_with_paraphrases(answers, id_mode)
    with_q = attach_question(augmented, questions)
    keyed = with_q.where(F.col("user_id").isNotNull())

    respondent = ["phase", "user_id"]
    order = ["variant", "row_pos"]
    in_train = F.when(F.col("phase") == 1, F.least("_size", F.lit(n_train))).otherwise(F.col("_size"))
    starts = {"_train": in_train, "_test": F.col("_size") - in_train} if with_row_index else {}
    placed = _place_in_groups(keyed, respondent, order, [], starts)
    is_test = (F.col("phase") == 1) & (F.col("_rank") >= n_train)
    row_index = F.when(is_test, F.col("_test") + F.col("_rank") - n_train).otherwise(F.col("_train") + F.col("_rank"))
    # The text repeats the answer, so it is composed when the rows have been shuffled and sorted.
    return compose_text(placed).select(
        "phase", "variant", "row_pos", "user_id", "q_number", "short_answer", "answer", "mbti", "text",
        F.when(is_test, "test").otherwise("train").alias("split"),
        (row_index if with_row_index else F.lit(None)).cast("long").alias("row_index"))


def _place_in_groups(df: DataFrame, group: list[str], order: list[str], within: list[str],
                     starts: dict[str, Column]) -> DataFrame:
    """Add ``_rank``, each row's position in its ``group``, and sums over the groups that come earlier.

    Groups follow each other by their key's leading columns and then by their
    first row, and the sums start again for each value of ``within``. ``starts``
    names what is summed, in terms of a group's number of rows ``_size``. Only the
    small tables of groups and blocks are summed up; a row gets all by one join.
    """
    blocks = _rank_blocks(order)
    blk = [f"_rows{i}" for i in range(len(blocks))]
    keys = [*group, *blk]
    # Group keys are non-null here (callers drop rows without a respondent), so
    # a plain equi-join lets the window below reuse the join's partitioning.
    tagged = df.select("*", *[b.alias(n) for b, n in zip(blocks, blk)]).dropna(subset=keys)
    counts = (tagged.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_least")))
    before = Window.partitionBy(*group).orderBy(*blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if starts:
        named = F.create_map(*[part for name, size in starts.items() for part in (F.lit(name), size)])
        groups = (counts.groupBy(*group).agg(F.sum("_n").alias("_size"), F.min("_least").alias("_first"))
                  .select(*group, "_first", F.explode(named).alias("_name", "_sum")))
        lead, last = group[:-1], order[-1]
        block = [*[F.col(c) for c in lead if c not in within], *[F.col("_first")[c] for c in order[:-1]],
                 F.floor(F.col("_first")[last] / GROUP_BLOCK)]
        totals = preceding_totals(groups, [*within, "_name"], [*lead, "_first", group[-1]], block, ["_sum"])
        offsets = offsets.join(totals.groupBy(*group).agg(
            *[F.max(F.when(F.col("_name") == name, F.col("_sum"))).alias(name) for name in starts]), group)
    inside = Window.partitionBy(*keys).orderBy(*order)
    # Ranked before the join, the rows are in the order that it needs and are sorted once.
    return (tagged.withColumn("_rank", F.row_number().over(inside) - 1).join(offsets, keys)
            .withColumn("_rank", F.col("_rank") + F.col("_off")).drop(*blk, "_off"))
