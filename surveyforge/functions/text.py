"""Column expressions over survey text: question parts, model input and type-code labels.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them trims, re-cases or normalises text.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter of the ISTJ code on each personality axis, in axis order; a row is 0 on
# an axis when its code has exactly this letter at that position, else 1.
AXES = {"ie": (1, "I"), "sn": (2, "S"), "tf": (3, "T"), "jp": (4, "J")}

# The sixteen valid four-letter codes are one letter from each pair, in this order.
CODE_LETTERS = ("EI", "SN", "TF", "JP")
CODES = ["".join(letters) for letters in product(*CODE_LETTERS)]


def short_question(question: Column) -> Column:
    """Text before the first '?' followed by '?'; the whole text plus '?' when it has none."""
    return F.concat(F.substring_index(question, "?", 1), F.lit("?"))


def descriptive_question(question: Column) -> Column:
    """Text between the first and second '?' (or the end); '' after a final '?'; null with no '?'."""
    return F.get(F.split(question, "[?]", -1), 1)


def compose_text(short_q: Column, short_answer: Column, answer: Column) -> Column:
    """Model input: short question, a space, short answer, ', ', answer; null if any part is null."""
    return F.concat(short_q, F.lit(" "), short_answer, F.lit(", "), answer)


def axis_label(mbti: Column, axis: str) -> Column:
    """0 when the code's letter for ``axis`` is exactly the ISTJ letter, else 1.

    Null when the code is null or shorter than four characters; characters after
    the fourth are ignored and case counts.
    """
    if axis not in AXES:
        raise ValueError(f"unknown personality axis {axis!r}; expected one of {sorted(AXES)}")
    pos, letter = AXES[axis]
    return F.when(F.length(mbti) >= 4,
                  (F.substring(mbti, pos, 1) != F.lit(letter)).cast("int"))


def is_valid_code(mbti: Column) -> Column:
    """True when the value is exactly one of the sixteen upper-case four-letter codes."""
    return F.coalesce(mbti.isin(CODES), F.lit(False))


def trimmed(text: Column) -> Column:
    """``text`` without Unicode white space at either end."""
    return F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def fixed_code(mbti: Column) -> Column:
    """The code after trimming white space, upper-casing and keeping four characters."""
    return F.substring(F.upper(trimmed(mbti)), 1, 4)
