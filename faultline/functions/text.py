"""Column expressions over text: missing-value tokens, blanks, numeric-only text, words.

Everything here returns a pyspark ``Column`` built from built-in functions, so it
runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strings pandas' CSV reader treats as missing by default: the empty field
# and these 18 spellings. A field equal to one of them reads as NULL.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# White space as Python's str.isspace defines it (29 characters): tab, LF, VT,
# FF, CR, the four information separators U+001C..U+001F, space, NEL, NBSP,
# OGHAM SPACE MARK, U+2000..U+200A, LINE and PARAGRAPH SEPARATOR, NNBSP,
# MMSP and IDEOGRAPHIC SPACE. Written as a regex class valid in Java and RE2.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# \A and \z anchor at the true start and end; Java's $ would also match before
# a final line break.
BLANK_PATTERN = r"\A" + WHITESPACE_CLASS + r"*\z"
NON_BLANK_RUN = r"[^" + WHITESPACE_CLASS[1:-1] + r"]+"


def _numeric_class() -> str:
    """Regex class of every character Python's ``str.isnumeric`` accepts.

    Java's ``\\p{N}`` misses about 140 of them (CJK numerals among others), so
    the class is derived from the Python rule once, as code point ranges.
    """
    ranges = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if chr(cp).isnumeric():
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                ranges.append((start, prev))
                start = prev = cp
    ranges.append((start, prev))
    parts = [
        rf"\x{{{a:X}}}" if a == b else rf"\x{{{a:X}}}-\x{{{b:X}}}" for a, b in ranges
    ]
    return "[" + "".join(parts) + "]"


NUMERIC_CLASS = _numeric_class()
NUMERIC_ONLY_PATTERN = r"\A" + NUMERIC_CLASS + r"+\z"


def null_if_missing_token(c: Column, tokens=MISSING_TOKENS) -> Column:
    """NULL where the value is exactly one of ``tokens``; the value otherwise."""
    return F.when(~c.isin(list(tokens)), c)


def null_if_blank(c: Column) -> Column:
    """NULL where the value is empty or only white space; untouched otherwise."""
    return F.when(~c.rlike(BLANK_PATTERN), c)


def is_numeric_only(c: Column) -> Column:
    """True when the text is non-empty and every character is numeric."""
    return c.rlike(NUMERIC_ONLY_PATTERN)


def word_count(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.regexp_extract_all(c, F.lit(NON_BLANK_RUN), 0)).cast("long")


def char_length(c: Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(c).cast("long")
