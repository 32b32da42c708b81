"""Token functions for word counting.

A token is a maximal run of characters other than the five delimiters space,
tab, LF, CR and form feed. Vertical tab and no-break space are token
characters. Tokens are lower-cased with Spark's locale-independent ``lower``
and keep their punctuation, so ``dog`` and ``dog,`` are different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five token delimiters: space, tab, line feed, carriage return, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A token is plain when it holds only ASCII letters and digits; any other
# character (underscore, hyphen, apostrophe, accented letter, ...) makes it
# special.
SPECIAL_CHAR_PATTERN = r"[^a-zA-Z0-9]"
# A whole token of plain characters: bounded by delimiters or the text ends.
PLAIN_TOKEN_PATTERN = r"(?<![^ \t\n\r\f])[a-zA-Z0-9]+(?![^ \t\n\r\f])"


def tokenize(text: Column) -> Column:
    """Array of the raw tokens of ``text``; empty for blank or NULL text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def lower_tokens(text: Column) -> Column:
    """Array of the lower-cased tokens of ``text``.

    The line is lower-cased once before splitting. That gives the same
    tokens as lowering each token: no delimiter changes under lower-casing,
    and no delimiter is case-ignorable, so context rules such as the final
    sigma never look across a delimiter.
    """
    return tokenize(F.lower(text))


def count_tokens(text: Column) -> Column:
    """Number of tokens in ``text`` (0 for blank or NULL text)."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN_PATTERN)), F.lit(0))


def count_plain_tokens(text: Column) -> Column:
    """Number of tokens made only of ASCII letters and digits once lower-cased."""
    return F.coalesce(F.regexp_count(F.lower(text), F.lit(PLAIN_TOKEN_PATTERN)), F.lit(0))


def has_special_char(word: Column) -> Column:
    """True when the token holds a character other than ASCII letters and digits."""
    return word.rlike(SPECIAL_CHAR_PATTERN)
