"""Column expressions for normalizing and splitting text.

A token is a maximal run of ASCII letters and digits in the lower-cased text.
Everything else separates tokens: punctuation, whitespace, line breaks,
underscores, accented letters and other scripts. The Kelvin sign counts as
``k`` and a dotted capital I as ``i`` plus a combining dot, which ends the token:
no other character lower-cases to an ASCII letter. Only ASCII text is lower-cased
after that, so the JVM's locale has no effect.

All helpers return JVM-side expressions, so they stay inside whole-stage code
generation and never move rows through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a maximal run of ASCII letters and digits.
TOKEN_PATTERN = "[A-Za-z0-9]+"
# Any character that is not an ASCII letter, digit or the plain space.
NON_WORD_CHARACTER = "[^a-zA-Z0-9 ]"
# Whitespace that separates pieces of a normalized line.
WHITESPACE_RUN = "[^ \t\n\r\f]+"


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _ascii_letters(col: str | Column) -> Column:
    """Spell out the two characters whose lower case begins with an ASCII letter."""
    return F.replace(F.replace(as_column(col), F.lit("\u212a"), F.lit("k")), F.lit("\u0130"), F.lit("i\u0307"))


def folded(col: str | Column) -> Column:
    """Lower-case text by Unicode rules; a capital I becomes ``i`` in every locale."""
    return F.lower(F.replace(_ascii_letters(col), F.lit("I"), F.lit("i")))


def without_punctuation(col: str | Column) -> Column:
    """Replace every character but an ASCII letter, digit or space by one space."""
    return F.regexp_replace(as_column(col), NON_WORD_CHARACTER, " ")


def normalized(col: str | Column) -> Column:
    """Lower-case text with everything but a-z, 0-9 and space turned into a space."""
    return F.lower(without_punctuation(_ascii_letters(col)))


def tokens(col: str | Column) -> Column:
    """Array of the tokens of a text column, their case as written; null text gives a null array."""
    return F.regexp_extract_all(_ascii_letters(col), F.lit(TOKEN_PATTERN), 0)


def pieces(col: str | Column) -> Column:
    """Array of the whitespace-separated pieces of already normalized text."""
    return F.regexp_extract_all(as_column(col), F.lit(WHITESPACE_RUN), 0)


def token_count(arr: Column) -> Column:
    """Number of elements of a token array, 0 for a null array."""
    return F.coalesce(F.array_size(arr), F.lit(0))


def first_char(word: str | Column) -> Column:
    return F.substring(as_column(word), 1, 1)


def word_length(word: str | Column) -> Column:
    return F.length(as_column(word)).cast("long")
