"""Text cleaning and tokenising rules as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of characters outside ASCII letters and digits.
NON_ALNUM_RUN = r"[^0-9a-zA-Z]+"
# Word separators: space, tab, newline, carriage return, form feed.
WHITESPACE_RUN = r"[ \t\n\r\f]+"
# Token separators: these ASCII punctuation characters and the space
# (~ ! @ # $ ^ % & * ( ) _ + = { } [ ] | ; : " ' < , > . ? ` / \ -), but not
# tab or newline.
PUNCTUATION_OR_SPACE = r"""[~!@#$^%&*()_+={}\[\]|;:"'<,>.?`/\\ -]"""


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: Column | str, pattern: str = NON_ALNUM_RUN) -> Column:
    """Replace every maximal run matching ``pattern`` by one space; no trimming."""
    return F.regexp_replace(_c(col), pattern, " ")


def whitespace_words(col: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, case and punctuation kept."""
    return F.filter(F.split(_c(col), WHITESPACE_RUN), lambda w: w != F.lit(""))


def space_tokens(col: Column | str) -> Column:
    """Lower-case, then split at every single whitespace character.

    Leading and inner empty tokens are kept, trailing ones dropped, as Java's
    ``String.split`` does: ``' A  b c '`` gives ``['', 'a', '', 'b', 'c']``.
    A non-empty text made only of whitespace gives no tokens; an empty text
    gives one empty token.
    """
    lowered = F.lower(_c(col))
    trimmed = F.regexp_replace(lowered, r"\s+$", "")
    return (
        F.when((trimmed == F.lit("")) & (lowered != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"\s"))
    )


def punctuation_tokens(col: Column | str, pattern: str = PUNCTUATION_OR_SPACE) -> Column:
    """Lower-case and split at ``pattern`` characters, dropping empty pieces."""
    return F.filter(F.split(F.lower(_c(col)), pattern), lambda w: w != F.lit(""))


def extract_field(col: Column | str, sep: str, position: int, cast: str | None = None) -> Column:
    """Field ``position`` (0-based; -1 for the last) of a delimited line, cast
    with ``try_cast`` when a type is given; missing fields and bad values give
    NULL. ``sep`` is a regular expression."""
    parts = F.split(_c(col), sep)
    index = F.size(parts) if position < 0 else F.lit(position + 1)
    if position < -1:
        index = F.size(parts) + F.lit(position + 1)
    value = F.try_element_at(parts, index)
    return value.try_cast(cast) if cast else value
