"""Tokenisers as column expressions (no Python per row).

Two token rules are in use:

* *space split*: drop trailing U+0020 spaces, then split at every single
  space, keeping empty tokens between consecutive spaces and a leading empty
  token; an empty text gives one empty token, a non-empty text of only
  spaces none, a null text none.
* *whitespace runs*: maximal runs of characters other than ASCII whitespace
  (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is exactly the six ASCII whitespace characters.
_ASCII_WS = r"\s"
_ASCII_WS_CHARS = " \t\n\x0b\x0c\r"


def space_split_tokens(text: Column) -> Column:
    """Array of tokens under the space-split rule (null text gives an empty array)."""
    trimmed = F.rtrim(text)
    only_spaces = (F.length(text) > 0) & (F.length(trimmed) == 0)
    return F.when(text.isNull() | only_spaces, F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, " ", -1))


def whitespace_tokens(text: Column) -> Column:
    """Array of maximal non-ASCII-whitespace runs (null text gives an empty array).

    Trimming the ends first means splitting on whitespace runs yields no
    empty tokens (except for an all-whitespace text, handled explicitly), so
    no per-element filter is needed and the expression stays compiled.
    """
    trimmed = F.trim(text, F.lit(_ASCII_WS_CHARS))
    return F.when(text.isNull() | (trimmed == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, _ASCII_WS + "+", -1))


def ngram_parts(tokens: Column, n: int) -> Column:
    """Array of structs holding each ``n`` consecutive tokens (fields ``"0"``
    .. ``"n-1"``), built by zipping ``n`` shifted views of the array with the
    compiled ``arrays_zip`` rather than a per-element lambda. Join a struct's
    fields with :func:`ngram_text` after exploding."""
    count = F.greatest(F.size(tokens) - F.lit(n - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(tokens, i + 1, count) for i in range(n)])


def ngram_text(part: Column, n: int) -> Column:
    """The phrase of one :func:`ngram_parts` element: tokens joined by a space."""
    return F.concat_ws(" ", *[part[str(i)] for i in range(n)])
