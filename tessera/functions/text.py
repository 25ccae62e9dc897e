"""Tokenisers, expressed as Spark string functions so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tag separators: runs of blank, tab and newline and of these punctuation marks:
#: * + & / % - $ # ' ( ) [ ] , . ! ? ; : "
TAG_SEPARATOR_PATTERN = r"""[ \t\n*+&/%\-$#'()\[\],.!?;:"]+"""

#: Title separators: a single blank, or a blank followed by a four-digit year in
#: parentheses, such as " (1999)".
TITLE_SEPARATOR_PATTERN = r" \([0-9]{4}\)| "


def _non_empty(pieces: Column) -> Column:
    return F.filter(pieces, lambda piece: piece != F.lit(""))


def tag_tokens(tag: Column | str, keep_empty: bool = False) -> Column:
    """Array of normalised tokens of a raw tag: lower-cased, split on separators,
    empty pieces dropped (kept with ``keep_empty``, as a leading or trailing
    separator yields one).  A null tag gives null, which ``explode`` turns into no rows."""
    pieces = F.split(F.lower(F.col(tag) if isinstance(tag, str) else tag), TAG_SEPARATOR_PATTERN)
    return pieces if keep_empty else _non_empty(pieces)


def title_words(title: Column | str, lowercase: bool = False) -> Column:
    """Array of the words of a title, punctuation kept, year removed; case kept
    unless ``lowercase``, which makes title words comparable with tag tokens."""
    col = F.col(title) if isinstance(title, str) else title
    return _non_empty(F.split(F.lower(col) if lowercase else col, TITLE_SEPARATOR_PATTERN))


def blank_terms(text: Column | str) -> Column:
    """Array of the pieces of a text split on the single blank character only."""
    return _non_empty(F.split(F.col(text) if isinstance(text, str) else text, " "))
