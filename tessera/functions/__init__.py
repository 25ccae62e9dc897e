"""Column expressions shared by the operators; all of them run JVM-side."""

from tessera.functions.numeric import hours_between, md5_fraction_key, round_half_away, sig9
from tessera.functions.text import blank_terms, tag_tokens, title_words

__all__ = [
    "blank_terms", "hours_between", "md5_fraction_key", "round_half_away", "sig9",
    "tag_tokens", "title_words",
]
