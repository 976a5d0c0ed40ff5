"""Column expressions shared by the operators."""

from keytext.functions.text import (
    java_trim,
    nonempty_content,
    sig_round,
    utc_day,
    unicode_word_tokens,
    split_spaces,
)

__all__ = [
    "java_trim",
    "nonempty_content",
    "sig_round",
    "utc_day",
    "unicode_word_tokens",
    "split_spaces",
]
