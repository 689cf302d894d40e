"""Column expressions shared by the operators."""

from sextant.functions.tokens import (
    anagram_signature,
    count_spaces,
    is_space_only,
    split_tokens,
    token_char_total,
    token_count,
    utf16_length,
)
from sextant.functions.formatting import double_text

__all__ = [
    "anagram_signature",
    "count_spaces",
    "double_text",
    "is_space_only",
    "split_tokens",
    "token_char_total",
    "token_count",
    "utf16_length",
]
