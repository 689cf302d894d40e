"""Tokenizing and measuring text with built-in Column expressions.

Lines are split the way the JVM's ``String.split(" ")`` splits them: at every
single space (U+0020), keeping leading and inner empty tokens but dropping
trailing ones. So an empty line is one empty token, a line of spaces has no
tokens at all, and ``"a  bac "`` gives ``a``, ``""``, ``bac``. Tabs and other
white space do not split. Everything here stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_space_only(line: str | Column) -> Column:
    """True for a non-empty line made only of U+0020 spaces."""
    line = _col(line)
    return (line != "") & (F.rtrim(line) == "")


def split_tokens(line: str | Column) -> Column:
    """Array of the line's tokens; null for a null line.

    ``rtrim`` removes trailing U+0020 only, which is exactly the set of
    trailing empty tokens the JVM split drops.
    """
    line = _col(line)
    return (F.when(is_space_only(line), F.array().cast("array<string>"))
            .otherwise(F.split(F.rtrim(line), " ")))


def count_spaces(text: str | Column) -> Column:
    """Number of U+0020 characters in ``text``."""
    text = _col(text)
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def token_count(line: str | Column) -> Column:
    """Number of tokens of a line without materializing them.

    Tokens of the right-trimmed line are separated by single spaces, so there
    is one more token than spaces; a line of spaces has none.
    """
    line = _col(line)
    return (F.when(is_space_only(line), F.lit(0))
            .otherwise(count_spaces(F.rtrim(line)) + 1)).cast("int")


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return F.shiftright(F.octet_length(F.encode(_col(text), "UTF-16LE")), 1).cast("int")


def token_char_total(line: str | Column) -> Column:
    """Sum of the UTF-16 lengths of a line's tokens, without splitting it.

    The tokens plus their single-space separators make up the right-trimmed
    line, so the total is that line's length minus the separators.
    """
    line = _col(line)
    stripped = F.rtrim(line)
    return (F.when(is_space_only(line), F.lit(0))
            .otherwise(utf16_length(stripped) - count_spaces(stripped))).cast("long")


def anagram_signature(word: str | Column) -> Column:
    """The word's code points sorted ascending and joined back together.

    Splitting on the empty pattern yields one element per code point (a
    decomposed accent stays a separate code point), and strings compare by
    their UTF-8 bytes, which is code-point order.
    """
    return F.array_join(F.sort_array(F.split(_col(word), "")), "")
