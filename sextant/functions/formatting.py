"""Text forms of values, as the JVM prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(value: str | Column, null_text: str | None = None) -> Column:
    """A double as the JVM's ``Double.toString`` writes it.

    ``3.0``, ``4.25``, ``Infinity``, ``NaN``, and ``1.0E7`` once the magnitude
    reaches 10^7 or falls below 10^-3. A null becomes ``null_text`` (or stays
    null when that is None).
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    return text if null_text is None else F.coalesce(text, F.lit(null_text))
