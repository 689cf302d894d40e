"""Readers for the inputs and writers for the published outputs."""

from sextant.sources.tables import read_table
from sextant.sources.sinks import write_table, write_text

__all__ = ["read_table", "write_table", "write_text"]
