"""Sources and sinks: Parquet tables, text files, raw feed lines and text output."""

from tallyloom.sources.tables import load_table
from tallyloom.sources.lines import (
    lines_of_bodies, read_lines, read_text_files, token_occurrences, words_of_lines,
)
from tallyloom.sources.sinks import write_key_value, write_lines, write_table

__all__ = ["load_table", "lines_of_bodies", "read_lines", "read_text_files", "token_occurrences",
           "words_of_lines",
           "write_key_value", "write_lines", "write_table"]
