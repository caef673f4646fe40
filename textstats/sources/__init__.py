"""Inputs and outputs: corpus tables, text folders, stop-list files and
tab-separated results."""

from textstats.sources.sinks import read_pairs, write_pairs
from textstats.sources.text_files import read_lines, read_stopwords

__all__ = ["read_lines", "read_pairs", "read_stopwords", "write_pairs"]
