"""Vocabulary statistics over large text collections, as Spark DataFrame jobs.

The package lower-cases text, splits it into runs of ASCII letters and digits,
removes stop words and computes word frequencies, the most frequent words and
the mean word length per first character, in batch, file to file or over a
stream. Every step is a built-in Spark expression or operator.
"""

from textstats.plans.jobs import length_by_initial, top_words, word_frequencies
from textstats.sources.sinks import read_pairs, write_pairs
from textstats.sources.text_files import read_lines, read_stopwords

__all__ = [
    "length_by_initial",
    "read_lines",
    "read_pairs",
    "read_stopwords",
    "top_words",
    "word_frequencies",
    "write_pairs",
]
