"""Built-in stop lists.

``DEFAULT_STOP_WORDS`` is the list used when a job is given no stop list. It
holds common English function words, written the way the tokenizer emits
them (lower case, apostrophes split off), plus the 26 single letters, so that
the pieces left by ``it's`` or ``don't`` are dropped as well. Pass your own
list, or one read with :func:`textstats.sources.read_stopwords`, for any other
language.

``SMALL_STOP_LIST`` is a ten-word list for small reproducible examples and for
the shared-table jobs.
"""

from __future__ import annotations

# Common English function words, in alphabetical order.
ENGLISH_FUNCTION_WORDS = (
    "about", "above", "after", "again", "against", "all", "am", "an", "and", "any",
    "are", "as", "at", "be", "because", "been", "before", "being", "below", "between",
    "both", "but", "by", "can", "could", "did", "do", "does", "doing", "don",
    "down", "during", "each", "few", "for", "from", "further", "had", "has", "have",
    "having", "he", "her", "here", "hers", "herself", "him", "himself", "his", "how",
    "if", "in", "into", "is", "it", "its", "itself", "just", "ll", "me",
    "more", "most", "my", "myself", "no", "nor", "not", "now", "of", "off",
    "on", "once", "only", "or", "other", "our", "ours", "ourselves", "out", "over",
    "own", "re", "same", "she", "should", "so", "some", "such", "than", "that",
    "the", "their", "theirs", "them", "themselves", "then", "there", "these", "they", "this",
    "those", "through", "to", "too", "under", "until", "up", "ve", "very", "was",
    "we", "were", "what", "when", "where", "which", "while", "who", "whom", "why",
    "will", "with", "would", "you", "your", "yours", "yourself", "yourselves",
)

# The single letters a to z.
SINGLE_LETTERS = tuple(chr(c) for c in range(ord("a"), ord("z") + 1))

DEFAULT_STOP_WORDS = tuple(sorted(set(ENGLISH_FUNCTION_WORDS) | set(SINGLE_LETTERS)))

# A ten-word list for small examples.
SMALL_STOP_LIST = ("a", "and", "e", "it", "me", "o", "s", "t", "the", "y")
