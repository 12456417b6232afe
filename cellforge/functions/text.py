"""Tokenisation as regular expressions evaluated inside Spark.

Patterns use explicit Unicode classes because Java's ``\\w`` and ``\\s`` are
ASCII only. They avoid look-around, so the same text can be checked in other
engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that may form a word: letters, digits, combining marks and the underscore.
WORD_CHAR = r"[\p{L}\p{N}\p{M}_]"
# Characters that may follow '@' in a handle or '#' in a hashtag.
TAG_CHAR = r"[\p{L}\p{N}_]"
# White space, line breaks and no-break spaces (the ASCII controls spelled out, since
# engines disagree on whether \s holds the vertical tab).
SPACE_CHAR = r"[\t\n\x0B\f\r \p{Z}]"
NON_SPACE = r"[^\t\n\x0B\f\r \p{Z}]"

URL = rf"https?://{NON_SPACE}+"
HANDLE = rf"@{TAG_CHAR}+"
HASHTAG = rf"#{TAG_CHAR}+"
WORD = rf"{WORD_CHAR}+(?:'{WORD_CHAR}+)*"

# Word tokens: URLs, handles, hashtags and words (with inner apostrophes), tried in that order.
TOKEN_PATTERN = f"{URL}|{HANDLE}|{HASHTAG}|{WORD}"

# Covers every character of a text: a token, a run of white space, or any other single
# character (punctuation, emoji). Concatenating the matches gives the text back, so
# running sums of their lengths are code-point offsets.
SPAN_PATTERN = f"(?s){TOKEN_PATTERN}|{SPACE_CHAR}+|."

# The same for Spark: a word's parts are never given back, so that a long run of apostrophes
# does not fill Java's stack. Other engines do not know this syntax.
SPARK_TOKENS = TOKEN_PATTERN.replace(WORD, f"{WORD}+")
SPARK_SPANS = SPAN_PATTERN.replace(WORD, f"{WORD}+")

# Terms for TF-IDF: maximal runs of at least two letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(text: Column) -> Column:
    """Word tokens of ``text`` in order, case kept; punctuation and emoji only separate."""
    return F.regexp_extract_all(text, F.lit(SPARK_TOKENS), 0)


def terms(text: Column) -> Column:
    """Lower-cased TF-IDF terms of ``text`` in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def cover(text: Column) -> Column:
    """Every character of ``text`` as tokens, white-space runs and single other characters."""
    return F.regexp_extract_all(text, F.lit(SPARK_SPANS), 0)
