"""UTF-8 decoding, word tokenization and wildcard matching."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The well-formed multi-byte sequences of UTF-8 (The Unicode Standard, table 3-7).
_MULTI_BYTE = "|".join(
    (
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    )
)

# The redundant `a-z` range is a fast path: most letters match without a Unicode lookup.
_WORD_CHARS = r"a-z\p{L}\p{N}"
WORD = f"[{_WORD_CHARS}]++"


def is_invalid_utf8(raw: Column) -> Column:
    """Check whether the bytes are invalid UTF-8."""
    return ~F.is_valid_utf8(raw.cast("string"))


def decode_utf8_ignore_errors(raw: Column) -> Column:
    """Decode UTF-8, dropping any bytes that are not part of a well-formed sequence.

    Spark's decoder substitutes U+FFFD, which is indistinguishable from a U+FFFD in the input.
    Malformed values are therefore filtered as Latin-1, where each character is one byte.
    """
    cleaned = F.regexp_replace(
        F.decode(raw, "ISO-8859-1"), rf"({_MULTI_BYTE})|[\x80-\xFF]", "$1"
    )
    return (
        F.when(is_invalid_utf8(raw), F.encode(cleaned, "ISO-8859-1"))
        .otherwise(raw)
        .cast("string")
    )


def words(text: Column) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters and numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def contains_word(text: Column, word: str) -> Column:
    """Check whether `word` is in `words(text)` without materializing the array."""
    # Start the pattern with the literal so the search can skip ahead. Java lookbehind only steps
    # by whole code points if the pattern contains one above U+FFFF, hence the letter U+20000.
    literal = re.escape(word)
    word_char = f"[{_WORD_CHARS}\U00020000]"
    return F.lower(text).rlike(f"{literal}(?!{word_char})(?<!{word_char}{literal})")


def matches_wildcard(key: Column, pattern: str) -> Column:
    """Match the whole key against a pattern: `*` is any text (including `/`), `?` one character.

    Uses LIKE so that a literal prefix can be pushed down to the scan.
    """
    wildcard_to_like = {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
    return key.like(pattern.translate(str.maketrans(wildcard_to_like)))
