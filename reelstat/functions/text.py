"""Comment text: whitespace normalisation, keyword sentiment and simple text features."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Lexicon(NamedTuple):
    """Keywords of both moods, lower-case and in NFC; a list may be empty."""

    positive: list[str]
    negative: list[str]


def lexicon(positive: list[str], negative: list[str]) -> Lexicon:
    """A lexicon of any keywords: case and the way accents are stored don't matter."""
    return Lexicon(*[[unicodedata.normalize("NFC", w.lower()) for w in words] for words in (positive, negative)])


# Sentiment keywords (Vietnamese and English words plus three emoji), matched as plain
# substrings of the lower-cased text. Positive wins over negative. Stored in NFC.
POSITIVE_WORDS = [unicodedata.normalize("NFC", w) for w in
                  ["hay", "đỉnh", "tuyệt", "amazing", "love", "great", "excellent", "❤", "🔥"]]
NEGATIVE_WORDS = [unicodedata.normalize("NFC", w) for w in
                  ["dở", "tệ", "kém", "bad", "hate", "terrible", "👎"]]
DEFAULT_LEXICON = Lexicon(POSITIVE_WORDS, NEGATIVE_WORDS)

# Code point ranges counted as emoji: Miscellaneous Symbols and Pictographs, Emoticons,
# Transport and Map Symbols.
EMOJI_PATTERN = r"[\x{1F300}-\x{1F5FF}\x{1F600}-\x{1F64F}\x{1F680}-\x{1F6FF}]"
MENTION_PATTERN = r"@[A-Za-z0-9_]+"
NUMBER_PATTERN = r"[0-9]+"

# Whitespace as the crawler splits it: Unicode white space plus U+001C..U+001F.
CRAWLER_WHITESPACE = r"(?U)[\s\x{1C}-\x{1F}]+"
# Whitespace as the comment model collapses it.
SQL_WHITESPACE = r"[ \t\n\r\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def crawler_clean(c: str | Column) -> Column:
    """NULL → ``''``; whitespace runs → one space; strip; a value of exactly ``nan`` → ``''``."""
    cleaned = F.trim(F.regexp_replace(F.coalesce(_col(c).cast("string"), F.lit("")), CRAWLER_WHITESPACE, " "))
    return F.when(cleaned == "nan", F.lit("")).otherwise(cleaned)


def collapse_spaces(c: str | Column) -> Column:
    """Runs of space, tab, CR, LF and FF become one space, then end spaces are trimmed."""
    return F.trim(F.regexp_replace(_col(c), SQL_WHITESPACE, " "))


def _any_substring(lowered: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | lowered.contains(w)
    return cond


def sentiment(c: str | Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """POSITIVE, NEGATIVE or NEUTRAL by keyword substrings of the lower-cased text."""
    lowered = F.lower(_col(c))
    return (
        F.when(_any_substring(lowered, lexicon.positive), "POSITIVE")
        .when(_any_substring(lowered, lexicon.negative), "NEGATIVE")
        .otherwise("NEUTRAL")
    )


def mention_count(c: str | Column) -> Column:
    return F.regexp_count(_col(c), F.lit(MENTION_PATTERN))


def number_count(c: str | Column) -> Column:
    return F.regexp_count(_col(c), F.lit(NUMBER_PATTERN))


def emoji_count(c: str | Column) -> Column:
    return F.regexp_count(_col(c), F.lit(EMOJI_PATTERN))
