"""Clean post text and extract hashtags, mentions and retweet markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F, as literal characters and as a regex character class body.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
WORD_CHARACTER = r"[\p{L}\p{Nd}_]"

# Matches a retweet marker, mention, link or hashtag. The lookahead is only a performance optimization.
_ENTITY = rf"(?=[R@h#])(?:RT @|@|https|#)[^{SPACE_CLASS}]+"
_RETWEET_MARKER = r"\ART @(\w+): "
_MENTION = r"(?<!\w)@(\w+)"


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{SPACE_CLASS}]")


def strip_entities(text: Column | str) -> Column:
    """Remove retweet markers, mentions, https links and hashtags up to the next whitespace, even inside a word."""
    return regexp_replace(text, _ENTITY, "")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive spaces and line feeds into one space and trim all trailing whitespace."""
    return rtrim(regexp_replace(text, r"[ \n]+", " "), lit(WHITE_SPACE))


def clean(text: Column | str) -> Column:
    """Clean the text for scoring. Tag posts first, since trends are often hashtags and this removes them."""
    return normalize_whitespace(strip_entities(text))


def extract_words(text: Column) -> Column:
    """Tokenize the text into lowercase sequences of letters, preserving order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def hashtags(text: Column) -> Column:
    """Extract distinct hashtags in lowercase, including the '#' prefix."""
    return _distinct_lowercase(regexp_extract_all(text, lit(f"#{WORD_CHARACTER}+"), 0))


def mentions(text: Column) -> Column:
    """Extract distinct mentioned account names in lowercase, ignoring email addresses."""
    return _distinct_lowercase(regexp_extract_all(text, lit(_MENTION), 1))


def retweeted_account(text: Column) -> Column:
    """Return the lowercase account name from a leading 'RT @name: ', or null if the text is not a retweet."""
    return when(
        text.rlike(_RETWEET_MARKER), lower(regexp_extract(text, _RETWEET_MARKER, 1))
    )


def retweet_quote(text: Column) -> Column:
    """Return the text without its leading 'RT @name: '."""
    return regexp_replace(text, _RETWEET_MARKER, "")


def _distinct_lowercase(texts: Column) -> Column:
    return array_distinct(transform(texts, lambda text: lower(text)))
