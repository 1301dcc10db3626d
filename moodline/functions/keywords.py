"""Keyword matching for tracked trends, either by subscription terms or by pattern."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    exists,
    lit,
    lower,
    when,
)

from moodline.functions.lookup import let
from moodline.functions.text import WORD_CHARACTER

# '.' matches anything but a line feed, and character classes such as \w are Unicode-aware.
PATTERN_FLAGS = "(?dU)"

_REGEX_METACHARACTERS = frozenset(r"\.^$*+?{}[]|()")


@dataclass(frozen=True)
class Keyword:
    """A tracked trend's name and its 1-based rank in the trend list.

    The name is treated as a regex unless ``literal`` is set. A regex that is not ``valid`` never matches.
    """

    rank: int
    name: str
    valid: bool = True
    literal: bool = False

    @property
    def terms(self) -> list[str]:
        """The name's lowercase tokens of letters, digits and underscores, including any '#' or '@' prefix."""
        normalized_chars = (
            char if char.isalpha() or char.isdecimal() or char in "_#@" else " "
            for char in self.name.lower()
        )
        return re.findall(r"[#@]?[^#@ ]+", "".join(normalized_chars))

    def has_terms_in(self, lower_text: Column) -> Column:
        """Check that all terms occur as whole tokens, in any order. Unprefixed terms also match after '#' or '@'."""
        return reduce(
            operator.and_,
            (_has_term(lower_text, term) for term in self.terms),
            lit(bool(self.terms)),
        )

    def is_found_in(self, lower_text: Column) -> Column:
        """Check whether the name matches anywhere in the text, even inside a word."""
        name = self.name.lower()
        if self.literal or _REGEX_METACHARACTERS.isdisjoint(name):
            return lower_text.contains(name)
        return lower_text.rlike(PATTERN_FLAGS + name) if self.valid else lit(False)


def is_tracked(body: Column, keywords: Iterable[Keyword]) -> Column:
    """Check whether the post body matches the subscription terms of any keyword. Never returns null."""

    def matches_any_keyword(lower_text: Column) -> Column:
        return reduce(
            operator.or_,
            (keyword.has_terms_in(lower_text) for keyword in keywords),
            lit(False),
        )

    return coalesce(let(lower(body), matches_any_keyword), lit(False))


def matching_ranks(fields: Sequence[Column], keywords: Sequence[Keyword]) -> Column:
    """Return the ranks, in ascending order, of the keywords that match any field, ignoring case."""

    def find_ranks(lower_fields: Column) -> Column:
        sorted_keywords = sorted(keywords, key=lambda keyword: keyword.rank)
        matched_ranks = (
            when(exists(lower_fields, keyword.is_found_in), keyword.rank)
            for keyword in sorted_keywords
        )
        return array_compact(array(*matched_ranks).cast("array<int>"))

    return let(array(*map(lower, fields)), find_ranks)


def keyword_name_by_rank(rank: Column, keywords: Iterable[Keyword]) -> Column:
    """Return the name of the keyword with the given rank, or null if there is none."""
    return coalesce(
        *(when(rank == keyword.rank, keyword.name) for keyword in keywords),
        lit(None).cast("string"),
    )


def _has_term(lower_text: Column, term: str) -> Column:
    lookbehind = "" if term[0] in "#@" else f"(?<!{WORD_CHARACTER})"
    return lower_text.contains(term) & lower_text.rlike(
        f"{lookbehind}{term}(?!{WORD_CHARACTER})"
    )
