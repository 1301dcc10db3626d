"""Sentiment scoring rules, implemented as column expressions over an array of tokens.

Based on Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text",
ICWSM 2014. Tokens are never exploded, so scoring needs no shuffle and runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    exists,
    get,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    signum,
    sqrt,
    struct,
    transform,
    when,
)

from moodline.functions.lookup import Lookup, build_lookup, let
from moodline.functions.text import SPACE_CLASS

# Lookup result for a word: valence is set for lexicon words, kind for rule words such as boosters and negators.
LEXICON_ENTRY_TYPE = "struct<valence: double, kind: string>"

# Constants from the published VADER model.
ALL_CAPS_BOOST = 0.733
BOOST = 0.293
BOOST_BY_DISTANCE = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
NEVER_SO_FACTOR = 1.25
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST_BY_COUNT = (0.0, 0.0, 0.36, 0.54, 0.96)
NORMALIZATION_ALPHA = 15.0

_NON_SPACE = f"[^{SPACE_CLASS}]"
_NON_PUNCT_OR_SPACE = rf"[^\p{{Punct}}{SPACE_CLASS}]"
_TOKEN_CORE = f"{_NON_PUNCT_OR_SPACE}{_NON_SPACE}+{_NON_PUNCT_OR_SPACE}"
# Group 1 captures a non-whitespace run without its outer punctuation, or the whole run if under 3 characters remain.
_TOKEN = (
    rf"(?:\p{{Punct}}++(?={_TOKEN_CORE}))?({_TOKEN_CORE}|{_NON_SPACE}+){_NON_SPACE}*+"
)


def replace_emoji(text: Column, descriptions: Mapping[str, str]) -> Column:
    """Replace each emoji with a space and its description. Each emoji must be a single code point."""
    if not descriptions:
        return text
    emoji_range = rf"\x{{{ord(min(descriptions)):x}}}-\x{{{ord(max(descriptions)):x}}}"
    describe = build_lookup(
        {emoji: f" {description}" for emoji, description in descriptions.items()},
        "string",
    )

    def replace(source: Column) -> Column:
        segments = regexp_extract_all(
            source, lit(f"[{emoji_range}]|[^{emoji_range}]+"), 0
        )
        replaced = array_join(
            transform(segments, lambda segment: coalesce(describe(segment), segment)),
            "",
        )
        return when(source.rlike(f"[{emoji_range}]"), replaced).otherwise(source)

    return let(text, replace)


def tokenize(text: Column) -> Column:
    """Split on whitespace and strip surrounding ASCII punctuation, except from short tokens such as emoticons."""
    return regexp_extract_all(text, lit(_TOKEN), 1)


def join_idioms(tokens: Column, idioms: Collection[str]) -> Column:
    """Merge the words of each idiom into a single token, preferring the longest match."""
    if not idioms:
        return tokens
    idiom_pattern = "|".join(
        re.escape(idiom) for idiom in sorted(idioms, key=len, reverse=True)
    )
    return regexp_extract_all(
        array_join(tokens, " "), lit(f"(?iu)(?:{idiom_pattern})(?![^ ])|[^ ]+"), 0
    )


def score_tokens(
    text: Column, tokens: Column, lookup: Lookup, special_cases: bool
) -> Column:
    """Return a struct of the lowercased ``words``, their ``valences`` (null for unscored words) and the ``score``."""
    rules_cls = _SpecialCaseRules if special_cases else _ValenceRules

    def score_sentence(sentence: Column) -> Column:
        return let(
            transform(
                sentence["entries"],
                lambda entry, at: rules_cls(sentence, at).valence(entry),
            ),
            lambda valences: struct(
                sentence["words"].alias("words"),
                valences.alias("valences"),
                _compound_score(text, valences).alias("score"),
            ),
        )

    return let(
        let(tokens, lambda cased_tokens: _build_sentence_context(cased_tokens, lookup)),
        score_sentence,
    )


def _build_sentence_context(tokens: Column, lookup: Lookup) -> Column:
    """Precompute the sentence-level values used by the scoring rules."""
    return let(
        transform(tokens, lambda token: lower(token)),
        lambda words: struct(
            tokens.alias("tokens"),
            words.alias("words"),
            transform(words, lambda word: lookup(word)).alias("entries"),
            exists(tokens, lambda token: ~_is_upper_case(token)).alias("mixed_case"),
            (array_position(words, "but") - 1).alias("but_at"),
        ),
    )


class _ValenceRules:
    """Computes the valence of the token at index ``at``. A positive ``lag`` refers to a preceding token."""

    def __init__(self, sentence: Column, at: Column):
        self.sentence = sentence
        self.at = at

    def valence(self, entry: Column) -> Column:
        lags = lit(list(range(1, len(BOOST_BY_DISTANCE) + 1)))
        caps_adjusted = entry["valence"] + signum(entry["valence"]) * self.capitals(0)
        value = (
            aggregate(lags, caps_adjusted * self.opening_factor(), self.modify)
            * self.contrast()
        )
        return when(entry["valence"].isNotNull() & ~self.is_silent(entry), value)

    def word(self, lag: int | Column) -> Column:
        return coalesce(get(self.sentence["words"], self.at - lag), lit(""))

    def entry(self, lag: int | Column) -> Column:
        return get(self.sentence["entries"], self.at - lag)

    def is_silent(self, entry: Column) -> Column:
        """Check whether the token acts only as a modifier in this context, so its lexicon valence is ignored."""
        is_modifier = coalesce(entry["kind"].isin("booster", "dampener"), lit(False))
        return is_modifier | ((self.word(0) == "kind") & (self.word(-1) == "of"))

    def capitals(self, lag: int | Column) -> Column:
        is_emphasized = self.sentence["mixed_case"] & _is_upper_case(
            get(self.sentence["tokens"], self.at - lag)
        )
        return when(is_emphasized, ALL_CAPS_BOOST).otherwise(0.0)

    def opening_factor(self) -> Column:
        """Return the multiplier applied to the valence before the lookback."""
        return lit(1.0)

    def modify(self, value: Column, lag: Column) -> Column:
        """Apply one lookback step: a word with no valence of its own may boost, dampen or negate ``value``."""
        kind = self.entry(lag)["kind"]
        delta = (
            signum(value) * self.boost(lag) * get(lit(list(BOOST_BY_DISTANCE)), lag - 1)
        )
        boosted = (
            when(kind == "booster", value + delta)
            .when(kind == "dampener", value - delta)
            .otherwise(value)
        )
        return when(
            self.entry(lag)["valence"].isNull(), boosted * self.negation(lag)
        ).otherwise(value)

    def boost(self, lag: Column) -> Column:
        return lit(BOOST)

    def negation(self, lag: Column) -> Column:
        is_negator = (self.entry(lag)["kind"] == "negator") | self.word(lag).contains(
            "n't"
        )
        return when(is_negator, NEGATION_FACTOR).otherwise(1.0)

    def contrast(self) -> Column:
        """Return the contrast weight: lower for tokens before the first 'but', higher for those after it."""
        but_index = self.sentence["but_at"]
        return (
            when(self.at < but_index, BEFORE_BUT)
            .when((but_index >= 0) & (self.at > but_index), AFTER_BUT)
            .otherwise(1.0)
        )


class _SpecialCaseRules(_ValenceRules):
    """Adds rules for 'no', 'least', 'never so', 'without doubt' and all-caps boosters."""

    def is_silent(self, entry: Column) -> Column:
        return super().is_silent(entry) | (
            (self.word(0) == "no") & self.entry(-1)["valence"].isNotNull()
        )

    def opening_factor(self) -> Column:
        follows_no = (
            (self.word(1) == "no")
            | (self.word(2) == "no")
            | ((self.word(3) == "no") & (self.word(1) == "or"))
        )
        return when(follows_no, NEGATION_FACTOR).otherwise(1.0)

    def boost(self, lag: Column) -> Column:
        return BOOST + self.capitals(lag)

    def negation(self, lag: Column) -> Column:
        def is_followed_by(*words: str) -> Column:
            return ((lag > 1) & self.word(1).isin(*words)) | (
                (lag > 2) & self.word(2).isin(*words)
            )

        return (
            when(
                (self.word(lag) == "never") & is_followed_by("so", "this"),
                NEVER_SO_FACTOR,
            )
            .when((self.word(lag) == "without") & is_followed_by("doubt"), 1.0)
            .when(self.word(lag) == "no", 1.0)
            .when(
                (lag == 1)
                & (self.word(1) == "least")
                & ~self.word(2).isin("at", "very"),
                NEGATION_FACTOR,
            )
            .otherwise(super().negation(lag))
        )


def _is_upper_case(token: Column) -> Column:
    return ~token.rlike(r"\p{Ll}") & token.rlike(r"\p{Lu}")


def _count_occurrences(text: Column, char: str) -> Column:
    return octet_length(text) - octet_length(F.replace(text, lit(char)))


def _compound_score(text: Column, valences: Column) -> Column:
    """Sum the valences, apply punctuation emphasis and normalize the result to [-1, 1]."""
    exclamation_count = least(_count_occurrences(text, "!"), lit(MAX_EXCLAMATIONS))
    question_count = least(
        _count_occurrences(text, "?"), lit(len(QUESTION_BOOST_BY_COUNT) - 1)
    )
    emphasis = exclamation_count * EXCLAMATION + get(
        lit(list(QUESTION_BOOST_BY_COUNT)), question_count
    )
    # Round to nine decimals so that punctuation cannot amplify floating-point error when valences cancel out.
    total = F.round(
        aggregate(valences, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0))), 9
    )
    emphasized = let(total, lambda score: score + signum(score) * emphasis)
    return let(
        emphasized,
        lambda score: F.round(score / sqrt(score * score + NORMALIZATION_ALPHA), 4),
    )
