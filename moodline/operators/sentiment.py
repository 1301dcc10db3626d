"""Sentiment scoring of a text column using a lexicon, rule words and emoji names."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    sha2,
    struct,
    try_element_at,
)

from moodline.functions import valence
from moodline.functions.lookup import Lookup, build_lookup, let
from moodline.functions.text import clean
from moodline.operators.rows import allow_skew_join, with_column_evaluated_once

MAX_INLINE_ENTRIES = 50_000

# A word, its valence, and its kind or description.
_Entry = tuple[str, float | None, str | None]


class Scorer:
    """Scores text sentiment from -1 to 1.

    A lexicon of up to ``max_inline_entries`` tokens is inlined in the query plan, making scoring a projection. A
    larger one is joined to the tokenized text instead, with the same results.

    ``special_cases`` adds idioms, 'no', 'least', 'never so', 'without doubt' and capitalised boosters to the rules.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        rule_words: DataFrame,
        emoji_names: DataFrame,
        special_cases: bool = False,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self._lexicon = lexicon.select(col("token").alias("word"), "valence")
        self._kinds = rule_words.select(col("term").alias("word"), "kind")
        self._special_cases = special_cases

        tokens, rules, emoji = _collect_word_lists(
            lexicon, rule_words, emoji_names, max_inline_entries
        )
        self._emoji = {symbol: description for symbol, _, description in emoji}
        self._idioms = {
            term: value
            for term, value, kind in rules
            if special_cases and kind == "idiom" and value is not None
        }
        self._inline = (
            self._inline_lookup(tokens, rules)
            if len(tokens) <= max_inline_entries
            else None
        )
        self._scores_by_column: dict[str, Column] = {}

    def score(
        self, df: DataFrame, text: Column, output_col: str = "score"
    ) -> DataFrame:
        """Add the score of ``text`` without cleaning it. Empty text scores 0 and null text scores null."""
        return self._add(df, text, output_col, lambda result: result["score"])

    def clean_and_score(self, df: DataFrame, text_col: str = "tweet_body") -> DataFrame:
        """Replace a text column with its cleaned form and add the cleaned text's ``score``."""
        cleaned = df.withColumn(text_col, clean(text_col))
        if not self._inline:
            return self.score(cleaned, col(text_col))
        # Building the expression takes longer than scoring a small batch, so cache it across micro-batches.
        if text_col not in self._scores_by_column:
            self._scores_by_column[text_col] = self._read_inline(col(text_col))["score"]
        return with_column_evaluated_once(
            cleaned, "score", self._scores_by_column[text_col]
        )

    def explain(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the text's lower-cased ``words``, their ``valences`` (null if a word adds nothing) and its ``score``."""
        return self._add(df, text, "_reading", lambda result: result).select(
            *df.columns, "_reading.*"
        )

    def known_words(self) -> DataFrame:
        """Return the lexicon tokens and rule words in a single ``word`` column."""
        return self._lexicon.select("word").union(self._kinds.select("word"))

    def _inline_lookup(self, tokens: list[_Entry], rules: list[_Entry]) -> Lookup:
        valences = {token: value for token, value, _ in tokens} | self._idioms
        entries = {word: {"valence": value} for word, value in valences.items()}
        for term, _, kind in rules:
            entries.setdefault(term, {})["kind"] = kind
        return build_lookup(entries, valence.LEXICON_ENTRY_TYPE)

    def _tokens(self, text: Column) -> Column:
        return valence.join_idioms(valence.tokenize(text), self._idioms)

    def _read(self, text: Column, lookup: Lookup) -> Column:
        return valence.score_tokens(
            text, self._tokens(text), lookup, self._special_cases
        )

    def _read_inline(self, text: Column) -> Column:
        return let(
            valence.replace_emoji(text, self._emoji),
            lambda demojized: self._read(demojized, self._inline),
        )

    def _add(
        self,
        df: DataFrame,
        text: Column,
        output_col: str,
        extract: Callable[[Column], Column],
    ) -> DataFrame:
        if self._inline:
            return with_column_evaluated_once(
                df, output_col, extract(self._read_inline(text))
            )
        demojized = valence.replace_emoji(text, self._emoji)
        df = df.withColumn("_text", demojized).withColumn("_digest", sha2("_text", 256))
        joined = df.join(
            allow_skew_join(self._entries_by_digest(df)), "_digest", "left"
        )
        result = self._read(col("_text"), lambda word: try_element_at("_entries", word))
        return with_column_evaluated_once(joined, output_col, extract(result)).drop(
            "_text", "_digest", "_entries"
        )

    def _entries_by_digest(self, texts: DataFrame) -> DataFrame:
        """For each distinct text, build a map from its words to their lexicon entries."""
        idioms = texts.sparkSession.createDataFrame(
            list(self._idioms.items()), "word string, valence double"
        )
        valences = self._lexicon.join(idioms, "word", "left_anti").union(idioms)
        entries = valences.join(self._kinds, "word", "full").select(
            "word", struct("valence", "kind").alias("entry")
        )
        words = texts.select(
            "_digest", explode(self._tokens(col("_text"))).alias("word")
        )
        return (
            words.withColumn("word", lower("word"))
            .distinct()
            .join(entries, "word")
            .groupBy("_digest")
            .agg(
                map_from_entries(collect_list(struct("word", "entry"))).alias(
                    "_entries"
                )
            )
        )


def _collect_word_lists(
    lexicon: DataFrame, rule_words: DataFrame, emoji_names: DataFrame, max_tokens: int
) -> list[list[_Entry]]:
    """Collect the three word lists in one job, reading one entry past each limit to detect oversized lists."""
    null_label = lit(None).cast("string")
    null_valence = lit(None).cast("double")
    sources = (
        (lexicon.select("token", "valence", null_label), max_tokens),
        (rule_words.select("term", "valence", "kind"), MAX_INLINE_ENTRIES),
        (
            emoji_names.filter(length("emoji") == 1).select(
                "emoji", null_valence, "description"
            ),
            MAX_INLINE_ENTRIES,
        ),
    )
    limited_dfs = (
        df.coalesce(1).limit(limit + 1).select(lit(i), "*")
        for i, (df, limit) in enumerate(sources)
    )
    word_lists = [[] for _ in sources]
    for i, word, value, label in reduce(DataFrame.union, limited_dfs).collect():
        word_lists[i].append((word, value, label))
    if any(len(entries) > MAX_INLINE_ENTRIES for entries in word_lists[1:]):
        raise ValueError(
            f"A scorer takes at most {MAX_INLINE_ENTRIES:,} rule words and as many emoji."
        )
    return word_lists
