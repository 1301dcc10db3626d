"""Negation marking, so that a bag-of-words model can distinguish 'good' from 'not good'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, greatest, lit, transform, when

from moodline.functions.lookup import let

NEGATION_PREFIX = "not "

# English negators. A standalone 't' is what remains of "n't" when the tokenizer splits on non-letters.
_NEGATION_PATTERN = r"\A(no|not|nor|never|neither|nothing|without|rarely|cannot|(is|do|ai)nt|t)\z|n['’]t\z"
_NEGATION_WINDOW = 3


def mark_negated(words: Column) -> Column:
    """Prepend ``NEGATION_PREFIX`` to each of the three words after a negator. Expects lowercased words."""

    def mark_word(word: Column, index: Column, negator_flags: Column) -> Column:
        is_negated = greatest(
            *(get(negator_flags, index - lag) for lag in range(1, _NEGATION_WINDOW + 1))
        )
        return when(is_negated, concat(lit(NEGATION_PREFIX), word)).otherwise(word)

    def mark_all(tokens: Column) -> Column:
        negator_flags = transform(tokens, lambda word: word.rlike(_NEGATION_PATTERN))
        return let(
            negator_flags,
            lambda flags: transform(
                tokens, lambda word, index: mark_word(word, index, flags)
            ),
        )

    return let(words, mark_all)
