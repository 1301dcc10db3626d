"""Keyed permutations of arbitrary finite ranges, as column expressions (Black and Rogaway 2002).

A value is a pair of integers, each with its own modulus. A Feistel round adds a keyed hash of one half to the other.
Every round is invertible by subtraction, so the mapping is collision-free and its output stays within the range.
"""

from __future__ import annotations

import hashlib
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    concat,
    concat_ws,
    conv,
    format_string,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rpad,
    sequence,
    sha2,
    shiftright,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from moodline.functions.lookup import let

ROUNDS = 10
# Sized so that half a chunk in base 36, plus the round hash, fits in a 64-bit integer.
_SYMBOLS_PER_CHUNK = 22
_NUMERALS = string.digits + string.ascii_lowercase
# Hex letters get their own classes, so that hexadecimal strings stay hexadecimal and other strings never become
# hexadecimal.
_CHARACTER_CLASSES = [
    "0123456789",
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
]


@dataclass(frozen=True)
class Cipher:
    """Feistel cipher with one permutation per ``tweak``. ``key`` appears in query plans, so treat them as secrets."""

    key: str
    inverse: bool = False

    @classmethod
    def from_secret(cls, secret: str, inverse: bool = False) -> Cipher:
        if not secret:
            raise ValueError("The secret must not be empty.")
        return cls(hashlib.sha256(secret.encode()).hexdigest(), inverse)

    def pair(
        self,
        tweak: Column,
        left: Column,
        right: Column,
        left_modulus: Column | int,
        right_modulus: Column | int,
    ) -> Column:
        """Permute a pair of integers, each below its modulus, and return a struct of ``left`` and ``right``."""

        def mix_half(
            half: Column, other: Column, modulus: Column | int, round_index: Column
        ) -> Column:
            digest = sha2(concat_ws("|", lit(self.key), tweak, round_index, other), 256)
            offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
            return pmod(half - offset if self.inverse else half + offset, modulus)

        def apply_round(state: Column, round_index: Column) -> Column:
            a, b = state["left"], state["right"]
            even_state = _halves(mix_half(a, b, left_modulus, round_index), b)
            return when(round_index % 2 == 0, even_state).otherwise(
                _halves(a, mix_half(b, a, right_modulus, round_index))
            )

        rounds = sequence(lit(0), lit(ROUNDS - 1))
        return aggregate(
            reverse(rounds) if self.inverse else rounds,
            _halves(left, right),
            apply_round,
        )

    def symbols(self, tweak: Column, text: Column, radix: Column | int = 10) -> Column:
        """Permute a digit string (radix up to 36) into a lowercase one of the same length. Long inputs are chunked."""

        def permute_chunk(chunk: Column, index: Column) -> Column:
            midpoint = shiftright(length(chunk), 1)
            widths = (midpoint, length(chunk) - midpoint)
            halves = (F.left(chunk, midpoint), F.right(chunk, widths[1]))
            numbers = [
                _convert_base(concat(lit("0"), half), radix, 10) for half in halves
            ]
            moduli = [
                _convert_base(rpad(lit("1"), width + 1, lit("0")), radix, 10).cast(
                    "long"
                )
                for width in widths
            ]

            def format_digits(permuted: Column) -> Column:
                digits = (
                    _convert_base(permuted[side].cast("string"), 10, radix)
                    for side in ("left", "right")
                )
                return concat(
                    *(
                        lpad(half, width, lit("0"))
                        for half, width in zip(digits, widths)
                    )
                )

            return let(
                self.pair(
                    concat_ws("|", tweak, length(chunk), index), *numbers, *moduli
                ),
                format_digits,
            )

        chunks = regexp_extract_all(text, lit(f".{{1,{_SYMBOLS_PER_CHUNK}}}"), 0)
        return lower(array_join(transform(chunks, permute_chunk), ""))

    def characters(self, tweak: Column, text: Column) -> Column:
        """Permute a string's digits and ASCII letters, preserving class and case. Other characters are unchanged.

        Classes are permuted one at a time, with all characters outside the class included in the tweak.
        """

        def permute_class(value: Column, alphabet: Column) -> Column:
            pattern = format_string("[%s]", alphabet)
            numerals = F.left(lit(_NUMERALS), length(alphabet))
            digits = call_function(
                "translate", extract_symbols(value, pattern), alphabet, numerals
            )
            class_tweak = concat_ws(
                "|", tweak, alphabet, regexp_replace(value, pattern, lit("?"))
            )
            permuted = let(
                class_tweak,
                lambda context: self.symbols(context, digits, length(alphabet)),
            )
            return replace_symbols(
                value, pattern, call_function("translate", permuted, numerals, alphabet)
            )

        return aggregate(
            lit(_CHARACTER_CLASSES[::-1] if self.inverse else _CHARACTER_CLASSES),
            text,
            permute_class,
        )


def extract_symbols(value: Column, pattern: Column) -> Column:
    """Concatenate all matches of ``pattern`` in ``value``."""
    return array_join(regexp_extract_all(value, pattern, 0), "")


def replace_symbols(value: Column, pattern: Column, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``value`` with the next character of ``replacements``."""
    return interleave(split(value, pattern), split(replacements, ""))


def interleave(left: Column, right: Column) -> Column:
    """Concatenate the elements of two string arrays in alternating order."""
    return array_join(zip_with(left, right, lambda x, y: concat_ws("", x, y)), "")


def _convert_base(
    number: Column, from_base: Column | int, to_base: Column | int
) -> Column:
    return call_function("conv", number, lit(from_base), lit(to_base))


def _halves(left: Column, right: Column) -> Column:
    return struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
