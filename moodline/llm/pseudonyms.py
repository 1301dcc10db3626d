"""Format-preserving pseudonymization of personally identifiable information (PII).

A regex finds candidates, each PII kind validates its matches, and a keyed Feistel permutation (``feistel``) maps each
valid value to another in the same format: card numbers keep a correct check digit and dates remain valid. The mapping
is deterministic across documents and runs, needs no lookup table or shuffle, and is reversible by anyone with the
secret. As with any permutation, a value from a small domain occasionally maps to itself.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    element_at,
    explode,
    flatten,
    floor,
    format_string,
    left,
    lit,
    lower,
    pmod,
    printf,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    year,
)

from moodline.functions.lookup import let
from moodline.llm.feistel import Cipher, interleave, extract_symbols, replace_symbols
from moodline.llm.rows import with_fields

_FIRST_DAY = datetime.date(1900, 1, 1)
_LAST_DAY = datetime.date(2099, 12, 31)
# Factors of 73,049, the number of days in the supported date range.
_DAY_FACTORS = (17, 4297)
# About 40% of dates fall on or before the 12th, so the chance of finding no later day in this many steps is < 1e-25.
_CYCLE_WALK_STEPS = 64
_ALPHANUMERIC = "[0-9A-Za-z]"

_MONTHS = "January February March April May June July August September October November December".split()
# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}
# Prefix and body patterns for AWS, Google and GitHub access tokens.
_TOKEN_PATTERNS = {
    "AKIA": "[0-9A-Z]{16}",
    "ASIA": "[0-9A-Z]{16}",
    "AIza": r"[\w-]{35}",
    "gh[oprsu]_": "[0-9A-Za-z]{36}",
}
# Suffixes of config keys and variable names that hold secrets.
_SECRET_NAMES = "password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key"


@dataclass(frozen=True)
class PiiKind:
    """A PII format and the rules to detect, validate and permute it.

    ``permute`` maps a value's concatenated ``symbols`` to a string of the same length; it also receives the full value.
    ``context`` is a lookbehind that must match before a candidate.
    """

    name: str
    pattern: str
    permute: Callable[[Cipher, Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda symbols: lit(True)
    symbols: str = "[0-9]"
    context: str = ""


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Replace PII in ``text`` and add a ``pseudonyms`` array with the ``kind`` and new ``value`` of each replacement.

    ``kinds`` selects names from ``PII_KINDS`` and defaults to all. Other text is unchanged, including candidates that
    fail validation. Pseudonyms preserve length, except for dates with a month name. Email addresses and hexadecimal
    keys are lowercased. Token and password pseudonyms still reveal which characters were digits, uppercase letters or
    the letters a to f.

    Null text stays null. Null and empty texts have no pseudonyms, and long texts are scanned in full. Output depends
    only on the text and the secret, so duplicate rows get identical results. Empty input gives empty output.
    """
    return _rewrite_documents(docs, Cipher.from_secret(secret), kinds)


def restore(
    docs: DataFrame, secret: str, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same secret and kinds.

    Email addresses and hexadecimal keys are restored in lowercase. Dates with a month name lose the day's leading zero.
    """
    return _rewrite_documents(
        docs, Cipher.from_secret(secret, inverse=True), kinds
    ).drop("pseudonyms")


def _rewrite_documents(
    docs: DataFrame, cipher: Cipher, kind_names: Sequence[str] | None
) -> DataFrame:
    kinds = [
        kind for kind in PII_KINDS if kind_names is None or kind.name in kind_names
    ]
    if not kinds or set(kind_names or ()) - {kind.name for kind in kinds}:
        raise ValueError(
            f"Choose among the kinds {sorted({kind.name for kind in PII_KINDS})}."
        )
    alternatives = "|".join(f"{kind.context}(?:{kind.pattern})" for kind in kinds)
    pattern = f"(?<!{_ALPHANUMERIC})(?:{alternatives})(?!{_ALPHANUMERIC})"

    def permute_match(value: Column) -> Column:
        # A candidate is assigned to the first kind whose pattern it matches, and only that kind validates it.
        branches = (
            when(
                value.rlike(f"^(?:{kind.pattern})$"),
                _permute_value(kind, cipher, value),
            )
            for kind in kinds
        )
        return coalesce(*branches)

    def rewrite_line(line: Column, matches: Column) -> Column:
        text = when(
            F.size(matches) > 0, interleave(split(line, pattern), matches["value"])
        ).otherwise(line)
        return _result_struct(
            text, F.filter(matches, lambda match: match["kind"].isNotNull())
        )

    def scan_line(line: Column) -> Column:
        matches = transform(regexp_extract_all(line, lit(pattern), 0), permute_match)
        return when(
            _may_contain_pii(line), let(matches, partial(rewrite_line, line))
        ).otherwise(_result_struct(line, array()))

    def join_lines(lines: Column) -> Column:
        return _result_struct(
            array_join(lines["text"], "\n"),
            coalesce(flatten(lines["pseudonyms"]), array()),
        )

    # Wrap the expression in a generator so that Spark evaluates it once for both fields.
    result = explode(array(let(transform(split("text", "\n"), scan_line), join_lines)))
    return with_fields(docs, result, ["text", "pseudonyms"])


def _result_struct(text: Column, pseudonyms: Column) -> Column:
    return struct(text.alias("text"), pseudonyms.alias("pseudonyms"))


def _may_contain_pii(line: Column) -> Column:
    """Prefilter lines cheaply: every valid value contains one of these markers, and none spans a line break."""
    return reduce(
        or_,
        (line.contains(prefix) for prefix in _TOKEN_PATTERNS if "_" not in prefix),
        line.rlike("[0123456789@_]"),
    )


def _permute_value(kind: PiiKind, cipher: Cipher, value: Column) -> Column:
    def replace_if_valid(symbols: Column) -> Column:
        pseudonym = replace_symbols(
            value, lit(kind.symbols), kind.permute(cipher, symbols, value)
        )
        replacement = struct(lit(kind.name).alias("kind"), pseudonym.alias("value"))
        unchanged = struct(lit(None).alias("kind"), value.alias("value"))
        return when(kind.is_valid(symbols), replacement).otherwise(unchanged)

    return let(extract_symbols(value, lit(kind.symbols)), replace_if_valid)


def _parse_int_at(digits: Column, start: int, length: int) -> Column:
    return substring(digits, start + 1, length).cast("int")


def _with_check_digit(digits: Column) -> Column:
    """Append the Luhn check digit."""

    def luhn_term(digit: Column, index_from_end: Column) -> Column:
        return (
            when(index_from_end % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )
    return concat(digits, pmod(-total, 10).cast("string"))


def _is_card(digits: Column) -> Column:
    return _with_check_digit(left(digits, F.length(digits) - 1)) == digits


def _permute_card(cipher: Cipher, digits: Column, _: Column) -> Column:
    """Permute a card number, preserving the first digit (the major industry identifier)."""
    inner_digits = cipher.symbols(
        lit("card"), substring(digits, lit(2), F.length(digits) - 2)
    )
    return let(concat(substring(digits, 1, 1), inner_digits), _with_check_digit)


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 13616 check digits (mod 97, with letters numbered from 10)."""

    def accumulate_mod97(remainder: Column, number: Column) -> Column:
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    numbers = transform(
        split(concat(account, country, lit("00")), ""),
        lambda x: conv(x, 36, 10).cast("int"),
    )
    return format_string(
        "%s%02d%s", country, 98 - aggregate(numbers, lit(0), accumulate_mod97), account
    )


def _is_iban(symbols: Column) -> Column:
    return _build_iban(substring(symbols, 1, 2), substr(symbols, lit(5))) == symbols


def _permute_iban(cipher: Cipher, symbols: Column, _: Column) -> Column:
    """Permute an IBAN, preserving the country code."""
    account = cipher.characters(lit("iban"), substr(symbols, lit(5)))
    return let(
        account, lambda permuted: _build_iban(substring(symbols, 1, 2), permuted)
    )


def _is_social_security(digits: Column) -> Column:
    return digits.rlike(r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)")


def _permute_social_security(cipher: Cipher, digits: Column, _: Column) -> Column:
    """Permute an SSN within the 898 valid areas (666 is excluded), each with 99 groups of 9,999 serial numbers."""
    area = _parse_int_at(digits, 0, 3)
    group = _parse_int_at(digits, 3, 2)
    serial = _parse_int_at(digits, 5, 4)

    def format_ssn(permuted: Column) -> Column:
        area_rank = floor(permuted["left"] / 99) + 1
        parts = (
            area_rank + (area_rank >= 666).cast("int"),
            permuted["left"] % 99 + 1,
            permuted["right"] + 1,
        )
        return format_string("%03d%02d%04d", *parts)

    area_and_group = (area - 1 - (area > 666).cast("int")) * 99 + group - 1
    return let(
        cipher.pair(lit("ssn"), area_and_group, serial - 1, 898 * 99, 9999), format_ssn
    )


def _is_american_phone(digits: Column) -> Column:
    return digits.rlike(r"[2-9]\d\d[2-9]\d{6}$")


def _permute_american_phone(cipher: Cipher, digits: Column, _: Column) -> Column:
    """Permute a North American phone number the same way with or without its leading 1.

    Area and exchange codes in the assignable range (200 and above) stay in that range.
    """

    def rank_code(start: int) -> Column:
        number = substring(digits, start, 3).cast("int")
        return when(number >= 200, _rank_in_range(number, 200, 800)).otherwise(
            _rank_in_range(number, 0, 200)
        )

    line_parts = (
        _rank_in_range(substring(digits, start, 2).cast("int"), 0, 100)
        for start in (-4, -2)
    )
    national_number = _permute_four_numbers(
        cipher,
        "phone",
        array(rank_code(-10), rank_code(-7), *line_parts),
        "%03d%03d%02d%02d",
    )
    return concat(left(digits, F.length(digits) - 10), national_number)


def _permute_international_phone(cipher: Cipher, digits: Column, _: Column) -> Column:
    """Permute a phone number, preserving the first two digits, which identify the country or region."""
    return concat(
        substring(digits, 1, 2), cipher.symbols(lit("phone"), substring(digits, 3, 13))
    )


def _permute_ip_address(cipher: Cipher, _: Column, value: Column) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count (0-9, 10-99 or 100-255)."""

    def rank_octet(octet: Column) -> Column:
        low, size = (
            element_at(lit(numbers), F.length(octet))
            for numbers in ([0, 10, 100], [10, 90, 156])
        )
        return _rank_in_range(octet.cast("int"), low, size)

    return _permute_four_numbers(
        cipher, "ip", transform(split(value, r"\."), rank_octet), "%d%d%d%d"
    )


def _rank_in_range(number: Column, low: Column | int, size: Column | int) -> Column:
    """Return a struct of the number's 0-based ``rank`` in a range, and that range's ``low`` bound and ``size``."""
    return struct(
        (number - low).alias("rank"), lit(low).alias("low"), lit(size).alias("size")
    )


def _permute_four_numbers(
    cipher: Cipher, tweak: str, ranked_parts: Column, template: str
) -> Column:
    """Jointly permute four ``_rank_in_range`` structs, each within its range, and format them with ``template``."""

    def permute_parts(parts: Column) -> Column:
        halves = {"left": (parts[0], parts[1]), "right": (parts[2], parts[3])}

        def format_numbers(permuted: Column) -> Column:
            numbers = []
            for side, (first, second) in halves.items():
                numbers.append(floor(permuted[side] / second["size"]) + first["low"])
                numbers.append(permuted[side] % second["size"] + second["low"])
            return format_string(template, *numbers)

        ranks = [
            first["rank"] * second["size"] + second["rank"]
            for first, second in halves.values()
        ]
        sizes = [first["size"] * second["size"] for first, second in halves.values()]
        return let(cipher.pair(lit(tweak), *ranks, *sizes), format_numbers)

    return let(ranked_parts, permute_parts)


@dataclass(frozen=True)
class _DateLayout:
    """A date format.

    ``fields`` reorders the capture groups to year, month and day. ``template`` formats those and the month name.
    """

    pattern: str
    fields: str
    template: str


def _match_date_layout(
    value: Column, on_match: Callable[[_DateLayout], Column | str]
) -> Column:
    return coalesce(
        *(
            when(value.rlike(f"^{layout.pattern}$"), on_match(layout))
            for layout in _DATE_LAYOUTS
        )
    )


def _parse_date(value: Column) -> Column:
    def build_date(fields: Column) -> Column:
        month = coalesce(
            fields[1].try_cast("long"), array_position(lit(_MONTHS), fields[1])
        )
        return concat_ws("-", fields[0], month, fields[2]).try_cast("date")

    normalized = _match_date_layout(
        value, lambda layout: regexp_replace(value, layout.pattern, layout.fields)
    )
    return let(split(normalized, " "), build_date)


def _is_date(value: Column) -> Column:
    return _parse_date(value).between(_FIRST_DAY.isoformat(), _LAST_DAY.isoformat())


def _permute_date(cipher: Cipher, value: Column, _: Column) -> Column:
    """Permute the parsed date, so the mapping is independent of its format.

    The exception is dd/MM/yyyy, which is only distinguishable from MM/dd/yyyy after the 12th of the month. Those dates
    use cycle walking to reach another date after the 12th.
    """
    min_date = lit(_FIRST_DAY.isoformat()).cast("date")
    right_size = _DAY_FACTORS[1]

    def cycle_walk(date: Column, step: Column) -> Column:
        day_offset = datediff(date, min_date)
        permuted = cipher.pair(
            lit("date"),
            floor(day_offset / right_size),
            day_offset % right_size,
            *_DAY_FACTORS,
        )
        next_date = let(
            permuted,
            lambda pair: date_add(
                min_date, (pair["left"] * right_size + pair["right"]).cast("int")
            ),
        )
        return when((step == 1) | (day(date) <= len(_MONTHS)), next_date).otherwise(
            date
        )

    def format_date(date: Column) -> Column:
        fields = (
            year(date),
            F.month(date),
            day(date),
            element_at(lit(_MONTHS), F.month(date)),
        )
        return printf(
            _match_date_layout(value, lambda layout: layout.template), *fields
        )

    steps = when(value.rlike(f"^{_DAY_AFTER_12TH}/"), _CYCLE_WALK_STEPS).otherwise(1)
    return aggregate(
        sequence(lit(1), steps), _parse_date(value), cycle_walk, format_date
    )


def _permute_email(cipher: Cipher, symbols: Column, value: Column) -> Column:
    """Permute everything except the top-level domain, since a hostname can also identify a person."""
    tld = lower(substring_index(value, ".", -1))
    without_tld = left(symbols, F.length(symbols) - F.length(tld))
    return concat(cipher.symbols(lit("email"), without_tld, radix=36), tld)


def _is_hex_key(symbols: Column) -> Column:
    return symbols.rlike("[0-9]") & symbols.rlike("[A-Fa-f]")


def _permute_hex_key(cipher: Cipher, symbols: Column, _: Column) -> Column:
    return cipher.symbols(lit("key"), symbols, radix=16)


def _permute_token(cipher: Cipher, symbols: Column, _: Column) -> Column:
    """Permute an access token, preserving the four-character issuer prefix."""
    return concat(
        substring(symbols, 1, 4),
        cipher.characters(lit("token"), substr(symbols, lit(5))),
    )


def _is_password(symbols: Column) -> Column:
    """Require both a letter and a digit, since plain words and numbers are usually prose or config values."""
    return symbols.rlike("[0-9]") & symbols.rlike("[A-Za-z]")


def _permute_password(cipher: Cipher, symbols: Column, _: Column) -> Column:
    return cipher.characters(lit("password"), symbols)


_WHOLE_VALUE = ".+"
_MONTH = "|".join(_MONTHS)
_DAY_AFTER_12TH = r"(1[3-9]|[23]\d)"
_DATE_LAYOUTS = (
    _DateLayout(r"(\d{4})-(\d\d)-(\d\d)", "$1 $2 $3", "%d-%02d-%02d"),
    _DateLayout(r"(\d{4})/(\d\d)/(\d\d)", "$1 $2 $3", "%d/%02d/%02d"),
    _DateLayout(r"(0\d|1[0-2])/(\d\d)/(\d{4})", "$3 $1 $2", "%2$02d/%3$02d/%1$d"),
    _DateLayout(
        rf"{_DAY_AFTER_12TH}/(\d\d)/(\d{{4}})", "$3 $2 $1", "%3$02d/%2$02d/%1$d"
    ),
    _DateLayout(r"(\d\d)\.(\d\d)\.(\d{4})", "$3 $2 $1", "%3$02d.%2$02d.%1$d"),
    _DateLayout(rf"(\d\d?) ({_MONTH}) (\d{{4}})", "$3 $2 $1", "%3$d %4$s %1$d"),
    _DateLayout(
        rf"(?=[A-S])({_MONTH}) (\d\d?), (\d{{4}})", "$3 $1 $2", "%4$s %3$d, %1$d"
    ),
)
_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)
# Here and in the other patterns, a cheap lookaround rejects most words before the expensive match.
_SECRET_ASSIGNMENT_LOOKBEHIND = (
    rf"""(?<=[=:"']|[=:] )(?<=(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?)"""
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# All quantifiers are bounded, so scan time is linear in the text length.
PII_KINDS = (
    PiiKind(
        "email",
        r"[0-9A-Za-z][\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
        symbols=_ALPHANUMERIC,
    ),
    PiiKind(
        "key",
        "[0-9A-Fa-f]{32,128}+",
        _permute_hex_key,
        _is_hex_key,
        symbols=_ALPHANUMERIC,
    ),
    PiiKind(
        "token",
        "|".join(prefix + body for prefix, body in _TOKEN_PATTERNS.items()),
        _permute_token,
        symbols=_WHOLE_VALUE,
    ),
    PiiKind(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})",
        _permute_iban,
        _is_iban,
        symbols=_ALPHANUMERIC,
    ),
    PiiKind(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _permute_card,
        _is_card,
    ),
    PiiKind("ssn", r"\d{3}-\d\d-\d{4}", _permute_social_security, _is_social_security),
    PiiKind(
        "ip", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _permute_ip_address
    ),
    # A plus sign or parentheses are enough to identify a phone number. Bare digit groups must match the numbering plan.
    PiiKind(
        "phone",
        r"\+1\d{10}|(?:(?:\+?1[ .-]?)?\(\d{3}\) ?|\+1[ .-]?\d{3}[ .-])\d{3}[ .-]\d{4}",
        _permute_american_phone,
    ),
    PiiKind(
        "phone",
        r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
        _permute_american_phone,
        _is_american_phone,
    ),
    PiiKind("phone", r"\+[2-9](?:[ .-]?\d){7,14}", _permute_international_phone),
    PiiKind(
        "date",
        "|".join(layout.pattern for layout in _DATE_LAYOUTS),
        _permute_date,
        _is_date,
        _WHOLE_VALUE,
    ),
    PiiKind(
        "password",
        r"[\w!#$%*+/^~-]{8,128}+",
        _permute_password,
        _is_password,
        _WHOLE_VALUE,
        context=_SECRET_ASSIGNMENT_LOOKBEHIND,
    ),
)
