import datetime
import ipaddress
import re

import pytest
from pyspark.sql.functions import col, floor, format_string, lit

from moodline.llm import pseudonyms
from moodline.llm.feistel import Cipher
from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpus import make_edge_case_documents, generate_text

# All secrets and PII in this file are synthetic test data.
SECRET = "made-up secret"
VALID_PII = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "123-45-6789": "ssn",
    "899-99-9999": "ssn",
    "192.0.2.17": "ip",
    "255.255.255.255": "ip",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "(058) 555-0199": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "ada.7@mail.example.com": "email",
    "00ab" * 10: "key",
    "29/02/1984": "date",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "AKIA" + "MADE0UP7" * 2: "token",
    "ghp_" + "madeUp123" * 4: "token",
}
INVALID_PII = "4111111111111112 666-45-6789 192.0.2.256 1.2.3.4.5 1983-02-29 x4111111111111111 100-200-3000".split()
INVALID_PII += [
    "a" * 40,
    "1" * 40,
    "a1" * 100_000,
    "GB83WEST12345698765432",
    "30/02/1984",
    "31 April 1984",
    "AKIAMADE0UP",
]
INVALID_PII += ["password: required", "max_token=40960000", "model=madeUp123"]


def extract_digits(value):
    return re.sub(r"\D", "", value)


def to_character_classes(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))


def pseudonymize_and_check_round_trip(frame, texts):
    """Map each text to its pseudonymized form, asserting that the original can be restored exactly."""
    schema = "original string, text string"
    pseudonymized = to_sorted_tuples(
        pseudonyms.pseudonymize(frame(schema, zip(texts, texts)), SECRET).drop(
            "pseudonyms"
        )
    )
    assert all(
        original == text
        for original, text in to_sorted_tuples(
            pseudonyms.restore(frame(schema, pseudonymized), SECRET)
        )
    )
    return dict(pseudonymized)


@pytest.fixture(scope="module")
def rows():
    texts = [f"See {value}, é." for value in [*VALID_PII, *INVALID_PII]] + [
        f"{generate_text(1, 30_000)} {' or '.join(VALID_PII)}"
    ]
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.fixture(scope="module")
def rewritten(documents, rows):
    docs_df = documents(rows).withColumn("original", col("text"))
    return to_records(
        pseudonyms.pseudonymize(docs_df, SECRET).select(
            "doc_id", "original", "text", "pseudonyms"
        )
    )


@pytest.fixture(scope="module")
def image(rewritten):
    by_id = {row["doc_id"]: row["text"] for row in rewritten}
    return {
        value: by_id[doc_id].removeprefix("See ").removesuffix(", é.")
        for doc_id, value in enumerate(VALID_PII)
    }


def test_replaces_valid_pii_consistently_and_preserves_other_text(
    rows, rewritten, image
):
    pattern = re.compile(r"(?<!x)(?:" + "|".join(map(re.escape, VALID_PII)) + ")")
    assert len(rewritten) == len(rows) and all(
        value != pseudonym for value, pseudonym in image.items()
    )
    for row in rewritten:
        original = row["original"]
        assert row["text"] == (
            original and pattern.sub(lambda match: image[match[0]], original)
        )
        pii_values = pattern.findall(original or "")
        assert row["pseudonyms"] == [
            {"kind": VALID_PII[value], "value": image[value]} for value in pii_values
        ]


def test_pseudonyms_are_valid_and_preserve_format(image):
    for value, kind in VALID_PII.items():
        if kind in ("iban", "token"):
            assert (
                to_character_classes(image[value]) == to_character_classes(value)
                and image[value][:2] == value[:2]
            )
        else:
            char_pattern = "[0-9a-z]" if kind in ("email", "key") else "[0-9]"
            assert re.sub(char_pattern, "#", image[value]) == re.sub(
                char_pattern, "#", value
            )
        if kind == "iban":
            compact_iban = image[value].replace(" ", "")
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in compact_iban[4:] + compact_iban[:4]
                    )
                )
                % 97
                == 1
            )
        if kind == "card":
            luhn_products = (
                int(digit) * (1 + position % 2)
                for position, digit in enumerate(extract_digits(image[value])[::-1])
            )
            assert sum(sum(divmod(product, 10)) for product in luhn_products) % 10 == 0
        if kind == "ip":
            ipaddress.IPv4Address(image[value])


def test_pseudonyms_are_consistent_across_formats(image):
    assert extract_digits(image["4111-1111-1111-1111"]) == image["4111111111111111"]
    assert extract_digits(image["+1 (212) 555-0142"]) == "1" + extract_digits(
        image["212.555.0142"]
    )
    assert (
        image["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == image["GB82WEST12345698765432"]
    )
    day = datetime.date.fromisoformat(image["1984-02-29"])
    assert (image["02/29/1984"], image["29.02.1984"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_pseudonymizes_full_year_of_month_name_and_day_first_dates(frame):
    def format_long_date(day):
        return f"{day.day} {day:%B %Y} or {day:%B} {day.day}, {day.year}"

    days = [
        datetime.date(1984, 1, 1) + datetime.timedelta(offset) for offset in range(366)
    ]
    day_first_dates = [f"{day:%d/%m/%Y}" for day in days if day.day > 12]
    pseudonymized = pseudonymize_and_check_round_trip(
        frame, [*map(str, days), *map(format_long_date, days), *day_first_dates]
    )
    assert all(
        pseudonymized[format_long_date(day)]
        == format_long_date(datetime.date.fromisoformat(pseudonymized[str(day)]))
        for day in days
    )
    assert all(
        datetime.datetime.strptime(pseudonymized[day], "%d/%m/%Y").day > 12
        and pseudonymized[day] != day
        for day in day_first_dates
    )


def test_credentials_are_detected_by_key_name_and_replaced_consistently(frame, image):
    password, hex_secret, key = "made-Up#123", "0a1b2c3d4e5f", "00ab" * 10
    templates = [
        "password=%s.",
        "DB_PASSWORD = '%s'",
        '{"api_key": "%s"}',
        "?token=%s&page=2",
    ]
    pseudonymized = pseudonymize_and_check_round_trip(
        frame,
        [
            template % value
            for template in templates
            for value in (password, hex_secret, key)
        ],
    )
    replacements = {
        value: pseudonymized[templates[0] % value].removeprefix("password=")[:-1]
        for value in (password, hex_secret)
    }
    for value, pseudonym in (*replacements.items(), (key, image[key])):
        assert pseudonym != value and all(
            pseudonymized[template % value] == template % pseudonym
            for template in templates
        )
    assert to_character_classes(replacements[password]) == to_character_classes(
        password
    ) and re.fullmatch("[0-9a-f]{12}", replacements[hex_secret])


def test_detects_pii_on_any_line_even_without_digits(frame):
    values = [
        "ada@example.com",
        "AKIA" + "M" * 16,
        "ASIA" + "M" * 16,
        "AIza" + "m" * 35,
        "gho_" + "m" * 36,
        *VALID_PII,
    ]
    template = "\n%s\r\nplain words\n\né %s\n"
    pseudonymized = pseudonymize_and_check_round_trip(
        frame, [*values, *(template % (value, value) for value in values)]
    )
    for value in values:
        assert pseudonymized[value] != value and pseudonymized[
            template % (value, value)
        ] == template % (pseudonymized[value], pseudonymized[value])


def test_restore_requires_original_secret(frame, rewritten):
    pseudonymized_df = frame(
        "original string, text string",
        [(row["original"], row["text"]) for row in rewritten],
    )
    restored_rows, wrong_secret_rows = (
        to_sorted_tuples(pseudonyms.restore(pseudonymized_df, secret))
        for secret in (SECRET, "another made-up secret")
    )
    assert all(original == text for original, text in restored_rows)
    assert (
        sum(original != text for original, text in wrong_secret_rows)
        == len(VALID_PII) + 1
    )


def test_cipher_permutes_entire_domain(spark):
    cipher = Cipher.from_secret(SECRET)
    id_col = col("id")
    pairs_df = spark.range(7 * 30).select(
        cipher.pair(lit("t"), id_col % 7, floor(id_col / 7), 7, 30).alias("image")
    )
    assert to_sorted_tuples(pairs_df.select("image.*")) == [
        (left, right) for left in range(7) for right in range(30)
    ]
    strings_df = spark.range(1000).select(
        cipher.symbols(lit("t"), format_string("%03d", id_col))
    )
    assert to_sorted_tuples(strings_df) == [(f"{n:03d}",) for n in range(1000)]


def test_cipher_permutes_strings_within_character_classes(frame):
    values = [
        (f"{lower}-{digit}{upper}",)
        for lower in "abcdef"
        for digit in range(10)
        for upper in "ABCDEF"
    ]
    encrypted_col = Cipher.from_secret(SECRET).characters(lit("t"), col("value"))
    pairs = to_sorted_tuples(
        frame("value string", values).select(encrypted_col, "value")
    )
    assert [pair[:1] for pair in pairs] == values and sum(
        ciphertext == plaintext for ciphertext, plaintext in pairs
    ) < 10


def test_pseudonymizes_only_selected_pii_types(documents, image):
    docs_df = documents([(1, "1984-02-29 192.0.2.17")])
    assert (
        pseudonyms.pseudonymize(docs_df, SECRET, ["ip"]).first().text
        == f"1984-02-29 {image['192.0.2.17']}"
    )
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(docs_df, SECRET, ["names"])
