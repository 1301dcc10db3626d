import random
from collections import Counter

import pytest

from moodline.llm import licenses
from moodline.llm.license_texts import NAMES, NOTICES, Template
from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpus import make_edge_case_documents, reference_tokenize, generate_text

BSD_NOTICE = next(template.text for template in NOTICES if template.label == "bsd")


def reference_license_matches(doc_id, text):
    words, matches = reference_tokenize(text), []
    for name in NAMES:
        phrase = name.text.lower().split()
        matches += [
            (start, name.label)
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
    matches.sort()
    starts = [start for start, _ in matches] or [None]
    return (
        doc_id,
        len(words),
        len(matches),
        starts[0],
        starts[-1],
        tuple(sorted({label for _, label in matches})),
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fragments = [
        "GNU general",
        *"Public license LICENSE, cc by CC-BY mit Apache licenseé mİt _".split(),
    ]
    texts = [
        f"{generate_text(1, 30)} {BSD_NOTICE}: {generate_text(2, 30)}",
        BSD_NOTICE.replace("forms,", "forms (of any kind),").replace(
            "provided that", "if"
        ),
        " ".join(BSD_NOTICE.split()[:9]),
        " ".join(reversed(BSD_NOTICE.split())),
        "Licensed under CC BY-NC 4.0.",
        "cc by cc by cc by",
        f"{generate_text(3, 30_000)} MIT License",
        *(" ".join(rng.choices(fragments, k=60)) for _ in range(40)),
    ]
    return [
        *enumerate(texts),
        (5, texts[5]),
        (5, "apache license"),
        (None, "mit license"),
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def scanned(documents, rows):
    return to_records(licenses.scan_licenses(documents(rows)))


def test_detected_license_names_match_brute_force_scan(rows, scanned):
    columns = ("doc_id", "n_words", "n_named", "first_word", "last_word")
    actual = [
        (*(row[name] for name in columns), tuple(row["named_labels"]))
        for row in scanned
    ]
    assert Counter(actual) == Counter(reference_license_matches(*row) for row in rows)
    assert all(
        set(row["named_labels"]) <= set(row["labels"]) and 0 <= row["score"] <= 1
        for row in scanned
    )


def test_detects_edited_but_not_truncated_or_reversed_notices(scanned):
    by_id = {row["doc_id"]: (row["labels"], row["score"]) for row in scanned}
    assert by_id[0] == (["bsd"], 1.0)
    assert by_id[1] == (["bsd"], pytest.approx(19 / 23))
    assert by_id[2] == by_id[3] == ([], 0.0)
    assert by_id[4] == (["cc-by", "cc-by-nc"], 1.0)


def test_merges_alignment_diagonals_only_within_max_drift(documents):
    template = Template("own", "a b c d e f g h")
    rows = [
        (1, "x a b c d x x e f g h"),
        (2, "a b c d x x x e f g h"),
        (3, f"{template.text} {template.text}"),
    ]
    spans_df = licenses.find_license_spans(documents(rows), [template], max_drift=2)
    actual = to_sorted_tuples(
        spans_df.select("document.doc_id", "start", "stop", "score")
    )
    assert actual == [(1, 1, 11, 0.8), (3, 0, 8, 1), (3, 8, 16, 1)]


def test_filter_drops_only_excluded_licenses(documents):
    allowed_rows = [
        (1, "MIT License"),
        (2, "CC BY 4.0"),
        (3, "no license at all"),
        *make_edge_case_documents(),
    ]
    docs_df = documents(
        [
            *allowed_rows,
            (3, BSD_NOTICE),
            (None, "CC BY-NC 4.0"),
            (4, "MIT License, CC BY-NC"),
        ]
    )
    filtered_df = licenses.drop_licensed(docs_df, ["bsd", "cc-by-nc"])
    assert filtered_df.dtypes == docs_df.dtypes and Counter(
        filtered_df.select("doc_id", "text").collect()
    ) == Counter(allowed_rows)
    with pytest.raises(ValueError, match="Choose among"):
        licenses.drop_licensed(docs_df, ["bsd", "misspelt"])
