"""CLI tests for each step, run on a small corpus. The texts, the toxic term and the phone number are synthetic."""

from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest

from moodline.llm.__main__ import main
from tests.llm.corpus import generate_text

QUESTION = generate_text("question", 12)
PHONE = "(212) 555-0147"
TEXTS = {n: generate_text(n, 30) for n in range(40)} | {
    40: generate_text(0, 30),
    41: f"Quiz: {QUESTION}!",
    42: f"Call {PHONE} today.",
    43: "Under the GNU General Public License.",
}
TOXIC_TEXTS = {
    n: f"{generate_text(n, 15)} grubnik {generate_text(-n, 15)}"
    for n in range(100, 120)
}
FRENCH_TEXTS = {
    n: generate_text(n, 30, ("eau", "qui", "gn", "ç")) for n in range(200, 210)
}
ALL_TEXTS = TEXTS | TOXIC_TEXTS | FRENCH_TEXTS


@pytest.fixture(scope="module")
def folder(corpus_folder):
    return corpus_folder(
        documents=[
            (n, text, *(("fr", "books") if n in FRENCH_TEXTS else ("en", "web")))
            for n, text in ALL_TEXTS.items()
        ],
        labels=[(n, int(n in TOXIC_TEXTS)) for n in ALL_TEXTS],
        benchmark=[(1, QUESTION)],
    )


@pytest.fixture
def run(spark, folder, tmp_path):
    output_paths = (str(tmp_path / f"output-{index}") for index in count())

    def run_command(command: str, *options: str) -> str:
        output_path = next(output_paths)
        main(
            [
                command,
                *options,
                "--documents",
                f"{folder}/documents.parquet",
                "--output",
                output_path,
            ],
            spark,
        )
        return output_path

    return run_command


def texts(output_path):
    return {
        row["doc_id"]: row["text"] for row in pq.read_table(output_path).to_pylist()
    }


def without(*doc_ids):
    return {doc_id: text for doc_id, text in ALL_TEXTS.items() if doc_id not in doc_ids}


def test_keep_languages_filters_with_saved_model(run):
    model_path = run("learn_languages")
    assert (
        texts(
            run(
                "keep_languages",
                "--model",
                model_path,
                "--languages",
                "fr",
                "--min-score",
                "0.8",
            )
        )
        == FRENCH_TEXTS
    )
    with pytest.raises(SystemExit, match="knows only"):
        run("keep_languages", "--model", model_path, "--languages", "french")


def test_drop_toxic_filters_with_saved_model(run, folder):
    model_path = run("learn_toxicity", "--labels", f"{folder}/labels.parquet")
    assert texts(run("drop_toxic", "--model", model_path)) == without(*TOXIC_TEXTS)


def test_drops_documents_with_excluded_license(run):
    assert texts(run("drop_licensed", "--licenses", "gpl")) == without(43)


def test_deduplicates_documents_or_substrings(run):
    assert texts(run("drop_near_copies")) == without(40)
    assert texts(run("remove_repeats")) == ALL_TEXTS | {40: ""}


def test_decontaminate_drops_document_or_removes_span(run, folder):
    benchmark_args = ("--benchmark", f"{folder}/benchmark.parquet")
    assert texts(run("decontaminate", *benchmark_args)) == without(41)
    assert texts(run("decontaminate", *benchmark_args, "--cut")) == ALL_TEXTS | {
        41: "Quiz: !"
    }


def test_pseudonymize_reads_secret_from_file(run, tmp_path):
    (tmp_path / "secret").write_text("made up for the test\n")
    pseudonymized = texts(
        run("pseudonymize", "--secret-file", str(tmp_path / "secret"))
    )
    assert PHONE not in pseudonymized.pop(42) and pseudonymized == without(42)


def test_mixed_blocks_match_source_weights(run):
    output_path = run(
        "mix", "--weights", "web=3", "books=1", "--block-words", "50", "--as-blocks"
    )
    words_by_source = Counter()
    for block in pq.read_table(output_path).to_pylist():
        words_by_source[block["source"]] += block["words"]
    total_words = sum(len(text.split()) for text in ALL_TEXTS.values())
    assert words_by_source == pytest.approx(
        {"web": 0.75 * total_words, "books": 0.25 * total_words}, abs=0.5
    )


def test_sharding_preserves_all_documents(run):
    output_path = run("shard", "--shards", "3")
    assert texts(output_path) == ALL_TEXTS and set(
        pq.read_table(output_path)["shard"].to_pylist()
    ) == {0, 1, 2}
