import numpy as np
import pytest

from moodline.llm import languages
from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents, generate_text

LABELLED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
NORDIC_SYLLABLES = ("sk", "en", "et", "og", "de", "hv", "li")
SYLLABLES = {
    "da": (*NORDIC_SYLLABLES, "øj"),
    "no": (*NORDIC_SYLLABLES, "kj"),
    "sv": (*NORDIC_SYLLABLES, "är"),
    "es": ("la", "os", "ción", "ue", "ñ"),
    "it": ("la", "zz", "gli", "one", "ci"),
    "xx": ("да", "ко", "ст", "ни"),
}


def written(doc_ids, num_words):
    return [
        (n, generate_text(f"{n}{lang}", num_words, syllables), lang)
        for n in doc_ids
        for lang, syllables in SYLLABLES.items()
    ]


@pytest.fixture(scope="module")
def training():
    return (
        written(range(25), 40)
        + [(1, None, "da"), (2, "12 !", "zz"), (None, "words", None)]
        + written([0], 40) * 30
    )


@pytest.fixture(scope="module")
def model(documents, training):
    return languages.fit_languages(
        documents(training, LABELLED_DOCUMENT_SCHEMA), sample_size=120
    )


def test_fits_one_classifier_per_family_and_related_language_pair(model):
    assert model.families == [("da", "no", "sv"), ("es", "it"), ("xx",)]
    assert model.weights.shape[1] == 3 + 3 + 1


def test_distinguishes_similar_languages_in_unseen_texts(documents, model):
    predictions = to_records(
        languages.identify_languages(
            documents(written(range(100, 130), 30), LABELLED_DOCUMENT_SCHEMA), model
        )
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) >= 0.98


def test_prediction_uses_end_of_long_text(model):
    text = (
        generate_text(1, 5000, SYLLABLES["es"])
        + f" {generate_text(2, 1000, SYLLABLES['sv'])}" * 200
    )
    assert model.predict(text.encode())[0] == "sv"


def test_model_is_independent_of_ids_and_row_order(frame, training, model):
    refitted_model = languages.fit_languages(
        frame(LABELLED_DOCUMENT_SCHEMA, [(7, *row[1:]) for row in training[::-1]]),
        sample_size=120,
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_only_texts_without_letters_are_undetermined(documents, model):
    rows = [*make_edge_case_documents(), (1, "123 … ½ \U0001f600"), (2, "語")]
    predictions = to_records(languages.identify_languages(documents(rows), model))
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letters = any(character.isalpha() for character in row["text"] or "")
        assert (
            row["lang_pred"] in (SYLLABLES if has_letters else ["und"])
            and 0 <= row["score"] <= has_letters
        )


def test_filter_keeps_selected_languages_unchanged(documents, model):
    docs_df = documents(
        [*written([200], 30), (1, None, "es")], LABELLED_DOCUMENT_SCHEMA
    )
    filtered_df = languages.filter_by_language(
        docs_df, model, min_score=0.3, languages=["es", "xx"]
    )
    assert filtered_df.dtypes == docs_df.dtypes and to_sorted_tuples(
        filtered_df.select("lang", "Score")
    ) == [("es", "extra"), ("xx", "extra")]


def test_filter_drops_low_confidence_predictions(frame):
    docs_df = frame(
        LABELLED_DOCUMENT_SCHEMA, [(1, "aaa", "de"), (2, "bbb", "nl"), (3, "zzz", None)]
    )
    filtered_df = languages.filter_by_language(
        docs_df, languages.fit_languages(docs_df), min_score=0.1
    )
    assert to_sorted_tuples(filtered_df.select("doc_id")) == [(1,), (2,)]


def test_handles_zero_or_one_training_language(frame):
    docs_df = frame(
        LABELLED_DOCUMENT_SCHEMA, [(1, "one", "en"), (2, "two", None), (3, "3", None)]
    )
    monolingual_model = languages.fit_languages(docs_df)
    empty_model = languages.fit_languages(docs_df.filter("lang is null"))
    assert monolingual_model.predict(b"two") == ("en", 1.0) and empty_model.predict(
        b"two"
    ) == ("und", 0.0)
    assert languages.filter_by_language(docs_df, empty_model).count() == 2


@pytest.mark.parametrize(
    "learned", [("da", "no", "es"), ("xx",), ()], ids=["several", "one", "none"]
)
def test_save_and_load_preserves_predictions(spark, frame, tmp_path, learned):
    model = languages.fit_languages(
        frame(
            LABELLED_DOCUMENT_SCHEMA,
            [row for row in written(range(3), 20) if row[2] in learned],
        )
    )
    languages.save_model(spark, model, str(tmp_path / "model"))
    loaded_model = languages.load_model(spark, str(tmp_path / "model"))
    texts = [text.encode() for _, text, _ in written([50, 51], 3)]
    assert list(map(loaded_model.predict, texts)) == list(map(model.predict, texts))
