import random
from collections import Counter

import pytest

from moodline.llm import toxicity
from tests.compare import to_records
from tests.llm.corpus import make_edge_case_documents, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up words used as placeholders for real insults.
INSULTS = ("grubnik", "snarf", "blöt", "dorkle", "zib")


def make_document_text(doc_id, toxic):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 60).split()
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(documents, frame):
    labels = [(n, int(n % 6 == 0)) for n in range(300)]
    edge_case_labels = [
        (0, 1),
        (6, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (9001, 1),
        (9002, 0),
        (123456, 1),
    ]
    docs_df = documents(
        [(n, make_document_text(n, toxic)) for n, toxic in labels]
        + make_edge_case_documents()
    )
    return toxicity.fit_toxicity(
        docs_df, frame(LABEL_SCHEMA, labels + edge_case_labels)
    )


def test_classifies_unseen_toxic_and_clean_documents(documents, model):
    rows = [(n, make_document_text(n, n % 2)) for n in range(1000, 1100)]
    scored = to_records(toxicity.score_toxicity(documents(rows), model))
    assert all((row["score"] >= 0.3) == bool(row["doc_id"] % 2) for row in scored)


def test_flags_only_windows_containing_insults(model):
    words = generate_text("calm", 5000).split()
    words[20], words[4999] = "BLÖT!", "Zib."
    assert model.judge(" ".join(words).encode())[1] == [16, 4992]


def test_edge_case_documents_score_low(documents, model):
    scored = to_records(
        toxicity.score_toxicity(documents(make_edge_case_documents()), model)
    )
    assert len(scored) == len(make_edge_case_documents())
    assert all(0 <= row["score"] < 0.3 and row["toxic_windows"] == [] for row in scored)
    assert {row["score"] for row in scored if not row["text"]} == {0.0}


def test_filter_drops_toxic_documents_and_preserves_clean_rows(documents, model):
    clean_rows = [(1000, make_document_text(1000, 0)), *make_edge_case_documents()]
    docs_df = documents(
        [
            *clean_rows,
            (1001, make_document_text(1001, 1)),
            (None, make_document_text(1003, 1)),
        ]
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and Counter(
        filtered_df.select("doc_id", "text").collect()
    ) == Counter(clean_rows)


def test_load_model_restores_saved_model_and_rejects_other_tables(
    spark, frame, model, tmp_path
):
    toxicity.save_model(spark, model, str(tmp_path / "model"))
    assert toxicity.load_model(spark, str(tmp_path / "model")) == model
    frame(LABEL_SCHEMA, [(1, 1)]).write.parquet(str(tmp_path / "labels"))
    with pytest.raises(ValueError, match="does not hold a model"):
        toxicity.load_model(spark, str(tmp_path / "labels"))


@pytest.mark.parametrize(
    "labels", [[(1, 0), (2, 0)], [(1, 0), (2, 1)], [(3, 1), (1, 0)]]
)
def test_fits_model_with_very_few_labels(documents, frame, labels):
    model = toxicity.fit_toxicity(
        documents([(1, "calm words"), (2, "snarf"), (3, "")]),
        frame(LABEL_SCHEMA, labels),
    )
    assert 0 <= model.judge(b"calm snarf")[0] <= 1
