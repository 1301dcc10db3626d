"""Language identification by hierarchical classification (Goutte, Léger and Carpuat 2014).

One-vs-rest linear SVMs predict the language family. One-vs-one SVMs then vote on the language within that family, so
each can focus on the small differences between two closely related languages. All classifiers use the same features:
the hashed byte n-grams of the full text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, when

from moodline.llm.rows import unused_column_name, with_fields
from moodline.llm.samples import LabelledTextSampler
from moodline.llm.saved import load_row, save_row
from moodline.llm.tasks import apply_text_udf, share
from moodline.llm.words import normalize_bytes
from moodline.operators.rows import with_column_evaluated_once

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# ISO 639-1 codes of related languages. Any unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 15
_FEATURE_DTYPE = np.dtype([("index", "u2"), ("value", "f4")])
# One multiplier for each n-gram length, from 2 to 4 bytes.
_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_CHUNK_BYTES = 1 << 20
# Lengths, in words, of the excerpts that augment each training text so the classifiers also handle short inputs.
_EXCERPT_WORDS = (1, 2, 4, 12)
_EPOCHS = 6
_SVM_COST = 1.0
# Maps the SVM target margin of 1 to a confidence of 96%.
_SHARPNESS = 2.0
_MODEL_SCHEMA = "families array<array<string>>, contests array<array<array<string>>>, weights binary"


@dataclass(frozen=True)
class LanguageModel:
    """Supported languages by family, with a ``weights`` column for each binary classifier between two language sets."""

    families: Sequence[tuple[str, ...]]
    columns: Mapping[tuple[tuple[str, ...], tuple[str, ...]], int]
    weights: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the language and its confidence. A tie at either stage picks the first candidate with confidence 0."""
        if not text or not self.families:
            return UNDETERMINED, 0.0
        indices, values = _extract_features(normalize_bytes(text))
        margins = (values @ self.weights.take(indices, axis=0)).tolist()
        family, family_margin = self.families[0], math.inf
        if len(self.families) > 1:
            first, second = sorted(margins[: len(self.families)], reverse=True)[:2]
            family, family_margin = (
                self.families[margins.index(first)],
                (first - second) / 2,
            )

        pair_margins = {language: [math.inf] for language in family}
        for positive, negative in combinations(family, 2):
            margin = margins[self.columns[(positive,), (negative,)]]
            pair_margins[positive].append(margin)
            pair_margins[negative].append(-margin)
        winner = max(
            family,
            key=lambda language: (
                sum(margin > 0 for margin in pair_margins[language]),
                min(pair_margins[language]),
            ),
        )
        return winner, math.tanh(
            _SHARPNESS * max(0.0, min(family_margin, *pair_margins[winner]))
        )


def fit_languages(
    labelled: DataFrame,
    sample_size: int = 3000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``sample_size`` distinct texts with an equal quota per language.

    Rows with a null language or no letters are skipped. Each classifier is fitted in its own task. Supports up to
    ``MAX_LANGUAGES`` languages, which caps the model at 52 MB with the default families.
    """
    examples = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").alias("label"), "text"
    )
    sampler = LabelledTextSampler(examples, MAX_LANGUAGES)
    family_by_lang = {
        language: members for members in families.values() for language in members
    }
    model_families = sorted(
        {
            tuple(sorted(sampler.labels & set(family_by_lang.get(code, [code]))))
            for code in sampler.labels
        }
    )
    class_pairs = [
        (family, tuple(sorted(sampler.labels - set(family))))
        for family in model_families
        if len(model_families) > 1
    ]
    class_pairs += [
        ((positive,), (negative,))
        for family in model_families
        for positive, negative in combinations(family, 2)
    ]
    weights = np.zeros((1 << _FEATURE_BITS, len(class_pairs)), np.float32)
    if class_pairs:
        sample = sampler.sample(sample_size // len(sampler.labels))
        for column, weight_bytes in _fit_binary_classifiers(
            sample, class_pairs
        ).collect():
            weights[:, column] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(
        model_families,
        {pair: column for column, pair in enumerate(class_pairs)},
        weights,
    )


def save_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model to a new directory, so later batches can be scored consistently without labels."""
    class_pairs = sorted(model.columns, key=model.columns.get)
    save_row(
        spark,
        path,
        _MODEL_SCHEMA,
        (model.families, class_pairs, model.weights.astype("<f4").tobytes()),
    )


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_model``."""
    families, class_pairs, weights = load_row(spark, path, _MODEL_SCHEMA)
    return LanguageModel(
        [tuple(family) for family in families],
        {
            (tuple(positive), tuple(negative)): column
            for column, (positive, negative) in enumerate(class_pairs)
        },
        np.frombuffer(weights, "<f4").reshape(1 << _FEATURE_BITS, len(class_pairs)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty. Duplicate
    rows get the same result, and empty input returns no rows.
    """
    return with_fields(docs, _predict_language(docs, model), ["lang_pred", "score"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.0,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    An empty model cannot classify anything, so in that case only documents without letters are dropped.
    """
    if not model.families:
        return docs.filter(_has_letter())
    allowed = (
        [language for family in model.families for language in family]
        if languages is None
        else languages
    )
    pred_col = unused_column_name(docs, "found")
    # Evaluate through a generator so that Spark does not duplicate the UDF call in the filter.
    scored = with_column_evaluated_once(
        docs.filter(_has_letter()), pred_col, _predict_language(docs, model)
    )
    return scored.filter(
        col(pred_col)["lang_pred"].isin(*allowed)
        & (col(pred_col)["score"] >= min_score)
    ).drop(pred_col)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast = share(docs.sparkSession, model)
    text = when(_has_letter(), col("text"))
    return apply_text_udf(
        lambda data: broadcast.value.predict(data),
        "struct<lang_pred: string, score: double>",
        text,
    )


def _extract_features(normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values. Values are square roots of relative frequencies (unit L2 norm)."""
    padded = (
        b" " + b" ".join(normalized.translate(None, b"0123456789").split()) + b"   "
    )
    fourgrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    counts = 0
    for start in range(0, len(fourgrams), _CHUNK_BYTES):
        chunk = fourgrams[start : start + _CHUNK_BYTES].copy()
        hashes = [
            (chunk & (1 << 8 * length) - 1) * np.uint32(multiplier)
            for length, multiplier in _HASH_MULTIPLIERS.items()
        ]
        chunk_counts = np.bincount(
            np.concatenate(hashes) >> 32 - _FEATURE_BITS, minlength=1 << _FEATURE_BITS
        )
        counts = counts + chunk_counts if start else chunk_counts
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(
        counts[indices] / (len(_HASH_MULTIPLIERS) * len(fourgrams)), dtype=np.float32
    )


def _fit_binary_classifiers(
    sample: DataFrame, class_pairs: Sequence[tuple[Sequence[str], Sequence[str]]]
) -> DataFrame:
    """Fit one SVM per class pair. Featurizing before the shuffle bounds task size regardless of text length."""

    def fit(group: pa.Table) -> pa.Table:
        column = group["contest"][0].as_py()
        examples = [
            (
                1 if row["label"] in class_pairs[column][0] else -1,
                np.frombuffer(packed, _FEATURE_DTYPE),
            )
            for row in group.sort_by("digest").to_pylist()
            for packed in row["examples"]
        ]
        return pa.table(
            {"contest": [column], "weights": [_fit_svm(examples).tobytes()]}
        )

    featurized = sample.select(
        "label",
        "digest",
        apply_text_udf(_build_training_examples, "array<binary>", col("text")).alias(
            "examples"
        ),
    )
    classifier_ids = (
        when(col("label").isin(*positive, *negative), column)
        for column, (positive, negative) in enumerate(class_pairs)
    )
    training_rows = featurized.withColumn(
        "contest", explode(array_compact(array(*classifier_ids)))
    )
    by_classifier = training_rows.repartition(4 * len(class_pairs), "contest").groupBy(
        "contest"
    )
    return by_classifier.applyInArrow(fit, "contest bigint, weights binary")


def _build_training_examples(text: bytes) -> list[bytes]:
    """Return packed features for a text and random excerpts of it, seeded by the text for reproducibility."""
    words = normalize_bytes(text).split()
    starts = np.random.default_rng(zlib.crc32(text)).integers(
        len(words), size=len(_EXCERPT_WORDS)
    )
    excerpts = (
        words[start : start + length] for start, length in zip(starts, _EXCERPT_WORDS)
    )
    return [
        np.rec.fromarrays(_extract_features(b" ".join(part)), _FEATURE_DTYPE).tobytes()
        for part in (words, *excerpts)
    ]


def _fit_svm(examples: Sequence[tuple[int, np.ndarray]]) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 0.5 / _SVM_COST
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(examples)).tolist():
            label, features = examples[index]
            indices = features["index"].astype(np.intp)
            values = features["value"].copy()
            gradient = (
                label * float(values @ weights.take(indices)) - 1 + ridge * duals[index]
            )
            if step := max(-duals[index], -gradient / (1 + ridge)):
                duals[index] += step
                weights[indices] += step * label * values
    return weights
