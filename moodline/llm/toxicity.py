"""Toxicity classification by compression distance. A text window is toxic if a Zstandard dictionary trained on toxic
text compresses it better, by a calibrated number of bytes, than one trained on ordinary text.

Toxic documents consist mostly of ordinary words. Zstandard's built-in trainer selects frequent content, so it would
produce two nearly identical dictionaries. Instead, the dictionaries are trained contrastively: both contain the most
common words, and each adds the words distinctive of its class. Words are hashed to fixed-width codes before
compression, so matches cover whole words and the bytes saved do not depend on word length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    ln,
    split,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from moodline.llm.rows import deduplicate_by_key, unused_column_name, with_fields
from moodline.llm.samples import LabelledTextSampler
from moodline.llm.saved import load_row, save_row
from moodline.llm.scratch import Scratch
from moodline.llm.tasks import apply_text_udf, share
from moodline.llm.words import normalize_bytes
from moodline.operators.rows import (
    broadcast_if_small,
    top_per_group,
    with_column_evaluated_once,
)

WINDOW_WORDS = 16

_CLASSES = ("ordinary", "toxic")
_WORD_HASH_BYTES = 16
_MAX_COMMON_WORDS = 256
_MAX_DISTINCTIVE_WORDS = 1000
# Longer tokens are not useful words and would make the size of the candidate list unbounded.
_MAX_WORD_LENGTH = 100
# A word is distinctive if its frequency in one class exceeds that in the other by this factor.
_MIN_FREQUENCY_RATIO = 20
# In a large vocabulary, some words look distinctive by chance. These are the false discovery rates for words stored
# with their full hash, and for borderline words stored with half of it so calibration can decide whether they count.
_SURE_RATE, _DOUBTFUL_RATE = 0.02, 0.5
# Candidate thresholds, in bytes saved, for flagging a window as toxic. Calibration picks the first on a tie.
_THRESHOLDS = (9, 3, 20, 32)
_CALIBRATION_FOLDS = 3
_SHINGLE_SIZE = 8
_COMPRESSION_LEVEL = 4
# Prior intercept and weights for ``_build_features``. Calibration starts here and stays close when data is scarce.
_PRIOR = (-3.0, 5.0, -0.5)
_PRIOR_WEIGHT = 0.3
_MODEL_SCHEMA = "ordinary binary, toxic binary, threshold int, weights array<double>"


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the two Zstandard dictionaries, each at most 21 kB."""

    ordinary: bytes = b""
    toxic: bytes = b""

    def savings(self, text: bytes) -> np.ndarray:
        """Return the bytes saved per text window by the toxic dictionary relative to the ordinary one."""
        encoded = _hash_words(_tokenize(text))
        window_bytes = WINDOW_WORDS * _WORD_HASH_BYTES
        compress_ordinary, compress_toxic = self._compressors
        windows = (
            encoded[start : start + window_bytes]
            for start in range(0, len(encoded), window_bytes)
        )
        return np.array(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ],
            int,
        )

    @cached_property
    def _compressors(self) -> list[Callable[[bytes], bytes]]:
        sizes = {
            "source_size": WINDOW_WORDS * _WORD_HASH_BYTES,
            "dict_size": max(len(self.ordinary), len(self.toxic)),
        }
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL, **sizes
        )
        compressors = []
        for content in (self.ordinary, self.toxic):
            # Pad both ends, because the first and last bytes of a dictionary are not indexed.
            padded = bytes(_WORD_HASH_BYTES) + content + bytes(_WORD_HASH_BYTES)
            dictionary = zstandard.ZstdCompressionDict(
                padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                ).compress
            )
        return compressors

    def __reduce__(self):
        return type(self), (self.ordinary, self.toxic)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the savings threshold for toxic windows, and logistic weights for the window counts."""

    dictionaries: CompressionDictionaries = CompressionDictionaries()
    threshold: int = _THRESHOLDS[0]
    weights: Sequence[float] = _PRIOR

    def judge(self, text: bytes) -> tuple[float, list[int]]:
        """Return the text's toxicity score and the starting word index of each toxic window."""
        savings = self.dictionaries.savings(text)
        toxic_indices = np.flatnonzero(savings >= self.threshold)
        score = (
            _sigmoid(
                np.dot(_build_features(len(toxic_indices), len(savings)), self.weights)
            )
            if len(savings)
            else 0.0
        )
        return float(score), (toxic_indices * WINDOW_WORDS).tolist()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``, a table of ``doc_id`` and ``toxic``.

    The dictionaries are trained on at most ``sample_size`` distinct texts per class. The threshold and score are
    calibrated out of fold on all labelled documents: each is scored by dictionaries trained without it or its
    near-duplicates. An ID with both labels is treated as toxic. Without labels, all scores are low.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    examples = (
        docs.select("doc_id", "text")
        .filter(col("text").isNotNull())
        .join(broadcast_if_small(doc_labels), "doc_id")
    )
    examples = examples.drop("doc_id")
    sampler = LabelledTextSampler(examples, max_labels=2)
    if len(sampler.labels) < 2:
        return ToxicityModel()
    counts = Scratch(docs.sparkSession, "word-counts").save(
        _word_counts(sampler.sample(sample_size))
    )
    *fold_dictionaries, final_dictionaries = _train_dictionaries(counts)
    return ToxicityModel(final_dictionaries, *_calibrate(examples, fold_dictionaries))


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the model to a new directory, so later batches of a corpus can be scored consistently without labels."""
    contents = (model.dictionaries.ordinary, model.dictionaries.toxic)
    save_row(spark, path, _MODEL_SCHEMA, (*contents, model.threshold, model.weights))


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_model``."""
    ordinary, toxic, threshold, weights = load_row(spark, path, _MODEL_SCHEMA)
    return ToxicityModel(
        CompressionDictionaries(bytes(ordinary), bytes(toxic)),
        threshold,
        tuple(weights),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``toxic_windows`` (their starting word indices).

    Each score depends only on the row's full text, so duplicate rows get the same result. Null texts and texts without
    words score 0. Empty input produces empty output.
    """
    return with_fields(
        docs, _toxicity_prediction(docs, model), ["score", "toxic_windows"]
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, score_threshold: float = 0.3
) -> DataFrame:
    """Return the documents, unchanged, that ``score_toxicity`` scores below ``score_threshold``."""
    prediction_col = unused_column_name(docs, "verdict")
    scored = with_column_evaluated_once(
        docs, prediction_col, _toxicity_prediction(docs, model)
    )
    return scored.filter(col(prediction_col)["score"] < score_threshold).drop(
        prediction_col
    )


def _toxicity_prediction(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = share(docs.sparkSession, model)
    return_type = "struct<score: double, toxic_windows: array<int>>"
    return apply_text_udf(
        lambda text: broadcast_model.value.judge(text), return_type, col("text")
    )


def _tokenize(text: bytes) -> list[bytes]:
    return normalize_bytes(text.decode(errors="replace").lower().encode()).split()


def _hash_words(words: Sequence[bytes]) -> bytes:
    return b"".join(map(xxh3_128_digest, words))


def _minhash(words: Sequence[bytes]) -> int:
    """Return the minimum hash over the word shingles. Near-duplicates usually share this value."""
    prefix_sums = np.fromiter(
        map(xxh3_64_intdigest, words), np.uint64, len(words)
    ).cumsum()
    shingle_hashes = (
        prefix_sums[_SHINGLE_SIZE:] - prefix_sums[:-_SHINGLE_SIZE]
        if len(words) > _SHINGLE_SIZE
        else prefix_sums[-1:]
    )
    return int(shingle_hashes.min()) >> 1 if words else 0


def _word_counts(sample: DataFrame) -> DataFrame:
    """Count the ``ordinary`` and ``toxic`` texts containing each ``word``, per fold. Near-duplicates count once."""

    def sketch_text(text: bytes) -> tuple[int, bytes]:
        words = _tokenize(text)
        return _minhash(words), b" ".join(dict.fromkeys(words))

    sketch_and_words = apply_text_udf(
        sketch_text, "struct<sketch: bigint, words: string>", col("text")
    )
    texts = with_fields(sample, sketch_and_words, ["sketch", "words"]).select(
        "label", "sketch", "words"
    )
    texts = deduplicate_by_key(
        texts.withColumn("group", struct("label", "sketch")), "group"
    )

    def count_by_fold(label: int) -> Column:
        fold_conditions = (
            col("sketch") % _CALIBRATION_FOLDS == fold
            for fold in range(_CALIBRATION_FOLDS)
        )
        return array(
            *(
                count_if(in_fold & (col("label") == label))
                for in_fold in fold_conditions
            )
        )

    words = texts.withColumn("word", explode(split("words", " "))).filter(
        length("word") <= _MAX_WORD_LENGTH
    )
    return words.groupBy("word").agg(
        count_by_fold(0).alias("ordinary"), count_by_fold(1).alias("toxic")
    )


def _train_dictionaries(fold_counts: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all folds."""

    def sum_training_folds(name: str) -> Column:
        return sum(
            col(name)[fold] * (col("left_out") != fold).cast("int")
            for fold in range(_CALIBRATION_FOLDS)
        )

    split_ids = list(range(_CALIBRATION_FOLDS + 1))
    counts = fold_counts.withColumn("left_out", explode(lit(split_ids)))
    counts = counts.withColumns({name: sum_training_folds(name) for name in _CLASSES})
    counts = counts.withColumn("texts", col("ordinary") + col("toxic"))
    full_counts = counts.filter(col("left_out") == split_ids[-1])
    *totals, num_tests = full_counts.agg(
        *map(F.sum, _CLASSES), count_if(col("texts") > 2)
    ).first()
    if not all(totals):
        return [CompressionDictionaries() for _ in split_ids]

    top_words = _select_top_words(
        counts, {name: total / sum(totals) for name, total in zip(_CLASSES, totals)}
    )
    return [
        CompressionDictionaries(
            *(
                _build_dictionary_content(
                    top_words[split_id, name], top_words[split_id, "common"], num_tests
                )
                for name in _CLASSES
            )
        )
        for split_id in split_ids
    ]


def _select_top_words(
    counts: DataFrame, class_proportions: dict[str, float]
) -> dict[tuple[int, str], list[Row]]:
    """Return each class's most distinctive words and the most common other words per training split, in rank order."""
    doc_freq = col("texts")
    rates = {
        name: col(name) / proportion for name, proportion in class_proportions.items()
    }
    # Half the G statistic, which approximates the negative log p-value of the word's split between classes.
    log_likelihood_ratio = sum(
        when(col(name) > 0, col(name) * ln(rates[name] / doc_freq)).otherwise(0)
        for name in _CLASSES
    )
    class_cases = (
        when(rates[name] > _MIN_FREQUENCY_RATIO * rates[other], name)
        for name, other in (_CLASSES, _CLASSES[::-1])
    )
    scored = counts.filter(doc_freq > 1).withColumn(
        "kind", coalesce(*class_cases, lit("common"))
    )
    scored = scored.withColumn(
        "merit", when(col("kind") == "common", doc_freq).otherwise(log_likelihood_ratio)
    )
    ranked = top_per_group(
        scored, ["left_out", "kind"], [desc("merit"), "word"], _MAX_DISTINCTIVE_WORDS
    )
    top_words = defaultdict(list)
    for row in sorted(
        ranked.select("rank", "left_out", "kind", "merit", "word").collect()
    ):
        top_words[row.left_out, row.kind].append(row)
    return top_words


def _build_dictionary_content(
    distinctive: Sequence[Row], common: Sequence[Row], num_tests: int
) -> bytes:
    """Concatenate word hashes into a dictionary, with the most common words last, where matches are cheapest."""
    strict_cutoff, loose_cutoff = (
        _count_significant_words(distinctive, num_tests, fdr)
        for fdr in (_SURE_RATE, _DOUBTFUL_RATE)
    )
    half_hashes = b"".join(
        _hash_words([row.word.encode()])[: _WORD_HASH_BYTES // 2]
        for row in distinctive[strict_cutoff:loose_cutoff]
    )
    return half_hashes + _hash_words(
        [
            row.word.encode()
            for row in (
                *distinctive[:strict_cutoff],
                *reversed(common[:_MAX_COMMON_WORDS]),
            )
        ]
    )


def _count_significant_words(ranked: Sequence[Row], num_tests: int, fdr: float) -> int:
    """Count the words that pass the Benjamini-Hochberg procedure at false discovery rate ``fdr``."""
    return max(
        (
            row.rank
            for row in ranked
            if math.exp(-row.merit) * num_tests <= fdr * row.rank
        ),
        default=0,
    )


def _calibrate(
    examples: DataFrame, fold_dictionaries: Sequence[CompressionDictionaries]
) -> tuple[int, tuple[float, ...]]:
    """Return the threshold and weights with the lowest loss. Features are rounded to keep the collected table small."""
    broadcast_dictionaries = share(examples.sparkSession, fold_dictionaries)

    def extract_features(text: bytes) -> list[tuple]:
        savings = broadcast_dictionaries.value[
            _minhash(_tokenize(text)) % _CALIBRATION_FOLDS
        ].savings(text)
        return [
            (
                threshold,
                np.round(
                    _build_features(
                        np.count_nonzero(savings >= threshold), len(savings)
                    ),
                    1,
                ),
            )
            for threshold in _THRESHOLDS
        ]

    features_by_threshold = apply_text_udf(
        extract_features,
        "array<struct<threshold: int, evidence: array<double>>>",
        col("text"),
    )
    feature_counts = (
        examples.select("label", inline(features_by_threshold))
        .groupBy("threshold", "evidence", "label")
        .count()
    )
    fits = {}
    for threshold, rows in groupby(
        sorted(feature_counts.collect()), key=lambda row: row.threshold
    ):
        _, features, labels, counts = map(np.array, zip(*rows))
        fits[threshold] = _fit_logistic(features, labels, counts)
    best_threshold = min(_THRESHOLDS, key=lambda threshold: fits[threshold][0])
    return best_threshold, fits[best_threshold][1]


def _build_features(
    num_toxic_windows: int, num_windows: int
) -> tuple[float, float, float]:
    return 1.0, math.log1p(num_toxic_windows), math.log1p(num_windows)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression using Newton's method with step halving, and return its loss and weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - labels * logits
        ) + _PRIOR_WEIGHT / 2 * np.sum((weights - _PRIOR) ** 2)

    weights = np.array(_PRIOR)
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _PRIOR_WEIGHT * (
            weights - _PRIOR
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _PRIOR_WEIGHT * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return loss(weights), tuple(weights.tolist())
