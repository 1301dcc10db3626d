"""A polarity classifier trained on rated posts, as an alternative to the fixed lexicon."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    pmod,
    regexp_replace,
    transform,
)

from moodline.functions.scores import POLARITIES, polarity
from moodline.functions.text import clean
from moodline.functions.valence import tokenize
from moodline.learning.features import mark_negated
from moodline.operators.rows import cached

# Number of hash buckets. Feature hashing bounds the model size without dropping any terms.
NUM_FEATURES = 1 << 18


@dataclass(frozen=True)
class PolarityModel:
    """Multinomial logistic regression on a text's words and emoji, with negated words as separate features."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, rated_posts: DataFrame, penalty: float = 0.5, max_iterations: int = 30
    ) -> PolarityModel:
        """Train on rows with a ``rating`` and a ``tweet_body``. The L2 ``penalty`` is divided by the example count."""
        label = array_position(lit(list(POLARITIES)), polarity(col("rating"))) - 1
        valid_posts = rated_posts.dropna(subset=["rating", "tweet_body"])
        labeled_examples = valid_posts.select(
            label.alias("label"), _hashed_terms().alias("hashes")
        )
        # Smooth the class priors with one dummy example per class, so that no class has zero probability.
        dummy_examples = rated_posts.sparkSession.range(
            len(POLARITIES), numPartitions=1
        ).select("id", lit(["0"]))
        with cached(labeled_examples.union(dummy_examples)) as examples:
            # The vocabulary fits every hash. Indexing the observed ones just lets the optimizer skip unused features.
            vectorizer = CountVectorizer(
                inputCol="hashes", outputCol="features", vocabSize=NUM_FEATURES
            )
            regression = LogisticRegression(
                family="multinomial",
                regParam=penalty / examples.count(),
                standardization=False,
                maxIter=max_iterations,
            )
            return cls(Pipeline(stages=[vectorizer, regression]).fit(examples))

    @classmethod
    def load(cls, path: str) -> PolarityModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Classify ``tweet_body``, adding the class as ``predicted`` and its probability as ``confidence``."""
        return self.pipeline.transform(
            posts.withColumn("hashes", _hashed_terms())
        ).select(
            *posts.columns,
            get(lit(list(POLARITIES)), col("prediction").cast("int")).alias(
                "predicted"
            ),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )


def _hashed_terms() -> Column:
    """Hash the tokens of the cleaned, lowercased text, treating each emoji as a token and marking negated tokens."""
    text = regexp_replace(
        lower(clean(coalesce("tweet_body", lit("")))), r"\p{So}", " $0 "
    )
    return transform(
        mark_negated(tokenize(text)),
        lambda term: pmod(F.hash(term), NUM_FEATURES).cast("string"),
    )
